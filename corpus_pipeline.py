"""A training corpus from raw documents: rate, clean, deduplicate, mix and pack.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents it
keeps, as its successor reads them; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import jobs, line_dedup, mixing, packing, quality, shingle_join
from voltaic.llm.components import stored
from voltaic.storage import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of a document table, with ``n_chars`` of the text as it now is."""
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long")).select(*COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the nearest labelled texts vote down."""
    labels = read_table(spark, base_dir, "labels").where(~jobs.held_out(F.col("doc_id")))
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels))
    rejected = scores.where(F.col("score") < jobs.KEEP_SCORE).select("doc_id")
    return _documents(docs.join(rejected, "doc_id", "left_anti"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut lines that stand in several documents from all but the last of them."""
    return _documents(line_dedup.dedupe_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    others = shingle_join.shingle_join(docs).where("doc_id <> component_id").select("doc_id")
    return _documents(docs.join(others, "doc_id", "left_anti"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat, leave out or cut documents until every source has its share."""
    return _documents(mixing.mixed_documents(docs))


def pack_to_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of 1024, one row per piece of a document."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mix", mix_to_weights),
    ("pack", pack_to_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
