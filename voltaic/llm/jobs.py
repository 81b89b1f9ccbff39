"""Corpus jobs over the tables below one base folder.

Each takes ``(spark, base_dir)`` and runs an operator of this package over its
whole table, with the parameters used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import (
    alignment, chat, chunk_dedup, line_dedup, mixing, packing, quality, resampling, sharding, shingle_join, substring_dedup,
    vector_dedup,
)
from voltaic.storage import read_table

KEEP_SCORE = 0.7


def tokenizer_file() -> str:
    """The tokenizer used for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_tokenizer_file() -> str:
    """The tokenizer that is aligned with it."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def text_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never used to fit a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, Jaccard 0.8 or more."""
    return shingle_join.shingle_join(read_table(spark, base_dir, "documents"))


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 1024, piece by piece, with checksums of the ids."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score of every document, and whether it was held out from fitting."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scores = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from every document."""
    documents, schedule = mixing.mix_sources(read_table(spark, base_dir, "documents"))
    taken = schedule.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's line counts and the digest of its text without repeated lines."""
    kept = line_dedup.dedupe_lines(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", text_digest(F.col("text")).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the passages that an earlier place holds, and the digest of the rest."""
    docs = read_table(spark, base_dir, "documents")
    cut = chunk_dedup.without_spans(docs, chunk_dedup.repeated_spans(docs))
    return cut.select("doc_id", "n_bytes", "n_removed", "spans", text_digest(F.col("text")).alias("kept_sha256"))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rendered conversations, without logged beginnings of longer ones."""
    return chat.render_conversations(read_table(spark, base_dir, "conversations"))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings of one label: cosine 0.98 or more."""
    return vector_dedup.near_vectors(read_table(spark, base_dir, "embeddings"))


def repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without bytes of 100-byte strings that start earlier elsewhere."""
    cut = substring_dedup.without_repeats(read_table(spark, base_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.coalesce(F.array_size("starts"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def equal_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document and its place there; all shards have nearly the same bytes."""
    dealt = sharding.shard_documents(read_table(spark, base_dir, "documents"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return dealt.select(
        "doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how common their shared cuts are in all documents."""
    found = alignment.align_tokenizers(read_table(spark, base_dir, "documents"), tokenizer_file(), piece_tokenizer_file())
    digest = F.when(F.col("n_a") == 0, F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
