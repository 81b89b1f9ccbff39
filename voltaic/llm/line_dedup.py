"""Lines that repeat across documents, found without moving text.

Every line of enough length becomes a row of two 64-bit hashes, its document
and its position.  The rows are range-partitioned by hash with document and
position as secondary sort keys, so equal lines are neighbours and a very
frequent line spreads over several tasks.  Counts and the last document of a
line are aggregated in that order, and what returns per document is a bitmap
of the lines to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.components import spare_name, stored

WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """A text's lines; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column, min_chars: int) -> Column:
    """Per line, two hashes of its stripped, A-Z lower-cased form; null where that is short."""

    def key(line: Column) -> Column:
        plain = F.btrim(line, F.lit(WHITE))
        return F.when(F.char_length(plain) >= min_chars, F.struct(F.xxhash64(plain).alias("h1"), F.hash(plain, F.lit(7)).alias("h2")))

    # stripping and lower-casing leave newlines alone, so the text is folded as a whole
    return F.transform(lines_of(F.translate(text, UPPER, LOWER)), key)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(doc_id, keep, n_dropped)`` of documents that lose lines.

    A line of at least ``min_chars`` code points whose key stands in at least
    ``min_docs`` documents stays only in the largest ``doc_id`` that holds it,
    at all its places there.  ``keep`` is an array of 64-bit words, one bit a
    line, lowest first; words after the last dropped line are left out.
    """
    lines = docs.where("doc_id is not null").select(
        "doc_id", F.posexplode(line_keys(F.col("text"), min_chars)).alias("pos", "key")
    )
    # written once, as ranges are sampled and the lines read again below
    ranged = (
        stored(lines.where("key is not null").select("key.h1", "key.h2", "doc_id", "pos"), "line_hashes")
        .repartitionByRange("h1", "h2", "doc_id")
        .sortWithinPartitions("h1", "h2", "doc_id", "pos")
    )
    # first occurrence of a line in each document, then documents of a line
    per_doc = ranged.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
    repeated = (
        per_doc.groupBy("h1", "h2").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
        .where(F.col("docs") >= min_docs)
    )
    dropped = ranged.join(repeated, ["h1", "h2"]).where("doc_id < last")
    words = (
        dropped.repartition("doc_id")
        .groupBy("doc_id", F.expr("pos div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
        .withColumn("n", F.bit_count("bits").cast("long"))
        .withColumn("gap", F.expr("word - 1 - lag(word, 1, -1) over (partition by doc_id order by word)"))
    )
    return words.groupBy("doc_id").agg(
        F.expr(
            "flatten(transform(sort_array(collect_list(struct(word, gap, bits))),"
            " w -> concat(array_repeat(-1L, w.gap), array(~w.bits))))"
        ).alias("keep"),
        F.sum("n").alias("n_dropped"),
    )


def dedupe_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` cut to its kept lines, and ``n_lines``, ``n_dropped``.

    Other lines stay as they are, joined by newlines.  A null text becomes an
    empty one.  Existing columns named ``n_lines`` or ``n_dropped`` are replaced.
    A repeated row is the same document and stays repeated.
    """
    lost = spare_name(docs, "lost")
    keep = F.col(f"{lost}.keep")
    bitmaps = keep_bitmaps(docs, min_chars, min_docs).select("doc_id", F.struct("keep", "n_dropped").alias(lost))
    kept = F.filter(
        lines_of(F.col("text")),
        lambda line, i: F.coalesce(F.getbit(F.get(keep, (i / 64).cast("int")), i % 64), F.lit(1)) == 1,
    )
    text = F.coalesce("text", F.lit(""))
    joined = docs.join(bitmaps, "doc_id", "left")
    columns = {
        "n_lines": (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
        "n_dropped": F.coalesce(F.col(f"{lost}.n_dropped"), F.lit(0)).cast("long"),
        "text": F.when(keep.isNull(), text).otherwise(F.array_join(kept, "\n")),
    }
    return joined.withColumns(columns).drop(lost)
