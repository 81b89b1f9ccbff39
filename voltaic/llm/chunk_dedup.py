"""Repeated passages, found by content-defined chunks.

A gear hash rolls over the last 32 bytes and cuts a text wherever its top bits
are zero.  Cuts start where those bytes all lie in the text, so its chunks do
not depend on other texts and survive insertions before them.  Chunks with a
digest seen in an earlier place are repeats; runs of them of enough length are
reported as spans and cut from the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from voltaic.llm.hashing import mix, text_blocks

WINDOW = 32
_GEAR = (mix(np.arange(256, dtype=np.uint64) + np.uint64(99)) >> np.uint64(32)).astype(np.uint32)


def cut_points(data: np.ndarray, offsets: np.ndarray, bits: int, least: int, most: int) -> np.ndarray:
    """Ends of all chunks: about ``2**bits`` bytes each, from ``least`` to ``most``; texts end chunks."""
    h = _GEAR[data]
    for k in (1, 2, 4, 8, 16):  # each step doubles the window
        h[k:] = h[k:] + (h[:-k] << np.uint32(k))
    marks = np.flatnonzero(h >> np.uint32(32 - bits) == 0) + 1
    ends = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        last = a
        i, j = np.searchsorted(marks, (a + max(least, WINDOW), b))
        for cut in [*marks[i:j].tolist(), b]:
            if cut - last < least and cut != b:
                continue
            while cut - last > most:
                last += most
                ends.append(last)
            if cut > last:
                ends.append(cut)
                last = cut
    return np.array(ends, np.int64)


def text_chunks(docs: DataFrame, bits: int = 5, least: int = 16, most: int = 256) -> DataFrame:
    """``doc_id, start, length, digest`` of every chunk, in UTF-8 bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in text_blocks(batches, "doc_id", "text"):
            ends = cut_points(data, offsets, bits, least, most)
            starts = np.concatenate((np.zeros(min(1, len(ends)), np.int64), ends[:-1]))
            raw = data.tobytes()
            digests = [blake2b(raw[a:b], digest_size=12).digest() for a, b in zip(starts.tolist(), ends.tolist())]
            owner = np.searchsorted(offsets, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner], pa.int64()), pa.array((starts - offsets[owner]).astype(np.int32)), pa.array((ends - starts).astype(np.int32)), pa.array(digests, pa.binary())],
                ["doc_id", "start", "length", "digest"],
            )

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(cut, "doc_id long, start int, length int, digest binary")


def repeated_spans(docs: DataFrame, least_bytes: int = 96) -> DataFrame:
    """``doc_id, start, length, first_doc`` of passages that an earlier place holds.

    The first place of a chunk, by document and position, is kept.  Runs of
    neighbouring repeats below ``least_bytes`` are left alone.  A null text has
    no chunks, and a repeated row is the same document.
    """
    chunks = text_chunks(docs)
    firsts = (
        chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("places"))
        .where("places > 1").drop("places")
    )
    repeats = chunks.join(firsts, "digest").where("doc_id <> first.doc_id or start <> first.start")
    place = Window.partitionBy("doc_id").orderBy("start")
    repeats = repeats.withColumn("before", F.lag("start").over(place)).where("before is null or before <> start").drop("before")
    opens = F.coalesce((F.lag(F.col("start") + F.col("length")).over(place) != F.col("start")).cast("int"), F.lit(1))
    runs = repeats.withColumn("opens", opens).withColumn("run", F.sum("opens").over(place))
    return (
        runs.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.sum("length").cast("int").alias("length"), F.min("first.doc_id").alias("first_doc"))
        .where(F.col("length") >= least_bytes).drop("run")
    )


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans, text`` of every document, spans cut from the text.

    Bytes of a character that a span cuts in two are left out with it.
    """
    spans = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "first_doc"))).alias("spans")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            kept = []
            for text, own in zip(texts, batch.column("spans").to_pylist()):
                text, parts, last = text or b"", [], 0
                for span in own or []:
                    parts.append(text[last : span["start"]])
                    last = span["start"] + span["length"]
                kept.append(b"".join([*parts, text[last:]]).decode(errors="ignore"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t or b"") for t in texts], pa.int64()), batch.column("spans"), pa.array(kept)],
                ["doc_id", "n_bytes", "spans", "text"],
            )

    joined = docs.select("doc_id", "text").where("doc_id is not null").join(spans, "doc_id", "left")
    return joined.mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start int, length int, first_doc long>>, text string"
    ).withColumn("n_removed", F.expr("aggregate(coalesce(spans, array()), 0L, (n, s) -> n + s.length)"))
