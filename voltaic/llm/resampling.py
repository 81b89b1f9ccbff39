"""Resampling documents towards the distribution of a target collection.

Words and pairs of neighbouring words fall into hashed buckets.  A bucket that
the target fills more than the documents do gains weight, and a document
weighs what its words and pairs weigh on average.  Random noise of the right
shape turns the heaviest documents into a weighted sample without replacement.
Exact ranks come from a parallel sort by regular sampling: every run is sorted
where it lies, evenly spaced rows of the runs give the splitters, the segments
between them are exchanged and merged, and their counts place them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from voltaic.llm.components import stored
from voltaic.llm.hashing import text_blocks

SEGMENT_ROWS = 1 << 18
SAMPLE_STEP = 1 << 14
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# digits, a-z and all bytes of characters outside ASCII
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _crc_over(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 states after each slice of ``data``, one byte of all slices at a time."""
    sizes = np.minimum(ends - starts, LONG_WORD + 1)
    order = np.argsort((255 - sizes).astype(np.uint8), kind="stable")  # longest first
    state, at = state[order], starts[order]
    longer = len(sizes) - np.cumsum(np.bincount(sizes, minlength=LONG_WORD + 2))
    long = int(longer[LONG_WORD])
    for i in range(long):
        a, b = int(at[i]), int(ends[order[i]])
        state[i] = zlib.crc32(data[a:b], int(~state[i])) ^ 0xFFFFFFFF
    for k in range(LONG_WORD):
        n = int(longer[k])
        if n == long:
            break
        part = state[long:n]
        state[long:n] = _CRC[(part ^ data[at[long:n] + k]) & np.uint32(255)] ^ (part >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = state
    return out


def feature_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and neighbouring pairs, the text of each, and the words of each text."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    words = _crc_over(np.full(len(starts), 0xFFFFFFFF, np.uint32), data, starts, ends)
    first = np.flatnonzero(text[1:] == text[:-1])
    spaced = _CRC[(words[first] ^ np.uint32(32)) & np.uint32(255)] ^ (words[first] >> np.uint32(8))
    pairs = _crc_over(spaced, data, starts[first + 1], ends[first + 1])
    found = ~np.concatenate((words, pairs)) % np.uint32(buckets)
    return found, np.concatenate((text, text[first])), np.bincount(text, minlength=len(offsets) - 1)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words and pairs of ``texts(text)`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, data, offsets in text_blocks(batches, "id", "text"):
            total += np.bincount(feature_buckets(data, offsets, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.lit(0).alias("id"), "text").mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(have: np.ndarray, want: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of both shares of every bucket, each bucket counted once more."""
    n = len(have)
    all_have, all_want = int(have.sum()) + n, int(want.sum()) + n
    ratios = ((w + 1) * all_have / ((h + 1) * all_want) for h, w in zip(have.tolist(), want.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; without words the weight is 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in text_blocks(batches, "doc_id", "text"):
            found, text, words = feature_buckets(data, offsets, len(gains))
            sums = np.bincount(text, gains[found], len(ids)).astype(np.int64)
            n = np.bincount(text, minlength=len(ids))
            columns = [ids, words, n, sums // np.maximum(n, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long"
    )


def _segment(scores: np.ndarray, ids: np.ndarray, split_scores: np.ndarray, split_ids: np.ndarray) -> np.ndarray:
    """How many splitters stand before each row, by falling score and rising id."""
    low, high = np.zeros(len(scores), np.int64), np.full(len(scores), len(split_scores), np.int64)
    while (open_ := low < high).any():
        at = np.minimum((low + high) // 2, len(split_scores) - 1)
        before = (split_scores[at] > scores) | ((split_scores[at] == scores) & (split_ids[at] <= ids))
        low, high = np.where(open_ & before, at + 1, low), np.where(open_ & ~before, at, high)
    return low


def exact_ranks(runs: DataFrame) -> DataFrame:
    """``runs(doc_id, score, ...)``, sorted where they lie, with ``rank`` by falling score, then rising id."""
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sample = (
        runs.select("score", "doc_id", place.alias("place")).where(F.col("place") % SAMPLE_STEP == SAMPLE_STEP // 2)
        .select("score", "doc_id").toPandas().sort_values(["score", "doc_id"], ascending=[False, True])
    )
    chosen = sample.iloc[:: SEGMENT_ROWS // SAMPLE_STEP].iloc[1:]  # one row in SEGMENT_ROWS
    split_scores, split_ids = chosen.score.to_numpy(np.int64), chosen.doc_id.to_numpy(np.int64)

    @F.pandas_udf("long")
    def segment(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series(_segment(score.to_numpy(), doc_id.to_numpy(), split_scores, split_ids))

    dealt = runs.withColumn("segment", segment("score", "doc_id"))
    # one row per segment
    before = dealt.groupBy("segment").agg(F.count("*").alias("n")).select(
        "segment", F.coalesce(F.sum("n").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    order = Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id")
    merged = dealt.withColumn("own", F.row_number().over(order)).join(before, "segment")
    return merged.withColumn("rank", F.col("before") + F.col("own")).drop("segment", "own", "before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` of the documents so that they come to resemble ``target(text)``.

    Words are runs of digits, letters a-z (A-Z count as them) and characters
    outside ASCII.  Returns ``doc_id, n_features, weight, score, rank`` of every
    row of ``docs(doc_id, text)``; ``rank`` counts the drawn ones from 1 and is
    null for the others.  Documents below ``least_words`` are never drawn.  Null
    texts have no words, rows without ``doc_id`` are left out, and repeated rows
    count each time.  Without target texts every bucket still counts once.
    """
    gains = bucket_gains(bucket_counts(docs.where("doc_id is not null"), buckets), bucket_counts(target, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")
    scored = document_weights(docs, gains).withColumn("score", F.col("weight") + noise)
    runs = stored(scored.sortWithinPartitions(F.desc("score"), "doc_id"), "weights")
    fit = runs.where(F.col("n_words") >= least_words)
    drawn = fit.count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    columns = ["doc_id", "n_features", "weight", "score"]
    others = runs.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return exact_ranks(fit).select(*columns, rank.alias("rank")).unionByName(others)


def resampled_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs``; repeated ids stay or go together."""
    drawn = resample(docs, target, **options).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi")
