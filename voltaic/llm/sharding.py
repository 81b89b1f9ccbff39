"""Shards of equal size by histogram sort.

Documents are ordered by a hash, so every shard is a random part of the whole.
The shard boundaries are found before any text moves: each round counts exactly
how many bytes lie below a few candidate keys around every boundary, and looks
closer between the two nearest.  Then every text is exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from voltaic.llm.components import stored

PIECE_BYTES = 1 << 28
PROBES = 8
_TOP = np.uint64(1 << 63)


def _ordered(keys: np.ndarray) -> np.ndarray:
    """Signed keys as unsigned ones of the same order."""
    return keys.astype(np.int64).view(np.uint64) ^ _TOP


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows of ``keys(key, size)`` below each of the sorted ``probes``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, _ordered(np.asarray(batch.column("key"))), side="right")
            sizes += np.bincount(at, np.asarray(batch.column("size")), len(sizes)).astype(np.int64)
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, sizes[used], rows[used])], ["at", "size", "n"])

    found = np.zeros((2, len(probes) + 1), np.int64)
    counted = keys.mapInArrow(count, "at long, size long, n long")
    for row in counted.groupBy("at").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect():
        found[:, row["at"]] = row["size"], row["n"]
    size, n = np.cumsum(found, axis=1)[:, :-1]
    return size, n


def splitters(keys: DataFrame, parts: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut ``keys(key, size)`` into ``parts`` of equal bytes, and the rows below each.

    A splitter may miss its place by ``tolerance`` of a part, or by half a document.
    """
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    wanted = np.array([total * i // parts for i in range(1, parts)], np.int64)
    # around every splitter: two keys, with the bytes and rows below each
    key = np.zeros((2, parts - 1), np.uint64)
    key[1] = np.iinfo(np.uint64).max
    size, n = np.zeros((2, parts - 1), np.int64), np.zeros((2, parts - 1), np.int64)
    size[1], n[1] = total, rows
    steps = np.arange(1, PROBES + 1, dtype=np.uint64)[:, None]
    while True:
        missed = np.minimum(wanted - size[0], size[1] - wanted)
        open_ = (missed > tolerance * total / parts) & (n[1] - n[0] > 1) & (key[1] - key[0] > 1)
        if not open_.any():
            break
        step = np.maximum((key[1] - key[0])[open_] // np.uint64(PROBES + 1), np.uint64(1))
        probes = np.unique(np.minimum(key[0][open_] + steps * step, key[1][open_]))
        below, count = _below(keys, probes)
        after = np.searchsorted(below, wanted, side="right")  # the first probe with more below it
        for side, at in ((0, after - 1), (1, after)):
            at_ = np.clip(at, 0, len(probes) - 1)
            better = open_ & (at == at_) & ((probes[at_] > key[0]) if side == 0 else (probes[at_] < key[1]))
            key[side][better], size[side][better], n[side][better] = probes[at_][better], below[at_][better], count[at_][better]
    nearer = (size[1] - wanted < wanted - size[0]).astype(int)
    at = np.arange(parts - 1)
    return key[nearer, at], n[nearer, at]


def shard_documents(docs: DataFrame, shards: int = 40, tolerance: float = 0.001, overhead: int = 16) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``, in shards of nearly equal size.

    A document's size is the UTF-8 bytes of its text (none for a null one) and
    ``overhead``.  ``slot`` counts the rows of a shard from 0 without gaps, in
    the order of a hash of id and text.  Large shards are cut into pieces of
    about 256 MB, so none passes through a single task.  Equal rows lie in one
    shard; existing columns with these names are replaced; rows without id are
    kept; fewer documents than shards leave some shards empty.
    """
    key = F.xxhash64("doc_id", "text")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long")
    keys = stored(docs.select(key.alias("key"), size.alias("size")), "shard_keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = 1 + total // (shards * PIECE_BYTES)
    parts = shards * per_shard
    cuts, rows_below = splitters(keys, parts, tolerance)

    @F.pandas_udf("int")
    def piece(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, _ordered(key.to_numpy()), side="right"))

    others = [F.col(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    dealt = docs.select(F.struct(*others).alias("row"), key.alias("key"), size.alias("size")).withColumn("piece", piece("key"))
    # rows of the same shard in earlier pieces; a row per 256 MB of text
    before = [0, *rows_below.tolist()]
    starts = docs.sparkSession.createDataFrame(
        [(i, i // per_shard, before[i] - before[i // per_shard * per_shard]) for i in range(parts)], "piece int, shard int, first long"
    )
    order = Window.partitionBy("piece").orderBy("key", F.col("row.doc_id"), F.col("row.text"))
    placed = dealt.repartition(parts, "piece").withColumn("own", F.row_number().over(order) - 1)
    return placed.join(F.broadcast(starts), "piece").select(
        "row.*", "size", "shard", (F.col("first") + F.col("own")).alias("slot")
    )
