"""Text quality by the votes of the most similar labelled texts.

A text's vector is its byte trigrams, weighted by frequency and rarity and
reduced to latent dimensions by a singular value decomposition.  The vectors
of a bounded sample of labelled texts are broadcast; every text takes exact
cosines with all of them, block by block, and its nearest neighbours vote with
their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.hashing import mix, text_blocks

BUCKETS = 4096
_MARKS = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))


@dataclass
class QualityModel:
    rarity: np.ndarray  # weight of each trigram bucket
    basis: np.ndarray  # buckets x latent dimensions
    vectors: np.ndarray  # labelled texts x latent dimensions, unit length
    labels: np.ndarray
    neighbours: int


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts x buckets, counts of hashed byte trigrams."""
    out = np.zeros((len(offsets) - 1, BUCKETS), np.float32)
    if len(data) > 2:
        v = _MARKS[data]
        ids = ((v[:-2] * np.uint64(0x9E3779B1) + v[1:-1]) * np.uint64(0x85EBCA77) + v[2:]) >> np.uint64(52)
        ids = ids.astype(np.int64)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            if b - a > 2:
                out[i] = np.bincount(ids[a : b - 2], minlength=BUCKETS)
    return out


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_quality(
    docs: DataFrame, labels: DataFrame, most_texts: int = 6000, dimensions: int = 64, neighbours: int = 25
) -> QualityModel:
    """Fit on at most ``most_texts`` rows of ``labels(doc_id, quality)``, chosen by hash.

    Rows with a null in either column, or without a text in ``docs``, are not used.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_texts)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for quality, data, offsets in text_blocks(batches, "quality", "text"):
            counts = np.minimum(trigram_counts(data, offsets), 60000).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [pa.array(quality, pa.int64()), pa.array([row.tobytes() for row in counts], pa.binary())], ["quality", "counts"]
            )

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(
        F.col("quality").cast("long").alias("quality"), "text"
    ).mapInArrow(count, "quality long, counts binary").toArrow()
    votes = rows.column("quality").to_numpy().astype(np.float32)
    if not len(votes):
        return QualityModel(np.ones(BUCKETS, np.float32), np.zeros((BUCKETS, 1), np.float32), np.zeros((0, 1), np.float32), votes, neighbours)
    # block by block, so that only one full matrix is held besides the packed counts
    packed = rows.column("counts").chunks
    del rows
    blocks = lambda: (np.frombuffer(b"".join(c[i : i + 256].to_pylist()), np.float16).reshape(-1, BUCKETS) for c in packed for i in range(0, len(c), 256))
    held = sum((block > 0).sum(axis=0) for block in blocks())
    rarity = np.log((1 + len(votes)) / (1 + held)).astype(np.float32) + 1
    x = np.empty((len(votes), BUCKETS), np.float32)
    at = 0
    for block in blocks():
        x[at : at + len(block)] = _weighted(block.astype(np.float32), rarity)
        at += len(block)
    del packed
    # randomised range finder, then the exact decomposition of the small product
    width = min(dimensions + 16, *x.shape)
    q = np.random.default_rng(7).standard_normal((x.shape[1], width)).astype(np.float32)
    for _ in range(4):
        q, _ = np.linalg.qr(x.T @ (x @ q))
    _, _, v = np.linalg.svd(x @ q, full_matrices=False)
    basis = (q @ v.T)[:, :dimensions].astype(np.float32)
    return QualityModel(rarity, basis, _unit(x @ basis), votes, neighbours)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)``: the share of votes for label 1 among the nearest labelled texts.

    A text without trigrams is equally far from all and takes the share of all
    labelled texts; without any of those, every score is 1.  Rows without
    ``doc_id`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k = min(m.neighbours, len(m.labels))
        for ids, data, offsets in text_blocks(batches, "doc_id", "text"):
            for a in range(0, len(ids), 512):
                cut = offsets[a : a + 513]
                if not k:
                    scores = np.ones(len(cut) - 1)
                else:
                    counts = trigram_counts(data[cut[0] : cut[-1]], cut - cut[0])
                    near = _unit(_weighted(counts, m.rarity) @ m.basis) @ m.vectors.T
                    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
                    weight = np.maximum(np.take_along_axis(near, top, 1), 0).astype(np.float64) ** 4 + 1e-12
                    scores = (weight * m.labels[top]).sum(axis=1) / weight.sum(axis=1)
                    scores[counts.sum(axis=1) == 0] = m.labels.mean()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a : a + 512], pa.int64()), pa.array(np.clip(scores, 0, 1), pa.float64())], ["doc_id", "score"]
                )

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(score, "doc_id long, score double")
