"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where tokens of both end, a group of
tokens on one side stands for one on the other; where their bytes overlap, two
tokens are linked.  How many documents link a pair of ids is counted in dense
vectors, indexed by a minimal perfect hash of all distinct pairs and summed in
a tree.  A second pass aligns every document again and looks its links up.

The tables that every task holds grow with the distinct pairs of ids whose
bytes can overlap, at about 13 bytes each.  The vocabularies bound them,
however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.components import stored
from voltaic.llm.hashing import mix, text_blocks
from voltaic.llm.tokens import BlockTokenizer, WordPieceTokenizer

BLOCK_TOKENS = 1 << 17
PAIRS_HELD = 1 << 22
CHUNK = 1 << 16
FAN_IN = 16


class PerfectHash:
    """Numbers distinct keys from 0 without gaps, in about five bits a key.

    Every level keeps the keys that are alone at their place and hands the
    others on.  A key that was not in the set may get any number, or -1.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        while len(keys):
            words = 1 + 2 * len(keys) // 64
            place = self._place(keys, len(self.levels), words)
            alone = np.bincount(place, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, self.size + np.cumsum(counts) - counts))
            self.size += int(counts.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(64 * words)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            place = self._place(keys[open_], level, len(bits))
            word, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[here]] = (before[place >> 6] + np.bitwise_count(lower))[here]
            open_ = open_[~here]
        return found


class PairCounts:
    """Documents that link each pair, and whether that is the most of its first id."""

    def __init__(self, keys: np.ndarray, numbers: PerfectHash, counts: np.ndarray, second_ids: int) -> None:
        self.numbers, self.counts = numbers, counts
        self.keys = np.empty_like(keys)
        self.keys[numbers(keys)] = keys
        first = self.keys // second_ids
        best = np.zeros(int(first.max()) + 1 if len(first) else 0, np.int64)
        np.maximum.at(best, first, counts)
        self.best = counts == best[first]

    def __call__(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.numbers(pairs)
        known = at >= 0
        known[known] = self.keys[at[known]] == pairs[known]
        return np.where(known, self.counts[at], 0), known & self.best[at]


class Aligned:
    """Tokens of both sides of several documents, with their groups and links."""

    def __init__(self, rows: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray], kinds: tuple[type, type]) -> None:
        ids, self.counts = [], []
        for name, kind in zip(("a", "b"), kinds):
            parts = rows.column(name).to_pylist()
            ids.append(np.frombuffer(b"".join(parts), kind).astype(np.int64))
            self.counts.append(np.array([len(p) for p in parts], np.int64) // np.dtype(kind).itemsize)
        self.a, self.b = ids
        ends_a, ends_b = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        mark = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.uint8)
        mark[ends_a] = 1
        mark[ends_b] |= 2
        # every stretch between two ends lies in one token of each side: a link
        ends = np.flatnonzero(mark)
        ends_a_here, ends_b_here = mark[ends] & 1 > 0, mark[ends] & 2 > 0
        self.both = ends_a_here & ends_b_here
        self.of_a, self.of_b = (np.cumsum(e) - e for e in (ends_a_here, ends_b_here))
        closed = np.cumsum(self.both) - self.both
        self.group_a, self.group_b = closed[ends_a_here], closed[ends_b_here]
        self.last_a, self.last_b = self.both[ends_a_here], self.both[ends_b_here]
        # links before each document
        tokens = np.concatenate(([0], np.cumsum(self.counts[0])))
        doc_ends = np.concatenate(([0], ends_a))[tokens]
        self.links = np.searchsorted(ends, doc_ends, side="right")

    def pairs(self, second_ids: int) -> np.ndarray:
        """Both ids of every link as one number."""
        return self.a[self.of_a] * second_ids + self.b[self.of_b]

    def per_doc(self, values: np.ndarray) -> np.ndarray:
        """Sums over the links of each document."""
        total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return total[self.links[1:]] - total[self.links[:-1]]

    def texts(self, labels: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """Every document's groups, as ``a1,a2|b1;a3|b2,b3``."""
        a_closed, b_closed = self.of_a[self.both] + 1, np.concatenate(([0], self.of_b[self.both] + 1))
        out = np.empty(len(self.a) + len(self.b), object)
        out[np.arange(len(self.a)) + b_closed[self.group_a]] = labels[0][self.last_a.astype(int), self.a]
        out[np.arange(len(self.b)) + a_closed[self.group_b]] = labels[1][self.last_b.astype(int), self.b]
        cuts = np.concatenate(([0], np.cumsum(self.counts[0] + self.counts[1]))).tolist()
        return ["".join(out[a:b].tolist())[:-1] for a, b in zip(cuts[:-1], cuts[1:])]


def _slices(batches: Iterator[pa.RecordBatch], item: int) -> Iterator[pa.RecordBatch]:
    """Runs of whole documents with about BLOCK_TOKENS tokens on the first side."""
    for batch in batches:
        sizes = np.array([len(x) for x in batch.column("a").to_pylist()], np.int64) // item
        block = np.cumsum(sizes) // BLOCK_TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                yield batch.slice(a, b - a)


def encode_both(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """``doc_id, a, b``: every text's ids by both tokenizers, as packed numbers.

    Both read the text after a space.  They are empty for a null or empty text
    and for one that a tokenizer does not give back byte for byte.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = BlockTokenizer(byte_tokenizer), WordPieceTokenizer(piece_tokenizer)
        first.special = []  # their strings in a text are plain text
        kinds = [np.min_scalar_type(len(t.token_sizes) - 1) for t in (first, second)]
        for ids, data, offsets in text_blocks(batches, "doc_id", "text"):
            (a, a_cuts), (b, b_cuts) = first(data, offsets), second(data, offsets)
            changed = np.diff(np.concatenate(([0], np.cumsum(b == second.changed)))[b_cuts]) > 0
            columns = []
            for tokens, cuts, kind in ((a, a_cuts, kinds[0]), (b, b_cuts, kinds[1])):
                tokens, cuts = tokens.astype(kind), cuts.tolist()
                columns.append([b"" if c else tokens[x:y].tobytes() for x, y, c in zip(cuts[:-1], cuts[1:], changed.tolist())])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *[pa.array(c, pa.binary()) for c in columns]], ["doc_id", "a", "b"])

    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), F.col("text")))
    return docs.where("doc_id is not null").select("doc_id", spaced.alias("text")).mapInArrow(encode, "doc_id long, a binary, b binary")


def _summed(vectors: DataFrame) -> DataFrame:
    """Vectors of the same chunk added up, ``FAN_IN`` of them at a time."""

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, np.int64) for v in group.vector)
        return pd.DataFrame({"chunk": group.chunk[:1], "part": group.part[:1] // FAN_IN, "vector": [total.tobytes()]})

    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while True:
        vectors = vectors.groupBy("chunk", F.expr(f"part div {FAN_IN}")).applyInPandas(add, "chunk long, part long, vector binary")
        parts = -(-parts // FAN_IN)
        if parts == 1:
            return vectors


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How both tokenizers' ids go together in every text of ``docs(doc_id, text)``.

    ``byte_tokenizer`` (A) is a byte-level ``tokenizers`` file, ``piece_tokenizer``
    (B) a ``sentencepiece`` model; every executor must reach both.  Returns
    ``doc_id``, the numbers of tokens ``n_a, n_b``, ``groups`` (tokens between
    common ends) as text and ``n_groups``, ``n_links`` (pairs of tokens with
    common bytes), ``n_best`` (links that more documents share than any other
    of their A id, ties included) and ``count_sum`` (documents that share a
    link, over all links).  Texts without tokens, see :func:`encode_both`, have
    zeros.  Rows without ``doc_id`` are left out; repeated rows count each time.
    """
    readers = BlockTokenizer(byte_tokenizer), WordPieceTokenizer(piece_tokenizer)
    sizes = tuple(t.token_sizes for t in readers)
    kinds = tuple(np.min_scalar_type(len(s) - 1) for s in sizes)
    second_ids, item = len(sizes[1]), np.dtype(kinds[0]).itemsize
    encoded = stored(encode_both(docs, byte_tokenizer, piece_tokenizer), "token_ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct pairs of a task, and its documents that link them."""
        pairs, counts = [], []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            unique, at = np.unique(np.concatenate(pairs), return_inverse=True)
            return unique, np.bincount(at, np.concatenate(counts), len(unique)).astype(np.int64)

        held = 0
        for rows in _slices(batches, item):
            aligned = Aligned(rows, sizes, kinds)
            doc = np.repeat(np.arange(len(rows)), np.diff(aligned.links))
            every = len(sizes[0]) * second_ids
            once = np.unique(doc * every + aligned.pairs(second_ids)) % every
            for out, x in zip((pairs, counts), np.unique(once, return_counts=True)):
                out.append(x)
            held += len(pairs[-1])
            if held > PAIRS_HELD:
                pairs[:], counts[:] = ([x] for x in merged())
                held = len(pairs[0]) // 2
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["pair", "docs"])

    linked = stored(encoded.mapInArrow(count, "pair long, docs long"), "linked_pairs")
    keys = linked.select("pair").distinct().toPandas().pair.to_numpy(np.int64)
    numbers = PerfectHash(keys)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-numbers.size // CHUNK) * CHUNK, np.int64)
        for batch in batches:
            np.add.at(total, numbers(np.asarray(batch.column("pair"))), np.asarray(batch.column("docs")))
        part = TaskContext.get().partitionId()
        for chunk, vector in enumerate(total.reshape(-1, CHUNK)):
            if vector.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk], pa.int64()), pa.array([part], pa.int64()), pa.array([vector.tobytes()], pa.binary())], ["chunk", "part", "vector"]
                )

    counts = np.zeros((-(-numbers.size // CHUNK), CHUNK), np.int64)
    for row in _summed(stored(linked.mapInArrow(vectors, "chunk long, part long, vector binary"), "pair_counts")).toLocalIterator():
        counts[row.chunk] = np.frombuffer(row.vector, np.int64)
    table = PairCounts(keys, numbers, counts.reshape(-1)[: numbers.size], second_ids)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # an id as text, followed by what stands after it within and at the end of a group
        labels = tuple(
            np.array([[f"{i}{mark}" for i in range(len(s))] for mark in marks], object) for s, marks in zip(sizes, (",|", ",;"))
        )
        for rows in _slices(batches, item):
            aligned = Aligned(rows, sizes, kinds)
            documents, best = table(aligned.pairs(second_ids))
            numbers_ = [
                *aligned.counts, aligned.per_doc(aligned.both), np.diff(aligned.links), aligned.per_doc(best), aligned.per_doc(documents)
            ]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *[pa.array(x, pa.int64()) for x in numbers_], pa.array(aligned.texts(labels), pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    return encoded.mapInArrow(
        report, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
