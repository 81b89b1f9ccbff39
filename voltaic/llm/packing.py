"""Packing token ids into fixed windows by the sum-of-squares rule.

Full windows are cut off a document as they come.  What is left of it goes
into the open window whose new fill level keeps the sum of squared numbers of
open windows per level smallest.  When a task ends, or holds very many open
windows, the emptiest of them are cut up to fill the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from voltaic.llm.hashing import text_blocks
from voltaic.llm.tokens import BlockTokenizer

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
MOST_OPEN = 4096
BATCH_PIECES = 2048

Piece = tuple[int, int, int, np.ndarray]  # document, start in it, its tokens in all, these tokens


class Packer:
    """Online packing of one task's documents; ``closed`` collects finished windows."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.levels = np.zeros(width + 1, np.int64)  # open windows by fill level
        self.open: list[list[list[Piece]]] = [[] for _ in range(width)]
        self.closed: list[list[Piece]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        whole = len(ids) // self.width * self.width
        for a in range(0, whole, self.width):
            self.closed.append([(doc_id, a, len(ids), ids[a : a + self.width])])
        if whole < len(ids):
            self._place((doc_id, whole, len(ids), ids[whole:].copy()))

    def _place(self, piece: Piece) -> None:
        size = len(piece[3])
        used = np.flatnonzero(self.levels[: self.width - size + 1])
        # change of the sum of squares: the old level loses a window, the new one gains it
        change = 1 - 2 * self.levels[used] + np.where(used + size < self.width, 2 * self.levels[used + size] + 1, 0)
        best = len(used) - 1 - int(np.argmin(change[::-1])) if len(used) else -1
        if best >= 0 and change[best] <= 2 * self.levels[size] + 1:
            level = int(used[best])
            window = self.open[level].pop()
            self.levels[level] -= 1
        else:
            level, window = 0, []
        window.append(piece)
        if level + size == self.width:
            self.closed.append(window)
            return
        self.open[level + size].append(window)
        self.levels[level + size] += 1
        if self.levels.sum() > MOST_OPEN:
            self.merge()

    def merge(self) -> None:
        """Close all open windows but one, filled up with pieces of the emptiest."""
        windows = [(level, w) for level in range(self.width - 1, 0, -1) for w in self.open[level]]
        self.levels[:] = 0
        self.open = [[] for _ in range(self.width)]
        front, back = 0, len(windows) - 1
        spare: list[Piece] = []
        while front <= back or spare:
            if front <= back:
                level, window = windows[front]
                front += 1
            else:
                level, window = 0, []
            while level < self.width and (spare or front <= back):
                if not spare:
                    spare = windows[back][1]
                    back -= 1
                doc_id, start, total, ids = spare.pop()
                gap = self.width - level
                if len(ids) > gap:
                    spare.append((doc_id, start + gap, total, ids[gap:]))
                    ids = ids[:gap]
                window.append((doc_id, start, total, ids))
                level += len(ids)
            if level == self.width:
                self.closed.append(window)
            else:
                self.open[level].append(window)
                self.levels[level] += 1

    def finish(self) -> None:
        """Merge, and cut the last window at powers of two, which need no padding."""
        self.merge()
        rest = [piece for windows in self.open for window in windows for piece in window]
        left = sum(len(p[3]) for p in rest)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            window = []
            while room:
                doc_id, start, total, ids = rest.pop()
                if len(ids) > room:
                    rest.append((doc_id, start + room, total, ids[room:]))
                    ids = ids[:room]
                window.append((doc_id, start, total, ids))
                room -= len(ids)
            self.closed.append(window)


def pack_documents(docs: DataFrame, tokenizer: str, width: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack every text of ``docs(doc_id, text)`` into sequences of at most ``width`` tokens.

    ``tokenizer`` is a tokenizer file that every executor can open.  Each
    document is its ids and then ``end_id``; a null text is an empty one.
    Returns one row per piece: ``doc_id, start`` (ids before it in its
    document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``tokens`` as little-endian unsigned 32-bit ids.  Sequences
    are full, but for a few per task with a power of two of tokens.  Rows
    without ``doc_id`` are left out; repeated ids are packed each time.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = BlockTokenizer(tokenizer), Packer(width)
        sequence = TaskContext.get().partitionId() << 40

        def rows() -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in packer.closed:
                offset = 0
                for doc_id, start, total, ids in window:
                    out.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
            packer.closed = []
            columns = list(zip(*out)) or [()] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if i == 6 else pa.int64()) for i, c in enumerate(columns)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"],
            )

        end = np.array([end_id], np.uint32)
        for doc_ids, data, offsets in text_blocks(batches, "doc_id", "text"):
            ids, cuts = encode(data, offsets)
            for i, doc_id in enumerate(doc_ids.tolist()):
                packer.add(doc_id, np.concatenate((ids[cuts[i] : cuts[i + 1]], end)))
                if len(packer.closed) >= BATCH_PIECES:
                    yield rows()
        packer.finish()
        yield rows()

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(pack, SCHEMA)
