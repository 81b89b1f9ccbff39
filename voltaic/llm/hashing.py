"""Word and shingle hashes of whole Arrow batches, computed on their bytes.

Words are runs of bytes outside space and ``\\t \\n \\v \\f \\r``; A-Z count as a-z.
A word's hash is a polynomial over its bytes modulo 2**64, taken for all words
of a block from one running sum, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
WHITE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def byte_values(fold_case: bool = True) -> np.ndarray:
    codes = np.arange(256)
    if fold_case:
        codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    return mix(codes.astype(_U) + _U(0x9E3779B97F4A7C15))


class Polynomial:
    """Hashes of many slices of one array from a single running sum."""

    base = 0x5851F42D4C957F2D

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def _grow(self, n: int) -> None:
        if len(self.up) <= n:
            size = n + n // 8 + 1
            steps = np.full(size, self.base, _U)
            back = np.full(size, pow(self.base, -1, 1 << 64), _U)
            steps[0] = back[0] = 1
            self.up, self.down = np.multiply.accumulate(steps), np.multiply.accumulate(back)

    def _total(self, values: np.ndarray) -> np.ndarray:
        self._grow(len(values))
        total = np.zeros(len(values) + 1, _U)
        np.cumsum(values * self.up[: len(values)], out=total[1:])
        return total

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = self._total(values)
        return mix((total[ends] - total[starts]) * self.down[starts] + (ends - starts).astype(_U))

    def windows(self, values: np.ndarray, width: int) -> np.ndarray:
        """Hashes of the slices of ``width`` values from every position on."""
        total = self._total(values)
        found = total[width:] - total[:-width]
        found *= self.down[: len(found)]
        found += _U(width)
        return mix(found)


slice_hashes = Polynomial()  # one per process, as its powers take some memory
_VALUES = byte_values()


def text_blocks(
    batches: Iterable[pa.RecordBatch], id_column: str, text_column: str, size: int = BLOCK_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and byte offsets of runs of whole texts, about ``size`` bytes each.

    A null text is an empty one.  A text above ``size`` is a block of its own.
    """
    for batch in batches:
        ids = np.asarray(batch.column(id_column).to_pylist() if batch.column(id_column).null_count else batch.column(id_column))
        texts = batch.column(text_column).cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            continue
        buffers = texts.buffers()
        offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
            yield ids[first:last], data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words before each text."""
    inside = ~WHITE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[firsts] = inside[firsts]
    shuts = inside.copy()
    shuts[:-1] &= ~inside[1:]
    shuts[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = inside[offsets[1:][offsets[:-1] < offsets[1:]] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(shuts) + 1
    return slice_hashes(_VALUES[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and their offsets.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    hashes, at = word_hashes(data, offsets)
    run = np.zeros(max(0, len(hashes) - words + 1), _U)
    for k in range(words):
        run = run * _U(Polynomial.base) + hashes[k : k + len(run)]
    run = mix(run)
    parts, sizes = [], np.zeros(len(offsets), np.int64)
    for i in range(len(offsets) - 1):
        a, b = int(at[i]), int(at[i + 1])
        if b - a >= words:
            own = np.sort(run[a : b - words + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            whole = 0
            for h in hashes[a:b].tolist():
                whole = (whole * Polynomial.base + h + 1) % (1 << 64)
            own = mix(np.array([whole], _U))
        else:
            continue
        parts.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(parts) if parts else np.zeros(0, _U), np.cumsum(sizes)
