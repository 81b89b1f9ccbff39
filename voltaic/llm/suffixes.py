"""Order of suffixes by two-stage sorting, in array operations."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number that sorts like them."""
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        padded = (padded[:-step] << np.uint64(8 * step)) | padded[step:]
    return padded[: len(text)]


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    after = np.append(text[ends[:-1] + 1] > text[ends[:-1]], False)
    return np.repeat(after, np.diff(ends, prepend=-1))


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes' first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted directly.  The
    others follow from a scan over the buckets of first bytes, from the lowest:
    the suffix before a placed one takes the next free place of its bucket.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    words = np.concatenate((_words(text), np.zeros(depth + 8, np.uint64)))
    direct = np.flatnonzero(_smaller_than_next(text))
    direct = direct[np.argsort(words[direct], kind="stable")]
    key = words[direct]
    group = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
    for start in range(8, depth, 8):
        tied = np.zeros(len(direct), bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        # groups that agree in these bytes, as long repeats do, need no sorting
        key, own = words[direct[at] + start], group[at]
        uneven = np.zeros(group[-1] + 1, bool)
        uneven[own[1:][(key[1:] != key[:-1]) & (own[1:] == own[:-1])]] = True
        at, key = at[uneven[own]], key[uneven[own]]
        order = np.lexsort((key, group[at]))
        direct[at], key = direct[at][order], key[order]
        new = np.zeros(len(direct), np.int64)
        new[at[1:]] = (key[1:] != key[:-1]) & (group[at[1:]] == group[at[:-1]])
        group = group + np.cumsum(new)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))  # the end of the text comes before all else
    out = []
    for byte in range(256):
        front = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        placed = [front]
        while len(front):  # runs of one byte lead back into their own bucket
            front = front[front > 0] - 1
            front = front[text[front] == byte]
            placed.append(front)
        bucket = np.concatenate([*placed, direct[bounds[byte] : bounds[byte + 1]]])
        waiting[byte] = []
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        cuts = np.searchsorted(np.sort(first), np.arange(257))
        for later in np.unique(first).tolist():
            waiting[later].append(before[cuts[later] : cuts[later + 1]])
    return np.concatenate(out)


def same_prefix(text: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """Whether each position's common prefix with the one before it reaches ``length`` bytes."""
    words = np.concatenate((_words(text), np.zeros(8, np.uint64)))
    alive = np.arange(1, len(positions))
    for start in [*range(0, length - 7, 8), length - 8]:
        alive = alive[words[positions[alive] + start] == words[positions[alive - 1] + start]]
    same = np.zeros(len(positions), bool)
    same[alive] = True
    return same
