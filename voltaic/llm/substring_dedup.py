"""Exact repeated substrings over all documents, by suffix order.

Every string of the asked length has an anchor: its byte 24-gram of least
hash.  Equal strings have equal anchors at equal places, so only the
surroundings of anchors that occur twice can hold repeats.  These fragments
are dealt out by anchor, equal ones are entered once, and each task sorts the
suffixes of its fragments.  Neighbours whose common prefix reaches the length
are repeats; the one that starts earliest stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.hashing import byte_values, mix, slice_hashes, text_blocks
from voltaic.llm.suffixes import same_prefix, sort_suffixes

GRAM = 24
PART_BYTES = 1 << 22
BLOCK = 1 << 19
_LOW = np.uint64((1 << 20) - 1)
_LOW_RANGE = np.arange(1 << 20, dtype=np.uint64)
_BYTES = byte_values(fold_case=False)


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the least hash among every ``width`` neighbours, the first of equal ones."""
    found = [np.zeros(0, np.int64)]
    step = len(_LOW_RANGE) - width
    for a in range(0, len(hashes) - width + 1, step):
        part = hashes[a : a + step + width - 1]
        # the low bits tell the place, so equal hashes rank by it
        least = (part & ~_LOW) | _LOW_RANGE[: len(part)]
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[: span - width], least[width - span :])
        found.append((least & _LOW).astype(np.int64) + a)
    return np.concatenate(found)


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a block's strings: hash, text, place, first start and number of starts."""
    width = length - GRAM + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none, none
    hashes = slice_hashes.windows(_BYTES[data], GRAM)
    least = _least_places(hashes, width)
    # starts with one anchor follow each other, up to the last string of a text
    new = np.ones(len(least), bool)
    np.not_equal(least[1:], least[:-1], out=new[1:])
    new[offsets[offsets < len(least)]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(np.append(first[1:], len(least)), offsets[text + 1] - length + 1)
    first, text, last = (x[first < last] for x in (first, text, last))
    place = least[first]
    return hashes[place], text, place, first, last - first


def _by(home: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The parts in ``home``, and every column cut by them; parts without rows cost nothing."""
    order = np.argsort(home, kind="stable")
    used, first = np.unique(home[order], return_index=True)
    cuts = [*first.tolist(), len(home)]
    return used, [[c[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for c in (c[order] for c in columns)]


def _part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (mix(hashes) % np.uint64(parts)).astype(np.int64)


def _batch(parts: np.ndarray, columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), *[pa.array(c, pa.binary()) for c in columns]], ["part", *names])


def _join(group: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(group[column]), kind)


def _merged(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of each document, joined where they touch."""
    if not len(ids):
        return ids, starts, ends
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    _, rank = np.unique(ids, return_inverse=True)
    shift = rank * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + shift)
    opens = np.ones(len(ids), bool)
    opens[1:] = starts[1:] + shift[1:] > reach[:-1]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], starts[first], reach[last] - shift[last]


def _repeats(parts: int, length: int):
    def repeats(group: pd.DataFrame) -> pd.DataFrame:
        """Repeated byte ranges among the fragments of one part, dealt by document."""
        group = group.drop(columns="part").map(zlib.decompress)
        text, sizes = _join(group, "bytes", np.uint8), _join(group, "sizes", np.int64)
        ids, places = _join(group, "ids", np.int64), _join(group, "places", np.int64)
        counts = [len(s) // 8 for s in group.sizes]
        shift = np.repeat(np.cumsum([0, *counts[:-1]]), [len(o) // 8 for o in group.of])
        of = _join(group, "of", np.int64) + shift
        ends = np.cumsum(sizes)
        # equal fragments of several tasks become one
        digests = slice_hashes(_BYTES[text], ends - sizes, ends)
        _, keep, same = np.unique(digests, return_index=True, return_inverse=True)
        of = same[of]
        order = np.lexsort((places, ids, of))
        of, ids, places = of[order], ids[order], places[order]
        # a repeated row is no other place
        other = np.ones(len(of), bool)
        other[1:] = (of[1:] != of[:-1]) | (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])
        of, ids, places = of[other], ids[other], places[other]
        first = np.searchsorted(of, np.arange(len(keep)))
        sizes = sizes[keep]
        text = np.concatenate([text[a:b] for a, b in zip((ends[keep] - sizes).tolist(), ends[keep].tolist())] or [text])
        begins = np.cumsum(sizes) - sizes
        suffixes = sort_suffixes(text, length)
        fragment = np.repeat(np.arange(len(keep)), sizes)
        offset = np.arange(len(text)) - begins[fragment]
        suffixes = suffixes[offset[suffixes] + length <= sizes[fragment[suffixes]]]
        run = np.cumsum(~same_prefix(text, suffixes, length))
        # every string but its earliest one, by document and position, is a repeat
        _, rank = np.unique(ids[first], return_inverse=True)
        own = fragment[suffixes]
        key = (rank[own] << 32) + places[first[own]] + offset[suffixes]
        opens = np.flatnonzero(np.diff(run, prepend=-1))
        least = np.minimum.reduceat(key, opens) if len(opens) else key
        late = np.zeros(len(text) + 1, bool)
        late[suffixes[key > np.repeat(least, np.diff(opens, append=len(key)))]] = True
        # a fragment's last bytes start no string, so ranges stay within fragments
        begin, end = np.flatnonzero(np.diff(late, prepend=False)).reshape(-1, 2).T
        own = fragment[begin]
        doc, start = ids[first[own]], places[first[own]] + offset[begin]
        # all later places of a fragment are repeats as a whole
        more = np.ones(len(of), bool)
        more[first] = False
        ids, starts, ends = _merged(
            np.concatenate((doc, ids[more])), np.concatenate((start, places[more])),
            np.concatenate((start + end - begin + length - 1, places[more] + sizes[of[more]])),
        )
        used, columns = _by(_part(ids.astype(np.uint64), parts), ids, starts, ends)
        return pd.DataFrame(dict(zip(["ids", "starts", "ends"], columns))).assign(part=used)

    return repeats


def repeated_ranges(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, starts, ends`` of documents with repeated bytes: maximal ranges, in UTF-8 bytes.

    A byte is repeated if a string of ``length`` bytes over it also starts
    earlier, in a smaller ``doc_id`` or before it in the same document.
    Strings never cross documents.  Rows without ``doc_id`` are left out, and a
    repeated row is the same document; different texts must not share an id.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} bytes or more")
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, held = [], 0
        for ids, data, offsets in text_blocks(batches, "doc_id", "text", BLOCK):
            hashes, text, place, _, _ = _anchors(data, offsets, length)
            kept.append((hashes, ids[text], (place - offsets[text]).astype(np.int32)))
            held += len(hashes)
            if held > 1 << 19:
                hashes, owner, place = map(np.concatenate, zip(*kept))
                yield _batch(*_by(_part(hashes, parts), hashes, owner, place), ["hashes", "ids", "places"])
                kept, held = [], 0
        if kept:
            hashes, owner, place = map(np.concatenate, zip(*kept))
            yield _batch(*_by(_part(hashes, parts), hashes, owner, place), ["hashes", "ids", "places"])

    def twice(group: pd.DataFrame) -> pd.DataFrame:
        """Anchors that occur more than once, dealt by document."""
        hashes, ids, places = _join(group, "hashes", np.uint64), _join(group, "ids", np.int64), _join(group, "places", np.int32)
        order = np.argsort(hashes)
        ranked = hashes[order]
        again = np.zeros(len(order), bool)
        again[1:] = ranked[1:] == ranked[:-1]
        again[:-1] |= again[1:]
        ids, places = ids[order[again]], places[order[again]]
        used, columns = _by(_part(ids.astype(np.uint64), parts), ids, places)
        return pd.DataFrame(dict(zip(["ids", "places"], columns))).assign(part=used)

    def per_doc(group: pd.DataFrame) -> pd.DataFrame:
        ids, places = _join(group, "ids", np.int64), _join(group, "places", np.int32)
        order = np.lexsort((places, ids))
        unique, first = np.unique(ids[order], return_index=True)
        return pd.DataFrame({"doc_id": unique, "anchors": [x.tobytes() for x in np.split(places[order], first[1:])] if len(unique) else []})

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bytes", "sizes", "of", "ids", "places"]
        for batch in batches:
            chosen = batch.column("anchors").to_pylist()
            seen = 0
            for ids, data, offsets in text_blocks([batch], "doc_id", "text", 8 * BLOCK):
                hashes, text, place, start, starts = _anchors(data, offsets, length)
                wanted = np.zeros(len(data) + 1, bool)
                for i in range(len(ids)):
                    wanted[offsets[i] + np.frombuffer(chosen[seen + i], np.int32)] = True
                seen += len(ids)
                hashes, text, start, starts = (x[wanted[place]] for x in (hashes, text, start, starts))
                ends = start + starts + length - 1
                # equal fragments of a block travel once, with all their places
                digests = slice_hashes(_BYTES[data], start, ends)
                _, first, of = np.unique(digests, return_index=True, return_inverse=True)
                home = _part(hashes, parts)
                order = np.lexsort((of, home))
                used, cuts = np.unique(home[order], return_index=True)
                rows = []
                for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)]):
                    own = order[a:b]
                    unique, local = np.unique(of[own], return_inverse=True)
                    sources = first[unique]
                    rows.append((
                        b"".join(data[x:y].tobytes() for x, y in zip(start[sources].tolist(), ends[sources].tolist())),
                        (ends - start)[sources].tobytes(), local.astype(np.int64).tobytes(),
                        ids[text[own]].tobytes(), (start - offsets[text])[own].tobytes(),
                    ))
                # fragments are most of what is shuffled, and compress well together
                if rows:
                    yield _batch(used, [[zlib.compress(x, 4) for x in column] for column in zip(*rows)], names)

    def ranges(group: pd.DataFrame) -> pd.DataFrame:
        ids, starts, ends = _merged(*(_join(group, c, np.int64) for c in ("ids", "starts", "ends")))
        unique, first = np.unique(ids, return_index=True)
        split = lambda x: np.split(x, first[1:]) if len(unique) else []
        return pd.DataFrame({"doc_id": unique, "starts": split(starts), "ends": split(ends)})

    found = docs.mapInArrow(anchors, "part long, hashes binary, ids binary, places binary")
    found = found.groupBy("part").applyInPandas(twice, "part long, ids binary, places binary")
    found = found.groupBy("part").applyInPandas(per_doc, "doc_id long, anchors binary")
    cut = docs.join(found, "doc_id").mapInArrow(
        fragments, "part long, bytes binary, sizes binary, of binary, ids binary, places binary"
    )
    found = cut.groupBy("part").applyInPandas(_repeats(parts, length), "part long, ids binary, starts binary, ends binary")
    return found.groupBy("part").applyInPandas(ranges, "doc_id long, starts array<long>, ends array<long>")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, starts, ends, kept`` of every document; ``kept`` holds the bytes outside all ranges.

    ``kept`` is binary, as a range may end within a character.  A null text is
    an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            kept = []
            for text, starts, ends in zip(texts, batch.column("starts").to_pylist(), batch.column("ends").to_pylist()):
                kept.append(b"".join(text[a:b] for a, b in zip([0, *(ends or [])], [*(starts or []), len(text)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), batch.column("starts"), batch.column("ends"), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "starts", "ends", "kept"],
            )

    joined = docs.select("doc_id", "text").where("doc_id is not null").join(repeated_ranges(docs, length), "doc_id", "left")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary")
