"""Near-duplicate texts: an exact Jaccard join of word-shingle sets.

1. Every text becomes its set of shingle hashes.  The hashes are dealt to
   tasks by value, packed as six bytes each, and come back with the number of
   texts that hold them.  Only shingles held by two texts or more matter for
   an intersection, so only they return.
2. A text's shared shingles, as numbers that sort by rarity first, give its
   prefix: two sets as alike as asked have one of it in common.  Shingles of
   one text alone are the rarest, so most texts have no prefix left.
3. Pairs that meet at a prefix shingle pass a length filter, a positional
   filter and a suffix filter (Hamming distance by fixed pivots) and are
   verified once, on whole sets.  Where very many texts meet at a shingle, they
   are put into blocks by set size, and blocks within the length filter are
   compared as products of incidence matrices, which return a spanning forest
   of the links rather than all pairs.

Texts with equal sets are joined as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.components import connected_components, stored
from voltaic.llm.hashing import mix, shingle_sets, text_blocks

PART_BYTES = 1 << 24  # text per task that counts shingles
FLUSH_SHINGLES = 1 << 21
HOT_TEXTS = 48  # texts at one prefix shingle that are still joined pair by pair
BLOCK_TEXTS = 512
PIVOTS = 16


def _packed(hashes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :6])


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.reshape(-1).view(np.uint64)


def _deal(ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Shingles by the part that counts them; each text's set size goes to one part."""
    home = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    order = np.argsort(home.astype(np.uint16) if parts <= 1 << 16 else home, kind="stable")
    owner = np.repeat(np.arange(len(ids)), sizes)[order]
    hashes = hashes[order]
    cuts = np.searchsorted(home[order], np.arange(parts + 1).astype(np.uint64))
    rows = []
    for part in range(parts):
        a, b = cuts[part], cuts[part + 1]
        texts, counts = np.unique(owner[a:b], return_counts=True)
        own = np.arange(part, len(ids), parts)
        rows.append((
            part, ids[texts].tobytes(), counts.astype(np.int32).tobytes(), _packed(hashes[a:b]).tobytes(),
            ids[own].tobytes(), sizes[own].astype(np.int64).tobytes(),
        ))
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))],
        ["part", "texts", "counts", "hashes", "own", "sizes"],
    )


def _shared(parts: int):
    def shared(group: pd.DataFrame) -> pd.DataFrame:
        """Shingles of one part that two texts or more hold, with set sizes, dealt by text.

        A shingle is 15 bits of the number of texts above 48 bits of its hash.
        """
        ids = np.concatenate([
            np.repeat(np.frombuffer(t, np.int64), np.frombuffer(c, np.int32)) for t, c in zip(group.texts, group.counts)
        ])
        hashes = np.concatenate([_unpacked(h) for h in group.hashes])
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(1, len(ranked)), bool), ranked[1:] != ranked[:-1])))
        held = np.diff(np.append(first, len(ranked)))
        held = np.repeat(held, held)
        order, ranked, held = order[held > 1], ranked[held > 1], held[held > 1]
        shingles = (np.minimum(held, 32767).astype(np.int64) << 48) | ranked.astype(np.int64)
        own = np.frombuffer(b"".join(group.own), np.int64)
        sizes = np.frombuffer(b"".join(group.sizes), np.int64)
        columns = []
        for keys, values in ((ids[order], shingles), (own, sizes)):
            home = (mix(keys.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
            by_home = np.argsort(home, kind="stable")
            cuts = np.searchsorted(home[by_home], np.arange(parts + 1))
            for of in (keys[by_home], values[by_home]):
                columns.append([of[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])])
        return pd.DataFrame(dict(zip(["ids", "shingles", "own", "sizes"], columns))).assign(home=np.arange(parts))

    return shared


def _by_text(group: pd.DataFrame) -> pd.DataFrame:
    """One row per text of a home: its set size and its shared shingles in order."""
    ids, shingles, own, sizes = (np.frombuffer(b"".join(group[c]), np.int64) for c in ("ids", "shingles", "own", "sizes"))
    own, first = np.unique(own, return_index=True)
    order = np.lexsort((shingles, ids))
    ids, shingles = ids[order], shingles[order]
    new = np.ones(len(ids), bool)  # a row that is there twice counts once
    new[1:] = (ids[1:] != ids[:-1]) | (shingles[1:] != shingles[:-1])
    ids, shingles = ids[new], shingles[new]
    lists = np.split(shingles, np.searchsorted(ids, own[1:])) if len(own) else []
    return pd.DataFrame({"id": own, "n": sizes[first], "shingles": lists})


def shared_shingles(docs: DataFrame, words: int = 5) -> DataFrame:
    """``(id, n, shingles)`` of every text: its set size and the shingles others hold too, rarest first."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES

    def deal(batches):
        kept, held = [], 0
        for ids, data, offsets in text_blocks(batches, "doc_id", "text"):
            hashes, cuts = shingle_sets(data, offsets, words)
            kept.append((ids, np.diff(cuts), hashes))
            held += len(hashes)
            if held >= FLUSH_SHINGLES:
                yield from _deal(*map(np.concatenate, zip(*kept)), parts)
                kept, held = [], 0
        if kept:
            yield from _deal(*map(np.concatenate, zip(*kept)), parts)

    dealt = docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        deal, "part int, texts binary, counts binary, hashes binary, own binary, sizes binary"
    )
    found = dealt.groupBy("part").applyInPandas(
        _shared(parts), "home long, ids binary, shingles binary, own binary, sizes binary"
    )
    return found.groupBy("home").applyInPandas(_by_text, "id long, n long, shingles array<long>")


def _needed(a: str, b: str, percent: int) -> str:
    """Smallest intersection of sets of sizes a and b that reaches the similarity."""
    return f"(({percent} * ({a} + {b}) + {99 + percent}) div {100 + percent})"


def _block_links(percent: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        """A spanning forest of the links between two blocks of texts, by incidence products."""
        group = group.drop_duplicates("id")
        ids, n = group.id.to_numpy(), group.n.to_numpy()
        sizes = group.shingles.str.len().to_numpy()
        flat = np.concatenate(group.shingles.to_list())
        rows = np.repeat(np.arange(len(ids)), sizes)
        _, columns, held = np.unique(flat, return_inverse=True, return_counts=True)
        rows, columns = rows[held[columns] > 1], columns[held[columns] > 1]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        wide = 1 << 12
        _, columns = np.unique(columns, return_inverse=True)
        for start in range(0, int(columns.max(initial=-1)) + 1, wide):
            a, b = np.searchsorted(columns, (start, start + wide))
            part = np.zeros((len(ids), wide), np.float32)
            part[rows[a:b], columns[a:b] - start] = 1
            common += part @ part.T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (n[:, None] + n[None, :] - common)
        root = np.arange(len(ids))
        while True:  # every text takes the least root among its links
            least = np.where(linked, root[None, :], len(ids)).min(axis=1)
            least = np.minimum(least, root)
            least = least[least]
            if (least == root).all():
                break
            root = least
        return pd.DataFrame({"a": ids[root], "b": ids})[root != np.arange(len(ids))]

    return links


def shingle_join(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs(doc_id, text)`` by word-shingle Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles) and ``component_id``,
    the smallest ``doc_id`` reachable by links.  A null or blank text has no
    shingles and is linked with nothing; rows without ``doc_id`` are left out;
    equal sets are always linked.  Other columns are ignored.
    """
    sets = stored(shared_shingles(docs, words), "shingles")
    # a set without shingles of its own equals another exactly when all of it does
    whole = F.when(F.expr("n > 0 and size(shingles) = n"), F.struct(F.xxhash64("shingles"), F.hash("shingles"), "n"))
    least = (
        sets.where("n > 0 and size(shingles) = n")
        .groupBy(whole.alias("same"))
        .agg(F.min("id").alias("keeper"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    copies = stored(
        sets.withColumn("same", whole).where("same is not null").join(least, "same")
        .where("id <> keeper").select("id", "keeper"),
        "copies",
    )
    rarest = F.expr(f"n - ({percent} * n + 99) div 100 + 1 - (n - size(shingles))")
    pivots = F.expr(
        f"transform(sequence(0, {PIVOTS - 1}), p -> size(filter(shingles, s -> pmod(s, {PIVOTS}) = p)))"
    )
    single = stored(
        sets.withColumn("rarest", rarest).where("n > 0 and rarest > 0").join(copies, "id", "left_anti")
        .select("id", "n", "shingles", "rarest", pivots.alias("pivots")),
        "sets",
    )
    met = single.select(
        "id", "n", "pivots", F.expr("n - size(shingles)").alias("own"),
        F.posexplode(F.slice("shingles", F.lit(1), F.col("rarest").cast("int"))).alias("pos", "shingle"),
    )
    counts = met.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    met = stored(met.join(counts, "shingle").withColumn("pos", F.expr("pos + own")), "prefixes")

    few = met.where(f"texts <= {HOT_TEXTS}")
    a = few.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "pos", "own", "pivots")])
    b = few.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "pos", "own", "pivots")])
    needed = _needed("n_a", "n_b", percent)
    pairs = (
        a.join(b, "shingle")
        .where("id_a < id_b")
        .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .where(f"least(n_a - pos_a, n_b - pos_b) >= {needed}")
        .where(
            "own_a + own_b + aggregate(zip_with(pivots_a, pivots_b, (x, y) -> abs(x - y)), 0, (s, x) -> s + x)"
            f" <= n_a + n_b - 2 * {needed}"
        )
        .select("id_a", "id_b")
        .distinct()
    )
    left = single.select(F.col("id").alias("id_a"), F.col("n").alias("n_a"), F.col("shingles").alias("s_a"))
    right = single.select(F.col("id").alias("id_b"), F.col("n").alias("n_b"), F.col("shingles").alias("s_b"))
    verified = (
        pairs.join(left, "id_a").join(right, "id_b")
        .withColumn("common", F.size(F.array_intersect("s_a", "s_b")))
        .where(f"100 * common >= {percent} * (n_a + n_b - common)")
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    )

    # a text's blocks follow from the sizes of its fellows: links lie within one size class of its own
    width = math.log(max(100 / percent, 1.01)) * 1.0001
    many = met.where(f"texts > {HOT_TEXTS}").select("shingle", "id", F.floor(F.log("n") / width).alias("class"))
    up_to = lambda last: F.sum("fellows").over(Window.partitionBy("shingle").orderBy("class").rangeBetween(Window.unboundedPreceding, last))
    classes = many.groupBy("shingle", "class").agg(F.count("*").alias("fellows")).select(
        "*", F.coalesce(up_to(-2), F.lit(0)).alias("start"), F.coalesce(up_to(-1), F.lit(0)).alias("before"), up_to(1).alias("end")
    )
    placed = many.join(classes, ["shingle", "class"]).withColumn(
        "block", F.expr(f"(before + pmod(xxhash64(id), fellows)) div {BLOCK_TEXTS}")
    )
    dealt = placed.select(
        "shingle", "id",
        F.explode(F.expr(
            f"transform(sequence(start div {BLOCK_TEXTS}, (end - 1) div {BLOCK_TEXTS}), "
            "o -> struct(least(block, o) as i, greatest(block, o) as j))"
        )).alias("at"),
    )
    blocks = dealt.join(single.select("id", "n", "shingles"), "id").groupBy("shingle", "at").applyInPandas(
        _block_links(percent), "a long, b long"
    )
    links = verified.unionByName(blocks)
    groups = connected_components(links)
    keepers = sets.select("id", "n").join(copies, "id", "left").withColumn("keeper", F.coalesce("keeper", "id"))
    return keepers.join(groups, F.col("keeper") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.coalesce("component", "keeper").alias("component_id"),
    )
