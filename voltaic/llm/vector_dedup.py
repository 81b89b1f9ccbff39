"""Near-duplicate vectors by small-world graphs, one per shard.

Vectors of one label are dealt to shards of bounded size.  Every shard's graph
answers all vectors of its label, in blocks of bounded size; beams widen until
a comparison of sample queries, from the block and from the shard itself, with
all of the shard finds no link missed.  Candidates are verified
by cosine in double precision, and links are joined to components, first
within each task and then over all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.components import connected_components, stored
from voltaic.llm.graph import SmallWorld

SHARD_ROWS = 8192
ASKING_ROWS = 32768
AUDITED = 256


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


class _Forest:
    """Components of links that come bit by bit; a root is the smallest position of its component."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.held = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self.waiting.append((a, b))
        self.held += len(a)
        if self.held >= 1 << 16:
            self.join()

    def join(self) -> None:
        if not self.waiting:
            return
        a, b = map(np.concatenate, zip(*self.waiting))
        self.waiting, self.held = [], 0
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _shard_links(threshold: float):
    def links(shard: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        """Links of all asking vectors into one shard: how many each has, and a spanning forest.

        The forest joins every vector of either side to the smallest of its component.
        """
        if not len(shard) or not len(asking):
            return pd.DataFrame({"vec_id": [], "links": [], "other": []})
        shard, asking = shard.sort_values("vec_id"), asking.sort_values("vec_id")
        v, q = _matrix(shard.vector), _matrix(asking.vector)
        graph = SmallWorld(v, threshold)
        # few vectors of a large label have links into one shard, but all of the shard's own do
        rng = np.random.default_rng(3)
        audit = np.concatenate([x[rng.permutation(len(x))[:AUDITED]] for x in (q, v)])
        truth = (audit @ v.T >= threshold).sum()
        beam = 48
        while True:
            asked, node = graph.candidates(audit, beam)
            if beam >= len(v) or _verified(graph, v, audit, asked, node, threshold).sum() == truth:
                break
            beam *= 2
        asked, node = graph.candidates(q, beam)
        ids, own = shard.vec_id.to_numpy(), asking.vec_id.to_numpy()
        # the node of a vector in the shard is known, so none misses itself
        inside = np.flatnonzero(np.isin(own, ids))
        home = graph.node_of[np.searchsorted(ids, own[inside])]
        pairs = np.unique(np.concatenate((asked * len(v) + node, inside * len(v) + home)))
        asked, node = np.divmod(pairs, len(v))
        every, place = np.unique(np.concatenate((own, ids)), return_inverse=True)
        forest = _Forest(len(every))
        counts = _verified(graph, v, q, asked, node, threshold, lambda x, y: forest.add(place[x], place[len(own) + y]))
        forest.join()
        n_links = np.zeros(len(every), np.int64)
        n_links[place[: len(own)]] = counts - np.isin(own, ids)
        return pd.DataFrame({"vec_id": every, "links": n_links, "other": every[forest.root]})

    return links


def _verified(graph, v, q, asked, node, threshold, found=lambda x, y: None) -> np.ndarray:
    """Per query, the number of vectors at the threshold or above; ``found`` gets all these pairs."""
    counts = np.zeros(len(q), np.int64)
    members = np.argsort(graph.node_of, kind="stable")
    starts = np.searchsorted(graph.node_of[members], np.arange(len(v) + 1))
    order = np.argsort(node, kind="stable")
    asked, node = asked[order], node[order]
    single = np.diff(starts)[node] == 1
    a, b = asked[single], node[single]
    for i in range(0, len(a), 1 << 16):
        x, y = a[i : i + (1 << 16)], b[i : i + (1 << 16)]
        hit = np.einsum("ij,ij->i", q[x], v[y]) >= threshold
        np.add.at(counts, x[hit], 1)
        found(x[hit], y[hit])
    asked, node = asked[~single], node[~single]
    for of in np.unique(node):
        own = asked[np.searchsorted(node, of) : np.searchsorted(node, of, side="right")]
        rows = members[starts[of] : starts[of + 1]]
        step = max(1, (1 << 20) // len(rows))
        for i in range(0, len(own), step):
            hit = q[own[i : i + step]] @ v[rows].T >= threshold
            counts[own[i : i + step]] += hit.sum(axis=1)
            x, y = np.nonzero(hit)
            found(own[i + x], rows[y])
    return counts


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Group ``vectors(vec_id, embedding, label)`` of equal labels by cosine.

    Returns ``vec_id, n_links`` (other vectors at ``threshold`` or above),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` for the first
    of each component.  Vectors without label, null, zero, or with null or
    non-finite components are linked with nothing; lengths that differ are
    never compared.  Rows without ``vec_id`` are left out, repeated ids count once.
    """
    vectors = vectors.where("vec_id is not null").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("e"))
    vectors = vectors.dropDuplicates(["vec_id"])

    def unit(batches):
        for batch in batches:
            packed = []
            for e in batch.e:
                x = np.asarray(e, np.float64)
                top = np.abs(x).max()
                x = x / top
                packed.append((x / np.sqrt(x @ x)).tobytes())
            yield pd.DataFrame({"vec_id": batch.vec_id, "label": batch.label, "size": batch.e.str.len(), "vector": packed})

    sound = F.expr(
        "label is not null and e is not null and size(e) > 0 and exists(e, x -> x <> 0)"
        " and forall(e, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    label_type = vectors.schema["label"].dataType.simpleString()
    units = stored(
        vectors.where(sound).mapInPandas(unit, f"vec_id long, label {label_type}, size int, vector binary"), "vectors"
    )
    parts = units.groupBy("label", "size").agg(
        F.expr(f"(count(*) + {SHARD_ROWS - 1}) div {SHARD_ROWS}").alias("shards"),
        F.expr(f"(count(*) + {ASKING_ROWS - 1}) div {ASKING_ROWS}").alias("blocks"),
    )
    dealt = units.join(parts, ["label", "size"])
    keys = ["label", "size", "shard", "block"]
    # a shard meets the vectors of its label block by block, so no task holds a whole label
    held = (
        dealt.withColumn("shard", F.expr("pmod(xxhash64(vec_id), shards)"))
        .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).groupBy(*keys)
    )
    asking = (
        dealt.withColumn("block", F.expr("pmod(xxhash64(vec_id, 1), blocks)"))
        .withColumn("shard", F.explode(F.expr("sequence(0L, shards - 1)")))
    )
    asking = asking.toDF(*asking.columns).groupBy(*keys)  # new columns, so the two sides can be told apart
    links = stored(
        held.cogroup(asking).applyInPandas(_shard_links(threshold), "vec_id long, links long, other long"), "vector_links"
    )
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )
