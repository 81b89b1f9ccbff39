"""Vector groups against all pairs, computed plainly."""

from __future__ import annotations

import numpy as np
import pandas as pd

from voltaic.llm import vector_dedup


def test_every_link_is_found(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_dedup, "ASKING_ROWS", 100)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((500, 24))
    for i in range(250, 500):  # near copies, a third of all of one vector
        vectors[i] = vectors[0 if i % 2 else i - 250] * rng.uniform(0.1, 9) + rng.standard_normal(24) * rng.choice([0, 0.05, 0.12, 0.2])
    labels = rng.integers(0, 2, 500)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    copy = rows[0][1]
    rows += [
        (600, None, 1), (601, [0.0] * 24, 1), (602, [float("nan"), *copy[1:]], 1), (603, [None, *copy[1:]], 1),
        (604, copy, None), (605, [float("inf"), *copy[1:]], 0), (606, [], 0), (607, copy[:5], 0),
    ]
    got = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    root = np.arange(500)
    for _ in range(500):
        root = np.where(linked, root[None, :], 500).min(axis=1)
    for i in range(500):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, root[i], root[i] == i)
    for i in range(600, 608):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_links_between_later_vectors_join_groups(spark):
    rows = [(k, [float(np.cos(a)), float(np.sin(a))], 0) for k, a in zip((1, 3, 4, 2), np.radians((0, 10, 20, 30)))]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        1: (1, 1, True), 3: (2, 1, False), 4: (2, 1, False), 2: (1, 1, False)
    }


def test_beams_widen_when_few_asking_vectors_have_links(monkeypatch):
    class Narrow(vector_dedup.SmallWorld):
        """Misses every tenth node unless the beam is wide."""

        def candidates(self, queries, beam):
            asked, node = super().candidates(queries, beam)
            found = (node % 10 > 0) | (beam > 48)
            return asked[found], node[found]

    monkeypatch.setattr(vector_dedup, "SmallWorld", Narrow)
    monkeypatch.setattr(vector_dedup, "AUDITED", 50)
    vectors = np.random.default_rng(1).standard_normal((5100, 24))
    vectors[100:200] = vectors[:100] * 2  # a copy of each vector in the shard
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = pd.DataFrame({"vec_id": np.arange(5100), "vector": [v.tobytes() for v in vectors]})
    got = vector_dedup._shard_links(0.98)(rows[:100], rows).set_index("vec_id")
    assert got.links.to_dict() == {i: int(100 <= i < 200) for i in range(5100)}
    assert got.other.to_dict() == {i: i - 100 if 100 <= i < 200 else i for i in range(5100)}


def test_vectors_find_themselves(monkeypatch):
    class Blind(vector_dedup.SmallWorld):
        def candidates(self, queries, beam):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

    monkeypatch.setattr(vector_dedup, "SmallWorld", Blind)
    rows = pd.DataFrame({"vec_id": [4, 7], "vector": [v.tobytes() for v in np.eye(2)]})
    assert vector_dedup._shard_links(0.98)(rows, rows).links.tolist() == [0, 0]


def test_no_vectors(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label string")).count() == 0
