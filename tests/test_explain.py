"""Tree Shapley values against a brute-force enumeration of coalitions.

The one-split tree and the random training rows are made up for the test.
"""

from __future__ import annotations

import itertools
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from voltaic.operators.explain import SLOTS, LeafTable, leaf_table, shapley


def one_split_nodes():
    """One tree: split on input 0 at 1.0; leaves 0 (cover 3) and 10 (cover 1)."""
    return pd.DataFrame({
        "treeID": [0, 0, 0],
        "id": [0, 1, 2],
        "prediction": [2.5, 0.0, 10.0],
        "cover": [4.0, 3.0, 1.0],
        "leftChild": [1, -1, -1],
        "rightChild": [2, -1, -1],
        "featureIndex": [0, -1, -1],
        "threshold": [1.0, np.nan, np.nan],
    })


def test_one_split_case():
    leaves = leaf_table(one_split_nodes())
    assert leaves.base == pytest.approx(2.5)
    phi = shapley(leaves, np.array([[2.0, 5.0]]), 2)
    assert phi[0, 0] == pytest.approx(7.5) and phi[0, 1] == 0.0


def test_rows_look_their_parts_up():
    """A batch of rows needs little more room than one part for each row, leaf and slot."""
    rng = np.random.default_rng(3)
    shape = (500, SLOTS)
    lower, cover = rng.normal(size=shape), rng.uniform(size=shape)
    leaves = LeafTable(rng.normal(size=500), np.tile(np.arange(SLOTS), (500, 1)), lower, lower + 1, cover, 10)
    x = rng.normal(size=(128, SLOTS))
    shapley(leaves, x[:1], SLOTS)
    tracemalloc.start()
    try:
        shapley(leaves, x, SLOTS)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * 8 * len(x) * lower.size


def expected_value(nodes: pd.DataFrame, x: np.ndarray, known: set[int]) -> float:
    """Mean over trees of the path-dependent expectation given inputs ``known``."""
    total = 0.0
    for _, tree in nodes.groupby("treeID"):
        by_id = {int(r.id): r for r in tree.itertuples()}

        def walk(nid):
            n = by_id[nid]
            if n.leftChild < 0:
                return n.prediction
            if int(n.featureIndex) in known:
                return walk(int(n.leftChild) if x[int(n.featureIndex)] <= n.threshold else int(n.rightChild))
            left, right = by_id[int(n.leftChild)], by_id[int(n.rightChild)]
            return (left.cover * walk(int(n.leftChild)) + right.cover * walk(int(n.rightChild))) / n.cover

        total += walk(0)
    return total / nodes["treeID"].nunique()


def brute_force(nodes, x, k):
    phi = np.zeros(k)
    for i in range(k):
        others = [j for j in range(k) if j != i]
        for s in range(len(others) + 1):
            for subset in itertools.combinations(others, s):
                w = math.factorial(s) * math.factorial(k - s - 1) / math.factorial(k)
                phi[i] += w * (expected_value(nodes, x, set(subset) | {i}) - expected_value(nodes, x, set(subset)))
    return phi


def test_fitted_forest_matches_brute_force(spark, scratch):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(300, 4))
    y = 3 * data[:, 0] + np.where(data[:, 1] > 0, 5.0, -2.0) + data[:, 2] * data[:, 0]
    df = spark.createDataFrame(
        pd.DataFrame({"a": data[:, 0], "b": data[:, 1], "c": data[:, 2], "d": data[:, 3], "y": y})
    )
    assembled = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="f").transform(df)
    model = RandomForestRegressor(featuresCol="f", labelCol="y", numTrees=5, maxDepth=5,
                                  featureSubsetStrategy="all", seed=42).fit(assembled)
    path = f"{scratch}/forest"
    from pyspark.ml import PipelineModel
    PipelineModel([model]).write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/stages/0_*/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats")[0].alias("cover"),
        F.col("nodeData.leftChild").alias("leftChild"),
        F.col("nodeData.rightChild").alias("rightChild"),
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    ).toPandas()
    leaves = leaf_table(nodes)
    rows = data[:6]
    phi = shapley(leaves, rows, 4)
    preds = [r.prediction for r in model.transform(assembled.limit(6)).collect()]
    for n in range(len(rows)):
        assert phi[n] == pytest.approx(brute_force(nodes, rows[n], 4), abs=1e-9)
        assert leaves.base + phi[n].sum() == pytest.approx(preds[n], rel=1e-9)
