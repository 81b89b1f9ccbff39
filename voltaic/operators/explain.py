"""Exact path-dependent tree Shapley values for the regression forests.

For a set S of known inputs, a tree's expected output follows the row at
splits on inputs in S and averages both children by training cover
elsewhere.  Per leaf this is the leaf value times, for each input on the
leaf's path, either the row's in-interval indicator (input in S) or the
product of cover fractions along the path (input not in S).  A leaf of a
depth-5 tree involves at most five inputs, so its Shapley values are exact
sums over at most sixteen subsets.  A row enters them only by which of those
inputs lie in the leaf's intervals, so they are worked out once for each of the
32 cases of a leaf and looked up for the rows, in vectorised NumPy passes per
batch (Lundberg, Erion and Lee, 2018, arXiv:1802.03888).

The forest's leaf table is bounded by the forest parameters (trees times
leaves per tree), not by the data, so it is read once on the driver and
shipped to the tasks with the function; rows stay distributed and are
processed by ``mapInPandas`` in Arrow batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.operators.models import FittedModel

# Leaves carry at most this many distinct inputs (the forest's maximum depth).
SLOTS = 5
# Ways in which a row can meet or miss a leaf's slots, one bit for each slot.
CASES = 1 << SLOTS
ATTRIBUTION_SCHEMA = (
    "model_id string, building_id string, date date, position int, input_name string, "
    "input_value double, shap double, base double"
)


@dataclass
class LeafTable:
    """Leaves of a forest as padded per-slot arrays (pads are null players)."""

    value: np.ndarray  # (L,)
    feature: np.ndarray  # (L, SLOTS) input index, -1 for a pad
    lower: np.ndarray  # (L, SLOTS) exclusive lower bound
    upper: np.ndarray  # (L, SLOTS) inclusive upper bound
    cover: np.ndarray  # (L, SLOTS) product of cover fractions on the path
    trees: int

    @property
    def base(self) -> float:
        return float((self.value * self.cover.prod(axis=1)).sum() / self.trees)

    @cached_property
    def parts(self) -> np.ndarray:
        """Each slot's Shapley value in each leaf and case (L, CASES, SLOTS)."""
        a = (np.arange(CASES)[:, None] >> np.arange(SLOTS) & 1).astype(float)
        b = self.cover[:, None, :]
        phi = np.empty((len(self.value), CASES, SLOTS))
        for i in range(SLOTS):
            coef = np.zeros_like(phi)
            coef[..., 0] = 1.0
            for j in range(SLOTS):
                if j == i:
                    continue
                shifted = np.concatenate([np.zeros(coef.shape[:2] + (1,)), coef[..., :-1]], axis=2)
                coef = coef * b[..., j, None] + shifted * a[:, j, None]
            phi[..., i] = (a[:, i] - b[..., i]) * (coef @ WEIGHTS)
        return phi * self.value[:, None, None]

    @cached_property
    def pads(self) -> np.ndarray:
        """The bits of each leaf's pads, which every row meets (L,)."""
        return ((self.feature < 0) << np.arange(SLOTS)).sum(axis=1).astype(np.uint8)

    @cached_property
    def met(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Per input, its split points and the bits (L,) that values up to each of them, above all and NaN meet."""
        found = {}
        for feature in np.unique(self.feature[self.feature >= 0]):
            own = self.feature == feature
            bounds = np.concatenate([self.lower[own], self.upper[own]])
            cuts = np.unique(bounds[np.isfinite(bounds)])
            v = np.concatenate([cuts, [np.inf, np.nan]])[:, None, None]
            inside = own & (v > self.lower) & (v <= self.upper)
            found[int(feature)] = cuts, (inside << np.arange(SLOTS)).sum(axis=2).astype(np.uint8)
        return found


def leaf_table(nodes: pd.DataFrame) -> LeafTable:
    """Walk each tree's node table (``treeID``, node fields) into leaf rows.

    A continuous split sends ``x <= threshold`` left.  Node covers are the
    first item of the impurity statistics (the weighted training count).
    """
    values, feats, lows, highs, covers = [], [], [], [], []
    trees = 0
    for _, tree in nodes.groupby("treeID"):
        trees += 1
        by_id = {int(r.id): r for r in tree.itertuples()}
        stack = [(0, {})]
        while stack:
            nid, path = stack.pop()
            node = by_id[nid]
            if node.leftChild < 0:
                slots = list(path.items())
                if len(slots) > SLOTS:
                    raise ValueError("a leaf path uses more inputs than the slot count")
                f = [k for k, _ in slots] + [-1] * (SLOTS - len(slots))
                lo = [v[0] for _, v in slots] + [-np.inf] * (SLOTS - len(slots))
                hi = [v[1] for _, v in slots] + [np.inf] * (SLOTS - len(slots))
                cv = [v[2] for _, v in slots] + [1.0] * (SLOTS - len(slots))
                values.append(node.prediction)
                feats.append(f)
                lows.append(lo)
                highs.append(hi)
                covers.append(cv)
                continue
            feat = int(node.featureIndex)
            thr = float(node.threshold)
            total = float(node.cover)
            for child, go_left in ((int(node.leftChild), True), (int(node.rightChild), False)):
                lo, hi, frac = path.get(feat, (-np.inf, np.inf, 1.0))
                if go_left:
                    hi = min(hi, thr)
                else:
                    lo = max(lo, thr)
                share = float(by_id[child].cover) / total if total > 0 else 0.0
                new_path = dict(path)
                new_path[feat] = (lo, hi, frac * share)
                stack.append((child, new_path))
    return LeafTable(
        np.asarray(values, dtype=float),
        np.asarray(feats, dtype=int),
        np.asarray(lows, dtype=float),
        np.asarray(highs, dtype=float),
        np.asarray(covers, dtype=float),
        trees,
    )


def read_forest_nodes(spark: SparkSession, pipeline_path: str) -> pd.DataFrame:
    """The forest stage's node table of a saved pipeline, as a small pandas frame."""
    nodes = spark.read.parquet(f"{pipeline_path}/stages/2_*/data").select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.impurityStats")[0].alias("cover"),
        F.col("nodeData.leftChild").alias("leftChild"),
        F.col("nodeData.rightChild").alias("rightChild"),
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
    )
    return nodes.toPandas()


# Shapley weight of a coalition of s other players among SLOTS players.
WEIGHTS = np.array(
    [math.factorial(s) * math.factorial(SLOTS - s - 1) / math.factorial(SLOTS) for s in range(SLOTS)]
)


def shapley(leaves: LeafTable, x: np.ndarray, n_inputs: int, chunk: int = 128) -> np.ndarray:
    """Shapley values (rows x inputs) of the forest's mean prediction.

    A row's part in a leaf depends only on which of the leaf's slots it meets,
    so the parts of all cases are looked up instead of computed for each row.
    """
    out = np.zeros((x.shape[0], n_inputs))
    onehot = np.zeros((leaves.feature.size, n_inputs))
    flat = leaves.feature.reshape(-1)
    real = flat >= 0
    onehot[np.nonzero(real)[0], flat[real]] = 1.0
    first = np.arange(len(leaves.value)) * CASES
    parts = leaves.parts.reshape(-1, SLOTS)
    for start in range(0, x.shape[0], chunk):
        xs = x[start:start + chunk]
        case = np.broadcast_to(leaves.pads, (len(xs), len(first))).copy()
        for feature, (cuts, met) in leaves.met.items():
            v = xs[:, feature]
            case |= met[np.where(np.isnan(v), len(cuts) + 1, np.searchsorted(cuts, v))]
        phi = parts[first + case]  # (n, L, SLOTS)
        out[start:start + chunk] = phi.reshape(len(xs), -1) @ onehot
    return out / leaves.trees


def explain_rows(
    scored: DataFrame,
    used_col: str,
    model: FittedModel,
    leaves: LeafTable,
    model_id: str,
    input_names: list[str],
) -> DataFrame:
    """Attribution rows for every scored row of one model.

    ``used_col`` holds the unscaled input values the model used; the
    model's scaling turns them into the values the trees split on, inside
    the JVM, before the Arrow batches reach Python.
    """
    k = len(input_names)
    frame = scored.select(
        "building_id", "date", F.col(used_col).alias("raw")
    ).filter(F.col("raw").isNotNull())
    scaled = frame.select(
        "building_id", "date", "raw",
        F.array(*model.scaled([F.col("raw")[i] for i in range(k)])).alias("x"),
    )
    base = leaves.base

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            raw = np.stack(pdf["raw"].to_numpy()).astype(float)
            phi = shapley(leaves, x, k)
            n = len(pdf)
            yield pd.DataFrame(
                {
                    "model_id": model_id,
                    "building_id": np.repeat(pdf["building_id"].to_numpy(), k),
                    "date": np.repeat(pdf["date"].to_numpy(), k),
                    "position": np.tile(np.arange(k, dtype=np.int32), n),
                    "input_name": np.tile(np.asarray(input_names, dtype=object), n),
                    "input_value": raw.reshape(-1),
                    "shap": phi.reshape(-1),
                    "base": np.full(n * k, base),
                }
            )

    return scaled.mapInPandas(run, ATTRIBUTION_SCHEMA)


def top_factors(attributions: DataFrame, k: int = 3) -> DataFrame:
    """Per prediction, the ``k`` inputs with the largest absolute attribution.

    Ties go to the earlier declared input.  The window partitions by one
    prediction (a handful of rows), never by a building.
    """
    w = Window.partitionBy("model_id", "building_id", "date").orderBy(
        F.abs("shap").desc(), "position"
    )
    return (
        attributions.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "model_id",
            "building_id",
            "date",
            F.col("rank").cast("int"),
            "input_name",
            "input_value",
            "shap",
            F.when(F.col("shap") > 0, F.lit("increases")).otherwise(F.lit("decreases")).alias("direction"),
        )
    )
