"""A registry's models fitted for every building apart, beside those of the fleet.

A building has one feature row a day, so its rows fit in one task however many
buildings there are.  Spark brings them together by building; each task grows the
forests of its buildings with numpy, as a Spark job per forest would keep the
driver busy with thousands of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.models import FOREST_PARAMS, MIN_TRAINING_ROWS, RegistrySpec, feature_inputs, label_of, pred_col

# Candidate cuts per input, as many as MLlib's forests try.
CUTS = 31

FOREST = "inputs array<int>, cuts array<double>, leaves array<double>"
MODELS = (
    "registry string, building_id string, model_id string, status string, training_samples bigint, "
    f"r2 double, mae double, fleet_mae double, better string, forest struct<{FOREST}>"
)
PREDICTIONS = "building_id string, date date, model_id string, value double"


@dataclass
class Forest:
    """Regression trees of equal depth: per node the input and the cut that rows above pass to the right."""

    inputs: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def saved(cls, row: dict) -> Forest:
        trees = FOREST_PARAMS["numTrees"]
        return cls(*(np.asarray(row[name]).reshape(trees, -1) for name in ("inputs", "cuts", "leaves")))

    def save(self) -> dict:
        return {name: getattr(self, name).ravel().tolist() for name in ("inputs", "cuts", "leaves")}

    def predict(self, x: np.ndarray) -> np.ndarray:
        trees, rows = np.arange(len(self.cuts))[:, None], np.arange(len(x))
        node = np.zeros((len(self.cuts), len(x)), dtype=int)
        while node.size and node[0, 0] < self.cuts.shape[1]:
            node = 2 * node + 1 + (x[rows, self.inputs[trees, node]] > self.cuts[trees, node])
        return self.leaves[trees, node - self.cuts.shape[1]].mean(axis=0)


def grow_forest(x: np.ndarray, y: np.ndarray) -> Forest:
    """A forest on bootstrap rows that tries every input at each split; all trees grow a level at a time."""
    trees, depth = FOREST_PARAMS["numTrees"], FOREST_PARAMS["maxDepth"]
    drawn = np.random.default_rng(FOREST_PARAMS["seed"]).multinomial(len(y), np.full(len(y), 1 / len(y)), trees)
    centre = y.mean()
    amounts = drawn * (y - centre)
    cuts = []
    for column in x.T:
        values = np.unique(column)
        between = (values[:-1] + values[1:]) / 2
        cuts.append(between if len(between) <= CUTS else np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1])))
    bins = [np.searchsorted(c, column) for c, column in zip(cuts, x.T)]

    forest = Forest(np.zeros((trees, 2**depth - 1), dtype=int), np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth)))
    place = np.zeros(drawn.shape, dtype=int)
    tree = np.arange(trees)[:, None]
    for level in range(depth + 1):
        width = 2**level
        slot = tree * width + place
        total = lambda values, keys, size: np.bincount(keys.ravel(), values.ravel(), size)
        rows, sums = total(drawn, slot, trees * width), total(amounts, slot, trees * width)
        if level == depth:
            forest.leaves = (centre + sums / np.maximum(rows, 1)).reshape(trees, width)
            return forest
        # a split must gain more than rounding errors do
        best = sums**2 / np.maximum(rows, 1) + 1e-9 * (1 + (amounts**2).sum() / trees)
        chosen, cut = np.zeros(trees * width, dtype=int), np.full(trees * width, np.inf)
        for i, (own, bin_of) in enumerate(zip(cuts, bins)):
            if not len(own):
                continue
            n = len(own) + 1
            left = lambda values: total(values, slot * n + bin_of, trees * width * n).reshape(-1, n).cumsum(axis=1)[:, :-1]
            few, part = left(drawn), left(amounts)
            rest = rows[:, None] - few
            gain = part**2 / np.maximum(few, 1) + (sums[:, None] - part) ** 2 / np.maximum(rest, 1)
            gain[(few == 0) | (rest == 0)] = -np.inf
            at = gain.argmax(axis=1)
            top = gain[np.arange(len(at)), at]
            better = top > best
            best, chosen, cut = np.where(better, top, best), np.where(better, i, chosen), np.where(better, own[at], cut)
        nodes = slice(width - 1, 2 * width - 1)
        forest.inputs[:, nodes], forest.cuts[:, nodes] = chosen.reshape(trees, width), cut.reshape(trees, width)
        place = 2 * place + (x[np.arange(len(x)), chosen[slot]] > cut[slot])


def _chain(rows: pd.DataFrame, spec: RegistrySpec, forest_of: Callable[..., Forest | None]) -> dict[str, np.ndarray]:
    """Predictions of a building's models in dependency order, NaN where an input is missing.

    ``forest_of(model_id, x, usable)`` gives a model's forest, or None for one without.
    """
    made: dict[str, np.ndarray] = {}
    for m in spec.order:
        needs = {c for a in {m} | (spec.ancestors(m) & made.keys()) for c in feature_inputs(spec.models[a])}
        usable = rows[sorted(needs)].notna().all(axis=1).to_numpy()
        x = np.zeros((len(rows), max(len(spec.models[m].inputs), 1)))
        for i, given in enumerate(spec.models[m].inputs):
            if given.from_model and given.source in made:
                x[:, i] = np.nan_to_num(made[given.source])
            elif not given.from_model and given.name in needs:
                x[:, i] = rows[given.name].fillna(0.0)
        forest = forest_of(m, x, usable)
        if forest is not None:
            made[m] = np.where(usable, forest.predict(x), np.nan)
    return made


def _columns(spec: RegistrySpec) -> list[str]:
    labels = {label_of(m) for m in spec.models.values()} - {None}
    return sorted(labels | {c for m in spec.models.values() for c in feature_inputs(m)})


def _errors(value: np.ndarray, label: np.ndarray) -> tuple[float | None, float | None]:
    """Mean absolute error and R²; None without rows, R² also where the label never changes."""
    if not len(label) or np.isnan(value).any():
        return None, None
    spread = ((label - label.mean()) ** 2).sum() if np.ptp(label) else 0.0
    return float(np.abs(value - label).mean()), float(1 - ((value - label) ** 2).sum() / spread) if spread else None


def train_building_models(scored: DataFrame, spec: RegistrySpec) -> DataFrame:
    """Every model of a registry fitted on each building's rows alone and compared with the fleet's.

    ``scored`` is the feature table with ``is_test`` and the fleet's predictions.
    Labels, complete rows, statuses and the chaining of predictions follow the
    rules of the fleet's training, applied to one building.  Both models are
    measured on the building's complete test rows.  Scaling inputs would not
    change a tree's splits, so the forests read them as they are.
    """
    if spec.cyclic:
        raise ValueError(f"registry {spec.registry} has a dependency cycle")
    fleet = {m: pred_col(m) for m in spec.models if pred_col(m) in scored.columns}
    columns = [F.col(c).cast("double").alias(c) for c in _columns(spec)]
    columns += [F.col(f"`{p}`").alias(p) for p in fleet.values()]

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("since", ignore_index=True)
        test = rows["is_test"].to_numpy(dtype=bool)
        found, complete = {}, {}

        def fit(m: str, x: np.ndarray, usable: np.ndarray) -> Forest | None:
            label = label_of(spec.models[m])
            ok = complete[m] = usable & rows[label].notna().to_numpy() if label else np.zeros(len(rows), dtype=bool)
            status = "no_label" if label is None else "too_few" if ok.sum() < MIN_TRAINING_ROWS else "trainable"
            learn = ok & ~test
            forest = grow_forest(x[learn], rows[label].to_numpy()[learn]) if status == "trainable" and learn.any() else None
            found[m] = {"status": status, "training_samples": int(ok.sum()), "forest": forest and forest.save()}
            return forest

        made = _chain(rows, spec, fit)
        for m, row in found.items():
            on = complete[m] & test
            label = rows[label_of(spec.models[m])].to_numpy()[on] if on.any() else np.empty(0)
            mae, r2 = _errors(made[m][on], label) if m in made else (None, None)
            shared = _errors(rows[fleet[m]].to_numpy(dtype=float)[on], label)[0] if m in fleet else None
            better = None
            if mae is not None and shared is not None:
                better = "own" if mae < shared else "fleet" if shared < mae else "tie"
            row |= {"model_id": m, "r2": r2, "mae": mae, "fleet_mae": shared, "better": better}
        result = pd.DataFrame(found.values()).assign(registry=spec.registry, building_id=rows["building_id"].iloc[0])
        return result[["registry", "building_id", "model_id", "status", "training_samples", "r2", "mae", "fleet_mae", "better", "forest"]]

    # a fixed number of parts: the rows are few for the work they make, and would be merged into one task
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = scored.select("building_id", F.unix_date("date").alias("since"), "is_test", *columns)
    return rows.repartition(parts, "building_id").groupBy("building_id").applyInPandas(train, MODELS)


def building_predictions(features: DataFrame, models: DataFrame, spec: RegistrySpec) -> DataFrame:
    """What each building's own saved models predict for its feature rows; rows without a prediction are left out."""

    def predict(rows: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
        forests = {m: Forest.saved(f) for m, f in zip(saved["model_id"], saved["forest"])}
        made = _chain(rows, spec, lambda m, x, usable: forests.get(m)) if len(rows) else {}
        parts = [rows[["building_id", "date"]].assign(model_id=m, value=v) for m, v in made.items()]
        return pd.concat(parts).dropna(subset="value") if parts else pd.DataFrame(columns=["building_id", "date", "model_id", "value"])

    rows = features.select("building_id", "date", *[F.col(c).cast("double").alias(c) for c in _columns(spec)])
    trained = models.where((F.col("registry") == spec.registry) & F.col("forest").isNotNull())
    trained = trained.select("building_id", "model_id", "forest")
    return rows.groupBy("building_id").cogroup(trained.groupBy("building_id")).applyInPandas(predict, PREDICTIONS)
