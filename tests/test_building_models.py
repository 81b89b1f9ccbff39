"""Models fitted for each building apart.  The buildings' days are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltaic.operators import building_models as building_ops
from voltaic.operators import models as model_ops

SCHEMA = "building_id string, date date, avg_humidity double, avg_occupancy double, total_power double, is_test boolean"


@pytest.fixture(scope="module")
def spec():
    """Energy reads the predicted occupancy, which reads the humidity; another model has no label."""
    given = lambda position, name, source=None: model_ops.InputSpec(position, name, source, source is not None)
    occupancy = model_ops.ModelSpec("occ", "occ", 0, True, ["predicted_occupancy"], [given(0, "avg_humidity")])
    energy = model_ops.ModelSpec("energy", "energy", 1, False, ["predicted_energy"], [given(0, "predicted_occupancy", "occ"), given(1, "unheard_of")])
    mood = model_ops.ModelSpec("mood", "mood", 2, False, ["mood"], [])
    models = {m.model_id: m for m in (occupancy, energy, mood)}
    return model_ops.RegistrySpec("r", models, {"occ": [], "energy": ["occ"], "mood": []}, ["occ", "energy", "mood"], False)


def building(name, days, slope, holes=()):
    rows = []
    for i in range(days):
        humidity = float(i * 7 % 25)
        busy = None if i in holes else slope * (humidity > 12)
        rows.append((name, dt.date(2024, 1, 1) + dt.timedelta(days=i), humidity, busy, 100 * slope * (humidity > 12) + 5, i % 5 == 0))
    return rows


def train(spark, rows, spec):
    frame = spark.createDataFrame(rows, SCHEMA).withColumn(model_ops.pred_col("energy"), F.lit(55.0))
    return building_ops.train_building_models(frame, spec)


def found(models):
    return {(r.building_id, r.model_id): r.asDict() for r in models.drop("forest").collect()}


def test_each_building_has_models_of_its_own(spark, spec):
    rows = building("007", 60, 1.0, holes=(3, 5)) + building("B2", 60, -4.0) + building("new", 19, 1.0)
    both = found(train(spark, rows, spec))
    assert len(both) == 9
    assert {m: both["007", m]["status"] for m in spec.order} == {"occ": "trainable", "energy": "trainable", "mood": "no_label"}
    assert both["007", "occ"]["training_samples"] == 58 and both["007", "energy"]["training_samples"] == 60
    # the step is learned in either direction, while the fleet's constant misses it
    for name in ("007", "B2"):
        assert both[name, "energy"]["mae"] == pytest.approx(0, abs=1e-6) and both[name, "energy"]["r2"] == pytest.approx(1)
        assert both[name, "energy"]["fleet_mae"] > 40 and both[name, "energy"]["better"] == "own"
    young = both["new", "energy"]
    assert (young["status"], young["mae"], young["better"]) == ("too_few", None, None) and young["fleet_mae"] > 40
    assert both["007", "occ"]["fleet_mae"] is None and both["007", "occ"]["better"] is None
    # alone, a building gets the same models as beside others, whatever the order of its rows
    alone = found(train(spark, building("007", 60, 1.0, holes=(3, 5))[::-1], spec))
    assert alone == {k: v for k, v in both.items() if k[0] == "007"}


def test_constant_labels_and_tables_without_rows(spark, spec):
    still = found(train(spark, building("still", 40, 0.0), spec))["still", "energy"]
    assert (still["mae"], still["r2"]) == (pytest.approx(0), None)
    assert train(spark, [], spec).count() == 0


def test_saved_models_predict_what_was_measured(spark, spec):
    rows = building("007", 60, 1.0, holes=(3, 5)) + building("B2", 45, -4.0) + building("new", 19, 1.0)
    models = train(spark, rows, spec)
    features = spark.createDataFrame(rows, SCHEMA)
    predicted = building_ops.building_predictions(features, models, spec)
    label = F.when(F.col("model_id") == "occ", F.col("avg_occupancy")).otherwise(F.col("total_power"))
    errors = predicted.join(features.where("is_test"), ["building_id", "date"]).groupBy("building_id", "model_id").agg(F.avg(F.abs(F.col("value") - label)).alias("mae"))
    again = {(r.building_id, r.model_id): r.mae for r in errors.collect()}
    assert again == {k: pytest.approx(v["mae"]) for k, v in found(models).items() if v["mae"] is not None}


def test_trees_split_where_the_error_falls_most():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 4))
    y = np.where(x[:, 2] > 0.5, 10.0, 0.0) + np.where(x[:, 0] > 0, 1.0, 0.0)
    forest = building_ops.grow_forest(x[:500], y[:500])
    assert set(forest.inputs[:, 0]) == {2} and np.abs(forest.cuts[:, 0] - 0.5).max() < 0.15
    assert np.abs(forest.predict(x[500:]) - y[500:]).mean() < 0.3
    # one row, or rows that are all alike, leave nothing to split
    assert building_ops.grow_forest(x[:1], y[:1]).predict(x[:3]) == pytest.approx([y[0]] * 3)
