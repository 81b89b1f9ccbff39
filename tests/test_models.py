"""Training statuses, the shared split, fallbacks, scoring laws and metrics.

Small frames built here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from voltaic.operators import models as model_ops
from voltaic.operators import scoring as score_ops
from voltaic.plans import jobs, streams
from voltaic.storage import latest_version


def spec_with(outputs, inputs, scaler=False):
    model = model_ops.ModelSpec("m", "m", 0, scaler, outputs,
                                [model_ops.InputSpec(i, n, "urn:x", False) for i, n in enumerate(inputs)])
    return {"r": model_ops.RegistrySpec("r", {"m": model}, {"m": []}, ["m"], False)}


def occupancy_rows(spark, complete):
    rows = []
    for i in range(25):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        occ = 0.5 if i < complete else None
        rows.append(("B", d, occ, 0.4))
    return spark.createDataFrame(rows, "building_id string, date date, Kitchen_occupancy double, avg_occupancy double")


@pytest.mark.parametrize("complete, status", [(19, "too_few"), (20, "trainable")])
def test_twenty_complete_rows_are_needed(spark, complete, status):
    frames = model_ops.training_frames(
        occupancy_rows(spark, complete), spec_with(["predicted_occupancy"], ["Kitchen_occupancy"])
    )
    st = frames[("r", "m")]
    assert (st.label, st.rows, st.status) == ("avg_occupancy", complete, status)


def test_models_behind_a_cycle_are_not_trained(spark):
    features = occupancy_rows(spark, 25)
    model = lambda m: spec_with(["predicted_occupancy"], ["avg_occupancy"])["r"].models["m"]
    parents = {"a": ["b"], "b": ["a"], "behind": ["b"], "free": []}
    spec = model_ops.RegistrySpec("r", {m: model(m) for m in parents}, parents, sorted(parents), True)
    found = model_ops.training_frames(features, {"r": spec})
    assert {m: s.status for (_, m), s in found.items()} == {"a": "cycle", "b": "cycle", "behind": "cycle", "free": "trainable"}


def test_no_label():
    assert model_ops.label_of(model_ops.ModelSpec("m", None, 0, False, ["something_else"])) is None


def test_split_is_stable_and_near_a_fifth(spark, data_dir):
    features = jobs.stored_features(spark, os.path.join(data_dir, "sf0.01"))
    a = model_ops.with_split(features).select("building_id", "date", "is_test")
    b = model_ops.with_split(features.repartition(5, "date")).select("building_id", "date", "is_test")
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.filter("is_test").count() / n
    assert abs(share - 0.2) <= 3 / n ** 0.5


def test_fallbacks_live_last_known_default(spark):
    rows = [("B", dt.date(2024, 1, d), v) for d, v in [(1, None), (2, 0.6), (3, None), (4, 0.0)]]
    t = spark.createDataFrame(rows, "building_id string, date date, Kitchen_occupancy double")
    filled = score_ops.fill_inputs(t, ["Kitchen_occupancy"], ["Kitchen_occupancy"]).orderBy("date").collect()
    got = [(r["fill::Kitchen_occupancy"], r["src::Kitchen_occupancy"]) for r in filled]
    assert got == [(0.3, "default"), (0.6, "live"), (0.6, "last-known"), (0.0, "live")]


def test_unknown_inputs_take_their_default(spark):
    spec = spec_with(["predicted_occupancy"], ["day_cos_typo", "Kitchen_occupancy"])["r"]
    plan = score_ops.plan_scoring(spec, None, ["m"])
    rows = spark.createDataFrame([("B1", dt.date(2024, 1, 1), 0.5)], "building_id string, date date, Kitchen_occupancy double")
    frame = score_ops.score(rows, plan, {}, predict=False)
    (row,) = score_ops.fallback_report(frame, plan).collect()
    assert (row.input_name, row.position, row.fallback_type, row.value) == ("day_cos_typo", 0, "default", 0.0)


@pytest.fixture(scope="module")
def big(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_degradation_laws(spark, big):
    rows = jobs.degradation_check(spark, big).collect()
    assert rows
    for r in rows:
        if r.scenario == "warm" or r.output_name != "predicted_energy":
            assert r.same_as_healthy, r
        if r.output_name == "predicted_energy" and r.scenario != "healthy":
            assert r.status == "degraded"
            assert r.occupancy_fallback == ("default" if r.scenario == "cold" else "last-known")


def test_trained_metrics_laws_and_registry_write_back(spark, big):
    trained = jobs.train_model_stack(spark, big).filter("status = 'trained'").collect()
    assert trained
    for t in trained:
        assert t.r2 <= 1.0 and t.mae >= 0.0
    recorded = jobs.record_model_metrics(spark, big).collect()
    docs = {r.registry: r.document for r in recorded}
    originals = {r.registry: json.loads(r.document)
                 for r in spark.read.parquet(f"{big}/model_registry.parquet").collect()}
    for reg, text in docs.items():
        new, old = json.loads(text), originals[reg]
        assert new["@context"] == old["@context"]
        assert [i["id"] for i in new["@graph"]] == [i["id"] for i in old["@graph"]]
        for a, b in zip(new["@graph"], old["@graph"]):
            assert {k: v for k, v in a.items() if k != "metrics"} == {k: v for k, v in b.items() if k != "metrics"}
    by_model = {(r.registry, r.model_id): r for r in recorded}
    for t in trained:
        r = by_model[(t.registry, t.model_id)]
        assert r.r2_score == round(t.r2, 3) and r.training_samples == t.training_samples


def test_stream_score_equals_batch(spark, big):
    batch = jobs.score_outputs(spark, big)
    streamed = streams.stream_score(spark, big)
    keys = ["registry", "building_id", "date", "output_name"]
    joined = batch.alias("a").join(streamed.alias("b"), keys, "full")
    bad = joined.filter(
        F.col("a.value").isNull() & F.col("b.value").isNotNull()
        | ~F.col("a.status").eqNullSafe(F.col("b.status"))
        | ~F.col("a.fallbacks").eqNullSafe(F.col("b.fallbacks"))
        | (F.abs(F.col("a.value") - F.col("b.value")) > 1e-9)
    )
    assert bad.count() == 0 and batch.count() == streamed.count()


def test_explanations_add_up(spark, big):
    ex = jobs.explain_predictions(spark, big)
    energy = jobs.score_outputs(spark, big, outputs=["predicted_energy"])
    sums = ex.groupBy("building_id", "date").agg(F.sum("shap").alias("s"), F.first("base").alias("b"))
    check = sums.join(energy, ["building_id", "date"]).select(
        F.max(F.abs(F.col("s") + F.col("b") - F.col("value")) / F.greatest(F.abs("value"), F.lit(1.0)))
    ).first()[0]
    assert check < 1e-6


def test_labels(spark):
    rows = [("r", "B", dt.date(2024, 1, 1), n, v) for n, v in [
        ("predicted_occupancy", 0.12345), ("predicted_energy", 385.95), ("hvac_setpoint", 21.25),
        ("predicted_humidity", 46.1), ("predicted_co2", 459.5), ("anomaly_score", 0.75),
        ("air_quality_index", 0.5), ("predicted_temperature", None)]]
    t = spark.createDataFrame(rows, "registry string, building_id string, date date, output_name string, value double")
    got = {r.output_name: r.label for r in score_ops.prediction_labels(t).collect()}
    assert got == {
        "predicted_occupancy": "12.3%", "predicted_energy": "386.0 W", "hvac_setpoint": "21.3 °C",
        "predicted_humidity": "46.1%", "predicted_co2": "460 PPM", "anomaly_score": "ANOMALY (0.75)",
        "air_quality_index": "0.500", "predicted_temperature": None,
    }


def test_notification_stream_scores_equal_batch(spark, big):
    from voltaic.operators import daily as daily_ops
    from voltaic.operators import features as feature_ops
    from voltaic.sources import notifications as notes

    got = streams.notifications_stream_to_scores(spark, big)
    spec = jobs.registry_specs(spark, big)["primary"]
    models = jobs._pipelines(jobs.stored_trained(spark, big), "primary")
    plan = score_ops.plan_scoring(spec, None, models)
    flat = notes.readings_from_notifications(
        notes.flatten_notifications(spark.read.parquet(f"{big}/notifications.parquet"))
    )
    features = feature_ops.feature_table(daily_ops.daily_from_readings(flat, ["delivery_id", "entity_pos"]))
    want = score_ops.scored_rows(score_ops.score(features, plan, models), plan)
    keys = ["registry", "building_id", "date", "output_name"]
    joined = want.alias("a").join(got.alias("b"), keys, "full")
    bad = joined.filter(
        F.col("a.model_id").isNull() | F.col("b.model_id").isNull()
        | ~F.col("a.status").eqNullSafe(F.col("b.status"))
        | ~F.col("a.fallbacks").eqNullSafe(F.col("b.fallbacks"))
        | (F.abs(F.col("a.value") - F.col("b.value")) > 1e-9)
        | (F.col("a.value").isNull() != F.col("b.value").isNull())
    )
    assert bad.count() == 0


def test_chain_resumes_from_written_stages(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    first = jobs.logs_to_scores(spark, sf, run_id="resume-check")
    stage = jobs._stage(spark, sf, "chain/resume-check/features")
    written = latest_version(spark, stage)
    second = jobs.logs_to_scores(spark, sf, run_id="resume-check")
    assert written is not None and latest_version(spark, stage) == written
    assert sorted(first.collect()) == sorted(second.collect())
