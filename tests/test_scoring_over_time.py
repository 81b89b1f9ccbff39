"""Scores through outages, of the current state, and of rival registries; reports with expected values.

Small frames and the stand-in models, which add up their inputs, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from voltaic.operators import daily as daily_ops
from voltaic.operators import explain as explain_ops
from voltaic.operators import features as feature_ops
from voltaic.operators import models as model_ops
from voltaic.operators import scoring as score_ops
from voltaic.operators import updates as update_ops
from voltaic.plans import jobs
from voltaic.storage import fresh_path, read_version
from voltaic.streaming import stateful

DAY = dt.date(2024, 1, 1)
KEYS = ["building_id", "date", "output_name"]


def days(n):
    return DAY + dt.timedelta(days=n)


@pytest.fixture
def chain(monkeypatch):
    """Model a reads the occupancy; b adds the power to a's prediction; c reads the power only."""
    monkeypatch.setattr(score_ops, "apply_model", lambda df, model, inputs, out: df.withColumn(out, sum(inputs, F.lit(0.0))))
    given = lambda position, name, source=None: model_ops.InputSpec(position, name, source, source is not None)
    inputs = {"a": [given(0, "Kitchen_occupancy")], "b": [given(0, "predicted_occupancy", "a"), given(1, "total_power")], "c": [given(0, "total_power")]}
    outputs = {"a": ["predicted_occupancy"], "b": ["predicted_energy"], "c": ["other"]}
    models = {m: model_ops.ModelSpec(m, m, i, False, outputs[m], inputs[m]) for i, m in enumerate("abc")}
    spec = model_ops.RegistrySpec("r", models, {"a": [], "b": ["a"], "c": []}, ["a", "b", "c"], False)
    return score_ops.plan_scoring(spec, None, "abc")


@pytest.fixture
def frame(spark):
    rows = [("B1", days(i), 0.1 * i if i != 3 else None, 100.0 * i) for i in range(7)] + [("B2", days(2), 0.9, 5.0)]
    features = spark.createDataFrame(rows, "building_id string, date date, Kitchen_occupancy double, total_power double")
    return score_ops.fill_inputs(features, ["Kitchen_occupancy", "total_power"])


def scored(frame, plan):
    wide = score_ops.score_filled(frame, plan, dict.fromkeys("abc"))
    rows = {(r.building_id, (r.date - DAY).days, r.output_name): (r.value, r.status, r.fallbacks) for r in score_ops.scored_rows(wide, plan).collect()}
    return wide, rows


def test_consumers_fall_back_on_earlier_predictions(frame, chain):
    _, intact = scored(frame, chain)
    chain.outages["a"] = [(days(2), days(4)), (days(6), days(6))]
    wide, rows = scored(frame, chain)
    changed = {k: v for k, v in rows.items() if v != intact[k]}
    out = (None, "skipped", 0)
    about = lambda value: (pytest.approx(value), "degraded", 1)
    assert changed == {
        **{("B1", d, "predicted_occupancy"): out for d in (2, 3, 4, 6)}, ("B2", 2, "predicted_occupancy"): out,
        # the last prediction before the outage is that of day 1, later that of day 5
        **{("B1", d, "predicted_energy"): about(0.1 + 100 * d) for d in (2, 3, 4)}, ("B1", 6, "predicted_energy"): about(600.5),
        ("B2", 2, "predicted_energy"): about(0.3 + 5),
    }
    report = {(r.building_id, (r.date - DAY).days, r.model_id): (r.input_name, r.fallback_type, r.value) for r in score_ops.fallback_report(wide, chain).collect()}
    assert report["B1", 4, "b"] == ("predicted_occupancy", "last-known", pytest.approx(0.1))
    assert report["B2", 2, "b"] == ("predicted_occupancy", "default", 0.3)
    assert ("B1", 3, "a") not in report and len(report) == 5


def test_fallback_summary_counts_rows_by_status(frame, chain):
    wide, _ = scored(frame, chain)
    found = {(r.model_id, r.status): (r.rows, r.fallbacks) for r in score_ops.fallback_summary(wide, chain).collect()}
    assert found == {("a", "ok"): (7, 0), ("a", "degraded"): (1, 1), ("b", "ok"): (8, 0), ("c", "ok"): (8, 0)}


def test_each_loss_changes_what_depends_on_it(spark, chain):
    """Every loss is also scored on its own, the long way."""
    schema = "building_id string, date date, Kitchen_occupancy double, total_power double"
    rows = [("B1", days(i), 0.1 * i if i % 3 else None, 100.0 * i if i != 4 else None) for i in range(6)] + [("B2", days(2), None, None)]
    features, models = spark.createDataFrame(rows, schema), dict.fromkeys("abc")
    found = score_ops.outage_impact(features, chain, models, ["Kitchen_occupancy", "total_power", "Kitchen_occupancy"]).collect()
    found = {(r.kind, r.lost, r.output_name): tuple(r)[4:] for r in found}

    def values(table, plan):
        return {(r.building_id, r.date, r.output_name): r for r in score_ops.scored_rows(score_ops.score(table, plan, models), plan).collect()}

    intact = values(features, chain)
    losses = {("sensor", n): (features.withColumn(n, F.lit(None).cast("double")), chain) for n in ("Kitchen_occupancy", "total_power")}
    losses |= {("model", m): (features, score_ops.plan_scoring(chain.spec, None, "abc", [m])) for m in "abc"}
    assert len(found) == len(losses) * 3
    for loss, case in losses.items():
        scores = values(*case)
        for output in chain.outputs:
            pairs = [(r, scores[k]) for k, r in intact.items() if k[2] == output]
            changes = [abs(a.value - b.value) for a, b in pairs if b.value is not None]
            rows, gone, degraded, change = found[*loss, output]
            assert (rows, gone) == (len(pairs), sum(b.value is None for _, b in pairs))
            assert degraded == sum((a.status, b.status) == ("ok", "degraded") for a, b in pairs)
            assert change == (pytest.approx(sum(changes) / len(changes)) if changes else None)
    assert found["model", "c", "predicted_energy"] == (7, 0, 0, 0.0) and found["model", "a", "predicted_occupancy"] == (7, 7, 0, None)


def test_rival_registries(spark, chain):
    rows = [(True, 1.0, 2.0, 0), (True, 3.0, 2.0, 1), (True, None, 5.0, 0), (False, 9.0, 0.0, 0), (True, 4.0, None, 0)]
    scores = spark.createDataFrame(rows, "is_test boolean, total_power double, p double, f int")
    scores = scores.withColumns({"avg_occupancy": F.lit(1.0)} | {model_ops.pred_col(m): F.col("p") for m in "abc"} | {score_ops.fb_col(m): F.col("f") for m in "abc"})
    measures = score_ops.output_measures(scores, chain)
    found = {r.output_name: (r.model_id, r.rows, r.degraded, r.mae, r.r2) for r in measures.collect()}
    assert found["predicted_energy"] == ("b", 2, 1, 1.0, 0.0)
    assert found["predicted_occupancy"] == ("a", 3, 1, 2.0, None)  # a constant label
    assert found["other"] == ("c", 0, 0, None, None)
    rivals = measures.unionByName(measures.withColumn("registry", F.lit("s"))).unionByName(
        measures.withColumns({"registry": F.lit("t"), "mae": F.col("mae") + 1})
    )
    best = {(r.output_name, r.registry): r.best for r in score_ops.best_registries(rivals).collect()}
    assert {k: v for k, v in best.items() if k[0] == "predicted_energy"} == {
        ("predicted_energy", "r"): True, ("predicted_energy", "s"): True, ("predicted_energy", "t"): False,
    }
    assert best["other", "r"] is None


@pytest.fixture(scope="module")
def big(data_dir):
    return os.path.join(data_dir, "sf0.1")


def table(df, keys=KEYS):
    return {tuple(r[k] for k in keys): (r.model_id, r.value, r.status, r.fallbacks) for r in df.collect()}


def test_scores_outside_an_outage_stay(spark, big):
    intact, through = table(jobs.score_outputs(spark, big)), table(jobs.scored_history_window(spark, big))
    assert intact.keys() == through.keys()
    april = {k for k in intact if k[1].month == 4}
    same = lambda a, b: a[0] == b[0] and a[2:] == b[2:] and (a[1] == b[1] or a[1] == pytest.approx(b[1]))
    assert all(same(intact[k], through[k]) for k in intact.keys() - april)
    assert {through[k][1:] for k in april if k[2] == "predicted_occupancy"} == {(None, "skipped", 0)}
    report = read_version(spark, jobs._stage(spark, big, "scores_outages/primary_fallbacks"))
    used = report.where("input_name = 'predicted_occupancy'").collect()
    latest = {}
    for (building, date, output), (_, value, _, _) in through.items():
        if output == "predicted_occupancy" and value is not None and date < dt.date(2024, 4, 1):
            latest[building] = max(latest.get(building, (date, value)), (date, value))
    assert used and all(r.value == pytest.approx(latest[r.building_id][1]) for r in used if r.fallback_type == "last-known")


def test_live_rows_continue_the_stored_days(spark, big):
    got = table(jobs.score_current_state(spark, big))
    assert {k[1] for k in got} == {dt.date(2024, 7, 1)}
    # the long way: features and fallbacks of every day again, with the live rows among them
    live = read_version(spark, jobs._stage(spark, big, "live_days"))
    plan, _ = jobs._scored(spark, big, "primary", predict=False)
    models = jobs._pipelines(jobs.stored_trained(spark, big), "primary")
    features = feature_ops.feature_table(jobs.stored_daily(spark, big).unionByName(live))
    want = table(score_ops.scored_rows(score_ops.score(features, plan, models), plan).where("date = '2024-07-01'"))
    assert got.keys() == want.keys()
    assert all(a[0] == b[0] and a[2:] == b[2:] and (a[1] == b[1] or a[1] == pytest.approx(b[1])) for a, b in ((got[k], want[k]) for k in got))


def test_applications_get_their_outputs_only(spark, big):
    rows = jobs.score_application(spark, big)
    apps = {(r.application_id, r.output_name) for r in jobs.registry_applications(spark, big).where("registry = 'primary' and model_id is not null").collect()}
    assert {(r.application_id, r.output_name) for r in rows.select("application_id", "output_name").distinct().collect()} == apps
    scores = table(jobs.score_outputs(spark, big))
    assert all(scores[r.building_id, r.date, r.output_name][2:] == (r.status, r.fallbacks) for r in rows.collect())


def test_scaling_uses_the_population_deviation(spark, big):
    found = jobs.input_scaling(spark, big).limit(4).collect()
    features, specs = jobs.stored_features(spark, big), jobs.registry_specs(spark, big)
    frames = model_ops.training_frames(features, specs)
    for r in found:
        required = frames[r.registry, r.model_id].required
        values = [x[r.input_name] for x in features.select(*{*required, r.input_name}).collect() if None not in tuple(x)]
        mean = sum(values) / len(values)
        assert r.mean == pytest.approx(mean) and r.std == pytest.approx((sum((v - mean) ** 2 for v in values) / len(values)) ** 0.5)


def test_profile_of_a_daily_column(spark):
    fields = {c: "double" for c in daily_ops.DAILY_COLUMNS} | {"building_id": "string", "date": "date"}
    rows = [tuple({"building_id": "B1", "date": days(i), "Kettle_power": v}.get(c) for c in fields) for i, v in enumerate([1.0, None, 3.0])]
    found = {r.column_name: r for r in daily_ops.daily_profile(spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in fields.items()))).collect()}
    assert tuple(found["Kettle_power"])[2:] == (3, days(0), days(2), 1, 2.0, pytest.approx(2**0.5), 1.0, 3.0)
    assert tuple(found["Fridge_power"])[2:] == (3, days(0), days(2), 3, None, None, None, None)


def test_earliest_readings_in_order_of_arrival(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    rows = [("B1", at(2), "f1", 2), ("B1", at(1), "f2", 9), ("B1", at(1), "f2", 3), ("B1", at(1), "f1", 5), ("B2", at(9), "f1", 1)]
    readings = spark.createDataFrame(rows, "building_id string, observed_at timestamp_ntz, file_path string, line_no int")
    found = update_ops.earliest_readings(readings, 3).collect()
    assert sorted((r.building_id, r["rank"], r.file_path, r.line_no) for r in found) == [("B1", 1, "f1", 5), ("B1", 2, "f2", 3), ("B1", 3, "f2", 9), ("B2", 1, "f1", 1)]


def test_snapshots_expand_after_the_shuffle(spark, big):
    plan = jobs.entity_snapshots(spark, big)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Window")


def test_backtests_never_look_ahead(spark):
    """Thirty days of January to March; the label follows the input."""
    columns = feature_ops.FEATURE_TABLE_COLUMNS
    types = {c: "double" for c in columns} | {"building_id": "string", "date": "date", "day_name": "string"}
    rows = []
    for i in range(90):
        values = {"building_id": "B1", "date": days(i), "Kitchen_occupancy": float(i % 5), "avg_occupancy": 2.0 * (i % 5)}
        rows.append(tuple(values.get(c) for c in columns))
    features = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in types.items()))
    model = model_ops.ModelSpec("m", "m", 0, False, ["predicted_occupancy"], [model_ops.InputSpec(0, "Kitchen_occupancy", "urn:x", False)])
    spec = model_ops.RegistrySpec("r", {"m": model}, {"m": []}, ["m"], False)
    root = fresh_path(spark, "backtest-tests")
    measure = lambda table, name: model_ops.backtest(table, spec, dt.date(2024, 2, 1), f"{root}/{name}/models", f"{root}/{name}/frames")
    (found,) = measure(features, "all")
    assert found[:6] == ("r", dt.date(2024, 2, 1), "m", "trainable", 31, 29) and found[6] > 0.9 and found[7] < 1
    assert measure(features.where("date < '2024-03-01'"), "fewer") == [found]
    (none,) = model_ops.backtest(features, spec, dt.date(2024, 1, 10), f"{root}/x", f"{root}/y")
    assert none[3:] == ("too_few", 9, 0, None, None)


def test_streamed_days_are_scored_once_and_follow_those_before(spark, chain):
    schema = "building_id string, date date, Kitchen_occupancy double, total_power double"
    # the occupancy is last known on day 1, before the second landing
    rows = [("007", days(i), 0.1 * (i + 1) if i < 2 else None, 10.0 * i) for i in range(6)] + [("B2", days(5), None, 1.0)]
    root = fresh_path(spark, "score-stream")

    def stream(rows):
        features = spark.createDataFrame(rows, schema)
        full = features.select(*[F.col(c) if c in features.columns else F.lit(None).cast("double").alias(c) for c in ["building_id", "date", *chain.input_names()]])
        got = stateful.score_new_days(full, chain, dict.fromkeys("abc"), root)
        want = score_ops.scored_rows(score_ops.score(full, chain, dict.fromkeys("abc")), chain)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
        out = sorted(glob.glob(f"{root}/*/out/batch_id=*"), key=os.path.getmtime)
        return len(out), {r.date for r in spark.read.parquet(out[-1]).select("date").distinct().collect()}

    assert stream(rows[:3]) == (1, {days(0), days(1), days(2)})
    assert stream(rows) == (2, {days(3), days(4), days(5)})
    assert stream(rows)[0] == 2
    # an earlier day that changes, or is gone, has all days scored again
    rows[1] = ("007", days(1), 0.7, 10.0)
    assert stream(rows) == (3, {days(i) for i in range(6)})
    assert stream(rows[1:]) == (4, {days(i) for i in range(1, 6)})
