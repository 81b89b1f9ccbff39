"""Energy from power, silent series, daily means, completed logs, and what a late reading re-scores.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from test_plans import plan_of
from test_stores import MANIFEST
from test_text_logs import LINES
from voltaic.operators import daily, explain
from voltaic.plans import jobs
from voltaic.sources import exports, logs
from voltaic.storage import fresh_path, read_version
from voltaic.streaming import stateful
from voltaic.streaming.sinks import run

LOG = "building_id string, log_name string, line_no bigint, entity_id string, value_text string, observed_at_text string, unit_text string"


@pytest.fixture(scope="module")
def times(spark):
    files = [("f1", "B1", "k", "EnergyDevice", "Lab", "Kettle", "activePower", "value", "WTT"), ("f2", "B1", "k", "EnergyDevice", "Lab", "Kettle", "activePower", "value", "WTT")]
    rows = [
        ("f1", 2, "01 12:00:00", "100"), ("f1", 3, "01 22:00:00", "60"), ("f1", 4, "02 02:00:00", ""), ("f1", 5, "02 03:00:00", "nan"),
        ("f1", 6, "02 05:00:00", "7"), ("f2", 2, "01 12:00:00", "200"), ("f2", 3, "02 03:00:00", None), ("f2", 4, "02 06:00:00", "x"), ("f2", 9, "99", "1"),
    ]
    lines = [("B1", f, n, "time", "value", f"2024-01-{t}", v) for f, n, t, v in rows]
    lines += [lines[0], ("B1", "f1", 7, "when", "value", "2024-01-03 00:00:00", "1")]
    return exports.series_times(spark.createDataFrame(lines, LINES), spark.createDataFrame(files, MANIFEST))


def test_silent_stretches(times):
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    found = {(r.started_at, r.ended_at, r.missed) for r in exports.series_outages(times).collect()}
    assert found == {(at(2, 2), at(2, 5), 2), (at(2, 6), None, 1)}


def test_silence_is_followed_backwards(spark):
    """No row looks at all later ones, which would take a long series the square of its length."""
    files = [("f1", "B1", "k", "EnergyDevice", "Lab", "Kettle", "activePower", "value", "WTT")]
    values = [None, "1", "", "x", "2", None]
    lines = [("B1", "f1", n, "time", "value", f"2024-01-01 0{n}:00:00", v) for n, v in enumerate(values)]
    lines.append(("B1", "f1", 9, "time", "value", "2024-01-01 03:00:00", "5"))
    outages = exports.series_outages(exports.heard_times(spark.createDataFrame(lines, LINES), spark.createDataFrame(files, MANIFEST)))
    found = {(r.started_at.hour, r.ended_at and r.ended_at.hour, r.missed) for r in outages.collect()}
    assert found == {(0, 1, 1), (2, 3, 1), (5, None, 1)}
    assert "unboundedfollowing" not in plan_of(outages)


def test_power_is_split_at_midnight(spark, times):
    counters = spark.createDataFrame([("B1", "k", dt.date(2024, 1, 3), 4.5)], "building_id string, entity_id string, date date, value double")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = {r.date.day: (r.energy_kwh, r.covered_hours, r.counter_kwh) for r in daily.energy_from_power(times, counters).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {
        1: (pytest.approx((200 * 10 + 60 * 2) / 1000), 12.0, None), 2: (pytest.approx((60 * 2 + 7) / 1000), 3.0, None), 3: (None, 0.0, 4.5),
    }


def test_means_count_repeated_readings_once(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    rows = [(at(1), 1, 4.0), (at(1), 2, 6.0), (at(5), 3, 10.0), (at(6), 4, None), (None, 5, 9.0)]
    readings = spark.createDataFrame([("B1", "k", "activePower", *r) for r in rows], "building_id string, entity_id string, property string, observed_at timestamp_ntz, line_no long, value double")
    assert [r.value for r in daily.mean_reading_per_day(readings, "line_no").collect()] == [8.0]


def test_logs_are_completed_once(spark):
    stamp = "2024-01-01T00:00:00.000Z"
    lines = spark.createDataFrame([("B1", "activePower_data.csv", 1, "entity_id", "activePower", "observedAt", "unit"), ("B1", "activePower_data.csv", 9, "k", "5.0", stamp, "WTT")], LOG)
    at = lambda d: dt.datetime(2024, 1, d)
    rows = [("k", "activePower", at(1), "f", 2, 6.0), ("k", "activePower", at(3), "f", 4, 1.0), ("k", "activePower", at(3), "f", 5, 2.5), ("a", "activePower", at(3), "f", 1, 3.0), ("k", "doorState", at(2), "g", 2, 1.0)]
    exported = spark.createDataFrame([("B1", *r, None) for r in rows], "building_id string, entity_id string, property string, observed_at timestamp_ntz, file_path string, line_no int, value double, unit string")
    added = logs.missing_lines(exported, lines)
    found = sorted((r.log_name, r.line_no, r.entity_id, r.value_text) for r in added.collect())
    assert found == [
        ("activePower_data.csv", 10, "a", "3.0"), ("activePower_data.csv", 11, "k", "2.5"),
        ("doorState_data.csv", 1, "entity_id", "doorState"), ("doorState_data.csv", 2, "k", "1.0"),
    ]
    assert logs.missing_lines(exported, lines.unionByName(added)).count() == 0


def test_missing_readings_take_one_shuffle(spark):
    stamp = "2024-01-01T00:00:00.000Z"
    lines = spark.createDataFrame([("B1", "activePower_data.csv", 2, e, v, stamp, None) for e, v in (("k", "5.0"), (None, "1"), ("a", "x"))], LOG)
    rows = [(e, "activePower", dt.datetime(2024, 1, 1), "f", n, float(n), "WTT") for n, e in enumerate(["k", None, "a", "a"])]
    exported = spark.createDataFrame([("B1", *r) for r in rows], "building_id string, entity_id string, property string, observed_at timestamp_ntz, file_path string, line_no int, value double, unit string")
    missing = logs.missing_readings(exported, lines)
    plan = plan_of(missing)
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert {(r.entity_id, r.value) for r in missing.collect()} == {(None, 1.0), ("a", 3.0)}


def test_completed_logs_hold_every_export(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    added = jobs.backfill_property_logs(spark, base)
    completed = read_version(spark, jobs._stage(spark, base, "logs_completed"))
    assert added.count() > 0 and logs.missing_lines(jobs.meter_readings(spark, base), completed).count() == 0
    assert completed.groupBy("building_id", "log_name", "line_no").count().where("count > 1").count() == 0


def test_top_factors_by_size_then_order(spark):
    values = [("a", 0.5), ("b", -2.0), ("c", 2.0), ("d", 0.0), ("e", -0.5)]
    rows = [("m", "B1", dt.date(2024, 1, 1), i, n, 1.0, v, 0.0) for i, (n, v) in enumerate(values)]
    found = explain.top_factors(spark.createDataFrame(rows, explain.ATTRIBUTION_SCHEMA)).collect()
    assert sorted((r["rank"], r.input_name, r.direction) for r in found) == [(1, "b", "decreases"), (2, "c", "increases"), (3, "a", "increases")]


def test_a_late_reading_scores_again_from_its_day_on(spark):
    def body(day, watts):
        power = {"type": "Property", "value": watts, "observedAt": f"2024-01-{day:02d}T10:00:00.000Z"}
        entity = {"id": "urn:ngsi-ld:EnergyDevice:Lab:Kettle", "type": "EnergyDevice", "activePower": power}
        return json.dumps({"id": f"n{day}-{watts}", "type": "Notification", "subscriptionId": "s", "data": [entity]})

    schema = "delivery_id bigint, received_at timestamp_ntz, tenant string, body string"
    root, asked = fresh_path(spark, "late-tests"), []

    def rescore(days, since):
        asked.append({r.building_id: r.since.day for r in since.collect()})
        rows = days.join(since, "building_id").where("date >= since")
        return rows.select(
            F.lit("r").alias("registry"), "building_id", "date", F.lit("power").alias("output_name"), F.lit("m").alias("model_id"),
            F.col("total_power").alias("value"), F.lit("ok").alias("status"), F.lit(0).alias("fallbacks"),
        )

    def land(deliveries):
        rows = [(i, dt.datetime(2024, 2, 1), "007", body(day, watts)) for i, day, watts in deliveries]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/in")
        run(stateful.start_notification_scores(spark.readStream.schema(schema).parquet(f"{root}/in"), rescore, f"{root}/out", f"{root}/checkpoint"))

    land([(i, i, 10.0 * i) for i in range(1, 9)])
    land([(9, 6, 99.0)])
    assert asked == [{"007": 1}, {"007": 6}]
    scores = stateful.read_notification_scores(spark, f"{root}/out").collect()
    assert {(r.building_id, r.date.day): r.value for r in scores} == {("007", d): 99.0 if d == 6 else 10.0 * d for d in range(1, 9)}
