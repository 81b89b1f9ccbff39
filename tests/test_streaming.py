"""Streams equal their batch jobs, also when stopped and restarted mid-way.

The tables are split into several files that land in two steps; the first
run sees only the first files, the second resumes from the checkpoint.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from voltaic.operators import daily as daily_ops
from voltaic.sources import exports as export_src
from voltaic.sources import notifications as notes
from voltaic.streaming import ingest, stateful
from voltaic.storage import fresh_path
from voltaic.streaming.sinks import latest_rows, run, write_batch


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def land(spark, table, key, parts, landing):
    """Write ``table`` as ``parts`` files (by ranges of ``key``) into ``landing``."""
    ranked = table.withColumn("__part", F.ntile(parts).over(Window.orderBy(key)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(landing, f"part{p}")
        ranked.filter(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def two_landings(spark, table, key, start, read, tmp):
    """Run ``start(stream, out, checkpoint)`` over 2 of 3 files, then all 3."""
    staging = os.path.join(tmp, "staging")
    landing = os.path.join(tmp, "landing")
    os.makedirs(landing)
    parts = land(spark, table, key, 3, staging)
    out, ckpt = os.path.join(tmp, "out"), os.path.join(tmp, "ckpt")
    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + f))
    stream = lambda: spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    run(start(stream(), out, ckpt))
    read(spark, out).count()
    for f in os.listdir(parts[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(parts[2], f), os.path.join(landing, "part3" + f))
    run(start(stream(), out, ckpt))
    return read(spark, out)


def test_keyed_results_read_every_batch_once(spark):
    path, schema = fresh_path(spark, "stream-tests"), "id string, v int"
    write = lambda n, *rows: write_batch(spark.createDataFrame(list(rows), schema), path, n)
    read = lambda: {r.id: r.v for r in latest_rows(spark, path, schema, ["id"]).collect()}
    assert read() == {}
    write(0, ("007", 1), ("b", 1))
    write(1, ("b", 2), (None, 5))
    assert read() == read() == {"007": 1, "b": 2, None: 5}
    write(0, ("007", 9))  # covered by the view, so it is not read again
    write(2)
    write(10, ("b", None), ("c", 3))
    assert read() == {"007": 1, "b": None, None: 5, "c": 3}
    write(11, ("c", 4))
    os.remove(f"{path}/batch_id=11/_SUCCESS")  # as if still being written
    assert read()["c"] == 3
    write(11, ("c", 4))
    assert read()["c"] == 4


def test_meter_exports_stream(spark, sf):
    lines = spark.read.parquet(f"{sf}/meter_exports.parquet")
    manifest = spark.read.parquet(f"{sf}/series_files.parquet")
    tmp = fresh_path(spark, "stream-tests")
    got = two_landings(
        spark, lines, "file_path",
        lambda s, o, c: ingest.start_meter_exports(s, manifest, o, c),
        ingest.read_meter_exports, tmp,
    )
    assert_same_rows(got, export_src.load_meter_exports(lines, manifest).toPandas(), "exports")


@pytest.fixture(scope="module")
def bodies(spark, sf):
    return spark.read.parquet(f"{sf}/notifications.parquet")


def test_notification_logs_stream(spark, bodies):
    tmp = fresh_path(spark, "stream-tests")
    got = two_landings(spark, bodies, "delivery_id", ingest.start_notification_logs,
                     ingest.read_notification_logs, tmp)
    assert_same_rows(got, notes.flatten_notifications(bodies).toPandas(), "logs")
    counters = ingest.read_notification_counters(spark, os.path.join(tmp, "out"))
    assert_same_rows(counters, notes.notification_stats(bodies).toPandas(), "counters")


def test_notification_stats_stream(spark, bodies):
    got = two_landings(spark, bodies, "delivery_id", ingest.start_notification_stats,
                     ingest.read_notification_stats, fresh_path(spark, "stream-tests"))
    assert_same_rows(got, notes.notification_stats(bodies).toPandas(), "stats")


def test_current_state_stream(spark, bodies):
    got = two_landings(spark, bodies, "delivery_id", ingest.start_current_state,
                     ingest.read_current_state, fresh_path(spark, "stream-tests"))
    flat = notes.readings_from_notifications(notes.flatten_notifications(bodies))
    expected = flat.groupBy("building_id", "entity_id", "property").agg(
        F.max_by(F.struct("value", "observed_at", "unit"), F.struct("delivery_id", "entity_pos")).alias("l"),
        F.count(F.lit(1)).alias("updates"),
    ).select("building_id", "entity_id", "property", "l.value", "l.observed_at", "l.unit", "updates")
    assert_same_rows(got, expected.toPandas(), "state")


def test_dedupe_stream(spark, bodies):
    got = two_landings(spark, bodies, "delivery_id", stateful.start_dedupe,
                     stateful.read_dedupe, fresh_path(spark, "stream-tests"))
    assert_same_rows(got, notes.dedupe_notifications(bodies).toPandas(), "dedupe")


def test_daily_stream_with_enough_delay(spark, bodies):
    got = two_landings(
        spark, bodies, "delivery_id",
        lambda s, o, c: stateful.start_daily_last(s, o, c, delay="400 days"),
        stateful.read_daily_last, fresh_path(spark, "stream-tests"),
    )
    flat = notes.readings_from_notifications(notes.flatten_notifications(bodies))
    expected = daily_ops.last_reading_per_day(flat, ["delivery_id", "entity_pos"]).drop("readings")
    assert_same_rows(got, expected.toPandas(), "daily")


def test_daily_stream_with_short_delay_only_loses_late_rows(spark, bodies):
    got = two_landings(
        spark, bodies, "delivery_id",
        lambda s, o, c: stateful.start_daily_last(s, o, c, delay="1 hour"),
        stateful.read_daily_last, fresh_path(spark, "stream-tests"),
    )
    flat = notes.readings_from_notifications(notes.flatten_notifications(bodies))
    full = daily_ops.last_reading_per_day(flat, ["delivery_id", "entity_pos"])
    keys = ["building_id", "entity_id", "property", "date"]
    assert got.join(full, keys, "left_anti").count() == 0


def test_entity_snapshot_stream_equals_batch(spark, data_dir):
    from voltaic.plans import jobs, streams

    small = os.path.join(data_dir, "sf0.001")
    got = streams.stream_entity_snapshots(spark, small)
    assert_same_rows(got, jobs.entity_snapshots(spark, small).toPandas(), "snapshots")


def test_notification_scores_stream_in_two_landings(spark, sf, bodies):
    from voltaic.operators import daily as daily_ops
    from voltaic.operators import features as feature_ops
    from voltaic.operators import scoring as score_ops
    from voltaic.plans import jobs

    spec = jobs.registry_specs(spark, sf)["primary"]
    models = jobs._pipelines(jobs.stored_trained(spark, sf), "primary")
    plan = score_ops.plan_scoring(spec, None, models)

    got = two_landings(
        spark, bodies, "delivery_id",
        lambda s, o, c: stateful.start_notification_scores(s, score_ops.rescorer(plan, models), o, c),
        stateful.read_notification_scores, fresh_path(spark, "stream-tests"),
    )
    flat = notes.readings_from_notifications(notes.flatten_notifications(bodies))
    days = daily_ops.wide_days_from_readings(flat, ["delivery_id", "entity_pos"])
    features = feature_ops.feature_table(daily_ops.keep_powered(days))
    want = score_ops.scored_rows(score_ops.score(features, plan, models), plan)
    assert_same_rows(got, want.toPandas(), "scores")


def test_stream_score_over_several_batches(spark, sf):
    from voltaic.operators import scoring as score_ops
    from voltaic.plans import jobs

    features = jobs.stored_features(spark, sf)
    spec = jobs.registry_specs(spark, sf)["primary"]
    models = jobs._pipelines(jobs.stored_trained(spark, sf), "primary")
    plan = score_ops.plan_scoring(spec, None, models)
    got = two_landings(
        spark, features, "date",
        lambda s, o, c: stateful.start_stream_score(s, plan, models, o, c),
        stateful.read_stream_scores, fresh_path(spark, "stream-tests"),
    )
    want = score_ops.scored_rows(score_ops.score(features, plan, models), plan)
    assert_same_rows(got, want.toPandas(), "stream scores")

