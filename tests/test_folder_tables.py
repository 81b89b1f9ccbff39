"""Stream jobs over tables stored as folders of part files, as clusters write them."""

from __future__ import annotations

import os

from compare import assert_same_rows
from pyspark.sql import functions as F

from voltaic.plans import jobs, streams
from voltaic.sources import notifications as notes

TABLES = ["notifications", "meter_exports", "series_files", "property_logs", "places", "entity_docs", "subscriptions", "model_registry"]


def test_streams_read_every_part_file(spark, data_dir, tmp_path):
    base = str(tmp_path)
    for name in TABLES:
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(base, f"{name}.parquet"))
    bodies = spark.read.parquet(os.path.join(base, "notifications.parquet"))
    assert_same_rows(streams.dedupe_notifications_stream(spark, base), notes.dedupe_notifications(bodies).toPandas(), "dedupe")
    assert_same_rows(streams.notification_stats_stream(spark, base), jobs.notification_stats(spark, base).toPandas(), "stats")
    loaded = jobs.load_meter_exports(spark, base)
    assert streams.stream_meter_exports(spark, base).count() == loaded.count() > 0
    # a file that lands later is added to what was counted before; this redelivery is made up
    again = bodies.where("body like '{%}'").limit(1).withColumn("delivery_id", F.lit(10**9).cast("long")).withColumn(
        "received_at", F.expr("received_at + interval 100 days")
    )
    again.write.mode("append").parquet(os.path.join(base, "notifications.parquet"))
    bodies = spark.read.parquet(os.path.join(base, "notifications.parquet"))
    assert_same_rows(streams.dedupe_notifications_stream(spark, base), notes.dedupe_notifications(bodies).toPandas(), "again")


def test_text_after_a_body_is_malformed(spark):
    # bodies made up for this test
    good = '{"id": "n", "type": "Notification", "data": [{"id": "a", "type": "T"}]}'
    bodies = [good, good + " x", good + good, good + "," + good, good + "],[1", "[1]", " ", "{}"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "delivery_id long, body string")
    got = [r.reason for r in notes.classify_notifications(df).orderBy("delivery_id").collect()]
    assert got == [None, *["malformed"] * 5, "empty", "no_data"]


def test_exports_without_a_valid_line_give_an_empty_table(spark, data_dir, tmp_path):
    base = str(tmp_path)
    for name in TABLES:
        table = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        if name == "meter_exports":
            table = table.limit(5).withColumn("time_text", F.lit("#ERROR"))
        table.write.parquet(os.path.join(base, f"{name}.parquet"))
    assert jobs.load_meter_exports(spark, base).count() == 0
    assert streams.stream_meter_exports(spark, base).count() == 0
