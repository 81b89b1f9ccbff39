"""Property logs written, appended to and read back; readings too late for their day."""

from __future__ import annotations

import datetime as dt
import json

from test_plans import plan_of
from voltaic.sources import logs
from voltaic.storage import fresh_path
from voltaic.streaming import stateful
from voltaic.streaming.sinks import run

READING = "building_id string, entity_id string, property string, value double, observed_at timestamp_ntz, unit string, seq long"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def test_appended_logs_read_back_in_order_of_arrival(spark):
    path = fresh_path(spark, "log-tests")
    first = [("007", "a,1", "temperature", 20.5, at(2), "CEL", 1), ("007", "a,1", "temperature", 21.0, at(3), "CEL", 2)]
    # an older reading that arrives later, a reading without value, and a log that starts with an append
    second = [("007", "b", "temperature", None, at(1), "CEL", 1), ("007", "d", "doorState", 1.0, at(1), None, 2)]
    logs.write_property_logs(spark.createDataFrame(first, READING), path, seq="seq")
    logs.write_property_logs(spark.createDataFrame(second, READING), path, mode="append", seq="seq")
    lines = logs.read_written_logs(spark, path)
    heads = {(r.log_name, r.unit_text) for r in lines.where("entity_id = 'entity_id'").collect()}
    assert heads == {("temperature_data.csv", "unit"), ("doorState_data.csv", None)}
    got = [tuple(r) for r in logs.read_property_logs(lines).orderBy("property", "line_no").drop("line_no").collect()]
    assert got == [(b, p, e, v, t, u) for b, e, p, v, t, u, _ in (second[1], *first, second[0])]


def test_logs_can_follow_the_time_of_updates(spark):
    path = fresh_path(spark, "log-tests")
    # the older value is written by the later update
    rows = [("B", "a", "temperature", 1.0, at(5), "CEL", 1, at(6)), ("B", "b", "temperature", 2.0, at(1), "CEL", 1, at(7))]
    logs.write_property_logs(spark.createDataFrame(rows, READING + ", updated_at timestamp_ntz"), path, arrival="updated_at")
    got = logs.read_property_logs(logs.read_written_logs(spark, path)).orderBy("line_no").collect()
    assert [r.value for r in got] == [1.0, 2.0]


def test_lines_become_text_after_their_shuffle(spark):
    readings = spark.createDataFrame([("B", "a", "temperature", 1.0, at(5), "CEL", 1)], READING)
    plan = plan_of(logs.ordered_lines(logs.log_lines(readings, "seq")))
    above, below = plan.split("Exchange rangepartitioning")
    assert "concat_ws" in above and "concat_ws" not in below


def notification(spark, delivery, readings):
    """A made-up notification body, one entity per (entity, time)."""
    data = [
        {"id": e, "type": "Sensor", "temperature": {"type": "Property", "value": 20 + delivery, "observedAt": f"{t.isoformat()}.000Z"}}
        for e, t in readings
    ]
    body = json.dumps({"id": f"n{delivery}", "type": "Notification", "subscriptionId": "s", "data": data})
    return spark.createDataFrame(
        [(delivery, at(1), "B1", body)], "delivery_id long, received_at timestamp_ntz, tenant string, body string"
    )


def test_late_readings_are_counted_over_restarts(spark):
    root = fresh_path(spark, "late-tests")
    batches = [
        [("a", at(1, 8)), ("b", at(1, 9))],
        [("a", at(20))],
        [("a", at(1, 10)), ("b", at(1, 11)), ("c", at(2)), ("a", at(20, 1))],  # three behind the watermark
        [("b", at(3))],  # and one more
    ]
    for delivery, readings in enumerate(batches):
        table = notification(spark, delivery, readings)
        table.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = lambda: spark.readStream.schema(table.schema).parquet(f"{root}/landing")
        run(stateful.start_daily_last(stream(), f"{root}/daily", f"{root}/daily-checkpoint", delay="1 day"))
        run(stateful.start_arrivals(stream(), f"{root}/arrivals", f"{root}/arrivals-checkpoint"))
    late = stateful.late_rows(spark, f"{root}/daily", f"{root}/arrivals").collect()
    assert [tuple(r) for r in late] == [("B1", 4)]
    days = stateful.read_daily_last(spark, f"{root}/daily").collect()
    assert {(r.entity_id, r.date.day, r.value) for r in days} == {("a", 1, 20.0), ("b", 1, 20.0), ("a", 20, 22.0)}
