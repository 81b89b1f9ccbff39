"""Text logs that grow with a stream, and CSV exports with columns in any order. All rows are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from test_stores import MANIFEST
from voltaic.sources import exports, logs
from voltaic.storage import fresh_path
from voltaic.streaming import ingest
from voltaic.streaming.sinks import read_batches, run, write_batch

LINES = (
    "building_id string, file_path string, line_no int, time_header string, value_header string, time_text string, value_text string"
)


@pytest.fixture(scope="module")
def manifest(spark):
    files = [
        ("f1", "007", "k,1", "EnergyDevice", "Lab", "Kettle", "activePower", "value", None),
        ("f2", "007", 'o"2', "EnergyDevice", "Lab", "Oven", "activePower", "value", "WTT"),
        ("f3", "007", "door", "Sensor", "Lab", "Door", "doorState", "state", None),
    ]
    return spark.createDataFrame(files, MANIFEST)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        ("007", f, n, "time", "state" if f == "f3" else "value", f"2024-01-{n:02d} 10:00:00", None if n == 4 else f"{n}.25")
        for f in ("f1", "f2", "f3") for n in range(2, 9)
    ]
    return spark.createDataFrame([*rows, rows[0]], LINES)


def text_lines(path):
    """The lines of every log on disk."""
    found = collections.defaultdict(list)
    for folder, _, names in os.walk(path.removeprefix("file:")):
        log = "/".join(p for p in folder.split("/") if p.startswith(("building_id", "log_name")))
        for name in sorted(names):
            if name.endswith(".txt"):
                with open(os.path.join(folder, name)) as f:
                    found[log] += f.read().splitlines()
    return found


def test_streamed_logs_equal_one_load_even_after_a_kill(spark, lines, manifest):
    root = fresh_path(spark, "log-tests")
    for part in ("f1", "f3", "f2"):  # the series without a unit comes first
        lines.where(F.col("file_path") == part).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    stream = lambda: spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(f"{root}/landing")
    start = lambda: run(ingest.start_property_logs(stream(), manifest, f"{root}/out", f"{root}/checkpoint"))
    start()
    first = text_lines(f"{root}/out/logs")
    # as if the last batch had been written, but not committed
    commits = os.path.join(root.removeprefix("file:"), "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    start()
    after = text_lines(f"{root}/out/logs")
    assert {k: sorted(v) for k, v in after.items()} == {k: sorted(v) for k, v in first.items()}
    power = after["building_id=007/log_name=activePower_data.csv"]
    assert [x for x in power if "observedAt" in x] == ["entity_id,activePower,observedAt,unit"]
    assert '"k,1",2.25,2024-01-02T10:00:00.000Z,' in power and '"o""2",3.25,2024-01-03T10:00:00.000Z,WTT' in power
    assert "entity_id,doorState,observedAt" in after["building_id=007/log_name=doorState_data.csv"]
    readings = exports.load_meter_exports(lines, manifest)
    whole = logs.write_property_logs(readings, f"{root}/whole", seq="line_no")
    assert sorted(map(tuple, ingest.read_property_logs(spark, f"{root}/out").collect())) == sorted(map(tuple, whole.collect()))


def test_written_readings_come_back_as_they_were(spark, lines, manifest):
    path = fresh_path(spark, "log-tests")
    readings = exports.load_meter_exports(lines, manifest)
    cut = F.lit(dt.datetime(2024, 1, 5)).cast("timestamp_ntz")
    logs.write_property_logs(readings.where(F.col("observed_at") < cut), path, "fresh", "line_no")
    logs.write_property_logs(readings.where(F.col("observed_at") >= cut), path, "append", "line_no")
    back = logs.written_readings(spark, path).collect()
    columns = ["building_id", "property", "entity_id", "value", "observed_at", "unit"]
    order = lambda rows: sorted((tuple(r[c] for c in columns) for r in rows), key=str)
    assert order(back) == order(readings.collect())
    power = sorted((r.line_no, r.observed_at) for r in back if r.property == "activePower")
    assert [n for n, _ in power] == list(range(1, 14)) and [t for _, t in power] == sorted(t for _, t in power)
    assert logs.written_readings(spark, path + "-none").count() == 0


def test_ids_keep_their_zeros_in_folders(spark):
    path = fresh_path(spark, "log-tests")
    write_batch(spark.createDataFrame([("007", 1)], "building_id string, n int"), path, 0, ["building_id"])
    (row,) = read_batches(spark, path, "n int, building_id string").collect()
    assert (row.building_id, row.n, row.batch_id) == ("007", 1, 0)


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    write = lambda name, text: (tmp_path / "exports" / name).write_text(text)
    write("kettle.csv", "result,_time,W.mean_value,Kettle,timestamp,_value\nr1,2024-01-01 00:00:00,1,2,x,3\nr1,2024-01-01 01:00:00,1.5,n/a,x,\nr1,2024-01-01 02:00:00,,,x,\n")
    write("lab.csv", "humidity,other,Time\n41,7,2024-01-01 00:00:00\n42,8,\n")
    write("wrong.csv", "time,other\n2024-01-01 00:00:00,5\n")
    files = [
        ("exports/kettle.csv", "B1", "k", "EnergyDevice", "Lab", "Kettle", "activePower", "ignored", "WTT"),
        ("exports/lab.csv", "B1", "s", "Sensor", "Lab", "Air", "relativeHumidity", "humidity", "P1"),
        ("exports/wrong.csv", "B1", "w", "Sensor", "Lab", "Air", "temperature", "degrees", "CEL"),
        ("exports/absent.csv", "B1", "a", "Sensor", "Lab", "Air", "temperature", "degrees", "CEL"),
    ]
    manifest = spark.createDataFrame(files, MANIFEST)
    lines = exports.read_export_files(spark, str(tmp_path), manifest)
    found = exports.load_meter_exports(lines, manifest).collect()
    assert sorted((r.entity_id, r.line_no, r.value) for r in found) == [("k", 2, 3.0), ("k", 3, 1.5), ("s", 2, 41.0)]
    reasons = {(r.file_path[8:], r.line_no): r.reason for r in exports.quarantine_export_lines(lines, manifest).collect()}
    assert reasons == {("kettle.csv", 4): "gap", ("lab.csv", 3): "bad_time", ("wrong.csv", 2): "bad_header"}
    assert [r.file_path for r in exports.unmatched_export_files(lines, manifest).collect()] == ["exports/absent.csv"]
    summary = {r.entity_id: (r.lines, r.accepted, r.accepted_share) for r in exports.export_ingest_summary(lines, manifest).collect()}
    assert summary == {"k": (3, 2, pytest.approx(2 / 3)), "s": (2, 1, 0.5), "w": (1, 0, 0.0), "a": (0, 0, None)}
