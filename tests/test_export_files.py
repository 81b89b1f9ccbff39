"""CSV exports read from files."""

from __future__ import annotations

import re

import pytest

from voltaic.sources import exports

MANIFEST = (
    "file_path string, building_id string, entity_id string, entity_type string, room string, name string, "
    "property string, value_column string, unit string"
)


def test_export_files_become_lines_and_readings(spark, tmp_path):
    power = tmp_path / "B1" / "Watt W"
    power.mkdir(parents=True)
    (power / "2024 Export+Data Kettle.csv").write_text(
        '"time","W.mean_value"\n"2024-01-01T14:12:00.000+04:00","69.5"\n\n"2024-01-01T15:12:00.000+04:00",""\n'
    )
    (tmp_path / "B1" / "lab.csv").write_text('"%.mean ""x"", y",_time\r\n41,2024-01-02 00:00:00\r\n,2024-01-02 01:00:00')
    (tmp_path / "B1" / "empty.csv").write_text("")
    manifest = spark.createDataFrame(
        [("B1/Watt W/2024 Export+Data Kettle.csv", "B1", "k", "EnergyDevice", "Kitchen", "Kettle", "activePower", "W.mean_value", "WTT")],
        MANIFEST,
    )
    lines = exports.read_export_files(spark, str(tmp_path), manifest)
    kettle, lab = "B1/Watt W/2024 Export+Data Kettle.csv", "B1/lab.csv"
    assert sorted(map(tuple, lines.collect()), key=lambda r: r[1:3]) == [
        ("B1", kettle, 2, "time", "W.mean_value", "2024-01-01T14:12:00.000+04:00", "69.5"),
        ("B1", kettle, 4, "time", "W.mean_value", "2024-01-01T15:12:00.000+04:00", None),
        ("B1", lab, 2, "_time", '%.mean "x", y', "2024-01-02 00:00:00", "41"),
        ("B1", lab, 3, "_time", '%.mean "x", y', "2024-01-02 01:00:00", None),
    ]
    readings = exports.load_meter_exports(lines, manifest).collect()
    assert [(r.entity_id, r.value, r.observed_at.hour, r.line_no) for r in readings] == [("k", 69.5, 14, 2)]


@pytest.mark.parametrize("copied", [0, 10])
def test_lines_are_never_sorted_by_file(spark, tmp_path, monkeypatch, capsys, copied):
    monkeypatch.setattr(exports, "COPIED_FILES", copied)
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text("time,value\n2024-01-01 00:00:00,1\n2024-01-01 01:00:00,2\n")
    manifest = spark.createDataFrame([("a.csv", "B1", "k", "EnergyDevice", "Kitchen", "Kettle", "activePower", "value", "WTT")], MANIFEST)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = exports.read_export_files(spark, str(tmp_path), manifest)
        readings, unmatched = exports.load_meter_exports(lines, manifest), exports.unmatched_export_files(lines, manifest)
        assert sorted((r.file_path, r.line_no, r.value) for r in readings.collect()) == [("a.csv", 2, 1.0), ("a.csv", 3, 2.0)]
        assert [tuple(r) for r in unmatched.collect()] == [("b.csv", "b.csv", "unlisted", 2)]
        capsys.readouterr()
        readings.explain()
        assert not re.search("SortMergeJoin|Sort ", capsys.readouterr().out)
        unmatched.explain()
        assert re.findall(r"(\w+Aggregate)\(", capsys.readouterr().out)[-1] == "HashAggregate"
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
