"""Hand-made cases for parsing, the daily roll-up, features and cleaning.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from voltaic.functions.parsing import entity_parts, finite_number, wall_clock
from voltaic.operators import daily, features
from voltaic.operators.daily import DAILY_COLUMNS


def test_wall_clock_drops_offsets(spark):
    texts = [
        "2024-03-04T01:30:00+04:00", "2024-03-04T01:30:00.000Z", " 2024-03-04 01:30:00 ",
        "2024-03-04T23:30:00-05:00", "2024", "", "#ERROR", "2024-13-01T00:00:00", "2024-02-30 10:00:00",
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", wall_clock("t").alias("w")
    ).collect()
    got = {r.t: r.w for r in rows}
    assert got["2024-03-04T01:30:00+04:00"] == dt.datetime(2024, 3, 4, 1, 30)
    assert got["2024-03-04T01:30:00.000Z"] == dt.datetime(2024, 3, 4, 1, 30)
    assert got[" 2024-03-04 01:30:00 "] == dt.datetime(2024, 3, 4, 1, 30)
    assert got["2024-03-04T23:30:00-05:00"] == dt.datetime(2024, 3, 4, 23, 30)
    for bad in ["2024", "", "#ERROR", "2024-13-01T00:00:00", "2024-02-30 10:00:00"]:
        assert got[bad] is None


def test_finite_numbers_only(spark):
    texts = ["12.5", " 7 ", "-1e3", ".5", "nan", "inf", "1d", "n/a", "1,5", "--", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", finite_number("t").alias("v")
    ).collect()
    got = {r.t: r.v for r in rows}
    assert got["12.5"] == 12.5 and got[" 7 "] == 7.0 and got["-1e3"] == -1000.0 and got[".5"] == 0.5
    for bad in ["nan", "inf", "1d", "n/a", "1,5", "--", "", None]:
        assert got[bad] is None


@pytest.mark.parametrize(
    "urn, expected",
    [
        ("urn:ngsi-ld:Sensor:Lab_Door_Left", ("Sensor", "Lab", "Door_Left")),
        ("urn:ngsi-ld:Sensor:Kitchen:Motion", ("Sensor", "Unknown", "Unknown")),
        ("urn:ngsi-ld:Sensor:Lobby", ("Sensor", "Lobby", "")),
        ("urn:ngsi-ld:EnergyDevice:Kitchen:Kettle", ("EnergyDevice", "Kitchen", "Kettle")),
        ("a:b", ("Unknown", "Unknown", "Unknown")),
    ],
)
def test_entity_parts(spark, urn, expected):
    p = entity_parts("id")
    row = spark.createDataFrame([(urn,)], "id string").select(p["type"], p["room"], p["name"]).first()
    assert tuple(row) == expected


def readings(spark, rows):
    return spark.createDataFrame(
        rows,
        "building_id string, entity_id string, property string, value double, "
        "observed_at timestamp_ntz, line_no bigint",
    )


D = dt.datetime(2024, 3, 4)
KETTLE = "urn:ngsi-ld:EnergyDevice:Kitchen:Kettle"


def test_last_reading_of_the_day(spark):
    r = readings(spark, [
        ("B", KETTLE, "activePower", 10.0, D.replace(hour=1), 1),
        ("B", KETTLE, "activePower", 30.0, D.replace(hour=13), 2),
        ("B", KETTLE, "activePower", 30.0, D.replace(hour=13), 3),
        ("B", KETTLE, "activePower", None, D.replace(hour=20), 4),
    ])
    out = daily.last_reading_per_day(r, ["line_no"]).collect()
    assert len(out) == 1 and out[0].value == 30.0 and out[0].readings == 3


def test_room_means_and_building_mean(spark):
    r = readings(spark, [
        ("B", "urn:ngsi-ld:Sensor:Lab_Temperature", "temperature", 20.0, D, 1),
        ("B", "urn:ngsi-ld:Sensor:Lab_Temperature2", "temperature", 22.0, D, 2),
        ("B", "urn:ngsi-ld:Sensor:Kitchen_Temperature", "temperature", 27.0, D, 3),
        ("B", KETTLE, "activePower", 5.0, D, 4),
    ])
    table = daily.daily_from_readings(r, ["line_no"]).first()
    assert table.Lab_temperature == 21.0
    assert table.Kitchen_temperature == 27.0
    assert table.avg_temperature == pytest.approx(23.0)
    assert table.total_power == 5.0 and table.Kettle_power == 5.0


def test_day_without_power_is_zero_total_and_unpowered_building_has_no_rows(spark):
    r = readings(spark, [
        ("B", KETTLE, "activePower", 5.0, D, 1),
        ("B", "urn:ngsi-ld:Sensor:Lab_Temperature", "temperature", 20.0, D + dt.timedelta(days=1), 2),
        ("C", "urn:ngsi-ld:Sensor:Lab_Temperature", "temperature", 20.0, D, 3),
    ])
    rows = {(x.building_id, x.date): x for x in daily.daily_from_readings(r, ["line_no"]).collect()}
    assert set(rows) == {("B", D.date()), ("B", (D + dt.timedelta(days=1)).date())}
    second = rows[("B", (D + dt.timedelta(days=1)).date())]
    assert second.Kettle_power is None and second.total_power == 0.0
    exported = daily.encode_missing(daily.daily_from_readings(r, ["line_no"]))
    assert {x.Kettle_power for x in exported.collect()} == {5.0, -1.0}


def test_duplicate_log_lines_change_nothing(spark):
    base = [("B", KETTLE, "activePower", float(i), D + dt.timedelta(hours=i), i) for i in range(5)]
    doubled = base + [(b, e, p, v, t, n + 100) for b, e, p, v, t, n in base]
    one = daily.daily_from_readings(readings(spark, base), ["line_no"]).collect()
    two = daily.daily_from_readings(readings(spark, doubled), ["line_no"]).collect()
    assert one == two


def daily_rows(spark, powers, temps=None):
    rows = []
    for i, p in enumerate(powers):
        d = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        vals = {c: None for c in DAILY_COLUMNS}
        vals.update(building_id="B", date=d, total_power=p, Fridge_power=p,
                    day_of_week=d.weekday(), day_name=d.strftime("%A"),
                    is_weekend=int(d.weekday() >= 5), month=d.month, day_of_month=d.day)
        if temps is not None:
            vals["Kitchen_temperature"] = temps[i]
        rows.append(tuple(vals[c] for c in DAILY_COLUMNS))
    schema = ", ".join(
        f"{c} {'string' if c in ('building_id', 'day_name') else 'date' if c == 'date' else 'int' if c in ('day_of_week', 'is_weekend', 'month', 'day_of_month') else 'double'}"
        for c in DAILY_COLUMNS
    )
    return spark.createDataFrame(rows, schema)


def test_rolling_mean_needs_every_row(spark):
    t = daily_rows(spark, [1.0] * 7, temps=[1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0])
    out = features.feature_table(t).orderBy("date").collect()
    assert [r.temp_rolling_3d for r in out] == [None, None, 2.0, None, None, None, 6.0]


def test_anomaly_flag(spark):
    out = features.feature_table(daily_rows(spark, [10.0] * 6 + [80.0])).orderBy("date").collect()
    assert [r.synthetic_anomaly for r in out] == [0.0] * 6 + [1.0]


def test_derived_labels(spark):
    t = daily_rows(spark, [1.0]).withColumns(
        {"Kitchen_temperature": F.lit(22.0), "avg_humidity": F.lit(45.0), "avg_occupancy": F.lit(0.5)}
    )
    r = features.feature_table(t).first()
    assert (r.synthetic_co2, r.synthetic_lighting, r.synthetic_comfort_index) == (700.0, 0.4, 1.0)
    assert r.synthetic_hvac_setpoint == 20.0 and r.synthetic_air_quality == pytest.approx(0.75)
    blank = features.feature_table(daily_rows(spark, [1.0])).first()
    assert blank.synthetic_comfort_index is None and blank.synthetic_hvac_setpoint is None
