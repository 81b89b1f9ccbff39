"""Jobs without a SQL statement, checked against plain-Python versions on the
smallest and the odd tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
import re

import pytest

from voltaic.plans import jobs

NON_PROPERTY = {"id", "type", "@context", "refRoom", "refFloor", "refBuilding"}
TIME = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?$")
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
WS = " \t\n\x0b\f\r"


def wall(text):
    if not isinstance(text, str):
        return None
    m = TIME.match(text.strip(WS))
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    except ValueError:
        return None


def number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v) if math.isfinite(v) else None
    if isinstance(v, str) and NUMBER.match(v.strip(WS)):
        x = float(v.strip(WS))
        return x if math.isfinite(x) else None
    return None


def classify(body):
    if body is None or body.strip(WS) == "":
        return "empty", None
    try:
        doc = json.loads(body.strip(WS))
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    data = doc.get("data")
    if not isinstance(data, list) or not data:
        return "no_data", doc
    return None, doc


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def deliveries(spark, sf):
    return spark.read.parquet(f"{sf}/notifications.parquet").collect()


def test_quarantine_and_flatten(spark, sf, deliveries):
    want_q, want_f = {}, {}
    for d in deliveries:
        reason, doc = classify(d.body)
        if reason:
            want_q[d.delivery_id] = reason
            continue
        sub = doc.get("subscriptionId") if isinstance(doc.get("subscriptionId"), str) else "unknown"
        for pos, ent in enumerate(doc["data"]):
            if not isinstance(ent, dict):
                continue
            eid = ent.get("id") if isinstance(ent.get("id"), str) else "unknown"
            etype = ent.get("type") if isinstance(ent.get("type"), str) else "unknown"
            for key, attr in ent.items():
                if key in NON_PROPERTY or not isinstance(attr, dict) or attr.get("type") != "Property":
                    continue
                obs = attr.get("observedAt")
                if not isinstance(obs, str) or obs == "":
                    continue
                unit = attr.get("unitCode") if isinstance(attr.get("unitCode"), str) else None
                want_f[(d.delivery_id, pos, key)] = (
                    d.tenant, eid, etype, number(attr.get("value")), wall(obs), unit, sub
                )
    got_q = {r.delivery_id: r.reason for r in jobs.quarantine_notifications(spark, sf).collect()}
    assert got_q == want_q
    got_f = {(r.delivery_id, r.entity_pos, r.property):
             (r.building_id, r.entity_id, r.entity_type, r.value, r.observed_at, r.unit, r.subscription_id)
             for r in jobs.flatten_notifications(spark, sf).collect()}
    assert got_f == want_f


def test_stats(spark, sf, deliveries):
    want = {}
    for d in deliveries:
        w = want.setdefault(d.tenant, [0, 0, 0, 0])
        w[0] += 1
        reason, doc = classify(d.body)
        if reason in ("empty", "malformed"):
            w[3] += 1
            continue
        if reason:
            continue
        for ent in doc["data"]:
            t = ent.get("type") if isinstance(ent, dict) else None
            w[1] += t == "EnergyDevice"
            w[2] += t == "Sensor"
            if isinstance(ent, dict) and not (set(ent) - NON_PROPERTY):
                w[3] += 1
    got = {r.tenant: [r.notifications, r.device_updates, r.sensor_updates, r.errors]
           for r in jobs.notification_stats(spark, sf).collect()}
    assert got == want


def test_patches(spark, sf):
    readings = {(r.file_path, r.line_no): r for r in jobs.meter_readings(spark, sf).collect()}
    for p in jobs.entity_update_patches(spark, sf).collect():
        r = readings[(p.file_path, p.line_no)]
        body = json.loads(p.patch)
        assert list(body) == [r.property]
        prop = body[r.property]
        assert prop["type"] == "Property" and prop["value"] == pytest.approx(r.value)
        assert prop["observedAt"] == r.observed_at.strftime("%Y-%m-%dT%H:%M:%S.") + f"{r.observed_at.microsecond // 1000:03d}Z"
        assert prop.get("unitCode") == r.unit


def test_written_logs(spark, sf):
    summary = {(r.building_id, r.property): r for r in jobs.write_property_logs(spark, sf).collect()}
    readings = jobs.meter_readings(spark, sf).collect()
    for (b, prop), s in summary.items():
        mine = [r for r in readings if r.building_id == b and r.property == prop]
        assert s.rows == len(mine)
        assert s.first_at == min(r.observed_at for r in mine) and s.last_at == max(r.observed_at for r in mine)
        folder = jobs._stage(spark, sf, "logs") + f"/building_id={b}/log_name={prop}_data.csv"
        lines = [x for f in sorted(glob.glob(folder + "/*.txt")) for x in open(f).read().splitlines()]
        has_unit = any(r.unit is not None for r in mine)
        assert lines[0] == f"entity_id,{prop},observedAt" + (",unit" if has_unit else "")
        assert len(lines) == len(mine) + 1
        times = [line.split(",")[2] for line in lines[1:]]
        assert times == sorted(times)


def test_replay_brute_force(spark, sf):
    snaps = jobs.entity_snapshots(spark, sf).collect()
    readings = {(r.file_path, r.line_no): r for r in jobs.meter_readings(spark, sf).collect()}
    subs = spark.read.parquet(f"{sf}/subscriptions.parquet").collect()
    want = set()
    for s in snaps:
        u = readings[(s.update_file_path, s.update_line_no)]
        for sub in subs:
            if sub.entity_type == u.entity_type and u.property in sub.watched:
                want.add((s.update_file_path, s.update_line_no, sub.subscription_id, s.property, s.value))
    got = [(r.update_file_path, r.update_line_no, r.subscription_id, r.property, r.value)
           for r in jobs.replay_exports_to_logs(spark, sf).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_sentinel_csv_round_trip(spark, sf):
    from voltaic.operators import daily as daily_ops

    daily = jobs.daily_table(spark, sf)
    exported = jobs.export_daily_sentinel(spark, sf)
    assert exported.count() == daily.count()
    back = daily_ops.read_daily_csv(spark, jobs._stage(spark, sf, "daily_csv"))
    want = {(r.building_id, r.date): r for r in daily.collect()}
    got = {(r.building_id, r.date): r for r in back.collect()}
    assert set(got) == set(want)
    for k, row in want.items():
        for c, v in row.asDict().items():
            g = got[k][c]
            if v == -1.0:
                assert g is None
            elif isinstance(v, float):
                assert g == pytest.approx(v, rel=1e-12)
            else:
                assert g == v


def test_daily_table_from_its_two_rollups(spark, sf):
    from voltaic.operators import daily as daily_ops

    last = jobs.last_reading_per_day(spark, sf)
    via_rollups = daily_ops.daily_table(daily_ops.daily_device_power(last), daily_ops.daily_room_conditions(last))
    from compare import assert_same_rows

    assert_same_rows(via_rollups, jobs.daily_from_logs(spark, sf).toPandas(), "daily via roll-ups")
