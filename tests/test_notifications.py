"""Notification bodies: quarantine, flattening, counters and de-duplication.

Every body below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from voltaic.sources import notifications as notes

T0 = dt.datetime(2024, 3, 4, 1, 0)

GOOD = {
    "id": "n1", "type": "Notification", "subscriptionId": "s1",
    "data": [{
        "id": "urn:ngsi-ld:Sensor:Lab_Temperature", "type": "Sensor",
        "name": {"type": "Property", "value": "probe"},
        "temperature": {"type": "Property", "value": 21.5, "unitCode": "CEL",
                        "observedAt": "2024-03-04T01:30:00.000Z"},
        "refRoom": {"type": "Relationship", "object": "urn:ngsi-ld:Room:Lab"},
    }, {
        "id": "urn:ngsi-ld:EnergyDevice:Kitchen:Kettle", "type": "EnergyDevice",
        "activePower": {"type": "Property", "value": "12.5", "observedAt": "2024-03-04T02:00:00+04:00"},
        "note": {"type": "Property", "value": "free text", "observedAt": ""},
    }, {
        "type": "Sensor", "refRoom": {"type": "Relationship", "object": "x"},
    }],
}


def frame(spark, bodies):
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), "B", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "delivery_id bigint, received_at timestamp, tenant string, body string")


def test_quarantine_reasons(spark):
    bodies = [json.dumps(GOOD), None, "   ", '{"id": "x", "data": [', "[1, 2]",
              '{"id": "y"}', '{"id": "z", "data": []}', '{"id": "w", "data": {"a": 1}}']
    got = {r.delivery_id: r.reason for r in notes.quarantine_notifications(frame(spark, bodies)).collect()}
    assert got == {2: "empty", 3: "empty", 4: "malformed", 5: "malformed", 6: "no_data", 7: "no_data", 8: "no_data"}


def test_flatten_keeps_timed_properties_only(spark):
    rows = notes.flatten_notifications(frame(spark, [json.dumps(GOOD)])).collect()
    got = {(r.entity_pos, r.property): r for r in rows}
    assert set(got) == {(0, "temperature"), (1, "activePower")}
    t = got[(0, "temperature")]
    assert (t.value, t.unit, t.observed_at, t.subscription_id) == (21.5, "CEL", dt.datetime(2024, 3, 4, 1, 30), "s1")
    p = got[(1, "activePower")]
    assert p.value == 12.5 and p.observed_at == dt.datetime(2024, 3, 4, 2, 0) and p.unit is None


def test_counters(spark):
    bodies = [json.dumps(GOOD), json.dumps(GOOD), None, "{oops", '{"id": "q"}']
    row = notes.notification_stats(frame(spark, bodies)).first()
    assert (row.notifications, row.device_updates, row.sensor_updates, row.errors) == (5, 2, 4, 4)


def test_dedupe_keeps_first_delivery(spark):
    bodies = [json.dumps(GOOD), json.dumps({**GOOD, "id": "n2"}), json.dumps(GOOD)]
    rows = {r.notification_id: r for r in notes.dedupe_notifications(frame(spark, bodies)).collect()}
    assert rows["n1"].delivery_id == 1 and rows["n1"].redeliveries == 1
    assert rows["n2"].redeliveries == 0
