"""Store versions, the rebuilt entity store, lookups and energy by place. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from voltaic.operators import daily, entities, updates
from voltaic.storage import StoreConflict, VersionedStore, fingerprint, fresh_path

MANIFEST = (
    "file_path string, building_id string, entity_id string, entity_type string, room string, name string, "
    "property string, value_column string, unit string"
)
READINGS = (
    "building_id string, entity_id string, entity_type string, property string, unit string, value double, "
    "observed_at timestamp_ntz, file_path string, line_no int"
)
DOCS = "building_id string, entity_id string, entity_type string, document string, modified_at timestamp_ntz"
PLACES = "building_id string, place_id string, place_type string, name string, parent_id string"
LAB, FLOOR, HOUSE = "urn:ngsi-ld:Room:Lab", "urn:ngsi-ld:Floor:B1-F1", "urn:ngsi-ld:Building:B1"
NIGHT = dt.datetime(2024, 1, 1)


def test_versions_follow_each_other(spark):
    store = VersionedStore(spark, fresh_path(spark, "store-tests"))
    assert store.version() == 0
    store.commit(spark.range(3), 0)
    assert store.change(lambda old: old.where("id > 0")).count() == 2
    assert (store.version(), store.read(1).count(), store.read(2).count()) == (2, 3, 2)


def test_two_changes_of_one_version_conflict(spark):
    store = VersionedStore(spark, fresh_path(spark, "store-tests"))
    store.commit(spark.range(3), 0)

    def slow(old):
        store.change(lambda other: other.where("id = 1"))  # somebody else is faster
        return old.where("id = 2")

    with pytest.raises(StoreConflict):
        store.change(slow)
    assert [r.id for r in store.read(store.version()).collect()] == [1]


@pytest.fixture(scope="module")
def house(spark):
    places = [("B1", HOUSE, "Building", "House", None), ("B1", FLOOR, "Floor", "One", HOUSE), ("B1", LAB, "Room", "Lab", FLOOR)]
    files = [
        ("f1", "B1", "kettle", "EnergyDevice", "Lab", "Kettle", "activePower", "v", "WTT"),
        ("f2", "B1", "kettle", "EnergyDevice", "Lab", "Kettle", "dailyEnergyConsumed", "v", "KWH"),
        ("f3", "B1", "lost", "EnergyDevice", "Attic", "Lamp", "dailyEnergyConsumed", "v", "KWH"),
    ]
    readings = [
        ("B1", "kettle", "EnergyDevice", "activePower", "WTT", 5.0, NIGHT, "f1", 2),
        ("B1", "kettle", "EnergyDevice", "activePower", "WTT", 7.0, NIGHT + dt.timedelta(hours=5), "f1", 3),
        ("B1", "stranger", "EnergyDevice", "activePower", "WTT", 9.0, NIGHT, "f9", 2),
    ]
    docs = [
        ("B1", "kettle", "EnergyDevice", '{"id":"kettle","old":1}', NIGHT),
        ("B1", "meter", "Meter", '{"id":"meter","x":{"y":[1.50]}}', NIGHT),
        ("B1", "meter", "Meter", '{"id":"meter"}', NIGHT - dt.timedelta(days=1)),
    ]
    tables = ((places, PLACES), (files, MANIFEST), (readings, READINGS), (docs, DOCS))
    return [spark.createDataFrame(rows, schema) for rows, schema in tables]


def rebuilt(spark, docs, house):
    places, manifest, readings, _ = house
    store = VersionedStore(spark, fresh_path(spark, "store-tests"))
    initial = updates.initial_entity_state(readings, manifest)
    final, rejected = entities.rebuild_store(store, docs, entities.seed_entities(places, manifest), initial, readings)
    return store, {(r.entity_id, r.entity_type): (r.origin, json.loads(r.document)) for r in final.collect()}, rejected.collect()


def test_store_is_rebuilt_in_four_versions(spark, house):
    store, found, rejected = rebuilt(spark, house[3], house)
    assert store.version() == 4
    assert [store.read(v).count() for v in (1, 2, 3, 4)] == [2, 1, 6, 6]
    assert found["meter", "Meter"] == ("kept", {"id": "meter", "x": {"y": [1.5]}})
    origin, kettle = found["kettle", "EnergyDevice"]
    assert origin == "seeded" and "old" not in kettle
    assert kettle["activePower"] == {"type": "Property", "value": 7.0, "observedAt": "2024-01-01T05:00:00.000Z", "unitCode": "WTT"}
    assert kettle["dailyEnergyConsumed"]["value"] == 0.0 and kettle["refRoom"]["object"] == LAB
    assert [r.entity_id for r in rejected] == ["stranger"]
    stored = store.read(4).withColumn("modified_at", updates.F.lit(NIGHT))
    assert rebuilt(spark, stored, house)[1] == found


def test_lookup_of_asked_entities(spark, house):
    latest = entities.latest_entity_docs(house[3])
    asked = spark.createDataFrame([("B1", "meter"), ("B1", "meter"), ("B1", "Meter"), ("B2", "meter")], "building_id string, entity_id string")
    look = lambda kind: {(r.building_id, r.entity_id): (r.found, r.document) for r in entities.lookup_entities(asked, latest, kind).collect()}
    newest = '{"id":"meter","x":{"y":[1.50]}}'
    assert look(None) == look("Meter") == {("B1", "meter"): (True, newest), ("B1", "Meter"): (False, None), ("B2", "meter"): (False, None)}
    assert not any(found for found, _ in look("meter").values())


def test_energy_adds_up_along_the_tree(spark, house):
    rows = [("B1", "kettle", "dailyEnergyConsumed", 2.0), ("B1", "lost", "dailyEnergyConsumed", 1.0), ("B1", "new", "dailyEnergyConsumed", 4.0), ("B1", "kettle", "activePower", 9.0)]
    last = spark.createDataFrame(rows, "building_id string, entity_id string, property string, value double").withColumn("date", updates.F.lit(NIGHT.date()))
    found = daily.energy_by_place(last, entities.seed_entities(house[0], house[1])).collect()
    assert {(r.level, r.place_id): (r.energy_kwh, r.devices) for r in found} == {
        ("room", LAB): (2.0, 1), ("room", None): (5.0, 2), ("floor", FLOOR): (2.0, 1), ("floor", None): (5.0, 2), ("building", None): (7.0, 3),
    }


def test_many_input_files_are_listed_at_once(spark, tmp_path):
    for part in ("a", "b"):
        (tmp_path / "logs.parquet" / f"day={part}").mkdir(parents=True)
        for i in range(1500):
            (tmp_path / "logs.parquet" / f"day={part}" / f"{i}.parquet").touch()
    before = fingerprint(spark, str(tmp_path), ["logs", "none"])
    start = time.perf_counter()
    assert fingerprint(spark, str(tmp_path), ["logs", "none"]) == before
    assert time.perf_counter() - start < 1
    one = tmp_path / "logs.parquet" / "day=b" / "7.parquet"
    one.write_text("x")
    changed = fingerprint(spark, str(tmp_path), ["logs", "none"])
    assert changed != before
    os.utime(one, (1, 1))
    assert fingerprint(spark, str(tmp_path), ["logs", "none"]) != changed
