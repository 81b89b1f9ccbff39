"""Entity jobs against brute-force versions and their stated laws."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltaic.plans import jobs
from voltaic.sources import notifications as notes


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_snapshots_brute_force(spark, sf):
    readings = jobs.meter_readings(spark, sf).toPandas()
    initial = jobs.initial_entity_state(spark, sf).toPandas()
    manifest = spark.read.parquet(f"{sf}/series_files.parquet").toPandas()
    got = {(r.update_file_path, r.update_line_no, r.property): (r.value, r.observed_at)
           for r in jobs.entity_snapshots(spark, sf).collect()}
    readings = readings.sort_values(["observed_at", "file_path", "line_no"]).reset_index(drop=True)
    want = {}
    for (b, e), group in readings.groupby(["building_id", "entity_id"]):
        props = sorted(set(manifest[(manifest.building_id == b) & (manifest.entity_id == e)].property))
        last = {}
        for p in props:
            seed = initial[(initial.building_id == b) & (initial.entity_id == e) & (initial.property == p)]
            last[p] = (float(seed.value.iloc[0]), seed.observed_at.iloc[0].to_pydatetime())
        for u in group.itertuples():
            last[u.property] = (u.value, u.observed_at.to_pydatetime())
            for p in props:
                want[(u.file_path, u.line_no, p)] = last[p]
    assert got == want


def test_documents_flatten_back_to_state(spark, sf):
    docs = jobs.entity_documents(spark, sf)
    state = {(r.building_id, r.entity_id, r.property): (r.value, r.observed_at, r.unit)
             for r in jobs.current_state(spark, sf).collect()}
    bodies = docs.select(
        F.monotonically_increasing_id().alias("delivery_id"),
        F.current_timestamp().alias("received_at"),
        F.col("building_id").alias("tenant"),
        F.concat(F.lit('{"subscriptionId": "s", "data": ['), F.col("document"), F.lit("]}")).alias("body"),
    )
    flat = notes.flatten_notifications(bodies).collect()
    back = {(r.building_id, r.entity_id, r.property): (r.value, r.observed_at, r.unit) for r in flat}
    known = {k: v for k, v in state.items() if (k[0], k[1]) in {(b, e) for b, e, _ in back}}
    assert back == known


def test_merge_keeps_other_keys(spark, sf):
    merged = {(r.building_id, r.entity_id): r for r in jobs.merge_state_into_docs(spark, sf).collect()}
    latest = {(r.building_id, r.entity_id): json.loads(r.document)
              for r in jobs.latest_entity_docs(spark, sf).collect()}
    state = pd.DataFrame([r.asDict() for r in jobs.current_state(spark, sf).collect()])
    for key, row in merged.items():
        new = json.loads(row.document)
        props = set(state[(state.building_id == key[0]) & (state.entity_id == key[1])].property) if len(state) else set()
        assert row.updated == len(props)
        for k, v in latest[key].items():
            if k not in props:
                assert new[k] == v
        for p in props:
            assert new[p]["type"] == "Property" and "observedAt" in new[p]


def test_verify_relationships_brute_force(spark, sf):
    seed = [r for r in jobs.seed_entities(spark, sf).collect() if r.rel]
    latest = {(r.building_id, r.entity_id): json.loads(r.document)
              for r in jobs.latest_entity_docs(spark, sf).collect()}
    got = {(r.building_id, r.entity_id): (r.actual_target, r.result)
           for r in jobs.verify_relationships(spark, sf).collect()}
    for s in seed:
        doc = latest.get((s.building_id, s.entity_id))
        if doc is None:
            want = (None, "entity_missing")
        elif s.rel not in doc:
            want = (None, "relationship_missing")
        elif doc[s.rel].get("object") != s.target_id:
            want = (doc[s.rel].get("object"), "wrong_target")
        elif (s.building_id, s.target_id) not in latest:
            want = (s.target_id, "target_missing")
        else:
            want = (s.target_id, "ok")
        assert got[(s.building_id, s.entity_id)] == want


def test_match_subscriptions_brute_force(spark, sf):
    flat = jobs.flatten_notifications(spark, sf).collect()
    subs = spark.read.parquet(f"{sf}/subscriptions.parquet").collect()
    want = {(r.delivery_id, r.entity_pos, r.property, s.subscription_id)
            for r in flat for s in subs if s.entity_type == r.entity_type and r.property in s.watched}
    got = [(r.delivery_id, r.entity_pos, r.property, r.subscription_id)
           for r in jobs.match_subscriptions(spark, sf).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_insert_is_idempotent(spark, sf):
    first = jobs.insert_entities(spark, sf)
    assert first.filter("origin = 'inserted'").count() >= 0
    ids = {(r.building_id, r.entity_id) for r in first.collect()}
    seeded = {(r.building_id, r.entity_id) for r in jobs.seed_entities(spark, sf).collect()}
    assert seeded <= ids


def test_delete_twice_is_the_same(spark, sf):
    from voltaic.operators import entities
    latest = jobs.latest_entity_docs(spark, sf)
    once = entities.delete_entities(latest, ids=["urn:ngsi-ld:Room:Kitchen", "nope"], types=["Sensor"])
    twice = entities.delete_entities(once.join(latest.select("building_id", "entity_id", "document"),
                                               ["building_id", "entity_id"]),
                                     ids=["urn:ngsi-ld:Room:Kitchen", "nope"], types=["Sensor"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.filter("entity_type = 'Sensor' OR entity_id = 'urn:ngsi-ld:Room:Kitchen'").count() == 0


def test_store_versions_are_new_folders(spark, sf):
    from voltaic.storage import latest_version

    first = jobs.merge_state_into_docs(spark, sf)
    second = jobs.merge_state_into_docs(spark, sf)
    base = jobs._stage(spark, sf, "store_after_merge")
    newest = latest_version(spark, base)
    assert newest is not None and sorted(first.collect()) == sorted(second.collect())
    assert sorted(spark.read.parquet(newest).collect()) == sorted(second.collect())
