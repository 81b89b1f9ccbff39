"""Lookups in stored entities, and outlier reports, with expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from voltaic.operators import entities
from voltaic.operators.daily import DAILY_COLUMNS


@pytest.fixture(scope="module")
def latest(spark):
    in_lab = '{"refRoom": {"type": "Relationship", "object": "room:Lab"}}'
    rows = [("B1", "s1", "Sensor", in_lab), ("B1", "d1", "EnergyDevice", in_lab), ("B2", "s1", "Sensor", "{}"), ("B2", "s2", "Sensor", None)]
    return spark.createDataFrame(rows, "building_id string, entity_id string, entity_type string, document string")


def keys(df):
    return sorted((r.building_id, r.entity_id) for r in df.collect())


def test_entities_by_id_type_and_relationship(latest):
    assert keys(entities.find_entities(latest, ids=["s1", "s1", "none"])) == [("B1", "s1"), ("B2", "s1")]
    assert keys(entities.find_entities(latest, ids=["s1", "d1"], types=["EnergyDevice"])) == [("B1", "d1")]
    assert len(keys(entities.find_entities(latest))) == 4
    assert keys(entities.find_related_entities(latest, "room:Lab")) == [("B1", "d1"), ("B1", "s1")]
    assert keys(entities.find_related_entities(latest, "room:Lab", entity_type="Sensor")) == [("B1", "s1")]


def test_whether_entities_are_stored(spark, latest):
    wanted = spark.createDataFrame([("B1", "s1"), ("B1", "s2"), (None, "s1")], "building_id string, entity_id string")
    found = {(r.building_id, r.entity_id): r.is_stored for r in entities.entities_exist(wanted, latest).collect()}
    assert found == {("B1", "s1"): True, ("B1", "s2"): False, (None, "s1"): False}
