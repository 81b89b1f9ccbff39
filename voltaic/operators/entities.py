"""Entity store as tables: seeding, the current view of stored documents,
relationship checks, inserts, deletes, lookups and document rendering.

Documents are JSON text at the edges only.  Inside, a document is read as a
``map<string, variant>``, edited with map functions and written back with
``to_json``, so no key order, number format or nesting is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.parsing import entity_parts
from voltaic.operators.updates import current_state, property_fragment, split_known
from voltaic.storage import VersionedStore

ROOM_PREFIX = "urn:ngsi-ld:Room:"
# Parent relationship of each place type.
PLACE_PARENT_REL = {"Floor": "refBuilding", "Room": "refFloor"}
SEEDED_TYPES = ["Building", "Floor", "Room", "EnergyDevice", "Sensor"]
DOC_MAP = "map<string,variant>"


def seed_entities(places: DataFrame, manifest: DataFrame) -> DataFrame:
    """Entities and parent links for places and for the manifest's devices and sensors.

    A device or sensor whose manifest rows disagree takes its type, name and
    room from the row with the smallest ``file_path``.
    """
    rel_of = F.create_map(*[F.lit(x) for kv in PLACE_PARENT_REL.items() for x in kv])
    place_rows = places.select(
        "building_id",
        F.col("place_id").alias("entity_id"),
        F.col("place_type").alias("entity_type"),
        "name",
        rel_of[F.col("place_type")].alias("rel"),
        F.col("parent_id"),
    ).distinct()
    place_rows = place_rows.select(
        "building_id",
        "entity_id",
        "entity_type",
        "name",
        "rel",
        F.when(F.col("rel").isNotNull(), F.col("parent_id")).alias("target_id"),
    )
    first = manifest.groupBy("building_id", "entity_id").agg(
        F.min_by(F.struct("entity_type", "name", "room"), "file_path").alias("m")
    )
    device_rows = first.select(
        "building_id",
        "entity_id",
        F.col("m.entity_type").alias("entity_type"),
        F.col("m.name").alias("name"),
        F.lit("refRoom").alias("rel"),
        F.concat(F.lit(ROOM_PREFIX), F.col("m.room")).alias("target_id"),
    )
    return place_rows.unionByName(device_rows)


def entity_tables(seed: DataFrame) -> dict[str, DataFrame]:
    """The seed split into entities, attributes and relationships tables."""
    return {
        "entities": seed.select("building_id", "entity_id", "entity_type"),
        "attributes": seed.select(
            "building_id",
            "entity_id",
            F.lit("name").alias("name"),
            F.to_json(F.struct(F.lit("Property").alias("type"), F.col("name").alias("value"))).alias(
                "value_json"
            ),
        ),
        "relationships": seed.filter(F.col("rel").isNotNull()).select(
            "building_id", "entity_id", "rel", "target_id"
        ),
    }


def latest_entity_docs(docs: DataFrame) -> DataFrame:
    """The newest stored document per entity (ties: greatest text) and its versions."""
    return (
        docs.groupBy("building_id", "entity_id")
        .agg(
            F.max_by(
                F.struct("entity_type", "document", "modified_at"),
                F.struct("modified_at", "document"),
            ).alias("d"),
            F.count(F.lit(1)).alias("versions"),
        )
        .select(
            "building_id",
            "entity_id",
            "d.entity_type",
            "d.document",
            "d.modified_at",
            "versions",
        )
    )


def verify_relationships(seed: DataFrame, latest: DataFrame) -> DataFrame:
    """The first failing check of every expected parent link, or ``ok``."""
    expected = seed.filter(F.col("rel").isNotNull()).select(
        "building_id", "entity_id", "rel", "target_id"
    )
    stored = latest.select("building_id", "entity_id", "document")
    targets = latest.select(
        "building_id", F.col("entity_id").alias("target_id"), F.lit(True).alias("target_stored")
    )
    joined = expected.join(stored, ["building_id", "entity_id"], "left").join(
        targets, ["building_id", "target_id"], "left"
    )
    doc = F.from_json(F.col("document"), DOC_MAP)
    has_rel = F.coalesce(F.map_contains_key(doc, F.col("rel")), F.lit(False))
    actual = F.try_variant_get(doc[F.col("rel")], "$.object", "string")
    result = (
        F.when(F.col("document").isNull(), F.lit("entity_missing"))
        .when(~has_rel, F.lit("relationship_missing"))
        .when(~F.coalesce(actual == F.col("target_id"), F.lit(False)), F.lit("wrong_target"))
        .when(F.col("target_stored").isNull(), F.lit("target_missing"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "building_id",
        "entity_id",
        "rel",
        "target_id",
        F.when(has_rel, actual).alias("actual_target"),
        result.alias("result"),
    )


def assert_relationships_ok(report: DataFrame) -> None:
    """Raise when any expected link failed a check."""
    bad = report.filter(F.col("result") != "ok").limit(5).collect()
    if bad:
        sample = ", ".join(f"{r.entity_id}:{r.result}" for r in bad)
        raise ValueError(f"relationship checks failed, e.g. {sample}")


def insert_entities(seed: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored entities untouched (``existing``) plus seeded ones not stored (``inserted``)."""
    stored = latest.select("building_id", "entity_id", F.col("entity_type").alias("stored_type"))
    new = seed.select("building_id", "entity_id", F.col("entity_type").alias("seed_type"))
    joined = stored.join(new, ["building_id", "entity_id"], "full")
    existing = F.col("stored_type").isNotNull() | F.col("seed_type").isNull()
    return joined.select(
        "building_id",
        "entity_id",
        F.when(existing, F.col("stored_type")).otherwise(F.col("seed_type")).alias("entity_type"),
        F.when(existing, F.lit("existing")).otherwise(F.lit("inserted")).alias("origin"),
    )


def delete_entities(
    latest: DataFrame, ids: Sequence[str] = (), types: Sequence[str] = ()
) -> DataFrame:
    """Stored entities whose id is not in ``ids`` and type is not in ``types``.

    The lists are turned into small tables and removed with anti joins, so
    the lists may be long; Spark broadcasts them when they are small.
    """
    spark = latest.sparkSession
    out = latest.select("building_id", "entity_id", "entity_type")
    if ids:
        gone = spark.createDataFrame([(i,) for i in ids], "entity_id string").distinct()
        out = out.join(gone, "entity_id", "left_anti")
    if types:
        gone_t = spark.createDataFrame([(t,) for t in types], "entity_type string").distinct()
        out = out.join(gone_t, "entity_type", "left_anti")
    return out.select("building_id", "entity_id", "entity_type")


def find_entities(latest: DataFrame, ids: Sequence[str] = (), types: Sequence[str] = ()) -> DataFrame:
    """Stored entities whose id is in ``ids`` and type in ``types``; an empty list allows all."""
    spark = latest.sparkSession
    out = latest
    for column, wanted in (("entity_id", ids), ("entity_type", types)):
        if wanted:
            out = out.join(spark.createDataFrame([(w,) for w in wanted], f"{column} string"), column, "left_semi")
    return out.select("building_id", "entity_id", "entity_type", "document")


def entities_exist(wanted: DataFrame, latest: DataFrame) -> DataFrame:
    """Every row of ``wanted(building_id, entity_id, ...)`` with ``is_stored``: whether such an entity is stored."""
    stored = latest.select("building_id", "entity_id", F.lit(True).alias("is_stored")).distinct()
    joined = wanted.join(stored, ["building_id", "entity_id"], "left")
    return joined.withColumn("is_stored", F.coalesce("is_stored", F.lit(False)))


def find_related_entities(
    latest: DataFrame, target: str, rel: str = "refRoom", entity_type: str | None = None
) -> DataFrame:
    """Stored entities whose relationship ``rel`` points exactly at ``target``."""
    doc = F.from_json(F.col("document"), DOC_MAP)
    obj = F.try_variant_get(doc[F.lit(rel)], "$.object", "string")
    out = latest.filter(obj == F.lit(target))
    if entity_type is not None:
        out = out.filter(F.col("entity_type") == entity_type)
    return out.select("building_id", "entity_id", "entity_type")


def text_variant(c: Column) -> Column:
    """A string column as a JSON-string VARIANT."""
    return F.variant_get(F.parse_json(F.to_json(F.struct(c.alias("v")))), "$.v", "variant")


def _state_entries(state: DataFrame) -> DataFrame:
    """Per entity, its current properties as a ``map<string, variant>``."""
    entry = F.struct(
        F.col("property").alias("key"),
        F.parse_json(property_fragment(F.col("value"), F.col("observed_at"), F.col("unit"))).alias(
            "value"
        ),
    )
    return state.groupBy("building_id", "entity_id").agg(
        F.map_from_entries(F.collect_list(entry)).alias("props"),
        F.count(F.lit(1)).alias("updated"),
    )


def entity_documents(seed: DataFrame, state: DataFrame) -> DataFrame:
    """Each seeded entity as a normalized JSON document with its current state.

    ``collect_list`` gathers one entity's properties only (a handful), never a
    building's.
    """
    props = _state_entries(state)
    joined = seed.join(props, ["building_id", "entity_id"], "left")
    name = F.parse_json(
        F.to_json(F.struct(F.lit("Property").alias("type"), F.col("name").alias("value")))
    )
    base = F.map_from_arrays(
        F.array(F.lit("id"), F.lit("type"), F.lit("name")),
        F.array(
            text_variant(F.col("entity_id")),
            text_variant(F.col("entity_type")),
            name,
        ),
    )
    rel = F.when(
        F.col("rel").isNotNull(),
        F.create_map(
            F.col("rel"),
            F.parse_json(
                F.to_json(
                    F.struct(
                        F.lit("Relationship").alias("type"), F.col("target_id").alias("object")
                    )
                )
            ),
        ),
    ).otherwise(F.create_map().cast(DOC_MAP))
    doc = F.map_concat(base, F.coalesce(F.col("props"), F.create_map().cast(DOC_MAP)), rel)
    return joined.select("building_id", "entity_id", F.to_json(doc).alias("document"))


def with_state(latest: DataFrame, state: DataFrame) -> DataFrame:
    """Stored entities whose documents have current property values; ``updated`` counts them."""
    props = _state_entries(state)
    joined = latest.join(props, ["building_id", "entity_id"], "left")
    stored = F.from_json(F.col("document"), DOC_MAP)
    new = F.coalesce(F.col("props"), F.create_map().cast(DOC_MAP))
    kept = F.map_filter(stored, lambda k, v: ~F.map_contains_key(new, k))
    merged = F.map_concat(kept, new)
    return joined.withColumns(
        {
            "document": F.when(F.col("props").isNull(), F.col("document")).otherwise(F.to_json(merged)),
            "updated": F.coalesce(F.col("updated"), F.lit(0)).cast("int"),
        }
    ).drop("props")


def merge_state_into_docs(latest: DataFrame, state: DataFrame) -> DataFrame:
    """Stored documents with current property values upserted; other keys kept."""
    return with_state(latest, state).select("building_id", "entity_id", "document", "updated")


def rebuild_store(
    store: VersionedStore, docs: DataFrame, seed: DataFrame, initial: DataFrame, readings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Clean and seed an entity store and apply all readings; returns it and the rejected readings.

    Four versions are committed, each a change of the one before: the newest
    stored documents; those without the types that are seeded; these with the
    seeded entities and their ``initial`` values; and all of them with their
    current values.  A reading is rejected if the third version lacks its
    entity.  ``origin`` tells ``kept`` entities from ``seeded`` ones.  Another
    writer's commit in between raises :class:`voltaic.storage.StoreConflict`.
    """
    keys = ["building_id", "entity_id"]
    columns = [*keys, "entity_type", "document", "origin"]
    store.commit(latest_entity_docs(docs).withColumn("origin", F.lit("kept")).select(*columns), store.version())
    store.change(lambda stored: stored.where(~F.coalesce(F.col("entity_type").isin(SEEDED_TYPES), F.lit(False))))

    def insert(stored: DataFrame) -> DataFrame:
        new = seed.join(stored, keys, "left_anti")
        documents = entity_documents(new, initial).join(new.select(*keys, "entity_type"), keys)
        return stored.unionByName(documents.withColumn("origin", F.lit("seeded")).select(*columns))

    accepted, rejected = split_known(readings, store.change(insert))
    final = store.change(lambda stored: with_state(stored, current_state(accepted)).select(*columns))
    return final, rejected


def lookup_entities(asked: DataFrame, latest: DataFrame, entity_type: str | None = None) -> DataFrame:
    """Whether each asked (building, entity) is stored, and what is; ``entity_type`` must match exactly."""
    stored = latest if entity_type is None else latest.where(F.col("entity_type") == entity_type)
    stored = stored.select("building_id", "entity_id", F.lit(True).alias("found"), "entity_type", "document", "modified_at")
    return asked.select("building_id", "entity_id").distinct().join(stored, ["building_id", "entity_id"], "left").na.fill(
        False, ["found"]
    )


def parse_entity_ids(ids: DataFrame) -> DataFrame:
    """Type, room and name of each distinct (building, entity) URN."""
    parts = entity_parts("entity_id")
    return ids.select("building_id", "entity_id").distinct().select(
        "building_id",
        "entity_id",
        parts["type"].alias("type"),
        parts["room"].alias("room"),
        parts["name"].alias("name"),
    )


def entity_ids(*tables: DataFrame) -> DataFrame:
    """Distinct (building, entity) pairs across tables."""
    out = None
    for t in tables:
        part = t.select("building_id", "entity_id")
        out = part if out is None else out.unionByName(part)
    return out.distinct()
