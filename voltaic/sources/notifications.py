"""Notification bodies delivered by the entity broker.

A body is ``{"id", "type", "subscriptionId", "data": [entity, ...]}``.  Bodies
are parsed once into Spark's VARIANT type; rejected deliveries go to a
quarantine with a reason, accepted ones are flattened to one reading per
entity property that carries an observation time.  Every function works on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.parsing import finite_number, strip_ws, wall_clock

# Entity keys that are never readings: identity, JSON-LD context, parent links.
NON_PROPERTY_KEYS = ["id", "type", "@context", "refRoom", "refFloor", "refBuilding"]
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

FLAT_COLUMNS = [
    "delivery_id",
    "entity_pos",
    "property",
    "building_id",
    "entity_id",
    "entity_type",
    "value",
    "observed_at",
    "unit",
    "subscription_id",
]


def _data(v: Column) -> Column:
    return F.try_variant_get(v, "$.data", "array<variant>")


def classify_notifications(notifications: DataFrame) -> DataFrame:
    """Each delivery with its parsed body, its ``data`` array and ``reason``.

    Reasons, first that holds: ``empty`` (NULL or blank body), ``malformed``
    (not one JSON object), ``no_data`` (``data`` missing, not an array or
    empty); ``reason`` is NULL for an accepted body.  The body is parsed once
    into a VARIANT column that later steps reuse, as the first of two array
    elements, so text after the JSON value is noticed; a value that starts
    with ``{`` is an object.  Accepted rows are selected by the consumers
    without a row filter on these columns, so the parse is not repeated in a
    pushed-down filter.
    """
    text = strip_ws(F.col("body"))
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("__text"), F.lit(',"end"]')))
    staged = notifications.withColumn("__text", text).withColumn(
        "__pair", F.try_variant_get(framed, "$", "array<variant>")
    ).withColumn("valid_any", F.when((F.col("__text") != "") & (F.size("__pair") == 2), F.get("__pair", F.lit(0))))
    parsed = F.when(F.col("__text").startswith("{"), F.col("valid_any"))
    staged = staged.withColumn("parsed", parsed).withColumn("data", _data(F.col("parsed")))
    reason = (
        F.when(F.col("body").isNull() | (F.col("__text") == ""), F.lit("empty"))
        .when(F.col("parsed").isNull(), F.lit("malformed"))
        .when(F.coalesce(F.size("data"), F.lit(0)) < 1, F.lit("no_data"))
    )
    return staged.withColumns(
        {"reason": reason, "valid_json": F.col("valid_any").isNotNull()}
    ).drop("__text", "__pair", "valid_any")


def quarantine_notifications(notifications: DataFrame) -> DataFrame:
    """Deliveries that can not be processed, with the first failing reason."""
    return (
        classify_notifications(notifications)
        .filter(F.col("reason").isNotNull())
        .select(
            "delivery_id",
            "tenant",
            F.col("received_at").cast("timestamp_ntz").alias("received_at"),
            "reason",
            "body",
        )
    )


def _entities(classified: DataFrame) -> DataFrame:
    """One row per data element of an accepted body, with its 0-based position."""
    return classified.select(
        "delivery_id",
        "tenant",
        "received_at",
        F.coalesce(
            F.try_variant_get("parsed", "$.subscriptionId", "string"), F.lit("unknown")
        ).alias("subscription_id"),
        F.posexplode(F.when(F.col("reason").isNull(), F.col("data"))).alias("entity_pos", "entity"),
    )


def _variant_number(v: Column) -> Column:
    """A JSON number as is; a JSON string holding a finite number; else NULL."""
    kind = F.schema_of_variant(v)
    return F.when(kind.rlike(NUMERIC_VARIANT), F.try_variant_get(v, "$", "double")).when(
        kind == "STRING", finite_number(F.try_variant_get(v, "$", "string"))
    )


def flatten_notifications(notifications: DataFrame) -> DataFrame:
    """One reading per entity property with a non-empty ``observedAt``."""
    entities = _entities(classify_notifications(notifications)).select(
        "delivery_id",
        "tenant",
        "subscription_id",
        F.col("entity_pos").cast("int").alias("entity_pos"),
        F.coalesce(F.try_variant_get("entity", "$.id", "string"), F.lit("unknown")).alias(
            "entity_id"
        ),
        F.coalesce(F.try_variant_get("entity", "$.type", "string"), F.lit("unknown")).alias(
            "entity_type"
        ),
        F.try_variant_get("entity", "$", "map<string,variant>").alias("attrs"),
    )
    attrs = entities.select(
        "*", F.explode(F.map_filter("attrs", lambda k, v: ~k.isin(NON_PROPERTY_KEYS))).alias(
            "property", "attr"
        )
    )
    observed = F.try_variant_get("attr", "$.observedAt", "string")
    is_property = (F.try_variant_get("attr", "$.type", "string") == "Property") & (
        F.schema_of_variant(F.try_variant_get("attr", "$.observedAt", "variant")) == "STRING"
    ) & (observed != "")
    return attrs.filter(F.coalesce(is_property, F.lit(False))).select(
        F.col("delivery_id").cast("bigint").alias("delivery_id"),
        "entity_pos",
        "property",
        F.col("tenant").alias("building_id"),
        "entity_id",
        "entity_type",
        _variant_number(F.try_variant_get("attr", "$.value", "variant")).alias("value"),
        wall_clock(observed).alias("observed_at"),
        F.try_variant_get("attr", "$.unitCode", "string").alias("unit"),
        "subscription_id",
    )


def notification_counts(classified: DataFrame) -> DataFrame:
    """Per delivery: 1 notification, device and sensor updates, and errors.

    A delivery is an error when its body is NULL, blank or not JSON; a data
    element is an error when it carries nothing besides identity, context and
    parent links.
    """
    types = F.transform(F.col("data"), lambda e: F.try_variant_get(e, "$.type", "string"))
    bare = F.transform(
        F.col("data"),
        lambda e: F.size(
            F.map_filter(
                F.coalesce(
                    F.try_variant_get(e, "$", "map<string,variant>"),
                    F.create_map().cast("map<string,variant>"),
                ),
                lambda k, v: ~k.isin(NON_PROPERTY_KEYS),
            )
        )
        == 0,
    )
    accepted = F.col("reason").isNull()
    bad_body = F.col("reason").isin("empty", "malformed") & ~F.col("valid_json")
    return classified.select(
        "tenant",
        F.when(accepted, F.size(F.filter(types, lambda t: t == "EnergyDevice"))).otherwise(0).alias(
            "device_updates"
        ),
        F.when(accepted, F.size(F.filter(types, lambda t: t == "Sensor"))).otherwise(0).alias(
            "sensor_updates"
        ),
        (
            F.when(bad_body, 1).otherwise(0)
            + F.when(accepted, F.size(F.filter(bare, lambda b: b))).otherwise(0)
        ).alias("errors"),
    )


def notification_stats(notifications: DataFrame) -> DataFrame:
    """Notifications, device and sensor updates and errors per tenant.

    Per-delivery counts are summed map-side, so a tenant with a third of all
    deliveries still sends one partial row per task through the shuffle.
    """
    counts = notification_counts(classify_notifications(notifications))
    return counts.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.sum("device_updates").cast("bigint").alias("device_updates"),
        F.sum("sensor_updates").cast("bigint").alias("sensor_updates"),
        F.sum("errors").cast("bigint").alias("errors"),
    )


def notification_ids(notifications: DataFrame) -> DataFrame:
    """Accepted deliveries whose top-level ``id`` is a non-empty string."""
    classified = classify_notifications(notifications).filter(F.col("reason").isNull())
    nid = F.when(
        F.schema_of_variant(F.try_variant_get("parsed", "$.id", "variant")) == "STRING",
        F.try_variant_get("parsed", "$.id", "string"),
    )
    return classified.select(
        "tenant",
        nid.alias("notification_id"),
        "delivery_id",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    ).filter(F.col("notification_id").isNotNull() & (F.col("notification_id") != ""))


def dedupe_notifications(notifications: DataFrame) -> DataFrame:
    """First delivery of each (tenant, notification id) and its redelivery count."""
    ids = notification_ids(notifications)
    return ids.groupBy("tenant", "notification_id").agg(
        F.min_by(F.struct("delivery_id", "received_at"), "delivery_id").alias("first"),
        (F.count(F.lit(1)) - 1).alias("redeliveries"),
    ).select(
        "tenant",
        "notification_id",
        "first.delivery_id",
        "first.received_at",
        F.col("redeliveries").cast("bigint").alias("redeliveries"),
    )


def readings_from_notifications(flat: DataFrame) -> DataFrame:
    """Flattened rows with a value and a time, as readings for the daily roll-up."""
    return flat.filter(F.col("value").isNotNull() & F.col("observed_at").isNotNull())
