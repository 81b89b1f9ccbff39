"""Readings replayed as entity updates: first values, current state, patches,
whole-entity snapshots and the subscription fan-out.

Arrival order is ``observed_at``, then ``file_path``, then ``line_no`` (the
order a replay sends them); every "last" below follows it, and ties can not
occur because ``(file_path, line_no)`` is unique.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.parsing import observed_at_text

ARRIVAL = ["observed_at", "file_path", "line_no"]


def earliest_readings(readings: DataFrame, n: int = 200) -> DataFrame:
    """Per building, the first ``n`` readings in arrival order, ranked from 1.

    ``row_number() <= n`` lets Spark cut each building to ``n`` rows inside
    every map task before the shuffle (window group limit), so a building
    holding a third of all rows still moves at most ``n`` rows per task.
    """
    w = Window.partitionBy("building_id").orderBy(*ARRIVAL)
    return (
        readings.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def series_table(manifest: DataFrame) -> DataFrame:
    """One row per (building, entity, property) series, unit of its first file."""
    return manifest.groupBy("building_id", "entity_id", "property").agg(
        F.min_by("unit", "file_path").alias("unit"),
        F.first("entity_type").alias("entity_type"),
    )


def initial_entity_state(
    readings: DataFrame, manifest: DataFrame, as_of: dt.datetime = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Each series' first valid reading (file order), else 0.0 at ``as_of``."""
    first = readings.groupBy("building_id", "entity_id", "property").agg(
        F.min_by(F.struct("value", "observed_at"), F.struct("file_path", "line_no")).alias("first")
    )
    series = series_table(manifest)
    joined = series.join(first, ["building_id", "entity_id", "property"], "left")
    found = F.col("first").isNotNull()
    return joined.select(
        "building_id",
        "entity_id",
        "property",
        F.when(found, F.col("first.value")).otherwise(F.lit(0.0)).alias("value"),
        F.when(found, F.col("first.observed_at"))
        .otherwise(F.lit(as_of).cast("timestamp_ntz"))
        .alias("observed_at"),
        "unit",
        F.when(found, F.lit("ok")).otherwise(F.lit("missing_data")).alias("status"),
    )


def split_known(readings: DataFrame, entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Updates for entities the store knows, and the rejected rest."""
    known = entities.select("building_id", "entity_id").distinct()
    keys = ["building_id", "entity_id"]
    return (
        readings.join(known, keys, "left_semi"),
        readings.join(known, keys, "left_anti"),
    )


def current_state(readings: DataFrame) -> DataFrame:
    """Value, time and unit of each entity property's last update, and the count."""
    return (
        readings.groupBy("building_id", "entity_id", "property")
        .agg(
            F.max_by(
                F.struct("value", "observed_at", "unit"), F.struct(*[F.col(c) for c in ARRIVAL])
            ).alias("last"),
            F.count(F.lit(1)).alias("updates"),
        )
        .select(
            "building_id",
            "entity_id",
            "property",
            "last.value",
            "last.observed_at",
            "last.unit",
            "updates",
        )
    )


def property_fragment(value, observed_at, unit):
    """The JSON text of a property envelope; ``unitCode`` only when set."""
    return F.to_json(
        F.struct(
            F.lit("Property").alias("type"),
            value.alias("value"),
            observed_at_text(observed_at).alias("observedAt"),
            unit.alias("unitCode"),
        )
    )


def entity_update_patches(readings: DataFrame) -> DataFrame:
    """The property patch a broker receives for each reading."""
    body = property_fragment(F.col("value"), F.col("observed_at"), F.col("unit"))
    patch = F.to_json(F.create_map(F.col("property"), F.parse_json(body)))
    return readings.select(
        "file_path", "line_no", "building_id", "entity_id", patch.alias("patch")
    )


def _snapshots(readings: DataFrame, manifest: DataFrame, initial: DataFrame) -> DataFrame:
    """For each update, every property of its entity at its latest value.

    A reading stays one row until the end: a window in arrival order carries
    the last state of each property along, one column per property name, and
    only then is the row expanded into the entity's properties.

    So that one busy entity never lands in a single task, updates are cut into
    days.  A partial aggregate finds each day's last states, a window over one row per
    entity and day carries them on, and every day starts from there; the
    first day starts from the entity's initial state.  Shorter cuts would hold
    hardly fewer rows than the updates and shuffle about as much again.
    """
    # a handful of names, whatever the number of series
    names = sorted(r.property for r in manifest.select("property").distinct().collect())
    entity, state = ["building_id", "entity_id"], F.struct("value", "observed_at", "unit")
    own = [F.when(F.col("property") == name, F.col("state")) for name in names]
    updates = readings.select(*entity, "entity_type", "property", *ARRIVAL, state.alias("state"), F.to_date("observed_at").alias("day"))
    days = updates.groupBy(*entity, "day").agg(
        *[F.max(F.when(s.isNotNull(), F.struct(*ARRIVAL, s.alias("state")))).alias(f"last{i}") for i, s in enumerate(own)]
    )
    seeds = initial.select(*entity, "property", state.alias("state")).groupBy(*entity).agg(
        *[F.max(s).alias(f"seed{i}") for i, s in enumerate(own)]
    )
    earlier = Window.partitionBy(*entity).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.join(seeds, entity, "left").select(
        *entity, "day",
        *[
            F.coalesce(F.last(F.col(f"last{i}.state"), ignorenulls=True).over(earlier), F.col(f"seed{i}")).alias(f"start{i}")
            for i in range(len(names))
        ],
    )
    so_far = Window.partitionBy(*entity, "day").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = updates.join(starts, [*entity, "day"]).withColumns(
        {f"now{i}": F.coalesce(F.last(s, ignorenulls=True).over(so_far), F.col(f"start{i}")) for i, s in enumerate(own)}
    )
    states = [
        F.when(F.col(f"now{i}").isNotNull(), F.struct(F.lit(name).alias("property"), F.col(f"now{i}").alias("state")))
        for i, name in enumerate(names)
    ]
    return current.select("*", F.explode(F.array_compact(F.array(*states))).alias("each")).select(
        F.col("file_path").alias("update_file_path"),
        F.col("line_no").alias("update_line_no"),
        "each.property",
        *entity,
        "each.state.value",
        "each.state.observed_at",
        "each.state.unit",
        F.col("property").alias("update_property"),
        current["observed_at"].alias("updated_at"),
        "entity_type",
    )


def entity_snapshots(readings: DataFrame, manifest: DataFrame, initial: DataFrame) -> DataFrame:
    """Each update rebuilt as the whole entity a subscriber sees."""
    return _snapshots(readings, manifest, initial).select(
        "update_file_path",
        "update_line_no",
        "property",
        "building_id",
        "entity_id",
        "value",
        "observed_at",
    )


def watched_pairs(subscriptions: DataFrame) -> DataFrame:
    """One row per (subscription, entity type, watched property), repeats removed.

    The subscription table is a fixed, hand-maintained list, small enough to
    broadcast to every task.
    """
    return F.broadcast(
        subscriptions.select(
            "subscription_id",
            F.col("entity_type").alias("sub_entity_type"),
            F.explode(F.array_distinct("watched")).alias("watched_property"),
        )
    )


def replay_exports_to_logs(
    readings: DataFrame, manifest: DataFrame, initial: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Log rows a subscriber writes when readings are replayed as updates.

    A subscription fires for an update when it watches the update's entity
    type (exactly) and property; each firing writes the whole entity snapshot.
    """
    snaps = _snapshots(readings, manifest, initial)
    pairs = watched_pairs(subscriptions)
    fired = snaps.join(
        pairs,
        (snaps.entity_type == pairs.sub_entity_type)
        & (snaps.update_property == pairs.watched_property),
    )
    return fired.select(
        "update_file_path",
        "update_line_no",
        "subscription_id",
        "building_id",
        "entity_id",
        "property",
        "value",
        "observed_at",
        "unit",
        "updated_at",
    )


def match_subscriptions(flat: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each flattened reading paired with every subscription watching it."""
    pairs = watched_pairs(subscriptions)
    matched = flat.drop("subscription_id").join(
        pairs,
        (flat.entity_type == pairs.sub_entity_type) & (flat.property == pairs.watched_property),
    )
    return matched.select(
        "delivery_id",
        "entity_pos",
        "property",
        "subscription_id",
        "building_id",
        "entity_id",
        "value",
        "observed_at",
    )


def log_coverage(exported: DataFrame, logged: DataFrame) -> DataFrame:
    """How many exported readings reached the property logs, per series.

    A reading is identified by (building, entity, property, time, value);
    repeated copies count once.  Both sides are tagged and stacked, grouped
    once by reading and once by series, so no join is needed and both
    aggregations combine partially before their shuffles.
    """
    key = ["building_id", "entity_id", "property", "observed_at", "value"]
    both = exported.select(*key, F.lit(True).alias("in_export"), F.lit(False).alias("in_log")).unionByName(
        logged.filter(F.col("value").isNotNull() & F.col("observed_at").isNotNull()).select(
            *key, F.lit(False).alias("in_export"), F.lit(True).alias("in_log")
        )
    )
    readings = both.groupBy(*key).agg(
        F.max("in_export").alias("in_export"), F.max("in_log").alias("in_log")
    )
    series = readings.groupBy("building_id", "entity_id", "property").agg(
        F.count_if("in_export").alias("exported"),
        F.count_if(F.col("in_export") & F.col("in_log")).alias("logged"),
        F.count_if(F.col("in_export") & ~F.col("in_log")).alias("missing_in_logs"),
        F.count_if(~F.col("in_export") & F.col("in_log")).alias("only_in_logs"),
    )
    return series.select(
        "building_id",
        "entity_id",
        "property",
        *[F.col(c).cast("bigint").alias(c) for c in ("exported", "logged", "missing_in_logs", "only_in_logs")],
        F.try_divide(F.col("logged").cast("double"), F.nullif(F.col("exported"), F.lit(0))).alias("coverage"),
    )
