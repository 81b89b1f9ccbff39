"""Daily roll-ups: last reading per day, per-device and per-room means, and the
wide daily building table.

"Daily" values are each entity property's **last** reading of the day, not a
mean of its readings.  Devices are averaged by device name and room sensors by
room, both over entities, so two fridges in one building give one
``Fridge_power``.  The wide table pivots over a fixed list of device names and
rooms (explicit values, never discovered with a driver-side query); total power
still sums every device name of the building.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.parsing import entity_parts

# Device names and rooms that get their own column in the daily table.
DEVICES = ["CoffeeMachine", "Desktop", "Fridge", "Kettle", "Microwave", "Printer", "WaterDispenser"]
ROOMS = ["Kitchen", "Lab", "Mailroom"]
# Room measures: the logged property and its column suffix.
MEASURES = {"temperature": "temperature", "relativeHumidity": "humidity", "occupancy": "occupancy"}
POWER_PROPERTY = "activePower"
ENERGY_PROPERTY = "dailyEnergyConsumed"

POWER_COLUMNS = [f"{d}_power" for d in DEVICES]
CONDITION_COLUMNS = [
    f"{label}_{measure}"
    for measure in MEASURES.values()
    for label in [*ROOMS, "avg"]
]
CALENDAR_COLUMNS = ["day_of_week", "day_name", "is_weekend", "month", "day_of_month"]
DAILY_COLUMNS = ["building_id", "date", *POWER_COLUMNS, *CONDITION_COLUMNS, *CALENDAR_COLUMNS, "total_power"]
MEASURE_COLUMNS = [*POWER_COLUMNS, *CONDITION_COLUMNS, "total_power"]

LAST_READING_COLUMNS = [
    "building_id", "entity_id", "property", "date", "value", "observed_at", "readings",
]


def last_reading_per_day(readings: DataFrame, tiebreak: Sequence[str]) -> DataFrame:
    """Each entity property's latest non-NULL reading per wall-clock date.

    Ties on ``observed_at`` go to the greatest ``tiebreak`` columns (the later
    arrival), so repeated deliveries of one reading change nothing.  The
    ``max_by`` aggregate is combined map-side before the shuffle.
    """
    valid = readings.filter(F.col("value").isNotNull() & F.col("observed_at").isNotNull())
    order = F.struct(F.col("observed_at"), *[F.col(c) for c in tiebreak])
    return (
        valid.groupBy(
            "building_id", "entity_id", "property", F.to_date("observed_at").alias("date")
        )
        .agg(
            F.max_by(F.struct("value", "observed_at"), order).alias("last"),
            F.count(F.lit(1)).alias("readings"),
        )
        .select(
            "building_id",
            "entity_id",
            "property",
            "date",
            F.col("last.value").alias("value"),
            F.col("last.observed_at").alias("observed_at"),
            "readings",
        )
    )


def mean_reading_per_day(readings: DataFrame, tiebreak: str) -> DataFrame:
    """Each entity property's mean reading per wall-clock date.

    A reading that is there again, at the same time of the same entity, counts
    once, with the value on its greatest ``tiebreak``.
    """
    valid = readings.filter(F.col("value").isNotNull() & F.col("observed_at").isNotNull())
    keys = ["building_id", "entity_id", "property"]
    once = valid.groupBy(*keys, "observed_at").agg(F.max_by("value", tiebreak).alias("value"))
    return once.groupBy(*keys, F.to_date("observed_at").alias("date")).agg(F.avg("value").alias("value"))


def hours_between(start: Column, end: Column) -> Column:
    """Wall-clock hours from one time to another, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double") / 3600


def energy_from_power(times: DataFrame, counters: DataFrame) -> DataFrame:
    """Daily energy of every device by its power readings, beside its own counter's.

    ``times(building_id, entity_id, observed_at, value)`` holds every time of a
    device once, with the mean power in W from then until its next time, or
    NULL where it is not known.  A stretch across midnight is split between its
    dates.  ``counters`` are the last readings per day of the energy counter.
    """
    device = ["building_id", "entity_id"]
    following = F.lead("observed_at").over(Window.partitionBy(*device).orderBy("observed_at"))
    known = times.withColumn("until", following).where("value is not null and until is not null")
    dates = known.withColumn("date", F.explode(F.sequence(F.to_date("observed_at"), F.to_date("until"))))
    midnight = F.col("date").cast("timestamp_ntz")
    hours = hours_between(
        F.greatest("observed_at", midnight), F.least("until", F.date_add("date", 1).cast("timestamp_ntz"))
    )
    used = dates.withColumn("hours", hours).where("hours > 0").groupBy(*device, "date").agg(
        (F.sum(F.col("value") * F.col("hours")) / 1000).alias("energy_kwh"), F.sum("hours").alias("covered_hours")
    )
    counted = counters.select(*device, "date", F.col("value").alias("counter_kwh"))
    return used.join(counted, [*device, "date"], "full").select(
        *device, "date", "energy_kwh", F.coalesce("covered_hours", F.lit(0.0)).alias("covered_hours"), "counter_kwh"
    )


def with_entity_parts(df: DataFrame, id_col: str = "entity_id") -> DataFrame:
    """Add ``entity_kind``, ``room`` and ``name`` parsed from the URN."""
    parts = entity_parts(id_col)
    return df.withColumns(
        {"entity_kind": parts["type"], "room": parts["room"], "name": parts["name"]}
    )


def daily_device_power(last: DataFrame) -> DataFrame:
    """Mean of same-named devices' last daily active power, per building and day."""
    power = with_entity_parts(last.filter(F.col("property") == POWER_PROPERTY))
    return power.groupBy("building_id", "date", F.col("name").alias("device")).agg(
        F.avg("value").alias("power"), F.count(F.lit(1)).alias("devices")
    )


def daily_room_conditions(last: DataFrame) -> DataFrame:
    """Daily mean per room and measure, plus a building row (room NULL).

    The building row averages over all sensors of the measure, not over room
    means.  Both levels come from one grouping-sets aggregate, one shuffle.
    """
    measure = F.create_map(*[F.lit(x) for kv in MEASURES.items() for x in kv])[F.col("property")]
    rows = with_entity_parts(
        last.filter(F.col("property").isin(list(MEASURES))).withColumn("measure", measure)
    )
    keys = ["building_id", "date", "measure", "room"]
    return (
        rows.groupingSets([keys, keys[:3]], *keys)
        .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("sensors"))
        .select(*keys, "value", "sensors")
    )


def daily_property_means(last: DataFrame) -> DataFrame:
    """Daily mean of last readings for every property, by device name or room."""
    rows = with_entity_parts(last)
    label = F.when(F.col("entity_kind") == "EnergyDevice", F.col("name")).otherwise(F.col("room"))
    return rows.groupBy("building_id", "property", "date", label.alias("label")).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("entities")
    )


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Monday-based weekday, full day name, weekend flag, month and day."""
    d = F.col(date_col)
    dow = F.weekday(d)
    return df.withColumns(
        {
            "day_of_week": dow,
            "day_name": F.date_format(d, "EEEE"),
            "is_weekend": F.when(dow >= 5, 1).otherwise(0),
            "month": F.month(d),
            "day_of_month": F.dayofmonth(d),
        }
    )


def _label_stats(last: DataFrame) -> DataFrame:
    """Sum and count of last readings per building, day, kind and label.

    ``kind`` is ``power`` (label: device name) or a room measure (label: room).
    Partial sums combine map-side, so only one row per label and day crosses
    the shuffle.
    """
    parsed = with_entity_parts(
        last.filter(F.col("property").isin([POWER_PROPERTY, *MEASURES]))
    )
    measure = F.create_map(*[F.lit(x) for kv in MEASURES.items() for x in kv])[F.col("property")]
    kind = F.when(F.col("property") == POWER_PROPERTY, F.lit("power")).otherwise(measure)
    label = F.when(F.col("property") == POWER_PROPERTY, F.col("name")).otherwise(F.col("room"))
    return parsed.groupBy("building_id", "date", kind.alias("kind"), label.alias("label")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")
    )


def _mean_of(kind: str, label: str) -> Column:
    hit = (F.col("kind") == kind) & (F.col("label") == label)
    return F.max(F.when(hit, F.col("total") / F.col("n")))


def _kind_mean(kind: str) -> Column:
    hit = F.col("kind") == kind
    return F.sum(F.when(hit, F.col("total"))) / F.sum(F.when(hit, F.col("n")))


def wide_days(stats: DataFrame) -> DataFrame:
    """Fold (building, day, kind, label) sums and counts into wide day rows.

    Device means are sum / count per name, room means likewise, and the
    building-wide mean is total sum / total count over all sensors of the
    measure; ``total_power`` sums every device name's mean (0 when no device
    reported); ``day_has_power`` marks days with an active-power reading.
    The input is hashed on ``building_id`` alone, so the fold, the has-power
    check and every later per-building window (outliers, features) reuse
    that one exchange.
    """
    aggs = [_mean_of("power", d).alias(f"{d}_power") for d in DEVICES]
    for measure in MEASURES.values():
        aggs += [_mean_of(measure, r).alias(f"{r}_{measure}") for r in ROOMS]
        aggs.append(_kind_mean(measure).alias(f"avg_{measure}"))
    is_power = F.col("kind") == "power"
    aggs.append(F.sum(F.when(is_power, F.col("total") / F.col("n"))).alias("power_sum"))
    aggs.append(F.max(is_power).alias("day_has_power"))
    return (
        stats.repartition("building_id")
        .groupBy("building_id", "date")
        .agg(*aggs)
        .withColumn("total_power", F.coalesce(F.col("power_sum"), F.lit(0.0)))
        .drop("power_sum")
    )


def keep_powered(days: DataFrame) -> DataFrame:
    """The daily table from wide day rows: buildings with any active-power day,
    calendar fields added.  Missing cells stay NULL."""
    flagged = days.withColumn(
        "building_has_power", F.max("day_has_power").over(Window.partitionBy("building_id"))
    ).filter(F.col("building_has_power"))
    return with_calendar(flagged).select(*DAILY_COLUMNS)


def _fold(stats: DataFrame) -> DataFrame:
    return keep_powered(wide_days(stats))


def wide_days_from_readings(readings: DataFrame, tiebreak: Sequence[str]) -> DataFrame:
    """Readings to wide day rows, before the per-building power check."""
    last = last_reading_per_day(
        readings.filter(F.col("property").isin([POWER_PROPERTY, *MEASURES])), tiebreak
    )
    return wide_days(_label_stats(last))


def current_day(state: DataFrame, day: dt.date) -> DataFrame:
    """A row like the daily table's for every building in ``state``, dated ``day``.

    Each entity counts with its current value, however old; a building without
    power readings has a row too.
    """
    last = state.select("building_id", "entity_id", "property", F.lit(day).alias("date"), "value")
    days = wide_days(_label_stats(last)).drop("date")
    every = state.select("building_id").distinct().join(days, "building_id", "left").withColumn("date", F.lit(day))
    return with_calendar(every.na.fill(0.0, ["total_power"])).select(*DAILY_COLUMNS)


def energy_by_place(last: DataFrame, seed: DataFrame) -> DataFrame:
    """Daily energy per room, floor and building, rolled up along the tree of places.

    ``last`` holds last readings per day, ``seed`` the entities with their
    parent links.  The daily energy counter restarts at midnight, so its last
    reading is the day's energy.  What has no known room or floor counts under
    a NULL place, and so every level adds up to the building.
    """
    links = seed.select("building_id", "entity_id", "rel", "target_id")
    rooms = links.where("rel = 'refFloor'").join(
        seed.where("entity_type = 'Floor'").select("building_id", F.col("entity_id").alias("target_id")), ["building_id", "target_id"], "left_semi"
    ).select("building_id", F.col("entity_id").alias("room"), F.col("target_id").alias("floor"))
    known = seed.where("entity_type = 'Room'").select("building_id", F.col("entity_id").alias("room"))
    places = (
        links.where("rel = 'refRoom'").select("building_id", "entity_id", F.col("target_id").alias("room"))
        .join(known, ["building_id", "room"], "left_semi").join(rooms, ["building_id", "room"], "left")
    )
    energy = last.where(F.col("property") == ENERGY_PROPERTY).join(places, ["building_id", "entity_id"], "left")
    keys = ["building_id", "date"]
    rolled = energy.groupingSets([[*keys, "floor", "room"], [*keys, "floor"], keys], *keys, "floor", "room").agg(
        F.sum("value").alias("energy_kwh"), F.count("*").alias("devices"), F.grouping_id().alias("above")
    )
    return rolled.select(
        *keys,
        F.when(F.col("above") == 0, "room").when(F.col("above") == 1, "floor").otherwise("building").alias("level"),
        F.when(F.col("above") == 0, F.col("room")).when(F.col("above") == 1, F.col("floor")).alias("place_id"),
        "energy_kwh", "devices",
    )


def daily_table_from_last(last: DataFrame) -> DataFrame:
    """The wide daily table from last readings per entity, property and day."""
    return _fold(_label_stats(last))


def daily_table(device_power: DataFrame, room_conditions: DataFrame) -> DataFrame:
    """The wide daily table from the device and room roll-ups.

    Gives the same rows and values as :func:`daily_table_from_last`.
    """
    stacked = device_power.select(
        "building_id",
        "date",
        F.lit("power").alias("kind"),
        F.col("device").alias("label"),
        (F.col("power") * F.col("devices")).alias("total"),
        F.col("devices").alias("n"),
    ).unionByName(
        room_conditions.filter(F.col("room").isNotNull()).select(
            "building_id",
            "date",
            F.col("measure").alias("kind"),
            F.col("room").alias("label"),
            (F.col("value") * F.col("sensors")).alias("total"),
            F.col("sensors").alias("n"),
        )
    )
    return _fold(stacked)


def daily_from_readings(readings: DataFrame, tiebreak: Sequence[str]) -> DataFrame:
    """Readings to the wide daily table (last reading per day, then the fold)."""
    last = last_reading_per_day(
        readings.filter(F.col("property").isin([POWER_PROPERTY, *MEASURES])), tiebreak
    )
    return daily_table_from_last(last)


def daily_profile(daily: DataFrame) -> DataFrame:
    """Coverage, missing cells and spread of each measure column per building."""
    long = daily.unpivot(
        ["building_id", "date"], MEASURE_COLUMNS, "column_name", "value"
    )
    return long.groupBy("building_id", "column_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def encode_missing(df: DataFrame, sentinel: float = -1.0) -> DataFrame:
    """Replace every NULL in a double column by ``sentinel`` (export form)."""
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    return df.na.fill(sentinel, subset=cols)


def decode_missing(df: DataFrame, sentinel: float = -1.0) -> DataFrame:
    """Turn ``sentinel`` back into NULL in every numeric column (import form)."""
    numeric = {"double", "float", "integer", "long", "short", "byte", "decimal"}
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit(sentinel).cast(f.dataType)).alias(f.name)
            if f.dataType.typeName() in numeric
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_daily_csv(daily: DataFrame, path: str, sentinel: float = -1.0) -> None:
    """Write the sentinel-coded table as one header CSV folder per building."""
    (
        encode_missing(daily, sentinel)
        .repartition("building_id")
        .sortWithinPartitions("building_id", "date")
        .write.mode("overwrite")
        .partitionBy("building_id")
        .option("header", True)
        .csv(path)
    )


def read_daily_csv(spark, path: str, sentinel: float = -1.0) -> DataFrame:
    """Read a sentinel-coded daily export back, with NULL for every sentinel."""
    from pyspark.sql.types import (
        DateType, DoubleType, IntegerType, StringType, StructField, StructType,
    )

    fields = [StructField("date", DateType())]
    fields += [StructField(c, DoubleType()) for c in [*POWER_COLUMNS, *CONDITION_COLUMNS]]
    fields += [
        StructField("day_of_week", IntegerType()),
        StructField("day_name", StringType()),
        StructField("is_weekend", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day_of_month", IntegerType()),
        StructField("total_power", DoubleType()),
        StructField("building_id", StringType()),
    ]
    raw = spark.read.schema(StructType(fields)).option("header", True).csv(path)
    return decode_missing(raw, sentinel).select(*DAILY_COLUMNS)
