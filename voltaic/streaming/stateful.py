"""Stateful streams: daily last readings under a watermark, redelivery
de-duplication, and scoring with last-known values carried across batches.

State is always keyed by something small -- an entity property and day, a
notification id, a building -- and bounded by a watermark where keys keep
arriving (days, notification ids).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voltaic.operators import daily as daily_ops
from voltaic.operators import scoring as score_ops
from voltaic.operators import updates as update_ops
from voltaic.operators.models import FittedModel
from voltaic.operators.features import FEATURE_TABLE_COLUMNS
from voltaic.sources import notifications as note_src
from voltaic.storage import latest_version, write_version
from voltaic.streaming.sinks import batch_sink, latest_rows, read_batches, run, write_batch


def _start(df, sink, checkpoint, trigger, mode="append"):
    writer = df.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def wall_clock_instant(c: str):
    """A TIMESTAMP whose UTC reading equals the wall clock ``c`` (whole seconds).

    Watermarks need a zoned timestamp; reading the wall clock as UTC keeps
    one-day windows on wall-clock midnights in every session time zone.
    """
    col = F.col(c)
    return F.make_timestamp(
        F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
        F.second(col).cast("decimal(16,6)"), F.lit("UTC"),
    )


# ---------------------------------------------------------------- daily last readings


def _timed_readings(notifications: DataFrame) -> DataFrame:
    flat = note_src.readings_from_notifications(note_src.flatten_notifications(notifications))
    return flat.withColumn("event_time", wall_clock_instant("observed_at"))


def start_daily_last(
    notifications: DataFrame,
    out_dir: str,
    checkpoint: str,
    delay: str = "3 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Last reading per entity property and wall-clock day, in one-day windows.

    The watermark trails the greatest event time by ``delay``; a day's state
    is dropped once the watermark passes its end, and later rows of that day
    are left out; :func:`late_rows` counts them.  They remain in the landed
    logs, so the batch roll-up can repair the day.
    """
    timed = _timed_readings(notifications).withWatermark("event_time", delay)
    daily = timed.groupBy(
        "building_id", "entity_id", "property", F.window("event_time", "1 day").alias("day")
    ).agg(
        F.max_by(
            F.struct("value", "observed_at"), F.struct("observed_at", "delivery_id", "entity_pos")
        ).alias("last"),
        F.count(F.lit(1)).alias("readings"),
    ).select(
        "building_id", "entity_id", "property",
        F.to_date(F.col("last.observed_at")).alias("date"),
        "last.value", "last.observed_at", "readings",
    )
    return _start(daily, batch_sink(out_dir), checkpoint, trigger, mode="update")


DAILY_SCHEMA = (
    "building_id string, entity_id string, property string, date date, value double, "
    "observed_at timestamp_ntz, readings bigint"
)
DAILY_KEYS = ["building_id", "entity_id", "property", "date"]


def read_daily_last(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, out_dir, DAILY_SCHEMA, DAILY_KEYS).select(*DAILY_KEYS, "value", "observed_at")


def start_arrivals(
    notifications: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Number of timed readings per building and micro-batch, late or not."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        arrived = _timed_readings(batch).where("event_time is not null")
        write_batch(arrived.groupBy("building_id").agg(F.count(F.lit(1)).alias("arrived")), out_dir, batch_id)

    return _start(notifications, sink, checkpoint, trigger)


def late_rows(spark: SparkSession, daily_dir: str, arrivals_dir: str) -> DataFrame:
    """Per building, the readings that came too late for their day's last reading.

    They are those that arrived but are in no day's count, so the number holds
    over restarts, once both streams have read the same notifications.
    """
    days = latest_rows(spark, daily_dir, DAILY_SCHEMA, DAILY_KEYS)
    counted = days.groupBy("building_id").agg(F.sum("readings").alias("counted"))
    arrived = read_batches(spark, arrivals_dir, "building_id string, arrived bigint")
    return arrived.groupBy("building_id").agg(F.sum("arrived").alias("arrived")).join(
        counted, arrived.building_id.eqNullSafe(counted.building_id), "left"
    ).select(arrived.building_id, (F.col("arrived") - F.coalesce("counted", F.lit(0))).alias("late_rows"))


# ---------------------------------------------------------------- redelivery de-duplication

DEDUPE_SCHEMA = (
    "tenant string, notification_id string, delivery_id bigint, received_at timestamp_ntz, deliveries bigint"
)


def start_dedupe(
    notifications: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """First delivery and number of deliveries per (tenant, notification id) of every micro-batch.

    The written batches are the state: :func:`read_dedupe` joins them, so a
    redelivery counts however late it comes.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        ids = note_src.notification_ids(batch).groupBy("tenant", "notification_id").agg(
            F.min("delivery_id").alias("delivery_id"),
            F.min_by(F.col("received_at").cast("timestamp_ntz"), "delivery_id").alias("received_at"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        write_batch(ids, out_dir, batch_id)

    return _start(notifications, sink, checkpoint, trigger)


def read_dedupe(spark: SparkSession, out_dir: str) -> DataFrame:
    """First delivery of each (tenant, notification id) and how often it came again."""
    return read_batches(spark, out_dir, DEDUPE_SCHEMA).groupBy("tenant", "notification_id").agg(
        F.min("delivery_id").alias("delivery_id"),
        F.min_by("received_at", "delivery_id").alias("received_at"),
        (F.sum("deliveries") - 1).alias("redeliveries"),
    )


# ---------------------------------------------------------------- scoring with carried state


def _fill_schema(names: list[str], feature_schema) -> str:
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in feature_schema.fields]
    for n in names:
        fields += [f"`{score_ops.fill_col(n)}` double", f"`{score_ops.source_col(n)}` string"]
    return ", ".join(fields)


def carry_fill(names: list[str], columns: list[str] = FEATURE_TABLE_COLUMNS):
    """A state function filling inputs per building from carried last-live values.

    Rows of a building arrive in date order across batches; the state holds
    each input's last live value, so a batch boundary never changes a fill.
    """
    known = [n for n in names if n in columns]

    def fill(key, rows, state: GroupState):
        last = dict(zip(known, state.get[0])) if state.exists else {n: None for n in known}
        frames = [p for p in rows]
        pdf = pd.concat(frames).sort_values("date", kind="stable")
        out_cols: dict[str, list] = {}
        for n in names:
            values, sources = [], []
            raw_col = pdf[n].tolist() if n in known else [None] * len(pdf)
            for raw in raw_col:
                if n not in known:
                    values.append(score_ops.default_of(n))
                    sources.append("default")
                elif raw is not None and not pd.isna(raw):
                    values.append(float(raw))
                    sources.append("live")
                    last[n] = float(raw)
                elif last[n] is not None:
                    values.append(last[n])
                    sources.append("last-known")
                else:
                    values.append(score_ops.default_of(n))
                    sources.append("default")
            out_cols[score_ops.fill_col(n)] = values
            out_cols[score_ops.source_col(n)] = sources
        state.update(([last[n] for n in known],))
        yield pdf.assign(**out_cols)

    return fill


def start_stream_score(
    features: DataFrame,
    plan: score_ops.ScorePlan,
    pipelines: dict[str, FittedModel],
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Score streamed feature rows; last-known inputs persist in state per building."""
    names = plan.input_names()
    state_schema = "last array<double>"
    filled = features.groupBy("building_id").applyInPandasWithState(
        carry_fill(names),
        _fill_schema(names, features.schema),
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = score_ops.score_filled(score_ops.with_history(batch, None, plan.consumed_unavailable()), plan, pipelines)
        write_batch(score_ops.scored_rows(scored, plan), out_dir, batch_id)

    return _start(filled, write, checkpoint, trigger)


def read_stream_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = (
        "registry string, building_id string, date date, output_name string, model_id string, "
        "value double, status string, fallbacks int"
    )
    return latest_rows(spark, out_dir, schema, ["registry", "building_id", "date", "output_name"]).select(*score_ops.SCORE_COLUMNS)


def land_days(features: DataFrame, landing: str) -> str:
    """Append the days that are new in ``features`` to the folder that the score stream reads; return its path.

    A stream can not take back what it has read.  So where a landed day has
    changed, is gone, or has a new day before it, all rows land in a new folder.
    """
    spark, keys = features.sparkSession, ["building_id", "date"]
    folder = latest_version(spark, landing)
    if folder is None:
        write_version(features, landing)
        return latest_version(spark, landing)
    # sums may differ in their last digits from one computation to the next
    values = [(F.round(f.name, 6) if f.dataType.typeName() == "double" else F.col(f.name)).alias(f.name) for f in features.schema]
    same = F.xxhash64(F.to_json(F.struct(*values)))
    landed = spark.read.schema(features.schema).parquet(folder).select(*keys, same.alias("landed"))
    days = features.select(*keys, same.alias("now")).join(landed, keys, "full")
    last = F.max(F.when(F.col("landed").isNotNull(), F.col("date"))).over(Window.partitionBy("building_id"))
    days = days.withColumn("last", last).where("not landed <=> now")
    if not days.where("landed is not null or date <= last").isEmpty():
        write_version(features, landing)
        return latest_version(spark, landing)
    if not days.isEmpty():
        features.join(days, keys, "left_semi").write.mode("append").parquet(folder)
    return folder


def score_new_days(features: DataFrame, plan: score_ops.ScorePlan, pipelines: dict[str, FittedModel], root: str) -> DataFrame:
    """Scores of all days landed below ``root``; only days that no earlier call has seen run through the models."""
    folder = land_days(features, f"{root}/features")
    stream = features.sparkSession.readStream.schema(features.schema).parquet(folder)
    results = f"{root}/{folder.rsplit('=', 1)[-1]}"
    run(start_stream_score(stream, plan, pipelines, f"{results}/out", f"{results}/checkpoint"))
    return read_stream_scores(features.sparkSession, f"{results}/out")


# ---------------------------------------------------------------- notifications to scores


def start_notification_scores(
    notifications: DataFrame,
    rescore,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land readings from notifications and re-score from the first day they touch.

    Per micro-batch: rejected bodies go to ``quarantine``; readings are
    appended to ``readings`` (partitioned by date); the (building, date)
    pairs with new readings are rolled up again from all their landed
    readings (date partitions are pruned to the touched ones) and replace
    those days in the building's stored wide day rows (``days``), which are the
    state that lags, rolling means and last-known values are taken from.
    ``rescore(days, since)`` scores the touched buildings from the date in
    ``since(building_id, since)`` on; earlier scores stay.  A building whose
    first power reading comes in this batch is scored from its first day.
    Replaying a batch rewrites the same files and partitions, so restarts
    neither lose nor double rows.
    """

    def replace(df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Store the rows of whole buildings; they are staged, as they build on what they replace."""
        write_batch(df, f"{out_dir}/{name}_staged", batch_id)
        staged = df.sparkSession.read.schema(df.schema).parquet(f"{out_dir}/{name}_staged/batch_id={batch_id}")
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("building_id").parquet(f"{out_dir}/{name}")
        return staged

    def kept(like: DataFrame, name: str, buildings: DataFrame) -> DataFrame:
        spark, path = like.sparkSession, f"{out_dir}/{name}"
        if not _exists(spark, path):
            return spark.createDataFrame([], like.schema)
        return spark.read.schema(like.schema).parquet(path).join(buildings, "building_id", "left_semi")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            write_batch(note_src.quarantine_notifications(batch), f"{out_dir}/quarantine", batch_id)
            flat = note_src.readings_from_notifications(note_src.flatten_notifications(batch))
            write_batch(flat.withColumn("date", F.to_date("observed_at")), f"{out_dir}/readings", batch_id, ["date"])
        finally:
            batch.unpersist()
        landed = read_batches(spark, f"{out_dir}/readings", FLAT + ", date date")
        touched = landed.filter(F.col("batch_id") == batch_id).select("building_id", "date").distinct()
        history = landed.join(touched, ["building_id", "date"], "left_semi")
        recomputed = daily_ops.wide_days_from_readings(
            history.drop("batch_id", "date"), ["delivery_id", "entity_pos"]
        )
        first = touched.groupBy("building_id").agg(F.min("date").alias("first"))
        others = kept(recomputed, "days", first).join(touched, ["building_id", "date"], "left_anti")
        days = replace(others.unionByName(recomputed), "days", batch_id)
        powered = days.groupBy("building_id").agg(
            F.min("date").alias("start"), F.min(F.when(F.col("day_has_power"), F.col("date"))).alias("power")
        )
        since = first.join(powered, "building_id").select(
            "building_id", F.when(F.col("power") < F.col("first"), F.col("first")).otherwise(F.col("start")).alias("since")
        )
        scores = rescore(days, since)
        earlier = kept(scores, "scores", first).join(since, "building_id").where("date < since").drop("since")
        replace(earlier.unionByName(scores), "scores", batch_id)

    return _start(notifications, write, checkpoint, trigger)


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


FLAT = (
    "delivery_id bigint, entity_pos int, property string, building_id string, entity_id string, "
    "entity_type string, value double, observed_at timestamp_ntz, unit string, subscription_id string"
)


def read_notification_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = (
        "registry string, date date, output_name string, model_id string, "
        "value double, status string, fallbacks int, building_id string"
    )
    path = f"{out_dir}/scores"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath):
        return spark.createDataFrame([], schema).select(*score_ops.SCORE_COLUMNS)
    return spark.read.schema(schema).parquet(path).select(*score_ops.SCORE_COLUMNS)


# ---------------------------------------------------------------- entity snapshots

SNAPSHOT_SCHEMA = (
    "update_file_path string, update_line_no int, property string, building_id string, "
    "entity_id string, value double, observed_at timestamp_ntz"
)
STATE_SCHEMA = (
    "building_id string, entity_id string, property string, value double, observed_at timestamp_ntz, unit string"
)


def start_entity_snapshots(
    readings: DataFrame,
    manifest: DataFrame,
    seeds: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Whole-entity snapshots for streamed readings, as a subscriber receives them.

    Every micro-batch runs the batch operator, starting from the state that the
    one before left: a row per series, written beside the snapshots.  The first
    starts from ``seeds``, every series' initial value.
    """
    keys = ["building_id", "entity_id", "property"]

    def write(batch: DataFrame, batch_id: int) -> None:
        before = seeds
        if batch_id:
            before = read_batches(batch.sparkSession, f"{out_dir}/state", STATE_SCHEMA).where(F.col("batch_id") == batch_id - 1)
        before = before.select(*keys, "value", "observed_at", "unit")
        batch.persist()
        try:
            write_batch(update_ops.entity_snapshots(batch, manifest, before), f"{out_dir}/snapshots", batch_id)
            latest = update_ops.current_state(batch).drop("updates")
            write_batch(before.join(latest, keys, "left_anti").unionByName(latest), f"{out_dir}/state", batch_id)
        finally:
            batch.unpersist()

    return _start(readings, write, checkpoint, trigger)


def read_entity_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/snapshots", SNAPSHOT_SCHEMA).drop("batch_id")
