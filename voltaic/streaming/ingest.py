"""Streaming ingest of export lines and notification bodies.

Each ``start_*`` function takes a streaming DataFrame (any file or message
source), starts the query with a checkpoint and returns it; the matching
``read_*`` function reads the query's result as a batch table.  All use the
batch operators of :mod:`voltaic.sources`, so streamed and batch results are
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltaic.sources import exports as export_src
from voltaic.sources import logs as log_src
from voltaic.sources import notifications as note_src
from voltaic.streaming.sinks import batch_sink, latest_rows, read_batches, write_batch

READING_SCHEMA = (
    "building_id string, entity_id string, entity_type string, property string, unit string, "
    "value double, observed_at timestamp_ntz, file_path string, line_no int"
)
QUARANTINE_SCHEMA = (
    "file_path string, line_no int, building_id string, time_text string, value_text string, "
    "reason string"
)
FLAT_SCHEMA = (
    "delivery_id bigint, entity_pos int, property string, building_id string, entity_id string, "
    "entity_type string, value double, observed_at timestamp_ntz, unit string, subscription_id string"
)
STATS_SCHEMA = (
    "tenant string, notifications bigint, device_updates bigint, sensor_updates bigint, errors bigint"
)
NOTE_QUARANTINE_SCHEMA = (
    "delivery_id bigint, tenant string, received_at timestamp_ntz, reason string, body string"
)


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict | None, mode: str = "append"):
    writer = df.writeStream.foreachBatch(sink).outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- export lines


def start_meter_exports(
    lines: DataFrame, manifest: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Classify arriving export lines against the static manifest.

    Valid readings are appended to ``<out_dir>/readings`` (partitioned by
    property), rejected lines of listed files to ``<out_dir>/quarantine``.
    """
    classified = export_src.classify_export_lines(lines, manifest)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(
                batch.filter(F.col("reason").isNull()).select(*export_src.READING_COLUMNS),
                f"{out_dir}/readings", batch_id, ["property"],
            )
            write_batch(
                batch.filter(F.col("reason").isNotNull()).select(*export_src.QUARANTINE_COLUMNS),
                f"{out_dir}/quarantine", batch_id,
            )
        finally:
            batch.unpersist()

    return _start(classified, write, checkpoint, trigger)


def read_meter_exports(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_batches(spark, f"{out_dir}/readings", READING_SCHEMA)
    return rows.select(*export_src.READING_COLUMNS)


# ---------------------------------------------------------------- export lines to text logs


def log_sink(manifest: DataFrame, out_dir: str):
    """A ``foreachBatch`` function that appends each micro-batch's readings to their text logs.

    A log is the folder of its building and property, a micro-batch a folder in
    it.  A batch that runs again after a failure replaces its own folders, so
    every line stands once.  ``known`` keeps the logs that each batch began;
    only they get a header.  The unit column follows from the manifest.
    """
    units = log_src.unit_columns(manifest)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            write_batch(
                batch.filter(F.col("reason").isNotNull()).select(*export_src.QUARANTINE_COLUMNS), f"{out_dir}/quarantine", batch_id
            )
            readings = batch.filter(F.col("reason").isNull())
            logs = readings.select("building_id", F.concat("property", F.lit(log_src.LOG_SUFFIX)).alias("log_name")).distinct()
            before = read_batches(spark, f"{out_dir}/known", "building_id string, log_name string").where(F.col("batch_id") < batch_id)
            write_batch(logs.join(before, ["building_id", "log_name"], "left_anti"), f"{out_dir}/known", batch_id)
            begun = read_batches(spark, f"{out_dir}/known", "building_id string, log_name string").where(F.col("batch_id") == batch_id)
            lines = log_src.log_lines(readings, "line_no", units=units, headers=begun)
            (
                log_src.ordered_lines(lines).withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("building_id", "log_name", "batch_id").text(f"{out_dir}/logs")
            )
        finally:
            batch.unpersist()

    return write


def start_property_logs(
    lines: DataFrame, manifest: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the readings of arriving export lines to one text log per building and property."""
    return _start(export_src.classify_export_lines(lines, manifest), log_sink(manifest, out_dir), checkpoint, trigger)


def read_property_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings and time range of every log, as its lines tell."""
    return log_src.written_readings(spark, f"{out_dir}/logs").groupBy("building_id", "property").agg(
        F.count("*").alias("rows"), F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at")
    )


# ---------------------------------------------------------------- notifications to logs


def start_notification_logs(
    notifications: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Quarantine bad bodies, append flattened rows to per-property logs, count.

    Per micro-batch: rejected deliveries go to ``quarantine``, readings to
    ``logs`` partitioned by building and property, and the batch's counters
    per tenant to ``stats`` (summed by :func:`read_notification_counters`).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(note_src.quarantine_notifications(batch), f"{out_dir}/quarantine", batch_id)
            # a few files per log and batch; a very long log is still split
            write_batch(
                note_src.flatten_notifications(batch).hint("rebalance", "building_id", "property"), f"{out_dir}/logs", batch_id,
                ["building_id", "property"],
            )
            write_batch(note_src.notification_stats(batch), f"{out_dir}/stats", batch_id)
        finally:
            batch.unpersist()

    return _start(notifications, write, checkpoint, trigger)


def read_notification_logs(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/logs", FLAT_SCHEMA).select(*note_src.FLAT_COLUMNS)


def read_notification_counters(spark: SparkSession, out_dir: str) -> DataFrame:
    per_batch = read_batches(spark, f"{out_dir}/stats", STATS_SCHEMA)
    return per_batch.groupBy("tenant").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in
          ("notifications", "device_updates", "sensor_updates", "errors")]
    )


# ---------------------------------------------------------------- streaming counters


def start_notification_stats(
    notifications: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Per-tenant counters kept in checkpointed aggregation state.

    Update mode emits only the tenants a batch changed; the sink upserts
    them by batch id.
    """
    counts = note_src.notification_counts(note_src.classify_notifications(notifications))
    totals = counts.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.sum("device_updates").cast("bigint").alias("device_updates"),
        F.sum("sensor_updates").cast("bigint").alias("sensor_updates"),
        F.sum("errors").cast("bigint").alias("errors"),
    )
    return _start(totals, batch_sink(out_dir), checkpoint, trigger, mode="update")


def read_notification_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_rows(spark, out_dir, STATS_SCHEMA, ["tenant"])


# ---------------------------------------------------------------- current state


def start_current_state(
    notifications: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Each entity property's last arrival, kept in aggregation state.

    Arrival order is ``(delivery_id, entity_pos)``; a late old reading that
    arrives later still wins.  The partial ``max_by`` combines map-side.
    """
    flat = note_src.readings_from_notifications(note_src.flatten_notifications(notifications))
    state = flat.groupBy("building_id", "entity_id", "property").agg(
        F.max_by(
            F.struct("value", "observed_at", "unit"), F.struct("delivery_id", "entity_pos")
        ).alias("last"),
        F.count(F.lit(1)).alias("updates"),
    ).select(
        "building_id", "entity_id", "property",
        "last.value", "last.observed_at", "last.unit", "updates",
    )
    return _start(state, batch_sink(out_dir), checkpoint, trigger, mode="update")


def read_current_state(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = (
        "building_id string, entity_id string, property string, value double, "
        "observed_at timestamp_ntz, unit string, updates bigint"
    )
    return latest_rows(spark, out_dir, schema, ["building_id", "entity_id", "property"])
