"""Streaming jobs over the tables below one base folder.

Each job treats the folder as a landing area: the named table's files are
read with ``readStream`` (new files are picked up as they land), the query
runs with an ``availableNow`` trigger against a checkpoint below the shared
folder, and the job returns the sink's result as a batch table.  Running a
job again under the same run id resumes from its checkpoint: files already
processed are not read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import scoring as score_ops
from voltaic.plans import jobs
from voltaic.sources import exports as export_src
from voltaic.storage import read_table, write_version
from voltaic.streaming import ingest, stateful
from voltaic.streaming.sinks import run


def landing_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream of the table ``name``: the part files of its folder, or its single file."""
    reader = spark.readStream.schema(read_table(spark, base_dir, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = spark._jvm.org.apache.hadoop.fs.Path(base_dir, f"{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _paths(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Output and checkpoint of a stream; new files in the landing folder leave them as they are."""
    root = jobs.stream_stage(spark, base_dir, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_meter_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines ingested as a stream; same readings as the batch load."""
    out, ckpt = _paths(spark, base_dir, "meter_exports")
    run(
        ingest.start_meter_exports(
            landing_stream(spark, base_dir, "meter_exports"),
            read_table(spark, base_dir, "series_files"),
            out,
            ckpt,
        )
    )
    return ingest.read_meter_exports(spark, out)


def stream_write_property_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines appended to one text log per building and property as they arrive."""
    out, ckpt = _paths(spark, base_dir, "property_logs")
    manifest = read_table(spark, base_dir, "series_files")
    run(ingest.start_property_logs(landing_stream(spark, base_dir, "meter_exports"), manifest, out, ckpt))
    return ingest.read_property_logs(spark, out)


def notifications_to_logs_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notifications turned into per-property log rows, exactly once."""
    out, ckpt = _paths(spark, base_dir, "notification_logs")
    run(ingest.start_notification_logs(landing_stream(spark, base_dir, "notifications"), out, ckpt))
    return ingest.read_notification_logs(spark, out)


def notification_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-tenant notification counters kept by a checkpointed aggregation."""
    out, ckpt = _paths(spark, base_dir, "notification_stats")
    run(ingest.start_notification_stats(landing_stream(spark, base_dir, "notifications"), out, ckpt))
    return ingest.read_notification_stats(spark, out)


def dedupe_notifications_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivery of every notification id, redeliveries counted."""
    out, ckpt = _paths(spark, base_dir, "dedupe")
    run(stateful.start_dedupe(landing_stream(spark, base_dir, "notifications"), out, ckpt))
    return stateful.read_dedupe(spark, out)


def stream_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value of each entity property from the notification stream."""
    out, ckpt = _paths(spark, base_dir, "current_state")
    run(ingest.start_current_state(landing_stream(spark, base_dir, "notifications"), out, ckpt))
    return ingest.read_current_state(spark, out)


def stream_daily(spark: SparkSession, base_dir: str, delay: str = "30 days") -> DataFrame:
    """Last reading per entity property and day from the notification stream.

    Readings that came after their day was closed are counted per building in
    ``late_rows`` beside the result.
    """
    out, ckpt = _paths(spark, base_dir, "daily")
    arrivals, arrivals_ckpt = _paths(spark, base_dir, "daily_arrivals")
    run(stateful.start_daily_last(landing_stream(spark, base_dir, "notifications"), out, ckpt, delay))
    run(stateful.start_arrivals(landing_stream(spark, base_dir, "notifications"), arrivals, arrivals_ckpt))
    write_version(stateful.late_rows(spark, out, arrivals), jobs.stream_stage(spark, base_dir, "daily/late_rows"))
    return stateful.read_daily_last(spark, out)


def stream_score(spark: SparkSession, base_dir: str, registry: str = "primary") -> DataFrame:
    """Feature rows scored as they stream in, last-known values kept in state.

    The stream keeps the models that it started with, so scores of old and new
    days agree.  A call after more logs have landed scores only the new days.
    """
    root = jobs.stream_stage(spark, base_dir, f"score/{registry}")
    trained = jobs._resumed(spark, f"{root}/trained", lambda: jobs.stored_trained(spark, base_dir))
    pipelines = jobs._pipelines(trained, registry)
    plan = score_ops.plan_scoring(jobs.registry_specs(spark, base_dir)[registry], None, pipelines)
    return stateful.score_new_days(jobs.stored_features(spark, base_dir), plan, pipelines, root)


def notifications_stream_to_scores(spark: SparkSession, base_dir: str, registry: str = "primary") -> DataFrame:
    """Notifications streamed through daily roll-up and features into scores.

    Models come from the batch training of this folder's property logs.
    """
    spec = jobs.registry_specs(spark, base_dir)[registry]
    pipelines = jobs._pipelines(jobs.stored_trained(spark, base_dir), registry)
    plan = score_ops.plan_scoring(spec, None, pipelines)

    rescore = score_ops.rescorer(plan, pipelines)

    out, ckpt = _paths(spark, base_dir, f"notification_scores/{registry}")
    run(
        stateful.start_notification_scores(
            landing_stream(spark, base_dir, "notifications"), rescore, out, ckpt
        )
    )
    return stateful.read_notification_scores(spark, out).filter(
        F.col("output_name").isin(plan.outputs)
    )


def stream_entity_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines streamed into whole-entity snapshots, one per update.

    Every series starts from its first valid export value; each micro-batch
    leaves the current values to the next.
    """
    manifest = read_table(spark, base_dir, "series_files")
    readings = export_src.load_meter_exports(landing_stream(spark, base_dir, "meter_exports"), manifest)
    seeds = jobs.initial_entity_state(spark, base_dir)
    out, ckpt = _paths(spark, base_dir, "entity_snapshots")
    run(stateful.start_entity_snapshots(readings, manifest, seeds, out, ckpt))
    return stateful.read_entity_snapshots(spark, out)
