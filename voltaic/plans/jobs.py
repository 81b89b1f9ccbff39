"""Jobs over the telemetry tables stored below one base folder.

Each job takes ``(spark, base_dir)``, reads the Parquet tables it needs,
composes the operators and returns a DataFrame.  Jobs that own a product
(readings, daily table, quarantines, models) write it below the shared
folder named by ``spark.checkpoint.dir`` and return the written table, so a
rerun replaces it and later stages read it instead of recomputing lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.operators import building_models as building_ops
from voltaic.operators import catalog as catalog_ops
from voltaic.operators import daily as daily_ops
from voltaic.operators import entities as entity_ops
from voltaic.operators import explain as explain_ops
from voltaic.operators import updates as update_ops
from voltaic.operators import features as feature_ops
from voltaic.operators import models as model_ops
from voltaic.operators import scoring as score_ops
from voltaic.operators import quality
from voltaic.sources import exports as export_src
from voltaic.sources import logs as log_src
from voltaic.sources import notifications as note_src
from voltaic.sources import registry as registry_src
from voltaic import __version__
from voltaic.storage import VersionedStore, fingerprint, read_table, read_version, stage_path, write_version


INPUT_TABLES = [
    "meter_exports", "series_files", "property_logs", "notifications", "places",
    "entity_docs", "subscriptions", "model_registry",
]


# Session setting naming a run; runs with different ids never share products.
# A session that names none has one of its own.
RUN_ID_CONF = "voltaic.run.id"


def _run_id(spark: SparkSession) -> str:
    return spark.conf.get(RUN_ID_CONF, None) or spark.sparkContext.applicationId


def _scope(spark: SparkSession, base_dir: str) -> str:
    """A short folder name for the products of one base folder's current tables.

    It hashes the folder, the library version, the run id and each input
    table's files (names, sizes, modification times), so products written
    from other inputs, by another version or for another run are never
    mistaken for current ones; a rerun with the same id resumes from what the
    earlier attempt completed.
    """
    parts = [base_dir.rstrip("/"), __version__, _run_id(spark), fingerprint(spark, base_dir, INPUT_TABLES)]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def stream_stage(spark: SparkSession, base_dir: str, name: str) -> str:
    """The folder of a stream, the same whatever files land while the run id stays."""
    scope = hashlib.sha1(f"{base_dir.rstrip('/')}|{_run_id(spark)}".encode()).hexdigest()[:16]
    return stage_path(spark, "streams", scope, name)


def _stage(spark: SparkSession, base_dir: str, name: str) -> str:
    return stage_path(spark, _scope(spark, base_dir), name)


# ---------------------------------------------------------------- exports


def load_meter_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of every manifest file, written partitioned by property."""
    readings = export_src.load_meter_exports(
        read_table(spark, base_dir, "meter_exports"), read_table(spark, base_dir, "series_files")
    )
    written = write_version(readings, _stage(spark, base_dir, "readings"), ["property"])
    return written.select(*export_src.READING_COLUMNS)


def meter_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the export files: the written readings table when a load of
    these inputs completed, else computed lazily (no write)."""
    stored = read_version(spark, _stage(spark, base_dir, "readings"))
    if stored is not None:
        return stored.select(*export_src.READING_COLUMNS)
    return export_src.load_meter_exports(
        read_table(spark, base_dir, "meter_exports"), read_table(spark, base_dir, "series_files")
    )


def load_export_csv_files(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Typed readings of the CSV export files below ``root``, written; listed files that are absent are reported beside them."""
    manifest = read_table(spark, base_dir, "series_files")
    lines = export_src.read_export_files(spark, root, manifest)
    missing = export_src.unmatched_export_files(lines, manifest)
    write_version(missing, _stage(spark, base_dir, "csv_files_unmatched"))
    return write_version(export_src.load_meter_exports(lines, manifest), _stage(spark, base_dir, "csv_readings"))


def normalize_export_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each export line's time text parsed to a wall clock."""
    return export_src.normalize_export_times(read_table(spark, base_dir, "meter_exports"))


def quarantine_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines of manifest files, written to the quarantine table."""
    rejected = export_src.quarantine_export_lines(
        read_table(spark, base_dir, "meter_exports"), read_table(spark, base_dir, "series_files")
    )
    return write_version(rejected, _stage(spark, base_dir, "export_quarantine"))


def unmatched_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest files without lines and exported files the manifest lacks."""
    return export_src.unmatched_export_files(
        read_table(spark, base_dir, "meter_exports"), read_table(spark, base_dir, "series_files")
    )


def export_ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, accepted readings and time range per manifest file."""
    return export_src.export_ingest_summary(
        read_table(spark, base_dir, "meter_exports"), read_table(spark, base_dir, "series_files")
    )


def ingest_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and accepted readings per series, entity, building and fleet."""
    return export_src.ingest_rollup(
        read_table(spark, base_dir, "meter_exports"), read_table(spark, base_dir, "series_files")
    )


# ---------------------------------------------------------------- daily


def property_log_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of the property log lines."""
    return log_src.read_property_logs(read_table(spark, base_dir, "property_logs"))


def read_property_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    return property_log_readings(spark, base_dir)


def last_reading_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.last_reading_per_day(property_log_readings(spark, base_dir), ["line_no"])


def daily_device_power(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.daily_device_power(last_reading_per_day(spark, base_dir))


def daily_room_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.daily_room_conditions(last_reading_per_day(spark, base_dir))


def daily_energy_by_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per room, floor and building, in kWh."""
    return daily_ops.energy_by_place(last_reading_per_day(spark, base_dir), _seed(spark, base_dir))


def daily_property_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.daily_property_means(last_reading_per_day(spark, base_dir))


def daily_from_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table from the property logs, computed lazily (no write)."""
    return daily_ops.daily_from_readings(property_log_readings(spark, base_dir), ["line_no"])


def daily_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide daily table from the property logs, written keyed by building."""
    return write_version(daily_from_logs(spark, base_dir), _stage(spark, base_dir, "daily"))


def daily_mean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table from the mean of each day's readings instead of the last one."""
    means = daily_ops.mean_reading_per_day(property_log_readings(spark, base_dir), "line_no")
    return write_version(daily_ops.daily_table_from_last(means), _stage(spark, base_dir, "daily_means"))


def _series_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_src.series_times(read_table(spark, base_dir, "meter_exports"), read_table(spark, base_dir, "series_files"))


def series_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each series was silent, and for how many readings."""
    times = export_src.heard_times(read_table(spark, base_dir, "meter_exports"), read_table(spark, base_dir, "series_files"))
    return export_src.series_outages(times)


def daily_energy_from_power(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's daily energy by its power readings, beside its own counter."""
    counters = meter_readings(spark, base_dir).where(F.col("property") == daily_ops.ENERGY_PROPERTY)
    power = _series_times(spark, base_dir).where(F.col("property") == daily_ops.POWER_PROPERTY)
    return daily_ops.energy_from_power(power, daily_ops.last_reading_per_day(counters, ["file_path", "line_no"]))


def backfill_property_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported readings that the property logs lack, appended to them; the completed logs are a new version."""
    lines = read_table(spark, base_dir, "property_logs")
    # written, as the numbering reads them more than once
    missing = write_version(
        log_src.missing_readings(meter_readings(spark, base_dir), lines), _stage(spark, base_dir, "logs_missing")
    )
    added = write_version(log_src.numbered_lines(missing, lines), _stage(spark, base_dir, "logs_added"))
    write_version(
        lines.select(*log_src.LINE_COLUMNS).unionByName(added), _stage(spark, base_dir, "logs_completed")
    )
    return log_src.read_property_logs(added).select(
        "building_id", "property", "line_no", "entity_id", "value", "observed_at", "unit"
    )


def stored_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The written daily table, built first if this base folder has none yet."""
    stored = read_version(spark, _stage(spark, base_dir, "daily"))
    if stored is not None:
        return stored
    return daily_table(spark, base_dir)


def daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_ops.daily_profile(stored_daily(spark, base_dir))


def export_daily_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table with -1 for missing measures, also written as CSV per building."""
    daily = stored_daily(spark, base_dir)
    daily_ops.write_daily_csv(daily, _stage(spark, base_dir, "daily_csv"))
    return daily_ops.encode_missing(daily)


def exports_to_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table built from raw exports instead of property logs."""
    readings = meter_readings(spark, base_dir)
    daily = daily_ops.daily_from_readings(readings, ["file_path", "line_no"])
    return write_version(daily, _stage(spark, base_dir, "daily_from_exports"))


# ---------------------------------------------------------------- quality


def sigma_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sigma_bounds(stored_daily(spark, base_dir))


def list_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.list_outliers(stored_daily(spark, base_dir))


def outlier_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.outlier_counts(stored_daily(spark, base_dir))


def clean_daily_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier-free daily rows, written beside the original daily table."""
    cleaned = quality.clean_daily_table(stored_daily(spark, base_dir))
    return write_version(cleaned, _stage(spark, base_dir, "daily_clean"))


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    before = stored_daily(spark, base_dir)
    return quality.cleaning_report(before, quality.clean_daily_table(before))


def top_outlier_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.top_outlier_columns(quality.outlier_counts(stored_daily(spark, base_dir)))


# ---------------------------------------------------------------- features


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily table plus lags, rolling means and derived labels, written."""
    features = feature_ops.feature_table(stored_daily(spark, base_dir))
    return write_version(features, _stage(spark, base_dir, "features"))


def stored_features(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = read_version(spark, _stage(spark, base_dir, "features"))
    if stored is not None:
        return stored
    return feature_table(spark, base_dir)


# ---------------------------------------------------------------- updates


def earliest_readings(spark: SparkSession, base_dir: str, n: int = 200) -> DataFrame:
    """Per building, the first ``n`` readings in arrival order."""
    return update_ops.earliest_readings(meter_readings(spark, base_dir), n)


def initial_entity_state(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Each series' first valid export value, or a marked placeholder."""
    return update_ops.initial_entity_state(
        meter_readings(spark, base_dir), read_table(spark, base_dir, "series_files"), as_of
    )


def current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last update per entity property; updates for unknown entities are kept aside and counted."""
    accepted, rejected = update_ops.split_known(
        meter_readings(spark, base_dir), read_table(spark, base_dir, "entity_docs")
    )
    _keep_rejected(rejected, _stage(spark, base_dir, "rejected_updates"))
    return update_ops.current_state(accepted)


def _keep_rejected(rejected: DataFrame, path: str) -> None:
    """Write rejected updates, and their number per building and entity."""
    written = write_version(rejected, path)
    write_version(written.groupBy("building_id", "entity_id").agg(F.count("*").alias("rejected")), f"{path}_counts")


def log_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series, exported readings that reached the property logs, and those that did not."""
    return update_ops.log_coverage(meter_readings(spark, base_dir), property_log_readings(spark, base_dir))


def entity_update_patches(spark: SparkSession, base_dir: str) -> DataFrame:
    return update_ops.entity_update_patches(meter_readings(spark, base_dir))


def _snapshot_inputs(spark: SparkSession, base_dir: str):
    readings = meter_readings(spark, base_dir)
    manifest = read_table(spark, base_dir, "series_files")
    initial = update_ops.initial_entity_state(readings, manifest)
    return readings, manifest, initial


def entity_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every update rebuilt as the whole entity, siblings at their last values."""
    return update_ops.entity_snapshots(*_snapshot_inputs(spark, base_dir))


def replay_exports_to_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines subscribers write when the readings are replayed as updates."""
    rows = update_ops.replay_exports_to_logs(
        *_snapshot_inputs(spark, base_dir), read_table(spark, base_dir, "subscriptions")
    )
    written = write_version(rows, _stage(spark, base_dir, "replay"))
    log_src.write_property_logs(
        written.select(
            "building_id", "entity_id", "property", "value", "observed_at", "unit",
            "updated_at", F.col("update_line_no").alias("seq"),
        ),
        _stage(spark, base_dir, "replay_logs"),
        mode="fresh",
        seq="seq",
        arrival="updated_at",
    )
    return written.drop("unit", "updated_at")


def write_property_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded readings landed as one log per building and property."""
    readings = meter_readings(spark, base_dir)
    return log_src.write_property_logs(
        readings.withColumn("seq", F.col("line_no")), _stage(spark, base_dir, "logs"), seq="seq"
    )


# ---------------------------------------------------------------- entities


def _seed(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_ops.seed_entities(
        read_table(spark, base_dir, "places"), read_table(spark, base_dir, "series_files")
    )


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_ops.latest_entity_docs(read_table(spark, base_dir, "entity_docs"))


def seed_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities and parent links, also written as entities/attributes/relationships."""
    seed = write_version(_seed(spark, base_dir), _stage(spark, base_dir, "seed"))
    for name, table in entity_ops.entity_tables(seed).items():
        write_version(table, _stage(spark, base_dir, name))
    return seed


def latest_entity_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest(spark, base_dir)


def verify_relationships(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Check every expected parent link; ``strict`` raises when any fails."""
    report = write_version(
        entity_ops.verify_relationships(_seed(spark, base_dir), _latest(spark, base_dir)),
        _stage(spark, base_dir, "relationship_report"),
    )
    if strict:
        entity_ops.assert_relationships_ok(report)
    return report


def insert_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after inserting seeded entities it lacks, written as a new version."""
    return write_version(
        entity_ops.insert_entities(_seed(spark, base_dir), _latest(spark, base_dir)),
        _stage(spark, base_dir, "store_after_insert"),
    )


def delete_entities(
    spark: SparkSession, base_dir: str, ids: tuple = (), types: tuple = ()
) -> DataFrame:
    """The store after deleting ``ids`` and ``types``, written as a new version."""
    return write_version(
        entity_ops.delete_entities(_latest(spark, base_dir), ids, types),
        _stage(spark, base_dir, "store_after_delete"),
    )


def rebuild_entity_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The entity store rebuilt from its documents, places and readings, in four committed versions."""
    manifest, readings = read_table(spark, base_dir, "series_files"), meter_readings(spark, base_dir)
    store = VersionedStore(spark, _stage(spark, base_dir, f"entity_store/{uuid.uuid4().hex}"))
    final, rejected = entity_ops.rebuild_store(
        store, read_table(spark, base_dir, "entity_docs"), _seed(spark, base_dir),
        update_ops.initial_entity_state(readings, manifest), readings,
    )
    _keep_rejected(rejected, f"{store.root}/rejected")
    return final


def lookup_entities(
    spark: SparkSession, base_dir: str, asked: DataFrame | None = None, entity_type: str | None = None
) -> DataFrame:
    """Which of the asked entities (by default all that the manifest lists) are stored, with their documents."""
    asked = read_table(spark, base_dir, "series_files") if asked is None else asked
    return entity_ops.lookup_entities(asked, _latest(spark, base_dir), entity_type)


def find_related_entities(
    spark: SparkSession,
    base_dir: str,
    target: str = "urn:ngsi-ld:Room:Kitchen",
    rel: str = "refRoom",
    entity_type: str | None = None,
) -> DataFrame:
    return entity_ops.find_related_entities(_latest(spark, base_dir), target, rel, entity_type)


def _state(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted, _ = update_ops.split_known(
        meter_readings(spark, base_dir), read_table(spark, base_dir, "entity_docs")
    )
    return update_ops.current_state(accepted)


def entity_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_ops.entity_documents(_seed(spark, base_dir), _state(spark, base_dir))


def merge_state_into_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored documents with current values upserted, written as a new version."""
    merged = entity_ops.merge_state_into_docs(_latest(spark, base_dir), _state(spark, base_dir))
    return write_version(merged, _stage(spark, base_dir, "store_after_merge"))


def parse_entity_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    ids = entity_ops.entity_ids(
        read_table(spark, base_dir, "series_files"), read_table(spark, base_dir, "entity_docs")
    )
    return entity_ops.parse_entity_ids(ids)


# ---------------------------------------------------------------- notifications


def quarantine_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    rejected = note_src.quarantine_notifications(read_table(spark, base_dir, "notifications"))
    return write_version(rejected, _stage(spark, base_dir, "notification_quarantine"))


def flatten_notifications(spark: SparkSession, base_dir: str) -> DataFrame:
    return note_src.flatten_notifications(read_table(spark, base_dir, "notifications"))


def notification_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return note_src.notification_stats(read_table(spark, base_dir, "notifications"))


def match_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return update_ops.match_subscriptions(
        flatten_notifications(spark, base_dir), read_table(spark, base_dir, "subscriptions")
    )


def notifications_to_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily table from notification bodies; redeliveries change nothing."""
    readings = note_src.readings_from_notifications(flatten_notifications(spark, base_dir))
    daily = daily_ops.daily_from_readings(readings, ["delivery_id", "entity_pos"])
    return write_version(daily, _stage(spark, base_dir, "daily_from_notifications"))


# ---------------------------------------------------------------- registry


def _registries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_registry")


def registry_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_src.registry_models(_registries(spark, base_dir)).drop("graph_pos")


def registry_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_src.registry_inputs(_registries(spark, base_dir))


def registry_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_src.registry_edges(_registries(spark, base_dir))


def registry_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return registry_src.registry_applications(_registries(spark, base_dir))


def registry_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    regs = _registries(spark, base_dir)
    return catalog_ops.registry_validation(
        registry_src.registry_models(regs),
        registry_src.registry_inputs(regs),
        registry_src.registry_edges(regs),
    )


def required_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models each application of each registry needs, with their depth."""
    regs = _registries(spark, base_dir)
    requests = registry_src.registry_applications(regs).select(
        "registry", "application_id", "output_name"
    )
    return catalog_ops.required_models(
        registry_src.registry_models(regs),
        registry_src.registry_edges(regs),
        requests,
        registry_src.output_owners(regs),
    )


# ---------------------------------------------------------------- training


def _catalog(spark: SparkSession, base_dir: str):
    regs = _registries(spark, base_dir)
    return (
        regs,
        registry_src.registry_models(regs),
        registry_src.registry_inputs(regs),
        registry_src.registry_edges(regs),
    )


_SPECS: dict[str, dict[str, model_ops.RegistrySpec]] = {}


def registry_specs(spark: SparkSession, base_dir: str) -> dict[str, model_ops.RegistrySpec]:
    """Every registry's declarations, read once per set of input tables."""
    key = _scope(spark, base_dir)
    if key not in _SPECS:
        _, models, inputs, edges = _catalog(spark, base_dir)
        _SPECS[key] = model_ops.load_specs(models, inputs, edges)
    return _SPECS[key]


def training_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, complete feature rows and training status of every registry model."""
    frames = model_ops.training_frames(stored_features(spark, base_dir), registry_specs(spark, base_dir))
    return model_ops.frame_table(spark, frames)


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared, hash-based 80/20 assignment of feature rows."""
    return model_ops.with_split(stored_features(spark, base_dir)).select(
        "building_id", "date", "is_test"
    )


def input_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population std of each feature input of every scaled, trainable model.

    All models are measured in one aggregate over the feature table, each
    over its own complete rows.
    """
    features = stored_features(spark, base_dir)
    specs = registry_specs(spark, base_dir)
    frames = model_ops.training_frames(features, specs)
    wanted = []
    for (reg, mid), st in sorted(frames.items()):
        model = specs[reg].models[mid]
        if model.has_scaler and st.status == "trainable":
            for name in model_ops.feature_inputs(model):
                wanted.append((reg, mid, name, model_ops.complete(st.required)))
    schema = "registry string, model_id string, input_name string, mean double, std double"
    if not wanted:
        return spark.createDataFrame([], schema)
    aggs = []
    for i, (_, _, name, ok) in enumerate(wanted):
        v = F.when(ok, F.col(name).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    stats = features.agg(*aggs)
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(reg).alias("registry"),
                    F.lit(mid).alias("model_id"),
                    F.lit(name).alias("input_name"),
                    F.col(f"m{i}").alias("mean"),
                    F.col(f"s{i}").alias("std"),
                )
                for i, (reg, mid, name, _) in enumerate(wanted)
            ]
        )
    )
    return stats.select(entries.alias("e")).select("e.*")


def _train_all(spark: SparkSession, base_dir: str, features: DataFrame, tag: str) -> DataFrame:
    specs = registry_specs(spark, base_dir)
    frames = model_ops.training_frames(features, specs)
    split = model_ops.with_split(features)
    acyclic = [reg for reg in sorted(specs) if not specs[reg].cyclic]
    # folders of this training alone: scores of an earlier one may still read its models
    attempt = uuid.uuid4().hex

    def train(reg: str):
        return model_ops.train_stack(
            split,
            specs[reg],
            frames,
            _stage(spark, base_dir, f"{tag}models/{attempt}/{reg}"),
            _stage(spark, base_dir, f"{tag}train_frames/{attempt}/{reg}"),
        )

    # Registries are independent: their chains train as concurrent jobs.
    with ThreadPoolExecutor(max_workers=max(len(acyclic), 1)) as pool:
        trained = [t for chain in pool.map(train, acyclic) for t in chain]
    table = model_ops.trained_table(spark, trained)
    return write_version(table, _stage(spark, base_dir, f"{tag}trained"))


def backtest_models(spark: SparkSession, base_dir: str, registry: str = "primary") -> DataFrame:
    """Every model retrained month by month on the past only, and measured on the month that follows."""
    features, spec = stored_features(spark, base_dir), registry_specs(spark, base_dir)[registry]
    months = sorted(r.month for r in features.select(F.trunc("date", "month").alias("month")).distinct().collect())
    attempt = uuid.uuid4().hex

    def measure(month: dt.date) -> list[tuple]:
        root = _stage(spark, base_dir, f"backtest/{attempt}/{registry}/{month}")
        return model_ops.backtest(features, spec, month, f"{root}/models", f"{root}/frames")

    # months do not depend on each other; a few at a time keep the cluster busy
    with ThreadPoolExecutor(max_workers=3) as pool:
        rows = [row for measured in pool.map(measure, months[1:]) for row in measured]
    return spark.createDataFrame(
        rows,
        "registry string, month date, model_id string, status string, training_samples bigint, test_rows bigint, r2 double, mae double",
    )


def train_model_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train every trainable model of every acyclic registry; save models and metrics."""
    trained = _train_all(spark, base_dir, stored_features(spark, base_dir), "")
    record_model_metrics_from(spark, base_dir, trained)
    return trained.select("registry", "model_id", "status", "training_samples", "r2", "mae")


def stored_trained(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = read_version(spark, _stage(spark, base_dir, "trained"))
    if stored is not None:
        return stored
    return _train_all(spark, base_dir, stored_features(spark, base_dir), "")


def record_model_metrics_from(spark: SparkSession, base_dir: str, trained: DataFrame) -> DataFrame:
    regs, models, _, _ = _catalog(spark, base_dir)
    out = model_ops.record_metrics(regs, trained, models)
    written = write_version(out, _stage(spark, base_dir, "registry_with_metrics"))
    write_version(
        written.select("registry", "document").dropDuplicates(["registry"]),
        _stage(spark, base_dir, "registry_versions"),
    )
    return written


def record_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry documents with each trained model's metrics upserted."""
    return record_model_metrics_from(spark, base_dir, stored_trained(spark, base_dir))


# ---------------------------------------------------------------- scoring


def _pipelines(trained: DataFrame, registry: str) -> dict[str, model_ops.FittedModel]:
    rows = trained.filter((F.col("registry") == registry) & (F.col("status") == "trained")).collect()
    return {r.model_id: model_ops.load_model(r.path, r.token, r.means, r.stds) for r in rows}


def _scored(
    spark: SparkSession,
    base_dir: str,
    registry: str,
    outputs=None,
    unavailable=(),
    history: DataFrame | None = None,
    predict: bool = True,
    features: DataFrame | None = None,
    trained: DataFrame | None = None,
):
    spec = registry_specs(spark, base_dir)[registry]
    trained = stored_trained(spark, base_dir) if trained is None else trained
    pipelines = _pipelines(trained, registry)
    plan = score_ops.plan_scoring(spec, outputs, pipelines, unavailable)
    features = stored_features(spark, base_dir) if features is None else features
    frame = score_ops.score(features, plan, pipelines, history, predict=predict)
    return plan, frame


def _write_scores(spark, base_dir, plan, frame, name: str) -> DataFrame:
    """Write all outputs of the running models (usable as history) and the
    fallback provenance; return the written scores.

    The wide scored frame is written once and both tables are cut from it,
    so the models run once per row.
    """
    wide = write_version(frame, _stage(spark, base_dir, name + "_frame"))
    written = write_version(
        score_ops.scored_rows(wide, plan, all_outputs=True), _stage(spark, base_dir, name)
    )
    write_version(score_ops.fallback_report(wide, plan), _stage(spark, base_dir, name + "_fallbacks"))
    return written


def score_outputs(
    spark: SparkSession, base_dir: str, registry: str = "primary", outputs=None
) -> DataFrame:
    """Requested outputs of a registry for every feature row, with fallbacks."""
    plan, frame = _scored(spark, base_dir, registry, outputs)
    written = _write_scores(spark, base_dir, plan, frame, f"scores/{registry}")
    return written.filter(F.col("output_name").isin(plan.outputs)).select(*score_ops.SCORE_COLUMNS)


def _occupancy_owner(spark: SparkSession, base_dir: str, registry: str) -> list[str]:
    owner = registry_specs(spark, base_dir)[registry].owner("predicted_occupancy")
    return [owner] if owner else []


def score_with_unavailable_models(
    spark: SparkSession,
    base_dir: str,
    registry: str = "primary",
    outputs=None,
    unavailable=None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Scores with some models switched off; consumers degrade through fallbacks.

    By default the occupancy model is the unavailable one.
    """
    if unavailable is None:
        unavailable = _occupancy_owner(spark, base_dir, registry)
    plan, frame = _scored(spark, base_dir, registry, outputs, unavailable, history)
    written = _write_scores(spark, base_dir, plan, frame, f"scores_unavailable/{registry}")
    return written.filter(F.col("output_name").isin(plan.outputs)).select(*score_ops.SCORE_COLUMNS)


def scored_history_window(
    spark: SparkSession, base_dir: str, registry: str = "primary", outputs=None, outages=None
) -> DataFrame:
    """Scores of every day while models are missing for a time.

    ``outages`` lists (model, first date, last date); by default the occupancy
    model is out in April 2024.  What consumes a missing model falls back on
    its last prediction before that day in this same run.
    """
    if outages is None:
        outages = [(m, dt.date(2024, 4, 1), dt.date(2024, 4, 30)) for m in _occupancy_owner(spark, base_dir, registry)]
    spec = registry_specs(spark, base_dir)[registry]
    pipelines = _pipelines(stored_trained(spark, base_dir), registry)
    plan = score_ops.plan_scoring(spec, outputs, pipelines)
    for model_id, first, last in outages:
        plan.outages.setdefault(model_id, []).append((first, last))
    frame = score_ops.score(stored_features(spark, base_dir), plan, pipelines)
    written = _write_scores(spark, base_dir, plan, frame, f"scores_outages/{registry}")
    return written.filter(F.col("output_name").isin(plan.outputs)).select(*score_ops.SCORE_COLUMNS)


def score_current_state(
    spark: SparkSession,
    base_dir: str,
    registry: str = "primary",
    outputs=None,
    as_of: dt.datetime = dt.datetime(2024, 7, 1),
) -> DataFrame:
    """A registry's outputs for every building as it stands at ``as_of``, following its stored days."""
    before = meter_readings(spark, base_dir).where(F.col("observed_at") < F.lit(as_of).cast("timestamp_ntz"))
    accepted, _ = update_ops.split_known(before, read_table(spark, base_dir, "entity_docs"))
    live = write_version(
        daily_ops.current_day(update_ops.current_state(accepted), as_of.date()), _stage(spark, base_dir, "live_days")
    )
    spec = registry_specs(spark, base_dir)[registry]
    pipelines = _pipelines(stored_trained(spark, base_dir), registry)
    plan = score_ops.plan_scoring(spec, outputs, pipelines)
    filled = score_ops.live_features(live, stored_daily(spark, base_dir), stored_features(spark, base_dir), plan.input_names())
    frame = score_ops.score_filled(score_ops.with_history(filled, None, plan.consumed_unavailable()), plan, pipelines)
    written = _write_scores(spark, base_dir, plan, frame, f"scores_live/{registry}")
    return written.filter(F.col("output_name").isin(plan.outputs)).select(*score_ops.SCORE_COLUMNS)


def compare_registries(
    spark: SparkSession, base_dir: str, registries: tuple[str, ...] = ("primary", "alternative")
) -> DataFrame:
    """How well rival registries predict each of their outputs on the shared test rows."""
    measures = None
    for registry in sorted(set(registries)):
        plan, frame = _scored(spark, base_dir, registry)
        own = score_ops.output_measures(model_ops.with_split(frame), plan)
        measures = own if measures is None else measures.unionByName(own)
    return score_ops.best_registries(measures)


def train_building_models(spark: SparkSession, base_dir: str, registry: str = "primary") -> DataFrame:
    """Every building's own models beside the fleet's, with the one that predicts the building better.

    The fitted models are stored in a folder for each building.
    """
    spec = registry_specs(spark, base_dir)[registry]
    _, frame = _scored(spark, base_dir, registry)
    models = building_ops.train_building_models(model_ops.with_split(frame), spec)
    written = write_version(models, _stage(spark, base_dir, f"building_models/{registry}"), ["building_id"])
    return written.select(*[c for c in models.columns if c != "forest"])


def outage_impact(spark: SparkSession, base_dir: str, registry: str = "primary") -> DataFrame:
    """How every output of a registry changes when one of its sensors or models is lost."""
    spec = registry_specs(spark, base_dir)[registry]
    pipelines = _pipelines(stored_trained(spark, base_dir), registry)
    inputs = registry_inputs(spark, base_dir).where((F.col("registry") == registry) & (F.col("kind") == "sensor"))
    sensors = [r.input_name for r in inputs.select("input_name").distinct().collect()]
    plan = score_ops.plan_scoring(spec, None, pipelines)
    return score_ops.outage_impact(stored_features(spark, base_dir), plan, pipelines, sensors)


def score_application(
    spark: SparkSession, base_dir: str, registry: str = "primary", application: str | None = None
) -> DataFrame:
    """Scores of the outputs an application requires (every application by default)."""
    apps = registry_src.registry_applications(_registries(spark, base_dir)).filter(
        (F.col("registry") == registry) & F.col("model_id").isNotNull()
    )
    if application is not None:
        apps = apps.filter(F.col("application_id") == application)
    wanted = [r.output_name for r in apps.select("output_name").distinct().collect()]
    plan, frame = _scored(spark, base_dir, registry, wanted)
    rows = score_ops.scored_rows(frame, plan)
    return rows.join(
        F.broadcast(apps.select("registry", "output_name", "application_id")),
        ["registry", "output_name"],
    ).select(*score_ops.SCORE_COLUMNS, "application_id")


def fallback_inputs(spark: SparkSession, base_dir: str, registry: str = "primary") -> DataFrame:
    """Each feature row's value of every non-model input: live, last-known or default."""
    spec = registry_specs(spark, base_dir)[registry]
    names = spec.input_names()
    filled = score_ops.fill_inputs(stored_features(spark, base_dir), names)
    return score_ops.fallback_rows(filled, registry, names)


def fallback_report(
    spark: SparkSession, base_dir: str, registry: str = "primary", outputs=None, unavailable=()
) -> DataFrame:
    """Every fallback taken per row, model and input (no model is evaluated)."""
    plan, frame = _scored(spark, base_dir, registry, outputs, unavailable, predict=False)
    return score_ops.fallback_report(frame, plan)


def fallback_summary(
    spark: SparkSession, base_dir: str, registry: str = "primary", outputs=None, unavailable=()
) -> DataFrame:
    """Scored rows and fallbacks per model and status."""
    plan, frame = _scored(spark, base_dir, registry, outputs, unavailable, predict=False)
    return score_ops.fallback_summary(frame, plan)


def prediction_labels(spark: SparkSession, base_dir: str, registry: str = "primary") -> DataFrame:
    """Display text of every scored value."""
    return score_ops.prediction_labels(score_outputs(spark, base_dir, registry))


DEGRADATION_OUTPUTS = ["predicted_energy", "hvac_setpoint", "predicted_comfort_index"]


def degradation_check(spark: SparkSession, base_dir: str, registry: str = "alternative") -> DataFrame:
    """Healthy, cold and warm scoring with the occupancy model removed, compared."""
    off = _occupancy_owner(spark, base_dir, registry)
    plan, frame = _scored(spark, base_dir, registry, DEGRADATION_OUTPUTS)
    healthy = _write_scores(spark, base_dir, plan, frame, f"degradation/{registry}/healthy")
    cold_plan, cold = _scored(spark, base_dir, registry, DEGRADATION_OUTPUTS, off)
    warm_plan, warm = _scored(spark, base_dir, registry, DEGRADATION_OUTPUTS, off, history=healthy)
    return score_ops.degradation_rows(
        healthy.filter(F.col("output_name").isin(plan.outputs)),
        score_ops.scored_rows(cold, cold_plan),
        score_ops.scored_rows(warm, warm_plan),
        cold_plan,
        cold,
        warm,
    )


# ---------------------------------------------------------------- explanations


def _explained(spark: SparkSession, base_dir: str, registry: str, model_id: str | None):
    trained = stored_trained(spark, base_dir)
    spec = registry_specs(spark, base_dir)[registry]
    pipelines = _pipelines(trained, registry)
    if model_id is None:
        model_id = spec.owner("predicted_energy")
        if model_id not in pipelines:
            model_id = next((m for m in spec.order if m in pipelines), None)
    if model_id not in pipelines:
        return spark.createDataFrame([], explain_ops.ATTRIBUTION_SCHEMA)
    path = trained.filter(
        (F.col("registry") == registry) & (F.col("model_id") == model_id)
    ).first().path
    plan, frame = _scored(spark, base_dir, registry, spec.models[model_id].outputs, trained=trained)
    leaves = explain_ops.leaf_table(explain_ops.read_forest_nodes(spark, path))
    names = [i.name for i in spec.models[model_id].inputs]
    return explain_ops.explain_rows(
        frame, score_ops.used_col(model_id), pipelines[model_id], leaves, model_id, names
    )


def explain_predictions(
    spark: SparkSession, base_dir: str, registry: str = "primary", model_id: str | None = None
) -> DataFrame:
    """Tree Shapley attribution of every prediction of one model (energy by default)."""
    rows = _explained(spark, base_dir, registry, model_id)
    written = write_version(rows, _stage(spark, base_dir, f"explain/{registry}"))
    return written.drop("position")


def top_factors(
    spark: SparkSession, base_dir: str, registry: str = "primary", model_id: str | None = None, k: int = 3
) -> DataFrame:
    """The k strongest inputs of every prediction and their direction."""
    return explain_ops.top_factors(_explained(spark, base_dir, registry, model_id), k)


# ---------------------------------------------------------------- whole chain


def _resumed(spark: SparkSession, path: str, build) -> DataFrame:
    """The stage at ``path`` if a previous run completed it, else built and written."""
    stored = read_version(spark, path)
    return write_version(build(), path) if stored is None else stored


def logs_to_scores(
    spark: SparkSession,
    base_dir: str,
    registry: str = "primary",
    clean: bool = False,
    run_id: str = "latest",
) -> DataFrame:
    """Property logs to scored application outputs, one written stage at a time.

    Stages (daily table, optional cleaning, features, trained models,
    scores) are written below ``chain/<run_id>``; a rerun after a failure
    reads every completed stage back and resumes with the first missing one.
    """
    root = f"chain/{run_id}" + ("/clean" if clean else "")
    daily = _resumed(spark, _stage(spark, base_dir, f"{root}/daily"), lambda: daily_from_logs(spark, base_dir))
    if clean:
        daily = _resumed(
            spark, _stage(spark, base_dir, f"{root}/daily_clean"), lambda: quality.clean_daily_table(daily)
        )
    features = _resumed(
        spark, _stage(spark, base_dir, f"{root}/features"), lambda: feature_ops.feature_table(daily)
    )
    trained = read_version(spark, _stage(spark, base_dir, f"{root}/trained"))
    if trained is None:
        trained = _train_all(spark, base_dir, features, f"{root}/")
        record_model_metrics_from(spark, base_dir, trained)
    apps = registry_src.registry_applications(_registries(spark, base_dir)).filter(
        (F.col("registry") == registry) & F.col("model_id").isNotNull()
    )
    wanted = [r.output_name for r in apps.select("output_name").distinct().collect()]
    written = read_version(spark, _stage(spark, base_dir, f"{root}/scores/{registry}"))
    if written is not None:
        plan_outputs = wanted
    else:
        plan, frame = _scored(spark, base_dir, registry, wanted, features=features, trained=trained)
        written = _write_scores(spark, base_dir, plan, frame, f"{root}/scores/{registry}")
        plan_outputs = plan.outputs
    return written.filter(F.col("output_name").isin(plan_outputs)).select(*score_ops.SCORE_COLUMNS)
