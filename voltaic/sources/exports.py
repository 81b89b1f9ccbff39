"""Raw meter and sensor exports: one table row per data line of an exported CSV.

The manifest (``series_files``) maps each export file to its building, entity,
property and unit.  ``classify_export_lines`` decides once, per line, whether
it is a valid reading and, if not, the first rule it breaks; loading, the
quarantine, the ingest summary and the streaming load all derive from it, so
they cannot disagree.

The manifest holds one row per file, far fewer than the lines, so lines are
always joined to it by hash (:func:`hashed`) and never sorted for it.  Groups
of ``file_path`` are single files and cannot be skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.parsing import finite_number, strip_ws, wall_clock

# Column names a file's time column may carry.
TIME_HEADERS = ["_time", "time", "timestamp", "Time"]
# Generic value column names accepted for energy devices, besides the device
# name itself and any name ending in ".mean_value".
DEVICE_VALUE_HEADERS = ["_value", "value", "Value"]

# A manifest of up to so many files is copied to every executor (about 350 bytes a file).
COPIED_FILES = 50_000

READING_COLUMNS = [
    "building_id",
    "entity_id",
    "entity_type",
    "property",
    "unit",
    "value",
    "observed_at",
    "file_path",
    "line_no",
]

QUARANTINE_COLUMNS = ["file_path", "line_no", "building_id", "time_text", "value_text", "reason"]


def hashed(manifest: DataFrame) -> DataFrame:
    """The manifest, marked to be the hashed side of a join with files or lines.

    A sort-merge join would hold all lines of a task in memory to sort them.
    Paths and headers repeat on every line, so that takes many times the
    task's shuffled size.  Hashing holds the task's part of the manifest only.
    """
    few = manifest.limit(COPIED_FILES + 1).count() <= COPIED_FILES
    return manifest.hint("broadcast" if few else "shuffle_hash")


def _csv_fields(line: Column) -> Column:
    """The fields of a CSV line, without their quotes; empty ones are NULL."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), 1)
    return F.transform(
        found, lambda f: F.nullif(F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"')), F.lit(""))
    )


def _position(header: Column, name: Column | str) -> Column:
    """Place of a column name from 1, NULL without it."""
    return F.nullif(F.array_position(header, F.lit(name) if isinstance(name, str) else name), F.lit(0)).cast("int")


def _value_columns(header: Column) -> Column:
    """Places of the columns that may hold a listed file's values, the preferred ones first.

    A sensor's column is the one that the manifest names.  A device's is any
    with a generic name, its own name or one that ends in ``.mean_value``.
    """
    means = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1))),
        lambda i: F.coalesce(F.get(header, i - 1).endswith(".mean_value"), F.lit(False)),
    )
    named = F.array(*[_position(header, h) for h in DEVICE_VALUE_HEADERS], _position(header, F.col("name")))
    device = F.array_distinct(F.concat(F.array_compact(named), means))
    return F.when(F.col("entity_type") == "EnergyDevice", device).otherwise(
        F.array_compact(F.array(_position(header, F.col("value_column"))))
    )


def read_export_files(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """The data lines of all CSV exports below ``root``, as the table of export lines holds them.

    Files lie in any folders; ``file_path`` is their path below ``root``.
    Columns are found by name, wherever they stand: the time by the first known
    name that a file has, the value by the manifest's rules.  A device may have
    several value columns; each line takes the first that holds a number.  A
    file that the manifest lacks, or without such a column, gives its first
    column besides the time, which no reading is made of.  A file is read by
    one task, as its header decides on all of its lines.  Empty lines are left
    out; fields must not hold line breaks.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/") + "/"
    # paths come URL-encoded, except for plus signs
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(root, wholetext=True)
    lines = F.split(F.regexp_replace("value", "^\ufeff", ""), "\r?\n")
    files = files.select(
        F.substring(path, F.locate(folder, path) + len(folder), F.length(path)).alias("file_path"), lines.alias("lines")
    ).withColumn("header", _csv_fields(F.get("lines", F.lit(0))))
    header = F.col("header")
    listed = manifest.select("file_path", "building_id", "entity_type", "name", "value_column")
    files = files.join(hashed(listed), "file_path", "left").select(
        "file_path", "header", "lines",
        F.coalesce("building_id", F.substring_index("file_path", "/", 1)).alias("building_id"),
        F.coalesce(*[_position(header, h) for h in TIME_HEADERS], F.lit(1)).alias("time_at"),
        _value_columns(header).alias("columns"),
    )
    rows = files.select("*", F.posexplode("lines").alias("at", "line")).where("at > 0 and line <> ''").drop("lines")
    rows = rows.withColumn("fields", _csv_fields(F.col("line")))
    filled = F.filter("columns", lambda c: finite_number(F.get("fields", c - 1)).isNotNull())
    value_at = F.coalesce(F.get(filled, F.lit(0)), F.get("columns", F.lit(0)), F.when(F.col("time_at") == 1, 2).otherwise(1))
    return rows.withColumn("value_at", value_at).select(
        "building_id",
        "file_path",
        (F.col("at") + 1).alias("line_no"),
        F.get("header", F.col("time_at") - 1).alias("time_header"),
        F.get("header", F.col("value_at") - 1).alias("value_header"),
        F.get("fields", F.col("time_at") - 1).alias("time_text"),
        F.get("fields", F.col("value_at") - 1).alias("value_text"),
    )


def value_header_ok(entity_type: Column, name: Column, value_column: Column, header: Column) -> Column:
    """Whether a file's value column is the one its manifest row allows."""
    device_ok = (
        header.isin(DEVICE_VALUE_HEADERS) | (header == name) | header.endswith(".mean_value")
    )
    return (
        F.when(entity_type == "EnergyDevice", F.coalesce(device_ok, F.lit(False)))
        .when(entity_type == "Sensor", F.coalesce(header == value_column, F.lit(False)))
        .otherwise(F.lit(False))
    )


def classify_export_lines(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Join export lines to their manifest rows and classify each line.

    Lines of files the manifest does not list are dropped.  ``reason`` is NULL
    for a valid reading, else the first failing check: ``bad_header``,
    ``bad_time``, ``gap`` or ``bad_value``.
    """
    m = manifest.select(
        "file_path",
        F.col("building_id").alias("m_building_id"),
        "entity_id",
        "entity_type",
        "name",
        "property",
        "value_column",
        "unit",
    )
    lines = exports.select(
        "file_path", "line_no", "time_header", "value_header", "time_text", "value_text"
    ).join(hashed(m), "file_path", "inner")
    header_ok = F.col("time_header").isin(TIME_HEADERS) & value_header_ok(
        F.col("entity_type"), F.col("name"), F.col("value_column"), F.col("value_header")
    )
    observed_at = wall_clock("time_text")
    value = finite_number("value_text")
    is_gap = F.col("value_text").isNull() | (strip_ws("value_text") == "")
    reason = (
        F.when(~header_ok, F.lit("bad_header"))
        .when(observed_at.isNull(), F.lit("bad_time"))
        .when(is_gap, F.lit("gap"))
        .when(value.isNull(), F.lit("bad_value"))
    )
    return lines.select(
        F.col("m_building_id").alias("building_id"),
        "entity_id",
        "entity_type",
        "property",
        "unit",
        value.alias("value"),
        observed_at.alias("observed_at"),
        "file_path",
        "line_no",
        "time_text",
        "value_text",
        reason.alias("reason"),
    )


def load_meter_exports(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Typed readings: one row per export line with a valid time and value."""
    return (
        classify_export_lines(exports, manifest)
        .filter(F.col("reason").isNull())
        .select(*READING_COLUMNS)
    )


def _timed_lines(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classified lines of listed files that have a valid time."""
    timed = exports.filter(F.col("time_header").isin(TIME_HEADERS))
    return classify_export_lines(timed, manifest).where("observed_at is not null")


def series_times(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every time of every listed series once: its value, NULL where no line at that time is a reading.

    Of several readings the one on the greatest file and line counts.
    """
    lines = _timed_lines(exports, manifest)
    reading = F.when(F.col("reason").isNull(), F.struct("file_path", "line_no", "value"))
    return lines.groupBy("building_id", "entity_id", "property", "observed_at").agg(F.max(reading)["value"].alias("value"))


def heard_times(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """The times of :func:`series_times` with the greatest of their values, for where only silence matters.

    Lines are dealt out by series, so that :func:`series_outages` needs no
    further shuffle.
    """
    series = ["building_id", "entity_id", "property"]
    lines = _timed_lines(exports, manifest).select(
        *series, "observed_at", F.when(F.col("reason").isNull(), F.col("value")).alias("value")
    )
    return lines.repartition(*series).groupBy(*series, "observed_at").agg(F.max("value").alias("value"))


def series_outages(times: DataFrame) -> DataFrame:
    """The silent stretches of every series in :func:`series_times`, from the first missing reading to the return.

    The next reading is carried along from the latest time backwards, which
    takes one step a row; a frame of all following rows would be read anew for
    each of them.
    """
    series = ["building_id", "entity_id", "property"]
    heard = F.when(F.col("value").isNotNull(), F.col("observed_at"))
    backwards = Window.partitionBy(*series).orderBy(F.desc("observed_at"))
    ahead = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    silent = times.withColumn("ended_at", F.min(heard).over(ahead)).where("value is null")
    # all silent times before one return are one outage
    return silent.groupBy(*series, "ended_at").agg(
        F.min("observed_at").alias("started_at"), F.count("*").alias("missed")
    ).select(*series, "started_at", "ended_at", "missed")


def quarantine_export_lines(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of listed files that give no reading, with the first failing reason."""
    return (
        classify_export_lines(exports, manifest)
        .filter(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def normalize_export_times(exports: DataFrame) -> DataFrame:
    """Every export line's time text as a wall clock, NULL where invalid."""
    return exports.select(
        "file_path", "line_no", "time_text", wall_clock("time_text").alias("observed_at")
    )


def unmatched_export_files(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed files without lines (``missing_file``) and unlisted exported files.

    Lines are counted per file before the join, so only one row per file
    crosses the shuffle.  They are counted by building too, as Spark sorts the
    rows of which it takes the first text.
    """
    counted = exports.groupBy("file_path", "building_id").agg(F.count(F.lit(1)).alias("lines"))
    per_file = counted.groupBy("file_path").agg(
        F.first("building_id").alias("e_building_id"), F.sum("lines").alias("lines")
    )
    listed = manifest.select("file_path", F.col("building_id").alias("m_building_id"))
    joined = per_file.join(listed, "file_path", "full")
    issue = (
        F.when(F.col("lines").isNull(), F.lit("missing_file"))
        .when(F.col("m_building_id").isNull(), F.lit("unlisted"))
    )
    return joined.select(
        "file_path",
        F.coalesce("m_building_id", "e_building_id").alias("building_id"),
        issue.alias("issue"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    ).filter(F.col("issue").isNotNull())


def export_ingest_summary(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per manifest file: lines, accepted readings, time range, accepted share."""
    per_file = (
        classify_export_lines(exports, manifest)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason").isNull()).alias("accepted"),
            F.min(F.when(F.col("reason").isNull(), F.col("observed_at"))).alias("first_at"),
            F.max(F.when(F.col("reason").isNull(), F.col("observed_at"))).alias("last_at"),
        )
    )
    out = manifest.select("file_path", "building_id", "entity_id", "property").join(
        per_file, "file_path", "left"
    )
    lines = F.coalesce("lines", F.lit(0)).cast("bigint")
    accepted = F.coalesce("accepted", F.lit(0)).cast("bigint")
    return out.select(
        "file_path",
        "building_id",
        "entity_id",
        "property",
        lines.alias("lines"),
        accepted.alias("accepted"),
        "first_at",
        "last_at",
        F.try_divide(accepted.cast("double"), F.nullif(lines, F.lit(0))).alias("accepted_share"),
    )


def ingest_rollup(exports: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines and accepted readings per series, with entity, building and fleet totals.

    One rollup over (building, entity, property) with partial aggregation;
    ``level`` names the grain of each row (``series``, ``entity``,
    ``building`` or ``fleet``).
    """
    lines = classify_export_lines(exports, manifest)
    ok = F.col("reason").isNull()
    rolled = lines.rollup("building_id", "entity_id", "property").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("accepted"),
        F.min(F.when(ok, F.col("observed_at"))).alias("first_at"),
        F.max(F.when(ok, F.col("observed_at"))).alias("last_at"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("series"))
        .when(F.col("gid") == 1, F.lit("entity"))
        .when(F.col("gid") == 3, F.lit("building"))
        .otherwise(F.lit("fleet"))
    )
    return rolled.select(
        level.alias("level"),
        "building_id",
        "entity_id",
        "property",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("accepted").cast("bigint").alias("accepted"),
        "first_at",
        "last_at",
        (F.col("accepted") / F.col("lines")).alias("accepted_share"),
    )
