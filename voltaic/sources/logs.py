"""Per-property logs: append-only CSV logs a subscriber writes, one per building
and property, and the line table they are read from.

A log's first line is its header (``entity_id, <property>, observedAt[, unit]``);
headers may repeat later in the data and are dropped wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaic.functions.parsing import finite_number, observed_at_text, wall_clock

LOG_SUFFIX = "_data.csv"


def read_property_logs(lines: DataFrame) -> DataFrame:
    """Typed readings from raw log lines, header lines removed.

    ``value`` is NULL for empty or non-numeric text; ``observed_at`` is the
    wall clock with the trailing Z dropped, never converted.
    """
    return lines.filter(F.col("observed_at_text") != "observedAt").select(
        "building_id",
        F.regexp_replace("log_name", r"_data\.csv$", "").alias("property"),
        "line_no",
        "entity_id",
        finite_number("value_text").alias("value"),
        wall_clock("observed_at_text").alias("observed_at"),
        F.col("unit_text").alias("unit"),
    )


def _csv_field(c):
    """Quote a CSV field when it holds a comma, quote or line break."""
    s = c.cast("string")
    return F.when(
        s.rlike("[\",\r\n]"), F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))
    ).otherwise(s)


def unit_columns(series: DataFrame) -> DataFrame:
    """``building_id, log_name, property, has_unit``: whether any of a property's rows has a unit."""
    named = series.withColumn("log_name", F.concat("property", F.lit(LOG_SUFFIX)))
    return named.groupBy("building_id", "log_name", "property").agg(F.max(F.col("unit").isNotNull()).alias("has_unit"))


def log_lines(
    readings: DataFrame,
    seq: str | None = None,
    arrival: str = "observed_at",
    units: DataFrame | None = None,
    headers: DataFrame | None = None,
) -> DataFrame:
    """The lines of the readings' logs as typed fields, with one header line per log.

    Columns: ``building_id``, ``log_name``, ``part`` (0 for the header), the
    sort keys ``sort_time`` (from the column ``arrival``) and ``sort_seq``
    (``seq`` names a long column that breaks its ties), the reading's fields and
    ``has_unit``; :func:`ordered_lines` makes text of them.  A property carries a unit column only when some of its readings
    have a unit; that is decided per building and property by a grouped
    aggregate joined back, never on the driver.  ``units`` tells it instead
    (see :func:`unit_columns`), and ``headers(building_id, log_name)`` which
    logs get a header line.
    """
    r = readings.withColumn("log_name", F.concat("property", F.lit(LOG_SUFFIX)))
    has_unit = unit_columns(readings) if units is None else units
    body = r.join(has_unit.drop("property"), ["building_id", "log_name"]).select(
        "building_id",
        "log_name",
        F.lit(1).alias("part"),
        F.col(arrival).alias("sort_time"),
        (F.col(seq).cast("bigint") if seq else F.lit(None).cast("bigint")).alias("sort_seq"),
        "entity_id",
        "value",
        "observed_at",
        "unit",
        "has_unit",
    )
    headed = has_unit if headers is None else has_unit.join(headers, ["building_id", "log_name"], "left_semi")
    header = headed.select("building_id", "log_name", F.lit(0).alias("part"), "has_unit")
    return body.unionByName(header, allowMissingColumns=True)


def _line_text() -> Column:
    """A line of :func:`log_lines` as CSV text."""
    is_header = F.col("part") == 0
    head = F.when(
        is_header, F.concat_ws(",", F.lit("entity_id"), F.regexp_replace("log_name", r"_data\.csv$", ""), F.lit("observedAt"))
    ).otherwise(
        F.concat_ws(
            ",",
            _csv_field(F.col("entity_id")),
            F.coalesce(_csv_field(F.col("value")), F.lit("")),
            observed_at_text("observed_at"),
        )
    )
    unit = F.when(is_header, F.lit("unit")).otherwise(F.coalesce(_csv_field(F.col("unit")), F.lit("")))
    return F.concat_ws(",", head, F.when(F.col("has_unit"), unit))


def write_property_logs(
    readings: DataFrame, path: str, mode: str = "fresh", seq: str | None = None, arrival: str = "observed_at"
) -> DataFrame:
    """Land readings as one CSV log per building and property below ``path``.

    ``mode="fresh"`` replaces the logs of the buildings and properties being
    written and keeps all others (dynamic partition overwrite);
    ``mode="append"`` adds lines to what is there, under a header of their own,
    which tells whether they have a unit.  Each log is one folder
    whose part files, read in name order, give the header and then the lines
    in order of ``arrival``: the lines are range-partitioned on (building, log, header
    first, time), so a log of any size is split over many tasks in
    contiguous time ranges instead of landing in one task.  Returns, per
    written log, the readings written and their range.
    """
    lines = log_lines(readings, seq, arrival)
    spark = readings.sparkSession
    writer = ordered_lines(lines).write.partitionBy("building_id", "log_name")
    if mode == "append":
        writer.mode("append").text(path)
    else:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            writer.mode("overwrite").text(path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return readings.groupBy("building_id", "property").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )


def ordered_lines(lines: DataFrame) -> DataFrame:
    """Text of log lines, range-partitioned and sorted, so that part files in name order give each log in order.

    The fields are shuffled and become text only then, as text takes more room.
    """
    order = ["building_id", "log_name", "part", "sort_time", "sort_seq"]
    return lines.repartitionByRange(*order).sortWithinPartitions(*order).select("building_id", "log_name", _line_text().alias("line"))


def read_written_logs(spark: SparkSession, path: str) -> DataFrame:
    """The lines of logs written by :func:`write_property_logs`, as :func:`read_property_logs` takes them.

    ``line_no`` grows within a log from one load to the next and within each
    load in its written order; it has gaps.  Loads are ordered by the time of
    their first file.  Fields must not hold line breaks.
    """
    text = spark.read.schema("value string, building_id string, log_name string").text(path).select(
        "building_id", "log_name", "value",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("written"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row"),
    )
    log = ["building_id", "log_name"]
    # a few blocks per log: their order is found apart from the lines
    blocks = text.select(*log, "file", "block", "written").distinct().withColumn(
        "load", F.regexp_extract("file", r"^part-\d+-([0-9a-f-]{36})", 1)
    )
    blocks = blocks.withColumn("since", F.min("written").over(Window.partitionBy(*log, "load"))).select(
        *log, "file", "block",
        F.row_number().over(Window.partitionBy(*log).orderBy("since", "load", "file", "block")).alias("place"),
    )
    names = ["entity_id", "value_text", "observed_at_text", "unit_text"]
    fields = F.from_csv("value", ", ".join(f"{n} string" for n in names), {"escape": '"'})
    return text.join(blocks, [*log, "file", "block"]).select(
        *log, (F.shiftleft(F.col("place").cast("long"), 33) + F.col("row")).alias("line_no"), fields.alias("f")
    ).select(*log, "line_no", *[f"f.{n}" for n in names])


def written_readings(spark: SparkSession, path: str) -> DataFrame:
    """The readings of logs written below ``path``, numbered from 1 in each log.

    Header lines count for nothing.  Logs that nobody has written are empty.
    Places are counted per block of a file and added up over a log's blocks,
    so that one long log is not numbered by a single task.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root):
        return spark.createDataFrame(
            [], "building_id string, property string, line_no bigint, entity_id string, value double, observed_at timestamp_ntz, unit string"
        )
    readings = read_property_logs(read_written_logs(spark, path)).withColumn("block", F.shiftright("line_no", 33))
    log = ["building_id", "property"]
    blocks = readings.groupBy(*log, "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*log).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*log, "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*log, "block").orderBy("line_no"))
    return readings.withColumn("place", place).join(starts, [*log, "block"]).select(
        *log, (F.col("start") + F.col("place")).alias("line_no"), "entity_id", "value", "observed_at", "unit"
    )


LINE_COLUMNS = ["building_id", "log_name", "line_no", "entity_id", "value_text", "observed_at_text", "unit_text"]


def missing_readings(exported: DataFrame, lines: DataFrame) -> DataFrame:
    """The exported readings that ``lines`` lack, each once.

    A reading is logged if a line has its building, entity, property and time.
    Of several missing ones with the same, the one on the greatest file and
    line counts.  Both sides are stacked and grouped after one shuffle, as
    hardly any reading shares its key and a join would shuffle and sort twice.
    """
    key = ["building_id", "entity_id", "property", "observed_at"]
    logged = read_property_logs(lines).where("value is not null").dropna(subset=key)
    both = exported.select(
        *key, F.struct("file_path", "line_no", "value", "unit").alias("reading"), F.lit(False).alias("logged")
    ).unionByName(logged.select(*key, F.lit(True).alias("logged")), allowMissingColumns=True)
    found = both.repartition(*key).groupBy(*key).agg(F.max("reading").alias("last"), F.max("logged").alias("logged"))
    return found.where(~F.col("logged")).select(*key, "last.value", "last.unit")


def missing_lines(exported: DataFrame, lines: DataFrame) -> DataFrame:
    """The log lines that exported readings lack in ``lines``, numbered on from the end of their logs."""
    return numbered_lines(missing_readings(exported, lines), lines)


def numbered_lines(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """New readings as log lines that follow ``lines``.

    A new log begins with a header.  Places are counted per day and added up,
    so that one long log is not numbered by a single task; ``readings`` are
    read once for the counts and once for the lines.
    """
    log = ["building_id", "log_name"]
    rows = readings.select(
        "building_id", F.concat("property", F.lit(LOG_SUFFIX)).alias("log_name"), "property", "entity_id", "observed_at",
        "value", "unit", F.to_date("observed_at").alias("date"),
    )
    days = rows.groupBy(*log, "date").agg(F.count("*").alias("n"), F.max(F.col("unit").isNotNull()).alias("has_unit"), F.first("property").alias("property"))
    ends = lines.groupBy(*log).agg(F.max("line_no").alias("end"))
    earlier = Window.partitionBy(*log).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.join(ends, log, "left").withColumn(
        "start", F.coalesce("end", F.lit(1)) + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    )
    place = F.row_number().over(Window.partitionBy(*log, "date").orderBy("observed_at", "entity_id"))
    body = rows.withColumn("place", place).join(starts.select(*log, "date", "start"), [*log, "date"]).select(
        *log, (F.col("start") + F.col("place")).alias("line_no"), "entity_id", F.col("value").cast("string").alias("value_text"),
        observed_at_text("observed_at").alias("observed_at_text"), F.col("unit").alias("unit_text"),
    )
    headers = starts.where("end is null").groupBy(*log, "property").agg(F.max("has_unit").alias("has_unit")).select(
        *log, F.lit(1).cast("bigint").alias("line_no"), F.lit("entity_id").alias("entity_id"), F.col("property").alias("value_text"),
        F.lit("observedAt").alias("observed_at_text"), F.when(F.col("has_unit"), F.lit("unit")).alias("unit_text"),
    )
    return headers.unionByName(body)
