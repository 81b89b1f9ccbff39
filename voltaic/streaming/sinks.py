"""Exactly-once micro-batch sinks and readers of their results.

Every streaming job here writes each micro-batch below ``<path>/batch_id=<n>``
with overwrite.  Spark replays a failed batch with the same id and the same
input offsets, so a replay replaces what the failed attempt wrote and no row
is lost or doubled; the checkpoint records which batches are committed.
Keyed results (counters, state) are upserts: readers keep, per key, the row of
the greatest batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltaic.storage import latest_version, write_version


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows; rerunning the batch replaces them."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(path, batch_id))


def batch_sink(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch with :func:`write_batch`."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, partition_by)

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a batch sink, with their ``batch_id``.

    ``schema`` also types the folders' values: an id like ``007`` stays text.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    files = fs.exists(jpath) and fs.listFiles(jpath, True)
    while files and files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return spark.read.schema(schema + ", batch_id int").option("basePath", path).parquet(path)
    return spark.createDataFrame([], schema + ", batch_id int")


def _finished(spark: SparkSession, path: str, after: int) -> list[int]:
    """Numbers of the complete batches below ``path`` beyond ``after``."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    root = path_class(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    numbers = sorted(int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id="))
    return [n for n in numbers if n > after and fs.exists(path_class(batch_path(path, n), "_SUCCESS"))]


def latest_rows(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Every key's row from the greatest batch id (upsert view of a batch sink's result).

    The view is kept in ``<path>_latest``, and every row names the last batch
    that it covers.  The next call reads it and the batches written since, not
    all that were ever written.  A batch still being written waits for the next
    call.
    """
    base, fields = f"{path}_latest", f"{schema}, batch_id int"
    version = latest_version(spark, base)
    kept = spark.read.schema(f"{fields}, covered int").parquet(version) if version else spark.createDataFrame([], f"{fields}, covered int")
    first = kept.select("covered").first()
    new = _finished(spark, path, first.covered if first else -1)
    if new:
        rows = spark.read.schema(fields).option("basePath", path).parquet(*[batch_path(path, n) for n in new])
        rows = kept.drop("covered").unionByName(rows)
        newest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "batch_id")
        latest = rows.groupBy(*keys).agg(newest.alias("row")).select(*keys, "row.*")
        kept = write_version(latest.withColumn("covered", F.lit(new[-1])), base)
    return kept.drop("batch_id", "covered")


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query (normally ``availableNow``) and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
