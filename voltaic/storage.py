"""Table access and the shared working folder.

Jobs read their inputs as Parquet tables below a base folder and write the
tables they produce below the cluster's shared checkpoint folder, which a
cluster names in ``spark.checkpoint.dir``.  Writing a stage and reading it
back both persists the product and cuts the lineage, so a lost executor only
recomputes from the last written stage.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored below ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written stages and checkpoints."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def stage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for a named stage of a job."""
    return os.path.join(shared_dir(spark), "voltaic", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path below the shared folder."""
    return stage_path(spark, *parts, uuid.uuid4().hex)


# what the text of a Hadoop file status tells of it
_STATUS = re.compile(r"path=(.*?); isDirectory=(true|false);(?: length=(\d+);)?.*?modification_time=(\d+)", re.S)


def fingerprint(spark: SparkSession, base_dir: str, names: list[str]) -> str:
    """A digest of the files behind the named tables: paths, sizes, modification times.

    All folders of one depth are listed in a single call, as a call per file
    would take minutes for tables of very many files.
    """
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    path_class = jvm.org.apache.hadoop.fs.Path
    fs = path_class(base_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    entries, folders = [], []
    for name in names:
        path = path_class(os.path.join(base_dir, f"{name}.parquet"))
        if fs.exists(path):
            folders.append(path)
        else:
            entries.append(f"{name}:absent")
    while folders:
        listed = gateway.new_array(path_class, len(folders))
        for i, folder in enumerate(folders):
            listed[i] = folder
        folders = []
        for path, is_folder, size, changed in _STATUS.findall(jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.listStatus(listed))):
            if is_folder == "true":
                folders.append(path_class(path))
            else:
                entries.append(f"{path}:{size}:{changed}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version below ``base`` and return it read back.

    Each call writes a fresh ``version=<n>`` folder, never touching earlier
    ones, so results that still read an older version stay whole.  Readers
    take the newest version that carries Spark's ``_SUCCESS`` marker
    (:func:`latest_version`): a version becomes visible only once it is
    complete, and a failed write leaves the previous one current.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(base, f"version={version}")
    df.write.partitionBy(*partition_by or []).parquet(path)
    # with its schema, as a table without rows may have no file to tell it
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_version(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest complete version below ``base``; None without one that has files."""
    path = latest_version(spark, base)
    if path is None:
        return None
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return spark.read.parquet(path)
    return None


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest complete version below ``base``, if any."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for st in fs.listStatus(root):
        p = st.getPath()
        if p.getName().startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            done.append(p.toString())
    return max(done) if done else None


class StoreConflict(RuntimeError):
    """Another writer committed a version since the store was read."""


class VersionedStore:
    """A table that changes from one numbered version to the next.

    A change reads the newest version, writes its result to a folder of its
    own and then claims the next number.  The claim is a file that can be
    created only once, so of two changes of one version the second fails and
    has to start again from the newer one.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.path_class = spark._jvm.org.apache.hadoop.fs.Path
        self.claims = self.path_class(root, "versions")
        self.fs = self.claims.getFileSystem(spark._jsc.hadoopConfiguration())

    def version(self) -> int:
        """Number of the newest version; 0 for a store without any."""
        if not self.fs.exists(self.claims):
            return 0
        return max((int(s.getPath().getName()) for s in self.fs.listStatus(self.claims)), default=0)

    def read(self, version: int) -> DataFrame:
        stream = self.fs.open(self.path_class(self.claims, f"{version:08d}"))
        try:
            folder, schema = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n", 1)
        finally:
            stream.close()
        return self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(f"{self.root}/{folder}")

    def commit(self, df: DataFrame, after: int) -> DataFrame:
        """Write ``df`` as the version that follows ``after``, and read it back."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        claim = self.path_class(self.claims, f"{after + 1:08d}")
        try:
            stream = self.fs.create(claim, False)
        except Py4JJavaError as error:
            if self.fs.exists(claim):
                raise StoreConflict(f"version {after + 1} of {self.root} is taken") from error
            raise
        stream.write(f"{folder}\n{df.schema.json()}".encode())
        stream.close()
        return self.read(after + 1)

    def change(self, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``step`` to the newest version and commit what it returns."""
        version = self.version()
        return self.commit(step(self.read(version)), version)
