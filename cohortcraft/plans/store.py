"""Where built tables and exports go: versioned folders, published when complete.

Each write of a table goes to a new folder ``<root>/<table>/v-<utc time>-<id>``. Spark's
committer writes ``_SUCCESS`` only once every file is in place, so a reader takes the newest
version that has it: a job stopped half way leaves nothing visible, a rerun replaces the
previous version, and nothing is ever appended to a published table. Nothing is deleted, so
older versions stay readable until an operator prunes them.

The shared folder comes from the session's ``spark.checkpoint.dir``, the folder the cluster
names for checkpoints; it is never a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return path.rstrip("/")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, in one listing call."""
    fs, jpath = _hadoop_fs(spark, pattern)
    found = fs.globStatus(jpath)
    return [] if found is None else [status.getPath().toString() for status in found]


def fingerprint(spark: SparkSession, tables: list[DataFrame]) -> str:
    """Digest of the names, sizes and times of all files behind ``tables``."""
    files = {path for df in tables for path in df.inputFiles()}
    found = []
    for folder in {path.rpartition("/")[0] for path in files}:
        fs, jpath = _hadoop_fs(spark, folder)
        for status in fs.listStatus(jpath):
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    names = {path.rpartition("/")[2] for path in files}
    return hashlib.sha256("\n".join(sorted(f for f in found if f.split(" ")[0].rpartition("/")[2] in names)).encode()).hexdigest()[:32]


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _hadoop_fs(spark, source)
    _, dst = _hadoop_fs(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a work folder that the caller created earlier in the same run."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


def touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    fs.create(jpath, True).close()


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, the shuffle files of each query go as soon as its result is written or returned.

    Spark otherwise keeps them for as long as the driver knows the plan, so those of a job with many steps add up.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def new_version_name() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v-{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Published versions of ``name``, oldest first."""
        folder = self.table_dir(name)
        marks = glob_paths(self.spark, f"{folder}/v-*/{SUCCESS}")
        names = sorted(mark.rstrip("/").rsplit("/", 2)[-2] for mark in marks)
        return [f"{folder}/{v}" for v in names]

    def current(self, name: str) -> str | None:
        published = self.versions(name)
        return published[-1] if published else None

    def current_all(self) -> dict[str, str]:
        """The newest published version of every table under the root, in one listing."""
        latest: dict[str, str] = {}
        for mark in glob_paths(self.spark, f"{self.root}/*/v-*/{SUCCESS}"):
            table, version = mark.rstrip("/").rsplit("/", 3)[-3:-1]
            if table not in latest or version > latest[table]:
                latest[table] = version
        return {table: f"{self.root}/{table}/{version}" for table, version in sorted(latest.items())}

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the new version of ``name`` and return its folder."""
        path = f"{self.table_dir(name)}/{new_version_name()}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, name: str) -> DataFrame:
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(f"no published version of {name} under {self.root}")
        return self.spark.read.parquet(path)

    def has(self, name: str) -> bool:
        return self.current(name) is not None


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())
