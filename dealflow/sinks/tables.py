"""Stored tables: versioned Parquet folders that are replaced as a whole.

A table is a folder of versions ``v=00000001``, ``v=00000002``, ... Each version
is written by one Spark job, and Spark's output committer writes ``_SUCCESS``
only after every task has committed. The current table is the newest version
with that marker, so readers see either the previous copy or the complete new
one, never a partial write; a run stopped midway leaves an unmarked folder that
no reader picks up, and its rerun writes the next version.

Stored tables live under the cluster's shared ``spark.checkpoint.dir``. On a
cluster that setting must name a shared folder; a local session without it gets
a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealflow import __version__
from dealflow.operators.versions import latest_by_key, version_history

_VERSION_PREFIX = "v="
_SUCCESS = "_SUCCESS"


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set for local sessions if absent."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="dealflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _scope_key(parts: Sequence[str]) -> str:
    return hashlib.sha1("\x1f".join(parts).encode()).hexdigest()[:16]


def work_dir(spark: SparkSession, name: str, *scope: str) -> str:
    """A durable folder for one job and scope (for example its source folder).

    Reruns of the same job over the same scope find their earlier state here. The
    library version is part of the key, so state written in an older layout is
    never read back by newer code.
    """
    return f"{storage_root(spark)}/dealflow/{name}/{_scope_key((__version__, *scope))}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{storage_root(spark)}/dealflow/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


class FileListing:
    """Minimal listing through the Hadoop file system of the session, so paths may be
    local, HDFS or object-store URIs alike."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path))]


class VersionedTable:
    """A table replaced as a whole on every write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileListing(spark)

    def _versions(self) -> list[int]:
        out = []
        for name in self._files.children(self.path):
            if name.startswith(_VERSION_PREFIX) and name[len(_VERSION_PREFIX):].isdigit():
                out.append(int(name[len(_VERSION_PREFIX):]))
        return sorted(out)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:08d}"

    def committed_versions(self) -> list[int]:
        return [v for v in self._versions() if self._files.exists(f"{self._version_path(v)}/{_SUCCESS}")]

    def latest_version(self) -> int | None:
        return max(self.committed_versions(), default=None)

    def current_path(self) -> str | None:
        version = self.latest_version()
        return None if version is None else self._version_path(version)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The stored rows of a version, the newest by default; None if nothing is stored."""
        path = self.current_path() if version is None else self._version_path(version)
        return self.spark.read.parquet(path) if path else None

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next version and return a read of what was stored."""
        versions = self._versions()
        target = self._version_path((versions[-1] + 1) if versions else 1)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new complete copy of the table at ``path`` and read it back."""
    return VersionedTable(df.sparkSession, path).write(df)


class KeyedTable(VersionedTable):
    """A versioned table with one row per key, the newest version of each key winning."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order_by: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.order_by = list(order_by)

    def merge(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``: a key's row is replaced only by a newer version."""
        current = self.read()
        combined = changes if current is None else current.unionByName(changes)
        return self.write(latest_by_key(combined, self.keys, self.order_by))


class HistoryTable(VersionedTable):
    """A versioned table of row versions with the span in which each was current."""

    def __init__(self, spark: SparkSession, path: str, key: str, version_col: str):
        super().__init__(spark, path)
        self.key = key
        self.version_col = version_col

    def merge(self, versions: DataFrame) -> DataFrame:
        """Add new versions, closing the span of the version each one supersedes.

        Only keys that received new versions are recomputed; the history of all other
        keys is carried over as stored.
        """
        current = self.read()
        if current is None:
            return self.write(version_history(versions, self.key, self.version_col))
        touched = versions.select(self.key).distinct()
        untouched = current.join(touched, self.key, "left_anti")
        redo = (current.join(touched, self.key, "left_semi")
                .drop("valid_to", "is_current").withColumnRenamed("valid_from", self.version_col))
        redone = version_history(redo.unionByName(versions), self.key, self.version_col)
        return self.write(untouched.unionByName(redone))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` once as Parquet in the shared folder and continue from that copy.

    Used where one result feeds several branches, so each branch reads stored rows
    (only the columns it needs) instead of recomputing the joins and shuffles behind
    them. Unlike ``checkpoint()``, the copy carries no partitioning, so a later join
    or window shuffles by its own keys and adaptive execution can still split a hot
    key; unlike a local checkpoint, it survives lost executors.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder, resolving it first."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
