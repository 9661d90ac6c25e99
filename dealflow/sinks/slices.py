"""Stored tables in slices: a merge writes only the slices whose rows may change.

A table of current rows, one per key, lies in folders of one slice each (for orders,
the month of the order). A list of slices names the folder that holds each of them. A
merge writes new folders for the slices it touches and then a new version of the list, which
points to the old folders for all others. Readers follow one version of the list, so
they see a merge as a whole or not at all, and a stopped merge leaves only folders that no list
names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators.versions import latest_by_key
from dealflow.sinks.tables import FileListing, VersionedTable

_SLICE = "stored_slice"


class SlicedTable:
    """The newest row of each key, stored in slices under ``path``.

    ``slice_by`` gives a row's slice as a short string of letters, digits and hyphens. A newer
    row may lie in another slice than the one it replaces. The number of slices should stay in
    the thousands, as their list is read by the driver.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, version_col: str, slice_by: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version_col = version_col
        self.slice_by = slice_by
        self.lists = VersionedTable(spark, f"{self.path}/slices")
        self._files = FileListing(spark)

    def slices(self, version: int | None = None) -> dict[str, str]:
        """The folder of each slice in a version of the table, the newest by default."""
        listed = self.lists.read(version)
        return {} if listed is None else {r.slice: r.folder for r in listed.collect()}

    def read(self, version: int | None = None) -> DataFrame | None:
        """All rows of a version; None before the first merge."""
        return self._rows(self.slices(version))

    def _rows(self, slices: dict[str, str]) -> DataFrame | None:
        return self.spark.read.parquet(*(f"{self.path}/{folder}" for folder in slices.values())) if slices else None

    def merge(self, changes: DataFrame, version: int | None = None) -> int | None:
        """Take over ``changes`` into a version, the newest by default, and return the number of the new version.

        A row is replaced only by a newer one. Without changes no version is written.
        """
        slices = self.slices(version)
        newest = latest_by_key(changes, self.key, self.version_col)
        folder = f"data/{uuid.uuid4().hex}"
        if slices:
            # Stored first, since the changed keys are needed to find their slices and again to merge them.
            newest.write.parquet(f"{self.path}/{folder}/changes")
            newest = self.spark.read.parquet(f"{self.path}/{folder}/changes")
            held = self._rows(slices)
            touched = {r[0] for r in held.join(newest.select(self.key), held[self.key].eqNullSafe(newest[self.key]), "left_semi")
                       .select(self.slice_by).union(newest.select(self.slice_by)).distinct().collect()}
            old = self._rows({name: at for name, at in slices.items() if name in touched})
            if old is not None:
                newest = latest_by_key(old.unionByName(newest), self.key, self.version_col)
        # Rebalancing gives each slice few files and still spreads a large one over many tasks.
        (newest.withColumn(_SLICE, self.slice_by).hint("rebalance", _SLICE)
         .write.partitionBy(_SLICE).parquet(f"{self.path}/{folder}/rows"))
        written = {name.removeprefix(f"{_SLICE}="): f"{folder}/rows/{name}"
                   for name in self._files.children(f"{self.path}/{folder}/rows") if name.startswith(f"{_SLICE}=")}
        if not written:
            return self.lists.latest_version() if version is None else version
        kept = {name: at for name, at in slices.items() if name not in touched} if slices else {}
        self.lists.write(self.spark.createDataFrame(sorted((kept | written).items()), "slice string, folder string").coalesce(1))
        return self.lists.latest_version()
