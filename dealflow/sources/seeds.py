"""Seed loading: raw CSV files with a header into typed tables.

Seeds are read with their declared schema, never inferred, in ``FAILFAST`` mode:
a line with the wrong number of fields or a value that does not parse as its type
fails the load. Every seed is parsed in full (all columns, through a ``noop``
write, so column pruning cannot skip a bad value) before any table is stored, so
a bad line in one seed stores nothing at all.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dealflow.sinks.tables import materialize

SEED_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A bare empty field is NULL and a quoted "" is the empty string. The NULL
    # marker is set to a character no seed contains, so that only bare empty
    # fields become NULL (an empty marker would also turn "" into NULL).
    "nullValue": "\u0000",
    "multiLine": "false",
    "enforceSchema": "false",
}


def read_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one seed folder of CSV files with a header, typed by ``schema``."""
    return spark.read.options(**SEED_OPTIONS).schema(schema).csv(path)


def load_seeds(spark: SparkSession, seeds: Mapping[str, tuple[str, T.StructType]],
               target_root: str) -> dict[str, DataFrame]:
    """Parse every seed in full, then store each as a table under ``target_root``.

    ``seeds`` maps a table name to its CSV folder and schema. Returns the stored
    tables read back.
    """
    frames = {name: read_seed(spark, path, schema) for name, (path, schema) in seeds.items()}
    for df in frames.values():
        df.write.format("noop").mode("overwrite").save()
    return {name: materialize(df, f"{target_root}/{name}") for name, df in frames.items()}
