"""Global order and positions without funnelling rows through one task.

A globally sorted DataFrame is range-partitioned, and Spark writes partition ``i``
to part file ``i``, so the written files taken in name order carry the global
order. Positions are then assigned from the files: each file split is counted, a
prefix sum over the split counts (one row per split, a size bounded by the file
listing) gives each split's offset, and each row adds its place within its split.
Nothing is ever collected or windowed over all rows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_sorted(df: DataFrame, order_by: Sequence[Column], path: str, fmt: str = "parquet") -> str:
    """Write ``df`` in one global order as part files whose name order is the row order."""
    df.orderBy(*order_by).write.format(fmt).mode("errorifexists").save(path)
    return path


def _with_split(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with their file split, and per split the rows of the same file before it."""
    tagged = files.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"))
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return tagged, splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))


def _place(offset: Column) -> Column:
    return (offset + F.col("_seq") - F.col("_first") + 1).cast("bigint")


def number_rows(files: DataFrame, position: str = "position") -> DataFrame:
    """Add 1-based positions to rows read from files, in file-name and in-file order.

    ``files`` must come straight from a file scan (``spark.read``), so that the
    ``_metadata`` columns and the scan order are available. Only one row per file passes
    through a single task. Longer names come later, as part files' numbers outgrow five digits.
    """
    tagged, splits = _with_split(files)
    earlier = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    before = (splits.groupBy("_file").agg(F.sum("_rows").alias("_total"))
              .select("_file", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    offsets = splits.join(before, "_file").select("_file", "_block", "_first", (F.col("_offset") + F.col("_before")).alias("_offset"))
    return (tagged.join(offsets, ["_file", "_block"]).withColumn(position, _place(F.col("_offset")))
            .drop("_file", "_block", "_seq", "_first", "_offset"))


def number_lines(files: DataFrame, position: str = "line_no") -> DataFrame:
    """Add each row's 1-based position in its own file, however many tasks read the file."""
    tagged, splits = _with_split(files)
    return (tagged.join(splits.drop("_rows"), ["_file", "_block"]).withColumn(position, _place(F.col("_offset")))
            .drop("_file", "_block", "_seq", "_first", "_offset"))
