"""Running sequences per entity that stay parallel when one entity is huge.

A plain ``Window.partitionBy(customer)`` puts every row of a customer in one task;
one account holding a third of all orders would then be a single straggler. Here
rows are first cut into blocks of one entity and one day. Each block is
summarised (row count, value sum, non-NULL count), prefix sums are taken over the
small per-entity block list, and each row adds its in-block running figures to
the offset of all earlier blocks. The only per-entity window runs over at most one
row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sequence(df: DataFrame, entity: str, day: str, tiebreak: str, value: str,
                     rank_name: str = "order_rank", running_name: str = "running_value",
                     gap_name: str = "days_since_previous") -> DataFrame:
    """Number each entity's rows by ``(day, tiebreak)`` and add running figures.

    * ``rank_name`` -- position from 1 within the entity.
    * ``running_name`` -- sum of ``value`` over this and earlier rows, NULLs skipped,
      NULL while none is non-NULL.
    * ``gap_name`` -- days since the previous row's ``day`` (0 on the same day),
      NULL for the first row.
    """
    value_type = df.schema[value].dataType
    # Shuffle by block explicitly: input hash-partitioned by entity alone would
    # satisfy the block windows below and keep a hot entity in a single task.
    df = df.repartition(entity, day)
    blocks = (df.groupBy(entity, day)
              .agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"), F.count(value).alias("_nn")))
    before = Window.partitionBy(entity).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        entity, day,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prev_n"),
        F.sum("_s").over(before).alias("_prev_s"),
        F.coalesce(F.sum("_nn").over(before), F.lit(0)).alias("_prev_nn"),
        F.lag(day).over(Window.partitionBy(entity).orderBy(day)).alias("_prev_day"),
    )
    in_block = Window.partitionBy(entity, day).orderBy(tiebreak)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.select(
        "*",
        F.row_number().over(in_block).alias("_rn"),
        F.sum(value).over(upto).alias("_run_s"),
        F.count(value).over(upto).alias("_run_nn"),
    )
    joined = rows.join(offsets, [entity, day], "inner")
    running = F.when(F.col("_prev_nn") + F.col("_run_nn") > 0,
                     F.coalesce("_prev_s", F.lit(0)) + F.coalesce("_run_s", F.lit(0)))
    return (joined
            .withColumn(rank_name, (F.col("_prev_n") + F.col("_rn")).cast("bigint"))
            .withColumn(running_name, running.cast(value_type))
            .withColumn(gap_name, F.when(F.col("_rn") > 1, F.lit(0))
                        .otherwise(F.datediff(F.col(day), F.col("_prev_day"))).cast("int"))
            .drop("_rn", "_run_s", "_run_nn", "_prev_n", "_prev_s", "_prev_nn", "_prev_day"))
