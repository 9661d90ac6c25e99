"""Approximate and one-pass summaries: distinct counts, quantiles, heavy hitters.

All of them are mergeable aggregates that Spark computes partially per task and
combines after the shuffle, so their memory per task is bounded by the sketch,
not by the size of any group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.sinks.tables import reliable_checkpoint


def approx_distinct_by(df: DataFrame, group: str, column: str, name: str = "estimate") -> DataFrame:
    """Distinct non-NULL ``column`` values per ``group``, in one pass.

    Theta sketches of 2**14 values are exact for groups up to that size and within about
    1% beyond it; a group of only NULLs has 0.
    """
    estimate = F.expr(f"theta_sketch_estimate(theta_sketch_agg(`{column}`, 14))")
    return df.groupBy(group).agg(estimate.cast("double").alias(name))


def approx_quantiles_by(df: DataFrame, group: str, column: str, quantiles: dict[str, float],
                        accuracy: int = 10_000, count_name: str = "n") -> DataFrame:
    """Per group: row count and approximate quantiles (rank error about 1/accuracy).

    Each reported value is one of the group's values.
    """
    probs = list(quantiles.values())
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name),
                                F.percentile_approx(column, probs, accuracy).alias("_q"))
    value_type = df.schema[column].dataType
    return agg.select(group, count_name,
                      *[F.col("_q")[i].cast(value_type).alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, column: str, share: float, count_name: str = "count") -> DataFrame:
    """Values of ``column`` on at least ``share`` of the non-NULL rows, with their counts.

    One scan: a ``rollup`` computes every value's count and the grand total in the
    same partial-then-final aggregation. The aggregate is checkpointed, the total is
    read as one scalar, and the filter runs on the stored counts. The counts are
    exact, so they meet any estimate tolerance.
    """
    rows = df.where(F.col(column).isNotNull())
    rolled = reliable_checkpoint(
        rows.rollup(column).agg(F.count(F.lit(1)).alias(count_name), F.grouping_id().alias("_level")))
    total_row = rolled.where(F.col("_level") == 1).select(count_name).first()
    total = total_row[0] if total_row else 0
    return (rolled.where((F.col("_level") == 0) & (F.col(count_name) >= F.lit(share * total)))
            .select(column, F.col(count_name).cast("double").alias(count_name)))
