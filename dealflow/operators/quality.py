"""Declarative data checks over DataFrames.

Each check returns its offending rows (``unique``, ``not_null``,
``accepted_values``, ``relationships``); a check passes when there are none.
``run_checks`` evaluates a list of check specs and reports one failure count per
check. All NULL checks and accepted-value checks of one table share a single
aggregation pass; uniqueness and relationship checks each add one shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value seen on more than one row, with its row count ``n``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact match), with its row count ``n``."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n")))


def relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field_name`` of ``parent``."""
    keys = parent.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


@dataclass(frozen=True)
class Check:
    """One declared check on one column of one model."""

    model: str
    column: str
    check: str  # unique | not_null | accepted_values | relationships
    values: tuple[str, ...] = ()
    to_model: str | None = None
    to_field: str | None = None


def _unpivot(one_row: DataFrame, model: str, names: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row frame of counts into rows ``(model, column, check, failures)``."""
    entries = [F.struct(F.lit(model).alias("model"), F.lit(col).alias("column"),
                        F.lit(check).alias("check"), F.col(alias).cast("bigint").alias("failures"))
               for col, check, alias in names]
    return one_row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Failure count of every check: ``model, column, check, failures, passed``.

    ``unique`` counts distinct non-NULL values seen more than once; ``not_null``
    counts NULL rows; ``relationships`` counts rows whose non-NULL key is absent from
    the parent; ``accepted_values`` counts distinct non-NULL values outside the list.
    """
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    for model, model_checks in by_model.items():
        df = tables[model]
        single_pass = [c for c in model_checks if c.check in ("not_null", "accepted_values")]
        if single_pass:
            aggs, names = [], []
            for i, c in enumerate(single_pass):
                alias = f"_c{i}"
                col = F.col(c.column)
                if c.check == "not_null":
                    aggs.append(F.count_if(col.isNull()).alias(alias))
                else:
                    aggs.append(F.count_distinct(F.when(~col.isin(*c.values), col)).alias(alias))
                names.append((c.column, c.check, alias))
            parts.append(_unpivot(df.agg(*aggs), model, names))
        for c in model_checks:
            if c.check == "unique":
                failing = unique(df.select(c.column), c.column)
            elif c.check == "relationships":
                failing = relationships(df.select(c.column), c.column,
                                        tables[c.to_model].select(c.to_field), c.to_field)
            else:
                continue
            parts.append(failing.agg(F.count(F.lit(1)).alias("_n"))
                         .select(F.lit(model).alias("model"), F.lit(c.column).alias("column"),
                                 F.lit(c.check).alias("check"), F.col("_n").cast("bigint").alias("failures")))
    result = reduce(DataFrame.unionByName, parts)
    return result.withColumn("passed", F.col("failures") == 0)


def tag_failures(df: DataFrame, checks: Sequence[Check], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``reasons`` (sorted ``'<column>:<check>'`` tags a row breaks) and ``publishable``.

    Row-level forms of the checks: ``unique`` tags every row whose non-NULL key
    occurs on more than one row; ``relationships`` tags rows whose non-NULL key is
    absent from ``parents[to_model]``.
    """
    tags: list[Column] = []
    out = df
    for i, c in enumerate(checks):
        col = F.col(c.column)
        tag = F.lit(f"{c.column}:{c.check}")
        if c.check == "not_null":
            tags.append(F.when(col.isNull(), tag))
        elif c.check == "accepted_values":
            tags.append(F.when(col.isNotNull() & ~col.isin(*c.values), tag))
        elif c.check == "unique":
            counts = (df.where(col.isNotNull()).groupBy(c.column)
                      .agg(F.count(F.lit(1)).alias(f"_dup{i}")).where(f"_dup{i} > 1"))
            out = out.join(counts, c.column, "left")
            tags.append(F.when(F.col(f"_dup{i}").isNotNull(), tag))
        elif c.check == "relationships":
            keys = (parents[c.to_model].select(F.col(c.to_field).alias(f"_ref{i}"))
                    .where(F.col(f"_ref{i}").isNotNull()).distinct()
                    .withColumn(f"_hit{i}", F.lit(True)))
            out = out.join(keys, col == F.col(f"_ref{i}"), "left").drop(f"_ref{i}")
            tags.append(F.when(col.isNotNull() & F.col(f"_hit{i}").isNull(), tag))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(*tags), lambda x: x.isNotNull())))
    helper = [c for c in out.columns if c.startswith("_dup") or c.startswith("_hit")]
    return out.withColumn("reasons", reasons).drop(*helper).withColumn("publishable", F.size("reasons") == 0)
