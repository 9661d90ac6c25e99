"""Per-order payment totals and payment de-duplication.

The pivot is a static list of conditional sums in one ``groupBy``, so Spark runs
it as a partial (map-side) aggregation followed by a final one. A single order
holding a large share of all payments therefore costs one partial row per map
task, not one giant group in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions.deal import ident
from dealflow.schemas import MONEY, PAYMENT_METHODS


def method_amount(method: str, method_col: str = "payment_method", amount_col: str = "amount") -> Column:
    """Sum of ``amount`` over payments made with exactly ``method``.

    Other methods, NULL included, contribute 0; a NULL amount with this method is
    skipped, so the sum is NULL only when every term is NULL.
    """
    if "'" in method or "\\" in method:
        raise ValueError(f"unsupported payment method name {method!r}")
    return F.expr(f"CAST(SUM(CASE WHEN {ident(method_col)} = '{method}' THEN {ident(amount_col)} "
                  f"ELSE CAST(0 AS {MONEY.simpleString()}) END) AS {MONEY.simpleString()})")


def payment_totals(payments: DataFrame, methods: Sequence[str] = PAYMENT_METHODS,
                   multiplier: int = 2, key: str = "order_id",
                   total_name: str = "total_amount", count_name: str | None = None) -> DataFrame:
    """One row per ``key``: ``<method>_amount`` per listed method and the total.

    The total is ``multiplier`` times the sum of every amount, whatever its method,
    and NULL when all amounts are NULL. NULL keys form one group. With
    ``count_name``, the number of payment rows is added in the same aggregation.
    """
    aggs = [method_amount(m).alias(f"{m}_amount") for m in methods]
    total = "SUM(`amount`)" if multiplier == 1 else f"SUM(`amount`) * {int(multiplier)}"
    aggs.append(F.expr(f"CAST({total} AS {MONEY.simpleString()})").alias(total_name))
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return payments.groupBy(key).agg(*aggs)


def dedup_payments(payments: DataFrame) -> DataFrame:
    """One row per ``payment_id``; redelivered copies are identical, so any copy wins."""
    return payments.dropDuplicates(["payment_id"])
