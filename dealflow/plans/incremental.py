"""The order mart maintained by merging daily batches instead of rebuilding it.

Batch ``d`` holds the order rows ingested and the payment rows loaded on UTC day
``d``. The stored state has three parts:

* ``orders`` -- the current row of every order seen so far (newest ``updated_at``), in
  slices by the month of the order, so that a merge writes only the months it touches;
* ``payments`` -- per load day and order id, per-method sums, plain total and count
  of the distinct payments, whether or not the order has arrived yet. Each merge adds a folder;
* ``days`` -- the batch days merged, each with the number of rows that it had, the folder of
  its payments and the version of the orders. A new version of this short list commits a merge.

A day whose rows have grown since it was merged (a run at noon sees half a day) is
merged again: the list then names its new sums, and the newest order version wins
anyway. Other merged days are skipped, which makes re-running a batch a no-op, and
a stopped run resumes after the last committed version. Copies of a payment share
their load time, so they always meet in the same day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.calendar import utc_day
from dealflow.operators.payments import method_amount
from dealflow.schemas import MONEY, PAYMENT_METHODS
from dealflow.sinks.slices import SlicedTable
from dealflow.sinks.tables import VersionedTable

_SUMS = [f"{m}_amount" for m in PAYMENT_METHODS] + ["amount"]
_DAYS = "day date, rows long, batch string, orders_version long"


def order_month() -> Column:
    """The month of an order, by which current orders are stored."""
    return F.expr("coalesce(date_format(order_date, 'yyyy-MM'), 'undated')")


class IncrementalOrderMart:
    """Stored, incrementally merged order mart under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.orders = SlicedTable(spark, f"{self.path}/orders", "order_id", "updated_at", order_month())
        self.days = VersionedTable(spark, f"{self.path}/days")

    def _merged(self) -> dict:
        listed = self.days.read()
        return {} if listed is None else {r.day: r for r in listed.collect()}

    def merged_days(self) -> dict:
        """The merged days and the number of rows that each had."""
        return {day: r.rows for day, r in self._merged().items()}

    def merge(self, orders: DataFrame, payments: DataFrame, days: Sequence, rows: dict | None = None) -> list:
        """Merge the batches of ``days`` in one commit and return those merged; days merged with all their rows are skipped.

        ``rows`` may pass on what ``arrived_rows`` found for these tables.
        """
        done = self._merged()
        rows = arrived_rows(orders, payments) if rows is None else rows
        todo = sorted(d for d in set(days) if d in rows and (d not in done or done[d].rows != rows[d]))
        if not todo:
            return []
        batch = f"b{uuid.uuid4().hex}"  # never to be read as a number
        (_arrived_on(payments, "loaded_at", todo).where("order_id is not null").dropDuplicates(["payment_id"])
         .groupBy(utc_day("loaded_at").alias("day"), "order_id").agg(*_day_sums())
         .write.parquet(f"{self.path}/payments/batch={batch}"))
        version = max((r.orders_version for r in done.values() if r.orders_version is not None), default=None)
        changes = _arrived_on(orders, "ingested_at", todo).select("order_id", "customer_id", "order_date", "status", "updated_at")
        version = self.orders.merge(changes, version)
        listed = {d: (d, r.rows, r.batch, r.orders_version) for d, r in done.items()} | {d: (d, rows[d], batch, version) for d in todo}
        self.days.write(self.spark.createDataFrame(list(listed.values()), _DAYS).coalesce(1))
        return todo

    def mart(self) -> DataFrame:
        """The order mart over the merged state: one row per order id."""
        done = self._merged().values()
        version = max((r.orders_version for r in done if r.orders_version is not None), default=None)
        if version is None:
            return self.spark.createDataFrame([], "order_id bigint, customer_id bigint, order_date date, status string, "
                                              + ", ".join(f"{c} {MONEY.simpleString()}" for c in ["amount", *_SUMS[:-1]]))
        # A row per merged day; sums of a day that was merged again are not listed with their old folder.
        current = self.spark.createDataFrame([(r.day, r.batch) for r in done], "day date, batch string")
        folders = sorted({f"{self.path}/payments/batch={r.batch}" for r in done})
        stored = self.spark.read.option("basePath", f"{self.path}/payments").parquet(*folders)
        totals = (stored.join(F.broadcast(current), ["day", "batch"], "left_semi")
                  .groupBy("order_id").agg(*[F.sum(c).cast(MONEY).alias(c) for c in _SUMS]))
        return self.orders.read(version).join(totals, "order_id", "left").select(
            "order_id", "customer_id", "order_date", "status", "amount", *[f"{m}_amount" for m in PAYMENT_METHODS])


def _arrived_on(table: DataFrame, time_col: str, days: Sequence[dt.date]) -> DataFrame:
    """The rows that arrived on ``days``, which are in order; the range between the first and last is left to the scan."""
    at = lambda day: F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    within = table.where((F.col(time_col) >= at(days[0])) & (F.col(time_col) < at(days[-1] + dt.timedelta(days=1))))
    if len(days) == (days[-1] - days[0]).days + 1:
        return within
    listed = table.sparkSession.createDataFrame([(d,) for d in days], "_day date")
    return within.join(F.broadcast(listed), utc_day(time_col) == F.col("_day"), "left_semi")


def _day_sums() -> list[Column]:
    by_method = [method_amount(m).alias(f"{m}_amount") for m in PAYMENT_METHODS]
    return [*by_method, F.sum("amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("payments")]


def arrived_rows(orders: DataFrame, payments: DataFrame) -> dict:
    """Per UTC day, how many order and payment rows arrived (one small row per day)."""
    days = (orders.select(utc_day("ingested_at").alias("day"))
            .union(payments.select(utc_day("loaded_at").alias("day"))).groupBy("day").count())
    return {r["day"]: r["count"] for r in days.collect()}


def batch_days(orders: DataFrame, payments: DataFrame) -> list:
    """The UTC days on which order or payment rows arrived."""
    return sorted(arrived_rows(orders, payments))


def merge_pending(store: IncrementalOrderMart, orders: DataFrame, payments: DataFrame,
                  rows_per_commit: int = 50_000_000, single_days: int = 3) -> None:
    """Merge all days in order.

    The newest ``single_days`` days have a commit each, as in daily runs. Older days, such as the
    history at the first run, share a commit until they hold ``rows_per_commit`` rows, which bounds what
    a stopped run must repeat.
    """
    rows = arrived_rows(orders, payments)
    done = store.merged_days()
    pending = sorted(d for d in rows if done.get(d) != rows[d])
    steps: list[list] = []
    room = 0
    for i, day in enumerate(pending):
        if room < rows[day] or i >= len(pending) - single_days:
            steps.append([])
            room = rows_per_commit
        steps[-1].append(day)
        room -= rows[day]
    for step in steps:
        store.merge(orders, payments, step, rows)
