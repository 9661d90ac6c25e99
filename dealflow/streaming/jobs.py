"""Streaming jobs over arriving payments, order versions and deal file lines.

Each job reads its table as a stream and appends per-batch results to a
:class:`BatchLog`; the ``*_result`` functions merge the log into the job's current
answer. Rows count however late they arrive: redelivered copies are told by the
keys of earlier batches, which the log keeps, and not by a time limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.calendar import utc_day, utc_day_start
from dealflow.operators.payments import payment_totals
from dealflow.operators.versions import latest_by_key
from dealflow.schemas import MONEY, PAYMENT_METHODS, SHOP_ORDERS
from dealflow.sources.deal_files import import_deal_lines
from dealflow.streaming.batches import BatchLog, run_available

ON_TIME_HOURS = 48
METHOD_SUMS = [f"{m}_amount" for m in PAYMENT_METHODS]


def _sum_nullable(c: str) -> Column:
    """Sum of partial sums, NULL only when every partial is NULL."""
    return F.sum(c).cast(MONEY).alias(c)


def _each_once(log: BatchLog, key: str, time: str, handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Give ``handle`` only the rows whose key no earlier batch had, each key once.

    Copies of a row agree in ``time``, so only keys from the batch's own time range are
    looked up. The keys are logged after the batch's results; a batch stopped in between
    is repeated with the same rows.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if log.has("seen", batch_id):
            return
        first, last = batch.agg(F.min(time), F.max(time)).first()
        seen = log.read("seen", batch.select(key, time).schema)
        if first is not None:
            seen = seen.where(F.col(time).between(F.lit(first), F.lit(last)))
        new = batch.dropDuplicates([key]).join(seen.select(key), key, "left_anti").select(batch.columns).persist()
        handle(new, batch_id)
        log.append("seen", batch_id, new.select(key, time))
        new.unpersist()

    return run


# Payments -> running per-order totals.

def payment_totals_stream(payments: DataFrame, log: BatchLog, checkpoint: str) -> None:
    """Fold arriving payments into per-order partial totals, each payment counted once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("order_id").isNotNull())
        log.append("totals", batch_id, payment_totals(rows.select("order_id", "payment_method", "amount"),
                                                      multiplier=1, count_name="payments"))

    run_available(payments, _each_once(log, "payment_id", "loaded_at", handle), checkpoint)


TOTALS_SCHEMA = ("order_id long, " + ", ".join(f"{c} decimal(18,2)" for c in METHOD_SUMS)
                 + ", total_amount decimal(18,2), payments long")


def payment_totals_result_from(parts: DataFrame) -> DataFrame:
    """Merge partial per-order totals (sums of sums; NULL only while every partial is NULL)."""
    return (parts.groupBy("order_id")
            .agg(F.sum("payments").cast("bigint").alias("payments"),
                 *[_sum_nullable(c) for c in METHOD_SUMS], _sum_nullable("total_amount")))


def payment_totals_result(log: BatchLog) -> DataFrame:
    """Per-order totals merged from the batch log."""
    return payment_totals_result_from(log.read("totals", TOTALS_SCHEMA))


# Order versions -> current state per order.

def order_state_stream(orders: DataFrame, log: BatchLog, checkpoint: str) -> None:
    """Append each batch's newest version per order; older late versions lose on read."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append("versions", batch_id, latest_by_key(batch, "order_id", "updated_at"))

    run_available(orders, handle, checkpoint)


def order_state_result(log: BatchLog) -> DataFrame:
    """Current row per order merged from the batch log."""
    return _latest_orders(log.read("versions", SHOP_ORDERS))


def _latest_orders(versions: DataFrame) -> DataFrame:
    return latest_by_key(versions, "order_id", "updated_at").select(*SHOP_ORDERS.fieldNames())


def compact_order_state(log: BatchLog) -> None:
    """Store the current row per order as a snapshot keyed by order id."""
    log.compact("versions", SHOP_ORDERS, _latest_orders)


def compact_payment_totals(log: BatchLog) -> None:
    """Store the per-order totals as a snapshot keyed by order id."""
    log.compact("totals", TOTALS_SCHEMA, payment_totals_result_from)


# Payments -> daily totals with a 48-hour close.

def daily_payments_stream(payments: DataFrame, log: BatchLog, checkpoint: str) -> None:
    """Per batch: on-time partial day totals, late-day counts, and the late rows themselves.

    A payment is on time when it was loaded at most 48 hours after the end of its
    UTC payment day; later ones go to the ``late`` side table and only their count
    reaches the daily result.

    Payments arrive in the order in which they were loaded. So once one has been loaded after a day's close, the
    day's totals are final, and the batch that brings it emits the day to ``closed``, where each day stands once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        day = utc_day("paid_at")
        close = utc_day_start(F.date_add(day, 1)) + F.expr(f"INTERVAL {ON_TIME_HOURS} HOURS")
        tagged = batch.withColumn("pay_day", day).withColumn("on_time", F.col("loaded_at") <= close).persist()
        log.append("late", batch_id, tagged.where(~F.col("on_time")).drop("on_time"))
        log.append("days", batch_id, tagged.groupBy("pay_day").agg(
            F.count_if("on_time").alias("payments"),
            F.sum(F.when(F.col("on_time"), F.col("amount"))).cast(MONEY).alias("amount_sum"),
            F.count_if(~F.col("on_time")).alias("dropped_late")))
        log.append("progress", batch_id, tagged.agg(F.max("loaded_at").alias("loaded_upto")))
        tagged.unpersist()
        if not log.has("closed", batch_id):
            log.append("closed", batch_id, _newly_closed(log))

    run_available(payments, _each_once(log, "payment_id", "loaded_at", handle), checkpoint)


DAYS_SCHEMA = "pay_day date, payments long, amount_sum decimal(18,2), dropped_late long"


def _merge_days(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("pay_day")
            .agg(F.sum("payments").cast("bigint").alias("payments"), _sum_nullable("amount_sum"),
                 F.sum("dropped_late").cast("bigint").alias("dropped_late")))


CLOSED_SCHEMA = "pay_day date, payments long, amount_sum decimal(18,2)"


def _newly_closed(log: BatchLog) -> DataFrame:
    """Totals of the days that have closed by now and aren't emitted yet; one row per day, whatever the payments."""
    upto = log.read("progress", "loaded_upto timestamp").agg(F.max("loaded_upto")).first()[0]
    close = utc_day_start(F.date_add("pay_day", 1)) + F.expr(f"INTERVAL {ON_TIME_HOURS} HOURS")
    return (_merge_days(log.read("days", DAYS_SCHEMA)).where(close < F.lit(upto))
            .join(log.read("closed", CLOSED_SCHEMA).select("pay_day"), "pay_day", "left_anti")
            .select("pay_day", "payments", "amount_sum"))


def closed_days(log: BatchLog) -> DataFrame:
    """Every closed day with its final totals, as emitted."""
    return log.read("closed", CLOSED_SCHEMA)


def daily_payments_result(log: BatchLog) -> DataFrame:
    """Per-day totals merged from the batch log."""
    return _merge_days(log.read("days", DAYS_SCHEMA))


def compact_daily_payments(log: BatchLog) -> None:
    """Store the per-day totals as a snapshot keyed by day."""
    log.compact("days", DAYS_SCHEMA, _merge_days)


# Deal file lines -> parsed deals and quarantine.

def deal_lines_stream(lines: DataFrame, log: BatchLog, checkpoint: str) -> None:
    """Parse arriving lines; well-formed deals and malformed lines go to separate parts."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = import_deal_lines(batch)
        log.append("deals", batch_id, parsed.where(~F.col("malformed")))
        log.append("quarantine", batch_id, parsed.where(F.col("malformed")).join(
            batch.select("line_id", "line").dropDuplicates(["line_id"]), "line_id", "left"))
        batch.unpersist()

    run_available(lines, _each_once(log, "line_id", "received_at", handle), checkpoint)


def deal_lines_result(log: BatchLog) -> DataFrame:
    """Imported and quarantined lines merged from the batch log."""
    schema = "line_id long, file_name string, line_no int, title string, status string, value int, malformed boolean"
    good = log.read("deals", schema)
    bad = log.read("quarantine", schema + ", line string").drop("line")
    return good.unionByName(bad)


def stream_paths(spark: SparkSession, root: str) -> tuple[BatchLog, str]:
    """The batch log and checkpoint folder of one streaming job."""
    return BatchLog(spark, f"{root}/log"), f"{root}/checkpoint"
