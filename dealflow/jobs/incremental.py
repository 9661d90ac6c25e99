"""Incremental and streaming jobs, each taking ``(spark, source_dir)``.

State (merged versions, stream checkpoints and batch logs) lives in a durable
folder per job and source, so running a job again resumes where it stopped and
finds nothing new to add. After a stream run, its batch log is compacted into a
snapshot keyed like the answer (order, day), which later reads start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.plans import marts
from dealflow.plans.incremental import IncrementalOrderMart, merge_pending
from dealflow.schemas import DEAL_LINES, SHOP_ORDERS, SHOP_PAYMENTS
from dealflow.sinks.tables import work_dir
from dealflow.sources.extracts import Extracts
from dealflow.streaming import jobs as streams
from dealflow.streaming.batches import stream_table


def order_mart_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge every pending day batch into the stored order mart and return it."""
    ex = Extracts(spark, source_dir)
    store = IncrementalOrderMart(spark, work_dir(spark, "order_mart_incremental", source_dir))
    merge_pending(store, ex.orders, ex.payments)
    return store.mart()


def payment_stream_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-order payment totals by method from the payment stream, each payment once."""
    log, checkpoint = streams.stream_paths(spark, work_dir(spark, "payment_stream_order_totals", source_dir))
    streams.payment_totals_stream(stream_table(spark, source_dir, SHOP_PAYMENTS, table="shop_payments"),
                                  log, checkpoint)
    streams.compact_payment_totals(log)
    return streams.payment_totals_result(log)


def order_status_stream_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row of every order from the order change stream, newest update winning."""
    log, checkpoint = streams.stream_paths(spark, work_dir(spark, "order_status_stream_latest", source_dir))
    streams.order_state_stream(stream_table(spark, source_dir, SHOP_ORDERS, table="shop_orders"),
                               log, checkpoint)
    streams.compact_order_state(log)
    return streams.order_state_result(log)


def daily_payments_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily payment totals from the payment stream; payments loaded after the 48-hour close go aside."""
    log, checkpoint = streams.stream_paths(spark, work_dir(spark, "daily_payments_watermarked", source_dir))
    streams.daily_payments_stream(stream_table(spark, source_dir, SHOP_PAYMENTS, table="shop_payments"),
                                  log, checkpoint)
    streams.compact_daily_payments(log)
    return streams.daily_payments_result(log)


def deal_lines_stream_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal file lines imported as they arrive, malformed ones quarantined."""
    log, checkpoint = streams.stream_paths(spark, work_dir(spark, "deal_lines_stream_import", source_dir))
    streams.deal_lines_stream(stream_table(spark, source_dir, DEAL_LINES, table="deal_lines"),
                              log, checkpoint)
    return streams.deal_lines_result(log)


# Equivalent SQL (DuckDB).

ORDER_MART_INCREMENTAL_SQL = """
with o as ({orders}),
p as ({pivot})
select o.order_id, o.customer_id, o.order_date, o.status, p.total_amount as amount,
       p.credit_card_amount, p.coupon_amount, p.bank_transfer_amount, p.gift_card_amount
from o left join p on o.order_id = p.order_id
""".format(orders=marts.CURRENT_ORDERS_SQL,
           pivot=marts.PIVOT_SQL_TEMPLATE.format(multiplier=1, payments=f"({marts.DEDUP_PAYMENTS_SQL})"))

PAYMENT_STREAM_ORDER_TOTALS_SQL = """
with d as ({payments}),
p as ({pivot}),
n as (select order_id, count(distinct payment_id) as payments from d group by order_id)
select p.order_id, n.payments, p.credit_card_amount, p.coupon_amount, p.bank_transfer_amount, p.gift_card_amount,
       cast(p.total_amount as decimal(18,2)) as total_amount
from p join n on p.order_id = n.order_id where p.order_id is not null
""".format(payments=marts.DEDUP_PAYMENTS_SQL,
           pivot=marts.PIVOT_SQL_TEMPLATE.format(multiplier=1, payments="d"))

ORDER_STATUS_STREAM_LATEST_SQL = marts.CURRENT_ORDERS_SQL

DAILY_PAYMENTS_WATERMARKED_SQL = f"""
with d as (select *, cast(paid_at at time zone 'UTC' as date) as pay_day from ({marts.DEDUP_PAYMENTS_SQL})),
t as (select *, loaded_at <= cast(pay_day + 1 as timestamp) at time zone 'UTC' + interval {streams.ON_TIME_HOURS} hours
             as on_time from d)
select pay_day, count(*) filter (where on_time) as payments,
       cast(sum(amount) filter (where on_time) as decimal(18,2)) as amount_sum,
       count(*) filter (where not on_time) as dropped_late
from t group by pay_day
"""
