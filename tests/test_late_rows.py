"""Streams and merges count every row: tables of part files, rows that arrive late, days merged twice."""

import datetime as dt
from decimal import Decimal

import pytest

from dealflow.jobs import incremental
from dealflow.plans.incremental import IncrementalOrderMart, batch_days
from dealflow.plans.reports import duplicate_rows_report
from dealflow.schemas import SHOP_ORDERS, SHOP_PAYMENTS
from dealflow.streaming import jobs as streams
from dealflow.streaming.batches import stream_table


def payment(key, order, amount, loaded):
    return (key, order, "coupon", Decimal(amount), loaded - dt.timedelta(hours=1), loaded)


@pytest.mark.parametrize("job", ["payment_stream_order_totals", "order_status_stream_latest",
                                 "daily_payments_watermarked", "deal_lines_stream_import"])
def test_tables_of_part_files_give_the_same_rows(spark, small_dir, tmp_out, job):
    for table in ("shop_payments", "shop_orders", "deal_lines"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_out}/{table}.parquet")
    run = getattr(incremental, job)
    whole, parts = (sorted(map(str, run(spark, d).collect())) for d in (small_dir, tmp_out))
    assert whole and whole == parts


def test_rows_of_an_old_day_count_in_a_later_batch(spark, tmp_out):
    day = dt.datetime(2024, 5, 1, 12)
    batches = [[payment(1, 7, "2.00", day + dt.timedelta(days=30))], [payment(2, 7, "3.00", day + dt.timedelta(days=60))],
               [payment(3, 7, "5.00", day), payment(1, 7, "2.00", day + dt.timedelta(days=30))]]
    log, checkpoint = streams.stream_paths(spark, f"{tmp_out}/state")
    for rows in batches:
        spark.createDataFrame(rows, SHOP_PAYMENTS).coalesce(1).write.mode("append").parquet(f"{tmp_out}/in")
        streams.payment_totals_stream(stream_table(spark, f"{tmp_out}/in", SHOP_PAYMENTS), log, checkpoint)
    assert [(r.payments, r.total_amount) for r in streams.payment_totals_result(log).collect()] == [(3, Decimal("10.00"))]


def test_a_merged_day_takes_its_later_rows(spark, tmp_out):
    day = dt.datetime(2024, 5, 1, 9)
    orders = spark.createDataFrame([(7, 1, day.date(), "placed", day, day)], SHOP_ORDERS)
    noon = [payment(1, 7, "5.00", day)]
    evening = [*noon, payment(2, 7, "7.00", day + dt.timedelta(hours=9)), payment(1, 7, "5.00", day)]
    store = IncrementalOrderMart(spark, f"{tmp_out}/mart")
    for rows, total in ((noon, "5.00"), (evening, "12.00"), (evening, "12.00")):
        payments = spark.createDataFrame(rows, SHOP_PAYMENTS)
        store.merge(orders, payments, batch_days(orders, payments))
        assert [r.amount for r in store.mart().collect()] == [Decimal(total)]


def test_empty_tables_have_no_duplicate_rows(spark):
    found = duplicate_rows_report({"shop_orders": spark.createDataFrame([], SHOP_ORDERS)}).collect()
    assert [tuple(r) for r in found] == [("shop_orders", 0, 0, 0)]
