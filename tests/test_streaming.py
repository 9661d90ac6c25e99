"""Incremental merges and streaming jobs: agreement with batch answers, restarts, replays."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from rowcompare import assert_same_rows, normalized

from dealflow.jobs import incremental as jobs
from dealflow.plans.incremental import IncrementalOrderMart, batch_days
from dealflow.schemas import SHOP_ORDERS, SHOP_PAYMENTS
from dealflow.sources.extracts import Extracts
from dealflow.streaming import jobs as streams
from dealflow.streaming.batches import stream_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (jobs.order_mart_incremental, jobs.ORDER_MART_INCREMENTAL_SQL),
    (jobs.payment_stream_order_totals, jobs.PAYMENT_STREAM_ORDER_TOTALS_SQL),
    (jobs.order_status_stream_latest, jobs.ORDER_STATUS_STREAM_LATEST_SQL),
    (jobs.daily_payments_watermarked, jobs.DAILY_PAYMENTS_WATERMARKED_SQL),
])
def test_against_equivalent_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), sql, source_dir)
    assert_same_rows(job(spark, source_dir), sql, source_dir)  # a rerun resumes and adds nothing


def test_deal_lines_stream_equals_batch_import(spark, odd_dir):
    from dealflow.jobs.files import deal_csv_import

    batch = normalized(deal_csv_import(spark, odd_dir).collect())
    assert normalized(jobs.deal_lines_stream_import(spark, odd_dir).collect()) == batch


def test_incremental_merge_is_idempotent_and_order_free(spark, small_dir, tmp_out):
    ex = Extracts(spark, small_dir)
    days = batch_days(ex.orders, ex.payments)
    one = IncrementalOrderMart(spark, os.path.join(tmp_out, "one"))
    for chunk in (days[:10], days[10:200], days[200:]):
        one.merge(ex.orders, ex.payments, chunk)
    one.merge(ex.orders, ex.payments, days[5:15])  # re-running merged batches changes nothing
    other = IncrementalOrderMart(spark, os.path.join(tmp_out, "other"))
    other.merge(ex.orders, ex.payments, days)
    assert normalized(one.mart().collect()) == normalized(other.mart().collect())


def _write_parts(spark, rows, schema, folder, names):
    os.makedirs(folder, exist_ok=True)
    for name, part in zip(names, rows):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, f"tmp-{name}"))
        produced = os.path.join(folder, f"tmp-{name}")
        data = [f for f in os.listdir(produced) if f.endswith(".parquet")][0]
        os.rename(os.path.join(produced, data), os.path.join(folder, f"{name}.parquet"))


def test_order_stream_restarts_and_keeps_newest(spark, tmp_out):
    # Made-up order versions arriving in three files; a newer version arrives before
    # an older one, and one file repeats an earlier row.
    t = dt.datetime
    v1 = (1, 10, dt.date(2024, 1, 1), "placed", t(2024, 1, 1, 1), t(2024, 1, 1, 2))
    v2 = (1, 10, dt.date(2024, 1, 1), "shipped", t(2024, 1, 2, 1), t(2024, 1, 2, 2))
    w1 = (2, 11, dt.date(2024, 1, 2), "completed", t(2024, 1, 2, 5), t(2024, 1, 2, 6))
    src = os.path.join(tmp_out, "src")
    _write_parts(spark, [[v2, w1], [v2]], SHOP_ORDERS, src, ["a", "b"])
    log, checkpoint = streams.stream_paths(spark, os.path.join(tmp_out, "job"))
    streams.order_state_stream(stream_table(spark, src, SHOP_ORDERS, max_files_per_trigger=1), log, checkpoint)
    late_old = (v1[0], v1[1], v1[2], v1[3], v1[4], t(2024, 1, 2, 3))
    _write_parts(spark, [[late_old]], SHOP_ORDERS, src, ["c"])
    streams.order_state_stream(stream_table(spark, src, SHOP_ORDERS, max_files_per_trigger=1), log, checkpoint)
    got = {r.order_id: r.status for r in streams.order_state_result(log).collect()}
    assert got == {1: "shipped", 2: "completed"}


def test_payment_stream_counts_each_payment_once(spark, tmp_out):
    # Made-up payments over three files; payment 2 is redelivered in a later file.
    t = dt.datetime
    p1 = (1, 100, "coupon", Decimal("5.00"), t(2024, 1, 1, 1), t(2024, 1, 1, 2))
    p2 = (2, 100, "credit_card", Decimal("7.50"), t(2024, 1, 1, 3), t(2024, 1, 1, 4))
    p3 = (3, 100, "credit_card", None, t(2024, 1, 1, 5), t(2024, 1, 1, 6))
    p4 = (4, 200, "gift card", Decimal("-1.00"), t(2024, 1, 5, 5), t(2024, 1, 8, 6))
    src = os.path.join(tmp_out, "src")
    _write_parts(spark, [[p1, p2], [p2, p3], [p4]], SHOP_PAYMENTS, src, ["a", "b", "c"])
    log, checkpoint = streams.stream_paths(spark, os.path.join(tmp_out, "totals"))
    streams.payment_totals_stream(stream_table(spark, src, SHOP_PAYMENTS, max_files_per_trigger=1), log, checkpoint)
    got = {r.order_id: r for r in streams.payment_totals_result(log).collect()}
    assert (got[100].payments, got[100].coupon_amount, got[100].credit_card_amount, got[100].total_amount) == (
        3, Decimal("5.00"), Decimal("7.50"), Decimal("12.50"))
    assert (got[200].payments, got[200].gift_card_amount, got[200].total_amount) == (1, Decimal("0.00"),
                                                                                   Decimal("-1.00"))
    log2, checkpoint2 = streams.stream_paths(spark, os.path.join(tmp_out, "daily"))
    streams.daily_payments_stream(stream_table(spark, src, SHOP_PAYMENTS, max_files_per_trigger=1), log2, checkpoint2)
    days = {r.pay_day: (r.payments, r.amount_sum, r.dropped_late) for r in streams.daily_payments_result(log2).collect()}
    assert days == {dt.date(2024, 1, 1): (3, Decimal("12.50"), 0), dt.date(2024, 1, 5): (0, None, 1)}
    assert log2.read("late", SHOP_PAYMENTS).count() == 1


def test_replayed_batch_writes_nothing(spark, tmp_out):
    from dealflow.streaming.batches import BatchLog

    log = BatchLog(spark, os.path.join(tmp_out, "log"))
    log.append("x", 0, spark.range(3))
    log.append("x", 0, spark.range(5))
    assert log.read("x", "id long").count() == 3


def test_stream_publish_waits_for_payment_and_never_resends(spark, tmp_out):
    import glob
    import json as _json

    from test_publish import ScriptedCrm, Tokens

    from dealflow.streaming.publish import publish_stream, publishable_deals_of, published, touched_orders

    # Made-up shop rows: order 1 arrives before its payment; order 2 comes with one.
    t = dt.datetime
    customers = spark.createDataFrame([(7, "Ada", "Stone", None, dt.date(2023, 1, 1), t(2023, 1, 1))],
                                      "customer_id bigint, first_name string, last_name string, email string, "
                                      "signup_date date, updated_at timestamp")
    o1 = (1, 7, dt.date(2024, 1, 1), "placed", t(2024, 1, 1, 1), t(2024, 1, 1, 2))
    o2 = (2, 7, dt.date(2024, 1, 1), "completed", t(2024, 1, 1, 3), t(2024, 1, 1, 4))
    p2 = (20, 2, "coupon", Decimal("3.20"), t(2024, 1, 1, 3), t(2024, 1, 1, 4))
    p1 = (10, 1, "credit_card", Decimal("5.00"), t(2024, 1, 2, 3), t(2024, 1, 2, 4))
    osrc, psrc = os.path.join(tmp_out, "orders"), os.path.join(tmp_out, "payments")
    _write_parts(spark, [[o1, o2]], SHOP_ORDERS, osrc, ["a"])
    _write_parts(spark, [[p2]], SHOP_PAYMENTS, psrc, ["a"])
    record = os.path.join(tmp_out, "calls")
    os.makedirs(record)
    log, checkpoint = streams.stream_paths(spark, os.path.join(tmp_out, "job"))

    def run():
        orders = spark.read.schema(SHOP_ORDERS).parquet(osrc)
        payments = spark.read.schema(SHOP_PAYMENTS).parquet(psrc)
        touched = touched_orders(stream_table(spark, osrc, SHOP_ORDERS), stream_table(spark, psrc, SHOP_PAYMENTS))
        publish_stream(touched, publishable_deals_of(orders, payments, customers), ScriptedCrm(record, {}), Tokens(),
                       log, checkpoint)

    run()
    assert {r.order_id: r.value for r in published(log).collect()} == {2: 6}
    _write_parts(spark, [[p1]], SHOP_PAYMENTS, psrc, ["b"])
    run()
    run()
    assert {r.order_id: r.value for r in published(log).collect()} == {2: 6, 1: 10}
    calls = [_json.load(open(f)) for f in glob.glob(os.path.join(record, "*.jsonl"))]
    assert len(calls) == 2


def test_compacted_log_gives_the_same_answer(spark, tmp_out):
    # Made-up payments over three files, compacted after the first two.
    t = dt.datetime
    rows = [[(1, 100, "coupon", Decimal("5.00"), t(2024, 1, 1, 1), t(2024, 1, 1, 2))],
            [(2, 100, "credit_card", Decimal("7.50"), t(2024, 1, 1, 3), t(2024, 1, 1, 4))],
            [(3, 200, "gift_card", None, t(2024, 1, 2, 3), t(2024, 1, 2, 4))]]
    src = os.path.join(tmp_out, "src")
    _write_parts(spark, rows[:2], SHOP_PAYMENTS, src, ["a", "b"])
    log, checkpoint = streams.stream_paths(spark, os.path.join(tmp_out, "totals"))
    streams.payment_totals_stream(stream_table(spark, src, SHOP_PAYMENTS, max_files_per_trigger=1), log, checkpoint)
    schema = ("order_id long, credit_card_amount decimal(18,2), coupon_amount decimal(18,2), "
              "bank_transfer_amount decimal(18,2), gift_card_amount decimal(18,2), total_amount decimal(18,2), "
              "payments long")
    log.compact("totals", schema, lambda df: streams.payment_totals_result_from(df))
    _write_parts(spark, rows[2:], SHOP_PAYMENTS, src, ["c"])
    streams.payment_totals_stream(stream_table(spark, src, SHOP_PAYMENTS, max_files_per_trigger=1), log, checkpoint)
    got = {r.order_id: (r.payments, r.total_amount, r.gift_card_amount) for r in
           streams.payment_totals_result(log).collect()}
    assert got == {100: (2, Decimal("12.50"), Decimal("0.00")), 200: (1, None, None)}
