"""Merges write only the slices they touch; the order mart commits day by day."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealflow.plans import incremental
from dealflow.plans.incremental import IncrementalOrderMart, merge_pending
from dealflow.schemas import SHOP_ORDERS, SHOP_PAYMENTS
from dealflow.sinks.slices import SlicedTable


def rows_of(table, version=None):
    return sorted((r.k, r.place, r.at) for r in table.read(version).collect())


def test_only_touched_slices_are_written(spark, tmp_out):
    table = SlicedTable(spark, tmp_out, "k", "at", F.col("place"))
    frame = lambda rows: spark.createDataFrame(rows, "k long, place string, at long")
    assert table.read() is None and table.merge(frame([])) is None
    table.merge(frame([(1, "a", 1), (2, "b", 1), (3, "c", 1), (3, "c", 1), (4, "d", 5)]))
    before = table.slices()
    assert set(before) == {"a", "b", "c", "d"}
    # Key 1 moves from a to b, key 4 gets an outdated row, key 5 is new.
    table.merge(frame([(1, "b", 2), (4, "d", 3), (5, "e", 1)]))
    after = table.slices()
    assert set(after) == {"b", "c", "d", "e"} and after["c"] == before["c"] and after["b"] != before["b"]
    assert rows_of(table) == [(1, "b", 2), (2, "b", 1), (3, "c", 1), (4, "d", 5), (5, "e", 1)]
    assert rows_of(table, 1) == [(1, "a", 1), (2, "b", 1), (3, "c", 1), (4, "d", 5)]
    assert table.merge(frame([])) == 2


def order(key, month, status, arrived):
    return (key, 1, dt.date(2024, month, 1), status, arrived, arrived)


def payment(key, order_id, amount, arrived):
    return (key, order_id, "coupon", Decimal(amount), arrived, arrived)


@pytest.fixture
def tables(spark):
    day = lambda n: dt.datetime(2024, 6, n, 12)
    orders = [order(1, 1, "placed", day(1)), order(2, 2, "placed", day(1)), order(3, 3, "placed", day(2)), order(2, 2, "shipped", day(4))]
    payments = [payment(1, 1, "2.00", day(1)), payment(2, 2, "3.00", day(2)), payment(3, 2, "4.00", day(4)), payment(3, 2, "4.00", day(4)),
                payment(4, 9, "1.00", day(3))]
    return spark.createDataFrame(orders, SHOP_ORDERS), spark.createDataFrame(payments, SHOP_PAYMENTS)


EXPECTED = [(1, "placed", Decimal("2.00")), (2, "shipped", Decimal("7.00")), (3, "placed", None)]


def found(store):
    return sorted((r.order_id, r.status, r.amount) for r in store.mart().collect())


def test_a_day_writes_the_months_it_touches(tables, spark, tmp_out):
    store = IncrementalOrderMart(spark, tmp_out)
    days = [dt.date(2024, 6, n) for n in range(1, 5)]
    assert store.mart().count() == 0
    store.merge(*tables, days[:3])
    before = store.orders.slices()
    assert store.merge(*tables, days) == days[3:]
    after = store.orders.slices()
    assert {m for m in after if after[m] != before.get(m)} == {"2024-02"}
    assert found(store) == EXPECTED


def test_a_stopped_run_goes_on_after_its_last_day(tables, spark, tmp_out, monkeypatch):
    store = IncrementalOrderMart(spark, tmp_out)
    write, commits = store.days.write, []

    def stop_at_third(listed):
        if len(commits) == 2:
            raise RuntimeError("stopped")
        commits.append(1)
        return write(listed)

    monkeypatch.setattr(store.days, "write", stop_at_third)
    with pytest.raises(RuntimeError):
        merge_pending(store, *tables, single_days=4)
    again = IncrementalOrderMart(spark, tmp_out)
    assert sorted(again.merged_days()) == [dt.date(2024, 6, 1), dt.date(2024, 6, 2)]
    assert found(again) == [(1, "placed", Decimal("2.00")), (2, "placed", Decimal("3.00")), (3, "placed", None)]
    merge_pending(again, *tables)
    assert found(again) == EXPECTED
    merged = len(os.listdir(f"{tmp_out}/payments"))
    merge_pending(again, *tables)
    assert found(again) == EXPECTED and len(os.listdir(f"{tmp_out}/payments")) == merged


def test_history_is_merged_in_bounded_steps(tables, spark, tmp_out, monkeypatch):
    steps = []
    store = IncrementalOrderMart(spark, tmp_out)
    monkeypatch.setattr(store, "merge", lambda orders, payments, days, rows: steps.append([d.day for d in days]))
    merge_pending(store, *tables, rows_per_commit=5, single_days=1)
    assert steps == [[1, 2], [3], [4]]
    assert incremental.arrived_rows(*tables)[dt.date(2024, 6, 4)] == 3
