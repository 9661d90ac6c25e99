"""Approximate summaries against exact answers, and the return model's quality."""

from __future__ import annotations

import pytest
from rowcompare import duck_rows

from dealflow.jobs import analytics as jobs


def test_distinct_customers_within_five_percent(spark, odd_dir):
    exact = dict(duck_rows("select order_date, count(distinct customer_id) from shop_orders group by 1", odd_dir)[1])
    got = {r.order_date: r.customers_est for r in jobs.approx_distinct_customers_daily(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_heavy_customers(spark, odd_dir):
    _, rows = duck_rows("select customer_id, count(*) from shop_orders where customer_id is not null group by 1",
                        odd_dir)
    total = sum(n for _, n in rows)
    got = {r.customer_id: r.est_orders for r in jobs.approx_heavy_customers(spark, odd_dir).collect()}
    counts = dict(rows)
    for cid, n in counts.items():
        if n >= 0.01 * total:
            assert cid in got and abs(got[cid] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert cid not in got
