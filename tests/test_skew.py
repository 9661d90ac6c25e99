"""A customer holding a large share of all orders: exact results and spread-out plans."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from rowcompare import normalized

from dealflow.operators.sequences import running_sequence


def _orders_with_hot_customer(n: int = 3000, seed: int = 7):
    # Made-up orders: customer 1 places about a third of them, some on the same day,
    # some with no payment value.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        customer = 1 if rng.random() < 0.34 else rng.randint(2, 200)
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        value = None if rng.random() < 0.05 else Decimal(rng.randint(-500, 5000)) / 100
        rows.append((i + 1, customer, day, value))
    return rows


def _brute_force(rows):
    df = pd.DataFrame(rows, columns=["order_id", "customer_id", "order_date", "deal_value"])
    out = []
    for _, g in df.groupby("customer_id"):
        g = g.sort_values(["order_date", "order_id"])
        total, seen, prev = Decimal(0), False, None
        for rank, r in enumerate(g.itertuples(index=False), start=1):
            if r.deal_value is not None and not pd.isna(r.deal_value):
                total += r.deal_value
                seen = True
            gap = None if prev is None else (r.order_date - prev).days
            out.append((r.order_id, r.customer_id, r.order_date, rank, total if seen else None, gap))
            prev = r.order_date
    return out


def test_running_sequence_matches_brute_force(spark):
    rows = _orders_with_hot_customer()
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date date, deal_value decimal(18,2)")
    got = running_sequence(df.repartition(5, "customer_id"), "customer_id", "order_date", "order_id", "deal_value")
    got = got.select("order_id", "customer_id", "order_date", "order_rank", "running_value", "days_since_previous")
    assert normalized(got.collect()) == normalized(_brute_force(rows))


def test_sequence_plan_shuffles_by_day_block(spark):
    rows = _orders_with_hot_customer(200)
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_date date, deal_value decimal(18,2)")
    by_customer = df.repartition(4, "customer_id")
    plan = running_sequence(by_customer, "customer_id", "order_date", "order_id", "deal_value") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(customer_id#" in plan and ", order_date#" in plan
    assert plan.count("REPARTITION_BY_COL") >= 1
