"""The marts against hand-built rows and against their equivalent SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from rowcompare import assert_same_rows

from dealflow.jobs import marts as jobs

D = dt.date


def _clean(df):
    return df.where("set = 'clean'").drop("set")


def _all(df):
    return df.drop("set")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (jobs.status_map, jobs.STATUS_MAP_SQL),
    (jobs.deal_title_by_customer, jobs.DEAL_TITLE_SQL),
    (jobs.value_to_int, jobs.VALUE_TO_INT_SQL),
    (jobs.deal_projection, jobs.DEAL_PROJECTION_SQL),
    (jobs.orders_with_payments, jobs.ORDERS_WITH_PAYMENTS_SQL),
    (jobs.orders_with_customers, jobs.ORDERS_WITH_CUSTOMERS_SQL),
    (jobs.payment_total, jobs.PAYMENT_TOTAL_SQL),
])
def test_against_equivalent_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


def test_deal_mart_is_partition_count_independent(spark, small_dir):
    from rowcompare import normalized
    a = normalized(jobs.deal_mart(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = normalized(jobs.deal_mart(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_deal_mart_scans_only_the_columns_it_uses(spark, small_dir):
    plan = jobs.deal_mart(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,payment_method:string,amount:decimal(18,2)>" in plan
    assert "ReadSchema: struct<customer_id:bigint,first_name:string,last_name:string>" in plan
    assert "ReadSchema: struct<order_id:bigint,customer_id:bigint,order_date:date,status:string>" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    assert "partial_sum" in plan
