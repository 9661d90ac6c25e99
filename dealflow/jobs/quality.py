"""Data-check jobs over the raw extracts and the marts, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.operators import quality
from dealflow.plans import checks, marts
from dealflow.schemas import ORDER_STATUSES
from dealflow.sinks.tables import cut_lineage, fresh_dir, materialize
from dealflow.sources.extracts import Extracts, staging_from_dir


def check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 25 declared checks of the three marts built from all rows as given.

    As in the daily job, the marts are stored first and the checks then read the
    stored Parquet tables, so each check scans only the columns it tests instead of
    recomputing a mart's joins and shuffles.
    """
    stg = staging_from_dir(spark, source_dir)
    run = fresh_dir(spark, "check_suite")
    order_mart = materialize(marts.order_mart(stg.orders, stg.payments), f"{run}/order_mart")
    deal_mart = materialize(marts.deal_mart_from_order_mart(order_mart, stg.customers), f"{run}/deal_mart")
    customer_mart = materialize(marts.customer_mart(stg.customers, order_mart), f"{run}/customer_mart")
    return checks.check_marts(deal_mart, order_mart, customer_mart)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids that occur on more than one raw order row."""
    return quality.unique(Extracts(spark, source_dir).orders, "order_id")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows with no amount."""
    return (quality.not_null(Extracts(spark, source_dir).payments, "amount")
            .select("payment_id", "order_id", "payment_method", "paid_at", "loaded_at"))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order statuses outside the accepted five, with their row counts."""
    return quality.accepted_values(Extracts(spark, source_dir).orders, "status", ORDER_STATUSES)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose customer id matches no customer."""
    ex = Extracts(spark, source_dir)
    return (quality.relationships(ex.orders, "customer_id", ex.customers, "customer_id")
            .select("order_id", "customer_id", "order_date", "status"))


def deal_mart_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag each deal with the checks it breaks; store clean and quarantined deals apart.

    Returns both stored tables read back together.
    """
    stg = staging_from_dir(spark, source_dir)
    deal_mart = cut_lineage(marts.deal_mart(stg.orders, stg.payments, stg.customers))
    tagged = checks.quarantine(deal_mart, stg.customers)
    run = fresh_dir(spark, "deal_mart_quarantine")
    stored = materialize(tagged, f"{run}/tagged")
    publishable = materialize(stored.where("publishable"), f"{run}/publishable")
    held = materialize(stored.where("not publishable"), f"{run}/quarantined")
    return publishable.unionByName(held)


CHECK_UNIQUE_SQL = """
select order_id, count(*) as n from shop_orders where order_id is not null group by order_id having count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
select payment_id, order_id, payment_method, paid_at, loaded_at from shop_payments where amount is null
"""

CHECK_ACCEPTED_VALUES_SQL = """
select status, count(*) as n from shop_orders
where status is not null and status not in ('placed', 'shipped', 'completed', 'return_pending', 'returned')
group by status
"""

CHECK_RELATIONSHIPS_SQL = """
select order_id, customer_id, order_date, status from shop_orders o
where customer_id is not null and not exists (select 1 from shop_customers c where c.customer_id = o.customer_id)
"""
