"""Jobs that build the marts and show the deal rules, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deal import deal_status, deal_title, whole_value
from dealflow.operators.payments import dedup_payments, payment_totals
from dealflow.plans import marts
from dealflow.sources.extracts import Extracts, staging_from_dir


def staging_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging orders: every raw order row as given (payments and customers follow the same rule)."""
    return staging_from_dir(spark, source_dir).orders


def deal_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: one CRM deal per order row, from all rows as given."""
    stg = staging_from_dir(spark, source_dir)
    return marts.deal_mart(stg.orders, stg.payments, stg.customers)


def order_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order row with its plain payment total and four per-method amounts."""
    stg = staging_from_dir(spark, source_dir)
    return marts.order_mart(stg.orders, stg.payments)


def customer_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer row with first and latest order date, order count and total order amount."""
    stg = staging_from_dir(spark, source_dir)
    return marts.customer_mart(stg.customers, marts.order_mart(stg.orders, stg.payments))


def deal_mart_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deal mart over current orders, distinct payments and current customers."""
    ex = Extracts(spark, source_dir)
    return marts.deal_mart_clean(ex.orders, ex.payments, ex.customers)


def payment_method_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id of the payments: four method columns and the doubled total."""
    return payment_totals(Extracts(spark, source_dir).payments.select("order_id", "payment_method", "amount"))


def status_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw status spelling, its deal status and its row count."""
    orders = Extracts(spark, source_dir).orders
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
            .select("status", deal_status("status").alias("deal_status"), "orders"))


def deal_title_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer row with the deal title formed from its names."""
    customers = Extracts(spark, source_dir).customers
    return customers.select("customer_id", "first_name", "last_name",
                            deal_title("last_name", "first_name").alias("deal_title"))


def value_to_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each deal's value rounded to the whole number sent to the CRM."""
    return deal_mart(spark, source_dir).select("order_id", "deal_value",
                                               whole_value("deal_value").alias("value"))


def payment_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per payment id: redelivered copies removed so each payment counts once."""
    return dedup_payments(Extracts(spark, source_dir).payments)


def order_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row per order by update time, in a stored table keyed by order id, in slices by month."""
    from dealflow.plans.incremental import order_month
    from dealflow.sinks.slices import SlicedTable
    from dealflow.sinks.tables import work_dir

    orders = Extracts(spark, source_dir).orders
    table = SlicedTable(spark, work_dir(spark, "order_latest_state", source_dir), "order_id", "updated_at", order_month())
    table.merge(orders)
    found = table.read()
    return orders.limit(0) if found is None else found


def customer_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current row per customer, in a stored table keyed by customer id."""
    from dealflow.sinks.tables import KeyedTable, work_dir

    customers = Extracts(spark, source_dir).customers
    table = KeyedTable(spark, work_dir(spark, "customer_latest_state", source_dir), keys=["customer_id"], order_by=["updated_at"])
    return table.merge(customers)


STATUS_MAP_SQL = """
select status,
       case when status in ('placed', 'shipped', 'return_pending') then 'open'
            when status = 'returned' then 'deleted'
            when status = 'completed' then 'won' end as deal_status,
       count(*) as orders
from shop_orders group by status
"""

DEAL_TITLE_SQL = """
select customer_id, first_name, last_name, last_name || ' ' || first_name as deal_title from shop_customers
"""

VALUE_TO_INT_SQL = """
select order_id, deal_value, cast(round(deal_value, 0) as integer) as value from ({deal_mart})
""".format(deal_mart=marts.DEAL_MART_SQL)


def deal_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deal mart narrowed to what the CRM receives: title, status and whole value."""
    return deal_mart(spark, source_dir).select(F.col("deal_title").alias("title"),
                                               F.col("deal_status").alias("status"),
                                               whole_value("deal_value").alias("value"))


def orders_with_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with its per-method amounts and doubled total; unpaid orders keep NULLs."""
    stg = staging_from_dir(spark, source_dir)
    return marts.attach_payments(stg.orders, payment_totals(stg.payments))


def orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with the names of each customer row of its customer id."""
    stg = staging_from_dir(spark, source_dir)
    return marts.attach_customers(stg.orders, stg.customers).select(
        "order_id", "customer_id", "order_date", "status", "first_name", "last_name")


def payment_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id of the payments, twice the sum of all its amounts."""
    payments = Extracts(spark, source_dir).payments
    return payment_totals(payments.select("order_id", "payment_method", "amount"), methods=())


DEAL_PROJECTION_SQL = """
select deal_title as title, deal_status as status, cast(round(deal_value, 0) as integer) as value from ({deal_mart})
""".format(deal_mart=marts.DEAL_MART_SQL)

ORDERS_WITH_PAYMENTS_SQL = """
with p as ({pivot})
select o.order_id, o.customer_id, o.order_date, o.status, p.credit_card_amount, p.coupon_amount,
       p.bank_transfer_amount, p.gift_card_amount, p.total_amount
from shop_orders o left join p on o.order_id = p.order_id
""".format(pivot=marts.PAYMENT_METHOD_PIVOT_SQL)

ORDERS_WITH_CUSTOMERS_SQL = """
select o.order_id, o.customer_id, o.order_date, o.status, c.first_name, c.last_name
from shop_orders o left join shop_customers c on o.customer_id = c.customer_id
"""

PAYMENT_TOTAL_SQL = """
select order_id, cast(sum(amount) * 2 as decimal(18,2)) as total_amount from shop_payments group by order_id
"""
