"""Reports on deals, orders, payments and customers.

Every report is a function of DataFrames. Aggregations are plain ``groupBy``
calls (partial aggregation before the shuffle), so hot keys -- the account with a
large share of orders, the standing order with a large share of payments -- are
reduced map-side. Where a report needs per-entity order (sequences, cohorts), the
rows are first reduced to at most one per entity and day or month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.functions.calendar import hours_between, month_start, utc_day, utc_month
from dealflow.operators.sequences import running_sequence
from dealflow.plans.marts import (
    CURRENT_CUSTOMERS_SQL,
    CURRENT_ORDERS_SQL,
    DEAL_MART_CLEAN_SQL,
    DEDUP_PAYMENTS_SQL,
)
from dealflow.schemas import MONEY, ORDER_STATUSES, PAYMENT_METHODS
from dealflow.sinks.tables import cut_lineage
from dealflow.sources.deal_files import classify_deal_lines


def _count() -> F.Column:
    return F.count(F.lit(1))


def deal_value_by_status_day(deals: DataFrame) -> DataFrame:
    """Per order day and deal status: number of deals and their total value."""
    return (deals.groupBy("order_date", "deal_status")
            .agg(_count().alias("deals"), F.sum("deal_value").cast(MONEY).alias("deal_value_sum")))


def payment_mix_monthly(payments: DataFrame) -> DataFrame:
    """Per UTC month and payment method as stored: count, total and share of the month's money."""
    per_method = (payments.withColumn("month", utc_month("paid_at"))
                  .groupBy("month", "payment_method")
                  .agg(_count().alias("payments"), F.sum("amount").cast(MONEY).alias("amount_sum")))
    month_total = F.sum("amount_sum").over(Window.partitionBy("month"))
    share = F.when(month_total != 0, F.col("amount_sum").cast("double") / month_total.cast("double"))
    return per_method.withColumn("share", share.cast("double"))


def customer_deal_summary(deals: DataFrame) -> DataFrame:
    """Per customer: deals by CRM status, unmapped deals, won value and total value."""
    status = F.col("deal_status")
    return (deals.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count_if(status == "open").alias("open_deals"),
                 F.count_if(status == "won").alias("won_deals"),
                 F.count_if(status == "deleted").alias("deleted_deals"),
                 F.count_if(status.isNull()).alias("unmapped_deals"),
                 F.sum(F.when(status == "won", F.col("deal_value"))).cast(MONEY).alias("won_value"),
                 F.sum("deal_value").cast(MONEY).alias("total_value")))


def top_customers_by_value(orders: DataFrame, payments: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by total paid over their orders, ranked from 1.

    Payments are summed per order before the join and orders per customer after it;
    the ranking is a bounded top-k (``orderBy().limit()``), so no global window.
    """
    per_order = payments.groupBy("order_id").agg(F.sum("amount").alias("_paid"))
    per_customer = (orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
                    .join(per_order, "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count("order_id").alias("orders"), F.sum("_paid").cast(MONEY).alias("total_amount"))
                    .where(F.col("total_amount").isNotNull()))
    best = per_customer.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("total_amount").desc(), F.col("customer_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "customer_id", "orders", "total_amount")


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Cohorts by month of first order; active customers per later month offset.

    Orders are reduced to distinct (customer, month) first, so the per-customer
    window sees at most one row per month.
    """
    active = (orders.where(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("order_date").alias("month")).distinct())
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    offset = (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    counts = (with_cohort.groupBy("cohort_month", offset.cast("int").alias("month_offset"))
              .agg(_count().alias("active_customers")))
    sizes = (with_cohort.where(F.col("month") == F.col("cohort_month"))
             .groupBy("cohort_month").agg(_count().alias("cohort_size")))
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size")


def order_status_funnel_monthly(orders: DataFrame) -> DataFrame:
    """Per order month: orders in each exact status, and all other values together."""
    status = F.col("status")
    counts = [F.count_if(status == s).alias(s) for s in ORDER_STATUSES]
    other = F.count_if(status.isNull() | ~status.isin(*ORDER_STATUSES)).alias("other")
    return (orders.groupBy(month_start("order_date").alias("month"))
            .agg(_count().alias("orders"), *counts, other))


def refund_summary_monthly(payments: DataFrame) -> DataFrame:
    """Per UTC month of payment: refunds (negative amounts), refunded money and orders."""
    return (payments.where(F.col("amount") < 0)
            .groupBy(utc_month("paid_at").alias("month"))
            .agg(_count().alias("refunds"), F.sum(-F.col("amount")).cast(MONEY).alias("refund_amount"),
                 F.count_distinct("order_id").alias("orders_refunded")))


def customer_order_sequence(deals: DataFrame) -> DataFrame:
    """Each customer's orders numbered in time, with running deal value and gaps in days."""
    rows = cut_lineage(deals.where(F.col("customer_id").isNotNull())
                       .select("order_id", "customer_id", "order_date", "deal_value"))
    seq = running_sequence(rows, entity="customer_id", day="order_date", tiebreak="order_id", value="deal_value")
    return seq.select("order_id", "customer_id", "order_date", "order_rank", "running_value", "days_since_previous")


def payments_per_order_histogram(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... payments."""
    per_order = payments.groupBy("order_id").agg(_count().alias("_n"))
    return (orders.select("order_id").join(per_order, "order_id", "left")
            .groupBy(F.coalesce("_n", F.lit(0)).cast("bigint").alias("payments"))
            .agg(_count().alias("orders")))


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose non-NULL order id matches no order."""
    order_ids = orders.select("order_id").where(F.col("order_id").isNotNull())
    return (payments.where(F.col("order_id").isNotNull()).join(order_ids, "order_id", "left_anti")
            .select("payment_id", "order_id", "payment_method", "amount", "paid_at"))


def unpaid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with no payment row at all (a NULL amount still counts as a payment)."""
    paid = payments.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return orders.join(paid, "order_id", "left_anti").select("order_id", "order_date", "status")


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, rows left after exact de-duplication, and repeated first-column keys.

    One aggregation chain per table: distinct rows with their multiplicity, then per
    key, then the totals.
    """
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        exact = df.groupBy(*df.columns).agg(_count().alias("_copies"))
        per_key = exact.groupBy(key).agg(F.sum("_copies").alias("_rows"), _count().alias("_distinct"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "repeated_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_method_profile(payments: DataFrame) -> DataFrame:
    """Each stored payment method spelling: count, total and whether it has a mart column."""
    method = F.col("payment_method")
    return (payments.groupBy("payment_method")
            .agg(_count().alias("payments"), F.sum("amount").cast(MONEY).alias("amount_sum"))
            .withColumn("listed", F.coalesce(method.isin(*PAYMENT_METHODS), F.lit(False))))


def title_collisions(deals: DataFrame) -> DataFrame:
    """Deal titles carried by two or more orders."""
    return (deals.where(F.col("deal_title").isNotNull()).groupBy("deal_title")
            .agg(F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"))
            .where("orders >= 2"))


def late_arrivals_report(payments: DataFrame) -> DataFrame:
    """Per UTC load day: payments, those loaded more than 24 hours after payment, and the worst lag."""
    lag_hours = hours_between("loaded_at", "paid_at")
    return (payments.groupBy(utc_day("loaded_at").alias("load_day"))
            .agg(_count().alias("payments"), F.count_if(lag_hours > 24).alias("late"),
                 F.max(lag_hours).cast("double").alias("max_lag_hours")))


def deal_file_report(lines: DataFrame) -> DataFrame:
    """Per received file (name and arrival time): blank, malformed and well-formed line counts."""
    parsed = classify_deal_lines(lines)
    return (parsed.groupBy("file_name", "received_at")
            .agg(F.count_distinct("line_id").alias("lines"),
                 F.count_if("blank").alias("blank"),
                 F.count_if("malformed").alias("malformed"),
                 F.count_if(~F.col("blank") & ~F.col("malformed")).alias("well_formed")))


NAME_ISSUES = ("null", "empty", "padded", "csv_special", "non_ascii", "long")


def _name_issue(name: F.Column, issue: str) -> F.Column:
    if issue == "null":
        return name.isNull()
    if issue == "empty":
        return name == ""
    if issue == "padded":
        return name.startswith(" ") | name.endswith(" ")
    if issue == "csv_special":
        return name.contains(",") | name.contains('"')
    if issue == "non_ascii":
        return name.rlike("[^\\x00-\\x7F]")
    return F.char_length(name) > 100


def customer_name_quality(customers: DataFrame) -> DataFrame:
    """Counts of name problems that break or garble deal titles, for first and last names."""
    aggs = []
    for issue in NAME_ISSUES:
        aggs.append(F.count_if(_name_issue(F.col("first_name"), issue)).alias(f"{issue}__first"))
        aggs.append(F.count_if(_name_issue(F.col("last_name"), issue)).alias(f"{issue}__last"))
    counts = customers.agg(*aggs)
    entries = [F.struct(F.lit(i).alias("issue"), F.col(f"{i}__first").alias("first_name_rows"),
                        F.col(f"{i}__last").alias("last_name_rows")) for i in NAME_ISSUES]
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


# Equivalent SQL (DuckDB) for the reports, over the raw tables.

DEAL_VALUE_BY_STATUS_DAY_SQL = f"""
select order_date, deal_status, count(*) as deals, cast(sum(deal_value) as decimal(18,2)) as deal_value_sum
from ({DEAL_MART_CLEAN_SQL}) group by order_date, deal_status
"""

PAYMENT_MIX_MONTHLY_SQL = f"""
with p as (select cast(date_trunc('month', paid_at at time zone 'UTC') as date) as month, payment_method, amount
           from ({DEDUP_PAYMENTS_SQL})),
m as (select month, payment_method, count(*) as payments, cast(sum(amount) as decimal(18,2)) as amount_sum
      from p group by month, payment_method)
select month, payment_method, payments, amount_sum,
       case when sum(amount_sum) over (partition by month) <> 0
            then cast(amount_sum as double) / cast(sum(amount_sum) over (partition by month) as double) end as share
from m
"""

CUSTOMER_DEAL_SUMMARY_SQL = f"""
select customer_id,
       count(*) filter (where deal_status = 'open') as open_deals,
       count(*) filter (where deal_status = 'won') as won_deals,
       count(*) filter (where deal_status = 'deleted') as deleted_deals,
       count(*) filter (where deal_status is null) as unmapped_deals,
       cast(sum(deal_value) filter (where deal_status = 'won') as decimal(18,2)) as won_value,
       cast(sum(deal_value) as decimal(18,2)) as total_value
from ({DEAL_MART_CLEAN_SQL}) where customer_id is not null group by customer_id
"""

TOP_CUSTOMERS_BY_VALUE_SQL = f"""
with o as ({CURRENT_ORDERS_SQL}),
p as (select order_id, sum(amount) as paid from ({DEDUP_PAYMENTS_SQL}) group by order_id),
c as (select o.customer_id, count(distinct o.order_id) as orders, cast(sum(p.paid) as decimal(18,2)) as total_amount
      from o left join p on o.order_id = p.order_id where o.customer_id is not null group by o.customer_id)
select cast(row_number() over (order by total_amount desc, customer_id) as integer) as rank,
       customer_id, orders, total_amount
from c where total_amount is not null
order by total_amount desc, customer_id limit 100
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
with a as (select distinct customer_id, cast(date_trunc('month', order_date) as date) as month
           from ({CURRENT_ORDERS_SQL}) where customer_id is not null),
c as (select customer_id, month, min(month) over (partition by customer_id) as cohort_month from a),
s as (select cohort_month, count(distinct customer_id) as cohort_size from c group by cohort_month)
select c.cohort_month,
       cast((year(month) - year(c.cohort_month)) * 12 + (month(month) - month(c.cohort_month)) as integer) as month_offset,
       count(distinct customer_id) as active_customers, any_value(s.cohort_size) as cohort_size
from c join s on c.cohort_month = s.cohort_month
group by c.cohort_month, month_offset
"""

ORDER_STATUS_FUNNEL_MONTHLY_SQL = f"""
select cast(date_trunc('month', order_date) as date) as month, count(*) as orders,
       count(*) filter (where status = 'placed') as placed,
       count(*) filter (where status = 'shipped') as shipped,
       count(*) filter (where status = 'completed') as completed,
       count(*) filter (where status = 'return_pending') as return_pending,
       count(*) filter (where status = 'returned') as returned,
       count(*) filter (where status is null or status not in
                        ('placed', 'shipped', 'completed', 'return_pending', 'returned')) as other
from ({CURRENT_ORDERS_SQL}) group by month
"""

REFUND_SUMMARY_MONTHLY_SQL = f"""
select cast(date_trunc('month', paid_at at time zone 'UTC') as date) as month, count(*) as refunds,
       cast(sum(-amount) as decimal(18,2)) as refund_amount, count(distinct order_id) as orders_refunded
from ({DEDUP_PAYMENTS_SQL}) where amount < 0 group by month
"""

CUSTOMER_ORDER_SEQUENCE_SQL = f"""
with d as (select * from ({DEAL_MART_CLEAN_SQL}) where customer_id is not null)
select order_id, customer_id, order_date,
       row_number() over w as order_rank,
       cast(sum(deal_value) over (w rows between unbounded preceding and current row) as decimal(18,2)) as running_value,
       cast(order_date - lag(order_date) over w as integer) as days_since_previous
from d window w as (partition by customer_id order by order_date, order_id)
"""

PAYMENTS_PER_ORDER_HISTOGRAM_SQL = f"""
with n as (select o.order_id, count(p.order_id) as n
           from ({CURRENT_ORDERS_SQL}) o left join ({DEDUP_PAYMENTS_SQL}) p on o.order_id = p.order_id
           group by o.order_id)
select cast(n as bigint) as payments, count(*) as orders from n group by n
"""

ORPHAN_PAYMENTS_SQL = """
select payment_id, order_id, payment_method, amount, paid_at from shop_payments p
where order_id is not null and not exists (select 1 from shop_orders o where o.order_id = p.order_id)
"""

UNPAID_ORDERS_SQL = f"""
select order_id, order_date, status from ({CURRENT_ORDERS_SQL}) o
where not exists (select 1 from shop_payments p where p.order_id = o.order_id)
"""


def _dup_sql(table: str, key: str) -> str:
    return (f"select '{table}' as table_name, (select count(*) from {table}) as rows, "
            f"(select count(*) from (select distinct * from {table})) as distinct_rows, "
            f"(select count(*) from (select {key} from {table} group by {key} having count(*) > 1)) as repeated_keys")


DUPLICATE_ROWS_REPORT_SQL = "\nunion all\n".join(
    _dup_sql(t, k) for t, k in (("shop_customers", "customer_id"), ("shop_orders", "order_id"),
                                ("shop_payments", "payment_id"), ("deal_lines", "line_id"),
                                ("deal_pages", "page_id"), ("deal_sends", "send_id")))

PAYMENT_METHOD_PROFILE_SQL = f"""
select payment_method, count(*) as payments, cast(sum(amount) as decimal(18,2)) as amount_sum,
       coalesce(payment_method in ('credit_card', 'coupon', 'bank_transfer', 'gift_card'), false) as listed
from ({DEDUP_PAYMENTS_SQL}) group by payment_method
"""

TITLE_COLLISIONS_SQL = f"""
select deal_title, count(distinct order_id) as orders, count(distinct customer_id) as customers
from ({DEAL_MART_CLEAN_SQL}) where deal_title is not null group by deal_title having count(distinct order_id) >= 2
"""

LATE_ARRIVALS_REPORT_SQL = f"""
select cast(loaded_at at time zone 'UTC' as date) as load_day, count(*) as payments,
       count(*) filter (where epoch_us(loaded_at) - epoch_us(paid_at) > 24 * 3600000000) as late,
       max((epoch_us(loaded_at) - epoch_us(paid_at)) / 3600000000.0) as max_lag_hours
from ({DEDUP_PAYMENTS_SQL}) group by load_day
"""

_NAME_ISSUE_SQL = {
    "null": "{c} is null",
    "empty": "{c} = ''",
    "padded": "(starts_with({c}, ' ') or ends_with({c}, ' '))",
    "csv_special": "(contains({c}, ',') or contains({c}, '\"'))",
    "non_ascii": "regexp_matches({c}, '[^\\x00-\\x7F]')",
    "long": "length({c}) > 100",
}

CUSTOMER_NAME_QUALITY_SQL = "\nunion all\n".join(
    f"select '{issue}' as issue, count(*) filter (where {cond.format(c='first_name')}) as first_name_rows, "
    f"count(*) filter (where {cond.format(c='last_name')}) as last_name_rows from ({CURRENT_CUSTOMERS_SQL})"
    for issue, cond in _NAME_ISSUE_SQL.items())
