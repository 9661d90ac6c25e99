"""Report jobs, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.operators.payments import dedup_payments
from dealflow.plans import marts, reports
from dealflow.sources.extracts import Extracts


def _clean_deals(ex: Extracts) -> DataFrame:
    return marts.deal_mart_clean(ex.orders, ex.payments, ex.customers)


def _order_deals(ex: Extracts) -> DataFrame:
    """The clean deals without customer names; customers are one row per id, so no deal is lost or repeated."""
    return marts.order_deals(marts.current_orders(ex.orders), dedup_payments(ex.payments))


def deal_value_by_status_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily count and total value of clean deals by CRM deal status."""
    return reports.deal_value_by_status_day(_order_deals(Extracts(spark, source_dir)))


def payment_mix_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payment count, total and share of the month's money by stored payment method."""
    return reports.payment_mix_monthly(dedup_payments(Extracts(spark, source_dir).payments))


def customer_deal_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal counts and values per customer over the clean deals."""
    return reports.customer_deal_summary(_order_deals(Extracts(spark, source_dir)))


def top_customers_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 customers with the highest total paid across their current orders."""
    ex = Extracts(spark, source_dir)
    return reports.top_customers_by_value(marts.current_orders(ex.orders), dedup_payments(ex.payments))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers grouped by month of first order, with how many order in each later month."""
    return reports.customer_cohort_retention(marts.current_orders(Extracts(spark, source_dir).orders))


def order_status_funnel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month, how many current orders sit in each status."""
    return reports.order_status_funnel_monthly(marts.current_orders(Extracts(spark, source_dir).orders))


def refund_summary_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly count and value of refunds and the number of orders refunded."""
    return reports.refund_summary_monthly(dedup_payments(Extracts(spark, source_dir).payments))


def customer_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's orders numbered in time, with running deal value and days since the previous order."""
    return reports.customer_order_sequence(_order_deals(Extracts(spark, source_dir)))


def payments_per_order_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many current orders have zero, one, two or more distinct payments."""
    ex = Extracts(spark, source_dir)
    return reports.payments_per_order_histogram(marts.current_orders(ex.orders), dedup_payments(ex.payments))


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments pointing at an order the order extract does not contain."""
    ex = Extracts(spark, source_dir)
    return reports.orphan_payments(ex.payments, ex.orders)


def unpaid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with no payment row at all, whose deal value stays empty."""
    ex = Extracts(spark, source_dir)
    return reports.unpaid_orders(marts.current_orders(ex.orders), ex.payments)


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows and repeated keys in each raw table."""
    ex = Extracts(spark, source_dir)
    names = ("shop_customers", "shop_orders", "shop_payments", "deal_lines", "deal_pages", "deal_sends")
    return reports.duplicate_rows_report({n: ex.table(n) for n in names})


def payment_method_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored payment method spelling with its count, total and whether the mart has a column for it."""
    return reports.payment_method_profile(dedup_payments(Extracts(spark, source_dir).payments))


def title_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal titles shared by several orders, which the CRM cannot tell apart by title."""
    return reports.title_collisions(_clean_deals(Extracts(spark, source_dir)))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day, payments that reached the lake more than a day after they were paid."""
    return reports.late_arrivals_report(dedup_payments(Extracts(spark, source_dir).payments))


def deal_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per received deal file, its blank, malformed and well-formed line counts."""
    return reports.deal_file_report(Extracts(spark, source_dir).deal_lines)


def customer_name_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of customer name problems that break or garble deal titles."""
    return reports.customer_name_quality(marts.current_customers(Extracts(spark, source_dir).customers))
