"""Approximate summaries and the return-risk model, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.operators import sketches
from dealflow.operators.payments import dedup_payments
from dealflow.plans import marts
from dealflow.plans.return_risk import return_probabilities
from dealflow.sources.extracts import Extracts


def approx_distinct_customers_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ordering customers per order day: from one sketch per day."""
    orders = Extracts(spark, source_dir).orders
    return sketches.approx_distinct_by(orders, "order_date", "customer_id", name="customers_est")


def deal_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of deal value per deal status."""
    ex = Extracts(spark, source_dir)
    deals = (marts.order_deals(marts.current_orders(ex.orders), dedup_payments(ex.payments))
             .where(F.col("deal_status").isNotNull() & F.col("deal_value").isNotNull()))
    return sketches.approx_quantiles_by(deals, "deal_status", "deal_value",
                                        {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_name="deals")


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers placing at least 1% of all orders, with their order counts."""
    orders = Extracts(spark, source_dir).orders
    return sketches.heavy_hitters(orders, "customer_id", 0.01, count_name="est_orders")


def return_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return probability of each recent completed or returned order."""
    ex = Extracts(spark, source_dir)
    return return_probabilities(marts.current_orders(ex.orders), dedup_payments(ex.payments),
                                marts.current_customers(ex.customers))
