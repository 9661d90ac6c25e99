"""Return risk: which completed orders end up returned.

Orders are the current versions whose status is exactly completed, returned or
return_pending; the label is 1 for returned or return_pending. The model is a
Spark ML logistic regression over features that exist before an order's outcome
is known:

* payment mix of the order (share paid by coupon, gift card, bank transfer, credit
  card), number of payments, total paid, and whether a refund was already booked;
* the customer's history before the order's day: earlier orders and the share of
  them that were returned (statuses of earlier orders only, never the order's own);
* account age at the order in days.

The customer history uses day blocks (one row per customer and day) and a window
over them, so an account with a huge share of orders is still spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.schemas import PAYMENT_METHODS
from dealflow.sinks.tables import reliable_checkpoint

LABELLED_STATUSES = ("completed", "returned", "return_pending")
RETURNED = ("returned", "return_pending")

FEATURES = [f"{m}_share" for m in PAYMENT_METHODS] + [
    "used_coupon", "payments", "log_total", "has_refund", "prior_orders_log", "prior_return_rate",
    "smoothed_return_rate", "has_history", "account_age_log",
]

# Prior for the smoothed return rate: a customer with no closed orders gets the
# base rate, and each closed order moves the estimate towards the customer's own.
PRIOR_WEIGHT = 3.0
BASE_RATE = 0.09


def order_features(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per labelled order: ``order_id, order_date, label`` and the feature columns."""
    labelled = (orders.where(F.col("status").isin(*LABELLED_STATUSES))
                .select("order_id", "customer_id", "order_date",
                        F.col("status").isin(*RETURNED).cast("double").alias("label")))

    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("double")
    per_order = payments.groupBy("order_id").agg(
        *[F.sum(F.when(F.col("payment_method") == m, F.abs(amount)).otherwise(0.0)).alias(f"_{m}")
          for m in PAYMENT_METHODS],
        F.sum(F.abs(amount)).alias("_abs_total"), F.sum(amount).alias("_total"),
        F.count(F.lit(1)).alias("payments"), F.max((amount < 0).cast("double")).alias("has_refund"),
        F.max((F.col("payment_method") == "coupon").cast("double")).alias("used_coupon"))
    shares = [F.coalesce(F.col(f"_{m}") / F.when(F.col("_abs_total") > 0, F.col("_abs_total")), F.lit(0.0))
              .alias(f"{m}_share") for m in PAYMENT_METHODS]
    pay = per_order.select("order_id", *shares, "payments", "has_refund", "used_coupon",
                           F.log1p(F.greatest(F.col("_total"), F.lit(0.0))).alias("log_total"))

    # Customer history before each order's day, via day blocks of all current orders.
    all_orders = orders.where(F.col("customer_id").isNotNull())
    blocks = (all_orders.groupBy("customer_id", "order_date")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.count_if(F.col("status").isin(*RETURNED)).alias("_returned"),
                   F.count_if(F.col("status").isin(*LABELLED_STATUSES)).alias("_closed")))
    before = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    history = blocks.select(
        "customer_id", "order_date",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior"),
        F.coalesce(F.sum("_returned").over(before), F.lit(0)).alias("_prior_returned"),
        F.coalesce(F.sum("_closed").over(before), F.lit(0)).alias("_prior_closed"))

    signup = customers.groupBy("customer_id").agg(F.min("signup_date").alias("_signup"))

    joined = (labelled.join(pay, "order_id", "left")
              .join(history, ["customer_id", "order_date"], "left")
              .join(signup, "customer_id", "left"))
    prior_closed = F.coalesce(F.col("_prior_closed"), F.lit(0))
    return joined.select(
        "order_id", "order_date", "label",
        *[F.coalesce(F.col(f"{m}_share"), F.lit(0.0)).alias(f"{m}_share") for m in PAYMENT_METHODS],
        F.coalesce(F.col("payments"), F.lit(0)).cast("double").alias("payments"),
        F.coalesce(F.col("log_total"), F.lit(0.0)).alias("log_total"),
        F.coalesce(F.col("has_refund"), F.lit(0.0)).alias("has_refund"),
        F.coalesce(F.col("used_coupon"), F.lit(0.0)).alias("used_coupon"),
        F.log1p(F.coalesce(F.col("_prior"), F.lit(0)).cast("double")).alias("prior_orders_log"),
        F.when(prior_closed > 0, F.col("_prior_returned") / prior_closed).otherwise(F.lit(0.0))
        .alias("prior_return_rate"),
        ((F.coalesce(F.col("_prior_returned"), F.lit(0)) + F.lit(PRIOR_WEIGHT * BASE_RATE))
         / (prior_closed + F.lit(PRIOR_WEIGHT))).alias("smoothed_return_rate"),
        (prior_closed > 0).cast("double").alias("has_history"),
        F.log1p(F.greatest(F.datediff("order_date", "_signup"), F.lit(0)).cast("double")).alias("account_age_log"),
    ).fillna(0.0, subset=["account_age_log"])


def return_probabilities(orders: DataFrame, payments: DataFrame, customers: DataFrame,
                         cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Train on orders before ``cutoff``; score orders on or after it.

    Returns ``order_id, return_probability`` for every scored order.
    """
    feats = reliable_checkpoint(order_features(orders, payments, customers))
    train = feats.where(F.col("order_date") < F.lit(cutoff))
    score = feats.where(F.col("order_date") >= F.lit(cutoff))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(score)
    return scored.select("order_id", vector_to_array("probability")[1].alias("return_probability"))
