"""Declared schemas and fixed vocabularies of the shop and the CRM.

All money is AUD with two decimals and stays ``DECIMAL(18,2)``; sums are cast back
to that type so marts keep a stable schema whatever Spark widens them to.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Order statuses the shop may report, in their documented order.
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")

# CRM deal status for each shop order status; anything else maps to NULL.
DEAL_STATUS_BY_ORDER_STATUS = {
    "placed": "open",
    "shipped": "open",
    "return_pending": "open",
    "returned": "deleted",
    "completed": "won",
}

# Payment methods that get their own amount column, in column order.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

# Raw extracts, as they land in the lake.
SHOP_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SHOP_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("paid_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DEAL_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

DEAL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("start_cursor", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DEAL_SENDS = T.StructType([
    T.StructField("send_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("http_code", T.IntegerType()),
    T.StructField("response", T.StringType()),
])

RAW_TABLES = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "shop_payments": SHOP_PAYMENTS,
    "deal_lines": DEAL_LINES,
    "deal_pages": DEAL_PAGES,
    "deal_sends": DEAL_SENDS,
}

# A deal as the CRM receives it.
DEAL = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

DEAL_MART_COLUMNS = (
    "order_id", "customer_id", "order_date", "status", "deal_status", "deal_title",
    "deal_value", "credit_card_amount", "coupon_amount", "bank_transfer_amount",
    "gift_card_amount", "amount",
)

ORDER_MART_COLUMNS = (
    "order_id", "customer_id", "order_date", "status", "amount", "credit_card_amount",
    "coupon_amount", "bank_transfer_amount", "gift_card_amount",
)

CUSTOMER_MART_COLUMNS = (
    "customer_id", "first_name", "last_name", "first_order", "most_recent_order",
    "number_of_orders", "total_order_amount",
)
