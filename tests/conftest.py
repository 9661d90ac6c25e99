"""Shared fixtures: one local Spark session and a DuckDB runner over the same tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is read
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession
from rowcompare import data_dir


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dealflow-tests-")
    session = (SparkSession.builder.master("local[8]")
               .appName("dealflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


@pytest.fixture
def tmp_out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def fixture_rows(spark):
    """Small staging rows covering each rule; set 'faulty' rows break the checks."""
    customers = spark.createDataFrame([
        (1, "Ada", "Stone", "clean"), (2, "Bo", "Reed", "clean"), (3, "Cy", "Vale", "clean"),
        (4, None, "Moss", "faulty"), (5, "Di", "Hale, Jr.", "faulty"),
        (6, "Ed", "Lowe", "faulty"), (6, "Eve", "Lowe", "faulty"),
    ], "customer_id bigint, first_name string, last_name string, set string")
    orders = spark.createDataFrame([
        (1, 1, dt.date(2024, 8, 29), "completed", "clean"), (2, 1, dt.date(2024, 8, 30), "placed", "clean"),
        (3, 2, dt.date(2024, 8, 30), "shipped", "clean"), (4, 2, dt.date(2024, 8, 31), "return_pending", "clean"),
        (5, 1, dt.date(2024, 9, 1), "returned", "clean"), (6, 1, dt.date(2024, 9, 2), "completed", "faulty"),
        (7, 99, dt.date(2024, 9, 2), "placed", "faulty"), (8, 4, dt.date(2024, 9, 2), "placed", "faulty"),
        (9, 5, dt.date(2024, 9, 2), "cancelled", "faulty"), (10, None, dt.date(2024, 9, 2), None, "faulty"),
        (11, 6, dt.date(2024, 9, 2), "shipped", "faulty"), (12, 2, dt.date(2024, 9, 2), "completed", "faulty"),
    ], "order_id bigint, customer_id bigint, order_date date, status string, set string")
    payments = spark.createDataFrame([
        (1, "credit_card", Decimal("10.00"), "clean"), (1, "credit_card", Decimal("2.00"), "clean"),
        (1, "coupon", Decimal("0.25"), "clean"), (2, "bank_transfer", Decimal("7.40"), "clean"),
        (3, "gift_card", Decimal("3.00"), "clean"), (3, "store_credit", Decimal("4.00"), "clean"),
        (4, "coupon", Decimal("0.00"), "clean"), (5, "credit_card", Decimal("-1.25"), "clean"),
        (7, "credit_card", Decimal("1.00"), "faulty"), (8, "coupon", Decimal("1.00"), "faulty"),
        (9, "gift_card", Decimal("1.00"), "faulty"), (10, None, Decimal("1.00"), "faulty"),
        (11, "credit_card", Decimal("1.00"), "faulty"), (12, "credit_card", None, "faulty"),
        (77, "coupon", Decimal("5.00"), "faulty"),
    ], "order_id bigint, payment_method string, amount decimal(18,2), set string")
    return customers, orders, payments
