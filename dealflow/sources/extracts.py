"""Read the raw extracts of the lake and the staging relations the marts use.

Each raw table is one Parquet dataset named ``<name>.parquet`` under a source
folder. Reads select the declared columns with their declared types, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dealflow.schemas import RAW_TABLES


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema.

    Giving the schema up front skips schema discovery from file footers and fixes
    the column types whatever the files carry.
    """
    schema = schema or RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Extracts:
    """The raw tables of one source folder, read lazily."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def payments(self) -> DataFrame:
        return self.table("shop_payments")

    @property
    def deal_lines(self) -> DataFrame:
        return self.table("deal_lines")

    @property
    def deal_pages(self) -> DataFrame:
        return self.table("deal_pages")

    @property
    def deal_sends(self) -> DataFrame:
        return self.table("deal_sends")


@dataclass(frozen=True)
class Staging:
    """The typed staging relations: every raw row kept as given."""

    orders: DataFrame
    payments: DataFrame
    customers: DataFrame


def staging(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> Staging:
    """Narrow the raw extracts (already typed by their declared schemas) to the
    staging relations read by the marts.

    No filtering, trimming, case change or de-duplication: repeats and NULLs stay.
    """
    return Staging(
        orders=orders.select("order_id", "customer_id", "order_date", "status"),
        payments=payments.select("order_id", "payment_method", "amount"),
        customers=customers.select("customer_id", "first_name", "last_name"),
    )


def staging_from_dir(spark: SparkSession, source_dir: str) -> Staging:
    """The staging relations of the raw tables in ``source_dir``."""
    ex = Extracts(spark, source_dir)
    return staging(ex.orders, ex.payments, ex.customers)
