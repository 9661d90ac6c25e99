"""Deal file and stored-table jobs, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.plans import marts
from dealflow.plans.file_load import import_and_quarantine
from dealflow.sinks.deal_file import read_deal_file, sorted_deals, write_deal_file
from dealflow.sinks.tables import HistoryTable, fresh_dir, materialize, work_dir
from dealflow.sources.deal_files import CLASSIFIED_DEAL_LINES_SQL, classify_deal_lines
from dealflow.sources.extracts import Extracts, staging_from_dir
from dealflow.sources.warehouse import round_trip


def _deal_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staging_from_dir(spark, source_dir)
    return marts.deal_mart(stg.orders, stg.payments, stg.customers)


def deal_csv_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every received deal line; malformed lines keep NULL fields and a flag.

    The parsed lines and a quarantine of the malformed ones with their raw text are
    stored; the stored parse is returned.
    """
    imported = import_and_quarantine(Extracts(spark, source_dir).deal_lines, fresh_dir(spark, "deal_csv_import"))
    return imported.parsed.select("line_id", "file_name", "line_no", "title", "status", "value", "malformed")


def deal_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the deal file and return it read back as numbered lines."""
    path = f"{fresh_dir(spark, 'deal_csv_export')}/deals.csv"
    write_deal_file(_deal_mart(spark, source_dir), path)
    return read_deal_file(spark, path)


def deal_export_sorted(spark: SparkSession, source_dir: str) -> DataFrame:
    """All deals in one global order by order id (NULL last), numbered from 1."""
    return sorted_deals(_deal_mart(spark, source_dir), f"{fresh_dir(spark, 'deal_export_sorted')}/sorted")


def model_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the deal mart as the new complete copy of its table and read it back."""
    return materialize(_deal_mart(spark, source_dir), work_dir(spark, "deal_mart", source_dir))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer version with its validity span, merged into a stored history."""
    customers = Extracts(spark, source_dir).customers.drop("signup_date")
    table = HistoryTable(spark, work_dir(spark, "customer_history", source_dir), "customer_id", "updated_at")
    return table.merge(customers).select("customer_id", "first_name", "last_name", "email",
                                         "valid_from", "valid_to", "is_current")


# Equivalent SQL (DuckDB).


def _csv_field_sql(c: str) -> str:
    return (f"case when {c} is null then '' "
            f"when contains({c}, ',') or contains({c}, '\"') or contains({c}, chr(13)) or contains({c}, chr(10)) "
            f"or {c} = '' then '\"' || replace({c}, '\"', '\"\"') || '\"' else {c} end")


DEAL_CSV_EXPORT_SQL = f"""
with d as (select order_id, deal_title, deal_status, cast(round(deal_value, 0) as integer) as value
           from ({marts.DEAL_MART_SQL})),
l as (select order_id, {_csv_field_sql('deal_title')} || ',' || {_csv_field_sql('deal_status')} || ','
             || coalesce(cast(value as varchar), '') as line from d)
select row_number() over (order by order_id asc nulls last, line asc) as line_no, line from l
"""

DEAL_EXPORT_SORTED_SQL = f"""
with d as (select order_id, deal_title as title, deal_status as status,
                  cast(round(deal_value, 0) as integer) as value from ({marts.DEAL_MART_SQL}))
select row_number() over (order by order_id asc nulls last, title asc nulls first, status asc nulls first,
                                   value asc nulls first) as position,
       order_id, title, status, value
from d
"""

MODEL_MATERIALIZE_SQL = marts.DEAL_MART_SQL

CUSTOMER_HISTORY_SQL = """
with v as (select distinct on (customer_id, updated_at) customer_id, first_name, last_name, email, updated_at
           from shop_customers)
select customer_id, first_name, last_name, email, updated_at as valid_from,
       lead(updated_at) over (partition by customer_id order by updated_at) as valid_to,
       lead(updated_at) over (partition by customer_id order by updated_at) is null as is_current
from v
"""


def deal_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed received deal lines with their raw text, for correction and resend."""
    parsed = classify_deal_lines(Extracts(spark, source_dir).deal_lines)
    return parsed.where("malformed").select("line_id", "file_name", "line_no", "line", "received_at")


def _deal_line_quarantine_sql() -> str:
    return f"""
select c.line_id, c.file_name, c.line_no, l.line, c.received_at
from ({CLASSIFIED_DEAL_LINES_SQL}) c
join (select distinct on (line_id) line_id, line from deal_lines) l on c.line_id = l.line_id
where c.malformed
"""


DEAL_LINE_QUARANTINE_SQL = _deal_line_quarantine_sql()


def warehouse_scan(spark: SparkSession, source_dir: str, url: str, table: str = "deal_mart",
                   partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Store the deal mart in a SQL database over JDBC and read it back in parallel key stripes.

    Needs a database reachable at ``url`` (and its JDBC driver on the classpath).
    """
    return round_trip(_deal_mart(spark, source_dir), url, table, "order_id", partitions, properties)
