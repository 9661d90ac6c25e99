"""The deal file: headerless CSV of ``title,status,value``, ordered by order id.

Lines are formed with built-in string functions rather than a CSV writer, so the
bytes are exact: a field is quoted (inner quotes doubled) exactly when it holds a
comma, a double quote, CR or LF, or is the empty string; NULL is an empty,
unquoted field; spaces are kept. Each line ends with LF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deal import ident, whole_value, whole_value_sql
from dealflow.operators.ordering import number_rows, write_sorted


def csv_field_sql(value: str) -> str:
    """SQL for one CSV field of a string expression (characters written with ``chr``)."""
    special = " OR ".join(f"instr({value}, chr({c})) > 0" for c in (44, 34, 13, 10))
    quoted = f"concat(chr(34), replace({value}, chr(34), concat(chr(34), chr(34))), chr(34))"
    return f"CASE WHEN {value} IS NULL THEN '' WHEN {special} OR {value} = '' THEN {quoted} ELSE {value} END"


def deal_line_sql(title: str, status: str, value: str) -> str:
    """SQL for a deal file line: title, status and whole value, comma-separated."""
    return (f"concat({csv_field_sql(title)}, ',', {csv_field_sql(status)}, ',', "
            f"coalesce(CAST({value} AS STRING), ''))")


def export_lines(deal_rows: DataFrame) -> DataFrame:
    """``order_id`` and the CSV ``line`` of each deal mart row."""
    line = deal_line_sql(ident("deal_title"), ident("deal_status"), f"({whole_value_sql(ident('deal_value'))})")
    return deal_rows.select("order_id", F.expr(line).alias("line"))


def write_deal_file(deal_rows: DataFrame, path: str) -> str:
    """Write the deal file as a folder of part files that, in name order, follow
    ascending order id (NULL last); equal ids are ordered by line text."""
    lines = export_lines(deal_rows)
    sorted_lines = lines.orderBy(F.col("order_id").asc_nulls_last(), F.col("line").asc()).select("line")
    sorted_lines.write.mode("errorifexists").text(path)
    return path


def read_deal_file(spark: SparkSession, path: str) -> DataFrame:
    """The written deal file as text lines, numbered from 1 over part files in name order."""
    numbered = number_rows(spark.read.text(path), "line_no")
    return numbered.select("line_no", F.col("value").alias("line"))


def sorted_deals(deal_rows: DataFrame, path: str) -> DataFrame:
    """Deals in one global order (order id ascending, NULL last) with their positions.

    The order is made concrete by writing the sorted deals once; positions come from
    the written files.
    """
    deals = deal_rows.select("order_id", F.col("deal_title").alias("title"), F.col("deal_status").alias("status"),
                             whole_value("deal_value").alias("value"))
    order = [F.col("order_id").asc_nulls_last(), F.col("title").asc_nulls_first(),
             F.col("status").asc_nulls_first(), F.col("value").asc_nulls_first()]
    write_sorted(deals, order, path)
    numbered = number_rows(deal_rows.sparkSession.read.parquet(path))
    return numbered.select("position", "order_id", "title", "status", "value")
