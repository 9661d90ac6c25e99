"""Column rules on hand-built values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealflow.functions.calendar import hours_between, utc_day, utc_month, utc_timestamp_text
from dealflow.functions.deal import deal_status, deal_title, load_outcome, whole_value


def test_whole_value_rounds_half_away_from_zero(spark):
    values = ["24.50", "14.49", "-2.50", "2.49", "0.00", "-0.50", "2147483647.49", "-2147483648.49", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "v decimal(18,2)")
    by_name = [r[0] for r in df.select(whole_value("v")).collect()]
    by_column = [r[0] for r in df.select(whole_value(F.col("v"))).collect()]
    expected = [25, 14, -3, 2, 0, -1, 2147483647, -2147483648, None]
    assert by_name == expected and by_column == expected


@pytest.mark.parametrize("value", ["2147483647.50", "-2147483648.50", "9999999999.00"])
def test_whole_value_out_of_range_fails(spark, value):
    df = spark.createDataFrame([(Decimal(value),)], "v decimal(18,2)")
    with pytest.raises(Exception, match="32-bit"):
        df.select(whole_value("v")).collect()


def test_deal_status_is_exact(spark):
    statuses = ["placed", "shipped", "return_pending", "returned", "completed", "Completed", "shipped ",
                "cancelled", None]
    df = spark.createDataFrame([(s,) for s in statuses], "s string")
    expected = ["open", "open", "open", "deleted", "won", None, None, None, None]
    assert [r[0] for r in df.select(deal_status("s")).collect()] == expected
    assert [r[0] for r in df.select(deal_status(F.col("s"))).collect()] == expected


def test_deal_title_keeps_names_and_propagates_null(spark):
    rows = [("Ada", "Stone"), (" Bo ", "reed"), ("", "Vale"), (None, "Moss"), ("Di", None)]
    df = spark.createDataFrame(rows, "first string, last string")
    assert [r[0] for r in df.select(deal_title("last", "first")).collect()] == [
        "Stone Ada", "reed  Bo ", "Vale ", None, None]


def test_load_outcome(spark):
    df = spark.createDataFrame([(200,), (201,), (401,), (None,)], "c int")
    assert [r[0] for r in df.select(load_outcome("c")).collect()] == ["loaded", "failed", "failed", "failed"]


def test_utc_calendar_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        df = spark.sql("select timestamp'2024-01-31 23:30:00 UTC' as t, timestamp'2024-01-30 21:00:00 UTC' as p")
        row = df.select(utc_day("t").alias("d"), utc_month("t").alias("m"),
                        hours_between("t", "p").alias("h"),
                        F.unix_seconds(utc_timestamp_text(F.lit("2023-01-01 18:00:00"))).alias("a"),
                        utc_timestamp_text(F.lit("not a time")).alias("bad")).first()
        assert str(row.d) == "2024-01-31" and str(row.m) == "2024-01-01" and row.h == 26.5
        assert row.a == 1672596000 and row.bad is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
