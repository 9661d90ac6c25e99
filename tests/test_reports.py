"""Reports and the deal-line parser against equivalent SQL and hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest
from rowcompare import assert_same_rows

from dealflow.jobs import files as file_jobs
from dealflow.jobs import reports as jobs
from dealflow.plans import reports
from dealflow.sources import deal_files


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (jobs.deal_value_by_status_day, reports.DEAL_VALUE_BY_STATUS_DAY_SQL),
    (jobs.payment_mix_monthly, reports.PAYMENT_MIX_MONTHLY_SQL),
    (jobs.customer_deal_summary, reports.CUSTOMER_DEAL_SUMMARY_SQL),
    (jobs.top_customers_by_value, reports.TOP_CUSTOMERS_BY_VALUE_SQL),
    (jobs.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.order_status_funnel_monthly, reports.ORDER_STATUS_FUNNEL_MONTHLY_SQL),
    (jobs.refund_summary_monthly, reports.REFUND_SUMMARY_MONTHLY_SQL),
    (jobs.customer_order_sequence, reports.CUSTOMER_ORDER_SEQUENCE_SQL),
    (jobs.payments_per_order_histogram, reports.PAYMENTS_PER_ORDER_HISTOGRAM_SQL),
    (jobs.orphan_payments, reports.ORPHAN_PAYMENTS_SQL),
    (jobs.unpaid_orders, reports.UNPAID_ORDERS_SQL),
    (jobs.duplicate_rows_report, reports.DUPLICATE_ROWS_REPORT_SQL),
    (jobs.payment_method_profile, reports.PAYMENT_METHOD_PROFILE_SQL),
    (jobs.title_collisions, reports.TITLE_COLLISIONS_SQL),
    (jobs.late_arrivals_report, reports.LATE_ARRIVALS_REPORT_SQL),
    (jobs.deal_file_report, deal_files.DEAL_FILE_REPORT_SQL),
    (jobs.customer_name_quality, reports.CUSTOMER_NAME_QUALITY_SQL),
    (file_jobs.deal_csv_import, deal_files.DEAL_CSV_IMPORT_SQL),
])
def test_against_equivalent_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


LINES = [
    # (line_no, raw line, expected (title, status, value, malformed) or "blank")
    (1, "﻿Stone Ada,won,25", ("Stone Ada", "won", 25, False)),
    (2, '"Hale, Jr. Di",won,2', ("Hale, Jr. Di", "won", 2, False)),
    (3, '"q""r",won,2', ('q"r', "won", 2, False)),
    (4, "a,,", ("a", None, None, False)),
    (5, "b,won", (None, None, None, True)),
    (6, "c,won,1,x", (None, None, None, True)),
    (7, "d,won,abc", (None, None, None, True)),
    (8, "e,won,2.5", (None, None, None, True)),
    (9, "", "blank"),
    (10, "\r", "blank"),
    (11, "f,WON,-7\r", ("f", "WON", -7, False)),
    (12, " g , won , 3 ", (None, None, None, True)),
    (13, "title,status,value", (None, None, None, True)),
    (14, "h,won,2147483648", (None, None, None, True)),
    (15, 'The "Quoted" Name,open,4', ('The "Quoted" Name', "open", 4, False)),
    (16, "﻿i,won,1", ("﻿i", "won", 1, False)),
    (17, "j,won,1\r\r", (None, None, None, True)),
    (18, "x" * 20000 + ",open,5", ("x" * 20000, "open", 5, False)),
]


def test_deal_line_rules(spark):
    # Made-up lines for the test, one per parsing rule.
    rows = [(i, "f.csv", no, line, dt.datetime(2024, 1, 1)) for i, (no, line, _) in enumerate(LINES)]
    rows.append((0, "f.csv", 1, LINES[0][1], dt.datetime(2024, 1, 1)))  # a redelivered copy
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string, received_at timestamp")
    got = {r.line_id: r for r in deal_files.classify_deal_lines(df).collect()}
    assert len(got) == len(LINES)
    for i, (_, _, expected) in enumerate(LINES):
        r = got[i]
        if expected == "blank":
            assert r.blank, i
        else:
            assert not r.blank and (r.title, r.status, r.value, r.malformed) == expected, (i, r)
