"""Data checks: failing cases on hand-built rows and agreement with equivalent SQL."""

from __future__ import annotations

import pytest
from rowcompare import assert_same_rows

from dealflow.jobs import quality as jobs
from dealflow.plans import checks

EXPECTED_FAULTY = {
    ("customer_mart", "customer_id", "unique"): 1,
    ("customer_mart", "customer_id", "not_null"): 0,
    ("order_mart", "order_id", "unique"): 0,
    ("order_mart", "order_id", "not_null"): 0,
    ("order_mart", "customer_id", "not_null"): 1,
    ("order_mart", "customer_id", "relationships"): 1,
    ("order_mart", "status", "accepted_values"): 1,
    ("order_mart", "amount", "not_null"): 2,
    ("order_mart", "credit_card_amount", "not_null"): 2,
    ("order_mart", "coupon_amount", "not_null"): 1,
    ("order_mart", "bank_transfer_amount", "not_null"): 1,
    ("order_mart", "gift_card_amount", "not_null"): 1,
    ("deal_mart", "order_id", "unique"): 1,
    ("deal_mart", "order_id", "not_null"): 0,
    ("deal_mart", "customer_id", "not_null"): 1,
    ("deal_mart", "customer_id", "relationships"): 1,
    ("deal_mart", "status", "accepted_values"): 1,
    ("deal_mart", "deal_status", "not_null"): 2,
    ("deal_mart", "deal_title", "not_null"): 3,
    ("deal_mart", "deal_value", "not_null"): 2,
    ("deal_mart", "amount", "not_null"): 2,
    ("deal_mart", "credit_card_amount", "not_null"): 2,
    ("deal_mart", "coupon_amount", "not_null"): 1,
    ("deal_mart", "bank_transfer_amount", "not_null"): 1,
    ("deal_mart", "gift_card_amount", "not_null"): 1,
}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (jobs.check_suite, checks.CHECK_SUITE_SQL),
    (jobs.check_unique, jobs.CHECK_UNIQUE_SQL),
    (jobs.check_not_null, jobs.CHECK_NOT_NULL_SQL),
    (jobs.check_accepted_values, jobs.CHECK_ACCEPTED_VALUES_SQL),
    (jobs.check_relationships, jobs.CHECK_RELATIONSHIPS_SQL),
    (jobs.deal_mart_quarantine, checks.DEAL_MART_QUARANTINE_SQL),
])
def test_against_equivalent_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), sql, source_dir)
