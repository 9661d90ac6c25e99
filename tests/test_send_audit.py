"""Sends checked against what was known when they were made."""

import datetime as dt
from decimal import Decimal

import pytest
from rowcompare import assert_same_rows

from dealflow.jobs.crm import deal_send_audit
from dealflow.plans.send_audit import DEAL_SEND_AUDIT_SQL


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_joining_every_send(spark, request, which):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(deal_send_audit(spark, source_dir), DEAL_SEND_AUDIT_SQL, source_dir)
