"""Send-log views, listing parsing and cursor crawling."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from rowcompare import assert_same_rows

from dealflow.functions.deal import deal_payload
from dealflow.jobs import crm as jobs


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (jobs.load_outcomes, jobs.LOAD_OUTCOMES_SQL),
    (jobs.send_run_summary, jobs.SEND_RUN_SUMMARY_SQL),
    (jobs.duplicate_remote_deals, jobs.DUPLICATE_REMOTE_DEALS_SQL),
    (jobs.deal_ledger, jobs.DEAL_LEDGER_SQL),
    (jobs.deal_ledger_diff, jobs.DEAL_LEDGER_DIFF_SQL),
    (jobs.deal_json_payload, jobs.DEAL_JSON_PAYLOAD_SQL),
    (jobs.deal_list, jobs.DEAL_LIST_SQL),
    (jobs.remote_deal_latest, jobs.REMOTE_DEAL_LATEST_SQL),
    (jobs.deal_listing_crawl, jobs.DEAL_LISTING_CRAWL_SQL),
    (jobs.deal_lookup, jobs.DEAL_LOOKUP_SQL),
    (jobs.remote_local_reconcile, jobs.REMOTE_LOCAL_RECONCILE_SQL),
])
def test_against_equivalent_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


def test_payload_round_trip(spark):
    # Made-up titles with quotes, backslashes, control characters and non-ASCII text.
    rows = [("Stone Ada", "won", 25), ('q"r\\s', None, None), ("tab\there\nnew\x01\x1f", "open", -3),
            ("Ñidariae Åatana ハルカ", "deleted", 0), (None, None, 7)]
    df = spark.createDataFrame(rows, "title string, status string, value int")
    got = [r.p for r in df.select(deal_payload("title", "status", "value").alias("p")).collect()]
    assert got[0] == '{"title":"Stone Ada","status":"won","value":25}'
    assert "\\u0001" in got[2] and "\\u001f" in got[2] and "\\t" in got[2]
    assert "ハルカ" in got[3]
    for (title, status, value), text in zip(rows, got):
        assert json.loads(text) == {"title": title, "status": status, "value": value}
        assert list(json.loads(text)) == ["title", "status", "value"]


def _page(page_id, listing_id, cursor, fetched, code, ids, more, nxt):
    body = json.dumps({"success": True, "data": [{"id": i, "title": f"t{i}", "status": "open", "value": 1.5}
                                                  for i in ids] if ids is not None else None,
                       "additional_data": {"pagination": {"start": cursor, "limit": 2,
                                                          "more_items_in_collection": more, "next_start": nxt}}})
    if code != 200:
        body = '{"success": false, "error": "rate limit"}'
    return (page_id, listing_id, cursor, dt.datetime(2024, 1, 1, 0, fetched), code, body)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_listing_quarantine(spark, request, which):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(jobs.listing_quarantine(spark, source_dir), jobs.LISTING_QUARANTINE_SQL, source_dir)


class FakeListing:
    """Made up for the test: a CRM listing of ``total`` deals served by offset.

    The page at offset 40 answers 429 once before succeeding, so retries are used.
    """

    def __init__(self, total: int, flaky_dir: str):
        self.total = total
        self.flaky_dir = flaky_dir

    def open(self):
        return None

    def list_deals(self, session, start, limit, token):
        import os as _os

        marker = _os.path.join(self.flaky_dir, f"seen-{start}")
        if start == 40 and not _os.path.exists(marker):
            open(marker, "w").close()
            return 429, '{"success": false, "error": "rate limit"}'
        ids = list(range(start, min(start + limit, self.total)))
        more = start + limit < self.total
        body = {"success": True,
                "data": [{"id": 6_000_000_000_000 + i, "title": f"t{i}", "status": "open", "value": i,
                          "currency": "AUD", "add_time": "2024-01-01 00:00:00"} for i in ids] or None,
                "additional_data": {"pagination": {"start": start, "limit": limit,
                                                   "more_items_in_collection": more,
                                                   "next_start": start + limit if more else None}}}
        return 200, json.dumps(body)


class FakeTokens:
    """Made up for the test."""

    def token(self, refresh=False):
        return "listing-token"
