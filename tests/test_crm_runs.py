"""Runs that change the CRM: syncing, deleting surplus deals, resuming, and listing what it holds."""

import datetime as dt
import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from dealflow.operators.sends import deal_ledger
from dealflow.plans.deal_cleanup import delete_surplus
from dealflow.plans.deal_sync import ledger_after, sync_deals
from dealflow.plans.publish_missing import publish_missing, whole_log
from dealflow.sources.crm_listing import fetch_deals

DEALS = "order_id long, title string, status string, value int, reasons array<string>"


class Tokens:
    """Made up for the test."""

    def token(self, refresh=False):
        return "fresh" if refresh else "stale"


class FolderCrm:
    """Made up for the test: notes every request in a folder, puts three deals on a page, refuses titles that begin
    with "bad", and ends the worker process once, right after the request numbered ``dies_after``."""

    def __init__(self, folder, dies_after=10**9):
        self.folder, self.dies_after = folder, dies_after
        os.makedirs(folder, exist_ok=True)

    def open(self):
        return None

    def requests(self):
        return sorted((json.load(open(f)) for f in glob.glob(f"{self.folder}/*.json")), key=lambda r: r["at"])

    def held(self):
        deals = {}
        for r in self.requests():
            if r["kind"] == "delete":
                deals.pop(r["id"], None)
            else:
                deals[r["id"]] = r["deal"]
        return deals

    def _note(self, kind, remote_id, payload, token):
        if token == "stale":
            return 401, "{}"
        deal = json.loads(payload) if payload else None
        if deal and str(deal["title"]).startswith("bad"):
            return 400, "{}"
        name = f"{self.folder}/{uuid.uuid4().hex}"
        with open(name, "w") as out:
            json.dump({"kind": kind, "id": remote_id, "deal": deal, "at": dt.datetime.now().timestamp()}, out)
        os.rename(name, f"{name}.json")
        if len(self.requests()) >= self.dies_after and not os.path.exists(f"{self.folder}/died"):
            open(f"{self.folder}/died", "w").close()
            os._exit(1)
        return 200, json.dumps({"data": {"id": remote_id}})

    def create_deal(self, session, payload, token):
        return self._note("create", uuid.uuid4().int >> 80, payload, token)

    def update_deal(self, session, remote_id, payload, token):
        return self._note("update", remote_id, payload, token)

    def delete_deal(self, session, remote_id, token):
        return self._note("delete", remote_id, None, token)

    def list_deals(self, session, start, limit, token):
        held, limit = sorted(self.held().items()), min(limit, 3)
        more = start + limit < len(held)
        pagination = {"more_items_in_collection": more, "next_start": start + limit if more else None}
        return 200, json.dumps({"data": [{"id": i} | d for i, d in held[start:start + limit]], "additional_data": {"pagination": pagination}})


@pytest.mark.parametrize("dies_after", [4, 13, 10**9])
def test_sync_sends_each_change_once(spark, tmp_out, dies_after):
    remote = FolderCrm(f"{tmp_out}/crm", dies_after)
    rows = [(i, f"new {i % 3}", "open", 7, []) for i in range(9)] + [(i, f"changed {i}", "won", 8, []) for i in range(20, 26)]
    rows += [(30, "same", None, 1, []), (31, "bad new", "open", 3, []), (32, "broken", None, None, ["deal_value:not_null"]),
             (33, "no id known", "won", 4, []), (None, "lost", "won", 4, ["order_id:not_null"])]
    deals = spark.createDataFrame(rows, DEALS)
    ledger = spark.createDataFrame([(i, "old", "open", 8, 1000 + i) for i in range(20, 26)] + [(30, "same", None, 1, 1030), (33, "old", "won", 4, None)],
                                   "order_id long, title string, status string, value int, remote_id long")
    expected = sorted([(i, "create", "loaded") for i in range(9)] + [(i, "update", "loaded") for i in range(20, 26)]
                      + [(30, "skip", None), (31, "create", "failed"), (32, "hold", None), (33, "update", "failed"), (None, "hold", None)], key=str)
    for _ in range(2):
        out = sync_deals(deals, ledger, remote, Tokens(), f"{tmp_out}/monday", parallelism=2)
        assert sorted(((r.order_id, r.action, r.outcome) for r in out.collect()), key=str) == expected
        assert sorted((r["kind"], r["deal"]["title"]) for r in remote.requests()) == sorted(
            [("create", f"new {i % 3}") for i in range(9)] + [("update", f"changed {i}") for i in range(20, 26)])
    assert os.path.exists(f"{remote.folder}/died") == (dies_after < 100)
    after = ledger_after(ledger, out)
    created = {r.remote_id for r in after.where("order_id < 9").collect()}
    assert created == {r["id"] for r in remote.requests() if r["kind"] == "create"}
    sent = len(remote.requests())
    tuesday = sync_deals(deals, after, remote, Tokens(), f"{tmp_out}/tuesday", parallelism=2)
    assert sorted(r.order_id for r in tuesday.where("action in ('create', 'update')").collect()) == [31, 33]
    assert len(remote.requests()) == sent
    held = spark.read.parquet(f"{tmp_out}/monday/quarantine/*").collect()
    assert sorted(r.reasons[0] for r in held) == ["deal_value:not_null", "order_id:not_null"]


@pytest.fixture
def sends(spark):
    # Made-up log: order 1 was created three times; order 2 shares a deal with it; order 3's latest create has no id.
    def send(i, order, remote, code=200):
        return i, dt.date(2024, 1, i), order, 1, dt.datetime(2024, 1, i), "{}", code, json.dumps({"data": {"id": remote}}) if remote else "?"

    rows = [send(1, 1, 11), send(2, 1, 12), send(3, 1, 13), send(4, 2, 12), send(5, 3, 14), send(6, 3, None), send(7, 4, 15, 500), send(8, None, 16),
            send(9, 5, 17), send(10, 5, 18)]
    return spark.createDataFrame(rows, "send_id long, run_date date, order_id long, attempt int, sent_at timestamp, payload string, http_code int, response string")


def test_surplus_deals_are_deleted_and_only_failures_repeated(spark, tmp_out, sends):
    class Flaky(FolderCrm):
        """Made up for the test: the first deletion of deal 17 fails."""

        def delete_deal(self, session, remote_id, token):
            if remote_id == 17 and token == "fresh" and not os.path.exists(f"{self.folder}/failed"):
                open(f"{self.folder}/failed", "w").close()
                return 500, "{}"
            return super().delete_deal(session, remote_id, token)

    remote = Flaky(f"{tmp_out}/crm")
    first = delete_surplus(sends, remote, Tokens(), f"{tmp_out}/cleanup")
    assert sorted(map(tuple, first.collect())) == [(11, 1, 200, "deleted"), (17, 5, 500, "failed")]
    second = delete_surplus(sends, remote, Tokens(), f"{tmp_out}/cleanup")
    assert sorted(map(tuple, second.collect())) == [(11, 1, 200, "deleted"), (17, 5, 200, "deleted")]
    assert sorted(r["id"] for r in remote.requests()) == [11, 17]
    assert not {11, 17} & {r.remote_id for r in deal_ledger(sends).collect()}


def test_missing_deals_are_sent_by_one_run_or_the_next(spark, tmp_out, sends):
    remote = FolderCrm(f"{tmp_out}/crm", dies_after=2)
    deals = spark.createDataFrame([(1, "a", "won", 1), (4, "b", "won", 1), (6, "c", None, None), (7, "bad", "won", 1), (None, "d", "won", 1)],
                                  "order_id long, title string, status string, value int")
    for _ in range(2):
        sent = publish_missing(deals, sends, remote, Tokens(), f"{tmp_out}/publish", "monday", parallelism=1)
        assert sorted((r.order_id, r.outcome) for r in sent.collect()) == [(4, "loaded"), (6, "loaded"), (7, "failed")]
    sent = publish_missing(deals, sends, remote, Tokens(), f"{tmp_out}/publish", "tuesday")
    assert [r.order_id for r in sent.collect()] == [7]
    assert [r["deal"]["title"] for r in remote.requests()] == ["b", "c"]
    log = whole_log(sends, f"{tmp_out}/publish")
    assert log.count() == sends.count() + 4 and {r.order_id for r in deal_ledger(log).collect()} == {1, 2, 3, 4, 5, 6}


@pytest.mark.parametrize("limit", [1, 2, 3, 100])
def test_deals_are_listed_whole_at_any_page_size(spark, tmp_out, limit):
    remote = FolderCrm(f"{tmp_out}/crm")
    for i in range(11):
        remote.create_deal(None, json.dumps({"title": f'é "{i}"\n', "status": None, "value": i / 4}), "fresh")
    found = fetch_deals(spark, remote, Tokens(), f"{tmp_out}/pages", limit=limit, wave=3)
    assert sorted((r.title, str(r.value)) for r in found.where(F.col("status").isNull()).collect()) == sorted((f'é "{i}"\n', f"{i / 4:.2f}") for i in range(11))


def test_an_unreadable_page_fails_the_listing(spark, tmp_out):
    class Torn(FolderCrm):
        """Made up for the test: the second page is cut off."""

        def list_deals(self, session, start, limit, token):
            code, body = super().list_deals(session, start, limit, token)
            return code, body[:-1] if start == 3 else body

    remote = Torn(f"{tmp_out}/crm")
    for i in range(8):
        remote.create_deal(None, '{"title":"a","status":"won","value":1}', "fresh")
    with pytest.raises(RuntimeError, match="page at 3"):
        fetch_deals(spark, remote, Tokens(), f"{tmp_out}/pages")
