"""Publishing to the CRM with scripted transports, and the daily job's gate."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from dealflow.plans.daily_run import run_daily
from dealflow.plans.publish_once import publish_once
from dealflow.sinks import crm


class ScriptedCrm:
    """Made up for the test: replies by title and records every request in files.

    Titles map to a list of reply codes used in turn; 'boom' raises. Requests are
    recorded as JSON lines in ``record_dir`` (one file per worker process).
    """

    def __init__(self, record_dir: str, script: dict[str, list[int]]):
        self.record_dir = record_dir
        self.script = script

    def open(self):
        return None

    def create_deal(self, session, payload, token):
        body = json.loads(payload)
        title = body["title"]
        path = os.path.join(self.record_dir, f"calls-{os.getpid()}-{uuid.uuid4().hex}.jsonl")
        seen = sum(1 for f in glob.glob(os.path.join(self.record_dir, "*.jsonl"))
                   if json.load(open(f))["title"] == title)
        with open(path, "w") as fh:
            json.dump({"title": title, "token": token}, fh)
        if title == "boom":
            raise ConnectionError("made-up failure")
        codes = self.script.get(title, [200])
        code = codes[min(seen, len(codes) - 1)]
        return code, json.dumps({"success": code == 200, "data": {"id": 1}})


class Tokens:
    """Made up for the test: two fake bearer tokens, the second after a refresh."""

    def token(self, refresh: bool = False) -> str:
        return "secret-2" if refresh else "secret-1"


def _calls(record_dir):
    return [json.load(open(f)) for f in glob.glob(os.path.join(record_dir, "*.jsonl"))]


@pytest.fixture
def deals(spark):
    rows = [(1, "ok", "won", 25), (2, "expired", "open", 15), (3, "expired-twice", "open", 14),
            (4, "rejected", "open", 0), (5, "created", "won", 7), (6, "boom", "won", 3), (None, "untraced", None, None)]
    return spark.createDataFrame(rows, "order_id bigint, title string, status string, value int")


def test_publish_codes_and_resend(spark, deals, tmp_out):
    record = os.path.join(tmp_out, "calls")
    os.makedirs(record)
    script = {"expired": [401, 200], "expired-twice": [401, 401, 401], "rejected": [400], "created": [201]}
    log = crm.publish(deals, ScriptedCrm(record, script), Tokens(), os.path.join(tmp_out, "log"), parallelism=3)
    got = {r.title: (r.http_code, r.outcome) for r in crm.outcomes(log).collect()}
    assert got == {"ok": (200, "loaded"), "expired": (200, "loaded"), "expired-twice": (401, "failed"),
                   "rejected": (400, "failed"), "created": (201, "failed"), "boom": (None, "failed"),
                   "untraced": (200, "loaded")}
    calls = _calls(record)
    per_title = {t: sum(1 for c in calls if c["title"] == t) for t in got}
    assert per_title == {"ok": 1, "expired": 2, "expired-twice": 2, "rejected": 1, "created": 1, "boom": 1,
                         "untraced": 1}
    assert {c["token"] for c in calls if c["title"] == "ok"} <= {"secret-1", "secret-2"}
    # Reading the stored log again sends nothing.
    assert log.count() == 9 and len(_calls(record)) == len(calls)
    flat = " ".join(str(v) for r in log.collect() for v in r)
    assert "secret" not in flat


def test_no_refresh_sends_once(spark, deals, tmp_out):
    record = os.path.join(tmp_out, "calls")
    os.makedirs(record)
    log = crm.publish(deals.where("title = 'expired'"), ScriptedCrm(record, {"expired": [401, 200]}), Tokens(),
                      os.path.join(tmp_out, "log"), auto_refresh=False)
    assert [(r.http_code, r.outcome) for r in crm.outcomes(log).collect()] == [(401, "failed")]
    assert len(_calls(record)) == 1


def test_http_transport_reports_no_reply_without_a_server():
    # Nothing listens on this made-up local port; the row fails instead of the task.
    transport = crm.HttpTransport("http://127.0.0.1:9/api/v1", timeout=0.5)
    session = transport.open()
    code, body = transport.create_deal(session, '{"title":"a","status":"won","value":1}', "t")
    assert code is None and body.startswith("no reply")


def test_retry_rounds_stop_when_a_round_loads_nothing(spark, tmp_out):
    # Made-up send log: order 1 failed once and will load on resend; order 2 is
    # always rejected; order 3 already loaded and must never be resent.
    t = dt.datetime
    log = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), 1, 1, t(2024, 1, 1, 1), '{"title":"flaky","status":"won","value":5}', 500, "x"),
        (2, dt.date(2024, 1, 1), 2, 1, t(2024, 1, 1, 2), '{"title":"never","status":"won","value":7}', 400, "x"),
        (3, dt.date(2024, 1, 1), 3, 1, t(2024, 1, 1, 3), '{"title":"done","status":"won","value":9}', 200, "x"),
        (4, dt.date(2024, 1, 2), 2, 1, t(2024, 1, 2, 2), '{"title":"never","status":"won","value":7}', None, None),
    ], "send_id bigint, run_date date, order_id bigint, attempt int, sent_at timestamp, payload string, "
       "http_code int, response string")
    record = os.path.join(tmp_out, "calls")
    os.makedirs(record)
    out = crm.retry_rounds(log, ScriptedCrm(record, {"flaky": [200], "never": [400]}), Tokens(),
                           os.path.join(tmp_out, "rounds"), max_rounds=5)
    got = sorted((r.round, r.order_id, r.outcome) for r in out.collect())
    assert got == [(1, 1, "loaded"), (1, 2, "failed"), (2, 2, "failed")]
    assert "done" not in {c["title"] for c in _calls(record)}


class RememberingCrm:
    """Made up for the test: keeps created deals as files and ends the worker process once, after some creates."""

    def __init__(self, folder: str, dies_after: int):
        self.folder = folder
        self.dies_after = dies_after

    def open(self):
        return None

    def deals(self):
        return [json.load(open(f)) for f in sorted(glob.glob(os.path.join(self.folder, "*.json")))]

    def create_deal(self, session, payload, token):
        now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.json"), "w") as fh:
            json.dump(json.loads(payload) | {"add_time": now}, fh)
        died = os.path.join(self.folder, "died")
        if len(self.deals()) >= self.dies_after and not os.path.exists(died):
            open(died, "w").close()
            os._exit(1)
        return 200, "{}"

    def list_deals(self, session, start, limit, token):
        deals = [d | {"id": i} for i, d in enumerate(self.deals())]
        return 200, json.dumps({"success": True, "data": deals[start:start + limit], "additional_data": {
            "pagination": {"start": start, "limit": limit, "more_items_in_collection": start + limit < len(deals)}}})


def test_a_worker_lost_midway_creates_no_deal_twice(spark, tmp_out):
    # Orders 0 to 3 have equal deals, so they can only be counted.
    rows = [(i, "same" if i < 4 else f"deal {i}", "won", 5) for i in range(12)] + [(12, None, None, None)]
    deals = spark.createDataFrame(rows, "order_id bigint, title string, status string, value int")
    remote = RememberingCrm(os.path.join(tmp_out, "crm"), dies_after=7)
    os.makedirs(remote.folder)
    for _ in range(2):
        out = publish_once(deals, remote, Tokens(), os.path.join(tmp_out, "run"), parallelism=2, slice_deals=5)
        assert sorted((r.order_id, r.outcome) for r in out.collect()) == [(i, "loaded") for i in range(13)]
        assert sorted(str(d.get("title")) for d in remote.deals()) == sorted(str(r[1]) for r in rows)
    assert os.path.exists(os.path.join(remote.folder, "died"))


def test_an_interrupted_slice_is_not_resent_blindly(spark, deals, tmp_out):
    record = os.path.join(tmp_out, "calls")
    os.makedirs(record)
    os.makedirs(os.path.join(tmp_out, "run/slices/slice-000000/attempt-0001/requests"))
    with pytest.raises(RuntimeError, match="can't list deals"):
        publish_once(deals, ScriptedCrm(record, {}), Tokens(), os.path.join(tmp_out, "run"))
    assert _calls(record) == []


def test_each_day_has_its_own_marts_and_file(spark, fixture_rows, tmp_out):
    record = os.path.join(tmp_out, "calls")
    os.makedirs(record)
    c, o, p = [d.where("set = 'clean'").drop("set") for d in fixture_rows]
    changed = p.withColumn("amount", F.expr("cast(amount + 100 as decimal(18,2))"))
    run = lambda day, payments: spark.read.text(run_daily(
        spark, o, payments, c, os.path.join(tmp_out, day), ScriptedCrm(record, {}), Tokens()).deal_file).collect()
    first = run("monday", p)
    assert run("monday", changed) == first and len(_calls(record)) == 5
    assert run("tuesday", changed) != first and len(_calls(record)) == 10


def test_http_listing_request():
    class Connection:
        """Made up for the test: notes the request and replies with an empty page."""

        status = 200

        def request(self, method, path, body=None, headers=None):
            self.sent = method, path, body, headers

        def getresponse(self):
            return self

        def read(self):
            return b'{"data":null}'

    session = {"conn": Connection()}
    reply = crm.HttpTransport("https://crm.invalid/api/").list_deals(session, 200, 100, "t")
    assert reply == (200, '{"data":null}')
    assert session["conn"].sent == ("GET", "/api/deals?start=200&limit=100", None, {"Authorization": "Bearer t"})
