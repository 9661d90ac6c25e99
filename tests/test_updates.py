"""Updating changed deals and loading deal files from a path; CRM replies and files are made up for the test."""

import json
import os

from dealflow.plans.file_load import load_deal_folder
from dealflow.plans.update_deals import publish_updates
from dealflow.sinks.crm import StaticToken
from dealflow.sources.deal_files import read_deal_files


class Crm:
    """Refuses values of 10 and records each request as a file."""

    def __init__(self, folder):
        self.folder = folder

    def open(self):
        return None

    def update_deal(self, session, remote_id, payload, token):
        value = json.loads(payload)["value"]
        with open(os.path.join(self.folder, f"{remote_id}-{value}-{len(os.listdir(self.folder))}"), "x"):
            return (400 if value == 10 else 200), "{}"

    def create_deal(self, session, payload, token):
        return self.update_deal(session, 0, payload, token)


def test_only_changed_deals_are_updated_and_only_failures_again(spark, tmp_out):
    remote = 2**53 + 1
    body = lambda value: json.dumps({"title": "a", "status": "won", "value": value})
    reply = lambda k: json.dumps({"data": {"id": k}})
    sends = spark.createDataFrame(
        [(1, 1, body(5), 200, reply(remote)), (2, 2, body(5), 200, reply(22)), (3, 3, body(5), 200, reply(23)),
         (4, 4, body(5), 200, "lost"), (5, 5, body(5), 400, "{}")],
        "send_id long, order_id long, payload string, http_code int, response string"
    ).selectExpr("*", "date'2024-01-01' run_date", "1 attempt", "timestamp'2024-01-01' sent_at")
    deals = spark.createDataFrame([(1, "a", "won", 7), (2, "a", "won", 10), (3, "a", "won", 5), (4, "a", None, 5), (5, "a", "won", 5)],
                                  "order_id long, title string, status string, value int")
    calls = os.path.join(tmp_out, "calls")
    os.mkdir(calls)
    run = lambda: {(r.order_id, r.remote_id, r.http_code, r.outcome) for r in publish_updates(
        deals, sends, Crm(calls), StaticToken("made-up"), f"{tmp_out}/run", parallelism=1, slice_deals=1).collect()}
    assert run() == {(1, remote, 200, "loaded"), (2, 22, 400, "failed"), (4, None, None, "failed")}
    assert sorted(name.rsplit("-", 1)[0] for name in os.listdir(calls)) == ["22-10", f"{remote}-7"]
    assert run() == {(2, 22, 400, "failed"), (4, None, None, "failed")}


def test_files_from_a_path(spark, tmp_out):
    os.makedirs(f"{tmp_out}/in/more")
    for name, text in {"a b.csv": '\ufeffx,won,5\r\n\n"p, q",open,10\nbad\n', "more/c.csv": "y\rz,lost,7"}.items():
        with open(f"{tmp_out}/in/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    calls = os.path.join(tmp_out, "calls")
    os.mkdir(calls)
    load = lambda: sorted((r.file_name[-5:], r.line_no, r.title, r.value, r.http_code, r.outcome) for r in load_deal_folder(
        spark, f"{tmp_out}/in", Crm(calls), StaticToken("made-up"), f"{tmp_out}/run", parallelism=1).collect())
    expected = [("b.csv", 1, "x", 5, 200, "loaded"), ("b.csv", 3, "p, q", 10, 400, "failed"),
                ("b.csv", 4, None, None, None, "malformed"), ("c.csv", 1, "y\rz", 7, 200, "loaded")]
    key = lambda r: (r[0], r[1])
    assert sorted(load(), key=key) == sorted([(n.replace("20b", "b"), *rest) for n, *rest in expected], key=key)
    assert load() and len(os.listdir(calls)) == 3
    assert read_deal_files(spark, f"{tmp_out}/in/more/c.csv").count() == 1


def test_line_numbers_of_files_read_in_many_splits(spark, tmp_out):
    spark.range(5000).selectExpr("concat(id, ',open,', id)").coalesce(1).write.text(f"{tmp_out}/long")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_deal_files(spark, f"{tmp_out}/long")
        assert lines.count() == 5000 and lines.where("line <> concat(line_no - 1, ',open,', line_no - 1)").isEmpty()
        assert lines.select("line_id").distinct().count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
