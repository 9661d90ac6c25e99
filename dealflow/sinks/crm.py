"""Creating deals in the CRM from Spark executors.

Each partition opens one transport session and sends its rows' create requests
one by one; the partition count bounds the number of concurrent connections.
Requests run inside ``mapInPandas``, so rows reach Python as Arrow batches and
only the HTTP call itself is per-row Python.

Side effects and laziness: every action on a sending DataFrame would send again,
so :func:`publish` writes the request log exactly once and returns a read of it.
A task retried after a lost executor can still resend the rows of that task,
so delivery is at least once; :func:`publish_pending` skips orders whose create
already succeeded. ``dealflow.plans.publish_once`` creates every deal exactly once.

Tokens come from a caller-supplied provider on the executors and never appear in
a column, an option or a log line.
"""

from __future__ import annotations

import http.client
import sys
import sysconfig
import urllib.parse
from collections.abc import Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.deal import deal_payload, load_outcome
from dealflow.operators.sends import PAYLOAD_SCHEMA, done_orders
from dealflow.operators.versions import latest_by_key
from dealflow.sinks.tables import FileListing

REQUEST_LOG_SCHEMA = ("_key string, _target string, _seq long, title string, status string, value int, payload string, "
                      "attempt int, final boolean, http_code int, response string")


class TokenProvider(Protocol):
    """Supplies bearer tokens; ``refresh=True`` asks for a new one after a 401."""

    def token(self, refresh: bool = False) -> str: ...


class Transport(Protocol):
    """Sends one create request; returns ``(http_code, body)``, ``http_code`` None when no reply came."""

    def open(self) -> Any: ...

    def create_deal(self, session: Any, payload: str, token: str) -> tuple[int | None, str | None]: ...


class StaticToken:
    """A fixed token, for services without refresh."""

    def __init__(self, value: str):
        self._value = value

    def token(self, refresh: bool = False) -> str:
        return self._value

    def __repr__(self) -> str:
        return "StaticToken(***)"


class HttpTransport:
    """Create requests as ``POST {base_url}/deals`` with a JSON body and a bearer token.

    Each partition keeps one keep-alive connection (``open``); a connection error
    is that row's outcome (no reply) and the next request reconnects.
    """

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def _connect(self) -> http.client.HTTPConnection:
        url = urllib.parse.urlsplit(self.base_url)
        cls = http.client.HTTPSConnection if url.scheme == "https" else http.client.HTTPConnection
        return cls(url.netloc, timeout=self.timeout)

    def open(self) -> dict:
        return {"conn": self._connect()}

    def create_deal(self, session: dict, payload: str, token: str) -> tuple[int | None, str | None]:
        return self._request(session, "POST", "/deals", token, payload.encode("utf-8"))

    def update_deal(self, session: dict, remote_id: int, payload: str, token: str) -> tuple[int | None, str | None]:
        """Replace the fields of a deal: ``PUT {base_url}/deals/{remote_id}``."""
        return self._request(session, "PUT", f"/deals/{remote_id}", token, payload.encode("utf-8"))

    def delete_deal(self, session: dict, remote_id: int, token: str) -> tuple[int | None, str | None]:
        """Delete a deal: ``DELETE {base_url}/deals/{remote_id}``."""
        return self._request(session, "DELETE", f"/deals/{remote_id}", token)

    def list_deals(self, session: dict, start: int, limit: int, token: str) -> tuple[int | None, str | None]:
        """One page of the deal listing: ``GET {base_url}/deals?start=..&limit=..``."""
        return self._request(session, "GET", f"/deals?start={start}&limit={limit}", token)

    def _request(self, session: dict, method: str, target: str, token: str,
                 body: bytes | None = None) -> tuple[int | None, str | None]:
        path = urllib.parse.urlsplit(self.base_url).path.rstrip("/") + target
        headers = {"Authorization": f"Bearer {token}"} | ({"Content-Type": "application/json"} if body else {})
        try:
            session["conn"].request(method, path, body=body, headers=headers)
            resp = session["conn"].getresponse()
            return resp.status, resp.read().decode("utf-8", "replace")
        except (http.client.HTTPException, OSError) as err:
            session["conn"].close()
            session["conn"] = self._connect()
            return None, f"no reply: {type(err).__name__}"


def _send_batches(batches: Iterator[pd.DataFrame], transport: Transport, tokens: TokenProvider,
                  auto_refresh: bool, may_resend: bool, request: str) -> Iterator[pd.DataFrame]:
    if not may_resend and TaskContext.get().attemptNumber() > 0:
        raise RuntimeError("an earlier attempt of this task may have sent some of its deals")
    session = transport.open()
    token = tokens.token(False)
    carried = ["_key", "_target", "_seq", "title", "status", "value", "payload"]
    for pdf in batches:
        out = []
        for base in zip(*(pdf[c] for c in carried)):
            target, payload = None if request == "create" else int(base[1]), base[-1]
            code, body = _safe_send(transport, session, request, payload, token, target)
            attempt = 1
            if code == 401 and auto_refresh:
                out.append(base + (attempt, False, code, body))
                attempt = 2
                try:
                    token = tokens.token(True)
                    code, body = _safe_send(transport, session, request, payload, token, target)
                except Exception as err:  # a failed refresh fails this row, not the task
                    code, body = None, f"token refresh failed: {type(err).__name__}"
            out.append(base + (attempt, True, code, body))
        frame = pd.DataFrame(out, columns=carried + ["attempt", "final", "http_code", "response"])
        for col, dtype in (("value", "Int32"), ("http_code", "Int32")):
            frame[col] = frame[col].astype(dtype)
        yield frame


def _safe_send(transport: Transport, session: Any, request: str, payload: str, token: str,
               target: int | None) -> tuple[int | None, str | None]:
    """Create a deal, or update or delete the deal ``target``; a failing request becomes a failed row, never a failed task."""
    try:
        if request == "create":
            code, body = transport.create_deal(session, payload, token)
        elif request == "delete":
            code, body = transport.delete_deal(session, target, token)
        else:
            code, body = transport.update_deal(session, target, payload, token)
        return (int(code) if code is not None else None), body
    except Exception as err:  # a transport error is this row's outcome
        return None, f"no reply: {type(err).__name__}"


def ship_by_value(*objects: Any) -> None:
    """Send the code of this package, and of the given objects' modules, to executors by value.

    Executors then need no copy of the package on their path. Modules installed as
    site packages keep being imported by name.
    """
    import dealflow

    cloudpickle.register_pickle_by_value(dealflow)
    site = sysconfig.get_paths()["purelib"]
    for obj in objects:
        module = sys.modules.get(type(obj).__module__)
        path = getattr(module, "__file__", None) or ""
        if module is not None and module.__name__ != "builtins" and not path.startswith(site):
            cloudpickle.register_pickle_by_value(module)


def publish(deals: DataFrame, transport: Transport, tokens: TokenProvider, out_path: str,
            key: str = "order_id", parallelism: int | None = None, auto_refresh: bool = True,
            run_date: str | None = None, may_resend: bool = True, target: str | None = None,
            delete: bool = False) -> DataFrame:
    """Send one create request per deal row and store the request log once.

    ``deals`` has ``key, title, status, value``. Returns the stored request log read
    back: one row per request (a 401 followed by a resend gives two), with
    ``final`` marking the request that decides the deal's outcome. Without
    ``may_resend``, a task that Spark retries fails instead of sending its rows again.
    With ``target``, a column of remote deal ids, the requests update those deals instead,
    or, with ``delete``, delete them.
    """
    spark = deals.sparkSession
    # Ids travel as text: beside a NULL, pandas would turn whole numbers into floats.
    rows = deals.select(F.col(key).cast("string").alias("_key"),
                        (F.col(target) if target else F.lit(None)).cast("string").alias("_target"), F.monotonically_increasing_id().alias("_seq"),
                        "title", "status", F.col("value").cast("int").alias("value"),
                        deal_payload("title", "status", "value").alias("payload"))
    if parallelism:
        rows = rows.repartition(parallelism)
    ship_by_value(transport, tokens)
    request = "create" if target is None else "delete" if delete else "update"
    sent = rows.mapInPandas(lambda it: _send_batches(it, transport, tokens, auto_refresh, may_resend, request), REQUEST_LOG_SCHEMA)
    stamped = sent.select(
        F.xxhash64(F.lit(out_path), "_seq", "attempt").alias("send_id"),
        F.lit(run_date).cast("date").alias("run_date") if run_date else F.current_date().alias("run_date"),
        F.col("_key").cast("long").alias(key), "attempt", F.current_timestamp().alias("sent_at"), "payload", "http_code",
        "response", "final", "title", "status", "value",
        *([F.col("_target").cast("long").alias(target)] if target else []))
    stamped.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def outcomes(request_log: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per deal: its final request's code and ``loaded`` or ``failed``."""
    return with_outcome(request_log.where("final").select(key, "title", "status", "value", "http_code"))


def with_outcome(replies: DataFrame) -> DataFrame:
    """``replies`` with ``outcome``: ``loaded`` or ``failed`` by ``http_code``."""
    return replies.withColumn("outcome", load_outcome("http_code"))


def as_send_log(request_log: DataFrame) -> DataFrame:
    """The request log in the send-log layout, for appending to it."""
    return request_log.select("send_id", "run_date", "order_id", "attempt", "sent_at", "payload", "http_code",
                              "response")


def publish_pending(deals: DataFrame, send_log: DataFrame, transport: Transport, tokens: TokenProvider,
                    out_path: str, parallelism: int | None = None, run_date: str | None = None) -> DataFrame:
    """Send only deals whose order has no successful create in ``send_log``.

    Deals with a NULL order id cannot be traced and are not sent. Returns the new
    request log (to be appended to the send log).
    """
    pending = (deals.where(F.col("order_id").isNotNull())
               .join(done_orders(send_log), "order_id", "left_anti"))
    return publish(pending, transport, tokens, out_path, parallelism=parallelism, run_date=run_date)


def failed_creates(send_log: DataFrame) -> DataFrame:
    """Per order with no successful create: its latest request, as a deal to resend."""
    traced = send_log.where(F.col("order_id").isNotNull())
    pending = traced.join(done_orders(send_log), "order_id", "left_anti")
    latest = latest_by_key(pending.select("order_id", "payload", "sent_at", "send_id"), "order_id",
                           ["sent_at", "send_id"])
    body = F.from_json("payload", PAYLOAD_SCHEMA)
    return latest.select("order_id", body["title"].alias("title"), body["status"].alias("status"),
                         body["value"].try_cast("int").alias("value"))


def retry_rounds(send_log: DataFrame, transport: Transport, tokens: TokenProvider, root: str,
                 max_rounds: int = 3, parallelism: int | None = None, run_date: str | None = None) -> DataFrame:
    """Resend failed creates in rounds until a round loads nothing new or ``max_rounds`` is reached.

    Each round resends the latest request of every order that still has no
    successful create, writes its request log to its own folder, and feeds it back
    into the log for the next round. Returns one row per deal resent per round.
    """
    spark = send_log.sparkSession
    log = send_log.select("order_id", "payload", "http_code", "sent_at", "send_id")
    rounds = []
    for number in range(1, max_rounds + 1):
        todo = failed_creates(log)
        if todo.isEmpty():
            break
        requests = publish(todo, transport, tokens, f"{root}/round-{number:02d}", parallelism=parallelism,
                           run_date=run_date)
        rounds.append(outcomes(requests).withColumn("round", F.lit(number)))
        log = log.unionByName(requests.select("order_id", "payload", "http_code", "sent_at", "send_id"))
        if requests.where(F.col("final") & (F.col("http_code") == 200)).isEmpty():
            break
    if not rounds:
        return spark.createDataFrame([], "round int, order_id long, title string, status string, value int, "
                                         "http_code int, outcome string")
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out.select(F.col("round").cast("int"), "order_id", "title", "status", "value", "http_code", "outcome")


class SendLog:
    """The send log: a base log table plus the request logs appended by later runs.

    Each appended run is its own committed folder under ``path``; reading returns the
    base and every committed run in the send-log layout.
    """

    def __init__(self, base: DataFrame, path: str):
        self.base = base.select("send_id", "run_date", "order_id", "attempt", "sent_at", "payload", "http_code",
                                "response")
        self.spark = base.sparkSession
        self.path = path.rstrip("/")
        self._files = FileListing(self.spark)

    def _runs(self) -> list[str]:
        names = sorted(n for n in self._files.children(self.path) if n.startswith("run-"))
        return [f"{self.path}/{n}" for n in names if self._files.exists(f"{self.path}/{n}/_SUCCESS")]

    def read(self) -> DataFrame:
        runs = self._runs()
        if not runs:
            return self.base
        return self.base.unionByName(as_send_log(self.spark.read.parquet(*runs)))

    def publish_pending(self, deals: DataFrame, transport: Transport, tokens: TokenProvider,
                        parallelism: int | None = None, run_date: str | None = None) -> DataFrame:
        """Send deals of orders with no successful create in the log, and append this run's sends."""
        folder = f"{self.path}/run-{len(self._files.children(self.path)) + 1:06d}"
        return publish_pending(deals, self.read(), transport, tokens, folder, parallelism=parallelism,
                               run_date=run_date)
