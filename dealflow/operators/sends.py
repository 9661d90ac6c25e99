"""Views of the CRM send log: outcomes, run summaries, the ledger of created deals.

The send log holds one row per create request: ``send_id, run_date, order_id,
attempt, sent_at, payload, http_code, response``. Only a 200 reply counts as a
created deal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.deal import load_outcome

PAYLOAD_SCHEMA = "title string, status string, value string"
CREATED_SCHEMA = "data struct<id: string>"


def _loaded(code: str = "http_code") -> F.Column:
    return F.coalesce(F.col(code) == 200, F.lit(False))


def load_outcomes(sends: DataFrame) -> DataFrame:
    """Each request marked loaded or failed, with the full reply text of failures."""
    outcome = load_outcome("http_code")
    return sends.select("send_id", "order_id", "run_date", "http_code", outcome.alias("outcome"),
                        F.when(outcome == "failed", F.col("response")).alias("error_text"))


def send_run_summary(sends: DataFrame) -> DataFrame:
    """Per run day: requests, traced orders, loads, failures, missing replies, token resends."""
    return (sends.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_if(_loaded()).alias("loaded"),
                 F.count_if(~_loaded()).alias("failed"),
                 F.count_if(F.col("http_code").isNull()).alias("no_reply"),
                 F.count_if(F.col("attempt") > 1).alias("resends")))


def duplicate_remote_deals(sends: DataFrame) -> DataFrame:
    """Orders created in the CRM more than once, with the first and last run that did it."""
    return (sends.where(_loaded() & F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("creates"), F.min("run_date").alias("first_run_date"),
                 F.max("run_date").alias("last_run_date"))
            .where("creates > 1"))


def created_id(response: str) -> F.Column:
    """The id of the deal that a reply to a create request names; NULL if it names none."""
    return F.from_json(response, CREATED_SCHEMA)["data"]["id"].try_cast("bigint")


def done_orders(sends: DataFrame) -> DataFrame:
    """Distinct order ids that have at least one successful create."""
    return sends.where(_loaded() & F.col("order_id").isNotNull()).select("order_id").distinct()


def deal_ledger(sends: DataFrame) -> DataFrame:
    """The latest successful create per order, with what was sent and the CRM's deal id.

    The chosen row is the order's 200 reply with the latest ``sent_at``, then the
    greatest ``send_id``; ``creates`` counts its 200 replies.
    """
    ok = sends.where(_loaded() & F.col("order_id").isNotNull())
    per_order = (ok.groupBy("order_id")
                 .agg(F.max_by(F.struct("send_id", "run_date", "payload", "response"),
                               F.struct("sent_at", "send_id")).alias("_last"),
                      F.count(F.lit(1)).alias("creates")))
    payload = F.from_json("_last.payload", PAYLOAD_SCHEMA)
    return per_order.select(
        "order_id", F.col("_last.send_id").alias("send_id"), F.col("_last.run_date").alias("run_date"),
        payload["title"].alias("title"), payload["status"].alias("status"),
        payload["value"].try_cast("int").alias("value"),
        created_id("_last.response").alias("remote_id"),
        "creates")


def ledger_diff(today: DataFrame, ledger: DataFrame) -> DataFrame:
    """Split today's deals into create, update and skip against the ledger.

    ``create`` when the ledger has no row for the order; ``skip`` when title, status
    and value all equal the ledger's (NULL equals NULL); ``update`` otherwise.
    """
    known = ledger.select("order_id", F.col("title").alias("_lt"), F.col("status").alias("_ls"),
                          F.col("value").alias("_lv"), F.lit(True).alias("_known"))
    joined = today.join(known, "order_id", "left")
    same = (F.col("title").eqNullSafe(F.col("_lt")) & F.col("status").eqNullSafe(F.col("_ls"))
            & F.col("value").eqNullSafe(F.col("_lv")))
    action = F.when(F.col("_known").isNull(), "create").when(same, "skip").otherwise("update")
    return joined.select("order_id", action.alias("action"), "title", "status", "value")
