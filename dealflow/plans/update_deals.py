"""Correct deals that the CRM already holds but whose order has changed since.

The ledger of created deals tells what the CRM was last sent for each order. Deals that
differ are sent as updates of the remote deal, so that no further deal is created.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.sends import deal_ledger, ledger_diff
from dealflow.operators.versions import latest_by_key
from dealflow.sinks import crm
from dealflow.sinks.tables import FileListing, materialize

#: Updates that are sent by one job, about.
SLICE_DEALS = 200_000


def with_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """The ledger after the updates that the CRM accepted.

    An update counts for the remote deal it was sent to; a deal created later for the same
    order is not affected.
    """
    latest = latest_by_key(updates.where("final and http_code = 200").select(
        "order_id", "remote_id", "title", "status", "value", "sent_at", "send_id"), ["order_id", "remote_id"], ["sent_at", "send_id"])
    new = latest.select("order_id", "remote_id", F.struct("title", "status", "value").alias("_new"))
    fields = {c: F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")) for c in ("title", "status", "value")}
    return ledger.join(new, ["order_id", "remote_id"], "left").withColumns(fields).select(ledger.columns)


def publish_updates(deals: DataFrame, send_log: DataFrame, transport: crm.Transport, tokens: crm.TokenProvider, root: str,
                    parallelism: int | None = None, slice_deals: int = SLICE_DEALS) -> DataFrame:
    """Send each changed deal once as an update; one outcome per changed deal.

    ``deals`` has ``order_id, title, status, value``. The updates are sent in slices whose
    replies are stored below ``root``; calls with the same ``root`` skip what these replies say
    is loaded and send the rest. Only the slice during which a run was stopped can be sent
    again, which leaves the same values in the CRM. A deal without a known remote id
    can't be updated and fails without a request.
    """
    spark = deals.sparkSession
    files = FileListing(spark)
    sent = [f"{root}/{name}" for name in sorted(files.children(root)) if name.startswith("sent-")]
    done = [path for path in sent if files.exists(f"{path}/_SUCCESS")]
    ledger = deal_ledger(send_log)
    if done:
        ledger = with_updates(ledger, spark.read.parquet(*done))
    changed = ledger_diff(deals, ledger).where("action = 'update'").join(ledger.select("order_id", "remote_id"), "order_id")
    changed = materialize(changed.select("order_id", "remote_id", "title", "status", "value"), f"{root}/changed")
    sendable = changed.where("remote_id is not null")
    slices = -(-sendable.count() // slice_deals)
    replies = []
    for k in range(slices):
        part = sendable.where(F.pmod(F.xxhash64("order_id"), F.lit(slices)) == k)
        log = crm.publish(part, transport, tokens, f"{root}/sent-{len(sent) + k + 1:06d}", parallelism=parallelism, target="remote_id")
        replies.append(log.where("final").select(*changed.columns, "http_code"))
    unsent = changed.where("remote_id is null").withColumn("http_code", F.lit(None).cast("int"))
    return crm.with_outcome(reduce(DataFrame.unionByName, replies, unsent))
