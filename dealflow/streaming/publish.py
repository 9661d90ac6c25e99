"""Publishing deals continuously as orders and payments arrive.

Arriving order versions and payments mark their order ids as touched. Each
micro-batch builds the current deals of the touched orders with a caller-supplied
function, keeps those that pass every row check, drops orders whose create
already succeeded, and sends the rest. The batch's request log is written into
the job's batch log; a replayed batch whose log is already committed sends
nothing, so a restart does not resend.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.deal import whole_value
from dealflow.operators.sends import done_orders
from dealflow.plans import checks, marts
from dealflow.sinks import crm
from dealflow.streaming.batches import BatchLog, run_available

REQUEST_COLUMNS = "send_id long, run_date date, order_id long, attempt int, sent_at timestamp, payload string, " \
                  "http_code int, response string, final boolean, title string, status string, value int"


def touched_orders(*streams: DataFrame) -> DataFrame:
    """Order ids of arriving rows from any number of streams with an ``order_id`` column."""
    ids = [s.select(F.col("order_id").cast("long").alias("order_id")) for s in streams]
    out = ids[0]
    for other in ids[1:]:
        out = out.unionByName(other)
    return out.where(F.col("order_id").isNotNull())


def publishable_deals_of(orders: DataFrame, payments: DataFrame,
                         customers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Deals of given order ids, over the current tables, that break no row check.

    Orders and payments are narrowed to the touched ids before the latest-version
    and payment aggregations run.
    """

    def deals_for(order_ids: DataFrame) -> DataFrame:
        touched_orders_rows = orders.join(order_ids, "order_id", "left_semi")
        touched_payments = payments.join(order_ids, "order_id", "left_semi")
        deals = marts.deal_mart_clean(touched_orders_rows, touched_payments, customers)
        ok = checks.quarantine(deals, customers).where("publishable")
        return ok.select("order_id", F.col("deal_title").alias("title"), F.col("deal_status").alias("status"),
                         whole_value("deal_value").alias("value"))

    return deals_for


def publish_stream(touched: DataFrame, deals_for: Callable[[DataFrame], DataFrame], transport: crm.Transport,
                   tokens: crm.TokenProvider, log: BatchLog, checkpoint: str,
                   parallelism: int | None = None) -> None:
    """Send creates for touched orders whose publishable deal has not been created yet.

    ``deals_for(order_ids)`` returns ``order_id, title, status, value`` for the deals
    of those orders that may be published.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.has("requests", batch_id):
            return
        ids = batch.select("order_id").distinct()
        created = done_orders(log.read("requests", REQUEST_COLUMNS))
        pending = deals_for(ids).join(created, "order_id", "left_anti")
        crm.publish(pending, transport, tokens, log.new_folder("requests", batch_id), parallelism=parallelism)

    run_available(touched, handle, checkpoint)


def published(log: BatchLog) -> DataFrame:
    """Outcome of every deal sent so far."""
    return crm.outcomes(log.read("requests", REQUEST_COLUMNS))
