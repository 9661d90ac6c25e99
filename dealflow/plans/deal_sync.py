"""Bring the CRM in line with the shop: create new deals, update changed ones, hold back broken ones.

A run first stores its plan: one action for each order, from the ledger of earlier runs and the
rules for deals. Creates and updates are then sent exactly once each, in slices that a restart takes
up where they stopped. The outcomes are the run's entries for the ledger, so that the next run
sends only what failed or has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.sends import ledger_diff
from dealflow.plans.publish_once import publish_once
from dealflow.sinks import crm
from dealflow.sinks.tables import VersionedTable

_CONTENT = ("title", "status", "value")


def plan_sync(deals: DataFrame, ledger: DataFrame) -> DataFrame:
    """The action for each deal: ``hold`` if it has ``reasons``, otherwise create, update or skip.

    ``deals`` has ``order_id, title, status, value, reasons``, ``ledger`` at least ``order_id, remote_id`` and the content
    last sent. Returns these columns with ``action`` and the ``remote_id`` to update.
    """
    known = ledger.select("order_id", "remote_id")
    return (ledger_diff(deals, ledger).join(deals.select("order_id", "reasons"), "order_id")
            .join(known, "order_id", "left").unionByName(
                # Deals without an order id can't be matched with anything, and are always held.
                deals.where("order_id is null").withColumns({"action": F.lit("hold"), "remote_id": F.lit(None).cast("long")}))
            .withColumn("action", F.when(F.size("reasons") > 0, "hold").otherwise(F.col("action"))))


def sync_deals(deals: DataFrame, ledger: DataFrame, transport: crm.Transport, tokens: crm.TokenProvider, root: str,
               parallelism: int | None = None) -> DataFrame:
    """Carry out one run; returns each deal's ``action``, ``http_code``, ``outcome`` and ``remote_id``.

    The run is identified by ``root``. A further call with the same one goes on from its stored plan, even if
    ``deals`` or ``ledger`` have changed since. Held deals are stored with their reasons below ``root/quarantine``. An
    update without a known remote id can't be sent and fails.
    """
    spark = deals.sparkSession
    table = VersionedTable(spark, f"{root}/plan")
    plan = table.read()
    if plan is None:
        plan = table.write(plan_sync(deals, ledger))
    quarantine = VersionedTable(spark, f"{root}/quarantine")
    if quarantine.read() is None:
        quarantine.write(plan.where("action = 'hold'").select("order_id", *_CONTENT, "reasons"))
    created = publish_once(plan.where("action = 'create'"), transport, tokens, f"{root}/creates", parallelism)
    updated = publish_once(plan.where("action = 'update' and remote_id is not null"), transport, tokens, f"{root}/updates",
                           parallelism, update=True)
    columns = ["order_id", "action", *_CONTENT, "http_code", "outcome", "remote_id"]
    unsent = (plan.where("action in ('hold', 'skip') or action = 'update' and remote_id is null")
              .withColumns({"http_code": F.lit(None).cast("int"), "outcome": F.expr("if(action = 'update', 'failed', null)")}))
    return (unsent.select(columns).unionByName(created.withColumn("action", F.lit("create")).select(columns))
            .unionByName(updated.withColumn("action", F.lit("update")).select(columns)))


def ledger_after(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The ledger once the CRM has accepted what ``outcomes`` says is loaded: ``order_id, title, status, value, remote_id``."""
    columns = ["order_id", *_CONTENT, "remote_id"]
    loaded = outcomes.where("outcome = 'loaded'").select(columns)
    return ledger.select(columns).join(loaded, "order_id", "left_anti").unionByName(loaded)
