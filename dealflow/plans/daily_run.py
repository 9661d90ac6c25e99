"""The daily job: build and store the marts, check them, then export and publish.

Order of work:

1. Build and store ``order_mart`` from the raw extracts, then ``deal_mart`` and
   ``customer_mart`` from the stored order mart (one pass over the payments).
2. Run the 25 checks on the stored marts and store the results.
3. Only when every check passes (the gate): write the deal file from the stored
   deal mart, then publish every exported deal from the stored deal mart.

A run is identified by its run folder, so every day needs one of its own. A restart in
the same folder goes on from what the run has stored, marts, check results, deal file
and outcomes alike, even if the extracts have changed since; no deal is sent twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deal import whole_value
from dealflow.plans import checks, marts
from dealflow.plans.publish_once import publish_once
from dealflow.sinks import crm
from dealflow.sinks.deal_file import write_deal_file
from dealflow.sinks.tables import FileListing, VersionedTable


@dataclass(frozen=True)
class DailyRun:
    """What one run produced: the check report and, when the gate opened, an outcome per deal."""

    checks: DataFrame
    gate_open: bool
    deal_file: str | None
    outcomes: DataFrame | None


def _deals_for_publishing(deal_mart: DataFrame) -> DataFrame:
    return deal_mart.select("order_id", F.col("deal_title").alias("title"), F.col("deal_status").alias("status"),
                            whole_value("deal_value").alias("value"))


def _stored(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that the run stored at ``path``, built if there is none yet."""
    table = VersionedTable(spark, path)
    found = table.read()
    return table.write(build()) if found is None else found


def run_daily(spark: SparkSession, orders: DataFrame, payments: DataFrame, customers: DataFrame, run_dir: str,
              transport: crm.Transport, tokens: crm.TokenProvider, run_date: str | None = None,
              parallelism: int | None = None) -> DailyRun:
    """Build, store and check the marts; export and publish only when every check passes."""
    order = _stored(spark, f"{run_dir}/marts/order_mart", lambda: marts.order_mart(orders, payments))
    deal = _stored(spark, f"{run_dir}/marts/deal_mart", lambda: marts.deal_mart_from_order_mart(order, customers))
    customer = _stored(spark, f"{run_dir}/marts/customer_mart", lambda: marts.customer_mart(customers, order))
    report = _stored(spark, f"{run_dir}/checks", lambda: checks.check_marts(deal, order, customer))
    gate_open = report.where(~F.col("passed")).isEmpty()
    result = report.withColumn("gate_open", F.lit(gate_open))
    if not gate_open:
        return DailyRun(result, False, None, None)

    files = FileListing(spark)
    exports = sorted(files.children(f"{run_dir}/export"))
    complete = [e for e in exports if files.exists(f"{run_dir}/export/{e}/_SUCCESS")]
    if complete:
        deal_file = f"{run_dir}/export/{complete[-1]}"
    else:
        deal_file = write_deal_file(deal, f"{run_dir}/export/deals-{len(exports) + 1:04d}.csv")

    outcomes = publish_once(_deals_for_publishing(deal), transport, tokens, f"{run_dir}/publish",
                            parallelism=parallelism, run_date=run_date)
    return DailyRun(result, True, deal_file, outcomes)
