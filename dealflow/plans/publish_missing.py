"""Go on publishing where earlier runs left off, by the log of what they sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.functions.deal import deal_payload
from dealflow.operators.sends import done_orders
from dealflow.plans.publish_once import publish_once
from dealflow.sinks import crm
from dealflow.sinks.tables import FileListing

_LOG = ("send_id", "run_date", "order_id", "attempt", "sent_at", "payload", "http_code", "response")


def whole_log(sends: DataFrame, root: str, but: str | None = None) -> DataFrame:
    """``sends`` and what the runs below ``root`` have added to it, except for the run ``but``."""
    spark = sends.sparkSession
    files = FileListing(spark)
    runs = [f"{root}/log/{name}" for name in sorted(files.children(f"{root}/log")) if name != but]
    runs = [path for path in runs if files.exists(f"{path}/_SUCCESS")]
    return sends.select(*_LOG).unionByName(spark.read.parquet(*runs).select(*_LOG)) if runs else sends.select(*_LOG)


def publish_missing(deals: DataFrame, sends: DataFrame, transport: crm.Transport, tokens: crm.TokenProvider, root: str,
                    run: str, parallelism: int | None = None) -> DataFrame:
    """Create the deals of all orders without a successful create, each once; returns their outcomes.

    ``run`` names this run, such as by its date. A call that repeats it goes on with the same deals. When all are
    sent, the run's requests are added to the log below ``root``, which later runs read beside ``sends``. Deals
    without an order id can't be traced and aren't sent.
    """
    spark = deals.sparkSession
    missing = deals.where("order_id is not null").join(done_orders(whole_log(sends, root, but=run)), "order_id", "left_anti")
    sent = publish_once(missing, transport, tokens, f"{root}/runs/{run}", parallelism=parallelism)
    log = f"{root}/log/{run}"
    if not FileListing(spark).exists(f"{log}/_SUCCESS"):
        reply = F.to_json(F.struct(F.struct(F.col("remote_id").alias("id")).alias("data")))
        (sent.select(F.xxhash64(F.lit(log), "order_id").alias("send_id"), F.current_date().alias("run_date"), "order_id", F.lit(1).alias("attempt"),
                     F.current_timestamp().alias("sent_at"), deal_payload("title", "status", "value").alias("payload"), "http_code", reply.alias("response"))
         .write.mode("overwrite").parquet(log))
    return sent
