"""Delete the deals that reruns created a second time.

The ledger names one deal for each order: the one that its latest successful create made. All
others that were created for the order are surplus. One CRM deal can stand in the log of
several orders, and is surplus only if none of them still counts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.sends import created_id, deal_ledger
from dealflow.operators.versions import latest_by_key
from dealflow.sinks import crm
from dealflow.sinks.tables import FileListing, materialize


def surplus_deals(sends: DataFrame) -> DataFrame:
    """Remote deals that no order's ledger entry names: ``remote_id`` and the smallest ``order_id`` that lists it.

    An order whose ledger entry has no remote id keeps all its deals, as any of them may be the one.
    """
    listed = (sends.where("http_code = 200 and order_id is not null")
              .select("order_id", created_id("response").alias("remote_id")).where("remote_id is not null").distinct())
    kept = deal_ledger(sends).select("order_id", F.col("remote_id").alias("_kept"))
    return (listed.join(kept, "order_id").groupBy("remote_id")
            .agg(F.min("order_id").alias("order_id"), F.every(F.coalesce(F.col("_kept") != F.col("remote_id"), F.lit(False))).alias("surplus"))
            .where("surplus").select("remote_id", "order_id"))


def delete_surplus(sends: DataFrame, transport: crm.Transport, tokens: crm.TokenProvider, root: str,
                   parallelism: int | None = None) -> DataFrame:
    """Delete each surplus deal by one request; returns the latest outcome of each.

    The full list is stored before the first deletion. Replies are stored below ``root``, and a further
    call with the same ``root`` asks again only for deals whose deletion failed. If a worker is lost,
    its deletions are asked for once more; the CRM then reports deals that are gone already as not found.
    """
    spark = sends.sparkSession
    files = FileListing(spark)
    surplus = materialize(surplus_deals(sends), f"{root}/surplus")

    def replies() -> DataFrame | None:
        runs = [f"{root}/deletions/{name}" for name in files.children(f"{root}/deletions")]
        done = [path for path in runs if files.exists(f"{path}/_SUCCESS")]
        if not done:
            return None
        sent = spark.read.parquet(*done).where("final").select("remote_id", "http_code", "sent_at", "send_id")
        # A deletion that succeeded stays done, whatever a later request was told.
        return latest_by_key(sent.withColumn("deleted", F.expr("http_code <=> 200")), "remote_id", ["deleted", "sent_at", "send_id"])

    earlier = replies()
    todo = surplus if earlier is None else surplus.join(earlier.where("deleted"), "remote_id", "left_anti")
    # Stored first, so that a repeated sending task sends the same rows.
    todo = materialize(todo.select("order_id", "remote_id", *(F.lit(None).cast("string").alias(c) for c in ("title", "status")),
                                   F.lit(None).cast("int").alias("value")), f"{root}/todo")
    number = len(files.children(f"{root}/deletions")) + 1
    crm.publish(todo, transport, tokens, f"{root}/deletions/run-{number:06d}", parallelism=parallelism, target="remote_id", delete=True)
    outcome = F.when(F.col("http_code") == 200, "deleted").otherwise("failed")
    return (surplus.join(replies().select("remote_id", "http_code"), "remote_id", "left")
            .select("remote_id", "order_id", "http_code", outcome.alias("outcome")))


# Equivalent SQL (DuckDB) for the list of surplus deals.
SURPLUS_DEALS_SQL = """
with ok as (select order_id, sent_at, send_id,
                   case when json_valid(response) then try_cast(json_extract_string(response, '$.data.id') as bigint) end as remote_id
            from deal_sends where http_code = 200 and order_id is not null),
kept as (select * from (select *, row_number() over (partition by order_id order by sent_at desc, send_id desc) as place from ok) where place = 1)
select ok.remote_id, min(ok.order_id) as order_id
from ok join kept on kept.order_id = ok.order_id
where ok.remote_id is not null
group by ok.remote_id having bool_and(coalesce(kept.remote_id <> ok.remote_id, false))
"""
