"""Publishing that can stop at any point and still creates every deal exactly once.

The deals are first stored as a queue and then sent in slices, one job after another.
The outcomes of a slice are committed before the next one starts, so a restart goes on
with the first slice that isn't committed. If that slice had begun, some of its deals may
be in the CRM although no outcome was stored. The CRM is then asked for its deals. Those that it
lists now but didn't list before the first deal was sent are this run's, and are taken as
loaded instead of being sent again. No clock is involved, neither Spark's nor the CRM's.

Deals that the CRM holds already are updated in the same way: after an interruption, those
that have the new values are taken as loaded.

Tasks never resend: a task that Spark starts a second time fails, and its slice is taken
up again in the way described. Speculative execution must be off.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.operators.sends import created_id
from dealflow.sinks import crm
from dealflow.sinks.tables import FileListing, VersionedTable
from dealflow.sources.crm_listing import fetch_deals

#: Deals that are sent by one job, about.
SLICE_DEALS = 200_000
#: Times that one call takes up the same slice before it gives up.
SLICE_TRIES = 5

_CONTENT = ("title", "status", "value")


class _Slices:
    """The attempts at each slice, as folders below ``root``."""

    def __init__(self, files: FileListing, root: str):
        self._files = files
        self._root = root

    def attempts(self, number: int) -> list[str]:
        folder = f"{self._root}/slice-{number:06d}"
        return [f"{folder}/{name}" for name in sorted(self._files.children(folder))]

    def next_attempt(self, number: int) -> str:
        return f"{self._root}/slice-{number:06d}/attempt-{len(self.attempts(number)) + 1:04d}"

    def committed(self, number: int) -> str | None:
        return next((a for a in self.attempts(number) if self._files.exists(f"{a}/requests/_SUCCESS")), None)

    def begun(self, number: int) -> bool:
        return any(self._files.exists(f"{a}/requests") for a in self.attempts(number))


def _outcomes(attempts: list[str], queue: DataFrame) -> DataFrame:
    """One row per deal of the committed attempts: sent by them, or found in the CRM."""
    spark = queue.sparkSession
    columns = ("order_id", *_CONTENT, "http_code", "remote_id")
    if not attempts:
        return crm.with_outcome(queue.where("false").withColumn("http_code", F.lit(None).cast("int")).select(*columns))
    sent = spark.read.parquet(*[f"{a}/requests" for a in attempts]).where("final")
    sent = sent.withColumn("remote_id", sent["remote_id"] if "remote_id" in sent.columns else created_id("response"))
    found = (spark.read.parquet(*[f"{a}/deals" for a in attempts]).where("in_crm").withColumn("http_code", F.lit(200)))
    return crm.with_outcome(sent.select(*columns).unionByName(found.select(*columns)))


def _find_created(deals: DataFrame, remote: DataFrame, loaded: DataFrame) -> DataFrame:
    """``deals`` with the ``remote_id`` of those that an interrupted attempt created, and ``in_crm``.

    ``remote`` holds the deals created since the run began. Deals of equal title, status and value can't be
    told apart, so they are counted: those in ``loaded`` come first, and the rest stand for as many of ``deals``.
    """
    content = F.to_json(F.struct("title", "status", F.col("value").cast("decimal(18,2)").alias("value"))).alias("content")
    known = loaded.groupBy(content).agg(F.count("*").alias("n_loaded"))
    claimed = loaded.where("remote_id is not null").select("remote_id", F.lit(True).alias("claimed")).distinct()
    in_content = Window.partitionBy("content")
    remote = (remote.select(content, F.col("deal_id").alias("remote_id")).join(claimed, "remote_id", "left")
              .withColumn("place", F.row_number().over(in_content.orderBy(F.col("claimed").desc_nulls_last(), "remote_id"))).drop("claimed"))
    return (deals.drop("remote_id").withColumn("content", content).join(known, "content", "left")
            .withColumn("place", F.row_number().over(in_content.orderBy("order_id")) + F.coalesce("n_loaded", F.lit(0)))
            .join(remote, ["content", "place"], "left")
            .select("order_id", *_CONTENT, "remote_id", F.col("remote_id").isNotNull().alias("in_crm")))


def _find_updated(deals: DataFrame, remote: DataFrame) -> DataFrame:
    """``deals`` with ``in_crm``: whether the CRM already has the new values."""
    there = remote.select(F.col("deal_id").alias("remote_id"), F.struct(*_CONTENT).alias("there"))
    same = [F.col(c).eqNullSafe(F.col(f"there.{c}")) for c in _CONTENT]
    return (deals.join(there, "remote_id", "left")
            .select("order_id", *_CONTENT, "remote_id", (F.col("there").isNotNull() & same[0] & same[1] & same[2]).alias("in_crm")))


def publish_once(deals: DataFrame, transport: crm.Transport, tokens: crm.TokenProvider, root: str,
                 parallelism: int | None = None, run_date: str | None = None,
                 slice_deals: int = SLICE_DEALS, update: bool = False) -> DataFrame:
    """Create each deal once, however often the call with this ``root`` is stopped and repeated.

    ``deals`` has ``order_id, title, status, value``; the first call stores them, and later
    ones go on from the stored rows. Returns one outcome per deal, with its ``remote_id`` if the CRM gave one. A deal
    that the CRM refused is not sent again. To take up a slice that was interrupted, the transport needs
    ``list_deals``; without it, the call fails rather than create deals twice. With ``update``, ``deals`` also
    has ``remote_id``, and these remote deals get the new values.
    """
    spark = deals.sparkSession
    can_list = hasattr(transport, "list_deals")
    before = VersionedTable(spark, f"{root}/before")
    table = VersionedTable(spark, f"{root}/queue")
    queue = table.read()
    if queue is None:
        if can_list and not update:
            before.write(fetch_deals(spark, transport, tokens, f"{before.path}-pages/{uuid.uuid4().hex}").select("deal_id"))
        slices = max(1, -(-deals.count() // slice_deals))
        remote_id = F.col("remote_id") if update else F.lit(None).cast("long").alias("remote_id")
        queue = table.write(deals.select("order_id", *_CONTENT, remote_id, F.pmod(F.xxhash64("order_id"), F.lit(slices)).cast("int").alias("slice"))
                            .repartitionByRange("slice").sortWithinPartitions("slice"))
    last = queue.agg(F.max("slice")).first()[0]
    slices = _Slices(FileListing(spark), f"{root}/slices")
    done: list[str] = []
    for number in range(0 if last is None else last + 1):
        tries = 0
        while not (committed := slices.committed(number)):
            tries += 1
            attempt = slices.next_attempt(number)
            todo = queue.where(F.col("slice") == number).drop("slice")
            if slices.begun(number):
                if not can_list:
                    raise RuntimeError("some of these deals may be in the CRM already, and the transport can't list deals")
                remote = fetch_deals(spark, transport, tokens, f"{attempt}/listing")
                if update:
                    todo = _find_updated(todo, remote)
                else:
                    new = remote.join(before.read(), "deal_id", "left_anti")
                    todo = _find_created(todo, new, _outcomes(done, queue).where("outcome = 'loaded'"))
            else:
                todo = todo.withColumn("in_crm", F.lit(False))
            # Stored first: the sending job then has no shuffle whose loss could start it anew.
            todo.repartition(parallelism or spark.sparkContext.defaultParallelism).write.parquet(f"{attempt}/deals")
            try:
                crm.publish(spark.read.parquet(f"{attempt}/deals").where("not in_crm"), transport, tokens,
                            f"{attempt}/requests", run_date=run_date, may_resend=False, target="remote_id" if update else None)
            except (PySparkException, Py4JJavaError):
                if tries == SLICE_TRIES:
                    raise
        done.append(committed)
    return _outcomes(done, queue)
