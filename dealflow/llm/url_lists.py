"""Judge web captures by the URL lists that held when they were fetched.

A list changes over time: an entry blocks or allows a host from its date on, until the
next entry for the same host. These entries become validity intervals. Each capture is
then matched as of its fetch time with the intervals of its host and parent domains,
and the most specific one decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def host_of(url) -> F.Column:
    """The lower-case host of a URL, without user, port and a trailing dot; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    host = F.regexp_replace(host, r"\.$", "")
    return F.when(host != "", host)


def intervals(entries: DataFrame) -> DataFrame:
    """Entries (``host``, ``action``, ``listed_at``) with ``valid_to``, when the host's next entry takes over.

    Of entries for one host and time, ``block`` wins. Entries with a null are ignored.
    """
    dated = (entries.select(F.lower("host").alias("host"), "action", "listed_at").dropna()
             .groupBy("host", "listed_at").agg(F.max("action").alias("action")))
    following = F.lead("listed_at").over(Window.partitionBy("host").orderBy("listed_at"))
    return dated.withColumn("valid_to", following)


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with the entry that was active for each URL at its fetch time.

    Adds ``blocked`` (boolean), ``listed_host`` and ``listed_at`` (both null if no entry was
    active); columns already named so are replaced. All rows stay. An entry holds for its
    host and all hosts below it, from its time on (inclusive). A capture without a host or
    time isn't blocked. ``action`` is ``block`` or ``allow``.
    """
    captures = captures.drop("blocked", "listed_host", "listed_at")
    named = captures.withColumns({"_host": host_of(F.col(url_col)), "_at": F.col(time_col).cast("timestamp")})
    # A host is judged once for each time at which it was fetched, and once for each domain above it.
    asked = named.select(F.col("_host").alias("host"), F.col("_at").alias("at")).dropna().distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = asked.withColumn("domain", F.explode(domains)).withColumn("month", F.trunc("at", "month"))
    # Matching by month as well keeps a host with a long history from meeting all its captures.
    last = captures.select(F.max(F.col(time_col).cast("timestamp")).alias("last"))
    spans = intervals(entries).crossJoin(F.broadcast(last)).where("listed_at <= last")
    months = F.sequence(F.trunc("listed_at", "month"), F.trunc(F.least("valid_to", "last"), "month"), F.expr("interval 1 month"))
    spans = spans.select(F.col("host").alias("domain"), "action", "listed_at", "valid_to", F.explode(months).alias("month"))
    active = (asked.join(spans, ["domain", "month"]).where("listed_at <= at and (valid_to is null or at < valid_to)")
              .groupBy("host", "at").agg(F.max_by(F.struct("action", "domain", "listed_at"), F.length("domain")).alias("entry")))
    judged = active.select(F.col("host").alias("_host"), F.col("at").alias("_at"), "entry")
    return named.join(judged, ["_host", "_at"], "left").select(
        *captures.columns, F.coalesce(F.col("entry.action") == "block", F.lit(False)).alias("blocked"),
        F.col("entry.domain").alias("listed_host"), F.col("entry.listed_at").alias("listed_at"))
