"""CRM-side jobs over the send log and the listing replies, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.functions.deal import deal_payload, whole_value
from dealflow.operators import listing, sends
from dealflow.plans import marts
from dealflow.plans.send_audit import audit_sends
from dealflow.sinks.tables import fresh_dir, materialize, work_dir
from dealflow.sources.extracts import Extracts, staging_from_dir


def todays_deals(deal_rows: DataFrame) -> DataFrame:
    """Deal mart rows as the CRM sees them: title, status and whole value, with the order id."""
    return deal_rows.select("order_id", F.col("deal_title").alias("title"), F.col("deal_status").alias("status"),
                            whole_value("deal_value").alias("value"))


def load_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each logged create request marked loaded or failed, with the reply text of failures."""
    return sends.load_outcomes(Extracts(spark, source_dir).deal_sends)


def send_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily publish run: requests, traced orders, loads, failures, missing replies, token resends."""
    return sends.send_run_summary(Extracts(spark, source_dir).deal_sends)


def duplicate_remote_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose deal the CRM created more than once because publishing reran."""
    return sends.duplicate_remote_deals(Extracts(spark, source_dir).deal_sends)


def deal_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the ledger of created deals from the send log and store it."""
    ledger = sends.deal_ledger(Extracts(spark, source_dir).deal_sends)
    return materialize(ledger, work_dir(spark, "deal_ledger", source_dir))


def deal_ledger_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's deals split into create, update and skip against the ledger."""
    ex = Extracts(spark, source_dir)
    today = todays_deals(marts.deal_mart_clean(ex.orders, ex.payments, ex.customers))
    return sends.ledger_diff(today, sends.deal_ledger(ex.deal_sends))


def deal_send_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each deal the CRM accepted, beside what the shop's data said when it was sent and what they say now."""
    ex = Extracts(spark, source_dir)
    today = todays_deals(marts.deal_mart_clean(ex.orders, ex.payments, ex.customers))
    return audit_sends(ex.deal_sends, ex.orders, ex.payments, ex.customers, today)


def deal_json_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each deal's create request body, beside its order id."""
    stg = staging_from_dir(spark, source_dir)
    deals = todays_deals(marts.deal_mart(stg.orders, stg.payments, stg.customers))
    return deals.select("order_id", deal_payload("title", "status", "value").alias("payload"))


def deal_publish_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The requests that publishing would send, stored for review; nothing is sent or logged."""
    return materialize(deal_json_payload(spark, source_dir), work_dir(spark, "deal_publish_dry_run", source_dir))


def deal_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """One typed row per remote deal per listing run, parsed from the usable listing replies.

    Replies with code 200 whose body is not valid JSON are stored in a quarantine
    table for refetching.
    """
    pages = Extracts(spark, source_dir).deal_pages
    materialize(listing_quarantine(spark, source_dir), f"{fresh_dir(spark, 'deal_list')}/quarantine")
    return listing.deal_list(pages)


def remote_deal_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest known state of every remote deal over all listing runs."""
    return listing.remote_deal_latest(Extracts(spark, source_dir).deal_pages)


def deal_listing_crawl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing run: pages followed from offset 0, deals on them, and whether it completed."""
    return listing.crawl_listings(Extracts(spark, source_dir).deal_pages)


def deal_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote deals of the latest listing that match a local deal exactly."""
    ex = Extracts(spark, source_dir)
    stg = staging_from_dir(spark, source_dir)
    probes = todays_deals(marts.deal_mart(stg.orders, stg.payments, stg.customers))
    remote = listing.latest_listing_deals(ex.deal_pages).select("deal_id", "title", "status", "value")
    probes = probes.select("title", "status", F.col("value").cast("decimal(18,2)").alias("value"))
    return listing.lookup_deals(remote, probes)


def remote_local_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of (title, status, value) whose local and remote deal counts differ."""
    ex = Extracts(spark, source_dir)
    local = (todays_deals(marts.deal_mart_clean(ex.orders, ex.payments, ex.customers))
             .select("title", "status", F.col("value").cast("decimal(18,2)").alias("value"))
             .groupBy("title", "status", "value").agg(F.count(F.lit(1)).alias("local_count")))
    remote = (listing.latest_listing_deals(ex.deal_pages)
              .groupBy("title", "status", "value").agg(F.count(F.lit(1)).alias("remote_count"))
              .select(F.col("title").alias("_t"), F.col("status").alias("_s"), F.col("value").alias("_v"),
                      "remote_count"))
    cond = (F.col("title").eqNullSafe(F.col("_t")) & F.col("status").eqNullSafe(F.col("_s"))
            & F.col("value").eqNullSafe(F.col("_v")))
    both = local.join(remote, cond, "full_outer")
    local_known = F.col("local_count").isNotNull()
    return (both.select(
        F.when(local_known, F.col("title")).otherwise(F.col("_t")).alias("title"),
        F.when(local_known, F.col("status")).otherwise(F.col("_s")).alias("status"),
        F.when(local_known, F.col("value")).otherwise(F.col("_v")).alias("value"),
        F.coalesce("local_count", F.lit(0)).cast("bigint").alias("local_count"),
        F.coalesce("remote_count", F.lit(0)).cast("bigint").alias("remote_count"))
        .where(F.col("local_count") != F.col("remote_count")))


# Equivalent SQL (DuckDB).

LOAD_OUTCOMES_SQL = """
select send_id, order_id, run_date, http_code,
       case when http_code = 200 then 'loaded' else 'failed' end as outcome,
       case when http_code = 200 then null else response end as error_text
from deal_sends
"""

SEND_RUN_SUMMARY_SQL = """
select run_date, count(*) as requests, count(distinct order_id) as orders,
       count(*) filter (where http_code = 200) as loaded,
       count(*) filter (where http_code is distinct from 200) as failed,
       count(*) filter (where http_code is null) as no_reply,
       count(*) filter (where attempt > 1) as resends
from deal_sends group by run_date
"""

DUPLICATE_REMOTE_DEALS_SQL = """
select order_id, count(*) as creates, min(run_date) as first_run_date, max(run_date) as last_run_date
from deal_sends where http_code = 200 and order_id is not null group by order_id having count(*) > 1
"""

DEAL_LEDGER_SQL = """
with ok as (select * from deal_sends where http_code = 200 and order_id is not null),
r as (select *, row_number() over (partition by order_id order by sent_at desc, send_id desc) as rn,
             count(*) over (partition by order_id) as creates from ok)
select order_id, send_id, run_date,
       json_extract_string(payload, '$.title') as title, json_extract_string(payload, '$.status') as status,
       try_cast(json_extract_string(payload, '$.value') as integer) as value,
       case when json_valid(response) then try_cast(json_extract_string(response, '$.data.id') as bigint) end as remote_id,
       creates
from r where rn = 1
"""

DEAL_LEDGER_DIFF_SQL = f"""
with today as (select order_id, deal_title as title, deal_status as status,
                      cast(round(deal_value, 0) as integer) as value from ({marts.DEAL_MART_CLEAN_SQL})),
ledger as ({DEAL_LEDGER_SQL})
select t.order_id,
       case when l.order_id is null then 'create'
            when t.title is not distinct from l.title and t.status is not distinct from l.status
                 and t.value is not distinct from l.value then 'skip'
            else 'update' end as action,
       t.title, t.status, t.value
from today t left join ledger l on t.order_id = l.order_id
"""

_PAGE_ROWS_SQL = """
select page_id, listing_id, start_cursor, fetched_at, body from deal_pages where http_code = 200 and json_valid(body)
"""

_PAGE_DEALS_SQL = f"""
with u as ({_PAGE_ROWS_SQL}),
e as (select page_id, listing_id, fetched_at, unnest(cast(json_extract(body, '$.data') as json[])) as d from u)
select page_id, listing_id, fetched_at,
       cast(json_extract(d, '$.id') as bigint) as deal_id,
       json_extract_string(d, '$.title') as title, json_extract_string(d, '$.status') as status,
       try_cast(json_extract_string(d, '$.value') as decimal(18,2)) as value,
       json_extract_string(d, '$.currency') as currency,
       cast(try_strptime(json_extract_string(d, '$.add_time'), '%Y-%m-%d %H:%M:%S') as timestamptz) as add_time
from e
"""

DEAL_LIST_SQL = f"""
select listing_id, deal_id, title, status, value, currency, add_time from (
    select *, row_number() over (partition by listing_id, deal_id order by fetched_at desc, page_id desc) as rn
    from ({_PAGE_DEALS_SQL})
) where rn = 1
"""

REMOTE_DEAL_LATEST_SQL = f"""
with d as ({_PAGE_DEALS_SQL}),
r as (select *, row_number() over (partition by deal_id order by fetched_at desc, page_id desc) as rn,
             min(fetched_at) over (partition by deal_id) as first_seen_at,
             max(fetched_at) over (partition by deal_id) as last_seen_at from d),
n as (select deal_id, count(distinct listing_id) as listings from d group by deal_id)
select r.deal_id, title, status, value, first_seen_at, last_seen_at, n.listings
from r join n on r.deal_id = n.deal_id where rn = 1
"""

_LATEST_LISTING_SQL = f"""
select listing_id from ({_PAGE_ROWS_SQL}) group by listing_id order by max(fetched_at) desc, listing_id desc limit 1
"""

DEAL_LOOKUP_SQL = f"""
with remote as (select deal_id, title, status, value from ({DEAL_LIST_SQL})
                where listing_id = ({_LATEST_LISTING_SQL})),
probes as (select deal_title as title, deal_status as status,
                  cast(cast(round(deal_value, 0) as integer) as decimal(18,2)) as value from ({marts.DEAL_MART_SQL}))
select deal_id, title, status, value from remote r
where exists (select 1 from probes p where p.title = r.title and p.status = r.status and p.value = r.value)
"""

REMOTE_LOCAL_RECONCILE_SQL = f"""
with local as (select deal_title as title, deal_status as status,
                      cast(cast(round(deal_value, 0) as integer) as decimal(18,2)) as value, count(*) as local_count
               from ({marts.DEAL_MART_CLEAN_SQL}) group by all),
remote as (select title, status, value, count(*) as remote_count from ({DEAL_LIST_SQL})
           where listing_id = ({_LATEST_LISTING_SQL}) group by all)
select coalesce(l.title, r.title) as title, coalesce(l.status, r.status) as status,
       case when l.local_count is not null then l.value else r.value end as value,
       coalesce(l.local_count, 0) as local_count, coalesce(r.remote_count, 0) as remote_count
from local l full outer join remote r
  on l.title is not distinct from r.title and l.status is not distinct from r.status and l.value is not distinct from r.value
where coalesce(l.local_count, 0) <> coalesce(r.remote_count, 0)
"""

DEAL_LISTING_CRAWL_SQL = f"""
with recursive c as (
    select listing_id, start_cursor,
           cast(json_extract(body, '$.additional_data.pagination.more_items_in_collection') as boolean) as more,
           cast(json_extract(body, '$.additional_data.pagination.next_start') as bigint) as next_start,
           coalesce(json_array_length(json_extract(body, '$.data')), 0) as n_deals
    from (select *, row_number() over (partition by listing_id, start_cursor order by fetched_at desc, page_id desc) as rn
          from ({_PAGE_ROWS_SQL})) where rn = 1
),
walk(listing_id, pages, deals, more, nextc) as (
    select listing_id, 1, n_deals, more, case when more then next_start end from c where start_cursor = 0
    union all
    select w.listing_id, w.pages + 1, w.deals + c.n_deals, c.more, case when c.more then c.next_start end
    from walk w join c on c.listing_id = w.listing_id and c.start_cursor = w.nextc
),
last as (select listing_id, pages, deals, coalesce(not more, false) as complete from (
    select *, row_number() over (partition by listing_id order by pages desc) as rn from walk) where rn = 1)
select l.listing_id, cast(coalesce(last.pages, 0) as bigint) as pages, cast(coalesce(last.deals, 0) as bigint) as deals,
       coalesce(last.complete, false) as complete
from (select distinct listing_id from deal_pages) l left join last on l.listing_id = last.listing_id
"""


def _json_string_sql(col: str) -> str:
    expr = f"replace({col}, '\\', '\\\\')"
    short = {'"': '\\"', "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    for raw, esc in short.items():
        expr = f"replace({expr}, chr({ord(raw)}), '{esc}')"
    for code in range(0x20):
        if chr(code) not in short:
            expr = f"replace({expr}, chr({code}), '\\u{code:04x}')"
    return f"coalesce('\"' || {expr} || '\"', 'null')"


DEAL_JSON_PAYLOAD_SQL = f"""
with d as (select order_id, deal_title as title, deal_status as status,
                  cast(round(deal_value, 0) as integer) as value from ({marts.DEAL_MART_SQL}))
select order_id, '{{"title":' || {_json_string_sql('title')} || ',"status":' || {_json_string_sql('status')}
       || ',"value":' || coalesce(cast(value as varchar), 'null') || '}}' as payload
from d
"""


def listing_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing replies with code 200 whose body is not valid JSON, kept aside with their text."""
    pages = Extracts(spark, source_dir).deal_pages
    bad = listing.parse_pages(pages).where("quarantined").select("page_id")
    return pages.join(bad, "page_id", "left_semi").select("page_id", "listing_id", "start_cursor", "fetched_at",
                                                         "body")


LISTING_QUARANTINE_SQL = """
select page_id, listing_id, start_cursor, fetched_at, body from deal_pages where http_code = 200 and not json_valid(body)
"""
