"""Fetching a CRM deal listing from executors, in parallel waves of page offsets.

The listing is paged by offset: a page at ``start`` with ``limit`` items says
whether more items follow and where the next page starts (``start + limit``).
Offsets are therefore known in advance, so a wave of pages is fetched by
many tasks at once; fetching stops after the first wave holding a page that
says no more items, and fails if a page before it can't be read after retries. Each reply
becomes a row in the layout of the recorded listing replies (``page_id,
listing_id, start_cursor, fetched_at, http_code, body``), so the listing parsers
apply to fetched and recorded pages alike. Listing requests change nothing on
the CRM, so a retried task may safely fetch again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
from collections.abc import Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from dealflow.operators.listing import deal_list, parse_pages
from dealflow.schemas import DEAL_PAGES
from dealflow.sinks.crm import TokenProvider, ship_by_value

RETRY_CODES = (429, 500, 502, 503, 504)
#: Pages of one wave at most; beyond the end of the listing as many requests can be in vain.
MOST_PAGES = 4096


class ListingTransport(Protocol):
    """Fetches one listing page; returns ``(http_code, body)``, code None when no reply came."""

    def open(self) -> Any: ...

    def list_deals(self, session: Any, start: int, limit: int, token: str) -> tuple[int | None, str | None]: ...


def _page_id(listing_id: int, start: int, attempt: int) -> int:
    """A stable 56-bit id for one reply of one listing run."""
    digest = hashlib.blake2b(f"{listing_id}:{start}:{attempt}".encode(), digest_size=7).digest()
    return int.from_bytes(digest, "big")


def _fetch_offsets(batches: Iterator[pd.DataFrame], transport: ListingTransport, tokens: TokenProvider,
                   listing_id: int, limit: int, retries: int) -> Iterator[pd.DataFrame]:
    session = transport.open()
    token = tokens.token(False)
    for pdf in batches:
        rows = []
        for start in pdf["start"]:
            for attempt in range(retries + 1):
                try:
                    code, body = transport.list_deals(session, int(start), limit, token)
                except Exception as err:  # a failed request is recorded as a reply without code
                    code, body = None, f"no reply: {type(err).__name__}"
                fetched = dt.datetime.now(dt.timezone.utc)
                rows.append((_page_id(listing_id, int(start), attempt), listing_id, int(start), fetched, code,
                             body or ""))
                if code == 401:
                    token = tokens.token(True)
                    continue
                if code in RETRY_CODES or code is None:
                    continue
                break
        frame = pd.DataFrame(rows, columns=DEAL_PAGES.fieldNames())
        frame["http_code"] = frame["http_code"].astype("Int32")
        yield frame


def fetch_listing(spark: SparkSession, transport: ListingTransport, tokens: TokenProvider, listing_id: int,
                  out_path: str, limit: int = 100, wave: int = 16, retries: int = 2) -> DataFrame:
    """Fetch every page of one listing run into ``out_path``; returns all stored replies.

    The first page tells how many deals the CRM puts on one, which may be fewer than ``limit``. Each
    further wave is one Spark job over twice as many pages as the last, with at most ``wave`` requests at a
    time, written once as its own folder; the driver reads back only where each page ends.
    """
    ship_by_value(transport, tokens)
    first, step, pages = 0, limit, 1
    for number in itertools.count():
        offsets = spark.range(first, first + pages * step, step).toDF("start").repartition(min(pages, wave))
        wave_path = f"{out_path.rstrip('/')}/wave={number:06d}"
        offsets.mapInPandas(lambda it: _fetch_offsets(it, transport, tokens, listing_id, limit, retries),
                            DEAL_PAGES).write.parquet(wave_path)
        read = (parse_pages(spark.read.schema(DEAL_PAGES).parquet(wave_path)).where("usable and more_items is not null")
                .select("start_cursor", "more_items", "next_start").collect())
        ends = [r.start_cursor for r in read if not r.more_items]
        needed = range(first, min(ends, default=first + (pages - 1) * step) + 1, step)
        if missing := set(needed) - {r.start_cursor for r in read}:
            raise RuntimeError(f"the listing page at {min(missing)} could not be read")
        following = {r.start_cursor: r.next_start for r in read if r.more_items and r.next_start is not None}
        first += pages * step
        if not number and following:
            first = step = following[0]
        if any(following.get(start, start + step) != start + step for start in needed):
            raise RuntimeError("the CRM changed how many deals it puts on a page")
        if ends:
            break
        pages = min(2 * pages, MOST_PAGES) if number else wave
    return spark.read.schema(DEAL_PAGES).parquet(out_path).select(*DEAL_PAGES.fieldNames())


def fetch_deals(spark: SparkSession, transport: ListingTransport, tokens: TokenProvider, out_path: str,
                limit: int = 100, wave: int = 16) -> DataFrame:
    """Every deal that the CRM holds now: ``deal_id, title, status, value``.

    The raw replies stay below ``out_path``, in the layout of recorded ones. A page that can't be read
    fails the call, so the list is never short.
    """
    pages = fetch_listing(spark, transport, tokens, 1, out_path, limit, wave)
    return deal_list(pages).select("deal_id", "title", "status", "value")
