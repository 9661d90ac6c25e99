"""Compare a Spark result with equivalent SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

def data_dir(name: str) -> str:
    """A table-set folder (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


TABLES = ("shop_customers", "shop_orders", "shop_payments", "deal_lines", "deal_pages", "deal_sends")


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run equivalent SQL in DuckDB over the raw tables of ``source_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, source_dir: str):
    """Spark result equals the DuckDB result of ``sql`` as a multiset, columns in order."""
    cols, expected = duck_rows(sql, source_dir)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    exp_n, got_n = normalized(expected), normalized(got)
    if exp_n != got_n:
        missing = [r for r in exp_n if r not in set(got_n)][:5]
        extra = [r for r in got_n if r not in set(exp_n)][:5]
        raise AssertionError(f"rows differ: {len(got_n)} vs {len(exp_n)}; missing={missing}; extra={extra}")
