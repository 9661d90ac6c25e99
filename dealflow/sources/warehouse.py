"""Reading a stored mart back from a SQL database over JDBC, in parallel key ranges.

The key range ``[lower, upper)`` is cut into ``partitions`` stripes, one Spark task
each. The first stripe also takes keys below ``lower`` and NULL keys, the last one
keys at or above ``upper``, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses that split all rows (NULL keys included) into ``partitions`` stripes."""
    if partitions < 1 or upper <= lower:
        return [f"{column} IS NULL OR {column} = {column}"]
    step = (upper - lower) / partitions
    cuts = sorted({int(lower + step * i) for i in range(1, partitions)})
    if not cuts:
        return [f"{column} IS NULL OR {column} = {column}"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def read_warehouse(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                   partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC with one task per key stripe.

    Credentials belong in ``properties`` (or the URL), never in data columns.
    """
    return spark.read.jdbc(url, table, predicates=range_predicates(key, lower, upper, partitions),
                           properties=dict(properties or {}))


def write_warehouse(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                    mode: str = "overwrite") -> None:
    """Store a DataFrame as a database table over JDBC."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def round_trip(df: DataFrame, url: str, table: str, key: str, partitions: int,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Store ``df`` in the database, then read it back in ``partitions`` key stripes.

    The stripe bounds are the stored key's range, computed by the database (the
    aggregate is pushed down), so ``df`` is computed once; rows outside the bounds
    and NULL keys are still read, by the outer stripes. Columns are cast back to
    ``df``'s types, since a database may map types its own way.
    """
    write_warehouse(df, url, table, properties)
    stored = (df.sparkSession.read.format("jdbc")
              .options(url=url, dbtable=table, pushDownAggregate="true", **dict(properties or {})).load())
    low, high = stored.agg(F.min(key), F.max(key)).first()
    low, high = (0, 1) if low is None else (int(low), int(high) + 1)
    back = read_warehouse(df.sparkSession, url, table, key, low, high, partitions, properties)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
