"""Current state and history of versioned rows (change feeds, SCD type 2).

``latest_by_key`` is a ``row_number() = 1`` filter, which Spark plans as a
partial group limit before the shuffle and a final one after it, so repeated
versions are thinned on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[str] | str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` values.

    Ties must be exact copies (the feed's promise), so any of them is the row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def version_history(df: DataFrame, key: str, version_col: str,
                    valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Every distinct version of a key with the span in which it was current.

    ``valid_to`` is the next greater version time of the same key, NULL for the
    current version. Exact repeats count once.
    """
    versions = df.dropDuplicates([key, version_col])
    w = Window.partitionBy(key).orderBy(F.col(version_col).asc())
    return (versions
            .withColumn(valid_to, F.lead(version_col).over(w))
            .withColumnRenamed(version_col, valid_from)
            .withColumn("is_current", F.col(valid_to).isNull()))


def merge_latest(current: DataFrame, changes: DataFrame, keys: Sequence[str] | str,
                 order_by: Sequence[str] | str) -> DataFrame:
    """Upsert ``changes`` into a keyed ``current`` table, keeping the newest version.

    An older version arriving late never replaces a newer one, because the winner is
    chosen by ``order_by``, not by arrival.
    """
    return latest_by_key(current.unionByName(changes), keys, order_by)
