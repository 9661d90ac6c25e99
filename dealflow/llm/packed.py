"""Shuffling large numbers of small numeric records as packed arrays.

A Spark row for every window of words would cost several times its content. Here a
task sorts its records into buckets and sends one row per bucket, whose binary
columns hold the records as numpy arrays; Spark shuffles these rows by bucket and
a task of the next stage reads the buckets it receives back into arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BUCKET = "bucket"


def bucket_count(spark: SparkSession) -> int:
    """One bucket for each shuffle partition, so that buckets shrink as partitions are added."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit hash, by its upper half."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def schema(columns: Sequence[str]) -> str:
    return ", ".join([f"{BUCKET} int", *(f"{c} binary" for c in columns)])


def pack(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket that occurs, with the records of the bucket in their order."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    arrays = [pa.array(found.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=[BUCKET, *columns])


def pack_lists(bucket: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """As a column beside :func:`pack`: records that are lists of ``lengths`` values each."""
    order = np.argsort(bucket, kind="stable")
    starts, own = (np.cumsum(lengths) - lengths)[order], lengths[order]
    ends = np.cumsum(own)
    values = values[np.repeat(starts - ends + own, own) + np.arange(own.sum())]
    _, first = np.unique(bucket[order], return_index=True)
    cuts = np.append(0, ends)[np.append(first, len(order))]
    return pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())


def unpack(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """All records of a binary column, row after row."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)


def by_bucket(packed: DataFrame, buckets: int, dtypes: dict[str, np.dtype | str],
              handle: Callable[[dict[str, np.ndarray]], Iterator[pa.RecordBatch]], out: str) -> DataFrame:
    """Bring each bucket's records together and apply ``handle`` to the arrays of each task.

    All records of one bucket are in the same call. A call holds the records of one
    shuffle partition, whose size follows from the number of partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[np.ndarray]] = {c: [] for c in dtypes}
        for batch in batches:
            for c, dtype in dtypes.items():
                parts[c].append(unpack(batch.column(batch.schema.get_field_index(c)), dtype))
        if parts and next(iter(parts.values())):
            yield from handle({c: np.concatenate(v) for c, v in parts.items()})

    return packed.repartitionById(buckets, packed[BUCKET]).mapInArrow(run, out)


def lists(keys: np.ndarray, values: np.ndarray, key: str, value: str) -> pa.RecordBatch:
    """One row for each key, with the values of the key packed; ``keys`` must be sorted."""
    found, starts = np.unique(keys, return_index=True)
    ends = np.append(starts[1:], len(keys))
    packed = pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(found), packed], names=[key, value])
