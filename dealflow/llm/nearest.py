"""Exact nearest neighbours by inner product, through a file of coarse approximations.

Every vector is kept twice: exactly, and as one byte per dimension that names the cell
in which its component lies. For a query, the cells bound the inner product from both
sides. The scan reads only the cells; exact vectors are read in the order of their
upper bounds, until the k-th best exact result is above every bound that is left.

Candidates are dealt into blocks, and each block answers blocks of queries; the best
results of all blocks are then merged for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates, and in a block of queries, on average.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
_CELLS = 256
#: Exact vectors read at a time.
_STEP = 32


def _quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of each component, and each dimension's lowest value and cell width (whole numbers)."""
    low = values.min(axis=0)
    width = np.maximum(1, -(-(values.max(axis=0) - low + 1) // _CELLS))
    return ((values - low) // width).astype(np.uint8), low, width


def _best(query: np.ndarray, own_id: int, ids: np.ndarray, vectors: np.ndarray, upper: np.ndarray,
          lower: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best candidates of a block, ties to the smaller id."""
    other = ids != own_id
    certain = np.partition(lower[other], -k)[-k] if other.sum() > k else -np.inf
    left = np.flatnonzero(other & (upper >= certain))
    left = left[np.argsort(-upper[left], kind="stable")]
    seen = np.zeros(0, np.int64)
    scores = np.zeros(0, np.int64)
    at, step = 0, max(_STEP, k)
    while at < len(left) and (len(seen) < k or upper[left[at]] >= scores[-1]):
        read = left[at:at + step]
        seen, scores = np.append(seen, read), np.append(scores, vectors[read] @ query)
        order = np.lexsort((ids[seen], -scores))[:k]
        seen, scores = seen[order], scores[order]
        at, step = at + step, step * 2
    return ids[seen], scores


def _answers(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
             k: int) -> Iterator[pa.RecordBatch]:
    cells, low, width = _quantised(vectors)
    middle = cells * width.astype(np.float64) + low + (width - 1) / 2
    scores = queries @ middle.T
    # Each component is at most half a cell from the middle; one more covers the rounding of the sums.
    spread = np.abs(queries) @ ((width - 1) / 2) + 1 + np.abs(scores).max(axis=1, initial=0) * 1e-12
    out: list[list[np.ndarray]] = [[], [], []]
    for i, query_id in enumerate(query_ids):
        found, exact = _best(queries[i], query_id, ids, vectors, scores[i] + spread[i], scores[i] - spread[i], k)
        for column, values in zip(out, (np.full(len(found), query_id), found, exact)):
            column.append(values)
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in out],
                                     names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query, the ``k`` vectors with the highest inner product, itself aside.

    Components are first turned into whole numbers, ``floor(scale * x)``, so scores are
    exact and don't depend on the order of the sums. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller id, and a query gets all others if
    there are fewer than ``k``. Vectors take no part if they or their id are null, if they
    are empty or hold null or non-finite components, or if their length isn't the most
    frequent one. Equal vectors all count. Other columns are ignored.
    """
    def usable(rows: DataFrame) -> DataFrame:
        x = F.col(vector_col).cast("array<double>")
        finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        whole = F.transform(x, lambda v: F.floor(v * scale))
        return rows.where(F.col(id_col).isNotNull() & finite & (F.size(x) > 0)).select(
            F.col(id_col).cast("long").alias("id"), whole.alias("x"))

    found, asked = usable(vectors), usable(queries)
    sizes = found.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    length, rows = (sizes[0]["n"], sizes[0]["count"]) if sizes else (0, 0)
    found, asked = (df.where(F.size("x") == length) for df in (found, asked))
    blocks = -(-rows // BLOCK_ROWS) or 1
    query_blocks = -(-asked.count() // QUERY_ROWS) or 1

    def dealt(rows: DataFrame, own: int, others: int, name: str, is_query: bool) -> DataFrame:
        """Each row once for every block of the other side that it has to meet."""
        pairs = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return (rows.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(own))).withColumn("other", pairs)
                .select(((F.col("other") * own + F.col("own")) if not is_query else (F.col("own") * others + F.col("other")))
                        .cast("int").alias("meeting"), F.lit(is_query).alias("is_query"), "id", "x"))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[], [], [], []]
        for batch in batches:
            for column, values in zip(columns, (*batch.columns[:3], batch.column(3).flatten())):
                column.append(values.to_numpy(zero_copy_only=False))
        if not columns[0]:
            return
        meeting, is_query, ids, flat = map(np.concatenate, columns)
        x = flat.reshape(len(ids), length)
        for m in np.unique(meeting):
            asks, has = (meeting == m) & is_query, (meeting == m) & ~is_query
            if asks.any() and has.any():
                yield from _answers(ids[has], x[has], ids[asks], x[asks], k)

    met = dealt(found, blocks, query_blocks, "own", False).union(dealt(asked, query_blocks, blocks, "own", True))
    best = (met.repartitionById(blocks * query_blocks, F.col("meeting"))
            .mapInArrow(answer, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)
