"""Structured Streaming plumbing: file sources and an idempotent per-batch log.

Streaming jobs here share one shape:

1. read new files of a table as a stream (``maxFilesPerTrigger`` bounds a batch);
2. drop redelivered copies with a stateful ``dropDuplicates`` on the key plus the
   event-time column, under a watermark on that column -- copies carry the same
   event time, so state for old keys is evicted as the watermark passes;
3. hand each micro-batch to ``foreachBatch``, which appends that batch's results
   to a :class:`BatchLog`.

The query's checkpoint records which input was consumed. A batch that is
replayed after a failure finds its committed output already in the log and writes
nothing, so each input row counts exactly once. Readers merge the log on read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dealflow.sinks.tables import FileListing


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 1000,
                 table: str | None = None) -> DataFrame:
    """Stream the Parquet files under ``path``, or those of its table ``<table>.parquet``.

    A table may be one file or a folder of part files. A file stream refuses the plain
    path of a single file but takes a pattern, which here matches exactly one name.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path.rstrip('/')}/{table}.parque[t]" if table else path)


class BatchLog:
    """Append-only output of a streaming job: one folder per micro-batch and part.

    Layout ``<path>/<part>/batch=<id>-<token>``. A folder counts once Spark has
    committed it (``_SUCCESS``); for a batch id written twice (a replay that raced
    the checkpoint), the first committed folder in name order is used.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileListing(spark)

    def _committed(self, part: str) -> dict[int, str]:
        chosen: dict[int, str] = {}
        root = f"{self.path}/{part}"
        for name in sorted(self._files.children(root)):
            if not name.startswith("batch="):
                continue
            batch_id = int(name[len("batch="):].split("-")[0])
            if batch_id not in chosen and self._files.exists(f"{root}/{name}/_SUCCESS"):
                chosen[batch_id] = f"{root}/{name}"
        return chosen

    def has(self, part: str, batch_id: int) -> bool:
        return batch_id in self._committed(part)

    def new_folder(self, part: str, batch_id: int) -> str:
        """A fresh folder for ``part`` of ``batch_id``, for writers that store their own output."""
        return f"{self.path}/{part}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def append(self, part: str, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as ``part`` of ``batch_id`` unless that batch is already committed."""
        if self.has(part, batch_id):
            return
        df.write.parquet(self.new_folder(part, batch_id))

    def _snapshot(self, part: str) -> tuple[int, str] | None:
        """The newest committed snapshot of ``part``: (last batch id it covers, folder)."""
        root = f"{self.path}/{part}"
        snaps = [n for n in self._files.children(root) if n.startswith("snapshot=")]
        for name in sorted(snaps, reverse=True):
            if self._files.exists(f"{root}/{name}/_SUCCESS"):
                return int(name[len("snapshot="):].split("-")[0]), f"{root}/{name}"
        return None

    def _paths(self, part: str) -> list[str]:
        snap = self._snapshot(part)
        upto = snap[0] if snap else -1
        batches = [p for b, p in sorted(self._committed(part).items()) if b > upto]
        return ([snap[1]] if snap else []) + batches

    def read(self, part: str, schema: T.StructType | str) -> DataFrame:
        """The newest snapshot and every committed batch after it, or an empty frame of ``schema``."""
        paths = self._paths(part)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths) if isinstance(schema, T.StructType) \
            else self.spark.read.parquet(*paths)

    def compact(self, part: str, schema: T.StructType | str, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``merge`` of everything read so far as a snapshot covering the last batch.

        ``merge`` must return rows in the batch layout whose merge with later batches
        gives the same answer (sums of sums, newest of newest). Batch folders are
        kept; readers simply start from the snapshot.
        """
        committed = self._committed(part)
        if not committed:
            return
        upto = max(committed)
        snap = self._snapshot(part)
        if snap is not None and snap[0] >= upto:
            return
        merged = merge(self.read(part, schema))
        merged.write.parquet(f"{self.path}/{part}/snapshot={upto:012d}-{uuid.uuid4().hex[:8]}")


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None) -> None:
    """Process everything available now with ``handler`` per micro-batch, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
