"""Deal rows into shards of limited size by extendible hashing.

A directory maps the leading bits of a row's hash to its shard. It begins as one shard
for everything; only shards above the byte limit split, on one more bit, until all fit.
So shards hold between about half the limit and the limit, and adding rows later splits
only the shards that outgrow it.

The directory is built from sums of bytes by hash prefix, a few bits at a time: rows
are summed up before they are shuffled, and only the prefixes still too large are
looked at again with more bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.sinks.tables import cut_lineage

#: Bits that each pass over the sums adds to the directory, and the bits that a hash has.
STEP_BITS = 12
HASH_BITS = 60


def _prefix(bits) -> F.Column:
    """The first ``bits`` bits of the hash in column ``hash``."""
    return F.expr(f"shiftright(hash, {HASH_BITS} - ({bits}))")


def directory(sizes: DataFrame, limit_bytes: int) -> DataFrame:
    """Shards for rows with a ``hash`` (of HASH_BITS bits) and a number of ``bytes``.

    Columns: ``bits`` and ``prefix`` (the leading hash bits of the shard's rows),
    ``shard_bytes`` and ``shard_rows``. Only rows with one and the same hash can leave a
    shard above the limit.
    """
    sums = cut_lineage(sizes.groupBy("hash").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")))
    done, found = 0, None
    while True:
        reach = min(done + STEP_BITS, HASH_BITS)
        cells = sums.groupBy(_prefix(reach).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        levels = cells.select("*", F.explode(F.sequence(F.lit(done), F.lit(reach))).alias("bits"))
        levels = levels.groupBy("bits", F.expr(f"shiftright(cell, {reach} - bits)").alias("prefix")).agg(
            F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
        # A prefix is a shard if it fits while the prefix one bit shorter does not.
        above = levels.where(F.col("shard_bytes") > limit_bytes).select(
            (F.col("bits") + 1).alias("bits"), F.explode(F.expr("array(2 * prefix, 2 * prefix + 1)")).alias("prefix"))
        first = F.lit(done == 0) & (F.col("bits") == 0)
        fits = F.col("shard_bytes") <= limit_bytes
        split = levels.join(above.withColumn("split", F.lit(True)), ["bits", "prefix"], "left")
        split = split.where(first | F.col("split"))
        last = F.col("bits") == HASH_BITS
        new = cut_lineage(split.where(fits | last | (F.col("bits") == reach)).drop("split"))
        settled = new.where(fits | last)
        found = settled if found is None else found.union(settled)
        large = new.where(~(fits | last))
        if reach == HASH_BITS or large.isEmpty():
            return found
        sums = sums.withColumn("prefix", _prefix(reach)).join(large.select("prefix"), "prefix", "left_semi").drop("prefix")
        done = reach


def assign_shards(rows: DataFrame, limit_bytes: int, key_cols: list[str], size_col: str) -> DataFrame:
    """The shard of every row: the key columns, ``n_bytes``, ``shard``, ``shard_bytes`` and ``shard_rows``.

    ``size_col`` is a text or binary column whose bytes count; null counts as none. The hash
    is taken over the key columns and this column, so different rows with one hot key
    can still part, and the same rows always go to the same shard. Copies equal in all of these
    columns stay together, as does a single row above the limit; ``shard_bytes`` shows it.
    ``shard`` is the shard's hash prefix in binary digits (empty if everything fits in one).
    """
    hashed = F.expr(f"shiftrightunsigned(xxhash64({', '.join(f'`{c}`' for c in [*key_cols, size_col])}), {64 - HASH_BITS})")
    sized = rows.select(*key_cols, F.coalesce(F.octet_length(size_col), F.lit(0)).cast("long").alias("n_bytes"),
                        hashed.alias("hash"))
    found = directory(sized.select("hash", F.col("n_bytes").alias("bytes")), limit_bytes)
    depths = [r["bits"] for r in found.select("bits").distinct().collect()]  # at most HASH_BITS + 1
    # Each row has one prefix in the directory; it is looked up at the depths that occur.
    keys = F.array(*[F.struct(F.lit(b).alias("bits"), _prefix(b).alias("prefix")) for b in sorted(depths) or [0]])
    looked = sized.withColumn("at", F.explode(keys)).select("*", "at.bits", "at.prefix").drop("at", "hash")
    name = F.when(F.col("bits") == 0, "").otherwise(F.expr("lpad(bin(prefix), bits, '0')"))
    return looked.join(found, ["bits", "prefix"]).select(
        *key_cols, "n_bytes", name.alias("shard"), "shard_bytes", "shard_rows")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shard of at most 32 MiB of text for each document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return assign_shards(docs, limit_bytes=32 << 20, key_cols=["doc_id"], size_col="text")
