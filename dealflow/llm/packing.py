"""Pack documents into training batches with as little padding as possible.

Sequences in a batch are padded to one length. With a limited number of such lengths,
the best ones follow from the histogram of all sequence lengths by dynamic programming.
Sequences then fill batches of a fixed number of padded tokens within each length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.mixture import word_count
from dealflow.sinks.tables import cut_lineage

#: Longest sequence; longer documents are cut into several.
MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65536
#: Full batches, about, that are filled together from one group of sequences.
_GROUP_BATCHES = 64
#: A word with what stands between it and the next one; the first also with what stands before it.
_WORD = r"(?:^[\\x20\\x09-\\x0D]+)?[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]*"


def best_lengths(histogram: Sequence[tuple[int, int]], buckets: int) -> list[int]:
    """At most ``buckets`` padded lengths with the least padding in all.

    ``histogram`` holds pairs of length and number of sequences. The cost of a bucket is
    linear in where it starts, so the best start for each end lies on the lower hull of
    lines, and each further bucket takes one pass over the lengths.
    """
    rows = sorted((n, c) for n, c in histogram if c > 0)
    count = [0]
    for _, c in rows:
        count.append(count[-1] + c)
    # best[j]: least padded tokens for the j shortest lengths.
    best, starts = [0] + [float("inf")] * len(rows), []
    for _ in range(min(buckets, len(rows))):
        new, start = [0] + [float("inf")] * len(rows), [0] * (len(rows) + 1)
        hull: list[int] = []
        at = 0
        for j in range(1, len(rows) + 1):
            i = j - 1
            if best[i] < float("inf"):
                # Line i has the value best[i] - length * count[i]; a line between two others may never be the lowest.
                while len(hull) - at >= 2 and ((best[i] - best[hull[-2]]) * (count[hull[-1]] - count[hull[-2]])
                                               <= (best[hull[-1]] - best[hull[-2]]) * (count[i] - count[hull[-2]])):
                    hull.pop()
                hull.append(i)
            if len(hull) > at:
                length = rows[j - 1][0]
                value = lambda k: best[k] - length * count[k]
                while at + 1 < len(hull) and value(hull[at + 1]) <= value(hull[at]):
                    at += 1
                new[j], start[j] = value(hull[at]) + length * count[j], hull[at]
        starts.append(start)
        best = new
    out, j = [], len(rows)
    for start in reversed(starts):
        if j:
            out.append(rows[j - 1][0])
            j = start[j]
    return out[::-1]


def pack(docs: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
         id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Cut documents into sequences and put every sequence into a batch.

    Returns a row per sequence: the document's id, ``first_word`` (from 0), ``n_words``,
    ``padded_length`` and ``batch``. The sequences of a batch have one padded length, and with
    padding they take ``batch_tokens`` words at most (a single sequence may take more). A
    document without words has one row with 0 words and no batch. Ids may be null or
    repeat; other columns are ignored.

    ``with_text`` adds the ``text`` of each sequence, whose parts make up the whole text of its document, and
    ``copy``, which counts equal sequences of one document from 1, null without words.
    """
    text = F.col(text_col) if with_text else F.lit(None).cast("string")
    sized = docs.select(F.col(id_col).alias("id"), word_count(text_col).alias("size"), text.alias("text"))
    cuts = F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(max_length).cast("long"))
    # Cut before there is a row for each piece, so that a long text is cut only once.
    sized = sized.withColumn("words", F.expr(f"if(size > {max_length}, regexp_extract_all(text, '{_WORD}', 0), null)"))
    own_text = F.coalesce(F.expr(f"array_join(slice(words, cast(first_word + 1 as int), {max_length}), '')"), "text").alias("text")
    pieces = cut_lineage(sized.withColumn("first_word", F.explode(cuts)).select(
        "id", "first_word", F.least(F.col("size") - F.col("first_word"), F.lit(max_length)).alias("n_words"), *([own_text] if with_text else [])))
    # At most max_length rows, whatever the input.
    histogram = [tuple(r) for r in pieces.where("n_words > 0").groupBy("n_words").count().collect()]
    lengths = best_lengths(histogram, buckets)
    plan = []
    for low, high in zip([0, *lengths], lengths):
        fits = max(1, batch_tokens // high)
        n = sum(c for length, c in histogram if low < length <= high)
        plan.append((high, fits, max(1, round(n / (fits * _GROUP_BATCHES)))))
    found = F.lit(None).cast("struct<padded_length: bigint, fits: bigint, groups: bigint>")
    for high, fits, groups in reversed(plan):
        found = F.when((F.col("n_words") > 0) & (F.col("n_words") <= high), F.struct(
            F.lit(high).cast("long").alias("padded_length"), F.lit(fits).cast("long").alias("fits"),
            F.lit(groups).cast("long").alias("groups"))).otherwise(found)
    placed = pieces.withColumn("to", found).select("to.*", *pieces.columns).withColumn(
        "group", F.pmod(F.xxhash64("id", "first_word"), F.col("groups")))
    order = Window.partitionBy("padded_length", "group").orderBy(F.xxhash64("first_word", "id"), "id", "first_word", "n_words")
    number = F.floor((F.row_number().over(order) - 1) / F.col("fits"))
    batches = placed.where("n_words > 0").withColumn("batch", F.concat_ws("-", "padded_length", "group", number))
    empty = placed.where("n_words = 0").withColumn("batch", F.lit(None).cast("string"))
    added = []
    if with_text:
        # Equal sequences are in one group, so they are counted where they are.
        equal = Window.partitionBy("padded_length", "group", "id", "first_word", F.xxhash64("text")).orderBy("batch")
        batches = batches.withColumn("copy", F.row_number().over(equal))
        empty = empty.withColumn("copy", F.lit(None).cast("int"))
        added = ["copy", "text"]
    return batches.unionByName(empty).select(F.col("id").alias(id_col), "first_word", "n_words", "padded_length", "batch", *added)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training batch of every part of every document."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"))
