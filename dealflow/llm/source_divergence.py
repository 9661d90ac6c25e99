"""How far the vocabularies of a language's sources lie apart, and which terms set a source apart.

Each language keeps the terms that enough of its documents use. Until the end they are only 64-bit ids,
hashes of the language and the term. A source is a sorted array of (term id, count), cut into
blocks of ids so that no array grows with the vocabulary. Every two sources of a language are one task: their arrays are brought together and
merged, with galloping through the longer one. Terms that only one of them uses, or neither, count
with the smoothed probability of an unseen term, so that all kept terms enter each distance.

Probabilities are whole billionths. The distance of two of them is the triangular
discrimination ``(p - q)**2 / (p + q)``, rounded down; it is the same both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealflow.llm.words import Texts, mix, slices
from dealflow.sinks.tables import cut_lineage

#: Ids in a block on average, and so about the most that an array can hold.
BLOCK_TERMS = 1 << 15
#: Texts are counted in slices of about so many bytes before their terms are shuffled.
_SLICE_BYTES = 2 << 20
#: Ids of the shorter array that are looked up with one gallop.
_RUN = 256

#: Bytes of terms: ASCII letters and all of other scripts.
_IN_TERM = np.arange(256) >= 128
_IN_TERM[[*range(65, 91), *range(97, 123)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _terms(part: Texts, groups: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different terms of each group in a slice: group, term id, occurrences, texts that hold it, and where it begins and ends."""
    starts, ends = part.runs(_IN_TERM[part.data])
    owner = part.owners(starts)
    term = mix(part.hashes(starts, ends, fold_case=True) ^ langs.view(np.uint64)[owner])
    key = term + mix(groups.view(np.uint64))[owner]
    order = np.argsort(key, kind="stable")
    key, text = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(new)
    new_text = new.copy()
    new_text[1:] |= text[1:] != text[:-1]
    texts = np.add.reduceat(new_text, first, dtype=np.int64) if len(first) else first
    at = order[first]
    return groups[owner[at]], term[at].view(np.int64), np.diff(np.append(first, len(key))), texts, starts[at], ends[at]


def _numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).to_numpy()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups, langs = _numbers(batch, "group"), _numbers(batch, "lang_id")
        for part in slices(batch.column("text"), _SLICE_BYTES):
            own = slice(part.first, part.first + len(part))
            yield pa.RecordBatch.from_arrays([*map(pa.array, _terms(part, groups[own], langs[own])[:4])], names=["group", "term", "n", "docs"])


def _spell_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = _numbers(batch, "lang_id")
        for part in slices(batch.column("text"), _SLICE_BYTES):
            own = langs[part.first:part.first + len(part)]
            _, term, _, _, starts, ends = _terms(part, np.zeros_like(own), own)
            offsets = np.append(0, np.cumsum(ends - starts))
            letters = _FOLD[part.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]]
            spelled = pa.LargeStringArray.from_buffers(len(term), pa.py_buffer(offsets), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays([pa.array(term), spelled.cast(pa.string())], names=["term", "item"])


def billionths(count: np.ndarray | int, whole: int) -> np.ndarray | int:
    """``1 + 1_000_000_000 * (count + 2) // whole``, three digits at a time so that it stays within 64 bits."""
    quotient, rest = 0, count + 2
    for _ in range(3):
        quotient, rest = quotient * 1000 + 1000 * rest // whole, 1000 * rest % whole
    return 1 + quotient


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Where each value of ``short`` is in ``long``, or the place of the next larger one; both are sorted."""
    places, low = [], 0
    for k in range(0, len(short), _RUN):
        run, step = short[k:k + _RUN], 1
        while low + step < len(long) and long[low + step] < run[-1]:
            step *= 2
        places.append(low + np.searchsorted(long[low:low + step + 1], run))
        low = int(places[-1][-1])
    return np.concatenate(places) if places else np.zeros(0, np.int64)


def merge(ids_a: np.ndarray, ids_b: np.ndarray, p: np.ndarray, q: np.ndarray, p_none: int, q_none: int) -> tuple[int, int]:
    """The summed distance over the terms that either source uses, and how many these are.

    ``p`` and ``q`` are the probabilities of the terms in ``ids_a`` and ``ids_b``, ``p_none`` and ``q_none`` those of absent ones.
    """
    if len(ids_a) > len(ids_b):
        ids_a, ids_b, p, q, p_none, q_none = ids_b, ids_a, q, p, q_none, p_none
    at = gallop(ids_a, ids_b)
    both = at < len(ids_b)
    both[both] = ids_b[at[both]] == ids_a[both]
    only_b = np.ones(len(ids_b), bool)
    only_b[at[both]] = False
    total = (_distance(p[both], q[at[both]]).sum() + _distance(p[~both], q_none).sum() + _distance(p_none, q[only_b]).sum())
    return int(total), len(ids_a) + int(only_b.sum())


def _merge_pair(left: pa.Table, right: pa.Table) -> pa.Table:
    """One block of two sources; a side without terms in this block has no row."""
    pair = (left if left.num_rows else right).slice(0, 1)
    arrays = []
    for side, whole in ((left, "whole_a"), (right, "whole_b")):
        whole = pair.column(whole)[0].as_py()
        ids, counts = (np.concatenate([np.zeros(0, np.int64), *(x.values.to_numpy() for x in side.column(c))]) for c in ("ids", "counts"))
        arrays.append((ids, billionths(counts, whole), billionths(0, whole)))
    (ids_a, p, p_none), (ids_b, q, q_none) = arrays
    total, terms = merge(ids_a, ids_b, p, q, p_none, q_none)
    return pair.select(["group_a", "group_b"]).append_column("value", pa.array([total])).append_column("seen", pa.array([terms]))


def _sql_billionths(count: str, whole: str) -> str:
    return f"(1 + (cast({count} as decimal(20)) + 2) * 1000000000 div {whole})"


def _sql_distance(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    Reads the columns ``text``, ``lang`` and ``source``; a null in any of them is an empty string. A
    language keeps the terms that at least ``min_docs`` of its documents hold. Terms are runs of
    ASCII letters and non-ASCII characters, with A-Z taken as a-z.

    Returns rows of two kinds for each language and source. Those with ``part`` = ``pair`` have every
    other source of the language as ``item`` and the distance to it as ``value``. Those with
    ``part`` = ``term`` have the terms that the source uses more than its language does, by their share of the
    distance between them, up to ``top_terms``. ``rank`` counts from 1 by descending value, then by item.
    A source without terms is as far from others as its unseen terms make it; without kept terms
    all distances are 0. Repeated rows count each time; other columns are ignored.
    """
    docs = (docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
            .withColumns({"group": F.xxhash64("lang", "source"), "lang_id": F.xxhash64("lang")}))
    by_term = Window.partitionBy("term")
    kept = (docs.select("group", "lang_id", "text").mapInArrow(_count_terms, "group long, term long, n long, docs long")
            .groupBy("group", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .select("group", "term", "n", F.sum("docs").over(by_term).alias("docs"), F.sum("n").over(by_term).alias("lang_n"),
                    (F.min("group").over(by_term) == F.col("group")).alias("is_first"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    kept = cut_lineage(kept)
    totals = kept.groupBy("group").agg(F.sum("n").alias("total"), F.count_if("is_first").alias("first_terms"))
    in_lang = Window.partitionBy("lang")
    groups = cut_lineage(docs.select("group", "lang", "source").distinct().join(totals, "group", "left")
                         .withColumns({"terms": F.coalesce(F.sum("first_terms").over(in_lang), F.lit(0)), "lang_total": F.sum("total").over(in_lang)})
                         .selectExpr("group", "lang", "source", "terms", "coalesce(total, 0) + 2 * terms as whole", "lang_total + 2 * terms as lang_whole"))

    a = groups.selectExpr("lang", "source as a", "group as group_a", "whole as whole_a", "terms")
    b = groups.selectExpr("lang", "source as b", "group as group_b", "whole as whole_b")
    pairs = cut_lineage(a.join(b, "lang").where("a < b"))
    blocks = groups.selectExpr("group", f"cast(ceil(terms / {BLOCK_TERMS}) as long) as blocks")
    arrays = cut_lineage(kept.join(blocks, "group").groupBy("group", F.expr("pmod(term, blocks)").alias("block"))
                         .agg(F.sort_array(F.collect_list(F.struct("term", "n"))).alias("counts"))
                         .select("group", "block", F.col("counts.term").alias("ids"), F.col("counts.n").alias("counts")))
    names = ["group_a", "group_b", "whole_a", "whole_b", "block", "ids", "counts"]
    sides = [pairs.join(arrays.withColumnRenamed("group", side), side).select(names).toDF(*names).groupBy("group_a", "group_b", "block")
             for side in ("group_a", "group_b")]
    merged = (sides[0].cogroup(sides[1]).applyInArrow(_merge_pair, "group_a long, group_b long, value long, seen long")
              .groupBy("group_a", "group_b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    none_a, none_b = _sql_billionths("0", "whole_a"), _sql_billionths("0", "whole_b")
    value = f"case when terms > 0 then coalesce(value, 0) + (terms - coalesce(seen, 0)) * ({_sql_distance(none_a, none_b)}) else 0 end"
    distances = pairs.join(merged, ["group_a", "group_b"], "left").withColumn("value", F.expr(value))
    both_ways = distances.selectExpr(
        "lang", "value", "inline(array(named_struct('source', a, 'item', b), named_struct('source', b, 'item', a)))")
    in_source = Window.partitionBy("lang", "source")
    place = F.row_number().over(in_source.orderBy(F.desc("value"), "item"))
    pair_rows = both_ways.withColumns({"part": F.lit("pair"), "rank": place})

    priced = (kept.join(groups, "group")
              .select("lang", "source", "term", F.expr(_sql_billionths("n", "whole")).alias("p"), F.expr(_sql_billionths("lang_n", "lang_whole")).alias("q"))
              .where("p > q").withColumn("value", F.expr(_sql_distance("p", "q"))))
    # Ties stay until the terms are spelled out, which only the leading ones need to be.
    leading = cut_lineage(priced.withColumn("rank", F.rank().over(in_source.orderBy(F.desc("value")))).where(F.col("rank") <= top_terms))
    spelled = (docs.select("lang_id", "text").mapInArrow(_spell_terms, "term long, item string")
               .join(leading.select("term").distinct(), "term", "left_semi").distinct())
    term_rows = leading.join(spelled, "term").withColumns({"part": F.lit("term"), "rank": place}).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pair_rows.select(columns).union(term_rows.select(columns))


def document_source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between the sources of the documents, by language, with each source's own terms."""
    return source_divergence(spark.read.parquet(f"{source_dir}/documents.parquet"))
