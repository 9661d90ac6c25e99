"""Groups of near copies: documents whose sets of word n-grams are almost equal.

Two documents are linked if the Jaccard similarity of their n-gram sets reaches a
threshold. Comparing all pairs is out of the question, so:

1. Every n-gram gets a place in one global order, rarest first, from counts of all n-grams in
   all documents. So a passage that many texts share comes last, even if its words are rare. Two sets that are similar enough share an n-gram among the
   first few of each in this order (the prefix), so only sets that meet in a prefix
   n-gram are candidates. Rare n-grams seldom meet by chance.
2. Where they meet, their sizes, the positions of the shared n-gram, and a bound on
   their difference from 256-bit parity sketches rule out most of them. None of these
   filters drops a pair that is similar enough.
3. The candidates left form small clusters. The texts of a cluster are brought together
   once, and its pairs are compared exactly, each at most once and only while
   they are not already connected.

Equal sets count as one throughout, and many alike sets give a few links rather than
all pairs, so groups of copies don't grow with the square of their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import packed
from dealflow.llm.components import components
from dealflow.llm.words import Words, mix, slices
from dealflow.sinks.tables import cut_lineage

#: N-grams are counted in so many slots; the table of counts has this fixed size at any scale.
SLOTS = 1 << 20
#: Texts are handled in slices of about so many bytes; their n-grams take many times as much.
_SLICE_BYTES = 1 << 20
#: A cluster with more sets than this is compared in pairs of blocks of about this many.
BLOCK_SETS = 4096
#: In groups up to this size all pairs are tried at once, above it set by set.
_SMALL_GROUP = 24

_SKETCH = np.dtype(("<u8", (4,)))
_COLUMNS = {"gram": "<u8", "owner": "<i4", "place": "<i4", "set": "<u8", "size": "<i4", "sketch": _SKETCH,
            "counts": "<i4", "doc": "<i8", "doc_set": "<u8", "doc_size": "<i4", "wide": "<u8"}


#: Larger sets differ by more n-grams than a 256-bit sketch can tell; they have a wide one too.
_WIDE_FROM = 400
#: Unrelated large sets differ in 128 of the 256 bits, with a deviation of 8; so few tell that sets are related.
_RELATED = 80


def _wide_words(sizes: np.ndarray) -> np.ndarray:
    """64-bit words of each wide sketch: a power of two, with a bit or two for each n-gram."""
    words = 1 << np.ceil(np.log2(np.maximum(sizes, 64) / 64)).astype(np.int64)
    return np.where(sizes >= _WIDE_FROM, words, 0)


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


class GramSets:
    """The set of n-grams of each text of a slice, ordered from rare to frequent."""

    def __init__(self, words: Words, n: int, weights: np.ndarray):
        _, owner, hashes = words.windows(n, whole_if_shorter=True)
        grams = weights[_slot(hashes)].astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16)
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        self.grams, self.owner = grams[new], owner[new]
        texts = len(words.bounds) - 1
        self.bounds = np.searchsorted(self.owner, np.arange(texts + 1))
        self.sizes = np.diff(self.bounds)
        spread = mix(self.grams)
        total = np.zeros(len(spread) + 1, np.uint64)
        np.cumsum(spread, out=total[1:])
        #: Equal for equal sets only.
        self.ids = mix((total[self.bounds[1:]] - total[self.bounds[:-1]]) ^ self.sizes.astype(np.uint64))
        bits = np.bincount(self.owner * 256 + (spread & np.uint64(255)).astype(np.int64), minlength=texts * 256) & 1
        #: Bit k tells whether an odd number of n-grams fall on k. Sets that differ in d n-grams differ in d bits at most.
        self.sketches = np.packbits(bits.astype(np.uint8).reshape(texts, 256), axis=1).view("<u8").reshape(texts, 4)
        self._spread = spread

    def wide_sketches(self) -> np.ndarray:
        """Sketches like those of 256 bits, but growing with the sets; one after another."""
        bits = 64 * _wide_words(self.sizes)
        has = bits[self.owner] > 0
        owner = self.owner[has]
        at = (np.cumsum(bits) - bits)[owner] + (self._spread[has] & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
        odd = np.bincount(at, minlength=bits.sum()) & 1
        return np.packbits(odd.astype(np.uint8), bitorder="little").view("<u8")


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SLOTS.bit_length() + 1)


def _gram_weights(docs: DataFrame, n: int) -> np.ndarray:
    """How frequent the n-grams of each slot are in all documents: 2048 times the logarithm of their count."""
    kinds = {"slot": "<i4", "n": "<i8"}

    def row(counts: np.ndarray) -> pa.RecordBatch:
        slot = np.flatnonzero(counts)
        return packed.pack(slot >> 15, {"slot": slot.astype(np.int32), "n": counts[slot]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in slices(_column(batch, "text"), _SLICE_BYTES):
                counts += np.bincount(_slot(part.words(fold_case=True).windows(n, whole_if_shorter=True)[2]).astype(np.int64), minlength=SLOTS)
        yield row(counts)

    def add(a: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield row(np.bincount(a["slot"], a["n"], SLOTS).astype(np.int64))

    sums = packed.by_bucket(docs.select("text").mapInArrow(count, packed.schema(list(kinds))), SLOTS >> 15, kinds,
                            add, packed.schema(list(kinds)))
    counts = np.ones(SLOTS, np.int64)
    for found in sums.collect():  # at most SLOTS numbers, whatever the input
        counts[np.frombuffer(found["slot"], "<i4")] = np.frombuffer(found["n"], "<i8")
    return np.minimum(np.round(2048 * np.log2(counts)), 0xFFFF).astype(np.uint16)


def _needed(size: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set must share with any set similar to it."""
    return -(-size.astype(np.int64) * percent // 100)


def _may_link(size_a, size_b, sketch_a, sketch_b, percent: int) -> np.ndarray:
    """False only for pairs that can't be similar enough, by size and by difference."""
    both = size_a.astype(np.int64) + size_b
    shared = -(-both * percent // (100 + percent))
    differ = np.bitwise_count(sketch_a ^ sketch_b).sum(axis=-1, dtype=np.int64)
    return (np.minimum(size_a, size_b) >= shared) & (differ <= both - 2 * shared)


class _Groups:
    """Disjoint groups of the numbers from 0 on."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: int, others: np.ndarray) -> None:
        labels = np.append(self.label[others], self.label[a])
        self.label[np.isin(self.label, labels)] = labels.min()


def _wide_difference(a: np.ndarray, b: np.ndarray) -> int:
    """The least number of n-grams in which two sets with these wide sketches differ."""
    while len(a) != len(b):
        if len(a) < len(b):
            a, b = b, a
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _meetings(a: dict[str, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidate links between the sets that meet in a prefix n-gram, and the smaller set's size or 0."""
    tables, posts = a["counts"][::2], a["counts"][1::2]
    owner = a["owner"] + np.repeat(np.cumsum(tables) - tables, posts)
    order = np.lexsort((a["set"][owner], a["size"][owner], a["gram"]))
    gram, owner, place = a["gram"][order], owner[order], a["place"][order]
    ids = a["set"][owner]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (ids[1:] != ids[:-1])
    gram, owner, place = gram[new], owner[new], place[new]
    ids, size, sketch = a["set"][owner], a["size"][owner], a["sketch"]
    _, starts, counts = np.unique(gram, return_index=True, return_counts=True)

    def linked(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        rest = np.minimum(size[i] - place[i], size[j] - place[j])
        both = size[i].astype(np.int64) + size[j]
        near = rest >= -(-both * percent // (100 + percent))
        near[near] = _may_link(size[i][near], size[j][near], sketch[owner[i][near]], sketch[owner[j][near]], percent)
        return near

    found = []
    small = (counts > 1) & (counts <= _SMALL_GROUP)
    end = np.repeat(np.where(small, starts + counts, 0), counts)
    for gap in range(1, _SMALL_GROUP):
        i = np.flatnonzero(np.arange(len(gram)) + gap < end)
        if not len(i):
            break
        i = i[linked(i, i + gap)]
        found.append(np.stack([ids[i], ids[i + gap], size[i].astype(np.uint64)]))
    for start, count in zip(starts[counts > _SMALL_GROUP], counts[counts > _SMALL_GROUP]):
        groups = _Groups(count)
        for k in range(count - 1):
            last = np.searchsorted(size[start:start + count], size[start + k] * 100 // percent, "right")
            others = k + 1 + np.flatnonzero(groups.label[k + 1:last] != groups.label[k])
            others = others[linked(np.full(len(others), start + k), start + others)]
            differ = np.bitwise_count(sketch[owner[start + k]] ^ sketch[owner[start + others]]).sum(axis=-1)
            close = (size[start + others] < _WIDE_FROM) | (differ <= _RELATED)
            groups.join(k, others[close])
            # A later filter must not break the links that stand for others: size 0 keeps them from it.
            found.append(np.stack([np.full(len(others), ids[start + k]), ids[start + others],
                                   np.where(close, 0, size[start + k]).astype(np.uint64)]))
    pairs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.uint64)
    pairs[:2].sort(axis=0)
    left, right, size = np.unique(pairs, axis=1).view(np.int64)
    return left, right, size


def _exact_links(doc: np.ndarray, block: np.ndarray, sets: list[np.ndarray], sketch: np.ndarray,
                 wide: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that connect all sets of a cluster that are similar enough, directly or through others."""
    size = np.array([len(x) for x in sets])
    order = np.argsort(size, kind="stable")
    groups, left, right = _Groups(len(sets)), [], []
    across = block.min() != block.max()
    for k, i in enumerate(order):
        last = np.searchsorted(size[order], size[i] * 100 // percent, "right")
        others = order[k + 1:last]
        others = others[groups.label[others] != groups.label[i]]
        if across:
            others = others[block[others] != block[i]]
        others = others[_may_link(np.full(len(others), size[i]), size[others], sketch[i], sketch[others], percent)]
        for j in others:
            both = int(size[i] + size[j])
            if groups.label[i] != groups.label[j] and not (
                    len(wide[i]) and _wide_difference(wide[i], wide[j]) > both - 2 * -(-both * percent // (100 + percent))):
                at = np.searchsorted(sets[j], sets[i])
                shared = int((sets[j][np.minimum(at, len(sets[j]) - 1)] == sets[i]).sum())
                if 100 * shared >= percent * (both - shared):
                    groups.join(i, np.array([j]))
                    left.append(int(doc[i]))
                    right.append(int(doc[j]))
    return left, right


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    A text's set holds its distinct runs of ``n`` words, with A-Z taken as a-z; a shorter
    text is one run. Two documents are linked if ``100 * shared >= percent * all``
    for the n-grams that both have and those that either has.

    Returns a row per document: its id, ``n_shingles`` (the size of its set) and
    ``component_id`` (the smallest id in its group, its own if it stands alone). A null,
    empty or blank text has an empty set and stands alone. Rows with a null id are
    left out; repeated ids are linked by their texts like others. Other columns are ignored.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    spark = docs.sparkSession
    docs = (docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
            .where("doc is not null"))
    buckets = packed.bucket_count(spark)
    weights = spark.sparkContext.broadcast(_gram_weights(docs, n))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _column(batch, "doc").to_numpy()
            seen, parts = np.zeros(0, np.uint64), {c: [] for c in _COLUMNS if c != "counts"}
            base = 0
            for part in slices(_column(batch, "text"), _SLICE_BYTES):
                sets = GramSets(part.words(fold_case=True), n, weights.value)
                parts["doc"].append(ids[part.first:part.first + len(part)])
                parts["doc_set"].append(sets.ids)
                parts["doc_size"].append(sets.sizes)
                parts["wide"].append(sets.wide_sketches())
                _, first = np.unique(sets.ids, return_index=True)
                first = np.sort(first[(sets.sizes[first] > 0) & ~np.isin(sets.ids[first], seen)])
                seen = np.append(seen, sets.ids[first])
                size = sets.sizes[first]
                prefix = size - _needed(size, percent) + 1
                owner = np.repeat(np.arange(len(first)), prefix)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
                parts["gram"].append(sets.grams[sets.bounds[first][owner] + place])
                parts["owner"].append(base + owner)
                parts["place"].append(place)
                parts["set"].append(sets.ids[first])
                parts["size"].append(size)
                parts["sketch"].append(sets.sketches[first])
                base += len(first)
            if parts["doc"]:
                yield from _posted({c: np.concatenate(v) for c, v in parts.items()}, buckets)

    def meet(a: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        left, right, size = _meetings(a, percent)
        ends = np.cumsum(_wide_words(a["doc_size"]))
        wide = [a["wide"][i:j].tobytes() if i < j else None for i, j in zip(np.append(0, ends), ends)]
        for columns in ((a["doc"], a["doc_set"].view(np.int64), a["doc_size"].astype(np.int64), pa.array(wide, pa.binary())),
                        (left, right, -1 - size, pa.nulls(len(left), pa.binary()))):
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:3]), columns[3]], names=["a", "b", "size", "wide"])

    def differ_little(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [_column(batch, c).to_numpy().astype(np.int64) for c in ("size_a", "size_b")]
            both = sizes[0] + sizes[1]
            most = both - 2 * -(-both * percent // (100 + percent))
            pairs = zip(_column(batch, "wide_a").to_pylist(), _column(batch, "wide_b").to_pylist(), most.tolist())
            near = [not (x and y) or _wide_difference(np.frombuffer(x, "<u8"), np.frombuffer(y, "<u8")) <= d for x, y, d in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    met = cut_lineage(packed.by_bucket(docs.mapInArrow(post, packed.schema(list(_COLUMNS))), buckets, _COLUMNS,
                                       meet, "a bigint, b bigint, size bigint, wide binary"))
    sets = met.where("size >= 0").select(F.col("a").alias("doc"), F.col("b").alias("set"), "size", "wide")
    first = cut_lineage(sets.where("size > 0").groupBy("set").agg(
        F.min("doc").alias("doc"), F.any_value("size").alias("size"), F.any_value("wide").alias("wide")))
    candidates = met.where("size < 0")
    is_large = F.col("size") < -_WIDE_FROM
    large = candidates.where(is_large).select("a", "b").distinct()
    for end in ("a", "b"):
        large = large.join(first.select(F.col("set").alias(end), F.col("size").alias(f"size_{end}"),
                                        F.col("wide").alias(f"wide_{end}")), end)
    large = large.mapInArrow(differ_little, "a bigint, b bigint")
    clusters = components(candidates.where(~is_large).select("a", "b").union(large))
    links = _compare(docs, first.select("set", "doc"), clusters, n, percent, weights)
    groups = components(links).withColumnRenamed("node", "doc")
    named = first.select("set", "doc").join(groups, "doc", "left").select("set", F.coalesce("component", "doc").alias("component"))
    return (sets.join(named, "set", "left")
            .select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id")))


def _posted(a: dict[str, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Prefix n-grams by bucket, each row with a table of the sets it refers to; and all documents."""
    bucket = packed.bucket_of(mix(a["gram"]), buckets)
    order = np.lexsort((a["owner"], bucket))
    bucket, owner = bucket[order], a["owner"][order]
    new = np.ones(len(bucket), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (owner[1:] != owner[:-1])
    used, home = owner[new], bucket[new]
    found, start = np.unique(home, return_index=True)
    place_in_row = np.cumsum(new) - 1 - start[np.searchsorted(found, bucket)]
    posts = packed.pack(bucket, {"gram": a["gram"][order], "owner": place_in_row.astype(np.int32),
                                 "place": a["place"][order].astype(np.int32)})
    table = packed.pack(home, {"set": a["set"][used], "size": a["size"][used].astype(np.int32), "sketch": a["sketch"][used]})
    counts = np.stack([np.bincount(home, minlength=buckets)[found], np.bincount(bucket, minlength=buckets)[found]], axis=1)
    home = packed.bucket_of(mix(a["doc"].view(np.uint64)), buckets)
    wide = packed.pack_lists(home, a["wide"], _wide_words(a["doc_size"]))
    spread = packed.pack(home, {"doc": a["doc"], "doc_set": a["doc_set"], "doc_size": a["doc_size"].astype(np.int32)})
    none = lambda rows: pa.nulls(rows, pa.binary())
    names = [packed.BUCKET, *_COLUMNS]
    yield pa.RecordBatch.from_arrays([*posts.columns, *table.columns[1:],
                                      pa.array([x.astype(np.int32).tobytes() for x in counts], pa.binary()),
                                      *[none(len(found))] * 4], names=names)
    yield pa.RecordBatch.from_arrays([spread.columns[0], *[none(spread.num_rows)] * 7, *spread.columns[1:], wide], names=names)


def _compare(docs: DataFrame, first: DataFrame, clusters: DataFrame, n: int, percent: int, weights) -> DataFrame:
    """Exact links within the clusters; a large cluster is dealt out as pairs of blocks."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    members = (clusters.withColumnRenamed("node", "set").join(first, "set").join(sizes, "component")
               .withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("doc", "block", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
                       .alias("meeting")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc, block, meeting, sets, sketches, wide = [], [], [], [], [], []
        for batch in batches:
            doc.append(_column(batch, "doc").to_numpy())
            block.append(_column(batch, "block").to_numpy())
            meeting.append(_column(batch, "meeting").to_numpy())
            for part in slices(_column(batch, "text"), _SLICE_BYTES):
                own = GramSets(part.words(fold_case=True), n, weights.value)
                sets += np.split(own.grams, own.bounds[1:-1])
                sketches.append(own.sketches)
                wide += np.split(own.wide_sketches(), np.cumsum(_wide_words(own.sizes))[:-1])
        if not sets:
            return
        doc, block, meeting, sketches = map(np.concatenate, (doc, block, meeting, sketches))
        order = np.argsort(meeting, kind="stable")
        left, right = [], []
        for own in np.split(order, np.flatnonzero(np.diff(meeting[order])) + 1):
            if len(own) > 1:
                a, b = _exact_links(doc[own], block[own], [sets[i] for i in own], sketches[own],
                                    [wide[i] for i in own], percent)
                left += a
                right += b
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    texts = docs.join(members.hint("shuffle_hash"), "doc")
    return texts.repartition("meeting").mapInArrow(compare, "a bigint, b bigint")


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word n-grams are at least 90% alike."""
    return near_copies(spark.read.parquet(f"{source_dir}/documents.parquet"), n=3, percent=90)
