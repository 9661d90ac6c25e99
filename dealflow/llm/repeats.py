"""Remove passages that an earlier document already has.

Windows of ``min_words`` words are compared by hash; a longer passage is covered by its
overlapping windows. No suffix tree is built.

1. In each window, the run of ``prefix_words`` words with the smallest hash stands for
   the window, so equal passages choose equal runs. A run that a single document has
   leads to no repeat. This leaves a fraction of all windows.
2. The windows that are left are grouped by their hash, spread over the shuffle
   partitions, and each group finds its smallest document.
3. Each document loses the words of its windows that a smaller document has.

A passage that very many documents share doesn't fill a group: each batch of documents
settles its own copies and sends one record for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import packed
from dealflow.llm.words import Words, mix, slices

_SETTLED, _OPEN, _WITNESS = 0, 1, 2
_RECORD = {"key": "<u8", "doc": "<i8", "state": "u1"}


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each value and the ``width - 1`` values after it."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        ahead = np.full(len(out), np.iinfo(out.dtype).max, out.dtype)
        ahead[:len(out) - step] = out[step:]
        out, have = np.minimum(out, ahead), have + step
    return out


def _branches(words: Words, min_words: int, prefix_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each window of ``min_words`` words: its start, text, hash, and the prefix that stands for it."""
    starts, owner, hashes = words.windows(min_words)
    prefix = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    at, _, values = words.windows(prefix_words)
    prefix[at] = values
    return starts, owner, hashes, _smallest(prefix, min_words - prefix_words + 1)[starts]


def _distinct(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs ordered by key and document, and whether each begins a key."""
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    new_key = np.ones(len(key), bool)
    new_key[1:] = key[1:] != key[:-1]
    new = new_key.copy()
    new[1:] |= doc[1:] != doc[:-1]
    return key[new], doc[new], new_key[new]


def _packed(key: np.ndarray, doc: np.ndarray, state: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Open records meet by key; settled ones only travel on, spread by document."""
    spread = np.where(state == _SETTLED, mix(doc.view(np.uint64)), key)
    return packed.pack(packed.bucket_of(spread, buckets), {"key": key, "doc": doc, "state": state.astype(np.uint8)})


def _prefix_records(key: np.ndarray, doc: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Prefixes of a batch; those that two of its documents share are settled, and say so to other batches."""
    key, doc, first = _distinct(key, doc)
    group = np.cumsum(first) - 1
    shared = (np.bincount(group, minlength=0) > 1)[group] if len(key) else np.zeros(0, bool)
    told = key[first & shared]
    return _packed(np.concatenate([key, told]), np.concatenate([doc, np.zeros(len(told), np.int64)]),
                   np.concatenate([np.where(shared, _SETTLED, _OPEN), np.full(len(told), _WITNESS)]), buckets)


def _passage_records(key: np.ndarray, doc: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Passages of a batch; only the smallest document with a passage has to look at other batches."""
    key, doc, first = _distinct(key, doc)
    return _packed(key, doc, np.where(first, _OPEN, _SETTLED), buckets)


def _to_document(key: np.ndarray, doc: np.ndarray, buckets: int) -> pa.RecordBatch:
    return packed.pack(packed.bucket_of(mix(doc.view(np.uint64)), buckets), {"key": key, "doc": doc})


def _of_document(a: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    order = np.argsort(a["doc"], kind="stable")
    yield packed.lists(a["doc"][order], a["key"][order], "doc", "keys")


def _shared_prefixes(a: dict[str, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    settled = a["state"] == _SETTLED
    key, state = a["key"][~settled], a["state"][~settled]
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    witnessed = np.bincount(group[state == _WITNESS], minlength=len(count)) > 0
    found = ((count > 1) | witnessed)[group] & (state == _OPEN)
    yield _to_document(np.concatenate([a["key"][settled], key[found]]),
                       np.concatenate([a["doc"][settled], a["doc"][~settled][found]]), buckets)


def _later_copies(a: dict[str, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    settled = a["state"] == _SETTLED
    key, doc, first = _distinct(a["key"][~settled], a["doc"][~settled])
    yield _to_document(np.concatenate([a["key"][settled], key[~first]]),
                       np.concatenate([a["doc"][settled], doc[~first]]), buckets)


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def drop_repeats(docs: DataFrame, min_words: int = 13, prefix_words: int = 5,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every passage of ``min_words`` or more words that a document with a smaller id has.

    Passages are compared word by word as they stand, in the texts as given: a passage
    is cut even if its first copy is itself cut elsewhere.

    Returns a row per document: its id, ``n_words``, ``n_removed``, ``removed`` (the cut
    spans, counted in words from 0, the end exclusive) and ``kept_text`` (the words left,
    joined by one space). A null or empty text has no words and an empty ``kept_text``.
    Rows with a null id keep their text and are no one's first copy; rows with equal ids
    count as one document. Other columns are ignored.
    """
    if not 0 < prefix_words <= min_words:
        raise ValueError("prefix_words must be between 1 and min_words")
    docs = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    buckets = packed.bucket_count(docs.sparkSession)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, owners = _column(batch, id_col).to_numpy(zero_copy_only=False), [], []
            for part in slices(_column(batch, "text")):
                _, owner, _, prefix = _branches(part.words(), min_words, prefix_words)
                new = np.ones(len(prefix), bool)
                new[1:] = (prefix[1:] != prefix[:-1]) | (owner[1:] != owner[:-1])
                keys.append(prefix[new])
                owners.append(ids[part.first + owner[new]])
            if keys:
                yield _prefix_records(np.concatenate(keys), np.concatenate(owners).astype(np.int64), buckets)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(_column(batch, "keys").is_valid())
            ids, lists = _column(batch, id_col).to_numpy(zero_copy_only=False), _column(batch, "keys").to_pylist()
            keys, owners = [], []
            for part in slices(_column(batch, "text")):
                words = part.words()
                _, owner, hashes, prefix = _branches(words, min_words, prefix_words)
                edges = np.searchsorted(owner, np.arange(len(part) + 1))
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    if a < b:
                        chosen = np.isin(prefix[a:b], np.frombuffer(lists[part.first + i], np.uint64))
                        keys.append(np.unique(hashes[a:b][chosen]))
                        owners.append(np.full(len(keys[-1]), ids[part.first + i], np.int64))
            if keys:
                yield _passage_records(np.concatenate(keys), np.concatenate(owners), buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = _column(batch, "keys").to_pylist()
            for part in slices(_column(batch, "text")):
                ids = _column(batch, id_col).slice(part.first, len(part))
                marked = [i for i in range(len(part)) if lists[part.first + i]]
                words = part.words() if marked else None
                if marked:
                    starts, owner, hashes = words.windows(min_words)
                    edges = np.searchsorted(owner, np.arange(len(part) + 1))
                n_words, n_removed, spans, texts = [], [], [], []
                for i in range(len(part)):
                    own = part.data[part.bounds[i]:part.bounds[i + 1]].tobytes().split()
                    removed = []
                    if lists[part.first + i]:
                        a, b = edges[i], edges[i + 1]
                        known = np.frombuffer(lists[part.first + i], np.uint64)
                        hit = starts[a:b][np.isin(hashes[a:b], known)] - words.bounds[i]
                        change = np.zeros(len(own) + 1, np.int64)
                        np.add.at(change, hit, 1)
                        np.add.at(change, hit + min_words, -1)
                        keep = np.cumsum(change)[:-1] == 0
                        turns = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]]))).tolist()
                        removed = list(zip(turns[::2], turns[1::2]))
                        n_words.append(len(own))
                        own = list(compress(own, keep.tolist()))
                    else:
                        n_words.append(len(own))
                    n_removed.append(n_words[-1] - len(own))
                    spans.append([{"start": a, "end": b} for a, b in removed])
                    texts.append(b" ".join(own))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ], names=[id_col, "n_words", "n_removed", "removed", "kept_text"])

    def keys_by_document(records: DataFrame, settle) -> DataFrame:
        """The keys that concern each document, as one packed row for it."""
        found = packed.by_bucket(records, buckets, _RECORD, lambda a: settle(a, buckets), packed.schema(["key", "doc"]))
        return (packed.by_bucket(found, buckets, {"key": "<u8", "doc": "<i8"}, _of_document, "doc bigint, keys binary")
                .withColumnRenamed("doc", id_col).hint("shuffle_hash"))

    known = docs.where(F.col(id_col).isNotNull())
    shared = keys_by_document(known.mapInArrow(prefixes, packed.schema(list(_RECORD))), _shared_prefixes)
    extended = docs.join(shared, id_col, "left")
    later = keys_by_document(extended.mapInArrow(passages, packed.schema(list(_RECORD))), _later_copies)
    marked = docs.join(later, id_col, "left")
    return marked.mapInArrow(cut, f"{id_col} bigint, n_words bigint, n_removed bigint, "
                                  "removed array<struct<start: bigint, end: bigint>>, kept_text string")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document without the passages of 13 or more words that an earlier one has, as a digest."""
    kept = drop_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"), min_words=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
