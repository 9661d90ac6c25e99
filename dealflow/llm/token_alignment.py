"""Align the tokens that two tokenizers make of the same texts.

The ends of both tokenizers' tokens, as byte offsets, cut a text into groups at the offsets
where a token of each ends. To find these offsets, both rows of ends are compared in stretches
that double in length while the tokens run one to one; only where they differ are single
tokens passed, which shifts one row against the other, and the next stretch starts there.

Two tokens that end together are linked. The shorter one is then a suffix of the longer one, so
there are never more different linked pairs than both vocabularies have bytes: their
table has a fixed bound, however large the corpus is.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.words import slices
from dealflow.sinks.tables import cut_lineage

#: How the byte-level vocabulary cuts texts before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The fast tokenizer can't cut white space much longer than this; the slow one gives the same tokens.
LONG_GAP = 20_000
_GAP = re.compile(rf"\s{{{LONG_GAP}}}")
_NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteTokens:
    """A byte-level vocabulary whose ids follow the order of its merges, so that ids serve as ranks."""

    def __init__(self, model: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        content = json.loads(model)
        special = {t["id"] for t in content["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._slow = Tokenizer.from_buffer(model)
        self._slow.encode_special_tokens = True
        self.n = max(ranks.values(), default=0) + 1
        self.lengths = np.zeros(self.n, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_GAP and _GAP.search(text):
            return np.array(self._slow.encode(" " + text, add_special_tokens=False).ids, np.int64)
        return self._encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """A vocabulary of pieces, which puts the space before the text itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.n = self._model.vocab_size()
        self._bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self._model.id_to_piece, range(self.n)))]
        self.lengths = np.array([len(b) for b in self._bytes], np.int64)

    def encode(self, text: str) -> np.ndarray | None:
        """The tokens, or None if they don't spell the text."""
        ids = self._model.encode(text, num_threads=1)
        spelled = b"".join(map(self._bytes.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids, np.int64) if spelled else None


@lru_cache(maxsize=2)
def _tokenizers(byte_model: bytes, piece_model: bytes) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(byte_model), PieceTokens(piece_model)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in two rising rows, which end alike, the common values are."""
    x, y, n = a.tolist(), b.tolist(), len(a)
    starts_a, starts_b, lengths = [], [], []
    i = j = 0
    while i < n:
        while x[i] != y[j]:
            if x[i] < y[j]:
                i += 1
            else:
                j += 1
        starts_a.append(i)
        starts_b.append(j)
        i, j, step = i + 1, j + 1, 1
        while i + step <= n and x[i:i + step] == y[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:  # what is left of the stretch is shorter than the last probe
            step //= 2
            if i + step <= n and x[i:i + step] == y[j:j + step]:
                i, j = i + step, j + step
        lengths.append(i - starts_a[-1])
    lengths = np.array(lengths, np.int64)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(starts_a, lengths) + within, np.repeat(starts_b, lengths) + within


@lru_cache(maxsize=2)
def _id_texts(n: int) -> np.ndarray:
    """Ids below ``n`` as decimal text with a comma, a bar and a semicolon after it, filled up with zero bytes."""
    return np.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], "S").view(np.uint8).reshape(3 * n, -1)


def describe_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n: int) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``; ``last_a`` and ``last_b`` are the places of each group's last tokens."""
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    row = np.empty(len(a) + len(b), np.int64)
    row[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = a
    row[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = b
    row[last_a + last_b + 1 - sizes_b] += n
    row[last_a + last_b + 1] += 2 * n
    text = _id_texts(n)[row].ravel()
    return text[text != 0].tobytes()[:-1]


def align_tokens(docs: DataFrame, byte_model: str, piece_model: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens, groups and links of each text, with how common its links are in all texts.

    ``byte_model`` is a byte-level vocabulary as JSON, ``piece_model`` one of pieces; both files
    are read where this is called. Returns a row per row of ``docs``: its id; ``n_a`` and ``n_b``, the
    tokens of the byte-level and of the piece vocabulary; ``n_groups``; ``n_links``; ``n_best``, the links
    whose pair is, in all texts, the most frequent of its piece (ties included); ``count_sum``, the sum of
    how often each link's pair is linked in all texts; and ``groups_sha256`` of the groups in order.

    A text that is null or empty, or that the pieces don't spell byte for byte, has no tokens: all its
    numbers are 0 and ``groups_sha256`` is empty. Ids may be null or repeat: each row counts.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    models = []
    for path in (byte_model, piece_model):
        with open(path, "rb") as file:
            models.append(file.read())
    shared = spark.sparkContext.broadcast(tuple(models))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytewise, pieces = _tokenizers(*shared.value)
        n = max(bytewise.n, pieces.n)
        for batch in batches:
            for part in slices(batch.column(1)):
                rows = []
                for text in batch.column(1).slice(part.first, len(part)).to_pylist():
                    b = pieces.encode(text) if text else None
                    if b is None:
                        rows.append((0, 0, 0, b"", ""))
                        continue
                    a = bytewise.encode(text)
                    last_a, last_b = common_ends(np.cumsum(bytewise.lengths[a]), np.cumsum(pieces.lengths[b]))
                    links = np.sort(b[last_b] << 32 | a[last_a])
                    rows.append((len(a), len(b), len(last_a), links.tobytes(),
                                 hashlib.sha256(describe_groups(a, b, last_a, last_b, n)).hexdigest()))
                n_a, n_b, n_groups, links, digests = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array(n_groups, pa.int64()), pa.array(links, pa.binary()), pa.array(digests, pa.string())],
                    names=["id", "n_a", "n_b", "n_groups", "links", "groups_sha256"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            own, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64), return_counts=True)
            pairs, at = np.unique(np.append(pairs, own), return_inverse=True)
            counts = np.bincount(at, np.append(counts, n), len(pairs)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    id_type = docs.schema[id_col].dataType.simpleString()
    aligned = cut_lineage(docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        align, f"id {id_type}, n_a long, n_b long, n_groups long, links binary, groups_sha256 string"))
    # As many rows as the vocabularies have bytes at most.
    table = (aligned.select("links").mapInArrow(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow().sort_by("pair"))
    pairs, counts = (table.column(c).to_numpy() for c in ("pair", "n"))
    _, first, piece = np.unique(pairs >> 32, return_index=True, return_inverse=True)
    best = counts == np.maximum.reduceat(counts, first)[piece] if len(pairs) else np.zeros(0, bool)
    known = spark.sparkContext.broadcast((pairs, counts, best))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        for batch in batches:
            at = [np.searchsorted(pairs, np.frombuffer(x, np.int64)) for x in batch.column("links").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "n_a", "n_b", "n_groups")), pa.array([len(x) for x in at], pa.int64()),
                 pa.array([int(best[x].sum()) for x in at], pa.int64()), pa.array([int(counts[x].sum()) for x in at], pa.int64()),
                 batch.column("groups_sha256")], names=[id_col, *_NUMBERS, "n_best", "count_sum", "groups_sha256"])

    numbers = ", ".join(f"{c} long" for c in (*_NUMBERS, "n_best", "count_sum"))
    return aligned.mapInArrow(weigh, f"`{id_col}` {id_type}, {numbers}, groups_sha256 string")


def document_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents' tokens under a byte-level and a piece vocabulary, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
