"""Aligned tokens against comparing every pair of tokens, with both tokenizers called plainly."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealflow.llm import token_alignment as subject

# Texts made up for the test, some of them deliberately odd.
TEXTS = [
    None, "", " ", "a", "The quick  brown fox\n\n jumps over 1234 lazy dogs.", "<|endoftext|> and <s> are text here</s>",
    "naïve Straße, Übermäßig: ñandú; 東京タワー 👩‍🚀 \x00\x07\t", "the cat", "the cat", "the▁cat", " x　y\r\n",
    "x" * 3000, " " * 25_000 + "end", "supercalifragilistic antidisestablishmentarianism don't I'll",
]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def expected(texts, models):
    letters = subject._byte_letters()
    byte_bpe = Tokenizer.from_file(models[0])
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=models[1])
    rows, links = [], Counter()
    for text in texts:
        own, groups = [], []
        a = byte_bpe.encode(" " + text, add_special_tokens=False) if text else None
        b = pieces.encode(text) if text else []
        spelled_a = [bytes(letters[c] for c in t) for t in a.tokens] if text else []
        names = [pieces.id_to_piece(i) for i in b]
        spelled_b = [bytes.fromhex(n[3:5]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
            rows.append((0, 0, 0, [], ""))
            continue
        ends_a, ends_b = ([sum(map(len, s[:k + 1])) for k in range(len(s))] if len(s) < 2000 else np.cumsum([*map(len, s)]).tolist()
                          for s in (spelled_a, spelled_b))
        last_a = last_b = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end), ends_b.index(end)
            groups.append(",".join(map(str, a.ids[last_a:i + 1])) + "|" + ",".join(map(str, b[last_b:j + 1])))
            own.append((a.ids[i], b[j]))
            last_a, last_b = i + 1, j + 1
        links.update(own)
        rows.append((len(a.ids), len(b), len(groups), own, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, piece), n in links.items():
        best[piece] = max(n, best.get(piece, 0))
    return [(n_a, n_b, n_groups, len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own), digest)
            for n_a, n_b, n_groups, own, digest in rows]


def test_matches_plain_alignment(spark, models):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choices("abe nrst. ,thioé1", k=rng.randrange(1, 300))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit(1)).repartition(5)
    found = subject.align_tokens(docs, *models)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert found == dict(enumerate(expected(texts, models)))


def test_no_rows_and_only_empty_texts(spark, models):
    assert subject.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *models).count() == 0
    rows = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in subject.align_tokens(rows, *models).collect()] == [(0,) * 6 + ("",)] * 3


def test_common_ends():
    rng = np.random.default_rng(2)
    for k in range(300):
        a, b = (np.append(np.flatnonzero(rng.random(rng.integers(1, 400)) < p), 1000) for p in (0.9, rng.random()))
        if k % 3 == 0:
            b = np.union1d(a[rng.random(len(a)) < 0.97], [1000])
        _, at_a, at_b = np.intersect1d(a, b, return_indices=True)
        found = subject.common_ends(a, b)
        assert np.array_equal(found[0], at_a) and np.array_equal(found[1], at_b)
