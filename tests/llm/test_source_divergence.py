"""Distances between sources against counting every term in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.llm import source_divergence as subject

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang, held in docs.items():
        kept = {t for t, n in held.items() if n >= min_docs}
        own = {s: Counter({t: n for t, n in c.items() if t in kept}) for (x, s), c in counts.items() if x == lang}
        every = sum(own.values(), Counter())

        def p(count, term):
            return 1 + 10**9 * (count[term] + 2) // (sum(count.values()) + 2 * len(kept))

        def f(x, y):
            return (x - y) ** 2 // (x + y)

        for s, count in own.items():
            ranked = sorted((-sum(f(p(count, t), p(other, t)) for t in kept), o.encode()) for o, other in own.items() if o != s)
            out |= {(lang, s, "pair", o.decode(), -v, k + 1) for k, (v, o) in enumerate(ranked)}
            terms = sorted((-f(p(count, t), p(every, t)), t.encode()) for t in count if p(count, t) > p(every, t))
            out |= {(lang, s, "term", t.decode(), -v, k + 1) for k, (v, t) in enumerate(terms[:top])}
    return out


@pytest.mark.parametrize("block", [1 << 15, 7])
def test_matches_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(subject, "BLOCK_TERMS", block)
    rng = random.Random(block)
    words = [f"{a}{b}" for a in ("Ab", "cD", "é", "É", "東京", "x") for b in ("", "q", "zz", "ö")]
    rows = [(rng.choice(" .\n-1").join(rng.choices(words[k % 5:], k=rng.randrange(40))), rng.choice(["en", "en", "de", None]),
             rng.choice(["s1", "s1", "s2", "S2", None, "ß"])) for k in range(150)]
    rows += [(None, "en", "silent"), ("", "fr", "only"), ("seldom", "fr", "other"), ("ab " * 5000, "de", "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit("own")).repartition(4)
    found = subject.source_divergence(docs, min_docs=5, top_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 5, 4)


def test_no_rows(spark):
    assert subject.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_billionths_of_large_counts():
    for count, whole in ((0, 2), (10**12, 3 * 10**12 + 7), (5 * 10**14, 9 * 10**14 + 11), (1, 10**15)):
        want = 1 + 10**9 * (count + 2) // whole
        assert subject.billionths(np.array([count]), whole)[0] == want == subject.billionths(count, whole)


def test_gallop():
    rng = np.random.default_rng(1)
    for size in (0, 1, 300, 5000):
        short, long = (np.unique(rng.integers(0, 9000, n)) for n in (size, 6000))
        assert np.array_equal(subject.gallop(short, long), np.searchsorted(long, short))
        assert np.array_equal(subject.gallop(short, long[:3]), np.searchsorted(long[:3], short))
