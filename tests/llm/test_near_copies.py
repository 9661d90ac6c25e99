"""Near-copy groups against comparing all pairs of sets."""

import random

import pytest
from pyspark.sql import functions as F

from dealflow.llm import near_copies as subject
from dealflow.llm.components import components


def expected(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("n, percent, block", [(3, 90, 4096), (5, 80, 10)])
def test_matches_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(subject, "BLOCK_SETS", block)
    rng = random.Random(percent + n)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([4, 20, 150, 700, 1100]))
        for _ in range(rng.choice([1, 3, 40])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 8]) * len(base) // 100 + rng.randrange(2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows) + 10, " ".join(copy)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "one  TWO\n"),
             (-9, rows[0][1].upper()), (8, " ".join(rng.choices(vocabulary, k=50_000)))]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x")).repartition(4)
    found = subject.near_copies(docs, n, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, n, percent)


def test_no_rows(spark):
    assert subject.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)] + [(7, 7), (5, 90), (90, 5), (91, 5)]
    random.Random(1).shuffle(chain)
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, 5: 5, 90: 5, 91: 5}
