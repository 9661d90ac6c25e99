"""Sharding, mixing and packing on small rows, against their definitions."""

import random

import pytest
from pyspark.sql import functions as F

from dealflow.llm.mixture import MAX_COPIES, mix_sources, word_count
from dealflow.llm.packing import best_lengths, pack
from dealflow.llm.shards import assign_shards


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("ab" for _ in range(rng.choice([1, 5, 30, 200]) + rng.randrange(9))),
             rng.choice(["s1", "s1", "s1", "s2", "s3", "Z", None])) for i in range(900)]
    rows += [(2000, None, "s2"), (2001, "", "empty"), (2002, "\n \x0b", None), (None, "a b", "s1"), (None, "a b", "s1"),
             (3, "a b c", "s2"), (2003, "x " * 30_000, "s3")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("own")).cache()


def test_word_count(spark):
    rows = [("", 0), (None, 0), (" \t", 0), ("a", 1), ("\na  b\x0b\r\x0cc\x85d e ", 3)]
    found = spark.createDataFrame(rows, "text string, n long").select("n", word_count("text").alias("m")).collect()
    assert all(r.n == r.m for r in found)


def test_word_count_at_the_edges_of_a_text(spark):
    rows = [("f", 1), ("my grade is f", 4), ("f is my grade", 4), ("off", 1)]
    for cut in " \t\n\x0b\x0c\r":
        rows += [(cut, 0), (f"last page{cut}", 2), (f"{cut}last page", 2), (f"{cut}f{cut}f{cut}", 2)]
    found = spark.createDataFrame(rows, "text string, n long").select("text", "n", word_count("text").alias("m")).collect()
    assert [r.text for r in found if r.n != r.m] == []


def test_shards_fit_and_are_not_split_needlessly(docs):
    found = assign_shards(docs, 4000, ["doc_id"], "text").collect()
    assert len(found) == docs.count()
    shards = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r)
    for name, rows in shards.items():
        assert sum(r.n_bytes for r in rows) == rows[0].shard_bytes and len(rows) == rows[0].shard_rows
        assert rows[0].shard_bytes <= 4000 or len(rows) == 1
        parent = name[:-1]
        if name:
            assert sum(r.n_bytes for r in found if r.shard.startswith(parent)) > 4000
    assert {r.shard for r in assign_shards(docs, 1 << 30, ["doc_id"], "text").collect()} == {""}
    assert assign_shards(docs.where("false"), 10, ["doc_id"], "text").count() == 0


def test_mixture_meets_targets(docs):
    found = mix_sources(docs).collect()
    assert len(found) == docs.count()
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= MAX_COPIES
    names = sorted(x for x in sizes if x is not None) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    expected, free, left = {}, set(names), sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] >= 3 * sizes[s]}
        if not full:
            expected |= share
            break
        expected |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    for s in names:
        assert target[s] == pytest.approx(expected[s]), s
        # The one very long document of s3 is more than its target; the others can't reach it.
        reach = target[s] if s != "s3" else min(target[s], 3 * (sizes[s] - 30_000))
        assert abs(taken[s] - reach) <= max(3, 0.01 * target[s]), s
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(docs.where("false")).count() == 0


def padding(histogram, ends):
    return sum(c * (min(e for e in ends if e >= n) - n) for n, c in histogram)


def test_best_lengths_against_all_choices():
    from itertools import combinations

    rng = random.Random(5)
    for _ in range(60):
        histogram = [(n, rng.randrange(1, 30)) for n in rng.sample(range(1, 60), rng.randrange(1, 9))]
        longest = max(n for n, _ in histogram)
        for k in (1, 2, 3, 5):
            choices = [(*c, longest) for c in combinations([n for n, _ in histogram if n < longest], min(k, len(histogram)) - 1)]
            found = best_lengths(histogram, k)
            assert len(found) <= k and padding(histogram, found) == min(padding(histogram, c) for c in choices)
    assert best_lengths([], 3) == []


def test_batches_hold_every_word_within_budget(docs):
    found = pack(docs, max_length=100, buckets=4, batch_tokens=400).collect()
    batches, words = {}, 0
    for r in found:
        words += r.n_words
        assert (r.batch is None) == (r.n_words == 0)
        if r.batch:
            batches.setdefault(r.batch, []).append(r)
    assert words == docs.select(F.sum(word_count("text"))).first()[0]
    assert len({r.padded_length for r in found if r.batch}) <= 4
    for rows in batches.values():
        assert len({r.padded_length for r in rows}) == 1 and sum(r.padded_length for r in rows) <= 400
        assert all(r.n_words <= r.padded_length for r in rows)
    assert pack(docs.where("false")).count() == 0


def test_sequences_make_up_the_texts(spark):
    gap = " " * 250
    texts = ["a b c d e f g", " \n a  b\tc\x0c d\r\ne  ", f"a{gap}b c{gap}d e", "one", "", None, "x y", "x y", "x z"]
    docs = spark.createDataFrame([(i // 2 * 2, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("copy", F.lit("own"))
    found = pack(docs, max_length=2, buckets=2, batch_tokens=4, with_text=True).collect()
    for i in (0, 2):
        parts = {}
        for r in sorted((r for r in found if r.doc_id == i and r.batch), key=lambda r: r.first_word):
            assert len(r.text.split()) == r.n_words <= 2
            parts.setdefault(r.first_word, []).append(r.text)
        whole = [t for k, t in enumerate(texts) if k // 2 * 2 == i]
        assert sum(map(len, whole)) == sum(len(t) for own in parts.values() for t in own)
    assert sorted((r.text, r.copy) for r in found if r.doc_id == 6 or r.doc_id == 8) == [("x y", 1), ("x y", 2), ("x z", 1)]
    assert [(r.text, r.copy, r.batch) for r in found if not r.n_words] in ([("", None, None), (None, None, None)], [(None, None, None), ("", None, None)])
