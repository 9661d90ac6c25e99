"""Passage removal against a plain version that holds every window in a dictionary."""

import random

import pytest
from pyspark.sql import functions as F

from dealflow.llm.repeats import drop_repeats


def expected(rows, length):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k:k + length]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - length + 1):
            if first[tuple(own[k:k + length])] < i:
                gone.update(range(k, k + length))
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


@pytest.mark.parametrize("length", [5, 13])
def test_matches_plain_version(spark, length):
    rng = random.Random(length)
    pool = [" ".join(rng.choices("abcdefgh", k=30)) for _ in range(6)]
    rows = [(i, "\n".join(rng.choices(pool, k=2)) + " é x\t" + " ".join(rng.choices("abc", k=rng.randrange(40))))
            for i in range(150)]
    rows += [(500, None), (501, ""), (502, " \n\t"), (503, rows[3][1]), (504, rows[3][1]), (505, "one two"),
             (506, " ".join(rng.choices("abcdefghijklm", k=60_000))), (-7, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keys", F.lit(1)).repartition(5)
    found = drop_repeats(docs, length).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected(rows, length)
    assert all(sum(s.end - s.start for s in r.removed) == r.n_removed for r in found)


def test_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (None, text), (3, text)], "doc_id long, text string")
    assert [r.n_removed for r in drop_repeats(docs).collect()] == [0, 0, 0]
    assert drop_repeats(docs.where("false")).count() == 0
