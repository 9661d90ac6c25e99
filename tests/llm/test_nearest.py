"""Nearest vectors against computing every inner product."""

import math
import random

from pyspark.sql import functions as F

from dealflow.llm import nearest as subject


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(subject, "BLOCK_ROWS", 150)
    monkeypatch.setattr(subject, "QUERY_ROWS", 20)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(600)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(60)]
    odd = [(5000, None), (5001, []), (5002, [1.0] * 5 + [None]), (5003, [math.nan] + [1.0] * 5),
           (5004, [math.inf] + [1.0] * 5), (5005, [1.0, 2.0]), (None, [9.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("x", F.lit(1))
    single = {r.vec_id: [math.floor(1024 * v) for v in r.embedding] for r in vectors.where("vec_id < 5000").collect()}
    found = {}
    for r in subject.nearest(vectors, vectors.where("vec_id % 10 = 0"), k=7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == [i for i in sorted(single) if i % 10 == 0]
    for q, got in found.items():
        best = sorted((-sum(a * b for a, b in zip(single[q], v)), i) for i, v in single.items() if i != q)[:7]
        assert sorted(got) == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [-2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in subject.nearest(vectors, vectors.where("vec_id = 1")).collect()] == [(1, 1, 2, -2048 * 1024)]
    assert subject.nearest(vectors.where("false"), vectors).count() == 0
