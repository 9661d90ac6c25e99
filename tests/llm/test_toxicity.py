"""Toxicity on sentences made up for the test, with labels on whole documents only."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.llm import toxicity as subject

OFFENSIVE = ("blorgish", "krumpface", "snotwürm")  # invented insults, which also occur with other endings


def document(rng, toxic):
    vocabulary = [f"{a}{b}{c}" for a in "bdfglmnprst" for b in "aeiou" for c in ("n", "ra", "sto", "li")]
    sentences = [" ".join(rng.choices(vocabulary, k=rng.randrange(2, 12))) for _ in range(rng.randrange(1, 12))]
    if toxic:
        at = rng.randrange(len(sentences))
        sentences[at] += f" {rng.choice(OFFENSIVE)}{rng.choice(['', 'en', 'xa', 'ost'])} {rng.choice(vocabulary)}"
    return ". ".join(s.capitalize() for s in sentences) + "!"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    return [(k, document(rng, k % 5 == 0), int(k % 5 == 0)) for k in range(900)]


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows[:600]], "doc_id long, text string").withColumn("toxic", F.lit("own"))
    labels = [(k, y) for k, _, y in rows[:600]] + [(None, 1), (3, None), (10**6, 1)]
    return subject.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_documents_and_their_sentences(spark, rows, model):
    new = rows[600:]
    docs = spark.createDataFrame([(k, t) for k, t, _ in new], "doc_id long, text string").withColumn("score", F.lit("own"))
    found = {r.doc_id: r for r in subject.score_toxicity(docs, model).collect()}
    right = sum((found[k].score >= 0.5) == bool(y) for k, _, y in new)
    assert right >= 0.98 * len(new)
    blamed = [(text[s.start:s.end], text) for k, text, _ in new for s in found[k].sentences]
    assert len(blamed) >= 50
    assert sum(any(w in s.lower() for w in OFFENSIVE) and "." not in s for s, _ in blamed) >= 0.95 * len(blamed)


def test_odd_texts(spark, model):
    rows = [(None, None), (1, ""), (1, " .\n!"), (2, "Fine. " * 50_000), (3, "é. Blorgish."), (3, "é. Blorgish.")]
    found = subject.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    scores = [r.score for r in found]
    assert [r.doc_id for r in found] == [None, 1, 1, 2, 3, 3] and scores[0] == scores[1] == scores[2] < 0.5
    assert all(0 <= s <= 1 for s in scores) and scores[4] == scores[5] > 0.5
    assert [(s.start, s.end) for s in found[4].sentences] == [(3, 11)]


def test_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, None)], [(7, 1)]):
        model = subject.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score for r in subject.score_toxicity(docs, model).collect()] == [0.5, 0.5]
    one_kind = subject.fit_toxicity(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in subject.score_toxicity(docs, one_kind).collect())
    assert subject.score_toxicity(docs.where("false"), one_kind).count() == 0


def test_training_blames_the_right_feature():
    # Feature 0 is in all toxic documents, feature 1 in half of all.
    rng = np.random.default_rng(3)
    toxic = np.arange(400) % 4 == 0
    common = np.flatnonzero(rng.random(400) < 0.5)
    owner = np.concatenate([np.flatnonzero(toxic), common])
    feature = np.concatenate([np.zeros(toxic.sum(), int), np.ones(len(common), int)])
    weights, sentence, _ = subject.train(toxic, np.full(400, 3), owner, np.arange(len(owner)), feature, 2)
    assert sentence + weights[0] > 1 and sentence + weights[1] < -2
