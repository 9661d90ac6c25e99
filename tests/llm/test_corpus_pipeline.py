"""Stages of the corpus pipeline on rows made up for the test."""

import random

import pytest

import corpus_pipeline as subject

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t) if t is not None else None) for i, t, s in rows], SCHEMA)


def test_near_copies_with_shared_ids(spark):
    rows = [(1, words("a")), (1, words("a")),           # loaded twice
            (2, words("a") + " more"), (2, words("b")),  # one id, two texts; the first is a near copy of 1
            (3, words("b")), (4, ""), (4, ""), (5, ""), (None, words("a")), (None, words("a"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in subject.keep_one_of_near_copies(spark, docs, "").collect()]
    assert sorted(found, key=str) == sorted(
        [(1, words("a")), (2, words("b")), (4, ""), (5, ""), (None, words("a")), (None, words("a"))], key=str)


def test_bad_texts_go_and_good_ones_stay(spark):
    good = ("The harbour was quiet that morning, and the boats came in one after another with their catch. "
            "People waited on the pier to buy fish for the market, while children counted the gulls on the roofs.")
    docs = docs_of(spark, [(1, good, "a"), (2, "ha " * 300, "a"), (3, "", "a"), (4, None, "b"), (None, good, None)])
    kept = subject.keep_good_texts(spark, docs, "")
    assert kept.columns == docs.columns and sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, good), (1, good)]


def test_personal_data_is_masked(spark):
    docs = docs_of(spark, [(1, "mail a@b.co now", "a"), (1, None, "a"), (None, "clean", None)])
    masked = subject.mask_persons(spark, docs, "")
    assert masked.columns == docs.columns
    assert sorted((r.text or "", r.n_chars or 0) for r in masked.collect()) == [("", 0), ("clean", 5), ("mail [email] now", 16)]


def test_documents_that_share_an_id_have_their_own_copies(spark):
    rng = random.Random(2)
    rows = [(k // 2, words(f"w{k}x", rng.randrange(20, 90)), rng.choice(["a", "a", "b", "c", None])) for k in range(200)]
    docs = docs_of(spark, rows)
    copies = {(r["doc_id"], r["source"], r["size"]): r.copies for r in subject.mix_sources(docs).collect()}
    mixed = subject.balance_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    found = [r.text for r in mixed.collect()]
    assert all(found.count(t) == copies[i, s, len(t.split())] for i, t, s in rows)


@pytest.mark.parametrize("rows", [0, 40])
def test_all_stages_carry_masked_text_to_the_end(spark, tmp_out, rows):
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("har", "mor", "ning", "boat", "sea", "fi", "cat", "gul") for b in ("", "ed", "ly", "er", "ness", "ful")]
    texts = [". ".join(" ".join(rng.sample(vocabulary, 9)).capitalize() for _ in range(8)) + " the and of to a@b.co." for _ in range(rows)]
    docs_of(spark, [(i, t, "s") for i, t in enumerate(texts)]).write.parquet(f"{tmp_out}/documents.parquet")
    found = subject.run(spark, tmp_out)
    assert {"doc_id", "text", "copy", "batch"} <= set(found.columns)
    found = found.collect()
    masked = {t.replace("a@b.co", "[email]") for t in texts}
    assert {r.text for r in found} <= masked and len({r.text for r in found}) >= 0.9 * rows
    assert all(r.copy == 1 for r in found)
