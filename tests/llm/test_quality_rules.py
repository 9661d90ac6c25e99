"""Text statistics and the rule cascade against plain Python."""

import collections
import random
import re

from pyspark.sql import functions as F

from dealflow.llm.quality import RULES, apply_rules, measure, ordered, with_statistics

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = collections.Counter(windows)
    covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), len(lines))


def test_statistics_and_verdicts(spark):
    rng = random.Random(2)
    pieces = ["a", "bé", "ß#", "x\n", " ", "\t", "\n", "\r\n", "one two", "\x85", "a b c d e f\n", "|", " "]
    rows = [(i, "".join(x + rng.choice(["", " "]) for x in rng.choices(pieces, k=rng.choice([2, 9, 60])))) for i in range(400)]
    rows += [(900, None), (901, ""), (901, ""), (None, "\n"), (902, " ".join(map(str, range(100_000)))),
             (903, "word " * 50_000), (904, "supercalifragilistic" * 3 + " " + "x" * 900 + " a b c d e f g h i j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("own")).repartition(3)
    found = with_statistics(docs.withColumn("copy", F.col("text")), NAMES).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r[n] for n in NAMES) == plain(r.copy), r.doc_id

    def rejected(text):
        n, chars, symbols, dup, repeat, lines = plain(text)
        return (n < 10 or 100 * repeat > 20 * n or 10 * symbols > n or 2 * dup > lines
                or chars < 2 * n or chars > 15 * n)

    judged = apply_rules(docs).collect()
    assert len(judged) == len(rows) and all(r.n_words == "own" for r in judged)
    assert all((r.rejected_by is not None) == rejected(r.text) for r in judged)
    assert apply_rules(docs.where("false")).count() == 0


def test_rules_run_by_rejection_per_cost(spark):
    docs = spark.createDataFrame([(k, "too short") for k in range(50)], "doc_id long, text string")
    found = measure(docs)
    assert found["too_short"][1] == 1.0 and found["mostly_symbols"][1] == 0.0
    assert ordered(RULES, {r.name: (1.0 + k, 0.5) for k, r in enumerate(RULES)}) == RULES
    assert ordered(RULES[:2], {"too_short": (1.0, 0.1), "repetitive": (2.0, 0.9)}) == (RULES[1], RULES[0])
