"""Quality rules on documents, run as a cascade that stops at the first failure.

Each rule looks at one statistic of a text. A document is kept if no rule rejects it, so
the order of the rules doesn't change the outcome, only the work: on a sample, every
rule's cost and the share of documents that it rejects are measured, and the rules run
by falling rejection per cost. A statistic is computed when the first rule needs it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.words import IN_WORD, Texts, mix, slices

#: Documents on which costs and rejections are measured.
SAMPLE_ROWS = 2000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For records in text order: whether the same text has an equal one before, and one anywhere else."""
    key = mix(owner.astype(np.uint64)) ^ hashes
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    before, twin = np.zeros(len(key), bool), np.zeros(len(key), bool)
    before[order[1:]] = same
    twin[order[1:]] |= same
    twin[order[:-1]] |= same
    return before, twin


class Statistics:
    """Statistics of a slice of texts, each an array with a number per text, computed once when asked for."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self._words = None
        self._known: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = getattr(self, f"_{name}")()
        return self._known[name]

    def _hashed(self):
        self._words = self._words or self.texts.words()
        return self._words

    def _n_words(self) -> np.ndarray:
        return self._hashed().counts

    def _word_chars(self) -> np.ndarray:
        data = self.texts.data
        return _sums(IN_WORD[data] & _STARTS_CHARACTER[data], self.texts.bounds)

    def _n_symbols(self) -> np.ndarray:
        return _sums(_SYMBOL[self.texts.data], self.texts.bounds)

    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Texts of the lines that have a word, and the lines' hashes."""
        starts, ends = self.texts.runs(self.texts.data != ord("\n"))
        words = np.append(0, np.cumsum(IN_WORD[self.texts.data]))
        full = words[ends] > words[starts]
        starts, ends = starts[full], ends[full]
        return self.texts.owners(starts), self.texts.hashes(starts, ends)

    def _n_lines(self) -> np.ndarray:
        return np.bincount(self._lines()[0], minlength=len(self.texts))

    def _n_dup_lines(self) -> np.ndarray:
        owner, hashes = self._lines()
        return np.bincount(owner[_repeats(owner, hashes)[0]], minlength=len(self.texts))

    def _n_repeat_words(self) -> np.ndarray:
        words = self._hashed()
        starts, owner, hashes = words.windows(5)
        found = starts[_repeats(owner, hashes)[1]]
        change = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(change, found, 1)
        np.add.at(change, found + 5, -1)
        return _sums(np.cumsum(change)[:-1] > 0, words.bounds)


@dataclass(frozen=True)
class Rule:
    """Rejects the documents for which ``fails`` holds, given the statistics of their slice."""

    name: str
    fails: Callable[[Statistics], np.ndarray]


BASE_RULES = (
    Rule("too_short", lambda s: s["n_words"] < 10),
    Rule("repetitive", lambda s: 100 * s["n_repeat_words"] > 20 * s["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("mostly_symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    Rule("repeated_lines", lambda s: 2 * s["n_dup_lines"] > s["n_lines"]),
    Rule("odd_word_length", lambda s: (s["word_chars"] < 2 * s["n_words"]) | (s["word_chars"] > 15 * s["n_words"])),
)


def measure(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS,
            text_col: str = "text") -> dict[str, tuple[float, float]]:
    """Seconds per document and share of documents rejected for each rule, on about ``sample_rows`` rows."""
    rows = docs.count()
    sample = docs.select(F.col(text_col).alias("text"))
    if rows > sample_rows:
        sample = sample.sample(sample_rows / rows, seed=1)
    names = [r.name for r in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                for rule in rules:
                    began = time.perf_counter()
                    rejected = int(rule.fails(Statistics(part)).sum())
                    yield pa.RecordBatch.from_pydict({"name": [rule.name], "n": [len(part)], "rejected": [rejected],
                                                      "seconds": [time.perf_counter() - began]})

    sums = sample.mapInArrow(run, "name string, n long, rejected long, seconds double").groupBy("name").agg(
        F.sum("n").alias("n"), F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds"))
    found = {r["name"]: (r["seconds"] / r["n"], r["rejected"] / r["n"]) for r in sums.collect()}
    return {name: found.get(name, (0.0, 0.0)) for name in names}


def ordered(rules: tuple[Rule, ...], measured: dict[str, tuple[float, float]]) -> tuple[Rule, ...]:
    """The rules by falling share of documents rejected per second."""
    return tuple(sorted(rules, key=lambda r: -measured[r.name][1] / max(measured[r.name][0], 1e-12)))


def _cascade(part: Texts, rules: tuple[Rule, ...]) -> np.ndarray:
    """The number of the first rule that rejects each text, or -1; rejected texts skip the rules after it."""
    verdict = np.full(len(part), -1)
    left = np.arange(len(part))
    stats = Statistics(part)
    for k, rule in enumerate(rules):
        failed = rule.fails(stats)
        verdict[left[failed]] = k
        if failed.any():
            left = left[~failed]
            if not len(left):
                break
            lengths = np.diff(part.bounds)[~failed]
            inside = np.repeat(~failed, np.diff(part.bounds))
            part = Texts(0, part.data[inside], np.append(0, np.cumsum(lengths)))
            stats = Statistics(part)
    return verdict


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                verdict_col: str = "rejected_by") -> DataFrame:
    """``docs`` with the name of a rule that rejects the text, or null, in ``verdict_col``.

    All rows and columns stay; a column that is already named ``verdict_col`` is replaced.
    A null text counts as empty. Which of several failed rules is named depends on their
    measured order; whether one is named does not.
    """
    docs = docs.drop(verdict_col)
    rules = ordered(rules, measure(docs, rules, text_col=text_col))
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [r.name for r in rules]
        for batch in batches:
            verdict = [names[k] if k >= 0 else None for part in slices(batch.column(at)) for k in _cascade(part, rules)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(verdict, pa.string())],
                                             names=[*batch.schema.names, verdict_col])

    return docs.mapInArrow(run, docs.withColumn(verdict_col, F.lit(None).cast("string")).schema)


def with_statistics(docs: DataFrame, names: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the named statistics of each whole text as bigint columns."""
    at = docs.columns.index(text_col)
    out = docs.drop(text_col, *names)
    kept = out.columns
    keep = [docs.columns.index(c) for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s[n] for n in names] for s in map(Statistics, slices(batch.column(at)))]
            columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), *map(pa.array, columns)],
                                             names=[*kept, *names])

    for name in names:
        out = out.withColumn(name, F.lit(0).cast("long"))
    return docs.mapInArrow(run, out.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    judged = apply_rules(docs)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = with_statistics(judged, names)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return found.select("doc_id", *names, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))
