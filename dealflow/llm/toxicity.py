"""Score texts for toxicity and locate the sentences that make them toxic.

Labels say of whole documents whether they are toxic, not which sentences are. So a document is a
bag of sentences: each has a probability of its own from its words, and the document is toxic if
at least one sentence is (noisy-or). Training on the documents' labels alone then finds out
which sentences are to blame.

Words count with their beginnings too, so that inflected forms of a word are recognised
that no labelled document holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.words import Texts, slices
from dealflow.sinks.tables import cut_lineage

#: Beginnings of words that count as features, in bytes; whole words always do.
PREFIXES = (4, 5, 6)
#: A feature must be in so many labelled documents to be judged at all.
MIN_DOCS = 5
_STEPS = 400
_RATE = 0.1
_PENALTY = 2e-5

_IN_WORD = np.arange(256) >= 128
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?\n\r")] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features (by sorted hash), of any sentence, and of a document whatever its sentences are."""

    features: np.ndarray
    weights: np.ndarray
    sentence: float
    document: float


class _Sentences:
    """The sentences with words in a slice of texts, and the features of their words."""

    def __init__(self, part: Texts):
        starts, ends = part.runs(_IN_WORD[part.data])
        marks = _ENDS_SENTENCE[part.data]
        marks[part.bounds[:-1][np.diff(part.bounds) > 0]] = True
        place = np.cumsum(marks)[starts]
        new = np.ones(len(starts), bool)
        new[1:] = place[1:] != place[:-1]
        first = np.flatnonzero(new)
        self.of_word = np.cumsum(new) - 1
        self.starts, self.ends = starts[first], ends[np.append(first[1:], len(starts)) - 1] if len(first) else starts
        #: The text that each sentence is in.
        self.owner = part.owners(self.starts)
        self._part, self._words = part, (starts, ends)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each kind of feature: the sentence and the feature, word after word."""
        starts, ends = self._words
        yield self.of_word, self._part.hashes(starts, ends, fold_case=True)
        for length in PREFIXES:
            longer = ends - starts > length
            # One more, so that the beginning of a word isn't taken for a whole word.
            yield self.of_word[longer], self._part.hashes(starts[longer], starts[longer] + length, fold_case=True) + np.uint64(1)

    def known(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a sentence and a feature's place in ``features`` that it holds, each once."""
        likely = np.zeros(1 << 16, bool)
        likely[features >> np.uint64(48)] = True
        pairs = []
        for sentence, hashes in self.features() if len(features) else ():
            maybe = likely[hashes >> np.uint64(48)]
            sentence, hashes = sentence[maybe], hashes[maybe]
            at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
            found = features[at] == hashes
            pairs.append(sentence[found] * len(features) + at[found])
        return divmod(np.unique(np.concatenate(pairs)), len(features)) if pairs else (np.zeros(0, np.int64),) * 2


def _softplus(x):
    return np.logaddexp(0, x)


def _sigmoid(x):
    return np.exp(-_softplus(-x))


def train(toxic: np.ndarray, plain: np.ndarray, owner: np.ndarray, sentence: np.ndarray, feature: np.ndarray,
          n_features: int) -> tuple[np.ndarray, float, float]:
    """Weights under which the documents' labels are likeliest, by gradient steps.

    ``toxic`` and ``plain`` hold each document's label and its number of sentences without features; ``owner`` is the
    document of each other sentence; ``sentence`` and ``feature`` list which of these holds which feature.
    """
    share = np.clip(toxic.mean(), 0.001, 0.999)
    at = np.concatenate([np.full(n_features, 1.0), [-5.0, np.log(share / (1 - share)) - 1]])
    speed, scale = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, _STEPS + 1):
        z = at[-2] + np.bincount(sentence, at[feature], len(owner))
        survival = -_softplus(at[-1]) - plain * _softplus(at[-2]) - np.bincount(owner, _softplus(z), len(toxic))
        blame = np.where(toxic, -1 / np.expm1(np.maximum(-survival, 1e-9)), 1.0)  # by how much the loss grows with each sentence's odds
        by_sentence = blame[owner] * _sigmoid(z)
        slope = np.concatenate([np.bincount(feature, by_sentence[sentence], n_features),
                                [by_sentence.sum() + (blame * plain).sum() * _sigmoid(at[-2]), blame.sum() * _sigmoid(at[-1])]]) / len(toxic)
        slope[:-2] += _PENALTY * at[:-2]
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.999 * scale + 0.001 * slope**2
        at -= _RATE * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        at[:-2] = np.maximum(at[:-2], 0)  # a harmless word doesn't excuse an offensive one
    return at[:-2], float(at[-2]), float(at[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, max_features: int = 10_000,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from documents labelled 1 (toxic) or 0.

    At most ``max_docs`` labelled ids are used, those with the smallest hashes; and the ``max_features``
    words and beginnings of words that tell toxic documents best. Null ids and labels are left out; of several labels
    for one id the largest counts. Without labelled documents the model scores every text 0.5.
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) > 0).alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(max_docs))
    # Broadcast: the limit bounds it.
    sample = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
                         .select("toxic", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                own = _Sentences(part)
                for sentence, hashes in own.features():
                    text = own.owner[sentence]
                    order = np.lexsort((text, hashes))
                    text, hashes = text[order], hashes[order]
                    new = np.ones(len(text), bool)
                    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
                    text, hashes = text[new], hashes[new]
                    found, at = np.unique(hashes, return_inverse=True)
                    bad = np.bincount(at, toxic[part.first + text], len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(found)) - bad)],
                                                     names=["feature", "bad", "good"])

    n_bad, n_good = sample.select(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    found = np.zeros(0, np.uint64)
    if n_bad and n_good:
        counts = cut_lineage(sample.mapInArrow(count, "feature long, bad long, good long").groupBy("feature")
                             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(f"bad + good >= {MIN_DOCS}"))
        # Twice the log-likelihood ratio between a feature that depends on the label and one that doesn't.
        n = n_bad + n_good
        cells = [("bad", n_bad, "(bad + good)"), ("good", n_good, "(bad + good)"),
                 (f"({n_bad} - bad)", n_bad, f"({n} - bad - good)"), (f"({n_good} - good)", n_good, f"({n} - bad - good)")]
        ratio = " + ".join(f"if({x} > 0, 2 * {x} * ln({x} * {n}D / ({side}D * {row})), 0)" for x, side, row in cells)
        # Chance alone lets about one of so many features pass.
        least = 2 * np.log(max(counts.count(), 2))
        best = (counts.where(f"bad * {n_good}D > good * {n_bad}D").select("feature", F.expr(ratio).alias("ratio"))
                .where(F.col("ratio") >= float(least)).orderBy(F.desc("ratio"), "feature").limit(max_features))
        found = np.sort(np.array([r.feature for r in best.collect()], np.int64).view(np.uint64))
    features = found

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                own = _Sentences(part)
                sentence, feature = own.known(features)
                held = np.unique(sentence)
                plain = np.bincount(own.owner, minlength=len(part)) - np.bincount(own.owner[held], minlength=len(part))
                cuts = np.searchsorted(own.owner[sentence], np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(part.first, len(part)), pa.array(plain),
                     *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (sentence, feature))],
                    names=["toxic", "plain", "sentences", "features"])

    # As many rows as documents chosen; of their texts, only where chosen features are.
    rows = sample.mapInArrow(extract, "toxic boolean, plain long, sentences binary, features binary").toArrow()
    toxic, plain = (rows.column(c).to_numpy() for c in ("toxic", "plain"))
    if not len(toxic):
        return ToxicityModel(features, np.zeros(0), -np.inf, 0.0)
    held = [np.frombuffer(x, np.int64) for x in rows.column("sentences").to_pylist()]
    document = np.repeat(np.arange(len(held)), [len(x) for x in held])
    pairs, sentence = np.unique(np.stack([document, np.concatenate(held)]), axis=1, return_inverse=True)
    feature = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.int64)
    return ToxicityModel(features, *train(toxic.astype(bool), plain, pairs[0], sentence.ravel(), feature, len(features)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic, and its offending sentences.

    Returns a row per row of ``docs``: its id, ``score`` and ``sentences``: start, end and score of those that are
    more likely offensive than not. Places are in characters, from a sentence's first word to the end of its last. A text
    that is null or without words has the score of a document of which nothing is known. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                own = _Sentences(part)
                sentence, feature = own.known(model.features)
                z = model.sentence + np.bincount(sentence, model.weights[feature], len(own.owner))
                survival = -_softplus(model.document) - np.bincount(own.owner, _softplus(z), len(part))
                bad = np.flatnonzero(z >= 0)
                characters = np.append(0, np.cumsum((part.data & 0xC0) != 0x80)) if len(bad) else None
                found: list[list[dict]] = [[] for _ in range(len(part))]
                for k in bad:
                    text = own.owner[k]
                    start, end = characters[[own.starts[k], own.ends[k]]] - characters[part.bounds[text]]
                    found[text].append({"start": int(start), "end": int(end), "score": float(_sigmoid(z[k]))})
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(part)), pa.array(-np.expm1(survival)),
                                                  pa.array(found, pa.list_(span))], names=[id_col, "score", "sentences"])

    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {id_type}, score double, sentences array<struct<start: bigint, end: bigint, score: double>>")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out, by the id's checksum."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
