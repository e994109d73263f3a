"""Toxic documents, learnt from labels of whole documents.

A label says that a document is toxic, not where. Each document is taken as a
bag of sentences; a sentence's score comes from its words and word beginnings,
and the document's score is the chance that at least one sentence is toxic
(noisy-or). Training on document labels so teaches scores of sentences, which
then show where a rejected document offends.

A long document has many sentences with a word that only a few toxic documents
happened to use. They must not add up to a toxic one. So a sentence without
evidence scores zero, features that chance can explain count less, and only
sentences that offend by themselves add up when a document is judged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.staging import read_table, prepare_workers

#: Labelled documents of each class that the model is fitted on, at most. Scoring covers every document.
TRAINING_DOCS = 1500
REJECT_SCORE = 0.7
OFFENDING_SCORE = 0.5

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5, 6)
#: A feature must be in this share of the toxic training documents (two at least), and so many times as frequent
#: there as elsewhere.
MIN_SHARE, MIN_RATIO, MAX_FEATURES = 0.002, 8.0, 20_000
STEPS, RATE, SHRINK = 300, 0.1, 1e-3
MEMO_WORDS = 300_000
RESULT = "score double, sentences array<struct<start:int,end:int,score:double>>"


def features(word: str) -> list[str]:
    """The word and its beginnings, which stand for unseen forms of it."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]


@dataclass
class Model:
    """Weights of features that speak for toxicity; sentences without any count as harmless."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        self.known: dict[str, tuple[str, ...]] = {}

    def marks(self, word: str) -> tuple[str, ...]:
        if len(self.known) >= MEMO_WORDS:
            self.known.clear()
        found = self.known[word] = tuple(f for f in features(word) if f in self.weights)
        return found

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """``(start, end, score)`` of the sentences with any known feature."""
        known, found, lower = self.known, [], text.lower()
        if len(lower) != len(text):  # a few letters have longer lower-case forms
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for match in SENTENCE.finditer(lower):
            marks = set()
            for word in WORD.findall(match[0]):
                hit = known.get(word)
                if hit is None:
                    hit = self.marks(word)
                if hit:
                    marks.update(hit)
            if marks:
                logit = self.bias + sum(self.weights[m] for m in sorted(marks))
                harm = max(0.0, np.logaddexp(0, logit) - np.logaddexp(0, self.bias))
                found.append((match.start(), match.end(), float(-np.expm1(-harm))))
        return found


def noisy_or(scores: Iterable[float]) -> float:
    """The chance that one of the sentences is toxic. Without any that offends by itself, it is the highest score."""
    scores = list(scores)
    offending = [s for s in scores if s >= OFFENDING_SCORE]
    return float(1 - np.prod([1 - s for s in offending])) if offending else max(scores, default=0.0)


def surprise(inside: int, outside: int, share: float) -> float:
    """How unlikely it is, as minus a logarithm, that chance puts so many of a feature's documents among the toxic ones.

    ``share`` is the toxic share of all documents (the bound is Chernoff's).
    """
    total = inside + outside
    clean = outside * np.log(outside / total / (1 - share)) if outside else 0.0
    return float(inside * np.log(inside / total / share) + clean)


def fit(texts: list[str], toxic: list[int]) -> Model:
    """Fit sentence weights so that noisy-or over sentences gives the documents' labels."""
    labels = np.array(toxic, dtype=bool)
    guilty, clean = ([t.lower() for t, y in zip(texts, labels) if y == label] for label in (True, False))

    def marks(text: str) -> set[str]:
        return {f for word in set(WORD.findall(text)) for f in features(word)}

    # most features are words of a single document: they are counted, but only frequent ones are held per sentence
    inside: Counter[str] = Counter()
    for text in guilty:
        inside.update(marks(text))
    inside = Counter({f: n for f, n in inside.items() if n >= max(2, MIN_SHARE * len(guilty))})
    likely = set(inside)
    outside: Counter[str] = Counter()
    for text in clean:
        outside.update(marks(text) & likely)
    n_in, n_out = max(1, len(guilty)), max(1, len(clean))
    ratio = {f: inside[f] / n_in / ((outside[f] + 0.5) / n_out) for f in likely}
    chosen = sorted((f for f in likely if ratio[f] >= MIN_RATIO), key=lambda f: (-ratio[f], f))[:MAX_FEATURES]
    place = {f: i for i, f in enumerate(chosen)}
    if not place:
        return Model({}, 0.0)

    doc_of, sentence_of, feature_of, y = [], [], [], []
    for label, text in [*((1, t) for t in guilty), *((0, t) for t in clean)]:
        hits = [h for h in ([place[f] for f in sorted(marks(s)) if f in place] for s in SENTENCE.findall(text)) if h]
        if hits:
            for hit in hits:
                sentence_of += [len(doc_of)] * len(hit)
                feature_of += hit
                doc_of.append(len(y))
            y.append(label)
    docs, rows, columns, y = map(np.array, (doc_of, sentence_of, feature_of, y))

    # gradient descent with moment estimates on the documents' log loss; the last weight is the bias
    weights = np.append(np.full(len(place), 0.5), -2.0)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        logits = np.bincount(rows, weights[columns], len(docs)) + weights[-1]
        # a sentence counts by what its features add to the bias, so that many harmless ones don't add up
        harm = np.maximum(0, np.logaddexp(0, logits) - np.logaddexp(0, weights[-1]))
        harmless = np.bincount(docs, harm, len(y))  # minus the log of the chance of no toxic sentence
        pull = np.where(y == 1, -1 / np.expm1(np.maximum(harmless, 1e-6)), 1.0)[docs] * (harm > 0) / len(y)
        slope = pull / (1 + np.exp(-logits))
        gradient = np.append(np.bincount(columns, slope[rows], len(place)),
                             slope.sum() - pull.sum() / (1 + np.exp(-weights[-1]))) + SHRINK / len(y) * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    # chance alone is expected to bring about one of all features tried this far
    needed = np.log1p(len(likely))
    sure = np.array([min(1.0, surprise(inside[f], outside[f], n_in / (n_in + n_out)) / needed) for f in chosen])
    return Model(dict(zip(chosen, (weights[:-1] * sure ** 2).tolist())), float(weights[-1]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> Broadcast:
    """Fit on at most ``limit`` labelled documents of each class, chosen by a hash of their id.

    Labels or documents that are null or have no partner are left out; without
    any toxic document no text will score above zero.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
              for label in (0, 1)]
    rows = (docs.where("text IS NOT NULL").select("doc_id", "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").orderBy("doc_id").collect())
    return spark.sparkContext.broadcast(fit([r.text for r in rows], [r.toxic for r in rows]))


def toxicity(text: Column, model: Broadcast) -> Column:
    """The document's score and its sentences that offend; null and empty texts score zero."""
    prepare_workers()

    @F.pandas_udf(RESULT)
    def score(texts: pd.Series) -> pd.DataFrame:
        scored = [model.value.sentences(t or "") for t in texts]
        return pd.DataFrame({
            "score": [noisy_or(s for _, _, s in found) for found in scored],
            "sentences": [[dict(zip(("start", "end", "score"), s)) for s in found if s[2] >= OFFENDING_SCORE]
                          for found in scored]})
    return score(text)


def is_held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, sentences)`` for each row of ``docs (doc_id, text)``.

    ``sentences`` are the places that offend. Other columns are ignored;
    repeated rows and rows without ``doc_id`` are scored like others.
    """
    model = fit_on_labels(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "found.score",
                         (F.col("found.score") >= REJECT_SCORE).cast("int").alias("predicted"), "found.sentences")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
