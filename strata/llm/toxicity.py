"""Find toxic passages by maximum-scoring segment search, and score texts by them.

1. Every word gets a score: the log-odds that a text with it is toxic, with a
   Dirichlet prior that pulls rare words to 0.  Word beginnings are scored too,
   so an unseen inflection of a known insult still counts.
2. A linear-time scan finds all maximal segments of a text whose scores add up
   to more than those of any longer or shorter segment around them.
3. Long texts have high segments by chance alone.  The best segment of a clean
   text follows an extreme-value distribution whose location grows with the
   logarithm of the text's length; passages are judged against it.
4. A logistic curve turns the evidence into a score between 0 and 1.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.steps import saved
from strata.llm.words import portions

# Most labelled texts that the model is fitted on; two thirds set the word scores, the rest the curve.
SAMPLE = 30_000
PREFIXES = (3, 4, 5, 6)
# A form tells something only if its log-odds lie this many standard errors from 0.
MIN_CERTAINTY = 3.5
# Weight of the prior, in texts: what a word counts as seen at the labels' overall rate.
PRIOR = 5.0
# Taken off every word's score, so that a segment of ordinary words adds up to less than 0.
DRIFT = 2.0

_WORD = re.compile(r"[^\W\d_]+")
_EULER = 0.5772156649
_RESULT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("passages", T.ArrayType(T.StructType([
        T.StructField("first_word", T.IntegerType()), T.StructField("end_word", T.IntegerType()),
        T.StructField("evidence", T.DoubleType())]))),
])


def _forms(word: str) -> list[str]:
    """A word, and its beginnings marked as such."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)]


@dataclass
class ToxicityModel:
    """Word scores with their certainty, the clean texts' extreme-value distribution, and the final curve."""

    scores: dict[str, tuple[float, float]] = field(default_factory=dict)
    scale: float = 1.0
    log_k: float = 0.0
    slope: float = 0.0
    intercept: float = -10.0
    drift: float = DRIFT

    def word_score(self, word: str) -> float:
        """Score of the form of ``word`` that the labelled texts tell most about."""
        known = [self.scores[f] for f in _forms(word) if f in self.scores]
        return max(known, key=lambda s: abs(s[1]))[0] - self.drift if known else -self.drift

    def evidence(self, segment: float, n_words: int) -> float:
        """How far a segment's score lies beyond the best one expected in a clean text of this length."""
        return self.scale * segment - self.log_k - np.log(max(n_words, 1))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -30, 30))))


class _Scores(dict):
    """Word scores, worked out when a word is first met."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model

    def __missing__(self, word: str) -> float:
        if len(self) > 200_000:  # about 40 MB
            self.clear()
        score = self[word] = self._model.word_score(word)
        return score


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, sum), in order, in linear time.

    Keeps a stack of candidate segments with the running sums at both ends.  A
    new positive score starts a candidate, which swallows earlier ones as long
    as that raises its sum.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    stack: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, end, next candidate to compare
    for i in np.flatnonzero(scores > 0).tolist():
        left, right, first = float(sums[i]), float(sums[i + 1]), i
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][0] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][1] >= right:
                stack.append((left, right, first, i + 1, j))
                break
            left, first = stack[j][0], stack[j][2]
            del stack[j:]
    return [(first, end, right - left) for left, right, first, end, _ in stack]


def _words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


def _segments(text: str | None, scores: _Scores) -> tuple[int, list[tuple[int, int, float]]]:
    words = _words(text)
    return len(words), maximal_segments(np.fromiter(map(scores.__getitem__, words), float, len(words)))


def _total_evidence(model: ToxicityModel, n_words: int, segments: list[tuple[int, int, float]]) -> float:
    """The best segment's evidence, plus that of every further significant one."""
    found = sorted((model.evidence(s, n_words) for _, _, s in segments), reverse=True) or [model.evidence(0.0, n_words)]
    return found[0] + sum(e for e in found[1:] if e > 0)


def _count_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in portions(batches, "text"):
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for label in (0, 1):
            for text in batch["text"][batch["label"] == label]:
                for form in {f for word in set(_words(text)) for f in _forms(word)}:
                    counts[form][label] += 1
        yield pd.DataFrame([(f, c, t) for f, (c, t) in counts.items()], columns=["form", "clean", "toxic"])


def _fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve by Newton's method, with a weak pull to 0."""
    x = np.column_stack([np.clip(evidence, -20, 20), np.ones(len(evidence))])
    beta, ridge = np.zeros(2), np.diag([0.1, 1e-3])
    for _ in repeat(None, 50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (label - p) - ridge @ beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        drift: float = DRIFT) -> ToxicityModel:
    """Fit a model on at most ``SAMPLE`` of the labelled texts.

    ``labels`` has a row per labelled document with 1 for toxic and 0 for clean;
    other values, NULLs and documents without a row don't count.  The sample is
    the same in every run: the documents whose ids have the lowest hashes.
    Without texts of both labels, the model finds every text clean.
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
              .groupBy(F.col(doc_id).alias("labelled_id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(SAMPLE))
    sample = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                   .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
                   .select("text", "label", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) > 0).alias("for_words")),
                   "toxicity-sample")

    counts = saved(sample.where("for_words").select("text", "label")
                   .mapInPandas(_count_forms, "form string, clean long, toxic long")
                   .groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                   .where(F.col("clean") + F.col("toxic") >= 3), "toxicity-words")
    texts = {r["label"]: r["n"] for r in sample.where("for_words").groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(texts) < 2:
        return ToxicityModel()
    share = texts[1] / (texts[0] + texts[1])
    toxic, clean = F.col("toxic") + PRIOR * share, F.col("clean") + PRIOR * (1 - share)
    odds = F.log(toxic / clean) - float(np.log(share / (1 - share)))
    rows = (counts.select("form", odds.alias("score"), (odds / F.sqrt(1 / toxic + 1 / clean)).alias("certainty"))
            .where(F.abs("certainty") >= MIN_CERTAINTY).collect())
    model = ToxicityModel({r["form"]: (r["score"], r["certainty"]) for r in rows}, drift=drift)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model)
        for batch in portions(batches, "text"):
            found = [_segments(t, scores) for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "n_words": [n for n, _ in found],
                                "sums": [[s for _, _, s in segments] for _, segments in found]})

    held = (sample.where("NOT for_words").select("text", "label")
            .mapInPandas(best, "label int, n_words long, sums array<double>").toPandas())
    clean_texts = held[(held["label"] == 0) & (held["n_words"] > 0)]
    if not len(clean_texts) or not (held["label"] == 1).any():
        return ToxicityModel()
    highest = np.array([max(s, default=0.0) for s in clean_texts["sums"]])
    logs = np.log(clean_texts["n_words"].to_numpy(float))
    # Moments of the extreme-value distribution: its spread gives the scale, its mean the location.
    model.scale = float(np.pi / np.sqrt(6) / max(highest.std(), 0.25))
    model.log_k = float(model.scale * highest.mean() - logs.mean() - _EULER)
    evidence = np.array([_total_evidence(model, n, [(0, 0, s) for s in sums]) for n, sums in zip(held["n_words"], held["sums"])])
    model.slope, model.intercept = _fit_curve(evidence, held["label"].to_numpy(float))
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct column: ``score`` from 0 to 1, and ``passages``, each significant segment.

    A passage has its first word, its end (exclusive) and its evidence; words
    are runs of letters, counted from 0.  A NULL text or one without words has
    no passages and the score of a text without any evidence.
    """
    @F.pandas_udf(_RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _Scores(model)
        for texts in portions(batches):
            rows = []
            for text in texts:
                n, segments = _segments(text, scores)
                rows.append((model.probability(_total_evidence(model, n, segments)), [
                    {"first_word": a, "end_word": b, "evidence": float(e)}
                    for a, b, s in segments if (e := model.evidence(s, n)) > 0]))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    return score(text)
