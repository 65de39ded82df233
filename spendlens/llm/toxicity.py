"""Toxicity severity of texts by cumulative-link ordinal regression over sparse word features.

A text's features are its distinct words and the beginnings of those words. One weight vector is shared by all
ordered severity thresholds: P(severity >= k) = sigmoid(features . weights - threshold_k). The expected severity is
the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+").findall
PREFIXES = (4, 5, 6)
SAMPLE_ROWS = 20_000
GRADES = 3  # severities of toxic texts
KEPT = 100_000  # word weights that a worker remembers
PREDICTION = "struct<severity: double, toxic: double>"


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, the latter marked with a trailing dash."""
    return [word, *(word[:n] + "-" for n in PREFIXES if len(word) >= n)]


def text_features(text: str | None) -> Counter:
    """Number of distinct words behind each feature; a null text has none."""
    return Counter(f for word in set(WORDS((text or "").lower())) for f in word_features(word))


@dataclass
class SeverityModel:
    """Weights per feature and rising thresholds, one for each severity above 0."""

    weights: dict[str, float]
    thresholds: np.ndarray
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_weight(self, word: str) -> float:
        weight = self.known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return weight

    def score(self, text: str | None) -> float:
        known = self.known
        return sum([known[w] if w in known else self.word_weight(w) for w in set(WORDS((text or "").lower()))])

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """P(severity >= k) for k = 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def fit_ordinal(rows: list[dict[int, float]], severity: np.ndarray, n_features: int, ridge: float = 0.02,
                steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of the severities (Adam on the full sample)."""
    grades = np.unique(severity)
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    columns = np.array([c for r in rows for c in r], dtype=np.int64)
    values = np.array([v for r in rows for v in r.values()], dtype=np.float64)
    rank = np.searchsorted(grades, severity)
    n_cuts = max(len(grades) - 1, 1)
    above = np.array([(rank >= k).mean() for k in range(1, n_cuts + 1)]).clip(1e-6, 1 - 1e-6)
    first = np.log((1 - above) / above)
    # thresholds stay in order: the first one, then positive gaps
    theta = np.concatenate([np.zeros(n_features), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        gaps = np.exp(theta[n_features + 1:])
        cuts = theta[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(at, values * theta[columns], minlength=len(rows))
        tail = 1 / (1 + np.exp(np.clip(np.append(cuts, np.inf) - score[:, None], -500, 500)))
        tail = np.column_stack([np.ones(len(rows)), tail])
        slope = tail * (1 - tail)
        own = np.arange(len(rows))
        chance = np.maximum(tail[own, rank] - tail[own, rank + 1], 1e-12)
        to_score = (slope[own, rank] - slope[own, rank + 1]) / chance
        to_cuts = np.zeros((len(rows), n_cuts + 2))
        to_cuts[own, rank] -= slope[own, rank] / chance
        to_cuts[own, rank + 1] += slope[own, rank + 1] / chance
        to_cuts = to_cuts[:, 1:-1].sum(axis=0)
        gradient = np.concatenate([
            np.bincount(columns, values * to_score[at], minlength=n_features) - ridge * theta[:n_features],
            [to_cuts.sum()], gaps * np.cumsum(to_cuts[::-1])[::-1][1:]]) / len(rows)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        theta += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return theta[:n_features], theta[n_features] + np.concatenate([[0], np.cumsum(np.exp(theta[n_features + 1:]))])


def grade_by_halves(rows: list[dict[int, float]], toxic: np.ndarray, n_features: int) -> np.ndarray:
    """Severity 0 for clean rows and 1 to GRADES for toxic ones, by their rank under a model that hasn't seen them."""
    severity = np.zeros(len(rows), np.int64)
    half = np.arange(len(rows)) % 2
    for side in (0, 1):
        seen, graded = np.flatnonzero(half != side), np.flatnonzero((half == side) & toxic)
        if not len(graded):
            continue
        weights, _ = fit_ordinal([rows[i] for i in seen], toxic[seen].astype(int), n_features, steps=150) if len(seen) else (np.zeros(n_features), None)
        scores = np.array([sum(n * weights[c] for c, n in rows[i].items()) for i in graded])
        severity[graded] = 1 + GRADES * np.searchsorted(np.sort(scores), scores, side="left") // len(graded)
    return severity


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = {True: Counter(), False: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[toxic > 0].update(text_features(text).keys())
    names = list(seen[True] | seen[False])
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), *(pa.array([seen[side][f] for f in names], pa.int64()) for side in (True, False))],
        names=["feature", "toxic", "clean"])


def fit_severity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``documents`` (doc_id, text).

    At most ``sample_rows`` labelled rows are used, those with the lowest hash of their id; equal texts count once.
    Features are all those found clearly more often in toxic texts. The labels name no grades, so toxic texts are graded
    from outside: a model of toxic against clean texts is fitted on one half of the sample and ranks the toxic texts of
    the other half, whose thirds get the severities 1 to 3. Without toxic rows nothing is toxic.
    """
    sample = (labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint()
    total = rows.groupBy(F.col("toxic") > 0).count().collect()
    size = {bool(r[0]): r[1] for r in total}
    n_toxic, n_clean = size.get(True, 0), size.get(False, 0)
    counted = rows.mapInArrow(_feature_counts, "feature string, toxic bigint, clean bigint").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    lift = (F.col("toxic") + 0.1) / (n_toxic + 1) / ((F.col("clean") + 0.1) / (n_clean + 1))
    # no more than the words of the sample
    names = sorted(r["feature"] for r in counted.where((F.col("toxic") >= 3) & (lift >= 8)).select("feature").collect())
    if not names:
        return SeverityModel({}, np.array([50.0]))
    place = {name: i for i, name in enumerate(names)}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{place[f]: n for f, n in text_features(text).items() if f in place} for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(r) for r in found], pa.list_(pa.int64())), pa.array([list(r.values()) for r in found], pa.list_(pa.int64())),
                 batch.column(1).cast(pa.int64())], names=["columns", "counts", "toxic"])

    matrix = rows.mapInArrow(project, "columns array<bigint>, counts array<bigint>, toxic bigint").collect()
    found = [dict(zip(r["columns"], r["counts"])) for r in matrix]
    weights, thresholds = fit_ordinal(found, grade_by_halves(found, np.array([r["toxic"] > 0 for r in matrix]), len(names)), len(names))
    return SeverityModel({name: float(w) for name, w in zip(names, weights)}, thresholds)


def predict_severity(model: SeverityModel, frame: DataFrame, text: str = "text") -> Column:
    """(severity, toxic): expected severity and the probability of any toxicity; a null text counts as empty."""
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        model = shared.value
        scores = []
        for value in column:
            if len(model.known) > KEPT:
                model.known.clear()
            scores.append(model.score(value.as_py()))
        tail = model.at_least(np.array(scores, dtype=np.float64))
        return pa.StructArray.from_arrays([pa.array(tail.sum(axis=1)), pa.array(tail[:, 0])], names=["severity", "toxic"])

    return F.arrow_udf(predict, PREDICTION).asNondeterministic()(F.col(text))
