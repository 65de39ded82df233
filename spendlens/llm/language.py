"""Language identification with error-correcting output codes over byte n-grams.

Every language has a codeword of bits. For each bit a binary classifier weighs the n-grams of a text by how much more
often they occur in the languages whose bit is one. The text's language is the codeword with the smallest weighted
loss against all classifiers' outputs; a close runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import ALPHANUMERIC, Words, slices, split_words

BUCKET_BITS = 15
PART_BYTES = 1 << 20  # text taken at once; its n-grams need up to a hundred times the memory
GRAMS = 1 << 18  # n-grams weighed at once, however long their text is
UNDETERMINED = "und"
PREDICTION = "struct<lang: string, score: double, ambiguous: boolean>"


def ngram_buckets(words: Words, first: int = 0, last: int | None = None) -> np.ndarray:
    """A hash bucket for the three bytes from each position of the word buffer on, from ``first`` to before ``last``."""
    last = len(words.buffer) if last is None else min(last, len(words.buffer))
    data = words.buffer[first:last + 2]
    data = np.concatenate([data, np.full(last + 2 - first - len(data), 32, np.uint8)]).astype(np.uint32)
    value = data[:-2] | (data[1:-1] << 8) | (data[2:] << 16)
    return (value * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def text_bounds(words: Words) -> np.ndarray:
    """Where each text begins in the word buffer, and the end of the last one."""
    return np.concatenate([[0], words.ends + 1])[words.first]


def codewords(n: int) -> np.ndarray:
    """One row of bits per language; any two rows differ in about half the bits.

    Up to five languages get every possible split into two sides, more get fixed pseudo-random balanced splits.
    """
    if n <= 5:
        return np.array([[split >> row & 1 for split in range(1, 1 << (n - 1))] for row in range(n)], dtype=np.int8).reshape(n, -1)
    random = np.random.default_rng(n)
    n_bits = 8 * int(np.ceil(np.log2(n)))
    return np.stack([random.permutation(np.arange(n) % 2) for _ in range(n_bits)], axis=1).astype(np.int8)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # buckets x bits
    strength: np.ndarray  # bits

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, its probability, and whether a second language is nearly as close."""
        n, counts = len(texts), None
        if len(self.languages) == 1:
            return np.zeros(n, int), np.ones(n), np.zeros(n, bool)
        words = split_words(texts, ALPHANUMERIC)
        bounds = text_bounds(words)
        counts = np.diff(bounds)
        outputs = np.zeros((n, self.weights.shape[1]))
        full = np.flatnonzero(counts)
        for at in range(0, len(words.buffer), GRAMS):
            weights = self.weights[ngram_buckets(words, at, at + GRAMS)]
            here = full[(bounds[full] < at + len(weights)) & (bounds[full + 1] > at)]
            outputs[here] += np.add.reduceat(weights, np.maximum(bounds[here] - at, 0), axis=0, dtype=np.float64)
        outputs[full] /= np.sqrt(counts[full, None])
        loss = np.logaddexp(0, -outputs[:, None, :] * self.codes) @ self.strength
        likelihood = np.exp(loss.min(axis=1, keepdims=True) - loss)
        likelihood /= likelihood.sum(axis=1, keepdims=True)
        order = np.sort(likelihood, axis=1)
        return likelihood.argmax(axis=1), order[:, -1], order[:, -1] < 1.5 * order[:, -2]


def _count(batches: Iterator[pa.RecordBatch], languages: list[str]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), dtype=np.int64)
    for batch in batches:
        codes = np.array([languages.index(x) for x in batch.column(1).to_pylist()])
        at = 0
        for part in slices(batch.column(0), PART_BYTES):
            words = split_words(part, ALPHANUMERIC)
            bounds = text_bounds(words)
            for first in range(0, len(words.buffer), GRAMS):
                grams = ngram_buckets(words, first, first + GRAMS)
                rows = codes[at + np.searchsorted(bounds, np.arange(first, first + len(grams)), side="right") - 1]
                counts += np.bincount(rows << BUCKET_BITS | grams, minlength=counts.size).reshape(counts.shape)
            at += len(part)
    rows, buckets = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(buckets), pa.array(counts[rows, buckets])], names=["row", "bucket", "n"])


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from all rows with a text and a language; each language counts alike, however many rows it has.

    The driver receives one count per language and n-gram bucket. Without usable rows the only language is ``und``.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")
    languages = sorted(row["lang"] for row in rows.select("lang").distinct().collect()) or [UNDETERMINED]
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counted = rows.mapInArrow(lambda batches: _count(batches, languages), "row bigint, bucket bigint, n bigint")
    cells = counted.groupBy("row", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[cells["row"].to_numpy(int), cells["bucket"].to_numpy(int)] = cells["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    bits = codewords(len(languages))
    ones, zeros = bits / np.maximum(bits.sum(axis=0), 1), (1 - bits) / np.maximum((1 - bits).sum(axis=0), 1)
    first, second = shares.T @ ones, shares.T @ zeros
    weights = np.log(first / second)
    # a classifier counts by how far apart its two sides are
    strength = ((first - second) * weights).sum(axis=0)
    return LanguageModel(languages, (2 * bits - 1).astype(np.int8), weights.astype(np.float32), strength / max(strength.sum(), 1e-12) * len(strength))


def predict_language(model: LanguageModel, frame: DataFrame, text: str = "text") -> Column:
    """(lang, score, ambiguous) of a text column.

    A text that is null or has no letter is ``und`` with score 0 and not ambiguous.
    """
    shared = frame.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        parts = [shared.value.predict(part) for part in slices(column, PART_BYTES)] or [(np.zeros(0, int), np.zeros(0), np.zeros(0, bool))]
        best, score, ambiguous = (np.concatenate(values) for values in zip(*parts))
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(ambiguous)], names=["lang", "score", "ambiguous"])

    guess = F.arrow_udf(predict, PREDICTION).asNondeterministic()(F.col(text))
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("ambiguous"))
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), guess).otherwise(none)
