"""Language-model scores of texts from a subword lattice.

A text's probability is the sum over all ways to cut its words into vocabulary pieces of the product of the pieces'
probabilities. A forward recursion in log space adds them up without listing them. The vocabulary's own scores say how
likely each piece is; expected piece counts over all training words adjust them, and the scores keep a fixed share.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import NOT_BLANK, slices, split_words
from spendlens.session import work_dir

BASE = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 19
KEPT = 400_000
FREQUENT = 300_000
WORDS_AT_ONCE = 20_000


def vocabulary_pieces(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a sentencepiece vocabulary as bytes, a leading space marking a word's start, and their log weights.

    A vocabulary that scores its pieces by rank (whole negative numbers) gets weights that fall with the rank, as word
    frequencies do. Every single byte is a piece, so every word can be cut.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    scores = {}
    for k in range(model.get_piece_size()):
        if model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            continue
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            scores.setdefault(bytes([int(piece[3:5], 16)]), None)
        else:
            scores[piece.replace("▁", " ").encode()] = model.get_score(k)
    scores = {bytes([b]): None for b in range(256)} | scores
    ranked = all(s is None or s == int(s) for s in scores.values())
    weights = {p: s if s is None or not ranked else -math.log(3 - s) for p, s in scores.items()}
    least = min((w for w in weights.values() if w is not None), default=0.0) - 1
    return list(weights), np.array([least if w is None else w for w in weights.values()])


def _hash(pieces: list[bytes]) -> np.ndarray:
    values = []
    for piece in pieces:
        value = 0
        for byte in piece:
            value = (value * int(BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        values.append(value)
    return np.array(values, dtype=np.uint64)


@dataclass
class Lattice:
    """Pieces and their natural-log probabilities, with tables that find the piece behind a stretch of bytes."""

    pieces: list[bytes]
    logs: np.ndarray
    tables: list[np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        self.hashes, self.longest, self.tables = _hash(self.pieces), max(map(len, self.pieces)), []
        left = np.arange(len(self.pieces))
        while len(left):  # pieces that share a slot go to a further table
            slots, first = np.unique(self._slot(self.hashes[left], len(self.tables)), return_index=True)
            table = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
            table[slots] = left[first]
            self.tables.append(table)
            left = np.delete(left, first)

    @staticmethod
    def _slot(hashes: np.ndarray, table: int) -> np.ndarray:
        return (hashes * (MIX + np.uint64(2 * table))) >> np.uint64(64 - SLOT_BITS)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions whose hash is a piece's, and these pieces."""
        left, rows, pieces = np.arange(len(hashes)), [], []
        for k, table in enumerate(self.tables):
            at = table[self._slot(hashes, k)]
            taken = np.flatnonzero(at >= 0)  # a piece in a later table found its slot taken in this one
            left, hashes, at = left[taken], hashes[taken], at[taken]
            same = self.hashes[at] == hashes
            rows.append(left[same])
            pieces.append(at[same])
            left, hashes = left[~same], hashes[~same]
            if not len(left):
                break
        return np.concatenate(rows), np.concatenate(pieces)

    def score(self, words: list[bytes], counts: np.ndarray | None = None, expected: np.ndarray | None = None) -> np.ndarray:
        """Log probability of each word; with ``counts``, add the pieces' expected uses to ``expected``."""
        result = np.zeros(len(words))
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            to = min(int(np.searchsorted(lengths[order], lengths[order[at]], side="right")), at + WORDS_AT_ONCE)
            own = order[at:to]
            result[own] = self._score([words[k] for k in own], None if counts is None else counts[own], expected)
            at = to
        return result

    def _score(self, words: list[bytes], counts: np.ndarray | None, expected: np.ndarray | None) -> np.ndarray:
        size = len(words[0]) + 1  # a space leads each word
        data = np.frombuffer(b"".join(b" " + w for w in words), dtype=np.uint8).reshape(-1, size).T.astype(np.uint64)
        prefix = [np.zeros(len(words), dtype=np.uint64)]
        for row in data:
            prefix.append(prefix[-1] * BASE + row + np.uint64(1))
        powers = np.cumprod(np.full(self.longest, BASE, dtype=np.uint64))
        forward, edges = [np.zeros(len(words))], []
        for end in range(1, size + 1):
            total = np.full(len(words), -np.inf)
            for length in range(1, min(end, self.longest) + 1):
                some, piece = self.find(prefix[end] - prefix[end - length] * powers[length - 1])
                if len(some):
                    total[some] = np.logaddexp(total[some], forward[end - length][some] + self.logs[piece])
                    if counts is not None:
                        edges.append((end - length, end, some, piece))
            forward.append(total)
        if counts is not None:
            backward = [np.full(len(words), -np.inf) for _ in range(size)] + [np.zeros(len(words))]
            for start, end, some, piece in reversed(edges):
                onward = self.logs[piece] + backward[end][some]
                backward[start][some] = np.logaddexp(backward[start][some], onward)
                share = np.exp(forward[start][some] + onward - forward[-1][some])
                expected += np.bincount(piece, share * counts[some], minlength=len(expected))
        return forward[-1]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the column ``text``: lower-cased A-Z, split at ASCII white space."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        result = lambda: pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
        for batch in batches:
            for part in slices(batch.column(0)):
                seen.update(split_words(part, NOT_BLANK).buffer.tobytes().split())
                if len(seen) > KEPT:
                    yield result()
                    seen.clear()
        yield result()

    return texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def refine(lattice: Lattice, counts: DataFrame, n_texts: int, scores: np.ndarray, share: float) -> tuple[Lattice, float]:
    """New piece probabilities and the log probability of a text's end.

    A piece's probability is ``share`` parts the vocabulary's score (``scores``, natural logs) and the rest its expected
    uses over all counted words.
    """
    shared = counts.sparkSession.sparkContext.broadcast(lattice)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(shared.value.pieces))
        for batch in batches:
            shared.value.score(batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(np.float64), expected)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(expected))), pa.array(expected)], names=["piece", "uses"])

    uses = np.zeros(len(lattice.pieces))
    for row in counts.mapInArrow(expect, "piece bigint, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).collect():
        uses[row["piece"]] = row["uses"]
    given = np.exp(scores - scores.max())
    mixed = share * given / given.sum() + (1 - share) * uses / uses.sum() if uses.any() else given / given.sum()
    end = (n_texts + 0.1) / (uses.sum() + n_texts + 0.2)
    return Lattice(lattice.pieces, np.log(mixed) + math.log1p(-end)), math.log(end)


def score_texts(documents: DataFrame, training: DataFrame, model_file: str, rounds: int = 2,
                vocabulary_share: float = 0.02) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) with models learned from the texts of ``training``.

    Tokens are a text's words and one end; a null text has only the end. Returns doc_id, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (smoothed word frequencies) and score (the lattice), both log10 probabilities.
    ``vocabulary_share`` of the piece probabilities comes from the vocabulary's own scores, so that pieces which training
    texts never use stay possible; the rest is learned in ``rounds`` of expected counts.

    Counts of the up to ``FREQUENT`` most frequent words travel to every task; the others are looked up by a join, so the
    result does not depend on that number.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "word-counts")
    count_words(training).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    n_texts = training.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = n_words + n_texts, n_distinct + (n_texts > 0)
    pieces, scores = vocabulary_pieces(model_file)
    lattice, end = Lattice(pieces, scores), 0.0
    for _ in range(max(1, rounds)):
        lattice, end = refine(lattice, counts, n_texts, scores, vocabulary_share)
    room, limit = FREQUENT, None
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).limit(FREQUENT).collect():
        room -= row["count"]
        if room < 0:
            break
        limit = row["n"]
    frequent = {} if limit is None else {bytes(r["word"]): math.log10(r["n"] + 1) for r in counts.where(F.col("n") >= limit).collect()}
    shared = spark.sparkContext.broadcast((lattice, frequent))
    end_known = math.log10(n_texts + 1)
    known: dict[bytes, float] = {}

    def score(column: pa.Array) -> pa.Array:
        lattice, frequent = shared.value
        rows = []
        for part in slices(column):
            words = split_words(part, NOT_BLANK)
            lines = iter(words.buffer.tobytes().split(b"\n"))
            texts = [next(lines).split(b" ") if n else [] for n in words.counts.tolist()]
            new = list({w for ws in texts for w in ws if w not in known})
            known.update(zip(new, lattice.score(new).tolist()))
            for ws in texts:
                logs = list(map(frequent.get, ws))
                rare = [w for w, log in zip(ws, logs) if log is None]
                rows.append((len(ws) + 1, len(ws) - len(rare), math.fsum(filter(None, logs)), math.fsum(map(known.__getitem__, ws)), rare))
            if len(known) > KEPT:
                known.clear()
        types = (("n_tokens", pa.int64()), ("n_frequent", pa.int64()), ("logs", pa.float64()), ("lattice", pa.float64()), ("rare", pa.list_(pa.binary())))
        columns = list(zip(*rows)) or [[]] * 5
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types)], names=[n for n, _ in types])

    scorer = F.arrow_udf(score, "struct<n_tokens: bigint, n_frequent: bigint, logs: double, lattice: double, rare: array<binary>>").asNondeterministic()
    documents.select("doc_id", F.monotonically_increasing_id().alias("row"), scorer("text").alias("s")).select("doc_id", "row", "s.*").write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    looked_up = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
                 .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found")))
    none = F.lit(0)
    return scored.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("found", none) + F.lit(int(n_texts > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", none) + F.lit(end_known) - F.col("n_tokens") * F.lit(math.log10(tokens + distinct + 1))).alias("base_score"),
        ((F.col("lattice") + F.lit(end)) / F.lit(math.log(10))).alias("score"))
