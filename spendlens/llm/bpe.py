"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside each task.

A text is cut into words by the tokenizer's split pattern. The words that a task has not met yet go to DuckDB, where
one row per token position joins the table of mergeable pairs, and each word's leftmost pair of the lowest rank is
contracted until none is left. Very long words are merged in overlapping windows, so that their time grows with their
length and not with its square. Decoding joins token positions with the vocabulary and aggregates the pieces in order.
Results of frequent words are kept, so that each is worked out once per task and not once per occurrence.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.words import slices

#: Splits a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Contracts every word's leftmost pair of the lowest rank until no pair merges; tokens are ids, ids are ranks.
ENCODE_SQL = """
WITH RECURSIVE state(word, tokens, open) AS (
    SELECT word, tokens, true FROM words
    UNION ALL
    SELECT word,
           CASE WHEN best IS NULL THEN tokens
                ELSE tokens[:(best & 4294967295) - 1] || [(best >> 32)::INTEGER] || tokens[(best & 4294967295) + 2:] END,
           best IS NOT NULL
    FROM state LEFT JOIN (
        SELECT word, min(merged + position) AS best
        FROM (SELECT word, generate_subscripts(tokens, 1) AS position,
                     (unnest(tokens)::BIGINT << 32) + unnest(tokens[2:]) AS pair
              FROM state)
        JOIN merges USING (pair)
        GROUP BY word) USING (word)
    WHERE open
)
SELECT tokens FROM state WHERE NOT open ORDER BY word
"""

#: The bytes of each text, one character per byte.
DECODE_SQL = """
SELECT number, array_to_string(list(piece ORDER BY position), '') AS decoded
FROM (SELECT number, generate_subscripts(ids, 1)::INTEGER AS position, unnest(ids) AS id FROM texts) JOIN vocabulary USING (id)
GROUP BY number
"""

KEPT = 400_000
#: Longer words are merged in overlapping windows of this many bytes.
WINDOW = 192


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one line per token with its bytes in base 64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def _portions(values: list[bytes], size: int) -> Iterator[list[bytes]]:
    """Consecutive parts of about ``size`` bytes, which bound what one query holds."""
    part = np.cumsum([*map(len, values)], dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(values)]
    return (values[a:b] for a, b in zip(cuts, cuts[1:]) if a < b)


def _recent(kept: dict, used: list[list]) -> dict:
    """What is kept for later texts: everything, or only what the last texts used once there is too much."""
    return kept if len(kept) <= KEPT else {part: kept[part] for parts in used for part in parts}


class Codec:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        pairs = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        left, right, merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        self.split = regex.compile(pattern).findall
        self.space_run = regex.compile(r" \s").search
        self.whole = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.sizes[list(ranks.values())] = [*map(len, ranks)]
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.spaced: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB"})
        self._table("merges", pa.table({"pair": (left << 32) + right, "merged": merged << 32}))
        self._table("vocabulary", pa.table({"id": pa.array(list(ranks.values()), pa.int32()),
                                            "piece": [token.decode("latin-1") for token in ranks]}))

    def _table(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _query(self, sql: str, name: str, rows: pa.Table) -> pa.Table:
        self.db.register(name, rows)
        result = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return result

    def _merge(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word once no pair merges, as bytes."""
        merged = {}
        for part in _portions(words, 500_000):
            ends = np.cumsum([0, *map(len, part)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(ends, self.byte_ids[np.frombuffer(b"".join(part), dtype=np.uint8)])
            result = self._query(ENCODE_SQL, "words", pa.table({"word": np.arange(len(part), dtype=np.int32), "tokens": tokens}))
            column = result["tokens"].combine_chunks()
            offsets, ids = (4 * column.offsets.to_numpy()).tolist(), column.values.to_numpy().tobytes()
            merged.update((word, ids[a:b]) for word, a, b in zip(part, offsets, offsets[1:]))
        return merged

    def _merge_long(self, words: list[bytes], window: int = WINDOW) -> dict[bytes, bytes]:
        """The same for long words, from windows that overlap by half; larger ones for words that these can't be joined for."""
        step = window // 2
        merged = self._merge(list({word[at:at + window] for word in words for at in range(0, len(word), step)}))
        joined = {word: self._join(word, merged, window) for word in words}
        apart = [word for word, ids in joined.items() if ids is None]
        return joined | (self._merge_long(apart, 2 * window) if apart else {})

    def _join(self, word: bytes, merged: dict[bytes, bytes], window: int) -> bytes | None:
        """The ids of a word from those of its windows, or None if two neighbours share no token.

        Tokens are those of the whole word exactly if every two neighbours stay apart when merged alone, so two windows
        can be joined at any token that both hold. Where one letter or group repeats, tokens depend on where a window
        starts; a further window then starts at a token of the one before it.
        """
        def tokens(at: int) -> np.ndarray:  # where each token of a window starts, and its id
            part = word[at:at + window]
            if part not in merged:
                merged.update(self._merge([part]))
            ids = np.frombuffer(merged[part], dtype="<i4").astype(np.int64)
            return (at + np.cumsum(self.sizes[ids]) - self.sizes[ids] << 32) + ids

        step, joined, last, end = window // 2, [], tokens(0), window
        while end < len(word):
            for at in ((end - step) // step * step, int(last[len(last) // 2] >> 32)):
                following = tokens(at)
                shared = np.intersect1d(last, following, assume_unique=True)
                if len(shared) and at + window > end:
                    break
            else:
                return None
            joined.append(last[last < shared[0]])
            last, end = following[following >= shared[0]], at + window
        return (np.concatenate([*joined, last]) & 0xFFFFFFFF).astype("<i4").tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word, as bytes; a word that is a token itself has just that id."""
        data = [word.encode() for word in words]
        rest = [word for word in data if word not in self.whole]
        merged = self._merge([word for word in rest if len(word) <= WINDOW])
        merged |= self._merge_long([word for word in rest if len(word) > WINDOW])
        return (self.whole.get(word) or merged[word] for word in data)

    def _learn(self, kept: dict[str, bytes], parts: Iterable[str], lead: str) -> None:
        """Encode parts that are not kept yet, each with ``lead`` before it."""
        new = [part for part in set(parts) if part not in kept]
        words = [self.split(lead + part) for part in new]
        known = {word: self.spaced.get(word[1:]) if word[0] == " " else self.plain.get(word) for ws in words for word in ws}
        unknown = [word for word, ids in known.items() if ids is None]
        known.update(zip(unknown, self._encode_words(unknown)))
        kept.update((part, b"".join([known[w] for w in ws])) for part, ws in zip(new, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        # A word never runs on past white space, and takes at most one space before it. So texts can be cut before every
        # single space; texts with longer white space are cut by the pattern itself.
        heads, tails = [], []
        for text in texts:
            if self.space_run(text):
                heads.append(self.split(text))
                tails.append([])
            else:
                head, *tail = text.split(" ")
                heads.append([head] if head else [])
                tails.append(tail)
        self._learn(self.plain, (p for ps in heads for p in ps), "")
        self._learn(self.spaced, (p for ps in tails for p in ps), " ")
        plain, spaced = self.plain.__getitem__, self.spaced.__getitem__
        found = [b"".join([*map(plain, head), *map(spaced, tail)]) for head, tail in zip(heads, tails)]
        self.plain = _recent(self.plain, heads)
        self.spaced = _recent(self.spaced, tails)
        return found

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes of each list of ids; ids outside the vocabulary stand for nothing."""
        decoded = []
        for part in _portions(texts, 2 << 20):
            ends = np.cumsum([0, *[len(ids) // 4 for ids in part]], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(part), dtype=np.int32))
            found = self._query(DECODE_SQL, "texts", pa.table({"number": np.arange(len(part), dtype=np.int32), "ids": ids}))
            pieces = dict(zip(found["number"].to_pylist(), found["decoded"].to_pylist()))
            decoded += [pieces.get(k, "").encode("latin-1") for k in range(len(part))]
        return decoded


_codecs: dict[int, Codec] = {}


def _codec(ranks: Broadcast) -> Codec:
    """One codec for each worker process and rank file."""
    key = hash(ranks.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks.value)
    return _codecs[key]


def _id_lists(encoded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *[len(ids) // 4 for ids in encoded]], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), dtype=np.int32))


def _texts(part: pa.Array) -> list[str]:
    return [text or "" for text in part.to_pylist()]


def _as_udf(run: Callable[[Codec, pa.Array], pa.Array], spark: SparkSession, rank_file: str, returns: str):
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    def apply(column: pa.Array) -> pa.Array:
        parts = [run(_codec(ranks), part) for part in slices(column, 2 << 20)]
        return pa.concat_arrays(parts) if parts else run(_codec(ranks), column)

    return F.arrow_udf(apply, returns).asNondeterministic()


def encode(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """The token ids of a text column; a null text has none. Special tokens in a text are ordinary text."""
    return _as_udf(lambda codec, part: _id_lists(codec.encode(_texts(part))), spark, rank_file, "array<int>")(text)


def encode_and_decode(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """The token ids of a text column and the bytes that these ids decode to."""
    def run(codec: Codec, part: pa.Array) -> pa.Array:
        encoded = codec.encode(_texts(part))
        return pa.StructArray.from_arrays([_id_lists(encoded), pa.array(codec.decode(encoded), pa.binary())], names=["ids", "decoded"])

    return _as_udf(run, spark, rank_file, "struct<ids: array<int>, decoded: binary>")(text)


def decode(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """The bytes of a column of token ids; null ids and null lists stand for nothing."""
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    def apply(column: pa.Array) -> pa.Array:
        lists = [np.array([i for i in row or () if i is not None], dtype=np.int32).tobytes() for row in column.to_pylist()]
        return pa.array(_codec(ranks).decode(lists), pa.binary())

    return F.arrow_udf(apply, "binary").asNondeterministic()(ids)
