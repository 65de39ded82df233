"""Benchmark decontamination: find passages of benchmark items in documents (Wu-Manber multi-pattern search).

Every run of ``window`` consecutive words of an item is a pattern; an item with fewer words is one pattern.
The search looks at the block of bytes at the end of a pattern-long stretch of text: a shift table says how far
the stretch can move because no pattern has this block nearer to its end. Where the shift is zero, the block's
hash picks a bucket of patterns, and a direct comparison confirms each occurrence. Many stretches of text are
advanced together, so the scan is a few array operations per step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.words import ALPHANUMERIC, slices, split_words

TABLE_BITS = 18
LANE_BYTES = 2048
HASH = np.uint64(0x9E3779B97F4A7C15)
#: Patterns are searched in groups by length, so that a short one does not shorten the shifts of the others.
LENGTHS = (1, 2, 4, 8, 16, 32, 64)

FOUND_TYPE = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, item_ids: array<string>>"


@dataclass
class Patterns:
    """Distinct patterns as stretches of the items' words, and the items that hold each.

    Overlapping patterns share their bytes: pattern p is ``data[starts[p]:starts[p] + sizes[p]]``. Its items are
    ``names[k]`` for k in ``owners[first_owner[p]:first_owner[p + 1]]``.
    """

    data: bytes
    starts: np.ndarray
    sizes: np.ndarray
    n_words: np.ndarray
    first_owner: np.ndarray
    owners: np.ndarray
    names: list[str | None]

    def items(self, pattern: int) -> set[str]:
        held = self.owners[self.first_owner[pattern]:self.first_owner[pattern + 1]]
        return {self.names[k] for k in held.tolist()} - {None}


@dataclass
class PatternTables:
    """Shift table and buckets of patterns that are all at least ``length`` bytes long.

    The patterns of bucket b are ``numbers[bucket_of[b]:bucket_of[b + 1]]``.
    """

    length: int
    block: int
    shift: np.ndarray
    bucket_of: np.ndarray
    numbers: np.ndarray


def _blocks(buffer: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as unaligned integers; the buffer needs eight bytes of padding."""
    return np.ndarray((len(buffer) - 7,), dtype="<u8", buffer=buffer, strides=(1,))


def _slot(values: np.ndarray, block: int) -> np.ndarray:
    mask = np.uint64((1 << (8 * block)) - 1)
    return (((values & mask) * HASH) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, base: int) -> np.ndarray:
    """A polynomial hash of each stretch of ``data``, from running hashes of the whole."""
    powers = np.cumprod(np.concatenate([[1], np.full(len(data), base)]).astype(np.uint64))
    # a sum of byte times power, scaled so that equal stretches agree wherever they start
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
    return (sums[starts + sizes] - sums[starts]) * powers[len(data) - starts]


def item_patterns(items: list[tuple[str | None, str | None]], window: int) -> Patterns:
    """The patterns of (item id, text) rows, each with the ids of the items that hold it."""
    words = split_words(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC)
    width = np.minimum(words.counts, window)
    per_item = np.where(width > 0, words.counts - width + 1, 0)
    owner = np.repeat(np.arange(len(items)), per_item)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(per_item) - per_item, per_item) + words.first[owner]
    n_words = width[owner]
    starts, sizes = words.starts[first], words.ends[first + n_words - 1] - words.starts[first]
    data = words.buffer.tobytes()
    one, two = (_hashes(words.buffer, starts, sizes, base) for base in (0x100000001B3, 0x5851F42D4C957F2D))
    order = np.lexsort((owner, two, one, sizes))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(sizes[order]) != 0) | (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    for k in np.flatnonzero(~new).tolist():  # equal hashes are confirmed, so that no two patterns are ever taken for one
        a, b = order[k - 1], order[k]
        new[k] = data[starts[a]:starts[a] + sizes[a]] != data[starts[b]:starts[b] + sizes[b]]
    kept = order[new]
    return Patterns(data, starts[kept], sizes[kept].astype(np.int32), n_words[kept].astype(np.int32),
                    np.append(np.flatnonzero(new), len(order)), owner[order].astype(np.int32), [item_id for item_id, _ in items])


def build_tables(patterns: Patterns) -> list[PatternTables]:
    """One search structure for each group of pattern lengths that occurs."""
    tables = []
    blocks = _blocks(np.concatenate([np.frombuffer(patterns.data, np.uint8), np.zeros(8, np.uint8)]))
    for low, high in zip(LENGTHS, (*LENGTHS[1:], np.inf)):
        group = np.flatnonzero((patterns.sizes >= low) & (patterns.sizes < high))
        if not len(group):
            continue
        length = int(patterns.sizes[group].min())
        block = min(8, length)
        starts = patterns.starts[group]
        shift = np.full(1 << TABLE_BITS, length - block + 1, dtype=np.int32)
        for at in range(length - block + 1):  # later blocks leave smaller shifts
            shift[_slot(blocks[starts + at], block)] = length - block - at
        last = _slot(blocks[starts + length - block], block)
        order = np.argsort(last, kind="stable")
        tables.append(PatternTables(length, block, shift, np.searchsorted(last[order], np.arange((1 << TABLE_BITS) + 1)).astype(np.int32),
                                    group[order].astype(np.int32)))
    return tables


def _candidates(buffer: np.ndarray, size: int, tables: PatternTables) -> np.ndarray:
    """Positions whose stretch of text ends in the last block of some pattern."""
    blocks, ahead = _blocks(buffer), tables.length - tables.block
    at = np.arange(0, size, LANE_BYTES)
    stop = np.minimum(at + LANE_BYTES, size - tables.length + 1)
    found = []
    while len(at):
        going = at < stop
        at, stop = at[going], stop[going]
        shift = tables.shift[_slot(blocks[at + ahead], tables.block)]
        found.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def search(texts: pa.Array, patterns: Patterns, groups: list[PatternTables]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """Per text: number of words, merged spans of hit words (first, last exclusive), ids of the items found."""
    words = split_words(texts, ALPHANUMERIC)
    size = len(words.buffer)
    padded = np.concatenate([words.buffer, np.zeros(80, np.uint8)])
    data = words.buffer.tobytes()
    cover = np.zeros(len(words.starts) + 1, dtype=np.int64)
    owners: dict[int, set[str]] = {}
    for tables in groups:
        positions = _candidates(padded, size, tables)
        begins = np.searchsorted(words.starts, positions)
        at_word = begins < len(words.starts)
        at_word[at_word] = words.starts[begins[at_word]] == positions[at_word]
        positions, begins = positions[at_word], begins[at_word]
        slots = _slot(_blocks(padded)[positions + tables.length - tables.block], tables.block)
        texts_of = np.searchsorted(words.first, begins, side="right") - 1
        for position, begin, low, high, text in zip(positions.tolist(), begins.tolist(), tables.bucket_of[slots].tolist(),
                                                    tables.bucket_of[slots + 1].tolist(), texts_of.tolist()):
            for k in tables.numbers[low:high].tolist():
                start, end = int(patterns.starts[k]), position + int(patterns.sizes[k])
                if data[end:end + 1] in (b" ", b"\n") and data[position:end] == patterns.data[start:start + end - position]:
                    cover[begin] += 1
                    cover[begin + patterns.n_words[k]] -= 1
                    owners.setdefault(text, set()).update(patterns.items(k))
    hit = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
    result: list = [(int(n), [], []) for n in words.counts]
    for text, ids in owners.items():
        first, last = words.first[text], words.first[text + 1]
        inside = np.concatenate([[False], hit[first + 1:last + 1], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1]).tolist()
        result[text] = (int(last - first), list(zip(edges[::2], edges[1::2])), sorted(ids))
    return result


def _finder(tables: Broadcast) -> Column:
    def find(texts: pa.Array) -> pa.Array:
        rows = [row for part in slices(texts) for row in search(part, *tables.value)]
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()),
             pa.array([[{"first": a, "last": b} for a, b in r[1]] for r in rows], pa.list_(span)),
             pa.array([r[2] for r in rows], pa.list_(pa.string()))], names=["n_words", "spans", "item_ids"])

    return F.arrow_udf(find, FOUND_TYPE).asNondeterministic()  # else a later filter would run the search twice


def find_passages(documents: DataFrame, items: DataFrame, text: str = "text", window: int = 10,
                  block_bytes: int = 16 << 20, into: str = "found") -> DataFrame:
    """Add the column ``into``: word count, merged spans of hit words, and ids of the items found in ``text``.

    ``items`` has ``item_id`` and ``text``. Items are searched in blocks of about ``block_bytes`` of text, one
    broadcast and one pass over the documents each; one block is the usual case. Null or wordless texts and items
    have no words and match nothing; a null item id marks words but names no item; repeated items count once.
    An existing column named ``into`` is replaced.
    """
    spark = documents.sparkSession
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text")).where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-total // block_bytes) or 1
    result, passes = documents, []
    for k in range(n_blocks):
        block = rows.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == k).collect()
        patterns = item_patterns([tuple(r) for r in block], window)
        tables = spark.sparkContext.broadcast((patterns, build_tables(patterns)))
        name = into if n_blocks == 1 else f"__{into}_{k}"
        result = result.withColumn(name, _finder(tables)(F.col(text)))
        if n_blocks > 1:
            passes.append(name)
            result = result.checkpoint()  # one block of tables in memory at a time
    if not passes:
        return result
    merged = F.struct(
        F.col(passes[0]).getField("n_words").alias("n_words"),
        merge_spans(F.flatten(F.array(*[F.col(p).getField("spans") for p in passes]))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p).getField("item_ids") for p in passes])))).alias("item_ids"))
    return result.withColumn(into, merged).drop(*passes)


def merge_spans(spans: Column) -> Column:
    """Join overlapping or touching spans."""
    def add(done: Column, span: Column) -> Column:
        top = F.element_at(done, -1)
        joined = F.struct(top["first"].alias("first"), F.greatest(top["last"], span["last"]).alias("last"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["first"] <= top["last"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<first: bigint, last: bigint>>"), add)


def hit_words(found: str = "found") -> Column:
    """Number of words inside any occurrence."""
    return F.aggregate(F.col(found)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
