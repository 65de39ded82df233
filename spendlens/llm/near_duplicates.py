"""Near-duplicate documents: SimHash fingerprints linked by Hamming distance with pivot distance tables.

Fingerprints within d bits of each other agree on at least two of d + 2 slices, so every pair of slices is a key
under which close fingerprints meet. Within a key, each fingerprint carries its distances to many reference
fingerprints (pivots). The distance of two fingerprints is at least the largest difference between their pivot
distances, so pairs that differ by more are dropped unseen; the survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import connected_components
from spendlens.llm.fingerprints import fingerprint
from spendlens.session import work_dir

N_PIVOTS = 16
MAX_GROUP = 1_000  # fingerprints of a key that are compared with each other directly


def pivot_table(prints: np.ndarray, n_pivots: int = N_PIVOTS) -> np.ndarray:
    """Hamming distances of every fingerprint to the reference fingerprints."""
    pivots = np.random.default_rng(0).integers(0, 1 << 64, n_pivots, dtype=np.uint64, endpoint=False)
    return np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)


def close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links (rows i, j) between rows of equal key (rows sorted by key) at ``max_bits`` or fewer differing bits.

    Pairs that earlier links already connect are left out, so a dense group gives fewer links than rows. A key with many
    rows is split first: of ``max_bits`` + 1 sets of the bits in which its rows differ, two close fingerprints agree on
    at least one, so each set's values are keys of their own.
    """
    begins = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(begins, len(keys)))
    found, small = [], np.repeat(sizes <= MAX_GROUP, sizes)
    for first, size in zip(begins[sizes > MAX_GROUP].tolist(), sizes[sizes > MAX_GROUP].tolist()):
        group = prints[first:first + size]
        varying = np.bitwise_or.reduce(group ^ group[0])
        bits = [bit for bit in range(64) if int(varying) >> bit & 1]
        for part in range(max_bits + 1):
            values = group & np.uint64(sum(1 << bit for bit in bits[part::max_bits + 1]))
            order = np.argsort(values, kind="stable")
            found.append(first + order[close_pairs(values[order], group[order], max_bits)])
    rows = np.flatnonzero(small)
    found.append(rows[_compare_small(keys[rows], prints[rows], max_bits)])
    return np.concatenate(found)


def _compare_small(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """``close_pairs`` by comparing every row with the following ones of its key."""
    table, parent, links = pivot_table(prints), np.arange(len(prints)), []
    at = np.arange(len(prints))
    for lag in range(1, len(prints)):
        at = at[at + lag < len(prints)]
        at = at[keys[at] == keys[at + lag]]
        if not len(at):
            break
        open_ = at[parent[at] != parent[at + lag]]
        near = open_[np.abs(table[open_] - table[open_ + lag]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + lag]) <= max_bits]
        for i in near.tolist():
            a, b = i, i + lag
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + lag))
        while len(near) and (parent[parent] != parent).any():
            parent = parent[parent]
    return np.array(links, dtype=np.int64).reshape(-1, 2)


def _link_sorted(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Link rows that arrive sorted by key; the last key of a batch waits for the next one."""
    def linked(keys, prints):
        pairs = close_pairs(keys, prints.view(np.uint64), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])], names=["a", "b"])

    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if len(keys) and keys[0] != keys[-1]:
            done = np.searchsorted(keys, keys[-1])
            yield linked(keys[:done], prints[:done])
            keys, prints = keys[done:], prints[done:]
    yield linked(keys, prints)


def slice_keys(print_: Column, max_bits: int) -> Column:
    """One key for each pair of slices; two fingerprints within ``max_bits`` bits share at least one."""
    n = max_bits + 2
    edges = [64 * k // n for k in range(n + 1)]
    masks = [((1 << edges[k + 1]) - (1 << edges[k])) for k in range(n)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(n * i + j), print_.bitwiseAND(F.lit(signed[i] | signed[j]).cast("long")))
                     for i, j in combinations(range(n), 2)])


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) links between the distinct values of the column ``print``, enough to connect every close pair."""
    keyed = prints.select("print").distinct().select(F.explode(slice_keys(F.col("print"), max_bits)).alias("key"), "print")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: _link_sorted(batches, max_bits), "a bigint, b bigint"))


def near_duplicate_groups(documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """(key, print, component) per document; documents linked directly or through others share a component.

    ``component`` is the smallest key of the group. Texts without words (null, empty, blank) have fingerprint zero
    and are linked like any other. Repeated rows stay. Only key and fingerprint are shuffled, never the text.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "fingerprints")
    documents.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("print")).write.parquet(path)
    rows = spark.read.parquet(path)
    roots = connected_components(link_fingerprints(rows, max_bits))
    groups = (rows.groupBy("print").agg(F.min("key").alias("low"))
              .join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    lowest = groups.groupBy("root").agg(F.min("low").alias("component"))
    return rows.join(groups.join(lowest, "root").select("print", "component"), "print").select(
        F.col("key").alias(key), "print", "component")
