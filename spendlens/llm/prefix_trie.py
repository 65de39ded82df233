"""A trie of conversations: which beginnings they share, and what encoding each shared beginning once would save.

Conversations become paths of turn digests. Paths are range-sorted into shards, and each shard's part of the trie is
encoded as balanced parentheses in depth-first order. Searching blocks of the smallest excess finds where a node's
parenthesis closes, which delimits its subtree; ranks count the childless nodes in it, and differences of cumulative
arrays its conversations and savings. The nodes on a shard's last path, its spine, can continue in the next shards.
Every shard knows the last path before it and leaves out what was counted there, so the parts of shared spines add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spendlens.session import work_dir

TURN = 3  # numbers per turn in a path: two digests of role and text, and the text's size
SUMS = ("n_convs", "n_children", "n_leaves", "saved")
PART = ("shard int, spine binary, above binary, depth bigint, conv_id bigint, parent_conv_id bigint, "
        + ", ".join(f"{name} bigint" for name in SUMS) + ", ends_sha256 string")
NO_ID = np.iinfo(np.int64).max


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The partner of each opening parenthesis: the next place with a smaller excess.

    Blocks double in size from level to level and keep their smallest excess. The search climbs past blocks without a
    smaller value and then descends into the first half that has one.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        if len(levels[-1]) % 2:
            levels[-1] = np.append(levels[-1], NO_ID)
        levels.append(levels[-1].reshape(-1, 2).min(axis=1))
    target, at, found = excess[opens], opens + 1, np.zeros(len(opens), np.int64)
    searching = np.arange(len(opens))
    for height, level in enumerate(levels):
        here = at[searching]
        # an even block is the first half of its parent, which is tested in its place
        tested = (here % 2 == 1) | (height == len(levels) - 1)
        hit = tested & (level[here] < target[searching])
        found[searching[hit]] = height
        searching = searching[~hit]
        at[searching] = (at[searching] + 1) // 2
    for height in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(found >= height)
        at[down] *= 2
        at[down] += levels[height - 1][at[down]] >= target[down]
    return at


def beginning_keys(turns: np.ndarray) -> list[bytes]:
    """A digest of every beginning of a path, the empty one first."""
    digest = hashlib.blake2b(digest_size=16)
    keys = [digest.digest()]
    for turn in turns:
        digest.update(turn.tobytes())
        keys.append(digest.digest())
    return keys


def encode_shard(turns: np.ndarray, start: np.ndarray, n_ends: np.ndarray, lowest: np.ndarray, digests: np.ndarray,
                 follows: bool) -> dict[str, list]:
    """Columns for the nodes of a shard's trie, from its distinct paths in order.

    Path p is ``turns[start[p]:start[p + 1]]``; ``n_ends[p]`` conversations end with it, ``lowest[p]`` is their smallest
    id. Path 0 is the last one of the shard before (``follows``), or empty; its nodes were counted there.
    """
    length = np.diff(start)
    path = np.repeat(np.arange(len(length)), length)
    level = np.arange(len(turns)) - start[path]
    # a turn opens a node from the first difference to the path before on
    before = np.maximum(path - 1, 0)
    comparable = (path > 0) & (level < length[before])
    differs = ~comparable | (turns != turns[np.where(comparable, start[before] + level, 0)]).any(axis=1)
    shared = length.copy()
    np.minimum.at(shared, path[differs], level[differs])
    opening = np.flatnonzero(level >= shared[path])
    depth = np.concatenate([[0], level[opening] + 1])
    size = np.concatenate([[0], turns[opening, 2]])
    own = np.concatenate([[not follows], path[opening] > 0])
    end_of = np.cumsum(np.bincount(path[opening], minlength=len(length)))
    n = len(depth)

    # when a node opens, all nodes before it have opened and all but its ancestors have closed
    opens = 2 * np.arange(n) - depth
    step = np.full(2 * n, -1)
    step[opens] = 1
    closes = find_close(np.cumsum(step), opens)
    after = np.arange(n) + (closes - opens + 1) // 2

    def subtree(amount: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(amount)])
        return total[after] - total[:n]

    pairs = np.zeros(2 * n, np.int64)
    pairs[opens[own & (closes == opens + 1)]] = 1
    if follows and shared[1] == length[0]:
        pairs[opens[end_of[0]]] = -1  # counted as childless before, but it goes on here
    rank = np.cumsum(pairs)
    leaves = rank[closes] - rank[opens] + pairs[opens]

    # the node above is the last one before that lies one level higher
    by_depth = np.argsort(depth, kind="stable")
    above = by_depth[np.searchsorted(depth[by_depth] * n + by_depth, (depth - 1) * n + np.arange(n)) - 1]
    above[0] = 0
    ends, low, digest = np.zeros(n, np.int64), np.full(n, NO_ID), np.full(n, None, object)
    ends[end_of[1:]], low[end_of[1:]], digest[end_of[1:]] = n_ends[1:], lowest[1:], digests[1:]
    bounds = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
    for d in range(depth.max(), 0, -1):
        nodes = by_depth[bounds[d]:bounds[d + 1]]
        np.minimum.at(low, above[nodes], low[nodes])
    n_convs = subtree(ends)
    saved = subtree(n_convs * size - np.where(own, size, 0))
    n_children = np.bincount(above[1:][own[1:]], minlength=n)

    # nodes that other shards may share: the beginning taken over from the path before, and the last path
    continued = np.arange(shared[1] + 1)
    spine = dict(zip(continued.tolist(), beginning_keys(turns[start[1]:start[1] + shared[1]])))
    node = int(end_of[-1])
    for key in reversed(beginning_keys(turns[start[-2]:start[-1]])):
        spine[node] = key
        node = int(above[node])
    kept = np.union1d(continued, np.flatnonzero(own))
    up = above[kept]
    return {"spine": [spine.get(k) for k in kept.tolist()], "above": [spine.get(k) if d else None for k, d in zip(up.tolist(), depth[kept])],
            "depth": depth[kept], "conv_id": low[kept], "parent_conv_id": low[up], "n_convs": n_convs[kept], "n_children": n_children[kept],
            "n_leaves": leaves[kept], "saved": saved[kept], "ends_sha256": digest[kept]}


def _encode_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode shards that arrive one after the other, their paths in order."""
    schema = pa.schema([("shard", pa.int32()), ("spine", pa.binary()), ("above", pa.binary()), *[
        (name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", *SUMS)], ("ends_sha256", pa.string())])

    def encode(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(parts).combine_chunks()
        paths = pa.concat_arrays(shard["path"].chunks)
        turns = paths.flatten().to_numpy(zero_copy_only=False).reshape(-1, TURN)
        start = np.concatenate([[0], np.cumsum(paths.value_lengths().to_numpy(zero_copy_only=False) // TURN)]).astype(np.int64)
        counts = [shard[name].to_numpy() for name in ("n", "conv_id", "digest")]
        follows = counts[0][0] == 0
        if not follows:
            start, counts = np.concatenate([[0], start]), [np.concatenate([c[:1], c]) for c in counts]
        columns = encode_shard(turns, start, *counts, follows)
        columns["shard"] = np.full(len(columns["depth"]), shard["shard"][0].as_py())
        yield from pa.table([pa.array(columns[f.name], f.type) for f in schema], schema=schema).to_batches(max_chunksize=10_000)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        for part in np.split(np.arange(len(shards)), np.flatnonzero(np.diff(shards)) + 1):
            if waiting and len(part) and waiting[0]["shard"][0].as_py() != shards[part[0]]:
                yield from encode(waiting)
                waiting = []
            if len(part):
                waiting.append(batch.slice(part[0], len(part)))
    if waiting:
        yield from encode(waiting)


def _digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per path (a, b): number, smallest and SHA-256 of the ids, which arrive in order; a path may span many batches."""
    done: list[tuple] = []
    path, n, low, digest = None, 0, 0, None
    for batch in batches:
        a, b, ids = (batch.column(i).to_numpy() for i in range(3))
        cuts = np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)] if len(ids) else []):
            text = ",".join(map(str, ids[first:last].tolist())).encode()
            if path == (a[first], b[first]):
                digest.update(b"," + text)
            else:
                if digest:
                    done.append((*path, n, low, digest.hexdigest()))
                path, n, low, digest = (a[first], b[first]), 0, ids[first], hashlib.sha256(text)
            n += last - first
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["a", "b", "n", "conv_id", "digest"])
            done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*path, n, low, digest.hexdigest())], names=["a", "b", "n", "conv_id", "digest"])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path): the digests and sizes of each conversation's turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit("second"), role, text).alias("b"), F.octet_length(text).cast("long").alias("size"))
    present = F.col("role").isNotNull() | F.col("text").isNotNull()
    ordered = F.array_sort(F.collect_list(F.when(present, turn)))
    return turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.flatten(F.transform(ordered, lambda t: F.array(t["a"], t["b"], t["size"]))).alias("path"))


def prefix_trie(turns: DataFrame, turns_per_shard: int = 250_000) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by number, null first; equal numbers are ordered by a digest of role and text. A row with neither
    role nor text is no turn, but makes its conversation one that may have none. Otherwise a null role or text counts as
    empty. Rows without a conv_id take no part; other columns are ignored; no conversations give no rows.

    Columns: ``conv_id``, the smallest conversation with this beginning; ``depth``, its turns; ``parent_conv_id``;
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on); ``saved``, the text bytes that occur again
    in other conversations, from here on; ``ends_sha256`` of the ids of conversations that end here, ascending and
    joined by commas. A conversation is one row of 24 bytes a turn, so it must have fewer than 80 million turns.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "trie")
    conversation_paths(turns).write.parquet(f"{folder}/conversations")
    conversations = spark.read.parquet(f"{folder}/conversations")
    a, b = F.xxhash64("path").alias("a"), F.xxhash64(F.lit("second"), "path").alias("b")
    # only ids and digests travel for copies of one conversation; SHA-256 takes them in order, without keeping them
    ends = conversations.select(a, b, "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        _digest_sorted, "a bigint, b bigint, n bigint, conv_id bigint, digest string")
    paths = conversations.select("path").distinct().select(a, b, "path").join(ends, ["a", "b"]).drop("a", "b")
    total = conversations.agg(F.sum(F.size("path"))).first()[0] or 0
    n_shards = max(1, -(-total // (TURN * turns_per_shard)))
    paths.repartitionByRange(n_shards, "path").withColumn("shard", F.spark_partition_id()).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    # one row per shard: its last path goes to the next shard that has any
    handed_on = paths.groupBy("shard").agg(F.max("path").alias("path")).select(
        F.lead("shard").over(Window.orderBy("shard")).alias("shard"), "path", F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("conv_id"), F.lit("").alias("digest")).where("shard IS NOT NULL")
    columns = ["shard", "path", "n", "conv_id", "digest"]
    paths.select(columns).union(handed_on.select(columns)).repartition("shard").sortWithinPartitions("shard", "path").mapInArrow(
        _encode_sorted, PART).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    # a spine node has a part in every shard that shares it
    merged = nodes.where("spine IS NOT NULL").groupBy("spine", "above", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in SUMS], F.max("ends_sha256").alias("ends_sha256"))
    merged.write.parquet(f"{folder}/spines")
    merged = spark.read.parquet(f"{folder}/spines")
    named = merged.select(F.col("spine").alias("above"), F.col("conv_id").alias("__above_id"))
    # nodes below a spine are looked up within their shard, so that a node with many children is no hot key
    in_shard = nodes.where("spine IS NOT NULL").select("shard", F.col("spine").alias("above")).join(named, "above")
    inner = nodes.where("spine IS NULL")
    hanging = inner.where("above IS NOT NULL").join(in_shard, ["shard", "above"]).withColumn("parent_conv_id", F.col("__above_id"))
    result = ["conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return inner.where("above IS NULL").select(result).union(hanging.select(result)).union(
        merged.join(named, "above", "left").withColumn("parent_conv_id", F.col("__above_id")).select(result))
