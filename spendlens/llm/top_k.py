"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are rotated onto the principal axes of the whole table, so that the first few coordinates carry most of an
inner product. The longest vectors are searched first; their k-th best score gives each query a floor, and with it the
least length that a vector needs to matter. Queries of similar need share a block, and a vector is sent only to the
blocks that it is long enough for. Each task holds a block of queries and reads its vectors from the longest to the
shortest. A partial sum over the leading coordinates plus the Cauchy-Schwarz bound on the rest decides whether a vector
can still enter a query's best k; once the lengths alone rule out every query, the remaining vectors are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spendlens.session import work_dir

LONGEST = 2_048
QUERIES_PER_BLOCK = 16_384
VECTORS_PER_STRIPE = 1_000_000
NEED_BANDS = 16
BATCH = 2_048
QUERIES_AT_ONCE = 128
RESULT = "query_id bigint, vec_id bigint, score bigint"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows, shorter ones padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    result = np.zeros((len(column), width), dtype=np.int64)
    result[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return result


def _gram(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros((width, width))
    for batch in batches:
        rows = _matrix(batch.column(0), width).astype(np.float64)
        total += rows.T @ rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "part"])


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the whole table as columns, the strongest first."""
    cells = (vectors.select("vector").mapInArrow(lambda batches: _gram(batches, width), "cell bigint, part double")
             .groupBy("cell").agg(F.sum("part").alias("part")).collect())
    gram = np.zeros(width * width)
    for cell in cells:
        gram[cell["cell"]] = cell["part"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1].copy()


def _floors(batches: Iterator[pa.RecordBatch], ids: np.ndarray, longest: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Add to each query the k-th best score among the longest vectors, and the length a vector needs to reach it."""
    norms = np.linalg.norm(longest, axis=1)
    for batch in batches:
        own, rows = batch.column("id").to_numpy(), _matrix(batch.column("vector"), longest.shape[1]).astype(np.float64)
        floor, length = np.full(len(own), -np.inf), np.linalg.norm(rows, axis=1)
        if len(ids) >= k:
            for at in range(0, len(own), QUERIES_AT_ONCE):
                part = slice(at, at + QUERIES_AT_ONCE)
                scores = rows[part] @ longest.T
                scores[own[part, None] == ids] = -np.inf
                floor[part] = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        floor -= 1e-9 * length * norms.max(initial=0) + 1e-9
        need = np.where(floor > 0, floor / np.maximum(length, 1e-300), -1.0) * (1 - 1e-9)
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(floor), pa.array(need)],
                                         names=["id", "vector", "floor", "need"])


class Best:
    """The best k vectors found so far for a block of queries, none of them below the query's floor."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, floor: np.ndarray, axes: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, rows, k
        self.turned = rows @ axes
        self.norms = np.linalg.norm(self.turned, axis=1)
        self.cuts = sorted({max(1, axes.shape[0] // 4), max(1, axes.shape[0] // 2)}) if axes.shape[0] else []
        self.rest = [np.linalg.norm(self.turned[:, cut:], axis=1) for cut in self.cuts]
        self.floor = floor.copy()
        self.found = np.zeros((0, 3), dtype=np.int64)  # query row, vector id, score

    def add(self, ids: np.ndarray, rows: np.ndarray, axes: np.ndarray) -> bool:
        """Take vectors in; False if neither they nor any shorter ones can matter."""
        turned = rows @ axes
        norms = np.linalg.norm(turned, axis=1)
        slack = 1e-9 * self.norms * norms.max(initial=0) + 1e-9
        if (self.norms * norms.max(initial=0) + slack < self.floor).all():
            return False
        rest = [np.linalg.norm(turned[:, cut:], axis=1) for cut in self.cuts]
        news = []
        for at in range(0, len(self.ids), QUERIES_AT_ONCE):
            part = slice(at, at + QUERIES_AT_ONCE)
            floor = (self.floor[part] - slack[part])[:, None]
            left, done, sums = np.arange(len(ids)), 0, np.zeros((len(self.ids[part]), len(ids)))
            for cut, own, theirs in zip(self.cuts, self.rest, rest):
                sums = sums + self.turned[part, done:cut] @ turned[left, done:cut].T
                can = (sums + own[part, None] * theirs[left] >= floor).any(axis=0)
                left, sums, done = left[can], sums[:, can], cut
            sums = sums + self.turned[part, done:] @ turned[left, done:].T
            query, vector = np.nonzero(sums >= floor)
            query, vector = query + at, left[vector]
            other = self.ids[query] != ids[vector]
            query, vector = query[other], vector[other]
            score = np.einsum("ij,ij->i", self.rows[query], rows[vector])
            news.append(np.stack([query, ids[vector], score], axis=1))
        self._keep(np.concatenate([self.found, *news]))
        return True

    def _keep(self, found: np.ndarray) -> None:
        found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
        first = np.searchsorted(found[:, 0], found[:, 0])
        rank = np.arange(len(found)) - first
        self.found = found[rank < self.k]
        last = found[rank == self.k - 1]
        self.floor[last[:, 0]] = np.maximum(self.floor[last[:, 0]], last[:, 2])

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[self.found[:, 0]]), pa.array(self.found[:, 1]), pa.array(self.found[:, 2])],
            names=["query_id", "vec_id", "score"])


def _search(batches: Iterator[pa.RecordBatch], axes: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by group, queries first, then vectors by falling length."""
    group, best, ended, queries = None, None, False, []
    for batch in batches:
        for at in range(0, len(batch), BATCH):
            part = batch.slice(at, BATCH)
            keys = (part.column("block").to_numpy().astype(np.int64) << 32) + part.column("stripe").to_numpy()
            kinds, ids = part.column("is_vector").to_numpy(), part.column("id").to_numpy()
            rows, floor = _matrix(part.column("vector"), len(axes)), part.column("floor").to_numpy()
            for key in np.unique(keys):
                if key != group:
                    if best is not None:
                        yield best.result()
                    group, best, ended, queries = key, None, False, []
                own = keys == key
                asked = own & (kinds == 0)
                if asked.any():
                    queries.append((ids[asked], rows[asked], floor[asked]))
                own &= kinds == 1
                if own.any() and queries:
                    best = best or Best(*(np.concatenate(column) for column in zip(*queries)), axes, k)
                    ended = ended or not best.add(ids[own], rows[own], axes)
    if best is not None:
        yield best.result()


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors but itself, ties to the smaller id.

    Both inputs have ``id`` (long) and ``vector`` (array of long); rows with a null vector or component are left out, a
    shorter vector counts as padded with zeros, and of rows with one id the smallest vector counts. Scores are exact
    while they fit in 64 bits. Queries are dealt into blocks by the length they need and by hash, vectors into stripes by
    hash; a block meets the long enough vectors of every stripe in a group of its own.
    """
    spark = vectors.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & F.col("id").isNotNull())
        return rows.groupBy("id").agg(F.min("vector").alias("vector"))

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    vectors = stored(usable(vectors).withColumn("length", length), "vectors")
    queries = usable(queries)
    n_vectors, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    axes = principal_axes(vectors, width)

    longest = vectors.orderBy(F.desc("length"), "id").limit(LONGEST).select("id", "vector").toArrow().combine_chunks()
    ids = longest.column("id").to_numpy()
    rows = np.concatenate([np.zeros((0, width)), *(_matrix(part, width) for part in longest.column("vector").chunks)])
    queries = stored(queries.mapInArrow(lambda batches: _floors(batches, ids, rows, k),
                                        "id bigint, vector array<bigint>, floor double, need double"), "queries")

    n_bands = min(NEED_BANDS, -(-queries.count() // QUERIES_PER_BLOCK))
    cuts = sorted(set(queries.approxQuantile("need", [i / n_bands for i in range(1, n_bands)], 0.01))) if n_bands > 1 else []
    band = sum((F.when(F.col("need") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    bands = queries.groupBy(band.alias("band")).agg(F.count("*").alias("n"), F.min("need").alias("need")).orderBy("band").collect()
    block, reach, blocks = F.lit(None).cast("int"), F.lit(0), 0
    for found in bands:
        parts = -(-found["n"] // QUERIES_PER_BLOCK)
        block = F.when(band == found["band"], blocks + F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).otherwise(block)
        reach += F.when(F.col("length") >= found["need"], parts).otherwise(0)
        blocks += parts

    stripes = max(1, 2 * spark.sparkContext.defaultParallelism // max(1, blocks), -(-n_vectors // VECTORS_PER_STRIPE))
    stripe = F.pmod(F.xxhash64("id", F.lit("stripe")), F.lit(stripes)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    dealt = queries.select(block.alias("block"), every(F.lit(stripes)).alias("stripe"), F.lit(0).alias("is_vector"),
                           F.lit(0.0).alias("order"), "floor", "id", "vector").union(
        vectors.withColumn("reach", reach).where("reach > 0").select(
            every(F.col("reach")).alias("block"), stripe.alias("stripe"), F.lit(1).alias("is_vector"),
            (-F.col("length")).alias("order"), F.lit(0.0).alias("floor"), "id", "vector"))
    found = (dealt.repartition(max(1, 2 * blocks * stripes), "block", "stripe")
             .sortWithinPartitions("block", "stripe", "is_vector", "order")
             .mapInArrow(lambda batches: _search(batches, axes, k), RESULT))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
