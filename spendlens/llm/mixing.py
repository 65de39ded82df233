"""Mixing sources to target weights: how many words of each document a training mix takes.

Every document gets a hash-random key. Within a source, ranges of that key are sorted and numbered by the words before
them, so the running word count of any document is known without sorting a source in one task. A source's budget cuts
this order at an exact word; a budget above the source's size repeats whole passes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spendlens.session import work_dir

BLANK = r"\x20\x09-\x0D"
BLANKS = " \t\n\x0b\f\r"
SOURCE = ("__unnamed", "__source")  # plain equality on both also matches rows without a source


def trimmed(text: Column) -> Column:
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space, without building an array of them; 0 for null."""
    return F.octet_length(F.regexp_replace(trimmed(text), f"[^{BLANK}]+[{BLANK}]*", "w")).cast("long")


def cycled_weights(sources: DataFrame, source: str, cycle: Sequence[float]) -> DataFrame:
    """(source, weight) for every distinct source in code-point order, null last, taking the weights in turn."""
    distinct = sources.select(source).distinct()
    # one row per source
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return distinct.withColumn("weight", F.array(*[F.lit(float(w)) for w in cycle])[place % len(cycle)])


def source_targets(sizes: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Add ``target`` to sources (``source_size``, ``weight``): by weight, at most ``max_passes`` times the size.

    What the limited sources leave is shared by weight among the others. With the sources ordered by how soon they reach
    their limit, the common level per unit of weight is the highest that any beginning of that order leaves to the rest.
    """
    limit = F.col("source_size") * max_passes
    weighted = sizes.withColumn("__reached", F.when(F.col("weight") > 0, limit / F.col("weight")))
    rest = Window.orderBy(F.col("__reached").asc_nulls_last(), *SOURCE).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    usable = F.when(F.col("weight") > 0, limit)
    left = F.sum("source_size").over(everything) * share - (F.sum(usable).over(everything) - F.sum(usable).over(rest))
    # one row per source
    levels = weighted.withColumn("__level", left / F.sum(F.when(F.col("weight") > 0, F.col("weight"))).over(rest))
    level = F.greatest(F.max("__level").over(everything), F.lit(0.0))
    return levels.withColumn("target", F.coalesce(F.when(F.col("weight") > 0, F.least(limit.cast("double"), level * F.col("weight"))), F.lit(0.0))).drop(
        "__reached", "__level")


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.0, max_passes: int = 2, text: str = "text",
                source: str = "source", keep: Sequence[str] = ("doc_id",), seed: int = 0, rows_per_range: int = 10_000) -> DataFrame:
    """How much of each document goes into a mix of ``share`` times all words.

    ``weights`` has one row (source, weight) per source; sources without a weight above 0 take no part. Returned are the
    ``keep`` columns (``text`` among them if the mix itself is wanted, see ``mixed_texts``), ``size`` in words,
    ``source_size``, the source's ``target`` and ``taken``, the words that the mix takes from this document, repeats
    counted. The documents of a source give exactly its rounded target; the one at the cut gives its first words. A null
    text has no words, a null source is a source, repeated rows are documents of their own. Equal input gives equal
    output. ``keep`` columns may not start with two underscores or be named like the added ones.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "mix")
    documents.select(
        *keep, count_words(F.col(text)).alias("size"), F.col(source).isNull().alias(SOURCE[0]),
        F.coalesce(source, F.lit("")).alias(SOURCE[1]), F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keep, text), 1).alias("__key")).write.parquet(path)
    rows = spark.read.parquet(path)
    n_ranges = max(1, -(-rows.count() // rows_per_range))
    # keys are spread evenly, so ranges of equal width hold about equally many documents of any source
    rows = rows.withColumn("__range", F.floor(F.col("__key") / F.lit(float(1 << 63)) * n_ranges).cast("int"))
    ranges = rows.groupBy(*SOURCE, "__range").agg(F.sum("size").alias("__words"))
    named = weights.select(F.col(source).isNull().alias(SOURCE[0]), F.coalesce(source, F.lit("")).alias(SOURCE[1]), "weight")
    sizes = ranges.groupBy(*SOURCE).agg(F.sum("__words").alias("source_size")).join(named, list(SOURCE), "left")
    earlier = Window.partitionBy(*SOURCE).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*SOURCE, "__range", F.coalesce(F.sum("__words").over(earlier), F.lit(0)).alias("__before")).join(
        source_targets(sizes, share, max_passes).drop("weight"), list(SOURCE))
    order = ["__key", "size", *[c for c in keep if c != text]]
    within = Window.partitionBy(*SOURCE, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("__within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(ranges, [*SOURCE, "__range"])
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))
    last = F.least(F.greatest(budget - passes * F.col("source_size") - F.col("__before") - F.col("__within"), F.lit(0)), F.col("size"))
    return placed.select(*keep, "size", "source_size", "target", (passes * F.col("size") + last).cast("long").alias("taken"))


def mixed_texts(mix: DataFrame, text: str = "text") -> DataFrame:
    """The mix itself: each document once per pass, in column ``pass`` from 1; a document that is cut keeps its first words."""
    passes = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size")).cast("int")).otherwise(0)
    repeated = mix.where(passes > 0).withColumn("pass", F.explode(F.sequence(F.lit(1), passes)))
    left = (F.col("taken") - (F.col("pass") - 1) * F.col("size")).cast("int")
    first_words = F.array_join(F.slice(F.split(trimmed(F.col(text)), f"[{BLANK}]+"), 1, left), " ")
    return repeated.withColumn(text, F.when(left < F.col("size"), first_words).otherwise(F.col(text)))
