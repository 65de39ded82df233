"""Auditing how document filters interact: what each filter removes, in every order in which they can run.

The sets of filters already applied form a lattice; applying one more filter is an edge. Documents are counted once by
the set of filters they fail, and every edge's removals follow from these counts. Counting the orders that reach an
edge's start and leave its end weighs the edge for the Shapley value; the steps of an order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from spendlens.llm.mixing import BLANK, trimmed

MAX_FILTERS = 7  # the orders of more filters than this are too many to list


def text_failures(text: Column) -> dict[str, Column]:
    """Row-wise filters of a corpus; each column is true for a text that fails. A null text counts as empty.

    A: under 100 words; B: fewer than 80 distinct words in 100; C: more than 10 capitals A-Z in 100 characters;
    D: holds a character of markup or code.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.split(trimmed(text), f"[{BLANK}]+")
    n_words = F.when(trimmed(text) == "", 0).otherwise(F.size(words))
    distinct = F.when(trimmed(text) == "", 0).otherwise(F.size(F.array_distinct(words)))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": n_words < 100, "B": distinct * 100 < n_words * 80, "C": capitals * 100 > F.length(text) * 10,
            "D": text.rlike(r"[#$%&*|]")}


def mark_failures(documents: DataFrame, failures: Mapping[str, Column], keep: Sequence[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``failed`` with a bit per failed filter in order, and ``text_digest`` (null counts as empty)."""
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())]
    return documents.select(*keep, sum(bits[1:], bits[0]).alias("failed"), F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("text_digest"))


def count_failures(marked: DataFrame, n_filters: int, groups: Sequence[str], flags: Sequence[str], key: str = "doc_id") -> DataFrame:
    """Documents per ``groups`` and ``failed`` of ``mark_failures``, with a count ``n`` and one for each true flag.

    One more filter comes last: it fails texts that some document with a smaller key also has. A null key is neither
    smaller nor greater than others. These repeats are found by counting: within a group, all documents that are not the
    first of their text. So the copies of a text are combined before they are shuffled, and no row is joined.
    """
    cell = [*groups, "failed", *flags]
    rows = marked.select(*groups, "failed", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags],
                         F.col("text_digest").alias("__text"), F.col(key).alias("__key"))
    copies = rows.groupBy(*cell, "__text", "__key").agg(F.count("*").alias("__n"))
    # of each text and group: all documents, those with the smallest key, and those without one
    named = F.when(F.col("__key").isNotNull(), F.struct("__key", "__n"))
    texts = copies.groupBy(*cell, "__text").agg(
        F.sum("__n").alias("__all"), F.min(named).alias("__first"), F.sum(F.when(F.col("__key").isNull(), F.col("__n"))).alias("__unnamed"))
    smallest = F.min("__first.__key").over(Window.partitionBy("__text"))  # as many rows as a text has groups
    first = F.when(F.col("__first.__key") == F.col("__smallest"), F.col("__first.__n")).otherwise(0)
    counted = texts.withColumn("__smallest", smallest).groupBy(*cell).agg(
        F.sum("__all").alias("__all"), F.sum(F.coalesce(first, F.lit(0)) + F.coalesce("__unnamed", F.lit(0))).alias("__kept"))
    repeat = 1 << n_filters
    sides = F.explode(F.array(F.struct(F.lit(0).alias("bit"), F.col("__kept").alias("n")),
                              F.struct(F.lit(repeat).alias("bit"), (F.col("__all") - F.col("__kept")).alias("n"))))
    return counted.select(*cell, sides.alias("side")).groupBy(*groups, (F.col("failed") + F.col("side.bit")).alias("failed")).agg(
        F.sum("side.n").alias("n"), *[F.sum(F.when(F.col(f), F.col("side.n")).otherwise(0)).alias(f) for f in flags])


def lattice_edges(n_filters: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders) for every edge: ``orders`` is the number of filter orders that run through it."""
    states = 1 << n_filters
    steps = [(state, i) for state in range(states) for i in range(n_filters) if not state >> i & 1]
    reaching, leaving = [0] * states, [0] * states
    reaching[0] = leaving[-1] = 1
    for state, i in steps:
        reaching[state | 1 << i] += reaching[state]
    for state, i in reversed(steps):
        leaving[state] += leaving[state | 1 << i]
    return [(state, i, reaching[state] * leaving[state | 1 << i]) for state, i in steps]


def audit_orders(counts: DataFrame, names: str, groups: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """One row per group, order of the filters and step, from counts per set of failed filters.

    ``names`` gives a letter per bit of ``failed``. Columns: ``filter_order``, ``step`` (from 1), ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail the filter but were removed before), ``unique_fails`` (fail only this filter),
    ``lost_`` and the flag's name (removed documents with that flag) and ``shapley``, what the filter removes summed over
    all orders. Every group has all rows, zeros included; an empty table gives none.
    """
    if len(names) > MAX_FILTERS:
        raise ValueError(f"at most {MAX_FILTERS} filters can be audited in all orders")
    spark = counts.sparkSession
    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(i).alias("filter"), F.lit(w).cast("long").alias("orders"))
                      for s, i, w in lattice_edges(len(names))])
    failed, state = F.col("failed"), F.col("edge.state")
    own = F.call_function("getbit", failed, F.col("edge.filter")) == 1
    before = failed.bitwiseAND(state) != 0
    alone = own & (F.bit_count(failed) == 1)

    def total(condition: Column, value: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")

    removals = counts.withColumn("edge", F.explode(edges)).groupBy(*groups, "edge").agg(
        total(~own & ~before).alias("kept"), total(own & ~before).alias("removed"), total(own & before).alias("redundant"),
        total(alone).alias("unique_fails"), *[total(own & ~before, f).alias(f"lost_{f}") for f in flags])
    weighted = F.sum(F.col("removed") * F.col("edge.orders")).over(Window.partitionBy(*groups, "edge.filter"))
    removals = removals.withColumn("shapley", weighted).select("*", "edge.state", "edge.filter").drop("edge")
    steps = [("".join(names[i] for i in order), k + 1, sum(1 << i for i in order[:k]), order[k])
             for order in permutations(range(len(names))) for k in range(len(names))]
    # a row per order and step, at most MAX_FILTERS * MAX_FILTERS!
    order_steps = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, state int, filter int"))
    return removals.join(order_steps, ["state", "filter"]).drop("state", "filter")
