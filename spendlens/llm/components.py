"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _attach(links: DataFrame) -> DataFrame:
    """``links`` (u, v) with the smallest of u and its neighbours v as ``low``."""
    lowest = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return links.join(lowest, "u")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; ``links`` has the orderable columns a and b.

    The root is the component's smallest node. Self-links and repeated links are harmless. Each step replaces links by
    links to the smallest neighbour, so the number of links never grows; steps are cut with ``checkpoint()``.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = _state(links)
    while before[0]:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _attach(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _attach(large)
        small = small.select(F.col("v").alias("u"), F.col("low").alias("v")).union(small.select("u", F.col("low").alias("v")))
        links = small.where("u != v").distinct().checkpoint()
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
