"""Lineage and reproducibility: trace a ranked figure back to bronze, and fingerprint a mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import row_fingerprint
from .deviation import MONEY, analysis_scope
from .fact import FACT_COLUMNS


def table_fingerprint(ranking: DataFrame) -> DataFrame:
    """Row count and MD5 of ``member_id:deviation`` pairs (2 places, half away from zero) in member order.

    The ranking has one row per member, so the ordered concatenation is member-sized.
    """
    pair = F.concat(
        F.col("member_id").cast("string"), F.lit(":"),
        F.round(F.col("cumulative_deviation"), 2).cast("decimal(38,2)").cast("string"),
    )
    return ranking.select("member_id", pair.alias("_pair")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.md5(F.coalesce(
            F.expr("listagg(_pair, ',') within group (order by member_id)"), F.lit(""))).alias("fingerprint"),
    )


def fact_fingerprint(fact: DataFrame) -> DataFrame:
    """Rows and digest per bucket of entry keys, and of the whole fact as bucket ``all``.

    A row's digest covers every column but the time of ingestion. Digests are added, so neither row order nor the number
    of tasks matters, and a difference between two builds shows in its bucket.
    """
    digest = F.conv(F.substring(row_fingerprint([c for c in FACT_COLUMNS if c != "ingested_at"]), 1, 15), 16, 10).cast("decimal(20,0)")
    rows = fact.select(F.substring("entry_key", 1, 2).alias("bucket"), digest.alias("_digest"))
    return rows.rollup("bucket").agg(
        F.grouping("bucket").alias("_all"), F.count(F.lit(1)).alias("rows"), F.sum("_digest").cast("decimal(38,0)").alias("digest")).select(
        F.when(F.col("_all") == 1, "all").otherwise(F.col("bucket")).alias("bucket"), "rows", "digest")


def trace_metric(member_id: int, ranking: DataFrame, monthly_mart: DataFrame, fact: DataFrame,
                 bronze: DataFrame, target_term: int = 57, k: int = 5) -> DataFrame:
    """A member's ranked deviation recomputed from the monthly mart and the fact, with its k largest entries in bronze."""
    mine = F.col("member_id") == member_id
    ranked = ranking.where(mine).agg(F.max("cumulative_deviation")).scalar()
    mart = monthly_mart.where(mine & F.col("is_comparable")).select(
        "member_id", "region", "period", "deviation").distinct().agg(F.sum("deviation").cast("decimal(38,4)")).scalar()
    scoped = analysis_scope(fact, target_term, "comparable").where(mine)
    spend = scoped.agg(F.sum("net").cast(MONEY)).scalar()
    top = scoped.orderBy(F.col("net").desc(), F.col("entry_key")).limit(k).select("entry_key", "net")
    raw = bronze.select(F.col("entry_key").alias("_bk"), "supplier_name", "issue_date", "source_file")
    return top.join(raw, F.col("entry_key") == F.col("_bk"), "inner").select(
        F.lit(member_id).cast("int").alias("member_id"),
        ranked.alias("ranked_deviation"),
        mart.alias("mart_deviation"),
        spend.alias("fact_spend"),
        "entry_key", "net", "supplier_name", "issue_date", "source_file",
    )
