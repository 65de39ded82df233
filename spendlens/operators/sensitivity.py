"""Baseline sensitivity: how member and party rankings move between a mean and a median regional baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import cents_to_decimal, exact_mean, exact_median, to_cents


def baseline_cells(monthly_mart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct comparable member-month totals, and per region-period the mean, exact median, n, min and max."""
    totals = monthly_mart.where("is_comparable").select("member_id", "region", "period", "member_month_total").distinct()
    cells = totals.groupBy("region", "period").agg(
        exact_mean(F.sum("member_month_total"), F.count(F.lit(1))).alias("mean"),
        exact_median(to_cents(F.col("member_month_total"))).alias("_median_cents"),
        F.count(F.lit(1)).alias("n"),
        F.min("member_month_total").alias("min_total"),
        F.max("member_month_total").alias("max_total"),
    ).select("*", cents_to_decimal(F.col("_median_cents"), 4, 18).alias("median")).drop("_median_cents")
    return totals, cells


def _join_cells(df: DataFrame, cells: DataFrame) -> DataFrame:
    c = cells.select(F.col("region").alias("_c_region"), F.col("period").alias("_c_period"), "mean", "median")
    return df.join(c, F.col("region").eqNullSafe(F.col("_c_region")) & (F.col("period") == F.col("_c_period")), "left")


def baseline_sensitivity(monthly_mart: DataFrame, members: DataFrame, k: int = 15) -> DataFrame:
    """Member deviation and rank under the mean and under the median baseline."""
    totals, cells = baseline_cells(monthly_mart)
    joined = _join_cells(totals, cells)
    per_member = joined.groupBy("member_id").agg(
        F.sum(F.col("member_month_total") - F.col("mean")).cast("double").alias("deviation_mean"),
        F.sum(F.col("member_month_total") - F.col("median")).cast("double").alias("deviation_median"),
    )
    latest = monthly_mart.where("is_comparable").groupBy("member_id").agg(
        F.min_by(F.struct("version_key", "party"),
                 F.struct((-F.unix_date("period")).alias("p"), F.col("version_key").alias("v"))).alias("_latest")
    )
    names = members.select(F.col("version_key").alias("_vk"), "member_name")
    labelled = latest.join(names, F.col("_latest.version_key") == F.col("_vk"), "left").select(
        F.col("member_id").alias("_l_member"), "member_name", F.col("_latest.party").alias("party"))
    rank_mean = F.rank().over(Window.orderBy(F.col("deviation_mean").desc()))
    rank_median = F.rank().over(Window.orderBy(F.col("deviation_median").desc()))
    ranked = per_member.select("*", rank_mean.cast("int").alias("rank_mean")).select(
        "*", rank_median.cast("int").alias("rank_median"))
    return ranked.join(labelled, F.col("member_id").eqNullSafe(F.col("_l_member")), "left").select(
        "member_id", "member_name", "party", "deviation_mean", "deviation_median", "rank_mean", "rank_median",
        (F.col("rank_mean") - F.col("rank_median")).alias("rank_change"),
        ((F.col("rank_mean") <= k) & (F.col("rank_median") > k)).alias("left_top"),
    )


def ranking_agreement(monthly_mart: DataFrame, sensitivity: DataFrame, k: int = 15) -> DataFrame:
    """One row on how far the two baselines agree."""
    _, cells = baseline_cells(monthly_mart)
    cell_stats = cells.agg(
        F.min("period").alias("window_start"), F.max("period").alias("window_end"),
        F.count_distinct("period").alias("months"),
        (F.sum(F.col("mean") * F.col("n")).cast("double") / F.sum("n")).alias("mean_baseline"),
        (F.sum(F.col("median") * F.col("n")).cast("double") / F.sum("n")).alias("median_baseline"),
        F.count_if(F.col("mean") > F.col("median")).alias("cells_mean_above"),
        F.count(F.lit(1)).alias("cells"),
    )
    member_stats = sensitivity.agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if((F.col("rank_mean") <= k) & (F.col("rank_median") <= k)).alias("top_overlap"),
        F.corr(F.col("rank_mean").cast("double"), F.col("rank_median").cast("double")).alias("rank_correlation"),
    )
    # one row each
    return cell_stats.crossJoin(member_stats).select(
        "window_start", "window_end", "months", "members", "mean_baseline", "median_baseline", "cells_mean_above",
        "cells", "top_overlap", "rank_correlation",
    )


def party_sensitivity(monthly_mart: DataFrame, min_members: int = 5) -> DataFrame:
    """Party deviation per member-month and rank under both baselines (a zero-total month allocates 0)."""
    _, cells = baseline_cells(monthly_mart)
    rows = _join_cells(monthly_mart.where("is_comparable"), cells)

    def share(baseline: str) -> F.Column:
        return F.when(
            F.col("member_month_total") != 0,
            (F.col("member_month_total") - F.col(baseline)) * F.col("version_net") / F.col("member_month_total"),
        ).otherwise(F.lit(0))

    parties = rows.groupBy("party").agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(F.struct("member_id", "period")).alias("member_months"),
        F.sum(share("mean")).cast("double").alias("_dev_mean"),
        F.sum(share("median")).cast("double").alias("_dev_median"),
    ).where(F.col("members") >= min_members)
    per_mean = F.col("_dev_mean") / F.col("member_months")
    per_median = F.col("_dev_median") / F.col("member_months")
    out = parties.select("party", "members", "member_months", per_mean.alias("per_month_mean"),
                         per_median.alias("per_month_median"))
    return out.select(
        "*",
        F.rank().over(Window.orderBy(F.col("per_month_mean").desc())).cast("int").alias("rank_mean"),
        F.rank().over(Window.orderBy(F.col("per_month_median").desc())).cast("int").alias("rank_median"),
    )


def baseline_gap_extremes(monthly_mart: DataFrame, k: int = 3) -> DataFrame:
    """Regions whose monthly mean strays furthest above and below the median."""
    _, cells = baseline_cells(monthly_mart)
    gap = F.when(F.col("median") != 0, F.col("mean").cast("double") / F.col("median").cast("double") - 1)
    regions = cells.groupBy("region").agg(
        F.avg(gap).alias("gap"), F.avg("n").alias("peers"),
        F.min("min_total").cast("decimal(38,2)").alias("min_total"),
        F.max("max_total").cast("decimal(38,2)").alias("max_total"),
    )
    high = regions.select("*", F.row_number().over(
        Window.orderBy(F.col("gap").desc_nulls_last(), F.col("region").asc_nulls_last())).alias("_pos")
    ).where(F.col("_pos") <= k).select(F.lit("high").alias("side"), "region", "gap", "peers", "min_total", "max_total")
    low = regions.select("*", F.row_number().over(
        Window.orderBy(F.col("gap").asc_nulls_last(), F.col("region").asc_nulls_last())).alias("_pos")
    ).where(F.col("_pos") <= k).select(F.lit("low").alias("side"), "region", "gap", "peers", "min_total", "max_total")
    return high.unionByName(low)
