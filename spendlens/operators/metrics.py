"""Metric views over the marts, and the two dashboard readings (drill-down and party leaderboard).

The views are member-, party- or member-category-sized; ranks over them are
windows partitioned by member where possible, and global only over parties or
members, which are small tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import exact_median, safe_ratio, to_cents
from ..functions.text import hours_between
from .deviation import DEVIATION, MONEY
from .dimensions import period_flags

# shown in a member label when the member has no party
NO_PARTY_LABEL = "—"


def member_metrics(ranking: DataFrame, top_n: int = 15) -> DataFrame:
    """The ranking with a display label and an alert flag for ranks within ``top_n`` (ties may exceed it)."""
    label = F.concat(
        F.col("member_name"), F.lit(" ("), F.coalesce(F.col("party"), F.lit(NO_PARTY_LABEL)), F.lit("-"),
        F.col("region"), F.lit(")"),
    )
    return ranking.select(
        "member_id", "member_name", "party", "region", label.alias("label"), "party_path", "changed_party",
        "months", "total_spend", "mean_monthly", "mean_peer_median", "cumulative_deviation",
        "relative_deviation", "months_above", "mean_z", "supplier_hhi", "rank",
        (F.col("rank") <= top_n).alias("alert"),
    )


def party_metrics(party_mart: DataFrame, min_members: int = 5) -> DataFrame:
    """Parties with members, ranked by deviation per member-month among those with enough members."""
    rows = party_mart.where(F.col("members") > 0)
    eligible = F.col("members") >= min_members
    w = Window.partitionBy(eligible).orderBy(F.col("deviation_per_member_month").desc())
    return rows.select(
        "party", "members", "member_months", "spend", "allocated_deviation", "deviation_per_member_month",
        "overwrite_error", eligible.alias("eligible"),
        F.when(eligible, F.rank().over(w)).cast("int").alias("rank"),
    )


def category_metrics(concentration: DataFrame) -> DataFrame:
    """Member x category roll-up with each category's rank by excess within the member."""
    rolled = concentration.groupBy("member_id", "category_id").agg(
        F.max("region").alias("region"),
        F.sum("entries").alias("entries"),
        F.sum("spend").cast(MONEY).alias("spend"),
        F.max("category_share_of_member").alias("category_share_of_member"),
        F.max("category_excess").alias("category_excess"),
    )
    w = Window.partitionBy("member_id").orderBy(F.col("category_excess").desc())
    return rolled.select(
        "member_id", "region", "category_id", F.col("entries").cast("bigint").alias("entries"), "spend",
        "category_share_of_member", "category_excess", F.rank().over(w).cast("int").alias("rank"),
    )


def supplier_pareto(concentration: DataFrame) -> DataFrame:
    """Member x supplier spend, share of the member's total, position by spend and cumulative share."""
    rolled = concentration.groupBy("member_id", "supplier_key").agg(
        F.sum("spend").cast(MONEY).alias("spend"),
        F.sum("entries").cast("bigint").alias("entries"),
        F.max("member_spend").alias("_member_spend"),
    )
    order = Window.partitionBy("member_id").orderBy(F.col("spend").desc(), F.col("supplier_key").asc_nulls_last())
    share = safe_ratio(F.col("spend"), F.col("_member_spend"))
    positioned = rolled.select("member_id", "supplier_key", "spend", "entries", share.alias("share"),
                               F.row_number().over(order).cast("int").alias("position"))
    running = Window.partitionBy("member_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return positioned.select("*", F.sum("share").over(running).alias("cumulative_share"))


def metric_context(monthly_mart: DataFrame, typed_ledger: DataFrame, party_mart: DataFrame, breaks: DataFrame,
                   now: datetime, sla_hours: float = 26.0) -> DataFrame:
    """Exactly one row of context for the metric views."""
    window = monthly_mart.where("is_comparable").agg(F.min("period").alias("window_start"), F.max("period").alias("window_end"))
    # the fact holds every typed entry, so the ledger's own columns give its newest load
    latest = typed_ledger.agg(F.max("period").alias("latest_period"), F.max("ingested_at").alias("latest_ingestion"))
    misattributed = party_mart.agg((F.sum(F.abs("overwrite_error")) / 2).cast(MONEY).alias("misattributed_spend"))
    earliest = breaks.agg(F.min(F.struct("start_period", "category_id")).alias("_break"))
    age = hours_between(F.lit(now).cast("timestamp"), F.col("latest_ingestion"))
    # one row each
    return window.crossJoin(latest).crossJoin(misattributed).crossJoin(earliest).select(
        "window_start",
        "window_end",
        "latest_period",
        "latest_ingestion",
        age.alias("age_hours"),
        (age <= sla_hours).alias("within_sla"),
        "misattributed_spend",
        F.col("_break.start_period").alias("earliest_break"),
        F.col("_break.category_id").cast("bigint").alias("break_category"),
    )


def period_completeness(typed_ledger: DataFrame, calendar: DataFrame, target_term: int = 57) -> DataFrame:
    """Entries, members and spend of each accounting period, and its spend against the median closed period.

    Late receipts keep coming in for months, so a recent period with low completeness is unfinished, not cheap.
    """
    periods = typed_ledger.where((F.col("term") == target_term) & F.col("period").isNotNull()).groupBy("period").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("member_id").alias("members"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY).alias("spend"),
    ).join(F.broadcast(period_flags(calendar)), "period", "left")
    closed = F.coalesce("is_closed", F.lit(False))
    # one row per month, so the window over all of them is tiny
    typical = exact_median(F.when(closed, to_cents(F.col("spend")))).over(Window.partitionBy()) / 100
    return periods.select(
        "period", "entries", "members", "spend", closed.alias("is_closed"),
        F.coalesce("is_comparable", F.lit(False)).alias("is_comparable"), typical.alias("typical_spend"),
    ).withColumn("completeness", safe_ratio(F.col("spend"), F.col("typical_spend")))


def member_drilldown(member_view: DataFrame, category_view: DataFrame, pareto_view: DataFrame, k: int = 10) -> DataFrame:
    """For alerted members, the top ``k`` categories by excess and top ``k`` suppliers by spend."""
    # entries without a member id form a member of their own, so nulls are equal
    alerted = member_view.where("alert").select(F.col("member_id").alias("_alerted"))
    is_alerted = F.col("member_id").eqNullSafe(F.col("_alerted"))
    cats = category_view.join(alerted, is_alerted, "left_semi").where(F.col("rank") <= k).select(
        "member_id", F.lit("category").alias("kind"), F.col("category_id").cast("string").alias("item"),
        F.col("rank").alias("position"), "spend", "category_excess",
        F.col("category_share_of_member").alias("share"),
    )
    sups = pareto_view.join(alerted, is_alerted, "left_semi").where(F.col("position") <= k)
    top_share = sups.groupBy(F.col("member_id").alias("_t_member")).agg(
        F.max_by("cumulative_share", "position").alias("top_supplier_share")
    )
    sup_rows = sups.select(
        "member_id", F.lit("supplier").alias("kind"), F.col("supplier_key").alias("item"), "position", "spend",
        F.lit(None).cast(DEVIATION).alias("category_excess"), "share",
    )
    return (
        cats.unionByName(sup_rows)
        .join(top_share, F.col("member_id").eqNullSafe(F.col("_t_member")), "left")
        .select("member_id", "kind", "item", "position", "spend", F.col("category_excess").alias("excess"),
                "share", "top_supplier_share")
    )


def party_leaderboard(party_view: DataFrame) -> DataFrame:
    """Every party with its rank and its position by absolute misattributed spend."""
    order = Window.orderBy(F.abs(F.col("overwrite_error")).desc(), F.col("party").asc_nulls_last())
    return party_view.select(
        "party", "rank", "deviation_per_member_month", "members", "overwrite_error",
        F.row_number().over(order).cast("int").alias("error_position"),
    )
