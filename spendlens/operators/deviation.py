"""Peer-deviation and concentration marts.

All of them first reduce the fact to member-month (or member-category-supplier)
grain with partial aggregation, so the exact medians buffer only small groups:
one value per member for a region and month. Money stays decimal; medians are
exact on integer cents.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import cents_to_decimal, exact_median, rounded_quotient, safe_ratio, to_cents
from ..functions.text import hours_between, local_timestamp

MONEY = "decimal(38,2)"
DEVIATION = "decimal(38,4)"
BASELINE = "decimal(18,4)"


def analysis_scope(fact: DataFrame, target_term: int = 57, level: str | None = None) -> DataFrame:
    """Target-term rows without office accounts; optionally only closed or only comparable periods."""
    scoped = fact.where((F.col("term") == target_term) & ~F.col("is_office"))
    if level == "closed":
        scoped = scoped.where("is_closed")
    elif level == "comparable":
        scoped = scoped.where("is_comparable")
    return scoped


def spending(fact: DataFrame, target_term: int = 57) -> DataFrame:
    """The entries in scope with the columns that the marts read."""
    return analysis_scope(fact, target_term).select(
        "member_id", "version_key", "period", "category_id", "supplier_key", "net", "term", "is_office", "is_closed",
        "is_comparable", "party_at_time", "region_at_time")


def monthly_spend(fact: DataFrame, target_term: int = 57) -> DataFrame:
    """Entries and net per member x version x period, with the member's month total and version count."""
    scoped = analysis_scope(fact, target_term)
    # the texts are grouped first and compared afterwards: taking the greatest text of all entries would sort them
    parts = scoped.groupBy("member_id", "version_key", "period", "region_at_time", "party_at_time").agg(
        F.count(F.lit(1)).alias("_entries"),
        F.sum("net").cast(MONEY).alias("_net"),
        F.bool_or("is_closed").alias("is_closed"),
        F.bool_or("is_comparable").alias("is_comparable"),
    )
    grouped = parts.groupBy("member_id", "version_key", "period").agg(
        F.sum("_entries").alias("entries"),
        F.sum("_net").cast(MONEY).alias("version_net"),
        F.max("region_at_time").alias("region"),
        F.max("party_at_time").alias("party"),
        F.bool_or("is_closed").alias("is_closed"),
        F.bool_or("is_comparable").alias("is_comparable"),
    )
    month = Window.partitionBy("member_id", "period")
    return grouped.select(
        "*",
        F.sum("version_net").over(month).cast(MONEY).alias("member_month_total"),
        F.count(F.lit(1)).over(month).cast("int").alias("versions_in_month"),
    )


def peer_baseline(monthly: DataFrame) -> DataFrame:
    """Exact median, MAD and peer count per region x period over distinct member totals."""
    peers = monthly.select("region", "period", "member_id", "member_month_total").distinct()
    cents = to_cents(F.col("member_month_total"))
    cell = Window.partitionBy("region", "period")
    with_median = peers.select("region", "period", cents.alias("_cents")).withColumn(
        "_median", exact_median(F.col("_cents")).over(cell)
    )
    return with_median.groupBy("region", "period").agg(
        F.count(F.lit(1)).alias("peer_count"),
        F.max("_median").alias("_median_cents"),
        exact_median(F.abs(F.col("_cents") - F.col("_median"))).alias("_mad_cents"),
    ).select(
        "region",
        "period",
        "peer_count",
        cents_to_decimal(F.col("_median_cents"), 4, 18).alias("peer_median"),
        cents_to_decimal(F.col("_mad_cents"), 4, 18).alias("peer_mad"),
    )


def member_monthly_deviation(fact: DataFrame, target_term: int = 57, mad_scale: float = 1.4826) -> DataFrame:
    """The monthly mart: spend per member-version-month with its peer median, MAD, z-score and allocated deviation."""
    monthly = monthly_spend(fact, target_term)
    base = peer_baseline(monthly)
    b = base.select(
        F.col("region").alias("_b_region"), F.col("period").alias("_b_period"), "peer_count", "peer_median", "peer_mad"
    )
    joined = monthly.join(
        b, F.col("region").eqNullSafe(F.col("_b_region")) & (F.col("period") == F.col("_b_period")), "left"
    )
    deviation = (F.col("member_month_total") - F.col("peer_median")).cast(DEVIATION)
    z = F.when(
        F.col("peer_mad") != 0,
        F.round(deviation.cast("double") / (F.lit(mad_scale) * F.col("peer_mad").cast("double")), 6),
    )
    # in units of the fourth place, so that the share is rounded once
    units = (deviation * 10_000).cast("decimal(19,0)")
    allocated = F.when(
        F.col("member_month_total") != 0,
        rounded_quotient(units * to_cents(F.col("version_net")), to_cents(F.col("member_month_total"))),
    ).otherwise(rounded_quotient(units, F.col("versions_in_month")))
    return joined.select(
        "member_id",
        "version_key",
        "period",
        "region",
        "party",
        "entries",
        "version_net",
        "member_month_total",
        "versions_in_month",
        "peer_count",
        "peer_median",
        "peer_mad",
        deviation.alias("deviation"),
        z.alias("z_score"),
        (allocated.cast("decimal(30,0)") / 10_000).cast(DEVIATION).alias("allocated_deviation"),
        "is_closed",
        "is_comparable",
    )


def affiliation_trajectory(members: DataFrame, since: datetime) -> DataFrame:
    """Per member, over versions ending after ``since``: latest name, party and region, party path, changed flag."""
    live = members.where(~F.col("is_office") & (F.col("valid_to") > local_timestamp(since)))
    latest = F.struct("version", "registry_id")
    return live.groupBy("member_id").agg(
        F.max_by("member_name", latest).alias("member_name"),
        F.max_by("party", latest).alias("party"),
        F.max_by("region", latest).alias("region"),
        F.expr("listagg(party, ' → ') within group (order by version, registry_id)").alias("party_path"),
        (F.count(F.lit(1)) > 1).alias("changed_party"),
    )


def supplier_hhi(fact: DataFrame, target_term: int = 57) -> DataFrame:
    """Herfindahl index of each member's comparable spend across supplier keys (null on a zero total)."""
    per_supplier = analysis_scope(fact, target_term, "comparable").groupBy("member_id", "supplier_key").agg(
        F.sum("net").cast(MONEY).alias("_spend")
    )
    squares = per_supplier.groupBy("member_id").agg(
        F.sum(F.col("_spend") * F.col("_spend")).alias("_sq"), F.sum("_spend").alias("_total")
    )
    return squares.select(
        "member_id", safe_ratio(F.col("_sq"), F.col("_total") * F.col("_total")).alias("supplier_hhi")
    )


def member_deviation_ranking(monthly_mart: DataFrame, members: DataFrame, fact: DataFrame,
                             term_start: datetime, target_term: int = 57) -> DataFrame:
    """Rank members by cumulative deviation over comparable months (ties share a rank)."""
    months = monthly_mart.where("is_comparable").select(
        "member_id", "region", "period", "member_month_total", "peer_median", "deviation", "z_score"
    ).distinct()
    stats = months.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("member_month_total").cast(MONEY).alias("total_spend"),
        F.sum("peer_median").alias("_median_sum"),
        F.sum("deviation").cast(DEVIATION).alias("cumulative_deviation"),
        F.count_if(F.col("deviation") > 0).alias("months_above"),
        F.avg("z_score").alias("mean_z"),
    )
    trajectory = affiliation_trajectory(members, term_start)
    hhi = supplier_hhi(fact, target_term)
    hhi = hhi.withColumnRenamed("member_id", "_hhi_member")  # lines without a member form a group of their own
    ranked = stats.join(trajectory, "member_id", "left").join(
        hhi, F.col("member_id").eqNullSafe(F.col("_hhi_member")), "left")
    # members are few (one row each): a global rank over them is a small single-partition sort
    rank = F.rank().over(Window.orderBy(F.col("cumulative_deviation").desc()))
    return ranked.select(
        "member_id",
        "member_name",
        "party",
        "region",
        "party_path",
        "changed_party",
        "months",
        "total_spend",
        (F.col("total_spend").cast("double") / F.col("months")).alias("mean_monthly"),
        (F.col("_median_sum").cast("double") / F.col("months")).alias("mean_peer_median"),
        "cumulative_deviation",
        safe_ratio(F.col("cumulative_deviation"), F.col("_median_sum")).alias("relative_deviation"),
        "months_above",
        "mean_z",
        "supplier_hhi",
        rank.cast("int").alias("rank"),
    )


def current_attributes(members: DataFrame) -> DataFrame:
    """Each member's current party and region (the latest current version, one row per member)."""
    latest = F.struct("version", "registry_id")
    return members.where(F.col("is_current") & ~F.col("is_office")).groupBy("member_id").agg(
        F.max_by("party", latest).alias("current_party"), F.max_by("region", latest).alias("current_region")
    )


def party_deviation(monthly_mart: DataFrame, members: DataFrame) -> DataFrame:
    """Deviation by party at the time of spend, and the spend misattributed by crediting the current party."""
    comparable = monthly_mart.where("is_comparable")
    at_time = comparable.groupBy("party").agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(F.struct("member_id", "period")).alias("member_months"),
        F.sum("version_net").cast(MONEY).alias("spend"),
        F.sum("allocated_deviation").cast(DEVIATION).alias("allocated_deviation"),
    )
    current = current_attributes(members).select("member_id", "current_party")
    if_current = (
        comparable.join(current, "member_id", "left")
        .groupBy(F.col("current_party").alias("_cf_party"))
        .agg(
            F.sum("version_net").cast(MONEY).alias("spend_if_current"),
            F.sum("allocated_deviation").cast(DEVIATION).alias("deviation_if_current"),
        )
    )
    both = at_time.join(if_current, F.col("party").eqNullSafe(F.col("_cf_party")), "full_outer")
    zero_money = F.lit(0).cast(MONEY)
    zero_dev = F.lit(0).cast(DEVIATION)
    members_n = F.coalesce("members", F.lit(0).cast("bigint"))
    months_n = F.coalesce("member_months", F.lit(0).cast("bigint"))
    spend = F.coalesce("spend", zero_money)
    allocated = F.coalesce("allocated_deviation", zero_dev)
    spend_cf = F.coalesce("spend_if_current", zero_money)
    return both.select(
        F.when(F.col("members").isNotNull(), F.col("party")).otherwise(F.col("_cf_party")).alias("party"),
        members_n.alias("members"),
        months_n.alias("member_months"),
        spend.alias("spend"),
        allocated.alias("allocated_deviation"),
        F.when(months_n != 0, allocated.cast("double") / months_n).alias("deviation_per_member_month"),
        spend_cf.alias("spend_if_current"),
        F.coalesce("deviation_if_current", zero_dev).alias("deviation_if_current"),
        (spend_cf - spend).cast(MONEY).alias("overwrite_error"),
    )


def zero_filled_median(values: DataFrame, group: list[str], population: str, value: str) -> DataFrame:
    """Exact median per group of ``value`` over ``population`` members, those without a row counting 0.

    Only members with a row are materialised. With ``m`` values of which ``neg`` are
    negative and ``z = population - m`` implied zeros, the k-th smallest of the full
    list is the k-th value when k <= neg, a zero when k <= neg + z, else the
    (k - z)-th value. Returns the median in cents (a double with at most .5).
    """
    ordered = Window.partitionBy(*group).orderBy(F.col(value))
    whole = Window.partitionBy(*group)
    ranked = values.select(
        *group,
        F.col(value),
        F.col(population).alias("_n"),
        F.row_number().over(ordered).alias("_k"),
        F.count(F.lit(1)).over(whole).alias("_m"),
        F.count_if(F.col(value) < 0).over(whole).alias("_neg"),
    )
    z = F.col("_n") - F.col("_m")

    def value_rank(pos: Column) -> Column:
        return F.when(pos <= F.col("_neg"), pos).when(pos > F.col("_neg") + z, pos - z)

    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    ranked = ranked.withColumn("_klo", value_rank(lo)).withColumn("_khi", value_rank(hi))
    picked = ranked.groupBy(*group).agg(
        F.max(F.when(F.col("_k") == F.col("_klo"), F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_k") == F.col("_khi"), F.col(value))).alias("_vhi"),
        F.max("_klo").alias("_klo"),
        F.max("_khi").alias("_khi"),
    )
    vlo = to_cents(F.when(F.col("_klo").isNotNull(), F.col("_vlo")).otherwise(F.lit(0)))
    vhi = to_cents(F.when(F.col("_khi").isNotNull(), F.col("_vhi")).otherwise(F.lit(0)))
    return picked.select(*group, ((vlo + vhi).cast("double") / 2).alias("_median_cents"))


def spend_concentration(fact: DataFrame, members: DataFrame, target_term: int = 57) -> DataFrame:
    """Member x category x supplier spend over comparable periods, with shares and category excess.

    The regional median of category spend counts every scoped member of the region,
    with 0 for those who spent nothing in the category; the zeros are implied, not
    materialised, so no member x category grid is built.
    """
    scoped = analysis_scope(fact, target_term, "comparable")
    cells = scoped.groupBy("member_id", "category_id", "supplier_key").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("net").cast(MONEY).alias("spend")
    )
    cat_w = Window.partitionBy("member_id", "category_id")
    mem_w = Window.partitionBy("member_id")
    cells = cells.select(
        "*",
        F.sum("spend").over(cat_w).cast(MONEY).alias("category_spend"),
        F.sum("spend").over(mem_w).cast(MONEY).alias("member_spend"),
    )
    region = current_attributes(members).select("member_id", F.col("current_region").alias("region"))
    cells = cells.join(region, "member_id", "left")
    member_category = cells.select("member_id", "region", "category_id", "category_spend").distinct()
    by_region = Window.partitionBy("region")
    member_order = Window.partitionBy("region").orderBy("member_id")
    counted = member_category.withColumn("_dr", F.dense_rank().over(member_order)).withColumn(
        "_population", F.max("_dr").over(by_region)
    )
    medians = zero_filled_median(
        counted.select(F.col("region").alias("_g_region"), F.col("category_id").alias("_g_category"),
                       "category_spend", "_population"),
        ["_g_region", "_g_category"],
        "_population",
        "category_spend",
    )
    joined = cells.join(
        medians,
        F.col("region").eqNullSafe(F.col("_g_region")) & F.col("category_id").eqNullSafe(F.col("_g_category")),
        "left",
    )
    median = cents_to_decimal(F.col("_median_cents"), 4, 18)
    return joined.select(
        "member_id",
        "region",
        "category_id",
        "supplier_key",
        "entries",
        "spend",
        "category_spend",
        "member_spend",
        safe_ratio(F.col("spend"), F.col("category_spend")).alias("supplier_share_of_category"),
        safe_ratio(F.col("spend"), F.col("member_spend")).alias("supplier_share_of_member"),
        safe_ratio(F.col("category_spend"), F.col("member_spend")).alias("category_share_of_member"),
        median.alias("region_category_median"),
        (F.col("category_spend") - median).cast(DEVIATION).alias("category_excess"),
    )


def freshness_report(fact: DataFrame, calendar: DataFrame, now: datetime, sla_hours: float = 26.0,
                     target_term: int = 57) -> DataFrame:
    """Per consumer table, newest and oldest ingestion behind it, age at ``now``, SLA flag and latest periods."""
    scoped = (F.col("term") == target_term) & ~F.col("is_office")
    comparable = scoped & F.col("is_comparable")

    def bounds(cond: Column | None, name: str) -> list[Column]:
        t = F.col("ingested_at") if cond is None else F.when(cond, F.col("ingested_at"))
        return [F.max(t).alias(f"{name}_new"), F.min(t).alias(f"{name}_old")]

    one = fact.agg(*bounds(None, "fact"), *bounds(scoped, "scoped"), *bounds(comparable, "comparable"),
                   F.max("period").alias("latest_period"))
    latest_closed = calendar.where("is_closed").agg(F.max("period")).scalar()
    rows = one.select(
        F.explode(
            F.array(
                F.struct(F.lit("fact").alias("table_name"), F.col("fact_new").alias("n"), F.col("fact_old").alias("o")),
                F.struct(F.lit("monthly").alias("table_name"), F.col("scoped_new").alias("n"), F.col("scoped_old").alias("o")),
                F.struct(F.lit("party").alias("table_name"), F.col("scoped_new").alias("n"), F.col("scoped_old").alias("o")),
                F.struct(F.lit("ranking").alias("table_name"), F.col("comparable_new").alias("n"), F.col("comparable_old").alias("o")),
                F.struct(F.lit("concentration").alias("table_name"), F.col("comparable_new").alias("n"), F.col("comparable_old").alias("o")),
            )
        ).alias("r"),
        "latest_period",
    )
    age = hours_between(F.lit(now).cast("timestamp"), F.col("r.n"))
    return rows.select(
        F.col("r.table_name").alias("table_name"),
        F.col("r.n").alias("newest_ingestion"),
        F.col("r.o").alias("oldest_ingestion"),
        age.alias("age_hours"),
        (age <= sla_hours).alias("within_sla"),
        "latest_period",
        latest_closed.alias("latest_closed_period"),
    )
