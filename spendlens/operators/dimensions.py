"""Dimensions of the ledger star schema.

* member versions (SCD type 2) from the affiliation history, plus one open
  version per office account;
* a daily calendar with accounting-period maturity flags;
* categories with their credit rule, and suppliers keyed by tax id or name.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import member_version_key, office_version_key, supplier_key
from ..functions.privacy import classify_tax_id
from ..functions.text import local_timestamp, trim_text

OPEN_START = datetime(1900, 1, 1)
OPEN_END = datetime(9999, 12, 31)


def collapse_versions(events: DataFrame) -> DataFrame:
    """Gaps and islands: a version starts where party or region differs (nulls equal) from the previous event.

    Events are ordered per registry id by time, term and position. Each version takes
    name, party, region and term from its opening event; ``started_at`` is that
    event's time. Versions are numbered 1, 2, ... in time order.
    """
    order = [F.col("event_time").asc_nulls_last(), F.col("term"), F.col("event_order")]
    w = Window.partitionBy("registry_id").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = F.lag("party").over(w).eqNullSafe(F.col("party")) & F.lag("region").over(w).eqNullSafe(F.col("region"))
    marked = events.withColumn("_starts", F.when(same, 0).otherwise(1))
    numbered = marked.withColumn("version", F.sum("_starts").over(running).cast("int"))
    first = Window.partitionBy("registry_id", "version").orderBy(*order)
    return (
        numbered.withColumn("_pos", F.row_number().over(first))
        .where("_pos = 1")
        .select(
            "registry_id",
            "version",
            "member_name",
            "party",
            "region",
            "term",
            F.col("event_time").alias("started_at"),
        )
    )


def scd2_windows(versions: DataFrame) -> DataFrame:
    """Half-open validity windows: [start, next start), the first opened back to 1900-01-01."""
    w = Window.partitionBy("registry_id").orderBy("version")
    nxt = F.lead("started_at").over(w)
    return versions.select(
        "*",
        F.when(F.col("version") == 1, local_timestamp(OPEN_START))
        .otherwise(F.col("started_at"))
        .alias("valid_from"),
        F.coalesce(nxt, local_timestamp(OPEN_END)).alias("valid_to"),
        F.count(F.lit(1)).over(Window.partitionBy("registry_id")).cast("int").alias("version_count"),
    )


def spenders(typed_ledger: DataFrame) -> DataFrame:
    """Each combination of registry id, member id and name in the ledger, with its latest period and load."""
    return typed_ledger.groupBy("registry_id", "member_id", "is_office", "member_name").agg(
        F.max("period").alias("period"), F.max("ingested_at").alias("ingested_at"))


def member_dimension(events: DataFrame, typed_ledger: DataFrame) -> DataFrame:
    """The point-in-time member dimension (SCD type 2).

    Registry ids map to ledger member ids through the ledger's own pairs; registry
    ids with no entries drop out. Each office account adds one open-ended version
    with no registry id, party or region and its smallest ledger name.
    """
    windows = scd2_windows(collapse_versions(events))
    id_map = (
        typed_ledger.where(F.col("registry_id").isNotNull() & F.col("member_id").isNotNull())
        .groupBy("registry_id")
        .agg(F.min("member_id").alias("member_id"))
    )
    members = windows.join(id_map, "registry_id", "inner").select(
        member_version_key(F.col("registry_id"), F.col("version")).alias("version_key"),
        F.col("member_id"),
        F.col("registry_id"),
        F.col("version"),
        F.col("member_name"),
        F.col("party"),
        F.col("region"),
        F.col("term"),
        F.col("started_at"),
        F.col("valid_from"),
        F.col("valid_to"),
        (F.col("valid_to") == local_timestamp(OPEN_END)).alias("is_current"),
        F.col("version_count"),
        F.lit(False).alias("is_office"),
    )
    offices = (
        typed_ledger.where(F.col("is_office") & F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.min("member_name").alias("member_name"))
        .select(
            office_version_key(F.col("member_id")).alias("version_key"),
            F.col("member_id"),
            F.lit(None).cast("int").alias("registry_id"),
            F.lit(1).alias("version"),
            F.col("member_name"),
            F.lit(None).cast("string").alias("party"),
            F.lit(None).cast("string").alias("region"),
            F.lit(None).cast("int").alias("term"),
            F.lit(None).cast("timestamp_ntz").alias("started_at"),
            local_timestamp(OPEN_START).alias("valid_from"),
            local_timestamp(OPEN_END).alias("valid_to"),
            F.lit(True).alias("is_current"),
            F.lit(1).alias("version_count"),
            F.lit(True).alias("is_office"),
        )
    )
    return members.unionByName(offices)


def calendar_days(spark: SparkSession, start: date, end: date) -> DataFrame:
    """One row per day from start to end with year, month, period, ISO weekday and weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("day")
    )
    iso = (F.weekday("day") + 1).cast("int")
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.trunc("day", "month").alias("period"),
        iso.alias("iso_weekday"),
        (iso >= 6).alias("is_weekend"),
    )


def calendar_dimension(
    spark: SparkSession,
    typed_ledger: DataFrame,
    breaks: DataFrame,
    start: date,
    end: date,
    maturation_months: int = 4,
) -> DataFrame:
    """Daily calendar with maturity flags.

    Closed: the period is at least ``maturation_months`` before the latest published
    period. Comparable: closed and before the earliest publication break of any
    category (one category's break ends the window for all).
    """
    latest = typed_ledger.agg(F.max("period")).scalar()
    first_break = breaks.agg(F.min("start_period")).scalar()
    closed = F.col("period") <= F.add_months(latest, -maturation_months)
    comparable = closed & (F.col("period") < F.coalesce(first_break, F.lit(date(9999, 12, 31))))
    return calendar_days(spark, start, end).select(
        "*",
        F.coalesce(closed, F.lit(False)).alias("is_closed"),
        F.coalesce(comparable, F.lit(False)).alias("is_comparable"),
    )


def period_flags(calendar: DataFrame) -> DataFrame:
    """Maturity flags per accounting period (one row per month of the calendar)."""
    return calendar.groupBy("period").agg(
        F.bool_or("is_closed").alias("is_closed"), F.bool_or("is_comparable").alias("is_comparable")
    )


def _most_frequent(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key, the most frequent value; ties go to the smallest value (code-point order)."""
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min_by(F.col(value), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v")))
    return counted.groupBy(key).agg(best.alias(out), F.count(F.lit(1)).cast("int").alias(f"{out}_variants"))


def category_dimension(typed_ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per observed category with its most frequent name and its rule.

    A category without a rule has a null group and reason and does not allow credits.
    """
    seen = typed_ledger.where(F.col("category_id").isNotNull()).select(
        "category_id", trim_text("category_name").alias("category_name")
    )
    counts = seen.groupBy("category_id").agg(F.count(F.lit(1)).alias("entries"))
    names = _most_frequent(seen, "category_id", "category_name", "category_name")
    rule = F.broadcast(rules.select(F.col("category_id").cast("int").alias("category_id"), "category_group", "allows_credit", "reason"))
    return (
        counts.join(names.drop("category_name_variants"), "category_id", "left")
        .join(rule, "category_id", "left")
        .select(
            "category_id",
            "category_name",
            "entries",
            "category_group",
            F.coalesce("allows_credit", F.lit(False)).alias("allows_credit"),
            "reason",
        )
    )


def supplier_dimension(typed_ledger: DataFrame) -> DataFrame:
    """One record per supplier key: most frequent spelling, spellings, id type, root, first and last period."""
    rows = typed_ledger.select(
        supplier_key(F.col("supplier_tax_id"), F.col("supplier_name")).alias("supplier_key"),
        "supplier_tax_id", trim_text("supplier_name").alias("spelling"), "period",
    ).where(F.col("supplier_key").isNotNull())
    base = rows.groupBy("supplier_key").agg(
        F.max("supplier_tax_id").alias("supplier_tax_id"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("entries"),
    )
    names = _most_frequent(rows, "supplier_key", "spelling", "supplier_name")
    tax = F.col("supplier_tax_id")
    id_type = classify_tax_id(tax)
    return base.join(names, "supplier_key", "left").select(
        "supplier_key",
        tax.alias("supplier_tax_id"),
        "supplier_name",
        F.coalesce(F.col("supplier_name_variants"), F.lit(0)).cast("int").alias("spellings"),
        id_type.alias("id_type"),
        F.when(id_type == "company", F.substring(tax, 1, 8)).alias("root"),
        "first_period",
        "last_period",
        "entries",
    )
