"""The expense fact: each typed entry with its member version at issue time and its flags.

The point-in-time join keeps the registry id as its equality key and the
validity window as a residual condition, so it stays a hash or sort-merge join
(never a nested loop); the member dimension is small and is broadcast when the
adaptive planner measures it under the broadcast threshold. Category rules and
period flags are fixed-size lookups and are always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import office_version_key, supplier_key

FACT_COLUMNS = (
    "entry_key", "version_key", "member_id", "is_office", "supplier_key", "supplier_tax_id",
    "supplier_name", "category_id", "allows_credit", "period", "issue_date", "term",
    "is_target_term", "gross", "disallowed", "net", "is_credit", "is_inconsistent", "is_closed",
    "is_comparable", "party_at_time", "region_at_time", "published_party", "source_file", "ingested_at",
)


def reference_time(issue_date, period) -> F.Column:
    """Midnight of the issue date, else of the accounting period: the instant that picks a version."""
    return F.coalesce(issue_date, period).cast("timestamp_ntz")


def point_in_time_join(ledger: DataFrame, members: DataFrame, at: str = "_t") -> DataFrame:
    """Left join each non-office entry to the member version valid at ``at``.

    Office accounts bypass the lookup and get their office version key.
    """
    versions = members.where(~F.col("is_office")).select(
        F.col("registry_id").alias("_v_registry_id"),
        F.col("version_key").alias("_v_key"),
        F.col("party").alias("_v_party"),
        F.col("region").alias("_v_region"),
        F.col("valid_from").alias("_v_from"),
        F.col("valid_to").alias("_v_to"),
    )
    cond = (
        (F.col("registry_id") == F.col("_v_registry_id"))
        & ~F.col("is_office")
        & (F.col(at) >= F.col("_v_from"))
        & (F.col(at) < F.col("_v_to"))
    )
    joined = ledger.join(versions, cond, "left")
    return joined.select(
        *[c for c in ledger.columns],
        F.when(F.col("is_office"), office_version_key(F.col("member_id"))).otherwise(F.col("_v_key")).alias("version_key"),
        F.col("_v_party").alias("party_at_time"),
        F.col("_v_region").alias("region_at_time"),
    )


def build_fact(typed_ledger: DataFrame, members: DataFrame, calendar: DataFrame, rules: DataFrame,
               target_term: int = 57, tolerance: float = 0.01) -> DataFrame:
    """The 25-column expense fact; keeps the staging ledger's row count and net total."""
    ledger = typed_ledger.withColumn("_t", reference_time(F.col("issue_date"), F.col("period")))
    attributed = point_in_time_join(ledger, members)
    rule = F.broadcast(
        rules.select(F.col("category_id").cast("int").alias("_r_category"), F.col("allows_credit").alias("_r_allows"))
    )
    flags = F.broadcast(
        calendar.groupBy("period").agg(
            F.bool_or("is_closed").alias("_c_closed"), F.bool_or("is_comparable").alias("_c_comparable")
        ).withColumnRenamed("period", "_c_period")
    )
    enriched = (
        attributed.join(rule, F.col("category_id") == F.col("_r_category"), "left")
        .join(flags, F.col("period") == F.col("_c_period"), "left")
    )
    allows = F.coalesce(F.col("_r_allows"), F.lit(False))
    credit = F.col("net") < 0
    mismatch = F.abs(F.col("gross") - F.col("disallowed") - F.col("net")) > F.lit(tolerance)
    return enriched.select(
        "entry_key",
        "version_key",
        "member_id",
        "is_office",
        supplier_key(F.col("supplier_tax_id"), F.col("supplier_name")).alias("supplier_key"),
        "supplier_tax_id",
        "supplier_name",
        "category_id",
        allows.alias("allows_credit"),
        "period",
        "issue_date",
        "term",
        (F.col("term") == target_term).alias("is_target_term"),
        "gross",
        "disallowed",
        "net",
        credit.alias("is_credit"),
        (mismatch & ~(credit & allows)).alias("is_inconsistent"),
        F.coalesce("_c_closed", F.lit(False)).alias("is_closed"),
        F.coalesce("_c_comparable", F.lit(False)).alias("is_comparable"),
        "party_at_time",
        "region_at_time",
        "published_party",
        "source_file",
        "ingested_at",
    )
