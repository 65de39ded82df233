"""The relational branch: coerce raw rows with defaults, normalise them into dimension tables and an
insert-only entry table with integer surrogate keys, and denormalise them back into the wide table.

Surrogate ids are assigned without a global single-partition sort: rows are range
partitioned in key order, each partition counts its rows, and a small table of
cumulative partition offsets turns local positions into ids above the current
maximum. Existing ids never change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import digits_only, filled, leading_date, trimmed_columns, whole_number

MONEY12 = "decimal(12,2)"
TRIMMED_COLUMNS = (
    "member_id", "member_name", "registry_id", "card_number", "published_party", "published_region", "term", "category_id",
    "category_name", "spec_id", "spec_name", "supplier_name", "document_id", "document_number", "document_type",
    "issue_date", "gross", "disallowed", "net", "period_month", "period_year", "instalment", "passenger", "route",
    "batch_number", "reimbursement_number", "refund_date", "refund", "document_url",
)


def coerce_with_defaults(raw: DataFrame) -> DataFrame:
    """The relational cleaning: blank amounts 0, blank month 1, year 2023, term 57, instalment 0;
    dates only from a real leading ISO date; rows without a member id are dropped."""
    rows, text = trimmed_columns(raw, TRIMMED_COLUMNS)
    zero = F.lit(0).cast(MONEY12)

    def money(c: str) -> Column:
        return F.when(filled(text[c]).isNull(), zero).otherwise(text[c].try_cast(MONEY12))

    def int_or(c: str, default: int) -> Column:
        return F.when(filled(text[c]).isNull(), F.lit(default)).otherwise(whole_number(text[c]))

    region = filled(text["published_region"])
    return rows.select(
        whole_number(text["member_id"]).alias("member_id"),
        filled(text["member_name"]).alias("member_name"),
        whole_number(text["registry_id"]).alias("registry_id"),
        filled(text["card_number"]).alias("card_number"),
        filled(text["published_party"]).alias("published_party"),
        F.when(region != "NA", region).alias("published_region"),
        int_or("term", 57).alias("term"),
        whole_number(text["category_id"]).alias("category_id"),
        filled(text["category_name"]).alias("category_name"),
        whole_number(text["spec_id"]).alias("spec_id"),
        filled(text["spec_name"]).alias("spec_name"),
        filled(text["supplier_name"]).alias("supplier_name"),
        digits_only("supplier_tax_id").alias("supplier_tax_id"),
        whole_number(text["document_id"], "bigint").alias("document_id"),
        filled(text["document_number"]).alias("document_number"),
        whole_number(text["document_type"]).alias("document_type"),
        leading_date(text["issue_date"]).alias("issue_date"),
        money("gross").alias("gross"),
        money("disallowed").alias("disallowed"),
        money("net").alias("net"),
        int_or("period_month", 1).alias("period_month"),
        int_or("period_year", 2023).alias("period_year"),
        int_or("instalment", 0).alias("instalment"),
        filled(text["passenger"]).alias("passenger"),
        filled(text["route"]).alias("route"),
        whole_number(text["batch_number"], "bigint").alias("batch_number"),
        whole_number(text["reimbursement_number"], "bigint").alias("reimbursement_number"),
        leading_date(text["refund_date"]).alias("refund_date"),
        text["refund"].try_cast(MONEY12).alias("refund"),
        filled(text["document_url"]).alias("document_url"),
        F.col("source_file"),
    ).where(F.col("member_id").isNotNull())


def assign_ids(rows: DataFrame, order: Sequence[str], id_col: str, start_after: Column | int = 0,
               cut_lineage=lambda df: df.checkpoint()) -> DataFrame:
    """Give rows increasing integer ids above ``start_after`` in ``order``, distributed."""
    spark = rows.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    staged = cut_lineage(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    )
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a small single-partition running sum
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return staged.join(F.broadcast(offsets), "_part").select(
        *[c for c in rows.columns],
        (base + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint").alias(id_col),
    )


def _batch_members(rows: DataFrame) -> DataFrame:
    """One member per id in a batch: the smallest name, and the smallest non-null other ids."""
    return rows.groupBy("member_id").agg(
        F.min("member_name").alias("member_name"),
        F.min("registry_id").alias("registry_id"),
        F.min("card_number").alias("card_number"),
    )


def upsert_members(existing: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Members: the name is overwritten by the batch; other ids keep the old value when the new one is null."""
    batch = _batch_members(rows)
    if existing is None:
        return batch
    old = existing.select(*[F.col(c).alias(f"_o_{c}") for c in ("member_id", "member_name", "registry_id", "card_number")])
    both = batch.join(old, batch["member_id"] == old["_o_member_id"], "full_outer")
    return both.select(
        F.coalesce("member_id", "_o_member_id").alias("member_id"),
        F.when(F.col("member_id").isNotNull(), F.col("member_name")).otherwise(F.col("_o_member_name")).alias("member_name"),
        F.coalesce("registry_id", "_o_registry_id").alias("registry_id"),
        F.coalesce("card_number", "_o_card_number").alias("card_number"),
    )


def upsert_categories(existing: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Categories: one per id; the description is overwritten by the batch."""
    batch = rows.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.min("category_name").alias("category_name"))
    if existing is None:
        return batch
    kept = existing.join(batch.select("category_id"), "category_id", "left_anti")
    return kept.unionByName(batch)


def insert_missing(existing: DataFrame | None, batch: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add only unseen natural keys (nulls equal) with new ids above the current maximum."""
    batch = batch.select(*keys).dropDuplicates(list(keys))
    if existing is None:
        return assign_ids(batch, keys, id_col, 0)
    cond = None
    for k in keys:
        c = batch[k].eqNullSafe(existing[k])
        cond = c if cond is None else cond & c
    fresh = batch.join(existing, cond, "left_anti")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return existing.unionByName(assign_ids(fresh, keys, id_col, top))


def mandate_rows(rows: DataFrame) -> DataFrame:
    return rows.select("member_id", "term")


def spec_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("category_id").isNotNull()).select("category_id", "spec_id", "spec_name")


def supplier_rows(rows: DataFrame) -> DataFrame:
    return rows.select("supplier_name", "supplier_tax_id")


def resolve_entries(rows: DataFrame, suppliers: DataFrame, specs: DataFrame) -> DataFrame:
    """Attach supplier and specification ids by null-safe lookups; unmatched rows keep null ids."""
    s = suppliers.select(F.col("supplier_name").alias("_s_name"), F.col("supplier_tax_id").alias("_s_tax"),
                         "supplier_id")
    p = specs.select(F.col("category_id").alias("_p_cat"), F.col("spec_id").alias("_p_id"),
                     F.col("spec_name").alias("_p_name"), "spec_key")
    with_sup = rows.join(s, rows["supplier_name"].eqNullSafe(s["_s_name"])
                         & rows["supplier_tax_id"].eqNullSafe(s["_s_tax"]), "left")
    with_spec = with_sup.join(p, with_sup["category_id"].eqNullSafe(p["_p_cat"])
                              & with_sup["spec_id"].eqNullSafe(p["_p_id"])
                              & with_sup["spec_name"].eqNullSafe(p["_p_name"]), "left")
    return with_spec.drop("_s_name", "_s_tax", "_p_cat", "_p_id", "_p_name")


ENTRY_COLUMNS = (
    "entry_id", "document_id", "member_id", "supplier_id", "category_id", "spec_key", "published_party",
    "published_region", "term", "document_number", "document_type", "issue_date", "gross", "disallowed", "net",
    "period_month", "period_year", "instalment", "passenger", "route", "batch_number", "reimbursement_number",
    "refund_date", "refund", "document_url", "load_year", "ingested_at",
)

WIDE_COLUMNS = (
    "entry_id", "document_id", "member_id", "member_name", "published_party", "published_region", "term",
    "supplier_tax_id", "supplier_name", "category_id", "category_name", "document_number", "document_type",
    "issue_time", "gross", "disallowed", "net", "period_month", "period_year", "instalment", "passenger", "route",
    "batch_number", "reimbursement_number", "refund_date", "refund", "ingested_at",
)


def denormalize_ledger(entries: DataFrame, members: DataFrame, categories: DataFrame,
                       suppliers: DataFrame) -> DataFrame:
    """Entries inner-joined to member and category, left-joined to supplier: the 27-column wide table."""
    m = members.select(F.col("member_id").alias("_m_id"), "member_name")
    c = categories.select(F.col("category_id").alias("_c_id"), "category_name")
    s = suppliers.select(F.col("supplier_id").alias("_s_id"), F.col("supplier_name").alias("_s_name"),
                         F.col("supplier_tax_id").alias("_s_tax"))
    joined = (
        entries.join(m, entries["member_id"] == m["_m_id"], "inner")
        .join(c, entries["category_id"] == c["_c_id"], "inner")
        .join(s, entries["supplier_id"] == s["_s_id"], "left")
    )
    return joined.select(
        "entry_id", "document_id", "member_id", "member_name", "published_party", "published_region", "term",
        F.coalesce("_s_tax", F.lit("")).alias("supplier_tax_id"),
        F.coalesce("_s_name", F.lit("")).alias("supplier_name"),
        "category_id", "category_name", "document_number", "document_type",
        F.col("issue_date").cast("timestamp_ntz").alias("issue_time"),
        "gross", "disallowed", "net", "period_month", "period_year", "instalment", "passenger", "route",
        "batch_number", "reimbursement_number", "refund_date",
        F.coalesce("refund", F.lit(0).cast(MONEY12)).alias("refund"),
        "ingested_at",
    )


def wide_ledger(raw: DataFrame) -> DataFrame:
    """The wide table's rows derived directly from raw rows (no surrogate ids), for the relational reports.

    It equals the rebuilt table of a year-by-year load in year order: names and
    category descriptions come from the latest year holding them, smallest first.
    """
    rows = coerce_with_defaults(raw).withColumn(
        "load_year", F.regexp_extract("source_file", r"([0-9]{4})", 1).try_cast("int"))
    latest = F.struct((-F.col("load_year")).alias("y"), F.col("_name").isNull().alias("none"), F.col("_name").alias("n"))
    names = rows.select("member_id", "load_year", F.col("member_name").alias("_name")).groupBy("member_id").agg(
        F.min_by("_name", latest).alias("member_name"))
    cats = rows.where(F.col("category_id").isNotNull()).select(
        "category_id", "load_year", F.col("category_name").alias("_name")).groupBy("category_id").agg(
        F.min_by("_name", latest).alias("category_name"))
    body = rows.drop("member_name", "category_name").where(F.col("category_id").isNotNull())
    joined = body.join(names, "member_id", "inner").join(F.broadcast(cats), "category_id", "inner")
    return joined.select(
        F.lit(None).cast("bigint").alias("entry_id"), "document_id", "member_id", "member_name", "published_party",
        "published_region", "term",
        F.coalesce("supplier_tax_id", F.lit("")).alias("supplier_tax_id"),
        F.coalesce("supplier_name", F.lit("")).alias("supplier_name"),
        "category_id", "category_name", "document_number", "document_type",
        F.col("issue_date").cast("timestamp_ntz").alias("issue_time"),
        "gross", "disallowed", "net", "period_month", "period_year", "instalment", "passenger", "route",
        "batch_number", "reimbursement_number", "refund_date",
        F.coalesce("refund", F.lit(0).cast(MONEY12)).alias("refund"),
        F.lit(None).cast("timestamp").alias("ingested_at"),
    )


def load_summary(members: DataFrame, suppliers: DataFrame, categories: DataFrame, entries: DataFrame) -> DataFrame:
    """Counts of members, suppliers, categories and entries, and the total net."""
    spark = entries.sparkSession
    return spark.range(1).select(
        members.agg(F.count(F.lit(1))).scalar().alias("members"),
        suppliers.agg(F.count(F.lit(1))).scalar().alias("suppliers"),
        categories.agg(F.count(F.lit(1))).scalar().alias("categories"),
        entries.agg(F.count(F.lit(1))).scalar().alias("entries"),
        entries.agg(F.sum("net").cast("decimal(38,2)")).scalar().alias("total_net"),
    )
