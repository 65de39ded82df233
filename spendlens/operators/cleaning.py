"""Typing and cleaning of bronze text into the staging ledger and typed history events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    clean_text, digits_only, filled, leading_date, month_start, to_integer, trimmed_columns, whole_number,
)

AMOUNT = "decimal(14,2)"
TRIMMED_COLUMNS = (
    "member_name", "registry_id", "member_id", "published_region", "published_party", "term", "category_id",
    "category_name", "spec_id", "spec_name", "supplier_name", "document_number", "document_type", "issue_date", "gross",
    "disallowed", "net", "period_month", "period_year", "instalment", "route", "refund_date", "refund", "document_id",
    "document_url",
)


def type_ledger(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast and clean every bronze row; no row is dropped.

    Text is trimmed (no-break space included) and blank text is null; integer ids
    are null when not integers, and spec, instalment and document id 0 mean none;
    region 'NA' is null; tax ids keep only digits; dates take a leading ISO date;
    a blank disallowed amount is 0; ``period`` is the first day of the accounting
    month and ``is_office`` marks spenders without a registry id. ``keep`` names
    extra columns to carry through unchanged.
    """
    rows, text = trimmed_columns(bronze, TRIMMED_COLUMNS)
    registry_id = whole_number(text["registry_id"])
    spec_id = whole_number(text["spec_id"])
    instalment = whole_number(text["instalment"])
    document_id = whole_number(text["document_id"], "bigint")
    region = filled(text["published_region"])
    period_year = whole_number(text["period_year"])
    period_month = whole_number(text["period_month"])
    no_amount = F.lit(0).cast(AMOUNT)
    return rows.select(
        F.col("entry_key"),
        filled(text["member_name"]).alias("member_name"),
        registry_id.alias("registry_id"),
        whole_number(text["member_id"]).alias("member_id"),
        registry_id.isNull().alias("is_office"),
        F.when(region != "NA", region).alias("published_region"),
        filled(text["published_party"]).alias("published_party"),
        whole_number(text["term"]).alias("term"),
        whole_number(text["category_id"]).alias("category_id"),
        filled(text["category_name"]).alias("category_name"),
        F.when(spec_id != 0, spec_id).alias("spec_id"),
        filled(text["spec_name"]).alias("spec_name"),
        filled(text["supplier_name"]).alias("supplier_name"),
        digits_only("supplier_tax_id").alias("supplier_tax_id"),
        filled(text["document_number"]).alias("document_number"),
        whole_number(text["document_type"]).alias("document_type"),
        leading_date(text["issue_date"]).alias("issue_date"),
        text["gross"].try_cast(AMOUNT).alias("gross"),
        F.coalesce(text["disallowed"].try_cast(AMOUNT), F.when(filled(text["disallowed"]).isNull(), no_amount)).alias("disallowed"),
        text["net"].try_cast(AMOUNT).alias("net"),
        period_month.alias("period_month"),
        period_year.alias("period_year"),
        month_start(period_year, period_month).alias("period"),
        F.when(instalment != 0, instalment).alias("instalment"),
        filled(text["route"]).alias("route"),
        leading_date(text["refund_date"]).alias("refund_date"),
        text["refund"].try_cast(AMOUNT).alias("refund"),
        F.when(document_id != 0, document_id).alias("document_id"),
        filled(text["document_url"]).alias("document_url"),
        F.col("source_file"),
        F.col("ingested_at"),
        F.col("file_year"),
        *[F.col(c) for c in keep],
    )


def type_events(history: DataFrame, terms=(56, 57)) -> DataFrame:
    """History events of the given terms that carry a party, typed.

    ``event_time`` is read as a local (time-zone-free) timestamp.
    """
    term = to_integer("term")
    party = clean_text("party")
    return history.select(
        to_integer("event_member_id").alias("registry_id"),
        clean_text("name").alias("member_name"),
        party.alias("party"),
        clean_text("region").alias("region"),
        term.alias("term"),
        clean_text("event_time").try_cast("timestamp_ntz").alias("event_time"),
        F.col("event_position").alias("event_order"),
        F.col("status"),
        F.col("status_description").alias("description"),
        F.col("extracted_at"),
    ).where(F.col("term").isin(list(terms)) & F.col("party").isNotNull())
