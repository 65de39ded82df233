"""Public projections of the ledger: an allow-list of columns with identifiers masked or redacted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.privacy import has_person_id, mask_tax_id, redact_person_ids
from .cleaning import type_ledger

# columns the public audience may read, in order; anything added upstream stays hidden
PUBLIC_COLUMNS = (
    "entry_key", "member_id", "member_name", "published_party", "published_region", "term", "category_id",
    "category_name", "supplier_name", "supplier_tax_id", "document_type", "issue_date", "gross", "disallowed",
    "net", "period", "document_url",
)


def masked_tax_ids(raw: DataFrame) -> DataFrame:
    """Each distinct non-null raw supplier tax id with its public mask."""
    ids = raw.select("supplier_tax_id").where(F.col("supplier_tax_id").isNotNull()).distinct()
    return ids.select("supplier_tax_id", mask_tax_id("supplier_tax_id").alias("masked"))


def redacted_names(raw: DataFrame) -> DataFrame:
    """Each distinct non-null supplier name with embedded person ids redacted."""
    names = raw.select("supplier_name").where(F.col("supplier_name").isNotNull()).distinct()
    return names.select("supplier_name", redact_person_ids("supplier_name").alias("redacted"),
                        has_person_id("supplier_name").alias("has_person_id"))


def public_projection(bronze: DataFrame) -> DataFrame:
    """Typed rows with only the public columns; supplier ids masked from the raw value, names redacted."""
    typed = type_ledger(bronze.withColumn("_raw_tax_id", F.col("supplier_tax_id")), keep=("_raw_tax_id",))
    return typed.select(
        *[
            redact_person_ids("supplier_name").alias(c) if c == "supplier_name"
            else mask_tax_id("_raw_tax_id").alias(c) if c == "supplier_tax_id"
            else F.col(c)
            for c in PUBLIC_COLUMNS
        ]
    )


def personal_data_census(suppliers: DataFrame) -> DataFrame:
    """Suppliers per tax-id type and names holding eleven consecutive digits."""
    return suppliers.groupBy("id_type").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.count_if(F.col("supplier_name").rlike("[0-9]{11}")).alias("names_with_digits"),
    )


def person_id_scan(table: DataFrame, name: str, hashed: Sequence[str] = ("entry_key", "supplier_key")) -> DataFrame | None:
    """Filled values of each text column of a table, and those that hold a full person id, counted in one pass.

    ``hashed`` columns are digests and are left out. The text itself is never returned. None if the table has no
    other text column.
    """
    columns = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string" and f.name not in hashed]
    if not columns:
        return None
    counts = table.agg(*[F.struct(F.count(c).alias("filled"), F.count_if(has_person_id(c)).alias("exposed")).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in columns])
    return counts.select(F.explode(rows).alias("r")).select(
        F.lit(name).alias("table_name"), "r.column_name", "r.n.filled", "r.n.exposed")


# --- reference SQL (DuckDB, over the input tables registered as views) ---------------------------
MASKED_TAX_IDS_SQL = """
WITH ids AS (SELECT DISTINCT supplier_tax_id FROM ledger_raw WHERE supplier_tax_id IS NOT NULL),
d AS (SELECT supplier_tax_id, regexp_replace(supplier_tax_id, '[^0-9]', '', 'g') AS digits FROM ids)
SELECT supplier_tax_id,
  CASE
    WHEN regexp_replace(supplier_tax_id, '^[\\t\\n\\x0B\\f\\r \\x{00A0}\\x{2007}\\x{202F}\\x{FEFF}]+|[\\t\\n\\x0B\\f\\r \\x{00A0}\\x{2007}\\x{202F}\\x{FEFF}]+$', '', 'g') = '' THEN NULL
    WHEN length(digits) = 11 THEN '***.' || substr(digits, 4, 3) || '.' || substr(digits, 7, 3) || '-**'
    WHEN length(digits) = 14 AND regexp_full_match(supplier_tax_id, '[0-9./\\t\\n\\x0B\\f\\r -]+') THEN supplier_tax_id
    ELSE '[documento restrito]'
  END AS masked
FROM d
"""
