"""Landing the yearly raw ledger files as a bronze table.

Bronze keeps every source field as text, adds a content fingerprint taken
before the member's person id is dropped, and is partitioned by the year of
the file, so that loading a year replaces that year's partition and nothing
else. A year with no rows is refused and leaves the table as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import row_fingerprint
from ..session import unsorted_writes
from .csv_files import read_text_csv

# the 32 fields of a published ledger line, in source order
SOURCE_COLUMNS: tuple[str, ...] = (
    "member_name", "member_tax_id", "registry_id", "card_number", "term_start_year",
    "published_region", "published_party", "term", "category_id", "category_name",
    "spec_id", "spec_name", "supplier_name", "supplier_tax_id", "document_number",
    "document_type", "issue_date", "gross", "disallowed", "net", "period_month",
    "period_year", "instalment", "passenger", "route", "batch_number",
    "reimbursement_number", "refund_date", "refund", "member_id", "document_id",
    "document_url",
)
PERSONAL_COLUMN = "member_tax_id"

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS if c != PERSONAL_COLUMN]
    + [
        T.StructField("entry_key", T.StringType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("file_year", T.IntegerType(), True),
    ]
)


class EmptyLoadError(ValueError):
    """A year to load has no rows; the bronze table is left unchanged."""


def file_year(source_file) -> F.Column:
    """The four-digit year in a yearly file name such as ``ledger-2024.csv``."""
    return F.regexp_extract(source_file, r"([0-9]{4})", 1).try_cast("int")


def raw_for_years(raw: DataFrame, years: Iterable[int]) -> DataFrame:
    """Rows of the given yearly files; the filter reaches the scan."""
    names = [f"ledger-{y}.csv" for y in years]
    return raw.where(F.col("source_file").isin(names))


def land_bronze(raw: DataFrame, ingested_at: datetime) -> DataFrame:
    """Fingerprint the 32 source fields, drop the person id, add load metadata."""
    keyed = raw.select(
        *[F.col(c).cast("string").alias(c) for c in SOURCE_COLUMNS],
        F.col("source_file"),
        row_fingerprint(SOURCE_COLUMNS).alias("entry_key"),
    )
    return keyed.select(
        *[c for c in SOURCE_COLUMNS if c != PERSONAL_COLUMN],
        "entry_key",
        "source_file",
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"),
        file_year(F.col("source_file")).alias("file_year"),
    )


def write_year_partitions(bronze: DataFrame, path: str, years: Sequence[int]) -> dict[int, int]:
    """Replace the partitions of ``years`` in one write and return their row counts.

    Every year must have rows; otherwise nothing is written. Counting reads only the
    file-year column, and other years' partitions are left untouched (dynamic overwrite).
    """
    counts = {
        r["file_year"]: r["rows"]
        for r in bronze.groupBy("file_year").agg(F.count(F.lit(1)).alias("rows")).collect()
    }
    empty = [y for y in years if not counts.get(y)]
    if empty:
        raise EmptyLoadError(f"no ledger rows for year(s) {empty}; bronze left unchanged")
    with unsorted_writes(bronze.sparkSession):
        (
            bronze.where(F.col("file_year").isin(list(years)))
            .write.mode("overwrite")
            .option("maxRecordsPerFile", 2_000_000)
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("file_year")
            .parquet(path)
        )
    return {y: counts[y] for y in years}


def land_files(spark: SparkSession, files: Sequence[str], path: str, ingested_at: datetime) -> dict[int, int]:
    """Land published yearly files in the lasting bronze table at ``path``, replacing only their years; rows per year.

    A missing file, or one without data lines, is an error and leaves the table as it was.
    """
    raw = read_text_csv(spark, files, SOURCE_COLUMNS)
    years = [int(re.search(r"[0-9]{4}", file.rsplit("/", 1)[-1]).group()) for file in files]
    return write_year_partitions(land_bronze(raw, ingested_at), path, years)


def replace_year(raw: DataFrame, path: str, year: int, ingested_at: datetime) -> int:
    """Load one yearly file into its bronze partition; returns the row count."""
    bronze = land_bronze(raw_for_years(raw, [year]), ingested_at)
    if bronze.isEmpty():
        raise EmptyLoadError(f"no ledger rows for year {year}; bronze left unchanged")
    return write_year_partitions(bronze, path, [year])[year]


def load_years(raw: DataFrame, path: str, years: Sequence[int], ingested_at: datetime) -> dict[int, int]:
    """Land several yearly files in one pass; each year replaces only its own partition."""
    bronze = land_bronze(raw_for_years(raw, years), ingested_at)
    return write_year_partitions(bronze, path, years)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def partition_profile(bronze: DataFrame) -> DataFrame:
    """Rows and earliest ingestion per file year: what a backfill touched."""
    return bronze.groupBy("file_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
    )
