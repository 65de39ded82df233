"""The relational store: a year-by-year normalised load, the wide lake table rebuilt from it,
and a batched extract of the ledger from a relational database into the lake.

The store is a folder of Parquet tables (members, mandates, categories,
specifications, suppliers, entries). Entries are partitioned by load year so a
reload replaces that year only. Dimension tables are small and are rewritten
whole on each load, from a checkpointed copy so a table is never read while
it is being overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import normalize as N
from ..session import unsorted_writes
from .bronze import raw_for_years
from .tables import path_exists

TABLES = ("members", "mandates", "categories", "specifications", "suppliers")


class RelationalStore:
    """A folder holding the normalised ledger tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.table_path(name))

    def read(self, name: str) -> DataFrame | None:
        return self.spark.read.parquet(self.table_path(name)) if self.exists(name) else None

    def replace(self, name: str, df: DataFrame) -> None:
        staged = df.checkpoint()
        staged.write.mode("overwrite").parquet(self.table_path(name))

    def stage(self, df: DataFrame) -> DataFrame:
        """The rows stored for the rest of a load, so that each later step reads only the columns it needs."""
        path = f"{self.path}/staging/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def entries(self) -> DataFrame | None:
        return self.read("entries")


def load_year(store: RelationalStore, raw: DataFrame, year: int, ingested_at: datetime) -> dict:
    """Normalise one yearly file into the store.

    The year's earlier entries are always replaced; the new ones get ids above the current maximum.
    """
    rows = N.coerce_with_defaults(raw_for_years(raw, [year])).withColumn("load_year", F.lit(year))
    rows = store.stage(rows)
    expected = rows.count()

    store.replace("members", N.upsert_members(store.read("members"), rows))
    store.replace("categories", N.upsert_categories(store.read("categories"), rows))
    store.replace("mandates", N.insert_missing(store.read("mandates"), N.mandate_rows(rows), ["member_id", "term"], "mandate_id"))
    store.replace("specifications", N.insert_missing(store.read("specifications"), N.spec_rows(rows),
                                                     ["category_id", "spec_id", "spec_name"], "spec_key"))
    store.replace("suppliers", N.insert_missing(store.read("suppliers"), N.supplier_rows(rows),
                                                ["supplier_name", "supplier_tax_id"], "supplier_id"))
    resolved = N.resolve_entries(rows, store.read("suppliers"), store.read("specifications"))
    existing = store.entries()
    others_top = 0 if existing is None else existing.agg(F.coalesce(F.max("entry_id"), F.lit(0))).scalar()
    stamped = resolved.withColumn("ingested_at", F.lit(ingested_at).cast("timestamp"))
    # only what an entry keeps is sorted and stored again
    kept = stamped.select(*[c for c in N.ENTRY_COLUMNS if c != "entry_id"])
    with_ids = N.assign_ids(kept, ["period_year", "period_month", "member_id", "document_id", "net"],
                            "entry_id", others_top, cut_lineage=store.stage)
    with unsorted_writes(store.spark):
        (
            with_ids.select(*N.ENTRY_COLUMNS)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_year").parquet(store.table_path("entries"))
        )
    return {"year": year, "entries": expected}


def normalized_load(store: RelationalStore, raw: DataFrame, years: Sequence[int], ingested_at: datetime) -> list[dict]:
    """Load the yearly files in order; returns one report per year."""
    return [load_year(store, raw, y, ingested_at) for y in years]


def rebuild_wide_table(store: RelationalStore, target: str) -> int:
    """Full idempotent rebuild of the wide table, partitioned by accounting year; returns its row count."""
    wide = N.denormalize_ledger(store.entries(), store.read("members"), store.read("categories"),
                                store.read("suppliers"))
    with unsorted_writes(store.spark):
        wide.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("period_year").parquet(target)
    return read_wide(store.spark, target).count()


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*N.WIDE_COLUMNS)


def jdbc_year_reader(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                     batch_rows: int = 50_000):
    """A reader of one accounting year from a relational database, fetched ``batch_rows`` at a time."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(batch_rows))

    def read(year: int) -> DataFrame:
        return spark.read.jdbc(url, table, predicates=[f"period_year = {int(year)}"], properties=props)
    return read


def extract_to_lake(read_year, years: Sequence[int], target: str, batch_rows: int = 50_000) -> None:
    """Pull the ledger year by year and write it to the lake, at most ``batch_rows`` rows per file."""
    for year in years:
        (
            read_year(year).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", batch_rows).partitionBy("period_year").parquet(target)
        )


def extract_report(spark: SparkSession, target: str) -> DataFrame:
    """Rows and files (batches) per accounting year of an extract."""
    df = spark.read.parquet(target)
    return df.groupBy("period_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("_metadata.file_path")).alias("files"),
        F.sum("net").cast("decimal(38,2)").alias("total_net"),
    )
