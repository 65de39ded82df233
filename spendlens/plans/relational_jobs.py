"""Jobs of the relational branch: normalised load, wide-table rebuild, extract and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, LedgerParams
from ..operators import normalize as N
from ..operators import reports as R
from ..session import ensure_checkpoint_dir, work_dir
from ..sources import relational as rel
from ..sources.tables import TableFolder


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).read("ledger_raw")


def load_store(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> rel.RelationalStore:
    """A fresh store loaded year by year from the ledger files."""
    ensure_checkpoint_dir(spark)
    store = rel.RelationalStore(spark, work_dir(spark, "relational"))
    rel.normalized_load(store, _raw(spark, folder), list(params.years), params.ingested_at)
    return store


def relational_normalized_load(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Load the yearly files into the normalised tables and report the load totals."""
    store = load_store(spark, folder, params)
    return N.load_summary(store.read("members"), store.read("suppliers"), store.read("categories"), store.entries())


def wide_table_rebuild(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Rebuild the wide table from the normalised tables and return it read back."""
    store = load_store(spark, folder, params)
    target = work_dir(spark, "wide")
    rel.rebuild_wide_table(store, target)
    return rel.read_wide(spark, target)


def relational_extract(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS,
                       batch_rows: int = 50_000) -> DataFrame:
    """Pull the ledger from the relational store year by year, in batches, into the lake; report per year."""
    store = load_store(spark, folder, params)
    source = work_dir(spark, "extract-source")
    rel.rebuild_wide_table(store, source)
    wide = rel.read_wide(spark, source)  # partitioned by accounting year, so each pull reads its own year only
    target = work_dir(spark, "extract")
    years = [r["period_year"] for r in wide.select("period_year").distinct().collect()]
    rel.extract_to_lake(lambda y: wide.where(F.col("period_year").eqNullSafe(F.lit(y))), years, target, batch_rows)
    return rel.extract_report(spark, target)


def wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table's rows derived from the ledger files (equal to a rebuild after a load in year order)."""
    return N.wide_ledger(_raw(spark, folder))


def mean_monthly_cost(spark, folder, params=DEFAULT_PARAMS):
    return R.mean_monthly_cost(wide(spark, folder))


def top_members(spark, folder, params=DEFAULT_PARAMS):
    return R.top_members(wide(spark, folder))


def top_suppliers(spark, folder, params=DEFAULT_PARAMS):
    return R.top_suppliers(wide(spark, folder))


def top_categories(spark, folder, params=DEFAULT_PARAMS):
    return R.top_categories(wide(spark, folder))


def top_parties(spark, folder, params=DEFAULT_PARAMS):
    return R.top_parties(wide(spark, folder))


def weekend_share(spark, folder, params=DEFAULT_PARAMS):
    return R.weekend_share(wide(spark, folder))


def yearly_totals(spark, folder, params=DEFAULT_PARAMS):
    return R.yearly_totals(wide(spark, folder))


def monthly_preaggregate(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Store the monthly pre-aggregate (full refresh) and return it read back."""
    target = work_dir(spark, "preaggregate")
    R.monthly_preaggregate(wide(spark, folder)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def mean_deviation_top(spark, folder, params=DEFAULT_PARAMS):
    return R.mean_deviation_top_from_wide(wide(spark, folder), params.target_term, params.top_n)
