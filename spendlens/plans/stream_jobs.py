"""Change-capture jobs: stream the change feed into the wide lake table, and re-read named entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, LedgerParams
from ..session import ensure_checkpoint_dir, work_dir
from ..sources.tables import TableFolder
from ..streaming import changes as C
from ..streaming import deliveries, restatements


def change_stream_upsert(spark: SparkSession, folder: str, start_after: int | None = None,
                         target: str | None = None) -> DataFrame:
    """Stream the change feed into the wide table and return it read back.

    ``target`` is a folder that keeps the table and its cursor between runs: a later run starts after the last change
    of the runs that finished, unless ``start_after`` says otherwise; changes of an interrupted run are applied again.
    Without it the table is built afresh.
    """
    ensure_checkpoint_dir(spark)
    run = work_dir(spark, "changes")
    feed = TableFolder(spark, folder).read("ledger_changes")
    kept = (target or run).rstrip("/")
    if start_after is None:
        start_after = C.stored_cursor(spark, f"{kept}/cursor")
    C.deliver_in_files(feed if start_after is None else feed.where(F.col(C.SEQUENCE) > start_after), f"{run}/landing")
    query = C.stream_upserts(spark, f"{run}/landing", f"{kept}/table", f"{run}/checkpoint", f"{run}/batches", start_after)
    query.awaitTermination()  # raises what stopped the stream
    C.keep_cursor(spark, f"{run}/batches", f"{kept}/cursor")
    return C.read_target(spark, f"{kept}/table")


def changes_for_keys(spark: SparkSession, folder: str, keys: DataFrame | None = None,
                     params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Current image of the named entries; by default the entries changed more than once."""
    feed = TableFolder(spark, folder).read("ledger_changes")
    if keys is None:
        keys = feed.groupBy(C.KEY).agg(F.count_distinct(C.SEQUENCE).alias("_n")).where("_n > 1")
    return C.changes_for_keys(feed, keys)


def change_delivery_log(spark: SparkSession, folder: str, target: str | None = None, last_delivery: int | None = None) -> DataFrame:
    """Apply the deliveries that ``target`` hasn't had yet (up to ``last_delivery``) and return the whole delivery log."""
    ensure_checkpoint_dir(spark)
    t = TableFolder(spark, folder)
    return deliveries.apply_deliveries(t.read("ledger_changes"), t.read("change_deliveries"), target or work_dir(spark, "deliveries"), last_delivery)


def restated_spend(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream new changes into the kept images of all entries and compare first with current spend per member and month."""
    ensure_checkpoint_dir(spark)
    target = target or work_dir(spark, "images")
    # a pattern, as a stream reads a table that is a single file only through one
    restatements.stream_images(spark, TableFolder(spark, folder).path("ledger_change[s]"), target).awaitTermination()
    return restatements.restated_spend(restatements.read_images(spark, target))
