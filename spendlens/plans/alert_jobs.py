"""Jobs of the audit queue: publish alerts, record decisions, and read the queue and its health.

The given alert, decision and run logs are never modified in place: a job
copies a log once into its run folder and appends there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, LedgerParams
from ..operators import alerts as A
from ..session import ensure_checkpoint_dir, work_dir
from ..sources.tables import TableFolder
from .medallion import LedgerModel


class EmptySnapshotError(ValueError):
    """There is nothing to publish."""


class ParityError(RuntimeError):
    """The published alert ids differ from the metric layer's."""


def copy_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_alerts(model: LedgerModel, alerts_path: str, runs_path: str, origin: str = "scheduled",
                   dry_run: bool = False, now: datetime | None = None) -> DataFrame:
    """Append the unseen rows of the current snapshot to the alert log, then one row to the run log.

    The log is compared with the metric layer as it would be after the append; if they differ, nothing is written.
    """
    spark = model.spark
    now = now or model.params.now
    alerted = model.member_view.where("alert").checkpoint()
    snapshot = A.alert_snapshot(alerted, model.context_view, now).checkpoint()
    received = snapshot.count()
    if received == 0:
        raise EmptySnapshotError("no alerted members to publish; nothing written")
    log = spark.read.parquet(alerts_path)
    new_rows = A.unseen_alerts(snapshot, log).checkpoint()
    rows_new = new_rows.count()
    data_as_of = snapshot.agg(F.max("data_as_of")).first()[0]
    if not A.destination_parity(alerted, log.unionByName(new_rows.select(*A.SNAPSHOT_COLUMNS))).isEmpty():
        raise ParityError("alert ids to publish differ from the metric layer; nothing written")
    if not dry_run:
        new_rows.select(*A.SNAPSHOT_COLUMNS).write.mode("append").parquet(alerts_path)
        runs = spark.read.parquet(runs_path)
        last_run = runs.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0]
        run = spark.range(1).select(
            F.lit(last_run + 1).cast("bigint").alias("run_id"), F.lit(data_as_of).cast("timestamp").alias("data_as_of"),
            F.lit(received).cast("int").alias("rows_received"), F.lit(rows_new).cast("int").alias("rows_new"),
            F.lit(origin).alias("origin"), F.lit(now).cast("timestamp").alias("run_at"),
        )
        run.write.mode("append").parquet(runs_path)
    return spark.range(1).select(
        F.lit(data_as_of).cast("timestamp").alias("data_as_of"), F.lit(received).cast("int").alias("rows_received"),
        F.lit(rows_new).cast("int").alias("rows_new"), F.lit(origin).alias("origin"),
        F.lit(dry_run).alias("dry_run"),
    )


def alert_publication(spark: SparkSession, folder: str, origin: str = "scheduled", dry_run: bool = False,
                      params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Publish the alerted members into a copy of the alert log and log the run."""
    ensure_checkpoint_dir(spark)
    t = TableFolder(spark, folder)
    run_dir = work_dir(spark, "publication")
    copy_table(t.read("alert_snapshots"), f"{run_dir}/alert_snapshots")
    copy_table(t.read("publication_runs"), f"{run_dir}/publication_runs")
    m = LedgerModel.from_folder(spark, folder, params)
    return publish_alerts(m, f"{run_dir}/alert_snapshots", f"{run_dir}/publication_runs", origin, dry_run)


def record_decisions(requests: DataFrame, snapshots: DataFrame, log_path: str, rejects_path: str, actor: str,
                     now: datetime) -> DataFrame:
    """Validate requests, append the valid ones to the decision log and set aside the rest with a reason."""
    valid, rejects = A.valid_decisions(requests, snapshots)
    log = requests.sparkSession.read.parquet(log_path)
    last = log.agg(F.coalesce(F.max("decision_id"), F.lit(0))).first()[0]
    stamped = A.stamp_decisions(valid, int(last), actor, now).checkpoint()
    stamped.select("decision_id", "member_id", "data_as_of", "status", "note", "recorded_by", "recorded_at") \
        .write.mode("append").parquet(log_path)
    rejects.write.mode("overwrite").parquet(rejects_path)
    return stamped


def decision_recording(spark: SparkSession, folder: str, actor: str = "audit_service",
                       params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Record the submitted decisions into a copy of the decision log; return the appended decisions."""
    ensure_checkpoint_dir(spark)
    t = TableFolder(spark, folder)
    run_dir = work_dir(spark, "decisions")
    copy_table(t.read("auditor_decisions"), f"{run_dir}/auditor_decisions")
    return record_decisions(t.read("decision_requests"), t.read("alert_snapshots"), f"{run_dir}/auditor_decisions",
                            f"{run_dir}/rejected_requests", actor, params.now)


def audit_queue(spark, folder, params=DEFAULT_PARAMS):
    t = TableFolder(spark, folder)
    return A.audit_queue(t.read("alert_snapshots"), t.read("auditor_decisions"))


def alert_history(spark, folder, params=DEFAULT_PARAMS):
    return A.alert_history(TableFolder(spark, folder).read("alert_snapshots"))


def publication_health(spark, folder, params=DEFAULT_PARAMS):
    t = TableFolder(spark, folder)
    return A.publication_health(t.read("publication_runs"), t.read("alert_snapshots"))


def destination_parity(spark, folder, params=DEFAULT_PARAMS):
    t = TableFolder(spark, folder)
    m = LedgerModel.from_folder(spark, folder, params)
    return A.destination_parity(m.member_view, t.read("alert_snapshots"))
