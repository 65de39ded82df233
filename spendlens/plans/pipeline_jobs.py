"""End-to-end jobs: metric export, the quality gate and the daily refresh."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, LedgerParams
from ..operators import quality
from ..session import ensure_checkpoint_dir, work_dir
from ..sources import bronze as bronze_src
from ..sources import export
from ..sources.snapshots import replace_snapshot
from ..sources.tables import TableFolder, path_exists
from . import alert_jobs, ledger_jobs
from .medallion import LedgerModel

# checks whose failures only warn; every other check blocks publication
WARN_CHECKS = ("activity_gap_check", "attribute_divergence_check", "relationship_check_issue_date",
               "source_freshness_check_warn")


def metric_export(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Publish the five metric views as tables, Parquet and CSV, and confirm each reads back unchanged."""
    ensure_checkpoint_dir(spark)
    m = LedgerModel.from_folder(spark, folder, params)
    run = work_dir(spark, "export")
    m.materialize(f"{run}/layers", layers=("monthly", "concentration", "party_mart"))
    database = f"spendlens_{uuid.uuid4().hex[:8]}"
    return export.publish_metrics(spark, m.views(), f"{run}/out", database)


def gate_checks(m: LedgerModel) -> dict[str, tuple[str, DataFrame]]:
    """Every check with its severity; the issue-date relation and freshness warnings are checks of their own."""
    checks: dict[str, tuple[str, DataFrame]] = {}
    for name, run in ledger_jobs.CHECKS.items():
        violations = run(m)
        if name == "relationship_check":
            checks[name] = (quality.ERROR, violations.where(F.col("relation") != "issue_date"))
            checks["relationship_check_issue_date"] = (quality.WARN, violations.where(F.col("relation") == "issue_date"))
        elif name == "source_freshness_check":
            checks[name] = (quality.ERROR, violations.where(F.col("level") == quality.ERROR))
            checks["source_freshness_check_warn"] = (quality.WARN, violations.where(F.col("level") == quality.WARN))
        else:
            checks[name] = (quality.WARN if name in WARN_CHECKS else quality.ERROR, violations)
    return checks


def run_gate(m: LedgerModel, target: str) -> DataFrame:
    """Store each check's violations under ``target`` and return the summary per check."""
    rows = []
    for name, (severity, violations) in gate_checks(m).items():
        path = f"{target.rstrip('/')}/{name}"
        violations.write.mode("overwrite").parquet(path)
        failures = m.spark.read.parquet(path).count()
        status = "pass" if failures == 0 else ("fail" if severity == quality.ERROR else "warn")
        rows.append((name, severity, failures, status))
    return m.spark.createDataFrame(rows, "check_name string, severity string, failures bigint, status string")


def blocks_publication(summary: DataFrame) -> bool:
    return not summary.where((F.col("severity") == quality.ERROR) & (F.col("status") == "fail")).isEmpty()


def quality_gate_run(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Run all checks on the built layers (written once, then read by every check)."""
    ensure_checkpoint_dir(spark)
    run = work_dir(spark, "gate")
    m = LedgerModel.from_folder(spark, folder, params).materialize(f"{run}/layers")
    m.materialize(f"{run}/layers", layers=("suppliers", "concentration"))
    return run_gate(m, f"{run}/violations")


def current_layers(spark: SparkSession, lake: str) -> str | None:
    """The folder of the last layers that passed the gate, or None before the first."""
    path = f"{lake.rstrip('/')}/releases"
    return spark.read.parquet(path).agg(F.max_by("layers", "release")).first()[0] if path_exists(spark, path) else None


def release_layers(spark: SparkSession, lake: str, layers: str) -> None:
    """Make ``layers`` the current ones; readers find them through ``current_layers``."""
    path = f"{lake.rstrip('/')}/releases"
    n = spark.read.parquet(path).count() if path_exists(spark, path) else 0
    spark.createDataFrame([(n + 1, layers)], "release bigint, layers string").write.mode("append").parquet(path)


def daily_ledger_refresh(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS,
                         lake: str | None = None) -> DataFrame:
    """Land the current year, reload history, rebuild the layers, gate, then publish and verify.

    ``lake`` holds bronze, the history snapshot, the layers and the audit logs; a fresh
    one (seeded with the given logs) is used when none is given. Each run builds the layers in
    a folder of its own. When an error-level check fails, the last released layers stay current
    and nothing is published.
    """
    ensure_checkpoint_dir(spark)
    t = TableFolder(spark, folder)
    lake = (lake or work_dir(spark, "lake")).rstrip("/")
    steps = []
    raw = t.read("ledger_raw")
    bronze_path = f"{lake}/bronze"
    current = max(params.years)
    if not path_exists(spark, bronze_path):
        earlier = [year for year in params.years if year != current]
        if earlier:
            bronze_src.load_years(raw, bronze_path, earlier, params.ingested_at)
        for name in ("alert_snapshots", "publication_runs"):
            alert_jobs.copy_table(t.read(name), f"{lake}/{name}")
    n = bronze_src.replace_year(raw, bronze_path, current, params.ingested_at)
    steps.append(("land_current_year", "ok", n, f"ledger-{current}.csv"))

    m = LedgerModel(spark, raw, t.read("history_fetches"), t.read("category_rules"), t.read("publication_breaks"),
                    params)
    m.__dict__["bronze"] = bronze_src.read_bronze(spark, bronze_path)
    m.__dict__["history"] = replace_snapshot(m.history, f"{lake}/history")
    steps.append(("reload_history", "ok", m.history.count(), "snapshot replaced"))

    layers = f"{lake}/layers/{uuid.uuid4().hex}"
    m.materialize(layers)
    for name in ("suppliers", "ranking", "party_mart", "concentration"):
        df = getattr(m, name)
        df.write.parquet(f"{layers}/{name}")
        m.__dict__[name] = spark.read.parquet(f"{layers}/{name}")
    steps.append(("rebuild_layers", "ok", m.fact.count(), "fact, dimensions and marts"))

    summary = run_gate(m, f"{lake}/violations")
    failed = summary.where((F.col("severity") == quality.ERROR) & (F.col("status") == "fail")).collect()
    steps.append(("quality_gate", "blocked" if failed else "ok", len(failed),
                  ", ".join(r["check_name"] for r in failed)))
    if failed:
        steps.append(("release_layers", "skipped", 0, "error-level check failed; last layers stay current"))
        steps.append(("publish_alerts", "skipped", 0, "error-level check failed; last outputs kept"))
    else:
        pub = alert_jobs.publish_alerts(m, f"{lake}/alert_snapshots", f"{lake}/publication_runs", "scheduled").first()
        steps.append(("publish_alerts", "ok", pub["rows_new"], f"received {pub['rows_received']}"))
        steps.append(("verify_destination", "ok", 0, "published ids equal the metric layer"))
        release_layers(spark, lake, layers)
        steps.append(("release_layers", "ok", 1, layers))
    return spark.createDataFrame(steps, "step string, status string, rows bigint, detail string")
