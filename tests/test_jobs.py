"""Job-level properties on the test tables: reruns change nothing, loads refuse empty years,
replays are harmless, republishing adds nothing and the built layers reconcile."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_PARAMS
from spendlens.plans import alert_jobs, ledger_jobs, stream_jobs
from spendlens.plans.medallion import LedgerModel
from spendlens.sources import bronze
from spendlens.sources.tables import TableFolder
from spendlens.streaming import changes as C


def test_bronze_reload_replaces_only_that_year_and_refuses_empty(spark, small_folder):
    raw = TableFolder(spark, small_folder).read("ledger_raw")
    target = tempfile.mkdtemp(prefix="bronze-") + "/t"
    first = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    later = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    counts = bronze.load_years(raw, target, [2023, 2024], first)
    bronze.replace_year(raw, target, 2024, later)
    prof = {r["file_year"]: r for r in bronze.partition_profile(bronze.read_bronze(spark, target)).collect()}
    assert prof[2023]["rows"] == counts[2023] and prof[2024]["rows"] == counts[2024]
    assert prof[2023]["first_ingested_at"] < prof[2024]["first_ingested_at"]
    with pytest.raises(bronze.EmptyLoadError):
        bronze.replace_year(raw, target, 2031, later)
    assert bronze.read_bronze(spark, target).count() == counts[2023] + counts[2024]


def test_fingerprint_keeps_person_id_out_of_bronze(spark, small_folder):
    b = ledger_jobs.ledger_bronze_load(spark, small_folder)
    assert "member_tax_id" not in b.columns
    assert b.count() == TableFolder(spark, small_folder).read("ledger_raw").count()


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_layers_reconcile(spark, request, which):
    folder = request.getfixturevalue(which)
    m = LedgerModel.from_folder(spark, folder)
    for check in ("fact_bronze_reconciliation", "mart_fact_reconciliation"):
        assert ledger_jobs.CHECKS[check](m).count() == 0, check
    grain = ledger_jobs.CHECKS["grain_check"](m)
    if which == "odd_folder":
        # the odd tables repeat whole ledger rows, which the fact keeps: the grain check must see them
        assert grain.where(F.col("table_name") == "expense_fact_build").count() > 0
    else:
        assert grain.count() == 0
    for check in ("allocation_reconciliation", "known_transition_check", "vanished_category_check"):
        assert ledger_jobs.CHECKS[check](m).count() == 0, check
    # entries without a member id form one null "member" spread over several regions, which the ranking counts once
    # per region, so the spend of the views is compared on the rows that have a member id
    t = TableFolder(spark, folder)
    with_member = LedgerModel(spark, t.read("ledger_raw").where(F.trim("member_id") != ""), t.read("history_fetches"),
                              t.read("category_rules"), t.read("publication_breaks"))
    for check in ("metric_spend_reconciliation", "metric_deviation_reconciliation"):
        assert ledger_jobs.CHECKS[check](with_member).count() == 0, check


def test_checks_fire_on_planted_faults(spark, small_folder):
    m = LedgerModel.from_folder(spark, small_folder)
    # made-up corruption for the test: a fuel entry turned into a credit
    broken = m.fact.withColumn("net", F.when(F.col("category_id") == 6, F.lit(-999.99).cast("decimal(14,2)"))
                               .otherwise(F.col("net")))
    assert ledger_jobs.quality.illegal_credits(broken).count() > 0
    assert ledger_jobs.quality.reconcile_fact(m.bronze, broken).count() == 1


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_replay_changes_nothing(spark, small_folder):
    feed = TableFolder(spark, small_folder).read("ledger_changes")
    run = tempfile.mkdtemp(prefix="stream-")
    C.deliver_in_files(feed, f"{run}/landing", -(-feed.count() // 3))
    for _ in range(2):
        q = C.stream_upserts(spark, f"{run}/landing", f"{run}/target", f"{run}/ckpt", f"{run}/cursor", files_per_batch=1)
        q.awaitTermination(300)
    first = C.read_target(spark, f"{run}/target").checkpoint()
    assert first.count() == feed.select("entry_id").distinct().count()
    # replaying every batch into the same target leaves it unchanged
    C.merge_changes(spark, f"{run}/target", spark.read.parquet(f"{run}/landing"))
    again = C.read_target(spark, f"{run}/target")
    assert _rows(first) == _rows(again)
    assert _rows(C.latest_changes(feed).select(*C.TARGET_COLUMNS)) == _rows(again)


def test_late_rows_land_in_their_year(spark, small_folder):
    got = stream_jobs.change_stream_upsert(spark, small_folder)
    feed = TableFolder(spark, small_folder).read("ledger_changes")
    assert set(r[0] for r in got.select("period_year").distinct().collect()) == \
        set(r[0] for r in feed.select("period_year").distinct().collect())


def test_republishing_adds_nothing(spark, small_folder):
    t = TableFolder(spark, small_folder)
    run = tempfile.mkdtemp(prefix="alerts-")
    alert_jobs.copy_table(t.read("alert_snapshots"), f"{run}/alerts")
    alert_jobs.copy_table(t.read("publication_runs"), f"{run}/runs")
    m = LedgerModel.from_folder(spark, small_folder)
    first = alert_jobs.publish_alerts(m, f"{run}/alerts", f"{run}/runs", "scheduled").first()
    second = alert_jobs.publish_alerts(m, f"{run}/alerts", f"{run}/runs", "retry").first()
    assert first["rows_new"] == first["rows_received"] > 0
    assert first["data_as_of"] == DEFAULT_PARAMS.ingested_at.replace(tzinfo=None)
    assert second["rows_new"] == 0
    assert spark.read.parquet(f"{run}/runs").count() == t.read("publication_runs").count() + 2
    dry = alert_jobs.publish_alerts(m, f"{run}/alerts", f"{run}/runs", "dry_run", dry_run=True).first()
    assert dry["rows_new"] == 0 and spark.read.parquet(f"{run}/runs").count() == t.read("publication_runs").count() + 2


def test_decisions_are_stamped_and_validated(spark, small_folder):
    got = alert_jobs.decision_recording(spark, small_folder, actor="tester").collect()
    t = TableFolder(spark, small_folder)
    last = t.read("auditor_decisions").agg(F.max("decision_id")).first()[0]
    assert all(r["recorded_by"] == "tester" and r["recorded_at"] == DEFAULT_PARAMS.now.replace(tzinfo=None)
               for r in got)
    ids = [r["decision_id"] for r in sorted(got, key=lambda r: r["request_id"])]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and min(ids) > last
    assert all(r["status"] in ("under_review", "cleared", "referred") for r in got)
