"""Reloads, resumed streams and blocked refreshes: what is stored afterwards, on small tables and rows made up here."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spendlens.config import DEFAULT_PARAMS
from spendlens.operators import normalize
from spendlens.plans import pipeline_jobs, relational_jobs, stream_jobs
from spendlens.plans.medallion import LedgerModel
from spendlens.session import ensure_checkpoint_dir, work_dir
from spendlens.sources import relational
from spendlens.sources.tables import TableFolder, path_exists
from spendlens.streaming import changes


def test_reloading_a_year_with_as_many_entries_replaces_its_amounts(spark, small_folder):
    raw = TableFolder(spark, small_folder).ledger_raw.where("source_file = 'ledger-2023.csv'").limit(50).checkpoint()
    store = relational.RelationalStore(spark, work_dir(spark, "reload"))
    relational.load_year(store, raw, 2023, DEFAULT_PARAMS.ingested_at)
    before = store.entries().agg(F.count("*"), F.sum("net")).first()
    relational.load_year(store, raw.withColumn("net", F.lit("2.00")), 2023, DEFAULT_PARAMS.ingested_at)
    after = store.entries().agg(F.count("*"), F.sum("net")).first()
    assert after[0] == before[0] and after[1] == 2 * after[0] != before[1]


def test_wide_rows_equal_the_rebuilt_table(spark, odd_folder):
    columns = [c for c in normalize.WIDE_COLUMNS if c not in ("entry_id", "ingested_at")]
    direct = relational_jobs.wide(spark, odd_folder).select(columns)
    rebuilt = relational_jobs.wide_table_rebuild(spark, odd_folder).select(columns).checkpoint()
    assert direct.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(direct).isEmpty()


def change(spark, *rows):
    """Changes (sequence, entry, year, net) with all other columns null."""
    made = spark.createDataFrame(rows, "change_seq long, entry_id long, period_year int, net int")
    return made.select(*[(F.col(f.name) if f.name in made.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in changes.CHANGE_SCHEMA.fields])


def stored(spark, target):
    return sorted((r["entry_id"], r["period_year"], int(r["net"])) for r in changes.read_target(spark, target).collect())


def test_an_entry_that_leaves_its_year_empty_is_stored_once(spark):
    target = work_dir(spark, "moved")
    changes.merge_changes(spark, target, change(spark, (1, 7, 2023, 10), (2, 8, 2024, 20)))
    changes.merge_changes(spark, target, change(spark, (3, 7, 2025, 11)))
    assert stored(spark, target) == [(7, 2025, 11), (8, 2024, 20)]
    changes.merge_changes(spark, target, change(spark, (4, 9, 2023, 30)))  # the emptied year fills again
    assert stored(spark, target) == [(7, 2025, 11), (8, 2024, 20), (9, 2023, 30)]


def test_a_stream_resumes_after_the_stored_cursor_and_may_find_nothing(spark):
    folder, target = work_dir(spark, "feed"), work_dir(spark, "resumed")
    change(spark, (1, 7, 2023, 10), (2, 8, 2024, 20)).write.parquet(f"{folder}/ledger_changes.parquet")
    assert stream_jobs.change_stream_upsert(spark, folder, start_after=99).count() == 0
    assert stream_jobs.change_stream_upsert(spark, folder, target=target).count() == 2
    # an earlier change rewritten in the feed is not read again, a later one is
    change(spark, (1, 7, 2023, 99), (3, 8, 2024, 21)).write.mode("overwrite").parquet(f"{folder}/ledger_changes.parquet")
    stream_jobs.change_stream_upsert(spark, folder, target=target)
    assert stored(spark, f"{target}/table") == [(7, 2023, 10), (8, 2024, 21)]


def test_changes_that_an_interrupted_run_left_are_applied_by_the_next(spark, monkeypatch):
    folder, target = work_dir(spark, "feed"), work_dir(spark, "interrupted")
    change(spark, (1, 7, 2023, 10), (2, 8, 2024, 20)).write.parquet(f"{folder}/ledger_changes.parquet")
    start, merge, merged = changes.stream_upserts, changes.merge_changes, []

    def deliver_later_change_first(feed, landing):
        for sequence in (2, 1):
            feed.where(F.col("change_seq") == sequence).coalesce(1).write.mode("append").parquet(landing)

    def merge_once(*args):
        if merged:
            raise RuntimeError("interrupted")
        merged.append(merge(*args))

    monkeypatch.setattr(changes, "deliver_in_files", deliver_later_change_first)
    monkeypatch.setattr(changes, "stream_upserts", lambda *args: start(*args, files_per_batch=1))
    monkeypatch.setattr(changes, "merge_changes", merge_once)
    with pytest.raises(Exception, match="interrupted"):
        stream_jobs.change_stream_upsert(spark, folder, target=target)
    assert stored(spark, f"{target}/table") == [(8, 2024, 20)]
    monkeypatch.setattr(changes, "merge_changes", merge)
    stream_jobs.change_stream_upsert(spark, folder, target=target)
    assert stored(spark, f"{target}/table") == [(7, 2023, 10), (8, 2024, 20)]


def test_a_failed_look_is_not_a_missing_table(spark, monkeypatch):
    assert not path_exists(spark, work_dir(spark, "nothing"))
    with pytest.raises(Exception) as failure:
        path_exists(spark, "nosuchstore://host/table")
    assert not isinstance(failure.value, AnalysisException) or failure.value.getCondition() != "PATH_NOT_FOUND"


def test_a_blocked_refresh_keeps_the_last_layers_and_alerts(spark, small_folder, monkeypatch):
    outcome = "pass"
    monkeypatch.setattr(pipeline_jobs, "run_gate", lambda m, target: spark.createDataFrame(
        [("planted_check", "error", int(outcome == "fail"), outcome)], "check_name string, severity string, failures bigint, status string"))
    lake = work_dir(spark, "lake")
    steps = {r["step"]: r["status"] for r in pipeline_jobs.daily_ledger_refresh(spark, small_folder, lake=lake).collect()}
    assert steps["publish_alerts"] == steps["release_layers"] == "ok"
    layers, alerts = pipeline_jobs.current_layers(spark, lake), spark.read.parquet(f"{lake}/alert_snapshots").count()
    total = spark.read.parquet(f"{layers}/monthly").count()
    outcome = "fail"
    steps = {r["step"]: r["status"] for r in pipeline_jobs.daily_ledger_refresh(spark, small_folder, lake=lake).collect()}
    assert steps["quality_gate"] == "blocked" and steps["release_layers"] == steps["publish_alerts"] == "skipped"
    assert pipeline_jobs.current_layers(spark, lake) == layers and spark.read.parquet(f"{layers}/monthly").count() == total > 0
    assert spark.read.parquet(f"{lake}/alert_snapshots").count() == alerts


def test_the_fact_does_not_shuffle_the_ledger_by_member(spark, small_folder, capsys):
    LedgerModel.from_folder(spark, small_folder).fact.explain()
    assert "hashpartitioning(registry_id" not in capsys.readouterr().out


def test_a_cluster_without_a_shared_folder_is_refused():
    class Unset:
        def get(self, *_):
            return None

    context = SimpleNamespace(getConf=Unset, getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError, match="share"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf=Unset()))
