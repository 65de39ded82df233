"""Jobs that must stay light on large ledgers: texts trimmed once, lines and partitions not sorted, marts computed once."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.functions.text import digits_only
from spendlens.operators import quality
from spendlens.operators.cleaning import type_ledger
from spendlens.operators.metrics import member_drilldown as drilldown_of_views
from spendlens.operators.normalize import coerce_with_defaults
from spendlens.plans import ledger_jobs, pipeline_jobs, relational_jobs
from spendlens.session import OPEN_FILES_KEY, unsorted_writes
from spendlens.sources import bronze
from spendlens.sources.bronze import SOURCE_COLUMNS
from spendlens.sources.export import same_rows


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def ledger(spark):
    """One made-up ledger row with padded cells."""
    cells = {"member_id": " 7\u00a0", "registry_id": "+12 ", "net": " 1.50", "issue_date": " 2024-02-30", "term": "x"}
    row = [F.lit(cells.get(c)).cast("string").alias(c) for c in SOURCE_COLUMNS]
    rest = [F.lit("ledger-2024.csv").alias("source_file"), F.lit("k").alias("entry_key"), F.lit(2024).alias("file_year"),
            F.current_timestamp().alias("ingested_at")]
    # a column of a table, not a constant, so that the plan keeps its expressions
    return spark.createDataFrame(spark.range(1).select(*row, *rest).collect(), spark.range(1).select(*row, *rest).schema)


def test_a_text_is_trimmed_once_when_typed(spark, capsys):
    for build in (type_ledger, coerce_with_defaults):
        typed = build(ledger(spark)).select("registry_id", "net", "issue_date", "term")
        assert [str(v) for v in typed.first()][:3] == ["12", "1.50", "None"]
        assert len(re.findall(r"trim\(registry_id", plan(typed, capsys))) == 1


def test_unsorted_writes_restore_the_setting(spark, tmp_path):
    before = spark.conf.get(OPEN_FILES_KEY)
    with unsorted_writes(spark, 2):  # fewer than the folders, so the rest is sorted
        assert spark.conf.get(OPEN_FILES_KEY) == "2"
        spark.range(50).withColumn("k", F.col("id") % 5).write.partitionBy("k").parquet(f"{tmp_path}/t")
    assert spark.conf.get(OPEN_FILES_KEY) == before
    assert spark.read.parquet(f"{tmp_path}/t").groupBy("k").count().where("count = 10").count() == 5


def test_jobs_over_several_views_read_stored_marts(spark, small_folder):
    for job in (ledger_jobs.member_drilldown, ledger_jobs.metric_spend_reconciliation):
        files = job(spark, small_folder).inputFiles()
        assert any("/monthly/" in f for f in files) and any("/concentration/" in f for f in files)


def test_yearly_pulls_and_reloads_keep_every_row(spark, small_folder):
    report = relational_jobs.relational_extract(spark, small_folder, batch_rows=100).collect()
    wide = {r["period_year"]: r["count"] for r in relational_jobs.wide(spark, small_folder).groupBy("period_year").count().collect()}
    assert {r["period_year"]: r["rows"] for r in report} == wide


@pytest.mark.parametrize("job", ["member_metric_view", "party_metric_view", "party_leaderboard", "member_drilldown", "baseline_sensitivity"])
def test_views_read_stored_spending_and_not_the_ledger(spark, small_folder, job):
    files = getattr(ledger_jobs, job)(spark, small_folder).inputFiles()
    assert files and not any("ledger_raw" in f for f in files)


def test_orphans_are_looked_up_from_stored_keys(spark):
    child = spark.createDataFrame([("e1", "a"), ("e2", "b")], "entry_key string, k string")
    found = quality.check_relationship(child, "k", spark.createDataFrame([("a",)], "p string"), "p", "some", links=child.select("k"))
    assert [r["entry_key"] for r in found.collect()] == ["e2"]
    assert any("/missing-keys" in f for f in found.inputFiles())


def test_only_differing_entries_are_compared_in_detail(spark):
    day = dt.date(2024, 5, 1)
    members = spark.createDataFrame(
        [("v1", 1, False, "P", "R", dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1))],
        "version_key string, registry_id int, is_office boolean, party string, region string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    typed = spark.createDataFrame([(k, 1, False, day, day) for k in ("a", "b", "b", "c")],
                                  "entry_key string, registry_id int, is_office boolean, issue_date date, period date")
    schema = "entry_key string, version_key string, is_office boolean, net decimal(14,2)"
    right = [(k, "v1", False, Decimal(1)) for k in ("a", "b", "b", "c")]
    wrong = [*right[:3], ("c", "v0", False, Decimal(1)), ("d", "v1", False, Decimal(1))]
    checked = quality.check_point_in_time(spark.createDataFrame(wrong, schema), typed, members)
    assert sorted(map(tuple, checked.collect())) == [("c", "v0", "v1"), ("d", "v1", None)]
    assert any("/differing-buckets" in f for f in checked.inputFiles())
    assert quality.check_point_in_time(spark.createDataFrame(right, schema), typed, members).isEmpty()
    twice = members.unionByName(members.withColumn("version_key", F.lit("v2")))  # overlapping windows give two versions
    both = [(k, v, False, Decimal(1)) for k, *_ in right for v in ("v1", "v2")]
    assert quality.check_point_in_time(spark.createDataFrame(both, schema), typed, twice).count() == 8

    bronze = spark.createDataFrame([(k, "1.00") for k, *_ in right], "entry_key string, net string")
    assert quality.reconcile_fact(bronze, spark.createDataFrame(right, schema)).isEmpty()
    figures = quality.reconcile_fact(bronze, spark.createDataFrame(wrong, schema)).first()
    assert tuple(figures) == (4, 5, 3, 4, Decimal("4.00"), Decimal("5.00"))


def test_a_first_refresh_lands_each_year_once(spark, small_folder, monkeypatch):
    landed = []
    write = bronze.write_year_partitions
    monkeypatch.setattr(bronze, "write_year_partitions", lambda df, path, years: landed.extend(years) or write(df, path, years))
    pipeline_jobs.daily_ledger_refresh(spark, small_folder)
    assert sorted(landed) == [2023, 2024, 2025, 2026]


def test_drilldown_keeps_spending_of_alerted_members_only(spark, small_folder):
    m = ledger_jobs.model(spark, small_folder)
    m.params = m.params.with_(top_n=2)
    found = ledger_jobs.member_drilldown(spark, small_folder, m.params)
    kept = spark.read.parquet(*[f for f in found.inputFiles() if "/concentration/" in f])
    alerted = {r["member_id"] for r in m.member_view.where("alert").collect()}
    assert {r["member_id"] for r in kept.select("member_id").distinct().collect()} == alerted
    whole = drilldown_of_views(m.member_view, m.category_view, m.pareto_view)
    assert whole.exceptAll(found).isEmpty() and found.exceptAll(whole).isEmpty()


def test_digits_alone_are_not_rewritten(spark, capsys):
    texts = spark.createDataFrame([("12.345/0-9",), ("0042",), ("",), ("-\n",), (None,), ("\u0663a7",)], "t string")
    digits = texts.select(digits_only("t").alias("d"))
    assert [r["d"] for r in digits.collect()] == ["1234509", "0042", None, None, None, "7"]
    assert "CASE WHEN RLIKE(t" in plan(digits, capsys)


def test_landing_keeps_a_file_open_per_year(spark, small_folder, monkeypatch):
    """With fewer open files than years, each task would sort and spill its rows."""
    allowed = []
    counted = bronze.unsorted_writes
    monkeypatch.setattr(bronze, "unsorted_writes", lambda s, *n: allowed.append(s) or counted(s, *n))
    assert ledger_jobs.partition_profile(spark, small_folder).count() == 4 and len(allowed) == 1


@pytest.mark.parametrize("job", ["party_metric_view", "party_leaderboard", "baseline_sensitivity"])
def test_monthly_jobs_store_no_suppliers(spark, small_folder, monkeypatch, job):
    columns = {}
    store = ledger_jobs.stored
    monkeypatch.setattr(ledger_jobs, "stored", lambda df, name: columns.update({name: df.columns}) or store(df, name))
    assert any("/monthly/" in f for f in getattr(ledger_jobs, job)(spark, small_folder).inputFiles())
    assert "net" in columns["monthly-spending"] and "supplier_key" not in columns["monthly-spending"]


def test_each_copy_is_compared_as_a_multiset(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "a int, b string")

    one, two, none = (1, "x"), (2, None), (None, None)
    copies = [table(two, one, one, none), table(one, two, two, none), table(one, one, two), table(one, one, two, none, none)]
    assert same_rows(table(one, one, two, none), *copies) == [True, False, False, False]
    assert same_rows(table(), table(), table(one)) == [True, False]
