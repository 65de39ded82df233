"""Reading published files and rule tables: cells arrive unchanged, faulty files change nothing. All contents are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendlens.session import work_dir
from spendlens.sources import bronze, rule_tables, snapshots

CELLS = ["plain", "semi;colon", 'a "quoted" word', "two\nlines", "\n;\"\n", "back\\slash\\", " blanks ", "carriage\r\nreturn", '"', "é ü"]


def csv_file(folder, name, rows, columns, separator=";"):
    lines = [separator.join(columns)] + [separator.join("" if c is None else '"' + c.replace('"', '""') + '"' for c in row) for row in rows]
    path = folder / name
    path.write_bytes(("\ufeff" + "\n".join(lines) + "\n").encode())
    return f"file://{path}"


def test_faulty_rule_files_leave_the_stored_tables(spark, tmp_path):
    target = work_dir(spark, "rules")

    def load(rules, breaks='8,2026-06-01,"text, with comma","é\n""x"""\n8,2026-07-01,"",\n'):
        (tmp_path / "r.csv").write_text("category_id,category_group,allows_credit,reason\n" + rules)
        (tmp_path / "b.csv").write_text("category_id,start_period,description,evidence\n" + breaks)
        return rule_tables.load_rule_tables(spark, {"category_rules": f"file://{tmp_path}/r.csv", "publication_breaks": f"file://{tmp_path}/b.csv"}, target)

    rows = load('1,"Travel",true,"a"\n2,"Meals",false,\n').collect()
    assert sorted(r["category_id"] for r in rows) == [1, 2, 8, 8]
    assert {(r["description"], r["evidence"]) for r in rows if r["category_id"] == 8} == {("text, with comma", 'é\n"x"'), (None, None)}
    for faulty in ('1,"a",true,\n1,"b",true,\n', ',"a",true,\n', '1,"a",maybe,\n', 'one,"a",true,\n'):
        with pytest.raises(rule_tables.FaultyRulesError):
            load(faulty)
    with pytest.raises(rule_tables.FaultyRulesError):
        load('5,"New",true,\n', breaks='8,June,"a",\n')
    assert sorted(r[0] for r in snapshots.read_snapshot(spark, f"{target}/category_rules").select("category_id").collect()) == [1, 2]


def test_a_failed_write_keeps_the_stored_snapshot(spark):
    target = work_dir(spark, "snapshot")
    assert snapshots.replace_snapshot(spark.range(3), target).count() == 3
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("lost")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="lost"):
        snapshots.replace_snapshot(broken, target)
    assert snapshots.read_snapshot(spark, target).count() == 3
    changed = snapshots.replace_snapshot(snapshots.read_snapshot(spark, target).selectExpr("id", "id * 2 AS twice"), target)  # reads what it replaces
    assert sorted(map(tuple, changed.collect())) == [(0, 0), (1, 2), (2, 4)]
