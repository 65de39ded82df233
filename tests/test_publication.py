"""What leaves the house: the scan for person ids and the fact's fingerprint. All ids are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendlens.operators.lineage import fact_fingerprint
from spendlens.operators.privacy import person_id_scan
from spendlens.plans.medallion import LedgerModel


def test_person_ids_are_found_and_masked_or_longer_numbers_spared(spark):
    rows = [("to 123.456.789-01 and 98765432100", "***.456.789-**", "k1", 1), ("12345678000199", None, "12345678901", 2), (None, "id 123 456 789 01", "k3", 3)]
    table = spark.createDataFrame(rows, "note string, other string, entry_key string, n int")
    got = {(r["column_name"], r["filled"], r["exposed"]) for r in person_id_scan(table, "t").collect()}
    assert got == {("note", 2, 1), ("other", 2, 1)}
    assert person_id_scan(table.select("n", "entry_key"), "t") is None


def test_one_changed_row_changes_its_bucket_and_the_whole(spark, small_folder):
    fact = LedgerModel.from_folder(spark, small_folder).fact.checkpoint()
    before = {r["bucket"]: (r["rows"], r["digest"]) for r in fact_fingerprint(fact).collect()}
    assert before["all"] == (fact.count(), sum(d for b, (_, d) in before.items() if b != "all"))
    key = fact.agg(F.min("entry_key")).first()[0]
    changed = fact.withColumn("net", F.when(F.col("entry_key") == key, F.lit(1).cast("decimal(14,2)")).otherwise(F.col("net"))).withColumn("ingested_at", F.current_timestamp())
    after = {r["bucket"]: (r["rows"], r["digest"]) for r in fact_fingerprint(changed).collect()}
    assert {b for b in before if before[b] != after[b]} == {"all", key[:2]}
