"""Hand-worked cases for the core operators, on small rows built here (all names and ids are invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spendlens.functions.privacy import mask_tax_id, redact_person_ids
from spendlens.operators import deviation, dimensions, ownership, quality
from spendlens.operators.fact import point_in_time_join, reference_time
from spendlens.operators.metrics import period_completeness, supplier_pareto


def events_df(spark, rows):
    schema = ("registry_id int, member_name string, party string, region string, term int, "
              "event_time timestamp_ntz, event_order int")
    return spark.createDataFrame(rows, schema)


def test_versions_split_on_party_change_and_open_first_window(spark):
    t = dt.datetime
    ev = events_df(spark, [
        (1, "A", "X", "R", 57, t(2023, 2, 1, 10), 0),
        (1, "A", "X", "R", 57, t(2023, 6, 1, 9), 1),
        (1, "A", "Y", "R", 57, t(2024, 2, 7, 0), 2),
        (1, "A", "X", "R", 57, t(2024, 9, 10, 15, 30), 3),
    ])
    w = dimensions.scd2_windows(dimensions.collapse_versions(ev)).orderBy("version").collect()
    assert [r["version"] for r in w] == [1, 2, 3]
    assert w[0]["valid_from"] == t(1900, 1, 1)
    assert w[1]["valid_from"] == t(2024, 2, 7) and w[2]["valid_from"] == t(2024, 9, 10, 15, 30)
    assert w[2]["valid_to"] == t(9999, 12, 31)
    assert all(r["version_count"] == 3 for r in w)


def test_point_in_time_picks_version_at_midnight_of_issue_date(spark):
    t = dt.datetime
    members = spark.createDataFrame([
        ("v1", 10, 1, "X", "R", t(1900, 1, 1), t(2024, 2, 7), False),
        ("v2", 10, 1, "Y", "R", t(2024, 2, 7), t(2024, 9, 10, 15, 30), False),
        ("v3", 10, 1, "X", "R", t(2024, 9, 10, 15, 30), t(9999, 12, 31), False),
    ], "version_key string, member_id int, registry_id int, party string, region string, "
       "valid_from timestamp_ntz, valid_to timestamp_ntz, is_office boolean")
    d = dt.date
    ledger = spark.createDataFrame([
        ("e1", 1, 10, False, d(2022, 12, 20), d(2023, 1, 1)),
        ("e2", 1, 10, False, d(2024, 2, 6), d(2024, 2, 1)),
        ("e3", 1, 10, False, d(2024, 2, 7), d(2024, 2, 1)),
        ("e4", 1, 10, False, d(2024, 9, 10), d(2024, 9, 1)),
        ("e5", 1, 10, False, None, d(2024, 10, 1)),
    ], "entry_key string, registry_id int, member_id int, is_office boolean, issue_date date, period date")
    ledger = ledger.withColumn("_t", reference_time(F.col("issue_date"), F.col("period")))
    got = {r["entry_key"]: r["version_key"] for r in point_in_time_join(ledger, members).collect()}
    assert got == {"e1": "v1", "e2": "v1", "e3": "v2", "e4": "v2", "e5": "v3"}


def _fact(spark, rows):
    schema = ("member_id int, version_key string, period date, net decimal(14,2), region_at_time string, "
              "party_at_time string, term int, is_office boolean, is_closed boolean, is_comparable boolean, "
              "supplier_key string, category_id int, ingested_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_peer_median_mad_and_z_score(spark):
    p = dt.date(2024, 1, 1)
    rows = [(i, f"v{i}", p, Decimal(v), "R", "X", 57, False, True, True, "s", 1, None)
            for i, v in enumerate([100, 200, 300, 1000], start=1)]
    out = {r["member_id"]: r for r in deviation.member_monthly_deviation(_fact(spark, rows)).collect()}
    assert out[4]["peer_median"] == Decimal("250.0000")
    assert out[4]["peer_mad"] == Decimal("100.0000")
    assert out[4]["deviation"] == Decimal("750.0000")
    assert out[4]["z_score"] == 5.058681


def test_zero_mad_gives_null_z_and_allocation_splits_by_spend(spark):
    p = dt.date(2024, 1, 1)
    rows = [(1, "a", p, Decimal(100), "R", "X", 57, False, True, True, "s", 1, None),
            (2, "b", p, Decimal(100), "R", "X", 57, False, True, True, "s", 1, None),
            (3, "c", p, Decimal(400), "R", "X", 57, False, True, True, "s", 1, None)]
    out = deviation.member_monthly_deviation(_fact(spark, rows)).collect()
    assert all(r["z_score"] is None for r in out)
    rows = [(1, "v1", p, Decimal(600), "R", "X", 57, False, True, True, "s", 1, None),
            (1, "v2", p, Decimal(400), "R", "Y", 57, False, True, True, "s", 1, None),
            (2, "w", p, Decimal(100), "R", "X", 57, False, True, True, "s", 1, None),
            (3, "z", p, Decimal(200), "R", "X", 57, False, True, True, "s", 1, None),
            (4, "q", p, Decimal(300), "R", "X", 57, False, True, True, "s", 1, None)]
    out = {(r["member_id"], r["version_key"]): r for r in deviation.member_monthly_deviation(_fact(spark, rows)).collect()}
    assert out[(1, "v1")]["deviation"] == Decimal("750.0000")
    assert out[(1, "v1")]["allocated_deviation"] == Decimal("450.0000")
    assert out[(1, "v2")]["allocated_deviation"] == Decimal("300.0000")


def test_zero_filled_median_counts_members_without_spend(spark):
    values = spark.createDataFrame([("R", 1, Decimal("90.00"), 3)],
                                   "g string, c int, v decimal(38,2), n bigint")
    got = deviation.zero_filled_median(values, ["g", "c"], "n", "v").first()["_median_cents"]
    assert got == 0.0
    values = spark.createDataFrame([("R", 1, Decimal("-50.00"), 4), ("R", 1, Decimal("30.00"), 4),
                                    ("R", 1, Decimal("70.00"), 4)], "g string, c int, v decimal(38,2), n bigint")
    # full list -50, 0, 30, 70 -> median 15.00
    assert deviation.zero_filled_median(values, ["g", "c"], "n", "v").first()["_median_cents"] == 1500.0


def test_pareto_cumulative_share_and_hhi(spark):
    conc = spark.createDataFrame([(1, "a", Decimal(50), 1, Decimal(100)), (1, "b", Decimal(30), 1, Decimal(100)),
                                  (1, "c", Decimal(20), 1, Decimal(100))],
                                 "member_id int, supplier_key string, spend decimal(38,2), entries bigint, "
                                 "member_spend decimal(38,2)")
    got = [round(r["cumulative_share"], 6) for r in supplier_pareto(conc).orderBy("position").collect()]
    assert got == [0.5, 0.8, 1.0]
    p = dt.date(2024, 1, 1)
    rows = [(1, "v", p, Decimal(v), "R", "X", 57, False, True, True, s, 1, None)
            for s, v in [("a", 50), ("b", 30), ("c", 20)]]
    hhi = deviation.supplier_hhi(_fact(spark, rows)).first()["supplier_hhi"]
    assert abs(hhi - 0.38) < 1e-12


def test_series_jump_flags_only_the_drop(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    rows = [(1, "v", p, Decimal(v), "R", "X", 57, False, True, True, "s", 1, None)
            for p, v in zip(months, [100, 100, 100, 59, 100])]
    breaks = spark.createDataFrame([], "category_id bigint, start_period date")
    got = quality.series_jumps(_fact(spark, rows), breaks).collect()
    assert [(r["period"], r["metric"]) for r in got] == [(months[3], "spend")]
    rows[3] = (1, "v", months[3], Decimal(60), "R", "X", 57, False, True, True, "s", 1, None)
    assert quality.series_jumps(_fact(spark, rows), breaks).count() == 0


def test_activity_gap_needs_three_empty_months(spark):
    rows = [(1, "v", dt.date(2024, 1, 1), Decimal(1), "R", "X", 57, False, True, True, "s", 1, None),
            (1, "v", dt.date(2024, 5, 1), Decimal(1), "R", "X", 57, False, True, True, "s", 1, None),
            (2, "w", dt.date(2024, 1, 1), Decimal(1), "R", "X", 57, False, True, True, "s", 1, None),
            (2, "w", dt.date(2024, 4, 1), Decimal(1), "R", "X", 57, False, True, True, "s", 1, None)]
    got = quality.activity_gaps(_fact(spark, rows)).collect()
    assert [(r["member_id"], r["empty_months"]) for r in got] == [(1, 3)]


def _edges(spark, rows):
    return spark.createDataFrame(rows, "company_id string, partner_type string, partner_id string, "
                                       "partner_name string, role string, stake_pct double")


def test_ownership_cycle_stops_and_depth_is_capped(spark):
    companies = spark.createDataFrame([("X", "X CO"), ("Y", "Y CO")], "company_id string, legal_name string")
    edges = _edges(spark, [("X", "company", "Y", "Y CO", "r", None), ("Y", "company", "X", "X CO", "r", None),
                           ("Y", "person", "P", "PERSON P", "r", 10.0)])
    chains = ownership.resolve_ownership(companies, edges).collect()
    assert len(chains) == 6
    p_depth = {(r["company_id"]): r["depth"] for r in chains if r["partner_id"] == "P"}
    assert p_depth == {"X": 2, "Y": 1}
    ids = [f"C{i}" for i in range(1, 7)]
    companies = spark.createDataFrame([(c, c) for c in ids], "company_id string, legal_name string")
    edges = _edges(spark, [(ids[i], "company", ids[i + 1], ids[i + 1], "r", None) for i in range(5)]
                   + [("C6", "person", "P", "P", "r", None)])
    chains = ownership.resolve_ownership(companies, edges)
    owners = {r["company_id"]: r["depth"] for r in chains.where("is_ultimate_owner").collect()}
    assert owners.get("C2") == 5 and "C1" not in owners


def test_spend_by_owner_counts_each_entry_once_per_owner(spark):
    chains = spark.createDataFrame([
        ("11111111000100", "P", "p1", True), ("11111111000200", "P", "p1", True)],
        "company_id string, partner_name string, partner_id string, is_ultimate_owner boolean")
    entries = spark.createDataFrame([("11111111000100", Decimal("100.00")), ("99999999999", Decimal("5.00"))],
                                    "supplier_tax_id string, net decimal(14,2)")
    r = ownership.spend_by_owner(entries, chains).collect()
    assert [(x["entries"], x["total_net"]) for x in r] == [(1, Decimal("100.00"))]


def test_paths_are_numbered_without_gaps_in_order(spark):
    rows = [(c, c, d, f"{c} -> {d}", "P", "r", None) for c in "DBCA" for d in (2, 1)]
    chains = spark.createDataFrame(rows + rows[:1], "company_id string, legal_name string, depth int, path string, "
                                                    "partner_name string, role string, stake_pct double")
    got = ownership.ownership_paths(chains).orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(1, 10))
    assert [r["path"] for r in got] == sorted(r[3] for r in rows + rows[:1])


def test_orphans_are_found_whatever_their_number(spark):
    child = spark.createDataFrame([("e1", "a"), ("e2", "b"), ("e3", "b"), ("e4", None)], "entry_key string, k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "p string")
    got = quality.check_relationship(child, "k", parent, "p", "some").collect()
    assert sorted(map(tuple, got)) == [("some", "error", "e2", "b"), ("some", "error", "e3", "b")]


def test_suppliers_take_the_most_frequent_spelling(spark):
    d = dt.date
    ledger = spark.createDataFrame([
        ("12345678000190", "Beta", d(2024, 3, 1)), ("12345678000190", "Acme", d(2024, 1, 1)), ("12345678000190", "Acme", None),
        (None, "Taxi", d(2024, 2, 1)), (None, "TAXI", d(2024, 2, 1)), (None, None, d(2024, 2, 1))],
        "supplier_tax_id string, supplier_name string, period date")
    got = {r["supplier_name"]: r for r in dimensions.supplier_dimension(ledger).collect()}
    assert set(got) == {"Acme", "TAXI"}
    acme, taxi = got["Acme"], got["TAXI"]
    assert (acme["spellings"], acme["id_type"], acme["root"], acme["entries"]) == (2, "company", "12345678", 3)
    assert (acme["first_period"], acme["last_period"]) == (d(2024, 1, 1), d(2024, 3, 1))
    assert (taxi["spellings"], taxi["id_type"], taxi["root"], taxi["entries"]) == (2, "none", None, 2)


def test_completeness_compares_with_the_median_closed_period(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 5)]
    ledger = spark.createDataFrame(
        [(57, months[0], 1, Decimal(100)), (57, months[1], 1, Decimal(150)), (57, months[1], None, Decimal(50)),
         (57, months[2], 2, Decimal(75)), (57, months[3], 3, None), (57, None, 3, Decimal(9)), (56, months[0], 3, Decimal(9))],
        "term int, period date, member_id int, net decimal(14,2)")
    calendar = spark.createDataFrame([(months[0], True, True), (months[1], True, False), (months[2], False, False)],
                                     "period date, is_closed boolean, is_comparable boolean")
    got = period_completeness(ledger, calendar).orderBy("period").collect()
    assert [r["completeness"] for r in got] == [100 / 150, 200 / 150, 0.5, 0.0]
    assert [(r["entries"], r["members"], r["is_closed"]) for r in got] == [(1, 1, True), (2, 1, True), (1, 1, False), (1, 1, False)]
    assert {r["typical_spend"] for r in got} == {150.0}


def test_masking_and_redaction(spark):
    # made-up identifiers for the test
    df = spark.createDataFrame([("12345678901",), ("10.000.175/0001-52",), ("ABC",), ("  ",), ("1234567890123",)],
                               "v string")
    got = [r[0] for r in df.select(mask_tax_id("v")).collect()]
    assert got == ["***.456.789-**", "10.000.175/0001-52", "[documento restrito]", None, "[documento restrito]"]
    names = spark.createDataFrame([("PESSOA TESTE 123.456.789-01",), ("EMPRESA 12345678000190",),
                                   ("MEI 12345678901 LTDA",)], "n string")
    got = [r[0] for r in names.select(redact_person_ids("n")).collect()]
    assert got == ["PESSOA TESTE ***", "EMPRESA 12345678000190", "MEI *** LTDA"]
