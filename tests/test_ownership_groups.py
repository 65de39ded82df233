"""Economic groups, competing suppliers and attributed spend on small made-up companies, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from spendlens.operators import control, ownership

EDGE = "company_id string, partner_type string, partner_id string, partner_name string, role string, stake_pct double"


def edges(spark, *rows):
    return spark.createDataFrame([(c, t, p, f"name of {p}", "partner", s) for c, t, p, s in rows], EDGE)


def companies(spark, *ids):
    return spark.createDataFrame([(c, f"firm {c}") for c in ids], "company_id string, legal_name string")


def groups(spark, ids, *rows):
    found = control.controlling_groups(companies(spark, *ids), edges(spark, *rows)).collect()
    return {r["company_id"]: (r["head_type"], r["head_id"], r["head_name"], r["chain_companies"], r["group_size"]) for r in found}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    ids = [f"{i:02}" for i in range(40)]
    rounds, double = [], control._double
    monkeypatch.setattr(control, "_double", lambda p: rounds.append(1) or double(p))
    got = groups(spark, ids, *[(a, "company", b, 60.0) for a, b in zip(ids, ids[1:])], ("39", "person", "P", 51.0))
    assert got["00"] == ("person", "P", "name of P", 40, 40) and got["39"][3] == 1
    assert len(rounds) <= 7


def test_cycles_ties_and_minorities(spark):
    got = groups(
        spark, ["a", "b", "c", "d", "e", "f", "g", "h"],
        ("a", "company", "b", 90.0), ("b", "company", "c", 90.0), ("c", "company", "d", 90.0), ("d", "company", "b", 90.0),  # a leads into b-c-d
        ("e", "company", "e", 100.0),  # owns itself
        ("f", "person", "Q", 60.0), ("f", "person", "P", 60.0), ("f", "person", "P", 60.0),
        ("g", "person", "P", 50.0), ("g", "person", "Q", float("nan")), ("g", "person", "R", None),
        ("h", "company", "z", 70.0))
    assert got["a"] == ("company", "b", "firm b", 4, 4) and got["c"] == ("company", "b", "firm b", 3, 4)
    assert got["e"] == ("company", "e", "firm e", 1, 1)
    assert got["f"] == ("person", "P", "name of P", 1, 1)
    assert got["g"] == ("company", "g", "firm g", 1, 1)
    assert got["h"] == ("company", "z", None, 2, 1)


def test_merged_suppliers_raise_concentration(spark):
    rows = [(1, "k1", "A", 60), (1, "k2", "B", 20), (1, "k3", None, 20), (None, None, None, 5), (2, "k1", "A", 10), (2, "k3", None, -10)]
    fact = spark.createDataFrame([(m, k, c, Decimal(n), 57, False, True) for m, k, c, n in rows],
                                 "member_id int, supplier_key string, supplier_tax_id string, net decimal(14,2), term int, is_office boolean, is_comparable boolean")
    heads = spark.createDataFrame([("A", "person", "P", "p"), ("B", "person", "P", "p")], "company_id string, head_type string, head_id string, head_name string")
    got = {r["member_id"]: r for r in control.member_group_concentration(fact, heads).collect()}
    assert (got[1]["suppliers"], got[1]["groups"], got[1]["top_group_net"], got[1]["top_group_suppliers"]) == (3, 2, 80, 2)
    assert got[1]["supplier_hhi"] == pytest.approx(0.44) and got[1]["group_hhi"] == pytest.approx(0.68)
    assert (got[None]["suppliers"], got[None]["groups"], got[None]["group_hhi"]) == (1, 1, 1.0)
    assert got[2]["total_net"] == 0 and got[2]["supplier_hhi"] is None and got[2]["group_hhi"] is None


def ledger(spark, *rows):
    return spark.createDataFrame([(c, m, t, Decimal(n)) for c, m, t, n in rows], "category_id int, member_id int, supplier_tax_id string, net decimal(14,2)")


A1, A2, B1, C1 = "11111111000101", "11111111000202", "22222222000101", "33333333000101"


def test_branches_do_not_compete_and_shared_owners_each_count(spark):
    links = edges(spark, (A1, "person", "P", 40.0), (A2, "person", "P", 40.0), (B1, "person", "P", 50.0), (B1, "person", "Q", 50.0), (C1, "company", B1, 100.0))
    chains = ownership.resolve_ownership(companies(spark, A1, A2, B1, C1), links)
    spend = ledger(spark, (1, 7, A1, 10), (1, 8, A2, 10), (2, 7, A1, 10), (2, 7, B1, 30), (2, None, C1, 20), (2, 9, None, 40), (3, 7, B1, 5), (None, 7, B1, 5))
    got = {(r["owner_id"], r["category_id"]): r for r in ownership.competing_suppliers(spend, chains).collect()}
    assert set(got) == {("P", 2), ("Q", 2)}
    p, q = got["P", 2], got["Q", 2]
    assert (p["suppliers"], p["members"], p["entries"], p["total_net"], p["category_net"], p["share"]) == (3, 1, 3, 60, 100, 0.6)
    assert (q["suppliers"], q["total_net"]) == (2, 50)


def test_spend_is_attributed_by_effective_stake(spark):
    links = edges(spark, (A1, "person", "P", 50.0), (B1, "company", A1, 80.0), (B1, "person", "P", 10.0), (C1, "person", "P", 20.0), (C1, "person", "Q", None))
    spend = ledger(spark, (1, 7, A1, 100), (1, 7, B1, 10), (1, 7, C1, 1000))
    [row] = ownership.attributed_spend(spend, companies(spark, A1, B1, C1), links, "secret").collect()
    # half of A1; 0.8 * 0.5 + 0.1 of B1; the fifth of C1 is too little to count
    assert (row["companies"], row["entries"], row["total_net"]) == (2, 2, 110) and row["attributed_net"] == pytest.approx(55.0)
    assert len(row["owner_ref"]) == 32 and "P" not in row["owner_ref"]
