"""Top-k search, benchmark passages and near-duplicates against plain versions, over small rows made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from corpus_pipeline import one_of_each_group
from spendlens.llm import top_k
from spendlens.llm.components import connected_components
from spendlens.llm.decontaminate import find_passages, hit_words
from spendlens.llm.near_duplicates import link_fingerprints, near_duplicate_groups
from spendlens.llm.top_k import top_inner_products
from tests.llm import plain

VECTORS = "id long, vector array<long>, score string"
DOCS = "doc_id long, text string, found string, key string"


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-9, 9, 6).tolist() for i in range(300)}
    vectors |= {i: [5, 5, 5, 5, 5, 5] for i in range(300, 340)}  # one very common vector: ties go to smaller ids
    vectors |= {400: [0] * 6, 401: [70, -3], 402: []}
    rows = [(i, v, "x") for i, v in vectors.items()] + [(500, None, "x"), (501, [1, None], "x"), (None, [1, 1], "x"), (3, vectors[3], "x")]
    frame = spark.createDataFrame(rows, VECTORS)
    padded = {i: v + [0] * (6 - len(v)) for i, v in vectors.items()}
    wanted = {(q, r + 1, v, s) for q, best in plain.top_k(padded, [i for i in vectors if i % 20 == 0], 7).items() for r, (v, s) in enumerate(best)}
    found = top_inner_products(frame, frame.where("id % 20 = 0"), 7).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


@pytest.mark.parametrize("longest", [3, 40])
def test_top_k_over_many_blocks_and_stripes(spark, monkeypatch, longest):
    for name, size in {"LONGEST": longest, "QUERIES_PER_BLOCK": 7, "VECTORS_PER_STRIPE": 150, "NEED_BANDS": 4}.items():
        monkeypatch.setattr(top_k, name, size)
    draw = np.random.default_rng(4)
    vectors = {i: (draw.integers(-99, 99, 5) // (1 + i % 9) ** 2).tolist() for i in range(400)}
    vectors |= {i: [60, -60, 60, 0, 0] for i in range(400, 460)}
    queries = [i for i in vectors if i % 10 == 0]
    frame = spark.createDataFrame([(i, v, "") for i, v in vectors.items()], VECTORS)
    wanted = {(q, r + 1, v, s) for q, best in plain.top_k(vectors, queries, 6).items() for r, (v, s) in enumerate(best)}
    found = top_inner_products(frame, frame.where("id % 10 = 0"), 6).collect()
    assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_top_k_of_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1, 2], ""), (1, [3, 4], "")], VECTORS)
    assert {tuple(r) for r in top_inner_products(two, two, 5).collect()} == {(0, 1, 1, 11), (1, 1, 0, 11)}
    assert top_inner_products(two.where("false"), two.where("false"), 5).count() == 0


ITEMS = [("a", "The quick brown fox jumps over the lazy dog, twice a day at least."), ("b", "Short one"), ("c", ""), ("d", None),
         (None, "nameless words here"), ("e", "x"), ("a", "The quick brown fox jumps over the lazy dog, twice a day at least."), ("é", "été à la mer")]
TEXTS = [
    "He said: the QUICK brown fox jumps over the lazy dog twice a day -- at least! And more.",
    "the quick brown fox jumps over the lazy cat", "short one short one", "shorter one", "x", "xx x-x", "Nameless words here, nameless words here",
    "ÉTÉ à la mer; été à la mer", "", None, "...", "a " * 5000 + "short one" + " b" * 5000]


def test_passages_equal_brute_force_in_one_or_more_blocks(spark):
    docs = spark.createDataFrame([(i, t, "kept?", "k") for i, t in enumerate(TEXTS)], DOCS)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    wanted = {}
    for i, text in enumerate(TEXTS):
        n, hit, ids = plain.passages(text, ITEMS, 10)
        wanted[i] = (n, len(hit), ids)
    for block_bytes in (1 << 20, 60):
        rows = find_passages(docs, items, block_bytes=block_bytes).select("doc_id", "found.n_words", hit_words().alias("n_hit"), "found.item_ids").collect()
        assert {r[0]: (r[1], r[2], r[3]) for r in rows} == wanted
    assert wanted[0][1] == 14 and wanted[1][1] == 0


def test_passages_without_items(spark):
    docs = spark.createDataFrame([(1, "some text", "", "")], DOCS)
    row = find_passages(docs, spark.createDataFrame([], "item_id string, text string")).first()
    assert row["found"]["n_words"] == 2 and row["found"]["spans"] == []


def test_near_duplicate_groups_equal_brute_force(spark):
    draw = random.Random(5)
    base = " ".join(draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(900))
    texts = [base, base, base.upper(), base + " end", "start " + base, " ".join(reversed(base.split())), None, "", "  \n", "one", "One", "one two", "ü ö ä é"]
    texts += [" ".join(draw.choice(["north", "south", "east", "west", "up"]) for _ in range(60)) for _ in range(40)]
    docs = spark.createDataFrame([(i + 10, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    found = near_duplicate_groups(docs).collect()
    prints = {i + 10: plain.simhash(t, 3) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["print"] & (1 << 64) - 1 for r in found} == prints
    assert {r["doc_id"]: r["component"] for r in found} == plain.groups(prints, 3)
    assert len({r["component"] for r in found if r["doc_id"] in (10, 11, 12, 13, 14)}) == 1
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_one_document_of_each_group_stays_when_ids_are_null_or_repeat(spark):
    north, south, west = (" ".join(f"{side}{n}" for n in range(80)) for side in ("north", "south", "west"))
    rows = [(None, north), (None, south), (None, south), (5, west), (5, "entirely other words"), (7, west), (None, west), (8, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(None, north), (None, south), (5, west), (5, "entirely other words"), (8, None)], key=str)


def test_links_connect_all_close_fingerprints_of_a_dense_group(spark):
    draw = np.random.default_rng(1)
    centres = draw.integers(0, 1 << 63, 8, dtype=np.uint64)
    prints = np.concatenate([np.bitwise_xor.reduce([c ^ (np.uint64(1) << draw.integers(0, 64, 150, dtype=np.uint64)) for _ in range(1)]) for c in centres])
    values = {k: int(p) for k, p in enumerate(prints)}
    frame = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in values.values()], "print long")
    links = link_fingerprints(frame, 3)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    wanted = plain.groups(values, 3)
    signed = {k: p - (1 << 64) if p >> 63 else p for k, p in values.items()}
    pairs = {(roots.get(signed[k], signed[k]), wanted[k]) for k in values}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_components_of_a_chain_and_a_loop(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {k: 10 for k in range(10, 41)} | {50: 50, 51: 50, 52: 50}
