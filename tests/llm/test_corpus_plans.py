"""Source mixing, the filter audit and the prefix trie against plain versions, over small rows made up here."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm.filter_audit import audit_orders, count_failures, mark_failures, text_failures
from spendlens.llm.mixing import cycled_weights, mix_sources, mixed_texts
from spendlens.llm.prefix_trie import find_close, prefix_trie
from tests.llm import plain

DOCS = "doc_id long, text string, source string, size string, target string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "other", "other") for i, t, s in rows], DOCS)


def test_a_mix_takes_each_source_to_its_target(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice([None, "", " \n", "one", "a b  c\td", "x " * draw.randrange(40)]), draw.choice(["big"] * 6 + ["a", "é", None, ""])) for i in range(400)]
    rows += rows[:7] + [(None, "no id", "a"), (900, "tiny", "rare"), (901, None, "empty")]
    frame = documents(spark, rows)
    weights = {r["source"]: r["weight"] for r in cycled_weights(frame, "source", (3, 1, 2)).collect()}
    names = ["", "a", "big", "empty", "rare", "é", None]
    assert weights == {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    sizes = {s: sum(len(plain.words(t, plain.NOT_BLANK)) for _, t, x in rows if x == s) for s in names}
    targets = plain.source_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)

    def mix(**options):
        named = mix_sources(frame, cycled_weights(frame, "source", (3, 1, 2)), share=1.5, keep=["doc_id", "text", "source"], **options)
        return named.checkpoint()

    taken = mix()
    assert taken.count() == len(rows) and taken.where("taken > 2 * size OR taken < 0").isEmpty()
    for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.min("target").alias("low"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect():
        assert r["low"] == r["target"] == pytest.approx(targets[r["source"]]) and r["size"] == sizes[r["source"]]
        assert abs(r["taken"] - r["target"]) <= 0.5
    again = mix(rows_per_range=20)  # many ranges give the same mix
    assert taken.exceptAll(again).isEmpty() and again.exceptAll(taken).isEmpty()
    words = {s: sum(len(plain.words(r["text"], plain.NOT_BLANK)) for r in mixed_texts(taken).collect() if r["source"] == s) for s in names}
    assert words == {s: round(targets[s]) for s in names}


def test_sources_without_weight_or_words(spark):
    frame = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    only_x = spark.createDataFrame([("x", 1.0), ("y", 0.0)], "source string, weight double")
    assert {r["doc_id"]: r["taken"] for r in mix_sources(frame, only_x).collect()} == {1: 3, 2: 0}
    assert mix_sources(frame.where("false"), only_x).count() == 0
    assert mix_sources(documents(spark, [(1, None, None)]), only_x).first()["taken"] == 0


def test_filter_audit_equals_running_every_order(spark):
    draw = random.Random(4)
    texts = [None, "", "Word", "SHOUT " * 3, "a#b", " ".join(f"w{i}" for i in range(120)), "same " * 200, " ".join(f"w{i}" for i in range(99)), "é" * 9 + "A"]
    rows = [(draw.choice([i, i, None]), draw.choice(texts), draw.choice(["en", "fr"]), draw.random() < 0.4) for i in range(300)]
    rows += [rows[0]] * 3
    frame = spark.createDataFrame(rows, "doc_id long, text string, part string, good boolean")
    marked = mark_failures(frame, text_failures(F.col("text")), ["doc_id", "part", "good"])
    found = audit_orders(count_failures(marked, 4, ["part"], ["good"]), "ABCDE", ["part"], ["good"]).collect()
    smallest = {}
    for i, text, *_ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))

    def failed(i, text):
        text = text or ""
        own, repeat = text.split(), i is not None and i > smallest[text]
        checks = (len(own) < 100, 100 * len(set(own)) < 80 * len(own), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), bool(set(text) & set("#$%&*|")), repeat)
        return {name for name, fails in zip("ABCDE", checks) if fails}

    wanted = {}
    for part in ("en", "fr"):
        own = [(failed(i, t), good) for i, t, p, good in rows if p == part]
        steps = {order: plain.filter_steps(own, "ABCDE", order) for order in permutations("ABCDE")}
        totals = {name: sum(s[order.index(name)][1] for order, s in steps.items()) for name in "ABCDE"}
        wanted |= {(part, "".join(order), k + 1): (*step, totals[order[k]]) for order, s in steps.items() for k, step in enumerate(s)}
    assert {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["lost_good"], r["shapley"]) for r in found} == wanted
    assert len(found) == len(wanted) == 1200
    assert audit_orders(count_failures(marked.where("false"), 4, ["part"], ["good"]), "ABCDE", ["part"], ["good"]).count() == 0
    with pytest.raises(ValueError):
        audit_orders(count_failures(marked, 7, ["part"], ["good"]), "ABCDEFGH", ["part"], ["good"])


def test_parentheses_close_where_a_stack_says():
    draw = random.Random(1)
    for n in (1, 2, 3, 50, 700):
        signs, open_, left = [], 0, n
        while left or open_:
            up = left and (not open_ or draw.random() < 0.5)
            signs.append(1 if up else -1)
            open_ += signs[-1]
            left -= bool(up)
        stack, wanted = [], {}
        for at, sign in enumerate(signs):
            if sign > 0:
                stack.append(at)
            else:
                wanted[stack.pop()] = at
        opens = np.flatnonzero(np.array(signs) > 0)
        assert find_close(np.cumsum(signs), opens).tolist() == [wanted[o] for o in opens.tolist()]


def turn_rows(spark, rows):
    return spark.createDataFrame([(c, t, r, x, "other") for c, t, r, x in rows], "conv_id long, turn int, role string, text string, saved string")


@pytest.mark.parametrize("n, turns_per_shard", [(60, 10), (250, 7), (40, 1), (1, 5), (150, 10_000)])
def test_the_trie_equals_a_plain_one_however_it_is_sharded(spark, n, turns_per_shard):
    draw = random.Random(n)
    conversations = {draw.randrange(10**6): [(draw.choice("ua"), draw.choice(["", "yy", "é"])) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))] for _ in range(n)}
    copied = next(iter(conversations.values()))
    conversations |= {-i: copied for i in range(1, 30)}  # a group of copies
    rows = [(c, None, None, None) for c in conversations] + [(c, i or None, r, x or None) for c, turns in conversations.items() for i, (r, x) in enumerate(turns)]
    found = prefix_trie(turn_rows(spark, rows), turns_per_shard).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found if r["parent_conv_id"] is not None or r["depth"] == 0) == plain.trie(conversations)


def test_a_trie_of_nothing_and_of_null_ids(spark):
    assert prefix_trie(turn_rows(spark, [])).count() == 0
    assert prefix_trie(turn_rows(spark, [(None, 1, "user", "made up")])).count() == 0
    [root] = prefix_trie(turn_rows(spark, [(5, None, None, None)])).collect()
    assert (root["conv_id"], root["n_convs"], root["n_leaves"]) == (5, 1, 1)
