"""Toxicity, language and likelihood models: held-out accuracy and exact sums, over small rows made up here."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from spendlens.llm.language import codewords, fit_languages, predict_language
from spendlens.llm.lattice import Lattice, score_texts
from spendlens.llm.toxicity import fit_ordinal, fit_severity, predict_severity
from tests.llm import plain

NEUTRAL = "river table window garden paper morning station letter market winter bridge music".split()
INSULTS = "grumblefool snotwit dunderhead clodbrain".split()  # invented insults


def documents(n, seed=0):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = [draw.choice(NEUTRAL) for _ in range(draw.randint(5, 60))]
        toxic = i % 4 == 0
        for _ in range(draw.randint(1, 6) if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic), "x"))
    return rows


def test_toxicity_on_held_out_rows(spark):
    frame = spark.createDataFrame(documents(600), "doc_id long, text string, toxic int, severity string")
    odd = spark.createDataFrame([(None, None), (5000, 1), (3, None), (1, 0), (1, 0)], "doc_id long, toxic int")
    model = fit_severity(frame, frame.where("doc_id < 300").select("doc_id", "toxic").union(odd))
    found = frame.where("doc_id >= 300").select("toxic", predict_severity(model, frame).alias("p")).collect()
    assert all((r["p"]["toxic"] >= 0.5) == (r["toxic"] == 1) for r in found)
    grades = spark.createDataFrame([(t,) for t in (None, "", "river snotwit", "river " + " ".join(INSULTS), "river " * 50_000)], "text string")
    p = [r["p"] for r in grades.select(predict_severity(model, grades).alias("p")).collect()]
    assert p[0] == p[1] and p[0]["toxic"] < 0.5 and p[4]["toxic"] < 0.5
    assert 0.5 < p[2]["severity"] < p[3]["severity"] <= 3


def test_nothing_is_toxic_without_toxic_labels(spark):
    frame = spark.createDataFrame(documents(20), "doc_id long, text string, toxic int, severity string")
    model = fit_severity(frame, frame.select("doc_id", "toxic").where("false"))
    assert max(r["p"]["severity"] for r in frame.select(predict_severity(model, frame).alias("p")).collect()) < 1e-6


def test_ordinal_thresholds_are_ordered_and_weights_shared():
    draw = np.random.default_rng(0)
    x = draw.integers(0, 5, 500)
    weights, cuts = fit_ordinal([{0: float(v)} for v in x], np.digitize(x, [1, 3, 4]), 1)
    assert weights[0] > 0 and (np.diff(cuts) > 0).all()
    chance = 1 / (1 + np.exp(cuts - x[:, None] * weights))
    assert np.abs(chance.sum(axis=1) - np.digitize(x, [1, 3, 4])).max() < 0.5


SENTENCES = {
    "en": "the house is near the old river and they were walking home with the children while it was raining",
    "de": "das haus steht nahe am alten fluss und sie gingen mit den kindern nach hause während es regnete",
    "fr": "la maison est près de la vieille rivière et ils rentraient avec les enfants pendant qu'il pleuvait",
    "es": "la casa está cerca del viejo río y caminaban a casa con los niños mientras estaba lloviendo"}


def test_languages_on_held_out_rows(spark):
    draw = random.Random(2)
    rows = [(" ".join(draw.choices(s.split(), k=12)), lang, "x") for lang, s in SENTENCES.items() for _ in range(60)]
    frame = spark.createDataFrame(rows, "text string, lang string, found string")
    train, test = frame.where("crc32(text) % 4 != 2"), frame.where("crc32(text) % 4 = 2")
    model = fit_languages(train.union(spark.createDataFrame([(None, "en", ""), ("some text", None, "")], frame.schema)))
    found = test.select("lang", predict_language(model, test).alias("p")).collect()
    assert len(found) > 30 and np.mean([r["lang"] == r["p"]["lang"] for r in found]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("123 ...",), (SENTENCES["fr"] * 3000,), (SENTENCES["en"] + " " + SENTENCES["de"],)], "text string")
    p = [r["p"] for r in odd.select(predict_language(model, odd).alias("p")).collect()]
    assert [x["lang"] for x in p[:4]] == ["und", "und", "und", "fr"] and p[0]["score"] == 0 and all(0 <= x["score"] <= 1 for x in p)


def test_language_without_training_rows(spark):
    frame = spark.createDataFrame([("some text",)], "text string")
    model = fit_languages(frame.selectExpr("text", "string(null) as lang"))
    assert frame.select(predict_language(model, frame).alias("p")).first()["p"]["lang"] == "und"


@pytest.mark.parametrize("n", [2, 4, 5, 9, 30])
def test_codewords_are_far_apart(n):
    codes = codewords(n)
    assert min((codes[a] != codes[b]).sum() for a in range(n) for b in range(a)) >= max(1, codes.shape[1] // 5)


def test_lattice_sums_all_segmentations():
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ab", b" ab", b"bab", b"aba", b"\xc3\xa9", b" abab"]
    logs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces))))
    lattice = Lattice(pieces, logs)
    words = [b"ab", b"ababab", b"b", "éa".encode(), b"abababab"]
    wanted = [plain.lattice_log(b" " + w, dict(zip(pieces, logs))) for w in words]
    np.testing.assert_allclose(lattice.score(words), wanted)
    expected = np.zeros(len(pieces))
    lattice.score(words, np.ones(len(words)), expected)  # the expected pieces of a word cover it exactly
    assert math.isclose((expected * [len(p) for p in pieces]).sum(), sum(len(w) + 1 for w in words))


def test_likelihoods_equal_plain_word_scores(spark):
    texts = ["the river the bridge", "The market", None, "", "river unseen\tWORD", "ü ö", "a " * 20_000, "the river the bridge"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    training = frame.where("doc_id < 4")
    found = {r["doc_id"]: r for r in score_texts(frame, training, model_file).collect()}
    wanted, total = plain.word_scores(texts, texts[:4])
    for i, (n, known, base) in enumerate(wanted):
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (n, known, total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    assert found[2]["score"] == found[3]["score"] > found[1]["score"] and found[0]["score"] == found[7]["score"]
    assert score_texts(frame.where("false"), frame.where("false"), model_file).count() == 0
