"""The corpus queries over the smallest tables, digest by digest, against plain versions and the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import zlib

import pytest
import tiktoken
from tokenizers import Tokenizer

from spendlens.llm import jobs
from tests.llm import plain

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts(spark, small_folder):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_folder}/documents.parquet").collect()}


def by_id(frame, key="doc_id"):
    rows = frame.collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_search_over_steps_of_a_sixty_fourth(spark, tmp_path):
    # made-up vectors, some of which hold no finite number
    vectors = {i: [((i * 37 + j * 11) % 101 - 50) / 77 for j in range(4)] for i in range(60)}
    odd = {100: None, 120: [1.0, float("nan"), 0.0, 0.0], 121: [float("inf"), 0.0, 0.0, 0.0], 122: [None, 1.0, 1.0, 1.0]}
    spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = {r[0]: r[1] for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").where("vec_id < 60").collect()}
    steps = {i: [math.floor(64 * x) for x in v] for i, v in stored.items()}
    wanted = {(q, k + 1, v, s) for q, best in plain.top_k(steps, [0, 20, 40], 20).items() for k, (v, s) in enumerate(best)}
    assert {tuple(r)[:4] for r in jobs.top_k_search(spark, str(tmp_path)).collect()} == wanted


def test_contamination_digests(spark, small_folder, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{small_folder}/benchmark.parquet").select("item_id", "text").collect()]
    found = by_id(jobs.benchmark_contamination(spark, small_folder))
    for i, text in texts.items():
        n, hit, ids = plain.passages(text, items, 10)
        assert tuple(found[i])[1:6] == (n, len(hit), len(ids), sha(",".join(map(str, ids))), bool(hit))


def test_byte_tokens_equal_the_library(spark, small_folder, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    coder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(jobs.byte_bpe_round_trip(spark, small_folder))
    for i, text in texts.items():
        ids = coder.encode_ordinary(text or "")
        assert tuple(found[i])[1:4] == (len(ids), sha(" ".join(map(str, ids))), sha(text or ""))


def test_near_duplicate_fingerprints(spark, small_folder, texts):
    prints = {i: plain.simhash(text, 3) for i, text in texts.items()}
    groups = plain.groups(prints, 3)
    assert {i: tuple(r)[1:3] for i, r in by_id(jobs.simhash_near_duplicates(spark, small_folder)).items()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_shards_have_gapless_slots_and_grow_into_the_new_one_only(spark, small_folder, texts):
    found, slots = by_id(jobs.shard_documents(spark, small_folder)), {}
    for i, text in texts.items():
        r, data = found[i], (text or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 1, zlib.crc32(data), "key") and 0 <= r["shard"] < 16
        assert r["grown_shard"] in (r["shard"], 16)
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(found) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_files_equal_the_library(spark, small_folder, texts):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coder.encode_special_tokens = True
    found, start = by_id(jobs.token_id_files(spark, small_folder)), 0
    for i in sorted(texts):
        ids = [*coder.encode(texts[i] or "", add_special_tokens=False).ids, 1]
        assert tuple(found[i])[1:4] == (start, len(ids), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)))
        start += len(ids)


def test_held_out_languages(spark, mid_folder):
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{mid_folder}/documents.parquet").collect()}
    found = by_id(jobs.document_languages(spark, mid_folder))
    assert {i for i, r in found.items() if r["held_out"]} == {i for i in lang if zlib.crc32(str(i).encode()) % 4 == 2}
    held = [r["lang_pred"] == lang[i] for i, r in found.items() if r["held_out"] and lang[i]]
    assert sum(held) / len(held) > 0.97 and all(0 <= r["score"] <= 1 for r in found.values())


def test_archived_pages(spark, small_folder):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{small_folder}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages, reverse=True):
        first[pages[i]] = i
    for i, r in by_id(jobs.page_archives(spark, small_folder), "page_id").items():
        again = len(pages[i]) >= 100 and first[pages[i]] != i
        assert (r["payload_bytes"], r["payload_digest"]) == (len(pages[i]), sha(pages[i]))
        assert (r["record_type"], r["refers_to"]) == (("revisit", first[pages[i]]) if again else ("response", None))


def test_word_base_of_held_out_documents(spark, small_folder, texts):
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    ids = sorted(texts)
    scores, total = plain.word_scores([texts[i] for i in ids], [texts[i] for i in ids if i not in held])
    found = by_id(jobs.document_likelihoods(spark, small_folder))
    for i, (n, known, base) in zip(ids, scores):
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i in held, n, known, total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_toxicity_finds_labelled_documents(spark, mid_folder):
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{mid_folder}/labels.parquet").collect()}
    found = by_id(jobs.document_toxicity(spark, mid_folder))
    caught = [found[i]["toxic"] for i, t in toxic.items() if t == 1]
    flagged = [found[i]["toxic"] for i, t in toxic.items() if t == 0]
    assert sum(caught) / len(caught) > 0.85 and sum(flagged) / len(flagged) < 0.01
    assert all(0 <= r["severity"] <= 3 for r in found.values())
