"""Tokenizing, token-id files, archives, sharding and the document pipeline, over small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

import corpus_pipeline
from spendlens.llm.bpe import SPLIT_PATTERN, WINDOW, Codec, decode, encode, encode_and_decode, read_ranks
from spendlens.llm.sharding import ShardTree, number_slots, shard_of
from spendlens.llm.token_files import read_documents, read_token_files, write_token_files
from spendlens.llm.warc import parse_record, read_records, write_archives
from spendlens.session import work_dir

TEXTS = ["Hello world, it's 2024!", "  two  spaces\n\n\tand tabs ", "naïve café — 你好 🙂", None, "", " ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "<|endoftext|>",
         "we'll see this 12345678", "word " * 30_000, "x" * 3_000, "Hello world, it's 2024!", "a\r\n b \x00 c"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_frame(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)], "doc_id long, text string, key string, ids string")


def test_byte_bpe_equals_tiktoken_and_decodes_exactly(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    docs = texts_frame(spark)
    rows = docs.select("doc_id", encode_and_decode(spark, F.col("text"), path).alias("both"), encode(spark, F.col("text"), path).alias("alone")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]] or ""
        assert row["both"]["ids"] == row["alone"] == reference.encode_ordinary(text)
        assert bytes(row["both"]["decoded"]) == text.encode()
    odd = spark.createDataFrame([([15496, None, 995],), (None,), ([],)], "ids array<int>").select(decode(spark, F.col("ids"), path).alias("text"))
    assert [bytes(r["text"]) for r in odd.collect()] == [b"Hello world", b"", b""]


def test_long_words_are_encoded_as_a_whole():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(path), special_tokens={})
    draw = random.Random(2)
    letters = lambda n, among="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ": "".join(draw.choices(among, k=n))
    words = [letters(WINDOW + k) for k in (-1, 0, 1, WINDOW // 2, WINDOW // 2 + 1)] + [letters(draw.randint(150, 1500), "abet") for _ in range(50)]
    words += [letters(40_000), "b" + "a" * 40_001, letters(5_001) + "A" * 5_000 + letters(5_000), "日本語" * 500 + "の" * 701, "x-" + "─" * 997, "=" * 3_000]
    found = Codec(read_ranks(path)).encode(words)
    assert [np.frombuffer(ids, "<i4").tolist() for ids in found] == [reference.encode_ordinary(w) for w in words]


def test_token_files_hold_every_document_in_order(spark):
    path, folder = tokenizer_file("word_bpe_49k.json"), work_dir(spark, "token-test")
    reference = Tokenizer.from_file(path)
    reference.encode_special_tokens = False
    files = write_token_files(texts_frame(spark).repartition(5), folder, path, end_id=1).collect()
    wanted = [[*reference.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]
    rows = sorted(read_token_files(spark, folder).collect())
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == wanted
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, wanted[:-1])]).tolist()
    dictionary = open(f"{folder}/dictionary".removeprefix("file:"), "rb").read()
    alone = [found for f in files for found in read_documents(f["path"], dictionary, {2})]
    assert [(key, np.frombuffer(ids, "<u4").tolist()) for key, _, ids in alone] == [(2, wanted[2])]
    with pytest.raises(ValueError):
        list(read_documents(files[0]["path"], dictionary + b"x"))


def test_token_files_of_no_documents(spark):
    folder = work_dir(spark, "token-test")
    write_token_files(texts_frame(spark).where("false"), folder, tokenizer_file("word_bpe_49k.json"), end_id=1)
    assert read_token_files(spark, folder).count() == 0


LONG = "<p>" + "é" * 100
PAGES = [(5, "http://a/5", LONG), (3, "http://a/ 3\r\nX: y", LONG), (9, None, LONG), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", ""),
         (10, "u", "\r\n\r\nWARC/1.1\r\n" * 9_000), (None, "u", "no id" * 30)]


def test_archives_round_trip_and_link_repeated_payloads(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    index = write_archives(pages, work_dir(spark, "archive-test"))
    found = {r["page_id"]: r for r in read_records(index).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, first = (html or "").encode(), 3 if html == LONG and page_id != 3 else None
        assert tuple(found[page_id])[1:] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if first else "response", first)
    some = read_records(index.where("page_id in (4, 10)")).collect()  # only the chosen records are read
    assert sorted(r["page_id"] for r in some) == [4, 10]
    assert read_records(write_archives(pages.where("false"), work_dir(spark, "archive-test"))).count() == 0


def test_damaged_record_is_noticed():
    from spendlens.llm.warc import build_record

    record = build_record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "1970-01-01T00:00:00Z")
    assert parse_record(record)["payload_bytes"] == 7
    with pytest.raises(ValueError):
        parse_record(re.sub(b"payload\r\n", b"paylaod\r\n", record))


@pytest.mark.parametrize("shards", [1, 3, 4, 6, 16])
def test_a_new_shard_takes_rows_only_into_itself(spark, shards):
    rows = spark.range(4000).select("id", shard_of(F.col("id"), ShardTree(shards)).alias("a"), shard_of(F.col("id"), ShardTree(shards + 1)).alias("b")).collect()
    assert {r["a"] for r in rows} == set(range(shards)) and {r["b"] for r in rows} == set(range(shards + 1))
    assert all(r["b"] in (r["a"], shards) for r in rows)


def test_a_changed_weight_moves_rows_only_within_or_into_its_subtree(spark):
    before, after = ShardTree(16), ShardTree(16, weights={5: 3.0})
    rows = spark.range(20_000).select(shard_of(F.col("id"), before).alias("a"), shard_of(F.col("id"), after).alias("b")).collect()
    moved = [(r["a"], r["b"]) for r in rows if r["a"] != r["b"]]
    assert moved and all(4 <= b < 8 for _, b in moved)  # shards 4 to 7 are one region
    assert sum(r["b"] == 5 for r in rows) > 2 * sum(r["a"] == 5 for r in rows)


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(k % 50 if k % 7 else None, k % 3) for k in range(500)], "doc_id long, shard int")
    found = number_slots(rows, "shard", "doc_id", rows_per_bucket=40).collect()
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(sum(r["shard"] == s for r in found))) for s in range(3))


def test_pipeline_stages_keep_the_columns_and_accept_odd_and_empty_tables(spark, small_folder):
    """Runs every stage on a small table with made-up odd rows, and on an empty one."""
    docs = spark.read.parquet(f"{small_folder}/documents.parquet").withColumn("found", F.expr("nullif(source, '')"))
    first = docs.orderBy("doc_id").first()
    odd = [first, (None, None, None, None, None, None), (10**6, None, "en", None, 0, "x"), (10**6 + 1, "", "en", "", 0, None), (10**6 + 2, "word " * 50_000, None, None, None, None)]
    for rows in (docs.union(spark.createDataFrame(odd, docs.schema)), docs.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            kept = stage(spark, rows, small_folder)
            path = work_dir(spark, f"stage-{name}")
            kept.write.parquet(path)
            kept = spark.read.parquet(path)
            if name != "tokens":
                assert kept.columns == docs.columns and kept.count() <= rows.count()
                rows = kept
    result = corpus_pipeline.run(spark, small_folder)
    assert result.where("not restored").count() == 0 and 100 < result.count() < 200
