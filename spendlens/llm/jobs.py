"""Queries over a folder of corpus tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bpe import encode_and_decode
from spendlens.llm.decontaminate import find_passages, hit_words
from spendlens.llm.filter_audit import audit_orders, count_failures, mark_failures, text_failures
from spendlens.llm.language import fit_languages, predict_language
from spendlens.llm.lattice import score_texts
from spendlens.llm.mixing import cycled_weights, mix_sources
from spendlens.llm.near_duplicates import near_duplicate_groups
from spendlens.llm.sharding import ShardTree, number_slots, shard_of
from spendlens.llm.token_files import read_token_files, write_token_files
from spendlens.llm.toxicity import fit_severity, predict_severity
from spendlens.llm.top_k import top_inner_products
from spendlens.llm.warc import read_records, write_archives
from spendlens.session import work_dir
from spendlens.sources.tables import TableFolder

SHARDS = 16


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def joined_digest(values: Column, separator: str) -> Column:
    return F.sha2(F.array_join(values, separator), 256)


def top_k_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth embedding, over 1/64 steps of each component."""
    rows = TableFolder(spark, folder).embeddings.where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    vectors = rows.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_inner_products(vectors, vectors.where("id % 20 = 0"), 20)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside ten-word passages of benchmark items, and the items found."""
    tables = TableFolder(spark, folder)
    found = find_passages(tables.documents.select("doc_id", "text"), tables.benchmark, window=10)
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size("found.item_ids").cast("long").alias("n_items"),
        joined_digest(F.col("found.item_ids"), ",").alias("items_sha256"), (hit_words() > 0).alias("contaminated"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, up to three differing bits."""
    groups = near_duplicate_groups(TableFolder(spark, folder).documents, shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document on 16 shards, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = TableFolder(spark, folder).documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), ShardTree(SHARDS)).alias("shard"), shard_of(F.col("doc_id"), ShardTree(SHARDS + 1)).alias("grown_shard"))
    return number_slots(rows, "shard", "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    coded = encode_and_decode(spark, F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    rows = TableFolder(spark, folder).documents.select("doc_id", coded.alias("coded"))
    return rows.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"), joined_digest(F.col("coded.ids"), " ").alias("ids_sha256"),
        F.sha2(F.col("coded.decoded"), 256).alias("decoded_sha256"))


def id_bucket(n: int) -> Column:
    """The document's bucket among ``n``, by checksum of its id as text (null: empty); used to hold documents out of training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    documents = TableFolder(spark, folder).documents
    model = fit_languages(documents.where(id_bucket(4) != 2))
    rows = documents.select("doc_id", (id_bucket(4) == 2).alias("held_out"), predict_language(model, documents).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
                       F.col("found.ambiguous").alias("ambiguous"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity severity (0 to 3) of every document and whether it is toxic at all."""
    tables = TableFolder(spark, folder)
    documents = tables.documents
    model = fit_severity(documents, tables.labels)
    rows = documents.select("doc_id", predict_severity(model, documents).alias("found"))
    return rows.select("doc_id", F.col("found.severity").alias("severity"), F.col("found.toxic").alias("toxic_probability"),
                       (F.col("found.toxic") >= 0.5).alias("toxic"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and describe each document as read back from them."""
    path = work_dir(spark, "token-files")
    write_token_files(TableFolder(spark, folder).documents, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and describe each page as read back from the archives."""
    return read_records(write_archives(TableFolder(spark, folder).pages, work_dir(spark, "archives")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under word frequencies and a subword lattice; a seventh is held out of training."""
    documents = TableFolder(spark, folder).documents.withColumn("held_out", id_bucket(7) == 2)
    scores = score_texts(documents, documents.where(~F.col("held_out")), tokenizer_file("piece_bpe_32k.model"))
    return scores.select("doc_id", (id_bucket(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove at every step of every order, by language."""
    tables = TableFolder(spark, folder)
    labels = tables.labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failures = text_failures(F.col("text"))
    marked = mark_failures(tables.documents.withColumn("part", F.coalesce("lang", F.lit(""))), failures, ["doc_id", "part"])
    counts = count_failures(marked.join(labels, "doc_id", "left"), len(failures), ["part"], ["good", "toxic"])
    return audit_orders(counts, "".join(failures) + "E", ["part"], ["good", "toxic"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", F.col("lost_good").alias("good_lost"),
        F.col("lost_toxic").alias("toxic_lost"), "shapley")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document, with sources weighing 3, 1 and 2 in turn."""
    documents = TableFolder(spark, folder).documents
    return mix_sources(documents, cycled_weights(documents, "source", (3, 1, 2)), share=1.5, max_passes=2)
