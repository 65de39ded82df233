"""Prepares a documents table for language-model training, one stage after the other.

Every stage takes a session, the documents kept so far and the folder of input tables. It returns the documents it
keeps, with the same columns; the last stage returns token ids. ``run`` writes each stage's result to the cluster's
shared folder and reads it back, so that a lost executor repeats one stage and not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.bpe import encode_and_decode
from spendlens.llm.decontaminate import find_passages
from spendlens.llm.jobs import tokenizer_file
from spendlens.llm.language import UNDETERMINED, fit_languages, predict_language
from spendlens.llm.near_duplicates import near_duplicate_groups
from spendlens.llm.toxicity import fit_severity, predict_severity
from spendlens.session import work_dir
from spendlens.sources.tables import TableFolder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, such as null and empty ones, and those between two languages."""
    found = docs.withColumn("__found", predict_language(fit_languages(docs), docs))
    return found.where((F.col("__found.lang") != UNDETERMINED) & ~F.col("__found.ambiguous")).drop("__found")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learning from the labelled ones."""
    model = fit_severity(docs, TableFolder(spark, sf_dir).labels)
    return docs.withColumn("__found", predict_severity(model, docs)).where(F.col("__found.toxic") < 0.5).drop("__found")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, then the smallest digest of its text.

    Digests tell apart different texts that share an id or have none; documents without an id come after the others.
    """
    keyed = docs.withColumn("__key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.sha2("text", 256).alias("digest")))
    kept = near_duplicate_groups(keyed, key="__key", shingle=3, max_bits=3).select(F.col("component").alias("__kept")).distinct()
    return keyed.join(kept, keyed["__key"] == kept["__kept"], "left_semi").dropDuplicates(["__key"]).drop("__key")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or the whole of a shorter one."""
    found = find_passages(docs, TableFolder(spark, sf_dir).benchmark, window=10, into="__found")
    return found.where(F.size("__found.spans") == 0).drop("__found")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    coded = docs.select("doc_id", "text", encode_and_decode(spark, F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken")).alias("coded"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", F.col("coded.ids").alias("token_ids"), (F.col("coded.decoded") == text).alias("restored"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = TableFolder(spark, sf_dir).documents
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
