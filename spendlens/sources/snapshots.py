"""Stored tables that are replaced as a whole: readers see the old version until the new one is complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import path_exists


def replace_snapshot(table: DataFrame, path: str) -> DataFrame:
    """Write a new version of the table at ``path`` and then make it the current one; a failed write changes nothing.

    Old versions stay until the caller removes them.
    """
    spark, path = table.sparkSession, path.rstrip("/")
    version = uuid.uuid4().hex
    table.write.parquet(f"{path}/versions/{version}")
    releases = f"{path}/releases"
    n = spark.read.parquet(releases).count() if path_exists(spark, releases) else 0
    spark.createDataFrame([(n + 1, version)], "release bigint, version string").coalesce(1).write.mode("append").parquet(releases)
    return read_snapshot(spark, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table at ``path``."""
    path = path.rstrip("/")
    version = spark.read.parquet(f"{path}/releases").agg(F.max_by("version", "release")).first()[0]
    return spark.read.parquet(f"{path}/versions/{version}")
