"""Session and shared-folder helpers.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder. Only
when that setting is absent (a local test session) is a private folder chosen.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(master: str | None = None, app: str = "spendlens", **conf) -> SparkSession:
    """A session with the settings the jobs rely on (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a private one only when none is configured."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            configured = None
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="spendlens-checkpoint-")
    sc.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_KEY, local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/spendlens-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once and read back, for tables that several steps read or whose size the planner should know."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int = 50) -> Iterator[None]:
    """Within it, tables partitioned into few folders are written without sorting each task's rows by folder first.

    A task keeps one file open per folder. Should it meet more than ``partitions`` of them, it sorts the rest.
    """
    before = spark.conf.get(OPEN_FILES_KEY)
    spark.conf.set(OPEN_FILES_KEY, partitions)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_KEY, before)
