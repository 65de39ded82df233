"""Applying the change feed delivery by delivery, with a lasting cursor and a log of what each delivery did.

Deliveries are taken in batches: what each of them does to the table follows from the order of the changes, so the log of
a batch is computed at once and the table is merged once. The log is planned before the merge and added to the lasting
log after it. A run that stops in between leaves the plan behind; the next run merges the same changes again, which
changes nothing that was done, and adds the planned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import path_exists
from . import changes as C

LOG = ("delivery_id bigint, received bigint, applied bigint, inserted bigint, replaced bigint, late bigint, last_seq bigint, "
       "target_rows bigint, target_net decimal(38,2)")
COLUMNS = [column.split()[0] for column in LOG.split(", ")]


def read_log(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/log"
    return spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)


def new_changes(feed: DataFrame, deliveries: DataFrame, cursor: int | None) -> tuple[DataFrame, DataFrame]:
    """The changes that each delivery applies, and per delivery what was received and the cursor after it.

    A delivery applies what lies above the greatest change received before it, so a change counts in one delivery only.
    """
    received = deliveries.select("delivery_id", C.SEQUENCE).distinct().join(feed.dropDuplicates([C.SEQUENCE]), C.SEQUENCE, "left")
    found = F.when(F.col(C.KEY).isNotNull(), F.col(C.SEQUENCE))
    start = F.lit(cursor).cast("long")
    until = Window.orderBy("delivery_id")
    # one row per delivery of the batch
    cursors = received.groupBy("delivery_id").agg(F.count(found).alias("received"), F.max(found).alias("_top")).select(
        "delivery_id", "received", F.greatest(start, F.max("_top").over(until)).alias("last_seq")).withColumn(
        "_before", F.coalesce(F.lag("last_seq").over(until), start))
    applied = received.where(F.col(C.KEY).isNotNull()).join(F.broadcast(cursors.select("delivery_id", "_before")), "delivery_id").where(
        F.col("_before").isNull() | (F.col(C.SEQUENCE) > F.col("_before"))).drop("_before")
    return applied, cursors.drop("_before")


def plan_log(applied: DataFrame, cursors: DataFrame, current: DataFrame, rows: int, net) -> DataFrame:
    """What each delivery does to a table that now holds ``current``: ``rows`` entries with a total of ``net``."""
    order = Window.partitionBy(C.KEY).orderBy("delivery_id")
    images = applied.groupBy("delivery_id", C.KEY).agg(
        F.count(F.lit(1)).alias("_changes"), F.max_by(F.struct("net", "period_year", "ingested_at"), C.SEQUENCE).alias("new"))
    held = current.select(F.col(C.KEY), F.struct("net").alias("_held"))
    steps = images.join(held, C.KEY, "left").select(
        "*", F.coalesce(F.lag(F.struct("new.net")).over(order), F.col("_held")).alias("old"))
    ingested = F.to_utc_timestamp("new.ingested_at", F.current_timezone())
    done = steps.groupBy("delivery_id").agg(
        F.sum("_changes").alias("applied"), F.count_if(F.col("old").isNull()).alias("inserted"), F.count_if(F.col("old").isNotNull()).alias("replaced"),
        F.count_if(F.col("new.period_year") < F.year(ingested)).alias("late"),
        F.sum(F.coalesce("new.net", F.lit(0)) - F.coalesce("old.net", F.lit(0))).alias("_change"))
    until = Window.orderBy("delivery_id")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("applied", "inserted", "replaced", "late")]
    return cursors.join(done, "delivery_id", "left").select(
        "delivery_id", "received", *counts, "last_seq", (F.lit(rows) + F.coalesce(F.sum("inserted").over(until), F.lit(0))).alias("target_rows"),
        (F.lit(net).cast("decimal(38,2)") + F.coalesce(F.sum("_change").over(until), F.lit(0))).cast("decimal(38,2)").alias("target_net"))


def apply_deliveries(feed: DataFrame, deliveries: DataFrame, target: str, last_delivery: int | None = None, per_batch: int = 500) -> DataFrame:
    """Apply all deliveries after the last logged one, in order and up to ``last_delivery``; return the whole log.

    ``target`` keeps the wide table, partitioned by accounting year, and the log, whose last row holds the cursor.
    """
    spark, target = feed.sparkSession, target.rstrip("/")
    while True:
        done = read_log(spark, target).orderBy(F.desc("delivery_id")).limit(1).collect()
        last, cursor, rows, net = (done[0][c] for c in ("delivery_id", "last_seq", "target_rows", "target_net")) if done else (None, None, 0, 0)
        waiting = deliveries.where(F.lit(last is None) | (F.col("delivery_id") > F.lit(last)))
        if last_delivery is not None:
            waiting = waiting.where(F.col("delivery_id") <= last_delivery)
        plan = f"{target}/planned/{'first' if last is None else last}"
        planned = spark.read.schema(LOG).parquet(plan) if path_exists(spark, plan) else None
        ids = planned.select("delivery_id") if planned is not None else waiting.select("delivery_id").distinct().orderBy("delivery_id").limit(per_batch)
        bounds = waiting.join(F.broadcast(ids), "delivery_id", "left_semi").agg(
            F.min("delivery_id"), F.max("delivery_id"), F.min(C.SEQUENCE), F.max(C.SEQUENCE)).first()
        if bounds[0] is None:
            return read_log(spark, target)
        batch = deliveries.where(F.col("delivery_id").between(bounds[0], bounds[1]))
        applied, cursors = new_changes(feed.where(F.col(C.SEQUENCE).between(bounds[2], bounds[3])), batch, cursor)
        applied = applied.checkpoint()
        C.create_target(spark, f"{target}/table")
        if planned is None:
            plan_log(applied, cursors, C.read_target(spark, f"{target}/table"), rows, net).select(COLUMNS).write.mode("overwrite").parquet(plan)
        C.merge_changes(spark, f"{target}/table", applied)
        spark.read.schema(LOG).parquet(plan).coalesce(1).write.mode("append").parquet(f"{target}/log")
