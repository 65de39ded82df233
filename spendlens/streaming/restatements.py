"""Every image of every ledger entry, and how far months were restated since they were first reported.

Corrections replace an entry in the wide table; here each change is kept. A micro-batch writes a folder of its own, so a
replayed batch replaces itself, and the stream's checkpoint lies beside the images, so a later run reads new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .changes import CHANGE_SCHEMA, KEY, SEQUENCE

MONTH = ("member_id", "period_year", "period_month")


def stream_images(spark: SparkSession, source: str, target: str, files_per_batch: int = 1_000):
    """Start storing all changes found in ``source`` and return the query (trigger: available now)."""
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/images/batch_id={batch_id}")

    return (stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{target.rstrip('/')}/checkpoint")
            .trigger(availableNow=True).start())


def read_images(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{target.rstrip('/')}/images")


def restated_spend(images: DataFrame) -> DataFrame:
    """First and current spend per member and month; an entry moved by a correction counts first in one month, now in another.

    Copies of a change have an equal sequence number and count once, as an entry's first and current image are the ones
    with the least and greatest number. Months without corrections are listed too.
    """
    image = F.struct(*MONTH, "net")
    entries = images.groupBy(KEY).agg(F.min_by(image, SEQUENCE).alias("first"), F.max_by(image, SEQUENCE).alias("now"),
                                      (F.min(SEQUENCE) != F.max(SEQUENCE)).alias("revised"))
    sides = entries.select(F.explode(F.array(
        F.struct(F.lit(True).alias("is_first"), F.lit(False).alias("revised"), F.col("first").alias("image")),
        F.struct(F.lit(False).alias("is_first"), F.col("revised"), F.col("now").alias("image")))).alias("s")).select("s.is_first", "s.revised", "s.image.*")

    def net(side) -> F.Column:
        return F.coalesce(F.sum(F.when(side, F.col("net"))), F.lit(0)).cast("decimal(38,2)")

    first = F.col("is_first")
    months = sides.groupBy(*MONTH).agg(
        F.count_if(first).alias("first_entries"), net(first).alias("first_net"), F.count_if(~first).alias("current_entries"),
        net(~first).alias("current_net"), F.count_if("revised").alias("revised_entries"))
    return months.select(*MONTH, "first_entries", "first_net", "current_entries", "current_net",
                         (F.col("current_net") - F.col("first_net")).cast("decimal(38,2)").alias("restated_net"), "revised_entries")


# --- reference SQL (DuckDB, over the input tables registered as views) ---------------------------
RESTATED_SPEND_SQL = """
WITH images AS (SELECT DISTINCT * FROM ledger_changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY change_seq) AS nth,
         count(*) OVER (PARTITION BY entry_id) AS n FROM images
),
sides AS (
  SELECT member_id, period_year, period_month, 1 AS f, net AS first_net, 0 AS c, 0 AS current_net, 0 AS r FROM ranked WHERE nth = 1
  UNION ALL
  SELECT member_id, period_year, period_month, 0, 0, 1, net, CAST(n > 1 AS int) FROM ranked WHERE nth = n
)
SELECT member_id, period_year, period_month, sum(f) AS first_entries, sum(first_net) AS first_net, sum(c) AS current_entries,
       sum(current_net) AS current_net, sum(current_net) - sum(first_net) AS restated_net, sum(r) AS revised_entries
FROM sides GROUP BY ALL
"""
