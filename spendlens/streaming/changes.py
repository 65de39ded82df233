"""Apply the ledger change feed to the wide lake table as a stream of keyed upserts.

Each micro-batch is merged into the target by entry id: the change with the
greatest sequence wins, matched rows are replaced whole, others inserted,
nothing is deleted. Only the accounting-year partitions a batch touches are
rewritten (dynamic partition overwrite), so a years-late row lands in its own
year and other years are untouched. The merge is idempotent, so Spark's
at-least-once replay after a restart changes nothing; the stream's offsets live
in its checkpoint. Batches may arrive out of sequence, so the cursor for later
runs is kept only once a run has applied all of its changes.

No watermark is used: rows may be years late, and the state that matters is
the target table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import path_exists

SEQUENCE = "change_seq"
KEY = "entry_id"
PARTITION = "period_year"

CHANGE_SCHEMA = T.StructType.fromJson({"type": "struct", "fields": [
    {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in [
        ("change_seq", "long"), ("entry_id", "long"), ("document_id", "long"), ("member_id", "integer"),
        ("member_name", "string"), ("published_party", "string"), ("published_region", "string"),
        ("term", "integer"), ("supplier_tax_id", "string"), ("supplier_name", "string"),
        ("category_id", "integer"), ("category_name", "string"), ("document_number", "string"),
        ("document_type", "integer"), ("issue_time", "timestamp_ntz"), ("gross", "decimal(12,2)"),
        ("disallowed", "decimal(12,2)"), ("net", "decimal(12,2)"), ("period_month", "integer"),
        ("period_year", "integer"), ("instalment", "integer"), ("passenger", "string"), ("route", "string"),
        ("batch_number", "long"), ("reimbursement_number", "long"), ("refund_date", "date"),
        ("refund", "decimal(12,2)"), ("ingested_at", "timestamp"),
    ]
]})
TARGET_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields if f.name != SEQUENCE]


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per entry: the change with the greatest sequence (identical redeliveries count once)."""
    w = Window.partitionBy(KEY).orderBy(F.col(SEQUENCE).desc())
    return changes.dropDuplicates([SEQUENCE, KEY]).withColumn("_rn", F.row_number().over(w)).where(
        "_rn = 1").drop("_rn")


def changes_for_keys(changes: DataFrame, keys: DataFrame) -> DataFrame:
    """The current image of the named entries from the feed; the stream cursor is not involved."""
    wanted = keys.select(F.col(KEY)).distinct()
    return latest_changes(changes.join(wanted, KEY, "left_semi")).select(*[f.name for f in CHANGE_SCHEMA.fields])


def create_target(spark: SparkSession, target: str) -> None:
    """Create an empty target, partitioned by accounting year, unless there is one."""
    if not path_exists(spark, target):
        spark.createDataFrame([], CHANGE_SCHEMA).write.partitionBy(PARTITION).parquet(target)


def _stored(spark: SparkSession, target: str) -> DataFrame:
    """The target's entries, without the rows that mark a year as empty."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(target).where(F.col(SEQUENCE).isNotNull())


def merge_changes(spark: SparkSession, target: str, batch: DataFrame) -> int:
    """Upsert a batch into the target by entry id; returns the number of entries in the batch.

    Only the accounting years that the batch touches are rewritten. A year whose last entry moved to another year keeps
    one marker row without a sequence number, because overwriting with no rows would leave the old ones in place.
    """
    incoming = latest_changes(batch.select(*[F.col(f.name).cast(f.dataType) for f in CHANGE_SCHEMA.fields]))
    incoming = incoming.checkpoint()
    n = incoming.count()
    if n == 0:
        return 0
    create_target(spark, target)
    current = _stored(spark, target)
    moved_from = current.join(incoming.select(KEY), KEY, "left_semi").select(PARTITION)
    years = [r[0] for r in incoming.select(PARTITION).union(moved_from).distinct().collect()]  # one value per accounting year
    touched = current.where(F.col(PARTITION).isin(years) | F.col(PARTITION).isNull())
    merged = latest_changes(touched.unionByName(incoming)).checkpoint()
    left = {r[0] for r in merged.select(PARTITION).distinct().collect()}
    emptied = spark.createDataFrame([(y,) for y in years if y not in left], f"{PARTITION} int")
    (
        merged.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION).parquet(target)
    )
    return n


def write_cursor(spark: SparkSession, path: str, batch_id: int, cursor) -> None:
    spark.createDataFrame([(int(batch_id), None if cursor is None else int(cursor))],
                          "batch_id bigint, cursor bigint").write.mode("append").parquet(path)


def keep_cursor(spark: SparkSession, batches: str, path: str) -> None:
    """Add the batch cursors of a finished run to those that later runs start from."""
    if path_exists(spark, batches):
        spark.read.parquet(batches).write.mode("append").parquet(path)


def stored_cursor(spark: SparkSession, path: str) -> int | None:
    """The greatest sequence number that earlier finished runs applied, or None."""
    return spark.read.parquet(path).agg(F.max("cursor")).first()[0] if path_exists(spark, path) else None


def stream_upserts(spark: SparkSession, source: str, target: str, checkpoint: str, cursor_path: str,
                   start_after: int | None = None, files_per_batch: int = 16):
    """Start the stream over the change files in ``source`` and return the query (trigger: available now)."""
    create_target(spark, target)
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    if start_after is not None:
        stream = stream.where(F.col(SEQUENCE) > start_after)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_changes(spark, target, batch)
        write_cursor(spark, cursor_path, batch_id, batch.agg(F.max(SEQUENCE)).first()[0])

    return (
        stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return _stored(spark, target).select(*TARGET_COLUMNS)


def deliver_in_files(changes: DataFrame, landing: str, rows_per_file: int = 1_000_000) -> None:
    """Write a change table as delivery files by sequence range, for a stream to pick up; their number follows the rows."""
    files = max(1, -(-changes.count() // rows_per_file))
    (
        changes.repartitionByRange(files, SEQUENCE).sortWithinPartitions(SEQUENCE)
        .write.mode("overwrite").parquet(landing)
    )


# --- reference SQL (DuckDB, over the input tables registered as views) ---------------------------
CHANGES_FOR_REPEATED_KEYS_SQL = """
WITH keys AS (SELECT entry_id FROM ledger_changes GROUP BY entry_id HAVING count(DISTINCT change_seq) > 1),
latest AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.entry_id ORDER BY c.change_seq DESC) AS rn
  FROM (SELECT DISTINCT * FROM ledger_changes) c WHERE c.entry_id IN (SELECT entry_id FROM keys)
)
SELECT * EXCLUDE (rn) FROM latest WHERE rn = 1
"""
