"""The audit queue: alert snapshots, publication, auditor decisions and their readings.

The alert log, the decision log and the run log are append-only tables. A
publication appends only unseen (data time, member) pairs, so republishing a
snapshot adds nothing; decisions are validated and stamped with their author
and time before they are appended, and a correction is a new row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .normalize import assign_ids

DECISION_STATUSES = ("under_review", "cleared", "referred")
PENDING = "pending"

SNAPSHOT_COLUMNS = ("data_as_of", "member_id", "member_name", "party", "region", "rank", "deviation",
                    "relative_deviation", "months_above", "months", "window_start", "window_end", "published_at")


def alert_snapshot(member_view: DataFrame, context_view: DataFrame, now: datetime) -> DataFrame:
    """Alerted members stamped with the data time and comparable window of the context."""
    context = context_view.select("window_start", "window_end", "latest_ingestion")
    # the context is one row
    return member_view.where("alert").crossJoin(F.broadcast(context)).select(
        F.col("latest_ingestion").alias("data_as_of"),
        "member_id", "member_name", "party", "region",
        F.col("rank").cast("int").alias("rank"),
        F.round("cumulative_deviation", 2).cast("decimal(18,2)").alias("deviation"),
        F.round(F.col("relative_deviation").cast("decimal(38,10)"), 4).cast("decimal(10,4)").alias("relative_deviation"),
        F.col("months_above").cast("int").alias("months_above"),
        F.col("months").cast("int").alias("months"),
        "window_start",
        "window_end",
        F.lit(now).cast("timestamp").alias("published_at"),
    )


def unseen_alerts(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Snapshot rows whose (data_as_of, member_id) is not yet in the log."""
    return snapshot.join(log.select("data_as_of", "member_id"), ["data_as_of", "member_id"], "left_anti")


def valid_decisions(requests: DataFrame, snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submitted decisions into valid ones and rejects with a reason; repeated request ids count once."""
    unique = requests.dropDuplicates(["request_id"])
    alerts = snapshots.select("data_as_of", "member_id").distinct().withColumn("_alert", F.lit(True))
    checked = unique.join(alerts, ["data_as_of", "member_id"], "left")
    status_ok = F.col("status").isin(list(DECISION_STATUSES)) & F.col("status").isNotNull()
    reason = (
        F.when(~F.coalesce(status_ok, F.lit(False)), F.lit("invalid_status"))
        .when(F.col("_alert").isNull(), F.lit("unknown_alert"))
    )
    tagged = checked.withColumn("reason", reason).drop("_alert")
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def stamp_decisions(valid: DataFrame, last_decision_id, actor: str, now: datetime) -> DataFrame:
    """New decision rows: ids above the log's maximum, increasing with the request id; author and time stamped."""
    numbered = assign_ids(valid, ["request_id"], "decision_id", last_decision_id)
    return numbered.select(
        "request_id", "decision_id", "member_id", "data_as_of", "status", "note",
        F.lit(actor).alias("recorded_by"),
        F.lit(now).cast("timestamp").alias("recorded_at"),
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    newest = snapshots.agg(F.max("data_as_of")).scalar()
    return snapshots.where(F.col("data_as_of") == newest)


def audit_queue(snapshots: DataFrame, decisions: DataFrame) -> DataFrame:
    """The latest snapshot with each member's latest decision on any snapshot; pending when none."""
    latest = latest_snapshot(snapshots)
    last = decisions.groupBy("member_id").agg(
        F.max_by(F.struct("status", "note", "recorded_by", "recorded_at"),
                 F.struct("recorded_at", "decision_id")).alias("d")
    )
    return latest.join(last, "member_id", "left").select(
        "data_as_of", "member_id", "member_name", "party", "region", "rank", "deviation", "relative_deviation",
        "months_above", "months",
        F.coalesce(F.col("d.status"), F.lit(PENDING)).alias("status"),
        F.col("d.note").alias("note"),
        F.col("d.recorded_by").alias("decided_by"),
        F.col("d.recorded_at").alias("decided_at"),
    )


def alert_history(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("member_id").agg(
        F.min("data_as_of").alias("first_alert"), F.max("data_as_of").alias("last_alert"),
        F.count_distinct("data_as_of").alias("publications"),
    )


def publication_health(runs: DataFrame, snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The k latest runs with totals of alert rows, snapshots and runs."""
    total_rows = snapshots.agg(F.count(F.lit(1))).scalar()
    n_snapshots = snapshots.agg(F.count_distinct("data_as_of")).scalar()
    n_runs = runs.agg(F.count(F.lit(1))).scalar()
    latest = runs.orderBy(F.col("run_at").desc(), F.col("run_id").desc()).limit(k)
    return latest.select(
        "run_id", "data_as_of", "rows_received", "rows_new", "origin", "run_at",
        total_rows.alias("total_rows"), n_snapshots.alias("snapshots"), n_runs.alias("runs"),
    )


def destination_parity(member_view: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(position, member) pairs found on only one side between the metric layer and the latest publication."""
    order = Window.orderBy("rank", "member_id")
    expected = member_view.where("alert").select(F.row_number().over(order).cast("int").alias("position"), "member_id")
    published = latest_snapshot(snapshots).select(F.row_number().over(order).cast("int").alias("position"), "member_id")
    return expected.exceptAll(published).select(F.lit("expected_only").alias("side"), "position", "member_id").unionByName(
        published.exceptAll(expected).select(F.lit("published_only").alias("side"), "position", "member_id"))


# --- reference SQL (DuckDB, over the input tables registered as views) ---------------------------
ALERT_HISTORY_SQL = """
SELECT member_id, min(data_as_of) AS first_alert, max(data_as_of) AS last_alert,
       count(DISTINCT data_as_of) AS publications
FROM alert_snapshots GROUP BY member_id
"""

PUBLICATION_HEALTH_SQL = """
SELECT r.run_id, r.data_as_of, r.rows_received, r.rows_new, r.origin, r.run_at,
       (SELECT count(*) FROM alert_snapshots) AS total_rows,
       (SELECT count(DISTINCT data_as_of) FROM alert_snapshots) AS snapshots,
       (SELECT count(*) FROM publication_runs) AS runs
FROM publication_runs r ORDER BY r.run_at DESC, r.run_id DESC LIMIT 10
"""

AUDIT_QUEUE_SQL = """
WITH latest AS (
  SELECT * FROM alert_snapshots WHERE data_as_of = (SELECT max(data_as_of) FROM alert_snapshots)
),
last_decision AS (
  SELECT member_id, status, note, recorded_by, recorded_at,
         row_number() OVER (PARTITION BY member_id ORDER BY recorded_at DESC, decision_id DESC) AS rn
  FROM auditor_decisions
)
SELECT l.data_as_of, l.member_id, l.member_name, l.party, l.region, l.rank, l.deviation, l.relative_deviation,
       l.months_above, l.months, coalesce(d.status, 'pending') AS status, d.note,
       d.recorded_by AS decided_by, d.recorded_at AS decided_at
FROM latest l LEFT JOIN last_decision d ON d.member_id = l.member_id AND d.rn = 1
"""
