"""Affiliation-history snapshot of the ledger's members.

Each member's history is fetched from a registry service; a fetch may fail, in
which case an older cached copy may stand in. This module resolves, per member,
the payload to use and flattens it to one text row per event. Too many members
without any payload fail the job, so that the stored snapshot stays.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import to_integer
from ..session import stored

# fields of one history event in the registry payload, in the order they are flattened,
# with the snapshot column each becomes
EVENT_FIELDS: tuple[tuple[str, str], ...] = (
    ("id", "event_member_id"),
    ("nome", "name"),
    ("nomeEleitoral", "electoral_name"),
    ("siglaPartido", "party"),
    ("siglaUf", "region"),
    ("idLegislatura", "term"),
    ("dataHora", "event_time"),
    ("situacao", "status"),
    ("condicaoEleitoral", "electoral_condition"),
    ("descricaoStatus", "status_description"),
)
# the fresh payload wraps the event array in an object under this field
PAYLOAD_ARRAY_FIELD = "dados"

_EVENT_STRUCT = T.StructType([T.StructField(src, T.StringType(), True) for src, _ in EVENT_FIELDS])
_EVENTS = T.ArrayType(_EVENT_STRUCT)
_WRAPPED = T.StructType([T.StructField(PAYLOAD_ARRAY_FIELD, _EVENTS, True)])


class TooManyFailedFetches(RuntimeError):
    """More members than allowed have neither a fresh nor a cached payload."""


def history_keys(raw_ledger: DataFrame) -> DataFrame:
    """Distinct non-blank registry ids of the ledger, as integers: whose history is needed."""
    return (
        raw_ledger.select(to_integer(F.col("registry_id"), "bigint").alias("registry_id"))
        .where(F.col("registry_id").isNotNull())
        .distinct()
    )


def _latest_payload(fetches: DataFrame, origin: str, alias: str) -> DataFrame:
    w = Window.partitionBy("registry_id").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (
        fetches.where((F.col("origin") == origin) & F.col("payload").isNotNull())
        .select("registry_id", "fetch_id", "fetched_at", "payload")
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("registry_id", F.col("payload").alias(alias))
    )


def resolve_payloads(keys: DataFrame, fetches: DataFrame, use_cache: bool = True) -> DataFrame:
    """Per key the latest fresh payload, else (when allowed) the latest cached one, tagged by origin."""
    fresh = _latest_payload(fetches, "api", "fresh")
    resolved = keys.join(fresh, "registry_id", "left")
    if use_cache:
        cached = _latest_payload(fetches, "cache", "cached")
        resolved = resolved.join(cached, "registry_id", "left")
    else:
        resolved = resolved.withColumn("cached", F.lit(None).cast("string"))
    return resolved.select(
        "registry_id",
        F.coalesce("fresh", "cached").alias("payload"),
        F.when(F.col("fresh").isNotNull(), F.lit("api"))
        .when(F.col("cached").isNotNull(), F.lit("cache"))
        .alias("origin"),
    )


def check_failures(resolved: DataFrame, max_failed_pct: float) -> tuple[int, int]:
    """Raise when more than ``max_failed_pct`` percent of keys have no payload."""
    row = resolved.agg(
        F.count(F.lit(1)).alias("keys"), F.count_if(F.col("payload").isNull()).alias("failed")
    ).first()
    keys, failed = int(row["keys"]), int(row["failed"])
    if keys and failed * 100.0 / keys > max_failed_pct:
        raise TooManyFailedFetches(f"{failed} of {keys} members have no history payload")
    return keys, failed


def flatten_history(resolved: DataFrame, extracted_at: datetime) -> DataFrame:
    """One text row per element of each resolved payload's event array."""
    events = F.when(
        F.col("origin") == "api", F.from_json("payload", _WRAPPED)[PAYLOAD_ARRAY_FIELD]
    ).otherwise(F.from_json("payload", _EVENTS))
    exploded = resolved.where(F.col("payload").isNotNull()).select(
        F.col("registry_id").cast("bigint").alias("queried_id"),
        "origin",
        F.posexplode(events).alias("event_position", "e"),
    )
    return exploded.select(
        *[F.col(f"e.{src}").alias(dst) for src, dst in EVENT_FIELDS],
        "queried_id",
        F.col("event_position").cast("int"),
        F.lit(extracted_at).cast("timestamp").alias("extracted_at"),
        "origin",
    )


def history_snapshot(
    raw_ledger: DataFrame,
    fetches: DataFrame,
    extracted_at: datetime,
    use_cache: bool = True,
    max_failed_pct: float = 1.0,
) -> DataFrame:
    """Resolve and flatten the members' history; fails when too many fetches are missing."""
    keys = stored(history_keys(raw_ledger), "history-keys")  # one pass over the ledger for the check and the events
    resolved = resolve_payloads(keys, fetches, use_cache)
    check_failures(resolved, max_failed_pct)
    return flatten_history(resolved, extracted_at)
