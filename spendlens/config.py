"""Default parameters of the ledger jobs.

Every job takes a :class:`LedgerParams`; nothing reads the wall clock inside a
transform, so ``now`` and the ingestion instants are explicit.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone

UTC = timezone.utc


@dataclass(frozen=True)
class LedgerParams:
    """Thresholds, windows and clocks shared by the ledger jobs."""

    # yearly files that make up the bronze table
    years: tuple[int, ...] = (2023, 2024, 2025, 2026)
    # instant stamped on a bronze load and on the history snapshot
    ingested_at: datetime = datetime(2026, 11, 3, 6, 0, tzinfo=UTC)
    extracted_at: datetime = datetime(2026, 11, 3, 6, 0, tzinfo=UTC)
    # reading time for freshness, SLA and publication
    now: datetime = datetime(2026, 11, 3, 12, 0, tzinfo=UTC)
    target_term: int = 57
    maturation_months: int = 4
    sla_hours: float = 26.0
    calendar_start: date = date(2022, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    # versions ending on or before this instant do not shape the trajectory
    term_start: datetime = datetime(2023, 2, 1)
    min_party_members: int = 5
    top_n: int = 15
    mad_scale: float = 1.4826
    amount_tolerance: float = 0.01
    inconsistency_limit: float = 0.003
    # history fetch resolution
    use_cache: bool = True
    max_failed_pct: float = 1.0
    # source freshness limits, hours
    ledger_warn_hours: float = 26.0
    ledger_error_hours: float = 48.0
    history_warn_hours: float = 7 * 24.0
    history_error_hours: float = 30 * 24.0
    # ownership walk
    max_depth: int = 5
    extra: dict = field(default_factory=dict)

    def with_(self, **changes) -> "LedgerParams":
        return replace(self, **changes)


DEFAULT_PARAMS = LedgerParams()
