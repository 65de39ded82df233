"""Runnable jobs of the medallion branch, each taking a session and the folder of input tables.

Jobs that persist a layer write it under a fresh run folder inside the shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_PARAMS, LedgerParams
from ..operators import quality
from ..operators.deviation import spending
from ..session import stored, work_dir
from ..sources import bronze as bronze_src
from ..sources.snapshots import replace_snapshot
from ..sources.tables import TableFolder
from .medallion import LedgerModel


def model(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> LedgerModel:
    return LedgerModel.from_folder(spark, folder, params)


def stored_marts(spark: SparkSession, folder: str, params: LedgerParams, *marts: str) -> LedgerModel:
    """The model with the named marts written once, for jobs that read them several times; they are far smaller than the fact."""
    return model(spark, folder, params).materialize(work_dir(spark, "marts"), marts)


def monthly_model(spark: SparkSession, folder: str, params: LedgerParams) -> LedgerModel:
    """The model with its monthly mart written once, for jobs that need no other mart of the fact.

    Months tell neither suppliers nor categories apart, so those aren't typed, keyed or stored.
    """
    m = model(spark, folder, params)
    entries = spending(m.fact, params.target_term).drop("supplier_key", "category_id")
    m.__dict__["spending"] = stored(entries, "monthly-spending")
    return m.materialize(work_dir(spark, "marts"), ("monthly",))


# --- landing ------------------------------------------------------------------------
def ledger_bronze_load(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Land the configured yearly files into a fresh bronze table and read it back."""
    raw = TableFolder(spark, folder).read("ledger_raw")
    target = work_dir(spark, "bronze")
    bronze_src.load_years(raw, target, list(params.years), params.ingested_at)
    return bronze_src.read_bronze(spark, target)


def year_backfill(spark: SparkSession, folder: str, runs: list[tuple[int, datetime]] | None = None,
                  params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Backfill years one run at a time; return each partition's row count and earliest ingestion."""
    raw = TableFolder(spark, folder).read("ledger_raw")
    target = work_dir(spark, "backfill")
    if runs is None:
        runs = [(y, params.ingested_at) for y in params.years]
    for year, at in runs:
        bronze_src.replace_year(raw, target, year, at)
    return bronze_src.partition_profile(bronze_src.read_bronze(spark, target))


def partition_profile(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows and earliest ingestion per file year of the loaded bronze table."""
    return bronze_src.partition_profile(ledger_bronze_load(spark, folder, params))


def history_bronze_load(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Resolve, flatten and replace the history snapshot; return it read back."""
    return replace_snapshot(model(spark, folder, params).history, work_dir(spark, "history"))


# --- silver and gold layers ---------------------------------------------------------------
def typed_ledger(spark, folder, params=DEFAULT_PARAMS):
    return model(spark, folder, params).typed


def member_version_dimension(spark, folder, params=DEFAULT_PARAMS):
    return model(spark, folder, params).members


def calendar_dimension(spark, folder, params=DEFAULT_PARAMS):
    return model(spark, folder, params).calendar


def category_dimension(spark, folder, params=DEFAULT_PARAMS):
    return model(spark, folder, params).categories


def supplier_dimension(spark, folder, params=DEFAULT_PARAMS):
    return model(spark, folder, params).suppliers


def _write_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def expense_fact_build(spark, folder, params=DEFAULT_PARAMS):
    """Build and write the fact table; return it read back."""
    return _write_read(spark, model(spark, folder, params).fact, "fact")


def member_monthly_deviation(spark, folder, params=DEFAULT_PARAMS):
    return _write_read(spark, model(spark, folder, params).monthly, "monthly")


def member_deviation_ranking(spark, folder, params=DEFAULT_PARAMS):
    return _write_read(spark, stored_marts(spark, folder, params, "monthly").ranking, "ranking")


def party_deviation_mart(spark, folder, params=DEFAULT_PARAMS):
    return _write_read(spark, monthly_model(spark, folder, params).party_mart, "party")


def category_supplier_concentration(spark, folder, params=DEFAULT_PARAMS):
    return _write_read(spark, model(spark, folder, params).concentration, "concentration")


def gold_freshness(spark, folder, params=DEFAULT_PARAMS):
    return model(spark, folder, params).freshness


def member_metric_view(spark, folder, params=DEFAULT_PARAMS):
    return stored_marts(spark, folder, params, "monthly").member_view


def party_metric_view(spark, folder, params=DEFAULT_PARAMS):
    return monthly_model(spark, folder, params).party_view


def category_metric_view(spark, folder, params=DEFAULT_PARAMS):
    return model(spark, folder, params).category_view


def supplier_pareto_view(spark, folder, params=DEFAULT_PARAMS):
    return model(spark, folder, params).pareto_view


def metric_context_view(spark, folder, params=DEFAULT_PARAMS):
    return monthly_model(spark, folder, params).context_view


def period_completeness(spark, folder, params=DEFAULT_PARAMS):
    """How complete each accounting period is against a typical closed one."""
    from ..operators.metrics import period_completeness as completeness
    m = model(spark, folder, params)
    return completeness(m.typed, m.calendar, params.target_term)


def member_drilldown(spark, folder, params=DEFAULT_PARAMS):
    from ..operators.metrics import member_drilldown as drill
    m = stored_marts(spark, folder, params, "monthly")
    alerted = stored(m.member_view.where("alert").select(F.col("member_id").alias("_alerted")), "alerted")
    # ranks and shares are each member's own, so only the alerted members' spending is kept for them
    m.__dict__["concentration"] = m.concentration.join(
        F.broadcast(alerted), F.col("member_id").eqNullSafe(F.col("_alerted")), "left_semi")
    m.materialize(work_dir(spark, "marts"), ("concentration",))
    return drill(m.member_view, m.category_view, m.pareto_view)


def party_leaderboard(spark, folder, params=DEFAULT_PARAMS):
    from ..operators.metrics import party_leaderboard as board
    return board(monthly_model(spark, folder, params).party_view)


# --- checks ----------------------------------------------------------------------------------
GRAINS = {
    "expense_fact_build": ("fact", ["entry_key"]),
    "member_version_dimension": ("members", ["version_key"]),
    "supplier_dimension": ("suppliers", ["supplier_key"]),
    "category_dimension": ("categories", ["category_id"]),
    "calendar_dimension": ("calendar", ["day"]),
    "member_monthly_deviation": ("monthly", ["member_id", "version_key", "period"]),
    "member_deviation_ranking": ("ranking", ["member_id"]),
    "party_deviation_mart": ("party_mart", ["party"]),
    "category_supplier_concentration": ("concentration", ["member_id", "category_id", "supplier_key"]),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def grain_violations(m: LedgerModel) -> DataFrame:
    return _union([quality.check_grain(getattr(m, attr), table, keys) for table, (attr, keys) in GRAINS.items()])


def not_null_violations(m: LedgerModel) -> DataFrame:
    return _union([
        quality.check_not_null(m.fact, "expense_fact_build", "entry_key", "entry_key"),
        quality.check_not_null(m.fact, "expense_fact_build", "member_id", "entry_key"),
        quality.check_not_null(m.fact, "expense_fact_build", "period", "entry_key"),
        quality.check_not_null(m.fact, "expense_fact_build", "version_key", "entry_key"),
        quality.check_not_null(m.members, "member_version_dimension", "version_key", "version_key"),
        quality.check_not_null(m.members, "member_version_dimension", "member_id", "version_key"),
        quality.check_not_null(m.suppliers, "supplier_dimension", "supplier_key", "supplier_key"),
        quality.check_not_null(m.categories, "category_dimension", "category_group", "category_id"),
    ])


def relationship_violations(m: LedgerModel, include_warn: bool = True, links: DataFrame | None = None) -> DataFrame:
    """``links`` may hold the fact's foreign keys alone, where the fact itself is not stored."""
    frames = [
        quality.check_relationship(m.fact, "version_key", m.members, "version_key", "version", links=links),
        quality.check_relationship(m.fact, "supplier_key", m.suppliers, "supplier_key", "supplier", links=links),
        quality.check_relationship(m.fact, "category_id", m.categories, "category_id", "category", links=links),
    ]
    if include_warn:
        frames.append(quality.check_relationship(m.fact, "issue_date", m.calendar, "day", "issue_date", quality.WARN, links))
    return _union(frames)


def contract_violations(m: LedgerModel) -> DataFrame:
    tables = {
        "expense_fact_build": m.fact, "member_version_dimension": m.members, "supplier_dimension": m.suppliers,
        "category_dimension": m.categories, "calendar_dimension": m.calendar, "member_monthly_deviation": m.monthly,
        "member_deviation_ranking": m.ranking, "party_deviation_mart": m.party_mart,
        "category_supplier_concentration": m.concentration, "gold_freshness": m.freshness,
        "member_metric_view": m.member_view,
    }
    return quality.check_contract(m.spark, tables).unionByName(quality.check_domains(m.typed))


def source_freshness_violations(m: LedgerModel) -> DataFrame:
    p = m.params
    return quality.check_source_freshness(m.spark, {
        "ledger": (m.bronze, "ingested_at", p.ledger_warn_hours, p.ledger_error_hours),
        "history": (m.history, "extracted_at", p.history_warn_hours, p.history_error_hours),
    }, p.now)


def metric_spend_violations(m: LedgerModel) -> DataFrame:
    return quality.reconcile_metric_spend(m.fact, {
        "member_metric_view": (m.member_view, "total_spend"),
        "party_metric_view": (m.party_view, "spend"),
        "category_metric_view": (m.category_view, "spend"),
        "supplier_pareto_view": (m.pareto_view, "spend"),
    }, m.params.target_term, m.params.amount_tolerance)


def known_transition_violations(m: LedgerModel, case: tuple[int, datetime, str, str] | None = None) -> DataFrame:
    """``case`` is (registry id, time of the switch, party before, party after); by default one taken from the history."""
    case = case or quality.single_party_switch(m.history).first()
    if case is None:
        return m.spark.createDataFrame([], "entry_key string, t timestamp_ntz, party_at_time string, expected_party string")
    return quality.check_known_transition(m.fact, m.typed, *case)


CHECKS = {
    "grain_check": lambda m: grain_violations(m),
    "not_null_check": lambda m: not_null_violations(m),
    "relationship_check": lambda m: relationship_violations(m),
    "contract_check": lambda m: contract_violations(m),
    "source_freshness_check": lambda m: source_freshness_violations(m),
    "gold_sla_check": lambda m: quality.check_sla(m.freshness),
    "fact_bronze_reconciliation": lambda m: quality.reconcile_fact(m.bronze, m.fact),
    "mart_fact_reconciliation": lambda m: quality.reconcile_mart(m.fact, m.monthly, m.params.target_term),
    "allocation_reconciliation": lambda m: quality.reconcile_allocation(m.monthly, m.params.amount_tolerance),
    "metric_spend_reconciliation": lambda m: metric_spend_violations(m),
    "metric_deviation_reconciliation": lambda m: quality.reconcile_metric_deviation(m.party_view, m.member_view, m.party_mart, m.context_view),
    "expected_years_check": lambda m: quality.check_expected_years(m.bronze, m.fact, m.params.years),
    "missing_periods_check": lambda m: quality.missing_periods(m.fact, m.params.target_term),
    "series_jump_check": lambda m: quality.series_jumps(m.fact, m.publication_breaks, m.params.target_term),
    "category_drop_check": lambda m: quality.category_drops(m.fact, m.publication_breaks, m.params.target_term),
    "vanished_category_check": lambda m: quality.vanished_categories(m.fact, m.publication_breaks, m.params.target_term),
    "activity_gap_check": lambda m: quality.activity_gaps(m.fact, m.params.target_term),
    "illegal_credit_check": lambda m: quality.illegal_credits(m.fact),
    "inconsistency_rate_check": lambda m: quality.inconsistency_rate(m.fact, m.params.inconsistency_limit),
    "scd_window_check": lambda m: quality.check_scd_windows(m.members),
    "point_in_time_check": lambda m: quality.check_point_in_time(m.fact, m.typed, m.members),
    "known_transition_check": lambda m: known_transition_violations(m),
    "attribute_divergence_check": lambda m: quality.attribute_divergence(m.fact),
}

def grain_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Key values occurring more than once in tables of declared unique grain."""
    m = model(spark, folder, params)
    return grain_violations(m)


def not_null_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Nulls in key columns, and categories no rule classifies."""
    m = model(spark, folder, params)
    return not_null_violations(m)


def relationship_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Fact foreign keys without a parent row; issue dates off the calendar only warn."""
    m = model(spark, folder, params)
    links = m.fact.select("version_key", "supplier_key", "category_id", "issue_date")
    return relationship_violations(m, links=stored(links, "links"))


def contract_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Consumer tables against their declared schemas, and typed rows outside declared domains."""
    m = model(spark, folder, params)
    return contract_violations(m)


def source_freshness_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Ledger or history loads older than their warn or error limits."""
    m = model(spark, folder, params)
    return source_freshness_violations(m)


def gold_sla_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Consumer tables built on data older than the freshness SLA."""
    m = model(spark, folder, params)
    return quality.check_sla(m.freshness)


def fact_bronze_reconciliation(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Fact against bronze: rows, distinct keys and exact net total."""
    m = model(spark, folder, params)
    return quality.reconcile_fact(m.bronze, m.fact)


def mart_fact_reconciliation(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Monthly mart net against the fact in the same scope."""
    m = model(spark, folder, params)
    return quality.reconcile_mart(m.fact, m.monthly, m.params.target_term)


def allocation_reconciliation(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Allocated deviation adding back to each member-month's deviation."""
    m = model(spark, folder, params)
    return quality.reconcile_allocation(m.monthly, m.params.amount_tolerance)


def metric_spend_reconciliation(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Spend of four metric views against the fact's comparable spend."""
    m = stored_marts(spark, folder, params, "monthly", "concentration")
    return metric_spend_violations(m)


def metric_deviation_reconciliation(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Party against member deviation, misattribution balance, one context row."""
    m = stored_marts(spark, folder, params, "monthly", "party_mart")
    return quality.reconcile_metric_deviation(m.party_view, m.member_view, m.party_mart, m.context_view)


def expected_years_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Expected years missing from bronze partitions or from the fact's source files."""
    m = model(spark, folder, params)
    return quality.check_expected_years(m.bronze, m.fact, m.params.years)


def missing_periods_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Months without entries inside the target term's span."""
    m = model(spark, folder, params)
    return quality.missing_periods(m.fact, m.params.target_term)


def series_jump_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Closed months whose spend or member count jumps against the trailing median."""
    m = model(spark, folder, params)
    return quality.series_jumps(m.fact, m.publication_breaks, m.params.target_term)


def category_drop_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Large categories collapsing below a quarter of their trailing median."""
    m = model(spark, folder, params)
    return quality.category_drops(m.fact, m.publication_breaks, m.params.target_term)


def vanished_category_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Categories with many entries in a year and none in the next."""
    m = model(spark, folder, params)
    return quality.vanished_categories(m.fact, m.publication_breaks, m.params.target_term)


def activity_gap_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Members returning after three or more empty closed months (warn)."""
    m = model(spark, folder, params)
    return quality.activity_gaps(m.fact, m.params.target_term)


def illegal_credit_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Negative amounts in categories that do not allow credits."""
    m = model(spark, folder, params)
    return quality.illegal_credits(m.fact)


def inconsistency_rate_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Share of entries whose amounts do not add up, above its limit."""
    m = model(spark, folder, params)
    return quality.inconsistency_rate(m.fact, m.params.inconsistency_limit)


def scd_window_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Faulty validity windows of the member dimension."""
    m = model(spark, folder, params)
    return quality.check_scd_windows(m.members)


def point_in_time_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Fact versions differing from a recomputation through the registry id."""
    m = model(spark, folder, params)
    return quality.check_point_in_time(m.fact, m.typed, m.members)


def known_transition_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Entries carrying the wrong party around a known party switch."""
    m = model(spark, folder, params)
    return known_transition_violations(m)


def attribute_divergence_check(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Entries whose published party differs from the party in force (warn)."""
    m = model(spark, folder, params)
    return quality.attribute_divergence(m.fact)


# --- privacy, lineage and sensitivity ----------------------------------------------------------
def mask_tax_id(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Public mask of each distinct raw supplier tax id."""
    from ..operators.privacy import masked_tax_ids
    return masked_tax_ids(TableFolder(spark, folder).read("ledger_raw"))


def redact_person_ids(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Supplier names with embedded person ids redacted."""
    from ..operators.privacy import redacted_names
    return redacted_names(TableFolder(spark, folder).read("ledger_raw"))


def public_role_projection(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """The public view of the typed ledger."""
    from ..operators.privacy import public_projection
    return public_projection(model(spark, folder, params).bronze)


def personal_data_census(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Suppliers per tax-id type and names holding eleven consecutive digits."""
    from ..operators.privacy import personal_data_census as census
    return census(model(spark, folder, params).suppliers)


def table_fingerprint(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Row count and digest of the ranking mart."""
    from ..operators.lineage import table_fingerprint as fingerprint
    return fingerprint(model(spark, folder, params).ranking)


def fact_fingerprint(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Digests of the whole expense fact by bucket of entry keys."""
    from ..operators.lineage import fact_fingerprint as fingerprint
    return fingerprint(model(spark, folder, params).fact)


def published_person_id_scan(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Full person ids in everything that is published, by table and text column."""
    from ..operators.alerts import audit_queue
    from ..operators.privacy import person_id_scan, public_projection
    m = model(spark, folder, params).materialize(work_dir(spark, "published"), layers=("fact", "monthly"))
    t = TableFolder(spark, folder)
    published = {"public_role_projection": public_projection(m.bronze), "member_metric_view": m.member_view, "party_metric_view": m.party_view,
                 "category_metric_view": m.category_view, "supplier_pareto_view": m.pareto_view,
                 "audit_queue": audit_queue(t.read("alert_snapshots"), t.read("auditor_decisions"))}
    scans = [person_id_scan(table, name) for name, table in published.items()]
    return _union([scan for scan in scans if scan is not None])


def top_ranked_member(m: LedgerModel) -> int | None:
    """The member ranked first (smallest id on ties): the default member to trace. Entries without a member id are no member."""
    row = m.ranking.where("member_id IS NOT NULL").orderBy("rank", "member_id").select("member_id").limit(1).collect()
    return int(row[0]["member_id"]) if row else None


def metric_trace(spark: SparkSession, folder: str, member_id: int | None = None,
                 params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    """Trace a member's ranked deviation through the mart and the fact to its largest bronze entries."""
    from ..operators.lineage import trace_metric
    m = model(spark, folder, params)
    m.materialize(work_dir(spark, "trace"), layers=("fact", "monthly"))
    member = member_id if member_id is not None else top_ranked_member(m)
    return trace_metric(member if member is not None else -1, m.ranking, m.monthly, m.fact, m.bronze,
                        params.target_term)


def baseline_sensitivity(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    from ..operators.sensitivity import baseline_sensitivity as sensitivity
    m = monthly_model(spark, folder, params)
    return sensitivity(m.monthly, m.members, params.top_n)


def ranking_agreement(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    from ..operators.sensitivity import baseline_sensitivity as sensitivity, ranking_agreement as agreement
    m = monthly_model(spark, folder, params)
    return agreement(m.monthly, sensitivity(m.monthly, m.members, params.top_n), params.top_n)


def party_sensitivity(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    from ..operators.sensitivity import party_sensitivity as sensitivity
    return sensitivity(monthly_model(spark, folder, params).monthly, params.min_party_members)


def baseline_gap_extremes(spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> DataFrame:
    from ..operators.sensitivity import baseline_gap_extremes as extremes
    return extremes(monthly_model(spark, folder, params).monthly)
