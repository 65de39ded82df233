"""The medallion model of the ledger: bronze -> typed -> dimensions -> fact -> marts -> metric views.

:class:`LedgerModel` builds every layer lazily from the input tables, so a job
asking for one mart plans only what that mart needs and Catalyst prunes the
rest. ``materialize`` writes the fact and the monthly mart to a folder and
reads them back, cutting lineage for jobs that read the layers many times
(the quality gate and the daily refresh).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_PARAMS, LedgerParams
from ..operators import cleaning, deviation, dimensions, fact as fact_ops, metrics
from ..sources import bronze as bronze_src
from ..sources import history as history_src
from ..session import stored
from ..sources.tables import TableFolder


class LedgerModel:
    """All layers of the ledger model over one set of input tables."""

    def __init__(self, spark: SparkSession, ledger_raw: DataFrame, history_fetches: DataFrame,
                 category_rules: DataFrame, publication_breaks: DataFrame,
                 params: LedgerParams = DEFAULT_PARAMS):
        self.spark = spark
        self.ledger_raw = ledger_raw
        self.history_fetches = history_fetches
        self.category_rules = category_rules
        self.publication_breaks = publication_breaks
        self.params = params

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, params: LedgerParams = DEFAULT_PARAMS) -> "LedgerModel":
        t = TableFolder(spark, folder)
        return cls(spark, t.read("ledger_raw"), t.read("history_fetches"), t.read("category_rules"),
                   t.read("publication_breaks"), params)

    # --- landing -----------------------------------------------------------------
    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze rows of the configured years, as a load would write them."""
        raw = bronze_src.raw_for_years(self.ledger_raw, self.params.years)
        return bronze_src.land_bronze(raw, self.params.ingested_at)

    @cached_property
    def history(self) -> DataFrame:
        """The flattened history snapshot (fails when too many fetches are missing)."""
        p = self.params
        return history_src.history_snapshot(self.ledger_raw, self.history_fetches, p.extracted_at,
                                            p.use_cache, p.max_failed_pct)

    # --- silver ------------------------------------------------------------------
    @cached_property
    def typed(self) -> DataFrame:
        return cleaning.type_ledger(self.bronze)

    @cached_property
    def events(self) -> DataFrame:
        return cleaning.type_events(self.history)

    @cached_property
    def spenders(self) -> DataFrame:
        """Who spends, with the latest period and load: all that the member and calendar dimensions need of the ledger."""
        return stored(dimensions.spenders(self.typed), "spenders")

    @cached_property
    def members(self) -> DataFrame:
        """Written and read back, so that the planner knows its size and can broadcast it instead of shuffling the ledger."""
        return stored(dimensions.member_dimension(self.events, self.spenders), "members")

    @cached_property
    def calendar(self) -> DataFrame:
        p = self.params
        return dimensions.calendar_dimension(self.spark, self.spenders, self.publication_breaks,
                                             p.calendar_start, p.calendar_end, p.maturation_months)

    @cached_property
    def categories(self) -> DataFrame:
        return dimensions.category_dimension(self.typed, self.category_rules)

    @cached_property
    def fact(self) -> DataFrame:
        p = self.params
        return fact_ops.build_fact(self.typed, self.members, self.calendar, self.category_rules,
                                   p.target_term, p.amount_tolerance)

    @cached_property
    def suppliers(self) -> DataFrame:
        return dimensions.supplier_dimension(self.typed)

    # --- gold --------------------------------------------------------------------
    @cached_property
    def spending(self) -> DataFrame:
        """The fact's entries and columns that the marts add up, written once so that the ledger is typed once for all of them."""
        return stored(deviation.spending(self.fact, self.params.target_term), "spending")

    @cached_property
    def monthly(self) -> DataFrame:
        p = self.params
        return deviation.member_monthly_deviation(self.spending, p.target_term, p.mad_scale)

    @cached_property
    def ranking(self) -> DataFrame:
        p = self.params
        return deviation.member_deviation_ranking(self.monthly, self.members, self.spending, p.term_start, p.target_term)

    @cached_property
    def party_mart(self) -> DataFrame:
        return deviation.party_deviation(self.monthly, self.members)

    @cached_property
    def concentration(self) -> DataFrame:
        return deviation.spend_concentration(self.spending, self.members, self.params.target_term)

    @cached_property
    def freshness(self) -> DataFrame:
        p = self.params
        return deviation.freshness_report(self.fact, self.calendar, p.now, p.sla_hours, p.target_term)

    # --- metric views ------------------------------------------------------------
    @cached_property
    def member_view(self) -> DataFrame:
        return metrics.member_metrics(self.ranking, self.params.top_n)

    @cached_property
    def party_view(self) -> DataFrame:
        return metrics.party_metrics(self.party_mart, self.params.min_party_members)

    @cached_property
    def category_view(self) -> DataFrame:
        return metrics.category_metrics(self.concentration)

    @cached_property
    def pareto_view(self) -> DataFrame:
        return metrics.supplier_pareto(self.concentration)

    @cached_property
    def context_view(self) -> DataFrame:
        p = self.params
        return metrics.metric_context(self.monthly, self.spenders, self.party_mart, self.publication_breaks, p.now, p.sla_hours)

    def views(self) -> dict[str, DataFrame]:
        return {
            "member_metric_view": self.member_view,
            "party_metric_view": self.party_view,
            "category_metric_view": self.category_view,
            "supplier_pareto_view": self.pareto_view,
            "metric_context_view": self.context_view,
        }

    # --- materialisation -----------------------------------------------------------
    def materialize(self, folder: str, layers=("typed", "members", "fact", "monthly")) -> "LedgerModel":
        """Write the given layers as Parquet tables under ``folder`` and read them back in their place."""
        for name in layers:
            df = getattr(self, name)
            path = f"{folder.rstrip('/')}/{name}"
            # the keys are hashes in hex, which this codec halves
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
            self.__dict__[name] = self.spark.read.parquet(path)
        return self
