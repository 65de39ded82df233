"""Data-quality checks over the built layers.

Each check returns its violating rows: no rows means pass. The quality gate runs
them all, stores each check's violations, and summarises failures by severity;
an error-level failure blocks publication.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import exact_median
from ..functions.text import clean_text, hours_between, local_timestamp, to_integer
from ..session import stored
from .deviation import MONEY, analysis_scope
from .fact import point_in_time_join, reference_time
from .schemas import declared_schema

ERROR = "error"
WARN = "warn"


# --- generic checks ------------------------------------------------------------------
def check_grain(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key combinations occurring more than once (nulls equal), with their text form."""
    text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
        .select(F.lit(table).alias("table_name"), text.alias("key_value"), "occurrences")
    )


def check_not_null(df: DataFrame, table: str, column: str, ref: str) -> DataFrame:
    """Rows whose ``column`` is null, identified by ``ref``."""
    return df.where(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(ref).cast("string").alias("row_ref"),
    )


def check_relationship(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                       relation: str, severity: str = ERROR, links: DataFrame | None = None) -> DataFrame:
    """Non-null foreign keys with no parent row.

    Keys are made distinct before they are compared, so a key that many rows share costs one row; they are taken from
    ``links`` where the child's keys are already stored. The missing ones are stored, so that the child is not read for
    rows when there are none, and not shuffled when they are few.
    """
    keys = parent.select(F.col(parent_col).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    used = (child if links is None else links).select(F.col(child_col).alias("_child")).where(F.col("_child").isNotNull()).distinct()
    missing = stored(used.join(keys, F.col("_child") == F.col("_parent"), "left_anti"), "missing-keys")
    return child.join(missing, F.col(child_col) == F.col("_child"), "left_semi").select(
        F.lit(relation).alias("relation"), F.lit(severity).alias("severity"), "entry_key",
        F.col(child_col).cast("string").alias("child_value"),
    )


def check_contract(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Columns missing, extra or of another type against each declared schema."""
    problems = []
    for name, df in tables.items():
        declared = {f.name: f.dataType.simpleString() for f in declared_schema(name).fields}
        actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for col, typ in declared.items():
            if col not in actual:
                problems.append((name, col, "missing"))
            elif actual[col] != typ:
                problems.append((name, col, "type"))
        for col in actual:
            if col not in declared:
                problems.append((name, col, "extra"))
    schema = "table_name string, column_name string, problem string"
    return spark.createDataFrame(problems, schema)


def check_domains(typed_ledger: DataFrame) -> DataFrame:
    """Typed rows with a month outside 1-12 or a year before 2000."""
    month = typed_ledger.where(~F.col("period_month").between(1, 12)).select(
        F.lit("typed_ledger").alias("table_name"), F.lit("period_month").alias("column_name"),
        F.lit("domain").alias("problem"))
    year = typed_ledger.where(F.col("period_year") < 2000).select(
        F.lit("typed_ledger").alias("table_name"), F.lit("period_year").alias("column_name"),
        F.lit("domain").alias("problem"))
    return month.unionByName(year)


def check_source_freshness(spark: SparkSession, sources: dict[str, tuple[DataFrame, str, float, float]],
                           now: datetime) -> DataFrame:
    """Sources whose newest load is older than their warn limit, with level warn or error."""
    frames = []
    for name, (df, column, warn, error) in sources.items():
        age = hours_between(F.lit(now).cast("timestamp"), F.max(column))
        frames.append(
            df.agg(age.alias("age_hours")).where(F.col("age_hours") > warn).select(
                F.lit(name).alias("source"), "age_hours",
                F.when(F.col("age_hours") > error, F.lit(ERROR)).otherwise(F.lit(WARN)).alias("level"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_sla(freshness: DataFrame) -> DataFrame:
    return freshness.where(~F.col("within_sla")).select("table_name", "newest_ingestion", "age_hours")


# --- reconciliations ---------------------------------------------------------------------
def reconcile_fact(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """One row with the six figures when fact and bronze differ in rows, distinct keys or net.

    Distinct keys are counted only if the sums of the keys' hashes differ, or rows or net do: equal keys need no shuffle.
    """
    def totals(rows: DataFrame, net: Column, name: str) -> DataFrame:
        return rows.agg(F.struct(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("entry_key").cast("decimal(20,0)")).alias("keys"),
                                 F.sum(net).cast(MONEY).alias("net")).alias(name))

    # one row each, and none or one left
    differing = stored(totals(bronze, F.col("net").try_cast("decimal(14,2)"), "a").crossJoin(totals(fact, F.col("net"), "b"))
                       .where(~F.col("a").eqNullSafe(F.col("b"))).select(F.lit(True).alias("_differ")), "differing-totals")
    bronze, fact = bronze.crossJoin(F.broadcast(differing)), fact.crossJoin(F.broadcast(differing))
    of_bronze = bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct("entry_key").alias("bronze_keys"),
        F.sum(F.col("net").try_cast("decimal(14,2)")).cast(MONEY).alias("bronze_net"))
    of_fact = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("entry_key").alias("fact_keys"),
                       F.sum("net").cast(MONEY).alias("fact_net"))
    # one row each
    figures = of_bronze.crossJoin(of_fact).select(
        "bronze_rows", "fact_rows", "bronze_keys", "fact_keys", "bronze_net", "fact_net")
    differs = (
        (F.col("bronze_rows") != F.col("fact_rows"))
        | (F.col("bronze_keys") != F.col("fact_keys"))
        | ~F.col("bronze_net").eqNullSafe(F.col("fact_net"))
    )
    return figures.where(differs)


def reconcile_mart(fact: DataFrame, monthly_mart: DataFrame, target_term: int = 57) -> DataFrame:
    """One row when the monthly mart's net differs from the fact's in the same scope."""
    mart = monthly_mart.agg(F.sum("version_net").cast(MONEY).alias("mart_net")).scalar()
    fact_net = analysis_scope(fact, target_term).agg(F.sum("net").cast(MONEY)).scalar()
    return monthly_mart.sparkSession.range(1).select(mart.alias("mart_net"), fact_net.alias("fact_net")).where(
        ~F.col("mart_net").eqNullSafe(F.col("fact_net"))
    )


def reconcile_allocation(monthly_mart: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Member-months and regions whose allocated parts do not add back to their part of the deviation.

    A month's deviation spans all of its versions, so a month split over several regions is due to each of them in
    proportion to its spend, or to its versions when the month's total is zero.
    """
    total = F.max("member_month_total")
    part = F.when(total != 0, F.sum("version_net").cast("double") / total.cast("double")).otherwise(
        F.count(F.lit(1)) / F.max("versions_in_month"))
    g = monthly_mart.groupBy("member_id", "period", "region").agg(
        F.round((F.max("deviation").cast("double") * part).cast("decimal(30,8)"), 4).cast("decimal(38,4)").alias("deviation"),
        F.sum("allocated_deviation").cast("decimal(38,4)").alias("allocated"),
    )
    return g.where(F.abs(F.col("allocated") - F.col("deviation")) > tolerance).select(
        "member_id", "period", "region", "deviation", "allocated"
    )


def reconcile_metric_spend(fact: DataFrame, views: dict[str, tuple[DataFrame, str]], target_term: int = 57,
                           tolerance: float = 0.01) -> DataFrame:
    """Views whose spend differs from the fact's comparable spend by more than the tolerance."""
    fact_spend = analysis_scope(fact, target_term, "comparable").agg(F.sum("net").cast(MONEY)).scalar()
    frames = [
        df.agg(F.sum(col).cast(MONEY).alias("view_spend")).select(F.lit(name).alias("view_name"), "view_spend")
        for name, (df, col) in views.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    out = out.select("view_name", "view_spend", fact_spend.alias("fact_spend"))
    return out.where(
        F.coalesce(F.abs(F.col("view_spend") - F.col("fact_spend")) > tolerance, F.lit(True))
        & ~(F.col("view_spend").isNull() & F.col("fact_spend").isNull())
    )


def reconcile_metric_deviation(party_view: DataFrame, member_view: DataFrame, party_mart: DataFrame,
                               context_view: DataFrame) -> DataFrame:
    """Failed rules among party-vs-member deviation, misattribution balance and context row count."""
    spark = party_view.sparkSession
    party_dev = party_view.agg(F.sum("allocated_deviation")).scalar()
    member_dev = member_view.agg(F.sum("cumulative_deviation")).scalar()
    balance = party_mart.agg(F.sum("overwrite_error")).scalar()
    ctx_rows = context_view.agg(F.count(F.lit(1))).scalar()
    zero = F.lit(0)
    rules = spark.range(1).select(
        F.explode(F.array(
            F.struct(F.lit("party_vs_member").alias("rule"),
                     (F.abs(F.coalesce(party_dev, zero) - F.coalesce(member_dev, zero)) > 1).alias("failed"),
                     F.concat(F.lit("party="), F.coalesce(party_dev.cast("string"), F.lit("null")),
                              F.lit(" member="), F.coalesce(member_dev.cast("string"), F.lit("null"))).alias("detail")),
            F.struct(F.lit("overwrite_balance").alias("rule"),
                     (F.abs(F.coalesce(balance, zero)) > 0.01).alias("failed"),
                     F.concat(F.lit("sum="), F.coalesce(balance.cast("string"), F.lit("null"))).alias("detail")),
            F.struct(F.lit("context_rows").alias("rule"), (ctx_rows != 1).alias("failed"),
                     F.concat(F.lit("rows="), ctx_rows.cast("string")).alias("detail")),
        )).alias("r")
    )
    return rules.where("r.failed").select("r.rule", "r.detail")


# --- completeness and series ---------------------------------------------------------------
def check_expected_years(bronze: DataFrame, fact: DataFrame, years: Sequence[int]) -> DataFrame:
    """Expected years absent from the bronze partitions or from the fact's source files."""
    spark = bronze.sparkSession
    expected = spark.createDataFrame([(int(y),) for y in years], "year int")
    in_bronze = bronze.select(F.col("file_year").alias("year")).distinct()
    in_fact = fact.select(F.regexp_extract("source_file", r"([0-9]{4})", 1).try_cast("int").alias("year")).distinct()
    missing_b = expected.join(in_bronze, "year", "left_anti").select(F.lit("bronze").alias("layer"), "year")
    missing_f = expected.join(in_fact, "year", "left_anti").select(F.lit("fact").alias("layer"), "year")
    return missing_b.unionByName(missing_f)


def missing_periods(fact: DataFrame, target_term: int = 57) -> DataFrame:
    """Month starts between the first and last target-term period that have no entries."""
    scoped = fact.where(F.col("term") == target_term)
    present = scoped.select("period").where(F.col("period").isNotNull()).distinct()
    span = scoped.agg(F.min("period").alias("lo"), F.max("period").alias("hi")).where(F.col("lo").isNotNull())
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("period"))
    return months.join(present, "period", "left_anti")


def _trailing_median(value: str, order: str, partition: Sequence[str] = ()) -> tuple[Column, Column]:
    w = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    prev = w.rowsBetween(-6, -1)
    return F.percentile(F.col(value).cast("double"), F.lit(0.5)).over(prev), F.count(F.lit(1)).over(
        w.rowsBetween(Window.unboundedPreceding, -1))


def series_jumps(fact: DataFrame, breaks: DataFrame, target_term: int = 57, low: float = 0.60,
                 high: float = 1.70) -> DataFrame:
    """Closed months whose spend or active-member count leaves [low, high] x the trailing 6-month median.

    Spend leaves out every category that has a publication break. The series has
    one row per period, so the ordered window over it is tiny.
    """
    broken = F.broadcast(breaks.select(F.col("category_id").cast("int").alias("_b_cat")).distinct())
    scoped = analysis_scope(fact, target_term, "closed").join(
        broken, F.col("category_id") == F.col("_b_cat"), "left")
    per_period = scoped.groupBy("period").agg(
        F.coalesce(F.sum(F.when(F.col("_b_cat").isNull(), F.col("net"))), F.lit(0)).cast("double").alias("spend"),
        F.count_distinct("member_id").cast("double").alias("members"),
    )
    metrics = per_period.select("period", F.explode(F.array(
        F.struct(F.lit("spend").alias("metric"), F.col("spend").alias("value")),
        F.struct(F.lit("members").alias("metric"), F.col("members").alias("value")),
    )).alias("m")).select("period", "m.metric", "m.value")
    median, previous = _trailing_median("value", "period", ["metric"])
    ranked = metrics.select("*", median.alias("trailing_median"), previous.alias("_prev"))
    ratio = F.when(F.col("trailing_median") != 0, F.col("value") / F.col("trailing_median"))
    return ranked.where(F.col("_prev") >= 3).select(
        "period", "metric", "value", "trailing_median", ratio.alias("ratio")
    ).where((F.col("ratio") < low) | (F.col("ratio") > high))


def category_drops(fact: DataFrame, breaks: DataFrame, target_term: int = 57, floor: float = 300000.0,
                   share: float = 0.25) -> DataFrame:
    """Large categories whose closed-month spend falls below ``share`` of the trailing median, unless a break explains it."""
    scoped = fact.where((F.col("term") == target_term) & F.col("is_closed"))
    spend = scoped.groupBy("category_id", "period").agg(F.sum("net").cast(MONEY).alias("_spend"))
    span = scoped.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    categories = scoped.select("category_id").where(F.col("category_id").isNotNull()).distinct()
    # zero-filled grid: each category's own month sequence, generated rather than joined
    grid = categories.select(
        "category_id",
        F.explode(F.sequence(span.select("lo").scalar(), span.select("hi").scalar(),
                             F.expr("interval 1 month"))).alias("period"),
    )
    filled = grid.join(spend, ["category_id", "period"], "left").select(
        "category_id", "period", F.coalesce("_spend", F.lit(0).cast(MONEY)).alias("spend")
    )
    cat_w = Window.partitionBy("category_id")
    filled = filled.withColumn("_cat_median", F.percentile(F.col("spend").cast("double"), F.lit(0.5)).over(cat_w))
    median, previous = _trailing_median("spend", "period", ["category_id"])
    flagged = filled.where(F.col("_cat_median") >= floor).select(
        "*", median.alias("trailing_median"), previous.alias("_prev")
    ).where(
        (F.col("_prev") >= 3) & (F.col("trailing_median") > 0)
        & (F.col("spend").cast("double") < share * F.col("trailing_median"))
    )
    explained = F.broadcast(breaks.select(F.col("category_id").cast("int").alias("_b_cat"), "start_period"))
    return flagged.join(
        explained, (F.col("category_id") == F.col("_b_cat")) & (F.col("period") >= F.col("start_period")), "left_anti"
    ).select("category_id", "period", "spend", "trailing_median")


def vanished_categories(fact: DataFrame, breaks: DataFrame, target_term: int = 57, min_entries: int = 100) -> DataFrame:
    """Categories with many entries in a year and none in the next loaded year, with no break by then."""
    scoped = fact.where(F.col("term") == target_term).select("category_id", F.year("period").alias("year"))
    years = scoped.select("year").where(F.col("year").isNotNull()).distinct()
    counts = scoped.groupBy("category_id", "year").agg(F.count(F.lit(1)).alias("entries"))
    big = counts.where(F.col("entries") >= min_entries)
    nxt = years.select((F.col("year") - 1).alias("year"))
    candidates = big.join(nxt, "year", "left_semi")
    present_next = counts.select(F.col("category_id").alias("_n_cat"), (F.col("year") - 1).alias("_n_year"))
    gone = candidates.join(
        present_next, F.col("category_id").eqNullSafe(F.col("_n_cat")) & (F.col("year") == F.col("_n_year")), "left_anti")
    br = F.broadcast(breaks.select(F.col("category_id").cast("int").alias("_b_cat"), "start_period"))
    explained = (F.col("category_id") == F.col("_b_cat")) & (
        F.col("start_period") <= F.make_date(F.col("year") + 1, F.lit(12), F.lit(31)))
    return gone.join(br, explained, "left_anti").select("category_id", "year", "entries")


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def activity_gaps(fact: DataFrame, target_term: int = 57, min_gap: int = 3) -> DataFrame:
    """Members returning after ``min_gap`` or more empty months among closed target-term periods (warn)."""
    active = analysis_scope(fact, target_term, "closed").select("member_id", "period").distinct()
    w = Window.partitionBy("member_id").orderBy("period")
    prev = F.lag("period").over(w)
    with_prev = active.select("member_id", "period", prev.alias("previous_period"))
    gap = (_month_index(F.col("period")) - _month_index(F.col("previous_period")) - 1).cast("int")
    return with_prev.where(F.col("previous_period").isNotNull()).select(
        "member_id", "period", "previous_period", gap.alias("empty_months")
    ).where(F.col("empty_months") >= min_gap)


def illegal_credits(fact: DataFrame) -> DataFrame:
    """Negative amounts in categories that do not allow credits (unknown categories included)."""
    return fact.where((F.col("net") < 0) & ~F.col("allows_credit")).select(
        "entry_key", "member_id", "category_id", "period", "net"
    )


def inconsistency_rate(fact: DataFrame, limit: float = 0.003) -> DataFrame:
    """One row when the share of inconsistent entries exceeds ``limit``."""
    agg = fact.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_inconsistent")).alias("inconsistent"))
    return agg.select("rows", "inconsistent", (F.col("inconsistent") / F.col("rows")).alias("rate")).where(
        F.col("rate") > limit
    )


# --- SCD checks ----------------------------------------------------------------------------
def check_scd_windows(members: DataFrame) -> DataFrame:
    """Faulty validity windows: empty or inverted, gaps or overlaps, unchanged versions, current counts."""
    w = Window.partitionBy("member_id").orderBy("version", "registry_id")
    prev_to = F.lag("valid_to").over(w)
    same = F.lag("party").over(w).eqNullSafe(F.col("party")) & F.lag("region").over(w).eqNullSafe(F.col("region"))
    first = F.row_number().over(w) == 1
    marked = members.select(
        "member_id", "version",
        (F.col("valid_from") >= F.col("valid_to")).alias("_empty"),
        (~first & (F.col("valid_from") != prev_to)).alias("_gap"),
        (~first & same).alias("_same"),
    )
    faults = marked.select("member_id", "version", F.explode(F.array(
        F.when(F.col("_empty"), F.lit("empty_window")),
        F.when(F.col("_gap"), F.lit("gap_or_overlap")),
        F.when(F.col("_same"), F.lit("unchanged")),
    )).alias("fault")).where(F.col("fault").isNotNull())
    current = members.groupBy("member_id").agg(F.count_if(F.col("is_current")).alias("_n")).where(
        F.col("_n") != 1).select(F.lit("current_count").alias("fault"), "member_id", F.lit(None).cast("int").alias("version"))
    return faults.select("fault", "member_id", "version").unionByName(current)


def _entry_bucket() -> Column:
    return F.pmod(F.xxhash64("entry_key"), F.lit(1 << 16))


def _differing_buckets(stored_keys: DataFrame, recomputed: DataFrame, entries: DataFrame) -> DataFrame:
    """Buckets of entries whose two sets of version keys differ, or where an entry got several versions.

    Only counts and sums of hashes per bucket are compared, so ledgers that agree are never shuffled.
    """
    def digest(rows: DataFrame, key: str, name: str) -> DataFrame:
        return rows.groupBy(_entry_bucket().alias("bucket")).agg(F.struct(
            F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("entry_key", key).cast("decimal(20,0)")).alias("sum")).alias(name))

    rows = entries.groupBy(_entry_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    both = digest(stored_keys, "stored_key", "a").join(digest(recomputed, "recomputed_key", "b"), "bucket", "left").join(rows, "bucket", "left")
    return both.where(~F.col("a").eqNullSafe(F.col("b")) | ~F.col("a.rows").eqNullSafe(F.col("n"))).select("bucket")


def check_point_in_time(fact: DataFrame, typed_ledger: DataFrame, members: DataFrame) -> DataFrame:
    """Entries whose stored version differs from the one recomputed through the registry id."""
    entries = typed_ledger.where(~F.col("is_office")).select("entry_key", "registry_id", "issue_date", "period")

    def recompute(rows: DataFrame) -> DataFrame:
        probe = rows.select(
            "entry_key", "registry_id", F.lit(False).alias("is_office"), F.lit(None).cast("int").alias("member_id"),
            reference_time(F.col("issue_date"), F.col("period")).alias("_t"),
        )
        return point_in_time_join(probe, members).select("entry_key", F.col("version_key").alias("recomputed_key"))

    kept = fact.where(~F.col("is_office")).select("entry_key", F.col("version_key").alias("stored_key"))
    # at most one short row per bucket
    suspects = F.broadcast(stored(_differing_buckets(kept, recompute(entries), entries), "differing-buckets"))
    unsure = _entry_bucket() == F.col("bucket")
    recomputed = recompute(entries.join(suspects, unsure, "left_semi").dropDuplicates(["entry_key"])).withColumnRenamed("entry_key", "_e")
    joined = kept.join(suspects, unsure, "left_semi").join(recomputed, F.col("entry_key") == F.col("_e"), "left")
    return joined.where(~F.col("stored_key").eqNullSafe(F.col("recomputed_key"))).select(
        "entry_key", "stored_key", "recomputed_key")


def single_party_switch(history: DataFrame, terms: Sequence[int] = (56, 57)) -> DataFrame:
    """The member with the smallest registry id whose history has exactly one change of party.

    At most one row: registry_id, switch_time (of the first event with the new party), party_before, party_after.
    """
    events = history.select(
        "queried_id", clean_text("party").alias("party"), to_integer("term").alias("term"),
        clean_text("event_time").try_cast("timestamp_ntz").alias("time"), "event_position",
    ).where(F.col("term").isin(list(terms)) & F.col("party").isNotNull())
    before = F.lag("party").over(Window.partitionBy("queried_id").orderBy("time", "term", "event_position"))
    switches = events.withColumn("before", before).where(F.col("before") != F.col("party"))
    return switches.groupBy(F.col("queried_id").alias("registry_id")).agg(
        F.min("time").alias("switch_time"), F.min("before").alias("party_before"), F.min("party").alias("party_after"),
        F.count(F.lit(1)).alias("_switches"),
    ).where("_switches = 1").drop("_switches").orderBy("registry_id").limit(1)


def check_known_transition(fact: DataFrame, typed_ledger: DataFrame, registry_id: int, switch_time: datetime,
                           party_before: str, party_after: str) -> DataFrame:
    """Entries filed under a registry id that carry the wrong party around a known switch (null never matches)."""
    t = reference_time(F.col("issue_date"), F.col("period"))
    # one member's entries: stored, so that their size is known and the fact is not shuffled for them
    own = stored(typed_ledger.where(F.col("registry_id") == registry_id).select("entry_key"), "own-entries")
    rows = fact.join(own, "entry_key", "left_semi").select("entry_key", t.alias("t"), "party_at_time")
    switch = local_timestamp(switch_time)
    expected = F.when(F.col("t") < switch, F.lit(party_before)).otherwise(F.lit(party_after))
    wrong = F.col("party_at_time").isNull() | (F.col("party_at_time") != expected)
    return rows.select("*", expected.alias("expected_party")).where(F.col("t").isNotNull() & wrong).select(
        "entry_key", "t", "party_at_time", "expected_party")


def attribute_divergence(fact: DataFrame) -> DataFrame:
    """Entries whose published party differs from the party in force at the time (warn)."""
    published = clean_text(F.col("published_party"))
    return fact.where(~F.col("is_office") & ~published.eqNullSafe(F.col("party_at_time"))).select(
        "entry_key", "member_id", "period", F.col("published_party"), "party_at_time")
