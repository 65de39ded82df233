"""Management reports over the wide ledger table: costs, top spenders, weekends, yearly totals,
the monthly pre-aggregate and the mean-deviation top list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import exact_mean, mean_money
from ..functions.text import clean_text

MONEY = "decimal(38,2)"


def mean_monthly_cost(wide: DataFrame) -> DataFrame:
    """Mean of member-month net totals, rounded half away from zero to 2 places."""
    months = wide.groupBy("member_id", "period_year", "period_month").agg(F.sum("net").alias("_total"))
    return months.agg(mean_money(F.sum("_total"), F.count("_total")).alias("mean_monthly_cost"))


def _top(grouped: DataFrame, order: list, k: int) -> DataFrame:
    return grouped.orderBy(*order).limit(k)


def top_members(wide: DataFrame, k: int = 5) -> DataFrame:
    g = wide.groupBy("member_name", "published_party", "published_region").agg(
        F.count(F.lit(1)).alias("entries"),
        mean_money(F.sum("net"), F.count("net")).alias("mean_ticket"),
        F.sum("net").cast(MONEY).alias("total"),
    )
    return _top(g, [F.col("total").desc(), F.col("member_name").asc_nulls_last(),
                    F.col("published_party").asc_nulls_last(), F.col("published_region").asc_nulls_last()], k)


def top_suppliers(wide: DataFrame, k: int = 3) -> DataFrame:
    g = wide.groupBy("supplier_name").agg(F.count(F.lit(1)).alias("entries"), F.sum("net").cast(MONEY).alias("total"))
    return _top(g, [F.col("total").desc(), F.col("supplier_name").asc_nulls_last()], k)


def top_categories(wide: DataFrame, k: int = 3) -> DataFrame:
    g = wide.groupBy("category_name").agg(F.count(F.lit(1)).alias("entries"), F.sum("net").cast(MONEY).alias("total"))
    return _top(g, [F.col("total").desc(), F.col("category_name").asc_nulls_last()], k)


def top_parties(wide: DataFrame, k: int = 3) -> DataFrame:
    g = wide.where(clean_text("published_party").isNotNull()).groupBy("published_party").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("net").cast(MONEY).alias("total"))
    return _top(g, [F.col("total").desc(), F.col("published_party").asc_nulls_last()], k)


def weekend_share(wide: DataFrame) -> DataFrame:
    """Weekend against weekday entries by issue date: count, total and share of entries."""
    dated = wide.where(F.col("issue_time").isNotNull())
    day_type = F.when(F.weekday("issue_time") >= 5, F.lit("weekend")).otherwise(F.lit("weekday"))
    g = dated.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("entries"), F.sum("net").cast(MONEY).alias("total"))
    # at most two rows: the whole-table window is trivial
    return g.select("day_type", "entries", "total",
                    F.round(F.col("entries") * 100.0 / F.sum("entries").over(Window.partitionBy()), 2).alias("pct_entries"))


def yearly_totals(wide: DataFrame) -> DataFrame:
    return wide.groupBy("period_year").agg(F.count(F.lit(1)).alias("entries"), F.sum("net").cast(MONEY).alias("total"))


def monthly_preaggregate(wide: DataFrame) -> DataFrame:
    """Sum and count by member, region, year, month and term (null region is its own group)."""
    return wide.groupBy("member_id", "published_region", "period_year", "period_month", "term").agg(
        F.sum("net").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("entries"))


def mean_deviation_top(monthly: DataFrame, term: int = 57, k: int = 15) -> DataFrame:
    """Members furthest above their region's monthly mean, from the pre-aggregate (or the wide rows aggregated)."""
    spend = monthly.where(F.col("term") == term).groupBy(
        "member_id", "published_region", "period_year", "period_month").agg(F.sum("total").alias("spend"))
    cell = Window.partitionBy("published_region", "period_year", "period_month")
    mean = exact_mean(F.sum("spend").over(cell), F.count(F.lit(1)).over(cell))
    with_mean = spend.select("member_id", "spend", mean.alias("mean"))
    per_member = with_mean.groupBy("member_id").agg(
        F.sum(F.col("spend") - F.col("mean")).cast("double").alias("cumulative_deviation"),
        F.count_if(F.col("spend") > F.col("mean")).alias("months_above"),
    )
    return per_member.orderBy(F.col("cumulative_deviation").desc(), F.col("member_id")).limit(k)


def mean_deviation_top_from_wide(wide: DataFrame, term: int = 57, k: int = 15) -> DataFrame:
    return mean_deviation_top(monthly_preaggregate(wide), term, k)


# --- reference SQL (DuckDB, over the input tables registered as views) ---------------------------
# trimmed text, null when empty: white space and no-break spaces removed at both ends
_T = "NULLIF(regexp_replace({c}, '^[\\t\\n\\x0B\\f\\r \\x{{00A0}}\\x{{2007}}\\x{{202F}}\\x{{FEFF}}]+|[\\t\\n\\x0B\\f\\r \\x{{00A0}}\\x{{2007}}\\x{{202F}}\\x{{FEFF}}]+$', '', 'g'), '')"


def _t(c: str) -> str:
    return _T.format(c=c)


def _int(c: str, default: int | None = None) -> str:
    t = _t(c)
    parsed = f"CASE WHEN {t} ~ '^[+-]?[0-9]+$' THEN TRY_CAST({t} AS INTEGER) END"
    return parsed if default is None else f"CASE WHEN {t} IS NULL THEN {default} ELSE {parsed} END"


WIDE_ROWS_SQL = f"""
WITH coerced AS (
  SELECT
    {_int('member_id')} AS member_id,
    {_t('member_name')} AS member_name,
    {_t('published_party')} AS published_party,
    CASE WHEN {_t('published_region')} <> 'NA' THEN {_t('published_region')} END AS published_region,
    {_int('term', 57)} AS term,
    {_int('category_id')} AS category_id,
    {_t('category_name')} AS category_name,
    {_t('supplier_name')} AS supplier_name,
    NULLIF(regexp_replace(supplier_tax_id, '[^0-9]', '', 'g'), '') AS supplier_tax_id,
    CASE WHEN {_t('net')} IS NULL THEN CAST(0 AS DECIMAL(12,2)) ELSE TRY_CAST({_t('net')} AS DECIMAL(12,2)) END AS net,
    {_int('period_month', 1)} AS period_month,
    {_int('period_year', 2023)} AS period_year,
    CASE WHEN regexp_extract(coalesce({_t('issue_date')}, ''), '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) <> ''
         THEN TRY_CAST(regexp_extract({_t('issue_date')}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) END AS issue_date,
    TRY_CAST(regexp_extract(source_file, '([0-9]{{4}})', 1) AS INTEGER) AS load_year
  FROM ledger_raw
),
kept AS (SELECT * FROM coerced WHERE member_id IS NOT NULL),
names AS (
  SELECT member_id, first(member_name ORDER BY load_year DESC, member_name ASC NULLS LAST) AS member_name
  FROM kept GROUP BY member_id
),
cats AS (
  SELECT category_id, first(category_name ORDER BY load_year DESC, category_name ASC NULLS LAST) AS category_name
  FROM kept WHERE category_id IS NOT NULL GROUP BY category_id
),
wide AS (
  SELECT k.member_id, n.member_name, k.published_party, k.published_region, k.term,
         coalesce(k.supplier_tax_id, '') AS supplier_tax_id, coalesce(k.supplier_name, '') AS supplier_name,
         k.category_id, c.category_name, CAST(k.issue_date AS TIMESTAMP) AS issue_time, k.net,
         k.period_month, k.period_year
  FROM kept k JOIN names n USING (member_id) JOIN cats c USING (category_id)
)
"""

YEARLY_TOTALS_SQL = WIDE_ROWS_SQL + """
SELECT period_year, count(*) AS entries, CAST(sum(net) AS DECIMAL(38,2)) AS total FROM wide GROUP BY period_year
"""

TOP_SUPPLIERS_SQL = WIDE_ROWS_SQL + """
SELECT supplier_name, count(*) AS entries, CAST(sum(net) AS DECIMAL(38,2)) AS total
FROM wide GROUP BY supplier_name ORDER BY total DESC, supplier_name ASC NULLS LAST LIMIT 3
"""

TOP_CATEGORIES_SQL = WIDE_ROWS_SQL + """
SELECT category_name, count(*) AS entries, CAST(sum(net) AS DECIMAL(38,2)) AS total
FROM wide GROUP BY category_name ORDER BY total DESC, category_name ASC NULLS LAST LIMIT 3
"""

TOP_PARTIES_SQL = WIDE_ROWS_SQL + """
SELECT published_party, count(*) AS entries, CAST(sum(net) AS DECIMAL(38,2)) AS total
FROM wide WHERE published_party IS NOT NULL
GROUP BY published_party ORDER BY total DESC, published_party ASC NULLS LAST LIMIT 3
"""

TOP_MEMBERS_SQL = WIDE_ROWS_SQL + """
SELECT member_name, published_party, published_region, count(*) AS entries,
       CAST(round(sum(net) / count(*), 2) AS DECIMAL(38,2)) AS mean_ticket,
       CAST(sum(net) AS DECIMAL(38,2)) AS total
FROM wide GROUP BY member_name, published_party, published_region
ORDER BY total DESC, member_name ASC NULLS LAST, published_party ASC NULLS LAST, published_region ASC NULLS LAST
LIMIT 5
"""

WEEKEND_SHARE_SQL = WIDE_ROWS_SQL + """
SELECT day_type, entries, total, round(entries * 100.0 / sum(entries) OVER (), 2) AS pct_entries
FROM (
  SELECT CASE WHEN isodow(issue_time) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
         count(*) AS entries, CAST(sum(net) AS DECIMAL(38,2)) AS total
  FROM wide WHERE issue_time IS NOT NULL GROUP BY 1
) g
"""

MEAN_MONTHLY_COST_SQL = WIDE_ROWS_SQL + """
SELECT CAST(round(avg(total), 2) AS DECIMAL(38,2)) AS mean_monthly_cost
FROM (SELECT member_id, period_year, period_month, sum(net) AS total FROM wide GROUP BY ALL) m
"""

MONTHLY_PREAGGREGATE_SQL = WIDE_ROWS_SQL + """
SELECT member_id, published_region, period_year, period_month, term,
       CAST(sum(net) AS DECIMAL(38,2)) AS total, count(*) AS entries
FROM wide GROUP BY member_id, published_region, period_year, period_month, term
"""
