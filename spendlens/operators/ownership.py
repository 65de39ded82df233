"""Ownership chains from companies to their ultimate owners.

The walk is a bounded breadth-first expansion: each round joins the frontier
(walks ending at a company partner) with the edge table, emits one row per
edge, and keeps as the next frontier only company partners not yet on the walk
while depth is below the cap. Lineage is cut after every round, so the plan
does not grow with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.privacy import pseudonym
from ..functions.stats import safe_ratio
from .normalize import assign_ids

PATH_SEPARATOR = " -> "
NAMES_SEPARATOR = " | "

CHAIN_COLUMNS = ("company_id", "legal_name", "depth", "path", "partner_type", "partner_id", "partner_name",
                 "role", "stake_pct", "is_ultimate_owner")


def _walk_links(companies: DataFrame, edges: DataFrame, max_depth: int, cut_lineage) -> DataFrame:
    """Every edge on every distinct walk, with the companies before it and the product of the stakes up to it."""
    links = edges.select("company_id", "partner_type", "partner_id", "partner_name", "role", "stake_pct").distinct()
    frontier = companies.select(
        F.col("company_id").alias("start_id"), F.col("legal_name"),
        F.col("company_id").alias("visit_id"), F.array(F.col("company_id")).alias("walk"), F.lit(1).alias("depth"),
        F.lit(1.0).alias("held"),
    )
    levels = []
    edge_cols = ["partner_type", "partner_id", "partner_name", "role", "stake_pct"]
    for _ in range(max_depth):
        step_edges = links.select(F.col("company_id").alias("_owned"), *[F.col(c).alias(f"_e_{c}") for c in edge_cols])
        step = frontier.join(step_edges, F.col("visit_id") == F.col("_owned"), "inner").select(
            "start_id", "legal_name", "walk", "depth", *[F.col(f"_e_{c}").alias(c) for c in edge_cols],
            (F.col("held") * F.coalesce(F.nanvl("_e_stake_pct", F.lit(0.0)), F.lit(0.0)) / 100).alias("held"),
        )
        step = cut_lineage(step)
        levels.append(step)
        frontier = step.where(
            (F.col("partner_type") == "company")
            & ~F.array_contains(F.col("walk"), F.col("partner_id"))
            & (F.col("depth") < max_depth)
        ).select(
            "start_id", "legal_name", F.col("partner_id").alias("visit_id"),
            F.array_append(F.col("walk"), F.col("partner_id")).alias("walk"), (F.col("depth") + 1).alias("depth"),
            "held",
        )
        if frontier.isEmpty():
            break
    rows = levels[0]
    for lvl in levels[1:]:
        rows = rows.unionByName(lvl)
    return rows


def resolve_ownership(companies: DataFrame, edges: DataFrame, max_depth: int = 5,
                      cut_lineage=lambda df: df.checkpoint()) -> DataFrame:
    """One row per edge per distinct walk from every registered company, up to ``max_depth``."""
    return _walk_links(companies, edges, max_depth, cut_lineage).select(
        F.col("start_id").alias("company_id"),
        "legal_name",
        F.col("depth").cast("int").alias("depth"),
        F.concat(F.array_join("walk", PATH_SEPARATOR), F.lit(PATH_SEPARATOR), F.col("partner_name")).alias("path"),
        "partner_type", "partner_id", "partner_name", "role", "stake_pct",
        (F.col("partner_type") == "person").alias("is_ultimate_owner"),
    )


def ownership_paths(chains: DataFrame) -> DataFrame:
    """Every link ordered by company, depth and path, numbered in that order."""
    columns = ["company_id", "legal_name", "depth", "path", "partner_name", "role", "stake_pct"]
    return assign_ids(chains.select(columns), ["company_id", "depth", "path"], "seq").select("seq", *columns)


def common_owners(chains: DataFrame) -> DataFrame:
    """Ultimate owners reached from more than one distinct company, with the companies' names."""
    owners = chains.where("is_ultimate_owner")
    return owners.groupBy(F.col("partner_name").alias("owner_name"), F.col("partner_id").alias("owner_id")).agg(
        F.count_distinct("company_id").alias("companies"),
        F.array_join(F.array_sort(F.collect_set("legal_name")), NAMES_SEPARATOR).alias("company_names"),
    ).where(F.col("companies") > 1)


def spend_by_owner(entries: DataFrame, chains: DataFrame) -> DataFrame:
    """Ledger spend per ultimate owner through the 8-digit root of 14-digit supplier tax ids.

    Entries are first reduced to one row per root (count and net), so a root holding a
    large share of the ledger costs one row, not a skewed join; each (root, owner) link
    is distinct, so an entry counts once per owner however many branches or paths lead there.
    """
    by_root = company_spend(entries)
    links = chains.where("is_ultimate_owner").select(
        F.substring("company_id", 1, 8).alias("root"), "partner_name", "partner_id"
    ).distinct()
    joined = by_root.join(links, "root", "inner")
    return joined.groupBy(F.col("partner_name").alias("owner_name"), F.col("partner_id").alias("owner_id")).agg(
        F.sum("_entries").cast("bigint").alias("entries"), F.sum("_net").cast("decimal(38,2)").alias("total_net")
    )


def indirect_owners(chains: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` ultimate owners reached through at least one holding (depth > 1)."""
    return (
        chains.where(F.col("is_ultimate_owner") & (F.col("depth") > 1))
        .orderBy(F.col("depth").desc(), F.col("company_id"), F.col("path"))
        .limit(k)
        .select("company_id", "legal_name", "path", "depth")
    )


def company_spend(entries: DataFrame, *by: str) -> DataFrame:
    """Entries and net per company root (8 digits of a 14-digit supplier tax id) and the ``by`` columns."""
    return entries.where(F.length("supplier_tax_id") == 14).groupBy(F.substring("supplier_tax_id", 1, 8).alias("root"), *by).agg(
        F.count(F.lit(1)).alias("_entries"), F.sum("net").alias("_net"))


def competing_suppliers(entries: DataFrame, chains: DataFrame) -> DataFrame:
    """Owners of several companies paid in one expense category, and the share of the category's money they concentrate.

    Entries are reduced to company, category and member before owners are joined. An entry counts once for each of its
    owners, so totals must not be added over owners.
    """
    owners = chains.where("is_ultimate_owner").select(
        F.substring("company_id", 1, 8).alias("root"), F.col("partner_name").alias("owner_name"), F.col("partner_id").alias("owner_id")).distinct()
    spend = company_spend(entries.where("category_id IS NOT NULL"), "category_id", "member_id")
    shared = spend.join(owners, "root").groupBy("owner_name", "owner_id", "category_id").agg(
        F.count_distinct("root").alias("suppliers"), F.count_distinct("member_id").alias("members"),
        F.sum("_entries").alias("entries"), F.sum("_net").cast("decimal(38,2)").alias("total_net")).where("suppliers >= 2")
    categories = entries.groupBy("category_id").agg(F.sum("net").cast("decimal(38,2)").alias("category_net"))
    return shared.join(categories, "category_id").select(
        "owner_name", "owner_id", "category_id", "suppliers", "members", "entries", "total_net", "category_net",
        safe_ratio(F.col("total_net"), F.col("category_net")).alias("share"))


def attributed_spend(entries: DataFrame, companies: DataFrame, edges: DataFrame, secret: str, max_depth: int = 5,
                     min_stake: float = 0.25, cut_lineage=lambda df: df.checkpoint()) -> DataFrame:
    """Supplier spend of pseudonymised owners of several paid companies, weighted by their stake through all chains.

    An owner's stake in a company adds up over chains to at most 1; among branches of one root the greatest counts.
    """
    links = _walk_links(companies, edges, max_depth, cut_lineage).where("partner_type = 'person'")
    held = links.groupBy("start_id", "partner_name", "partner_id").agg(F.sum("held").alias("held"))
    owners = held.select("partner_name", "partner_id").distinct().withColumn("owner_ref", pseudonym(F.col("partner_name"), F.col("partner_id"), secret))
    stakes = held.join(owners, ["partner_name", "partner_id"]).groupBy("start_id", "owner_ref").agg(
        F.round(F.least(F.sum("held"), F.lit(1.0)), 6).alias("stake"))
    roots = stakes.groupBy("owner_ref", F.substring("start_id", 1, 8).alias("root")).agg(F.max("stake").alias("stake"))
    return company_spend(entries).join(roots.where(F.col("stake") >= min_stake), "root").groupBy("owner_ref").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("_entries").alias("entries"), F.sum("_net").cast("decimal(38,2)").alias("total_net"),
        F.sum(F.col("_net").cast("double") * F.col("stake")).alias("attributed_net")).where("companies >= 2")
