"""Economic groups: every company belongs to whoever controls it through majority stakes, however long the chain.

A company has at most one controller, so following controllers is a walk without branches. The walk is taken by pointer
doubling: each round joins the pointers with themselves, which doubles the distance covered, so a chain of n companies
takes about log2(n) rounds. Cycles are found first and cut, because their companies would go round for ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .deviation import MONEY, analysis_scope
from ..functions.stats import safe_ratio

HEAD = ("head_type", "head_id", "head_name")


def controllers(edges: DataFrame, majority: float = 50.0) -> DataFrame:
    """Each company's partner with the greatest stake above ``majority`` percent (ties: smallest type, id and name)."""
    held = edges.where(~F.isnan("stake_pct") & (F.col("stake_pct") > majority))
    best = F.min(F.struct((-F.col("stake_pct")).alias("stake"), "partner_type", "partner_id", "partner_name"))
    return held.groupBy("company_id").agg(best.alias("c")).select("company_id", "c.partner_type", "c.partner_id", "c.partner_name")


def _double(pointers: DataFrame) -> DataFrame:
    """Follow each pointer (node, to, steps) by the pointer of the node it leads to; ``moving`` if there was one."""
    ahead = pointers.select(F.col("node").alias("to"), F.col("to").alias("_to"), F.col("steps").alias("_steps"))
    return pointers.join(ahead, "to", "left").select(
        "node", F.coalesce("_to", "to").alias("to"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
        F.col("_to").isNotNull().alias("moving")).checkpoint()


def follow(pointers: DataFrame) -> DataFrame:
    """Pointers to the end of each chain; those that lead into a cycle are still ``moving`` at the end.

    Every round ends the chains of up to twice the length, so a round that ends none has only cycles left.
    """
    before = -1
    while True:
        pointers = _double(pointers)
        moving = pointers.where("moving").count()
        if moving in (0, before):
            return pointers
        before = moving


def _cycle_heads(links: DataFrame) -> DataFrame:
    """(node, low, size): the smallest company and the length of each cycle, from the links between its companies."""
    seen, changed = links.select("node", "to", F.least("node", "to").alias("low")).checkpoint(), True
    while changed:
        ahead = seen.select(F.col("node").alias("to"), F.col("to").alias("_to"), F.col("low").alias("_low"))
        further = seen.join(ahead, "to").select(
            "node", F.col("_to").alias("to"), F.least("low", "_low").alias("low"), (F.col("_low") < F.col("low")).alias("changed")).checkpoint()
        changed = not further.where("changed").isEmpty()
        seen = further.drop("changed")
    sizes = seen.groupBy("low").agg(F.count(F.lit(1)).alias("size"))
    return seen.select("node", "low").join(sizes, "low")


def controlling_groups(companies: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per registered company with the head of its group, the companies on the way there and the group's size.

    The head is the first person reached, else the last company, else the smallest company of the cycle reached.
    """
    control = controllers(edges).checkpoint()
    links = control.where("partner_type = 'company'").select(F.col("company_id").alias("node"), F.col("partner_id").alias("to"))
    pointers = follow(links.withColumn("steps", F.lit(1)))
    circling = pointers.where("moving")
    rings = links.sparkSession.createDataFrame([], "low string, node string, size long")
    if not circling.isEmpty():
        before, reached = -1, circling.select("to").distinct().count()
        while reached != before:  # until only companies on cycles are reached, which reach each other
            circling = _double(circling)
            before, reached = reached, circling.select("to").distinct().count()
        ring = circling.select(F.col("to").alias("node")).distinct()
        rings = _cycle_heads(links.join(ring, "node", "left_semi")).checkpoint()
        pointers = follow(links.join(ring, "node", "left_anti").withColumn("steps", F.lit(1)))
    ends = companies.select("company_id").join(pointers.select(F.col("node").alias("company_id"), "to", "steps"), "company_id", "left").select(
        "company_id", F.coalesce("to", "company_id").alias("last"), F.coalesce("steps", F.lit(0)).alias("steps"))
    person = control.where("partner_type != 'company'").select(F.col("company_id").alias("last"), F.col("partner_id").alias("_person"), "partner_name")
    names = companies.groupBy(F.col("company_id").alias("head_id")).agg(F.min("legal_name").alias("legal_name"))
    heads = (ends.join(rings.withColumnRenamed("node", "last"), "last", "left").join(person, "last", "left")
             .withColumn("head_id", F.coalesce("_person", "low", "last")).join(names, "head_id", "left"))
    is_person = F.col("_person").isNotNull()
    found = heads.select(
        "company_id", F.when(is_person, "person").otherwise("company").alias("head_type"), "head_id",
        F.when(is_person, F.col("partner_name")).otherwise(F.col("legal_name")).alias("head_name"),
        (F.col("steps") + F.coalesce("size", F.lit(1))).cast("int").alias("chain_companies")).checkpoint()
    sizes = found.groupBy(*HEAD).agg(F.count(F.lit(1)).alias("group_size")).select(*[F.col(c).alias(f"_{c}") for c in HEAD], "group_size")
    same = (F.col("head_type") == F.col("_head_type")) & (F.col("head_id") == F.col("_head_id")) & F.col("head_name").eqNullSafe(F.col("_head_name"))
    return found.join(sizes, same).select("company_id", *HEAD, "chain_companies", "group_size")


def member_group_concentration(fact: DataFrame, groups: DataFrame, target_term: int = 57) -> DataFrame:
    """Each member's supplier concentration before and after merging the suppliers of one economic group.

    Both indexes come from the same totals per member and supplier. A supplier that is no registered company is a group
    of its own; entries without a supplier are one supplier, those without a member one member.
    """
    suppliers = analysis_scope(fact, target_term, "comparable").groupBy("member_id", "supplier_key").agg(
        F.max("supplier_tax_id").alias("company_id"), F.sum("net").cast(MONEY).alias("_spend"))
    merged = suppliers.join(groups.select("company_id", *HEAD), "company_id", "left").groupBy(
        "member_id", *HEAD, F.when(F.col("head_type").isNull(), F.col("supplier_key")).alias("_alone")).agg(
        F.count(F.lit(1)).alias("_suppliers"), F.sum("_spend").cast(MONEY).alias("_net"),
        F.sum(F.col("_spend") * F.col("_spend")).alias("_squares"))
    total = F.sum("_net").cast(MONEY)
    return merged.groupBy("member_id").agg(
        total.alias("total_net"), F.sum("_suppliers").alias("suppliers"), F.count(F.lit(1)).alias("groups"),
        safe_ratio(F.sum("_squares"), total * total).alias("supplier_hhi"), safe_ratio(F.sum(F.col("_net") * F.col("_net")), total * total).alias("group_hhi"),
        F.max(F.struct(F.col("_net").alias("net"), F.col("_suppliers").alias("suppliers"))).alias("_top")).select(
        "member_id", "total_net", "suppliers", "groups", "supplier_hhi", "group_hhi", F.col("_top.net").alias("top_group_net"),
        F.col("_top.suppliers").alias("top_group_suppliers"))
