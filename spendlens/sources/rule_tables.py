"""Loading the hand-kept rule tables from comma-separated files with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .snapshots import replace_snapshot

RULE_TABLES = {
    "category_rules": "category_id bigint, category_group string, allows_credit boolean, reason string",
    "publication_breaks": "category_id bigint, start_period date, description string, evidence string",
}
UNIQUE = {"category_rules": ["category_id"]}


class FaultyRulesError(ValueError):
    """A rule file breaks its own rules; the stored table is left as it was."""


def read_rule_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One rule file, read in full with its declared types and checked: ids present and, for rules, used once."""
    table = (spark.read.schema(RULE_TABLES[name]).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
             .option("quote", '"').option("escape", '"').option("multiLine", True).option("dateFormat", "yyyy-MM-dd").csv(path))
    texts = {f.name for f in table.schema.fields if f.dataType.simpleString() == "string"}
    try:
        table = table.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in texts else F.col(c) for c in table.columns]).checkpoint()
    except Exception as fault:
        raise FaultyRulesError(f"{name}: a value does not fit its declared type") from fault
    if not table.where("category_id IS NULL").isEmpty():
        raise FaultyRulesError(f"{name}: a row has no category_id")
    if name in UNIQUE and not table.groupBy(*UNIQUE[name]).count().where("count > 1").isEmpty():
        raise FaultyRulesError(f"{name}: a category_id occurs twice")
    return table


def load_rule_tables(spark: SparkSession, files: dict[str, str], target: str) -> DataFrame:
    """Check all files, then replace the stored tables under ``target``; return their rows, marked by ``table_name``."""
    checked = {name: read_rule_table(spark, path, name) for name, path in files.items()}
    stored = [replace_snapshot(table, f"{target.rstrip('/')}/{name}").withColumn("table_name", F.lit(name)) for name, table in checked.items()]
    rows = stored[0]
    for table in stored[1:]:
        rows = rows.unionByName(table, allowMissingColumns=True)
    return rows.select("table_name", *[c for c in rows.columns if c != "table_name"])
