"""Publishing metric views as tables, Parquet files and CSV files, with a read-back check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored


def as_text(df: DataFrame) -> DataFrame:
    """Every column as its text form (what a CSV file holds)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def same_rows(original: DataFrame, *copies: DataFrame) -> list[bool]:
    """For each copy, whether it holds the original's rows as a multiset; all are counted in one grouping."""
    names = original.columns
    tables = [table.toDF(*names).withColumn("_table", F.lit(n)) for n, table in enumerate((original, *copies))]
    rows = reduce(DataFrame.unionAll, tables)
    counts = rows.groupBy(*names).agg(*[F.count_if(F.col("_table") == n).alias(f"_n{n}") for n in range(len(tables))])
    same = [F.count_if(F.col(f"_n{n}") != F.col("_n0")) == 0 for n in range(1, len(tables))]
    return list(counts.agg(*[s.alias(f"_same{n}") for n, s in enumerate(same)]).first())


def publish_table(spark: SparkSession, df: DataFrame, database: str, name: str) -> DataFrame:
    df.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def publish_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write values as text with a header row, read them back as text."""
    as_text(df).write.mode("overwrite").option("header", True).csv(path)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in df.columns])
    return spark.read.schema(schema).option("header", True).csv(path)


def publish_metrics(spark: SparkSession, views: dict[str, DataFrame], folder: str,
                    database: str = "spendlens_metrics") -> DataFrame:
    """Export each view in the three formats; one row per (view, format) with rows read back and a match flag."""
    folder = folder.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/tables'")
    results = []
    for name, view in views.items():
        view = stored(view, name)
        table = publish_table(spark, view, database, name)
        parquet = publish_parquet(spark, view, f"{folder}/parquet/{name}")
        csv = publish_csv(spark, view, f"{folder}/csv/{name}")
        matches = same_rows(view, table, parquet) + same_rows(as_text(view), csv)
        results += [(name, form, copy.count(), same)
                    for form, copy, same in zip(("table", "parquet", "csv"), (table, parquet, csv), matches)]
    return spark.createDataFrame(results, "view_name string, format string, rows bigint, matches boolean")
