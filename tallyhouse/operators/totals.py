"""Helpers for shares of a total, grand total rows and placeholder rows for empty groups."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count
from tallyhouse.operators.joins import union_all


def create_single_row(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns, without starting Python workers."""
    return spark.range(0, 1, 1, 1).select(*columns)


def column_total(metric: str) -> Column:
    """Sum ``metric`` over an aggregated table with one row per month, state or category.

    All rows move to a single partition, so do not use this on tables that grow with the data.
    """
    return F.expr(f"sum({metric}) OVER ()")


def with_total_rows(df: DataFrame, key: str) -> DataFrame:
    """Add a copy of each row with ``is_total`` set to true and ``key`` set to null.

    Grouping by both columns then computes the grand total from the source rows, as distinct counts
    and quantiles require, in the same pass as the groups.
    """
    exploded_df = df.withColumn("is_total", F.explode(F.lit([False, True])))
    return exploded_df.withColumn(key, F.when(~F.col("is_total"), F.col(key)))


def with_empty_groups(
    df: DataFrame, key: str, values: Iterable[str | int]
) -> DataFrame:
    """Add a null-filled placeholder row per value, so each appears when grouping by ``key``."""
    placeholders_df = create_single_row(
        df.sparkSession, F.explode(F.lit(list(values))).alias(key)
    )
    return union_all([df, placeholders_df])


def count_table_rows(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return one row per table with its name and ``row_count``."""
    return union_all(
        df.select(F.lit(name).alias(name_col), row_count("row_count"))
        for name, df in tables.items()
    )
