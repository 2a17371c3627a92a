"""Exact medians and percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count
from tallyhouse.operators.ranking import with_bucket_offsets

# Buckets are 0.001 wide on a log scale, so 18-digit values need fewer than 40,000 buckets.
BUCKETS_PER_LOG_UNIT = 1000


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count``, ``total`` and exact ``median`` of each group's non-null values.

    Spark's built-in ``median`` holds a group's distinct values in one task's memory. This instead
    counts each distinct value, locates the median using narrow value buckets, and sorts only the
    one or two buckets that contain it.
    """
    value = F.col(value_col)
    histogram_df = (
        df.filter(value.isNotNull()).groupBy(*keys, value_col).agg(row_count("copies"))
    )
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    bucketed_df = with_bucket_offsets(histogram_df, keys, bucket, "copies")

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(value_col)
    middle_values_df = (
        bucketed_df.filter(
            "group_weight BETWEEN 2 * before AND 2 * (before + bucket_weight)"
        )
        .withColumn("through", F.col("before") + F.sum("copies").over(bucket_window))
        .filter("group_weight BETWEEN 2 * (through - copies) AND 2 * through")
        .select(*keys, value.alias("middle"))
    )
    return (
        histogram_df.unionByName(middle_values_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("count"),
            F.sum(value * F.col("copies")).alias("total"),
            F.avg("middle").cast("double").alias("median"),
        )
    )


def with_percentile(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percent: int,
    output_col: str,
) -> DataFrame:
    """Add each group's weighted percentile as ``output_col``.

    This is the smallest value whose cumulative weight reaches ``percent`` of the group's total, or
    null if the group has no weight. Each group is sorted in a single task, so the input must be a
    histogram of a low-cardinality value, such as a number of days.
    """
    window = Window.partitionBy(*keys)
    cumulative = F.sum(weight_col).over(window.orderBy(value_col))
    total = F.sum(weight_col).over(window)
    reaches_percentile = (cumulative > 0) & (100 * cumulative >= percent * total)
    candidates_df = histogram_df.withColumn(
        output_col, F.when(reaches_percentile, F.col(value_col))
    )
    return candidates_df.withColumn(output_col, F.min(output_col).over(window))
