"""Top-k rankings and running totals that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.joins import lookup_join


def top_k(df: DataFrame, k: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``position``.

    Each task keeps its local top ``k`` rows; only the final ``k`` are ranked in one partition.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("position", position)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order_by: ColumnOrName
) -> DataFrame:
    """Return each group's first ``k`` rows sorted by ``order_by``, with a 1-based ``position``.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles at
    most ``k`` rows per task.
    """
    if not keys:
        return top_k(df, k, *order_by)
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def get_latest_per_key(
    df: DataFrame, key: str, version: ColumnOrName, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, along with any ``extra_aggs``.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key]
    latest_df = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), version).alias("latest"), *extra_aggs
    )
    return latest_df.select(key, "latest.*", *latest_df.columns[2:])


def with_bucket_offsets(
    df: DataFrame, keys: Sequence[str], bucket: Column, weight: ColumnOrName
) -> DataFrame:
    """Split each group into ordered buckets and add the bucket's cumulative offset to each row.

    Adds ``bucket``, ``before`` (the total weight of preceding buckets), ``bucket_weight`` and
    ``group_weight``. A running total over a group is then ``before`` plus a window sum within one
    bucket. ``bucket`` must have bounded cardinality, as a single task processes one row per bucket.
    """
    bucketed_df = df.withColumn("bucket", bucket)
    window = Window.partitionBy(*keys)
    bucket_weight = F.col("bucket_weight")
    offsets_df = (
        bucketed_df.groupBy(*keys, "bucket")
        .agg(F.sum(weight).alias("bucket_weight"))
        .withColumn(
            "before",
            F.sum(bucket_weight).over(window.orderBy("bucket")) - bucket_weight,
        )
        .withColumn("group_weight", F.sum(bucket_weight).over(window))
    )
    return lookup_join(bucketed_df, offsets_df, [*keys, "bucket"], "inner")
