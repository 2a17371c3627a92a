"""Joins for skewed keys, and helpers that combine aggregates without a join."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Keys are counted per hash bucket (cell). With this many buckets per partition, replicating the
# non-skewed keys that share a bucket with a hot key grows a table by at most 1/16.
CELLS_PER_PARTITION = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, using null-safe equality.

    Use this when ``df`` may be skewed on the join key. Adaptive query execution (AQE) splits a
    skewed partition only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning, which rules out a plain join next to an aggregate on the same key.
    A null-safe join is partitioned differently from any aggregate or plain join, so it qualifies
    unless it is directly followed by another lookup on the same keys.
    Spark still broadcasts ``lookup_df`` if it is within the auto-broadcast threshold.
    """
    join_keys = [keys] if isinstance(keys, str) else keys
    aliases = {name: f"looked_up_{name}" for name in join_keys}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    spread_by: Column | str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys across many tasks.

    ``how`` is inner, left, left_semi or left_anti, and null keys never match. AQE detects skew by
    compressed size, so it can leave millions of similar rows in one partition. This join makes an
    extra pass over the keys of ``df`` to count them per hash bucket, then splits each bucket into
    parts smaller than an average partition. The counts affect only the partitioning, never the
    result, so a cheaper DataFrame with a similar key distribution can be passed as ``counted``.

    There are at most as many hot buckets as partitions, and they are looked up in a subquery.
    The salt is derived from ``spread_by``, or by default from the input partition ID, which also
    spreads exact duplicates. Either way, a retried task assigns each row the same salt.

    Broadcast joins do not shuffle by key, so they skip the counting and salting.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    if can_broadcast(lookup_df) or (how == "inner" and can_broadcast(df)):
        return df.join(lookup_df, join_keys, how)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    # Cast to string so that equal keys of different numeric types hash to the same bucket.
    string_keys = [F.col(name).cast("string") for name in join_keys]
    bucket = F.pmod(F.xxhash64(*string_keys), F.lit(CELLS_PER_PARTITION * n_partitions))
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    hot_buckets_df = (
        (df if counted is None else counted)
        .groupBy(bucket.alias("cell"))
        .count()
        .select("cell", F.floor(2 * n_partitions * row_fraction).alias("pieces"))
        .filter("pieces > 1")
        .agg(F.map_from_entries(F.collect_list(F.struct("cell", "pieces"))))
    )
    n_salts = F.coalesce(F.try_element_at(hot_buckets_df.scalar(), bucket), F.lit(1))
    salt_source = F.spark_partition_id() if spread_by is None else F.xxhash64(spread_by)

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return input_df.withColumn("_salt", n_salts).withColumn("_salt", salt)

    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("_salt") - 1))
    )
    salted_df = add_salt(df, F.zeroifnull(F.pmod(salt_source, "_salt")))
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_aggregates(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge aggregates that have one row per ``keys`` and no other columns in common.

    Equivalent to a null-safe full outer join, but needs only one shuffle for any number of inputs.
    Without keys, single-row DataFrames are combined into one wide row.
    """
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_all(dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in union_df.columns if name not in keys
    ]
    return union_df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else union_df.distinct()
