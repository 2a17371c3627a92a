"""Upserts into partitioned tables without a full rewrite."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merging import replace_rows_by_key, filter_by_keys
from tallyhouse.sources.tables import Update

# Tables without a natural partition column are partitioned by a hash bucket of their key.
BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 32


def upsert(
    update: Update,
    name: str,
    keys: DataFrame,
    source_df: DataFrame,
    affected_partitions: DataFrame,
    rebalance: bool = True,
) -> None:
    """Replace rows matching ``keys`` with ``source_df``, rewriting only the affected partitions.

    ``affected_partitions`` contains only the partition column and must cover every deleted and
    inserted row, so rows can move between partitions. See :meth:`Update.replace` for ``rebalance``.
    """
    if partitions := _collect_partition_values(affected_partitions):
        target_df = update.previous[name].filter(
            F.col(*affected_partitions.columns).isin(partitions)
        )
        update.append(
            name,
            replace_rows_by_key(target_df, keys, source_df),
            dropped=partitions,
            rebalance=rebalance,
        )


def prune_partitions(table: DataFrame, partitions: DataFrame) -> DataFrame:
    """Restrict a table scan to the partition values in the single-column ``partitions``."""
    return table.filter(
        F.col(*partitions.columns).isin(_collect_partition_values(partitions))
    )


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the bucket partition column, computed from a hash of ``key``."""
    return df.withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(key), F.lit(NUM_BUCKETS)).cast("string")
    )


def read_bucketed_rows(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` appears in ``batch``, scanning only the matching buckets."""
    pruned_df = prune_partitions(table, with_bucket(batch, key).select(BUCKET_COLUMN))
    return filter_by_keys(pruned_df, batch, [key]).drop(BUCKET_COLUMN)


def upsert_buckets(
    update: Update, name: str, keys: DataFrame, source_df: DataFrame
) -> None:
    """Run :func:`upsert` on a table bucketed by the single column of ``keys``."""
    (key,) = keys.columns
    upsert(
        update,
        name,
        keys,
        with_bucket(source_df, key),
        with_bucket(keys, key).select(BUCKET_COLUMN),
    )


def _collect_partition_values(partitions: DataFrame) -> list[str]:
    return [value for (value,) in partitions.dropna().distinct().collect()]
