"""Helpers for merging a batch of changes into a keyed table."""

from pyspark.sql import DataFrame

from tallyhouse.operators.joins import can_broadcast
from tallyhouse.operators.sieve import bloom_filter_join


def filter_by_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of ``target_df`` whose keys occur in ``batch_df``.

    Use this before an outer or anti join against the target, which would otherwise shuffle the
    whole table. For a small batch, Spark can broadcast the keys and just scan the target. For a
    larger batch, a Bloom filter is applied so that little more than the matching rows is shuffled.
    """
    keys_df = batch_df.select(*keys)
    return prefilter_by_keys(target_df, keys_df, keys).join(
        keys_df.distinct(), keys, "left_semi"
    )


def prefilter_by_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return a superset of :func:`filter_by_keys`, sufficient before an inner join to the batch."""
    return (
        target_df
        if can_broadcast(batch_df)
        else bloom_filter_join(target_df, batch_df, keys)
    )


def filter_new_rows(
    target_df: DataFrame, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose keys are not in ``target_df``."""
    return batch_df.join(filter_by_keys(target_df, batch_df, keys), keys, "left_anti")


def replace_rows_by_key(
    target_df: DataFrame, keys_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Remove the rows of ``target_df`` that match ``keys_df``, then append ``batch_df``.

    This is an idempotent upsert that also deletes any key without a replacement row.
    Target rows that definitely do not match are not shuffled.
    """
    keys = keys_df.columns
    if can_broadcast(keys_df):
        return target_df.join(keys_df, keys, "left_anti").unionByName(batch_df)
    false_positives_df = bloom_filter_join(target_df, keys_df, keys).join(
        keys_df, keys, "left_anti"
    )
    return false_positives_df.unionByName(
        bloom_filter_join(target_df, keys_df, keys, "left_anti")
    ).unionByName(batch_df)
