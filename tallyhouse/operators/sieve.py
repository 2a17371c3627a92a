"""Bloom filters that prune rows with no matching key before a shuffle.

Each filter is a small table. It has no false negatives but some false positives, so an exact join
or aggregate must follow. Its size is bounded: adding too many keys only raises the false positive
rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum rows in a Bloom filter, each holding a 64-bit word. Effective up to about 20 million keys.
SIEVE_WORDS = 1 << 19


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit key hash. Keys are cast to string to hash equally across numeric types."""
    return F.xxhash64(*(F.col(name).cast("string") for name in keys))


def bloom_filter_join(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose keys may be in ``wanted``, or all other rows with left_anti.

    The rows of ``df`` are not shuffled in either case.
    """
    return _apply_bloom_filter(
        df, wanted.select(key_hash(keys).alias("_hash")), keys, how
    )


def nullify_unmatched_keys(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return all rows, setting ``key`` to null where it is definitely not in ``wanted``."""
    joined_df = bloom_filter_join(df, wanted, [key], "left")
    return joined_df.withColumn(key, F.when(F.isnotnull("_word"), F.col(key))).select(
        *df.columns
    )


def find_duplicate_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key hashes shared by multiple rows. An empty result means all keys are unique."""
    return (
        df.groupBy(key_hash(keys).alias("_hash"))
        .count()
        .filter("count > 1")
        .drop("count")
    )


def find_candidate_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, plus some false positives. Only hashes are shuffled."""
    return _apply_bloom_filter(df, find_duplicate_hashes(df, keys), keys, "left_semi")


def exclude_candidate_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the rows found by :func:`find_candidate_duplicates`, leaving only unique keys."""
    return _apply_bloom_filter(df, find_duplicate_hashes(df, keys), keys, "left_anti")


def _apply_bloom_filter(
    df: DataFrame, hashes_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    word_index, mask = _get_word_and_mask(F.col("_hash"))
    bloom_df = hashes_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = _get_word_and_mask(key_hash(keys))
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), might_contain, how)


def _get_word_and_mask(hash_col: Column) -> tuple[Column, Column]:
    """Return a hash's word index and the mask of the three bits it sets in that word."""
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function(
            "shiftleft", one, F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
        )
        for shift in (40, 46, 52)
    )
    return F.pmod(hash_col, F.lit(SIEVE_WORDS)), bit1.bitwiseOR(bit2).bitwiseOR(bit3)
