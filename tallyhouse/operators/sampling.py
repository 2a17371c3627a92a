"""Reproducible random assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_bucket_offsets

BUCKETS_PER_STRATUM = 4096


def assign_stratified_arms(
    df: DataFrame, strata: Sequence[str], key: str, arms: Sequence[str], seed: str
) -> DataFrame:
    """Assign each row an ``arm``, round-robin in random order within its stratum.

    Arm sizes within a stratum differ by at most one. The order comes from a seeded hash of the
    unique ``key``, so it is stable across task retries and independent of the input order.
    The starting arm is randomised per stratum, so remainder rows do not all go to the same arm.
    """
    seeded_hash = F.xxhash64(F.lit(seed), key)
    bucketed_df = with_bucket_offsets(
        df, strata, F.pmod(seeded_hash, BUCKETS_PER_STRATUM), F.lit(1)
    )
    bucket_window = Window.partitionBy(*strata, "bucket").orderBy(seeded_hash, key)
    first_arm = F.pmod(F.xxhash64(F.lit(seed), *strata), len(arms))
    arm_index = (
        first_arm + F.col("before") + F.row_number().over(bucket_window)
    ) % len(arms)
    return bucketed_df.select(
        *df.columns, F.get(F.lit(list(arms)), arm_index.cast("int")).alias("arm")
    )
