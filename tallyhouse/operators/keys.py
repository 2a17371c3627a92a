"""Primary key checks, since Parquet tables cannot declare constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count
from tallyhouse.operators.sieve import find_candidate_duplicates

MAX_ERROR_EXAMPLES = 3


class KeyViolation(ValueError):
    """Raised when a table's key column contains nulls or duplicates."""


def find_key_violations(table: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its ``row_count``."""
    counts_df = table.groupBy(F.col(key).alias("key_value")).agg(row_count("row_count"))
    return counts_df.filter("key_value IS NULL OR row_count > 1")


def require_key(table: DataFrame, key: str) -> None:
    """Raise :class:`KeyViolation` unless ``key`` is unique and non-null."""
    keys_df = table.select(key)
    is_null = F.isnull(key)
    candidates_df = find_candidate_duplicates(keys_df.filter(~is_null), [key]).union(
        keys_df.filter(is_null)
    )
    examples = find_key_violations(candidates_df, key).take(MAX_ERROR_EXAMPLES)
    if examples:
        details = ", ".join(
            f"{row.key_value!r} on {row.row_count} row(s)" for row in examples
        )
        raise KeyViolation(f"{key} must be unique and not null, but found {details}")
