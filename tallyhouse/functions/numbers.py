"""Monetary amounts, ratios and exact rounding. Division by zero returns null instead of raising."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"


def money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for all monetary results."""
    return as_column(amount).cast(MONEY_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(as_column(amount)), F.lit(0))


def assign_band(value: ColumnOrName, bands: Mapping[float, str]) -> Column:
    """Return a value's band label, given a mapping of inclusive lower bounds to labels."""
    column = as_column(value)
    bands_desc = sorted(bands.items(), reverse=True)
    return F.coalesce(*(F.when(column >= bound, label) for bound, label in bands_desc))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change as a fraction of ``previous``, treating a null ``current`` as 0."""
    return ratio(F.zeroifnull(as_column(current)) - as_column(previous), previous)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide counts or amounts and round once, half away from zero.

    Floating-point division can miss exact ties, and Spark's decimal division rounds implicitly
    before any explicit rounding. Integer division with one extra digit avoids both problems.
    """
    digits = scale + 1
    scaled = as_column(numerator).cast("decimal(32,2)") * 10**digits
    truncated = F.call_function("div", scaled, F.nullifzero(as_column(denominator)))
    return (truncated * F.lit(Decimal(1).scaleb(-digits))).cast(f"decimal(18,{scale})")


def percentage(part: ColumnOrName, total: ColumnOrName, scale: int = 1) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded with :func:`rounded_ratio`."""
    return rounded_ratio(as_column(part) * 100, total, scale)
