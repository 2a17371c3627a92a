"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.period import Period


def month_index(date_col: str) -> Column:
    """Convert a date to a month index, matching :func:`tallyhouse.period.to_month_index`.

    Jobs group and offset by this small integer, and format labels only for the few result rows.
    """
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def month_start(month_col: str) -> Column:
    """Return the first day of the month for a month index."""
    return F.expr(f"add_months(DATE '2000-01-01', {month_col} - 2000 * 12)")


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as a year-month string, such as ``2017-03``."""
    return F.substring(as_column(date_col).cast("string"), 1, 7)


def month_label(month_col: str = "month", name: str = "year_month") -> Column:
    """Format a month index as a string such as ``2017-03``, aliased to ``name``."""
    return year_month(month_start(month_col)).alias(name)


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def in_period(period: Period | None, date_col: str = "purchase_date") -> Column:
    """Return whether a date falls within the period. Always true if ``period`` is None."""
    if period is None:
        return F.lit(True)
    return F.expr(
        f"{date_col} >= DATE '{period.start}' AND {date_col} <= DATE '{period.end}'"
    )
