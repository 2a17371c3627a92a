"""Display formatting, the only step in which measures are rounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.measures.catalog import MEASURES, Format

# Decimal places of the stored value that each format displays.
DECIMALS = {
    Format.WHOLE: 0,
    Format.ONE_DECIMAL: 1,
    Format.TWO_DECIMALS: 2,
    Format.PERCENT: 3,
}


def formatted(df: DataFrame) -> DataFrame:
    """Format every measure column as a string so that it displays consistently."""
    formatted_columns = {
        name: _format_measure(name) for name in df.columns if name in MEASURES
    }
    return df.withColumns(formatted_columns)


def _format_measure(name: str) -> Column:
    fmt = MEASURES[name].format
    # Round first, because format_number uses half-even rounding.
    return F.call_function(
        "format_number", F.round(name, DECIMALS[fmt]), F.lit(fmt.value)
    )
