"""Label and free-text cleaning. Labels are trimmed of spaces; tabs and accents are preserved."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName


def normalise_state_code(state: ColumnOrName) -> Column:
    """Trim and uppercase a state code so that case and padding do not split a group."""
    return F.upper(F.trim(state))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def split_clauses(text: ColumnOrName) -> Column:
    """Split text into distinct lowercase clauses with single spaces between words.

    Clauses are delimited by punctuation, symbols or line breaks. A leading "and" or "but" is
    removed.
    """
    normalised = F.regexp_replace(F.lower(text), r"[\h-]+", " ")
    delimited = F.regexp_replace(normalised, r"[^\p{L}\p{M}\p{N}'’ ]+", ".")
    clauses = F.split(
        F.concat(F.lit("."), delimited, F.lit(".")), r" ?\.[ .]*(?:(?:and|but) )?"
    )
    return F.array_distinct(F.array_remove(clauses, ""))
