"""Parsing and validation of order items from raw CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules

LOADED = "loaded"
LINE_KEY = ["file_name", "line_no"]

# Regex pattern and data type of each field, in CSV column order.
_ID_PATTERN = "[0-9a-f]{32}"
_AMOUNT_PATTERN = r"(?:-?[0-9]{1,10}(?:\.[0-9]{1,2})?)?"
FIELDS = {
    "order_id": (_ID_PATTERN, "string"),
    "order_item_id": ("[0-9]{1,9}", "int"),
    "product_id": (_ID_PATTERN, "string"),
    "seller_id": (_ID_PATTERN, "string"),
    "price": (_AMOUNT_PATTERN, "decimal(12,2)"),
    "freight_value": (_AMOUNT_PATTERN, "decimal(12,2)"),
}

# Any field may be quoted, and the line may end in a carriage return.
VALID_LINE_PATTERN = (
    r"\A"
    + ",".join(f'(?:"{pattern}"|{pattern})' for pattern, _ in FIELDS.values())
    + r"\r?\z"
)


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Label each non-header line with an ``outcome`` and parse well-formed ones into typed columns.

    Lines from redelivered files are deduplicated. Malformed lines are flagged, never repaired or
    silently dropped.
    """
    line = F.col("line")
    fields = F.when(
        line.rlike(VALID_LINE_PATTERN),
        F.split(F.regexp_replace(line, '["\r]', ""), ","),
    )
    typed_columns = {
        name: F.nullif(F.get("fields", index), F.lit("")).cast(dtype)
        for index, (name, (_, dtype)) in enumerate(FIELDS.items())
    }
    outcome = (
        F.when(F.isnull("fields"), "malformed")
        .when(F.isnull("price"), "missing_price")
        .when(F.col("price") <= 0, rules.NON_POSITIVE_PRICE)
        .otherwise(LOADED)
    )
    return (
        lines.filter("line_no != 1")
        .select(*LINE_KEY, "line")
        .distinct()
        # Explode blocks predicate pushdown; a filter on outcome would rerun the regex for each use.
        .withColumn("fields", F.explode(F.array(fields)))
        .withColumns(typed_columns)
        .select(*LINE_KEY, "line", outcome.alias("outcome"), *FIELDS)
    )
