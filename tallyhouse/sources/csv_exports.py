"""Lossless reading and writing of CSV exports.

Files are RFC 4180 in UTF-8 with a header. An empty field is null and ``""`` is an empty string.
Quoted fields may span lines, so a file is splittable only if its layout declares it single-line.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RECORDS_PER_FILE = 1_000_000

# Required format per type. A plain cast accepts far more and silently rounds, pads or truncates.
TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "decimal(12,2)": r"[+-]?(\d+|\d*\.\d\d?0*)",
    "double": r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d{1,6}0*)?)?)?",
}


@dataclass(frozen=True)
class CsvLayout:
    """CSV layout options that vary by source system.

    Attributes:
        extra_columns: If true, select the declared columns by name and ignore the rest. Otherwise
            the header must list exactly the declared columns in order.
        file_names: File, directory or glob per table, overriding the default ``<table>.csv``.
        single_line: Tables whose fields never contain line breaks, so their files can be split
            across tasks.
    """

    extra_columns: bool = False
    file_names: Mapping[str, str] = field(default_factory=dict)
    single_line: Collection[str] = ()

    def path(self, export_dir: str, table_name: str) -> str:
        """Return the path to a table's export."""
        return f"{export_dir}/{self.file_names.get(table_name, f'{table_name}.csv')}"


DEFAULT_LAYOUT = CsvLayout()


def write_export(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files in the default layout."""
    df.write.options(
        **CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)


def read_export(
    spark: SparkSession,
    path: str,
    schema: str,
    layout: CsvLayout = DEFAULT_LAYOUT,
    splittable: bool = False,
) -> DataFrame:
    """Read a CSV file or directory, enforcing the declared schema.

    Reading fails on a header mismatch, a record with the wrong number of fields, or a value that
    cannot be cast losslessly to its column's type.
    """
    target_schema = StructType.fromDDL(schema)
    reader = spark.read.options(
        **CSV_OPTIONS,
        mode="FAILFAST",
        enforceSchema=False,
        # Spark reads both empty fields and nullValue as null. Use a random sentinel, because the
        # default of "" would also turn quoted empty strings into null.
        nullValue=uuid4().hex,
    )
    if not splittable:
        reader = reader.options(
            multiLine=True, lineSep=_detect_line_separator(spark, path)
        )
    header = reader.csv(path).columns if layout.extra_columns else target_schema.names
    string_schema = StructType([StructField(name, StringType()) for name in header])
    return (
        reader.schema(string_schema).csv(path).select(*map(_strict_cast, target_schema))
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator from the header. Spark's detection alters quoted line breaks."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _strict_cast(column: StructField) -> Column:
    """Validate and cast a string column. The CSV reader would parse ``12,50`` as 1250."""
    name = column.name
    dtype = column.dataType.simpleString()
    raw = F.col(name)
    if dtype == "string":
        return raw
    cast_error = F.raise_error(
        F.concat(F.lit(f"{name} must be {dtype}, but a record has "), raw)
    )
    parsed = F.when(raw.rlike(rf"^ *({TYPE_PATTERNS[dtype]}) *$"), raw.try_cast(dtype))
    return F.when(raw.isNotNull(), F.coalesce(parsed, cast_error)).alias(name)
