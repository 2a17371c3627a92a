"""Jobs that load exports into typed raw tables without cleaning the data."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.merging import filter_new_rows
from tallyhouse.quality.reconciliation import ReconciliationError
from tallyhouse.sources.csv_exports import DEFAULT_LAYOUT, CsvLayout, read_export
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.item_text import FIELDS, LOADED, LINE_KEY, parse_item_lines
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.schemas import EXPORT_SCHEMAS, OPTIONAL_EXPORT_SCHEMAS
from tallyhouse.sources.scratch import materialise, get_output_area, temp_workspace
from tallyhouse.sources.tables import TableArea

RAW = "raw"
LOADED_LINES = "order_lines"
QUARANTINED_LINES = "order_lines_quarantined"


def load_csv_exports(
    spark: SparkSession,
    export_dir: str,
    output_dir: str | None = None,
    control_totals: Mapping[str, int] | None = None,
    layout: CsvLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Load the nine CSV exports in ``export_dir`` into the raw tables, and profile their columns.

    The previous load is replaced atomically, and only if each table's row count matches its entry
    in ``control_totals`` or, if it has none, the record count of its source files. The optional
    later exports, saved slicer settings and trial members are also loaded when present.
    """
    expected_counts = control_totals or {}

    def reconcile_row_count(
        name: str, source_df: DataFrame, loaded_df: DataFrame
    ) -> None:
        actual = loaded_df.count()
        expected = (
            expected_counts[name] if name in expected_counts else source_df.count()
        )
        if actual != expected:
            raise ReconciliationError(
                f"{name}: loaded {actual} rows of {expected} exported"
            )

    area = get_output_area(spark, output_dir).area(RAW)
    fs = FileSystem(spark, export_dir)
    schemas = EXPORT_SCHEMAS | {
        name: schema
        for name, schema in OPTIONAL_EXPORT_SCHEMAS.items()
        if name in layout.file_names or fs.exists(layout.path(export_dir, name))
    }
    with area.update() as update:
        for name, schema in schemas.items():
            path = layout.path(export_dir, name)
            source_df = read_export(
                spark, path, schema, layout, name in layout.single_line
            )
            update.replace(
                name, source_df, audit=partial(reconcile_row_count, name, source_df)
            )
    return union_all(profile_columns(name, update.read(name)) for name in schemas)


def profile_columns(name: str, df: DataFrame) -> DataFrame:
    """Return each column's row count, null count and, for strings, total length in code points."""
    column_stats = []
    for column, dtype in df.dtypes:
        length_sql = (
            f"coalesce(sum(length({column})), 0)"
            if dtype == "string"
            else "bigint(NULL)"
        )
        column_stats.append(
            F.expr(
                f"struct('{column}' AS column_name, count(*) AS row_count, "
                f"count_if({column} IS NULL) AS null_count, {length_sql} AS text_length)"
            )
        )
    profile_df = df.agg(F.array(*column_stats).alias("profile"))
    return profile_df.select(F.lit(name).alias("table_name"), F.inline("profile"))


def load_item_lines(lines_df: DataFrame, area: TableArea) -> DataFrame:
    """Parse text lines, appending valid ones to the typed table and quarantining the rest.

    Returns the outcome of every line processed so far, including earlier loads. Lines are keyed by
    file and line number, so reloading a file is idempotent.
    """
    is_loaded = F.col("outcome") == LOADED
    with temp_workspace(area.spark) as temp_dir, area.update() as update:
        new_df = parse_item_lines(lines_df)
        if LOADED_LINES in update.previous:
            existing_df = union_all(
                update.previous[name] for name in (LOADED_LINES, QUARANTINED_LINES)
            )
            new_df = filter_new_rows(existing_df, new_df, LINE_KEY)
        new_df = materialise(new_df, temp_dir)
        update.append(LOADED_LINES, new_df.filter(is_loaded).select(*LINE_KEY, *FIELDS))
        rejected_df = new_df.filter(~is_loaded).withColumnRenamed("outcome", "reason")
        update.append(QUARANTINED_LINES, rejected_df)
    outcome_dfs = [
        update.read(LOADED_LINES).withColumn("outcome", F.lit(LOADED)),
        update.read(QUARANTINED_LINES).withColumnRenamed("reason", "outcome"),
    ]
    return union_all(outcome_dfs).select(*LINE_KEY, "outcome", *FIELDS)


def load_item_export_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid lines of unvalidated CSV text, and quarantine the rest with a reason."""
    lines_df = read_raw(spark, data_dir)["item_export_lines"]
    return load_item_lines(lines_df, get_output_area(spark, output_dir).area(RAW))
