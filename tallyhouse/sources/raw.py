"""Batch and streaming readers for the raw tables in an input directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.lazy import LazyTables, Tables
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.tables import TableArea


def read_raw(spark: SparkSession, data_dir: str) -> Tables:
    """Return the input tables by name, with their declared schemas.

    Each is either a table published to ``data_dir`` by the CSV load, or a Parquet file or
    directory named ``<name>.parquet``. Only the tables that a job reads need to exist.
    """
    area = TableArea(spark, data_dir)
    published_tables = area.tables()

    def read_table(name: str) -> DataFrame:
        if name in published_tables:
            return published_tables[name]
        return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{area.root}/{name}.parquet"
        )

    return LazyTables({name: partial(read_table, name) for name in INPUT_SCHEMAS})


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame that reads files as they arrive in ``<name>.parquet``."""
    area = TableArea(spark, data_dir)
    if name in area.tables() or not area.files.exists(data_dir):
        raise FileNotFoundError(
            f"{data_dir} is not a folder in which files of {name} arrive"
        )
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    # File streams need a directory or glob. The braces form a glob that also matches a single file.
    return reader.parquet(f"{area.root}/{{{name}}}.parquet")
