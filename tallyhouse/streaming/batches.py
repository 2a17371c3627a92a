"""Helpers for applying streaming micro-batches to stored tables."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import sum_columns
from tallyhouse.sources.lazy import Tables
from tallyhouse.sources.scratch import materialise, temp_workspace
from tallyhouse.sources.tables import TableArea, Update

# Takes a micro-batch, the update to write to, and a temp directory that exists until the commit.
BatchHandler = Callable[[DataFrame, Update, str], None]


def process_available_batches(
    stream: DataFrame, area: TableArea, handler: BatchHandler
) -> Tables:
    """Run ``handler`` on all data that has arrived since the last call, and return the tables.

    Spark's checkpoint, stored in the area, records the files in each batch and replays the last
    batch after an interruption. Each batch commits its tables and batch ID atomically, so replays
    are idempotent: an uncommitted batch is reprocessed and a committed one is skipped.
    """

    def process_batch(batch: DataFrame, run_id: str | None = None) -> None:
        if not area.published_by(run_id):
            with temp_workspace(area.spark) as temp_dir, area.update(run_id) as update:
                handler(batch, update, temp_dir)

    query = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(df, f"batch-{batch_id}")
        )
        .option("checkpointLocation", f"{area.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not area.tables():
        # No files have arrived yet. Create empty tables so downstream reads succeed.
        process_batch(area.spark.createDataFrame([], stream.schema))
    return area.tables()


@contextmanager
def static_side(frame: DataFrame, files_per_batch: int | None) -> Iterator[DataFrame]:
    """Yield the static side of a join, materialised for reuse if ``files_per_batch`` is set."""
    if files_per_batch is None:
        yield frame
        return
    with temp_workspace(frame.sparkSession) as temp_dir:
        yield materialise(frame, temp_dir)


def update_running_totals(
    totals: DataFrame | None, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a batch's ``deltas`` to the running ``totals``, if any, returning one row per key."""
    if totals is None:
        return deltas
    metrics = [column for column in deltas.columns if column not in keys]
    return (
        totals.unionByName(deltas)
        .groupBy(*keys)
        .agg(*sum_columns(*metrics))
        .to(totals.schema)
    )
