"""Streaming job that tracks the latest order status from out-of-order and duplicate exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.orders import (
    delivered_before_purchase,
    delivery_days,
    late_flag,
)
from tallyhouse.operators.ranking import get_latest_per_key
from tallyhouse.sources.raw import stream_raw
from tallyhouse.sources.scratch import materialise, get_output_area
from tallyhouse.sources.tables import Update
from tallyhouse.sources.upserts import (
    BUCKET_COLUMN,
    read_bucketed_rows,
    upsert_buckets,
    with_bucket,
)
from tallyhouse.streaming.batches import process_available_batches

STATUS = "order_status"
SEEN = "exports_seen"
EXPORT_KEY = ["order_id", "exported_at"]


def apply_exports(batch: DataFrame, update: Update, folder: str) -> None:
    """Deduplicate a batch and upsert the latest state per order, using only affected buckets."""
    snapshot = update.previous
    new_exports = _derive_order_outcomes(batch).distinct()
    if STATUS not in snapshot:
        update.replace(
            SEEN,
            with_bucket(new_exports.select(*EXPORT_KEY), "order_id"),
            BUCKET_COLUMN,
        )
        update.replace(
            STATUS,
            with_bucket(_get_latest_states(new_exports), "order_id"),
            BUCKET_COLUMN,
        )
        return
    seen_keys = read_bucketed_rows(snapshot[SEEN], batch, "order_id")
    new_exports = materialise(
        new_exports.join(seen_keys, EXPORT_KEY, "left_anti"), folder
    )
    update.append(SEEN, with_bucket(new_exports.select(*EXPORT_KEY), "order_id"))
    states = read_bucketed_rows(snapshot[STATUS], new_exports, "order_id").unionByName(
        new_exports
    )
    upsert_buckets(
        update,
        STATUS,
        new_exports.select("order_id").distinct(),
        _get_latest_states(states),
    )


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process new order update files and return the latest state of each order."""
    exports = stream_raw(spark, data_dir, "raw_order_updates", files_per_batch)
    area = get_output_area(spark, output_dir).area("streams/order_status")
    return process_available_batches(exports, area, apply_exports)[STATUS].drop(
        BUCKET_COLUMN
    )


def _derive_order_outcomes(exports: DataFrame) -> DataFrame:
    is_rejected = delivered_before_purchase()
    return exports.select(
        *EXPORT_KEY,
        "order_status",
        is_rejected.alias("is_rejected"),
        F.when(~is_rejected, late_flag()).alias("is_late"),
        F.when(~is_rejected, delivery_days()).alias("delivery_days"),
        F.expr("1L AS exports_seen"),
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    latest = get_latest_per_key(
        states, "order_id", "exported_at", F.sum("exports_seen").alias("seen")
    )
    return latest.drop("exports_seen").withColumnRenamed("seen", "exports_seen")
