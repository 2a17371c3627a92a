"""Apply order updates from incremental exports. Each update is a full snapshot of the order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.merging import replace_rows_by_key
from tallyhouse.operators.ranking import get_latest_per_key
from tallyhouse.sources.lazy import LazyTables, Tables

# Maps each incremental monthly export to its target raw table and upsert key. Lines are keyed by
# order, so an order's new lines replace all of its existing lines.
LATER_EXPORTS = {
    "later_orders": ("raw_orders", "order_id"),
    "later_customers": ("raw_customers", "customer_id"),
    "later_order_items": ("raw_order_items", "order_id"),
}


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest exported row per order, tolerating duplicate and out-of-order updates."""
    return get_latest_per_key(updates, "order_id", "exported_at")


def apply_order_updates(raw_orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest version of each order into the initial export."""
    initial_export = raw_orders.withColumn(
        "exported_at", F.lit(None).cast("timestamp_ntz")
    )
    return upsert_by_key(initial_export, get_latest_versions(updates), "order_id")


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``updates``, plus the ``target`` rows whose key is not in ``updates``."""
    return replace_rows_by_key(target, updates.select(key).distinct(), updates)


def apply_later_exports(raw: Tables, exports: Tables) -> Tables:
    """Return the raw tables with any loaded incremental ``exports`` upserted into them."""
    builders = {name: partial(raw.get, name) for name in raw}

    def merge_export(name: str) -> DataFrame:
        raw_name, key = LATER_EXPORTS[name]
        return upsert_by_key(raw[raw_name], exports[name], key)

    for name, (raw_name, _) in LATER_EXPORTS.items():
        if name in exports:
            builders[raw_name] = partial(merge_export, name)
    return LazyTables(builders)
