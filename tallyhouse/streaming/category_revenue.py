"""Streaming aggregation of order items into monthly revenue per category."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.numbers import money
from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.raw import stream_raw
from tallyhouse.sources.scratch import get_output_area
from tallyhouse.sources.tables import Update
from tallyhouse.streaming.batches import (
    update_running_totals,
    process_available_batches,
    static_side,
)
from tallyhouse.warehouse.dimensions import PRODUCT
from tallyhouse.warehouse.model import open_warehouse
from tallyhouse.warehouse.staging import clean_order_items, rejected_order_items

TOTALS = "category_revenue"
QUARANTINE = "order_items_rejected"


def apply_lines(
    delivered: DataFrame,
    products: DataFrame,
    batch: DataFrame,
    update: Update,
    folder: str,
) -> None:
    """Quarantine order items with invalid prices and add the batch's sales to the running totals.

    Each item is joined to the order and product data available at processing time.
    """
    sales = (
        salted_join(clean_order_items(batch), delivered, "order_id")
        .join(products, "product_id", "left")
        .groupBy("month", "category")
        .agg(
            money(F.sum("price")).alias("revenue"),
            row_count("units_sold"),
            money(F.sum("freight_value")).alias("freight"),
        )
        .select(month_label(), "category", "revenue", "units_sold", "freight")
    )
    update.replace(
        TOTALS,
        update_running_totals(
            update.previous.get(TOTALS), sales, ["year_month", "category"]
        ),
    )
    update.append(QUARANTINE, rejected_order_items(batch).hint("rebalance"))


def stream_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process new order item files and return revenue by month and category."""
    order_items = stream_raw(spark, data_dir, "raw_order_items", files_per_batch)
    area = get_output_area(spark, output_dir).area("streams/category_revenue")
    warehouse = open_warehouse(spark, data_dir)
    orders = warehouse.delivered_orders().select("order_id", "month")
    with static_side(orders, files_per_batch) as delivered_orders:
        handler = partial(
            apply_lines, delivered_orders, warehouse.dimension(PRODUCT, "category")
        )
        return process_available_batches(order_items, area, handler)[TOTALS]
