"""Jobs that rebuild the staging layer and the warehouse, in full or one table at a time."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count
from tallyhouse.functions.dates import in_period
from tallyhouse.operators.keys import require_key
from tallyhouse.operators.totals import count_table_rows
from tallyhouse.period import Period
from tallyhouse.quality.reconciliation import compute_build_metrics
from tallyhouse.rules import CALENDAR
from tallyhouse.sources.lazy import Tables
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import materialise, get_output_area, temp_workspace
from tallyhouse.sources.tables import TableArea, Update
from tallyhouse.sources.upserts import BUCKET_COLUMN, with_bucket
from tallyhouse.warehouse import star
from tallyhouse.warehouse.model import Warehouse
from tallyhouse.warehouse.staging import (
    REJECTION_TABLES,
    DEFAULT_CLEANING,
    CleaningOptions,
    build_rejection_log,
    build_staging_tables,
)
from tallyhouse.warehouse.versions import apply_later_exports

STAGING = "staging"
WAREHOUSE = "warehouse"


def write_staging(
    staged: Tables,
    output: TableArea,
    table_names: Collection[str] = (),
    run_id: str | None = None,
) -> Tables:
    """Overwrite all staging tables, or only ``table_names``, and return the stored tables.

    The write is skipped if ``run_id`` has already published them.
    """
    area = output.area(STAGING)
    if not area.published_by(run_id):
        with area.update(run_id) as update:
            for name in table_names or staged:
                # Rebalance rejection tables to avoid writing one small file per task.
                df = (
                    staged[name].hint("rebalance")
                    if name in REJECTION_TABLES
                    else staged[name]
                )
                update.replace(name, df)
    return area.tables()


def write_star_table(update: Update, name: str, df: DataFrame) -> None:
    """Overwrite a warehouse table. A null or duplicate key fails the whole update."""
    audit = partial(require_key, key=star.KEYS[name]) if name in star.KEYS else None
    if name == "fact_orders":
        update.withdraw(*star.MERGE_MAINTAINED_TABLES)
    if name in star.MONTH_PARTITIONED_TABLES:
        # The salted join already distributes the facts evenly; they are too large to shuffle twice.
        with_month_df = star.with_purchase_month(df)
        update.replace(name, with_month_df, star.PURCHASE_MONTH, audit, rebalance=False)
    elif name == "dim_customer":
        update.replace(name, with_bucket(df, star.KEYS[name]), BUCKET_COLUMN, audit)
    else:
        update.replace(name, df, audit=audit)


def write_warehouse(
    staged: Tables,
    output: TableArea,
    calendar: Period = CALENDAR,
    run_id: str | None = None,
    audit: Callable[[Warehouse], None] | None = None,
) -> Warehouse:
    """Atomically overwrite all seven warehouse tables and return the stored warehouse.

    ``audit`` runs on the written tables before they are published, and can raise to abort the
    update. The write is skipped if ``run_id`` has already published them.
    """
    area = output.area(WAREHOUSE)
    if not area.published_by(run_id):
        star_tables = star.build_star_schema(area.spark, staged, calendar)
        with temp_workspace(area.spark) as temp_dir, area.update(run_id) as update:
            for name in ("dim_product", "dim_seller", "dim_date", "fact_reviews"):
                write_star_table(update, name, star_tables[name])
            # Join orders to customers once and reuse the result for fact_orders and dim_customer.
            customers_df = staged["customers"].drop("customer_zip_code_prefix")
            joined_df = materialise(
                star.with_customers(staged["orders"], customers_df), temp_dir
            )
            write_star_table(update, "fact_orders", star.build_order_fact(joined_df))
            write_star_table(
                update,
                "dim_customer",
                star.build_customer_dimension_from_stored(joined_df),
            )
            # Join items to the written, validated orders to avoid recomputing them.
            items_df = star.fact_order_items(
                staged["order_items"], update.read("fact_orders")
            )
            write_star_table(update, "fact_order_items", items_df)
            if audit is not None:
                audit(Warehouse(area.spark, update.tables()))
    return Warehouse(area.spark, area.tables())


def build_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Rebuild the six clean and three rejection tables, and return their row counts."""
    staged = build_staging_tables(read_raw(spark, data_dir), cleaning)
    return count_table_rows(write_staging(staged, get_output_area(spark, output_dir)))


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Period = CALENDAR,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Rebuild the staging layer, then the star schema, and return validation metrics."""
    output = get_output_area(spark, output_dir)
    staged = write_staging(
        build_staging_tables(read_raw(spark, data_dir), cleaning), output
    )
    return compute_build_metrics(staged, write_warehouse(staged, output, calendar))


def stg_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the staged orders, quarantining those delivered before their purchase."""
    return _rebuild_staging_tables(
        spark, data_dir, output_dir, "orders", "orders_rejected"
    )["orders"]


def stg_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the staged order items, quarantining those with a non-positive price."""
    staged = _rebuild_staging_tables(
        spark, data_dir, output_dir, "order_items", "order_items_rejected"
    )
    return staged["order_items"]


def stg_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order-level customer rows with standardised cities and states."""
    return _rebuild_staging_tables(spark, data_dir, output_dir, "customers")[
        "customers"
    ]


def rejected_rows_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the three rejection tables, and return all their rows with source and reason."""
    return build_rejection_log(
        _rebuild_staging_tables(spark, data_dir, output_dir, *REJECTION_TABLES)
    )


def dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension with the latest address and first delivered order's date."""
    return _rebuild_warehouse_table(spark, data_dir, output_dir, "dim_customer").drop(
        "has_reordered", BUCKET_COLUMN
    )


def dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension, using English category names where available."""
    return _rebuild_warehouse_table(spark, data_dir, output_dir, "dim_product")


def dim_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the seller dimension with standardised cities and states."""
    return _rebuild_warehouse_table(spark, data_dir, output_dir, "dim_seller")


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the order facts for all statuses, with customer key, date key and delivery outcome.

    Existing ``fact_order_items`` and ``dim_customer`` tables are rebuilt in the same update to keep
    them in sync.
    """
    orders_df = _rebuild_warehouse_table(spark, data_dir, output_dir, "fact_orders")
    return orders_df.drop("exported_at", star.PURCHASE_MONTH)


def fact_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the item facts for valid orders, quarantining items with a non-positive price."""
    items_df = _rebuild_warehouse_table(
        spark, data_dir, output_dir, "fact_order_items", "order_items_rejected"
    )
    return items_df.drop(*star.ORDER_OUTCOME_COLUMNS, star.PURCHASE_MONTH)


def fact_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the review facts, quarantining reviews with an out-of-range score."""
    return _rebuild_warehouse_table(
        spark, data_dir, output_dir, "fact_reviews", "reviews_rejected"
    )


def daily_order_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Rebuild the date dimension, and return it with zero-filled daily order counts."""
    star_tables = star.build_star_schema(
        spark, build_staging_tables(read_raw(spark, data_dir)), calendar
    )
    dates_df = (
        get_output_area(spark, output_dir)
        .area(WAREHOUSE)
        .replace("dim_date", star_tables["dim_date"])
    )
    daily_orders_df = (
        star_tables["fact_orders"]
        .filter(in_period(calendar))
        .groupBy(F.col("purchase_date").alias("date"))
        .agg(row_count("orders"))
    )
    return dates_df.join(F.broadcast(daily_orders_df), "date", "left").select(
        *dates_df.columns, F.zeroifnull("orders").alias("orders_placed")
    )


def _rebuild_staging_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None, *names: str
) -> Tables:
    return write_staging(
        build_staging_tables(read_raw(spark, data_dir)),
        get_output_area(spark, output_dir),
        names,
    )


def _rebuild_warehouse_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    rejection_table: str | None = None,
) -> DataFrame:
    """Write one warehouse table and its rejected rows, keeping existing tables in sync."""
    output = get_output_area(spark, output_dir)
    raw = read_raw(spark, data_dir)
    staged = build_staging_tables(raw)
    with output.area(WAREHOUSE).update() as update:
        existing = update.previous
        if name in star.ORDER_DEPENDENT_TABLES and "fact_orders" in existing:
            _write_derived_table(
                update, name, build_staging_tables(apply_later_exports(raw, existing))
            )
        else:
            write_star_table(update, name, star.build_star_schema(spark, staged)[name])
        if name == "fact_orders":
            for dependent in filter(existing.__contains__, star.ORDER_DEPENDENT_TABLES):
                _write_derived_table(update, dependent, staged)
        if rejection_table is not None:
            write_staging(staged, output, [rejection_table])
    return update.read(name)


def _write_derived_table(update: Update, name: str, staged: Tables) -> None:
    """Write ``fact_order_items`` or ``dim_customer`` from the orders the update will publish."""
    orders_df = update.read("fact_orders")
    if name == "dim_customer":
        df = star.dim_customer(
            orders_df.drop("customer_unique_id"), staged["customers"]
        )
    else:
        df = star.fact_order_items(staged["order_items"], orders_df)
    write_star_table(update, name, df)
