"""Merge incremental order exports into the stored warehouse between full rebuilds.

Stored orders and the tombstones of deleted orders both record their export timestamp, so duplicate
or stale rows are ignored. A merge publishes all its tables atomically, so an interrupted merge is
safe to retry.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.numbers import money
from tallyhouse.functions.orders import is_delivered
from tallyhouse.operators.joins import merge_aggregates, union_all
from tallyhouse.operators.keys import require_key
from tallyhouse.operators.merging import (
    prefilter_by_keys,
    replace_rows_by_key,
    filter_by_keys,
)
from tallyhouse.plans.build import WAREHOUSE, write_star_table
from tallyhouse.sources.lazy import Tables
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import materialise, get_output_area, temp_workspace
from tallyhouse.sources.tables import TableArea, Update
from tallyhouse.sources.upserts import (
    BUCKET_COLUMN,
    prune_partitions,
    upsert,
    upsert_buckets,
)
from tallyhouse.warehouse import star
from tallyhouse.warehouse.dimensions import CUSTOMER
from tallyhouse.warehouse.staging import (
    DEFAULT_CLEANING,
    CleaningOptions,
    clean_orders,
    rejected_orders,
    build_staging_tables,
)
from tallyhouse.warehouse.star import (
    FIRST_PUBLISHED_REVENUE,
    MONTHLY_REVENUE,
    PURCHASE_MONTH,
    REJECTED_ORDERS,
    REMOVED_ORDERS,
)
from tallyhouse.warehouse.versions import get_latest_versions, apply_later_exports

ORDERS = "fact_orders"
LINES = "fact_order_items"
CUSTOMERS = "dim_customer"


def initialise_tables(
    staged: Tables, area: TableArea, derived: Collection[str] = ()
) -> None:
    """Create any missing tables that a merge needs, starting with the initial export's orders."""
    with area.update() as update:
        missing = {ORDERS, REJECTED_ORDERS, *derived}.difference(update.previous)
        if ORDERS in missing:
            orders = star.fact_orders(staged["orders"], staged["customers"])
            rejected = staged["orders_rejected"]
            write_star_table(update, ORDERS, orders)
        else:
            # The build may already have applied exports that corrected some of the rejected orders.
            orders = update.previous[ORDERS]
            rejected = staged["orders_rejected"].join(orders, "order_id", "left_anti")
        if REJECTED_ORDERS in missing:
            update.replace(REJECTED_ORDERS, rejected.hint("rebalance"))
            update.replace(
                REMOVED_ORDERS, orders.select("order_id", "exported_at").limit(0)
            )
        if CUSTOMERS in missing:
            write_star_table(
                update, CUSTOMERS, _persons(update.read(ORDERS), staged["customers"])
            )
        if MONTHLY_REVENUE in missing:
            monthly_revenue = _monthly_revenue(
                update.read(ORDERS), staged["order_items"]
            )
            update.replace(MONTHLY_REVENUE, monthly_revenue)
            update.replace(FIRST_PUBLISHED_REVENUE, update.read(MONTHLY_REVENUE))


def merge_exports(
    exports: DataFrame,
    staged: Tables,
    area: TableArea,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> None:
    """Apply incremental exports to the stored orders and their dependent tables in ``area``.

    An order whose latest version is rejected or has no customer is deleted. Only month partitions
    with changed orders are rewritten, and only affected customers and months are recomputed.
    ``cleaning`` should match the options used to build the warehouse.
    """
    with temp_workspace(area.spark) as temp_dir, area.update() as update:
        changes = materialise(
            _filter_newer_versions(get_latest_versions(exports), update.previous),
            temp_dir,
        )
        if changes.isEmpty():
            return
        cleaned_orders = clean_orders(changes, cleaning, carry=("exported_at",))
        new_orders = materialise(valid_orders(cleaned_orders, staged), temp_dir)
        tombstones = changes.join(new_orders, "order_id", "left_anti").select(
            "order_id", "exported_at"
        )
        for name, df in (
            (REJECTED_ORDERS, rejected_orders(changes)),
            (REMOVED_ORDERS, tombstones),
        ):
            update.replace(
                name,
                replace_rows_by_key(update.previous[name], changes[["order_id"]], df),
            )
        replace_orders(
            update,
            changes.select("order_id", "replaces.*"),
            new_orders,
            staged,
            temp_dir,
        )


def valid_orders(cleaned_orders: DataFrame, staged: Tables) -> DataFrame:
    """Convert a batch of cleaned orders to rows of the order fact table."""
    customers = prefilter_by_keys(staged["customers"], cleaned_orders, ["customer_id"])
    return star.with_purchase_month(star.fact_orders(cleaned_orders, customers))


def replace_orders(
    update: Update,
    old_orders: DataFrame,
    new_orders: DataFrame,
    staged: Tables,
    temp_dir: str,
) -> None:
    """Replace stored orders and update the affected order lines, customers and monthly revenue.

    ``old_orders`` holds the order ID, customer key and month of each row to delete. Both DataFrames
    should be materialised: large tables are first filtered by their keys, which for a small batch
    takes a scan but no shuffle. ``temp_dir`` must outlive the update.
    """

    def get_affected_keys(key: str) -> DataFrame:
        return old_orders.select(key).union(new_orders.select(key)).distinct()

    stored = update.previous
    affected_months = get_affected_keys(PURCHASE_MONTH)
    changed_ids = materialise(get_affected_keys("order_id"), temp_dir)
    upsert(update, ORDERS, changed_ids, new_orders, affected_months, rebalance=False)
    if LINES in stored:
        items = prefilter_by_keys(staged["order_items"], new_orders, ["order_id"])
        lines = star.with_purchase_month(star.fact_order_items(items, new_orders))
        upsert(update, LINES, changed_ids, lines, affected_months, rebalance=False)
    if CUSTOMERS in stored:
        customer_keys = materialise(get_affected_keys(CUSTOMER.key), temp_dir)
        existing_orders = filter_by_keys(stored[ORDERS], customer_keys, [CUSTOMER.key])
        history_columns = "order_id", "customer_id", "order_status", "purchase_date"
        orders = materialise(
            replace_rows_by_key(existing_orders, changed_ids, new_orders).select(
                *history_columns
            ),
            temp_dir,
        )
        customers = prefilter_by_keys(staged["customers"], orders, ["customer_id"])
        updated_customers = materialise(_persons(orders, customers), temp_dir)
        require_key(updated_customers, CUSTOMER.key)
        upsert_buckets(update, CUSTOMERS, customer_keys, updated_customers)
    if MONTHLY_REVENUE in stored:
        orders = prune_partitions(update.read(ORDERS), affected_months)
        restated_revenue = _monthly_revenue(
            orders, filter_by_keys(staged["order_items"], orders, ["order_id"])
        )
        update.replace(
            MONTHLY_REVENUE,
            replace_rows_by_key(
                stored[MONTHLY_REVENUE], affected_months, restated_revenue
            ),
        )


def keep_current(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
    derived: Collection[str] = (CUSTOMERS, MONTHLY_REVENUE),
) -> Tables:
    """Initialise any missing tables, merge in ``raw_order_updates`` and return the tables."""
    raw = read_raw(spark, data_dir)
    area = get_output_area(spark, output_dir).area(WAREHOUSE)
    staged = build_staging_tables(apply_later_exports(raw, area.tables()), cleaning)
    initialise_tables(staged, area, derived)
    merge_exports(raw["raw_order_updates"], staged, area, cleaning)
    return area.tables()


def fact_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Upsert order updates into the order fact table and return its rows with export timestamps."""
    orders = keep_current(spark, data_dir, output_dir, cleaning, derived=())[ORDERS]
    return orders.select(
        "order_id",
        "customer_unique_id",
        "order_status",
        "purchase_date",
        "is_late",
        "delivery_days",
        "exported_at",
    )


def dim_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Upsert customers whose orders were added, reassigned or deleted by incremental exports."""
    tables = keep_current(spark, data_dir, output_dir, cleaning, [CUSTOMERS])
    return tables[CUSTOMERS].drop("has_reordered", BUCKET_COLUMN)


def monthly_revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Restate monthly revenue after order updates and compare it with the first publication."""
    tables = keep_current(spark, data_dir, output_dir, cleaning, [MONTHLY_REVENUE])
    snapshots = [
        tables[FIRST_PUBLISHED_REVENUE].toDF(
            "year_month", "revenue_before", "orders_before"
        ),
        tables[MONTHLY_REVENUE].toDF("year_month", "revenue_after", "orders_after"),
    ]
    return (
        merge_aggregates(snapshots, ["year_month"])
        .fillna(0)
        .selectExpr(
            "year_month",
            "revenue_before",
            "revenue_after",
            "orders_before",
            "orders_after",
            "revenue_before != revenue_after OR orders_before != orders_after AS is_restated",
        )
    )


def _persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return star.dim_customer(orders.drop(CUSTOMER.key), customers)


def _monthly_revenue(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return (
        orders.filter(is_delivered())
        .join(order_items.groupBy("order_id").agg(*sum_columns("price")), "order_id")
        .groupBy(PURCHASE_MONTH)
        .agg(money(F.sum("price")).alias("revenue"), row_count("orders"))
    )


def _filter_newer_versions(versions: DataFrame, stored: Tables) -> DataFrame:
    """Return new orders and newer versions, with any superseded row's keys in ``replaces``."""
    stored_version = F.struct("exported_at", CUSTOMER.key, PURCHASE_MONTH).alias(
        "replaces"
    )
    existing = union_all([stored[ORDERS], stored[REMOVED_ORDERS]]).select(
        "order_id", stored_version
    )
    return versions.join(
        filter_by_keys(existing, versions, ["order_id"]), "order_id", "left"
    ).filter("replaces.exported_at IS NULL OR exported_at > replaces.exported_at")
