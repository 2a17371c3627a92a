"""The star schema: four dimensions and three facts, built from the staging tables only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.dates import date_key, year_month
from tallyhouse.functions.orders import IS_DELIVERED, is_delivered
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sieve import (
    find_candidate_duplicates,
    exclude_candidate_duplicates,
)
from tallyhouse.period import Period
from tallyhouse.sources.lazy import LazyTables, Tables
from tallyhouse.warehouse.dimensions import CUSTOMER
from tallyhouse.warehouse.versions import LATER_EXPORTS

FACTS = ("fact_orders", "fact_order_items", "fact_reviews")
TABLES = ("dim_date", "dim_customer", "dim_product", "dim_seller", *FACTS)

# Enforced primary keys. Order lines and reviews may contain duplicates.
KEYS = {
    "dim_date": "date_key",
    "dim_customer": "customer_unique_id",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
    "fact_orders": "order_id",
}

# Orders and order lines are partitioned by month, so that period filters can prune partitions.
PURCHASE_MONTH = "purchase_month"
MONTH_PARTITIONED_TABLES = ("fact_orders", "fact_order_items")

# Order columns denormalised onto every stored line, so that the largest join runs only once.
ORDER_OUTCOME_COLUMNS = ("order_status", "purchase_date", "is_late", "delivery_days")

# Tables that copy or aggregate columns of the order fact, and so must be updated together with it.
ORDER_DEPENDENT_TABLES = ("fact_order_items", "dim_customer")

# SQL expressions that derive a single-order customer's dimension attributes from that order.
SINGLE_ORDER_CUSTOMER_EXPRS = {
    "customer_city": "customer_city",
    "customer_state": "customer_state",
    "first_order_date": f"if({IS_DELIVERED}, purchase_date, NULL)",
    "has_reordered": "false",
}

# Auxiliary tables maintained by incremental merges. Rebuilding the order fact invalidates them.
REJECTED_ORDERS = "orders_rejected"
REMOVED_ORDERS = "orders_removed"
MONTHLY_REVENUE = "monthly_revenue"
FIRST_PUBLISHED_REVENUE = "monthly_revenue_first_published"
REJECTED_LATER_ORDERS = "later_orders_rejected"
REJECTED_LATER_LINES = "later_order_items_rejected"
MERGE_MAINTAINED_TABLES = (
    REJECTED_ORDERS,
    REMOVED_ORDERS,
    MONTHLY_REVENUE,
    FIRST_PUBLISHED_REVENUE,
    REJECTED_LATER_ORDERS,
    REJECTED_LATER_LINES,
    *LATER_EXPORTS,
)


def dim_date(spark: SparkSession, calendar: Period = rules.CALENDAR) -> DataFrame:
    """Return one row per calendar day, with English month and weekday names."""
    offsets = spark.range(0, max((calendar.end - calendar.start).days + 1, 0), 1, 1)
    return offsets.selectExpr(
        f"date_add(DATE '{calendar.start}', int(id)) AS date"
    ).select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month_number"),
        F.date_format("date", "MMMM").alias("month_name"),
        year_month("date").alias("year_month"),
        F.concat(F.lit("Q"), F.quarter("date")).alias("quarter"),
        F.date_format("date", "EEEE").alias("day_of_week"),
        (F.weekday("date") >= 5).alias("is_weekend"),
    )


def with_customers(
    orders: DataFrame, customers: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Join orders to customers, salting skewed keys such as a shared guest customer id."""
    return salted_join(
        orders, customers, "customer_id", spread_by="order_id", counted=counted
    )


def dim_customer(
    orders: DataFrame, customers: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per unique customer with an order, plus any extra order aggregates."""
    return build_customer_dimension(with_customers(orders, customers), *extra_aggs)


def build_customer_dimension(
    customer_orders: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Build :func:`dim_customer` from orders already joined to their customers.

    A new ``customer_id`` is issued for each order, so the grain is ``customer_unique_id``. The
    address comes from the latest order of any status, with same-day ties broken by order id to
    keep the result deterministic. Only delivered orders count as first or repeat orders.
    """
    recency = F.struct("purchase_date", "order_id")
    delivered_purchase_date = F.when(is_delivered(), F.col("purchase_date"))
    return customer_orders.groupBy("customer_unique_id").agg(
        F.max_by("customer_city", recency).alias("most_recent_customer_city"),
        F.max_by("customer_state", recency).alias("most_recent_customer_state"),
        F.min(delivered_purchase_date).alias("first_order_date"),
        (F.count(delivered_purchase_date) > 1).alias("has_reordered"),
        *extra_aggs,
    )


def build_customer_dimension_from_stored(customer_orders: DataFrame) -> DataFrame:
    """Like :func:`build_customer_dimension`, but avoid shuffling single-order customers.

    The input is scanned more than once, so it should be cheap to re-read.
    """
    stored_names = {name: column for column, name in CUSTOMER.renamed.items()}
    attribute_exprs = (
        f"{expr} AS {stored_names.get(name, name)}"
        for name, expr in SINGLE_ORDER_CUSTOMER_EXPRS.items()
    )
    single_order_customers = exclude_candidate_duplicates(
        customer_orders, [CUSTOMER.key]
    ).selectExpr(CUSTOMER.key, *attribute_exprs)
    return build_customer_dimension(
        find_candidate_duplicates(customer_orders, [CUSTOMER.key])
    ).unionByName(single_order_customers)


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order with a known customer.

    All statuses are kept so that the cancellation rate can be computed.
    """
    return build_order_fact(with_customers(orders, customers))


def build_order_fact(customer_orders: DataFrame) -> DataFrame:
    """Build :func:`fact_orders` from orders already joined to their customers.

    ``exported_at`` is the timestamp of a row's incremental export, or null for the initial export.
    """
    null_exported_at = F.expr("CAST(NULL AS timestamp_ntz) AS exported_at")
    return customer_orders.select(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        date_key("purchase_date").alias("purchase_date_key"),
        "purchase_date",
        "order_approved_at",
        "delivered_customer_date",
        "estimated_delivery_date",
        "is_late",
        "delivery_days",
        "exported_at" if "exported_at" in customer_orders.columns else null_exported_at,
    )


def fact_order_items(order_items: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Return one row per line of an order in ``order_fact``, with its customer and outcome."""
    return salted_join(order_items, order_fact, "order_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_unique_id",
        "price",
        "freight_value",
        *ORDER_OUTCOME_COLUMNS,
    )


def with_purchase_month(fact: DataFrame) -> DataFrame:
    """Add the partition column for orders and order lines."""
    return fact.withColumn(PURCHASE_MONTH, year_month("purchase_date"))


def build_star_schema(
    spark: SparkSession, staged: Tables, calendar: Period = rules.CALENDAR
) -> Tables:
    """Build the seven warehouse tables from the staging tables.

    Reviews are not joined to orders, so reviews of rejected or unknown orders are kept.
    """
    tables = LazyTables(
        {
            "dim_date": lambda: dim_date(spark, calendar),
            "dim_customer": lambda: dim_customer(staged["orders"], staged["customers"]),
            "dim_product": lambda: staged["products"],
            "dim_seller": lambda: staged["sellers"].drop("seller_zip_code_prefix"),
            "fact_orders": lambda: fact_orders(staged["orders"], staged["customers"]),
            "fact_order_items": lambda: fact_order_items(
                staged["order_items"], tables["fact_orders"]
            ),
            "fact_reviews": lambda: staged["reviews"],
        }
    )
    return tables
