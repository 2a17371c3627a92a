"""Measure how metrics vary with grain: customer IDs vs. unique customers, reviews vs. orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.numbers import money, ratio, sum_or_zero
from tallyhouse.functions.orders import is_cancelled, is_delivered
from tallyhouse.operators.totals import column_total
from tallyhouse.period import Period
from tallyhouse.warehouse.dimensions import CUSTOMER, REVIEW_TOTALS
from tallyhouse.warehouse.model import Warehouse
from tallyhouse.warehouse.reviews import mean_score, aggregate_reviews_by_order


def customer_counts(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return a one-row funnel from the period's order-level customer IDs to its active customers.

    Helps reconcile customer counts between teams that use different definitions.
    """
    funnel_steps = {
        "persons_ordering": F.lit(True),
        "persons_not_cancelled": ~is_cancelled(),
        "persons_delivered": is_delivered(),
        "active_customers": is_delivered() & F.col("units").isNotNull(),
    }
    # Without the cast, counting the join key would prevent Spark's skew join optimisation.
    customer_id_count = F.count_distinct(F.col("customer_id").cast("binary")).alias(
        "keys"
    )
    return (
        warehouse.orders(period, "customer_id", "units")
        .groupBy(CUSTOMER.key)
        .agg(
            customer_id_count,
            *(
                F.bool_or(condition).alias(step)
                for step, condition in funnel_steps.items()
            ),
        )
        .agg(
            sum_or_zero("keys").alias("order_level_keys"),
            *(F.count_if(step).alias(step) for step in funnel_steps),
        )
    )


def review_weighting(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compare the reported per-review mean score with the mean that weights each order equally.

    Delivered orders are grouped by whether they have a single review, or multiple agreeing or
    conflicting reviews. The ``all`` row shows how much the weighting affects the headline score.
    """
    review_group = (
        F.when(F.count("*") == 1, "single")
        .when(F.min("review_score") == F.max("review_score"), "agreeing")
        .otherwise("conflicting")
    )
    order_reviews = aggregate_reviews_by_order(
        warehouse.tables["fact_reviews"], review_group.alias("reviews")
    )
    return (
        warehouse.delivered_orders(period)
        .join(order_reviews, "order_id")
        .rollup("reviews")
        .agg(
            row_count("orders"),
            *sum_columns("review_rows"),
            ratio("sum(score_sum)", "sum(review_rows)").alias("avg_score_by_review"),
            F.avg(mean_score()).alias("avg_score_by_order"),
        )
        .fillna({"reviews": "all"})
    )


def multi_seller_category_orders(warehouse: Warehouse, period: Period) -> DataFrame:
    """Summarise sold orders by whether they span multiple sellers or non-null categories.

    Delivery and reviews are recorded per order, so for these orders they cannot be attributed to
    a single seller or category.
    """
    flag_exprs = {
        "several_sellers": "min(seller_id) != max(seller_id)",
        "several_categories": "coalesce(min(category) != max(category), false)",
    }
    order_summary = (
        warehouse.described_lines(period, "category")
        .groupBy("order_id")
        .agg(
            *sum_columns("revenue"),
            *(F.expr(expr).alias(name) for name, expr in flag_exprs.items()),
        )
    )
    return (
        warehouse.delivered_orders(period, *REVIEW_TOTALS)
        .join(order_summary, "order_id")
        .groupBy(*flag_exprs)
        .agg(row_count("orders"), *sum_columns("revenue", "is_late", *REVIEW_TOTALS))
        .select(
            *flag_exprs,
            "orders",
            ratio("orders", column_total("orders")).alias("order_share"),
            money("revenue").alias("revenue"),
            ratio("is_late", "orders").alias("late_rate"),
            mean_score().alias("avg_review_score"),
        )
    )
