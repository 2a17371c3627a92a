"""Delivery performance and customer satisfaction metrics.

Deliveries and reviews apply to whole orders, so these metrics do not need order lines.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_expressions, sum_columns
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.numbers import (
    assign_band,
    percentage,
    ratio,
    rounded_ratio,
    sum_or_zero,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import with_percentile
from tallyhouse.operators.totals import column_total
from tallyhouse.period import Period
from tallyhouse.warehouse.dimensions import REVIEW_TOTALS
from tallyhouse.warehouse.figures import ORDER_METRICS, REVIEW_METRICS
from tallyhouse.warehouse.model import Warehouse

# Delay bands keyed by inclusive lower bound, in days after the estimated delivery date.
DELAY_BANDS = {
    -math.inf: "over_a_week_early",
    -7: "up_to_a_week_early",
    0: "on_the_day",
    1: "1_to_3_days_late",
    4: "4_to_7_days_late",
    8: "over_a_week_late",
}


def headline(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return mean delivery time, on-time and late rates, and the mean score of all review rows."""
    avg_score = rounded_ratio("score_sum", "review_rows", 2).alias(
        "average_review_score"
    )
    return (
        warehouse.delivered_orders(period, *REVIEW_TOTALS)
        .agg(*sum_expressions(ORDER_METRICS), *sum_columns(*REVIEW_TOTALS))
        .select(_average_days(), _on_time_rate(), _late_rate(), avg_score)
    )


def compute_review_coverage(warehouse: Warehouse, *by: str | Column) -> DataFrame:
    """Return the share of all delivered orders with a valid review, to assess score reliability."""
    return (
        warehouse.delivered_orders(None, "review_rows")
        .groupBy(*by)
        .agg(F.count("review_rows").alias("reviewed"), row_count("delivered"))
        .withColumn("coverage_pct", percentage("reviewed", "delivered", 2))
    )


def score_gap(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compare review scores of on-time and late deliveries. The gap does not imply causation."""
    on_time_count, on_time_sum, late_count, late_sum = (
        F.col(name).cast("decimal(14,0)")
        for name in (
            "on_time_reviews",
            "on_time_score_sum",
            "late_reviews",
            "late_score_sum",
        )
    )
    # Use a common denominator so the difference between the means is rounded only once.
    gap = rounded_ratio(
        on_time_sum * late_count - late_sum * on_time_count,
        on_time_count * late_count,
        2,
    )
    return (
        warehouse.delivered_orders(period, *REVIEW_TOTALS)
        .agg(*sum_expressions(REVIEW_METRICS))
        .select(
            F.zeroifnull("on_time_reviews").alias("on_time_reviews"),
            rounded_ratio(on_time_sum, on_time_count, 2).alias(
                "avg_review_score_on_time"
            ),
            F.zeroifnull("late_reviews").alias("late_reviews"),
            rounded_ratio(late_sum, late_count, 2).alias("avg_review_score_late"),
            gap.alias("late_delivery_review_gap"),
        )
    )


def get_orders_with_estimates(
    warehouse: Warehouse, period: Period, *attributes: str
) -> DataFrame:
    """Return delivered orders with non-null ``delivery_days`` and ``promised_days``."""
    return (
        warehouse.delivered_orders(period, "estimated_delivery_date", *attributes)
        .withColumn(
            "promised_days", F.datediff("estimated_delivery_date", "purchase_date")
        )
        .filter("delivery_days IS NOT NULL AND promised_days IS NOT NULL")
    )


def compute_score_by_delay(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the mean review score by delay band, relative to the estimated delivery date.

    This shows whether all delays lower scores equally or long delays account for most of the drop.
    """
    return (
        get_orders_with_estimates(warehouse, period, *REVIEW_TOTALS)
        .withColumn("delay", F.col("delivery_days") - F.col("promised_days"))
        .groupBy(assign_band("delay", DELAY_BANDS).alias("arrival"))
        .agg(
            F.avg("delay").alias("avg_days_after_estimate"),
            row_count("orders"),
            sum_or_zero("review_rows").alias("review_rows"),
            ratio("sum(score_sum)", "sum(review_rows)").alias("avg_review_score"),
        )
        .orderBy("avg_days_after_estimate")
    )


def by_state(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return delivery time and late rate by latest customer state, highest late rate first."""
    return (
        _aggregate_by_state(warehouse, period)
        .select("customer_state", "delivered_orders", _average_days(), _late_rate())
        .orderBy(F.desc("late_delivery_rate_pct"), "customer_state")
    )


def compute_excess_late_orders(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return each state's late orders in excess of the count expected at the overall late rate.

    Small states have the highest rates; excess counts show where a fix would affect most orders.
    """
    total_late = column_total("late_orders")
    expected_late = F.col("delivered_orders") * ratio(
        total_late, column_total("delivered_orders")
    )
    return _aggregate_by_state(warehouse, period).select(
        "customer_state",
        "delivered_orders",
        "late_orders",
        ratio("late_orders", total_late).alias("share_of_late_orders"),
        (F.col("late_orders") - expected_late).alias("excess_late_orders"),
    )


def monthly_trend(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return monthly delivery time and on-time rate. Padded estimates alone can raise the rate."""
    return (
        warehouse.delivered_orders(period.overlap(warehouse.calendar))
        .groupBy("month")
        .agg(*sum_expressions(ORDER_METRICS))
        .select(month_label(), "delivered_orders", _average_days(), _on_time_rate())
        .orderBy("year_month")
    )


def compute_estimate_accuracy(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compare promised and actual delivery days per state, with late rates by timestamp and date.

    Orders are pre-aggregated by duration, so the window for the exact 90th percentile only covers
    each state's distinct durations.
    """
    durations_df = (
        get_orders_with_estimates(warehouse, period, "customer_state")
        .groupBy("customer_state", "delivery_days")
        .agg(
            row_count("orders"),
            F.sum("promised_days").alias("promised"),
            F.sum("delivery_days").alias("taken"),
            F.sum("is_late").alias("late"),
            F.expr("count_if(delivery_days > promised_days) AS late_by_date"),
        )
    )
    order_count = F.sum("orders")
    return (
        with_percentile(
            durations_df,
            ["customer_state"],
            "delivery_days",
            "orders",
            90,
            "enough_days",
        )
        .groupBy("customer_state")
        .agg(
            order_count.alias("orders"),
            ratio(F.sum("promised"), order_count).alias("avg_promised_days"),
            ratio(F.sum("taken"), order_count).alias("avg_delivery_days"),
            F.min("enough_days").alias("p90_delivery_days"),
            ratio(F.sum("late"), order_count).alias("late_rate"),
            ratio(F.sum("late_by_date"), order_count).alias("late_rate_by_date"),
        )
    )


def compute_postcode_centroids(geolocation_df: DataFrame) -> DataFrame:
    """Return each ``postcode`` with the mean of its in-range coordinates as ``point``."""
    centroid = F.struct(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )
    return (
        geolocation_df.filter(
            "abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180"
        )
        .groupBy(F.col("geolocation_zip_code_prefix").alias("postcode"))
        .agg(centroid.alias("point"))
        .filter("postcode IS NOT NULL")
    )


def compute_delivery_by_distance(
    warehouse: Warehouse,
    period: Period,
    customers_df: DataFrame,
    sellers_df: DataFrame,
    geolocation_df: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Return delivery time and late rate by distance band, with one shipment per order and seller.

    The warehouse does not store postcodes, so they come from the raw or staged ``customers_df``
    and ``sellers_df``. Shipments whose origin or destination cannot be geocoded get a null band.
    """
    centroids_df = compute_postcode_centroids(geolocation_df)

    def add_coordinates(
        df: DataFrame, entity: str, addresses_df: DataFrame
    ) -> DataFrame:
        join_key = f"{entity}_id"
        postcodes_df = addresses_df.selectExpr(
            join_key, f"{entity}_zip_code_prefix AS postcode"
        )
        points_df = lookup_join(postcodes_df, centroids_df, "postcode").selectExpr(
            join_key, f"point AS {entity}"
        )
        return lookup_join(df, points_df, join_key)

    orders_df = add_coordinates(
        warehouse.delivered_orders(period, "customer_id"), "customer", customers_df
    )
    order_sellers_df = (
        warehouse.described_lines(period).select("order_id", "seller_id").distinct()
    )
    shipments_df = add_coordinates(
        lookup_join(order_sellers_df, orders_df, "order_id", "inner"),
        "seller",
        sellers_df,
    )
    distance_km = great_circle_km(
        "seller.lat", "seller.lng", "customer.lat", "customer.lng"
    )
    band_start = (F.floor(distance_km / band_km) * band_km).cast("int")
    return shipments_df.groupBy(band_start.alias("band_km")).agg(
        row_count("shipments"),
        F.avg("delivery_days").alias("average_delivery_days"),
        F.avg("is_late").alias("late_rate"),
    )


def _aggregate_by_state(warehouse: Warehouse, period: Period) -> DataFrame:
    agg_exprs = {name: f"sum({expr})" for name, expr in ORDER_METRICS.items()}
    customer_metrics_df = warehouse.persons(period, agg_exprs, "customer_state")
    return customer_metrics_df.groupBy("customer_state").agg(*sum_columns(*agg_exprs))


def _average_days() -> Column:
    return rounded_ratio("days_sum", "timed_orders", 1).alias("average_delivery_days")


def _on_time_rate() -> Column:
    on_time_orders = F.col("delivered_orders") - F.col("late_orders")
    return percentage(on_time_orders, "delivered_orders").alias(
        "on_time_delivery_rate_pct"
    )


def _late_rate() -> Column:
    return percentage("late_orders", "delivered_orders").alias("late_delivery_rate_pct")
