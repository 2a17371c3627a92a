"""Analytics queries that run on a directory of raw tables or a persisted warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analysis import categories, customers, delivery, revenue, sellers
from tallyhouse.period import Period
from tallyhouse.rules import (
    CALENDAR,
    REPORTING_PERIOD,
    THRESHOLDS,
    WATCHLIST_SELLERS,
    Thresholds,
)
from tallyhouse.sources.raw import read_raw
from tallyhouse.warehouse.model import open_warehouse


def headline_figures(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return all-time and in-period revenue, units, orders, order value and customer counts."""
    return revenue.headline(open_warehouse(spark, data_dir), period)


def monthly_revenue_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return monthly revenue, orders, order value and change since the last month with sales."""
    return revenue.monthly_trend(open_warehouse(spark, data_dir, period), period)


def monthly_revenue_mom_yoy(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> DataFrame:
    """Return month-over-month and year-over-year revenue changes for each complete month."""
    return revenue.compute_calendar_trend(open_warehouse(spark, data_dir, calendar))


def monthly_revenue_per_day(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return average daily revenue by month, so a short month is not mistaken for a decline."""
    return revenue.compute_daily_rate_trend(open_warehouse(spark, data_dir), period)


def revenue_growth_split(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Decompose monthly revenue growth into order volume and order value effects."""
    return revenue.decompose_revenue_growth(open_warehouse(spark, data_dir), period)


def state_growth_monthly(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return monthly revenue and revenue growth by customer state."""
    return revenue.compute_growth_by_state(open_warehouse(spark, data_dir), period)


def order_value_median(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the exact median and mean order value, by month and for the whole period."""
    return revenue.compute_median_order_value(open_warehouse(spark, data_dir), period)


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return approximate p50, p90 and p99 order values, by state and overall."""
    return revenue.compute_order_value_percentiles(
        open_warehouse(spark, data_dir), period
    )


def category_mix(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return revenue, volume, order value, revenue share and freight ratio by category."""
    return categories.mix(open_warehouse(spark, data_dir), period)


def category_mix_monthly(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each category's share of monthly revenue and its month-over-month change."""
    return categories.compute_monthly_revenue_share(
        open_warehouse(spark, data_dir), period
    )


def category_mom_material(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Compare revenue with the period shifted back one month, for categories of material size."""
    return categories.material_change(
        open_warehouse(spark, data_dir), period, thresholds
    )


def product_movers(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each category's top five product gains and losses in the period's last month."""
    return categories.get_top_movers(open_warehouse(spark, data_dir), period)


def freight_by_category_region(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return freight ratios and average product weight by category and customer state."""
    return categories.compute_freight_ratios_by_state(
        open_warehouse(spark, data_dir), period
    )


def repeat_purchase_rate(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the lifetime and in-period share of customers with more than one order."""
    return customers.repeat_rates(open_warehouse(spark, data_dir), period)


def repeat_rate_rolling_12m(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the trailing 12-month repeat rate for each month of the period."""
    return customers.compute_rolling_repeat_rate(
        open_warehouse(spark, data_dir), period
    )


def repeat_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime repeat rate within each category, state and price band."""
    return customers.repeat_rate_by_segment(open_warehouse(spark, data_dir))


def monthly_customer_repeat(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return monthly active customers and the within-month repeat rate."""
    return customers.compute_monthly_repeat_rate(
        open_warehouse(spark, data_dir), period
    )


def days_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat customers by days to their second order, in 30-day bands."""
    return customers.compute_time_to_second_order(open_warehouse(spark, data_dir))


def new_vs_returning_period(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count new and returning customers in the period."""
    return customers.new_and_returning(open_warehouse(spark, data_dir), period)


def new_vs_returning_monthly(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count new and returning customers per month."""
    return customers.monthly_new_and_returning(
        open_warehouse(spark, data_dir, period), period
    )


def new_customer_revenue_share(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the share of monthly revenue from new customers."""
    return customers.compute_new_customer_revenue(
        open_warehouse(spark, data_dir), period
    )


def revenue_by_customer_state(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return revenue, customer count and order value by latest customer state."""
    return customers.revenue_by_state(open_warehouse(spark, data_dir), period)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(open_warehouse(spark, data_dir))


def seller_concentration(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the active seller count and the revenue share of the top 10 sellers."""
    return sellers.concentration(open_warehouse(spark, data_dir), period)


def seller_size_bands(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return seller count and revenue share by revenue band."""
    return sellers.compute_revenue_bands(open_warehouse(spark, data_dir), period)


def top_sellers(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the top 15 sellers by revenue."""
    return sellers.largest(open_warehouse(spark, data_dir), period)


def worst_sellers(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return the 20 lowest-rated sellers among those with at least 20 reviews."""
    return sellers.lowest_rated(open_warehouse(spark, data_dir), period, thresholds)


def least_punctual_sellers(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the top 20 sellers by late rate among those with at least 20 delivered orders."""
    return sellers.get_top_late_sellers(open_warehouse(spark, data_dir), period)


def worst_seller_listings(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return orders, late deliveries and review scores per product for the lowest-rated sellers."""
    return sellers.get_lowest_rated_listings(
        open_warehouse(spark, data_dir), period, thresholds
    )


def watchlist_seller_history(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    thresholds: Thresholds = THRESHOLDS,
    count: int = WATCHLIST_SELLERS,
) -> DataFrame:
    """Return per-month orders, lateness, cancellations and scores for the lowest-rated sellers."""
    return sellers.get_lowest_rated_history(
        open_warehouse(spark, data_dir), period, thresholds, count
    )


def seller_watchlist_monthly(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORTING_PERIOD,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Return the lowest-rated sellers as of each month end, flagging new watchlist entries."""
    return sellers.build_monthly_watchlist(
        open_warehouse(spark, data_dir), period, thresholds
    )


def seller_intervention_thresholds(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare the sellers and revenue flagged at each score and review count threshold."""
    return sellers.compare_intervention_thresholds(
        open_warehouse(spark, data_dir), period
    )


def cancellation_rates(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return cancellation rates for the whole marketplace and for orders that have a seller."""
    return sellers.cancellation(open_warehouse(spark, data_dir), period)


def delivery_headline(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return average delivery time, on-time and late rates, and the average review score."""
    return delivery.headline(open_warehouse(spark, data_dir), period)


def review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all delivered orders with a valid review."""
    return delivery.compute_review_coverage(open_warehouse(spark, data_dir))


def review_gap(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return mean review scores for on-time and late deliveries, and their difference."""
    return delivery.score_gap(open_warehouse(spark, data_dir), period)


def review_score_by_delay(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the mean review score by delivery delay band."""
    return delivery.compute_score_by_delay(open_warehouse(spark, data_dir), period)


def late_rate_by_state(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return delivery time and late rate by latest customer state."""
    return delivery.by_state(open_warehouse(spark, data_dir), period)


def late_order_hotspots(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each state's late orders in excess of the overall rate, to rank regions by impact."""
    return delivery.compute_excess_late_orders(open_warehouse(spark, data_dir), period)


def monthly_delivery_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return delivery time and on-time rate by purchase month."""
    return delivery.monthly_trend(open_warehouse(spark, data_dir, period), period)


def delivery_estimate_accuracy(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare promised and actual delivery days by state, with late rates by timestamp and date."""
    return delivery.compute_estimate_accuracy(open_warehouse(spark, data_dir), period)


def delivery_by_distance(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return delivery time and late rate by seller-to-customer distance. Requires raw tables."""
    raw_tables = read_raw(spark, data_dir)
    location_dfs = (
        raw_tables["raw_customers"],
        raw_tables["raw_sellers"],
        raw_tables["raw_geolocation"],
    )
    return delivery.compute_delivery_by_distance(
        open_warehouse(spark, data_dir), period, *location_dfs
    )
