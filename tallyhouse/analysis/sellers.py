"""Seller revenue and performance analysis.

Reviews and deliveries are recorded at order grain, so a seller is evaluated on the orders that
contain its lines. An order with multiple sellers is attributed in full to each of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_expressions, sum_columns
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.numbers import (
    money,
    percentage,
    ratio,
    rounded_ratio,
    sum_or_zero,
)
from tallyhouse.functions.orders import is_cancelled
from tallyhouse.operators.joins import merge_aggregates
from tallyhouse.operators.ranking import top_k, top_k_per_group
from tallyhouse.operators.totals import column_total
from tallyhouse.period import Period, to_month_index
from tallyhouse.rules import (
    CONCENTRATION_SELLERS,
    THRESHOLDS,
    WATCHLIST_SELLERS,
    Thresholds,
)
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace
from tallyhouse.warehouse.dimensions import REVIEW_TOTALS, SELLER
from tallyhouse.warehouse.figures import BASKET_METRICS, ORDER_METRICS
from tallyhouse.warehouse.model import Warehouse
from tallyhouse.warehouse.reviews import (
    mean_score,
    aggregate_review_totals,
    merge_review_bundles,
    join_review_bundles,
)

LOWEST_SCORE_FIRST = ("avg_review_score", "seller_id")


def concentration(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the active seller count and the revenue share of exactly the top ten sellers."""
    sellers = _sum_revenue_by_seller(warehouse, period)
    top_sellers = sellers.orderBy(F.desc("revenue")).limit(CONCENTRATION_SELLERS)
    totals = [
        sellers.agg(row_count("total_sellers"), *sum_columns("revenue")),
        top_sellers.agg(F.sum("revenue").alias("top_revenue")),
    ]
    share = percentage("top_revenue", "revenue").alias(
        "top_10_seller_revenue_share_pct"
    )
    return merge_aggregates(totals).select("total_sellers", share)


def largest(warehouse: Warehouse, period: Period, count: int = 15) -> DataFrame:
    """Return the top sellers by revenue, among those in the seller dimension."""
    sellers = (
        warehouse.sold_baskets(period, "seller_id")
        .groupBy("seller_id")
        .agg(money(F.sum("revenue")).alias("revenue"), row_count("orders"))
        .join(warehouse.dimension(SELLER, "seller_state"), "seller_id")
    )
    return top_k(sellers, count, F.desc("revenue"), "seller_id").select(
        "position", "seller_id", "seller_state", "revenue", "orders"
    )


def compute_revenue_bands(warehouse: Warehouse, period: Period) -> DataFrame:
    """Bucket sellers by revenue order of magnitude to compare the long tail with top sellers."""
    digits = F.length(F.floor("revenue").cast("string"))
    lower_bound = F.when(F.col("revenue") >= 1, F.pow(F.lit(10), digits - 1)).otherwise(
        0
    )
    return (
        _sum_revenue_by_seller(warehouse, period)
        .groupBy(money(lower_bound).alias("from_revenue"))
        .agg(row_count("sellers"), money(F.sum("revenue")).alias("revenue"))
        .withColumn("seller_share", ratio("sellers", column_total("sellers")))
        .withColumn("revenue_share", ratio("revenue", column_total("revenue")))
    )


def build_scorecards(warehouse: Warehouse, period: Period) -> DataFrame:
    """Aggregate sales, order outcomes and reviews for each seller with a line in the period."""
    baskets = join_review_bundles(
        warehouse.baskets(period, "seller_id"), warehouse.review_bundles(period)
    )
    totals = aggregate_review_totals(baskets, ["seller_id"], BASKET_METRICS)
    return totals.withColumn("avg_review_score", mean_score())


def get_rated_sellers(
    warehouse: Warehouse, period: Period, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Filter :func:`build_scorecards` to sellers in the dimension that meet the review minimum."""
    return (
        build_scorecards(warehouse, period)
        .filter(F.col("review_count") >= max(thresholds.seller_reviews, 1))
        .join(warehouse.dimension(SELLER, "seller_state"), "seller_id")
    )


def lowest_rated(
    warehouse: Warehouse,
    period: Period,
    thresholds: Thresholds = THRESHOLDS,
    count: int = WATCHLIST_SELLERS,
) -> DataFrame:
    """Return the sellers with the lowest average review scores.

    Scores cover orders of any status; revenue and late delivery rate cover only delivered orders.
    """
    return top_k(
        get_rated_sellers(warehouse, period, thresholds), count, *LOWEST_SCORE_FIRST
    ).select(
        "position",
        "seller_id",
        "seller_state",
        money(F.zeroifnull("revenue")).alias("revenue"),
        "review_count",
        rounded_ratio("score_sum", "review_rows", 2).alias("avg_review_score"),
        percentage("late_orders", "delivered_orders").alias("late_delivery_rate_pct"),
    )


def get_top_late_sellers(
    warehouse: Warehouse,
    period: Period,
    fewest_orders: int = 20,
    count: int = WATCHLIST_SELLERS,
) -> DataFrame:
    """Return the sellers with the highest late delivery rates.

    Sellers must be in the seller dimension and have at least ``fewest_orders`` delivered orders.
    """
    sellers = (
        warehouse.sold_baskets(period, "seller_id")
        .groupBy("seller_id")
        .agg(*sum_expressions(BASKET_METRICS))
        .filter(
            (F.col("delivered_orders") >= fewest_orders) & (F.col("late_orders") > 0)
        )
        .join(warehouse.dimension(SELLER, "seller_state"), "seller_id")
        .withColumn("late_rate", ratio("late_orders", "delivered_orders"))
    )
    return top_k(sellers, count, F.desc("late_rate"), "seller_id").select(
        "position",
        "seller_id",
        "seller_state",
        money("revenue").alias("revenue"),
        "delivered_orders",
        "late_rate",
        ratio("days_sum", "timed_orders").alias("avg_delivery_days"),
    )


def get_lowest_rated_listings(
    warehouse: Warehouse, period: Period, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Break down the lowest-rated sellers by product to separate listing and delivery issues."""
    return (
        _get_watchlist_baskets(
            warehouse, period, thresholds, WATCHLIST_SELLERS, "product_id"
        )
        .groupBy("seller_id", "product_id")
        .agg(*sum_expressions(ORDER_METRICS), *sum_columns(*REVIEW_TOTALS))
        .select(
            "seller_id",
            "product_id",
            "orders",
            "late_orders",
            F.zeroifnull("review_rows").alias("review_rows"),
            mean_score().alias("avg_review_score"),
        )
    )


def get_lowest_rated_history(
    warehouse: Warehouse,
    period: Period,
    thresholds: Thresholds = THRESHOLDS,
    count: int = WATCHLIST_SELLERS,
) -> DataFrame:
    """Return the lowest-rated sellers' monthly metrics. Monthly scores have no review minimum."""
    return (
        _get_watchlist_baskets(warehouse, period, thresholds, count)
        .groupBy("seller_id", "month")
        .agg(*sum_expressions(BASKET_METRICS), *sum_columns(*REVIEW_TOTALS))
        .select(
            "seller_id",
            month_label(),
            "orders",
            "delivered_orders",
            "late_orders",
            "cancelled_orders",
            F.zeroifnull("review_rows").alias("review_rows"),
            mean_score().alias("avg_review_score"),
            money(F.zeroifnull("revenue")).alias("revenue"),
        )
    )


def build_monthly_watchlist(
    warehouse: Warehouse,
    period: Period,
    thresholds: Thresholds = THRESHOLDS,
    count: int = WATCHLIST_SELLERS,
) -> DataFrame:
    """Return the lowest-rated sellers at each month end, ranked on period-to-date reviews."""
    keys = ["seller_id", "month"]
    baskets = join_review_bundles(
        warehouse.baskets(period, "seller_id"), warehouse.review_bundles(period)
    )
    # Explode monthly aggregates, rather than individual orders, across the remaining months.
    as_of_months = F.explode(F.sequence("month", F.lit(to_month_index(period.end))))
    cumulative_scores = (
        aggregate_review_totals(
            merge_review_bundles(baskets, keys).withColumn("month", as_of_months), keys
        )
        .filter(F.col("review_count") >= max(thresholds.seller_reviews, 1))
        .join(warehouse.dimension(SELLER), "seller_id")
        .withColumn("avg_review_score", mean_score())
    )
    prev_listed_month = F.lag("month").over(
        Window.partitionBy("seller_id").orderBy("month")
    )
    return top_k_per_group(
        cumulative_scores, ["month"], count, *LOWEST_SCORE_FIRST
    ).select(
        month_label(),
        "seller_id",
        "position",
        "review_count",
        "avg_review_score",
        (~prev_listed_month.eqNullSafe(F.col("month") - 1)).alias("is_new_entry"),
    )


def compare_intervention_thresholds(
    warehouse: Warehouse,
    period: Period,
    min_review_counts: Sequence[int] = (10, 20, 50, 100),
    score_thresholds: Sequence[float] = (3.0, 3.5, 4.0),
) -> DataFrame:
    """Return the seller count and revenue flagged by each pair of review and score thresholds."""
    is_flagged = F.expr(
        "review_count >= min_reviews AND avg_review_score < score_below"
    )
    flagged_revenue = sum_or_zero(F.when(is_flagged, F.col("revenue")))
    return (
        build_scorecards(warehouse, period)
        .withColumn("min_reviews", F.explode(F.lit(list(min_review_counts))))
        .withColumn("score_below", F.explode(F.lit(list(score_thresholds))))
        .groupBy("min_reviews", "score_below")
        .agg(
            F.expr("count_if(review_count >= min_reviews) AS rated_sellers"),
            F.count_if(is_flagged).alias("flagged_sellers"),
            money(flagged_revenue).alias("flagged_revenue"),
            ratio(flagged_revenue, "sum(revenue)").alias("revenue_share"),
        )
    )


def cancellation(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return cancellation rates for all orders and for those with a line (and thus a seller)."""
    cancelled = is_cancelled()
    has_seller = F.col("units").isNotNull()
    marketplace_rate = percentage(F.count_if(cancelled), F.count("*"))
    seller_scoped_rate = percentage(
        F.count_if(cancelled & has_seller), F.count_if(has_seller)
    )
    return warehouse.orders(period, "units").agg(
        marketplace_rate.alias("marketplace_cancellation_rate_pct"),
        seller_scoped_rate.alias("seller_scoped_cancellation_rate_pct"),
    )


def _get_watchlist_baskets(
    warehouse: Warehouse,
    period: Period,
    thresholds: Thresholds,
    count: int,
    *extra_keys: str
) -> DataFrame:
    """Return the lowest-rated sellers' baskets, built without shuffling other sellers' orders."""
    watchlist = lowest_rated(warehouse, period, thresholds, count).select("seller_id")
    lines = warehouse.described_lines(period).join(
        F.broadcast(watchlist), "seller_id", "left_semi"
    )
    with temp_workspace(warehouse.spark) as temp_dir:
        lines = materialise(lines, temp_dir)
        filtered_warehouse = warehouse.only_orders(lines, temp_dir)
        keys = ["seller_id", *extra_keys]
        return checkpoint_result(
            filtered_warehouse.to_baskets(lines, keys, period, *keys, *REVIEW_TOTALS)
        )


def _sum_revenue_by_seller(warehouse: Warehouse, period: Period) -> DataFrame:
    return (
        warehouse.sold_lines(period, "seller_id")
        .groupBy("seller_id")
        .agg(*sum_columns("revenue"))
    )
