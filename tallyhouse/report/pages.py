"""One function per visual, each selecting measures (defined elsewhere) and a grouping."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_columns
from tallyhouse.functions.numbers import ratio
from tallyhouse.measures import MEASURES, Selection, evaluate
from tallyhouse.measures.catalog import Measure
from tallyhouse.measures.selection import SLICERS
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.totals import column_total
from tallyhouse.period import month_end, to_month_index, format_month
from tallyhouse.rules import THRESHOLDS, Thresholds
from tallyhouse.sources.scratch import checkpoint_result
from tallyhouse.warehouse.dimensions import CUSTOMER, LINE_COLUMNS, SELLER
from tallyhouse.warehouse.model import Warehouse

Visual = Callable[[Warehouse, Selection], DataFrame]

REVENUE = MEASURES["total_revenue"].named("revenue")
ORDERS = MEASURES["total_orders"].named("orders")
REVENUE_SHARE = MEASURES["category_revenue_share"].named("revenue_share")
WATCHLIST_MEASURES = (
    MEASURES["seller_review_count"].named("review_count"),
    MEASURES["avg_seller_review_score"].named("avg_review_score"),
    MEASURES["seller_late_rate"].named("late_rate"),
    REVENUE,
)


def executive_cards(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return the headline KPIs. The on-time rate is per order and ignores category and seller."""
    measures = [
        "total_revenue",
        "total_orders",
        "average_order_value",
        "active_customers",
        "on_time_delivery_rate",
        "revenue_mom_change",
    ]
    return evaluate(warehouse, selection, measures, strict=False)


def revenue_and_orders_trend(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return revenue and order volume for each complete month."""
    monthly = evaluate(warehouse, selection, [REVENUE, ORDERS], ["year_month"])
    return filter_complete_months(warehouse, monthly)


def top_categories(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return the top eight categories by revenue."""
    return _top_by_revenue(
        evaluate(warehouse, selection, [REVENUE], ["category"]), "category", 8
    )


def category_matrix(
    warehouse: Warehouse, selection: Selection, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compare category revenue month over month, with a total that matches the revenue card."""
    return _build_category_table(
        warehouse, selection, ["revenue_mom_change_material"], thresholds
    )


def category_cards(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return revenue, units sold, average order value and the freight cost ratio."""
    measures = [
        "total_revenue",
        "units_sold",
        "average_order_value",
        "freight_cost_ratio",
    ]
    return evaluate(warehouse, selection, measures)


def top_categories_by_month(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return monthly revenue for the top five non-null categories over the whole period."""
    monthly = evaluate(warehouse, selection, [REVENUE], ["category", "year_month"])
    monthly = monthly.filter("category IS NOT NULL")
    top_five = _top_by_revenue(
        monthly.groupBy("category").agg(*sum_columns("revenue")), "category", 5
    )
    ranks = top_five.selectExpr("category", "position AS category_rank")
    return monthly.join(F.broadcast(ranks), "category").select(
        "category", "year_month", "category_rank", "revenue"
    )


def category_trend(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return revenue for the top five categories in each complete month."""
    return filter_complete_months(
        warehouse, top_categories_by_month(warehouse, selection)
    )


def category_detail(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return metrics per category, with a total row that counts multi-category orders once."""
    return _build_category_table(
        warehouse, selection, ["units_sold", ORDERS, "average_order_value"]
    )


def freight_scatter(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return revenue and the freight cost ratio per category."""
    return evaluate(warehouse, selection, [REVENUE, "freight_cost_ratio"], ["category"])


def customer_cards(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return active, new and returning customers, the repeat rate and revenue per customer."""
    measures = [
        "active_customers",
        "new_customers",
        "returning_customers",
        "repeat_purchase_rate",
        "revenue_per_customer",
    ]
    return evaluate(warehouse, selection, measures)


def customer_trend(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return active customers and the repeat purchase rate within each complete month.

    The first month of data is excluded, since it has no history to identify returning customers.
    """
    measures = ["active_customers", "repeat_purchase_rate"]
    monthly = filter_complete_months(
        warehouse, evaluate(warehouse, selection, measures, ["year_month"])
    )
    first_month = warehouse.purchases and format_month(
        to_month_index(warehouse.purchases.start)
    )
    return monthly.filter(F.col("year_month") > F.lit(first_month))


def top_states(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return the top ten customer states by revenue."""
    states = evaluate(warehouse, selection, [REVENUE], ["customer_state"])
    return _top_by_revenue(states, "customer_state", 10)


def region_detail(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return revenue, customers and order value per customer state, with a total row."""
    measures = [
        REVENUE,
        "active_customers",
        "revenue_per_customer",
        "average_order_value",
    ]
    return _with_total_flag(
        evaluate(warehouse, selection, measures, ["customer_state"], totals=True)
    )


def seller_cards(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return seller count, concentration, cancellation rate and the marketplace review score."""
    measures = [
        "total_sellers",
        "top_10_seller_share",
        "average_review_score",
        "seller_cancellation_rate",
    ]
    return evaluate(warehouse, selection, measures, strict=False)


def top_sellers(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return the top fifteen sellers by revenue among those in the seller dimension."""
    sellers = evaluate(warehouse, selection, [REVENUE], ["seller_id"])
    return _top_by_revenue(_join_seller_attributes(warehouse, sellers), "seller_id", 15)


def compute_seller_metrics(
    warehouse: Warehouse, selection: Selection, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compute the scatter plot and watchlist metrics for sellers in the seller dimension."""
    measures = [
        *WATCHLIST_MEASURES,
        MEASURES["avg_seller_delivery_days"].named("avg_delivery_days"),
        MEASURES["seller_cancellation_rate"].named("cancellation_rate"),
    ]
    sellers = evaluate(
        warehouse, selection, measures, ["seller_id"], thresholds=thresholds
    )
    return _join_seller_attributes(warehouse, sellers, "seller_state")


def seller_scatter(
    warehouse: Warehouse,
    selection: Selection,
    thresholds: Thresholds = THRESHOLDS,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return review score, delivery time, cancellation rate and revenue per known seller.

    Sellers with too few reviews keep their row, but their score is suppressed.
    Pass ``figures`` to reuse the result of :func:`compute_seller_metrics`.
    """
    if figures is None:
        figures = compute_seller_metrics(warehouse, selection, thresholds)
    return figures.select(
        "seller_id",
        "review_count",
        "avg_review_score",
        "avg_delivery_days",
        "cancellation_rate",
        "revenue",
    )


def seller_watchlist(
    warehouse: Warehouse,
    selection: Selection,
    thresholds: Thresholds = THRESHOLDS,
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return known sellers that meet the review threshold, plus their total under a null id.

    The total counts multi-seller orders once, and is deliberately less than the revenue card.
    Pass ``figures`` to reuse the result of :func:`compute_seller_metrics`.
    """
    if figures is None:
        figures = checkpoint_result(
            compute_seller_metrics(warehouse, selection, thresholds)
        )
    eligible = figures.filter(
        F.col("review_count") >= thresholds.seller_reviews
    ).select(
        "seller_id", "seller_state", *(measure.name for measure in WATCHLIST_MEASURES)
    )
    total = evaluate(
        warehouse,
        selection,
        WATCHLIST_MEASURES,
        sellers=eligible,
        thresholds=thresholds,
    )
    return union_all([eligible, total])


def delivery_cards(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return delivery time, on-time and late rates, review score and review coverage."""
    measures = [
        "average_delivery_days",
        "on_time_delivery_rate",
        "late_delivery_rate",
        "average_review_score",
        "review_coverage",
    ]
    return evaluate(warehouse, selection.without(LINE_COLUMNS), measures)


def delivery_trend(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return average delivery time and the on-time rate for each complete month."""
    measures = ["average_delivery_days", "on_time_delivery_rate"]
    monthly = evaluate(
        warehouse, selection.without(LINE_COLUMNS), measures, ["year_month"]
    )
    return filter_complete_months(warehouse, monthly)


def late_states(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return the late delivery rate per customer state, highest first."""
    order_selection = selection.without(LINE_COLUMNS)
    states = evaluate(
        warehouse, order_selection, ["late_delivery_rate"], ["customer_state"]
    )
    return states.orderBy(F.desc("late_delivery_rate"), "customer_state")


def review_gap_cards(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return average review scores for on-time and late deliveries, and the gap between them."""
    measures = ["avg_score_on_time", "avg_score_late", "review_gap"]
    return evaluate(warehouse, selection.without(LINE_COLUMNS), measures)


# The delivery page has no category or seller slicer, as neither is an order-level attribute.
PAGES: dict[str, tuple[Visual, ...]] = {
    "executive": (
        executive_cards,
        revenue_and_orders_trend,
        top_categories,
        category_matrix,
    ),
    "category": (category_cards, category_trend, category_detail, freight_scatter),
    "customer": (customer_cards, customer_trend, top_states, region_detail),
    "seller": (seller_cards, top_sellers, seller_scatter, seller_watchlist),
    "delivery": (delivery_cards, delivery_trend, late_states, review_gap_cards),
}

VISUALS: dict[str, Visual] = {
    visual.__name__: visual for page in PAGES.values() for visual in page
}

# The most expensive visuals, which can share the same precomputed seller metrics.
SELLER_METRIC_VISUALS = (seller_scatter, seller_watchlist)


def notes(warehouse: Warehouse, selection: Selection) -> DataFrame:
    """Return report metadata: the period, slicer values and the cutoff month for trends.

    Includes the lifetime repeat purchase rate, since a period's rate depends on its length.
    """
    lifetime_rate = ratio(F.count_if("bought_again"), F.count("*"))
    labels = {name: getattr(selection, name) for name in SLICERS}
    labels["first_incomplete_month"] = _get_first_incomplete_month(warehouse)
    return (
        warehouse.sold_lines()
        .groupBy(CUSTOMER.key)
        .agg(F.expr("min(order_id) < max(order_id) AS bought_again"))
        .select(
            F.expr(f"DATE '{selection.period.start}' AS start_date"),
            F.expr(f"DATE '{selection.period.end}' AS end_date"),
            *(
                F.lit(label).cast("string").alias(name)
                for name, label in labels.items()
            ),
            lifetime_rate.alias("lifetime_repeat_purchase_rate"),
        )
    )


def filter_complete_months(warehouse: Warehouse, trend: DataFrame) -> DataFrame:
    """Exclude the latest month if it is incomplete, as it would look like a sharp decline."""
    return trend.filter(
        F.col("year_month") < F.lit(_get_first_incomplete_month(warehouse))
    )


def _get_first_incomplete_month(warehouse: Warehouse) -> str | None:
    """Return the first month that ends after the latest purchase, or None without purchases."""
    if warehouse.purchases is None:
        return None
    latest_purchase = warehouse.purchases.end
    month = to_month_index(latest_purchase)
    return format_month(month + 1 if latest_purchase == month_end(month) else month)


def _build_category_table(
    warehouse: Warehouse,
    selection: Selection,
    measures: Sequence[str | Measure],
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Compute revenue, the given measures and revenue share per category, with a total row."""
    evaluate_by_category = partial(
        evaluate,
        warehouse,
        selection,
        by=["category"],
        totals=True,
        thresholds=thresholds,
    )
    if selection.category is not None:
        return _with_total_flag(
            evaluate_by_category([REVENUE, *measures, REVENUE_SHARE])
        )
    # The total row already covers all products, so use it as the denominator to avoid another pass.
    share = ratio("revenue", column_total("if(is_total, revenue, NULL)"))
    return _with_total_flag(evaluate_by_category([REVENUE, *measures])).withColumn(
        REVENUE_SHARE.name, share
    )


def _top_by_revenue(df: DataFrame, key: str, count: int) -> DataFrame:
    return top_k(df, count, F.desc("revenue"), F.asc_nulls_last(key))


def _join_seller_attributes(
    warehouse: Warehouse, sellers: DataFrame, *attributes: str
) -> DataFrame:
    return sellers.join(warehouse.dimension(SELLER, *attributes), "seller_id")


def _with_total_flag(df: DataFrame) -> DataFrame:
    return df.selectExpr("rolled_up > 0 AS is_total", "* EXCEPT (rolled_up)")
