"""Revenue and freight cost analysis by category and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.dates import month_label, in_period
from tallyhouse.functions.numbers import money, percentage, ratio, rounded_ratio
from tallyhouse.operators.ranking import top_k_per_group
from tallyhouse.operators.totals import column_total
from tallyhouse.period import Period, to_month_index
from tallyhouse.rules import THRESHOLDS, Thresholds
from tallyhouse.warehouse.dimensions import AMOUNTS, PRODUCT
from tallyhouse.warehouse.model import Warehouse


def mix(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return revenue, volume, share and freight ratio per category, for listed products only."""
    return (
        warehouse.sold_baskets(period, "category")
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(*sum_columns(*AMOUNTS), row_count("orders"))
        .select(
            "category",
            money("revenue").alias("revenue"),
            F.col("units").alias("units_sold"),
            "orders",
            rounded_ratio("revenue", "orders", 2).alias("average_order_value"),
            percentage("revenue", column_total("revenue")).alias("revenue_share_pct"),
            percentage("freight", "revenue").alias("freight_cost_ratio_pct"),
        )
        .orderBy(F.desc("revenue"), "category")
    )


def material_change(
    warehouse: Warehouse, period: Period, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Compare category revenue with the period shifted back one month, and append a total row.

    Categories below the materiality threshold get a null change, so a few orders cannot dominate
    the ranking. The total includes unlisted products, so it matches the headline revenue.
    """
    prior_period = period.shifted(-1)
    category_revenue_df = (
        warehouse.sold_lines(Period(prior_period.start, period.end), "category")
        .groupBy("category")
        .agg(
            _sum_revenue_in_period(period).alias("revenue"),
            _sum_revenue_in_period(prior_period).alias("prior"),
        )
    )
    change_pct = percentage(F.col("revenue") - F.col("prior"), "prior")
    is_material = F.col("revenue") >= thresholds.material_revenue
    # A category-only filter would be pushed below the aggregate, forcing the total to recompute it.
    category_change_df = category_revenue_df.dropna(
        subset=["category", "revenue"]
    ).select(
        F.lit(False).alias("is_total"),
        "category",
        money("revenue").alias("revenue"),
        F.when(is_material, change_pct).alias("revenue_mom_pct_material"),
        percentage("revenue", column_total("revenue")).alias("revenue_share_pct"),
    )
    total_df = category_revenue_df.agg(*sum_columns("revenue", "prior")).select(
        F.lit(True), F.lit("Total"), money("revenue"), change_pct, F.expr("100.0")
    )
    return category_change_df.union(total_df).orderBy(
        "is_total",
        F.desc_nulls_last("revenue_mom_pct_material"),
        F.desc("revenue"),
        "category",
    )


def compute_monthly_revenue_share(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return each category's share of monthly revenue and its month-over-month change.

    A category with no sales in one of the two months has a share of 0 for that month, so each
    month's changes sum to 0. A month with no sales has no rows, and the next month's change is
    null. The period is expanded to whole months, and unlisted products have a null category.
    """
    month_window = Window.partitionBy("month")
    shares_df = (
        warehouse.sold_lines(period.whole_months(earlier=1), "category")
        .groupBy("month", "category")
        .agg(*sum_columns("revenue"))
        .withColumn("share", ratio("revenue", F.sum("revenue").over(month_window)))
    )
    current_share = F.col("revenue_share")
    prior_share = F.col("earlier_share")
    return (
        shares_df.withColumn("lag", F.explode(F.lit([0, 1])))
        .withColumn("month", F.col("month") + F.col("lag"))
        .filter(F.col("month") >= period.months.start)
        .groupBy("month", "category")
        .agg(
            money(F.expr("sum(if(lag = 0, revenue, 0))")).alias("revenue"),
            F.expr("sum(if(lag = 0, share, 0)) AS revenue_share"),
            F.expr("sum(if(lag = 1, share, 0)) AS earlier_share"),
        )
        .withColumn(
            "share_change",
            F.when(
                F.sum(prior_share).over(month_window) > 0, current_share - prior_share
            ),
        )
        .withColumn("has_sales", F.sum(current_share).over(month_window) > 0)
        .filter("has_sales")
        .select(month_label(), "category", "revenue", "revenue_share", "share_change")
    )


def get_top_movers(warehouse: Warehouse, period: Period, top_k: int = 5) -> DataFrame:
    """Return each category's top products by revenue gain and loss in the period's last month."""
    end_month = to_month_index(period.end)
    current_month = Period.of_months(end_month, end_month)
    prior_month = Period.of_months(end_month - 1, end_month - 1)
    changes_df = (
        warehouse.sold_lines(Period(prior_month.start, current_month.end), "product_id")
        .groupBy("product_id")
        .agg(
            money(F.zeroifnull(_sum_revenue_in_period(current_month))).alias("revenue"),
            money(F.zeroifnull(_sum_revenue_in_period(prior_month))).alias(
                "previous_revenue"
            ),
        )
        .withColumn(
            "revenue_change", money(F.col("revenue") - F.col("previous_revenue"))
        )
        .filter("revenue_change != 0")
        .withColumn("direction", F.expr("if(revenue_change > 0, 'up', 'down')"))
        .join(warehouse.dimension(PRODUCT, "category"), "product_id")
    )
    abs_change_desc = F.abs("revenue_change").desc()
    group_keys = ["category", "direction"]
    return top_k_per_group(
        changes_df, group_keys, top_k, abs_change_desc, "product_id"
    ).select(
        *group_keys,
        "position",
        "product_id",
        "revenue",
        "previous_revenue",
        "revenue_change"
    )


def compute_freight_ratios_by_state(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return freight ratios by category and customer state, with the category's overall ratio.

    Freight depends on weight and distance, so it is only comparable within a category.
    """
    category_window = Window.partitionBy("category")
    category_ratio = ratio(
        F.sum("freight").over(category_window), F.sum("revenue").over(category_window)
    )
    units_with_weight = "sum(units) FILTER (WHERE product_weight_g IS NOT NULL)"
    return (
        warehouse.sold_lines(period, "category", "product_weight_g", "customer_state")
        .filter("category IS NOT NULL")
        .groupBy("category", "customer_state")
        .agg(
            money(F.sum("revenue")).alias("revenue"),
            money(F.sum("freight")).alias("freight"),
            ratio("sum(units * product_weight_g)", units_with_weight).alias(
                "avg_weight_g"
            ),
        )
        .select(
            "category",
            "customer_state",
            "revenue",
            "freight",
            ratio("freight", "revenue").alias("freight_cost_ratio"),
            category_ratio.alias("category_freight_ratio"),
            "avg_weight_g",
        )
    )


def _sum_revenue_in_period(period: Period) -> Column:
    return F.sum(F.when(in_period(period), F.col("revenue")))
