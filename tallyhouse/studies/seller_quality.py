"""Compare sellers using destination-adjusted delivery times and k-means clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.sellers import build_scorecards
from tallyhouse.functions.columns import row_count
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.clustering import k_means
from tallyhouse.operators.fixed_effects import estimate_shrunk_group_means
from tallyhouse.period import Period
from tallyhouse.rules import THRESHOLDS, Thresholds
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace
from tallyhouse.warehouse.model import Warehouse


def adjusted_delivery_days(
    warehouse: Warehouse, period: Period, shrinkage: float = 20
) -> DataFrame:
    """Estimate each seller's average delivery time, controlling for destination state.

    Estimates are shrunk towards the mean: a seller with ``shrinkage`` orders is shrunk halfway.
    """
    seller_state_totals = (
        warehouse.sold_baskets(period, "seller_id", "customer_state")
        .filter("delivery_days IS NOT NULL")
        .groupBy(
            F.col("seller_id").alias("group"), F.col("customer_state").alias("level")
        )
        .agg(row_count("weight"), F.sum("delivery_days").alias("outcome"))
    )
    with temp_workspace(warehouse.spark) as temp_dir:
        sellers = checkpoint_result(
            estimate_shrunk_group_means(
                materialise(seller_state_totals, temp_dir), shrinkage
            )
        )
    return sellers.select(
        F.col("group").alias("seller_id"),
        F.col("weight").alias("orders"),
        ratio("outcome", "weight").alias("avg_delivery_days"),
        F.col("adjusted").alias("adjusted_delivery_days"),
    )


def cluster_sellers(
    warehouse: Warehouse,
    period: Period,
    num_clusters: int = 4,
    thresholds: Thresholds = THRESHOLDS,
) -> DataFrame:
    """Cluster sellers with enough reviews by score and delivery time. Cluster 1 is best rated."""
    sellers = (
        build_scorecards(warehouse, period)
        .filter(F.col("review_count") >= thresholds.seller_reviews)
        .withColumn("avg_delivery_days", ratio("days_sum", "timed_orders"))
        .select("seller_id", "avg_review_score", "avg_delivery_days")
        .dropna()
    )
    with temp_workspace(warehouse.spark) as temp_dir:
        return checkpoint_result(
            k_means(materialise(sellers, temp_dir), sellers.columns[1:], num_clusters)
        )
