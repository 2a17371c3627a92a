"""Streaming aggregation of review counts and average scores per seller."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.rules import THRESHOLDS
from tallyhouse.sources.raw import stream_raw
from tallyhouse.sources.scratch import materialise, get_output_area
from tallyhouse.sources.tables import Update
from tallyhouse.sources.upserts import (
    BUCKET_COLUMN,
    read_bucketed_rows,
    upsert_buckets,
    with_bucket,
)
from tallyhouse.streaming.batches import (
    update_running_totals,
    process_available_batches,
)
from tallyhouse.warehouse.model import Warehouse, open_warehouse
from tallyhouse.warehouse.reviews import (
    mean_score,
    review_bundles,
    aggregate_review_totals,
)
from tallyhouse.warehouse.staging import clean_reviews, rejected_reviews

SCORES = "seller_scores"
ACCEPTED = "reviews_accepted"
QUARANTINE = "reviews_rejected"
METRICS = ("review_rows", "score_sum", "review_count")


def apply_reviews(
    warehouse: Warehouse, batch: DataFrame, update: Update, folder: str
) -> None:
    """Quarantine reviews with invalid scores and merge the rest into the stored seller metrics.

    A review ID may have appeared in an earlier batch. To avoid double counting, the delta is the
    metrics of the batch combined with prior rows sharing its IDs, minus the metrics of those prior
    rows alone. Sellers are looked up only for affected orders, and only their buckets are rewritten.
    """
    snapshot = update.previous
    new_reviews = clean_reviews(batch)
    update.append(QUARANTINE, rejected_reviews(batch).hint("rebalance"))
    affected_reviews = new_reviews.withColumn("is_new", F.lit(True))
    if ACCEPTED in snapshot:
        prior_reviews = read_bucketed_rows(snapshot[ACCEPTED], new_reviews, "review_id")
        affected_reviews = materialise(
            union_all([affected_reviews, prior_reviews]), folder
        )
    baskets = warehouse.only_orders(affected_reviews, folder).baskets(None, "seller_id")
    seller_orders = materialise(baskets.select("order_id", "seller_id"), folder)

    def compute_metrics(reviews: DataFrame) -> DataFrame:
        seller_reviews = seller_orders.join(review_bundles(reviews), "order_id")
        return aggregate_review_totals(seller_reviews, ["seller_id"]).select(
            "seller_id", *METRICS
        )

    if SCORES not in snapshot:
        update.replace(ACCEPTED, with_bucket(new_reviews, "review_id"), BUCKET_COLUMN)
        update.replace(
            SCORES,
            with_bucket(compute_metrics(new_reviews), "seller_id"),
            BUCKET_COLUMN,
        )
        return
    update.append(ACCEPTED, with_bucket(new_reviews, "review_id"))
    prior_metrics = compute_metrics(affected_reviews.filter("is_new IS NULL"))
    retractions = prior_metrics.withColumns({name: -F.col(name) for name in METRICS})
    deltas = materialise(
        compute_metrics(affected_reviews).unionByName(retractions), folder
    )
    scores = update_running_totals(
        read_bucketed_rows(snapshot[SCORES], deltas, "seller_id"), deltas, ["seller_id"]
    )
    upsert_buckets(update, SCORES, deltas.select("seller_id").distinct(), scores)


def stream_seller_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process new review files and return metrics for each reviewed seller.

    The average score is null until the seller reaches the minimum number of distinct reviews.
    """
    reviews = stream_raw(spark, data_dir, "raw_reviews", files_per_batch)
    area = get_output_area(spark, output_dir).area("streams/seller_scores")
    handler = partial(apply_reviews, open_warehouse(spark, data_dir))
    scores = process_available_batches(
        reviews.drop("review_comment_message"), area, handler
    )[SCORES]
    avg_score = mean_score(THRESHOLDS.seller_reviews).alias("avg_review_score")
    return scores.select("seller_id", "review_rows", "review_count", avg_score)
