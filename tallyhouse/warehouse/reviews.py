"""Attribute order-level reviews to groups such as sellers, products or slicer selections.

A review applies to a whole order, and an order can belong to many groups. Joining each review to
each group would fan out on large orders, so reviews are pre-aggregated into *bundles*:

* Review row counts and scores are additive, and form one totals bundle per order.
* Distinct review ids are not additive, because an id can be duplicated or span several orders.
  Each such id gets its own bundle on each of its orders, which is used to correct the count.
* A hot order (one with many reviews) could still have too many bundles. An id's ``home`` is the
  set of hot orders it occurs on, and on each of them all ids with that ``home`` share one bundle.
  A group containing any of those orders counts all of these ids; any other group counts only the
  ids found on its non-hot orders (``away_id``).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import row_count, sum_expressions, sum_columns
from tallyhouse.functions.numbers import ratio
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.sieve import find_candidate_duplicates
from tallyhouse.warehouse.dimensions import REVIEW_TOTALS

# An order with more review rows than this is a hot key. The value does not affect results.
HOT_KEY_THRESHOLD = 100

_ADDITIVE_COLUMNS = ("review_rows", "score_sum", "repeat_rows")


def aggregate_reviews_by_order(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``review_rows``, ``score_sum`` and any extra aggregates for each reviewed order."""
    return reviews.groupBy("order_id").agg(
        row_count("review_rows"), F.sum("review_score").alias("score_sum"), *extra_aggs
    )


def review_bundles(
    reviews: DataFrame,
    orders: DataFrame | None = None,
    crowded_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Build the bundles for all reviewed orders, or only for those in ``orders``.

    A totals bundle has ``review_rows`` and ``score_sum``. A bundle of duplicate ids has their row
    count (``repeat_rows``), distinct count (``repeat_ids``) and the hash of their hot orders, if
    any (``home``). On a non-hot order, it holds a single id, ``away_id``.
    If ``orders`` already has review totals, they are reused and it must have one row per order.
    """
    # Spark computes the totals once only if all their uses have the same filters and columns.
    order_totals = _get_order_review_totals(reviews, orders)
    is_hot_key = F.expr(
        f"review_rows > {crowded_above} AND score_sum IS NOT NULL AS is_crowded"
    )
    candidates = find_candidate_duplicates(reviews, ["review_id"])
    flagged = lookup_join(
        candidates, order_totals.select("order_id", is_hot_key), "order_id", "inner"
    )
    hot_orders_hash = F.expr(
        "sum(if(is_crowded, CAST(xxhash64(order_id) AS decimal(20)), NULL)) AS home"
    )
    duplicate_ids = (
        flagged.groupBy("review_id")
        .agg(row_count("copies"), hot_orders_hash)
        .filter("copies > 1")
    )
    duplicate_bundles = (
        lookup_join(flagged, duplicate_ids, "review_id", "inner")
        .groupBy(
            "order_id", "home", F.expr("if(is_crowded, NULL, review_id) AS away_id")
        )
        .agg(
            row_count("repeat_rows"), F.count_distinct("review_id").alias("repeat_ids")
        )
    )
    return union_all([order_totals, duplicate_bundles])


def join_review_bundles(group_orders: DataFrame, bundles: DataFrame) -> DataFrame:
    """Left join each row to every bundle of its ``order_id``, keeping rows without reviews."""
    return group_orders.join(bundles, "order_id", "left")


def merge_review_bundles(
    group_bundles: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Partially aggregate each group's bundles without loss. The output rows are still bundles."""
    grouped = group_bundles.groupBy(*keys, "home", "away_id")
    return grouped.agg(
        *sum_columns(*_ADDITIVE_COLUMNS),
        F.max("repeat_ids").alias("repeat_ids"),
        *extra_aggs,
    )


def aggregate_review_totals(
    group_bundles: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``review_rows``, ``score_sum`` and ``review_count`` (distinct ids) for each group.

    Args:
        group_bundles: One row per group and order, joined to the order's bundles.
        keys: The grouping columns.
        measures: Extra SQL expressions to sum over the group's orders in the same pass.
    """
    measures = measures or {}
    order_measures = {
        name: f"if(repeat_rows IS NULL, {expr}, NULL)"
        for name, expr in measures.items()
    }
    repeat_ids = (
        "coalesce(sum(repeat_ids) FILTER (WHERE away_id IS NULL), count(away_id))"
    )
    duplicate_count = "coalesce(sum(repeat_rows - repeat_ids), 0)"
    return (
        merge_review_bundles(group_bundles, keys, *sum_expressions(order_measures))
        .groupBy(*keys, "home")
        .agg(
            *sum_columns(*measures, *_ADDITIVE_COLUMNS),
            F.expr(f"{repeat_ids} AS repeat_ids"),
        )
        .groupBy(*keys)
        .agg(
            *sum_columns(*measures, "score_sum"),
            F.expr("coalesce(sum(review_rows), 0) AS review_rows"),
            F.expr(
                f"coalesce(sum(review_rows), 0) - {duplicate_count} AS review_count"
            ),
        )
    )


def mean_score(min_reviews: int = 0) -> Column:
    """Return the mean score of a group's review rows; null below ``min_reviews`` distinct ids."""
    mean = ratio("score_sum", "review_rows")
    return F.when(F.col("review_count") >= min_reviews, mean) if min_reviews else mean


def _get_order_review_totals(reviews: DataFrame, orders: DataFrame | None) -> DataFrame:
    """Return review totals for all orders, or only for ``orders``, reusing any existing totals."""
    if orders is not None and set(REVIEW_TOTALS).issubset(orders.columns):
        return orders.filter("review_rows IS NOT NULL").select(
            "order_id", *REVIEW_TOTALS
        )
    totals = aggregate_reviews_by_order(reviews.filter("order_id IS NOT NULL"))
    return totals if orders is None else totals.join(orders, "order_id", "left_semi")
