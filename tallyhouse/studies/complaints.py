"""Classify the complaints in reviews of low-rated sellers.

A clause is treated as a complaint if it is much more frequent in negative reviews than in positive
ones. This filters out greetings and filler, which occur in both. Keyword matching then assigns
each complaint to a failure theme, as each theme needs a different remedy. Recurring complaints
that match no keyword are also reported, so that new failure types are not missed.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.sellers import get_rated_sellers
from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.orders import has_valid_score
from tallyhouse.functions.text import split_clauses
from tallyhouse.operators.joins import lookup_join
from tallyhouse.period import Period
from tallyhouse.rules import THRESHOLDS, Thresholds
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace
from tallyhouse.warehouse.model import Warehouse


class ThemeKeywords(NamedTuple):
    """Comma-separated keywords for a theme: explicit ``faults`` and related ``topics``."""

    faults: str
    topics: str = ""


# Each clause is assigned its highest-scoring theme. One fault match outweighs two topic matches.
FAULT_POINTS, TOPIC_POINTS = 3, 1

# Common English keywords for each failure theme. Regular suffixes are matched as well.
THEME_KEYWORDS = {
    "product": ThemeKeywords(
        "bent, break, broke, broken, chip, crack, damage, dead, defect, defective, dent, "
        "didn't work, doesn't work, fall apart, faulty, fell apart, flimsy, leak, malfunction, "
        "not work, poor quality, rust, scratch, shatter, stain, stopped work, torn, unusable",
        "battery, build, cheap, fabric, material, quality, workmanship",
    ),
    "listing": ThemeKeywords(
        "advertise, counterfeit, describe, description, fake, listing, mislead, photo, picture, "
        "too big, too large, too small",
        "bigger, brand, color, colour, different, dimension, list, measure, model, size, smaller",
    ),
    "fulfilment": ThemeKeywords(
        "delay, incomplete, late, lost, missing, never arrive, never came, never receive, "
        "not arrive, not deliver, not receive, overdue, wrong address, wrong item, wrong order, "
        "wrong product",
        "arrive, box, carrier, courier, deliver, delivery, dispatch, package, packaging, parcel, "
        "receive, sent, shipment, shipped, shipping, slow, track, wait",
    ),
    "communication": ThemeKeywords(
        "answer, ignore, impolite, replied, replies, reply, respond, response, rude, unanswered, "
        "unhelpful, unresponsive",
        "call, chat, complaint, contact, customer service, email, message, support",
    ),
}
OTHER_THEME = "other"

# A review is negative if its score is <= POOR_SCORE and positive if it is >= GOOD_SCORE.
POOR_SCORE, GOOD_SCORE = 2, 4

# Minimum ratio of a complaint's frequency in negative reviews to its frequency in positive ones.
MIN_LIFT = 3

# A complaint with no keyword match must also appear in at least this many negative reviews and
# have two or more words, at least one of which is not a stop word.
MIN_MENTIONS_WITHOUT_KEYWORD = 3
STOP_WORDS = (
    "a all an and are as at be but by for from had has have i in is it me my no not of on or so "
    "that the then there they this to too very was we were with you"
).split()


def extract_review_clauses(raw_reviews: DataFrame) -> DataFrame:
    """Explode the full text of each validly scored review into one row per distinct ``clause``.

    Fragments with no words, such as numbers or parts of emoticons, are dropped.
    """
    clause = F.explode(split_clauses("review_comment_message")).alias("clause")
    return (
        raw_reviews.filter(has_valid_score())
        .select("order_id", "review_score", clause)
        .filter(F.col("clause").rlike(r"\p{L}{2}"))
    )


def find_recurring_complaints(
    raw_reviews: DataFrame,
    all_clauses: DataFrame,
    keywords: Mapping[str, ThemeKeywords] = THEME_KEYWORDS,
) -> DataFrame:
    """Return complaint clauses with their ``theme`` and negative review count (``poor``).

    ``all_clauses`` is the output of :func:`extract_review_clauses`.
    """
    counts = [
        F.count_if(F.col("review_score") <= POOR_SCORE).alias("poor"),
        F.count_if(F.col("review_score") >= GOOD_SCORE).alias("good"),
    ]
    reviews_with_text = raw_reviews.filter(
        has_valid_score() & (F.col("review_comment_message") != "")
    )
    poor_rate = ratio("poor", "overall.poor")
    good_rate = F.zeroifnull(ratio("good", "overall.good"))
    words = F.split("clause", " ")
    is_informative = (F.size(words) > 1) & (
        F.size(F.array_except(words, F.lit(STOP_WORDS))) > 0
    )
    is_recurring = (F.col("poor") >= MIN_MENTIONS_WITHOUT_KEYWORD) & is_informative
    return (
        all_clauses.groupBy("clause")
        .agg(*counts)
        .withColumn("overall", reviews_with_text.agg(F.struct(*counts)).scalar())
        .filter((F.col("poor") > 0) & (poor_rate >= MIN_LIFT * good_rate))
        .select(
            "clause", "poor", classify_theme(F.col("clause"), keywords).alias("theme")
        )
        .filter((F.col("theme") != OTHER_THEME) | is_recurring)
    )


def order_complaints(
    raw_reviews: DataFrame, keywords: Mapping[str, ThemeKeywords] = THEME_KEYWORDS
) -> DataFrame:
    """Return one row per order and complaint ``theme`` in its negative reviews.

    Each row keeps the ``clause`` that is most frequent across all negative reviews. A complaint
    with no keyword match usually elaborates on another, so it is kept only if the order has no
    other theme.
    """
    with temp_workspace(raw_reviews.sparkSession) as temp_dir:
        all_clauses = materialise(extract_review_clauses(raw_reviews), temp_dir)
        negative_clauses = all_clauses.filter(F.col("review_score") <= POOR_SCORE)
        complaints = checkpoint_result(
            lookup_join(
                negative_clauses,
                find_recurring_complaints(raw_reviews, all_clauses, keywords),
                "clause",
                "inner",
            )
            .groupBy("order_id", "theme")
            .agg(F.max_by("clause", F.struct("poor", "clause")).alias("clause"))
        )
    return (
        complaints.withColumn(
            "themes", F.count("*").over(Window.partitionBy("order_id"))
        )
        .filter((F.col("theme") != OTHER_THEME) | (F.col("themes") == 1))
        .drop("themes")
    )


def failure_themes(
    warehouse: Warehouse,
    raw_reviews: DataFrame,
    period: Period,
    thresholds: Thresholds = THRESHOLDS,
    rated_below: float = 4.0,
    keywords: Mapping[str, ThemeKeywords] = THEME_KEYWORDS,
) -> DataFrame:
    """Aggregate complaints by low-rated seller and theme.

    Each row has the number of affected ``orders``, the ``theme_share`` and ``theme_rank`` within
    the seller, and the ``typical_complaint``: the clause selected for the most orders.
    """
    order_sellers = (
        warehouse.described_lines(period).select("order_id", "seller_id").distinct()
    )
    complaints = warehouse.orders(period).join(
        order_complaints(raw_reviews, keywords), "order_id"
    )
    themes = (
        lookup_join(order_sellers, complaints, "order_id", "inner")
        .groupBy("seller_id", "theme", "clause")
        .agg(row_count("orders"))
        .groupBy("seller_id", "theme")
        .agg(
            *sum_columns("orders"),
            F.max_by("clause", F.struct("orders", "clause")).alias("clause"),
        )
    )
    low_rated_sellers = (
        get_rated_sellers(warehouse, period, thresholds)
        .filter(F.col("avg_review_score") < rated_below)
        .select("seller_id", "seller_state", "avg_review_score")
    )
    seller_window = Window.partitionBy("seller_id")
    return low_rated_sellers.join(themes, "seller_id").select(
        *low_rated_sellers.columns,
        "theme",
        F.rank().over(seller_window.orderBy(F.desc("orders"))).alias("theme_rank"),
        "orders",
        ratio("orders", F.sum("orders").over(seller_window)).alias("theme_share"),
        F.col("clause").alias("typical_complaint"),
    )


def classify_theme(
    clause: Column, keywords: Mapping[str, ThemeKeywords] = THEME_KEYWORDS
) -> Column:
    """Return the highest-scoring theme for a lower-case clause. Ties go to the first listed."""

    def count_matches(phrases: str) -> Column:
        if not phrases:
            return F.lit(0)
        pattern = rf"\b(?:{'|'.join(map(re.escape, phrases.split(', ')))})(?:s|es|d|ed|ing)?\b"
        return F.regexp_count(F.translate(clause, "’", "'"), F.lit(pattern))

    scores = [F.lit(0)]
    scores += [
        FAULT_POINTS * count_matches(f) + TOPIC_POINTS * count_matches(t)
        for f, t in keywords.values()
    ]
    scored_themes = (
        F.struct(
            score.alias("points"),
            F.lit(-index).alias("order"),
            F.lit(theme).alias("theme"),
        )
        for index, (theme, score) in enumerate(zip([OTHER_THEME, *keywords], scores))
    )
    return F.array_max(F.array(*scored_themes))["theme"]
