"""Test the generic operators and column functions against Python reference implementations."""

import itertools
import statistics
from collections import Counter, defaultdict
from dataclasses import astuple
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.functions.columns import row_count, sum_columns
from tallyhouse.functions.geo import great_circle_km
from tallyhouse.functions.numbers import rounded_ratio
from tallyhouse.functions.text import split_clauses
from tallyhouse.operators import clustering
from tallyhouse.operators.clustering import k_means
from tallyhouse.operators.fixed_effects import (
    estimate_flag_effects,
    estimate_shrunk_group_means,
)
from tallyhouse.operators.joins import lookup_join, merge_aggregates
from tallyhouse.operators.logistic import fit_logistic
from tallyhouse.operators.quantiles import exact_median
from tallyhouse.operators.sampling import assign_stratified_arms
from tallyhouse.period import add_months, month_start, month_end, to_month_index
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse.reviews import (
    review_bundles,
    aggregate_review_totals,
    join_review_bundles,
)
from tests.comparison import assert_same_rows, rows


@given(st.dates(date(1900, 1, 1), date(2200, 1, 1)), st.integers(-60, 60))
def test_add_months_preserves_day_or_clamps_to_month_end(day, months):
    shifted = add_months(day, months)
    month = to_month_index(day) + months
    assert month_start(month) <= shifted <= month_end(month)
    assert shifted.day == day.day or (
        shifted == month_end(month) and shifted.day < day.day
    )


@pytest.mark.parametrize("scale", [1, 2])
def test_rounded_ratio_rounds_half_away_from_zero_without_double_rounding(spark, scale):
    pairs = [
        (Decimal(cents) / 100, count)
        for cents in range(-300, 300, 5)
        for count in (2, 3, 40)
    ]
    # Just below the midpoint, where double rounding would incorrectly round up.
    pairs += [(Decimal("4999999999.99"), 10**12), (Decimal("999999999999999.99"), 7)]
    df = spark.createDataFrame([*pairs, (Decimal(1), 0)], "a decimal(18,2), b bigint")
    step = Decimal(1).scaleb(-scale)
    expected = [(a, b, (a / b).quantize(step, ROUND_HALF_UP)) for a, b in pairs] + [
        (1, 0, None)
    ]
    assert_same_rows(df.select("*", rounded_ratio("a", "b", scale)).collect(), expected)


def test_great_circle_distance_from_identical_to_antipodal_points(spark):
    points = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 90.0, 0.0),
        (12.0, -94.0, -12.0, 86.0),
    ]
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    distances = [km for (km,) in rows(df.select(great_circle_km(*"abcd")))]
    assert distances == pytest.approx([0, 6371 * np.pi / 2, 6371 * np.pi])


def test_split_clauses_ignores_case_symbols_and_conjunctions(spark):
    # The review text is synthetic.
    text = "Well... It's BROKEN 📦 and half-empty,\nbut  não chegou; well"
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(split_clauses("text")).first()[0] == [
        "well",
        "it's broken",
        "half empty",
        "não chegou",
    ]


def test_lookup_join_and_merge_aggregates_are_null_safe(spark):
    left = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "key string, x int")
    right = spark.createDataFrame([(None, 10), ("b", 30)], "key string, y int")
    expected = [(None, 1, 10), ("", 2, None), ("a", 3, None)]
    assert rows(lookup_join(left, right, "key")) == expected
    assert rows(merge_aggregates([left, right], ["key"])) == [
        *expected,
        ("b", None, 30),
    ]


def test_median_is_exact_for_ties_gaps_and_negative_values(spark):
    rng = Random(1)
    groups = {
        None: [5],
        "pair": [1, 10**12],
        "tied": [7] * 500 + [1, 9],
        "split": [2, 2, 3, 3],
    }
    for size in range(2, 40):
        spread = rng.choice([3, 1000, 10**9])
        groups[f"of {size}"] = [
            10**6 + rng.randint(-spread, spread) for _ in range(size)
        ]
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    medians_df = exact_median(
        spark.createDataFrame(values, "key string, v bigint"), ["key"], "v"
    )
    assert_same_rows(
        medians_df.collect(),
        [
            (key, len(group), sum(group), statistics.median(group))
            for key, group in groups.items()
        ],
    )


def test_stratified_assignment_is_balanced_and_independent_of_row_order(spark):
    subjects_df = spark.range(20_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 50) AS stratum"
    )

    def assign_arms(df):
        return rows(assign_stratified_arms(df, ["stratum"], "id", "abc", "seed"))

    assignments = assign_arms(subjects_df)
    assert assignments == assign_arms(
        subjects_df.orderBy("id", ascending=False).repartition(3)
    )
    sizes = Counter((stratum, arm) for _, stratum, arm in assignments)
    assert all(
        np.ptp([sizes[stratum, arm] for arm in "abc"]) <= 1 for stratum, _ in sizes
    )


@pytest.mark.parametrize("crowded_above", [0, 12, 10_000])
def test_distinct_review_counts_are_exact_at_any_skew_threshold(spark, crowded_above):
    rng = Random(2)

    def sample_order_id():
        return rng.choice([0, 1, rng.randrange(60), rng.randrange(60)])

    reviews = [
        (rng.randrange(300), sample_order_id(), rng.randint(1, 5)) for _ in range(900)
    ]
    group_orders = {(rng.randrange(80), sample_order_id()) for _ in range(300)} | {
        (99, 99)
    }
    expected = defaultdict(list)
    for group, group_order in group_orders:
        expected[group] += [
            (review, score) for review, order, score in reviews if order == group_order
        ]

    reviews_df = spark.createDataFrame(
        reviews, "review_id int, order_id int, review_score int"
    )
    group_orders_df = spark.createDataFrame(
        list(group_orders), "holder int, order_id int"
    )
    bundles = review_bundles(reviews_df, crowded_above=crowded_above)
    totals_df = aggregate_review_totals(
        join_review_bundles(group_orders_df, bundles), ["holder"]
    )
    assert rows(totals_df, "holder", "review_rows", "score_sum", "review_count") == [
        (
            group,
            len(matches),
            sum(score for _, score in matches) or None,
            len(dict(matches)),
        )
        for group, matches in sorted(expected.items())
    ]


def run_k_means(spark, points, k):
    indexed_points = [(n, *map(float, point)) for n, point in enumerate(points)]
    df = materialise(spark.createDataFrame(indexed_points, list("nxy")))
    return np.array(
        [row[1] for row in rows(k_means(df, ["x", "y"], k), "n", "cluster")]
    )


def cost(points, labels):
    scaled = points / points.std(axis=0)
    return sum(
        scaled[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def test_k_means_finds_global_optimum_on_small_input(spark):
    points = np.random.default_rng(3).normal(size=(8, 2)) * [1, 1000]
    min_cost = min(
        cost(points, np.array(labels))
        for labels in itertools.product(range(3), repeat=8)
    )
    assert cost(points, run_k_means(spark, points, 3)) == pytest.approx(min_cost)


def test_k_means_finds_small_outlier_cluster_in_large_input(spark):
    sizes = [6000, 3000, 3000, 300]
    centroids = [(4, 10), (3, 40), (2, 10), (-9, 200)]
    noise = np.random.default_rng(4).normal(size=(sum(sizes), 2)) * [0.05, 0.5]
    points = np.repeat(centroids, sizes, axis=0) + noise
    assert (run_k_means(spark, points, 4) == np.repeat([1, 2, 3, 4], sizes)).all()


@pytest.mark.parametrize("size", [200, 20_000])
def test_k_means_assigns_points_to_nearest_centroid(spark, size):
    points = np.random.default_rng(5).random((size, 2))
    labels = run_k_means(spark, points, 4)
    scaled = points / points.std(axis=0)
    centroids = np.array(
        [scaled[labels == cluster].mean(axis=0) for cluster in (1, 2, 3, 4)]
    )
    nearest = np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(axis=1) + 1
    assert (nearest == labels).mean() >= 0.999
    assert cost(points, labels) <= 1.001 * cost(points, (points > 0.5) @ [1, 2])


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MOST_PASSES", 2)
    with pytest.raises(ArithmeticError):
        run_k_means(spark, np.random.default_rng(5).random((200, 2)), 4)


def test_k_means_caps_cluster_count_at_distinct_points(spark):
    assert run_k_means(spark, [(1, 7), (2, 7), (1, 7)], 4).tolist() == [2, 1, 2]


@pytest.mark.parametrize("seed", range(6))
def test_flag_effect_is_estimated_unless_collinear_with_controls(spark, seed):
    rng = np.random.default_rng(seed)
    group, level, flag, outcome = (
        rng.integers(0, high, 5 + seed) for high in (4, 4, 2, 6)
    )
    observations = np.column_stack([group, level, flag, outcome]).tolist()
    cells_df = (
        spark.createDataFrame(
            observations, "group int, level string, flag int, outcome int"
        )
        .selectExpr("*", "flag * outcome AS flagged_outcome")
        .groupBy("group", "level")
        .agg(row_count("weight"), *sum_columns("flag", "outcome", "flagged_outcome"))
    )
    controls, expected = np.ones((len(flag), 1)), []
    for values in (0 * flag, group, level):
        controls = np.column_stack([controls, np.eye(4)[values]])
        coefficients, _, rank, _ = np.linalg.lstsq(
            np.column_stack([flag, controls]), outcome
        )
        expected.append(
            coefficients[0] if rank > np.linalg.matrix_rank(controls) else None
        )
    assert astuple(estimate_flag_effects(cells_df)) == pytest.approx(
        (len(flag), *expected)
    )


@pytest.fixture(scope="module")
def many_levels():
    """Generate observations with 5,000 levels, far more than the solver's block size."""
    rng, size = np.random.default_rng(6), 30_000
    upper_bounds = {"group": 40, "flag": 2, "outcome": 6}
    pdf = pd.DataFrame(
        {name: rng.integers(0, high, size) for name, high in upper_bounds.items()}
    )
    return pdf.assign(level=(np.arange(size) % 5_000).astype(str))


def test_high_cardinality_least_squares_matches_direct_solution(spark, many_levels):
    cells_df = materialise(
        spark.createDataFrame(many_levels.eval("flagged_outcome = flag * outcome"))
        .groupBy("group", "level")
        .agg(row_count("weight"), *sum_columns("flag", "outcome", "flagged_outcome"))
    )
    group_dummies = np.eye(40)[many_levels.group]
    outcome = many_levels.outcome - many_levels.outcome.mean()

    def partial_out_levels(columns, penalty):
        """Partial out level effects rather than group effects to leave a small, dense system."""
        totals = (
            pd.DataFrame(columns).groupby(many_levels.level).transform("sum").to_numpy()
        )
        return columns - totals / (6 + penalty)

    residuals = partial_out_levels(
        np.column_stack([many_levels.flag, group_dummies]), 0
    )
    expected = np.linalg.lstsq(residuals, outcome)[0][0]
    assert estimate_flag_effects(cells_df).within_groups_and_levels == pytest.approx(
        expected, abs=1e-9
    )

    residuals = partial_out_levels(group_dummies, 20)
    effects = np.linalg.solve(
        residuals.T @ group_dummies + 20 * np.eye(40), residuals.T @ outcome
    )
    adjusted = [
        value
        for _, value in rows(
            estimate_shrunk_group_means(cells_df, 20), "group", "adjusted"
        )
    ]
    assert adjusted == pytest.approx(effects + many_levels.outcome.mean(), abs=1e-9)


def test_high_cardinality_logistic_regression_converges_to_optimum(spark, many_levels):
    training_df = spark.createDataFrame(many_levels).selectExpr(
        "array(struct(level AS term, 1D AS value), struct('x' AS term, double(outcome) AS value)) "
        "AS entries",
        "1 AS cases",
        "flag AS hits",
    )
    terms = ["x", *map(str, range(5_000))]
    slope, *level_effects = fit_logistic(
        materialise(training_df), terms, many_levels.flag.mean()
    )
    level = many_levels.level.astype(int)
    intercept = 0.0
    margins = slope * many_levels.outcome + np.array(level_effects)[level]
    for _ in range(100):
        errors = 1 / (1 + np.exp(-margins - intercept)) - many_levels.flag
        intercept -= 4 * errors.mean()
    assert np.bincount(level, errors) + level_effects == pytest.approx(0, abs=1e-6)
    assert errors @ many_levels.outcome + slope == pytest.approx(0, abs=1e-6)
