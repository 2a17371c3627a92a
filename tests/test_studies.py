"""Tests for the studies, comparing fitted models with in-memory solutions on the full data."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from tallyhouse import TableArea
from tallyhouse.studies import queries
from tallyhouse.studies.complaints import ThemeKeywords, classify_theme
from tallyhouse.studies.retention import ASSIGNMENTS, TrialConflict, trial_readout
from tests.comparison import fetch_rows, assert_same_rows, rows
from tests.marketplace import Line, days


def one_hot_encode(values):
    levels = list(dict.fromkeys(values))
    return levels, np.array(
        [[value == level for level in levels] for value in values], float
    )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_controlled_review_gap_matches_ols_coefficient(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = """
        SELECT review_score, is_late, seller_id, customer_state
        FROM (SELECT DISTINCT order_id, is_late, seller_id, customer_state, in_period FROM sales)
        JOIN valid_reviews USING (order_id) WHERE in_period
    """
    scores, late_flags, sellers, states = zip(*fetch_rows(data_dir, query))
    regressors = [late_flags, np.ones(len(late_flags))]
    expected = []
    for controls, values in (
        ("none", None),
        ("seller", sellers),
        ("seller_and_state", states),
    ):
        regressors += [one_hot_encode(values)[1]] if values else []
        coefficients = np.linalg.lstsq(np.column_stack(regressors), scores)[0]
        expected.append((controls, len(scores), float(-coefficients[0])))
    assert_same_rows(
        queries.late_effect_controlled(spark, data_dir).collect(), expected
    )


def test_review_gap_is_null_when_lateness_is_collinear_with_control(shop):
    late_delivery = {"delivered": "2017-03-20", "estimated": "2017-03-10"}
    for seller in ("s1", "s2"):
        shop.order(
            "2017-03-01",
            Line(10, seller=seller),
            state="FAR",
            scores=[2],
            **late_delivery,
        )
        shop.order("2017-03-01", Line(10, seller=seller), state=None, scores=[5])
    assert rows(shop.run(queries.late_effect_controlled)) == [
        ("none", 4, approx(3)),
        ("seller", 4, approx(3)),
        ("seller_and_state", 4, None),
    ]


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_adjusted_delivery_days_match_closed_form_ridge_solution(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = """
        SELECT DISTINCT order_id, seller_id, customer_state, delivery_days
        FROM sales WHERE in_period AND delivery_days IS NOT NULL
    """
    _, sellers, states, delivery_days = zip(*fetch_rows(data_dir, query))
    seller_ids, seller_dummies = one_hot_encode(sellers)
    design_matrix = np.column_stack([seller_dummies, one_hot_encode(states)[1]])
    mean_days = np.mean(delivery_days)
    regularised_gram = design_matrix.T @ design_matrix + 20 * np.eye(
        design_matrix.shape[1]
    )
    effects = np.linalg.solve(
        regularised_gram, design_matrix.T @ (delivery_days - mean_days)
    )
    order_counts = seller_dummies.sum(axis=0)
    expected = zip(
        seller_ids,
        map(int, order_counts),
        (seller_dummies.T @ delivery_days / order_counts),
        mean_days + effects,
    )
    assert_same_rows(
        queries.seller_adjusted_delivery_days(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_odds_ratios_minimise_regularised_log_loss(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = """
        SELECT count(*) OVER (PARTITION BY person) > 1, ln(sum(price)), own_state,
            list(DISTINCT category) FILTER (category IS NOT NULL)
        FROM (SELECT *, customer_unique_id AS person, order_purchase_timestamp AS placed FROM sales)
        GROUP BY person, placed, order_id, own_state
        QUALIFY row_number() OVER (PARTITION BY person ORDER BY placed, order_id) = 1
    """
    labels, examples = [], []
    for label, log_value, state, categories in fetch_rows(data_dir, query):
        indicators = [f"category={name}" for name in categories or ()]
        indicators += [] if state is None else [f"state={state}"]
        examples.append({"log_value": log_value} | dict.fromkeys(indicators, 1))
        labels.append(label)

    features, customer_counts, odds_ratios = zip(
        *rows(queries.repeat_purchase_drivers(spark, data_dir))
    )
    assert set(features) == set().union(*examples)
    design_matrix = np.array(
        [[example.get(name, 0) for name in features] for example in examples]
    )
    assert list(customer_counts) == np.count_nonzero(design_matrix, axis=0).tolist()

    coefficients, intercept = np.log(odds_ratios), 0.0
    for _ in range(500):
        errors = 1 / (1 + np.exp(-design_matrix @ coefficients - intercept)) - labels
        intercept -= 4 * errors.mean()
    assert design_matrix.T @ errors + coefficients == approx(0, abs=1e-6)


def test_odds_ratios_are_null_without_repeat_purchases(shop):
    shop.order("2017-03-01", 1)
    assert rows(shop.run(queries.repeat_purchase_drivers)) == [
        ("log_value", 0, None),
        ("state=AA", 1, None),
    ]


@pytest.mark.parametrize("data", ["sample", "messy"])
def test_sellers_are_assigned_to_nearest_centroid(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = """
        FROM (
            SELECT seller_id, avg(review_score) FROM shipments JOIN valid_reviews USING (order_id)
            GROUP BY ALL HAVING count(DISTINCT review_id) >= 20
        ) JOIN (
            SELECT seller_id, avg(delivery_days) FROM shipments
            WHERE is_delivered AND delivery_days IS NOT NULL GROUP BY ALL
        ) USING (seller_id)
    """
    result = rows(queries.seller_quality_clusters(spark, data_dir))
    assert_same_rows([row[:3] for row in result], fetch_rows(data_dir, query))

    points, clusters = np.array([row[1:3] for row in result]), np.array(
        [row[3] for row in result]
    )
    points /= points.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in (1, 2, 3, 4)]
    )
    nearest_clusters = (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
    )
    assert (nearest_clusters == clusters).all()
    assert (np.diff(centroids[:, 0]) <= 0).all()


def test_trial_assignment_is_randomised_and_stratified_by_state(spark, sample):
    query = """
        SELECT customer_unique_id, customer_state, max(purchase_date) AS bought, sum(price)
        FROM sales GROUP BY ALL
        HAVING count(DISTINCT order_id) = 1 AND bought BETWEEN '2018-05-01' AND '2018-07-31'
    """
    segment = fetch_rows(sample, query)
    result = rows(queries.retention_test_groups(spark, sample))
    assert_same_rows([row[:2] for row in result], [row[:2] for row in segment])
    arm_sizes = Counter((state, arm) for _, state, arm in result)
    assert all(
        abs(arm_sizes[state, "test"] - arm_sizes[state, "control"]) <= 1
        for state, _ in arm_sizes
    )

    treatment_ids = {customer_id for customer_id, _, arm in result if arm == "test"}
    for covariate_index in (0, 2, 3):
        is_treated = [
            row[0] in treatment_ids
            for row in sorted(segment, key=lambda row: row[covariate_index])
        ]
        assert abs(
            np.corrcoef(is_treated, range(len(is_treated)))[0, 1]
        ) < 3 / math.sqrt(len(is_treated))
        assert abs(np.corrcoef(is_treated[1:], is_treated[:-1])[0, 1]) < 3 / math.sqrt(
            len(is_treated)
        )
    assert (
        rows(queries.retention_test_groups(spark, sample, seed="another trial"))
        != result
    )


def test_trial_readout_uses_purchases_in_follow_up_period(shop, output):
    for i in range(8):
        shop.order("2018-06-01", 10, person=f"buyer {i}")
    assignments_df = shop.run(queries.retention_test_groups, output)
    treatment_ids = [
        customer_id for customer_id, _, arm in rows(assignments_df) if arm == "test"
    ]
    for customer_id in (treatment_ids[0], treatment_ids[0], treatment_ids[1]):
        shop.order("2018-09-01", 10, person=customer_id)
    shop.order("2018-09-01", 10, person=treatment_ids[2], status="canceled")
    stored_assignments_df = (
        TableArea(shop.spark, output).area("trials").tables()[ASSIGNMENTS]
    )
    readout_df = trial_readout(shop.warehouse(), stored_assignments_df)
    assert rows(readout_df) == [
        (1, 4, 4, 2, 0, 0.5, 0, 0.5, approx(0.01), approx(0.99), True)
    ]


def test_rerun_on_updated_data_preserves_stored_assignments(shop, output):
    for i in range(40):
        shop.order("2018-06-01", 10)
    original_assignments = rows(shop.run(queries.retention_test_groups, output))
    del shop.rows["raw_orders"][::7]
    assert rows(shop.run(queries.retention_test_groups, output)) == original_assignments
    with pytest.raises(TrialConflict, match="another id"):
        shop.run(queries.retention_test_groups, output, seed="autumn")
    assert (
        shop.run(
            queries.retention_test_groups, output, seed="autumn", trial_id=2
        ).count()
        == 34
    )
    assert rows(shop.run(queries.retention_test_groups, output)) == original_assignments


def test_readout_is_significant_only_for_trial_with_injected_lift(shop):
    for i in range(400):
        shared_fields = "2018-10-01", "2018-10-31", f"u{i}", None
        shop.add(
            "trial_assignments",
            1,
            "works",
            *shared_fields,
            ("test", "control")[i // 200],
        )
        shop.add(
            "trial_assignments", 2, "idle", *shared_fields, ("test", "control")[i % 2]
        )
        purchased_at = "2018-10-31 23:59" if i < 60 or i >= 380 else "2018-11-01"
        shop.add("later_orders", f"o{i}", f"c{i}", "delivered", purchased_at)
        shop.add("later_customers", f"c{i}", f"u{i}")
        shop.add("later_order_items", f"o{i}", 1, "lamp", "s1", 10)
    readout_df = shop.run(queries.retention_trial_readout)
    assert rows(
        readout_df, "trial_id", "test_rate", "control_rate", "is_significant"
    ) == [
        (1, 0.3, 0.1, True),
        (2, 0.2, 0.2, False),
    ]


def test_dry_run_assignment_has_no_lookahead_bias(shop):
    for customer_id in ("ann", "bob", "cy", "dee"):
        shop.order("2018-04-30", 10, person=customer_id)
    shop.order("2018-05-01", 10, person="ann")
    shop.order("2018-05-01", 10, person="bob", status="canceled")
    shop.order("2018-07-30", 10, person="cy")
    for purchase_date in ("2015-01-01", "2018-03-01", "2018-06-01"):
        shop.order(purchase_date, 10, person="regular")
    readout = shop.run(queries.retention_trial_dry_run).first()
    assert (readout.test_persons, readout.control_persons) == (2, 2)
    assert sorted([readout.test_rate, readout.control_rate]) == [0, 0.5]
    std_error = math.sqrt(0.5 * 0.5 / 2)
    assert readout[-3:] == approx(
        (1.96 * std_error, 0.8, (1.96 + 0.8416) * std_error), abs=1e-4
    )


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_dry_run_arm_totals_match_segment_totals(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = """
        SELECT bool_or(purchase_date BETWEEN '2018-05-01' AND '2018-07-29')
        FROM sales GROUP BY customer_unique_id
        HAVING count(DISTINCT order_id) FILTER (purchase_date <= '2018-04-30') = 1
            AND min(purchase_date) >= '2018-02-01'
    """
    repurchase_flags = [flag for (flag,) in fetch_rows(data_dir, query)]
    readout = queries.retention_trial_dry_run(spark, data_dir).first()
    arm_stats = [
        (readout[f"{arm}_persons"], readout[f"{arm}_rate"] or 0)
        for arm in ("test", "control")
    ]
    assert sum(arm_size for arm_size, _ in arm_stats) == len(repurchase_flags)
    assert sum(arm_size * rate for arm_size, rate in arm_stats) == approx(
        sum(repurchase_flags)
    )


def add_delivered_order(
    shop, purchase_date, delivery_days, promised_days, seller="near", state="AA"
):
    delivery_date, estimated_date = (
        str(date.fromisoformat(purchase_date) + timedelta(n))
        for n in (delivery_days, promised_days)
    )
    shop.order(
        purchase_date,
        Line(10, seller=seller),
        delivered=delivery_date,
        estimated=estimated_date,
        state=state,
    )


def test_promise_trend_distinguishes_padded_estimates_from_faster_deliveries(shop):
    for purchase_date, delivery_days, promised_days in [
        ("2017-01-01", 20, 10),
        ("2017-02-01", 20, 25),
        ("2017-03-01", 20, 10),
        ("2017-04-01", 10, 12),
        ("2017-05-01", 20, 10),
        ("2017-07-01", 20, 25),
    ]:
        add_delivered_order(shop, purchase_date, delivery_days, promised_days)
    padded_df = shop.run(queries.delivery_promise_trend).filter("looks_padded")
    assert rows(padded_df, "year_month", "on_time_rate", "within_standard_rate") == [
        ("2017-02", 1, 0)
    ]
    february_df = shop.run(
        queries.delivery_promise_trend, days("2017-02-01", "2017-02-28")
    )
    assert rows(february_df) == rows(padded_df)


def test_promise_backtest_excludes_holdout_period_from_training(shop):
    shop.sellers(near="AA", far="BB")
    for delivery_days in range(1, 21):
        add_delivered_order(shop, "2018-03-01", delivery_days, 30)
    for _ in range(10):
        add_delivered_order(shop, "2018-03-01", 40, 30, seller="far")
        # Purchased before the holdout period, but still in transit when it started.
        add_delivered_order(shop, "2018-04-01", 30, 30)
    add_delivered_order(shop, "2018-05-01", 18, 30)
    add_delivered_order(shop, "2018-05-01", 25, 30)
    add_delivered_order(shop, "2018-05-01", 35, 30, seller="far")
    add_delivered_order(shop, "2018-05-01", 5, 30, seller="unlisted", state=None)
    assert rows(shop.run(queries.delivery_promise_backtest)) == [
        (None, None, 0, 1, 30, 1, None, None),
        ("AA", "AA", 20, 2, 30, 1, 18, 0.5),
        ("BB", "AA", 10, 1, 30, 0, 40, 1),
    ]


def test_failure_themes_ignore_filler_text_and_classify_complaints(shop):
    # The review texts are synthetic.
    reviews = [
        ("fragile", 1, "Hello! It broke at once, on day one \\o/", 15),
        ("fragile", 2, "Hello, " * 5_000 + "and NO  reply", 5),
        ("smelly", 1, "Hello. Smells of fish", 20),
        ("smelly", 1, "my cat sneezed", 1),
        ("smelly", 1, "The. Large, it was", 5),
        ("liked", 5, "Hello, delivery was quick", 40),
        ("liked", 1, "Hello, arrived late", 3),
        ("small", 1, "It broke at once", 19),
    ]
    shop.sellers(fragile="AA", smelly="AA", liked="AA", small="AA")
    for seller, score, text, order_count in reviews:
        for _ in range(order_count):
            order_id = shop.order("2017-03-01", Line(10, seller=seller))
            shop.add("raw_reviews", f"r-{order_id}", order_id, score, None, text)
    columns = (
        "seller_id",
        "theme",
        "theme_rank",
        "orders",
        "theme_share",
        "typical_complaint",
    )
    assert rows(shop.run(queries.review_failure_themes), *columns) == [
        ("fragile", "communication", 2, 5, 0.25, "no reply"),
        ("fragile", "product", 1, 15, 0.75, "it broke at once"),
        ("smelly", "other", 1, 20, 1.0, "smells of fish"),
    ]
    custom_themes_df = shop.run(
        queries.review_failure_themes, cues={"odour": ThemeKeywords("smell, stink")}
    )
    assert rows(custom_themes_df, "seller_id", "theme") == [
        ("fragile", "other"),
        ("smelly", "odour"),
    ]


def test_classify_theme_handles_common_phrases(spark):
    # The phrases are synthetic.
    expected = {
        "damaged": "product",
        "it does not work": "product",
        "the kettle doesn’t work": "product",
        "my phone arrived broken": "product",
        "wrong item": "fulfilment",
        "the parcel never arrived": "fulfilment",
        "two screws were missing": "fulfilment",
        "nothing like the pictures": "listing",
        "the box said leather but it is fake": "listing",
        "they ignored my messages about the delivery": "communication",
        "i would not buy it again": "other",
    }
    clauses_df = spark.createDataFrame(list(expected), "string")
    assert (
        dict(clauses_df.select("value", classify_theme(clauses_df.value)).collect())
        == expected
    )


@pytest.mark.parametrize(
    "study",
    [
        queries.seller_adjusted_delivery_days,
        queries.seller_quality_clusters,
        queries.review_failure_themes,
        queries.repeat_purchase_drivers,
        queries.retention_test_groups,
    ],
)
def test_study_returns_no_rows_for_empty_input(spark, empty, study):
    assert rows(study(spark, empty)) == []


def test_review_gap_is_null_for_empty_input(spark, empty):
    gaps_df = queries.late_effect_controlled(spark, empty)
    assert rows(gaps_df, "observations", "review_gap") == [(0, None)] * 3
