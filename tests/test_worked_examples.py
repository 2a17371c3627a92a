"""Tests that compare job output with hand-calculated results for a small marketplace dataset."""

from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from tallyhouse.jobs import JOBS
from tallyhouse.rules import Thresholds
from tests.comparison import assert_same_rows, rows
from tests.marketplace import Line, Marketplace, days

TWO_MONTHS = {"period": days("2017-01-01", "2017-02-28")}
LOW_REVIEW_THRESHOLD_PARAMS = {**TWO_MONTHS, "thresholds": Thresholds(seller_reviews=3)}

EXPECTED_RESULTS = {
    "late_rate_by_state": (
        TWO_MONTHS,
        [(None, 1, None, 0), ("AA", 2, Decimal("12.5"), 50), ("BB", 1, 10, 100)],
    ),
    "late_order_hotspots": (
        TWO_MONTHS,
        [(None, 1, 0, 0.0, -0.5), ("AA", 2, 1, 0.5, 0.0), ("BB", 1, 1, 0.5, 0.5)],
    ),
    "delivery_estimate_accuracy": (
        TWO_MONTHS,
        [("AA", 2, 10.0, 12.5, 20, 0.5, 0.5), ("BB", 1, 10.0, 10.0, 10, 1.0, 0.0)],
    ),
    "review_score_by_delay": (
        TWO_MONTHS,
        [
            ("up_to_a_week_early", -5.0, 1, 1, 5.0),
            ("on_the_day", 0.0, 1, 1, 4.0),
            ("over_a_week_late", 10.0, 1, 2, 1.5),
        ],
    ),
    "matched_review_gap": (TWO_MONTHS, [(1, 2, 1, 3.5)]),
    "state_growth_monthly": (
        TWO_MONTHS,
        [
            ("AA", "2017-01", 100, 40, 60, 1.5),
            ("AA", "2017-02", 50, 100, -50, -0.5),
            ("BB", "2017-01", 100, 0, 100, None),
            ("BB", "2017-02", 0, 100, -100, -1.0),
            (None, "2017-02", 200, 0, 200, None),
        ],
    ),
    "category_mix_monthly": (
        TWO_MONTHS,
        [
            ("2017-01", "light", 60, 0.3, -0.7),
            ("2017-01", "office", 140, 0.7, 0.7),
            ("2017-02", "light", 50, 0.2, -0.1),
            ("2017-02", "office", 0, 0.0, -0.7),
            ("2017-02", None, 200, 0.8, 0.8),
        ],
    ),
    "freight_by_category_region": (
        TWO_MONTHS,
        [
            ("light", "AA", 110, 11, 0.1, 0.1, 300.0),
            ("office", "AA", 40, None, None, 0.25, None),
            ("office", "BB", 100, 35, 0.35, 0.25, None),
        ],
    ),
    "repeat_rate_rolling_12m": (
        {"period": days("2017-12-01", "2018-02-28")},
        [
            ("2017-12", date(2017, 1, 1), date(2017, 12, 31), 3, 1, 1 / 3),
            ("2018-01", date(2017, 2, 1), date(2018, 1, 31), 2, 0, 0.0),
            ("2018-02", date(2017, 3, 1), date(2018, 2, 28), 0, 0, None),
        ],
    ),
    "repeat_rate_by_segment": (
        {},
        [
            ("category", None, 1, 0, 0.0),
            ("category", "light", 1, 1, 1.0),
            ("category", "office", 2, 0, 0.0),
            ("state", None, 1, 0, 0.0),
            ("state", "AA", 1, 1, 1.0),
            ("state", "BB", 1, 0, 0.0),
            ("price_band", "under_50", 1, 1, 1.0),
            ("price_band", "50_to_100", 1, 1, 1.0),
            ("price_band", "100_to_200", 1, 0, 0.0),
            ("price_band", "from_200", 1, 0, 0.0),
        ],
    ),
    "seller_size_bands": (
        TWO_MONTHS,
        [(10, 1, 40, 1 / 3, 40 / 450), (100, 2, 410, 2 / 3, 410 / 450)],
    ),
    "worst_seller_listings": (
        LOW_REVIEW_THRESHOLD_PARAMS,
        [("s1", "lamp", 3, 1, 3, 8 / 3)],
    ),
    "watchlist_seller_history": (
        LOW_REVIEW_THRESHOLD_PARAMS,
        [
            ("s1", "2017-01", 1, 1, 1, 0, 2, 1.5, 60),
            ("s1", "2017-02", 2, 1, 0, 1, 1, 5.0, 50),
        ],
    ),
    "top_states_by_selection": (
        {},
        [
            (1, "AA", 1, 100, 1, 100.0),
            (1, "BB", 2, 100, 1, 100.0),
            (2, "AA", 1, 150, 1, 50.0),
        ],
    ),
    "dq_payment_reconciliation": (
        {},
        [
            ("matched", 1, 106, 106),
            ("paid_less", 1, 135, 100),
            ("paid_more", 1, 40, 41),
            ("no_lines", 1, 0, 9),
            ("no_payment", 4, 55 + 200 + 8 + 3, 0),
        ],
    ),
    "dq_orphan_keys": (
        {},
        [
            ("order_customer", 8, 1, 1),
            ("order_date", 7, 1, 1),
            ("line_order", 9, 2, 1),
            ("line_product", 7, 1, 1),
            ("line_seller", 7, 2, 1),
            ("review_order", 5, 1, 1),
        ],
    ),
    "dq_coverage_monitor": (
        {},
        [
            ("2016-12", 1, 0, 0, True),
            ("2017-01", 2, 2, 100, False),
            ("2017-02", 2, 1, 50, True),
        ],
    ),
    "dq_location_conflicts": (
        {},
        [(None, 1, 2, 0, 0), ("AA", 1, 3, 1, 1), ("BB", 1, 2, 0, 0)],
    ),
}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> str:
    """Write sample exports: Ann moves from BB to AA, Bob lives in BB, and Cy's state is null."""
    shop = Marketplace(spark, tmp_path_factory.mktemp("worked"))
    shop.add("raw_products", "lamp", "light", 300)
    shop.products(desk="office")
    shop.sellers(s1="AA", s2="BB")
    late = {"delivered": "2017-01-21", "estimated": "2017-01-11", "scores": [1, 2]}
    late_by_hours = {
        "delivered": "2017-01-11 15:00",
        "estimated": "2017-01-11",
        "scores": [4],
    }
    early = {"delivered": "2017-02-06", "estimated": "2017-02-11", "scores": [5]}
    bob = {"person": "bob", "state": " bb"}
    cy = {"person": "cy", "state": None}

    first_order_id = shop.order("2016-12-01", 40, person="ann", state="BB")
    lines = Line(60, freight=6), Line(40, "desk", "s2")
    two_item_order_id = shop.order("2017-01-01", *lines, person="ann", **late)
    desk_order_id = shop.order(
        "2017-01-01", Line(100, "desk", "unlisted", 35), **bob, **late_by_hours
    )
    shop.order("2017-02-01", Line(50, freight=5), person="ann", **early)
    shop.order("2017-02-01", Line(200, "unlisted", "unlisted"), **cy)
    shop.order("2017-02-02", 8, status="canceled", **bob)
    shop.order("2015-06-01", status="processing", **cy)
    shop.order("2017-01-01", 1, 2, scores=[3])
    shop.rows["raw_customers"].pop()

    for order_id, amount in [
        (first_order_id, 41),
        (two_item_order_id, 100),
        (two_item_order_id, 6),
        (desk_order_id, 100),
        ("unknown", 9),
    ]:
        shop.add("raw_payments", order_id, 1, None, 1, amount)
    shop.add("report_selections", 1, "2017-01-01", "2017-01-31")
    shop.add("report_selections", 2, "2016-01-01", "2017-12-31", "light")
    return shop.save()


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_output_matches_expected_results(spark, exports, job):
    options, expected = EXPECTED_RESULTS[job]
    assert_same_rows(JOBS[job](spark, exports, **options).collect(), expected)


def test_cube_counts_distinct_orders_and_customers_per_cell(spark, exports):
    cube_df = JOBS["slicer_cube"](spark, exports).filter("rolled_up IN (11, 15)")
    measure_cols = "revenue", "units_sold", "orders", "active_customers"
    assert rows(cube_df, "rolled_up", "category", *measure_cols) == [
        (11, None, 200, 1, 1, 1),
        (11, "light", 110, 2, 2, 1),
        (11, "office", 140, 2, 2, 2),
        (15, None, 450, 5, 4, 3),
    ]


def test_flags_sellers_below_each_score_threshold(shop):
    shop.order("2017-01-01", Line(30, seller="poor"), scores=[3] * 10)
    shop.order("2017-01-01", Line(70, seller="fair"), scores=[3, 4] * 10)
    assert rows(
        shop.run(JOBS["seller_intervention_thresholds"]).filter("min_reviews <= 20")
    ) == [
        (10, 3.0, 2, 0, 0, 0),
        (10, 3.5, 2, 1, 30, approx(0.3)),
        (10, 4.0, 2, 2, 100, 1),
        (20, 3.0, 1, 0, 0, 0),
        (20, 3.5, 1, 0, 0, 0),
        (20, 4.0, 1, 1, 70, approx(0.7)),
    ]
