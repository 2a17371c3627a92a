"""Edge-case tests for the analytics queries, with hand-computed expected values."""

from decimal import Decimal

from pytest import approx

from tallyhouse.analysis import queries, sellers
from tallyhouse.rules import Thresholds
from tests.comparison import rows
from tests.marketplace import Line, days

SINGLE_REVIEW_THRESHOLDS = Thresholds(seller_reviews=1)
FIRST_QUARTER = days("2017-01-01", "2017-03-31")
LATE = {"delivered": "2017-03-20", "estimated": "2017-03-10"}
ON_TIME = {"delivered": "2017-03-05", "estimated": "2017-03-10"}


def test_headline_counts_unique_customers_and_delivered_orders_with_lines(shop):
    shop.order("2017-01-01", 10, 10, person="ann")
    shop.order("2018-07-31 23:59:59", Line("0.01", freight=500), person="ann")
    shop.order("2018-08-01", 100)
    shop.order("2017-05-01", 1000, status="canceled")
    shop.order("2017-05-01")
    assert rows(shop.run(queries.headline_figures)) == [
        ("full_history", Decimal("120.01"), 4, 3, Decimal("40.00"), 2),
        ("period", Decimal("20.01"), 3, 2, Decimal("10.01"), 1),
    ]


def test_period_without_sales_has_zero_counts_and_null_amounts(shop):
    shop.order("2017-01-01", 10)
    headline_df = shop.run(queries.headline_figures, days("2017-02-01", "2017-01-01"))
    assert rows(headline_df)[1] == ("period", None, 0, 0, None, 0)


def test_revenue_trend_and_mom_yoy_handle_missing_month_differently(shop):
    shop.order("2016-11-10", 100)
    shop.order("2017-01-10", 150)
    shop.order("2017-02-28", 75)
    assert rows(
        shop.run(queries.monthly_revenue_trend), "year_month", "revenue_mom_pct"
    ) == [
        ("2017-01", 50),
        ("2017-02", -50),
    ]
    assert rows(
        shop.run(queries.monthly_revenue_mom_yoy), "year_month", "mom_change"
    ) == [
        ("2016-11", None),
        ("2017-01", None),
        ("2017-02", -0.5),
    ]


def test_latest_month_is_excluded_until_complete(shop):
    shop.order("2016-02-10", 50)
    shop.order("2017-02-27", 75)
    assert rows(shop.run(queries.monthly_revenue_mom_yoy), "year_month") == [
        ("2016-02",)
    ]
    shop.order("2017-03-01", status="processing")
    assert rows(
        shop.run(queries.monthly_revenue_mom_yoy), "year_month", "yoy_change"
    ) == [
        ("2016-02", None),
        ("2017-02", 0.5),
    ]


def test_growth_decomposes_into_order_volume_and_order_value(shop):
    shop.order("2016-12-10", 100)
    shop.order("2017-01-10", 130)
    shop.order("2017-01-11", 120)
    assert rows(shop.run(queries.revenue_growth_split)) == [
        ("2017-01", 250, 2, 150, 100, 50)
    ]


def test_revenue_per_day_adjusts_for_month_length(shop):
    shop.order("2017-01-10", 310)
    shop.order("2017-02-10", 280)
    february = rows(shop.run(queries.monthly_revenue_per_day))[1]
    assert february == ("2017-02", 28, 280, 10.0, approx(-3 / 31), 0.0)


def test_small_categories_have_null_change_but_count_in_total(shop):
    shop.products(big="big", small="small", gone="gone")
    shop.order(
        "2017-02-28", Line(40_000, "big"), Line(10, "small"), Line(9_990, "gone")
    )
    shop.order(
        "2017-03-31",
        Line(50_000, "big"),
        Line("49999.99", "small"),
        Line("0.01", "stray"),
    )
    assert rows(
        shop.run(queries.category_mom_material, days("2017-03-01", "2017-03-31"))
    ) == [
        (False, "big", 50_000, 25, 50),
        (False, "small", Decimal("49999.99"), None, 50),
        (True, "Total", 100_000, 100, 100),
    ]


def test_order_counts_once_per_category(shop):
    shop.products(lamp="light", bulb="light", desk="office")
    shop.order(
        "2017-03-01", Line(10, "lamp", freight=3), Line(20, "bulb"), Line(10, "desk")
    )
    assert rows(shop.run(queries.category_mix)) == [
        ("light", 30, 2, 1, 30, 75, 10),
        ("office", 10, 1, 1, 10, 25, None),
    ]


def test_repeat_purchases_count_same_day_orders_but_not_multiple_lines(shop):
    shop.order("2017-03-01", 10, person="twice")
    shop.order("2017-03-01", 10, person="twice")
    shop.order("2017-03-01", 10, 10, person="once")
    shop.order("2016-03-01", 10, person="earlier")
    shop.order("2017-03-01", 10, person="earlier")
    assert rows(shop.run(queries.repeat_purchase_rate)) == [
        ("lifetime", 3, 2, Decimal("66.67")),
        ("period", 3, 1, Decimal("33.33")),
    ]
    assert rows(shop.run(queries.days_to_second_order)) == [(0, 1, 0.5), (360, 1, 1.0)]


def test_prior_delivered_order_without_lines_marks_customer_as_returning(shop):
    shop.order("2016-12-01", person="known")
    shop.order("2017-01-05", 10, person="known")
    shop.order("2017-01-05", 10, person="fresh")
    shop.order("2017-02-05", 10, person="fresh")
    assert rows(shop.run(queries.new_vs_returning_period)) == [(2, 1, 1)]
    assert rows(shop.run(queries.new_vs_returning_monthly)) == [
        ("2017-01", 2, 1, 1),
        ("2017-02", 1, 0, 1),
    ]
    assert rows(shop.run(queries.cohort_retention), "cohort_month", "months_since") == [
        ("2016-12", 1),
        ("2017-01", 0),
        ("2017-01", 1),
    ]


def test_seller_concentration_uses_exactly_ten_sellers_despite_ties(shop):
    shop.order("2017-03-01", *(Line(10, seller=f"s{i}") for i in range(16)))
    assert rows(shop.run(queries.seller_concentration)) == [(16, Decimal("62.5"))]


def test_multi_seller_order_review_counts_once_per_seller(shop):
    shop.sellers(a="AA", b=" bb")
    lines = (
        Line(10, seller="a"),
        Line(10, seller="a"),
        Line(5, seller="b"),
        Line(5, seller="stray"),
    )
    shop.order("2017-03-01", *lines, scores=[1], **LATE)
    shop.order("2017-03-01", Line(99, seller="a"), status="canceled", scores=[4])
    assert rows(
        sellers.lowest_rated(shop.warehouse(), FIRST_QUARTER, SINGLE_REVIEW_THRESHOLDS)
    ) == [
        (1, "b", "BB", 5, 1, 1, 100),
        (2, "a", "AA", 20, 2, Decimal("2.50"), 100),
    ]


def test_watchlist_counts_review_shared_across_months_once(shop):
    shop.sellers(s1="AA")
    for purchase_date, score in (("2017-01-10", 1), ("2017-02-10", 2)):
        shop.add("raw_reviews", "shared", shop.order(purchase_date, 10), score)
    assert rows(
        sellers.build_monthly_watchlist(
            shop.warehouse(), FIRST_QUARTER, SINGLE_REVIEW_THRESHOLDS
        )
    ) == [
        ("2017-01", "s1", 1, 1, 1.0, True),
        ("2017-02", "s1", 1, 1, 1.5, False),
        ("2017-03", "s1", 1, 1, 1.5, False),
    ]


def test_orders_without_lines_count_only_in_marketplace_cancellation_rate(shop):
    shop.order("2017-03-01", status="unavailable")
    shop.order("2017-03-01", 10, 10, status="canceled")
    shop.order("2017-03-01", 10, status="cancelled")
    shop.order("2017-03-01", 10)
    assert rows(shop.run(queries.cancellation_rates)) == [(50, Decimal("33.3"))]


def test_scores_are_weighted_by_review_and_rates_by_order(shop):
    shop.order("2017-03-01", scores=[1, 2], **LATE)
    shop.order("2017-03-01", scores=[5], **ON_TIME)
    shop.order("2017-03-01")
    assert rows(shop.run(queries.delivery_headline)) == [
        (Decimal("11.5"), Decimal("66.7"), Decimal("33.3"), Decimal("2.67"))
    ]
    assert rows(shop.run(queries.review_coverage)) == [(2, 3, Decimal("66.67"))]


def test_review_gap_uses_unrounded_averages_and_requires_both_groups(shop):
    shop.order("2017-03-01", scores=[4, 5, 5], **ON_TIME)
    assert rows(shop.run(queries.review_gap)) == [(3, Decimal("4.67"), 0, None, None)]
    shop.order("2017-03-01", scores=[1, 1, 2], **LATE)
    assert rows(shop.run(queries.review_gap)) == [
        (3, Decimal("4.67"), 3, Decimal("1.33"), Decimal("3.33"))
    ]


def test_distance_ignores_invalid_coordinates_and_keeps_unmatched_postcodes(shop):
    for point in (
        ("01", 0, 0),
        ("02", 0, 4),
        ("02", 0, 6),
        ("02", 95, 6),
        ("02", None, 170),
    ):
        shop.add("raw_geolocation", *point)
    shop.add("raw_sellers", "s1", "01")
    shop.order("2017-03-01", 10, 10, postcode="02", **LATE)
    shop.order("2017-03-01", 10, postcode="2", **ON_TIME)
    # Five degrees of longitude at the equator is about 556 km.
    assert rows(shop.run(queries.delivery_by_distance)) == [
        (None, 1, 4, 0),
        (500, 1, 19, 1),
    ]


def test_top_late_sellers_require_minimum_orders_and_a_late_delivery(shop):
    shop.sellers(often="AA", once="AA", never="AA", small="AA")
    delivery_counts = {
        "often": (2, 1),
        "once": (1, 3),
        "never": (0, 3),
        "small": (2, 0),
    }
    for seller, (num_late, num_on_time) in delivery_counts.items():
        for delivery_dates in [LATE] * num_late + [ON_TIME] * num_on_time:
            shop.order(
                "2017-03-01",
                Line(5, seller=seller),
                Line(5, seller=seller),
                **delivery_dates,
            )
    late_sellers_df = sellers.get_top_late_sellers(
        shop.warehouse(), FIRST_QUARTER, fewest_orders=3
    )
    assert rows(
        late_sellers_df, "position", "seller_id", "delivered_orders", "late_rate"
    ) == [
        (1, "often", 3, approx(2 / 3)),
        (2, "once", 4, 0.25),
    ]


def test_new_customer_revenue_includes_entire_first_month(shop):
    shop.order("2017-01-05", 10, person="ann")
    shop.order("2017-01-25", 20, person="ann")
    shop.order("2017-02-01", 30, person="ann")
    shop.order("2017-01-10", 99, person="bob", status="canceled")
    shop.order("2017-02-10", 10, person="bob")
    assert rows(shop.run(queries.new_customer_revenue_share)) == [
        ("2017-01", 30, 30, 1),
        ("2017-02", 40, 10, 0.25),
    ]


def test_monthly_queries_support_periods_outside_default_calendar(shop):
    shop.order("2024-12-10", 100)
    shop.order("2025-01-10", 150)
    period = days("2025-01-01", "2025-12-31")
    trend_df = shop.run(queries.monthly_revenue_trend, period)
    assert rows(trend_df, "year_month", "revenue_mom_pct") == [("2025-01", 50)]
    for job in (queries.new_vs_returning_monthly, queries.monthly_delivery_trend):
        assert rows(shop.run(job, period), "year_month") == [("2025-01",)]
