"""Tests that the data quality checks detect injected data errors."""

from decimal import Decimal

from tallyhouse.definitions import load_sql_definitions
from tallyhouse.quality import log, queries
from tallyhouse.sources.tables import TableArea
from tests.comparison import assert_matches_sql, connect, rows
from tests.marketplace import Line


def test_post_load_checks_pass_on_clean_data_and_fail_on_invalid_data(shop):
    shop.products(lamp="light")
    for _ in range(2):
        shop.order("2017-03-01", 10, person="ann", scores=[5])
    assert set(rows(shop.run(queries.post_load_monitoring), "passed")) == {(True,)}

    shop.order("2017-03-01", delivered="2017-01-01")
    shop.order("2017-03-01", Line(7, "unlisted"), 0, scores=[6])
    failed_df = shop.run(queries.post_load_monitoring).filter("NOT passed")
    assert rows(failed_df, "check_name", "observed", "expected") == [
        ("category_revenue", 20, 27),
        ("order_items_rejected", 1, 0),
        ("orders_rejected", 1, 0),
        ("review_coverage_pct", Decimal("66.67"), Decimal("99.33")),
        ("reviews_rejected", 1, 0),
    ]


def test_reconciliation_counts_each_raw_line_exactly_once(shop):
    shop.products(lamp="light")
    shop.order("2017-03-01", None, -1, 1, Line(2, "unlisted"))
    shop.order("2017-03-01", 4, status="canceled", delivered="2017-01-01")
    shop.order("2017-03-01", 8, status="unavailable")
    shop.order("2017-03-01", 16, status="Delivered")
    shop.add("raw_orders", "nobody's", "unknown", "delivered", "2017-03-01")
    shop.add("raw_order_items", "nobody's", 1, "lamp", "s1", 32)
    shop.add("raw_order_items", "never placed", 1, "lamp", "s1", 64)
    assert dict(rows(shop.run(queries.dq_revenue_bridge), "bucket", "amount")) == {
        "missing_price": 0,
        "non_positive_price": -1,
        "revenue_in_categories": 1,
        "revenue_unlisted_product": 2,
        "rejected_order": 4,
        "cancelled": 8,
        "not_delivered": 16,
        "unknown_customer": 32,
        "unknown_order": 64,
    }
    assert ("order_items", 9, 1, 1, 7, 4) in rows(shop.run(queries.dq_load_recon))


def test_sustained_rise_requires_three_consecutive_monthly_increases(shop):
    for month, rejected_count in ((1, 1), (2, 2), (3, 3), (4, 3), (6, 4), (7, 5)):
        shop.order(f"2017-{month:02d}-01", *[0] * rejected_count)
    flagged_df = shop.run(queries.dq_rejection_trend).filter("sustained_rise")
    assert rows(flagged_df, "source_table", "year_month") == [
        ("order_items", "2017-03")
    ]


def test_duplicate_check_distinguishes_exact_from_conflicting_duplicates(shop):
    for line_number, price in ((1, 10), (1, 10), (2, 10), (2, 11), (3, 10), (3, 0)):
        shop.add("raw_order_items", "o1", line_number, "lamp", "s1", price)
    assert rows(shop.run(queries.dq_duplicate_order_lines)) == [
        ("o1", 1, 2, 1, 20),
        ("o1", 2, 2, 2, 21),
    ]


def test_completeness_includes_empty_months_and_flags_only_last_as_partial(shop):
    for purchase_date in ("2016-12-01", "2016-12-01", "2016-12-30", "2017-02-27"):
        shop.order(purchase_date)
    columns = "year_month", "orders", "days_with_orders", "is_partial"
    assert rows(shop.run(queries.dq_month_completeness), *columns) == [
        ("2016-12", 3, 2, False),
        ("2017-01", 0, 0, False),
        ("2017-02", 1, 1, True),
    ]


def test_conflicting_translation_is_reported_without_join_fanout(shop):
    shop.products(lamp="luz")
    shop.order("2017-03-01", 10)
    shop.add("raw_translation", "luz", "light")
    shop.add("raw_translation", "luz", "lighting")
    failed_df = shop.run(queries.dq_key_uniqueness).filter("NOT passed")
    assert rows(failed_df) == [("translation.product_category_name", 2, 1, 1, 2, False)]
    assert rows(shop.run(queries.dq_category_gaps)) == [
        ("untranslated", "luz", 1, 1, 10)
    ]


def test_key_check_reports_duplicate_product_without_raising(shop):
    shop.products(lamp="luz")
    shop.products(lamp="mesa")
    violations_df = shop.run(queries.dq_warehouse_keys).filter("violating_keys > 0")
    assert rows(violations_df) == [("dim_product", "product_id", 1, 2)]


def test_customer_counts_apply_progressively_stricter_definitions(shop):
    for _ in range(2):
        shop.order("2017-03-01", 10, person="ann")
    shop.order("2017-03-01", 10, status="canceled")
    shop.order("2017-03-01", 10, status="shipped")
    shop.order("2017-03-01", 0)
    assert rows(shop.run(queries.dq_customer_counts)) == [(5, 4, 3, 2, 1)]


def test_multi_review_orders_skew_only_per_review_mean(shop):
    for scores in ([5], [1, 1, 1], [2, 4], [9], []):
        shop.order("2017-03-01", scores=scores)
    assert rows(shop.run(queries.dq_review_weighting)) == [
        ("agreeing", 1, 3, 1, 1),
        ("all", 3, 6, 14 / 6, 3),
        ("conflicting", 1, 2, 3, 3),
        ("single", 1, 1, 5, 5),
    ]


def test_unlisted_product_does_not_count_as_second_category(shop):
    shop.products(lamp="light", desk="office")
    shop.order("2017-03-01", Line(1), Line(2, "unlisted"), scores=[5])
    shop.order("2017-03-01", Line(4), Line(8, "desk", "s2"), scores=[1, 2])
    assert rows(shop.run(queries.dq_shared_orders)) == [
        (False, False, 1, 0.5, 3, 0, 5),
        (True, True, 1, 0.5, 12, 0, 1.5),
    ]


def test_quality_log_has_no_findings_for_clean_load(shop):
    shop.products(lamp="luz")
    shop.add("raw_translation", "luz", "light")
    shop.sellers(s1="AA")
    for purchase_date in ("2017-02-01", "2017-03-31"):
        shop.order(purchase_date, 10, person="ann", scores=[5])
    assert rows(shop.run(log.data_quality_log), "findings") == [(0,)] * len(
        log.FAILURE_CONDITIONS
    )


def test_quality_log_stores_check_results_and_counts_findings(spark, messy, output):
    summary = rows(log.data_quality_log(spark, messy, output))
    stored_tables = TableArea(spark, output).area(log.QUALITY).tables()
    expected = []
    for check, failure_condition in log.FAILURE_CONDITIONS.items():
        name = check.__name__
        query = load_sql_definitions()[check.__name__]
        assert_matches_sql(stored_tables[name], messy, query)
        count_query = f"SELECT '{name}', count(*), count(*) FILTER ({failure_condition}) FROM ({query})"
        expected += connect(messy).sql(count_query).fetchall()
    assert summary == sorted(expected)
