"""Test the 35 measures against a Python reference that computes each cell from its source rows."""

from collections import Counter
from datetime import date
from statistics import fmean

import pytest

from tallyhouse import Period, SavedSelections, Selection, evaluate, open_warehouse
from tallyhouse.functions.numbers import ratio
from tallyhouse.measures import MEASURES, Measure, Scope, ScopeError, formatted
from tallyhouse.measures.evaluation import GROUPING_COLUMNS
from tallyhouse.measures.queries import (
    measures_all_by_any_grouping,
    measures_period_shift,
)
from tallyhouse.period import month_end, to_month_index
from tallyhouse.rules import CALENDAR, Thresholds
from tallyhouse.sources.raw import read_raw
from tests.comparison import assert_same_rows, fetch_records, rows
from tests.marketplace import Line, days

PRODUCT_COLUMNS = {"product_id", "category"}
SELLER_COLUMNS = {"seller_id", "seller_state"}


class InMemoryReference:
    """Reference implementation of the measures over an in-memory dataset."""

    def __init__(self, data_dir: str):
        self.lines = fetch_records(data_dir, "FROM valid_lines")
        self.orders = fetch_records(data_dir, "FROM valid_orders")
        self.reviews = fetch_records(data_dir, "FROM valid_reviews")

    def cell(self, selection: Selection, group: dict) -> dict:
        """Compute all measures for one selection and one grouping key."""
        filters = [(name, getattr(selection, name)) for name in selection.slicers]
        filters += [
            (name, value) for name, value in group.items() if name != "year_month"
        ]
        period = selection.period
        if "year_month" in group:
            month = to_month_index(date.fromisoformat(f"{group['year_month']}-01"))
            period = period.overlap(Period.of_months(month, month))

        def filter_rows(records, ignored_columns=(), span=period):
            conditions = [
                (name, value) for name, value in filters if name not in ignored_columns
            ]
            period_rows = (
                row for row in records if span.start <= row["purchase_date"] <= span.end
            )
            return [
                row
                for row in period_rows
                if all(row[name] == value for name, value in conditions)
            ]

        def get_prior_revenue(months):
            span = period.shifted(-months)
            if "year_month" in group and period.end == month_end(month):
                span = Period(span.start, month_end(month - months))
            return sum_revenue(
                [
                    row
                    for row in filter_rows(self.lines, span=span)
                    if row["in_calendar"]
                ]
            )

        lines = filter_rows(self.lines)
        orders = filter_rows(self.orders, PRODUCT_COLUMNS | SELLER_COLUMNS)
        delivered_lines = filter_delivered(lines)
        delivered_orders = filter_delivered(orders)
        matched_orders = list({row["order_id"]: row for row in lines}.values())
        matched_delivered = filter_delivered(matched_orders)
        matched_reviews = self.reviews_of(matched_orders)
        revenue, current, month_ago, year_ago = sum_revenue(lines), *map(
            get_prior_revenue, (0, 1, 12)
        )
        orders_per_customer = Counter(
            row["customer_unique_id"] for row in matched_delivered
        )
        new_customers = {
            row["customer_unique_id"]
            for row in delivered_lines
            if row["first_order_date"] >= period.start
        }
        repeat_count = sum(count > 1 for count in orders_per_customer.values())
        revenue_by_seller = Counter()
        for row in filter_delivered(filter_rows(self.lines, {"seller_id"})):
            revenue_by_seller[row["seller_id"]] += row["price"]
        top_ten_revenue = (
            sum(amount for _, amount in revenue_by_seller.most_common(10)) or None
        )
        review_count = len({review["review_id"] for review in matched_reviews})
        reviewed_order_count = len(
            {review["order_id"] for review in self.reviews_of(matched_delivered)}
        )
        on_time_score, late_score = (
            mean(
                self.reviews_of(o for o in delivered_orders if o["is_late"] == flag),
                "review_score",
            )
            for flag in (0, 1)
        )
        return {
            "total_revenue": revenue,
            "total_orders": len(matched_delivered),
            "average_order_value": over(revenue, len(matched_delivered)),
            "units_sold": len(delivered_lines),
            "revenue_previous_month": month_ago,
            "revenue_mom_change": compute_relative_change(current, month_ago),
            "revenue_mom_change_material": (
                compute_relative_change(current, month_ago)
                if (current or 0) >= 50_000
                else None
            ),
            "revenue_previous_year": year_ago,
            "revenue_yoy_change": compute_relative_change(current, year_ago),
            "category_revenue_share": over(
                revenue, sum_revenue(filter_rows(self.lines, PRODUCT_COLUMNS))
            ),
            "freight_cost_ratio": over(sum_revenue(lines, "freight_value"), revenue),
            "active_customers": len(orders_per_customer),
            "new_customers": len(new_customers),
            "returning_customers": len(orders_per_customer) - len(new_customers),
            "repeat_customers": repeat_count,
            "repeat_purchase_rate": over(repeat_count, len(orders_per_customer)),
            "orders_per_customer": over(
                len(matched_delivered), len(orders_per_customer)
            ),
            "revenue_per_customer": over(revenue, len(orders_per_customer)),
            "total_sellers": len({row["seller_id"] for row in delivered_lines}),
            "seller_review_count": review_count,
            "avg_seller_review_score": mean(
                matched_reviews * (review_count >= 20), "review_score"
            ),
            "avg_seller_delivery_days": mean(matched_delivered, "delivery_days"),
            "seller_late_rate": mean(matched_delivered, "is_late"),
            "seller_cancellation_rate": mean(matched_orders, "is_cancelled"),
            "top_10_seller_share": over(
                top_ten_revenue, sum_revenue(filter_rows(self.lines, SELLER_COLUMNS))
            ),
            "average_delivery_days": mean(delivered_orders, "delivery_days"),
            "on_time_delivery_rate": over(
                sum(1 - row["is_late"] for row in delivered_orders),
                len(delivered_orders),
            ),
            "late_delivery_rate": mean(delivered_orders, "is_late"),
            "average_review_score": mean(
                self.reviews_of(delivered_orders), "review_score"
            ),
            "reviewed_orders": reviewed_order_count,
            "review_coverage": over(reviewed_order_count, len(matched_delivered)),
            "avg_score_on_time": on_time_score,
            "avg_score_late": late_score,
            "review_gap": (
                on_time_score - late_score if on_time_score and late_score else None
            ),
            "cancellation_rate": mean(orders, "is_cancelled"),
        }

    def reviews_of(self, orders):
        order_ids = {order["order_id"] for order in orders}
        return [review for review in self.reviews if review["order_id"] in order_ids]

    def check(self, result: list, selection: Selection, by: list[str]) -> None:
        """Assert that every row matches the reference and detail units sum to the grand total."""
        for row in result:
            group = {
                name: row[name] for name in by[: len(by) - row.rolled_up.bit_length()]
            }
            expected = self.cell(selection, group)
            assert_same_rows(
                [(name, str(group), row[name]) for name in MEASURES],
                [(name, str(group), value) for name, value in expected.items()],
            )
        (grand_total,) = (row for row in result if row.rolled_up == 2 ** len(by) - 1)
        assert (
            sum(row.units_sold for row in result if row.rolled_up == 0)
            == grand_total.units_sold
        )


def filter_delivered(records):
    return [row for row in records if row["is_delivered"]]


def sum_revenue(lines, column="price"):
    amounts = [
        row[column] for row in filter_delivered(lines) if row[column] is not None
    ]
    return sum(amounts) if amounts else None


def mean(records, column):
    values = [row[column] for row in records if row[column] is not None]
    return fmean(values) if values else None


def over(numerator, denominator):
    return (
        float(numerator / denominator)
        if denominator and numerator is not None
        else None
    )


def compute_relative_change(current, previous):
    return float((current or 0) / previous - 1) if previous else None


@pytest.fixture(scope="module")
def brute_force(messy):
    return InMemoryReference(messy)


@pytest.mark.parametrize(
    ("source", "selection", "by"),
    [
        ("messy", Selection(), ["category"]),
        (
            "messy",
            Selection(days("2017-01-15", "2018-02-28"), seller_state="AA"),
            ["year_month"],
        ),
        ("messy_warehouse", Selection(category="light"), ["seller_state", "seller_id"]),
        ("messy_warehouse", Selection(customer_state="AA"), ["year_month", "category"]),
    ],
)
def test_measures_match_reference_for_selection(
    request, spark, brute_force, source, selection, by
):
    warehouse = open_warehouse(spark, request.getfixturevalue(source))
    result = evaluate(
        warehouse, selection, list(MEASURES), by, totals=True, strict=False
    )
    brute_force.check(result.collect(), selection, by)


@pytest.mark.parametrize("by", [["customer_state"], ["category"]])
def test_measures_match_reference_for_every_saved_selection(
    spark, messy, brute_force, by
):
    result = measures_all_by_any_grouping(
        spark, messy, by=by, calendar=CALENDAR
    ).collect()
    for saved in read_raw(spark, messy)["report_selections"].collect():
        selection = Selection(Period(saved.start_date, saved.end_date), *saved[3:])
        selection_rows = [
            row for row in result if row.selection_id == saved.selection_id
        ]
        brute_force.check(selection_rows, selection, by)


def test_catalogue_has_35_measures_including_7_helpers():
    assert len(MEASURES) == 35
    assert sum(measure.helper for measure in MEASURES.values()) == 7
    assert sum(measure.scope is Scope.ORDER for measure in MEASURES.values()) == 8


def test_order_level_measure_rejects_out_of_scope_filter(shop):
    shop.order("2017-03-01", 10, scores=[4])
    warehouse = shop.warehouse()
    toys = Selection(category="toys")
    with pytest.raises(ScopeError, match="category cannot reach average_review_score"):
        evaluate(warehouse, toys, ["average_review_score"])
    with pytest.raises(ScopeError, match="seller_id cannot reach"):
        evaluate(warehouse, Selection(), ["late_delivery_rate"], ["seller_id"])
    lenient_df = evaluate(
        warehouse, toys, ["average_review_score", "total_orders"], strict=False
    )
    assert rows(lenient_df) == [(True, 4.0, 0)]
    assert rows(evaluate(warehouse, toys, ["total_orders"], strict=False)) == [
        (False, 0)
    ]


def test_custom_measure_reuses_base_aggregates(shop):
    shop.order("2017-03-01", 10, 10, 10, state="AA")
    shop.order("2017-03-01", 10, state="BB")
    basket_size = Measure(
        "basket_size", "Units per order.", ratio, ("units", "delivered_orders")
    )
    result = evaluate(
        shop.warehouse(), Selection(), [basket_size], ["customer_state"], totals=True
    )
    assert rows(result) == [(0, "AA", 3), (0, "BB", 1), (1, None, 2)]


@pytest.mark.parametrize("source", ["messy", "messy_warehouse"])
def test_every_rollup_level_reconciles_with_grand_total(request, spark, source):
    warehouse = open_warehouse(spark, request.getfixturevalue(source))
    measures = ["total_revenue", "total_orders", "active_customers", "new_customers"]
    result = evaluate(
        warehouse, Selection(), measures, GROUPING_COLUMNS, totals=True
    ).collect()
    (overall,) = evaluate(warehouse, Selection(), measures).collect()
    assert max(result, key=lambda row: row.rolled_up)[-len(measures) :] == overall
    revenue_by_level = Counter()
    for row in result:
        revenue_by_level[row.rolled_up] += row.total_revenue
    assert list(revenue_by_level.values()) == [overall.total_revenue] * (
        len(GROUPING_COLUMNS) + 1
    )


@pytest.mark.parametrize(
    ("measures", "by", "message"),
    [
        (["profit"], [], "unknown measure 'profit'"),
        ([], [], "at least one measure"),
        (["total_revenue"], ["colour"], "group by distinct columns"),
        (["total_revenue"], ["year", "year"], "group by distinct columns"),
    ],
)
def test_invalid_arguments_raise_descriptive_error(shop, measures, by, message):
    with pytest.raises(ValueError, match=message):
        evaluate(shop.warehouse(), Selection(), measures, by)


def test_category_with_only_prior_month_sales_drops_100_percent(shop):
    shop.products(lamp="light")
    shop.order("2017-02-10", 100)
    march = Selection(days("2017-03-01", "2017-03-31"))
    measures = ["total_revenue", "revenue_mom_change", "revenue_mom_change_material"]
    assert rows(evaluate(shop.warehouse(), march, measures, ["category"])) == [
        ("light", None, -1.0, None)
    ]


def test_seller_below_review_threshold_keeps_row_with_null_score(shop):
    shop.order("2017-03-01", Line(10, seller="few"), scores=[5])
    shop.order("2017-03-01", Line(10, seller="many"), scores=[2, 3])
    measures = ["seller_review_count", "avg_seller_review_score"]
    thresholds = Thresholds(seller_reviews=2)
    result = evaluate(
        shop.warehouse(), Selection(), measures, ["seller_id"], thresholds=thresholds
    )
    assert rows(result) == [("few", 1, None), ("many", 2, 2.5)]


def test_selection_without_matches_returns_total_row(spark, empty):
    selections = SavedSelections(read_raw(spark, empty)["report_selections"])
    measures = ["total_revenue", "active_customers"]
    result = evaluate(
        open_warehouse(spark, empty), selections, measures, ["year"], totals=True
    )
    assert rows(result) == [(1, 1, None, None, 0)]


def test_formatting_rounds_half_up_and_preserves_nulls(spark):
    schema = (
        "total_revenue double, average_order_value double, late_delivery_rate double"
    )
    df = spark.createDataFrame([(1234.5, 0.125, 0.0625), (None, None, None)], schema)
    assert rows(formatted(df)) == [(None, None, None), ("1,235", "0.13", "6.3%")]


def test_saved_selections_support_years_outside_default_calendar(shop):
    for purchase_date, price in [
        ("2024-03-10", 50),
        ("2025-02-10", 100),
        ("2025-03-10", 150),
    ]:
        shop.order(purchase_date, price)
    shop.add("report_selections", 1, "2025-03-01", "2025-03-31")
    measures = ["total_revenue", "revenue_mom_change", "revenue_yoy_change"]
    result = shop.run(
        measures_all_by_any_grouping, measures=measures, by=["year_month"]
    )
    monthly_df = result.filter("rolled_up = 0")
    assert rows(monthly_df, "year_month", *measures) == [("2025-03", 150, 0.5, 2)]
    shifted_df = shop.run(measures_period_shift, days("2024-01-01", "2025-12-31"))
    assert rows(shifted_df, "mom_change", "yoy_change") == [(0.5, 2)]
