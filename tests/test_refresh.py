"""Tests for the monthly refresh and report publication."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse import Selection
from tallyhouse.analysis.queries import headline_figures
from tallyhouse.plans import build, publish, updates
from tallyhouse.plans.refresh import (
    monitored_publication,
    monthly_refresh,
    refresh_run_comparison,
)
from tallyhouse.quality.reconciliation import ReconciliationError
from tallyhouse.report import pages
from tallyhouse.rules import Thresholds
from tallyhouse.sources.tables import TableArea
from tests.comparison import rows, snapshot
from tests.failures import stopped_at_publication
from tests.marketplace import Line, days

LAYERS = ("staging", "warehouse", "checks", "report")


@pytest.fixture
def trading(shop):
    """Return a shop with orders for two complete months and a partial third month."""
    shop.products(lamp="light", desk="office")
    shop.sellers(s1="AA", s2="BB")
    late_delivery = {"delivered": "2017-01-20", "estimated": "2017-01-15"}
    shop.order(
        "2017-01-10",
        Line(100),
        Line(50, "desk", "s2"),
        person="ann",
        scores=[2],
        **late_delivery,
    )
    shop.order("2017-02-10", Line(300, freight=45), person="ann", scores=[5])
    shop.order("2017-02-12", Line(70, "desk", "s2"), state="BB", scores=[4, 9])
    shop.order("2017-03-02", Line(50), 0)
    return shop


def snapshot_layers(spark, output):
    return {name: snapshot(TableArea(spark, output).area(name)) for name in LAYERS}


def test_refresh_interrupted_at_each_layer_matches_uninterrupted_run(
    trading, tmp_path, output
):
    baseline_dir = str(tmp_path / "unbroken")
    expected = rows(trading.run(monthly_refresh, baseline_dir, run_id="march"))
    assert expected == [(0, 1, 1, 570, 5, 4, 3, 570)]

    # Each retry skips the completed layers, so it publishes one more layer before failing.
    for fail_at in (1, 2, 2, 2):
        with stopped_at_publication(fail_at):
            trading.run(monthly_refresh, output, run_id="march")
        assert not TableArea(trading.spark, output).area("report").tables()
    assert rows(trading.run(monthly_refresh, output, run_id="march")) == expected
    assert snapshot_layers(trading.spark, output) == snapshot_layers(
        trading.spark, baseline_dir
    )
    assert (
        len(TableArea(trading.spark, output).area("staging").unused_folders("orders"))
        == 1
    )

    trading.order("2017-03-31", 30)
    assert (
        trading.run(monthly_refresh, output, run_id="april").first().report_revenue
        == 600
    )


def test_export_with_missing_rows_does_not_overwrite_warehouse_or_report(
    trading, output
):
    trading.run(monthly_refresh, output, run_id="march")
    report_area = TableArea(trading.spark, output).area("report")
    original_items, trading.rows["raw_order_items"] = (
        trading.rows["raw_order_items"],
        [],
    )
    with pytest.raises(
        ReconciliationError, match="delivered_revenue from 570.00 to 0.00, fact_"
    ):
        trading.run(monthly_refresh, output, run_id="april", previous_run="march")
    with pytest.raises(
        ReconciliationError, match="no figures are recorded for the run marhc"
    ):
        trading.run(monthly_refresh, output, run_id="april", previous_run="marhc")
    assert report_area.published_by("march")
    assert TableArea(trading.spark, output).area("warehouse").published_by("march")

    trading.rows["raw_order_items"] = original_items
    trading.run(monthly_refresh, output, run_id="april again", previous_run="march")
    assert report_area.published_by("april again")


def test_refresh_extends_date_dimension_to_cover_reporting_period(shop, output):
    shop.order("2024-12-10", 100)
    shop.order("2025-01-31", 150)
    shop.run(monthly_refresh, output, days("2025-01-01", "2025-01-31"))
    report_tables = TableArea(shop.spark, output).area("report").tables()
    assert rows(report_tables["revenue_and_orders_trend"]) == [("2025-01", 150, 1)]
    assert rows(report_tables["executive_cards"], "revenue_mom_change") == [(0.5,)]


def test_report_applies_slicers_only_to_relevant_visuals(trading, output):
    trading.run(publish.report_pack_refresh, output, Selection(category="light"))
    assert snapshot(TableArea(trading.spark, output).area("report")) == {
        "notes": [
            (date(2017, 1, 1), date(2018, 7, 31), "light", None, None, "2017-03", 1 / 3)
        ],
        "executive_cards": [(True, 450, 3, 150, 2, 0.75, 0)],
        "revenue_and_orders_trend": [("2017-01", 100, 1), ("2017-02", 300, 1)],
        "top_categories": [("light", 450, 1)],
        "category_matrix": [
            (False, "light", 450, None, 450 / 570),
            (True, None, 450, None, 450 / 570),
        ],
        "category_cards": [(450, 3, 150, 0.1)],
        "category_trend": [("light", "2017-01", 1, 100), ("light", "2017-02", 1, 300)],
        "category_detail": [
            (False, "light", 450, 3, 3, 150, 450 / 570),
            (True, None, 450, 3, 3, 150, 450 / 570),
        ],
        "freight_scatter": [("light", 450, 0.1)],
        "customer_cards": [(2, 2, 0, 0.5, 225)],
        "customer_trend": [("2017-02", 1, 0)],
        "top_states": [("AA", 450, 1)],
        "region_detail": [
            (False, "AA", 450, 2, 225, 150),
            (True, None, 450, 2, 225, 150),
        ],
        "seller_cards": [(True, 1, 1, 11 / 3, 0)],
        "top_sellers": [("s1", 450, 1)],
        "seller_scatter": [("s1", 2, None, 10, 0, 450)],
        "seller_watchlist": [(None, None, 0, None, None, None)],
        "delivery_cards": [(10, 0.75, 0.25, 11 / 3, 0.75)],
        "delivery_trend": [("2017-01", 10, 0), ("2017-02", None, 1)],
        "late_states": [("AA", 1 / 3), ("BB", 0)],
        "review_gap_cards": [(4.5, 2, 2.5)],
    }


def test_report_is_not_published_when_reconciliation_fails(
    trading, output, monkeypatch
):
    def build_filtered_matrix(*args):
        return pages.category_matrix(*args).filter(F.col("revenue") > 200)

    visuals = {
        "executive_cards": pages.executive_cards,
        "category_matrix": build_filtered_matrix,
    }
    monkeypatch.setattr(pages, "VISUALS", visuals)
    area = TableArea(trading.spark, output)
    with pytest.raises(ReconciliationError, match="matrix_rows 450"):
        publish.write_report(trading.warehouse(), area, Selection())
    assert not area.area("report").tables()


def test_month_with_order_on_last_day_is_complete(trading):
    trading.order("2017-03-31", status="processing")
    warehouse = trading.warehouse()
    assert warehouse.purchases == days("2017-01-10", "2017-03-31")
    assert rows(pages.revenue_and_orders_trend(warehouse, Selection()))[-1] == (
        "2017-03",
        50,
        1,
    )


def test_run_comparison_flags_decreased_metrics(trading, output):
    assert set(rows(trading.run(refresh_run_comparison, output), "change")) == {(0,)}
    cancelled_order = "o002", "c-o002", "canceled", "2017-02-10", None, None, None
    trading.add("raw_order_updates", *cancelled_order, "2017-04-01")
    assert rows(trading.run(refresh_run_comparison, output)) == [
        ("delivered_revenue", 570, 270, -300, True),
        ("dim_customer", 3, 3, 0, False),
        ("fact_order_items", 5, 5, 0, False),
        ("fact_orders", 4, 4, 0, False),
    ]


def test_report_and_query_packs_do_not_modify_merged_warehouse(trading, output):
    cancelled_order = "o002", "c-o002", "canceled", "2017-02-10", None, None, None
    trading.add("raw_order_updates", *cancelled_order, "2017-04-01")
    trading.run(updates.monthly_revenue_restatement, output)
    merged_snapshot = snapshot_layers(trading.spark, output)["warehouse"]
    trading.run(publish.report_pack_refresh, output)
    assert rows(trading.run(publish.business_query_pack, output)) == [
        ("category_mix", 2, 570),
        ("headline_period", 1, 570),
        ("monthly_revenue_trend", 3, 570),
        ("revenue_by_customer_state", 2, 570),
        ("top_sellers", 2, 570),
    ]
    assert snapshot_layers(trading.spark, output)["warehouse"] == merged_snapshot


def test_single_table_rebuild_keeps_orders_items_and_customers_consistent(
    trading, output
):
    def read_warehouse_metrics():
        headline = headline_figures(trading.spark, f"{output}/warehouse").first()
        customers_df = (
            TableArea(trading.spark, output).area("warehouse").tables()["dim_customer"]
        )
        return headline.total_revenue, customers_df.filter("has_reordered").count()

    trading.run(build.build_warehouse, output)
    orders = trading.rows["raw_orders"]
    orders[:] = [(*order[:2], "canceled", *order[3:]) for order in orders]
    trading.run(build.fact_order_items, output)
    trading.run(build.dim_customer, output)
    assert read_warehouse_metrics() == (570, 1)
    trading.run(build.fact_orders, output)
    assert read_warehouse_metrics() == (None, 0)


def test_stop_on_alert_records_check_results_and_blocks_report(trading, output):
    quarter = days("2017-01-01", "2017-03-31")
    with pytest.raises(
        ReconciliationError, match="2017-03 fails these checks: review_coverage"
    ):
        trading.run(monthly_refresh, output, quarter, stop_on_alert=True)
    snapshots = snapshot_layers(trading.spark, output)
    assert not snapshots["report"]
    assert snapshots["checks"]["monthly_verdicts"] == [
        ("2017-01", 100, 0, True, None),
        ("2017-02", 100, 0, True, None),
        ("2017-03", 75, 0, False, "review_coverage"),
    ]


def test_report_ends_at_latest_month_passing_quality_checks(shop, output):
    shop.sellers(s1="AA")
    for month, rejected_count in enumerate([0, 1, 2, 3], 1):
        shop.order(f"2017-0{month}-10", 100, *[0] * rejected_count, scores=[4])
    period = days("2016-12-01", "2017-04-30")
    lenient_thresholds = Thresholds(300, 3)
    assert rows(
        shop.run(monitored_publication, output, period, thresholds=lenient_thresholds)
    ) == [
        ("2016-12", None, 0, False, None, None),
        ("2017-01", 100, 0, True, "2017-01", 100),
        ("2017-02", 100, 0, True, "2017-02", 200),
        ("2017-03", 100, 0, True, "2017-03", 300),
        ("2017-04", 100, 1, False, "2017-03", 300),
    ]
    snapshots = snapshot_layers(shop.spark, output)
    assert (
        snapshots["checks"]["monthly_verdicts"][-1][4] == "rising_rejected_order_items"
    )
    assert snapshots["report"]["category_matrix"][-1] == (True, None, 300, 0.5, 1)
    assert snapshots["report"]["seller_watchlist"][-1] == ("s1", "AA", 3, 4, 0, 300)

    shop.rows["raw_reviews"].clear()
    assert set(
        rows(shop.run(monitored_publication, output, period), "report_month")
    ) == {(None,)}
    assert snapshot_layers(shop.spark, output)["report"] == snapshots["report"]
