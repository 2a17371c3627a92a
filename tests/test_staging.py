"""Tests for the cleaning rules and star schema, using hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import open_warehouse
from tallyhouse.operators.keys import KeyViolation
from tallyhouse.plans import build
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import TableArea
from tallyhouse.warehouse import star
from tallyhouse.warehouse.staging import CleaningOptions, build_staging_tables
from tests.comparison import rows, snapshot
from tests.marketplace import days


def staged(shop, **options):
    return build_staging_tables(
        read_raw(shop.spark, shop.save()), CleaningOptions(**options)
    )


def test_rejects_only_orders_delivered_strictly_before_purchase(shop):
    shop.order("2017-03-01 12:00", order_id="before", delivered="2017-03-01 11:59:59")
    shop.order("2017-03-01 12:00", order_id="equal", delivered="2017-03-01 12:00")
    shop.order("2017-03-01 12:00", order_id="pending", status="shipped")
    tables = staged(shop)
    assert rows(tables["orders"], "order_id") == [("equal",), ("pending",)]
    assert rows(tables["orders_rejected"], "order_id", "rejection_reason") == [
        ("before", "delivered_before_purchase")
    ]


def test_is_late_uses_timestamps_and_delivery_days_uses_dates(shop):
    delivery_estimate = {"estimated": "2017-03-05"}
    shop.order(
        "2017-03-01 23:59",
        order_id="a",
        delivered="2017-03-02 00:01",
        **delivery_estimate,
    )
    shop.order(
        "2017-03-01", order_id="b", delivered="2017-03-05 00:00", **delivery_estimate
    )
    shop.order(
        "2017-03-01", order_id="c", delivered="2017-03-05 12:00", **delivery_estimate
    )
    shop.order("2017-03-01", order_id="d", **delivery_estimate)
    shop.order("2017-03-01", order_id="e", delivered="2017-04-01")
    assert rows(staged(shop)["orders"], "order_id", "is_late", "delivery_days") == [
        ("a", 0, 1),
        ("b", 0, 4),
        ("c", 1, 4),
        ("d", 0, None),
        ("e", 0, 31),
    ]
    assert staged(shop, late_by_date=True)["orders"].filter("is_late = 1").isEmpty()


def test_status_is_normalised_only_when_enabled(shop):
    shop.order("2017-03-01", status=" Delivered ")
    assert rows(staged(shop)["orders"], "order_status") == [(" Delivered ",)]
    assert rows(staged(shop, normalise_status=True)["orders"], "order_status") == [
        ("delivered",)
    ]


def test_reject_by_key_drops_all_rows_with_rejected_order_id(shop):
    shop.order("2017-03-01", order_id="twice", delivered="2017-03-02")
    shop.order("2017-03-01", order_id="twice", delivered="2017-02-02")
    assert staged(shop)["orders"].count() == 1
    assert staged(shop, reject_by_key=True)["orders"].isEmpty()


def test_order_updates_are_applied_only_when_enabled(shop):
    order_id = shop.order("2017-03-01", status="processing")
    for status, exported_at in (("delivered", "2017-04-08"), ("shipped", "2017-04-01")):
        shop.add(
            "raw_order_updates",
            order_id,
            "c",
            status,
            "2017-03-01",
            None,
            None,
            None,
            exported_at,
        )
    assert rows(staged(shop)["orders"], "order_status") == [("processing",)]
    assert rows(staged(shop, apply_updates=True)["orders"], "order_status") == [
        ("delivered",)
    ]


def test_null_price_or_score_is_excluded_from_valid_and_rejected_tables(shop):
    shop.order("2017-03-01", "0.01", 0, -5, None, scores=[0, 1, 5, 6, None])
    tables = staged(shop)
    assert rows(tables["order_items"], "price") == [(Decimal("0.01"),)]
    assert rows(tables["order_items_rejected"], "price") == [(-5,), (0,)]
    assert rows(tables["reviews"], "review_score") == [(1,), (5,)]
    assert rows(tables["reviews_rejected"], "review_score") == [(0,), (6,)]


def test_category_falls_back_from_translation_to_source_name_to_default(shop):
    shop.add("raw_translation", "luz", " lihgt ")
    shop.add("raw_translation", "mesa", "  ")
    shop.products(a="luz", b=" luz", c="mesa", d="  ", e=None, f="\t")
    assert rows(staged(shop)["products"], "product_id", "category") == [
        ("a", "lihgt"),
        ("b", "luz"),
        ("c", "mesa"),
        ("d", "Uncategorised"),
        ("e", "Uncategorised"),
        ("f", "\t"),
    ]


def test_customer_location_uses_latest_order_regardless_of_status(shop):
    shop.order("2017-01-05", person="moved", state="AA")
    shop.order("2017-02-05", person="moved", state=" bb ", status="canceled")
    shop.order("2017-01-05 23:00", person="tied", order_id="x1", state="AA")
    shop.order("2017-01-05 01:00", person="tied", order_id="x2", state="BB")
    shop.order("2017-01-05", person="vanished", state="AA", status="shipped")
    shop.order("2017-02-05", person="vanished", state=None, status="shipped")
    assert rows(shop.run(build.dim_customer)) == [
        ("moved", "Town", "BB", date(2017, 1, 5)),
        ("tied", "Town", "BB", date(2017, 1, 5)),
        ("vanished", "Town", None, None),
    ]


def test_rejecting_order_drops_its_items_but_keeps_its_reviews(shop):
    shop.order("2017-03-01", 10, delivered="2017-01-01", scores=[4])
    assert shop.run(build.fact_order_items).isEmpty()
    assert shop.run(build.fact_reviews).count() == 1


def test_dim_date_includes_leap_day_and_flags_weekends(spark):
    assert rows(star.dim_date(spark, days("2016-02-28", "2016-03-01"))) == [
        (
            20160228,
            date(2016, 2, 28),
            2016,
            2,
            "February",
            "2016-02",
            "Q1",
            "Sunday",
            True,
        ),
        (
            20160229,
            date(2016, 2, 29),
            2016,
            2,
            "February",
            "2016-02",
            "Q1",
            "Monday",
            False,
        ),
        (
            20160301,
            date(2016, 3, 1),
            2016,
            3,
            "March",
            "2016-03",
            "Q1",
            "Tuesday",
            False,
        ),
    ]


def test_rebuild_replaces_tables_and_aborts_on_key_violation(shop, output):
    shop.order("2017-03-01", 10)
    shop.run(build.build_warehouse, output)
    shop.rows["raw_orders"].clear()
    shop.order("2017-04-01", 25, 5, order_id="later")
    metrics = shop.run(build.build_warehouse, output).first()
    assert (metrics.fact_orders_rows, metrics.delivered_revenue) == (1, 30)

    warehouse = TableArea(shop.spark, output).area(build.WAREHOUSE)
    snapshot_before = snapshot(warehouse)
    shop.order("2017-05-01", 99, order_id="unseen")
    shop.sellers(twice="AA")
    shop.sellers(twice="BB")
    with pytest.raises(KeyViolation, match="seller_id.*'twice' on 2"):
        shop.run(build.build_warehouse, output)
    assert snapshot(warehouse) == snapshot_before


def test_build_fails_on_null_key(shop):
    shop.add("raw_products", None, "luz")
    with pytest.raises(KeyViolation, match="product_id.*None"):
        shop.run(build.dim_product)


def test_open_warehouse_reports_missing_tables(shop, output):
    shop.run(build.dim_seller, output)
    with pytest.raises(FileNotFoundError, match="lacks dim_date, dim_customer"):
        open_warehouse(shop.spark, f"{output}/{build.WAREHOUSE}")
