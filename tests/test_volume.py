"""Tests that large jobs limit shuffle volume without losing rows."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.analysis.revenue import compute_monthly_sales
from tallyhouse.jobs import JOBS
from tallyhouse.measures import Selection, evaluate
from tallyhouse.operators import sieve
from tallyhouse.operators.merging import replace_rows_by_key, filter_by_keys
from tallyhouse.plans.publish import stored_warehouse
from tallyhouse.quality.exports import duplicate_lines
from tallyhouse.quality.monitoring import monthly_verdicts
from tallyhouse.report import pages
from tallyhouse.sources.raw import read_raw
from tallyhouse.warehouse import short_keys, star
from tallyhouse.warehouse.model import Warehouse, open_warehouse
from tallyhouse.warehouse.staging import build_staging_tables
from tests.comparison import rows
from tests.marketplace import Line, days
from tests.shuffles import measure_max_shuffle_rows, measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture
def customer_joins(monkeypatch):
    """Record each call that joins orders to customers."""
    calls, original_join = [], star.with_customers

    def record_join(*tables, **options):
        calls.append(tables)
        return original_join(*tables, **options)

    monkeypatch.setattr(star, "with_customers", record_join)
    return calls


@pytest.fixture
def key_types(shop, monkeypatch):
    """Provide a helper that runs a job up to a step and returns the ID column types it receives."""

    def raise_with_key_types(*args, **_):
        (warehouse,) = (arg for arg in args if isinstance(arg, Warehouse))
        raise InterruptedError(
            warehouse.lines().select("order_id", "customer_unique_id").dtypes
        )

    def get_key_types(job: str, step: str) -> list[str]:
        monkeypatch.setattr(f"tallyhouse.{step}", raise_with_key_types)
        shop.order("2017-03-01", 10, scores=[5])
        with pytest.raises(InterruptedError) as exc_info:
            shop.run(JOBS[job])
        return [dtype for _, dtype in exc_info.value.args[0]]

    return get_key_types


@pytest.fixture
def busy(shop):
    """Yield a stored warehouse with 300 lamp-and-rug orders, where ten customers ordered twice."""
    shop.products(lamp="lamps", rug="rugs")
    for i in range(300):
        shop.order("2017-03-01", 10, Line(20, "rug"), person=f"p{i % 290}", scores=[4])
    with stored_warehouse(shop.warehouse()) as warehouse:
        yield warehouse


def test_merge_without_broadcast_avoids_shuffling_full_target(spark):
    target_df = spark.range(20_000)
    batch_df = spark.range(19_900, 20_100)

    def check_merge():
        assert rows(filter_by_keys(target_df, batch_df, ["id"])) == [
            (n,) for n in range(19_900, 20_000)
        ]
        assert rows(replace_rows_by_key(target_df, batch_df, batch_df)) == [
            (n,) for n in range(20_100)
        ]

    assert measure_max_shuffle_rows(spark, check_merge) <= 200


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 2)
    target_df = spark.range(900).select(F.expr("nullif(id % 300, 7) AS key"), "id")
    keys_df = spark.range(0, 400, 7).selectExpr("int(nullif(id, 14)) AS key")
    for join_type, actual_df in (
        ("left_semi", filter_by_keys(target_df, keys_df, ["key"])),
        ("left_anti", replace_rows_by_key(target_df, keys_df, target_df.limit(0))),
    ):
        assert rows(actual_df) == rows(target_df.join(keys_df, "key", join_type))


def test_build_joins_orders_to_customers_once(shop, customer_joins):
    shop.order("2017-03-01", 10)
    shop.run(JOBS["build_warehouse"])
    assert len(customer_joins) == 1


def test_monthly_refresh_uses_hashed_keys(key_types):
    assert key_types("monthly_refresh", "plans.refresh.headline") == [
        "bigint",
        "bigint",
    ]


def test_keeps_original_ids_on_hash_collision(shop, monkeypatch):
    for module in (sieve, short_keys):
        monkeypatch.setattr(
            module, "key_hash", lambda keys: F.length(*keys).cast("long")
        )
    shop.order("2017-03-01", 10, order_id="known", person="ann")
    shop.add("raw_reviews", "r1", "stray", 1)
    warehouse = Warehouse(shop.spark, shop.warehouse().tables).with_short_keys()
    orders_df = warehouse.orders(None, "review_rows")
    assert rows(orders_df, "order_id", "customer_unique_id", "review_rows") == [
        ("known", 3, None)
    ]


def test_business_query_pack_uses_hashed_keys(key_types):
    step = "warehouse.model.Warehouse.prejoined"
    assert key_types("business_query_pack", step) == ["bigint", "bigint"]


def test_report_pack_refresh_uses_hashed_keys(key_types):
    step = "warehouse.model.Warehouse.prejoined"
    assert key_types("report_pack_refresh", step) == ["bigint", "bigint"]


def test_comparison_joins_only_dates_before_prejoined_period(
    spark, messy_warehouse, output, capsys
):
    warehouse = open_warehouse(spark, messy_warehouse)
    prejoined = warehouse.prejoined(
        output, days("2017-03-15", "2017-12-31"), (), ["category"]
    )
    extended_period = days("2017-02-15", "2017-12-31")
    actual_df = prejoined.lines(extended_period, "category")
    expected_df = warehouse.lines(extended_period, "category")
    assert rows(actual_df, *expected_df.columns) == rows(expected_df)
    actual_df.explain("formatted")
    assert "<= 2017-03)" in capsys.readouterr().out


def test_prejoining_raw_tables_joins_customers_once(shop, output, customer_joins):
    shop.products(lamp="lamps")
    shop.order("2017-03-01", 10, 20, person="ann", state="AA")
    shop.order("2018-03-01", 40, person="ann", state="BB")
    period = days("2017-01-01", "2017-12-31")
    columns = ["customer_unique_id", "customer_state"]
    prejoined = shop.warehouse().prejoined(
        output, period, columns, [*columns, "category"]
    )
    actual = rows(
        prejoined.lines(period, *columns, "category"), *columns, "category", "revenue"
    )
    assert actual == [("ann", "BB", "lamps", 10), ("ann", "BB", "lamps", 20)]
    assert len(customer_joins) == 1


def test_monthly_quality_checks_use_hashed_keys(key_types):
    step = "plans.refresh.monthly_verdicts"
    assert key_types("monitored_publication", step) == ["bigint", "bigint"]


def test_rejection_date_lookup_shuffles_only_affected_orders(shop):
    for i in range(500):
        shop.add("raw_orders", f"open-{i}", "nobody", "shipped", "2017-01-01")
    for month in (2, 3, 4):
        shop.order(f"2017-0{month}-01", *[0] * month, scores=[5])
    warehouse = shop.warehouse()
    raw = read_raw(shop.spark, str(shop.folder))

    def check_monthly_quality():
        quality_df = monthly_verdicts(
            raw, build_staging_tables(raw), warehouse, days("2017-04-01", "2017-04-30")
        )
        assert rows(quality_df, "failed_checks") == [("rising_rejected_order_items",)]

    assert measure_max_shuffle_rows(shop.spark, check_monthly_quality) < 20


def test_duplicate_check_shuffles_only_hashes_for_unique_lines(spark):
    id_exprs = (
        f"md5('{name}' || id % 20000) AS {name}_id"
        for name in ("order", "product", "seller")
    )
    lines_df = spark.range(20_001).selectExpr(
        *id_exprs, "1 order_item_id", "5 price", "0 freight_value"
    )

    def check_duplicates():
        assert rows(duplicate_lines(lines_df), "row_count", "distinct_versions") == [
            (2, 1)
        ]

    assert measure_shuffle_bytes(spark, check_duplicates) < 16 * 20_000


def test_temporary_warehouse_hashes_customer_and_product_ids(busy):
    dtypes = dict(busy.tables["fact_order_items"].dtypes)
    assert (dtypes["customer_unique_id"], dtypes["product_id"]) == ("bigint", "bigint")
    assert rows(pages.notes(busy, Selection()), "lifetime_repeat_purchase_rate") == [
        (10 / 290,)
    ]


def test_temporary_warehouse_keeps_original_ids_on_hash_collision(shop, monkeypatch):
    for module in (sieve, short_keys):
        monkeypatch.setattr(
            module, "key_hash", lambda keys: F.length(*keys).cast("long")
        )
    shop.products(lamp="lamps")
    shop.order("2017-03-01", 10, person="ann")
    shop.order("2017-03-01", Line(20, "sofa"), person="bob")
    with stored_warehouse(shop.warehouse()) as warehouse:
        lines_df = warehouse.lines(None, "product_id", "category")
        actual = rows(lines_df, "customer_unique_id", "product_id", "category")
    assert actual == [("ann", "lamp", "lamps"), ("bob", "sofa", None)]


def test_customer_dimension_shuffles_only_hashes_for_single_order_customers(spark):
    orders_df = spark.range(20_020).selectExpr(
        "md5('person' || id % 20000) AS customer_unique_id",
        "md5('order' || id) AS order_id",
        "if(id % 7 = 0, 'canceled', 'delivered') AS order_status",
        "date_add(DATE '2017-01-01', int(id % 3 % 2)) AS purchase_date",
        "'town' || id AS customer_city",
        "if(id % 11 = 0, NULL, 'AA') AS customer_state",
    )
    expected = rows(star.build_customer_dimension(orders_df))

    def check_customer_dimension():
        assert rows(star.build_customer_dimension_from_stored(orders_df)) == expected

    assert measure_shuffle_bytes(spark, check_customer_dimension) < 16 * 20_000


def test_monthly_revenue_does_not_shuffle_orders_unless_counted(spark, busy):
    def check_revenue():
        assert rows(compute_monthly_sales(busy).select("revenue")) == [(9_000,)]

    assert measure_max_shuffle_rows(spark, check_revenue) < 20
    assert rows(compute_monthly_sales(busy), "revenue", "orders") == [(9_000, 300)]


def test_category_grand_total_does_not_reshuffle_lines(spark, busy, output):
    march = days("2017-03-01", "2017-03-31")
    prejoined = busy.prejoined(output, march, (), ["category"])

    def check_category_detail():
        actual = rows(
            pages.category_detail(prejoined, Selection(march)),
            "revenue",
            "orders",
            "category",
        )
        assert actual == [
            (3_000, 300, "lamps"),
            (6_000, 300, "rugs"),
            (9_000, 300, None),
        ]

    assert measure_max_shuffle_rows(spark, check_category_detail) <= 600


def test_prejoined_lines_prune_ids_without_changing_results(
    spark, messy_warehouse, output
):
    warehouse = open_warehouse(spark, messy_warehouse)
    year = days("2017-01-01", "2017-12-31")
    prejoined = warehouse.prejoined(output, year, (), ["category"])
    assert {"product_id", "seller_id"}.isdisjoint(
        prejoined.described_lines(year, "category").columns
    )
    measures = [
        "total_revenue",
        "total_orders",
        "active_customers",
        "seller_review_count",
    ]
    for group_cols in (
        ["year_month", "category"],
        ["category", "seller_id"],
        ["seller_state"],
    ):
        actual_df, expected_df = (
            evaluate(source, Selection(year), measures, group_cols, totals=True)
            for source in (prejoined, warehouse)
        )
        assert rows(actual_df) == rows(expected_df)
