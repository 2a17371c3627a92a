"""Tests for incremental order upserts with out-of-order, replayed and interrupted batches."""

from datetime import date, datetime

import pytest

from tallyhouse.definitions import load_sql_definitions
from tallyhouse.operators.keys import KeyViolation
from tallyhouse.plans import updates
from tallyhouse.plans.build import WAREHOUSE, build_warehouse
from tallyhouse.plans.new_months import warehouse_new_months_load
from tallyhouse.quality.reconciliation import ReconciliationError
from tallyhouse.sources.tables import TableArea
from tallyhouse.warehouse import star
from tallyhouse.warehouse.staging import CleaningOptions
from tallyhouse.warehouse.versions import LATER_EXPORTS
from tests.comparison import assert_matches_sql, rows, snapshot
from tests.failures import stopped_at_publication
from tests.marketplace import days
from tests.messy import populate_messy_data
from tests.shuffles import measure_max_shuffle_rows


def set_order_update(
    shop, order_id, exported_at, purchased_at, customer=None, delivered=None
):
    """Replace the contents of raw_order_updates with a single update."""
    version = (
        order_id,
        customer or f"c-{order_id}",
        "delivered",
        purchased_at,
        None,
        delivered,
        None,
    )
    shop.rows["raw_order_updates"] = [(*version, exported_at)]


def test_batched_upserts_after_interruption_match_full_rebuild(shop, output):
    all_updates = populate_messy_data(shop).rows["raw_order_updates"]
    shop.rows["raw_order_updates"] = all_updates[:150]
    with stopped_at_publication(2):
        shop.run(updates.keep_current, output)
    for batch in (all_updates[250:], all_updates[:150], all_updates[100:300]):
        shop.rows["raw_order_updates"] = batch
        shop.run(updates.keep_current, output)

    area = TableArea(shop.spark, output).area(WAREHOUSE)
    merged_folders = area.folders(updates.ORDERS)
    shop.rows["raw_order_updates"] = all_updates
    jobs = updates.fact_orders_upsert, updates.dim_customer_upsert
    for job in (*jobs, updates.monthly_revenue_restatement):
        assert_matches_sql(
            shop.run(job, output),
            str(shop.folder),
            load_sql_definitions()[job.__name__],
        )
    assert area.folders(updates.ORDERS) == merged_folders


def test_upserted_warehouse_matches_rebuild_from_latest_versions(
    shop, tmp_path, output
):
    def snapshot_warehouse(folder):
        return snapshot(TableArea(shop.spark, folder).area(WAREHOUSE))

    rebuild_path = str(tmp_path / "rebuilt")
    populate_messy_data(shop).run(
        build_warehouse, rebuild_path, cleaning=CleaningOptions(apply_updates=True)
    )
    expected = snapshot_warehouse(rebuild_path)

    # The second rebuild reverts to the initial export and must reset the first merge's state.
    for _ in range(2):
        shop.run(build_warehouse, output)
        shop.run(updates.fact_orders_upsert, output)
        merged = snapshot_warehouse(output)
        assert {name: merged[name] for name in star.TABLES} == expected

    shop.run(updates.fact_orders_upsert, rebuild_path)
    assert snapshot_warehouse(rebuild_path) == merged


def test_stale_update_does_not_restore_removed_order(shop, output):
    order_id = shop.order("2017-03-01", 10)
    set_order_update(shop, order_id, "2017-05-08", "2017-03-01", delivered="2017-01-01")
    shop.run(updates.keep_current, output)
    set_order_update(shop, order_id, "2017-05-01", "2017-03-01", delivered="2017-03-09")
    tables = shop.run(updates.keep_current, output)
    assert tables[updates.ORDERS].isEmpty() and tables[updates.CUSTOMERS].isEmpty()
    assert rows(tables[star.REJECTED_ORDERS], "order_id") == [(order_id,)]

    set_order_update(shop, order_id, "2017-05-15", "2017-03-01", delivered="2017-03-04")
    tables = shop.run(updates.keep_current, output)
    corrected_rows = rows(tables[updates.ORDERS], "delivery_days", "exported_at")
    assert corrected_rows == [(3, datetime(2017, 5, 15))]
    assert (
        tables[star.REJECTED_ORDERS].isEmpty() and tables[star.REMOVED_ORDERS].isEmpty()
    )


def test_upsert_fails_on_concurrent_publish(shop, output, monkeypatch):
    set_order_update(shop, shop.order("2017-03-01", 10), "2017-05-01", "2017-04-01")
    original_materialise = updates.materialise

    def rebuild_then_materialise(df, folder):
        monkeypatch.undo()
        build_warehouse(shop.spark, str(shop.folder), output)
        return original_materialise(df, folder)

    monkeypatch.setattr(updates, "materialise", rebuild_then_materialise)
    with pytest.raises(FileExistsError):
        shop.run(updates.fact_orders_upsert, output)
    merged_df = shop.run(updates.fact_orders_upsert, output)
    assert rows(merged_df, "purchase_date") == [(date(2017, 4, 1),)]


def test_cleaning_options_apply_to_order_updates(shop, output):
    order_id = shop.order("2017-03-01", status="SHIPPED")
    version = order_id, f"c-{order_id}", "DELIVERED", "2017-03-01", None, None, None
    shop.add("raw_order_updates", *version, "2017-05-01")
    merged_df = shop.run(
        updates.fact_orders_upsert, output, CleaningOptions(normalise_status=True)
    )
    assert rows(merged_df, "order_status") == [("delivered",)]


def test_correction_moves_order_to_another_month_and_customer(shop, output):
    moved_order_id = shop.order("2017-03-01", 10, person="ann")
    other_order_id = shop.order("2017-06-01", 5, person="bob")
    set_order_update(
        shop, moved_order_id, "2017-08-01", "2017-04-02", customer=f"c-{other_order_id}"
    )
    tables = shop.run(updates.keep_current, output)
    customers = rows(
        tables[updates.CUSTOMERS], "customer_unique_id", "first_order_date"
    )
    assert customers == [("bob", date(2017, 4, 2))]
    assert rows(shop.run(updates.monthly_revenue_restatement, output)) == [
        ("2017-03", 10, 0, 1, 0, True),
        ("2017-04", 0, 10, 0, 1, True),
        ("2017-06", 5, 5, 1, 1, False),
    ]


def test_single_order_batch_rewrites_one_partition_per_table(shop, output):
    for i in range(600):
        order_id = shop.order(f"2017-{i % 12 + 1:02d}-01", 10, 20)
    shop.run(build_warehouse, output)
    shop.run(updates.keep_current, output)
    area = TableArea(shop.spark, output).area(WAREHOUSE)
    table_names = updates.ORDERS, updates.LINES, updates.CUSTOMERS
    before = {name: set(area.folders(name)) for name in table_names}

    set_order_update(shop, order_id, "2018-01-01", "2017-12-02")
    # Of the 1,200 order lines, only the 100 in the rewritten month should need a shuffle.
    assert (
        measure_max_shuffle_rows(
            shop.spark, lambda: shop.run(updates.keep_current, output)
        )
        <= 100
    )
    assert [len(before[name] - set(area.folders(name))) for name in table_names] == [
        1,
        1,
        1,
    ]


def test_batched_new_months_load_after_interruption_matches_full_rebuild(
    shop, tmp_path, output
):
    populate_messy_data(shop)
    new_rows = {name: shop.rows[name] for name in LATER_EXPORTS}
    with stopped_at_publication(2):
        shop.run(warehouse_new_months_load, output)
    for last_digits in ("01234", "56789", "34567"):
        shop.rows |= {
            name: [r for r in new_rows[name] if r[0][-1] in last_digits]
            for name in new_rows
        }
        shop.run(warehouse_new_months_load, output)

    for name, (raw_name, _) in LATER_EXPORTS.items():
        replaced_keys = {row[0] for row in new_rows[name]}
        shop.rows[raw_name] = [
            r for r in shop.rows[raw_name] if r[0] not in replaced_keys
        ] + new_rows[name]
    rebuild_path = str(tmp_path / "rebuilt")
    shop.run(build_warehouse, rebuild_path, days("2016-01-01", "2019-12-31"))
    areas = (
        TableArea(shop.spark, folder).area(WAREHOUSE)
        for folder in (output, rebuild_path)
    )
    merged, expected = map(snapshot, areas)
    assert {name: merged[name] for name in star.TABLES} == expected


def test_new_months_load_replaces_lines_and_quarantines_invalid_rows(shop, output):
    shop.order("2018-11-05", 7, person="ann")
    updated_order_id = shop.order("2018-12-30", 10, 20, person="bob", status="shipped")
    shop.add(
        "later_orders",
        updated_order_id,
        f"c-{updated_order_id}",
        "delivered",
        "2018-12-30",
    )
    shop.add("later_orders", "new", "c-new", "delivered", "2019-01-31")
    shop.add(
        "later_orders", "bad", "c-new", "delivered", "2019-02-10", None, "2019-02-01"
    )
    shop.add("later_customers", "c-new", "ann")
    for order_id, price in [
        (updated_order_id, 15),
        (updated_order_id, 0),
        ("new", 5),
        ("bad", 9),
    ]:
        shop.add("later_order_items", order_id, 1, "lamp", "s1", price)
    assert rows(shop.run(warehouse_new_months_load, output)) == [
        ("2018-11", 1, 1, 7, 1, 1, False),
        ("2018-12", 1, 1, 15, 1, 1, True),
        ("2019-01", 1, 1, 5, 1, 0, True),
    ]
    stored = snapshot(TableArea(shop.spark, output).area(WAREHOUSE))
    assert stored[star.REJECTED_LATER_LINES] == [
        (updated_order_id, 1, 0, "non_positive_price")
    ]
    assert stored[star.REJECTED_LATER_ORDERS][0][::3] == (
        "bad",
        "delivered_before_purchase",
    )


def test_new_months_load_does_not_publish_when_validation_fails(
    shop, output, monkeypatch
):
    order_id = shop.order("2018-11-05", 7)
    shop.run(warehouse_new_months_load, output)
    area = TableArea(shop.spark, output).area(WAREHOUSE)
    before = snapshot(area)
    shop.rows["later_orders"] = [
        (order_id, f"c-{order_id}", "delivered", "2018-12-01")
    ] * 2
    with pytest.raises(KeyViolation):
        shop.run(warehouse_new_months_load, output)

    shop.rows["later_orders"].pop()
    original_join = star.fact_order_items
    monkeypatch.setattr(
        star, "fact_order_items", lambda *tables: original_join(*tables).limit(0)
    )
    with pytest.raises(ReconciliationError, match="lines by -1, revenue by -7.00"):
        shop.run(warehouse_new_months_load, output)
    assert snapshot(area) == before
