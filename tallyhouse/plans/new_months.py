"""Incrementally load new monthly exports into the stored warehouse without a full rebuild.

Each export contains orders, customers and order items, and may repeat earlier records. Its rows are
stored alongside the warehouse until the next rebuild, so that subsequent loads can reference them.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analysis.revenue import compute_monthly_activity
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.functions.orders import IS_DELIVERED
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.keys import require_key
from tallyhouse.operators.merging import prefilter_by_keys, filter_by_keys
from tallyhouse.period import Period
from tallyhouse.plans.build import WAREHOUSE, write_star_table, write_warehouse
from tallyhouse.plans.updates import LINES, ORDERS, replace_orders, valid_orders
from tallyhouse.quality.reconciliation import ReconciliationError
from tallyhouse.sources.lazy import Tables
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import materialise, get_output_area, temp_workspace
from tallyhouse.sources.tables import TableArea, Update
from tallyhouse.warehouse import star
from tallyhouse.warehouse.model import Warehouse
from tallyhouse.warehouse.staging import (
    DEFAULT_CLEANING,
    CleaningOptions,
    rejected_order_items,
    rejected_orders,
    build_staging_tables,
)
from tallyhouse.warehouse.versions import (
    LATER_EXPORTS,
    upsert_by_key,
    apply_later_exports,
)


def warehouse_new_months_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaning: CleaningOptions = DEFAULT_CLEANING,
) -> DataFrame:
    """Load new monthly exports into the stored warehouse and return monthly activity.

    If the output directory has no warehouse yet, one is first built from the raw tables.
    """
    inputs = read_raw(spark, data_dir)
    output = get_output_area(spark, output_dir)
    area = output.area(WAREHOUSE)
    if not set(star.TABLES) <= set(area.tables()):
        write_warehouse(build_staging_tables(inputs, cleaning), output)
    add_months(inputs, area, cleaning)
    return compute_monthly_activity(Warehouse(spark, area.tables()))


def add_months(
    inputs: Tables, area: TableArea, cleaning: CleaningOptions = DEFAULT_CLEANING
) -> None:
    """Merge the three incremental exports in ``inputs`` into a warehouse built from its raw tables.

    Only affected months and customers are recomputed. All tables are published atomically, and
    only if keys, row counts and revenue pass validation, so an interrupted load is safe to retry.
    """
    with temp_workspace(area.spark) as temp_dir, area.update() as update:
        staged = build_staging_tables(
            apply_later_exports(inputs, _append_exports(inputs, update)), cleaning
        )
        updated_customer_orders = filter_by_keys(
            staged["orders"], inputs["later_customers"], ["customer_id"]
        )
        change_sources = [
            inputs["later_orders"],
            inputs["later_order_items"],
            updated_customer_orders,
        ]
        changed_ids = materialise(
            union_all(df.select("order_id") for df in change_sources).distinct(),
            temp_dir,
        )
        old_orders = materialise(
            filter_by_keys(update.previous[ORDERS], changed_ids, ["order_id"]), temp_dir
        )
        staged_orders = materialise(
            filter_by_keys(staged["orders"], changed_ids, ["order_id"]), temp_dir
        )
        new_orders = materialise(valid_orders(staged_orders, staged), temp_dir)
        require_key(new_orders, "order_id")

        replace_orders(update, old_orders, new_orders, staged, temp_dir)
        _extend_calendar(update, area.spark)
        _validate_fact_changes(update, changed_ids, new_orders, staged)


def _append_exports(inputs: Tables, update: Update) -> Mapping[str, DataFrame]:
    """Upsert the new exports into those from earlier loads and quarantine all rejected rows."""
    for name, (_, key) in LATER_EXPORTS.items():
        existing = update.previous.get(name, inputs[name].limit(0))
        update.replace(name, upsert_by_key(existing, inputs[name], key))
    merged_exports = {name: update.read(name) for name in LATER_EXPORTS}
    rejections = {
        star.REJECTED_LATER_ORDERS: rejected_orders(merged_exports["later_orders"]),
        star.REJECTED_LATER_LINES: rejected_order_items(
            merged_exports["later_order_items"]
        ),
    }
    for name, df in rejections.items():
        update.replace(name, df.hint("rebalance"))
    return merged_exports


def _extend_calendar(update: Update, spark: SparkSession) -> None:
    """Extend the date dimension to the end of the latest purchase's year, if needed."""
    warehouse = Warehouse(spark, update.tables())
    calendar = warehouse.calendar
    purchase_period = warehouse.purchases
    if purchase_period is not None and purchase_period.end > calendar.end:
        extended_calendar = Period(
            calendar.start, date(purchase_period.end.year, 12, 31)
        )
        write_star_table(update, "dim_date", star.dim_date(spark, extended_calendar))


def _validate_fact_changes(
    update: Update, changed_ids: DataFrame, new_orders: DataFrame, staged: Tables
) -> None:
    """Check that fact totals equal the previous totals minus deleted rows plus inserted rows."""

    def build_signed_metrics(
        sign: int, orders: DataFrame, lines: DataFrame
    ) -> list[DataFrame]:
        line_exprs = (
            f"{sign} AS lines",
            f"if({IS_DELIVERED}, {sign} * price, 0) AS revenue",
        )
        return [orders.selectExpr(f"{sign} AS orders"), lines.selectExpr(*line_exprs)]

    previous_facts = [update.previous[name] for name in (ORDERS, LINES)]
    items = prefilter_by_keys(staged["order_items"], new_orders, ["order_id"])
    signed_metrics = [
        *build_signed_metrics(1, update.read(ORDERS), update.read(LINES)),
        *build_signed_metrics(-1, *previous_facts),
        *build_signed_metrics(
            1,
            *(
                filter_by_keys(fact, changed_ids, ["order_id"])
                for fact in previous_facts
            ),
        ),
        *build_signed_metrics(-1, new_orders, items.join(new_orders, "order_id")),
    ]
    agg_exprs = (
        sum_or_zero(F.col(name)).alias(name) for name in ("orders", "lines", "revenue")
    )
    differences = union_all(signed_metrics).agg(*agg_exprs).first().asDict()
    if any(differences.values()):
        details = ", ".join(
            f"{name} by {diff}" for name, diff in differences.items() if diff
        )
        raise ReconciliationError(f"the merged warehouse is off in {details}")
