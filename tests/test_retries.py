"""Tests that mid-task failures, such as executor loss, do not affect the published tables."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse.plans.build import STAGING, WAREHOUSE, write_staging, write_warehouse
from tallyhouse.sources.lazy import override_tables
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.tables import TableArea
from tallyhouse.warehouse.staging import build_staging_tables
from tests.comparison import rows, snapshot


def with_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("stopped by the test")

    return df.mapInArrow(inject_failure, df.schema)


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, messy, messy_warehouse, output
):
    raw = read_raw(spark, messy)
    area = TableArea(spark, output)
    failing_tables = ("raw_orders", "raw_order_items", "raw_customers", "raw_reviews")
    staged = build_staging_tables(
        override_tables(
            raw,
            **{name: with_first_attempt_failure(raw[name]) for name in failing_tables}
        )
    )

    write_staging(staged, area)
    assert snapshot(area.area(STAGING)) == {
        name: rows(df) for name, df in build_staging_tables(raw).items()
    }

    write_warehouse(staged, area)
    assert snapshot(area.area(WAREHOUSE)) == snapshot(TableArea(spark, messy_warehouse))
