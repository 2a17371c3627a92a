"""Test that approximate results stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.analysis.queries import approx_order_value_quantiles
from tallyhouse.report import summaries
from tallyhouse.report.queries import approx_active_customers
from tests.comparison import fetch_rows, rows
from tests.marketplace import days

DATA_SETS = ["sample", "messy", "empty"]


@pytest.mark.parametrize("data", DATA_SETS)
def test_percentiles_are_observed_values_within_rank_tolerance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    query = "SELECT customer_state, sum(price), order_id FROM sales WHERE in_period GROUP BY ALL"
    groups = defaultdict(list)
    for state, value, _ in fetch_rows(data_dir, query):
        groups[False, state].append(value)
        groups[True, None].append(value)

    result = rows(approx_order_value_quantiles(spark, data_dir))
    assert len(result) == 3 * len(groups)
    for is_total, state, percentile, order_count, value in result:
        values = sorted(groups[is_total, state])
        min_rank = max(math.floor((percentile - 0.5) * len(values) / 100), 1)
        max_rank = math.ceil((percentile + 0.5) * len(values) / 100)
        assert order_count == len(values)
        assert value in values[min_rank - 1 : max_rank]


@pytest.mark.parametrize("data", DATA_SETS)
def test_low_cardinality_customer_counts_are_exact_for_every_month_range(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    sales = fetch_rows(
        data_dir,
        "SELECT year_month, customer_unique_id, price FROM sales WHERE in_period",
    )
    months = [f"{2017 + offset // 12}-{offset % 12 + 1:02d}" for offset in range(19)]
    expected = []
    for index, start_month in enumerate(months):
        for end_month in months[index:]:
            if sales_in_range := [
                sale for sale in sales if start_month <= sale[0] <= end_month
            ]:
                _, customer_ids, prices = zip(*sales_in_range)
                expected.append(
                    (start_month, end_month, sum(prices), len(set(customer_ids)))
                )
    assert rows(approx_active_customers(spark, data_dir)) == expected


def test_high_cardinality_customer_estimates_are_accurate_and_partition_independent(
    spark,
):
    # Each of the two months has 100,000 customers, half of whom buy in both.
    orders_df = spark.range(200_000).select(
        F.expr("string(if(id < 100000, id, id - 50000)) AS customer_unique_id"),
        F.expr(
            "if(id < 100000, DATE '2017-01-05', DATE '2017-02-05') AS purchase_date"
        ),
        F.lit("delivered").alias("order_status"),
        *(F.lit(1).alias(name) for name in ("revenue", "freight", "units")),
    )
    period = days("2017-01-01", "2017-02-28")

    def estimate_customers(num_partitions):
        warehouse = Warehouse(
            spark, {"fact_orders": orders_df.repartition(num_partitions)}
        )
        sketches = summaries.build_monthly_customer_sketches(warehouse, period)
        return [
            row[-1]
            for row in rows(
                summaries.estimate_customers_by_month_range(sketches, period)
            )
        ]

    assert (
        estimate_customers(1)
        == estimate_customers(7)
        == pytest.approx([100_000, 150_000, 100_000], rel=0.03)
    )
