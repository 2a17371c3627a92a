"""Test the physical plan properties required to run at scale."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import Selection, TableArea, open_warehouse
from tallyhouse.analysis import queries as analysis
from tallyhouse.definitions import load_sql_definitions
from tallyhouse.jobs import JOBS, discover_jobs
from tallyhouse.measures import queries as measures
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.merging import filter_new_rows
from tallyhouse.plans.publish import write_report
from tallyhouse.quality import queries as quality
from tallyhouse.report import queries as report
from tallyhouse.sources.lazy import override_tables
from tallyhouse.sources.raw import read_raw
from tallyhouse.studies import queries as studies
from tallyhouse.warehouse import model
from tallyhouse.warehouse.reviews import (
    review_bundles,
    aggregate_review_totals,
    join_review_bundles,
)
from tallyhouse.warehouse.staging import build_staging_tables
from tests.comparison import assert_matches_sql, rows
from tests.marketplace import days

# Jobs that return a persisted table, a checkpoint or model coefficients have no plan to inspect.
EAGER_JOBS = {
    "late_effect_controlled",
    "repeat_purchase_drivers",
    "seller_adjusted_delivery_days",
    "seller_quality_clusters",
    "watchlist_seller_history",
    "worst_seller_listings",
}
LAZY_JOBS = {
    name: job
    for name, job in discover_jobs(analysis, measures, quality, report, studies).items()
    if name not in EAGER_JOBS and "output_dir" not in inspect.signature(job).parameters
}

# Disable automatic broadcast joins and let a few thousand rows count as a skewed partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.maxMetadataStringLength": "2000",
}

KEY_COUNT_SCAN_PATTERN = re.compile("raw_orders.*ReadSchema: struct<customer_id")


@pytest.fixture
def plan(configure, capsys):
    configure(LARGE_SCALE_CONF)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_table_scans(plan_text: str, table: str) -> list[str]:
    """Return a table's file scans, excluding those that only count join keys for salting."""
    scans = [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and f"/{table}" in line
    ]
    return [line for line in scans if not KEY_COUNT_SCAN_PATTERN.search(line)]


def get_max_partition_rows(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_queries_use_only_equi_joins_and_no_python_udfs(spark, sample, plan, name):
    plan_text = plan(LAZY_JOBS[name](spark, sample))
    assert "FileScan" in plan_text
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan_text
    )
    # AQE can only split a skewed lookup join if each side has its own shuffle.
    lookup_count = plan_text.count("SortMergeJoin [coalesce(")
    assert plan_text.count("Exchange hashpartitioning(coalesce(") == 2 * lookup_count


def test_raw_scans_use_predicate_pushdown_and_column_pruning(spark, sample, plan):
    plan_text = plan(analysis.monthly_customer_repeat(spark, sample))
    (orders_scan,), (items_scan,) = find_table_scans(
        plan_text, "raw_orders"
    ), find_table_scans(plan_text, "raw_order_items")
    assert "EqualTo(order_status,delivered)" in orders_scan
    assert "GreaterThanOrEqual(order_purchase_timestamp,2017-01-01" in orders_scan
    assert "GreaterThan(price,0.00)" in items_scan
    assert items_scan.endswith("struct<order_id:string,price:decimal(12,2)>")


def test_period_filter_prunes_order_item_partitions(spark, messy_warehouse, plan):
    period = days("2017-03-15", "2017-05-15")
    plan_text = plan(analysis.category_mix(spark, messy_warehouse, period))
    (items_scan,) = find_table_scans(plan_text, "fact_order_items")
    assert re.search(r"PartitionFilters: \[[^]]*>= 2017-03[^]]*<= 2017-05", items_scan)
    assert not find_table_scans(plan_text, "fact_orders")


def test_revenue_by_state_reads_each_export_once(spark, sample, plan):
    assert (
        len(
            find_table_scans(
                plan(analysis.revenue_by_customer_state(spark, sample)), "raw_"
            )
        )
        == 3
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, sample, plan):
    assert "TakeOrderedAndProject" in plan(analysis.top_sellers(spark, sample))
    assert re.search(
        "WindowGroupLimit.*Partial", plan(analysis.product_movers(spark, sample))
    )


def test_aqe_splits_skewed_join_between_aggregations_on_join_key(spark, plan):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    key_counts_df = df.groupBy("key").count()
    result = (
        lookup_join(df, key_counts_df, "key")
        .groupBy("key")
        .sum("x", "count")
        .groupBy()
        .sum()
    )
    result.collect()
    assert "skew=true" in plan(result)


def test_salted_join_distributes_duplicates_without_aqe_and_matches_plain_join(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    # Key 0 has a third of the rows. Null and -1 are also hot keys, but have no match in the lookup.
    key = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 = 0 THEN -1 WHEN id % 7 > 1 THEN id END AS key"
    df = spark.range(0, 30_000, 1, 16).selectExpr(key)
    lookup_df = spark.range(20_000).selectExpr("nullif(id, 5) AS key", "-id AS value")
    unsalted_df = df.join(lookup_df, "key")
    salted_df = salted_join(df, lookup_df, "key")
    assert rows(salted_df) == rows(unsalted_df)
    assert get_max_partition_rows(salted_df) < get_max_partition_rows(unsalted_df) / 2
    for how in ("left", "left_semi", "left_anti"):
        assert rows(salted_join(df, lookup_df, "key", how)) == rows(
            df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(
    ("n_rows", "n_table", "how", "is_salted"),
    [
        (10_000, 10, "left", False),
        (10, 10_000, "inner", False),
        (10, 10_000, "left", True),
        (10_000, 10_000, "inner", True),
    ],
)
def test_salting_applies_to_shuffle_joins_but_not_broadcast_joins(
    spark, configure, plan, n_rows, n_table, how, is_salted
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    plan_text = plan(salted_join(spark.range(n_rows), spark.range(n_table), "id", how))
    assert ("_salt" in plan_text) == ("BroadcastHashJoin" not in plan_text) == is_salted


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "job",
    ["dim_customer", "fact_order_items", "product_movers", "stream_category_revenue"],
)
def test_jobs_match_sql_definitions_with_salted_joins(spark, messy, job):
    assert_matches_sql(JOBS[job](spark, messy), messy, load_sql_definitions()[job])


def test_small_batch_prefilters_large_table_with_broadcast_semi_join(
    spark, configure, plan
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    new_rows_df = filter_new_rows(
        spark.range(100_000), spark.range(99_999, 100_001), ["id"]
    )
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n.*Range \(0, 100000", plan(new_rows_df)
    )
    assert [row.id for row in new_rows_df.collect()] == [100_000]


def test_hot_order_avoids_review_by_seller_join_fanout(spark):
    # Each of 3,000 reviews covers order 0 and one other order, and order 0 has 1,000 sellers.
    reviews_df = spark.range(6_000).selectExpr(
        "id % 3000 AS review_id",
        "if(id < 3000, 0, id) AS order_id",
        "5 AS review_score",
    )
    seller_orders_df = spark.range(1_000).selectExpr(
        "id AS seller_id", "0L AS order_id"
    )
    assert (
        join_review_bundles(seller_orders_df, review_bundles(reviews_df)).count()
        == 2_000
    )


def test_join_size_stays_linear_when_hot_orders_share_review_ids(spark):
    reviews_df = spark.range(6_000).selectExpr(
        "id % 3000 AS review_id", "id div 3000 AS order_id", "5 AS review_score"
    )
    seller_orders_df = spark.range(2_000).selectExpr(
        "id % 1500 AS seller_id", "id div 1000 AS order_id"
    )
    joined_df = join_review_bundles(seller_orders_df, review_bundles(reviews_df))
    assert joined_df.count() == 4_000
    totals = rows(
        aggregate_review_totals(joined_df, ["seller_id"]), "review_rows", "review_count"
    )
    assert totals == [(3_000, 3_000)] * 1_000 + [(6_000, 3_000)] * 500


def test_hot_customer_and_order_keys_are_distributed_across_partitions(
    spark, sample, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})
    raw = read_raw(spark, sample)
    first_order = open_warehouse(spark, sample).tables["fact_orders"].first()

    def build_skewed_warehouse(table: str, key: str) -> model.Warehouse:
        skewed_key = F.when(F.xxhash64("*") % 3 == 0, first_order[key]).otherwise(
            F.col(key)
        )
        skewed_df = raw[table].withColumn(key, skewed_key).repartition(16)
        return model.LiveWarehouse(
            spark, build_staging_tables(override_tables(raw, **{table: skewed_df}))
        )

    customer_skewed = build_skewed_warehouse("raw_orders", "customer_id")
    order_skewed = build_skewed_warehouse("raw_order_items", "order_id")
    for df in (
        customer_skewed.orders(),
        customer_skewed.tables["fact_orders"],
        order_skewed.lines(None, "seller_id"),
    ):
        assert get_max_partition_rows(df) < df.count() / 5


def test_single_month_report_materialises_only_that_partition(
    spark, messy_warehouse, output, plan, monkeypatch
):
    materialised_dfs = []
    original_materialise = model.materialise

    def materialise_spy(df: DataFrame, folder: str) -> DataFrame:
        materialised_dfs.append(df)
        return original_materialise(df, folder)

    monkeypatch.setattr(model, "materialise", materialise_spy)
    june = Selection(days("2017-06-01", "2017-06-30"))
    write_report(open_warehouse(spark, messy_warehouse), TableArea(spark, output), june)
    fact_scans = find_table_scans("".join(map(plan, materialised_dfs)), "fact_order")
    june_filter_pattern = re.compile(
        r"PartitionFilters: [^]]*>= 2017-06[^]]*<= 2017-06"
    )
    assert fact_scans and all(map(june_filter_pattern.search, fact_scans))
