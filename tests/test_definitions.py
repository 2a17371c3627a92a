"""Validate jobs against their SQL definitions, run independently by DuckDB on the same files."""

import re
from collections.abc import Iterator
from concurrent.futures import Future
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.analysis import queries as analysis
from tallyhouse.concurrency import JobPool
from tallyhouse.definitions import load_sql_definitions
from tallyhouse.jobs import JOBS, discover_jobs
from tallyhouse.measures import queries as measures
from tallyhouse.plans import publish
from tallyhouse.report import queries as report
from tallyhouse.studies import queries as studies
from tests.comparison import assert_matches_sql, connect

DEFINITIONS = load_sql_definitions()

# Estimates, fitted models and free-form outputs are tested separately against brute-force results.
WITHOUT_DEFINITION = {
    "approx_active_customers",
    "approx_order_value_quantiles",
    "data_quality_log",
    "late_effect_controlled",
    "measures_all_by_any_grouping",
    "repeat_purchase_drivers",
    "retention_test_groups",
    "retention_trial_dry_run",
    "review_failure_themes",
    "seller_adjusted_delivery_days",
    "seller_quality_clusters",
}

# Jobs that can read from a persisted warehouse, which excludes postcodes and later exports.
WAREHOUSE_JOBS = set(discover_jobs(analysis, measures, report, publish, studies))
WAREHOUSE_JOBS |= {"dq_customer_counts", "dq_review_weighting", "dq_shared_orders"}
WAREHOUSE_JOBS |= {"dq_coverage_monitor", "dq_month_completeness", "dq_warehouse_keys"}
WAREHOUSE_JOBS -= {
    *WITHOUT_DEFINITION,
    "delivery_by_distance",
    "retention_trial_readout",
}

CASES = [
    (dataset, job) for dataset in ("sample", "messy", "empty") for job in DEFINITIONS
]
CASES += [("messy_warehouse", job) for job in sorted(WAREHOUSE_JOBS)]


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def assert_job_matches_sql(job: str, data_dir: str, exports_dir: str) -> None:
        assert_matches_sql(JOBS[job](spark, data_dir), exports_dir, DEFINITIONS[job])

    futures = {}
    with JobPool(spark) as pool:
        for item in request.session.items:
            if item.function is test_job_returns_what_its_definition_says:
                dataset, job = item.callspec.params["data"], item.callspec.params["job"]
                dirs = map(
                    request.getfixturevalue,
                    (dataset, dataset.removesuffix("_warehouse")),
                )
                futures[dataset, job] = pool.submit(assert_job_matches_sql, job, *dirs)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "job"), CASES)
def test_job_returns_what_its_definition_says(comparisons, data, job):
    comparisons[data, job].result()


@pytest.mark.parametrize(
    "job",
    [
        "headline_figures",
        "monthly_revenue_trend",
        "category_mix",
        "revenue_by_customer_state",
    ],
)
def test_large_average_order_value_rounds_half_up(shop, job):
    shop.products(lamp="light")
    for price in ["9999999999.99", "1027887.50", *[1] * 16]:
        shop.order("2017-06-01", price)
    result_df = shop.run(JOBS[job])
    assert result_df.first().average_order_value == Decimal("555612661.31")
    assert_matches_sql(result_df, str(shop.folder), DEFINITIONS[job])


def test_every_job_has_sql_definition_or_is_exempt():
    assert set(JOBS) - set(DEFINITIONS) == WITHOUT_DEFINITION
    assert set(DEFINITIONS) <= set(JOBS)


def test_docs_list_all_jobs_and_output_columns(empty):
    _, *entries = (
        Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text().split("\n- ")
    )
    documented_columns = {
        entry.split("`")[1]: re.findall(r"`(\w+)`", entry.split("Returns ")[1])
        for entry in entries
    }
    assert list(documented_columns) == list(JOBS)
    connection = connect(empty)
    for job, statement in DEFINITIONS.items():
        assert documented_columns[job] == connection.sql(statement).columns
