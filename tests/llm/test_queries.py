"""Tests for corpus jobs against reference SQL and on edge-case and empty tables."""

import pytest

from tallyhouse.concurrency import JobPool
from tallyhouse.jobs import discover_jobs
from tallyhouse.llm import queries, statements
from tests.llm.corpus import assert_matches_sql_projection, get_physical_plan

JOBS = discover_jobs(queries)
STATEMENTS = {
    "document_quality": statements.TEXT_COUNTS_SQL,
    "archived_pages": statements.ARCHIVED_PAGES_SQL,
    "url_verdicts": statements.URL_RULE_MATCHES_SQL,
    "close_copy_groups": statements.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("data", ["sample", "odd_corpus"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql_projection(
        JOBS[name](spark, data_dir), data_dir, STATEMENTS[name]
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows_and_preserves_schema(
    spark, odd_corpus, empty_corpus, name
):
    with JobPool(spark) as pool:
        nonempty_future, empty_future = (
            pool.submit(JOBS[name], spark, data_dir)
            for data_dir in (odd_corpus, empty_corpus)
        )
    assert empty_future.result().dtypes == nonempty_future.result().dtypes
    assert empty_future.result().collect() == [] != nonempty_future.result().collect()


def test_shard_sequences_are_not_broadcast(spark, odd_corpus):
    assert "Broadcast" not in get_physical_plan(
        queries.training_shards(spark, odd_corpus)
    )
