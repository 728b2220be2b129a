"""Tests that each job with a SQL definition returns the same rows as that query."""

import pytest

from marketweave.jobs.directory import discover_jobs
from marketweave.jobs.sql import load_job_queries
from tests.compare import query_duckdb, assert_matches_sql
from tests.failures import run_with_failures

JOBS = discover_jobs()
DEFINITIONS = load_job_queries()

STREAMING_JOBS = [
    name
    for name in DEFINITIONS
    if name.startswith(
        ("stream_", "feed_", "sync_", "ingest_feed", "run_counts_and_graph")
    )
]
BATCH_JOBS = [name for name in DEFINITIONS if name not in STREAMING_JOBS]

# Jobs whose plan depends on input size: broadcast vs. salted join, or single-task vs. distributed.
SIZE_DEPENDENT_JOBS = [
    "action_funnel",
    "backfill_window_counts",
    "batch_arrival_report",
    "buyer_seller_links",
    "check_against_catalog",
    "feed_graph_snapshots",
    "feed_window_counts",
    "lateness_tradeoff",
    "price_drop_alerts",
    "publish_graph_state",
    "snapshot_diff_edges",
    "square_counts",
    "upsert_listings",
    *(name for name in STREAMING_JOBS if name.startswith(("stream_", "sync_"))),
]


def test_every_sql_definition_has_a_job():
    assert DEFINITIONS.keys() <= JOBS.keys()


def test_every_sql_definition_returns_rows_on_edge_case_tables(awkward):
    assert [
        name for name, sql in DEFINITIONS.items() if not query_duckdb(awkward, sql)
    ] == []


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_sql_on_edge_case_tables(spark, awkward, name):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, DEFINITIONS[name])


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_matches_sql_with_injected_failures(spark, awkward, output, name):
    result = run_with_failures(JOBS[name], spark, awkward, output)
    assert_matches_sql(result, awkward, DEFINITIONS[name])


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_input_plan_matches_sql(spark, awkward, as_if_large, name):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, DEFINITIONS[name])


@pytest.mark.parametrize("name", [*BATCH_JOBS, "ingest_feed", "run_counts_and_graph"])
def test_job_matches_sql_on_sample_tables(spark, small_sample, name):
    assert_matches_sql(JOBS[name](spark, small_sample), small_sample, DEFINITIONS[name])


@pytest.mark.parametrize("name", [name for name in JOBS if name != "explain_reports"])
def test_job_handles_empty_tables(spark, empty, name):
    result = JOBS[name](spark, empty)
    if name in DEFINITIONS:
        assert_matches_sql(result, empty, DEFINITIONS[name])
    else:
        assert result.collect() == []
