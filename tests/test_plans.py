"""Test that query plans include the optimizations needed for large inputs."""

import re

import pytest
from pyspark.sql.functions import lit

from marketweave.jobs import activity, dashboards, graph, people
from marketweave.jobs.directory import discover_jobs
from marketweave.operators.people import filter_older_than
from marketweave.plans.explain import STAGES, plan_stages
from marketweave.sources.tables import read_table


def get_physical_plan(df) -> str:
    return plan_stages(df)["physical"]


def test_constants_are_folded_before_predicate_pushdown(spark, awkward):
    report_df = filter_older_than(
        read_table(spark, awkward, "people"), lit(20) + 10
    ).filter(lit(True))
    plans = plan_stages(report_df)
    assert "(20 + 10)" in plans["analyzed"] and "true" in plans["analyzed"]
    assert "20 + 10" not in plans["optimized"] and "true" not in plans["optimized"]
    assert "GreaterThan(age,30)" in plans["physical"]


def test_reports_prune_unused_columns(spark, awkward):
    assert "struct<name:string,age:bigint>" in get_physical_plan(
        people.names_over_thirty(spark, awkward)
    )
    assert "struct<city:string>" in get_physical_plan(
        people.people_per_city(spark, awkward)
    )


def test_explain_reports_triggers_no_spark_jobs(spark, awkward, capsys):
    spark.sparkContext.setJobGroup("explaining", "")
    plans_df = people.explain_reports(spark, awkward)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("explaining") == []
    assert capsys.readouterr().out.count("physical plan") == 3
    assert [row["stage"] for row in plans_df.collect()] == list(STAGES) * 3


def test_active_window_filter_is_pushed_down(spark, awkward):
    assert "GreaterThanOrEqual(event_time" in get_physical_plan(
        activity.kpi_stats(spark, awkward)
    )


def test_top_centrality_uses_single_scan_without_join_or_global_sort(spark, awkward):
    plan = get_physical_plan(graph.top_centrality(spark, awkward))
    assert plan.count("FileScan") == 1 and "TakeOrderedAndProject" in plan
    assert "Join" not in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["action_funnel", "node_sizes", "seller_scorecard", "window_kpis"]
)
def test_events_are_scanned_once(spark, awkward, name):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(discover_jobs()[name](spark, awkward)),
    )
    assert sum("event_time" in columns for columns in scans) == 1
    assert len(scans) == 1 + (name == "action_funnel")


@pytest.mark.parametrize(
    "job", [activity.window_top_centrality, dashboards.load_latest_state]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, awkward, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, awkward))
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("dashboard_ranking", 0),
        ("latest_edges", 1),
        ("sliding_window_counts", 2),
        ("edge_lifetimes", 2),
        ("latest_vertices", 2),
        ("top_centrality", 3),
        ("product_price_history", 3),
    ],
)
def test_plans_limit_shuffles_and_avoid_python_udfs_and_cross_joins(
    spark, awkward, name, shuffles
):
    plan = get_physical_plan(discover_jobs()[name](spark, awkward))
    assert plan.count("Exchange") <= shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
