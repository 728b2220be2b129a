"""Test that jobs limit repeated scans of input and stored state, and handle edge-case rows."""

from collections.abc import Callable
from datetime import timedelta
from math import inf, nan
from random import Random
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from marketweave.jobs import market, streams
from marketweave.jobs.sql import load_job_queries
from marketweave.operators.price_alerts import find_next_price_drops
from marketweave.plans.explain import plan_stages
from marketweave.storage.table import Table
from marketweave.streaming.behaviour import UserSessions
from tests.builders import Event, time_after_noon, create_events_df, write_tables
from tests.compare import assert_matches_sql, assert_rows


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of input records read by its Spark stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def generate_edge_case_events(count: int) -> list[Event]:
    """Generate unordered events with nulls, empty IDs, ties and invalid prices, duplicating a quarter of them."""
    choice = Random(5).choice
    events = [
        Event(
            choice([None, *(time_after_noon(n / 3) for n in range(270))]),
            user_id=choice([None, "", *(f"usr_{n}" for n in range(20))]),
            product_id=choice([None, "", "prod_1", "prod_2"]),
            action_type=choice([None, "AIME", "AIME", "VOUT", "ACHAT"]),
            price=choice([None, nan, inf, 0.0, -1.0, *[8.0, 9.0, 9.0, 10.0] * 4]),
            batch_no=choice(range(3)),
        )
        for _ in range(count)
    ]
    return [*events, *events[::4], Event(None)]


def test_price_alerts_scan_stored_quotes_once(spark, tmp_path, as_if_large):
    likes = [
        Event(time_after_noon(n), price=9.0 if n == 1 else 10.0) for n in range(1_000)
    ]
    tables = write_tables(
        tmp_path, interactions=[*likes, Event(time_after_noon(2), action_type="ACHAT")]
    )

    def run_and_check_alerts() -> None:
        alerts_df = market.price_drop_alerts(spark, tables)
        assert_rows(
            alerts_df,
            [("usr_1", "prod_1", time_after_noon(0), 10.0, time_after_noon(1), 9.0)],
        )

    # Expect three scans of the events (watches, quotes, purchases) and one of the stored quotes.
    assert len(likes) <= count_rows_read(spark, run_and_check_alerts) < 4.1 * len(likes)


@pytest.mark.parametrize("minutes", [1, 4, 25])
def test_finds_next_price_drop_for_equal_prices_in_same_bucket(
    spark, as_if_large, minutes
):
    prices = Random(7).choices([1.0, 2.0, 3.0, 4.0], weights=[1, 4, 12, 4], k=300)
    events_df = create_events_df(
        spark,
        [Event(time_after_noon(n), price=price) for n, price in enumerate(prices)],
    )
    drop_indices = [
        [m for m in range(n, 300) if prices[m] < prices[n]] for n in range(300)
    ]
    expected = [
        (time_after_noon(n), prices[n], time_after_noon(drops[0]), prices[drops[0]])
        for n, drops in enumerate(drop_indices)
        if drops
    ]
    assert_rows(
        find_next_price_drops(events_df, timedelta(minutes=minutes)).drop("product_id"),
        expected,
    )


def test_price_alerts_handle_null_duplicate_and_invalid_rows(
    spark, tmp_path, as_if_large
):
    tables = write_tables(tmp_path, interactions=generate_edge_case_events(600))
    alerts_df = market.price_drop_alerts(spark, tables)
    assert_matches_sql(alerts_df, tables, load_job_queries()["price_drop_alerts"])


def test_user_sessions_scan_stored_products_once_per_batch(spark, output, as_if_large):
    def make_browsing_events(minute: int, num_products: int) -> list[Event]:
        pairs = [
            (user, product) for user in range(50) for product in range(num_products)
        ]
        return [
            Event(time_after_noon(minute), f"usr_{u}", product_id=f"prod_{p}")
            for u, p in pairs
        ]

    job = UserSessions(spark, output)
    stored_events = make_browsing_events(0, 40)
    new_events = make_browsing_events(5, 30)
    job.process(create_events_df(spark, stored_events), 0)
    rows_read = count_rows_read(
        spark, lambda: job.process(create_events_df(spark, new_events), 1)
    )
    assert (
        len(stored_events + new_events)
        <= rows_read
        < 1.2 * len(stored_events + new_events)
    )
    assert_rows(
        job.result(),
        [
            (f"usr_{n}", time_after_noon(0), time_after_noon(5), 70, 40, 0)
            for n in range(50)
        ],
    )


def test_skewed_key_from_previous_run_is_still_salted(
    spark, output, as_if_large, monkeypatch
):
    skewed_events = [Event(user_id="usr_0", product_id=f"prod_{n}") for n in range(300)]
    UserSessions(spark, output).process(create_events_df(spark, skewed_events), 0)
    salted_flags, original_upsert = [], Table.upsert

    def upsert_spy(table, rows, *args, **kwargs):
        salted_flags.append("_salt" in plan_stages(rows)["physical"])
        original_upsert(table, rows, *args, **kwargs)

    monkeypatch.setattr(Table, "upsert", upsert_spy)
    job = UserSessions(spark, output)
    job.process(
        create_events_df(
            spark, [Event(time_after_noon(5), f"usr_{n}") for n in range(100)]
        ),
        1,
    )
    assert salted_flags == [True]
    assert_rows(
        job.result().filter("cnt > 1"),
        [("usr_0", time_after_noon(0), time_after_noon(5), 301, 300, 0)],
    )


def test_user_sessions_handle_null_duplicate_and_invalid_rows(
    spark, tmp_path, as_if_large
):
    null_user_events = [Event(user_id=None, batch_no=batch_no) for batch_no in (-2, -1)]
    null_product_event = Event(time_after_noon(500), product_id=None, batch_no=3)
    events = [*null_user_events, *generate_edge_case_events(600), null_product_event]
    tables = write_tables(tmp_path, interactions=events)
    sessions_df = streams.stream_user_visits(spark, tables)
    assert_matches_sql(sessions_df, tables, load_job_queries()["stream_user_visits"])
