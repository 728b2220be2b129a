"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from marketweave.jobs import market, streams
from marketweave.operators import sketches
from marketweave.streaming.estimates import HotVertices
from tests.builders import Event, create_events_df, read_events
from tests.compare import assert_rows, collect_rows
from tests.failures import run_with_failures

ID_COLUMNS = {"User": "user_id", "Seller": "seller_id", "Product": "product_id"}


@pytest.fixture(params=["awkward", "medium_sample"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(
    estimates: dict,
    exact: dict,
    p95_tolerance: tuple[float, int],
    max_tolerance: tuple[float, int],
):
    """Assert that 95% of estimates are within ``p95_tolerance`` and all within ``max_tolerance``.

    Each tolerance is a (relative, absolute) pair; the looser bound applies.
    """

    def within_tolerance(rel_tol: float, abs_tol: int) -> list[bool]:
        return [
            abs(estimates[key] - count) <= max(rel_tol * count, abs_tol)
            for key, count in exact.items()
        ]

    assert estimates.keys() == exact.keys()
    assert sum(within_tolerance(*p95_tolerance)) >= 0.95 * len(exact)
    assert all(within_tolerance(*max_tolerance))
    assert all((estimates[key] == 0) == (count == 0) for key, count in exact.items())


def test_window_estimates_with_injected_failures(spark, tables, output):
    windows = defaultdict(list)
    for event in read_events(tables):
        for offset in range(5 if event.event_time else 0):
            minute = event.event_time.replace(second=0, microsecond=0)
            windows[minute - timedelta(minutes=offset)].append(event)
    result = run_with_failures(
        streams.approx_stream_kpis, spark, tables, output
    ).toArrow()

    event_counts = [(start, len(events)) for start, events in windows.items()]
    assert_rows(collect_rows(result, "window_start", "cnt"), event_counts)
    for name, column in sketches.SKETCHED_IDS.items():
        exact = {
            start: len({getattr(event, column) for event in events} - {None})
            for start, events in windows.items()
        }
        assert_close(
            dict(collect_rows(result, "window_start", name)), exact, (0.05, 2), (0.2, 5)
        )


def assert_hot_vertices(
    actual: list[tuple], events: list[Event], resolution: int
) -> None:
    exact = Counter(
        (vertex_type, getattr(event, column))
        for event in events
        for vertex_type, column in ID_COLUMNS.items()
    )
    max_error = len(events) / resolution
    estimates = {(vertex_type, id_): cnt for vertex_type, id_, cnt in actual}
    heavy_hitters = {
        key
        for key, count in exact.items()
        if count >= 2 * max_error and key[1] is not None
    }
    assert (
        heavy_hitters
        and heavy_hitters <= estimates.keys()
        and len(estimates) == len(actual)
    )
    for key, estimate in estimates.items():
        assert (
            key[1] is not None
            and exact[key] >= max_error
            and abs(estimate - exact[key]) <= max_error
        )


def test_hot_vertices_with_injected_failures(spark, tables, output):
    result = run_with_failures(
        streams.approx_stream_hot_vertices, spark, tables, output
    )
    assert_hot_vertices(collect_rows(result), read_events(tables), 1_000)


def test_hot_vertices_state_stays_bounded_as_cardinality_grows(spark, output):
    job = HotVertices(spark, output, resolution=10)
    all_events = []
    for batch_id in range(5):
        users = [f"usr_{batch_id}_{n % 25}" for n in range(60)] + ["usr_steady"] * 16
        events = [Event(user_id=user) for user in users]
        job.process(create_events_df(spark, events), batch_id)
        all_events += events
        assert job.counters.read().filter("type = 'User'").count() < 10
    assert_hot_vertices(collect_rows(job.result()), all_events, 10)


def test_seller_reach(spark, tables):
    daily_users = defaultdict(set)
    for event in read_events(tables):
        if None not in (event.seller_id, event.user_id, event.event_time):
            daily_users[event.seller_id, event.event_time.date()].add(event.user_id)
    cumulative_users = defaultdict(set)
    cumulative_reach = {}
    for seller, day in sorted(daily_users):
        cumulative_users[seller] |= daily_users[seller, day]
        cumulative_reach[seller, day] = len(cumulative_users[seller])

    actual = collect_rows(market.approx_seller_reach(spark, tables))
    daily_reach = {key: len(users) for key, users in daily_users.items()}
    assert_close({row[:2]: row[2] for row in actual}, daily_reach, (0.05, 1), (0.2, 5))
    assert_close(
        {row[:2]: row[3] for row in actual}, cumulative_reach, (0.05, 1), (0.2, 5)
    )


def test_daily_sketches_are_compact_mergeable_and_ignore_duplicates(spark):
    events = spark.range(120_000).selectExpr(
        "'sel_1' AS seller_id",
        "'usr_' || (id % 40000 + id DIV 40000 * 20000) AS user_id",
        "timestamp_seconds(id DIV 40000 * 86400) AS event_time",
    )
    daily_sketches = sketches.daily_audience_sketches(events)
    assert all(
        len(sketch) < 70_000 for (sketch,) in collect_rows(daily_sketches, "audience")
    )
    ((_, reach),) = collect_rows(
        sketches.reach_between(daily_sketches, date(1970, 1, 2), date(1970, 1, 3))
    )
    assert reach == pytest.approx(60_000, rel=0.05)

    with_duplicates = sketches.daily_audience_sketches(
        events.union(events).repartition(3)
    )
    assert_rows(
        sketches.reach_by_date(with_duplicates),
        collect_rows(sketches.reach_by_date(daily_sketches)),
    )


def test_two_hop_reach(spark, tables):
    products_by_user = defaultdict(set)
    users_by_product = defaultdict(set)
    for event in read_events(tables):
        if None not in (event.user_id, event.product_id):
            products_by_user[event.user_id].add(event.product_id)
            users_by_product[event.product_id].add(event.user_id)
    exact = {
        user: len(set().union(*map(users_by_product.get, products)))
        for user, products in products_by_user.items()
    }

    result = market.approx_two_hop_reach(spark, tables).toArrow()
    product_counts = [
        (user, len(products)) for user, products in products_by_user.items()
    ]
    assert_rows(collect_rows(result, "user_id", "products"), product_counts)
    assert_close(
        dict(collect_rows(result, "user_id", "reach")), exact, (0.1, 2), (0.3, 5)
    )


def test_price_quantiles(spark, tables):
    groups = defaultdict(list)
    for event in read_events(tables):
        if 0 < (event.price or 0) < float("inf"):
            groups[event.product_cat, event.action_type].append(event.price)

    actual = collect_rows(market.approx_price_quantiles(spark, tables))
    assert_rows(
        [row[:3] for row in actual],
        [(*key, len(prices)) for key, prices in groups.items()],
    )
    for category, action, count, *estimates in actual:
        prices, tolerance = sorted(groups[category, action]), 0.002 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(sketches.QUANTILES.values(), estimates):
            min_rank = bisect_left(prices, estimate) + 1
            max_rank = bisect_right(prices, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
