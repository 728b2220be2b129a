"""Test the active graph and its window counts against hand-computed results for eight events."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from marketweave.functions.times import SlidingWindows
from marketweave.operators import graph, history, windows
from marketweave.operators.activity import active_events, compute_summary_counters
from tests.awkward import make_edge_case_events
from tests.builders import Event, time_after_noon, create_events_df, create_df
from tests.compare import assert_rows, collect_rows

EVENTS = [
    Event(
        time_after_noon(0), "usr_1", "Paris", "prod_1", "Mode", "sel_1", "AIME", 10.0
    ),
    Event(time_after_noon(4), "usr_1", "Lyon", "prod_1", "Mode", "sel_1", "AIME", 10.0),
    Event(
        time_after_noon(5), "usr_2", "Paris", "prod_2", "Maison", "sel_1", "ACHAT", 20.0
    ),
    Event(
        time_after_noon(6), "usr_2", "Paris", "prod_1", "Mode", "sel_1", "VOUT", 10.0
    ),
    Event(time_after_noon(1), "usr_3", "Nice", "prod_3", "Mode", "sel_2", "VOUT", 5.0),
    Event(
        time_after_noon(1, -1), "usr_4", "Nice", "prod_3", "Mode", "sel_2", "ACHAT", 5.0
    ),
    Event(None, "usr_5", "Nice", "prod_3", "Mode", "sel_2", "ACHAT", 5.0),
    Event(
        time_after_noon(3), "usr_1", "Paris", "prod_1", "Mode", "sel_1", "AIME", 10.0
    ),
]
ACTIVE_VERTICES = [
    ("prod_1", "Product", "Mode", 4, 0, 4),
    ("prod_2", "Product", "Maison", 2, 0, 2),
    ("prod_3", "Product", "Mode", 2, 0, 2),
    ("sel_1", "Seller", "Vendeur", 0, 2, 2),
    ("usr_1", "User", "Acheteur (Lyon)", 0, 2, 2),
    ("usr_1", "User", "Acheteur (Paris)", 0, 2, 2),
    ("usr_2", "User", "Acheteur (Paris)", 0, 2, 2),
    ("sel_2", "Seller", "Vendeur", 0, 1, 1),
    ("usr_3", "User", "Acheteur (Nice)", 0, 1, 1),
]


@pytest.fixture(scope="module")
def events(spark):
    return create_events_df(spark, EVENTS)


@pytest.fixture(scope="module")
def active(events):
    return active_events(events)


def test_active_window_start_is_inclusive_at_microsecond_precision(active):
    expected = [EVENTS[index] for index in (1, 2, 3, 4, 7)]
    assert_rows(active, expected)
    assert_rows(active_events(active), expected)


def test_users_are_counted_once_per_city(active):
    assert_rows(compute_summary_counters(active), [(time_after_noon(6), 5, 4, 2, 3, 3)])


def test_deduplicates_offer_edges_but_not_action_edges(active):
    assert_rows(
        graph.edges(active).filter("dst = 'prod_1'"),
        [
            ("usr_1", "prod_1", "AIME", 10.0),
            ("usr_1", "prod_1", "AIME", 10.0),
            ("usr_2", "prod_1", "VOUT", 10.0),
            ("sel_1", "prod_1", "PROPOSE", 10.0),
        ],
    )


def test_vertex_reports_full_degree_for_each_label(active):
    assert_rows(graph.vertex_degrees(active), ACTIVE_VERTICES)


def test_degrees_from_events_match_vertex_edge_join(spark):
    events = create_events_df(spark, make_edge_case_events())
    joined_df = graph.with_degrees(graph.vertices(events), graph.edges(events))
    assert_rows(joined_df, collect_rows(graph.vertex_degrees(events)))


def test_centrality_ties_are_broken_by_id_and_label(active):
    ranked_df = graph.top_vertices_by_degree(graph.vertex_degrees(active))
    expected = [
        (rank, row[0], row[2]) for rank, row in enumerate(ACTIVE_VERTICES[:5], start=1)
    ]
    assert_rows(ranked_df.select("rank", "id", "label"), expected)


def test_each_timestamped_event_is_in_five_windows(events):
    counts_df = windows.sliding_counts(events)
    assert_rows(counts_df.agg(count("*"), F.sum("cnt")), [(29, 35)])
    assert_rows(
        windows.latest_window_counts(counts_df),
        [
            (1, time_after_noon(6), time_after_noon(11), "VOUT", 1),
            (2, time_after_noon(5), time_after_noon(10), "ACHAT", 1),
            (3, time_after_noon(5), time_after_noon(10), "VOUT", 1),
            (4, time_after_noon(4), time_after_noon(9), "ACHAT", 1),
            (5, time_after_noon(4), time_after_noon(9), "AIME", 1),
        ],
    )


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (80, 1)])
def test_window_counters_with_custom_size_and_slide(spark, size, slide):
    spec = SlidingWindows(timedelta(minutes=size), timedelta(minutes=slide))
    users_by_window = defaultdict(list)
    for event in make_edge_case_events():
        for offset in range(spec.panes if event.event_time else 0):
            start = (
                time_after_noon()
                + ((event.event_time - time_after_noon()) // spec.slide - offset)
                * spec.slide
            )
            users_by_window[start, start + spec.size].append(
                (event.user_id, event.user_city)
            )
    actual = collect_rows(
        windows.window_counters(create_events_df(spark, make_edge_case_events()), spec)
    )
    expected = [
        (*window, len(users), len(set(users)))
        for window, users in users_by_window.items()
    ]
    assert_rows([row[:4] for row in actual], expected)


def test_edge_lifetimes_reconstruct_point_in_time_graph(events, active):
    latest_time = lit(f"{time_after_noon(6).isoformat()}Z").cast("timestamp")
    snapshot_df = history.edges_at(history.edge_lifetimes(events), latest_time)
    assert_rows(snapshot_df, {row[:3] for row in collect_rows(graph.edges(active))})


def test_diff_tables_handles_null_keys_and_values(spark):
    old_df, new_df = (
        create_df(spark, rows, "id string, degree bigint")
        for rows in (
            [("gone", None), ("same", None), (None, 1), ("grew", 1)],
            [("new", None), ("same", None), (None, None), ("grew", 2)],
        )
    )
    assert_rows(
        history.diff_tables(old_df, new_df, ["id"]),
        [
            ("gone", "removed", None, None),
            ("new", "added", None, None),
            (None, "changed", 1, None),
            ("grew", "changed", 1, 2),
        ],
    )
