"""Tests for jobs on small inputs, with expected rows derived by hand from each job's purpose."""

from datetime import date

import pytest

from marketweave.jobs.directory import discover_jobs
from tests.builders import Event, time_after_noon, write_tables
from tests.compare import assert_rows, collect_rows

DAY = 1_440
SINGLE_EVENT_WINDOWS = [
    (time_after_noon(start), time_after_noon(start + 5), 1) for start in range(-4, 1)
]


def make_user_events(user_id: str, *minutes: float, **fields) -> list[Event]:
    return [Event(time_after_noon(minute), user_id, **fields) for minute in minutes]


def make_isolated_user_events(user_id: str, *minutes: float) -> list[Event]:
    return make_user_events(user_id, *minutes, product_id=None, seller_id=None)


EXAMPLES = {
    "vertex_turnover": (
        make_isolated_user_events("steady", *range(0, 10 * DAY, DAY))
        + make_isolated_user_events("surging", *range(0, 9 * DAY, DAY), *[9 * DAY] * 9)
        + make_isolated_user_events("left", 8 * DAY)
        + make_isolated_user_events("came", 9 * DAY)
        + make_isolated_user_events("long gone", 7 * DAY),
        "id change old_degree new_degree",
        [
            ("surging", "changed", 1, 9),
            ("left", "removed", 1, None),
            ("came", "added", None, 1),
        ],
    ),
    "live_graph_size": (
        make_user_events("a", 0.5, 7.5),
        "moment edges offers",
        [
            (time_after_noon(m), 0, 0) if m in (6, 7) else (time_after_noon(m), 2, 1)
            for m in range(1, 13)
        ],
    ),
    "sliding_window_counts": (
        make_user_events("a", 0),
        "window_start window_end cnt",
        SINGLE_EVENT_WINDOWS,
    ),
    "stream_complete_windows": (
        make_user_events("a", 0),
        "window_start window_end cnt",
        SINGLE_EVENT_WINDOWS,
    ),
    "graph_vertices": (
        make_user_events("a", 0, 1),
        "id label",
        [("a", "Acheteur (Brest)"), ("sel_1", "Vendeur"), ("prod_1", "Mode")],
    ),
    "node_sizes": (
        make_user_events("a", 0, 1),
        "id degree size",
        [("a", 2, 16), ("sel_1", 1, 14), ("prod_1", 3, None)],
    ),
    "edge_captions": (
        make_user_events("a", 0, action_type="ACHAT")
        + make_user_events("a", 1, action_type="ACHAT", price=8.5),
        "src label",
        [("a", "achat (8.5 €)"), ("sel_1", "propose")],
    ),
    "lateness_tradeoff": (
        make_user_events("a", 60) + make_user_events("a", 55, 20, batch_no=1),
        "limit_minutes late",
        [(0, 2), (1, 2), (5, 1), (10, 1), (30, 1), (60, 0), (360, 0)],
    ),
    "fast_clocks": (
        make_user_events("fast", -1, 2) + make_user_events("right", 0),
        "user_id cnt ahead max_lead_us",
        [("fast", 2, 1, 120_000_000)],
    ),
    "conflicting_resends": (
        make_user_events("a", 0, 0, 1, 1) + make_user_events("a", 0, price=9.0),
        "event_time sendings versions fields",
        [(time_after_noon(0), 3, 2, "price")],
    ),
    "spelling_variants": (
        make_user_events("a", 0, 1) + make_user_events("a", 2, user_city=" BREST"),
        "field spelling usual",
        [("user_city", " BREST", "Brest")],
    ),
    "buyer_retention": (
        make_user_events("a", 0)
        + make_user_events("b", 0)
        + make_user_events("a", 2 * DAY, action_type="ACHAT"),
        "cohort_date day_no active_users buying_users retention",
        [(date(2024, 1, 1), 0, 2, 0, 1.0), (date(2024, 1, 1), 2, 1, 1, 0.5)],
    ),
    "price_drop_alerts": (
        make_user_events("waits", 0)
        + make_user_events("buys", 0)
        + make_user_events("buys", 1, action_type="ACHAT", price=12.0)
        + make_user_events("too late", 90, price=9.0),
        "user_id watch_price alert_time alert_price",
        [("waits", 10.0, time_after_noon(90), 9.0)],
    ),
    "square_counts": (
        [
            Event(user_id=u, product_id=p)
            for u, p in ("ax", "ay", "bx", "by", "cx", "cy", "xx")
        ],
        "type id squares",
        [("User", u, 2) for u in "abc"]
        + [("Product", p, 3) for p in "xy"]
        + [("User", "x", 0)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, tmp_path, name):
    events, columns, expected = EXAMPLES[name]
    result = discover_jobs()[name](spark, write_tables(tmp_path, interactions=events))
    assert_rows(collect_rows(result, *columns.split()), expected)
