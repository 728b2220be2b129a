"""Test late data handling, state management, recovery and shutdown in streaming jobs."""

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from marketweave.jobs.support import replay_rows
from marketweave.sources.feed import stream_lines
from marketweave.sources.replay import RowReplay
from marketweave.sources.tables import TABLE_SCHEMAS
from marketweave.streaming.behaviour import IntentOutcomes, UserSessions
from marketweave.streaming.connectivity import ComponentGrowth
from marketweave.streaming.displays import NodeSync
from marketweave.streaming.estimates import EstimatedCounters
from marketweave.streaming.graphs import RollingGraph
from marketweave.streaming.intake import DeduplicatedEvents
from marketweave.streaming.live import LiveJobs
from marketweave.streaming.trade import TrendingProducts
from marketweave.streaming.window_counts import (
    AllWindowCounts,
    ClosedWindowCounts,
    OpenWindowCounts,
)
from tests.builders import Event, time_after_noon, create_events_df, create_df
from tests.compare import assert_rows, collect_rows

# The third event arrives almost an hour late.
EVENTS_WITH_LATE_ARRIVAL = [
    Event(time_after_noon(minute), batch_no=n)
    for n, minute in enumerate([0.5, 60, 0.75, 120])
]


def collect_counts_by_window_start(df) -> dict:
    return dict(collect_rows(df, "window_start", "cnt"))


def test_view_updates_after_each_batch_and_includes_late_events(spark, output):
    replay = RowReplay(
        create_events_df(spark, EVENTS_WITH_LATE_ARRIVAL), f"{output}/replay"
    )
    query = AllWindowCounts(spark, output, view="so_far").start(replay.stream)
    batch_results = []
    try:
        for arrival in replay.arrivals():
            replay.play([arrival], query)
            counts = collect_counts_by_window_start(spark.table("so_far"))
            batch_results.append((counts[time_after_noon()], len(counts)))
    finally:
        query.stop()
    assert batch_results == [(1, 5), (1, 10), (2, 10), (2, 15)]


@pytest.mark.parametrize(
    ("kind", "windows"), [(ClosedWindowCounts, 10), (OpenWindowCounts, 15)]
)
def test_closed_windows_drop_late_events_and_are_evicted_from_state(
    spark, output, kind, windows
):
    events = [*EVENTS_WITH_LATE_ARRIVAL, Event(time_after_noon(120), batch_no=4)]
    replay = RowReplay(create_events_df(spark, events), f"{output}/replay")
    job = kind(spark, output)
    query = job.start(replay.stream)
    try:
        replay.play(replay.arrivals(), query)
        assert job.running_state().count() == 5
    finally:
        query.stop()
    counts = collect_counts_by_window_start(job.result())
    assert counts[time_after_noon()] == 1 and len(counts) == windows


@pytest.mark.parametrize("kind", [ClosedWindowCounts, OpenWindowCounts])
def test_watermark_survives_restart_and_does_not_filter_first_batch(
    spark, output, kind
):
    pre_epoch_time = datetime(1969, 7, 21)
    events_df = create_events_df(
        spark, [Event(pre_epoch_time), *EVENTS_WITH_LATE_ARRIVAL]
    )
    replay_rows(kind(spark, output), events_df.filter("batch_no = 0"))
    counts = collect_counts_by_window_start(
        replay_rows(kind(spark, output), events_df, batches=1)
    )
    assert (
        counts[time_after_noon()]
        == counts[pre_epoch_time]
        == counts[time_after_noon(60)]
        == 1
    )


@pytest.mark.parametrize(
    "change",
    [Event(time_after_noon(1), batch_no=1), Event(time_after_noon(1), batch_no=-1)],
)
def test_replay_rejects_modified_history(spark, output, change):
    RowReplay(create_events_df(spark, EVENTS_WITH_LATE_ARRIVAL), output)
    with pytest.raises(ValueError, match=f"delivery {change.batch_no} "):
        RowReplay(create_events_df(spark, [*EVENTS_WITH_LATE_ARRIVAL, change]), output)


def test_unbounded_count_state_uses_rocksdb_with_configured_partitions(spark, output):
    replay_rows(
        AllWindowCounts(spark, output, state_partitions=3),
        create_events_df(spark, [Event()]),
    )
    assert len(list(Path(output).glob("checkpoint/state/0/*/1*.changelog"))) == 3


def process_batches(spark, job, *batches: list[Event]) -> None:
    for batch_id, events in enumerate(batches):
        batch_events = [event._replace(batch_no=batch_id) for event in events]
        job.process(create_events_df(spark, batch_events), batch_id)


def test_deduplication_state_evicts_events_older_than_watermark(spark, output):
    job = DeduplicatedEvents(spark, output)
    first_batch = [Event(time_after_noon(10, -1)), Event(time_after_noon(10))]
    process_batches(
        spark,
        job,
        first_batch,
        [Event(time_after_noon(20))],
        [*first_batch, Event(time_after_noon(10), price=None)],
    )
    assert_rows(
        job.remembered.read().select("event_time"),
        [(time_after_noon(10),), (time_after_noon(10),), (time_after_noon(20),)],
    )
    assert_rows(job.result().select("first_batch_no"), [(0,), (0,), (1,), (2,)])


def test_rolling_graph_retains_only_active_events(spark, output):
    job = RollingGraph(spark, output)
    process_batches(
        spark,
        job,
        [Event(time_after_noon(1, -1)), Event(time_after_noon(1))],
        [Event(time_after_noon(6))],
        [Event(time_after_noon(0))],
    )
    assert_rows(
        job.carried.read().select("event_time"),
        [(time_after_noon(1),), (time_after_noon(6),)],
    )
    assert_rows(job.snapshots.current().stats, [(2, time_after_noon(6), 2, 1, 1, 1)])


def test_late_event_merges_two_sessions(spark, output):
    job = UserSessions(spark, output)
    late_event = Event(time_after_noon(5), product_id="prod_2", action_type="ACHAT")
    process_batches(
        spark,
        job,
        [
            Event(time_after_noon(0)),
            Event(time_after_noon(10)),
            Event(time_after_noon(15, 1)),
        ],
        [Event(time_after_noon(600))],
        [late_event],
    )
    assert_rows(
        job.result().drop("user_id"),
        [
            (time_after_noon(0), time_after_noon(10), 3, 2, 1),
            (time_after_noon(15, 1), time_after_noon(15, 1), 1, 1, 0),
            (time_after_noon(600), time_after_noon(600), 1, 1, 0),
        ],
    )


def test_intent_transitions_from_open_to_abandoned_to_bought_on_late_purchase(
    spark, output
):
    job, outcomes = IntentOutcomes(spark, output), []
    events = [
        Event(time_after_noon(0), action_type="VOUT"),
        Event(time_after_noon(60)),
        Event(time_after_noon(60, 1), user_id=None),
    ]
    for batch_id, event in enumerate(
        [*events, Event(time_after_noon(60), action_type="ACHAT")]
    ):
        job.process(create_events_df(spark, [event]), batch_id)
        outcomes += collect_rows(job.result(), "outcome")
    assert outcomes == [("open",), ("open",), ("abandoned",), ("bought",)]


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite ``files`` with null bytes so that any scan of them fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@pytest.mark.parametrize(
    "kind", [UserSessions, IntentOutcomes, TrendingProducts, EstimatedCounters]
)
def test_late_event_does_not_scan_intervening_daily_partitions(spark, tmp_path, kind):
    # Each intent occurs two minutes before midnight; the late purchase occurs just after the first midnight.
    history = [
        Event(time_after_noon(718 + 1_440 * day), action_type="VOUT")
        for day in range(8)
    ]
    new_events = [
        Event(time_after_noon(721), action_type="ACHAT"),
        Event(time_after_noon(719 + 1_440 * 8), user_id="usr_2"),
    ]
    job = kind(spark, str(tmp_path / "job"))
    single_batch_job = kind(spark, str(tmp_path / "at_once"))
    process_batches(spark, single_batch_job, history + new_events)
    process_batches(spark, job, history)

    first_epoch_day = (time_after_noon() - datetime(1970, 1, 1)).days
    intervening_day_globs = (
        f"job/**/layer_part={first_epoch_day + day}/*.parquet" for day in range(2, 7)
    )
    with unreadable(
        path for pattern in intervening_day_globs for path in tmp_path.glob(pattern)
    ):
        job.process(create_events_df(spark, new_events), 1)
    assert_rows(job.result(), collect_rows(single_batch_job.result()))


def test_long_session_extends_across_day_boundaries(spark, output):
    job = UserSessions(spark, output)
    minutes = range(700, 2_400, 5)
    process_batches(
        spark,
        job,
        *(
            [Event(time_after_noon(m)) for m in batch_minutes]
            for batch_minutes in (minutes[:2], minutes[2:], [2_400])
        ),
    )
    assert_rows(
        job.result(),
        [
            (
                "usr_1",
                time_after_noon(700),
                time_after_noon(2_400),
                len(minutes) + 1,
                1,
                0,
            )
        ],
    )


def test_component_growth_reads_only_buckets_affected_by_batch(spark, tmp_path):
    events = [
        Event(user_id=f"u{n}", product_id=f"p{n}", seller_id=None) for n in range(30)
    ]
    job = ComponentGrowth(spark, str(tmp_path), buckets=16)
    process_batches(spark, job, events)
    hash_exprs = (
        "xxhash64('u0')",
        "xxhash64('p0')",
        "xxhash64('new')",
        "xxhash64('new', 'p0')",
    )
    hash_exprs += "xxhash64('p0', 'u0')", "xxhash64('p0', 'p0')"
    affected_partitions = (
        spark.range(1)
        .selectExpr(*[f"'layer_part=' || pmod({h}, 16)" for h in hash_exprs])
        .first()
    )
    with unreadable(
        f
        for f in tmp_path.glob("**/*.parquet")
        if f.parent.name not in tuple(affected_partitions)
    ):
        duplicate_event = events[0]._replace(batch_no=1)
        job.process(
            create_events_df(
                spark, [duplicate_event, duplicate_event._replace(user_id="new")]
            ),
            1,
        )
    assert_rows(job.result(), [(0, 60, 30, 30, 2), (1, 61, 31, 30, 3)])


def test_node_sync_ignores_duplicate_and_stale_polls(spark, output):
    older_poll = (1, 0, time_after_noon(0), '{"vertices": [{"id": "a"}, {"id": "b"}]}')
    newer_poll = (0, 0, time_after_noon(1), '{"vertices": [{"id": "b", "degree": 2}]}')
    job = NodeSync(spark, output)
    for batch_id, polls in enumerate(
        [[older_poll], [newer_poll], [newer_poll, older_poll], [older_poll]]
    ):
        job.process(create_df(spark, polls, TABLE_SCHEMAS["state_polls"]), batch_id)
    assert_rows(job.result(), [(0, "b", None, None, 2, 16)])


@pytest.fixture
def lines(spark, tmp_path):
    input_dir = Path(tmp_path, "inbox")
    input_dir.mkdir()
    (input_dir / "events_1.json").write_text(Event().line())
    return stream_lines(spark, str(input_dir))


def test_live_job_failure_stops_both_queries(spark, output, lines):
    jobs = LiveJobs(spark, output, show=Mock(side_effect=OSError("no console")))
    with pytest.raises(StreamingQueryException, match="no console"):
        jobs.run(lines)
    assert spark.streams.active == []


def test_live_jobs_report_batch_progress_and_stop_on_request(
    spark, output, lines, capsys
):
    stop_event = threading.Event()
    jobs = LiveJobs(spark, output, show=lambda _: stop_event.set())
    jobs.run(lines, stop_event)
    assert (
        "Batch 0: 1 active events; saved 3 vertices and 2 edges"
        in capsys.readouterr().out
    )
    assert spark.streams.active == []
    assert_rows(
        jobs.graph.snapshots.current().stats, [(0, time_after_noon(), 1, 1, 1, 1)]
    )


def test_keyboard_interrupt_stops_live_jobs_and_preserves_session_config(
    spark, output, lines
):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyboardInterrupt), LiveJobs(spark, output).running(lines):
        assert len(spark.streams.active) == 2
        raise KeyboardInterrupt
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf
