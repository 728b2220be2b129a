"""Test that storage writes are atomic and idempotent."""

import json
from math import nan
from pathlib import Path
from random import Random
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from marketweave.jobs import dashboards, feed, upkeep
from marketweave.jobs.directory import discover_jobs
from marketweave.jobs.sql import load_job_queries
from marketweave.operators.documents import audit_states
from marketweave.sources.tables import read_interactions, read_table
from marketweave.storage import scratch
from marketweave.storage.boards import BoardSnapshots
from marketweave.storage.commits import CommitLog
from marketweave.storage.event_store import EventStore
from marketweave.storage.exports import current_version_path
from marketweave.storage.files import Folder
from marketweave.storage.ledgers import ProductCatalog
from marketweave.storage.snapshots import Snapshot, SnapshotStore
from marketweave.storage.state_document import (
    DOCUMENT_NAME,
    read_state_document,
    write_state_document,
)
from marketweave.storage.table import Table
from tests.builders import (
    Event,
    time_after_noon,
    create_events_df,
    create_df,
    write_tables,
)
from tests.compare import query_duckdb, assert_matches_sql, assert_rows, collect_rows
from tests.failures import Crash

KEY_VALUE_SCHEMA = "key string, value bigint"


def with_failing_column(df, column: str):
    """Replace ``column`` with an expression that raises an error when evaluated."""
    return df.withColumn(column, raise_error("lost").cast(df.schema[column].dataType))


def test_table_matches_dict_after_upserts_deletes_and_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr("marketweave.storage.table.MAX_LAYERS", 3)
    monkeypatch.setattr("marketweave.storage.table.GRACE_COMMITS", 1)
    rng = Random(0)
    table = Table(spark, output, ["key"])
    expected = dict.fromkeys([None, *map(str, range(12))], 0)
    table.replace(create_df(spark, expected.items(), KEY_VALUE_SCHEMA))
    for step in range(1, 10):
        deletes = [(key, expected.pop(key)) for key in rng.sample(list(expected), 2)]
        upserts = dict.fromkeys(rng.sample([None, deletes[0][0], *"abcd"], 3), step)
        table.upsert(
            create_df(spark, upserts.items(), KEY_VALUE_SCHEMA),
            (step,),
            create_df(spark, deletes, KEY_VALUE_SCHEMA),
        )
        expected |= upserts
        assert_rows(Table(spark, output).read(), expected.items())
    assert len(list(Path(output).glob("layer*"))) <= 6


def test_table_ignores_replayed_steps_and_failed_writes(spark, output):
    table = Table(spark, output, schema=KEY_VALUE_SCHEMA)
    df = create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    assert_rows(table.read(), [])
    table.append(df, (0,), mark=1)
    Table(spark, output).append(df, (0,), mark=2)
    with pytest.raises(PySparkException):
        table.append(with_failing_column(df, "value"), (1,), mark=3)
    with patch.object(CommitLog, "commit", side_effect=Crash), pytest.raises(Crash):
        table.append(df, (1,), mark=4)
    assert_rows(table.read(), [("a", 1)])
    assert table.notes == {"mark": 1}

    Table(spark, output).append(df, (1,))
    assert_rows(table.read(), [("a", 1)] * 2)


def test_table_retains_files_from_previous_runs(spark, output, monkeypatch):
    monkeypatch.setattr("marketweave.storage.table.GRACE_COMMITS", 0)
    df = create_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    Table(spark, output).replace(df)
    original_paths = set(Path(output).rglob("*"))
    Table(spark, output).replace(df)
    assert original_paths < set(Path(output).rglob("*"))


def test_commit_log_rejects_conflicting_commit(spark, output):
    first_log, second_log = (CommitLog(Folder(spark, output)) for _ in range(2))
    stale_head = second_log.head()
    first_log.commit(first_log.head(), None, writer="one")
    with pytest.raises(FileExistsError):
        second_log.commit(stale_head, None, writer="other")
    assert second_log.head()["writer"] == "one"


def test_current_snapshot_starts_empty_and_updates_atomically(spark, output):
    store = SnapshotStore(spark, output)
    events_df = create_events_df(spark, [Event()])
    assert_rows(store.current().stats, [(None, None, 0, 0, 0, 0)])
    assert store.current().vertices.isEmpty() and store.current().edges.isEmpty()

    store.publish(
        events_df, moment=1_704_110_400_000_000, step=(0,), batch_no=7, events_read=1
    )
    with pytest.raises(PySparkException):
        store.publish(with_failing_column(events_df, "action_type"), 0, (1,), 8, 1)
    store.pass_over((1,), batch_no=8, events_read=0)

    snapshot = SnapshotStore(spark, output).current()
    assert_rows(snapshot.stats, [(7, time_after_noon(), 1, 1, 1, 1)])
    assert dict(collect_rows(snapshot.vertices, "id", "degree")) == {
        "usr_1": 1,
        "sel_1": 1,
        "prod_1": 2,
    }
    assert_rows(snapshot.edges.select("relationship"), [("AIME",), ("PROPOSE",)])


def read_strict_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"), parse_constant=pytest.fail)


def test_state_document_is_single_valid_json_object(spark, output):
    events = [Event(user_city='É"\n'), Event(user_id=None, price=nan), Event(), Event()]
    write_state_document(
        Snapshot.of(create_events_df(spark, events).repartition(6)), output
    )

    document = read_strict_json(Path(output, DOCUMENT_NAME))
    assert list(document) == ["stats", "vertices", "edges"]
    assert document["stats"].pop("timestamp") > "2024"
    assert list(document["stats"].values()) == [4, 3, 1, 1]
    assert len(document["vertices"]) == 5 and len(document["edges"]) == 6
    buyer = {"id": "usr_1", "type": "User", "label": 'Acheteur (É"\n)'}
    assert buyer | {"in": 0, "out": 3, "degree": 3} in document["vertices"]


STATE = {
    "stats": {"timestamp": "noon", "total_active_interactions": 1},
    "vertices": [{"id": "é", "in": 1}, {"id": "b", "out": 1}],
    "edges": [{"src": "b", "dst": "é", "price": 2}],
}


@pytest.mark.parametrize(
    "layout", [{}, {"indent": 2}, {"indent": 0, "sort_keys": True}]
)
def test_read_state_document_accepts_any_json_formatting(spark, tmp_path, layout):
    (tmp_path / DOCUMENT_NAME).write_text(json.dumps(STATE, **layout))
    state = read_state_document(spark, str(tmp_path))
    assert_rows(state.stats, [("noon", 1, None, None, None)])
    assert_rows(state.vertices.select("id", "in_degree"), [("é", 1), ("b", None)])
    assert_rows(state.edges, [("b", "é", None, 2.0)])


def test_read_state_document_rejects_truncated_file(spark, output):
    write_state_document(Snapshot.of(create_events_df(spark, [Event()])), output)
    path = Path(output, DOCUMENT_NAME)
    for end in (-3, -20, 0):
        path.write_bytes(path.read_bytes()[:end])
        with pytest.raises(ValueError, match="complete JSON object"):
            read_state_document(spark, output)


def test_import_overwrites_boards_only_for_valid_files(spark, tmp_path, output):
    def import_files(*bodies: str) -> list[tuple]:
        for board_id, body in enumerate(bodies):
            (folder := tmp_path / "files" / f"board_id={board_id}").mkdir(
                parents=True, exist_ok=True
            )
            (folder / DOCUMENT_NAME).write_text(body)
        entries_df = BoardSnapshots(spark, output).import_files(str(tmp_path / "files"))
        return collect_rows(entries_df, "board_id", "section", "entry_no")

    expected_entries = [("stats", 1), ("vertices", 1), ("vertices", 2), ("edges", 1)]
    for _ in range(2):
        rows = import_files(json.dumps(STATE, indent=1), json.dumps(STATE), "")
        assert_rows(
            rows,
            [
                (2, "error", 1),
                *[
                    (board_id, *entry)
                    for board_id in (0, 1)
                    for entry in expected_entries
                ],
            ],
        )
    assert_rows(
        import_files("{}", "{", "[]"),
        [(0, "stats", 1), (1, "error", 1), (2, "error", 1)],
    )
    counts_df = BoardSnapshots(spark, output).read().groupBy("board_id").count()
    assert_rows(counts_df, [(0, 1), (1, len(expected_entries))])


def test_history_excludes_uncommitted_snapshots(spark, output):
    store = SnapshotStore(spark, output)
    events_df = create_events_df(spark, [Event()])
    with patch.object(CommitLog, "commit", side_effect=Crash), pytest.raises(Crash):
        store.publish(events_df, 0, (0,), batch_no=0, events_read=1)
    store.publish(events_df, 0, (0,), batch_no=0, events_read=1)
    assert store.history().vertices.count() == 3


def test_published_document_passes_audit(spark, awkward, output):
    dashboards.publish_graph_state(spark, awkward, output)
    body = Path(output, DOCUMENT_NAME).read_text(encoding="utf-8")
    polls_df = create_df(spark, [(1, body)], "poll_id bigint, body string")
    assert_rows(audit_states(polls_df), [(1, 0, 0, True)])


def test_failed_write_preserves_previous_state_document(spark, output):
    events_df = create_events_df(spark, [Event()])
    path = Path(output, DOCUMENT_NAME)
    write_state_document(Snapshot.of(events_df), output)
    original_bytes = path.read_bytes()
    with pytest.raises(PySparkException):
        write_state_document(
            Snapshot.of(with_failing_column(events_df, "action_type")), output
        )
    assert path.read_bytes() == original_bytes and list(path.parent.iterdir()) == [path]

    write_state_document(Snapshot.of(events_df.limit(0)), output)
    assert read_strict_json(path)["vertices"] == read_strict_json(path)["edges"] == []


@pytest.mark.parametrize(
    "name",
    [
        "archive_expired_events",
        "backfill_window_counts",
        "export_json_lines",
        "quarantine_feed",
    ],
)
def test_job_is_idempotent(spark, awkward, output, name):
    job = discover_jobs()[name]
    job(spark, awkward, output)
    assert_matches_sql(job(spark, awkward, output), awkward, load_job_queries()[name])


def write_input_tables(folder: Path, events: list[Event]) -> str:
    lines = [
        (f"file{e.batch_no}", n, e.batch_no, e.line()) for n, e in enumerate(events)
    ]
    listings = [
        (product_id, "Mode", None, 1.0)
        for product_id in {e.product_id for e in events[1:]}
    ]
    return write_tables(
        folder, interactions=events, feed_lines=lines, listings=listings
    )


@pytest.mark.parametrize(
    "name", ["archive_expired_events", "backfill_window_counts", "upsert_listings"]
)
def test_rerun_with_appended_input_counts_each_row_once(spark, tmp_path, output, name):
    initial_events = [Event(time_after_noon(0)), Event(None)]
    all_events = [
        *initial_events,
        Event(time_after_noon(0)),
        Event(time_after_noon(1), price=5.0),
        Event(time_after_noon(200), product_id="p", batch_no=1),
    ]
    for run, events in enumerate([initial_events, all_events, all_events]):
        tables = write_input_tables(tmp_path / str(run), events)
        assert_matches_sql(
            discover_jobs()[name](spark, tables, output),
            tables,
            load_job_queries()[name],
        )


def test_new_input_is_merged_with_previous_results(spark, tmp_path):
    for run in range(2):
        tables = write_input_tables(
            tmp_path / str(run), [Event(product_id=f"prod_{run}", batch_no=run)]
        )
        counts_df = feed.backfill_window_counts(spark, tables, str(tmp_path / "counts"))
        catalog_df = upkeep.upsert_listings(spark, tables, str(tmp_path / "catalog"))
        ingested_df = feed.ingest_feed(spark, tables, str(tmp_path / "events"))
    assert_rows(counts_df.select("old_cnt", "cnt"), [(2, 4)] * 5)
    for stored_df in (catalog_df, ingested_df):
        assert_rows(stored_df.select("product_id"), [("prod_0",), ("prod_1",)])


def test_export_replaces_previous_export(spark, awkward, small_sample, output):
    feed.export_json_lines(spark, small_sample, output)
    exported_df = feed.export_json_lines(spark, awkward, output)
    assert_matches_sql(exported_df, awkward, load_job_queries()["export_json_lines"])

    files = Path(current_version_path(spark, output)).glob("batch_no=*/*.json")
    records = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    assert json.loads(Event(time_after_noon(130, 1)).line()) in records


def test_every_non_blank_feed_line_is_accepted_or_rejected(spark, awkward, output):
    rejected_df = feed.quarantine_feed(spark, awkward, output)
    accepted_df = spark.read.parquet(
        f"{current_version_path(spark, output)}/section=accepted"
    )
    output_line_numbers = collect_rows(accepted_df, "line_no") + collect_rows(
        rejected_df, "line_no"
    )
    lines = query_duckdb(awkward, "SELECT line_no, line FROM feed_lines")
    assert_rows(
        output_line_numbers, [(line_no,) for line_no, line in lines if line.strip()]
    )


def test_catalog_merge_is_idempotent_and_order_independent(spark, awkward, output):
    events_df = read_interactions(spark, awkward)
    listings_df = read_table(spark, awkward, "listings")
    catalog = ProductCatalog(spark, output)
    catalog.add_listings(listings_df)
    for predicate in ("batch_no >= 4", "batch_no < 4", "batch_no = 0"):
        catalog.merge(events_df.filter(predicate))
    assert_matches_sql(
        catalog.compared_with(listings_df),
        awkward,
        load_job_queries()["upsert_listings"],
    )


def test_interrupted_archiving_resumes_on_next_run(spark, awkward, output):
    original_move = Folder.move

    def crash_after_first_partition(folder, name, target):
        original_move(folder, name, target)
        if "/archive/" in target:
            raise Crash

    with patch.object(Folder, "move", crash_after_first_partition), pytest.raises(
        Crash
    ):
        upkeep.archive_expired_events(spark, awkward, output)
    inventory_df = upkeep.archive_expired_events(spark, awkward, output)
    assert_matches_sql(
        inventory_df, awkward, load_job_queries()["archive_expired_events"]
    )


def test_late_events_are_added_to_archived_hourly_partition(spark, output):
    initial_df = create_events_df(
        spark, [Event(time_after_noon(59)), Event(time_after_noon(75, -1))]
    )
    store = EventStore(spark, output, initial_df.schema)
    store.load(initial_df, "first")
    store.archive_expired()
    assert store.read("archive").isEmpty()

    for load_id, minute in (("newer", 75), ("late", 1)):
        store.load(create_events_df(spark, [Event(time_after_noon(minute))]), load_id)
        store.archive_expired()
    assert_rows(
        store.read("archive"),
        [
            (*Event(time_after_noon(59)), time_after_noon()),
            (*Event(time_after_noon(1)), time_after_noon()),
        ],
    )
    assert store.read("live").count() == 2


def test_scratch_tables_are_removed_from_shared_directory_on_scope_exit(spark):
    root = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    unscoped_df = scratch.written(spark.range(3))
    original_paths = set(root.iterdir())
    with scratch.scratch_scope():
        assert scratch.written(spark.range(5)).count() == 5
        assert len(set(root.iterdir()) - original_paths) == 1
    assert set(root.iterdir()) == original_paths and unscoped_df.count() == 3


def test_shared_root_requires_checkpoint_directory_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_root(SimpleNamespace(sparkContext=fake_sc, conf={}))
