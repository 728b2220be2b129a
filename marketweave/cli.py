"""Command-line interface to run the live streaming jobs, check their status or run any other job."""

import argparse
import signal
from collections.abc import Sequence
from threading import Event

from pyspark.sql import SparkSession

from marketweave.jobs.directory import (
    discover_jobs,
    get_job_description,
    accepts_output,
)
from marketweave.operators.graph import top_vertices_by_degree
from marketweave.operators.windows import latest_window_counts
from marketweave.session import session_builder
from marketweave.sources.feed import stream_lines
from marketweave.storage.boards import ERROR, BoardSnapshots
from marketweave.storage.files import Folder
from marketweave.storage.parquet import write_parquet
from marketweave.storage.scratch import scratch_scope
from marketweave.streaming.live import LiveJobs, print_rows


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command using the given session, or one with the recommended settings."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:28}{get_job_description(job)}"
                for name, job in discover_jobs().items()
            )
        )
        return
    if (
        options.command == "run"
        and options.output
        and not accepts_output(discover_jobs()[options.job])
    ):
        parser.error(
            f"{options.job} keeps no tables of its own; --save stores its result"
        )
    options.action(spark or session_builder().getOrCreate(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    run_parser = subparsers.add_parser("run", help="run one job on stored tables")
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    run_parser.add_argument(
        "--output", help="folder for the tables and checkpoint that the job keeps"
    )
    run_parser.add_argument(
        "--save", help="new folder for the result as Parquet, instead of a preview"
    )
    run_parser.set_defaults(action=_run_command)

    live_parser = subparsers.add_parser(
        "live", help="keep window counts and the graph current from a feed"
    )
    live_parser.add_argument(
        "--inbox", required=True, help="folder in which JSON Lines files arrive"
    )
    live_parser.add_argument(
        "--output", required=True, help="folder for results and checkpoints"
    )
    live_parser.add_argument(
        "--rolling", action="store_true", help="carry the graph across batches"
    )
    live_parser.add_argument(
        "--document", action="store_true", help="also publish graph_state.json"
    )
    live_parser.add_argument(
        "--max-files", type=int, help="most files to take in one batch"
    )
    live_parser.add_argument(
        "--state-partitions", type=int, help="partitions of the counting state"
    )
    trigger_group = live_parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", type=int, default=0, help="seconds from one batch to the next"
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="stop when the waiting files are done"
    )
    live_parser.set_defaults(action=_live_command)

    status_parser = subparsers.add_parser(
        "status", help="show what the live jobs last published"
    )
    status_parser.add_argument(
        "--output", required=True, help="the folder that 'live' writes to"
    )
    status_parser.set_defaults(action=_status_command)

    import_parser = subparsers.add_parser(
        "import", help="take over the state files of another writer"
    )
    import_parser.add_argument(
        "--files", required=True, help="folder with one file per board_id=<n>"
    )
    import_parser.add_argument(
        "--output", required=True, help="folder for the boards' snapshots"
    )
    import_parser.set_defaults(action=_import_command)
    return parser


def _run_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job_kwargs = {"output": options.output} if options.output else {}
    with scratch_scope():
        result = discover_jobs()[options.job](spark, options.data, **job_kwargs)
        if options.save:
            print(
                f"{write_parquet(result, options.save)} rows written to {options.save}"
            )
        else:
            result.show(truncate=60)


def _live_command(spark: SparkSession, options: argparse.Namespace) -> None:
    Folder(spark, options.inbox).make()
    jobs = LiveJobs(
        spark,
        options.output,
        rolling=options.rolling,
        document=options.document,
        state_partitions=options.state_partitions,
    )
    reader_options = (
        {"maxFilesPerTrigger": options.max_files} if options.max_files else {}
    )
    lines = stream_lines(spark, options.inbox, **reader_options)
    if options.once:
        jobs.catch_up(lines)
        return
    # Raising from a signal handler would break the in-flight JVM call, so set a flag instead.
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    jobs.run(lines, stop_event, processingTime=f"{options.every} seconds")


def _status_command(spark: SparkSession, options: argparse.Namespace) -> None:
    jobs = LiveJobs(spark, options.output)
    snapshot = jobs.graph.snapshots.current()
    print_rows(snapshot.stats)
    print_rows(top_vertices_by_degree(snapshot.vertices))
    print_rows(latest_window_counts(jobs.counts.result()))


def _import_command(spark: SparkSession, options: argparse.Namespace) -> None:
    with scratch_scope():
        entries = BoardSnapshots(spark, options.output).import_files(options.files)
        print_rows(entries.groupBy("section").count())
        print_rows(
            entries.filter(entries["section"] == ERROR).selectExpr(
                "board_id AS unreadable"
            )
        )
