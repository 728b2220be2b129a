"""End-to-end CLI tests, from feed files on disk to user-facing output."""

import json
from pathlib import Path

import pytest

from marketweave.cli import main
from marketweave.jobs.directory import discover_jobs
from marketweave.streaming.live import LiveJobs
from tests.builders import Event, time_after_noon
from tests.compare import assert_rows


def test_list_command_and_readme_include_all_jobs(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_jobs().keys()
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_run_previews_or_saves_result(spark, awkward, output, capsys):
    main(["run", "names_over_thirty", "--data", awkward], spark)
    assert "Ana Roy" in capsys.readouterr().out
    main(["run", "vertex_degrees", "--data", awkward, "--save", output], spark)
    assert (
        f"{spark.read.parquet(output).count()} rows written" in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["kpi_stats", "--output", "anywhere"]]
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "anywhere"])


@pytest.mark.parametrize(("scope", "active"), [([], 1), (["--rolling"], 2)])
def test_live_resumes_file_ingestion_after_restart(
    spark, tmp_path, output, scope, active
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for minute in range(2):
        (inbox / f"events_{minute}.json").write_text(
            f"{Event(time_after_noon(minute)).line()}\n\nbroken\n"
        )
        options = ["--inbox", str(inbox), "--output", output, "--document", *scope]
        main(["live", "--once", *options], spark)

    report = LiveJobs(spark, output).report()
    assert_rows(
        report,
        [
            (0, 2, time_after_noon(0), 1, 1, 1, 1, 2),
            (1, 2, time_after_noon(1), active, 1, 1, 1, 1),
        ],
    )
    graph_state = json.loads(
        Path(output, "graph_state.json").read_text(encoding="utf-8")
    )
    assert graph_state["stats"]["total_active_interactions"] == active


def test_status_shows_empty_state_before_first_batch(spark, output, capsys):
    main(["status", "--output", output], spark)
    assert "total_active_interactions" in capsys.readouterr().out
