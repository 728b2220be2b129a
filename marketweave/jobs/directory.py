"""Job registry for the CLI and other callers that look up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketweave.jobs import (
    activity,
    dashboards,
    feed,
    graph,
    market,
    models,
    network,
    people,
    streams,
    upkeep,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    feed,
    streams,
    dashboards,
    activity,
    graph,
    network,
    market,
    upkeep,
    models,
    people,
)


def discover_jobs() -> dict[str, Job]:
    """Return every public function defined in a job module, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0].replace("``", "`")


def accepts_output(job: Job) -> bool:
    """Check whether a job accepts an ``output`` folder."""
    return "output" in inspect.signature(job).parameters
