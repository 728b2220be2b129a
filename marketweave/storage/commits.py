"""Commit markers: data is written to a new folder and becomes visible once a marker references it."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketweave.storage.files import Folder

# Stream position of a write: the micro-batch id, then the source batch within it, if any.
Step = tuple[int, ...]


class CommitLog:
    """A single-writer log of small, sequentially numbered JSON files in ``<folder>/commits``."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._count = 0
        self._head: dict[str, Any] = {}

    @staticmethod
    def _name(version: int) -> str:
        return f"commits/{version:012d}.json"

    def _read(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._name(version)))

    def head(self) -> dict[str, Any]:
        """Return the latest commit or an empty dict, using exponential search to avoid a listing."""
        version, stride = self._count, 1
        while stride:
            if self._folder.exists(self._name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._count:
            self._head, self._count = self._read(version), version
        return self._head

    def as_rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the log as one row per commit, with the fields in ``schema``."""
        return spark.read.schema(schema).json(
            [self._folder / "commits"] if self.head() else []
        )

    def covers(self, step: Step | None) -> bool:
        """Return whether ``step`` is already committed and must be skipped on retry."""
        committed_step = self.head().get("step")
        return (
            step is not None
            and committed_step is not None
            and step <= tuple(committed_step)
        )

    def commit(
        self, parent_commit: dict[str, Any], step: Step | None, **entries: Any
    ) -> None:
        """Append a commit after ``parent_commit``, inheriting any entries not overridden."""
        version = parent_commit.get("number", 0) + 1
        payload = {
            **parent_commit,
            **entries,
            "number": version,
            "step": step or parent_commit.get("step"),
        }
        staging_file = f"commits/.draft-{uuid4().hex}"
        self._folder.write_text(staging_file, json.dumps(payload))
        self._folder.move(staging_file, self._folder / self._name(version))
