"""A Parquet table with atomic overwrite, append and upsert.

None of these operations is crash-safe on plain Parquet folders. Here each write goes to a new
folder, a *layer*, and a commit marker lists the layers that make up the table. An upsert writes
only the changed rows, so its cost scales with the batch rather than the table. Readers resolve the
latest version of each key (merge-on-read), and compaction keeps the number of layers bounded.

This is the library's only substitute for ``MERGE INTO``: to adopt a table format that supports
it, only this class needs to change.
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Sequence
from typing import Any, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, lit, row_number, to_json
from pyspark.sql.types import StructType

from marketweave.operators.joins import null_safe_semi_join
from marketweave.session import coalesce_if_small
from marketweave.storage.commits import CommitLog, Step
from marketweave.storage.files import Folder, OwnFolder
from marketweave.storage.parquet import (
    SchemaLike,
    as_schema,
    read_parquet,
    write_parquet,
)
from marketweave.storage.scratch import materialize_with_metrics, staged

# The layer count that triggers compaction, and how many commits superseded layers are retained for.
MAX_LAYERS = 16
GRACE_COMMITS = 16

RowFilter = Callable[[DataFrame], DataFrame]


class Layer(TypedDict):
    """Metadata for one write: its folder relative to the table, and its row count."""

    name: str
    rows: int


class Table:
    """A single-writer table stored at ``path``.

    ``keys`` enable upserts, and ``schema`` allows reading before the first write. Both are stored
    with the table, so ``Table(spark, path).read()`` is enough to read one. Every write accepts a
    ``step`` and is a no-op if that step is already committed. Writes also accept ``notes``: small
    JSON metadata values that are committed atomically with the rows.

    ``part_by`` is an integer partition expression, such as the day, that enables partition pruning.
    Later versions of a row must stay in the same partition or use null, which is always scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: SchemaLike | None = None,
        part_by: Column | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder)
        self._keys = list(keys)
        self._first_schema = schema
        self._part_by = part_by
        self._own_layers: dict[str, OwnFolder] = {}
        self._retired: deque[list[OwnFolder]] = deque()

    @property
    def keys(self) -> list[str]:
        """The primary key columns, compared with null-safe equality."""
        return self._keys or self._log.head().get("keys", [])

    @property
    def notes(self) -> dict[str, Any]:
        """The latest value of each commit metadata field."""
        return self._log.head().get("notes", {})

    @property
    def stored_rows(self) -> int:
        """The physical row count. For keyed tables, this includes superseded versions."""
        return sum(layer["rows"] for layer in self._log.head().get("layers", []))

    def note_history(self, notes_schema: str) -> DataFrame:
        """Return one row per commit, with the metadata fields in ``notes_schema`` as of that commit."""
        return self._log.as_rows(self._spark, f"notes struct<{notes_schema}>").select(
            "notes.*"
        )

    def covers(self, step: Step | None) -> bool:
        """Return whether this stream step is already committed."""
        return self._log.covers(step)

    def read(
        self, row_filter: RowFilter | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted to the partitions in ``parts``.

        ``row_filter`` is applied before deduplication, so a lookup does not shuffle the whole table.
        If it keeps one version of a row it must keep all later versions, as a filter on keys does.
        """
        rows = self._newest_versions(
            self._log.head().get("layers", []), row_filter, parts
        )
        return rows.filter("NOT _deleted").drop("_deleted")

    def replace(self, rows: DataFrame, step: Step | None = None, **notes: Any) -> None:
        """Overwrite the table with ``rows``."""
        self._write(_with_deleted_flag(rows), step, notes, keep_layers=False)

    def append(self, rows: DataFrame, step: Step | None = None, **notes: Any) -> None:
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError("a table with keys takes upserts, not appends")
        self._write(_with_deleted_flag(rows), step, notes)

    def upsert(
        self,
        rows: DataFrame,
        step: Step | None = None,
        instead_of: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Upsert ``rows``, one per key, and delete keys that appear only in ``instead_of``."""
        if not self.keys:
            raise ValueError("a table without keys takes appends, not upserts")
        changes = _with_deleted_flag(rows)
        if instead_of is not None:
            changes = changes.unionByName(_with_deleted_flag(instead_of, deleted=True))
        self._write(changes, step, notes)

    def merge(
        self,
        changes: DataFrame,
        agg_exprs: Sequence[Column],
        step: Step | None = None,
        **notes: Any,
    ) -> None:
        """Aggregate ``changes`` with the existing rows for their keys using ``agg_exprs``, and upsert."""
        if self.covers(step):
            return
        keys, (changes, parts) = self.keys, self.locate(changes)
        existing = self.read(
            lambda rows: null_safe_semi_join(rows, changes, keys), parts
        )
        combined = changes.unionByName(existing, allowMissingColumns=True)
        self.upsert(combined.groupBy(*keys).agg(*agg_exprs), step, **notes)

    def locate(self, rows: DataFrame) -> tuple[DataFrame, Collection[int] | None]:
        """Stage ``rows`` and collect their distinct partition values in the same pass."""
        if self._part_by is None:
            return staged(rows), None
        rows, metrics = materialize_with_metrics(
            rows, staged, parts=to_json(collect_set(self._part_by))
        )
        return rows, json.loads(metrics["parts"])

    def _stored_schema(self) -> StructType:
        if head := self._log.head():
            schema = StructType.fromJson(head["schema"])
        elif self._first_schema is not None:
            schema = as_schema(self._first_schema).add("_deleted", "boolean")
        else:
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        return (
            schema.add("layer_id", "string")
            .add("layer_no", "long")
            .add("layer_part", "long")
        )

    def _newest_versions(
        self,
        layers: list[Layer],
        row_filter: RowFilter | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key in ``layers``, including tombstones."""
        layer_names = [layer["name"] for layer in layers]
        rows = read_parquet(
            self._spark, self._folder.path, layer_names, self._stored_schema()
        )
        if parts is not None:
            rows = rows.filter(
                col("layer_part").isin(list(parts)) | col("layer_part").isNull()
            )
        rows = coalesce_if_small(
            rows.drop("layer_id", "layer_part"), sum(layer["rows"] for layer in layers)
        )
        if row_filter:
            rows = row_filter(rows)
        if len(layers) > 1 and self.keys:
            dedup_window = Window.partitionBy(*self.keys).orderBy(
                desc("layer_no"), "_deleted"
            )
            rows = rows.withColumn("_place", row_number().over(dedup_window)).filter(
                "_place = 1"
            )
        return rows.drop("layer_no", "_place")

    def _write(
        self,
        changes: DataFrame,
        step: Step | None,
        notes: dict,
        keep_layers: bool = True,
    ) -> None:
        if self.covers(step):
            return
        head = self._log.head()
        commit_no = head.get("number", 0)
        existing_layers = (
            self._folded(head.get("layers", []), commit_no) if keep_layers else []
        )
        new_layer = self._new_layer(changes, commit_no + 1)
        layers = [layer for layer in (*existing_layers, new_layer) if layer["rows"]]
        self._log.commit(
            head,
            step,
            layers=layers,
            keys=self.keys,
            schema=changes.schema.jsonValue(),
            notes={**head.get("notes", {}), **notes},
        )
        self._retire_all_but(layers)

    def _new_layer(self, rows: DataFrame, layer_no: int) -> Layer:
        folder = self._folder.new_subfolder(f"layer_id={layer_no}")
        name = f"{folder.name}/layer_no={layer_no}"
        self._own_layers[name] = folder
        partition_cols = {} if self._part_by is None else {"layer_part": self._part_by}
        row_count = write_parquet(
            rows.withColumns(partition_cols), self._folder / name, *partition_cols
        )
        return Layer(name=name, rows=row_count)

    def _folded(self, layers: list[Layer], layer_no: int) -> list[Layer]:
        """Compact newer layers into one at ``MAX_LAYERS``, skipping older layers that are larger."""
        if len(layers) < MAX_LAYERS:
            return layers
        row_counts = [layer["rows"] for layer in layers]
        num_skipped = 0
        while num_skipped < len(layers) - 2 and row_counts[num_skipped] > sum(
            row_counts[num_skipped + 1 :]
        ):
            num_skipped += 1
        rows = self._newest_versions(layers[num_skipped:])
        # Tombstones must be retained while an older layer may still contain the deleted rows.
        compacted = rows if num_skipped else rows.filter("NOT _deleted")
        return [*layers[:num_skipped], self._new_layer(compacted, layer_no)]

    def _retire_all_but(self, active_layers: list[Layer]) -> None:
        """Delete superseded layers created by this writer, after a grace period for active readers."""
        superseded = self._own_layers.keys() - {
            layer["name"] for layer in active_layers
        }
        self._retired.append([self._own_layers.pop(name) for name in superseded])
        if len(self._retired) > GRACE_COMMITS:
            for folder in self._retired.popleft():
                folder.remove()


def _with_deleted_flag(rows: DataFrame, deleted: bool = False) -> DataFrame:
    return rows.withColumn("_deleted", lit(deleted))


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, and return the stored result."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
