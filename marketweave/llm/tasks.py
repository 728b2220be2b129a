"""Helpers for Python workers: size-limited batches, ragged arrays and broadcast models."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")

# Bytes of text to process at a time, since intermediate arrays are many times larger than the text.
SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 64


def broadcast_factory(
    spark: SparkSession, factory: Callable[[], Model]
) -> Callable[[], Model]:
    """Broadcast ``factory`` and its closure, and return a getter that tasks call for its result.

    Each Python worker builds the value once and caches it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_build() -> Model:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["build"])()
            del cache["build"]
        return cache["value"]

    return get_or_build


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` of ``text`` each. Rows are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        slice_ids = (np.cumsum(sizes) - sizes) // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a float64 matrix."""
    return rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list column with one array per row."""
    values = (
        np.concatenate(rows).astype(dtype, copy=False) if rows else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(row) for row in rows]), values
    )
