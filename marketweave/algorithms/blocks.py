"""Neighbour aggregation as the product of a block adjacency matrix and blocks of vertex values.

Shuffling one row per edge spends most of its bytes on destination ids, in every iteration. Here
each pair of vertex blocks fixes an ordering once and then exchanges plain numeric arrays.

The edges between two blocks form a *tile*. Each edge is assigned to its *anchor*, the endpoint with
the higher degree in the tile, and each anchor has one *slot* in the tile's message arrays. The slot
carries the anchor's value in one direction and the sum of its neighbours' values in the other. A
hub therefore costs one number per block, and no task processes all of its edges. Labels cannot be
summed, so they are counted instead: a hub then costs one count per block and distinct neighbour
label.

UDFs are nested so that executors do not need this package installed.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, when

from marketweave.algorithms.links import UndirectedGraph
from marketweave.session import bind_to_session, choose_partition_count, clone_session
from marketweave.storage.scratch import checkpointed

# A block's state, keyed by name. Per-vertex arrays are ordered by vertex id.
Block = dict[str, Any]

# Maps a block to its new state and its outgoing *channels*, each with one number per vertex.
BlockVisitor = Callable[[Block], tuple[Block, Sequence[np.ndarray]]]

_MESSAGE_SCHEMA = "block bigint, origin bigint, data binary, notes map<string, double>"

# Every job here ends in a checkpoint, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Number of edges a task buffers before emitting them as one list per tile.
_LINKS_PER_DISPATCH = 1 << 20

# Memory budget for a single-channel block: its edges' tile indices plus its vertex values.
_COMPACT_BLOCK_BYTES = 256 << 20
_EDGE_BYTES = 16
_VERTEX_BYTES = 64


def _codec(compact: bool) -> tuple[Callable[[Any], bytes], Callable[[pa.Buffer], Any]]:
    """Return a lossless serializer and deserializer for message payloads.

    Shuffle compression is ineffective on arrays of doubles, but their signs and exponents do
    compress once the bytes are grouped by significance.
    """

    def dumps(payload: Any) -> bytes:
        buffers, compressed = [], []
        frame = pickle.dumps(payload, 5, buffer_callback=buffers.append)
        for buffer in buffers:
            raw = np.frombuffer(buffer.raw(), np.uint8)
            planes = raw.reshape(-1, 1 if len(raw) % 8 else 8).T
            parts = [
                pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes
            ]
            compressed.append((planes.shape[1], parts))
        return pickle.dumps((frame, compressed))

    def loads(data: pa.Buffer) -> Any:
        frame, compressed = pickle.loads(data)
        buffers = []
        for size, parts in compressed:
            planes = [
                np.frombuffer(pa.decompress(part, size, "zstd"), np.uint8)
                for part in parts
            ]
            buffers.append(np.column_stack(planes).ravel())
        return pickle.loads(frame, buffers=buffers)

    return (dumps, loads) if compact else (pickle.dumps, pickle.loads)


class BlockAdjacencyMatrix:
    """An adjacency matrix stored as tiles, which stay in place while messages move between blocks.

    A message holds either a block's own state or data sent to it by another block.
    The numeric vertex columns in ``static_cols`` are stored with the tiles and are available in
    the block at every step.

    Use ``compact`` for many iterations over a single channel. It compresses messages and uses
    larger blocks: with more blocks, fewer edges share a slot, which raises the cost per edge.
    """

    def __init__(
        self, graph: UndirectedGraph, *static_cols: Column | str, compact: bool = False
    ):
        self._home = graph.vertices.sparkSession
        self._codec = _codec(compact)
        self.blocks = choose_partition_count(self._home, graph.link_count)
        cores = self._home.sparkContext.defaultParallelism
        if compact and self.blocks > cores:
            total_bytes = (
                _EDGE_BYTES * graph.link_count + _VERTEX_BYTES * graph.vertices.count()
            )
            self.blocks = max(cores, ceil(total_bytes / _COMPACT_BLOCK_BYTES))
        self._spark = clone_session(
            self._home,
            _SHUFFLE_CLEANUP_SETTINGS
            | {"spark.sql.shuffle.partitions": str(self.blocks)},
        )
        # Choose block ids so that each one hashes to a different partition.
        block_ids = (
            self._spark.range(32 * self.blocks)
            .groupBy(self._share("id"))
            .agg(F.min("id"))
        )
        self._names = [block_id for _, block_id in sorted(block_ids.collect())]
        self._tiles = checkpointed(
            self._tiled(graph, static_cols)
            .repartition(self.blocks, "home")
            .sortWithinPartitions("home")
        )

    def load(self, values: DataFrame) -> DataFrame:
        """Pack the numeric columns of ``values`` into one state message per block.

        ``values`` must contain every vertex ``id`` exactly once.
        """
        dumps, _ = self._codec

        def serialize_block(key: tuple, rows: pa.Table) -> pa.Table:
            sorted_rows = rows.drop_columns("block").sort_by("id")
            state = {
                name: sorted_rows[name].to_numpy() for name in sorted_rows.column_names
            }
            return pa.table({"block": [key[0].as_py()], "data": [dumps(state)]})

        return (
            self._by_block(values)
            .applyInArrow(serialize_block, "block bigint, data binary")
            .selectExpr("block", "bigint(NULL) AS origin", "data")
            .withColumn("notes", lit(None).cast("map<string, double>"))
        )

    def step(
        self, messages: DataFrame, visitor: BlockVisitor, tally: bool = False
    ) -> DataFrame:
        """Run one superstep: apply ``visitor`` to each block and return the resulting messages.

        The visitor receives the block's state plus ``inflow(channel)``, the per-vertex sum of the
        values sent by neighbours. Scalar floats in the new state also appear in column ``notes``.

        With ``tally``, the first channel holds labels (0 for none) and the others hold label
        attributes, all non-negative integers. The next step reads them from ``tallies()``, which
        yields arrays of vertex indices, neighbour counts and channel values for each source block.
        """
        dumps, loads = self._codec

        # Integers compress best when their bytes are grouped by significance.
        def compress_ints(values: np.ndarray) -> tuple:
            downcast = values.astype(np.min_scalar_type(values.max()))
            planes = downcast.view(np.uint8).reshape(len(downcast), -1).T.tobytes()
            return (
                pa.compress(planes, "zstd", asbytes=True),
                len(planes),
                downcast.dtype,
            )

        def decompress_ints(data: bytes, size: int, dtype: np.dtype) -> np.ndarray:
            planes = np.frombuffer(pa.decompress(data, size, "zstd"), np.uint8)
            return planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype)

        def sum_by_slot(channels: Sequence[np.ndarray], routes: dict) -> dict:
            outbox = {}
            for channel, values in enumerate(channels):
                for dst, (vertex_idx, slots, num_slots) in (
                    routes.items() if values.any() else ()
                ):
                    totals = np.bincount(slots, values.take(vertex_idx), num_slots)
                    mask = totals != 0
                    outbox.setdefault(dst, {})[channel] = np.packbits(
                        mask
                    ), totals.compress(mask)
            return outbox

        def count_labels(channels: Sequence[np.ndarray], routes: dict) -> dict:
            _, first_idx, codes = np.unique(
                channels[0], return_index=True, return_inverse=True
            )
            outbox, has_label = {}, channels[0] != 0
            for dst, (vertex_idx, slots, num_slots) in routes.items():
                if len(idx := np.flatnonzero(has_label.take(vertex_idx))):
                    keys = (
                        slots[idx].astype(np.int64) * len(first_idx)
                        + codes[vertex_idx[idx]]
                    )
                    keys, counts = np.unique(keys, return_counts=True)
                    slot, code = np.divmod(keys, len(first_idx))
                    attrs = [channel[first_idx[code]] for channel in channels]
                    outbox[dst] = [
                        *map(
                            compress_ints,
                            [np.bincount(slot, None, num_slots), counts, *attrs],
                        )
                    ]
            return outbox

        def process_block(key: tuple, tiles: pa.Table, messages: pa.Table) -> pa.Table:
            def decode(
                rows: pa.Table, key_col: str, data_col: str, load: Callable
            ) -> list[tuple]:
                payloads = [load(data.as_buffer()) for data in rows[data_col]]
                return list(zip(rows[key_col].to_pylist(), payloads))

            block_id = key[0].as_py()
            routes = dict(decode(tiles, "other", "tile", pickle.loads))
            (num_vertices, state), inbox = routes.pop(None), {}
            for src, payload in decode(messages, "origin", "data", loads):
                if src is None:
                    state |= payload
                else:
                    inbox[src] = payload

            def sum_incoming(channel: int) -> np.ndarray:
                total = np.zeros(num_vertices)
                for src in sorted(inbox):
                    if channel in inbox[src]:
                        mask, values = inbox[src][channel]
                        vertex_idx, slots, num_slots = routes[src]
                        if len(values) < num_slots:
                            dense = np.zeros(num_slots)
                            dense[np.flatnonzero(np.unpackbits(mask).view(bool))] = (
                                values
                            )
                            values = dense
                        contributions = values.take(
                            slots ^ 1 if src == block_id else slots
                        )
                        total += np.bincount(vertex_idx, contributions, num_vertices)
                return total

            def iter_label_counts() -> Iterator[list[np.ndarray]]:
                for src, parts in inbox.items():
                    slot_sizes, *columns = (decompress_ints(*part) for part in parts)
                    vertex_idx, slots, _ = routes[src]
                    slots = slots ^ 1 if src == block_id else slots
                    idx = np.flatnonzero(slot_sizes.take(slots))
                    sizes = slot_sizes[slots[idx]].astype(np.int64)
                    offsets = (
                        slot_sizes.cumsum(dtype=np.int64)[slots[idx]] - sizes.cumsum()
                    )
                    row_idx = np.arange(sizes.sum()) + offsets.repeat(sizes)
                    expanded = [
                        vertex_idx[idx].repeat(sizes),
                        *(col[row_idx] for col in columns),
                    ]
                    yield [col.astype(np.int64) for col in expanded]

            new_state, channels = visitor(
                state | {"inflow": sum_incoming, "tallies": iter_label_counts}
            )
            outbox = (count_labels if tally else sum_by_slot)(channels, routes)
            metrics = [
                (name, val) for name, val in new_state.items() if isinstance(val, float)
            ]
            dst_ids = list(outbox)
            data = [dumps(new_state), *(dumps(outbox.pop(dst)) for dst in dst_ids)]
            notes = pa.array(
                [metrics] + [None] * len(dst_ids), pa.map_(pa.string(), pa.float64())
            )
            src_ids = pa.array([None] + [block_id] * len(dst_ids), pa.int64())
            return pa.table(
                {
                    "block": [block_id, *dst_ids],
                    "origin": src_ids,
                    "data": data,
                    "notes": notes,
                }
            )

        cogrouped = self._tiles.groupBy("home").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(process_block, _MESSAGE_SCHEMA)

    def unload(
        self, messages: DataFrame, to_columns: Callable[[Block], Block], schema: str
    ) -> DataFrame:
        """Return one row per vertex by applying ``to_columns`` to each block's state."""
        _, loads = self._codec

        def deserialize_block(rows: pa.Table) -> pa.Table:
            state = {}
            for data in rows["data"]:
                state |= loads(data.as_buffer())
            return pa.table(to_columns(state))

        df = (
            messages.filter("origin IS NULL")
            .groupBy("block")
            .applyInArrow(deserialize_block, schema)
        )
        return bind_to_session(df, self._home)

    def rows(self, messages: DataFrame, schema: str) -> DataFrame:
        """Convert each block's state after a step to DataFrame rows, without a shuffle."""
        _, loads = self._codec

        def deserialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch["data"]:
                    yield from pa.table(loads(data.as_buffer())).to_batches(1 << 16)

        states = messages.filter("origin IS NULL").select("data")
        return bind_to_session(
            states.mapInArrow(deserialize_batches, schema), self._home
        )

    def _share(self, vertex_col: str) -> Column:
        return pmod(F.hash(vertex_col), lit(self.blocks))

    def _block(self, vertex_col: str) -> Column:
        return lit(self._names).cast("array<bigint>")[self._share(vertex_col)]

    def _by_block(self, values: DataFrame) -> GroupedData:
        with_block = bind_to_session(values, self._spark).withColumn(
            "block", self._block("id")
        )
        return with_block.groupBy("block")

    def _link_lists(self, graph: UndirectedGraph) -> DataFrame:
        """Batch edges into endpoint lists: ``a`` in block ``low`` and ``b`` in block ``high``."""

        def group_by_tile(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
            edges = pa.Table.from_batches(batches)
            low, high, a, b = (
                edges[name].to_numpy() for name in ("low", "high", "a", "b")
            )
            order = np.lexsort((a, high, low))
            low, high = low[order], high[order]
            starts = np.flatnonzero(
                np.diff(low, prepend=-1) | np.diff(high, prepend=-1)
            )
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            a, b = (
                pa.ListArray.from_arrays(offsets, endpoints[order])
                for endpoints in (a, b)
            )
            return pa.record_batch(
                {"low": low[starts], "high": high[starts], "a": a, "b": b}
            )

        def batch_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, num_rows = [], 0
            for batch in batches:
                buffer.append(batch)
                num_rows += batch.num_rows
                if num_rows >= flush_threshold:
                    yield group_by_tile(buffer)
                    buffer, num_rows = [], 0
            if num_rows:
                yield group_by_tile(buffer)

        flush_threshold = _LINKS_PER_DISPATCH
        is_ordered = self._share("a") <= self._share("b")
        edges = bind_to_session(graph.links, self._spark).select(
            when(is_ordered, F.col("a")).otherwise(F.col("b")).alias("a"),
            when(is_ordered, F.col("b")).otherwise(F.col("a")).alias("b"),
        )
        return edges.withColumns(
            {"low": self._block("a"), "high": self._block("b")}
        ).mapInArrow(
            batch_edges, "low bigint, high bigint, a array<bigint>, b array<bigint>"
        )

    def _tiled(
        self, graph: UndirectedGraph, static_cols: Sequence[Column | str]
    ) -> DataFrame:
        """Build each ``home`` block's routing table for its ``tile`` with each ``other`` block.

        The row where ``other`` is null holds the block's vertex count and ``static_cols``.
        """
        dumps, loads = _codec(compact=True)

        def build_routes(key: tuple, edges: pa.Table) -> pa.Table:
            low, high = (block.as_py() for block in key)
            a, b = (
                edges[endpoint].combine_chunks().flatten().to_numpy()
                for endpoint in "ab"
            )
            _, codes, counts = np.unique(
                np.append(a, b), return_inverse=True, return_counts=True
            )
            degree_a, degree_b = counts[codes].reshape(2, -1)
            a_is_anchor = degree_a >= degree_b
            anchors, slots = np.unique(np.where(a_is_anchor, a, b), return_inverse=True)
            neighbours = np.where(a_is_anchor, b, a)
            anchor_slots = np.arange(len(anchors))
            ids = np.append(anchors, neighbours)
            if low == high:
                # Within a block, both directions share one array, so they use two adjacent slots.
                slots = np.append(2 * anchor_slots, 2 * slots + 1)
                routes = {(low, low): (ids, slots, 2 * len(anchors))}
            else:
                anchor_is_low = np.empty(len(anchors), bool)
                anchor_is_low[slots] = a_is_anchor
                is_low = np.append(anchor_is_low, ~a_is_anchor)
                slots = np.append(anchor_slots, slots)
                routes = {
                    (low, high): (ids[is_low], slots[is_low], len(anchors)),
                    (high, low): (ids[~is_low], slots[~is_low], len(anchors)),
                }
            rows = []
            for (block_id, other_id), (ids, slots, num_slots) in routes.items():
                order = np.lexsort((slots, ids))
                route = (
                    *np.unique(ids, return_counts=True),
                    slots[order].astype(np.int32),
                    num_slots,
                )
                rows.append({"home": block_id, "other": other_id, "tile": dumps(route)})
            return pa.Table.from_pylist(rows)

        def index_vertices(key: tuple, vertices: pa.Table, tiles: pa.Table) -> pa.Table:
            sorted_rows = vertices.drop_columns("block").sort_by("id")
            columns = {
                name: sorted_rows[name].to_numpy() for name in sorted_rows.column_names
            }
            vertex_ids = columns.pop("id")
            data = [pickle.dumps((len(vertex_ids), columns))]
            for tile in tiles["tile"]:
                ids, counts, slots, num_slots = loads(tile.as_buffer())
                vertex_idx = (
                    vertex_ids.searchsorted(ids).astype(np.int32).repeat(counts)
                )
                data.append(pickle.dumps((vertex_idx, slots, num_slots)))
            other_ids = pa.array([None, *tiles["other"].to_pylist()], pa.int64())
            return pa.table(
                {"home": [key[0].as_py()] * len(data), "other": other_ids, "tile": data}
            )

        schema = "home bigint, other bigint, tile binary"
        tiles = (
            self._link_lists(graph)
            .groupBy("low", "high")
            .applyInArrow(build_routes, schema)
        )
        vertices = self._by_block(graph.vertices.select("id", *static_cols))
        return vertices.cogroup(tiles.groupBy("home")).applyInArrow(
            index_vertices, schema
        )
