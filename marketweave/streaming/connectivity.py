"""Incrementally maintained vertex degrees and connected components of the all-time graph."""

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from marketweave.algorithms.components import component_roots
from marketweave.algorithms.links import build_edge_pairs
from marketweave.operators import graph
from marketweave.operators.joins import spread_join
from marketweave.storage.scratch import materialize_with_metrics, staged
from marketweave.storage.table import Table
from marketweave.streaming.base import ROCKSDB_SETTINGS, Batch, DeliveryJob, StreamJob
from marketweave.streaming.sinks import table_writer

_ID_COLUMNS = ("user_id", "product_id", "seller_id")
_GRAPH_TOTALS = ("vertices", "links", "components", "largest")

# Number of buckets for the links and members tables, which are hash-partitioned by id.
BUCKETS = 8


class RunningDegrees(StreamJob):
    """Maintain all-time degrees per vertex. A batch reads and upserts only the affected ids.

    Offer deduplication state and degrees never expire, so they are stored off-heap in RocksDB.
    """

    columns = (*_ID_COLUMNS, "action_type", "price")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "id string, in_degree bigint, out_degree bigint, degree bigint"
        self._degrees = Table(spark, self.folder / "degrees", ["id"], schema)

    def sql_settings(self) -> dict[str, str]:
        return ROCKSDB_SETTINGS

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # State keys are compared as bytes, so add zero to normalize a price of -0.0 to 0.0.
        edges = graph.edges(stream.withColumn("price", col("price") + 0.0))
        return table_writer(graph.edge_degrees(edges), self._degrees)

    def result(self) -> DataFrame:
        return self._degrees.read()


class ComponentGrowth(DeliveryJob):
    """Track each vertex's connected component in ``members``, and the graph size after each batch.

    A component is identified by its *root*, the vertex with the lowest hash. Only the root's row
    holds the component ``size``. Earlier edges are never traversed again: a batch's endpoints are
    mapped to their roots, so all edges within an existing component collapse into one.

    Links and members are hash-partitioned into ``buckets``, and a batch reads only the buckets
    for its ids. A batch with more ids than buckets still scans them all. The bucket count must
    not change for an existing directory.

    All members are scanned only when existing components merge. The largest one most likely has
    the lowest hash, so on average the rows rewritten are about the size of the smaller components.
    """

    columns = (*_ID_COLUMNS, "batch_no")

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        super().__init__(spark, path)

        def hash_bucket(*ids: str) -> Column:
            return pmod(xxhash64(*ids), lit(buckets))

        schema = "id string, component string, size bigint"
        self.members = Table(
            spark, self.folder / "members", ["id"], schema, hash_bucket("id")
        )
        self._links = Table(
            spark,
            self.folder / "links",
            (),
            "a string, b string",
            hash_bucket("a", "b"),
        )

    def take(self, batch_no: int, batch: Batch) -> None:
        if self.members.covers(batch.step):
            return
        pairs, buckets = self._links.locate(build_edge_pairs(batch.rows))
        edges = pairs.filter("a != b")
        existing_edges = self._links.read(parts=buckets).join(
            edges, ["a", "b"], "left_semi"
        )
        self._links.append(
            edges.join(existing_edges, ["a", "b"], "left_anti"), batch.step
        )

        changes, metrics = materialize_with_metrics(
            _to_member_rows(self._parts_reached(pairs)),
            staged,
            joined=count_if("is_new"),
            absorbed=expr("count_if(id != component)"),
            deposed=expr("count_if(NOT is_new AND id != component)"),
            largest=expr("coalesce(max(size), 0)"),
        )
        updates = changes.drop("is_new")
        prev_totals = Counter(self.members.notes)
        self.members.upsert(
            (
                updates.unionByName(self._followers(changes))
                if metrics["deposed"]
                else updates
            ),
            batch.step,
            batch_no=batch_no,
            links=self._links.stored_rows,
            vertices=prev_totals["vertices"] + metrics["joined"],
            components=prev_totals["components"]
            + metrics["joined"]
            - metrics["absorbed"],
            largest=max(prev_totals["largest"], metrics["largest"]),
        )

    def _parts_reached(self, pairs: DataFrame) -> DataFrame:
        """Return the new vertices and existing roots affected by ``pairs``, with their new root."""
        vertex_ids = pairs.selectExpr("explode(array(a, b)) AS id").distinct()
        membership = staged(self._stored(vertex_ids).select("id", "component"))
        contracted = pairs
        for endpoint in ("a", "b") if self.members.stored_rows else ():
            with_root = spread_join(
                contracted,
                membership.toDF(endpoint, "root"),
                [endpoint],
                "left",
                census=pairs,
            )
            contracted = with_root.withColumn(
                endpoint, coalesce("root", endpoint)
            ).select("a", "b")
        contracted, metrics = materialize_with_metrics(
            contracted.distinct(), staged, rows=count("*")
        )
        roots = component_roots(contracted, at_most=metrics["rows"])
        return (
            roots.join(self._stored(roots), "id", "left")
            .filter("component IS NULL OR component = id")
            .selectExpr(
                "id",
                "root",
                "coalesce(size, 1L) AS size",
                "component IS NULL AS is_new",
            )
        )

    def _stored(self, ids: DataFrame) -> DataFrame:
        ids, buckets = self.members.locate(ids.select("id"))
        return self.members.read(
            lambda members: members.join(ids, "id", "left_semi"), buckets
        )

    def _followers(self, changes: DataFrame) -> DataFrame:
        """Return the non-root members of merged components, reassigned to their new root."""
        root_mapping = changes.filter("NOT is_new AND id != component").selectExpr(
            "id AS component", "component AS successor"
        )
        # A replaced root never becomes a root again, so a row pointing to a current root is current.
        reassigned = self.members.read(
            lambda members: spread_join(
                members.filter("id != component"), root_mapping, ["component"]
            )
        )
        return reassigned.selectExpr("id", "successor AS component", "size")

    def result(self) -> DataFrame:
        schema = ", ".join(f"{name} bigint" for name in ("batch_no", *_GRAPH_TOTALS))
        return self.members.note_history(schema)


def _to_member_rows(parts: DataFrame) -> DataFrame:
    """Convert ``(id, root, size, is_new)`` rows to member rows, summing sizes onto each root."""
    stack_expr = "stack(2, id, 0L, is_new, root, size, false) AS (id, size, is_new)"
    return (
        parts.selectExpr("root", stack_expr)
        .groupBy("id", col("root").alias("component"))
        .agg(F.sum("size").alias("size"), bool_or("is_new").alias("is_new"))
    )
