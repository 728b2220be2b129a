"""The undirected graph of users, sellers and products, partitioned for message passing."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from marketweave.functions.lookups import map_lookup
from marketweave.session import (
    MIN_ROWS_PER_TASK,
    REPEATED_PLAN_SETTINGS,
    bind_to_session,
    choose_partition_count,
    clone_session,
)
from marketweave.storage.scratch import checkpointed, materialize_with_metrics, written

ITERATION_SETTINGS = REPEATED_PLAN_SETTINGS | {
    # Adaptive execution would coalesce partitions at every step, causing a second shuffle.
    "spark.sql.adaptive.enabled": "false",
    # There are no filters to infer, and the cost of constraint propagation grows with plan size.
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_edge_pairs(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return distinct ``(*group_cols, a, b)`` linking each event's user and seller to its product.

    Edges have ``a < b``. If one endpoint is null or both are equal, the row has ``a = b``, which
    records the vertex without adding an edge.
    """
    pairs = events.selectExpr(
        *group_cols,
        """stack(2,
            least(user_id, product_id), greatest(user_id, product_id),
            least(seller_id, product_id), greatest(seller_id, product_id)
        ) AS (a, b)""",
    )
    return pairs.filter("a IS NOT NULL").distinct()


class UndirectedGraph:
    """A graph stored as ``vertices`` ``(id, name, links)`` and arcs (each edge in both directions).

    ``name`` is the original id from the events. Internally, vertices use a numeric surrogate key,
    ``id``, which joins and shuffles about twice as fast. The arcs are partitioned once and cached,
    so each iteration shuffles only values. To avoid skew, a hub with more arcs than half a
    partition is split into shards that each get a copy of its value. There are at most twice as
    many hubs as partitions, so the list of hubs is always small.
    """

    def __init__(
        self, pairs: DataFrame, link_count: int, num_partitions: int, hub_links: int
    ):
        self.link_count = link_count
        endpoints = pairs.selectExpr("stack(2, a, b, b, a) AS (name, other)")
        degrees = checkpointed(
            endpoints.groupBy("name").agg(expr("count_if(name != other) AS links"))
        )
        encode = _build_id_encoder(degrees)
        self.vertices = degrees.select(encode("name").alias("id"), "name", "links")

        hubs = self.vertices.filter(col("links") > hub_links).collect()
        self.shards = {hub["id"]: ceil(4 * hub["links"] / hub_links) for hub in hubs}
        self._shard_count = map_lookup(col("sender"), self.shards, default=1)
        self._keys = ["sender", "shard"] if self.shards else ["sender"]
        self._partitions = num_partitions
        self.links = pairs.filter("a != b").select(
            encode("a").alias("a"), encode("b").alias("b")
        )

    @cached_property
    def arcs(self) -> DataFrame:
        """Rows ``(sender, id, own)``: each edge in both directions, plus a self-loop per vertex."""
        edges = self.links.selectExpr(
            "stack(2, a, b, b, a) AS (sender, id)", "false AS own"
        )
        arcs = edges.unionByName(
            self.vertices.selectExpr("id AS sender", "id", "true AS own")
        )
        # The checkpoint preserves partitioning, so a lost cached partition is simply reloaded.
        partitioned = self._in_shards(arcs, "id").repartition(
            self._partitions, *self._keys
        )
        return checkpointed(partitioned.sortWithinPartitions("sender")).persist()

    def close(self) -> None:
        """Unpersist the arcs if they were cached."""
        if "arcs" in vars(self):
            self.arcs.unpersist()

    def vertex(self, name: str) -> DataFrame:
        """Return a single row with the ``id`` of the vertex with the given name."""
        return self.vertices.filter(col("name") == name).select("id")

    def scatter(self, values: DataFrame, to_self: bool = False) -> DataFrame:
        """Send each row of ``values`` from its vertex ``id`` to all of that vertex's neighbours.

        In the result, ``id`` is the destination and ``sender`` the source. With ``to_self``, a
        vertex also receives its own row, flagged ``own``, so its state survives an aggregation.
        """
        return self._join(
            self.arcs if to_self else self.arcs.filter("NOT own").drop("own"), values
        )

    def by_name(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Replace ``id`` in ``values`` with the vertex name. A ``left`` join keeps all vertices."""
        joined = self.vertices.select("id", "name").join(values, "id", how)
        return joined.drop("id").withColumnRenamed("name", "id")

    def _in_shards(self, df: DataFrame, hash_col: str) -> DataFrame:
        if not self.shards:
            return df
        return df.withColumn("shard", pmod(F.hash(hash_col), self._shard_count))

    def _join(self, df: DataFrame, values: DataFrame) -> DataFrame:
        messages = values.withColumnRenamed("id", "sender")
        if not self.shards:
            return df.join(messages.hint("shuffle_hash"), self._keys)
        messages = messages.withColumn(
            "shard", explode(sequence(lit(0), self._shard_count - 1))
        )
        return df.join(messages.hint("shuffle_hash"), self._keys).drop("shard")


def _name_hash(name: Column, salt: Column) -> Column:
    return xxhash64(name, salt)


def _build_id_encoder(names: DataFrame) -> Callable[[str], Column]:
    """Return a column function that maps each distinct ``name`` to a unique id without a join.

    The id is a 64-bit hash. Ten billion names produce about three collisions; these are detected
    here, and one name in each colliding pair is rehashed with a new salt until all ids are unique.
    """
    salts: Counter[str] = Counter()

    def encode(column: str) -> Column:
        return _name_hash(col(column), map_lookup(col(column), salts, default=0))

    while True:
        row_num = row_number().over(Window.partitionBy(encode("name")).orderBy("name"))
        collisions = names.withColumn("place", row_num).filter("place > 1").collect()
        if not collisions:
            return encode
        salts.update(row["name"] for row in collisions)


@contextmanager
def open_graph(
    pairs: DataFrame, hub_links: int | None = None
) -> Iterator[UndirectedGraph]:
    """Yield a graph built from distinct pairs. Checkpoint results before exiting the context.

    The graph uses a dedicated session with ``ITERATION_SETTINGS`` and the arcs' partition count;
    use ``bind_to_session`` to move a result back to the original session.
    ``hub_links`` overrides the degree threshold above which a vertex is sharded.
    """
    spark = pairs.sparkSession
    pairs, metrics = materialize_with_metrics(
        pairs, written, rows=count("*"), links=expr("count_if(a != b)")
    )
    num_partitions = choose_partition_count(spark, 2 * metrics["rows"])
    hub_links = hub_links or max(MIN_ROWS_PER_TASK, metrics["links"] // num_partitions)
    graph_session = clone_session(
        spark,
        ITERATION_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)},
    )
    graph = UndirectedGraph(
        bind_to_session(pairs, graph_session),
        metrics["links"],
        num_partitions,
        hub_links,
    )
    try:
        yield graph
    finally:
        graph.close()
