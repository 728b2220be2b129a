"""Approximate nearest neighbour search by inner product, using random projection forests.

A top-level tree partitions the vectors into ``regions`` and routes each query to nearby regions.
Within a region, vectors are hash-partitioned by id into size-limited shards and queries into
blocks, so skewed data cannot overload a task. Each shard's forest generates candidates, which are
scored exactly, and only the top ``k`` per query are emitted.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from marketweave.llm.projection_forest import ForestSettings, InnerProductIndex
from marketweave.llm.regions import assign_regions
from marketweave.llm.tasks import to_matrix
from marketweave.operators.ranking import top_k_per_group
from marketweave.storage.scratch import materialize_with_metrics, written

# Total vector components per shard or query block (32 MB of doubles).
SHARD_VALUES = 1 << 22

# Each task rebuilds its shard's forest, so it needs this many queries to amortise the cost.
_MIN_BLOCK_QUERIES = 1_000

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Materialize one finite, non-zero vector per id, with ``rows`` and ``values`` counts."""
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = (
        vectors.select(col("vec_id").cast("long"), "embedding")
        .filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )
    total_values = coalesce(F.sum("dimensions"), lit(0))
    return materialize_with_metrics(
        valid_vectors, written, rows=count("*"), values=total_values
    )


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("vec_id"), num_partitions_col)


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return explode(sequence(lit(0), col(num_partitions_col) - 1))


def _plan_partitions(
    vectors: DataFrame, queries: DataFrame, shard_values: int, cores_per_shard: int
) -> DataFrame:
    """Compute the number of vector ``shards`` and query ``blocks`` for each queried region."""
    min_partitions = F.ceil(F.sum("dimensions") / shard_values)
    parallelism = least(lit(cores_per_shard), floor(count("*") / _MIN_BLOCK_QUERIES))
    shard_counts = vectors.groupBy("region").agg(min_partitions.alias("shards"))
    block_counts = queries.groupBy("region").agg(
        greatest(min_partitions, parallelism).alias("blocks")
    )
    return written(shard_counts.join(block_counts, "region"))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, by largest inner product.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller id, and a query
    never matches its own id.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Duplicate ids keep the lexicographically largest vector. Only vectors of
    the same dimension are compared. The result is empty if either input is empty.
    """
    (valid_vectors, vector_stats), (query_df, query_stats) = _prepare_vectors(
        vectors
    ), _prepare_vectors(queries)
    num_shards = max(ceil(vector_stats["values"] / shard_values), 1)
    routed_vectors, routed_queries = assign_regions(
        valid_vectors, query_df, k, num_shards, settings
    )
    cores_per_shard = vectors.sparkSession.sparkContext.defaultParallelism // num_shards
    plan = broadcast(
        _plan_partitions(routed_vectors, routed_queries, shard_values, cores_per_shard)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        # Sort so that a retried task tunes its search on the same queries.
        block = block.sort_by("vec_id")
        vector_matrix, query_matrix = (
            to_matrix(table["embedding"].combine_chunks()) for table in (shard, block)
        )
        index = InnerProductIndex(
            shard["vec_id"].to_numpy(), vector_matrix, k, settings, query_matrix
        )
        query_ids = block["vec_id"].to_numpy()
        ids, scores = zip(*map(index.search, query_ids, query_matrix))
        hit_query_ids = np.repeat(query_ids, [len(hits) for hits in ids])
        return pa.table(
            [hit_query_ids, np.concatenate(ids), np.concatenate(scores)], _RESULT_SCHEMA
        )

    keys = "dimensions", "region", "shard", "block"
    vector_partition_cols = {
        "shard": _hash_partition_id("shards"),
        "block": _explode_partition_ids("blocks"),
    }
    query_partition_cols = {
        "shard": _explode_partition_ids("shards"),
        "block": _hash_partition_id("blocks"),
    }
    vector_df, query_df = (
        df.join(plan, "region").withColumns(cols).select(*keys, "vec_id", "embedding")
        for df, cols in (
            (routed_vectors, vector_partition_cols),
            (routed_queries, query_partition_cols),
        )
    )
    candidates = (
        vector_df.groupBy(*keys)
        .cogroup(query_df.groupBy(*keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    top_k = top_k_per_group(candidates, ["query_id"], k, [desc("score"), "vec_id"])
    return top_k.select("query_id", "rank", "vec_id", "score")
