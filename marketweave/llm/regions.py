"""Coarse level of the vector search: a random projection tree partitions vectors into regions.

A query probes only the regions within a search radius, which is calibrated on the exact nearest
neighbours of sample queries over all rows. On clustered data a query therefore probes a few regions
regardless of the total; on unclustered data it probes as many as the target recall requires.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    lit,
    xxhash64,
)

from marketweave.llm.projection_forest import ForestSettings, build_tree, nearest_leaves
from marketweave.llm.tasks import to_matrix, broadcast_factory
from marketweave.operators.ranking import top_k_per_group
from marketweave.storage.scratch import written

# The tree and all per-region tables are broadcast, so the region count is capped at 2**MAX_DEPTH.
# A region that is still too large is split into several shards.
MAX_DEPTH = 14

# Split thresholds are the medians of a sample with this many rows per region. Only the projections
# are collected to the driver (60 MB at maximum depth).
SAMPLE_PER_REGION = 32


@dataclass(frozen=True)
class RegionTree:
    """A tree with one unit direction per level and one split threshold per node.

    A vector's region depends only on its direction, not its magnitude.
    """

    directions: np.ndarray
    cuts: np.ndarray

    def regions(self, vectors: np.ndarray) -> np.ndarray:
        """Return the region id of each vector."""
        nodes = np.ones(len(vectors), np.int64)
        for projections in _project_vectors(vectors, self.directions).T:
            nodes = 2 * nodes + (projections > self.cuts[nodes])
        return nodes - len(self.cuts)

    def around(self, vector: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield ``(distance, region id)`` for every region, nearest first."""
        projections = _project_vectors(vector[None], self.directions).tolist()
        return (
            (distance, leaf)
            for distance, _, leaf in nearest_leaves(projections, [self.cuts])
        )


def _project_vectors(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    # Round so that duplicate vectors on a split boundary all fall on the same side.
    return (
        vectors @ directions.T / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).round(9)


def _fit_tree(
    vectors: DataFrame, n_rows: int, n_dims: int, depth: int, seed: int
) -> RegionTree:
    directions = np.random.default_rng([seed, depth]).standard_normal((depth, n_dims))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    @arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(_project_vectors(to_matrix(embeddings), directions)))

    stride = ceil(n_rows / (SAMPLE_PER_REGION << depth))
    sample = vectors.filter(xxhash64("vec_id", lit(seed)) % stride == 0)
    projections = (
        sample.select(project("embedding")).toArrow()[0].combine_chunks().flatten()
    )
    # Every split needs a row on each side, so repeat the sample if it is too small.
    projections = np.resize(
        projections.to_numpy(), (max(len(projections) // depth, 1 << depth), depth)
    )
    return RegionTree(directions, np.array(build_tree(projections.T)[0]))


def _estimate_search_radius(
    tree: RegionTree, assigned: DataFrame, trials: pa.Table, k: int, recall: float
) -> float:
    """Estimate the radius that covers a ``recall`` fraction of the trials' exact neighbours."""
    if not len(trials):
        return 0.0
    query_ids = trials["vec_id"].to_numpy()
    queries = to_matrix(trials["embedding"].combine_chunks())

    def find_batch_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = queries @ to_matrix(batch["embedding"]).T
            count = min(k + 1, len(batch))
            top_idx = np.argpartition(-scores, count - 1)[:, :count].ravel()
            trial = np.repeat(np.arange(len(query_ids)), count)
            columns = {"trial": trial, "region": batch["region"].take(top_idx)}
            not_self = batch["vec_id"].to_numpy()[top_idx] != query_ids[trial]
            yield pa.record_batch({**columns, "score": scores[trial, top_idx]}).filter(
                not_self
            )

    scored = assigned.mapInArrow(
        find_batch_top_k, "trial long, region long, score double"
    )
    nearest = top_k_per_group(scored, ["trial"], k, [desc("score"), "region"])
    distances = [0.0]
    for trial, regions in (
        nearest.groupBy("trial").agg(collect_list("region")).collect()
    ):
        expected_count = len(distances) + len(regions)
        for distance, region in tree.around(queries[trial]):
            distances += [distance] * regions.count(region)
            if len(distances) == expected_count:
                break
    return float(np.quantile(distances, recall, method="higher"))


def assign_regions(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    n_regions: int,
    settings: ForestSettings,
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector a ``region`` and expand each query to one row per region to probe.

    Both inputs need ``vec_id``, a finite non-zero ``embedding`` and its ``dimensions``. About
    ``n_regions`` regions are created. A query's regions contain more than ``k`` vectors in total,
    or all available vectors. Only vectors with the most common dimensionality are partitioned;
    vectors and queries of any other dimensionality go to region 0.
    """
    default_region = lit(0).cast("long")
    if n_regions <= 1:
        return vectors.withColumn("region", default_region), queries.withColumn(
            "region", default_region
        )
    dim_counts = vectors.groupBy("dimensions").count()
    n_dims, n_rows = dim_counts.orderBy(desc("count"), "dimensions").first()
    dims_match = col("dimensions") == n_dims
    depth = min(ceil(log2(n_regions)), MAX_DEPTH)
    tree = _fit_tree(vectors.filter(dims_match), n_rows, n_dims, depth, settings.seed)
    get_tree = broadcast_factory(vectors.sparkSession, lambda: tree)

    @arrow_udf("long")
    def find_region(embeddings: pa.Array) -> pa.Array:
        return pa.array(get_tree().regions(to_matrix(embeddings)))

    assigned = written(
        vectors.filter(dims_match).withColumn("region", find_region("embedding"))
    )
    region_sizes = dict(assigned.groupBy("region").count().collect())
    trials = (
        queries.filter(dims_match)
        .orderBy(xxhash64("vec_id"))
        .limit(settings.trial_queries)
    )
    radius = _estimate_search_radius(
        tree, assigned, trials.toArrow(), k, settings.region_recall
    )

    def iter_probe_regions(vector: np.ndarray) -> Iterator[int]:
        n_candidates = 0
        for distance, region in get_tree().around(vector):
            if distance > radius and n_candidates > k:
                return
            n_candidates += region_sizes.get(region, 0)
            yield region

    @arrow_udf("array<long>")
    def plan_probes(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_probe_regions(vector)) for vector in to_matrix(embeddings)]
        )

    probe_plans = written(
        queries.filter(dims_match).withColumn("region", plan_probes("embedding"))
    )
    probes = probe_plans.withColumn("region", explode("region"))
    return (
        assigned.unionByName(
            vectors.filter(~dims_match).withColumn("region", default_region)
        ),
        probes.unionByName(
            queries.filter(~dims_match).withColumn("region", default_region)
        ),
    )
