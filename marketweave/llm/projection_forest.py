"""Random projection forest for approximate maximum inner product search on one vector shard."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from math import ceil, log2

import numpy as np


@dataclass(frozen=True)
class ForestSettings:
    """Forest size parameters and recall targets.

    The number of leaves needed to reach ``recall`` depends on the data, so each forest calibrates
    it against brute-force search on at most ``trial_queries`` queries. The same number of queries
    calibrates which regions of a large table to probe to reach ``region_recall``. Overall recall
    is the product of the two.
    """

    trees: int = 32
    leaf_size: int = 128
    recall: float = 0.96
    region_recall: float = 0.99
    trial_queries: int = 100
    seed: int = 0


class ProjectionForest:
    """Balanced trees that split points at the median along one random direction per level.

    The children of node ``n`` are ``2n`` and ``2n + 1``, and the root is 1.
    """

    def __init__(
        self,
        points: np.ndarray,
        num_trees: int,
        leaf_size: int,
        rng: np.random.Generator,
    ):
        self._depth = max(ceil(log2(len(points) / leaf_size)), 0)
        directions = rng.standard_normal(
            (num_trees, self._depth, points.shape[1]), np.float32
        )
        self._directions = directions / np.linalg.norm(
            directions, axis=2, keepdims=True
        )
        self._cuts, self._leaves = zip(
            *(
                build_tree(tree_directions @ points.T)
                for tree_directions in self._directions
            )
        )

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the point indices of each leaf across all trees, nearest to ``query`` first."""
        projections = (self._directions @ query).tolist()
        return (
            self._leaves[tree][leaf]
            for _, tree, leaf in nearest_leaves(projections, self._cuts)
        )


def nearest_leaves(
    projections: Sequence[Sequence[float]], thresholds: Sequence[Sequence[float]]
) -> Iterator[tuple[float, int, int]]:
    """Yield every ``(distance, tree, leaf)``, nearest first, given ``projections[tree][level]``.

    All trees share one priority queue. Each branch not taken is queued by the sum of squared
    distances from the query to the splitting hyperplanes crossed to reach it.
    """
    first_leaf = len(thresholds[0])
    queue = [(0.0, tree, 1) for tree in range(len(projections))]
    while queue:
        distance, tree, node = heapq.heappop(queue)
        while node < first_leaf:
            margin = projections[tree][node.bit_length() - 1] - thresholds[tree][node]
            node = 2 * node + 1 if margin > 0 else 2 * node
            heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
        yield distance, tree, node - first_leaf


def build_tree(projections: np.ndarray) -> tuple[list[float], list[np.ndarray]]:
    """Return a tree's per-node split thresholds and leaves, given ``projections[level, point]``."""
    thresholds = [0.0]
    nodes = [np.arange(projections.shape[1])]
    for level_projections in projections:
        children = []
        for indices in nodes:
            middle = len(indices) // 2
            partitioned = indices[np.argpartition(level_projections[indices], middle)]
            thresholds.append(float(level_projections[partitioned[middle]]))
            children += [partitioned[:middle], partitioned[middle:]]
        nodes = children
    return thresholds, nodes


class InnerProductIndex:
    """Index for top-``k`` inner product search over finite, non-zero vectors with unique ids.

    Identical vectors are deduplicated into one point. Each point is augmented with a coordinate
    that gives it unit norm, so the largest inner product is also the smallest distance. The search
    is calibrated on ``queries`` if provided, and otherwise on the indexed vectors.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        settings: ForestSettings,
        queries: np.ndarray | None = None,
    ):
        row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        _, self._rows, point_indices, counts = np.unique(
            row_bytes, return_index=True, return_inverse=True, return_counts=True
        )
        self._k, self._vectors = k, vectors
        self._ids = ids[np.lexsort((ids, point_indices))]
        self._first_id = np.cumsum(counts) - counts
        self._copies = counts

        norms = np.linalg.norm(vectors, axis=1)[self._rows]
        self._points = np.empty((len(norms), vectors.shape[1] + 1), np.float32)
        self._points[:, :-1] = vectors[self._rows] / norms.max()
        self._points[:, -1] = np.sqrt(1 - np.square(norms / norms.max()))
        rng = np.random.default_rng(settings.seed)
        self._forest = ProjectionForest(
            self._points, settings.trees, settings.leaf_size, rng
        )

        query_pool = vectors[self._rows] if queries is None else queries
        trial_queries = query_pool[
            rng.permutation(len(query_pool))[: settings.trial_queries]
        ]
        leaf_counts = np.concatenate(
            [
                self._leaves_needed(_normalize_and_augment(query))
                for query in trial_queries
            ]
        )
        self.leaf_budget = max(
            settings.trees, ceil(np.quantile(leaf_counts, settings.recall))
        )

    def _leaves_needed(self, query: np.ndarray) -> list[int]:
        """Return the number of leaves visited to find each true nearest neighbour of ``query``."""
        nearest = np.argsort(self._points @ query)[-self._k - 1 :]
        missing = np.zeros(len(self._points), bool)
        missing[nearest] = True
        leaf_counts = []
        for count, leaf in enumerate(self._forest.leaves(query), 1):
            leaf_counts += [count] * np.count_nonzero(missing[leaf])
            missing[leaf] = False
            if len(leaf_counts) == len(nearest):
                break
        return leaf_counts

    def candidates(self, vector: np.ndarray) -> np.ndarray:
        """Return the indices of points in the nearest ``leaf_budget`` leaves.

        Further leaves are visited as needed until more than ``k`` points, or all points, are found.
        """
        leaves = self._forest.leaves(_normalize_and_augment(vector))
        visited = np.zeros(len(self._points), bool)
        while np.count_nonzero(visited) < min(self._k + 1, len(visited)):
            visited[np.concatenate(list(islice(leaves, self.leaf_budget)))] = True
        return np.flatnonzero(visited)

    def search(
        self, query_id: int, vector: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return top-``k`` ids and exact scores, excluding ``query_id``; smaller ids win ties."""
        points = self.candidates(vector)
        # The float32 pass only prunes candidates below the cutoff by more than its rounding error.
        approx_scores = self._points.take(points, axis=0) @ _normalize_and_augment(
            vector
        )
        cutoff_index = max(len(approx_scores) - self._k - 1, 0)
        tolerance = 2 * (len(vector) + 2) * np.finfo(np.float32).eps
        points = points[
            approx_scores
            >= np.partition(approx_scores, cutoff_index)[cutoff_index] - tolerance
        ]
        # Sum left to right so that equal vectors get bit-identical scores in every shard.
        exact_scores = np.cumsum(self._vectors[self._rows[points]] * vector, axis=1)[
            :, -1
        ]

        counts = np.minimum(self._copies[points], self._k + 1)
        id_ranges = zip(self._first_id[points], counts)
        ids = np.concatenate(
            [self._ids[start : start + count] for start, count in id_ranges]
        )
        ids, scores = (
            ids[ids != query_id],
            np.repeat(exact_scores, counts)[ids != query_id],
        )
        top_k = np.lexsort((ids, -scores))[: self._k]
        return ids[top_k], scores[top_k]


def _normalize_and_augment(vector: np.ndarray) -> np.ndarray:
    return np.append(vector / np.linalg.norm(vector), 0).astype(np.float32)
