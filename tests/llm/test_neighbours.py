"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from marketweave.llm.jobs import similar_embeddings
from marketweave.llm.neighbours import find_nearest_neighbours
from marketweave.llm.projection_forest import ForestSettings, InnerProductIndex
from marketweave.llm.regions import assign_regions
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import create_corpus_df, read_table_rows, write_corpus_tables


def brute_force_knn(rows: list[tuple], k: int = 20) -> list[tuple]:
    ids = np.array([i for i, _ in rows])
    vectors = np.array([vec for _, vec in rows], np.float64)
    neighbours = []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[query]).sum(axis=1)
        top_k = [idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query][:k]
        neighbours += [
            (int(ids[query]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def assert_recall(actual: list[tuple], rows: list[tuple]) -> None:
    expected = {
        (query, neighbour): score
        for query, _, neighbour, score in brute_force_knn(rows)
    }
    hits = [
        (score, expected[q, neighbour])
        for q, _, neighbour, score in actual
        if (q, neighbour) in expected
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert np.allclose(*zip(*hits), rtol=1e-12, atol=0)
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


@pytest.mark.parametrize(
    "shape", ["unstructured", "uneven lengths", "a third are copies"]
)
def test_recall_across_multiple_shards(spark, shape):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(6_000, 24))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(6_000, 1))
    if shape == "a third are copies":
        vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.astype(np.float32).tolist()))
    embeddings = create_corpus_df(spark, rows, "embeddings")
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), 20, shard_values=60_000
    )
    assert_recall(collect_rows(result), rows)


def test_recall_on_sample_data(spark, medium_sample):
    rows = read_table_rows(medium_sample, "embeddings", "vec_id", "embedding")
    assert_recall(collect_rows(similar_embeddings(spark, medium_sample)), rows)


def test_index_prunes_candidates_for_clustered_vectors():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(800, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (40_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = InnerProductIndex(np.arange(40_000), vectors, 20, ForestSettings())
    assert len(index.candidates(vectors[0])) < 2_500
    assert index.search(0, vectors[0])[0].max() < 50


def generate_clustered_vectors(num_clusters: int) -> list[tuple]:
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(num_clusters, 32))
    vectors = (centres / np.linalg.norm(centres, axis=1, keepdims=True)).repeat(
        30, axis=0
    )
    vectors += rng.normal(0, 0.02, vectors.shape)
    return list(enumerate(vectors.astype(np.float32).tolist()))


def test_clustered_queries_probe_few_regions(spark):
    rows = generate_clustered_vectors(400)
    embeddings = create_corpus_df(spark, rows, "embeddings").selectExpr(
        "vec_id", "embedding", "32 AS dimensions"
    )
    queries = embeddings.filter("vec_id % 20 = 0")
    assignments, probes = assign_regions(embeddings, queries, 20, 64, ForestSettings())
    sizes = [size for _, size in collect_rows(assignments.groupBy("region").count())]
    assert (
        sum(sizes) == len(rows) and len(sizes) == 64 and max(sizes) < 3 * len(rows) / 64
    )
    assert probes.count() < 6 * queries.count()
    assert_recall(
        collect_rows(
            find_nearest_neighbours(embeddings, queries, 20, shard_values=6_000)
        ),
        rows,
    )


def test_returns_all_neighbours_with_tiny_regions_and_mixed_dimensions(spark):
    rng = np.random.default_rng(8)
    rows_4d = list(enumerate(rng.integers(1, 9, (15, 4)).tolist()))
    rows_6d = list(enumerate(rng.integers(1, 9, (5, 6)).tolist(), 20))
    embeddings = create_corpus_df(spark, [*rows_4d, *rows_6d], "embeddings")
    result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), 20, shard_values=4
    )
    assert_rows(result, [*brute_force_knn(rows_4d), *brute_force_knn(rows_6d)])


def test_handles_edge_case_rows_and_ties(spark, tmp_path):
    rows = [
        *[
            (0, [1, 0]),
            (0, [1, 0]),
            (3, [1, 5]),
            (2, [1, -5]),
            (1, [-2, 0]),
            (-20, [0, 1]),
        ],
        *[
            (20, None),
            (40, [0, 0]),
            (60, [1, None]),
            (80, [np.nan, 1]),
            (100, [1, -np.inf]),
        ],
        *[(120, []), (None, [9, 9]), (140, [1, 2, 3])],
    ]
    expected = [
        *[(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, -20, 0.0), (0, 4, 1, -2.0)],
        *[(-20, 1, 3, 5.0), (-20, 2, 0, 0.0), (-20, 3, 1, 0.0), (-20, 4, 2, -5.0)],
    ]
    assert_rows(
        similar_embeddings(spark, write_corpus_tables(tmp_path, embeddings=rows)),
        expected,
    )
