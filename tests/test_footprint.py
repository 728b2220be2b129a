"""Jobs keep shuffle and memory use low per input row without changing their results."""

import time
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, length, lit, spark_partition_id

from marketweave.algorithms import components, cores, paths, squares, walks
from marketweave.algorithms.blocks import BlockAdjacencyMatrix
from marketweave.algorithms.communities import detect_communities
from marketweave.algorithms.links import UndirectedGraph, build_edge_pairs, open_graph
from marketweave.jobs import activity, feed, streams
from marketweave.learning import recommendations
from marketweave.learning.embeddings import embeddings
from marketweave.operators import history, overlap, windows
from marketweave.operators.lists import explode_and_repartition
from marketweave.plans.explain import plan_stages
from marketweave.storage.table import Table
from marketweave.streaming import connectivity
from tests import brute_force
from tests.builders import (
    Event,
    time_after_noon,
    create_events_df,
    create_df,
    write_tables,
)
from tests.compare import assert_rows, collect_rows

EVENTS = [
    *[Event(user_id=f"usr_{n % 7}", product_id=f"prod_{n % 4}") for n in range(19)],
    *[Event(user_id=f"usr_fan{n}", seller_id=None) for n in range(6)],
    Event(user_id="usr_far", product_id="prod_far", seller_id="sel_far"),
    Event(user_id="usr_alone", product_id=None, seller_id=None),
]
GRAPH = brute_force.build_adjacency_graph(EVENTS)


@pytest.fixture
def blocked_graph(spark, monkeypatch):
    """Yield a multi-block graph that fails the test if `scatter` (one row per edge) is called."""
    monkeypatch.setattr("marketweave.session.MAX_ROWS_PER_TASK", 12)
    monkeypatch.setattr(
        UndirectedGraph, "scatter", lambda *_, **__: pytest.fail("a row per link")
    )
    with open_graph(build_edge_pairs(create_events_df(spark, EVENTS))) as graph:
        yield graph


def test_embeddings_batched_by_dimension_match_neighbour_means(
    blocked_graph, monkeypatch
):
    monkeypatch.setattr("marketweave.learning.embeddings.VALUES_PER_STEP", 1)
    noise_exprs = [
        f"xxhash64(0, id, 'x{n}') / 1e19 / greatest(links, 1)" for n in range(6)
    ]
    initial_rows = blocked_graph.vertices.selectExpr("name", *noise_exprs).collect()
    steps = [{name: np.array(vector) for name, *vector in initial_rows}]
    for _ in range(3):
        steps.append(
            {v: np.mean([steps[-1][w] for w in GRAPH[v] or [v]], axis=0) for v in GRAPH}
        )

    actual = dict(collect_rows(embeddings(blocked_graph, dimensions=6, steps=3)))
    assert actual.keys() == GRAPH.keys()
    for vertex, vector in actual.items():
        expected = steps[-1][vertex] + steps[-2][vertex]
        assert vector == pytest.approx(expected / np.linalg.norm(expected), abs=1e-6)


def test_step_shuffle_files_are_removed_after_checkpoint(spark, blocked_graph):
    matrix = BlockAdjacencyMatrix(blocked_graph)
    messages_df = matrix.load(blocked_graph.vertices.select("id", "links"))
    java_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    local_dirs = [Path(java_dir.getPath()) for java_dir in java_dirs]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    deadline = time.monotonic() + 10
    step_df = matrix.step(messages_df, lambda block: ({}, [block["links"]]))
    step_df.checkpoint()
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files


def test_detects_communities_without_scatter(blocked_graph):
    actual = dict(collect_rows(detect_communities(blocked_graph)))
    assert actual.keys() == GRAPH.keys()
    assert {v for v in actual if actual[v] == "prod_far"} == {
        "usr_far",
        "prod_far",
        "sel_far",
    }
    assert {v for v in actual if actual[v] == "usr_alone"} == {"usr_alone"}


def test_scores_seller_prospects_without_scatter(spark, blocked_graph):
    actual = collect_rows(
        walks.score_seller_prospects(blocked_graph, create_events_df(spark, EVENTS))
    )
    users = {event.user_id for event in EVENTS}
    expected = brute_force.pagerank_scores(GRAPH, {"sel_1": 1})
    assert_rows(
        [row[:2] for row in actual],
        [(u, bool(GRAPH[u] & GRAPH["sel_1"])) for u in users],
    )
    assert sum(abs(score - expected[user]) for user, _, score in actual) <= 0.001


def test_pagerank_does_not_build_directed_edge_table(blocked_graph):
    actual = dict(collect_rows(walks.compute_pagerank(blocked_graph), "id", "score"))
    expected = brute_force.pagerank_scores(GRAPH, dict.fromkeys(GRAPH, 1.0))
    assert actual == pytest.approx(expected, rel=0.001)
    assert "arcs" not in vars(blocked_graph)


@pytest.fixture
def block_steps(monkeypatch) -> list[tuple]:
    """Record the block count and output DataFrame of each `BlockAdjacencyMatrix.step` call."""
    calls = []
    original_step = BlockAdjacencyMatrix.step

    def spy_step(matrix, *args, **kwargs):
        messages_df = original_step(matrix, *args, **kwargs)
        calls.append((matrix.blocks, messages_df))
        return messages_df

    monkeypatch.setattr(BlockAdjacencyMatrix, "step", spy_step)
    return calls


def assert_pagerank_for_events(spark, events: list[Event]) -> None:
    neighbours = brute_force.build_adjacency_graph(events)
    expected = brute_force.pagerank_scores(neighbours, dict.fromkeys(neighbours, 1.0))
    with open_graph(build_edge_pairs(create_events_df(spark, events))) as graph:
        actual = dict(collect_rows(walks.compute_pagerank(graph), "id", "score"))
    assert actual == pytest.approx(expected, rel=0.001)


def test_pagerank_step_state_is_under_two_doubles_per_vertex(spark, block_steps):
    endpoints = np.random.default_rng(0).integers(2_000, size=(6_000, 2))
    events = [Event(user_id=f"usr_{a}", product_id=f"prod_{b}") for a, b in endpoints]
    assert_pagerank_for_events(spark, events)
    _, messages_df = block_steps[3]
    (state_bytes,) = (
        messages_df.filter("origin IS NULL").agg(F.sum(length("data"))).first()
    )
    assert state_bytes < 16 * len(brute_force.build_adjacency_graph(events))


def test_pagerank_caps_block_count_at_core_count_when_blocks_fit(
    spark, block_steps, monkeypatch
):
    monkeypatch.setattr("marketweave.session.MAX_ROWS_PER_TASK", 1)
    num_cores = spark.sparkContext.defaultParallelism
    assert_pagerank_for_events(
        spark, [*EVENTS, *(Event(user_id=f"usr_new{n}") for n in range(num_cores))]
    )
    assert {num_blocks for num_blocks, _ in block_steps} == {num_cores}


def test_compact_blocks_are_split_by_byte_size_and_keep_all_edges(
    blocked_graph, monkeypatch
):
    monkeypatch.setattr("marketweave.algorithms.blocks._LINKS_PER_DISPATCH", 5)
    monkeypatch.setattr("marketweave.algorithms.blocks._COMPACT_BLOCK_BYTES", 500)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    blocked_graph.vertices.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxRecordsPerBatch", 3
    )
    matrix = BlockAdjacencyMatrix(blocked_graph, "links", compact=True)
    assert matrix.blocks == 4

    ids_df = matrix.load(blocked_graph.vertices.select("id"))
    messages_df = matrix.step(
        ids_df, lambda block: ({"id": block["id"]}, [block["links"] + 2.0**-40])
    )
    sums_df = matrix.step(
        messages_df, lambda block: ({"id": block["id"], "sum": block["inflow"](0)}, [])
    )
    actual_df = blocked_graph.by_name(
        matrix.rows(sums_df.checkpoint(), "id bigint, sum double")
    )
    expected = {v: sum(len(GRAPH[w]) + 2.0**-40 for w in GRAPH[v]) for v in GRAPH}
    assert dict(collect_rows(actual_df)) == expected


def test_hot_key_aggregation_is_split_across_tasks_with_one_shuffle(spark, as_if_large):
    items_expr = "array(struct(id % 50 AS item), struct(50 + id % 50 AS item)) AS items"
    lists_df = spark.range(400).selectExpr("bigint(id < 0) AS key", items_expr)
    counts_df = (
        explode_and_repartition(lists_df, "key", lit(10**6), 800)
        .groupBy("key", "share", "item")
        .count()
    )
    assert plan_stages(counts_df)["physical"].count("Exchange") == 1
    assert_rows(counts_df.select("item", "count"), [(item, 8) for item in range(100)])
    assert counts_df.select("share").distinct().count() > 20


def test_scores_candidates_and_excludes_seen_products_in_one_shuffle(
    spark, monkeypatch
):
    baskets = {"u1": "ab", "u2": "abc", "u3": "bc", "u4": "a", "u5": "z"}
    rows = [
        (user, product, 1.0) for user, basket in baskets.items() for product in basket
    ]
    interactions_df = create_df(
        spark, rows, "user_id string, product_id string, weight double"
    )
    user_counts_df = interactions_df.groupBy("product_id").agg(
        count("*").alias("users")
    )
    related_pairs = [(*pair, 2) for pair in ("ab", "ba", "bc", "cb")]
    related_df = create_df(
        spark, related_pairs, "owner string, other string, common bigint"
    )
    monkeypatch.setattr(recommendations, "most_shared", lambda *_: related_df)

    scores_df = recommendations._score_candidates(interactions_df, user_counts_df)
    assert plan_stages(scores_df)["physical"].count(" Exchange ") == 1
    assert_rows(
        scores_df, [("u1", "c", 0.666667), ("u3", "a", 0.666667), ("u4", "b", 0.666667)]
    )


def test_betweenness_is_exact_without_scatter(blocked_graph):
    actual = dict(
        collect_rows(paths.estimate_betweenness(blocked_graph), "id", "betweenness")
    )
    assert actual == pytest.approx(brute_force.betweenness(GRAPH))


def test_core_numbers_are_exact_without_scatter(blocked_graph):
    actual = dict(collect_rows(cores.compute_core_numbers(blocked_graph), "id", "core"))
    assert actual == brute_force.core_numbers(GRAPH)


def test_four_cycle_counts_are_exact_with_chunked_and_sharded_lists(spark, monkeypatch):
    monkeypatch.setattr(squares, "NEIGHBOURS_PER_LIST", 2)
    monkeypatch.setattr("marketweave.operators.lists.LISTS_PER_SHARE", 2)
    graph = brute_force.build_adjacency_graph(
        event._replace(seller_id=None) for event in EVENTS
    )
    expected = Counter()
    for users in combinations(
        [vertex for vertex in graph if vertex.startswith("usr")], 2
    ):
        for products in combinations(graph[users[0]] & graph[users[1]], 2):
            expected.update(users + products)
    actual_df = squares.count_four_cycles(create_events_df(spark, EVENTS)).drop("type")
    assert_rows(actual_df, [(v, len(graph[v]), expected[v]) for v in graph if graph[v]])


@pytest.fixture
def proposals(monkeypatch) -> list[tuple]:
    """Record the infrequent-item overlap (`quiet`) of each candidate pair sent for verification."""
    overlap_counts = []
    original_count_common = overlap._count_common

    def spy_count_common(candidates_df, *args, **kwargs):
        overlap_counts.extend(collect_rows(candidates_df, "quiet"))
        return original_count_common(candidates_df, *args, **kwargs)

    monkeypatch.setattr(overlap, "_count_common", spy_count_common)
    return overlap_counts


@pytest.fixture
def passing_acquaintances(spark):
    """Return 30 three-item sets that all share one item. Only ``s0`` and ``s29`` share more."""
    rows = [
        (f"s{n}", item)
        for n in range(30)
        for item in ("all", f"a{n % 29}", f"b{n % 29}")
    ]
    return create_df(spark, rows, "set string, item string")


def test_most_shared_prunes_candidates_with_one_common_item(
    passing_acquaintances, proposals
):
    actual_df = overlap.most_shared(passing_acquaintances, "set", "item", k=5)
    assert_rows(actual_df, [("s0", 1, "s29", 3), ("s29", 1, "s0", 3)])
    assert proposals == [(3,)]


def test_local_components_respect_block_byte_limit_with_long_ids(spark):
    endpoint_exprs = [
        f"lpad(string(id + {offset}), 200, '0') AS {name}"
        for offset, name in enumerate("ab")
    ]
    chain_df = spark.range(25_000, numPartitions=1).selectExpr(*endpoint_exprs)
    roots_df = components._find_local_components(
        chain_df, block_rows=10**6, block_bytes=1 << 20
    )
    assert roots_df.agg(count_distinct("id"), count_distinct("root")).first() == (
        25_001,
        3,
    )


@pytest.fixture
def folder_writes(spark, monkeypatch) -> list[bool]:
    """Record whether each partitioned write uses small input splits and can skip sorting."""
    bounded_flags = []
    original_partition_by = DataFrameWriter.partitionBy

    def spy_partition_by(writer, *columns):
        if any(columns):
            skips_sort = (
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
            )
            bounded_flags.append(
                skips_sort and spark._jconf.filesMaxPartitionBytes() <= 8 << 20
            )
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    return bounded_flags


DELIVERIES = [
    Event(time_after_noon(30)),
    Event(time_after_noon(30), batch_no=1),
    Event(time_after_noon(0), batch_no=1),
]


def test_stream_deduplication_writes_replay_without_sorting(
    spark, tmp_path, folder_writes
):
    actual_df = streams.stream_drop_repeats(
        spark, write_tables(tmp_path, interactions=DELIVERIES)
    )
    assert_rows(
        actual_df.select("event_time", "first_batch_no"), [(time_after_noon(30), 0)]
    )
    assert folder_writes == [True]


def test_late_event_detection_writes_replay_without_sorting(
    spark, tmp_path, folder_writes
):
    actual_df = streams.stream_late_events(
        spark, write_tables(tmp_path, interactions=DELIVERIES)
    )
    assert_rows(
        actual_df.select("event_time", "batch_no", "mark"),
        [(time_after_noon(0), 1, time_after_noon(20))],
    )
    assert folder_writes == [True]


def test_late_events_are_appended_without_caching_the_batch(
    spark, tmp_path, monkeypatch
):
    cached_flags, original_append = [], Table.append

    def spy_append(table, df, *args, **kwargs):
        cached_flags.append("InMemoryRelation" in plan_stages(df)["physical"])
        original_append(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "append", spy_append)
    actual_df = streams.stream_late_events(
        spark, write_tables(tmp_path, interactions=DELIVERIES)
    )
    assert_rows(
        actual_df.select("event_time", "batch_no", "mark"),
        [(time_after_noon(0), 1, time_after_noon(20))],
    )
    assert cached_flags == [False, False]


def test_similar_sets_prunes_candidates_with_one_common_item(
    passing_acquaintances, proposals
):
    actual_df = overlap.similar_sets(
        passing_acquaintances, "set", "item", Fraction(2, 5), 3
    )
    assert_rows(actual_df, [("s0", "s29", 3, 1.0)])
    assert proposals == [(3,)]


def test_export_writes_from_small_splits_without_sorting(
    spark, tmp_path, folder_writes
):
    actual_df = feed.export_json_lines(
        spark, write_tables(tmp_path, interactions=DELIVERIES)
    )
    assert_rows(actual_df, [event[:-1] for event in DELIVERIES])
    assert folder_writes == [True]


def test_component_search_skips_edges_within_a_stored_component(
    spark, tmp_path, monkeypatch
):
    edge_counts = []

    def spy_component_roots(edges_df, **kwargs):
        edge_counts.append(edges_df.count())
        return components.component_roots(edges_df, **kwargs)

    monkeypatch.setattr(connectivity, "component_roots", spy_component_roots)
    events = [
        Event(
            user_id=f"usr_{user}",
            product_id=f"prod_{product}",
            batch_no=int(user != product),
        )
        for user in range(5)
        for product in range(5)
    ]
    actual_df = streams.stream_component_growth(
        spark, write_tables(tmp_path, interactions=events)
    )
    assert_rows(actual_df, [(0, 11, 10, 1, 11), (1, 11, 30, 1, 11)])
    assert edge_counts == [10, 1]


def test_window_counters_read_a_file_in_small_splits(spark, tmp_path, monkeypatch):
    events = [Event(time_after_noon(n), user_id=f"usr_{n}") for n in range(2_000)]
    tables = write_tables(tmp_path, interactions=events)
    parquet_path = tmp_path / "interactions.parquet"
    pq.write_table(pq.read_table(parquet_path), parquet_path, row_group_size=200)
    monkeypatch.setattr(
        "marketweave.session.HELD_SPLIT_BYTES", parquet_path.stat().st_size // 5
    )
    monkeypatch.setattr(windows, "window_counters", lambda df: df)

    partition_counts_df = (
        activity.window_kpis(spark, tables).groupBy(spark_partition_id()).count()
    )
    sizes = [size for (size,) in collect_rows(partition_counts_df, "count")]
    assert sum(sizes) == 2_000 and max(sizes) <= 600


def test_edge_changes_use_one_shuffle_and_one_sort(spark):
    events = [
        Event(time_after_noon(5 * (n % 2)), product_id=f"prod_{n}") for n in range(100)
    ]
    changes_df = history.edge_changes(create_events_df(spark, events))
    plan = plan_stages(changes_df)["physical"]
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    counts_df = changes_df.groupBy("slot_start", "change").count()
    assert_rows(
        counts_df,
        [
            (time_after_noon(0), "added", 100),
            (time_after_noon(5), "added", 100),
            (time_after_noon(5), "removed", 100),
        ],
    )
