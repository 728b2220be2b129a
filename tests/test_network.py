"""Test graph algorithms against brute force on a graph with a hub, a path, communities and isolated vertices."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from marketweave.algorithms import cores, walks
from marketweave.algorithms.communities import detect_communities
from marketweave.algorithms.components import find_connected_components
from marketweave.algorithms.links import build_edge_pairs, open_graph
from marketweave.jobs import network, streams
from marketweave.storage.table import Table
from tests import brute_force
from tests.awkward import make_edge_case_events
from tests.builders import Event, create_events_df, read_events, write_tables
from tests.compare import assert_rows, collect_rows
from tests.failures import run_with_failures


def make_community_events(name: str, size: int, batch_no: int = 0) -> list[Event]:
    """Return events in which every user interacts with every product of a single seller."""
    base_event = Event(seller_id=f"sel_{name}", batch_no=batch_no)
    return [
        base_event._replace(
            user_id=f"usr_{name}{user}", product_id=f"prod_{name}{product}"
        )
        for user in range(size)
        for product in range(size)
    ]


def make_edge_event(user_id: str, product_id: str, batch_no: int = 0) -> Event:
    """Return an event that creates a single user-product edge."""
    return Event(
        user_id=user_id, product_id=product_id, seller_id=None, batch_no=batch_no
    )


def make_path_events(length: int) -> list[Event]:
    """Return events that form a path of ``length`` edges starting at ``usr_c000``."""
    return [
        make_edge_event(f"usr_c{(n + 1) // 2:03}", f"prod_c{n // 2:03}")
        for n in range(length)
    ]


EVENTS = [
    *make_edge_case_events(),
    *[make_edge_event(f"usr_fan{n}", "prod_1") for n in range(30)],
    *make_path_events(4),
    make_edge_event("usr_c000", "prod_3", batch_no=4),
    *make_community_events("x", 3),
    *make_community_events("y", 4, batch_no=1),
    make_edge_event("usr_x0", "prod_y0", batch_no=10),
    make_edge_event("twin", "twin"),
]
GRAPH = brute_force.build_adjacency_graph(EVENTS)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("network"), interactions=EVENTS)


@pytest.fixture
def sharded_graph(spark, as_if_large):
    """Yield the test graph with multiple partitions and sharded hub vertices."""
    with open_graph(
        build_edge_pairs(create_events_df(spark, EVENTS)), hub_links=8
    ) as graph:
        assert graph.vertex("prod_1").first()["id"] in graph.shards
        yield graph


def label_components(graph: brute_force.Graph) -> list[tuple]:
    components = brute_force.connected_components(graph)
    return [
        (vertex, min(component), len(component))
        for component in components
        for vertex in component
    ]


def test_connected_components(spark, tables):
    assert_rows(network.connected_components(spark, tables), label_components(GRAPH))


def test_connected_components_merges_long_path_across_blocks(spark):
    events = [*EVENTS, *make_path_events(900)]
    result_df = find_connected_components(
        build_edge_pairs(create_events_df(spark, events)), block_rows=100
    )
    assert_rows(result_df, label_components(brute_force.build_adjacency_graph(events)))


def test_snapshot_components_are_computed_per_window(spark, tables):
    events_by_window = defaultdict(list)
    for event in EVENTS:
        if ts := event.event_time:
            events_by_window[
                ts.replace(minute=ts.minute // 5 * 5, second=0, microsecond=0)
            ].append(event)
    graphs = {
        start: brute_force.build_adjacency_graph(events)
        for start, events in events_by_window.items()
    }
    expected = [
        (
            start,
            min(component),
            len(component),
            brute_force.link_count(graph, component),
        )
        for start, graph in graphs.items()
        for component in brute_force.connected_components(graph)
    ]
    assert_rows(network.snapshot_components(spark, tables), expected)


def test_component_growth_recovers_from_failures(spark, tables, output):
    expected = []
    for batch_no in {event.batch_no for event in EVENTS}:
        graph = brute_force.build_adjacency_graph(
            event for event in EVENTS if event.batch_no <= batch_no
        )
        sizes = [
            len(component) for component in brute_force.connected_components(graph)
        ]
        edge_count = brute_force.link_count(graph, graph)
        expected.append((batch_no, len(graph), edge_count, len(sizes), max(sizes)))
    assert_rows(
        run_with_failures(streams.stream_component_growth, spark, tables, output),
        expected,
    )

    stored_components = defaultdict(set)
    for vertex, component_id in collect_rows(
        Table(spark, f"{output}/members").read(), "id", "component"
    ):
        stored_components[component_id].add(vertex)
    assert sorted(stored_components.values(), key=min) == sorted(
        brute_force.connected_components(GRAPH), key=min
    )


def assert_pagerank(result_df) -> None:
    expected = brute_force.pagerank_scores(GRAPH, dict.fromkeys(GRAPH, 1.0))
    assert_rows(
        result_df.select("id", "links"),
        [(vertex, len(GRAPH[vertex])) for vertex in GRAPH],
    )
    assert dict(collect_rows(result_df, "id", "score")) == pytest.approx(
        expected, rel=0.001
    )


def test_pagerank(spark, tables):
    assert_pagerank(network.pagerank_centrality(spark, tables))


def test_pagerank_with_sharded_hubs(sharded_graph):
    assert_pagerank(walks.compute_pagerank(sharded_graph))


def test_hash_collisions_do_not_merge_vertices(spark, tables, monkeypatch):
    def colliding_hash(name, attempt):
        return pmod(xxhash64(name, attempt), lit(4 * len(GRAPH)))

    monkeypatch.setattr("marketweave.algorithms.links._name_hash", colliding_hash)
    assert_pagerank(network.pagerank_centrality(spark, tables))


def test_seller_prospects(spark, tables):
    sellers = {event.seller_id for event in EVENTS} - {None}
    top_seller = min(sellers, key=lambda seller: (-len(GRAPH[seller]), seller))
    expected_scores = brute_force.pagerank_scores(GRAPH, {top_seller: 1.0})
    users = {event.user_id for event in EVENTS} - {None}

    rows = collect_rows(network.seller_prospects(spark, tables))
    expected_flags = [(user, bool(GRAPH[user] & GRAPH[top_seller])) for user in users]
    assert_rows([row[:2] for row in rows], expected_flags)
    scores = {user: score for user, _, score in rows}
    assert sum(abs(scores[user] - expected_scores[user]) for user in users) <= 0.001
    assert min(scores.values()) == scores["usr_far"] == scores["usr_alone"] == 0


def test_seller_prospects_is_empty_when_no_seller_has_edges(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        interactions=[Event(product_id=None), make_edge_event("usr_2", "prod_2")],
    )
    assert network.seller_prospects(spark, tables).collect() == []


def test_hubs_and_authorities(spark, tables):
    pairs = {(event.user_id, event.product_id) for event in EVENTS}
    edges = {pair for pair in pairs if None not in pair}
    users, products = (sorted(set(ids)) for ids in zip(*edges))
    adjacency = np.array(
        [[(user, product) in edges for product in products] for user in users], float
    )
    hub_scores = np.ones(len(users))
    for _ in range(10):
        authority_scores = hub_scores @ adjacency
        hub_scores = adjacency @ authority_scores
    vertex_groups = (
        ("User", users, hub_scores),
        ("Product", products, authority_scores),
    )
    expected = [
        (vertex_type, vertex, float(score / scores.max()))
        for vertex_type, ids, scores in vertex_groups
        for vertex, score in zip(ids, scores)
    ]
    assert_rows(network.hubs_and_authorities(spark, tables), expected)


EXPECTED_CORE_NUMBERS = [
    (vertex, len(GRAPH[vertex]), k)
    for vertex, k in brute_force.core_numbers(GRAPH).items()
]


def test_core_numbers(spark, tables):
    assert_rows(network.core_numbers(spark, tables), EXPECTED_CORE_NUMBERS)


def test_core_numbers_with_sharded_hubs(sharded_graph):
    assert_rows(cores.compute_core_numbers(sharded_graph), EXPECTED_CORE_NUMBERS)


def test_hops_from_top_vertex(spark, tables):
    hops, _ = brute_force.search(GRAPH, "prod_1")

    def find_predecessor(vertex: str) -> str | None:
        predecessors = [
            neighbour
            for neighbour in GRAPH[vertex]
            if hops.get(neighbour, 0) < hops.get(vertex, 0)
        ]
        return min(predecessors, default=None)

    expected = [
        (vertex, hops.get(vertex), find_predecessor(vertex)) for vertex in GRAPH
    ]
    assert_rows(network.hops_from_top_vertex(spark, tables), expected)


def test_betweenness_is_exact_when_every_vertex_is_a_pivot(spark, tmp_path):
    bridges = [
        make_edge_event("usr_x0", "prod_y0"),
        make_edge_event("usr_c000", "prod_x1"),
        make_edge_event("twin", "twin"),
    ]
    events = [
        *make_community_events("x", 3),
        *make_community_events("y", 2),
        *make_community_events("z", 2),
        *make_path_events(2),
        *bridges,
    ]
    result_df = network.betweenness_centrality(
        spark, write_tables(tmp_path, interactions=events)
    )
    expected = brute_force.betweenness(brute_force.build_adjacency_graph(events))
    assert dict(collect_rows(result_df, "id", "betweenness")) == pytest.approx(expected)


def test_sampled_betweenness_finds_most_central_vertex(spark, tables):
    estimated = dict(
        collect_rows(network.betweenness_centrality(spark, tables), "id", "betweenness")
    )
    exact = brute_force.betweenness(GRAPH)
    assert estimated.keys() == exact.keys()
    assert max(estimated, key=estimated.get) == "prod_1"
    assert estimated["prod_1"] == pytest.approx(exact["prod_1"], rel=0.3)
    assert all(estimated[vertex] == 0 for vertex in exact if exact[vertex] == 0)


def assert_valid_communities(
    graph: brute_force.Graph, community_by_vertex: dict[str, str]
) -> None:
    assert community_by_vertex.keys() == graph.keys()
    component_by_vertex = {
        vertex: label for vertex, label, _ in label_components(graph)
    }
    for vertex, label in community_by_vertex.items():
        assert label <= vertex and community_by_vertex[label] == label
        assert component_by_vertex[label] == component_by_vertex[vertex]


def test_communities_are_independent_of_partitioning(spark, tables, request):
    community_by_vertex = dict(
        collect_rows(network.interest_communities(spark, tables))
    )
    assert_valid_communities(GRAPH, community_by_vertex)
    assert (
        dict(collect_rows(detect_communities(request.getfixturevalue("sharded_graph"))))
        == community_by_vertex
    )


def test_communities_have_high_modularity_on_sample_data(spark, medium_sample):
    graph = brute_force.build_adjacency_graph(read_events(medium_sample))
    community_by_vertex = dict(
        collect_rows(network.interest_communities(spark, medium_sample))
    )
    assert_valid_communities(graph, community_by_vertex)
    assert brute_force.modularity(graph, community_by_vertex) >= 0.5


def test_embeddings_are_more_similar_within_than_across_communities(spark, tables):
    rows = collect_rows(network.vertex_embeddings(spark, tables), "id", "embedding")
    vectors = {vertex: np.array(vector) for vertex, vector in rows}
    assert vectors.keys() == GRAPH.keys()
    assert all(
        vector @ vector == pytest.approx(1, abs=1e-5) for vector in vectors.values()
    )

    similarities = defaultdict(list)
    for user_a, user_b in combinations(
        ["usr_x1", "usr_x2", "usr_y1", "usr_y2", "usr_y3"], 2
    ):
        similarities[user_a[:-1] == user_b[:-1]].append(
            vectors[user_a] @ vectors[user_b]
        )
    assert min(similarities[True]) > max(similarities[False]) + 0.2
    assert (
        vectors["usr_x1"] @ vectors["prod_x1"] > vectors["usr_x1"] @ vectors["prod_y1"]
    )


def test_embeddings_score_held_out_edges_above_random_pairs(
    spark, medium_sample, tmp_path
):
    events = read_events(medium_sample)
    train_events = [event for event in events if event.batch_no < 8]
    embeddings_df = network.vertex_embeddings(
        spark, write_tables(tmp_path, interactions=train_events)
    )
    vectors = dict(collect_rows(embeddings_df))
    train_graph = brute_force.build_adjacency_graph(train_events)
    pairs = {(event.user_id, event.product_id) for event in events}
    held_out_edges = sorted(
        (a, b)
        for a, b in pairs
        if a in train_graph and b in train_graph and b not in train_graph[a]
    )

    user_vectors, product_vectors = (
        np.array([vectors[vertex] for vertex in ids]) for ids in zip(*held_out_edges)
    )
    shuffled_vectors = np.random.default_rng(0).permutation(product_vectors)
    assert (
        (user_vectors * product_vectors).sum(axis=1)
        > (user_vectors * shuffled_vectors).sum(axis=1)
    ).mean() >= 0.7


def test_iterative_algorithms_preserve_caller_session_config(spark, tables):
    original_conf = spark.conf.getAll
    with open_graph(build_edge_pairs(create_events_df(spark, EVENTS))) as graph:
        assert (
            graph.vertices.sparkSession.conf.get("spark.sql.adaptive.enabled")
            == "false"
        )
        assert spark.conf.getAll == original_conf
    network.betweenness_centrality(spark, tables, pivots=2).createOrReplaceTempView(
        "bridges"
    )
    assert spark.table("bridges").count() == len(GRAPH)
