"""Test set joins and graph algorithms against Python references on graphs with hubs, long chains and leaf nodes."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_df
from tests.compare import (
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from waymark.analytics import queries
from waymark.operators import graphs, sets, walks
from waymark.sources.scratch import stage

EDGES = "src string, dst string"
SETS = "owner string, element string"


def random_edges(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    edges = [rng.sample(range(2, 150), 2) for _ in range(170)]
    edges += [(hub, node) for hub in (0, 1) for node in rng.sample(range(2, 150), 25)]
    edges += [(node, node + 1) for node in range(149, 160)] + [
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    return sorted({tuple(sorted(map(str, edge))) for edge in edges})


def build_adjacency(edges) -> dict[str, set]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def reference_hop_distances(start: str, neighbours) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def reference_page_rank(edges) -> dict[str, float]:
    index = {node: position for position, node in enumerate(build_adjacency(edges))}
    transitions = np.zeros((len(index), len(index)))
    for src, dst in edges:
        transitions[index[dst], index[src]] = 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transitions, np.full(len(index), 0.15 / len(index))
    )
    return dict(zip(index, scores))


def reference_label_propagation(edges, seeds: dict) -> list[tuple]:
    neighbours = build_adjacency(edges)
    labels = dict(seeds)
    assignments = {}
    for iteration in count(1):
        vote_counts = {
            node: Counter(
                labels[neighbour] for neighbour in adjacent if neighbour in labels
            )
            for node, adjacent in neighbours.items()
            if node not in labels
        }
        winners = {
            node: min(votes.items(), key=lambda v: (-v[1], v[0]))
            for node, votes in vote_counts.items()
            if votes
        }
        if not winners:
            return sort_rows(
                (node, *assignments.get(node, [None] * 3))
                for node in neighbours
                if node not in seeds
            )
        for node, (label, votes) in winners.items():
            labels[node], assignments[node] = label, (label, iteration, votes)


def modularity(edges, community: dict) -> float:
    degree_sums = Counter(community[node] for edge in edges for node in edge)
    internal_edge_count = sum(community[src] == community[dst] for src, dst in edges)
    return internal_edge_count / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in degree_sums.values()
    )


@pytest.fixture
def owned() -> dict[str, set]:
    rng = random.Random(1)
    sets_by_owner = {
        str(n): {str(int(rng.random() ** 2 * 22)) for _ in range(rng.randint(1, 14))}
        for n in range(120)
    }
    return sets_by_owner | {
        "giant": set(map(str, range(500))),
        "copy": sets_by_owner["3"],
        "loner": set("abcdef"),
    }


def make_sets_df(spark, sets_by_owner):
    return make_df(
        spark,
        [
            (owner, element)
            for owner, elements in sets_by_owner.items()
            for element in elements
        ],
        SETS,
    )


def test_overlapping_pairs(spark, owned):
    overlaps = [
        (a, b, len(owned[a] & owned[b])) for a, b in combinations(sorted(owned), 2)
    ]
    assert collect_sorted_rows(
        sets.find_overlapping_pairs(make_sets_df(spark, owned))
    ) == [pair for pair in overlaps if pair[2] >= 2]


def test_element_shared_by_all_owners_adds_no_pairs(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "string(id) AS owner", "stack(2, 'all', string(id DIV 2)) AS element"
    )
    assert sets.find_overlapping_pairs(skewed_df).count() == 100_000


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 5), (0.3, 1), (1.0, 1)])
def test_similar_pairs_match_brute_force(spark, owned, threshold, min_size):
    eligible_owners = sorted(owner for owner in owned if len(owned[owner]) >= min_size)
    overlaps = [
        (a, b, len(owned[a] & owned[b])) for a, b in combinations(eligible_owners, 2)
    ]
    scored = [
        (a, b, shared_count, shared_count / len(owned[a] | owned[b]))
        for a, b, shared_count in overlaps
    ]
    actual = collect_sorted_rows(
        sets.find_similar_pairs(make_sets_df(spark, owned), threshold, min_size)
    )
    assert actual
    assert_same_rows(actual, [pair for pair in scored if pair[3] >= threshold])


def test_with_shared_count_keeps_pairs_without_a_set(spark, owned):
    pairs = make_df(
        spark,
        [("giant", "3"), ("loner", "giant"), ("3", "nobody"), ("x", "y")],
        "a string, b string",
    )
    actual = collect_sorted_rows(
        sets.with_shared_count(pairs, ["a", "b"], make_sets_df(spark, owned), "shared")
    )
    assert actual == [
        ("3", "nobody", 0),
        ("giant", "3", len(owned["3"])),
        ("loner", "giant", 0),
        ("x", "y", 0),
    ]


def test_connected_components_with_few_edges_per_task(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = (
        random_edges(2)
        + [(str(node), str(node + 1)) for node in range(1000, 1400)]
        + [("alone", "alone")]
    )
    neighbours = build_adjacency(edges)
    components = {
        node: reference_hop_distances(node, neighbours) for node in neighbours
    }
    expected = sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )
    assert (
        collect_sorted_rows(
            graphs.connected_components(
                make_df(session, edges, EDGES), arcs_per_merge=80
            )
        )
        == expected
    )


def test_triangle_counts(spark):
    edges = random_edges(3)
    neighbours = build_adjacency(edges)
    expected = sorted(
        (
            node,
            len(adjacent),
            sum(b in neighbours[a] for a, b in combinations(adjacent, 2)),
        )
        for node, adjacent in neighbours.items()
    )
    assert (
        collect_sorted_rows(graphs.count_triangles(make_df(spark, edges, EDGES)))
        == expected
    )


def test_detects_communities_in_ring_of_cliques_regardless_of_partitioning(spark):
    cliques = [[f"{clique}{member}" for member in range(6)] for clique in "abcdef"]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [
        (clique[0], next_clique[1])
        for clique, next_clique in zip(cliques, cliques[1:] + cliques[:1])
    ]
    expected = [(node, clique[0], 6) for clique in cliques for node in clique]
    assert (
        collect_sorted_rows(
            graphs.detect_communities(make_df(spark, edges[::-1], EDGES).repartition(5))
        )
        == expected
    )


def test_page_rank_with_hub_dangling_nodes_and_cycles(spark):
    rng = random.Random(4)
    edges = [edge[:: rng.choice([1, -1])] for edge in random_edges(4)]
    edges += [(f"fan {n}", "c0") for n in range(200)] + [
        (f"c{n}", f"c{(n + 1) % 4}") for n in range(4)
    ]
    actual = collect_sorted_rows(walks.page_rank(make_df(spark, edges, EDGES)))
    assert {node: score for node, _, score in actual} == pytest.approx(
        reference_page_rank(edges), rel=0.01
    )
    assert Counter({node: in_degree for node, in_degree, _ in actual}) == Counter(
        dst for _, dst in edges
    )
    assert sum(score for *_, score in actual) == pytest.approx(1)


@pytest.mark.parametrize(("hub_degree", "max_hops"), [(20, 6), (1, 5), (1000, 6)])
def test_shortest_path_lengths(spark, monkeypatch, hub_degree, max_hops):
    monkeypatch.setattr(walks, "HUBS_PER_WORD", 7)
    monkeypatch.setattr(walks, "EDGES_FOR_ONE_WORD", 50)
    edges = random_edges(5)
    neighbours, expected = build_adjacency(edges), []
    for src in ["0", "7", "42", "99", "155", "160", "200", "nobody"]:
        distances = {
            node: hops
            for node, hops in reference_hop_distances(src, neighbours).items()
            if hops <= max_hops
        }
        expected += [(src, dst, distances.get(dst)) for dst in neighbours if dst != src]
    pairs = make_df(spark, [row[:2] for row in expected], "one string, other string")
    assert collect_sorted_rows(
        walks.with_shortest_path_lengths(
            pairs, make_df(spark, edges, EDGES), max_hops, hub_degree
        )
    ) == sort_rows(expected)


def test_propagate_labels(spark):
    edges = random_edges(6)
    seeds = {"5": 10, "17": 9, "90": 10, "120": 2, "156": 3, "outsider": 1}
    actual = walks.propagate_labels(
        make_df(spark, edges, EDGES),
        make_df(spark, seeds.items(), "node string, label int"),
    )
    assert collect_sorted_rows(actual) == reference_label_propagation(edges, seeds)


class TestOnSampleData:
    @pytest.fixture
    def folder(self, data_root):
        return f"{data_root}/sf0.01"

    def test_user_influence(self, spark, folder):
        edges = fetch_sql_rows(
            folder,
            "SELECT DISTINCT user_id, message_to FROM {typed_events} WHERE user_id <> message_to",
        )
        actual = dict(
            collect_sorted_rows(
                queries.user_influence(spark, folder), "user_id", "score"
            )
        )
        assert actual == pytest.approx(reference_page_rank(edges), rel=0.01)

    def test_infer_user_zones(self, spark, folder):
        edges = fetch_sql_rows(
            folder, "SELECT user_left, user_right FROM {contact_pairs}"
        )
        seeds = dict(
            fetch_sql_rows(
                folder,
                "SELECT user_id, zone_id FROM {latest_positions} WHERE zone_id IS NOT NULL",
            )
        )
        assert collect_sorted_rows(
            queries.infer_user_zones(spark, folder)
        ) == reference_label_propagation(edges, seeds)

    def test_contact_communities(self, spark, folder):
        edges = fetch_sql_rows(
            folder, "SELECT user_left, user_right FROM {contact_pairs} WHERE two_way"
        )
        actual = collect_sorted_rows(queries.contact_communities(spark, folder))
        neighbours = build_adjacency(edges)
        community = {user: label for user, label, _ in actual}
        assert [user for user, *_ in actual] == sorted(neighbours)
        for user, label, size in actual:
            members = [node for node in community if community[node] == label]
            assert (label, size) == (min(members), len(members))
            assert label in reference_hop_distances(user, neighbours)
        assert modularity(edges, community) > 0.6


@pytest.mark.parametrize("ends", [("src", "dst"), ("dst", "src")])
def test_hub_edges_are_distributed_across_partitions_without_aqe(spark, ends):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    leaf_count = 400_000
    star_edges = stage(
        session.range(1, leaf_count + 1).selectExpr("0L", "id").toDF(*ends)
    )
    joined_edges = graphs.with_endpoint_values(
        star_edges, session.range(leaf_count + 1).selectExpr("id", "-id")
    )
    valid_edges = joined_edges.filter("src_value = -src AND dst_value = -dst")
    partition_sizes = [
        row_count
        for _, row_count in valid_edges.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == leaf_count
    assert max(partition_sizes) < leaf_count / 3
