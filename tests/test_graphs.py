"""Tests for the graph operators, using brute-force reference implementations and graphs with known structure."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from filingmill.network import queries
from filingmill.operators import joins
from filingmill.operators.affiliations import AffiliationGraph
from filingmill.operators.communities import communities
from filingmill.operators.components import connected_components
from filingmill.sources.frames import local_frame
from filingmill.storage import scratch
from tests.support import shuffled_rows


def search(adjacency, sources):
    """Map each reachable node to (hops, nearest source) using multi-source BFS. Ties go to the smallest source."""
    distances = {source: (0, source) for source in sources}
    frontier = list(distances)
    while frontier:
        candidates = sorted(
            (distances[node][0] + 1, distances[node][1], neighbor)
            for node in frontier
            for neighbor in adjacency[node]
        )
        frontier = {neighbor for *_, neighbor in candidates} - distances.keys()
        for hops, source, neighbor in candidates:
            distances.setdefault(neighbor, (hops, source))
    return distances


def get_communities_by_node(spark, groups):
    rows = [
        (group, node, len(members), 1.0)
        for group, members in enumerate(groups)
        for node in members
    ]
    communities_df = communities(
        local_frame(
            spark, rows, "group bigint, node bigint, size bigint, weight double"
        )
    )
    return {row.node: row.group for row in communities_df.collect()}


@pytest.mark.parametrize("crowd_size", [1, 6, 1000])
def test_results_are_independent_of_large_group_threshold(spark, crowd_size):
    rng = random.Random(4)
    groups = [
        range(30),
        range(20, 45),
        range(25, 35),
        range(150, 160),
        range(150, 160),
        [1, 2],
        [1, 40],
        [199],
    ]
    groups += [rng.sample(range(140), rng.choice([1, 2, 2, 3])) for _ in range(70)]
    adjacency = defaultdict(set)
    for members in groups:
        for node in members:
            adjacency[node] |= set(members) - {node}
    non_isolated = {
        node: neighbors for node, neighbors in adjacency.items() if neighbors
    }
    scores = dict.fromkeys(non_isolated, 1 / len(non_isolated))
    for _ in range(6):
        scores = {
            u: 0.15 / len(non_isolated)
            + 0.85 * sum(scores[v] / len(non_isolated[v]) for v in non_isolated[u])
            for u in non_isolated
        }
    reachable = {node: search(adjacency, [node]) for node in adjacency}

    rows = [
        (group, node) for group, members in enumerate(groups) for node in members
    ] * 2
    graph = AffiliationGraph(
        local_frame(spark, rows, "group bigint, node bigint"), crowd_size
    )
    assert dict(graph.degrees.collect()) == {
        node: len(neighbors) for node, neighbors in non_isolated.items()
    }
    assert {
        row.node: row.score for row in graph.page_rank(6).collect()
    } == pytest.approx(scores, rel=1e-9)
    components = {
        row.node: (row.group, row.size) for row in graph.components().collect()
    }
    assert components == {
        node: (min(component), len(component)) for node, component in reachable.items()
    }
    distances = graph.distances(
        local_frame(spark, [(44,), (2,), (199,)], "node bigint")
    ).collect()
    assert {row.node: (row.hops, row.source) for row in distances} == search(
        adjacency, [44, 2, 199]
    )
    pair_counts = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    assert {
        (row.a, row.b): row["count"] for row in graph.pairs().collect()
    } == pair_counts


def test_large_group_is_not_expanded_into_pairs(spark):
    large_group_df = spark.range(300_000).select(
        F.lit(0).alias("group"), F.col("id").alias("node")
    )
    graph = AffiliationGraph(
        large_group_df.union(
            local_frame(
                spark, [(1, 5), (1, -1), (2, 5), (2, 6)], "group int, node bigint"
            )
        )
    )
    assert dict(graph.degrees.groupBy("degree").count().collect()) == {
        299_999: 299_999,
        300_000: 1,
        1: 1,
    }


def test_each_long_path_forms_one_connected_component(spark):
    nodes_df = spark.range(5000).toDF("node")
    edges_df = (
        spark.range(4999)
        .select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
        .filter("a <> 3999")
    )
    assert sorted(
        connected_components(nodes_df, edges_df)
        .groupBy("group", "size")
        .count()
        .collect()
    ) == [
        (0, 4000, 4000),
        (4000, 1000, 1000),
    ]


def test_planted_communities_are_recovered(spark):
    rng = random.Random(5)
    clusters = [range(start, start + 12) for start in range(0, 96, 12)]
    edges = [
        pair
        for cluster in clusters
        for pair in combinations(cluster, 2)
        if rng.random() < 0.7
    ]
    edges += [(cluster[0], (cluster[5] + 12) % 96) for cluster in clusters]
    assert get_communities_by_node(spark, edges) == {
        node: cluster[0] for cluster in clusters for node in cluster
    }


def test_group_weighting_is_consistent_across_group_sizes(spark):
    large_groups = [
        range(start, start + size)
        for start, size in ((0, 128), (200, 129), (400, 3000))
    ]
    pairs = [(node, -node - 1) for group in large_groups for node in group]
    assert get_communities_by_node(spark, large_groups + pairs * 30) == {
        node: pair[1] for pair in pairs for node in pair
    }
    assert get_communities_by_node(spark, large_groups) == {
        node: group[0] for group in large_groups for node in group
    }


def test_community_detection_limits_shuffled_rows_on_large_graph(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100_000)
    groups = [range(start, start + 3) for start in range(0, 60, 3)] * 20
    with shuffled_rows(spark) as row_counts:
        assert get_communities_by_node(spark, groups) == {
            node: group[0] for group in groups for node in group
        }
    assert 0 < sum(row_counts) < 18 * sum(map(len, groups))


def test_community_detection_handles_skewed_node_and_group_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    groups = [range(6), range(10, 16), (0, 10), *((20, node) for node in range(21, 26))]
    # Nodes 0 and 10 share the highest-weight edge, so they merge first, then join one of their two large groups.
    expected = [range(1, 6), [0, *range(10, 16)], range(20, 26)]
    assert get_communities_by_node(spark, groups) == {
        node: members[0] for members in expected for node in members
    }


def test_iterations_keep_only_final_result_in_scratch_storage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    assert len(get_communities_by_node(spark, [(1, 2), (2, 3), (4, 5)])) == 5
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward"])
def test_communities_split_largest_component_along_weak_ties(spark, datasets, dataset):
    rows = queries.joint_filer_communities(spark, datasets[dataset]).collect()
    community_by_cik = {row.cik: row.community_cik for row in rows}
    pairs = queries.joint_filer_pairs(spark, datasets[dataset]).collect()
    adjacency = defaultdict(set)
    intra_community_adjacency = defaultdict(set)
    for a, b in [(row.cik_a, row.cik_b) for row in pairs] + [
        (row.cik_b, row.cik_a) for row in pairs
    ]:
        adjacency[a].add(b)
        intra_community_adjacency[a] |= (
            {b} if community_by_cik[a] == community_by_cik[b] else set()
        )

    assert community_by_cik.keys() == adjacency.keys()
    sizes = {row.community_cik: row.community_size for row in rows}
    assert sizes == {
        community_cik: len(search(intra_community_adjacency, [community_cik]))
        for community_cik in sizes
    }
    assert (
        max(sizes.values())
        < max(len(search(adjacency, [community_cik])) for community_cik in sizes) / 2
    )
    total_degree = 2 * len(pairs)
    community_degrees = Counter(
        community_by_cik[neighbor]
        for neighbors in adjacency.values()
        for neighbor in neighbors
    )
    modularity = sum(map(len, intra_community_adjacency.values())) / total_degree - sum(
        (degree / total_degree) ** 2 for degree in community_degrees.values()
    )
    assert modularity > (0.7 if dataset == "sf0.01" else 0.35)


def test_empty_dataset_yields_no_communities(spark, datasets):
    assert queries.joint_filer_communities(spark, datasets["empty"]).count() == 0
