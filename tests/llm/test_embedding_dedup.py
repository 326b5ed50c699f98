"""Test the multi-index and near-duplicate grouping against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from filingmill.llm import embedding_dedup, queries
from filingmill.llm.embedding_dedup import measure_recall, find_near_duplicate_groups
from filingmill.llm.multi_index import MultiIndex, normalize_rows
from filingmill.sources.frames import local_frame
from tests.llm.support import connected_component_ids


def make_embeddings_df(spark, rows):
    return local_frame(
        spark,
        [(*row, 1, 1) for row in rows],
        "vec_id long, embedding array<float>, node int, kept int",
    )


def rotate_vectors(vectors, cosine, rng):
    directions = rng.normal(size=vectors.shape)
    directions = normalize_rows(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions


def expected_adjacency_matrix(vectors):
    unit_vectors = normalize_rows(vectors.astype(np.float32))
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_traversal_returns_cells_within_margin_ordered_by_distance():
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(500, 15)))
    index = MultiIndex.fit(vectors, 12, 0.9, 0.99)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells, offsets = index.visit(vectors)
    for vector, probed_cells in zip(vectors, np.split(cells, offsets[1:-1])):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        assert list(probed_cells) == list(
            np.argsort(distances)[: np.sum(distances - distances.min() <= index.margin)]
        )
    assert len(cells) < len(vectors) * len(centroids) / 4


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [
            originals,
            3 * rotate_vectors(originals[:1000], 0.9502, rng),
            rotate_vectors(originals[1000:], 0.9498, rng),
        ]
    )
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    groups_df = find_near_duplicate_groups(embeddings_df)
    actual = np.array([row.n_links for row in groups_df.orderBy("vec_id").collect()])
    expected = expected_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()
    assert measure_recall(embeddings_df, groups_df) == pytest.approx(
        actual[::20].sum() / expected[::20].sum()
    )


def test_tiling_gives_exact_counts_for_large_duplicate_clusters(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_RESIDENTS", 30)
    monkeypatch.setattr(embedding_dedup, "TILE_VISITORS", 70)
    monkeypatch.setattr(embedding_dedup, "BLOCK_RESIDENTS", 12)
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.normal(size=(300, 32)))
    chain = [
        math.cos(0.2 * step) * np.eye(32)[0] + math.sin(0.2 * step) * np.eye(32)[20]
        for step in range(12)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                originals,
                originals[[0] * 100],
                rotate_vectors(originals[[0] * 200], 0.995, rng),
                chain,
            ]
        )
    )
    adjacency = expected_adjacency_matrix(vectors)
    ids = list(range(len(vectors)))
    component_ids = connected_component_ids(ids, zip(*np.nonzero(adjacency)))
    actual = (
        find_near_duplicate_groups(
            make_embeddings_df(spark, enumerate(vectors.tolist()))
        )
        .orderBy("vec_id")
        .collect()
    )
    assert actual == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i) for i in ids
    ]


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e30, 2e30]),
        (21, [1.0, 2.0, 0.0]),
        (22, [2.0, 4.0, 0.0]),
    ]
    result_df = find_near_duplicate_groups(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors * 2), *valid_rows, (23, [-1.0, -2.0])]
        )
    )
    assert result_df.orderBy("vec_id").collect() == [
        (None, 2, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(14)),
        *[(20, 2, 20, True)] * 2,
        (21, 1, 21, True),
        (22, 1, 21, False),
        (23, 0, 23, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_embeddings_df(spark, [])).count() == 0


def test_query_keeps_dissimilar_vectors(spark, datasets):
    result_df = queries.embedding_groups(spark, datasets["sf0.001"])
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert result_df.filter("kept AND n_links = 0").count() == 500
