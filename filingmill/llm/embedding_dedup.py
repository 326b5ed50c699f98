"""Find near-duplicate embeddings: generate candidates with an inverted multi-index, then verify by exact cosine."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingmill.llm import batches, columns, training
from filingmill.llm.linking import compute_spanning_edges, with_components
from filingmill.llm.multi_index import ROW_BATCH_SIZE, MultiIndex, normalize_rows
from filingmill.operators.joins import lookup_join
from filingmill.storage.scratch import materialize, materialize_and_count

VECTORS_PER_CELL = 4
SAMPLE_PER_CODEWORD = 8
# Cells in the same grid row are shuffled together in blocks of about this many indexed vectors ("residents"), so a
# query vector ("visitor") that probes several cells of a block is sent to that block only once.
BLOCK_RESIDENTS = 1024
# Blocks with more indexed or query vectors than these limits are split into tiles, verified by separate tasks.
TILE_RESIDENTS = 2048
TILE_VISITORS = 16_384
BLOCK_KEYS = ("dimension", "block")


def find_near_duplicate_groups(
    vectors_df: DataFrame,
    min_cosine: float = 0.95,
    target_recall: float = 0.99,
    max_sample_size: int = 32_768,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Match vectors with a cosine similarity of at least ``min_cosine`` and group them into connected components.

    The codebooks are fitted on at most ``max_sample_size`` distinct vectors, but every vector is indexed and queried.
    The search is calibrated so that pairs at exactly ``min_cosine`` are found at the rate ``target_recall``. Recall
    is higher for more similar pairs, and exact duplicates are always found. Pairs below the threshold never match.

    Returns one row per input row: the id, ``n_links`` (number of other rows matched directly), ``component_id`` (the
    smallest id in the component) and ``kept`` (whether the row has that id). Other input columns are ignored.
    Vectors that are null, empty or zero, or contain a null or non-finite element, match nothing, and vectors of
    different dimensions never match. Duplicate rows count as matches of each other. A null id can belong to a
    component like any other id but sorts last.
    """
    if not (0 < min_cosine <= 1 and 0 < target_recall <= 1):
        raise ValueError("The cosine and the recall must be above 0 and at most 1")
    keyed_df = _prepare_vectors(vectors_df, id_col, vector_col)
    distinct_df, n_distinct = materialize_and_count(_deduplicate_vectors(keyed_df))
    index = _fit_index(
        distinct_df, n_distinct, min_cosine, target_recall, max_sample_size
    )
    assigned_df = materialize(distinct_df.withColumn("cells", _probed_cells(index)))
    n_columns = len(index.second)
    block_width = math.ceil(
        BLOCK_RESIDENTS * len(index.first) * n_columns / max(n_distinct, 1)
    )
    blocks = F.transform("cells", lambda cell: cell - cell % n_columns % block_width)
    indexed_df = assigned_df.withColumn("block", blocks[0])
    queries_df = assigned_df.withColumn("block", F.explode(F.array_distinct(blocks)))
    matches_df = materialize(_verify_candidates(indexed_df, queries_df, min_cosine))

    edges_df = matches_df.select(F.col("node").alias("a"), F.col("linked").alias("b"))
    counts_df = matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    groups_df = with_components(distinct_df.drop("vector"), edges_df).join(
        counts_df, "node", "left"
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1
    groups_df = materialize(
        groups_df.select("digest", "component", n_links.alias("n_links"))
    )
    component_id = F.coalesce("component", "key")["id"]
    return lookup_join(keyed_df.drop("vector"), groups_df, ["digest"], "left").select(
        F.col("key.id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.id")).alias("kept"),
    )


def measure_recall(
    vectors_df: DataFrame,
    groups_df: DataFrame,
    min_cosine: float = 0.95,
    every: int = 20,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Return the recall of ``groups_df`` on rows whose id is divisible by ``every``, or 1 if they have no true matches.

    The ground truth comes from a tiled brute-force comparison of those rows with all rows. Ids must be unique.
    """
    valid_df = _prepare_vectors(vectors_df, id_col, vector_col).filter(
        _is_valid_vector(F.col("vector"))
    )
    single_cell = F.array(F.lit(0).cast("long"))
    nodes_df = valid_df.select(
        F.col("key").alias("node"), F.array(F.xxhash64("key")).alias("digest"), "vector"
    )
    nodes_df = nodes_df.withColumns(
        {"n_copies": F.lit(1), "cells": single_cell, "block": single_cell[0]}
    )
    matches_df = _verify_candidates(
        nodes_df, nodes_df.filter(F.col("node.id") % every == 0), min_cosine
    )
    n_true = matches_df.agg(F.sum("n_links")).first()[0]
    n_found = (
        groups_df.filter(F.col(id_col) % every == 0).agg(F.sum("n_links")).first()[0]
    )
    return n_found / n_true if n_true else 1.0


def _prepare_vectors(vectors_df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    digest = F.array(F.xxhash64(vector_col), F.xxhash64(F.size(vector_col), vector_col))
    key = columns.row_key(id_col, vector_col)
    return vectors_df.select(
        key.alias("key"), digest.alias("digest"), F.col(vector_col).alias("vector")
    )


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _deduplicate_vectors(keyed_df: DataFrame) -> DataFrame:
    """Return one row per distinct valid vector, so that exact duplicates add no search cost."""
    valid_df = keyed_df.filter(_is_valid_vector(F.col("vector")))
    return valid_df.groupBy("digest").agg(
        F.min("key").alias("node"),
        F.count("*").alias("n_copies"),
        F.first("vector").alias("vector"),
    )


def _fit_index(
    distinct_df: DataFrame,
    n_distinct: int,
    min_cosine: float,
    target_recall: float,
    max_sample_size: int,
) -> MultiIndex:
    if not n_distinct:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)), margin=0.0)
    sample = (
        training.bounded_sample(distinct_df, ["digest"], max_sample_size)
        .select("vector")
        .toArrow()["vector"]
    )
    sample = sample.combine_chunks()
    most_common_dim = np.bincount(sample.value_lengths().to_numpy()).argmax()
    n_codewords = math.ceil(
        min(math.sqrt(n_distinct / VECTORS_PER_CELL), len(sample) / SAMPLE_PER_CODEWORD)
    )
    return MultiIndex.fit(
        _to_normalized_matrix(sample, most_common_dim),
        n_codewords,
        min_cosine,
        target_recall,
    )


def _to_normalized_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return L2-normalized rows. Other dimensions are zero-padded or wrapped, which affects only cell assignment."""
    values, offsets = batches.list_values(vectors)
    lengths = np.diff(offsets)
    if (lengths != dimension).any():
        flat_indices = (
            batches.segment_ids(lengths) * dimension
            + batches.concat_ranges(0, lengths) % dimension
        )
        values = np.bincount(
            flat_indices, values / np.repeat(lengths, lengths), len(vectors) * dimension
        )
    return normalize_rows(values.reshape(len(vectors), dimension))


def _probed_cells(index: MultiIndex) -> Column:
    @F.arrow_udf("array<long>")
    def probe_cells(vector_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in vector_batches:
            for start in range(0, len(vectors), ROW_BATCH_SIZE):
                normalized = _to_normalized_matrix(
                    vectors[start : start + ROW_BATCH_SIZE], index.dimension
                )
                yield batches.list_array(*index.visit(normalized))

    return probe_cells("vector")


def _verify_candidates(
    indexed_df: DataFrame, queries_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Compare query vectors with the indexed vectors in the cells they probe.

    Each output row has a ``node``, a partial ``n_links`` count and a ``linked`` node in the same component.
    """
    tagged_df = indexed_df.withColumn("resident", F.lit(True)).unionByName(
        queries_df.withColumn("resident", F.lit(False))
    )
    tagged_df = tagged_df.withColumn("dimension", F.size("vector"))
    is_indexed = F.col("resident")
    tile_counts_df = tagged_df.groupBy(*BLOCK_KEYS).agg(
        F.ceil(F.count_if(is_indexed) / TILE_RESIDENTS).alias("n_rows"),
        F.ceil(F.count_if(~is_indexed) / TILE_VISITORS).alias("n_columns"),
    )
    skewed_df = materialize(
        tile_counts_df.filter(F.greatest("n_rows", "n_columns") > 1)
    )
    n_rows, n_columns = (F.greatest(name, F.lit(1)) for name in ("n_rows", "n_columns"))
    # Replicate indexed vectors across one tile row and queries across one tile column, so each pair is compared once.
    salt = F.xxhash64("digest")
    row_start = F.pmod(salt, n_rows) * n_columns
    row_tiles = F.sequence(row_start, row_start + n_columns - 1)
    column_tiles = F.sequence(
        F.pmod(salt, n_columns), n_rows * n_columns - 1, n_columns
    )
    tile = F.explode(F.when(is_indexed, row_tiles).otherwise(column_tiles))
    tiled_df = lookup_join(tagged_df, skewed_df, BLOCK_KEYS, "left").select(
        *tagged_df.columns, tile.alias("tile")
    )
    node_type = tagged_df.schema["node"].dataType
    schema = (
        StructType()
        .add("node", node_type)
        .add("linked", node_type)
        .add("n_links", "long")
    )
    return tiled_df.groupBy(*BLOCK_KEYS, "tile").applyInArrow(
        lambda table: _verify_tile(table, min_cosine), schema
    )


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    vectors = _to_normalized_matrix(
        tile["vector"].combine_chunks(), tile["dimension"][0].as_py()
    )
    cells, offsets = batches.list_values(tile["cells"].combine_chunks())
    digests = batches.list_values(tile["digest"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    digest_ids = np.unique(digests, axis=0, return_inverse=True)[1].ravel()
    n_copies = tile["n_copies"].to_numpy()
    assigned_cells = cells[offsets[:-1]]
    results = [np.empty((3, 0), np.int64)]
    for query_rows, indexed_rows in _iter_candidate_batches(
        cells, offsets, tile["resident"].to_numpy()
    ):
        matches = (vectors[query_rows] @ vectors[indexed_rows].T >= min_cosine) & (
            digest_ids[query_rows, None] != digest_ids[indexed_rows]
        )
        if not matches.any():
            continue
        row_mask = matches.any(axis=1)
        col_mask = matches.any(axis=0)
        query_rows = query_rows[row_mask]
        indexed_rows = indexed_rows[col_mask]
        matches = matches[np.ix_(row_mask, col_mask)]
        # Avoid double counting: a query counts every match, an indexed vector only those its own query will miss.
        one_way_matches = matches & ~_build_probe_mask(
            assigned_cells[query_rows], indexed_rows, cells, offsets
        )
        query_roots, indexed_roots = compute_spanning_edges(matches)
        results.append(
            np.stack(
                [
                    query_rows,
                    indexed_rows[query_roots],
                    matches @ n_copies[indexed_rows],
                ]
            )
        )
        results.append(
            np.stack(
                [
                    indexed_rows,
                    indexed_rows[indexed_roots],
                    n_copies[query_rows] @ one_way_matches,
                ]
            )
        )
    node_rows, matches, n_links = np.concatenate(results, axis=1)
    return pa.table(
        {
            "node": tile["node"].take(node_rows),
            "linked": tile["node"].take(matches),
            "n_links": n_links,
        }
    )


def _iter_candidate_batches(
    cells: np.ndarray, offsets: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each non-empty cell, yield batches of the query rows that probe it, along with its indexed rows."""
    assigned_cells = cells[offsets[:-1]]
    indexed_rows = np.flatnonzero(is_indexed)[np.argsort(assigned_cells[is_indexed])]
    probe_rows = batches.segment_ids(np.diff(offsets))
    probes = np.flatnonzero(~is_indexed[probe_rows])
    probes = probes[np.argsort(cells[probes])]
    probed_cells = cells[probes]
    for cell_start, cell_end in pairwise(
        batches.run_offsets(assigned_cells[indexed_rows])
    ):
        cell = assigned_cells[indexed_rows[cell_start]]
        probe_start, probe_end = np.searchsorted(probed_cells, [cell, cell + 1])
        for i in range(probe_start, probe_end, ROW_BATCH_SIZE):
            yield probe_rows[
                probes[i : min(i + ROW_BATCH_SIZE, probe_end)]
            ], indexed_rows[cell_start:cell_end]


def _build_probe_mask(
    target_cells: np.ndarray, rows: np.ndarray, cells: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix whose entry ``[i, j]`` is true if ``rows[j]`` probes ``target_cells[i]``."""
    unique_cells, inverse = np.unique(target_cells, return_inverse=True)
    n_probes = offsets[rows + 1] - offsets[rows]
    probed_cells = cells[batches.concat_ranges(offsets[rows], n_probes)]
    is_target = np.isin(probed_cells, unique_cells)
    mask = np.zeros((len(unique_cells), len(rows)), bool)
    mask[
        np.searchsorted(unique_cells, probed_cells[is_target]),
        batches.segment_ids(n_probes)[is_target],
    ] = True
    return mask[inverse]
