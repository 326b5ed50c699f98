"""Group verified near-duplicate matches into connected components without enumerating every pair in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.operators.components import connected_components
from filingmill.storage.scratch import materialize


def compute_spanning_edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a bipartite adjacency matrix, return the smallest column index in its component.

    The result preserves the connectivity of the matrix with one edge per row and column. An isolated column maps to
    itself, and an isolated row maps to the number of columns.
    """
    n_columns = adjacency.shape[1]
    column_roots = np.arange(n_columns, dtype=np.int32)
    while True:
        row_roots = np.where(adjacency, column_roots, n_columns).min(axis=1)
        updated_roots = np.minimum(
            column_roots, np.where(adjacency, row_roots[:, None], n_columns).min(axis=0)
        )
        if np.array_equal(updated_roots, column_roots):
            return row_roots, column_roots
        column_roots = updated_roots[updated_roots]


def with_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node reachable through the ``(a, b)`` edges. Expects one row per ``node``."""
    edges_df = materialize(edges_df.filter(F.col("a") != F.col("b")))
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    joined_df = nodes_df.join(
        connected_components(endpoints_df, edges_df), "node", "left"
    )
    return joined_df.select(
        *nodes_df.columns, F.coalesce("group", "node").alias("component")
    )
