"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.operators.joins import lookup_join
from filingmill.storage.scratch import (
    Rolling,
    ScratchFolder,
    materialize_and_count,
    materialized,
)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge between ``a`` and ``b`` in both directions, preserving any other columns."""
    a, b = F.col("a"), F.col("b")
    endpoints = F.inline(F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b"))))
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ("a", "b"))
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map a column through a materialized ``node`` to ``label`` table, leaving unmatched values unchanged."""
    mapping = labels.select(F.col("node").alias(column), F.col("label").alias("_label"))
    joined_df = lookup_join(df, mapping, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Replace the ``label`` of each ``node`` with ``group`` (the smallest node with that label) and its ``size``."""
    result_folder = ScratchFolder(labels.sparkSession)
    labels = result_folder.store(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return lookup_join(labels, result_folder.store(groups), ["label"]).drop("label")


def build_star_edges(members: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Connect the smallest ``node`` of each ``group`` to its members, giving the same connectivity as all pairs."""
    centres = scratch.store(members.groupBy("group").agg(F.min("node").alias("a")))
    return lookup_join(members, centres, ["group"]).select(
        "a", F.col("node").alias("b")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its connected component's ``group`` (smallest node) and ``size``.

    Each iteration merges every node into a neighbour, removing a constant fraction of the nodes regardless of graph
    topology. Even a long chain therefore takes a logarithmic number of iterations, each on less data than the last.
    """
    spark = nodes.sparkSession
    with ScratchFolder(spark) as scratch, Rolling(spark) as checkpoints:
        mappings: list[DataFrame] = []
        edges, n_edges = materialize_and_count(
            _deduplicate_edges(edges), into=checkpoints
        )
        while n_edges:
            mappings.append(
                mapping := _choose_merges(edges, seed=len(mappings), into=scratch)
            )
            edges, n_edges = materialize_and_count(
                _deduplicate_edges(relabel(relabel(edges, "a", mapping), "b", mapping)),
                into=checkpoints,
            )
        labels = nodes.withColumn("label", F.col("node"))
        if mappings:
            # Compose the mappings in reverse, smallest first, so that the full node table is joined only once.
            composed_mapping = mappings.pop()
            for mapping in reversed(mappings):
                composed_mapping = checkpoints.store(
                    relabel(mapping, "label", composed_mapping)
                )
            labels = relabel(labels, "label", composed_mapping)
        return canonicalize_labels(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merges(edges: DataFrame, seed: int, into: ScratchFolder) -> DataFrame:
    """Point each node at its first neighbour in a random order, then follow a few pointers to find its merge target.

    Every pointer chain ends in a two-node cycle, so the smaller of two consecutive nodes is used as the label.
    """
    first_neighbour = F.min(F.struct(F.xxhash64(F.lit(seed), "b"), "b"))["b"]
    first_neighbours = (
        symmetrize_edges(edges)
        .groupBy(F.col("a").alias("node"))
        .agg(first_neighbour.alias("label"))
    )
    with materialized(first_neighbours) as pointers:
        targets = relabel(
            relabel(pointers, "label", pointers).withColumn("next", F.col("label")),
            "next",
            pointers,
        )
        return into.store(
            targets.select("node", F.least("label", "next").alias("label"))
        )
