"""Bounded sampling of training data, and an optimiser for fitting small models on the samples."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hashing ``keys``, so the result is independent of partitioning."""
    normalised_hash = F.xxhash64(*keys) / 2.0**64 + 0.5
    # Pre-filter so that each partition does not contribute ``max_rows`` candidates to the global limit.
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalised_hash <= fraction)
        .distinct()
        .orderBy(normalised_hash)
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for up to ``max_rows`` documents labelled 0 or 1."""
    int_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    sample = bounded_sample(
        int_labels.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1)),
        ["id"],
        max_rows,
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Keep one text per (id, label) so that duplicate ids cannot push the result over ``max_rows``.
    return (
        texts.join(F.broadcast(sample), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )


def minimise(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    n_steps: int,
    learning_rate: float,
) -> Weights:
    """Optimise ``weights`` with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = dict(weights)
    moment1 = {name: np.zeros_like(value) for name, value in weights.items()}
    moment2 = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, n_steps + 1):
        for name, gradient in gradient_fn(weights).items():
            moment1[name] += 0.1 * (gradient - moment1[name])
            moment2[name] += 0.001 * (gradient**2 - moment2[name])
            direction = (
                moment1[name]
                / (1 - 0.9**step)
                / (np.sqrt(moment2[name] / (1 - 0.999**step)) + 1e-8)
            )
            weights[name] = (
                weights[name] - learning_rate * (1 - (step - 1) / n_steps) * direction
            )
    return weights
