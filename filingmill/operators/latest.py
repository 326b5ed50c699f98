"""Deduplicate by key, keeping the latest row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.functions.hashing import sort_prefix_hash


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest row per key: the lexicographic maximum of the ``order`` columns, with nulls sorting lowest.

    The result contains the keys, the ``order`` columns and any aggregates in ``also``. Null is a valid key.
    Partial aggregation means each task shuffles one row per key, regardless of the number of duplicates.
    """
    aggregated_df = rows.groupBy(sort_prefix_hash(keys[0]), *keys).agg(
        F.max(F.struct(*order)).alias("_latest"), *also
    )
    extra_cols = aggregated_df.columns[aggregated_df.columns.index("_latest") + 1 :]
    return aggregated_df.select(*keys, "_latest.*", *extra_cols)
