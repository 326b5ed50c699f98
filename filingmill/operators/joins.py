"""Joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.storage.locations import Location

# Approximate row count at which a key is hot, and the maximum number of hot keys handled separately.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
# Maximum on-disk size of a table to broadcast.
BROADCAST_BYTES = 10 * 2**20


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> Column | None:
    """Return a predicate that matches rows with hot keys, or None if there are none.

    Hot keys are estimated from a sample. The estimate affects only how work is distributed, never the results.
    """
    min_rows = min_rows or HOT_KEY_ROWS
    fraction = min(1.0, 100 / min_rows)
    key_hash = F.xxhash64(*keys)
    counts = (
        df.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=1)
        .groupBy("key_hash")
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def exclude_hot_keys(df: DataFrame, is_hot: Column | None) -> DataFrame:
    """Filter out the rows that match a predicate from ``find_hot_keys``."""
    return df if is_hot is None else df.filter(~is_hot)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input files of a materialized table, or any reduction of it, are small enough to broadcast."""
    files = df.inputFiles()
    remaining_bytes = BROADCAST_BYTES
    for folder in {file.rpartition("/")[0] for file in files}:
        remaining_bytes -= Location.from_encoded(df.sparkSession, folder).n_bytes()
        if remaining_bytes < 0:
            return False
    return bool(files)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left-sided join, salting hot keys to distribute their rows across all tasks.

    The salt is derived from the row's partition ID, which spreads even exact duplicates and is stable across
    task retries. The few hot-key rows in ``lookup_df`` are replicated once per salt.
    """
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    n_salts = F.when(is_hot, _get_shuffle_partitions(df)).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized lookup table: broadcast it if its files are small, otherwise shuffle and salt hot keys."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, find_hot_keys(df, keys), how)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_tiles: Column
) -> DataFrame:
    """Perform a many-to-many inner join, splitting each key's matches into an ``n_tiles`` by ``n_tiles`` grid.

    For a given key, ``n_tiles`` must have the same value on both sides. Where it is 1, no rows are replicated.
    """
    tile_keys = [*keys, "_row", "_column"]

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), n_tiles))
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), n_tiles.cast("bigint") - 1))
        )
        # The inputs are small relative to the output, so Spark would otherwise coalesce all tiles into a few tasks.
        return replicated_df.repartition(_get_shuffle_partitions(df), *tile_keys).hint(
            "merge"
        )

    return (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row"), tile_keys)
        .drop("_row", "_column")
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
