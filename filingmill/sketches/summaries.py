"""Sketches of the raw table. Each is built per task and then merged, so key skew adds no extra cost."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.functions.dates import start_of_day, real_day, seconds_between
from filingmill.functions.text import is_digits
from filingmill.operators import bloom
from filingmill.sources.warehouse import Warehouse

# HyperLogLog with 2 ** 14 registers: 8 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


class DistinctCountSketches:
    """Stored per-date HLL sketches of filers and filings, for querying any period without scanning the raw table."""

    SCHEMA = "ds string, n_rows bigint, filers binary, filings binary"

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.snapshot_table("date_sketches", self.SCHEMA)

    def update(self, raw: DataFrame, dates: Collection[str] | None = None) -> None:
        """Rebuild the sketches from ``raw``. If ``dates`` is given, rebuild only those dates and keep the rest."""
        valid_rows = raw.withColumnRenamed("index_file_date", "ds").filter(
            is_digits(F.col("ds"), 8)
        )
        sketches = valid_rows.groupBy("ds").agg(
            F.count("*").alias("n_rows"),
            _distinct_sketch("cik").alias("filers"),
            _distinct_sketch("filename").alias("filings"),
        )
        if dates is not None:
            is_reloaded = F.col("ds").isin(list(dates))
            sketches = sketches.filter(is_reloaded).unionByName(
                self.table.read().filter(~is_reloaded)
            )
        self.table.replace(sketches)

    def by_period(self) -> DataFrame:
        """Return exact row counts and estimated distinct filers and filings for each date, each month and ``all``."""
        periods = F.explode(F.array("ds", F.substring("ds", 1, 6), F.lit("all")))
        return (
            self.table.read()
            .withColumn("period", periods)
            .groupBy("period")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.hll_sketch_estimate(F.hll_union_agg("filers")).alias("approx_filers"),
                F.hll_sketch_estimate(F.hll_union_agg("filings")).alias(
                    "approx_filings"
                ),
            )
        )


class FilenameBloomFilter:
    """A stored Bloom filter of loaded filenames, so that only possible duplicates need an exact check."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.snapshot_table("seen_filenames", bloom.FILTER_SCHEMA)

    def rebuild(self, raw: DataFrame) -> None:
        """Rebuild the filter from the filenames in ``raw``."""
        self.table.replace(bloom.build_filter(raw, "filename"))

    def screen(self, records: DataFrame) -> DataFrame:
        """Return ``n_records`` and a ``maybe_loaded`` flag (no false negatives) for each non-empty filename."""
        filenames = (
            records.filter(F.col("filename") != "")
            .groupBy("filename")
            .agg(F.count("*").alias("n_records"))
        )
        return bloom.probe_filter(
            filenames, "filename", self.table.read(), "maybe_loaded"
        )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find the frequent values of each string column, with ``approx_count`` and the column's exact ``n_values``.

    ``support`` is a fraction of the non-null rows. Values at or above it are always returned; values below half
    of it never are.
    """
    # A frequent-items sketch of this size keeps the frequency error below support / 4.
    max_tracked = math.ceil(20 / support)
    top_k = math.ceil(2 / support)
    values = df.unpivot([], list(columns), "column_name", "value").dropna(
        subset="value"
    )
    # Merge the partial sketches in two stages so that no single task has to process all of them.
    shards = values.groupBy(
        "column_name", (F.spark_partition_id() % 256).alias("shard")
    ).agg(
        F.count("*").alias("n_values"),
        F.expr(f"approx_top_k_accumulate(value, {max_tracked})").alias("sketch"),
    )
    merged = shards.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
        ).alias("top"),
    )
    estimates = merged.select(
        "column_name", F.inline("top").alias("value", "approx_count"), "n_values"
    )
    return estimates.filter(F.col("approx_count") >= 0.75 * support * F.col("n_values"))


def estimate_load_delay_quantiles(raw: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quantiles of the load delay for each form type.

    The delay is the number of seconds from the start of the filing day to ``loaded_at``.
    """
    delay = seconds_between(
        start_of_day(real_day(F.col("date_filed"))), F.col("loaded_at")
    )
    summary = (
        raw.dropna(subset="form_type")
        .withColumn("delay", delay)
        .groupBy("form_type")
        .agg(
            F.count("delay").alias("n_rows"),
            F.min("delay").alias("min_delay"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
            F.max("delay").alias("max_delay"),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    ]
    return summary.filter(F.col("n_rows") > 0).select(
        "form_type", "n_rows", "min_delay", *quantiles, "max_delay"
    )


def _distinct_sketch(column: str) -> Column:
    # Hash values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_BITS
    )
