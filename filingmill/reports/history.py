"""Filing version history and point-in-time snapshots, derived from the raw table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmill.functions.dates import start_of_day
from filingmill.functions.hashing import sort_prefix_hash
from filingmill.operators.joins import find_hot_keys
from filingmill.operators.latest import latest_per_key
from filingmill.operators.sequences import long_value_periods, value_periods
from filingmill.plans.staging import dedup_order_columns
from filingmill.schema import FILING_VALUES


def filing_versions(raw_df: DataFrame) -> DataFrame:
    """Return every version of each filing with its validity interval in load time (SCD Type 2).

    Regular filenames need one shuffle. The history of a hot key is split into slices instead, to mitigate skew.
    """
    tiebreakers = [
        name for name in dedup_order_columns(raw_df.columns) if name != "loaded_at"
    ]

    def dedup_per_load(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["filename", "loaded_at"], tiebreakers)

    valid_df = raw_df.dropna(subset=["filename", "loaded_at"])
    is_hot_key = find_hot_keys(valid_df, ["filename"])
    regular_df = valid_df if is_hot_key is None else valid_df.filter(~is_hot_key)
    versions = value_periods(
        dedup_per_load(regular_df.repartition("filename")),
        ["filename"],
        "loaded_at",
        FILING_VALUES,
    )
    if is_hot_key is not None:
        hot_versions = long_value_periods(
            dedup_per_load(valid_df.filter(is_hot_key)),
            ["filename"],
            "loaded_at",
            FILING_VALUES,
        )
        versions = versions.unionByName(hot_versions)
    return versions.withColumnRenamed("period_no", "version_no")


def staging_snapshots(raw_df: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Count staged filings per form type as of the start of each cutoff date (``as_of``).

    The raw table is scanned once: a row counts from the first cutoff at or after its load until it is superseded.
    """
    if not cutoffs:
        raise ValueError("At least one cutoff is required")
    days = [F.lit(cutoff) for cutoff in sorted(set(cutoffs))]
    first_cutoff = F.coalesce(
        *(
            F.when(F.col("loaded_at") <= start_of_day(day), index)
            for index, day in enumerate(days)
        )
    )
    visible_df = raw_df.filter(F.col("loaded_at") <= start_of_day(days[-1])).withColumn(
        "since", first_cutoff
    )
    latest_df = latest_per_key(
        visible_df, ["filename", "since"], dedup_order_columns(raw_df.columns)
    )
    window = Window.partitionBy(sort_prefix_hash("filename"), "filename").orderBy(
        "since"
    )
    end_cutoff = F.lead("since", default=len(days)).over(window)
    intervals = (
        latest_df.withColumn("until", end_cutoff)
        .groupBy("form_type", "since", "until")
        .count()
    )
    as_of = F.explode(
        F.slice(F.array(*days), F.col("since") + 1, F.col("until") - F.col("since"))
    )
    return (
        intervals.withColumn("as_of", as_of)
        .groupBy("as_of", "form_type")
        .agg(F.sum("count").alias("n_filings"))
    )
