"""Profile the raw table and measure the effect of deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.functions.text import is_blank, is_digits
from filingmill.operators.joins import lookup_join
from filingmill.operators.latest import latest_per_key
from filingmill.operators.ranking import mode_from_counts
from filingmill.schema import FILING_VALUES
from filingmill.sources.archive import Archive, object_key
from filingmill.sources.frames import local_frame
from filingmill.storage.scratch import materialize


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and distinct counts, length range and mode for each text column in one scan."""
    value, row_count = F.col("value"), F.col("count")
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    profiles = value_counts.groupBy("column_name").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(F.when(value.isNull(), row_count)).alias("n_null"),
        F.sum(F.when(is_blank(value), row_count)).alias("n_blank"),
        F.count(value).alias("n_distinct"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        mode_from_counts("value", "count").alias("top_value"),
        F.max(F.when(value.isNotNull(), row_count)).alias("top_count"),
    )
    names_df = local_frame(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(profiles, "column_name", "left").fillna(
        0, ["n_rows", "n_null", "n_blank", "n_distinct"]
    )


def reconcile_dedup_counts(raw_df: DataFrame) -> DataFrame:
    """Return a single row reconciling the raw and staging row counts."""
    has_filename = F.col("filename").isNotNull()
    row_count = F.col("count")
    raw_rows = F.coalesce(F.sum(row_count), F.lit(0))
    return (
        raw_df.groupBy("filename")
        .count()
        .agg(
            raw_rows.alias("raw_rows"),
            F.coalesce(F.sum(F.when(~has_filename, row_count)), F.lit(0)).alias(
                "null_filenames"
            ),
            F.count("filename").alias("distinct_filenames"),
            (raw_rows - F.count("filename")).alias("duplicate_surplus"),
            F.count_if(has_filename & (row_count > 1)).alias("repeated_filenames"),
            F.count("*").alias("staged_rows"),
            (F.count("*") < raw_rows).alias("strictly_fewer"),
        )
    )


def repeated_filenames(raw_df: DataFrame) -> DataFrame:
    """Find duplicate filenames, flagged as ``conflicting`` if their values differ and deduplication loses data.

    Most filenames are unique, so they are filtered out by hash first and only candidates are compared in full.
    """
    hashed_df = raw_df.dropna(subset="filename").withColumn(
        "filename_hash", F.xxhash64("filename")
    )
    duplicate_hashes = (
        hashed_df.groupBy("filename_hash")
        .count()
        .filter(F.col("count") > 1)
        .select("filename_hash")
    )
    return (
        lookup_join(
            hashed_df, materialize(duplicate_hashes), ["filename_hash"], "left_semi"
        )
        .groupBy("filename")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("index_file_date").alias("n_index_dates"),
            F.count_distinct("cik").alias("n_ciks"),
            F.count_distinct(F.struct(*FILING_VALUES)).alias("n_variants"),
        )
        .filter(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_variants") > 1)
    )


def trace_load_lineage(raw_df: DataFrame, archive: Archive) -> DataFrame:
    """Trace each index date to its source file and load times, and count how many of its rows reach staging."""
    ds = F.col("index_file_date")
    load_stats = raw_df.groupBy(ds).agg(
        F.count("*").alias("raw_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    # Load time and index date determine which date's row deduplication keeps, so other columns can be pruned.
    latest_df = latest_per_key(raw_df, ["filename"], ["loaded_at", "index_file_date"])
    staged_counts = latest_df.groupBy(ds.alias("winning_date")).count()
    file_dates = archive.files().select(F.col("ds").alias("file_date"))
    lineage_df = load_stats.join(
        staged_counts, ds.eqNullSafe(F.col("winning_date")), "left"
    )
    lineage_df = lineage_df.join(file_dates, ds == F.col("file_date"), "left")
    staged_rows = F.coalesce("count", F.lit(0))
    return lineage_df.select(
        ds,
        F.when(is_digits(ds, 8), object_key(ds)).alias("source_key"),
        F.col("file_date").isNotNull().alias("archived"),
        "raw_rows",
        staged_rows.alias("staged_rows"),
        (F.col("raw_rows") - staged_rows).alias("superseded_rows"),
        "first_loaded_at",
        "last_loaded_at",
    )
