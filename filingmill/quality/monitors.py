"""Monitor daily loads for freshness, missing dates, volume anomalies and form type drift.

Each monitor first aggregates the raw table by day, so its unpartitioned windows process only one row per day.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmill.functions.dates import (
    format_date_key,
    start_of_day,
    ceil_to_date,
    real_day,
    utc_literal,
    business_day_index,
    seconds_between,
)
from filingmill.quality.gates import LOW_VOLUME_THRESHOLD
from filingmill.sources.archive import Archive
from filingmill.sources.frames import calendar

STALE_AFTER = timedelta(days=7)
# Number of preceding loaded days in the rolling baseline.
BASELINE_DAYS = 20


def daily_counts(raw_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_rows`` per ``index_day`` and ``group_cols``, excluding rows without a valid index date."""
    # A valid-date filter would be pushed below the aggregate and parse every row; exploding parses each date once.
    index_day = real_day(F.col("index_file_date"))
    counts_df = raw_df.groupBy("index_file_date", *group_cols).agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.select(
        F.explode(F.array_compact(F.array(index_day))).alias("index_day"),
        *group_cols,
        "n_rows",
    )


def check_freshness(
    raw_df: DataFrame, now: datetime, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return one row of ``newest_load``, ``age_seconds`` and ``status`` (warn if stale), ignoring loads after ``now``."""
    latest_load_df = raw_df.filter(F.col("loaded_at") <= utc_literal(now)).agg(
        F.max("loaded_at").alias("newest_load")
    )
    return _add_freshness_status(latest_load_df, utc_literal(now), stale_after)


def freshness_history(
    raw_df: DataFrame,
    start_date: date,
    end_date: date,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Return the ``check_freshness`` result at the start of each ``as_of`` day in the inclusive date range."""
    effective_date = F.greatest(ceil_to_date(F.col("loaded_at")), F.lit(start_date))
    loads_df = raw_df.groupBy(effective_date.alias("day")).agg(
        F.max("loaded_at").alias("loaded_at")
    )
    daily_df = calendar(raw_df.sparkSession, start_date, end_date).join(
        loads_df, "day", "left"
    )
    latest_load = F.max("loaded_at").over(Window.orderBy("day"))
    history_df = daily_df.select(
        F.col("day").alias("as_of"), latest_load.alias("newest_load")
    )
    return _add_freshness_status(history_df, start_of_day(F.col("as_of")), stale_after)


def find_missing_date_ranges(raw_df: DataFrame, archive: Archive) -> DataFrame:
    """Find ranges of missing weekdays between the first and last loaded day, and count the archived files in each."""
    next_loaded = F.lead("index_day").over(Window.orderBy("index_day"))
    loaded_df = daily_counts(raw_df).select(
        "index_day", next_loaded.alias("next_loaded")
    )
    gap_dates = F.sequence(F.date_add("index_day", 1), F.date_sub("next_loaded", 1))
    missing_df = (
        loaded_df.filter(F.datediff("next_loaded", "index_day") > 1)
        .select(F.explode(gap_dates).alias("day"))
        .filter(F.weekday("day") < 5)
        .withColumn(
            "gap",
            business_day_index(F.col("day"))
            - F.row_number().over(Window.orderBy("day")),
        )
    )
    return (
        missing_df.join(
            archive.files(), format_date_key(F.col("day")) == F.col("ds"), "left"
        )
        .groupBy("gap")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_weekdays"),
            F.count("ds").alias("n_archived"),
        )
        .drop("gap")
    )


def detect_volume_anomalies(
    raw_df: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Flag likely partial or duplicate loads: days with under half or over twice the trailing median row count."""
    n_rows = F.col("n_rows")
    median_rows = F.col("usual_rows")
    baseline_window = Window.orderBy("index_day").rowsBetween(-baseline_days, -1)
    daily_df = daily_counts(raw_df).withColumns(
        {
            f"under_{LOW_VOLUME_THRESHOLD}": n_rows < LOW_VOLUME_THRESHOLD,
            "usual_rows": F.percentile(n_rows, 0.5).over(baseline_window),
        }
    )
    return daily_df.withColumn(
        "status",
        F.when(n_rows < median_rows / 2, "low")
        .when(n_rows > median_rows * 2, "high")
        .otherwise("ok"),
    )


def compute_form_type_drift(
    raw_df: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute daily form type drift as total variation distance from the trailing baseline (0 identical, 1 disjoint)."""
    counts_df = daily_counts(raw_df, "form_type").withColumnRenamed(
        "n_rows", "form_rows"
    )
    date_window = Window.orderBy("index_day")
    daily_df = counts_df.groupBy("index_day").agg(F.sum("form_rows").alias("n_rows"))
    baseline_rows = (
        F.sum("n_rows")
        .over(date_window.rowsBetween(-baseline_days, -1))
        .alias("baseline_rows")
    )
    daily_df = daily_df.withColumn(
        "judged", F.struct("index_day", "n_rows", baseline_rows)
    )
    # Each day's counts contribute to its own score and to the baselines of the next baseline_days loaded days.
    day_mapping_df = daily_df.select(
        F.col("index_day").alias("source_day"),
        F.collect_list("judged")
        .over(date_window.rowsBetween(0, baseline_days))
        .alias("judged"),
    )
    is_same_day = F.col("source_day") == F.col("index_day")
    comparison_df = (
        counts_df.withColumnRenamed("index_day", "source_day")
        .join(day_mapping_df, "source_day")
        .select("source_day", "form_type", "form_rows", F.inline("judged"))
        .dropna(subset="baseline_rows")
        .groupBy("index_day", "n_rows", "baseline_rows", "form_type")
        .agg(
            F.sum(F.when(is_same_day, F.col("form_rows")).otherwise(0)).alias("on_day"),
            F.sum(F.when(is_same_day, 0).otherwise(F.col("form_rows"))).alias(
                "in_baseline"
            ),
        )
    )
    share_diff = F.abs(
        F.col("on_day") / F.col("n_rows")
        - F.col("in_baseline") / F.col("baseline_rows")
    )
    return comparison_df.groupBy("index_day", "n_rows", "baseline_rows").agg(
        F.least(F.sum(share_diff) / 2, F.lit(1.0)).alias("drift"),
        F.count_if(F.col("in_baseline") == 0).alias("unseen_forms"),
    )


def _add_freshness_status(
    latest_load_df: DataFrame, as_of: Column, stale_after: timedelta
) -> DataFrame:
    is_fresh = as_of - F.col("newest_load") <= F.lit(stale_after)
    return latest_load_df.withColumns(
        {
            "age_seconds": seconds_between(F.col("newest_load"), as_of),
            "status": F.when(is_fresh, "pass").otherwise("warn"),
        }
    )
