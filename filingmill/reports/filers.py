"""Reports by filer. ``filings`` is the output of ``staging.get_valid_filings``.

The data can be heavily skewed toward a single filer. Each report therefore pre-aggregates by filer and day
before sorting, so a window partition has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmill.functions.dates import real_day
from filingmill.functions.text import is_digits
from filingmill.operators.ranking import mode_from_counts
from filingmill.operators.sequences import value_periods

RECENT_DAYS = 30


def build_filer_directory(filings: DataFrame) -> DataFrame:
    """Return each filer's latest name, filing and form type counts, active date range and most frequent form."""
    latest_name = F.max(
        F.when(F.col("company_name") != "", F.struct("day", "filename", "company_name"))
    )
    form_stats = filings.groupBy("cik", "form_type").agg(
        latest_name.alias("named"),
        F.count("*").alias("n"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return form_stats.groupBy("cik").agg(
        F.max("named")["company_name"].alias("company_name"),
        F.sum("n").alias("n_filings"),
        F.count("*").alias("n_form_types"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        mode_from_counts("form_type", "n").alias("main_form"),
    )


def name_history(raw_df: DataFrame) -> DataFrame:
    """Return each filer's names with their index date ranges, using the most frequent name on each day."""
    valid_df = raw_df.filter(is_digits(F.col("cik")) & (F.col("company_name") != ""))
    name_counts = valid_df.groupBy(
        "cik", real_day(F.col("index_file_date")).alias("day"), "company_name"
    ).count()
    most_frequent_name = mode_from_counts("company_name", "count").alias("company_name")
    daily_names = (
        name_counts.dropna(subset="day").groupBy("cik", "day").agg(most_frequent_name)
    )
    return value_periods(daily_names, ["cik"], "day", ["company_name"])


def get_latest_per_form(filings: DataFrame) -> DataFrame:
    """Return the latest filing date and filename per filer and form type, with days since the previous filing date."""
    daily = filings.groupBy("cik", "form_type", "day").agg(
        F.count("*").alias("n"), F.max("filename").alias("filename")
    )
    window = Window.partitionBy("cik", "form_type").orderBy("day")
    history = daily.select(
        "cik",
        "form_type",
        F.sum("n").over(window).alias("n_filings"),
        F.col("day").alias("last_day"),
        "filename",
        F.lag("day").over(window).alias("previous_day"),
        F.lead("day").over(window).isNull().alias("is_last"),
    )
    return (
        history.filter("is_last")
        .drop("is_last")
        .withColumn("days_between", F.datediff("last_day", "previous_day"))
    )


def rolling_active(filings: DataFrame) -> DataFrame:
    """Count daily filings, filers and first-time filers, with an exact rolling 30-day count of active filers.

    Each filing date starts an active interval that lasts 30 days or until the filer's next filing date. A filer's
    intervals never overlap, so counting them gives the distinct count without collecting a set of filers.
    """
    window = Window.partitionBy("cik").orderBy("day")
    filer_days = filings.groupBy("cik", "day").count()
    filer_days = filer_days.withColumns(
        {
            "is_first": F.lag("day").over(window).isNull(),
            "span": F.least(
                F.datediff(F.lead("day").over(window), "day"), F.lit(RECENT_DAYS)
            ),
        }
    )
    intervals = filer_days.groupBy("day", "span").agg(
        F.sum("count").alias("n_filings"),
        F.count("*").alias("n_filers"),
        F.count_if("is_first").alias("new_filers"),
    )
    active_days = intervals.withColumn(
        "elapsed", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    same_day_aggs = [
        F.sum(F.when(F.col("elapsed") == 0, F.col(name))).alias(name)
        for name in intervals.columns[2:]
    ]
    return (
        active_days.groupBy(F.date_add("day", "elapsed").alias("filed_on"))
        .agg(*same_day_aggs, F.sum("n_filers").alias("active_30d"))
        .dropna(subset="n_filings")
    )


def detect_activity_spikes(filings: DataFrame, min_filings: int = 5) -> DataFrame:
    """Find days when a filer's filing count is at least ``min_filings`` and exceeds its prior 30-day total."""
    daily = filings.groupBy("cik", F.col("day").alias("filed_on")).agg(
        F.count("*").alias("n_filings"),
        F.count_distinct("form_type").alias("n_form_types"),
    )
    trailing_window = (
        Window.partitionBy("cik")
        .orderBy(F.unix_date("filed_on"))
        .rangeBetween(-RECENT_DAYS, -1)
    )
    with_baseline = daily.withColumn(
        "prior_30d", F.coalesce(F.sum("n_filings").over(trailing_window), F.lit(0))
    )
    return with_baseline.filter(
        (F.col("n_filings") >= min_filings) & (F.col("n_filings") > F.col("prior_30d"))
    )
