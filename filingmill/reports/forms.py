"""Reports by form type. ``filings`` is the output of ``staging.get_valid_filings``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmill.functions.dates import real_day
from filingmill.functions.filings import is_amendment
from filingmill.operators.ranking import rank_by_count, share_of_total
from filingmill.plans.staging import stage
from filingmill.storage.scratch import materialize


def raw_and_staged_counts(raw_df: DataFrame) -> DataFrame:
    """Count rows per form type before and after deduplication, to show how much duplicates inflate each count."""
    raw_counts = raw_df.groupBy("form_type").agg(
        F.count("*").alias("raw_rows"), F.lit(0).alias("staged_rows")
    )
    staged_counts = (
        stage(raw_df)
        .groupBy("form_type")
        .agg(F.lit(0).alias("raw_rows"), F.count("*").alias("staged_rows"))
    )
    counts = materialize(
        raw_counts.union(staged_counts)
        .groupBy("form_type")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("staged_rows").alias("staged_rows"),
        )
    )
    return counts.withColumn("staged_share", share_of_total(counts, "staged_rows"))


def listing_lag(raw_df: DataFrame) -> DataFrame:
    """Summarize the lag in days between a document's filing date and its first index date, per form type."""
    parsed = raw_df.select(
        "filename",
        "form_type",
        real_day(F.col("date_filed")).alias("filed_on"),
        real_day(F.col("index_file_date")).alias("listed_on"),
    )
    listings = (
        parsed.groupBy("filename", "form_type", "filed_on")
        .agg(F.min("listed_on").alias("listed_on"))
        .dropna()
    )
    lag_days = F.datediff("listed_on", "filed_on")
    return listings.groupBy("form_type").agg(
        F.count("*").alias("n_listings"),
        F.count_if(lag_days < 0).alias("n_negative"),
        F.count_if(lag_days == 0).alias("n_same_day"),
        F.count_if(lag_days.between(1, 7)).alias("n_within_week"),
        F.count_if(lag_days > 7).alias("n_later"),
        F.max(lag_days).alias("max_lag"),
        F.avg(lag_days).alias("mean_lag"),
    )


def activity_rollup(filings: DataFrame) -> DataFrame:
    """Count filings, filers and amendments by month, quarter, year and overall; a null form type totals all forms.

    A filer is counted only in its first active month of each period. This makes the exact distinct counts
    additive, so rows are exploded into periods only after aggregating across filers.
    """
    form_type = F.col("form_type")
    row_count = F.col("count")
    monthly = filings.groupBy(
        "cik", form_type, F.trunc("day", "month").alias("month")
    ).count()
    monthly = monthly.withColumn(
        "previous_any", F.lag("month").over(Window.partitionBy("cik").orderBy("month"))
    )
    monthly = monthly.withColumn(
        "previous",
        F.lag("month").over(Window.partitionBy("cik", form_type).orderBy("month")),
    )
    counts = monthly.groupBy(form_type, "month", "previous", "previous_any").agg(
        F.sum(row_count).alias("n_filings"),
        F.count("*").alias("n_filers"),
        F.sum(F.when(is_amendment(form_type), row_count).otherwise(0)).alias(
            "n_amendments"
        ),
    )
    all_forms = F.struct(
        F.lit(None).alias("form_type"), F.col("previous_any").alias("previous")
    )
    grouping_sets = F.inline(F.array(F.struct(form_type, "previous"), all_forms))
    periods = counts.select(
        "month", "n_filings", "n_filers", "n_amendments", grouping_sets
    )
    periods = periods.withColumn("period", F.explode(_rollup_periods(F.col("month"))))
    already_counted = F.col("previous").isNotNull() & F.array_contains(
        _rollup_periods(F.col("previous")), F.col("period")
    )
    return periods.groupBy("period", form_type).agg(
        F.sum("n_filings").alias("n_filings"),
        F.sum(F.when(~already_counted, F.col("n_filers"))).alias("n_filers"),
        F.sum("n_amendments").alias("n_amendments"),
    )


def monthly_top(filings: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` form types by filing count, with their count and rank in the previous month."""
    grouped = filings.groupBy(F.trunc("day", "month").alias("month_start"), "form_type")
    counts = materialize(grouped.agg(F.count("*").alias("n_filings")))
    ranked = counts.withColumn(
        "position", rank_by_count(["month_start"], "n_filings", "form_type")
    )
    previous_month = ranked.select(
        F.add_months("month_start", 1).alias("month_start"),
        "form_type",
        F.col("n_filings").alias("previous_filings"),
        F.col("position").alias("previous_position"),
    )
    top_k = ranked.filter(F.col("position") <= k).join(
        previous_month, ["month_start", "form_type"], "left"
    )
    return top_k.fillna(0, "previous_filings").select(
        "month_start",
        "position",
        "form_type",
        "n_filings",
        "previous_filings",
        "previous_position",
    )


def top_filers(filings: DataFrame, k: int = 10) -> DataFrame:
    """Return each form type's top ``k`` filers by filing count, with their share of its filings.

    Spark also applies the limit before the shuffle, so a single task never has to rank all filers of a form type.
    """
    counts = filings.groupBy("form_type", "cik").agg(F.count("*").alias("n_filings"))
    totals = counts.groupBy("form_type").agg(F.sum("n_filings").alias("total"))
    ranked = counts.withColumn(
        "position", rank_by_count(["form_type"], "n_filings", "cik")
    )
    top_k = ranked.filter(F.col("position") <= k).join(totals, "form_type")
    return top_k.select(
        "form_type",
        "position",
        "cik",
        "n_filings",
        (F.col("n_filings") / F.col("total")).alias("share"),
    )


def _rollup_periods(month: Column) -> Column:
    date_str = month.cast("string")
    year = date_str.substr(1, 4)
    return F.array(
        date_str.substr(1, 7),
        F.concat(year, F.lit("-Q"), F.quarter(month).cast("string")),
        year,
        F.lit("all"),
    )
