"""As-of and range joins between a filer's filings. ``filings`` is the output of ``staging.get_valid_filings``.

A self-join would be quadratic for high-volume filers, so each result is computed with a window over
per-filer daily aggregates and only then joined back to the individual filings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmill.functions.filings import (
    DELAY_NOTICES,
    EVENT_REPORT,
    OWNERSHIP_CHANGE,
    PERIODIC_REPORTS,
    base_form,
    is_amendment,
)
from filingmill.operators.joins import lookup_join
from filingmill.storage.scratch import materialize


def link_amendments(filings: DataFrame) -> DataFrame:
    """Link each amendment to its likely original: the filer's latest base form filing on or before that day."""
    form_type = F.col("form_type")
    filings = materialize(filings.select("filename", "cik", "form_type", "day"))
    amendments = filings.filter(is_amendment(form_type)).withColumn(
        "base", base_form(form_type)
    )
    candidates = filings.select(
        "cik", form_type.alias("base"), "day", "filename", F.lit(False).alias("asked")
    )
    lookup_keys = amendments.select(
        "cik", "base", "day", F.lit(None).alias("filename"), F.lit(True).alias("asked")
    )
    daily_filings = (
        candidates.unionByName(lookup_keys)
        .groupBy("cik", "base", "day")
        .agg(F.max("filename").alias("filename"), F.max("asked").alias("asked"))
    )
    as_of_window = Window.partitionBy("cik", "base").orderBy("day")
    originals = daily_filings.withColumns(
        {
            "original_filename": F.last("filename", ignorenulls=True).over(
                as_of_window
            ),
            "original_day": F.max(
                F.when(F.col("filename").isNotNull(), F.col("day"))
            ).over(as_of_window),
        }
    )
    originals_lookup = materialize(originals.filter("asked").drop("asked", "filename"))
    return lookup_join(amendments, originals_lookup, ["cik", "base", "day"]).select(
        "filename",
        "cik",
        "form_type",
        F.col("day").alias("amended_on"),
        "original_filename",
        "original_day",
        F.datediff("day", "original_day").alias("days_after"),
    )


def find_reporting_gaps(
    filings: DataFrame, end_date: date, max_gap_days: int = 150
) -> DataFrame:
    """Find gaps over ``max_gap_days`` between a filer's periodic reports and count the late-filing notices in each.

    The gap after a filer's last report is measured up to ``end_date``.
    """
    form_type = F.col("form_type")
    daily = (
        filings.filter(
            form_type.isin(*PERIODIC_REPORTS, *DELAY_NOTICES)
            & (F.col("day") <= F.lit(end_date))
        )
        .groupBy("cik", "day")
        .agg(
            F.bool_or(form_type.isin(*PERIODIC_REPORTS)).alias("reported"),
            F.count_if(form_type.isin(*DELAY_NOTICES)).alias("notices"),
        )
    )
    desc_window = Window.partitionBy("cik").orderBy(F.desc("day"))
    reports = daily.withColumn(
        "later_notices", F.sum("notices").over(desc_window) - F.col("notices")
    ).filter("reported")
    next_report = F.lag("day").over(desc_window)
    gaps = reports.select(
        "cik",
        F.col("day").alias("last_report"),
        next_report.alias("next_report"),
        F.datediff(F.coalesce(next_report, F.lit(end_date)), "day").alias("gap_days"),
        (
            F.col("later_notices") - F.lag("later_notices", default=0).over(desc_window)
        ).alias("n_notices"),
    )
    return gaps.filter(F.col("gap_days") > max_gap_days)


def ownership_around_events(filings: DataFrame, window_days: int = 7) -> DataFrame:
    """Count the filer's ownership filings on the day of each event report and in ``window_days`` before and after."""
    is_event = F.col("form_type") == EVENT_REPORT
    is_ownership = F.col("form_type") == OWNERSHIP_CHANGE
    relevant = materialize(
        filings.filter(is_event | is_ownership).select(
            F.when(is_event, F.col("filename")).alias("filename"),
            "cik",
            F.col("day").alias("event_day"),
            "form_type",
        )
    )
    daily = relevant.groupBy("cik", "event_day").agg(
        F.count_if(is_ownership).alias("n_same_day"),
        F.bool_or(is_event).alias("has_event"),
    )

    def count_between(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy("cik")
            .orderBy(F.unix_date("event_day"))
            .rangeBetween(start_offset, end_offset)
        )
        return F.coalesce(F.sum("n_same_day").over(window), F.lit(0))

    counts = daily.withColumns(
        {
            "n_before": count_between(-window_days, -1),
            "n_after": count_between(1, window_days),
        }
    )
    events = lookup_join(
        relevant.filter(is_event),
        materialize(counts.filter("has_event")),
        ["cik", "event_day"],
    )
    return events.select(
        "filename", "cik", "event_day", "n_before", "n_same_day", "n_after"
    )
