"""Entry points that run the reports on a recorded dataset."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingmill.operators.ranking import top_values
from filingmill.plans.staging import get_valid_filings
from filingmill.reports import filers, forms, history, timelines
from filingmill.sources.dataset import Dataset

# The first day of each month from February 2023 to February 2024.
MONTH_STARTS = tuple(
    date(2023 + offset // 12, offset % 12 + 1, 1) for offset in range(1, 14)
)


def top_form_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent form types, counted directly from the archived files."""
    return top_values(Dataset(spark, data_dir).archive.records(), "form_type", 10)


def form_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw and staged rows per form type."""
    return forms.raw_and_staged_counts(Dataset(spark, data_dir).raw_filings)


def listing_lag_by_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from filing date to first index date per form type."""
    return forms.listing_lag(Dataset(spark, data_dir).raw_filings)


def form_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings and filers by period and form type, with totals."""
    return forms.activity_rollup(_read_valid_filings(spark, data_dir))


def monthly_top_form_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten form types, with a month-over-month comparison."""
    return forms.monthly_top(_read_valid_filings(spark, data_dir))


def top_filers_per_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form type's top ten filers by filing count."""
    return forms.top_filers(_read_valid_filings(spark, data_dir))


def filer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's current name, activity summary and most frequent form type."""
    return filers.build_filer_directory(_read_valid_filings(spark, data_dir))


def filer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's name history with date ranges."""
    return filers.name_history(Dataset(spark, data_dir).raw_filings)


def latest_filing_per_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest filing for each filer and form type."""
    return filers.get_latest_per_form(_read_valid_filings(spark, data_dir))


def rolling_active_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily filings and filers, with a rolling 30-day count of active filers."""
    return filers.rolling_active(_read_valid_filings(spark, data_dir))


def filer_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a filer's filing count spikes above its prior 30-day total."""
    return filers.detect_activity_spikes(_read_valid_filings(spark, data_dir))


def amendment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each amendment to the filing it most likely amends."""
    return timelines.link_amendments(_read_valid_filings(spark, data_dir))


def periodic_report_gaps(
    spark: SparkSession, data_dir: str, until: date = date(2023, 12, 31)
) -> DataFrame:
    """Find gaps of more than 150 days in each filer's periodic reports."""
    return timelines.find_reporting_gaps(_read_valid_filings(spark, data_dir), until)


def ownership_filings_around_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event report with the filer's ownership filings in the surrounding weeks."""
    return timelines.ownership_around_events(_read_valid_filings(spark, data_dir))


def filing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit history of each filing's values."""
    return history.filing_versions(Dataset(spark, data_dir).raw_filings)


def staging_snapshots(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Count staged filings per form type as of each cutoff date."""
    return history.staging_snapshots(Dataset(spark, data_dir).raw_filings, cutoffs)


def _read_valid_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_filings(Dataset(spark, data_dir).raw_filings)
