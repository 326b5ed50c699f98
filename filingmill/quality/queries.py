"""Entry points that run data quality checks, monitors and audits on a recorded dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmill.quality import audit, census, gates, monitors, presets, profile, rules
from filingmill.schema import TEXT_COLUMNS
from filingmill.sources.dataset import AS_OF, Dataset
from filingmill.sources.warehouse import Warehouse


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table."""
    return gates.compute_table_totals(Dataset(spark, data_dir).raw_filings).select(
        "total_rows"
    )


def duplicate_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count minus the number of distinct non-null filenames."""
    return gates.compute_table_totals(Dataset(spark, data_dir).raw_filings).select(
        "duplicate_surplus"
    )


def rows_for_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows for each requested run date."""
    dataset = Dataset(spark, data_dir)
    return gates.count_rows_per_run_date(dataset.stored_filings, dataset.run_requests)


def post_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the post-load quality gate on the raw table for each requested run date."""
    dataset = Dataset(spark, data_dir)
    return gates.post_load_gate(dataset.stored_filings, dataset.run_requests)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw table's files have the expected columns and types."""
    return gates.check_schema(spark, Dataset(spark, data_dir).raw_location)


def sample_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an arbitrary raw row with all columns to verify that the table is readable."""
    return gates.sample_row(Dataset(spark, data_dir).raw_filings)


def smoke_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw table's schema and a sample row, then return its ten most frequent form types."""
    return gates.smoke_test(spark, Dataset(spark, data_dir).raw_location)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column."""
    return _check_raw(spark, data_dir, "not_null")


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank company names and form types in the raw table."""
    return _check_raw(spark, data_dir, "not_empty")


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows with a malformed value or a future load time, per rule."""
    return _check_raw(spark, data_dir, "format", "not_future")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated filenames in the raw table."""
    return rules.evaluate(
        {"raw": Dataset(spark, data_dir).raw_filings},
        {"raw": [rules.Unique("filename")]},
    )


def check_fewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that staging has strictly fewer rows than raw, i.e. that deduplication removed at least one row."""
    suite = {"staging": [rules.RowCountBound("raw", strict=True)]}
    return census.rule_report(census.take(Dataset(spark, data_dir).raw_filings, suite))


def rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all 23 rules on the raw and staging tables."""
    return presets.check_filings(Dataset(spark, data_dir).raw_filings, AS_OF)


def quality_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row rule failure counts and rates per index date, to identify dates that need reloading."""
    failures = rules.count_failures_by(
        Dataset(spark, data_dir).raw_filings,
        "index_file_date",
        presets.row_rules(AS_OF),
    )
    failure_rates = failures.withColumn(
        "failure_rate", F.col("failures") / F.col("n_rows")
    )
    return failure_rates.withColumnRenamed("n_rows", "date_rows")


def source_freshness(
    spark: SparkSession, data_dir: str, first: date = date(2023, 1, 1)
) -> DataFrame:
    """Replay the seven-day freshness check for every day since ``first``."""
    return monitors.freshness_history(
        Dataset(spark, data_dir).raw_filings, first, AS_OF.date()
    )


def missing_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive weekdays with no loaded rows, for use in a backfill."""
    dataset = Dataset(spark, data_dir)
    return monitors.find_missing_date_ranges(dataset.raw_filings, dataset.archive)


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loaded day's row count with a trailing baseline."""
    return monitors.detect_volume_anomalies(Dataset(spark, data_dir).raw_filings)


def form_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loaded day's form type distribution with a trailing baseline."""
    return monitors.compute_form_type_drift(Dataset(spark, data_dir).raw_filings)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column of the raw table."""
    return profile.profile_columns(Dataset(spark, data_dir).raw_filings, TEXT_COLUMNS)


def dedup_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and staging row counts."""
    return profile.reconcile_dedup_counts(Dataset(spark, data_dir).raw_filings)


def repeated_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate filenames in the raw table and flag those with conflicting values."""
    return profile.repeated_filenames(Dataset(spark, data_dir).raw_filings)


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each index date's source file, load times and row counts before and after deduplication."""
    dataset = Dataset(spark, data_dir)
    return profile.trace_load_lineage(dataset.raw_filings, dataset.archive)


def index_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what the loader keeps and discards from each archived file."""
    return audit.audit_files(Dataset(spark, data_dir).archive)


def suspect_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines with too few or too many fields to a table and return them."""
    table = audit.suspect_lines_table(Warehouse.scratch(spark))
    return table.replace(audit.suspect_lines(Dataset(spark, data_dir).archive))


def duplicate_archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the byte-identical copies of each archived object."""
    return audit.find_duplicate_objects(Dataset(spark, data_dir).archive)


def archive_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each date's raw rows exactly match the records in its archived file."""
    dataset = Dataset(spark, data_dir)
    return audit.reconcile(dataset.archive, dataset.raw_filings)


def _check_raw(spark: SparkSession, data_dir: str, *rule_names: str) -> DataFrame:
    selected_rules = [
        rule for rule in presets.row_rules(AS_OF) if rule.name in rule_names
    ]
    return rules.evaluate(
        {"raw": Dataset(spark, data_dir).raw_filings}, {"raw": selected_rules}
    )
