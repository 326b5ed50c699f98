"""Entry points that run the batch jobs against a recorded dataset. All writes go to scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmill.plans import backfill, catch_up, daily, exports, fetch, load, staging
from filingmill.quality.presets import row_rules
from filingmill.sources.dataset import AS_OF, BASE_URL, Dataset
from filingmill.sources.frames import distinct_dates
from filingmill.sources.index_format import with_load_time
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.scratch import ScratchFolder


def validate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested or loaded date with its raw row count and validation error, if any."""
    data = Dataset(spark, data_dir)
    requested = data.run_requests.select("ds", F.lit(0).alias("raw_rows"))
    dates = requested.union(data.raw_filings.select("index_file_date", F.lit(1)))
    row_counts = dates.groupBy("ds").agg(F.sum("raw_rows").alias("raw_rows"))
    return row_counts.withColumn("error", fetch.run_date_error(F.col("ds")))


def index_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run request with its quarter, source URL and archive key, or its validation error."""
    return fetch.manifest(
        Dataset(spark, data_dir).run_requests.select("request_id", "ds"), BASE_URL
    )


def archive_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether an archived file exists for each requested date with a two-digit month."""
    data = Dataset(spark, data_dir)
    return fetch.check_archive_presence(
        data.run_requests, data.archive, fetch.padded_month
    )


def fetch_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every requested date with a two-digit month into a new archive folder and report each date's status."""
    data = Dataset(spark, data_dir)
    fetch_results = fetch.fetch(
        data.run_requests, data.publisher, data.new_archive_folder(), fetch.padded_month
    )
    return fetch_results.select("ds", "status", "attempts", "n_bytes", "sha256")


def fetch_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every valid requested date and report each attempt with its outcome and retry delay."""
    data = Dataset(spark, data_dir)
    return fetch.attempts(
        fetch.fetch(data.run_requests, data.publisher, data.new_archive_folder())
    )


def load_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files in an archive folder into a new raw table and return the table."""
    raw = Warehouse.scratch(spark).raw
    with Dataset(spark, data_dir).unpacked_archive() as archive:
        load.load_dates(archive, raw, loaded_at=AS_OF)
    return raw.read()


def reload_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the requested dates from the archive and return the full raw table."""
    data = Dataset(spark, data_dir)
    raw = data.copy_warehouse().raw
    load.reload_requested(data.archive, raw, data.run_requests, AS_OF)
    return raw.read()


def gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files that pass validation and report the result for each file."""
    data = Dataset(spark, data_dir)
    return load.validate_and_load(data.archive, data.copy_warehouse(), loaded_at=AS_OF)


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 12, 1),
    last: date = date(2024, 3, 31),
) -> DataFrame:
    """Reload a date range in a single job and report the status and row counts for each date."""
    data = Dataset(spark, data_dir)
    return backfill.backfill_range(
        data.archive, data.copy_warehouse().raw, first, last, AS_OF
    )


def backfill_missing_dates(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2024, 4, 30),
) -> DataFrame:
    """Load the archived dates missing from the raw table and return the inserted rows."""
    data = Dataset(spark, data_dir)
    raw = data.copy_warehouse().raw
    return raw.read(
        backfill.backfill_missing(data.archive, raw, first, last, AS_OF).loaded
    )


def daily_index_run(
    spark: SparkSession, data_dir: str, ds: str = "20240131"
) -> DataFrame:
    """Run the daily pipeline concurrently on a ``new`` and the ``existing`` warehouse and return both task reports."""
    data = Dataset(spark, data_dir)

    def run_job(store: str) -> DataFrame:
        warehouse = (
            Warehouse.scratch(spark) if store == "new" else data.copy_warehouse()
        )
        report = daily.DailyRun(
            ds, data.publisher, data.new_archive_folder(), warehouse, AS_OF
        ).run()
        return report.to_frame(spark).select(F.lit(store).alias("store"), "*")

    with ThreadPoolExecutor() as pool:
        new, existing = (
            pool.submit(inheritable_thread_target(spark)(run_job), store)
            for store in ("new", "existing")
        )
    return new.result().union(existing.result())


def backfill_whole_runs(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 1, 1),
    last: date = date(2024, 4, 30),
) -> DataFrame:
    """Backfill a new archive and warehouse from the publisher and report each date's failed task, if any."""
    data = Dataset(spark, data_dir)
    archive = data.new_archive_folder()
    warehouse = Warehouse.scratch(spark)
    return catch_up.run_catch_up(
        first, last, data.publisher, archive, warehouse, AS_OF
    ).drop("reason")


def archive_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from an archive folder and return the latest record for each filing."""
    with Dataset(spark, data_dir).unpacked_archive() as archive:
        return daily.rebuild(archive, Warehouse.scratch(spark), AS_OF).drop("loaded_at")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded row for each filing without using the catalog."""
    return staging.stage(Dataset(spark, data_dir).raw_filings)


def staging_latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view over the raw table at its existing location."""
    warehouse = Warehouse.scratch(spark)
    raw_table_name = warehouse.attach(
        "recorded_filings", Dataset(spark, data_dir).raw_location
    )
    return staging.publish_view(spark, raw_table_name, warehouse.staging_view)


def staging_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staging table, reload the requested dates, merge the changes and return the updated table."""
    data = Dataset(spark, data_dir)
    warehouse = data.copy_warehouse()
    staging_table = staging.MaterializedStaging(warehouse)
    staging_table.rebuild()
    load_result = load.reload_requested(
        data.archive, warehouse.raw, data.run_requests, AS_OF
    )
    return staging_table.merge(load_result.replaced)


def staging_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filings that reloading the requested dates would insert, update or delete."""
    data = Dataset(spark, data_dir)
    archive = data.archive
    dates = set(archive.dates()).intersection(distinct_dates(data.run_requests))
    return staging.build_change_feed(
        data.raw_filings, with_load_time(archive.records(dates), AS_OF), dates
    )


def quarantine_bad_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staged rows into clean and quarantine tables and return the quarantined rows."""
    staged = staging.stage(Dataset(spark, data_dir).raw_filings)
    return exports.quarantine_invalid_rows(
        staged, row_rules(AS_OF), Warehouse.scratch(spark)
    )


def typed_filings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed analysis table and return it."""
    return exports.export_typed(
        staging.stage(Dataset(spark, data_dir).raw_filings), Warehouse.scratch(spark)
    )


def index_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged rows as daily index files and return their numbered lines."""
    destination = ScratchFolder(spark)
    exports.export_index_files(
        staging.stage(Dataset(spark, data_dir).raw_filings), destination
    )
    return exports.get_latest_export(destination).numbered_lines()
