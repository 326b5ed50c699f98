"""Load archived index files into the raw table. Each date is fully overwritten, so loads are idempotent."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.functions.dates import utc_now
from filingmill.functions.filings import DOCUMENT_PREFIX
from filingmill.quality.presets import record_rules
from filingmill.quality.rules import broken_rules
from filingmill.sources.archive import Archive, MissingFiles
from filingmill.sources.frames import date_frame, distinct_dates, local_frame
from filingmill.sources.index_format import with_load_time
from filingmill.sources.tables import RawTable
from filingmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The requested dates grouped by load outcome, and the number of records loaded."""

    loaded: list[str]
    emptied: list[str]
    without_file: list[str | None]
    n_records: int

    @property
    def replaced(self) -> list[str]:
        """The dates that were overwritten, whether loaded or emptied."""
        return sorted(self.loaded + self.emptied)

    def require_all_files(self) -> "LoadResult":
        """Raise ``MissingFiles`` if any date was skipped because its file is missing."""
        if self.without_file:
            raise MissingFiles(self.without_file)
        return self


def load_dates(
    archive: Archive,
    table: RawTable,
    dates: Collection[str | None] | None = None,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Overwrite the given dates (default: all archived dates) with the records from their files.

    A file with no records clears its date. A date with no file keeps its existing rows and is reported in the result.
    """
    archived = set(archive.dates())
    requested = archived if dates is None else set(dates)
    available_dates = sorted(requested & archived)
    missing_dates = sorted(requested - archived, key=str)
    if not available_dates:
        return LoadResult([], [], missing_dates, 0)
    records = archive.gathered(available_dates).records(available_dates)
    loaded, n_records = table.replace_dates(
        with_load_time(records, loaded_at), available_dates
    )
    emptied = sorted(set(available_dates) - loaded)
    log.info(
        "%s: loaded %d records of %d dates, emptied %d dates",
        table.name,
        n_records,
        len(loaded),
        len(emptied),
    )
    return LoadResult(sorted(loaded), emptied, missing_dates, n_records)


def reload_requested(
    archive: Archive,
    table: RawTable,
    requests: DataFrame,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Reload every requested date that has a file. Missing files are logged as errors but do not fail the load."""
    result = load_dates(archive, table, distinct_dates(requests), loaded_at)
    if result.without_file:
        log.error("%s", MissingFiles(result.without_file))
    return result


def rejected_records_table(warehouse: Warehouse) -> RawTable:
    """Return the table of records from files rejected by ``validate_and_load``."""
    return warehouse.dated_table("held_filings")


def validate_and_load(
    archive: Archive,
    warehouse: Warehouse,
    dates: Collection[str] | None = None,
    loaded_at: datetime | None = None,
    document_prefix: str = DOCUMENT_PREFIX,
) -> DataFrame:
    """Validate each file before loading it, so an empty or malformed file never overwrites existing rows.

    A rejected date keeps its existing rows, and its file's records are stored in ``rejected_records_table`` until a
    valid file arrives. Returns ``ds``, ``n_records``, ``bad_records``, ``verdict`` and ``rows_after`` for each file.
    """
    dates = archive.dates() if dates is None else sorted(set(dates))
    loaded_at = loaded_at or utc_now()
    validation_df = _validate_files(archive, dates, document_prefix)
    validation_rows = validation_df.collect()

    def get_dates_by_verdict(*verdicts: str) -> list[str]:
        return [row.ds for row in validation_rows if row.verdict in verdicts]

    rejected_table = rejected_records_table(warehouse)
    load_dates(archive, rejected_table, get_dates_by_verdict("held_bad"), loaded_at)
    load_dates(archive, warehouse.raw, get_dates_by_verdict("published"), loaded_at)
    rejected_table.clear_dates(get_dates_by_verdict("published", "held_empty"))

    raw_by_date = warehouse.raw.read(dates).groupBy(
        F.col("index_file_date").alias("ds")
    )
    report = local_frame(warehouse.spark, validation_rows, validation_df.schema)
    return report.join(
        raw_by_date.agg(F.count("*").alias("rows_after")), "ds", "left"
    ).fillna(0)


def _validate_files(
    archive: Archive, dates: Collection[str], document_prefix: str
) -> DataFrame:
    counts = (
        archive.records(dates)
        .groupBy(F.col("index_file_date").alias("ds"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(broken_rules(record_rules(document_prefix)) != "").alias(
                "bad_records"
            ),
        )
    )
    verdict = (
        F.when(F.col("n_records") == 0, "held_empty")
        .when(F.col("bad_records") > 0, "held_bad")
        .otherwise("published")
    )
    return (
        date_frame(archive.spark, dates)
        .join(counts, "ds", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )
