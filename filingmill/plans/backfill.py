"""Multi-date backfills: reload a full range, load only missing dates, or resume an interrupted run."""

import logging
from collections.abc import Collection
from datetime import date, datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.functions.dates import date_keys_between, utc_now
from filingmill.plans.load import LoadResult, load_dates
from filingmill.sources.archive import Archive
from filingmill.sources.frames import local_frame
from filingmill.sources.tables import RawTable
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.scratch import materialize

log = logging.getLogger(__name__)


def backfill_range(
    archive: Archive,
    table: RawTable,
    first: date,
    last: date,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load or reload every date from ``first`` to ``last`` that has an archived file.

    Returns ``ds``, ``status`` (loaded, emptied or no_file), ``rows_before``, ``rows_after`` and
    ``filenames_after`` for every date in the range.
    """
    dates = date_keys_between(first, last)
    ds = F.col("index_file_date").alias("ds")
    counts_before = materialize(
        table.read(dates).groupBy(ds).agg(F.count("*").alias("rows_before"))
    )
    result = _log_skipped_dates(load_dates(archive, table, dates, loaded_at))
    counts_after = (
        table.read(dates)
        .groupBy(ds)
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("filename").alias("filenames_after"),
        )
    )
    dates_by_status = {
        "loaded": result.loaded,
        "emptied": result.emptied,
        "no_file": result.without_file,
    }
    status_rows = [
        (date_key, status)
        for status, date_keys in dates_by_status.items()
        for date_key in date_keys
    ]
    report = local_frame(table.spark, status_rows, "ds string, status string")
    return (
        report.join(counts_before, "ds", "left")
        .join(counts_after, "ds", "left")
        .fillna(0)
    )


def backfill_missing(
    archive: Archive,
    table: RawTable,
    first: date,
    last: date,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Load the dates from ``first`` to ``last`` that have no rows yet. Existing rows are never modified."""
    dates = date_keys_between(first, last)
    return _log_skipped_dates(
        load_dates(archive, table, set(dates) - table.loaded_dates(dates), loaded_at)
    )


class ResumableBackfill:
    """A backfill that checkpoints completed dates in a ledger, so a restart loads only the remaining dates.

    A date is checkpointed after its rows are written. If the job is interrupted in between, the date is safely
    overwritten on the next run.
    """

    LEDGER_SCHEMA = "run_no int, ds string"

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.table = warehouse.raw
        self.ledger_folder = (warehouse.location / f"backfills/{name}").create_folder()

    def run(
        self,
        archive: Archive,
        dates: Collection[str] | None = None,
        loaded_at: datetime | None = None,
        dates_per_step: int = 100,
    ) -> list[str]:
        """Load the pending dates in ``dates`` (default: all archived dates), oldest first, and return them.

        An interruption loses at most one batch of progress. Dates without a file stay pending for a later run.
        """
        entries = self._ledger().collect()
        run_no = max((entry.run_no for entry in entries), default=0) + 1
        # Reserve the run number with a null-date entry, even if this run completes no dates.
        self._record(run_no, [None])

        available_dates = (
            set(archive.dates())
            if dates is None
            else set(archive.dates()).intersection(dates)
        )
        pending_dates = sorted(available_dates - {entry.ds for entry in entries})
        loaded_at = loaded_at or utc_now()
        for batch in batched(pending_dates, dates_per_step):
            load_dates(archive, self.table, batch, loaded_at).require_all_files()
            self._record(run_no, batch)
        return pending_dates

    def progress(self) -> DataFrame:
        """Return the run number (``finished_in``), ``n_rows`` and latest ``loaded_at`` for each completed date."""
        completed = (
            self._ledger()
            .dropna(subset="ds")
            .groupBy("ds")
            .agg(F.max("run_no").alias("finished_in"))
        )
        load_stats = (
            self.table.read()
            .groupBy(F.col("index_file_date").alias("ds"))
            .agg(F.count("*").alias("n_rows"), F.max("loaded_at").alias("loaded_at"))
        )
        return completed.join(load_stats, "ds", "left").fillna(0, "n_rows")

    def _ledger(self) -> DataFrame:
        return self.spark.read.schema(self.LEDGER_SCHEMA).parquet(
            self.ledger_folder.uri
        )

    def _record(self, run_no: int, dates: Collection[str | None]) -> None:
        entries = local_frame(
            self.spark, [(run_no, ds) for ds in dates], self.LEDGER_SCHEMA
        )
        entries.coalesce(1).write.mode("append").parquet(self.ledger_folder.uri)


def _log_skipped_dates(result: LoadResult) -> LoadResult:
    # Weekends and holidays have no file, so missing files are expected in a date range.
    if result.without_file:
        log.info(
            "Skipped %d days without a file: %s",
            len(result.without_file),
            ", ".join(result.without_file),
        )
    return result
