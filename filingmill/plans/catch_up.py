"""Run the daily pipeline for a date range as a single job instead of one run per day."""

import logging
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from filingmill.functions.dates import date_keys_between, utc_now
from filingmill.functions.filings import DOCUMENT_PREFIX
from filingmill.plans.daily import RunFailed
from filingmill.plans.fetch import fetch
from filingmill.plans.load import load_dates
from filingmill.plans.staging import publish_view
from filingmill.quality import census
from filingmill.quality.gates import QualityError, smoke_test
from filingmill.quality.presets import filing_suite
from filingmill.quality.rules import RowRule
from filingmill.sources.archive import FolderArchive
from filingmill.sources.frames import date_frame, local_frame
from filingmill.sources.publisher import Publisher
from filingmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "ds string, failed_task string, reason string, attempts int, date_rows bigint, total_rows bigint, "
    "staged_rows bigint, failing_rules int, rule_failures bigint"
)


class _WarehouseState(NamedTuple):
    """Warehouse row counts as of a given date, with the failure count of each failing rule."""

    date_rows: int
    total_rows: int
    staged_rows: int
    failures: dict[str, int]


def run_catch_up(
    first: date,
    last: date,
    publisher: Publisher,
    archive: FolderArchive,
    warehouse: Warehouse,
    now: datetime | None = None,
    document_prefix: str = DOCUMENT_PREFIX,
) -> DataFrame:
    """Run the fetch, load, gate, stage, test and smoke tasks for every date from ``first`` to ``last``.

    Returns one row per date with the ``failed_task`` (if any), the ``reason`` and the metrics collected up to that
    point. A failure stops only that date's run and does not roll back its rows. All dates are fetched and loaded
    together, then each is validated against the rows with an index date on or before it. This matches running the
    dates in order on an empty warehouse, and ensures that a rerun after an interruption produces the same report.
    """
    spark = warehouse.spark
    now = now or utc_now()
    dates = date_keys_between(first, last)
    downloads = {
        row.ds: row
        for row in fetch(date_frame(spark, dates), publisher, archive).collect()
    }
    fetched_dates = [ds for ds in dates if downloads[ds].status == "fetched"]
    load_dates(archive, warehouse.raw, fetched_dates, now).require_all_files()
    publish_view(spark, warehouse.raw.name, warehouse.staging_view)
    try:
        smoke_test(spark, warehouse.raw_location)
        smoke_error = None
    except QualityError as error:
        smoke_error = str(error)
    states = _accumulate_daily_states(
        warehouse.raw.read_with_positions(), dates, now, document_prefix
    )
    rows = [
        (ds, *_evaluate_daily_run(downloads[ds], state, smoke_error))
        for ds, state in zip(dates, states)
    ]
    for ds, failed_task, reason, *_ in rows:
        if failed_task:
            log.info("Run %s stopped at %s: %s", ds, failed_task, reason)
    return local_frame(spark, rows, REPORT_SCHEMA)


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``RunFailed`` if any date in the report has a failed task."""
    if failed := report.filter(F.col("failed_task").isNotNull()).collect():
        raise RunFailed(
            f"Failed days: {', '.join(f'{row.ds} ({row.failed_task})' for row in failed)}",
            len(failed),
        )


def _accumulate_daily_states(
    raw: DataFrame, dates: Sequence[str], now: datetime, document_prefix: str
) -> Iterator[_WarehouseState]:
    """Yield the warehouse state as of each date by accumulating daily deltas.

    Only row-level rules are evaluated: the deltas track one staged row per filename, so the two table-level rules
    cannot fail.
    """
    suite = filing_suite(now, document_prefix)
    row_rules = {
        target: [rule for rule in suite[target] if isinstance(rule, RowRule)]
        for target in ("raw", "staging")
    }
    rule_labels = [
        f"{target}.{rule.column}:{rule.name}"
        for target, rules in row_rules.items()
        for rule in rules
    ]
    pending_deltas = sorted(
        census.compute_daily_deltas(raw, row_rules).collect(), reverse=True
    )
    row_counts_by_date = {delta.ds: delta.n_rows for delta in pending_deltas}
    totals = [0] * (2 + len(rule_labels))
    for ds in dates:
        while pending_deltas and pending_deltas[-1].ds <= ds:
            delta = pending_deltas.pop()
            totals = [
                total + change
                for total, change in zip(
                    totals, [delta.n_rows, delta.n_staged, *delta.failures]
                )
            ]
        total_rows, staged_rows, *failure_counts = totals
        failures_by_rule = {
            label: count for label, count in zip(rule_labels, failure_counts) if count
        }
        yield _WarehouseState(
            row_counts_by_date.get(ds, 0), total_rows, staged_rows, failures_by_rule
        )


def _evaluate_daily_run(
    download: Row, state: _WarehouseState, smoke_error: str | None
) -> tuple:
    if download.status != "fetched":
        return "fetch", download.last_error, download.attempts, *[None] * 5
    load_metrics = download.attempts, state.date_rows, state.total_rows
    if not state.date_rows:
        return "gate", "the day's file has no records", *load_metrics, *[None] * 3
    all_metrics = (
        *load_metrics,
        state.staged_rows,
        len(state.failures),
        sum(state.failures.values()),
    )
    if state.failures:
        return "test", ", ".join(state.failures), *all_metrics
    return smoke_error and "smoke", smoke_error, *all_metrics
