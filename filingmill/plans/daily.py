"""End-to-end jobs: the daily pipeline and a full rebuild from the archive."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from filingmill.functions.dates import utc_now
from filingmill.functions.filings import DOCUMENT_PREFIX
from filingmill.plans.fetch import fetch, run_date_error
from filingmill.plans.load import load_dates
from filingmill.plans.staging import publish_view
from filingmill.quality import census
from filingmill.quality.gates import QualityError, post_load_gate, smoke_test
from filingmill.quality.monitors import check_freshness
from filingmill.quality.presets import filing_suite
from filingmill.quality.rules import REPORT_SCHEMA
from filingmill.sources.archive import Archive, FolderArchive, MissingFiles
from filingmill.sources.frames import date_frame, local_frame
from filingmill.sources.publisher import Publisher
from filingmill.sources.tables import SnapshotTable
from filingmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunFailed(Exception):
    """Raised when a task in the daily run fails. ``observed`` holds the task's metric at the time of failure."""

    def __init__(self, reason: str, observed: int | None = None):
        super().__init__(reason)
        self.observed = observed


@dataclass(frozen=True)
class TaskResult:
    """The result of a single task: success, failed or skipped."""

    task: str
    status: str
    observed: int | None = None
    reason: str | None = None


@dataclass(frozen=True)
class RunReport:
    """The task results of a daily run, in execution order."""

    tasks: list[TaskResult]

    def raise_on_failure(self) -> None:
        """Raise ``RunFailed`` if a task failed."""
        for result in self.tasks:
            if result.status == "failed":
                raise RunFailed(
                    f"Task {result.task} failed: {result.reason}", result.observed
                )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with columns ``task_no``, ``task``, ``status`` and ``observed``."""
        rows = [
            (task_no, result.task, result.status, result.observed)
            for task_no, result in enumerate(self.tasks, 1)
        ]
        return local_frame(
            spark, rows, "task_no int, task string, status string, observed bigint"
        )


class DailyRun:
    """Run the fetch, load, gate, stage, test and smoke tasks for one date, stopping at the first failure.

    Quality checks run after the load, so failing rows stay in the raw table for inspection. Every task overwrites
    its previous output, so an interrupted run can safely be restarted. The gate, stage and test tasks share one
    computation of the quality metrics, so the table is shuffled only once per run.
    """

    def __init__(
        self,
        ds: str,
        publisher: Publisher,
        archive: FolderArchive,
        warehouse: Warehouse,
        now: datetime | None = None,
        document_prefix: str = DOCUMENT_PREFIX,
    ):
        self.spark = warehouse.spark
        self.request = date_frame(self.spark, [ds])
        if error := self.request.select(run_date_error(F.col("ds"))).first()[0]:
            raise ValueError(f"Invalid run date {ds!r}: {error}")
        self.ds = ds
        self.publisher = publisher
        self.archive = archive
        self.warehouse = warehouse
        self.now = now or utc_now()
        self.document_prefix = document_prefix
        self._census: DataFrame | None = None

    def run(self) -> RunReport:
        """Run the tasks in order. Invalid or missing data fails a task; storage and cluster errors propagate."""
        self.warn_if_stale()
        results: list[TaskResult] = []
        for task in (
            self.fetch,
            self.load,
            self.gate,
            self.stage,
            self.test,
            self.smoke,
        ):
            if results and results[-1].status != "success":
                results.append(TaskResult(task.__name__, "skipped"))
                continue
            try:
                results.append(TaskResult(task.__name__, "success", task()))
            except RunFailed as error:
                results.append(
                    TaskResult(task.__name__, "failed", error.observed, str(error))
                )
            except (MissingFiles, QualityError) as error:
                results.append(TaskResult(task.__name__, "failed", None, str(error)))
            log.info("Run %s: %s", self.ds, results[-1])
        return RunReport(results)

    def warn_if_stale(self) -> None:
        """Warn if the raw table is stale. Called before the load, which would otherwise mask the staleness."""
        freshness = check_freshness(self.warehouse.raw.read(), self.now).first()
        if freshness.status == "warn":
            log.warning(
                "Nothing was loaded in the last seven days; the newest load is %s",
                freshness.newest_load or "absent",
            )

    def fetch(self) -> int:
        """Download the run date's file to the archive and return its size in bytes."""
        result = fetch(self.request, self.publisher, self.archive).first()
        if result.status != "fetched":
            raise RunFailed(
                f"gave up after {result.attempts} attempts: {result.last_error}"
            )
        return result.n_bytes

    def load(self) -> int:
        """Overwrite the run date's rows in the raw table and return the number of records loaded."""
        self._census = None
        return (
            load_dates(self.archive, self.warehouse.raw, [self.ds], self.now)
            .require_all_files()
            .n_records
        )

    def gate(self) -> int:
        """Check that the raw table has rows for the run date and return its total row count. A low count only warns."""
        result = _run_and_log_gate(self.warehouse, self.ds, self._counts())
        if result.status.startswith("fail"):
            raise RunFailed(result.status, result.total_rows)
        return result.total_rows

    def stage(self) -> int:
        """Publish the staging view and return its row count."""
        publish_view(self.spark, self.warehouse.raw.name, self.warehouse.staging_view)
        return self._counts().first().staged_rows

    def test(self) -> int:
        """Run the rule suite and write its report. Raise ``RunFailed`` if any rule fails, otherwise return 0."""
        report = _write_rule_report(self.warehouse, self._counts()).collect()
        failing_rules = [
            f"{row.target}.{row.column_name}:{row.rule}"
            for row in report
            if row.status == "fail"
        ]
        if failing_rules:
            raise RunFailed(", ".join(failing_rules), len(failing_rules))
        return 0

    def smoke(self) -> int:
        """Check that the raw table is readable, log its top form types and return how many were logged."""
        top_form_types = smoke_test(self.spark, self.warehouse.raw_location).collect()
        log.info(
            "Top form types: %s",
            ", ".join(f"{row.form_type} ({row.c})" for row in top_form_types),
        )
        return len(top_form_types)

    def _counts(self) -> DataFrame:
        if self._census is None:
            self._census = _compute_quality_metrics(
                self.warehouse, self.now, self.document_prefix
            )
        return self._census


def rule_report_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the table containing the latest rule suite report."""
    return warehouse.snapshot_table("rule_report", REPORT_SCHEMA)


def run_rule_suite(
    warehouse: Warehouse, now: datetime, document_prefix: str = DOCUMENT_PREFIX
) -> DataFrame:
    """Validate the raw and staging data, then write and return the report."""
    return _write_rule_report(
        warehouse, _compute_quality_metrics(warehouse, now, document_prefix)
    )


def rebuild(
    archive: Archive,
    warehouse: Warehouse,
    now: datetime | None = None,
    document_prefix: str = DOCUMENT_PREFIX,
) -> DataFrame:
    """Load all archived files, run the quality checks, and publish and return the staging view even if they fail.

    All rows share one load timestamp, so deduplication keeps the row with the latest date, then the highest line
    number. This matches running the daily pipeline in date order.
    """
    spark, now = warehouse.spark, now or utc_now()
    load_dates(archive, warehouse.raw, loaded_at=now)
    metrics = _compute_quality_metrics(warehouse, now, document_prefix)
    _run_and_log_gate(warehouse, None, metrics)
    staging = publish_view(spark, warehouse.raw.name, warehouse.staging_view)
    _write_rule_report(warehouse, metrics)
    return staging


def _compute_quality_metrics(
    warehouse: Warehouse, now: datetime, document_prefix: str
) -> DataFrame:
    """Eagerly compute the quality metrics and return them as a single-row DataFrame."""
    metrics = census.take(
        warehouse.raw.read_with_positions(), filing_suite(now, document_prefix)
    )
    return warehouse.spark.createDataFrame(metrics.toArrow())


def _write_rule_report(warehouse: Warehouse, metrics: DataFrame) -> DataFrame:
    return rule_report_table(warehouse).replace(census.rule_report(metrics))


def _run_and_log_gate(warehouse: Warehouse, ds: str | None, metrics: DataFrame) -> Row:
    spark = warehouse.spark
    (result,) = post_load_gate(
        spark.table(warehouse.raw.name), date_frame(spark, [ds]), totals=metrics
    ).collect()
    log.log(
        logging.INFO if result.status == "pass" else logging.WARNING,
        "Post-load gate: %s",
        result.asDict(),
    )
    return result
