"""The command line. A command exits with 1 when data is missing or fails a check, and with 2 when it is misused."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingmill.functions.dates import date_keys_between, utc_now
from filingmill.functions.filings import DOCUMENT_PREFIX
from filingmill.plans import backfill, catch_up, daily, exports, fetch, load, staging
from filingmill.quality import gates, monitors, presets
from filingmill.session import get_session
from filingmill.sources.archive import FolderArchive, MissingFiles
from filingmill.sources.frames import date_frame
from filingmill.sources.publisher import HttpPublisher
from filingmill.sources.transfer import Retries
from filingmill.sources.warehouse import Warehouse, drop_scratch_warehouses
from filingmill.storage.locations import Location
from filingmill.storage.scratch import materialized
from filingmill.streaming.loads import IndexLoad
from filingmill.streaming.running import run_until_idle

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "sources",
    "plans",
    "quality",
    "reports",
    "network",
    "sketches",
    "models",
    "roster",
    "streaming",
)
MAX_DISPLAY_ROWS = 400

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filingmill").setLevel(logging.INFO)
    try:
        options.command(spark or get_session(), options)
    except (daily.RunFailed, gates.QualityError, MissingFiles) as run_error:
        log.error("%s", run_error)
        return 1
    except ValueError as usage_error:
        log.error("%s", usage_error)
        return 2
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"filingmill.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _daily(spark: SparkSession, options: Options) -> None:
    """Fetch, load, gate, stage, test and smoke-check one run date."""
    run = daily.DailyRun(
        options.date,
        _create_publisher(options),
        _create_archive(spark, options),
        _create_warehouse(spark, options),
        document_prefix=options.document_prefix,
    )
    report = run.run()
    _show_report(report.to_frame(spark))
    report.raise_on_failure()


def _catch_up(spark: SparkSession, options: Options) -> None:
    """Do the daily run for a range of days in one job, and report where each day stopped."""
    report = catch_up.run_catch_up(
        options.first,
        options.last,
        _create_publisher(options),
        _create_archive(spark, options),
        _create_warehouse(spark, options),
        document_prefix=options.document_prefix,
    )
    _show_report(report)
    catch_up.raise_on_failure(report)


def _fetch(spark: SparkSession, options: Options) -> None:
    """Copy the index files of some dates, or of a range of days, from the publisher into the archive."""
    dates = options.dates or date_keys_between(*options.range)
    results_df = fetch.fetch(
        date_frame(spark, dates),
        _create_publisher(options),
        _create_archive(spark, options),
    )
    _show_report(fetch.attempts(results_df).orderBy("ds", "attempt_no"))
    if failures := sorted(
        f"{row.ds} ({row.last_error})"
        for row in results_df.filter("status <> 'fetched'").collect()
    ):
        raise daily.RunFailed(f"Not fetched: {', '.join(failures)}")


def _load(spark: SparkSession, options: Options) -> None:
    """Replace some or all archived dates in the raw table."""
    archive = _create_archive(spark, options)
    warehouse = _create_warehouse(spark, options)
    dates = options.dates or None
    if options.gated:
        _show_report(
            load.validate_and_load(
                archive, warehouse, dates, document_prefix=options.document_prefix
            ).orderBy("ds")
        )
    else:
        load.load_dates(archive, warehouse.raw, dates).require_all_files()


def _backfill(spark: SparkSession, options: Options) -> None:
    """Load a range of days in one job; days without a file are reported and skipped."""
    archive = _create_archive(spark, options)
    warehouse = _create_warehouse(spark, options)
    if options.resume:
        job = backfill.ResumableBackfill(warehouse, options.resume)
        job.run(archive, date_keys_between(options.first, options.last))
        _show_report(job.progress().orderBy("ds"))
    elif options.missing_only:
        backfill.backfill_missing(archive, warehouse.raw, options.first, options.last)
    else:
        _show_report(
            backfill.backfill_range(
                archive, warehouse.raw, options.first, options.last
            ).orderBy("ds")
        )


def _rebuild(spark: SparkSession, options: Options) -> None:
    """Load the whole archive, publish staging and show the rule report."""
    warehouse = _create_warehouse(spark, options)
    daily.rebuild(
        _create_archive(spark, options),
        warehouse,
        document_prefix=options.document_prefix,
    )
    _show_report(daily.rule_report_table(warehouse).read())


def _check(spark: SparkSession, options: Options) -> None:
    """Run the smoke test, the freshness check and the rule suite on a warehouse, which must exist."""
    warehouse = _create_warehouse(spark, options)
    now = utc_now()
    _show_report(gates.smoke_test(spark, warehouse.raw_location))
    _show_report(monitors.check_freshness(warehouse.raw.read(), now))
    staging.publish_view(spark, warehouse.raw.name, warehouse.staging_view)
    report = daily.run_rule_suite(warehouse, now, options.document_prefix)
    _show_report(report)
    gates.enforce(report)


def _export(spark: SparkSession, options: Options) -> None:
    """Replace the clean, quarantine and typed tables, and write index files if asked to."""
    warehouse = _create_warehouse(spark, options)
    with materialized(staging.stage(warehouse.raw.read_with_positions())) as staged_df:
        exports.quarantine_invalid_rows(
            staged_df, presets.row_rules(utc_now(), options.document_prefix), warehouse
        )
        exports.export_typed(staged_df, warehouse)
        if options.index_files:
            exports.export_index_files(staged_df, Location(spark, options.index_files))


def _watch(spark: SparkSession, options: Options) -> None:
    """Load index files as they land in the archive."""
    writer = IndexLoad(_create_warehouse(spark, options)).writer(
        _create_archive(spark, options)
    )
    if options.once:
        run_until_idle(writer)
    else:
        writer.trigger(processingTime=options.every).start().awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a recorded dataset or, if it reads only the raw table, on a warehouse."""
    try:
        result_df = discover_queries()[options.name](spark, options.data)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            _show_report(result_df)
    finally:
        drop_scratch_warehouses(spark)


def _build_parser() -> argparse.ArgumentParser:
    date_range, publisher, archive, warehouse, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    date_range.add_argument(
        "first", type=date.fromisoformat, help="first day, YYYYMMDD or YYYY-MM-DD"
    )
    date_range.add_argument("last", type=date.fromisoformat, help="last day, included")
    publisher.add_argument(
        "--base-url",
        required=True,
        help="address of the publisher's daily index folder",
    )
    publisher.add_argument(
        "--user-agent", required=True, help="who is asking, with a contact address"
    )
    publisher.add_argument(
        "--timeout",
        type=float,
        default=HttpPublisher.timeout,
        help="seconds to wait for an answer",
    )
    publisher.add_argument(
        "--attempts",
        type=int,
        default=Retries.attempts,
        help="requests per file at most",
    )
    archive.add_argument("--archive", required=True, help="path or URI of the archive")
    warehouse.add_argument(
        "--warehouse", required=True, help="path or URI of the tables"
    )
    warehouse.add_argument(
        "--namespace", default="filings", help="catalog namespace of the tables"
    )
    rules.add_argument(
        "--document-prefix",
        default=DOCUMENT_PREFIX,
        help="what every document path must start with",
    )

    parser = argparse.ArgumentParser(prog="filingmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("daily", _daily, publisher, archive, warehouse, rules).add_argument(
        "date", metavar="YYYYMMDD"
    )
    add_command("catch-up", _catch_up, date_range, publisher, archive, warehouse, rules)

    fetch_group = add_command(
        "fetch", _fetch, publisher, archive
    ).add_mutually_exclusive_group(required=True)
    fetch_group.add_argument("dates", nargs="*", default=[], metavar="YYYYMMDD")
    fetch_group.add_argument(
        "--range", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    load_parser = add_command("load", _load, archive, warehouse, rules)
    load_parser.add_argument("dates", nargs="*", metavar="YYYYMMDD")
    load_parser.add_argument(
        "--gated", action="store_true", help="hold back empty and malformed files"
    )

    backfill_parser = add_command("backfill", _backfill, date_range, archive, warehouse)
    mode_group = backfill_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--missing-only", action="store_true", help="leave days that have rows alone"
    )
    mode_group.add_argument(
        "--resume",
        metavar="NAME",
        help="skip the days that a backfill of this name has finished",
    )

    add_command("rebuild", _rebuild, archive, warehouse, rules)
    add_command("check", _check, warehouse, rules)
    add_command("export", _export, warehouse, rules).add_argument(
        "--index-files", metavar="URI", help="where to publish them"
    )

    watch_parser = add_command("watch", _watch, archive, warehouse)
    watch_parser.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    watch_parser.add_argument(
        "--once", action="store_true", help="load what has arrived and stop"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the dataset or the warehouse"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its start is shown",
    )
    return parser


def _create_publisher(options: Options) -> HttpPublisher:
    return HttpPublisher(
        options.base_url,
        options.user_agent,
        options.timeout,
        retries=Retries(options.attempts),
    )


def _create_archive(spark: SparkSession, options: Options) -> FolderArchive:
    return FolderArchive(spark, options.archive)


def _create_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _show_report(report: DataFrame) -> None:
    report.show(MAX_DISPLAY_ROWS, truncate=False)
