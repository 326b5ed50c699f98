"""End-to-end tests for the daily pipeline and the CLI."""

import logging
from datetime import date, timedelta

import pytest

from filingmill.cli import main, discover_queries
from filingmill.plans import catch_up
from filingmill.plans.daily import DailyRun, RunFailed, rule_report_table
from filingmill.plans.exports import get_latest_export
from filingmill.plans.load import load_dates
from filingmill.sources.archive import FolderArchive
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.locations import Location
from tests.support import (
    NOW,
    row_multiset,
    documents,
    executed_plans,
    make_index_file,
    make_local_publisher,
    make_raw_df,
    make_raw_row,
    reopen_warehouse,
    write_archive,
)

VALID_INDEX_FILE = make_index_file("a", "b", "a")


@pytest.fixture
def run_day(spark, tmp_path, warehouse):
    def run(files, ds="20240131"):
        archive = FolderArchive(spark, str(tmp_path / "archive"))
        return DailyRun(
            ds, make_local_publisher(tmp_path / "site", files), archive, warehouse, NOW
        ).run()

    return run


def outcomes(report):
    return [
        (result.status, result.observed)
        for result in report.tasks
        if result.status != "skipped"
    ]


def test_daily_run_succeeds_and_is_idempotent(run_day, caplog):
    for _ in range(2):
        report = run_day({"20240131": VALID_INDEX_FILE})
        assert [result.task for result in report.tasks] == [
            "fetch",
            "load",
            "gate",
            "stage",
            "test",
            "smoke",
        ]
        assert outcomes(report) == [
            ("success", observed) for observed in (len(VALID_INDEX_FILE), 3, 3, 2, 0, 1)
        ]
        report.raise_on_failure()
    assert any(
        record.levelno == logging.WARNING and "warn_low" in record.message
        for record in caplog.records
    )


@pytest.mark.parametrize(("days_idle", "warns"), [(6, False), (8, True)])
def test_stale_data_warns_without_failing_run(
    spark, run_day, warehouse, caplog, days_idle, warns
):
    warehouse.raw.import_rows(
        make_raw_df(spark, [make_raw_row(loaded_at=NOW - timedelta(days_idle))])
    )
    run_day({"20240131": VALID_INDEX_FILE}).raise_on_failure()
    assert ("Nothing was loaded in the last seven days" in caplog.text) == warns


def test_failed_fetch_skips_downstream_tasks(run_day):
    report = run_day({})
    assert outcomes(report) == [("failed", None)]
    with pytest.raises(
        RunFailed,
        match="fetch failed: gave up after 5 attempts: .*20240131.idx: no_answer",
    ):
        report.raise_on_failure()


def test_file_without_records_fails_quality_gate(run_day):
    assert outcomes(run_day({"20240131": b"<html>"})) == [
        ("success", 6),
        ("success", 0),
        ("failed", 0),
    ]


def test_invalid_rows_remain_in_raw_table(run_day, warehouse):
    assert outcomes(run_day({"20240131": b"X|Acme|4|2024-01-31|filings/data/a"}))[
        -1
    ] == ("failed", 2)
    assert documents(warehouse.raw.read()) == {"20240131": ["a"]}
    failed_rules_df = rule_report_table(warehouse).read().filter("status = 'fail'")
    assert sorted(row.column_name for row in failed_rules_df.collect()) == [
        "cik",
        "date_filed",
    ]


@pytest.mark.parametrize("ds", ["202401", "20241301", None])
def test_rejects_invalid_run_date(run_day, ds):
    with pytest.raises(ValueError, match="Invalid run date"):
        run_day({}, ds)


def test_daily_run_uses_two_full_table_scans_and_one_shuffle(spark, run_day, warehouse):
    warehouse.raw.import_rows(
        make_raw_df(spark, [make_raw_row(index_file_date="20240102")])
    )
    with executed_plans(spark) as operators:
        run_day({"20240131": VALID_INDEX_FILE}).raise_on_failure()
    scans = [
        line
        for line in operators
        if line.startswith("FileScan") and warehouse.raw.name in line
    ]
    assert sum("PartitionFilters: []" in line for line in scans) == 2
    assert (
        sum(line.startswith("Exchange") and "filename" in line for line in operators)
        == 1
    )


def test_catch_up_matches_individual_daily_runs(spark, tmp_path, run_day, warehouse):
    invalid_line = b"X|Acme|4|2024|filings/data/a"
    files = {
        "20240101": b"",
        "20240102": invalid_line,
        "20240104": make_index_file("b"),
        "20240105": invalid_line + b"\n" + VALID_INDEX_FILE,
    }
    expected = []
    for day in range(1, 6):
        tasks = run_day(files, f"2024010{day}").tasks
        failed_task = next(
            (task.task for task in tasks if task.status == "failed"), None
        )
        expected.append((failed_task, *(task.observed for task in tasks[1:5])))
    assert [outcome[0] for outcome in expected] == [
        "gate",
        "test",
        "fetch",
        "test",
        None,
    ]

    catch_up_warehouse = Warehouse.scratch(spark)
    archive = FolderArchive(spark, str(tmp_path / "other"))
    publisher = make_local_publisher(tmp_path / "site", {})
    metric_columns = ["date_rows", "total_rows", "staged_rows", "failing_rules"]
    for _ in range(2):
        report = catch_up.run_catch_up(
            date(2024, 1, 1),
            date(2024, 1, 5),
            publisher,
            archive,
            catch_up_warehouse,
            NOW,
        )
        assert report.select("failed_task", *metric_columns).collect() == expected
    assert report.collect()[1].reason == "staging.cik:format, staging.date_filed:format"
    assert row_multiset(spark.table(catch_up_warehouse.staging_view)) == row_multiset(
        spark.table(warehouse.staging_view)
    )
    with pytest.raises(RunFailed, match=r"20240103 \(fetch\)"):
        catch_up.raise_on_failure(report)


def test_cli_commands_return_expected_exit_codes(spark, tmp_path, warehouse):
    publisher = make_local_publisher(
        tmp_path / "site",
        {"20240130": make_index_file("c"), "20240131": VALID_INDEX_FILE},
    )
    publisher_args = ["--base-url", publisher.base_url, "--user-agent", "tests"]
    archive_args = ["--archive", str(tmp_path / "archive")]
    warehouse_args = [
        "--warehouse",
        warehouse.location.uri,
        "--namespace",
        warehouse.namespace,
    ]

    assert main(["check", *warehouse_args], spark) == 1
    assert (
        main(["daily", "2024", *publisher_args, *archive_args, *warehouse_args], spark)
        == 2
    )
    assert (
        main(
            ["daily", "20240131", *publisher_args, *archive_args, *warehouse_args],
            spark,
        )
        == 0
    )
    assert (
        main(["fetch", "20240130", "bad", *publisher_args, *archive_args], spark) == 1
    )
    assert (
        main(
            [
                "fetch",
                "--range",
                "20240130",
                "20240131",
                *publisher_args,
                *archive_args,
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "catch-up",
                "20240130",
                "20240131",
                *publisher_args,
                *archive_args,
                *warehouse_args,
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "catch-up",
                "20240129",
                "20240130",
                "--attempts",
                "1",
                *publisher_args,
                *archive_args,
                *warehouse_args,
            ],
            spark,
        )
        == 1
    )
    assert main(["load", "20240129", *archive_args, *warehouse_args], spark) == 1
    for mode_args in ([], ["--missing-only"], ["--resume", "january"]):
        assert (
            main(
                [
                    "backfill",
                    "2024-01-01",
                    "20240131",
                    *mode_args,
                    *archive_args,
                    *warehouse_args,
                ],
                spark,
            )
            == 0
        )
    assert main(["check", *warehouse_args], spark) == 0
    assert (
        main(["check", "--document-prefix", "elsewhere/", *warehouse_args], spark) == 1
    )

    write_archive(spark, tmp_path / "archive", {"20240201": make_index_file("d")})
    assert main(["watch", "--once", *archive_args, *warehouse_args], spark) == 0
    documents_by_date = documents(reopen_warehouse(warehouse).raw.read())
    assert documents_by_date == {
        "20240130": ["c"],
        "20240131": ["a", "a", "b"],
        "20240201": ["d"],
    }
    assert main(["load", "--gated", *archive_args, *warehouse_args], spark) == 0
    assert main(["rebuild", *archive_args, *warehouse_args], spark) == 0
    assert (
        main(["export", "--index-files", str(tmp_path / "out"), *warehouse_args], spark)
        == 0
    )
    assert (
        get_latest_export(Location(spark, str(tmp_path / "out"))).records().count() == 4
    )


def test_cli_requires_archive_location():
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "daily",
                "20240131",
                "--base-url",
                "u",
                "--user-agent",
                "a",
                "--warehouse",
                "w",
            ]
        )


def test_named_query_writes_output_and_drops_scratch_databases(
    spark, datasets, tmp_path
):
    output_path = str(tmp_path / "top")
    assert (
        main(
            [
                "query",
                "smoke_report",
                "--data",
                datasets["awkward"],
                "--output",
                output_path,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 10
    assert not spark.catalog.listDatabases("scratch_*")
    assert spark.read.parquet(f"{datasets['awkward']}/raw_filings.parquet").count() > 0


def test_live_warehouse_queries_deduplicate_keeping_last_line(spark, tmp_path):
    live_warehouse = Warehouse(spark, str(tmp_path / "live"), "live")
    file_with_duplicates = (
        make_index_file("a", form_type="Z")
        + b"\n"
        + make_index_file("a", form_type="A")
    )
    load_dates(
        write_archive(spark, tmp_path, {"20240131": file_with_duplicates}),
        live_warehouse.raw,
    )
    assert (
        discover_queries()["filer_directory"](spark, live_warehouse.location.uri)
        .first()
        .main_form
        == "A"
    )
    assert (
        discover_queries()["staging_latest_filings"](spark, live_warehouse.location.uri)
        .first()
        .form_type
        == "A"
    )
    assert (
        discover_queries()["smoke_report"](spark, live_warehouse.location.uri).count()
        == 2
    )
    assert [
        row.status
        for row in discover_queries()["check_schema"](
            spark, live_warehouse.location.uri
        ).collect()
    ] == ["ok"] * 7


def test_all_named_queries_have_docstrings():
    assert all(query.__doc__ for query in discover_queries().values())
