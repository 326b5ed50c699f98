"""Tests for loading, reloading and backfilling the raw table."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from filingmill.functions.dates import utc_now
from filingmill.plans.backfill import (
    ResumableBackfill,
    backfill_missing,
    backfill_range,
)
from filingmill.plans.load import (
    LoadResult,
    validate_and_load,
    rejected_records_table,
    load_dates,
)
from filingmill.session import settings
from filingmill.sources.archive import FolderArchive, MissingFiles
from filingmill.sources.warehouse import Warehouse
from tests.support import (
    NOW,
    row_multiset,
    documents,
    make_index_file,
    make_raw_df,
    make_raw_row,
    reopen_warehouse,
    write_archive,
)

LATER = NOW + timedelta(days=1)


class FailingArchive(FolderArchive):
    """Archive that raises inside the Spark task when it reads a line ending in "poison"."""

    def lines(self, dates=None):
        line = F.col("line")
        line_or_error = F.when(
            line.endswith("poison"), F.raise_error("stop")
        ).otherwise(line)
        return super().lines(dates).withColumn("line", line_or_error)


def test_initial_load_creates_folder_namespace_and_table(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's not" / "there {yet}"), "first_load"
    )
    start_time = utc_now()
    result = load_dates(
        write_archive(spark, tmp_path, {"20240131": make_index_file("a", "b")}),
        warehouse.raw,
    )
    assert result == LoadResult(["20240131"], [], [], 2)
    rows = spark.table("first_load.raw_filings").collect()
    assert [start_time <= row.loaded_at <= utc_now() for row in rows] == [True, True]
    assert (
        Warehouse(spark, warehouse.location.uri, "first_load").raw.read().count() == 2
    )


def test_load_is_idempotent(spark, tmp_path, warehouse):
    archive = write_archive(
        spark, tmp_path, {"20240131": make_index_file("a", "a", "b")}
    )
    for _ in range(2):
        load_dates(archive, warehouse.raw, loaded_at=NOW)
        assert documents(warehouse.raw.read()) == {"20240131": ["a", "a", "b"]}


@pytest.mark.parametrize("overwrite_mode", ["STATIC", "DYNAMIC"])
def test_reload_overwrites_only_requested_partitions_with_source_files(
    spark, tmp_path, warehouse, overwrite_mode
):
    unchanged_dates = ["20240104", "20240105", "2024-01-01", "", None]
    existing_dates = ["20240101", "20240102", "20240103", *unchanged_dates]
    warehouse.raw.import_rows(
        make_raw_df(
            spark,
            [make_raw_row(filename="old", index_file_date=ds) for ds in existing_dates],
        )
    )
    files = {
        "20240101": make_index_file("new"),
        "20240102": make_index_file(),
        "20240103": b"",
        "20240105": make_index_file("new"),
    }
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": overwrite_mode}):
        result = load_dates(
            write_archive(spark, tmp_path, files),
            warehouse.raw,
            [*existing_dates[:4], None],
            NOW,
        )

    assert result == LoadResult(
        ["20240101"], ["20240102", "20240103"], ["20240104", None], 1
    )
    expected = {"20240101": ["new"]} | {ds: ["old"] for ds in unchanged_dates}
    assert documents(warehouse.raw.read()) == expected
    assert documents(reopen_warehouse(warehouse).raw.read()) == expected
    assert warehouse.raw.loaded_dates(existing_dates[:4]) == {"20240101", "20240104"}
    with pytest.raises(MissingFiles, match="20240104"):
        result.require_all_files()


def test_failed_write_preserves_existing_rows(spark, tmp_path, warehouse):
    dates = ["20240101", "20240102", "20240103"]
    load_dates(
        write_archive(spark, tmp_path, dict.fromkeys(dates, make_index_file("old"))),
        warehouse.raw,
    )
    write_archive(
        spark,
        tmp_path,
        dict(
            zip(dates, [make_index_file("new"), make_index_file("new", "poison"), b""])
        ),
    )
    with pytest.raises(Exception, match="stop"):
        load_dates(FailingArchive(spark, str(tmp_path)), warehouse.raw)
    assert documents(reopen_warehouse(warehouse).raw.read()) == dict.fromkeys(
        dates, ["old"]
    )


def test_backfill_matches_individual_daily_loads(spark, tmp_path, warehouse):
    files = {
        "20240228": make_index_file("a", "b"),
        "20240229": b"",
        "20240302": make_index_file("a", "a"),
    }
    files["20240303"] = make_index_file("after the range")
    archive = write_archive(spark, tmp_path, files)
    daily_warehouse = Warehouse.scratch(spark)
    for ds in ("20240228", "20240229", "20240301", "20240302"):
        load_dates(archive, daily_warehouse.raw, [ds], NOW)
    report = backfill_range(
        archive, warehouse.raw, date(2024, 2, 28), date(2024, 3, 2), NOW
    )
    assert row_multiset(warehouse.raw.read()) == row_multiset(
        daily_warehouse.raw.read()
    )
    assert report.orderBy("ds").collect() == [
        ("20240228", "loaded", 0, 2, 2),
        ("20240229", "emptied", 0, 0, 0),
        ("20240301", "no_file", 0, 0, 0),
        ("20240302", "loaded", 0, 2, 1),
    ]


def test_backfill_missing_loads_only_dates_without_rows(spark, tmp_path, warehouse):
    warehouse.raw.import_rows(
        make_raw_df(spark, [make_raw_row(filename="half", index_file_date="20240101")])
    )
    archive = write_archive(
        spark,
        tmp_path,
        {"20240101": make_index_file("half", "rest"), "20240102": make_index_file("b")},
    )
    date_range = (date(2024, 1, 1), date(2024, 1, 3))
    assert backfill_missing(archive, warehouse.raw, *date_range, NOW) == LoadResult(
        ["20240102"], [], ["20240103"], 1
    )
    assert backfill_missing(archive, warehouse.raw, *date_range, LATER) == LoadResult(
        [], [], ["20240103"], 0
    )
    assert documents(warehouse.raw.read()) == {"20240101": ["half"], "20240102": ["b"]}


def test_interrupted_backfill_resumes_from_checkpoint(spark, tmp_path, warehouse):
    files = {
        "20240101": make_index_file("a"),
        "20240102": b"",
        "20240103": make_index_file("b"),
    }
    files["20240104"] = make_index_file("c", "poison")
    archive = write_archive(spark, tmp_path, files)
    with pytest.raises(Exception, match="stop"):
        ResumableBackfill(warehouse, "all").run(
            FailingArchive(spark, str(tmp_path)), loaded_at=NOW, dates_per_step=2
        )
    assert documents(warehouse.raw.read()) == {"20240101": ["a"]}

    resumed_backfill = ResumableBackfill(reopen_warehouse(warehouse), "all")
    assert resumed_backfill.run(archive, loaded_at=LATER) == ["20240103", "20240104"]
    assert resumed_backfill.run(archive, loaded_at=datetime(2030, 1, 1)) == []
    assert resumed_backfill.progress().orderBy("ds").collect() == [
        ("20240101", 1, 1, NOW),
        ("20240102", 1, 0, None),
        ("20240103", 2, 1, LATER),
        ("20240104", 2, 2, LATER),
    ]


def test_invalid_file_is_quarantined_until_replaced_by_valid_file(
    spark, tmp_path, warehouse
):
    dates = ["20240101", "20240102", "20240103"]
    warehouse.raw.import_rows(
        make_raw_df(
            spark, [make_raw_row(filename="old", index_file_date=ds) for ds in dates]
        )
    )
    files = [
        make_index_file("a", "a"),
        make_index_file("b") + b"\nX1|Acme|4|20240102|filings/data/bad",
        make_index_file(),
    ]
    archive = write_archive(spark, tmp_path, dict(zip(dates, files)))
    assert validate_and_load(archive, warehouse).orderBy("ds").collect() == [
        ("20240101", 2, 0, "published", 2),
        ("20240102", 2, 1, "held_bad", 1),
        ("20240103", 0, 0, "held_empty", 1),
    ]
    assert documents(rejected_records_table(warehouse).read()) == {
        "20240102": ["b", "bad"]
    }

    validate_and_load(
        write_archive(spark, tmp_path, {"20240102": make_index_file("b")}),
        warehouse,
        ["20240102"],
    )
    assert documents(rejected_records_table(warehouse).read()) == {}
    assert documents(warehouse.raw.read()) == {
        "20240101": ["a", "a"],
        "20240102": ["b"],
        "20240103": ["old"],
    }


def test_rejects_invalid_namespace_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="plain namespace"):
        Warehouse(spark, str(tmp_path), "a; b")


def test_rejects_namespace_registered_to_another_location(spark, tmp_path, warehouse):
    warehouse.raw.import_rows(make_raw_df(spark, [make_raw_row()]))
    with pytest.raises(ValueError, match="already stands for"):
        Warehouse(spark, str(tmp_path), warehouse.namespace).raw.read()


def test_replace_dates_rejects_rows_outside_target_partitions(spark, warehouse):
    warehouse.raw.import_rows(
        make_raw_df(spark, [make_raw_row(filename="old", index_file_date="20240102")])
    )
    with pytest.raises(Exception, match="not being replaced"):
        warehouse.raw.replace_dates(
            make_raw_df(spark, [make_raw_row(index_file_date="20240102")]), ["20240101"]
        )
    assert documents(warehouse.raw.read()) == {"20240102": ["old"]}
