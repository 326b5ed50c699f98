"""Test the staging transform, view and materialized table, and the downstream exports."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filingmill.operators import bloom
from filingmill.plans import exports
from filingmill.plans.load import load_dates
from filingmill.plans.staging import MaterializedStaging, publish_view, stage
from filingmill.quality.presets import row_rules
from filingmill.schema import RECORD_FIELDS
from filingmill.session import settings
from filingmill.sources.dataset import AS_OF, Dataset
from filingmill.storage.locations import Location
from tests.support import (
    NOW,
    row_multiset,
    documents,
    make_index_file,
    make_raw_df,
    make_raw_row,
    shuffled_rows,
    write_archive,
)

LATER = NOW + timedelta(days=1)


def test_stage_is_idempotent_and_unaffected_by_duplicates_order_or_partitioning(
    spark, datasets
):
    raw_df = Dataset(spark, datasets["awkward"]).raw_filings
    expected = row_multiset(stage(raw_df))
    assert (
        row_multiset(
            stage(raw_df.union(raw_df).repartition(13, F.xxhash64("cik", "loaded_at")))
        )
        == expected
    )
    assert row_multiset(stage(stage(raw_df))) == expected


def test_transform_and_view_match_and_cast_numeric_cik_to_string(
    spark, datasets, warehouse
):
    raw_df = Dataset(spark, datasets["awkward"]).raw_filings.withColumn(
        "cik", F.col("cik").try_cast("int")
    )
    raw_df.write.parquet((warehouse.location / "numeric").uri)
    view_df = publish_view(
        spark,
        warehouse.attach("numeric", warehouse.location / "numeric"),
        warehouse.staging_view,
    )
    assert view_df.dtypes == stage(raw_df).dtypes and view_df.dtypes[0] == (
        "cik",
        "string",
    )
    assert row_multiset(view_df) == row_multiset(stage(raw_df))


def test_view_reflects_later_loads_and_keeps_last_duplicate_line(
    spark, tmp_path, warehouse
):
    file_with_duplicates = (
        make_index_file("a", form_type="Z")
        + b"\n"
        + make_index_file("a", form_type="A")
    )
    archive = write_archive(
        spark,
        tmp_path,
        {
            "20240102": file_with_duplicates,
            "20240101": make_index_file("a", "b", form_type="M"),
        },
    )
    load_dates(archive, warehouse.raw, ["20240102"], NOW)
    for _ in range(2):
        assert publish_view(spark, warehouse.raw.name, warehouse.staging_view).select(
            "form_type"
        ).collect() == [("A",)]

    load_dates(archive, warehouse.raw, ["20240101"], LATER)
    assert documents(spark.table(warehouse.staging_view)) == {"20240101": ["a", "b"]}
    assert warehouse.raw.read().count() == 4


def test_merge_inserts_updates_deletes_and_restores_earlier_versions(
    spark, tmp_path, warehouse
):
    past = datetime(2024, 1, 2)
    future = datetime(2070, 1, 1)
    rows = [
        ("untouched", "20240101", past),
        ("returns", "20240101", past),
        ("still wins", "20240101", future),
        *((name, "20240102", NOW) for name in ("returns", "withdrawn", "updated")),
    ]
    raw_rows = [
        make_raw_row(filename=f"filings/data/{name}", index_file_date=ds, loaded_at=ts)
        for name, ds, ts in rows
    ]
    warehouse.raw.import_rows(make_raw_df(spark, raw_rows))
    staging_table = MaterializedStaging(warehouse)
    staging_table.rebuild()

    archive = write_archive(
        spark,
        tmp_path,
        {"20240102": make_index_file("updated", "inserted", "still wins")},
    )
    dates = load_dates(archive, warehouse.raw, loaded_at=LATER).replaced
    for _ in range(2):
        merged_df = staging_table.merge(dates)
        assert documents(merged_df) == {
            "20240101": ["returns", "still wins", "untouched"],
            "20240102": ["inserted", "updated"],
        }
    assert (
        row_multiset(merged_df)
        == row_multiset(staging_table.compact())
        == row_multiset(staging_table.rebuild())
    )


def test_large_merge_writes_only_changes_and_recovers_from_failure(
    spark, tmp_path, warehouse, as_if_large, monkeypatch
):
    files = {
        "20240101": make_index_file(*map(str, range(50))),
        "20240102": make_index_file("1", "old"),
    }
    load_dates(write_archive(spark, tmp_path, files), warehouse.raw, loaded_at=NOW)
    staging_table = MaterializedStaging(warehouse)
    initial_df = staging_table.rebuild()
    load_dates(
        write_archive(spark, tmp_path, {"20240102": make_index_file("2", "new")}),
        warehouse.raw,
        ["20240102"],
        LATER,
    )

    failing_df = initial_df.withColumn("deleted", F.raise_error("stop").isNull())
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr(MaterializedStaging, "_changes", lambda *_: failing_df)
        staging_table.merge(["20240102"])
    assert row_multiset(staging_table.read()) == row_multiset(initial_df)

    merged_df = staging_table.merge(["20240102"])
    assert row_multiset(merged_df) == row_multiset(
        stage(warehouse.raw.read_with_positions())
    )
    changes_df = spark.read.parquet(
        *set(merged_df.inputFiles()) - set(initial_df.inputFiles())
    )
    assert documents(changes_df) == {
        "20240101": ["1"],
        "20240102": ["2", "new"],
        None: ["old"],
    }


def test_large_merge_shuffles_only_hashes_of_unchanged_rows(
    spark, tmp_path, warehouse, as_if_large
):
    n_rows = 3000
    files = {
        "20240101": make_index_file(*map(str, range(n_rows))),
        "20240102": make_index_file("1", "old"),
    }
    load_dates(write_archive(spark, tmp_path, files), warehouse.raw, loaded_at=NOW)
    staging_table = MaterializedStaging(warehouse)
    staging_table.rebuild()
    load_dates(
        write_archive(spark, tmp_path, {"20240102": make_index_file("2", "new")}),
        warehouse.raw,
        ["20240102"],
        LATER,
    )

    with shuffled_rows(spark) as merge_shuffle_counts:
        staging_table.merge(["20240102"])
    with shuffled_rows(spark) as read_shuffle_counts:
        merged_rows = row_multiset(staging_table.read())
    assert merged_rows == row_multiset(stage(warehouse.raw.read_with_positions()))
    assert (
        0 < sum(merge_shuffle_counts) < 1.1 * n_rows
        and sum(read_shuffle_counts) < 0.1 * n_rows
    )


def test_merge_deletes_and_reinserts_between_compactions_with_saturated_bloom_filter(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_WORDS", 1)
    initial_names = [None, *(f"listed {i}" for i in range(100))]
    other_rows = [
        make_raw_row(filename=f"other {i}", index_file_date="20240130")
        for i in range(20)
    ]
    warehouse.raw.import_rows(
        make_raw_df(
            spark,
            [*other_rows, *(make_raw_row(filename=name) for name in initial_names)],
        )
    )
    staging_table = MaterializedStaging(warehouse)
    staging_table.rebuild()
    for days, names in enumerate([["new"], [*initial_names, "other 1"], ["new", None]]):
        rows = [
            make_raw_row(filename=name, loaded_at=NOW + timedelta(days))
            for name in names
        ]
        warehouse.raw.replace_dates(make_raw_df(spark, rows), ["20240131"])
        assert row_multiset(staging_table.merge(["20240131"])) == row_multiset(
            stage(warehouse.raw.read_with_positions())
        )


def test_failed_replace_leaves_previous_snapshot_readable(spark, warehouse):
    table = warehouse.snapshot_table("numbers", "id bigint")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    failing_expr = F.when(F.col("id") == 99, F.raise_error("stop")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(spark.range(100).withColumn("id", failing_expr))
    assert table.read().count() == 3
    assert table.replace(table.read().union(table.read())).count() == 6


def test_each_staged_row_is_either_clean_or_quarantined(spark, datasets, warehouse):
    staged_df = stage(Dataset(spark, datasets["awkward"]).raw_filings)
    for _ in range(2):
        quarantined_df = exports.quarantine_invalid_rows(
            staged_df, row_rules(AS_OF), warehouse
        )
    clean_rows = row_multiset(exports.clean_table(warehouse).read())
    assert clean_rows
    assert clean_rows + row_multiset(
        quarantined_df.drop("broken_rules")
    ) == row_multiset(staged_df)


def test_typed_table_is_partitioned_by_year_and_fully_overwritten(spark, warehouse):
    exports.export_typed(
        make_raw_df(spark, [make_raw_row(date_filed="19990101")]), warehouse
    )
    typed_df = exports.export_typed(
        make_raw_df(spark, [make_raw_row(date_filed="2024-01-31")]), warehouse
    )
    assert typed_df.select("filed_year").collect() == [(2024,)]
    assert exports.typed_table(warehouse).current().partition_values("filed_year") == [
        "2024"
    ]


def test_exported_index_files_are_fully_sorted_and_round_trip(spark, tmp_path):
    names = [f"{i * 7919 % 1000}\xe9" for i in range(400)]
    valid_rows = [make_raw_row(filename=f"filings/data/{name}") for name in names]
    invalid_rows = [
        make_raw_row(company_name="A|B"),
        make_raw_row(cik=None),
        make_raw_row(form_type="4\x85"),
        make_raw_row(index_file_date="24"),
    ]
    destination = Location(spark, str(tmp_path))
    exports.export_index_files(
        make_raw_df(spark, [make_raw_row(), make_raw_row(index_file_date="20240130")]),
        destination,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = exports.export_index_files(
            make_raw_df(spark, valid_rows + invalid_rows), destination
        )

    assert result == exports.ExportResult(["20240131"], 400, 4)
    latest_export = exports.get_latest_export(destination)
    file_contents = {
        path.name: path.read_bytes()
        for path in Path(latest_export.folder.uri.removeprefix("file:")).iterdir()
    }
    assert file_contents == {"20240131.idx": make_index_file(*sorted(names)) + b"\n"}
    parsed_df = latest_export.records().select(*RECORD_FIELDS)
    assert row_multiset(parsed_df) == row_multiset(
        make_raw_df(spark, valid_rows).select(*RECORD_FIELDS)
    )
