"""Test the physical plan properties that the jobs depend on at scale."""

import re

import pytest

from filingmill.plans.load import load_dates
from filingmill.plans.staging import stage
from filingmill.quality import queries as quality
from filingmill.quality.gates import post_load_gate
from filingmill.reports import queries as reports
from filingmill.roster.polls import parse_polls
from filingmill.sources.dataset import Dataset
from filingmill.sources.frames import date_frame
from filingmill.streaming.loads import NewFilingAlerts
from tests.support import (
    executed_plans,
    make_index_file,
    make_raw_df,
    make_raw_row,
    reopen_warehouse,
    write_archive,
)


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data_dir(datasets):
    return datasets["sf0.001"]


def test_parsing_uses_no_python_udf_or_shuffle(spark, tmp_path, data_dir, plan):
    for archive in (
        write_archive(spark, tmp_path, {"20240131": make_index_file("a")}),
        Dataset(spark, data_dir).archive,
    ):
        assert not re.search("Python|Arrow|Exchange", plan(archive.records()))


def test_date_filters_use_predicate_pushdown_and_partition_pruning(
    spark, tmp_path, data_dir, warehouse, plan
):
    lines_df = Dataset(spark, data_dir).archive.lines(["20240131"])
    assert "PushedFilters: [IsNotNull(object_key), EqualTo(object_key" in plan(lines_df)
    archive = write_archive(
        spark,
        tmp_path,
        {"20240130": make_index_file("a"), "20240131": make_index_file("b")},
    )
    load_dates(archive, warehouse.raw)
    assert re.search(
        r"PartitionFilters: \[[^]]*= 20240131", plan(warehouse.raw.read(["20240131"]))
    )


def test_staging_partially_aggregates_before_single_shuffle(spark, data_dir, plan):
    _, before_shuffle = plan(stage(Dataset(spark, data_dir).raw_filings)).split(
        "Exchange"
    )
    assert "partial_max" in before_shuffle


def test_row_rules_share_one_scan(spark, data_dir, plan):
    assert plan(quality.quality_by_date(spark, data_dir)).count("FileScan") == 1


def test_rule_suite_scans_and_deduplicates_once(spark, data_dir, plan):
    physical_plan = plan(quality.rule_suite(spark, data_dir))
    assert (
        physical_plan.count("FileScan")
        == physical_plan.count("Exchange hashpartitioning")
        == 1
    )


def test_post_load_gate_uses_one_full_scan_and_one_pruned_scan(spark, warehouse):
    warehouse.raw.import_rows(
        make_raw_df(
            spark,
            [make_raw_row(index_file_date=ds) for ds in ("20240130", "20240131", "x")],
        )
    )
    with executed_plans(spark) as operators:
        raw_df = Dataset(spark, warehouse.location.uri).stored_filings
        results = post_load_gate(raw_df, date_frame(spark, ["20240131", "x"])).collect()
    assert [(row.total_rows, row.date_rows) for row in results] == [(3, 1)] * 2
    assert sorted(
        "PartitionFilters: []" in line
        for line in operators
        if line.startswith("FileScan")
    ) == [False, True]


def test_sample_uses_plain_limit_and_schema_check_scans_no_rows(spark, data_dir, plan):
    sample_df = quality.sample_row(spark, data_dir)
    assert "CollectLimit 1" in plan(sample_df) and not re.search(
        "Sort|Ordered|Exchange", plan(sample_df)
    )
    assert sample_df.intersect(Dataset(spark, data_dir).raw_filings).count() == 1
    assert "FileScan" not in plan(quality.check_schema(spark, data_dir))


def test_duplicate_archive_check_excludes_content_from_window(spark, data_dir):
    with executed_plans(spark) as operators:
        quality.duplicate_archive_objects(spark, data_dir).collect()
    assert any(line.startswith("Window") for line in operators)
    assert any(
        line.startswith("FileScan") and "size#" in line and "content#" not in line
        for line in operators
    )


def test_alerts_shuffle_batch_but_not_bucketed_history(
    spark, data_dir, warehouse, as_if_large, plan
):
    dataset = Dataset(spark, data_dir)
    job = NewFilingAlerts(dataset.raw_filings, warehouse, n_buckets=3)
    job.alert(dataset.archive, date_frame(spark, ["20240131"]), 0)
    restarted_job = NewFilingAlerts(dataset.raw_filings, reopen_warehouse(warehouse))
    unseen_df = restarted_job.unseen(
        dataset.archive.records(["20240131"]).filter("filename <> ''"), 1
    )
    assert plan(unseen_df).count("Exchange") == 1 and "SelectedBucketsCount: 3" in plan(
        unseen_df
    )
    assert unseen_df.count() == 0 < job.alerts.read().count()


def test_smoke_report_reads_one_column_and_avoids_full_sort(spark, data_dir, plan):
    physical_plan = plan(quality.smoke_report(spark, data_dir))
    assert (
        "TakeOrderedAndProject" in physical_plan
        and "ReadSchema: struct<form_type:string>" in physical_plan
    )


def test_top_filers_applies_group_limit_before_shuffle(spark, data_dir, plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan(reports.top_filers_per_form(spark, data_dir)),
    )


def test_filing_versions_uses_one_shuffle_without_skew(spark, data_dir, plan):
    assert plan(reports.filing_versions(spark, data_dir)).count("Exchange") == 1


def test_each_poll_is_parsed_once(spark, data_dir, plan):
    dataset = Dataset(spark, data_dir)
    assert (
        len(
            re.findall(
                "parse_json|parseJson",
                plan(parse_polls(dataset.roster_payloads, dataset.default_roster)),
            )
        )
        == 1
    )
