"""Test data quality rules, quality gates and the freshness check."""

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from filingmill.cli import main
from filingmill.plans.staging import stage
from filingmill.quality import census, queries
from filingmill.quality.gates import (
    QualityError,
    check_schema,
    enforce,
    post_load_gate,
    smoke_test,
)
from filingmill.quality.monitors import check_freshness
from filingmill.quality.presets import check_filings, row_rules
from filingmill.quality.profile import reconcile_dedup_counts
from filingmill.quality.rules import RowCountBound, RowRule, Unique, evaluate
from filingmill.sources.dataset import Dataset
from filingmill.sources.frames import date_frame
from filingmill.sources.warehouse import Warehouse
from tests.support import NOW, row_multiset, make_raw_df, make_raw_row


def test_clean_rows_pass_all_23_rules(spark):
    raw_df = make_raw_df(
        spark, [make_raw_row(), make_raw_row(filename="filings/data/b", loaded_at=NOW)]
    )
    report = check_filings(raw_df, NOW)
    assert [row.status for row in report.collect()] == ["pass"] * 23
    enforce(report)


def test_census_report_matches_per_table_evaluation(spark, datasets):
    raw_df = Dataset(spark, datasets["awkward"]).raw_filings
    rules = [
        *row_rules(NOW),
        Unique("filename"),
        Unique("cik"),
        RowCountBound("raw", True),
        RowCountBound("staging"),
    ]
    suite = {"raw": rules, "staging": rules}
    assert row_multiset(census.rule_report(census.take(raw_df, suite))) == row_multiset(
        evaluate({"raw": raw_df, "staging": stage(raw_df)}, suite)
    )


def test_custom_rules_accept_column_or_sql_predicates_and_scope(spark):
    rows = [
        make_raw_row(cik=cik, form_type=form)
        for cik in ("1", "22", None)
        for form in ("4", "8-K", None)
    ]
    raw_df = make_raw_df(spark, rows)
    rules = [
        RowRule("cik", "short", "length(cik) = 1"),
        RowRule(
            "cik", "short_on_events", F.length("cik") == 1, scope="form_type = '8-K'"
        ),
        Unique("cik"),
        Unique("filename"),
    ]
    report = evaluate({"t": raw_df}, {"t": rules})
    assert [row.failures for row in report.collect()] == [3, 1, 2, 1]
    with pytest.raises(QualityError, match="short_on_events"):
        enforce(report)


@pytest.mark.parametrize(
    ("n_rows", "failures"), [(2, [0, 0]), (3, [0, 1]), (5, [2, 3])]
)
def test_row_count_bound_supports_inclusive_and_strict_comparison(
    spark, n_rows, failures
):
    rules = [RowCountBound("other"), RowCountBound("other", strict=True)]
    report = evaluate({"t": spark.range(n_rows), "other": spark.range(3)}, {"t": rules})
    assert [row.failures for row in report.collect()] == failures


@pytest.mark.parametrize(
    ("n_rows", "ds", "status"),
    [
        (0, None, "fail_empty"),
        (2, "20240201", "fail_no_rows"),
        (99, "20240131", "warn_low"),
        (100, "20240131", "pass"),
        (100, "", "pass"),
    ],
)
def test_post_load_gate_statuses(spark, n_rows, ds, status):
    report = post_load_gate(
        make_raw_df(spark, [make_raw_row()] * n_rows), date_frame(spark, [ds])
    )
    assert report.first().status == status
    if status.startswith("fail"):
        with pytest.raises(QualityError, match=status):
            enforce(report)
    else:
        enforce(report)


def test_post_load_gate_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.post_load_gate(spark, str(tmp_path))


def test_null_filenames_count_as_surplus_but_deduplicate_to_one_row(spark):
    raw_df = make_raw_df(
        spark, [make_raw_row(filename=name) for name in ("a", "a", None, None)]
    )
    counts = reconcile_dedup_counts(raw_df).first()
    assert (
        counts.duplicate_surplus,
        counts.repeated_filenames,
        counts.staged_rows,
    ) == (3, 1, 2)


@pytest.mark.parametrize(
    ("columns", "problems"),
    [
        ("'x' AS note, *", {}),
        ("* EXCEPT (filename)", {"filename": "missing_column"}),
        ("* EXCEPT (cik), 1 AS cik", {"cik": "wrong_type"}),
        (
            "* EXCEPT (loaded_at), CAST(loaded_at AS timestamp_ltz) AS loaded_at",
            {"loaded_at": "wrong_type"},
        ),
    ],
)
def test_schema_mismatches_are_reported_and_fail_smoke_test(spark, columns, problems):
    make_raw_df(
        spark, [make_raw_row(), make_raw_row(form_type="10-Q"), make_raw_row()]
    ).createOrReplaceTempView("usual")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW altered AS SELECT {columns} FROM usual"
    )
    report = check_schema(spark, "altered")
    assert {
        row.column_name: row.status for row in report.collect() if row.status != "ok"
    } == problems
    if problems:
        with pytest.raises(QualityError):
            smoke_test(spark, "altered")
    else:
        assert smoke_test(spark, "altered").collect() == [
            (1, "10-K", 2),
            (2, "10-Q", 1),
        ]


def test_check_on_missing_location_fails_without_side_effects(spark, tmp_path):
    missing_warehouse = Warehouse(spark, str(tmp_path / "typo"), "typo")
    assert {
        row.status
        for row in check_schema(spark, missing_warehouse.raw_location).collect()
    } == {"no_table"}
    assert (
        main(
            [
                "check",
                "--warehouse",
                missing_warehouse.location.uri,
                "--namespace",
                "typo",
            ],
            spark,
        )
        == 1
    )
    assert not list(tmp_path.iterdir()) and not spark.catalog.databaseExists("typo")


@pytest.mark.parametrize(
    ("stored", "problem"),
    [
        (["* EXCEPT (filename)"], "missing_column"),
        (["* EXCEPT (cik), 1 AS cik"], "wrong_type"),
        (["*", "* EXCEPT (cik), 1 AS cik"], "disagree on the type"),
    ],
)
def test_smoke_test_validates_file_schemas_instead_of_catalog_schema(
    spark, warehouse, stored, problem
):
    for day, columns in enumerate(stored, 1):
        df = spark.sql(
            f"SELECT {columns} FROM {{usual}}",
            usual=make_raw_df(spark, [make_raw_row()]),
        )
        df.write.parquet(f"{warehouse.raw_location}/date_partition=2024010{day}")
    enforce(check_schema(spark, warehouse.raw.name))
    with pytest.raises(QualityError, match=problem):
        smoke_test(spark, warehouse.raw_location)


def test_missing_table_fails_smoke_test(spark):
    with pytest.raises(QualityError, match="no_table"):
        smoke_test(spark, "nowhere.nothing")


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (timedelta(days=7), "pass"),
        (timedelta(days=7, microseconds=1), "warn"),
        (timedelta(days=-1), "warn"),
    ],
)
def test_freshness_warns_after_seven_days_and_ignores_future_loads(spark, age, status):
    assert (
        check_freshness(make_raw_df(spark, [make_raw_row(loaded_at=NOW - age)]), NOW)
        .first()
        .status
        == status
    )
