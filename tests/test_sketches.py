"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from filingmill.sketches import queries, sql
from filingmill.sketches.summaries import DistinctCountSketches
from tests.support import connect_duckdb, make_raw_df, make_raw_row


@pytest.fixture(params=["sf0.1", "sf0.001", "awkward", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


def run_exact_query(data_dir, statement):
    return connect_duckdb(data_dir).sql(statement).fetchall()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_exact_query(data_dir, sql.DISTINCT_COUNTS)
    assert {
        row.period: row[1:]
        for row in queries.approx_distinct_counts(spark, data_dir).collect()
    } == {
        period: (
            n_rows,
            pytest.approx(n_filers, rel=0.05, abs=2),
            pytest.approx(n_filings, rel=0.05, abs=2),
        )
        for period, n_rows, n_filers, n_filings in exact_rows
    }


def test_incremental_update_replaces_sketches_only_for_reloaded_dates(spark, warehouse):
    sketches = DistinctCountSketches(warehouse)
    rows = [
        make_raw_row(cik=cik, index_file_date=f"2024010{day}")
        for cik in ("1", "")
        for day in (1, 2, 3)
    ]
    sketches.update(make_raw_df(spark, rows))
    reloaded_df = make_raw_df(
        spark,
        [make_raw_row(cik=cik, index_file_date="20240102") for cik in ("9", None)],
    )
    sketches.update(reloaded_df, ["20240102", "20240103"])
    filer_counts = {
        row.period: row.approx_filers for row in sketches.by_period().collect()
    }
    assert filer_counts == {"20240101": 2, "20240102": 1, "202401": 3, "all": 3}


def test_all_frequent_values_are_reported_within_error_bound(spark, data_dir):
    exact_rows = run_exact_query(data_dir, sql.VALUE_COUNTS)
    estimates = {
        (row.column_name, row.value): row
        for row in queries.approx_frequent_values(spark, data_dir).collect()
    }
    for column_name, value, count, total in exact_rows:
        if row := estimates.pop((column_name, value), None):
            assert (
                count >= 0.001 * total
                and abs(row.approx_count - count) <= 0.001 * total
                and row.n_values == total
            )
        else:
            assert count < 0.002 * total
    assert not estimates


def test_delay_quantile_rank_error_is_within_half_percent(spark, data_dir):
    exact_rows = run_exact_query(data_dir, sql.SORTED_DELAYS)
    estimates = {
        row.form_type: row
        for row in queries.approx_load_delay_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == dict(exact_rows).keys()
    for form_type, delays in exact_rows:
        row = estimates[form_type]
        assert (row.n_rows, row.min_delay, row.max_delay) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lower_rank = bisect_left(delays, estimate)
            upper_rank = bisect_right(delays, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank / len(delays) <= quantile + 0.005
                and upper_rank / len(delays) >= quantile - 0.005
            )


def test_filename_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    exact_rows = run_exact_query(data_dir, sql.LOADED_FILENAMES)
    estimates = {
        row.filename: row
        for row in queries.approx_seen_filenames(spark, data_dir).collect()
    }
    assert {name: row.n_records for name, row in estimates.items()} == {
        name: count for name, count, _ in exact_rows
    }
    assert all(
        estimates[name].maybe_loaded for name, _, is_loaded in exact_rows if is_loaded
    )
    false_positive_flags = [
        estimates[name].maybe_loaded
        for name, _, is_loaded in exact_rows
        if not is_loaded
    ]
    assert sum(false_positive_flags) <= max(10, 0.01 * len(false_positive_flags))
