"""Boundary value tests for reports and monitors. All expected values are calculated by hand."""

from datetime import date, timedelta

import pytest

from filingmill.network import queries as network
from filingmill.quality import queries as quality
from filingmill.reports import queries as reports
from tests.support import NOW, make_raw_df, make_raw_row

START_DATE = date(2023, 1, 1)


def day(offset):
    return START_DATE + timedelta(offset)


def make_filing(cik, form_type, day_offset, filename=None):
    return {
        "cik": cik,
        "form_type": form_type,
        "date_filed": f"{day(day_offset):%Y%m%d}",
        "filename": filename,
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, rows, *columns):
        raw_rows = [
            make_raw_row(**row | {"filename": row.get("filename") or f"f{i}"})
            for i, row in enumerate(rows)
        ]
        make_raw_df(spark, raw_rows).write.parquet(
            str(tmp_path / "raw_filings.parquet")
        )
        return sorted(query(spark, str(tmp_path)).select(*columns or "*").collect())

    return run_query


def test_report_gap_requires_151_days_and_counts_notices_after_start_date(run):
    rows = [
        make_filing("1", "10-K", 0),
        make_filing("1", "10-Q", 150),
        make_filing("1", "10-Q", 301),
        make_filing("1", "10-Q/A", 200),
    ]
    rows += [make_filing("1", "NT 10-Q", offset) for offset in (150, 151, 301, 302)]
    rows += [
        make_filing("2", "10-K", 214),
        make_filing("3", "10-K", 213),
        make_filing("3", "10-K", 365),
    ]
    assert run(reports.periodic_report_gaps, rows) == [
        ("1", day(150), day(301), 151, 2),
        ("3", day(213), None, 151, 0),
    ]


def test_event_window_includes_seven_days_before_and_after(run):
    rows = [
        make_filing("1", "8-K", 20, "event"),
        make_filing("1", "8-K/A", 20),
        make_filing("1", "4/A", 20),
        make_filing("01", "4", 20),
    ]
    rows += [
        make_filing("1", "4", offset) for offset in (12, 13, 19, 20, 21, 27, 27, 28)
    ]
    assert run(reports.ownership_filings_around_events, rows) == [
        ("event", "1", day(20), 2, 1, 3)
    ]


def test_active_filers_use_30_day_rolling_window(run):
    rows = [
        make_filing("1", "4", 0),
        make_filing("2", "4", 29),
        make_filing("2", "4", 30),
        make_filing("2", "4", 30),
    ]
    actual = run(reports.rolling_active_filers, rows)
    assert actual == [
        (day(0), 1, 1, 1, 1),
        (day(29), 1, 1, 1, 2),
        (day(30), 2, 1, 0, 1),
    ]


def test_spike_requires_five_filings_and_exceeds_prior_30_day_total(run):
    counts = {("1", 0): 5, ("1", 30): 5, ("1", 61): 5, ("1", 62): 6, ("2", 0): 4}
    rows = [
        make_filing(cik, "4", offset)
        for (cik, offset), n in counts.items()
        for _ in range(n)
    ]
    actual = run(
        reports.filer_activity_spikes, rows, "filed_on", "n_filings", "prior_30d"
    )
    assert actual == [(day(0), 5, 0), (day(61), 5, 0), (day(62), 6, 5)]


def test_amendment_links_strip_one_suffix_and_break_ties_by_max_filename(run):
    rows = [
        make_filing("1", "10-K", 5, "a"),
        make_filing("1", "10-K", 5, "b"),
        make_filing("1", "10-K", 6, "c"),
    ]
    rows += [
        make_filing("1", "10-K/A", 4, "early"),
        make_filing("1", "10-K/A", 5, "once"),
        make_filing("1", "10-K/A/A", 9, "twice"),
    ]
    actual = run(
        reports.amendment_links, rows, "filename", "original_filename", "days_after"
    )
    assert actual == [("early", None, None), ("once", "b", 0), ("twice", "once", 4)]


def test_top_filers_break_ties_lexicographically_and_compute_share_over_all_filers(run):
    rows = [make_filing(str(cik), "4", 0) for cik in [*range(1, 13), *[7] * 4]]
    actual = run(reports.top_filers_per_form, rows, "position", "cik", "share")
    assert [row.cik for row in actual] == [
        "7",
        "1",
        "10",
        "11",
        "12",
        "2",
        "3",
        "4",
        "5",
        "6",
    ]
    assert [row.share for row in actual[:2]] == [5 / 16, 1 / 16]


def test_no_volume_alert_at_exactly_half_or_double_baseline(run):
    counts = [4, 2, 6, 9, 2]
    rows = [
        {"index_file_date": f"{day(offset):%Y%m%d}"}
        for offset, n in enumerate(counts)
        for _ in range(n)
    ]
    actual = run(quality.daily_volume_alerts, rows, "index_day", "usual_rows", "status")
    assert [row[1:] for row in actual] == [
        (None, "ok"),
        (4, "ok"),
        (3, "ok"),
        (4, "high"),
        (5, "low"),
    ]


def test_submission_catalog_includes_filers_dropped_by_staging(run):
    make_path = "filings/data/{}/0000000009-23-000001.txt".format
    rows = [
        {"cik": cik, "filename": make_path(9), "index_file_date": "20230231"}
        for cik in ("9", "10", "010", "x")
    ]
    rows += [
        {
            "cik": "9",
            "filename": make_path(1),
            "form_type": "4",
            "loaded_at": NOW,
            "index_file_date": "20230301",
        }
    ]
    expected = (
        "0000000009-23-000001",
        "010,10,9",
        3,
        2,
        make_path(1),
        "4",
        "20240131",
        date(2023, 3, 1),
    )
    assert run(network.submission_catalog, rows) == [expected]
