"""Tests that the column functions match Python's string and datetime semantics."""

import sys
import unicodedata
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingmill.functions import dates, filings, text
from filingmill.sources.frames import local_frame

# Synthetic fragments covering valid, truncated and invalid UTF-8, plus every line terminator.
FRAGMENTS = [char.encode() for char in "a|\xe9\ufffd\U0001f600" + text.LINE_TERMINATORS]
FRAGMENTS += [
    b"\xef\xbf",
    b"\xbd",
    b"\xe2\x80",
    b"\xf0\x9f",
    b"\xed\xa0\x80",
    b"\xc0",
    b"\xc2",
    b"\xff",
    b"\xf4\x90",
]
file_contents = st.lists(
    st.sampled_from(FRAGMENTS) | st.binary(max_size=3), max_size=12
).map(b"".join)


def apply(spark, column_fn, values, data_type="string"):
    df = local_frame(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(file_contents, min_size=20, max_size=40))
def test_decode_lines_matches_python(spark, values):
    def get_lines_and_size(column):
        return F.struct(
            text.decode_lines(column),
            F.octet_length(column) - text.invalid_bytes(column),
        )

    decoded = [value.decode(errors="ignore") for value in values]
    expected = [
        (list(filter(None, value.splitlines())), len(value.encode()))
        for value in decoded
    ]
    assert apply(spark, get_lines_and_size, values, "binary") == expected


def test_whitespace_character_sets_are_complete():
    all_chars = list(map(chr, range(sys.maxunicode + 1)))
    assert set(text.SPACES) == {
        char for char in all_chars if unicodedata.category(char) == "Zs"
    }
    assert set(text.PADDING_CHARS + text.LINE_TERMINATORS) == set(
        filter(str.isspace, all_chars)
    )


def test_is_digits_requires_full_match_of_ascii_digits(spark):
    values = ["007", "", "7\n", "\uff17", " 7", None]
    assert apply(spark, text.is_digits, values) == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]


def test_is_blank_excludes_tabs(spark):
    assert apply(spark, text.is_blank, ["", " \u3000", "\t", " a", None]) == [
        True,
        True,
        False,
        False,
        None,
    ]


def test_name_normalization_and_trigrams(spark):
    assert apply(spark, text.name_key, ["Stra\xdfe 1_a, Inc.", "?!"]) == [
        "STRAE1AINC",
        "",
    ]
    assert apply(spark, text.trigrams, ["ABABA", "AB"]) == [["ABA", "BAB"], []]


def test_parses_only_valid_calendar_dates(spark):
    values = [
        "20240229",
        "2024-02-29",
        "20230229",
        "00000101",
        "2024022",
        "2024-2-029",
        None,
    ]
    leap_day = date(2024, 2, 29)
    assert apply(spark, dates.real_day, values) == [leap_day] + [None] * 6
    assert (
        apply(spark, dates.real_day_dashes_allowed, values)
        == [leap_day] * 2 + [None] * 5
    )


def test_seconds_between_rounds_down_and_ignores_dst(spark):
    start = datetime(2023, 3, 12)
    end_times = [start + timedelta(seconds=seconds) for seconds in (-0.5, 0.5, 86400)]
    seconds = apply(
        spark,
        lambda end: dates.seconds_between(dates.utc_literal(start), end),
        end_times,
        "timestamp_ntz",
    )
    assert seconds == [-1, 0, 86400]


def test_utc_literal_converts_timezone_aware_datetime(spark):
    timestamp = datetime(2024, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.utc_literal(timestamp)).first()[0] == datetime(
        2023, 12, 31, 23
    )


def test_date_range_is_inclusive():
    assert dates.date_keys_between(date(2024, 2, 28), date(2024, 3, 1)) == [
        "20240228",
        "20240229",
        "20240301",
    ]
    with pytest.raises(ValueError, match="ends before"):
        dates.date_keys_between(date(2024, 3, 1), date(2024, 2, 28))


def test_base_form_strips_one_amendment_suffix(spark):
    assert apply(spark, filings.base_form, ["4/A/A", "/A", "4/a", None]) == [
        "4/A",
        "",
        "4/a",
        None,
    ]
