"""Date parsing and formatting, and UTC timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingmill.functions.text import is_digits

REFERENCE_MONDAY = date(2001, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def utc_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def real_day(text: Column) -> Column:
    """Parse a YYYYMMDD string, returning null if it is malformed or not a valid calendar date."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(
        is_digits(text, 8) & ~text.startswith("0000"), iso_date.try_cast("date")
    )


def real_day_dashes_allowed(text: Column) -> Column:
    """Parse a date like ``real_day``, also accepting YYYY-MM-DD."""
    return real_day(
        F.when(text.like("____-__-__"), F.replace(text, F.lit("-"))).otherwise(text)
    )


def format_date_key(date_col: Column) -> Column:
    """Format a date as YYYYMMDD."""
    return F.replace(date_col.cast("string"), F.lit("-"))


def date_keys_between(start_date: date, end_date: date) -> list[str]:
    """Return a YYYYMMDD key for each calendar day from ``start_date`` to ``end_date`` inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The range from {start_date} to {end_date} ends before it starts"
        )
    return [
        (start_date + timedelta(days)).isoformat().replace("-", "")
        for days in range((end_date - start_date).days + 1)
    ]


def business_day_index(date_col: Column) -> Column:
    """Return a sequential business day index (Monday to Friday) that skips weekends."""
    return F.floor(F.datediff(date_col, F.lit(REFERENCE_MONDAY)) / 7) * 5 + F.weekday(
        date_col
    )


def start_of_day(date_col: Column) -> Column:
    """Convert a date to a ``timestamp_ntz`` at midnight."""
    return date_col.cast("timestamp_ntz")


def ceil_to_date(timestamp: Column) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    date_col = timestamp.cast("date")
    return F.when(
        timestamp > start_of_day(date_col), F.date_add(date_col, 1)
    ).otherwise(date_col)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return F.floor((end - start).cast("decimal(19, 6)")).cast("bigint")
