"""Download the index files for the requested run dates from the publisher to the archive."""

import sys
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.functions.text import is_digits
from filingmill.sources.archive import Archive, FolderArchive, object_key, task_storage
from filingmill.sources.publisher import Publisher
from filingmill.storage.scratch import materialize

# URL template for the publisher's daily index file: base URL, year, quarter and date.
URL_FORMAT = "%s/%s/QTR%s/master.%s.idx"

MonthParser = Callable[[Column], Column]


def typed_month(ds: Column) -> Column:
    """Leniently parse the month from characters 5-6 of a user-entered date, returning null if unparseable.

    Accepts two digits, or one digit preceded by ``+`` or padded with whitespace. Any Unicode decimal digit is allowed.
    """
    unicode_digits, ascii_digits = _decimal_digits()
    month_text = F.translate(ds.substr(5, 2), unicode_digits, ascii_digits)
    pattern = r"^(?:[0-9+\p{IsWhite_Space}][0-9]|[0-9]\p{IsWhite_Space})\z"
    return F.when(
        month_text.rlike(pattern),
        F.regexp_extract(month_text, "[0-9]+", 0).try_cast("int"),
    )


def padded_month(ds: Column) -> Column:
    """Parse the month from characters 5-6, returning null unless they are two ASCII digits (the publisher's format)."""
    return F.when(is_digits(ds.substr(5, 2), 2), ds.substr(5, 2).try_cast("int"))


def run_date_error(ds: Column, parse_month: MonthParser = typed_month) -> Column:
    """Return the validation error for a run date, or null if it is valid.

    Only the length and month are checked, as they determine the URL. Whether the date exists is left to the publisher.
    """
    return (
        F.when(ds.isNull(), "missing")
        .when(F.length(ds) != 8, "bad_length")
        .when(~F.zeroifnull(parse_month(ds)).between(1, 12), "bad_month")
    )


def manifest(
    requests: DataFrame, base_url: str, parse_month: MonthParser = typed_month
) -> DataFrame:
    """Validate each request's ``ds``, adding ``error`` and, if valid, ``quarter``, ``url`` and ``object_key``."""
    ds, valid = F.col("ds"), F.col("error").isNull()
    quarter = F.ceil(parse_month(ds) / 3).cast("int")
    url = F.format_string(
        URL_FORMAT, F.lit(base_url.rstrip("/")), ds.substr(1, 4), quarter, ds
    )
    return requests.withColumn("error", run_date_error(ds, parse_month)).withColumns(
        {
            "quarter": F.when(valid, quarter),
            "url": F.when(valid, url),
            "object_key": F.when(valid, object_key(ds)),
        }
    )


def check_archive_presence(
    requests: DataFrame, archive: Archive, parse_month: MonthParser = typed_month
) -> DataFrame:
    """For each valid requested date, report whether its file exists in the archive and its size in bytes."""
    ds = F.col("ds")
    valid_keys = requests.filter(run_date_error(ds, parse_month).isNull()).select(
        ds, object_key(ds).alias("object_key")
    )
    joined = valid_keys.distinct().join(archive.objects(), "object_key", "left")
    return joined.select(
        "ds", "object_key", F.col("n_bytes").isNotNull().alias("present"), "n_bytes"
    )


def fetch(
    requests: DataFrame,
    publisher: Publisher,
    archive: FolderArchive,
    parse_month: MonthParser = typed_month,
) -> DataFrame:
    """Download each requested date's file to the archive byte for byte, overwriting any existing copy.

    Returns one row per distinct ``ds`` with its ``url``, ``status`` (fetched, failed or invalid), ``attempts``,
    ``attempt_log``, and either the ``n_bytes`` and ``sha256`` of the stored file or the ``last_error``. The result
    is materialized, so reading it does not trigger the downloads again.
    """
    dates = manifest(requests.select("ds").distinct(), publisher.base_url, parse_month)
    valid_requests = dates.filter(F.col("error").isNull()).withColumn(
        "target", archive.target(F.col("object_key"))
    )
    invalid_requests = dates.filter(F.col("error").isNotNull()).select(
        "ds",
        F.lit("invalid").alias("status"),
        F.lit(0).alias("attempts"),
        F.col("error").alias("last_error"),
    )
    downloads = publisher.download(valid_requests, task_storage(archive.folder))
    return materialize(
        downloads.unionByName(invalid_requests, allowMissingColumns=True)
    )


def attempts(fetch_results: DataFrame) -> DataFrame:
    """Return one row per ``fetch`` attempt, to distinguish missing files, rejected requests and timeouts."""
    exploded = fetch_results.select(
        "*", F.posexplode("attempt_log").alias("index", "attempt")
    )
    attempt_no = F.col("index") + 1
    is_final_failure = (F.col("status") == "failed") & (attempt_no == F.col("attempts"))
    return exploded.select(
        "ds",
        attempt_no.alias("attempt_no"),
        "url",
        "attempt.*",
        is_final_failure.alias("gave_up"),
    )


@cache
def _decimal_digits() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(int(digit)) for digit in digits)
