"""Predefined data quality rules for filing data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.functions.dates import utc_literal
from filingmill.functions.filings import DOCUMENT_PREFIX
from filingmill.functions.text import is_digits
from filingmill.quality import census
from filingmill.quality.rules import (
    RowCountBound,
    RowRule,
    Rule,
    Unique,
    not_empty,
    not_null,
)
from filingmill.schema import RAW_COLUMNS


def record_rules(document_prefix: str = DOCUMENT_PREFIX) -> list[RowRule]:
    """Return the five rules that validate the fields of an index record."""
    return [
        RowRule("cik", "format", is_digits(F.col("cik"))),
        not_empty("company_name"),
        not_empty("form_type"),
        RowRule("date_filed", "format", is_digits(F.col("date_filed"), 8)),
        RowRule("filename", "format", F.col("filename").startswith(document_prefix)),
    ]


def row_rules(now: datetime, document_prefix: str = DOCUMENT_PREFIX) -> list[RowRule]:
    """Return the 14 rules for a loaded row: null checks, record validation and lineage column checks."""
    return [
        *map(not_null, RAW_COLUMNS),
        *record_rules(document_prefix),
        RowRule("loaded_at", "not_future", F.col("loaded_at") <= utc_literal(now)),
        RowRule("index_file_date", "format", is_digits(F.col("index_file_date"), 8)),
    ]


def filing_suite(
    now: datetime, document_prefix: str = DOCUMENT_PREFIX
) -> dict[str, list[Rule]]:
    """Return the 23 rules for the ``raw`` and ``staging`` tables, keyed by table name."""
    return {
        "raw": [*map(not_null, RAW_COLUMNS)],
        "staging": [
            *row_rules(now, document_prefix),
            Unique("filename"),
            RowCountBound("raw"),
        ],
    }


def check_filings(
    raw_df: DataFrame, now: datetime, document_prefix: str = DOCUMENT_PREFIX
) -> DataFrame:
    """Evaluate ``filing_suite`` on a raw table and its derived staging table, using one scan and one shuffle."""
    return census.rule_report(census.take(raw_df, filing_suite(now, document_prefix)))
