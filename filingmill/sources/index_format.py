"""The daily index format: one record per line, five fields separated by ``|``, no quoting."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.functions.dates import utc_literal, utc_now
from filingmill.functions.text import LINE_TERMINATORS, PADDING_CHARS, strip_padding
from filingmill.schema import POSITION, RECORD_FIELDS

SEPARATOR = "|"
HEADER = "CIK|Company Name|Form Type|Date Filed|Filename"

# Matches the first two header fields, ignoring case and padding. U+212A (Kelvin sign) lowercases to "k".
_HEADER_START = rf"(?i)^[{PADDING_CHARS}]*ci[k\u212a][{PADDING_CHARS}]*\|[{PADDING_CHARS}]*company name[{PADDING_CHARS}]*\|"


def n_fields(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(SEPARATOR))) + 1


def is_header_line(line: Column) -> Column:
    """Return whether a line's first two fields match the header column names."""
    return line.rlike(_HEADER_START)


def classify_line(line: Column) -> Column:
    """Classify a line as no_pipe, short or header (dropped by the parser), or as record or surplus (parsed)."""
    field_count = n_fields(line)
    return (
        F.when(~line.contains(SEPARATOR), "no_pipe")
        .when(field_count < len(RECORD_FIELDS), "short")
        .when(is_header_line(line), "header")
        .when(field_count > len(RECORD_FIELDS), "surplus")
        .otherwise("record")
    )


def drop_incomplete_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines with too few fields to be a record, such as preambles and malformed or truncated lines."""
    return lines_df.filter(n_fields(F.col("line")) >= len(RECORD_FIELDS))


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop header lines at any position in a file."""
    return lines_df.filter(~is_header_line(F.col("line")))


def split_fields(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with a column for each of its first five fields, ignoring extra fields."""
    split_df = lines_df.withColumn(
        "_fields", F.split("line", "\\" + SEPARATOR, len(RECORD_FIELDS) + 1)
    )
    fields_df = split_df.withColumns(
        {name: F.get("_fields", index) for index, name in enumerate(RECORD_FIELDS)}
    )
    return fields_df.drop("line", "_fields")


def trim_fields(records_df: DataFrame) -> DataFrame:
    """Strip the padding from every field. A blank field becomes ``''``, never null."""
    return records_df.withColumns(
        {name: strip_padding(F.col(name)) for name in RECORD_FIELDS}
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse archive lines into records with their index date and source file position, without a shuffle."""
    records_df = trim_fields(
        split_fields(drop_headers(drop_incomplete_lines(lines_df)))
    )
    return records_df.select(
        *RECORD_FIELDS,
        F.col("ds").alias("index_file_date"),
        F.struct("part", "seq").alias(POSITION),
    )


def with_load_time(
    records_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the ``loaded_at`` timestamp column, defaulting to the current UTC time."""
    return records_df.withColumn("loaded_at", utc_literal(loaded_at or utc_now()))


def render_record() -> Column:
    """Serialize a record as an index line, or null if any field is null or contains a separator or line terminator."""
    is_serializable = ~F.concat(*RECORD_FIELDS).rlike(
        f"[{SEPARATOR}{LINE_TERMINATORS}]"
    )
    return F.when(is_serializable, F.concat_ws(SEPARATOR, *RECORD_FIELDS))
