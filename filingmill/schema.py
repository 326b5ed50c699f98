"""Schemas for filing records, the raw table and the other input tables."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# A filing's non-key columns. Together with the filename key, they are the five fields of an index line, in order.
FILING_VALUES = ("cik", "company_name", "form_type", "date_filed")
RECORD_FIELDS = (*FILING_VALUES, "filename")

RAW_SCHEMA = (
    StructType()
    .add("cik", StringType())
    .add("company_name", StringType())
    .add("form_type", StringType())
    .add("date_filed", StringType())
    .add("filename", StringType())
    .add("loaded_at", TimestampNTZType())
    .add("index_file_date", StringType())
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)
TEXT_COLUMNS = (*RECORD_FIELDS, "index_file_date")

# Optional eighth column: a sort key that preserves line order within a source file.
POSITION = "source_position"
POSITION_TYPE = StructType().add("part", LongType()).add("seq", LongType())

BLOCK_SCHEMA = (
    StructType()
    .add("block_id", LongType())
    .add("object_key", StringType())
    .add("content", BinaryType())
)
REQUEST_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("ds", StringType())
    .add("requested_at", TimestampNTZType())
)
RESPONSE_SCHEMA = (
    StructType()
    .add("response_id", LongType())
    .add("url", StringType())
    .add("status_code", IntegerType())
)
POLL_SCHEMA = (
    StructType()
    .add("payload_id", LongType())
    .add("fetched_at", TimestampNTZType())
    .add("status_code", IntegerType())
    .add("body", StringType())
)
ROSTER_MEMBER_SCHEMA = (
    StructType()
    .add("seat_id", LongType())
    .add("craft", StringType())
    .add("person_name", StringType())
)


def extend_raw_schema(extra_columns: str) -> StructType:
    """Return the raw schema with extra columns appended, given as DDL such as ``"n_seen bigint"``."""
    return StructType([*RAW_SCHEMA, *StructType.fromDDL(extra_columns)])
