"""Queries over a recorded dataset's archive, its raw table, and each parsing step in between.

The intermediate queries show where the parser drops or modifies a line.
"""

from pyspark.sql import DataFrame, SparkSession

from filingmill.schema import RAW_COLUMNS
from filingmill.sources import index_format
from filingmill.sources.dataset import AS_OF, Dataset


def scan_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of all files in an archive directory."""
    with Dataset(spark, data_dir).unpacked_archive() as archive:
        return archive.numbered_lines()


def filter_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with enough fields to be a record, including headers."""
    return index_format.drop_incomplete_lines(
        Dataset(spark, data_dir).archive.lines().select("ds", "line")
    )


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record lines with headers removed."""
    return index_format.drop_headers(filter_record_lines(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five untrimmed fields of each record."""
    return index_format.split_fields(drop_headers(spark, data_dir))


def trim_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five trimmed fields of each record."""
    return index_format.trim_fields(split_fields(spark, data_dir))


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a load would write: each record with its load timestamp and index date."""
    return index_format.with_load_time(
        Dataset(spark, data_dir).archive.records(), AS_OF
    ).select(*RAW_COLUMNS)


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import existing rows into a new date-partitioned raw table and read it back by name."""
    return Dataset(spark, data_dir).copy_warehouse().raw.read()
