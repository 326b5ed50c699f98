"""Table-level quality gates that determine whether a run can proceed."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from filingmill.operators.ranking import top_values
from filingmill.schema import RAW_COLUMNS, RAW_SCHEMA
from filingmill.sources.frames import date_frame, distinct_dates, local_frame
from filingmill.sources.tables import filter_by_dates
from filingmill.storage.locations import Location

# Row counts below this are suspicious: a business day normally has at least a thousand filings.
LOW_VOLUME_THRESHOLD = 100

_TYPE_CATEGORIES = {
    "string": "text",
    "timestamp_ntz": "timestamp",
    "timestamp": "timestamp with zone",
}
_MAX_REPORTED_FAILURES = 25


class QualityError(Exception):
    """Raised to stop the run when an enforced data quality check fails."""


def enforce(report_df: DataFrame) -> None:
    """Raise ``QualityError`` unless every ``status`` in a report is a pass or a warning."""
    status = F.col("status")
    failures = report_df.filter(
        ~(status.isin("pass", "ok") | status.startswith("warn"))
    ).take(_MAX_REPORTED_FAILURES)
    if failures:
        raise QualityError("; ".join(str(row.asDict()) for row in failures))


def compute_table_totals(raw_df: DataFrame) -> DataFrame:
    """Return one row with ``total_rows`` and ``duplicate_surplus`` (total rows minus distinct non-null filenames)."""
    return raw_df.agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count_distinct("filename")).alias("duplicate_surplus"),
    )


def count_rows_per_run_date(raw_df: DataFrame, run_dates_df: DataFrame) -> DataFrame:
    """Return ``date_rows`` for each distinct ``ds``: 0 if nothing was loaded, null if ``ds`` is null or empty.

    Only the requested dates are read. Include the partition column in ``raw_df`` to enable partition pruning.
    """
    dates = distinct_dates(run_dates_df)
    counts_df = (
        filter_by_dates(raw_df, list(filter(None, dates)))
        .groupBy(F.col("index_file_date").alias("ds"))
        .count()
    )
    joined_df = date_frame(raw_df.sparkSession, dates).join(counts_df, "ds", "left")
    return joined_df.select(
        "ds",
        F.when(F.col("ds") != "", F.coalesce("count", F.lit(0))).alias("date_rows"),
    )


def post_load_gate(
    raw_df: DataFrame,
    run_dates_df: DataFrame,
    low_volume_threshold: int = LOW_VOLUME_THRESHOLD,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Validate the raw table for each run date: it must be non-empty and have rows for that date, if one is given.

    Low volume is only a warning. Duplicate filenames are informational, since staging removes them. The full
    table is scanned once, unless ``totals`` from ``compute_table_totals`` is provided.
    """
    totals = compute_table_totals(raw_df) if totals is None else totals
    counts_df = count_rows_per_run_date(raw_df, run_dates_df).withColumn(
        "totals", totals.select(F.struct("total_rows", "duplicate_surplus")).scalar()
    )
    status = (
        F.when(F.col("total_rows") == 0, "fail_empty")
        .when(F.col("date_rows") == 0, "fail_no_rows")
        .when(F.col("total_rows") < low_volume_threshold, "warn_low")
        .otherwise("pass")
    )
    report_df = counts_df.select(
        "ds", "totals.total_rows", "date_rows", "totals.duplicate_surplus"
    )
    return report_df.withColumn("status", status)


def check_schema(
    spark: SparkSession, table: str | Location, expected_schema: StructType = RAW_SCHEMA
) -> DataFrame:
    """Validate a table against the expected schema, ignoring extra columns, column order and nullability.

    A table name is resolved in the catalog. A location is validated using the actual schema of its Parquet files, and
    is not created if missing. Raises ``QualityError`` if the files have conflicting types for a column.
    """
    return _compare_schema(spark, _try_read_table(spark, table), expected_schema)


def smoke_test(spark: SparkSession, table: str | Location, k: int = 10) -> DataFrame:
    """Return a raw table's ``k`` most frequent form types. Raises unless it has a valid schema and a readable row."""
    raw_df = _try_read_table(spark, table)
    enforce(_compare_schema(spark, raw_df, RAW_SCHEMA))
    if not sample_row(raw_df).collect():
        raise QualityError(f"{table} is empty")
    return top_values(raw_df, "form_type", k)


def sample_row(raw_df: DataFrame) -> DataFrame:
    """Return one arbitrary row with all seven raw columns."""
    return raw_df.select(*RAW_COLUMNS).limit(1)


def _try_read_table(spark: SparkSession, table: str | Location) -> DataFrame | None:
    if isinstance(table, str):
        return spark.table(table) if spark.catalog.tableExists(table) else None
    try:
        return (
            spark.read.option("mergeSchema", "true").parquet(table.uri)
            if table.exists()
            else None
        )
    except (AnalysisException, Py4JJavaError) as error:
        if "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        if "CANNOT_MERGE" in str(error):
            raise QualityError(
                f"The files of {table} disagree on the type of a column"
            ) from error
        raise


def _compare_schema(
    spark: SparkSession, df: DataFrame | None, expected_schema: StructType
) -> DataFrame:
    table_exists = df is not None
    actual_types = (
        {field.name: _type_category(field.dataType) for field in df.schema}
        if table_exists
        else {}
    )

    def check_column(name: str, expected_type: str) -> tuple[str, str, str | None, str]:
        if name in actual_types:
            status = "ok" if actual_types[name] == expected_type else "wrong_type"
        else:
            status = "missing_column" if table_exists else "no_table"
        return name, expected_type, actual_types.get(name), status

    results = [
        check_column(field.name, _type_category(field.dataType))
        for field in expected_schema
    ]
    return local_frame(
        spark,
        results,
        "column_name string, expected_kind string, actual_kind string, status string",
    )


def _type_category(data_type: DataType) -> str:
    return _TYPE_CATEGORIES.get(data_type.typeName(), data_type.simpleString())
