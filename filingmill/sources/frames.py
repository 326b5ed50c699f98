"""Helpers for building small DataFrames from configuration values and file listings."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def local_frame(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame as a local relation, so Spark knows its size and needs no Python worker to read it."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def date_frame(spark: SparkSession, dates: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of run dates with the single column ``ds``."""
    return local_frame(spark, [(ds,) for ds in dates], "ds string")


def distinct_dates(requests: DataFrame) -> list[str | None]:
    """Collect the distinct run dates (``ds``) from ``requests``."""
    return [row.ds for row in requests.select("ds").distinct().collect()]


def calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a date spine from ``start_date`` to ``end_date`` inclusive, with the single column ``day``."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
