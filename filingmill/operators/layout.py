"""Repartition data for a partitioned write."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.sources.frames import local_frame

# Data counts as clustered if writing it as is produces at most this multiple of the minimum file count.
MAX_WRITE_FANOUT = 4


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by a partition column into evenly sized write tasks.

    One pass over the column counts the rows and tasks for each value. Data that is already clustered, such as a table
    loaded in date order, is returned unchanged. Otherwise rows are arranged by value and split into equal ranges,
    so a large partition spans several tasks. One row of statistics is collected per output directory.
    """
    tagged_df = df.withColumn("_task", F.spark_partition_id())
    file_row_counts = tagged_df.groupBy(partition_col, "_task").count()
    partition_stats = (
        file_row_counts.groupBy(partition_col)
        .agg(F.sum("count"), F.min("_task"), F.max("_task") + 1, F.count("*"))
        .collect()
    )
    if not partition_stats:
        return df
    partition_values, n_rows, first_tasks, end_tasks, n_files = zip(
        *sorted(partition_stats, key=str)
    )
    n_tasks = max(end_tasks) - min(first_tasks)
    # Opening a file has overhead, so even a small input is worth parallelising if it has many partition values.
    n_writers = max(
        n_tasks,
        min(len(partition_stats), df.sparkSession.sparkContext.defaultParallelism),
    )
    if 2 * n_tasks >= n_writers and sum(n_files) <= MAX_WRITE_FANOUT * max(
        len(partition_stats), n_tasks
    ):
        return df

    ranges = list(
        zip(partition_values, accumulate([0, *n_rows]), n_rows, first_tasks, end_tasks)
    )
    schema = f"_value {df.schema[partition_col].dataType.simpleString()}, _start long, _size long, _first int, _end int"
    ranges_df = local_frame(df.sparkSession, ranges, schema)
    joined_df = tagged_df.join(
        F.broadcast(ranges_df), F.col(partition_col).eqNullSafe(F.col("_value"))
    )
    position_in_task = F.pmod(F.xxhash64(*df.columns), F.lit(1024)) / 1024
    position_in_range = (F.col("_task") - F.col("_first") + position_in_task) / (
        F.col("_end") - F.col("_first")
    )
    writer_id = (
        (F.col("_start") + position_in_range * F.col("_size")) * n_writers / sum(n_rows)
    )
    return joined_df.repartitionById(n_writers, writer_id.cast("int")).select(
        *df.columns
    )
