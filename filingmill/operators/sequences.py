"""Running totals and change histories over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmill.functions.hashing import sort_prefix_hash
from filingmill.storage.scratch import materialize


def add_running_offset(
    rows: DataFrame,
    group_col: str,
    order: str,
    size_col: str,
    bucket_bits: Sequence[int] = (14, 20),
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size_col`` per group. ``order`` is an integer, unique per group.

    No task processes a whole group. Rows are summed within buckets of ``2 ** bucket_bits[0]`` consecutive order
    values, and the bucket totals are summed recursively using the remaining ``bucket_bits``.
    """

    def sum_preceding(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(size_col).over(window) - F.col(size_col)

    if not bucket_bits:
        return rows.withColumn("offset", sum_preceding(group_col))
    bucket_col = f"{order}_bucket"
    bucketed_df = rows.withColumn(bucket_col, F.shiftright(order, bucket_bits[0]))
    bucket_totals = bucketed_df.groupBy(group_col, bucket_col).agg(
        F.sum(size_col).alias(size_col)
    )
    bucket_offsets = add_running_offset(
        bucket_totals, group_col, bucket_col, size_col, bucket_bits[1:]
    ).drop(size_col)
    joined_df = bucketed_df.join(bucket_offsets, [group_col, bucket_col])
    return joined_df.withColumn(
        "offset", F.col("offset") + sum_preceding(group_col, bucket_col)
    ).drop(bucket_col)


def value_periods(
    rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``values`` (null-safe) into SCD Type 2 validity periods.

    ``order`` must be non-null and unique per key. Periods have a 1-based ``period_no``, ``valid_from`` and ``valid_to``
    (null for the last period). Each key is sorted in a single task, so use ``long_value_periods`` for large keys.
    """
    window = Window.partitionBy(sort_prefix_hash(keys[0]), *keys).orderBy(order)
    state = F.struct(*values)
    changes = rows.withColumn(
        "_changed", ~state.eqNullSafe(F.lag(state).over(window))
    ).filter("_changed")
    return changes.select(
        *keys,
        F.row_number().over(window).alias("period_no"),
        *values,
        F.col(order).alias("valid_from"),
        F.lead(order).over(window).alias("valid_to"),
    )


def long_value_periods(
    rows: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]
) -> DataFrame:
    """Like ``value_periods``, but for keys whose history is too long for a single task.

    Histories are range-partitioned into similarly sized slices and periods are computed per slice. One summary row
    per slice determines how to renumber its periods and whether the first continues from the previous slice.
    """
    slice_keys = [*keys, "_slice"]
    partitioned_df = rows.repartitionByRange(*keys, order).withColumn(
        "_slice", F.spark_partition_id()
    )
    slice_periods = materialize(
        value_periods(partitioned_df, slice_keys, order, values)
    )

    state = F.struct(*values)
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    following_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = slice_periods.groupBy(*slice_keys).agg(
        F.count("*").alias("_n"),
        F.min_by(state, "period_no").alias("_opening"),
        F.max_by(state, "period_no").alias("_closing"),
        F.min("valid_from").alias("_first_start"),
        F.min("valid_to").alias("_second_start"),
    )
    summaries = summaries.withColumn(
        "_continued",
        F.col("_opening").eqNullSafe(F.lag("_closing").over(slice_window)).cast("int"),
    )
    first_change = F.when(F.col("_continued") == 1, F.col("_second_start")).otherwise(
        F.col("_first_start")
    )
    boundary_adjustments = summaries.select(
        *slice_keys,
        "_continued",
        (
            F.sum(F.col("_n") - F.col("_continued")).over(slice_window) - F.col("_n")
        ).alias("_shift"),
        F.min(first_change).over(following_window).alias("_next_change"),
    )
    return (
        slice_periods.join(boundary_adjustments, slice_keys)
        .filter(F.col("period_no") > F.col("_continued"))
        .select(
            *keys,
            (F.col("period_no") + F.col("_shift")).cast("int").alias("period_no"),
            *values,
            "valid_from",
            F.coalesce("valid_to", "_next_change").alias("valid_to"),
        )
    )
