"""Top-k rankings, modes and shares of a total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of a column with their ``position`` and count ``c``.

    Null is counted as a value. Ties are broken by ascending value, nulls last.
    """
    value = F.col(column)
    counts = df.groupBy(value).agg(F.count("*").alias("c"))
    entries = counts.select(
        F.struct(-F.col("c"), value.isNull(), value, "c").alias("entry")
    )
    top_k_df = (
        entries.orderBy("entry")
        .limit(k)
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    )
    ranked_df = top_k_df.select(F.posexplode("entries").alias("index", "entry"))
    return ranked_df.select(
        (F.col("index") + 1).alias("position"), f"entry.{column}", "entry.c"
    )


def rank_by_count(group_cols: Sequence[str], count_col: str, value_col: str) -> Column:
    """Rank pre-aggregated values within each group from 1, by descending count and then ascending value."""
    return F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(count_col), F.asc(value_col))
    )


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Return the most frequent non-null value from pre-aggregated counts, choosing the smallest on ties."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def share_of_total(df: DataFrame, column: str) -> Column:
    """Divide a column by its total over ``df``, without shuffling the rows into a single partition."""
    return F.col(column) / df.agg(F.sum(column)).scalar()
