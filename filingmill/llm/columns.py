"""Column expressions and join helpers shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.operators.joins import fits_broadcast

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, so that Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(text))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a single literal character skips regex matching."""
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def count_characters(text: Column, pattern: str) -> Column:
    """Count the code points in ``text`` that are covered by matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(start: Column, end: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.when(end > start, F.sequence(start, end - 1)).otherwise(F.array())


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open range ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted. No input span may lie strictly inside another."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, i)["start"] > F.get(sorted_spans, i - 1)["end"],
                F.lit(True),
            )

        first_spans = F.filter(sorted_spans, lambda _, i: has_gap_before(i))
        last_spans = F.filter(sorted_spans, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: span(first["start"], last["end"]),
        )

    return let(F.sort_array(spans), merge_sorted)


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the ranges of ``[0, length)`` not covered by the sorted, disjoint ``spans``. Some may be empty."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), span
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def row_key(id_col: str, content_col: str) -> Column:
    """Build a row key from the id and a content hash. Keys sort by id, nulls last, and only exact duplicates tie."""
    return F.struct(
        F.isnull(id_col).alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(content_col).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the lowercased column names of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def add_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct passes through a generator, so a later filter on its fields cannot make Spark compute it twice.
    """
    tmp_col = unique_column_name(df, "record")
    tmp_df = df.withColumn(tmp_col, F.explode_outer(F.array(record)))
    return tmp_df.withColumns(
        {name: F.col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def apply_preserving_columns(
    df: DataFrame,
    input_cols: Collection[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``operator`` and return only the original columns. It can read and modify only ``input_cols``."""
    aliases = [
        name if name in input_cols else f"passenger_{i}"
        for i, name in enumerate(df.columns)
    ]
    return operator(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def attach(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Join a materialized lookup table on its ``key`` column, adding the matching row as the struct ``output_col``.

    The lookup table is broadcast if its files are small enough, to avoid shuffling the document text.
    """
    struct_df = lookup_df.select(F.struct("*").alias(output_col))
    return df.join(
        F.broadcast(struct_df) if fits_broadcast(lookup_df) else struct_df,
        join_key == F.col(output_col)["key"],
        how,
    )
