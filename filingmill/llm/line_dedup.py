"""Deduplicate sequences of lines across the corpus to remove boilerplate such as menus, footers and licence blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.llm import columns
from filingmill.llm.columns import indices, let
from filingmill.operators.joins import lookup_join
from filingmill.storage.scratch import materialize

WINDOW_HASH_COLUMNS = ("hash_high", "hash_low")


def remove_repeated_lines(
    docs_df: DataFrame,
    window_lines: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Keep only the first occurrence of every window of ``window_lines`` consecutive lines.

    Lines are split on line feeds and compared exactly, using a 128-bit hash. Windows overlap and skip blank lines.
    Occurrences are ordered by id, then by position, so duplicates within a document are also removed. Each duplicate
    occurrence is removed in full, from its first line to its last.

    Returns every input row with its text rewritten, plus ``n_lines``, ``n_removed_lines`` and ``removed_runs``
    (zero-based line ranges), which replace input columns with the same names. A text becomes empty if all its lines
    are removed. Null text stays null and, like empty text, has zero lines. Null ids sort last, rows with the same id
    are ordered by text hash, and exact duplicate rows get the same result.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    key = columns.row_key(id_col, text_col)
    windows_df = materialize(
        docs_df.select(
            key.alias("key"),
            F.inline(_hash_line_windows(F.col(text_col), window_lines)),
        )
    )
    duplicates_col = columns.unique_column_name(docs_df, "found")
    joined_df = columns.attach(
        docs_df, key, materialize(_find_duplicate_ranges(windows_df)), duplicates_col
    )
    duplicate_ranges = F.coalesce(F.col(duplicates_col)["runs"], F.array())
    text = F.col(text_col)
    output_cols = {
        text_col: F.when(
            F.size(duplicate_ranges) > 0, _remove_line_ranges(text, duplicate_ranges)
        ).otherwise(text),
        "n_lines": F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("long"),
        "n_removed_lines": columns.covered_length(duplicate_ranges),
        "removed_runs": duplicate_ranges,
    }
    return joined_df.withColumns(output_cols).drop(duplicates_col)


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return the hash and line range of each sliding window of non-blank lines."""

    def hash_lines(lines: Column) -> Column:
        def build_windows(non_blank_indices: Column) -> Column:
            def build_window(index: Column) -> Column:
                content = [
                    lines[non_blank_indices[index + offset]]
                    for offset in range(window_lines)
                ]
                hashes = (
                    F.xxhash64(F.lit(name), *content).alias(name)
                    for name in WINDOW_HASH_COLUMNS
                )
                end = non_blank_indices[index + window_lines - 1] + 1
                return F.struct(
                    *hashes, non_blank_indices[index].alias("start"), end.alias("end")
                )

            return F.transform(
                indices(F.lit(0), F.size(non_blank_indices) - window_lines + 1),
                build_window,
            )

        line_indices = indices(F.lit(0), F.size(lines))
        return let(
            F.filter(line_indices, lambda i: lines[i].rlike(columns.WORD_PATTERN)),
            build_windows,
        )

    return let(F.split(columns.null_to_empty(text), "\n"), hash_lines)


def _find_duplicate_ranges(windows_df: DataFrame) -> DataFrame:
    """Return each document's merged line ranges of duplicate windows, excluding first occurrences.

    First occurrences are found with an aggregation rather than a ranking function, so a window that appears in most
    documents is partially aggregated in each task before the shuffle.
    """
    position = F.struct("key", "start")
    counts_df = windows_df.groupBy(*WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    repeated_hashes_df = materialize(counts_df.filter(F.col("n") > 1).drop("n"))
    duplicates_df = lookup_join(
        windows_df, repeated_hashes_df, WINDOW_HASH_COLUMNS
    ).filter(position > F.col("first"))
    spans_df = duplicates_df.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return spans_df.select("key", columns.merge_spans(F.col("spans")).alias("runs"))


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    def rebuild_text(lines: Column) -> Column:
        gaps = columns.gaps_between(ranges, F.size(lines))
        retained_indices = F.flatten(
            F.transform(gaps, lambda gap: indices(gap["start"], gap["end"]))
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), rebuild_text)
