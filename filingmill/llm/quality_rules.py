"""Filter out low-quality documents with two fixed rules and a learned decision list, using only column expressions."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.llm import columns, decision_list, training
from filingmill.llm.columns import count_characters, let
from filingmill.llm.decision_list import DecisionList

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": "0-9",
}


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 10_000,
    false_positive_cost: float = 5.0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DecisionList:
    """Learn rules that reject documents labelled 0 and keep those labelled 1.

    Only statistics are collected to the driver, for at most ``max_training_rows`` labelled documents.
    ``false_positive_cost`` is the cost of rejecting a good document relative to keeping a bad one. Other labels and
    null ids are ignored. Unless both classes are present, the decision list is empty and rejects nothing.
    """
    sample = training.labelled_sample(
        docs, labels, max_training_rows, id_col, text_col, label_col
    )
    features = _ratio_features()
    features_df = columns.add_fields(sample, text_counts(F.col("text"))).select(
        "id", "label", *features.values()
    )
    table = np.array([row[1:] for row in sorted(features_df.collect())], float).reshape(
        -1, len(features) + 1
    )
    return decision_list.fit_decision_list(
        dict(zip(features, table[:, 1:].T)), table[:, 0] == 0, false_positive_cost
    )


def apply_rules(
    docs: DataFrame, rules: DecisionList, *, text_col: str = "text"
) -> DataFrame:
    """Evaluate the quality rules on each row's full text, without a shuffle.

    Adds the ``text_counts`` fields, ``base_failed`` (fewer than 20 words, or more than 30% repeated), ``rejected_by``
    (the first matching learned rule, or null) and ``kept`` (passes all rules), overwriting existing columns with those
    names. A null or empty text has no words and fails. The result depends only on the text, so duplicate rows get the
    same result.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    rejected_by = rules.first_match(_ratio_features())
    output_cols = {
        "base_failed": base_failed,
        "rejected_by": rejected_by,
        "kept": ~base_failed & rejected_by.isNull(),
    }
    return columns.add_fields(docs, text_counts(F.col(text_col))).withColumns(
        output_cols
    )


def drop_rejected(
    docs: DataFrame, rules: DecisionList, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``apply_rules``, preserving all input columns even if their names collide."""
    evaluate_rules = partial(apply_rules, rules=rules, text_col=text_col)
    return columns.apply_preserving_columns(
        docs, [text_col], lambda df: evaluate_rules(df).filter("kept")
    )


def text_counts(text: Column) -> Column:
    """Return a struct of word, line and character counts for the full text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts lines that contain a word and duplicate an
    earlier line. ``n_repeat_words`` counts words covered by any 8-gram that occurs more than once in the text.
    """
    text = columns.null_to_empty(text)

    def build_counts(words: Column, lines: Column, class_chars: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            **{
                name: count_characters(class_chars, f"[{char_class}]+")
                for name, char_class in CHARACTER_CLASSES.items()
            },
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(columns.WORD_PATTERN)
    )
    # Strip characters outside CHARACTER_CLASSES in one pass, so each class count scans a much shorter string.
    class_chars = F.regexp_replace(
        text, f"[^{''.join(CHARACTER_CLASSES.values())}]+", ""
    )
    parts = F.struct(
        columns.words(text).alias("words"),
        lines_with_words.alias("lines"),
        class_chars.alias("marks"),
    )
    return let(
        parts, lambda part: build_counts(part["words"], part["lines"], part["marks"])
    )


def _ratio_features() -> dict[str, Column]:
    """Return the features available to learned rules, derived from the ``text_counts`` columns."""

    def safe_divide(count_col: str, total_col: str) -> Column:
        return F.col(count_col) / F.greatest(total_col, F.lit(1))

    return {
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "capital_share": safe_divide("n_capitals", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        # Herdan's C. Unlike the raw type-token ratio, it barely decreases with length for high-quality text.
        "word_variety": F.log1p("n_distinct_words")
        / F.log1p(F.greatest("n_words", F.lit(1))),
        "repeated_word_share": safe_divide("n_repeat_words", "n_words"),
        "repeated_line_share": safe_divide("n_dup_lines", "n_lines"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "n_words": F.col("n_words"),
    }


def _window_hashes(items: Column, width: int = 1) -> Column:
    """Compute a 64-bit hash of each sliding word window, recursively combining pairs of windows to double the width."""
    if width == REPEAT_WINDOW:
        return items
    n_windows = F.greatest(F.size(items) - width, F.lit(0))
    halves = F.slice(items, 1, n_windows), F.slice(items, 1 + width, n_windows)
    combined_hashes = F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))
    return let(combined_hashes, lambda hashes: _window_hashes(hashes, 2 * width))


def _count_repeated_words(hashes: Column) -> Column:
    """Count words covered by duplicate windows. Sorting makes duplicates adjacent, which avoids quadratic cost."""

    def find_repeated_spans(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        return F.transform(
            starts, lambda start: columns.span(start, start + REPEAT_WINDOW)
        )

    windows = F.transform(
        hashes, lambda value, index: F.struct(value.alias("hash"), index.alias("start"))
    )
    n_repeated = columns.covered_length(
        columns.merge_spans(let(F.sort_array(windows), find_repeated_spans))
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), n_repeated
    ).otherwise(0)
