"""Test line deduplication against brute-force and SQL reference implementations."""

import random
import re
from collections import Counter

import duckdb

from filingmill.llm import queries, sql
from filingmill.llm.line_dedup import remove_repeated_lines
from tests.llm.support import make_corpus_df, edge_case_rows, physical_plan, words
from tests.support import row_multiset


def brute_force(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = text.split("\n") if text else []
        nonblank_indices, removed = [
            i for i, line in enumerate(lines) if words(line)
        ], set()
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[i] for i in window_indices)
            removed |= (
                set(range(window_indices[0], window_indices[2] + 1))
                if window in seen
                else set()
            )
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            len(removed),
        )
    return Counter(results[row] for row in rows)


def generate_duplicate_line_rows():
    rng = random.Random(1)
    lines = ["a", "b", "c", "d", "A", "a ", "", " ", "é\r"]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for doc_id in range(200)
    ] + edge_case_rows()


def results(docs_df):
    return row_multiset(
        remove_repeated_lines(docs_df).select(
            "doc_id", "text", "n_lines", "n_removed_lines"
        )
    )


def test_removes_duplicate_windows_and_merges_removed_ranges(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\n\nc\nd\ny\na\nb"),
        (3, "a\nb\nc"),
        (4, "p\nq\nr\ns\np\nq\nr"),
    ]
    actual = (
        remove_repeated_lines(make_corpus_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [
        "a\nb\nc\nd",
        "x\ny\na\nb",
        "",
        "p\nq\nr\ns",
    ]
    assert [row.removed_runs for row in actual] == [[], [(1, 6)], [(0, 3)], [(4, 7)]]
    assert {(row.found, row.KEY, row["a.b"]) for row in actual} == {("mine",) * 3}


def test_random_and_edge_case_rows_match_brute_force(spark):
    assert results(
        make_corpus_df(spark, generate_duplicate_line_rows())
    ) == brute_force(generate_duplicate_line_rows())


def test_salting_hot_windows_preserves_results(spark, as_if_large):
    rows = generate_duplicate_line_rows() + [
        (2000 + i, f"{i}\nmenu\nhelp\nlegal") for i in range(100)
    ]
    assert results(make_corpus_df(spark, rows)) == brute_force(rows)


def test_empty_input_returns_no_rows(spark):
    assert not results(make_corpus_df(spark, []))


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, datasets):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{datasets['sf0.01']}/documents.parquet'"
    )
    result_df = queries.deduplicated_lines(spark, datasets["sf0.01"])
    assert row_multiset(result_df) == Counter(
        connection.sql(sql.DEDUPLICATED_LINES).fetchall()
    )
    assert not re.search("Python|Arrow", physical_plan(result_df))
