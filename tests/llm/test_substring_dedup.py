"""Test LCP arrays against sorted rotations, and substring deduplication against a brute-force sliding-window index."""

import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filingmill.llm import anchors, burrows_wheeler, queries, substring_dedup
from filingmill.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import make_corpus_df, edge_case_rows, generate_text, table
from tests.support import row_multiset


def brute_force(rows, length=50):
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(docs, key=lambda doc: -doc[1]):
        min_rank_by_window.update(
            (data[start : start + length], rank)
            for start in range(len(data) - length + 1)
        )
    for doc_id, rank, data in docs:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if min_rank_by_window[data[start : start + length]] < rank:
                removed[start : start + length] = True
        runs = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, len(data), tuple(map(tuple, runs.tolist())), np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()


def results(spark, rows, length=50):
    deduped = remove_repeated_substrings(make_corpus_df(spark, rows), length).collect()
    assert all(row.rank == row.found == "mine" for row in deduped)
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed_runs)), row.kept_bytes)
        for row in deduped
    )


def generate_overlapping_documents(n_documents):
    rng = random.Random(1)
    source = generate_text(1, 600)
    for doc_id in range(n_documents):
        starts = rng.choices(range(len(source)), k=rng.randrange(5))
        yield doc_id, generate_text(doc_id + 2, 5).join(
            source[start : start + rng.randrange(30, 140)] for start in starts
        )


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70),
    st.integers(1, 3),
    st.integers(1, 80),
)
def test_lcp_array_matches_sorted_rotations(values, n_repeats, limit):
    symbols = np.array(values * n_repeats, np.uint16)
    suffix_array = burrows_wheeler.build_suffix_array(symbols, limit)
    rotations = [
        np.resize(np.roll(symbols, -start), limit).tolist() for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [0, *(len(os.path.commonprefix(pair)) for pair in pairwise(rotations))]
    assert (
        burrows_wheeler.build_lcp_array(symbols[suffix_array - 1], limit).tolist()
        == expected
    )


def test_minimum_match_length_is_50_bytes(spark):
    text = "".join(map(chr, range(48, 112)))
    rows = [
        (1, text),
        (2, f"!{text[:49]}!"),
        (3, f"!{text[3:53]}!"),
        (4, "é" * 60),
        (5, "ä" + "é" * 24 + "ä"),
    ]
    actual = {
        doc_id: kept_bytes
        for doc_id, _, _, kept_bytes in results(
            spark, [*rows, (6, "©" + "é" * 24 + "ä")]
        )
    }
    assert actual == {doc_id: text.encode() for doc_id, text in rows} | {
        3: b"!!",
        6: b"\xc2",
    }


@pytest.mark.parametrize("length", [1, 7, 50])
def test_overlapping_documents_and_edge_cases_match_brute_force(spark, length):
    rows = [
        *generate_overlapping_documents(150),
        *edge_case_rows(8_000),
        (2000, generate_text(1006, 8_000).replace("tane ", "x ")),
        (2001, "z" * 20_000),
    ]
    assert results(spark, rows, length) == Counter(brute_force(rows, length))


def test_many_blocks_and_skewed_shards_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(anchors, "BLOCK_TEXT_BYTES", 20_000)
    monkeypatch.setattr(anchors, "STRETCH", 500)
    shared_text = generate_text(7, 80)
    near_duplicates = [
        (900 - n, f"{shared_text[: 5 * n]}{n}{shared_text[5 * n :]}")
        for n in range(100)
    ]
    rows = [*generate_overlapping_documents(200), *near_duplicates, *edge_case_rows(99)]
    assert results(spark, rows) == Counter(brute_force(rows))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "short"), (2, "short")], [(1, generate_text(1, 50))]]
)
def test_input_without_candidate_matches_is_unchanged(spark, rows):
    assert results(spark, rows) == Counter(brute_force(rows))


def test_query_matches_brute_force(spark, datasets):
    expected = brute_force(table(datasets["sf0.001"], "documents", "text").items())
    assert row_multiset(
        queries.repeated_substrings(spark, datasets["sf0.001"])
    ) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(runs),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, runs, kept_bytes in expected
    )
