"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from filingmill.llm import queries, simhash
from filingmill.sources.frames import local_frame
from filingmill.storage.scratch import materialize
from tests.llm.support import (
    make_corpus_df,
    edge_case_rows,
    generate_text,
    connected_component_ids,
    table,
    words,
)
from tests.support import row_multiset


def fingerprint(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_hamming_pairs(fingerprints, max_distance=2):
    return [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


def brute_force(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [fingerprint(text) for _, text in rows]
    return Counter(
        zip(
            ids,
            fingerprints,
            connected_component_ids(ids, find_hamming_pairs(fingerprints)),
        )
    )


def generate_near_duplicates():
    tokens, rows = words(generate_text(1, 900)), []
    for i in range(40):
        tokens[i * 20] = "edited"
        rows.append((100 - i, " ".join(tokens)))
    return rows + edge_case_rows(40_000)


def test_near_duplicates_and_edge_cases_match_brute_force(spark):
    rows = simhash.near_duplicate_groups(
        make_corpus_df(spark, generate_near_duplicates())
    ).collect()
    assert Counter((row[0], row[1] % 2**64, row[2]) for row in rows) == brute_force(
        generate_near_duplicates()
    )


def test_fingerprint_ignores_only_ascii_case_and_whitespace(spark):
    texts = [
        "a b c d",
        "A\tB\x0bC\x0c\r\n D ",
        "a\x1fb c d",
        "a\x85b c d",
        "a\xa0b c d",
        "ä b c d",
        "Ä b c d",
        "a b",
    ]
    rows = (
        simhash.with_fingerprints(make_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    fingerprints = [row.fingerprint % 2**64 for row in rows]
    assert fingerprints == [fingerprint(text) for text in texts]
    assert (
        fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == len(texts) - 1
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_corpus_df(spark, generate_near_duplicates())
    deduped_df = simhash.drop_near_duplicates(docs_df)
    expected = {
        (doc_id, value)
        for doc_id, value, group_id in brute_force(generate_near_duplicates())
        if doc_id == group_id
    }
    assert deduped_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id, fingerprint(row.text)) for row in deduped_df.collect()
    ) == sorted(expected)


@pytest.mark.parametrize("distance", [1, 2])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", 40)
    rng = random.Random(2)
    varying_bits = rng.sample(range(64), 15)
    fingerprints = sorted(
        {
            sum(1 << bit for bit in varying_bits if rng.random() < 0.4)
            for _ in range(400)
        }
    )
    signed_rows = [
        (value - (value >> 63 << 64), node) for node, value in enumerate(fingerprints)
    ]
    materialized = materialize(
        local_frame(spark, signed_rows, "fingerprint long, node long")
    )
    nodes = list(range(len(fingerprints)))
    actual = connected_component_ids(
        nodes, simhash.find_near_duplicate_edges(materialized, distance).collect()
    )
    assert actual == connected_component_ids(
        nodes, find_hamming_pairs(fingerprints, distance)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(make_corpus_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, datasets):
    expected = brute_force(list(table(datasets["sf0.01"], "documents", "text").items()))
    expected_hex = Counter(
        (doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected
    )
    assert (
        row_multiset(queries.simhash_groups(spark, datasets["sf0.01"])) == expected_hex
    )
