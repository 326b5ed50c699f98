"""Test PII patterns and inference against brute force, and tagging end to end. All personal data here is synthetic."""

import hashlib
import random
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingmill.llm import mentions, pii, queries
from filingmill.llm.pii_examples import generate_synthetic_annotations
from filingmill.llm.skip_chain import Field, Graph
from filingmill.sources.frames import local_frame
from tests.llm.support import make_corpus_df, edge_case_rows, generate_text, table


def brute_force(text):
    def extract_digits(value):
        return [int(digit) for digit in value if digit.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (regex, is_valid) in patterns.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def background(spark):
    return make_corpus_df(
        spark,
        [(doc_id, generate_text(doc_id, 150)) for doc_id in range(300)]
        + edge_case_rows(10),
    )


@pytest.fixture(scope="module")
def tagger(background):
    return pii.fit_tagger(generate_synthetic_annotations(background))


def redacted(spark, tagger, texts):
    detected_df = pii.detect_pii(make_corpus_df(spark, enumerate(texts)), tagger)
    return [
        row[0]
        for row in detected_df.orderBy("doc_id")
        .select(pii.redact(F.col("text"), F.col("spans")))
        .collect()
    ]


def test_linear_time_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(1), set()
    parts = [
        "a",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "0",
        "25",
        "256",
        "4111",
        "0000",
        "é",
        "b.c",
        "1.2",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert sorted(pii.find_pattern_spans(text)) == sorted(
            expected := brute_force(text)
        )
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(pii.PATTERN_KINDS)
    assert not pii.find_pattern_spans("7" * 10**6 + " @ 1.2.3." + "9" * 10**4)


def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    field = Field(rng.normal(size=(3, 5)), rng.normal(0, 0.5, (2, 3, 3)))
    tree = [(0, 1, 0), (1, 2, 0), (3, 4, 0), (1, 4, 1)]
    for edges, tolerance in ((tree, 0.002), ([*tree, (0, 3, 1)], 0.03)):
        exact = np.zeros((3, 5))
        for labels in product(range(3), repeat=5):
            pairwise_score = sum(
                field.pairwise[kind, labels[a], labels[b]] for a, b, kind in edges
            )
            exact[labels, range(5)] += np.exp(
                field.unary[labels, range(5)].sum() + pairwise_score
            )
        graph = Graph(np.arange(5)[None], np.zeros(5, int), *np.array(edges).T)
        assert field.marginals(graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_combines_tagger_spans_with_pattern_spans(spark, tagger):
    cases = {
        "😀 Ask Mrs. Núñez (ana.n@mail.example) today.": "😀 Ask Mrs. [NAME] ([EMAIL]) today.",
        "It was found by Laura Okonkwo near 12 Larch Road.": "It was found by [NAME] near [ADDRESS].",
        "His passport number X48213977 is new.": "His passport number [ACCOUNT] is new.",
        "Account: 4111 1111 1111 1111, from 10.0.0.7": "Account: [CARD], from [IP]",
        "Call +1 (202) 555-0147 now.": "Call [PHONE] now.",
        "Licensed under the Apache License, Version 2.0.": "Licensed under the Apache License, Version 2.0.",
    }
    assert redacted(spark, tagger, cases) == list(cases.values())


def test_skip_edges_propagate_name_label_to_distant_and_similar_mentions(spark, tagger):
    suffix = (
        f"{generate_text(1, 3000)} In the end Quillón won, and that was QUILLON's day."
    )
    texts = [f"We met Dr. Quillón there. {suffix}", suffix]
    assert [text.count("[NAME]") for text in redacted(spark, tagger, texts)] == [3, 0]
    chain_only = (
        tagger.pairwise
        * (np.arange(mentions.N_EDGE_KINDS) < mentions.SAME)[:, None, None]
    )
    assert (
        redacted(spark, replace(tagger, pairwise=chain_only), texts)[0].count("[NAME]")
        <= 1
    )


def test_tagger_has_high_precision_and_recall_on_held_out_examples(background, tagger):
    held_out_df = (
        generate_synthetic_annotations(background, 1_400)
        .offset(1_000)
        .withColumnRenamed("spans", "truth")
    )
    rows = pii.detect_pii(held_out_df, tagger).collect()
    n_correct = sum(len(set(row.spans) & set(row.truth)) for row in rows)
    assert n_correct > 0.95 * sum(
        len(row.spans) for row in rows
    ) and n_correct > 0.9 * sum(len(row.truth) for row in rows)


def test_edge_cases_have_no_spans_and_long_text_is_not_truncated(spark, tagger):
    long_text = generate_text(2, 60_000)
    rows = pii.detect_pii(
        make_corpus_df(spark, [*edge_case_rows(), (0, f"{long_text} a@b.example")]),
        tagger,
    ).collect()
    assert len(rows) == len(edge_case_rows(1)) + 1
    assert [row.spans for row in rows if row.spans] == [
        [("email", len(long_text) + 1, len(long_text) + 12)]
    ]
    assert pii.detect_pii(make_corpus_df(spark, []), tagger).count() == 0
    assert redacted(spark, tagger, [None, ""]) == [None, ""]


def test_untrained_tagger_adds_no_spans(spark):
    untrained = pii.fit_tagger(
        local_frame(spark, [(None, None)], f"text string, spans {pii.SPANS_SCHEMA}")
    )
    assert redacted(spark, untrained, ["Dr. Quill, a@b.example"]) == [
        "Dr. Quill, [EMAIL]"
    ]


def test_query_matches_reference_regexes_with_few_tagger_false_positives(
    spark, datasets
):
    texts = table(datasets["sf0.01"], "documents", "text")
    n_tagged = 0
    for row in queries.personal_data_spans(spark, datasets["sf0.01"]).collect():
        expected = brute_force(texts.pop(row.doc_id))
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in pii.PATTERN_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        n_tagged += row.spans != ",".join(serialized_spans)
    assert not texts and n_tagged <= 2
