"""Test text statistics against a brute-force reference, and decision list training."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from filingmill.llm import decision_list, queries
from filingmill.llm.decision_list import Condition, DecisionList, Rule
from filingmill.llm.quality_rules import apply_rules, drop_rejected, fit_rules
from filingmill.sources.frames import local_frame
from tests.llm.support import (
    make_corpus_df,
    edge_case_rows,
    physical_plan,
    generate_text,
    table,
    words,
)
from tests.support import row_multiset

BASE = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "a ", "b ", "a ", "#|\n", "\n", "😀\t"]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(150))))
        for doc_id in range(150)
    ] + edge_case_rows()
    rows += [
        (200, "word " * 50_000),
        *((300 + n, generate_text(n, n)) for n in (19, 20)),
    ]
    rows += [
        (400 + n, f"1 2 3 4 5 6 7 8 9 {generate_text(n, n)} 1 2 3 4 5 6 7 8 9")
        for n in (41, 42)
    ]
    result_df = apply_rules(make_corpus_df(spark, rows), DecisionList())
    assert row_multiset(result_df.select(*BASE)) == Counter(
        brute_force(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed").count() == 0


def test_conjunctions_are_recovered_from_noisy_labels():
    rng = np.random.default_rng(0)
    train_stats, test_stats = (
        {name: rng.random(4000) for name in "xyzw"} for _ in range(2)
    )

    def compute_labels(stats):
        return (stats["x"] > 0.6) & (stats["y"] <= 0.3) | (stats["z"] > 0.9)

    model = decision_list.fit_decision_list(
        train_stats, compute_labels(train_stats) ^ (rng.random(4000) < 0.03)
    )
    assert (
        np.any([rule.holds(test_stats) for rule in model.rules], axis=0)
        == compute_labels(test_stats)
    ).mean() > 0.99
    assert sum(len(rule.conditions) for rule in model.rules) <= 8


def test_overly_broad_rule_is_refit_when_it_overlaps_a_later_rule():
    rng = np.random.default_rng(0)
    kind = np.repeat(["good", "repetitive", "littered"], [600, 90, 60])
    variety = np.select(
        [kind == "good", kind == "littered"], [0.6, 0.55], 0.0
    ) + 0.1 * rng.random(len(kind))
    model = decision_list.fit_decision_list(
        {"variety": variety, "litter": 1.0 * (kind == "littered")}, kind != "good", 5
    )
    assert sorted(str(model).split("\n")) in (
        ["litter > 0.5", f"variety <= {threshold}"] for threshold in (0.3, 0.4)
    )


def test_first_matching_rule_is_rejection_reason_and_columns_are_preserved(spark):
    uppercase_rule, symbol_rule = (
        Rule((Condition(name, True, 0.5),))
        for name in ("capital_share", "symbols_per_word")
    )
    clean_text = generate_text(1, 40)
    docs_df = make_corpus_df(
        spark,
        enumerate(
            [
                clean_text,
                clean_text.upper().replace(" ", "# "),
                clean_text.replace(" ", "# "),
                None,
            ]
        ),
    )
    rules = DecisionList((uppercase_rule, symbol_rule))
    assert apply_rules(docs_df, rules).orderBy("doc_id").select(
        "kept", "rejected_by"
    ).collect() == [
        (True, None),
        (False, "capital_share > 0.5"),
        (False, "symbols_per_word > 0.5"),
        (False, None),
    ]
    assert (
        drop_rejected(docs_df, rules).collect()
        == docs_df.filter("doc_id = 0").collect()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1007, 1), (1007, 1), (1001, None), (None, 0), (1004, 7)]]
)
def test_learns_no_rules_without_both_classes(spark, labels):
    assert not fit_rules(
        make_corpus_df(spark, edge_case_rows(10)),
        local_frame(spark, labels, "doc_id long, quality int"),
    ).rules


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(make_corpus_df(spark, []), DecisionList()).count() == 0


def test_learned_rules_generalize_to_held_out_documents(spark, datasets):
    docs_df, labels_df = (
        queries.read_table(spark, datasets["sf0.1"], name)
        for name in ("documents", "labels")
    )
    rules = fit_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_training_rows=1000
    )
    result_df = apply_rules(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    confusion = Counter(
        (row.quality, row.rejected_by is None)
        for row in result_df.drop("text").collect()
    )
    assert (
        confusion[0, False] > 30 * confusion[0, True]
        and confusion[1, True] > 200 * confusion[1, False]
    )


def test_query_matches_brute_force_in_single_pass_without_udfs_or_shuffles(
    spark, datasets
):
    result_df = queries.quality_verdicts(spark, datasets["sf0.01"])
    texts = table(datasets["sf0.01"], "documents", "text")
    assert row_multiset(result_df.select(*BASE)) == Counter(
        brute_force(*row) for row in texts.items()
    )
    plan = physical_plan(result_df.filter("kept"))
    assert (
        not re.search("Python|Arrow|Exchange", plan) and plan.count("array_remove") == 1
    )
