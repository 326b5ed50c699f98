"""Test the attention model's gradients, passage attention and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from filingmill.llm import passages, quality_classifier, queries
from filingmill.llm.quality_classifier import AttentionModel
from filingmill.sources.frames import local_frame
from tests.llm.support import make_corpus_df, edge_case_rows, generate_text, table


def make_labels_df(spark, rows):
    return local_frame(spark, list(rows), "doc_id long, quality int")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    texts = pa.array([generate_text(1, 300), "", "$$$ " * 400])
    labels = np.array([1, 0, 0])
    sizes, blocks = passages.extract_features(texts)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in quality_classifier.init_weights().items()
    }

    def compute_loss(overrides):
        scores = (
            AttentionModel(weights | overrides, np.zeros(1))
            .score(texts)
            .field("score")
            .to_numpy()
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in quality_classifier.compute_gradients(
        weights, np.concatenate(list(blocks)), sizes, labels
    ).items():
        step = 1e-3 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert central_diff == pytest.approx(
            (gradient * step).sum(), rel=0.01, abs=1e-8
        ), name


def test_attention_locates_spam_passage_using_only_document_labels(spark):
    def make_document(doc_id, n_words, spam_position):
        text = generate_text(doc_id, n_words)
        offset = int(spam_position * len(text))
        return (
            text[:offset] + " BUY $$$ NOW!!" * 30 + text[offset:]
            if doc_id % 2
            else text
        )

    train_rows = [
        (doc_id, make_document(doc_id, 500, doc_id % 7 / 7)) for doc_id in range(120)
    ]
    model = quality_classifier.fit(
        make_corpus_df(spark, train_rows),
        make_labels_df(spark, ((n, 1 - n % 2) for n in range(120))),
    )
    held_out_df = make_corpus_df(
        spark,
        [(doc_id, make_document(doc_id, 2000, 1.0)) for doc_id in range(200, 220)],
    )
    for row in quality_classifier.score(held_out_df, model).collect():
        assert (row.score < 0.5) == bool(row.doc_id % 2)
        assert row.score >= 0.5 or row.top_passage >= row.n_passages - 2


def test_fit_handles_edge_cases_and_scores_depend_only_on_text(spark):
    docs_df = make_corpus_df(spark, edge_case_rows())
    labels_df = make_labels_df(
        spark,
        [
            (1001, 0),
            (1002, 0),
            (1006, 1),
            (1007, 1),
            (1007, 1),
            (1008, None),
            (None, 1),
        ],
    )
    scored = quality_classifier.score(
        docs_df, quality_classifier.fit(docs_df, labels_df, max_training_passages=50)
    ).collect()
    assert len(scored) == len(edge_case_rows(1)) and all(
        0 <= row.score <= 1 and row.record == "mine" for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )
    assert all(
        row.n_passages == max(-(-len((row.text or "").encode()) // 512), 1)
        for row in scored
    )


def test_untrained_model_scores_one_half_and_empty_input_returns_no_rows(spark):
    model = quality_classifier.fit(make_corpus_df(spark, []), make_labels_df(spark, []))
    assert quality_classifier.score(make_corpus_df(spark, []), model).count() == 0
    assert {
        row.score
        for row in quality_classifier.score(
            make_corpus_df(spark, edge_case_rows(10)), model
        ).collect()
    } == {0.5}


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, datasets, tmp_path
):
    rows = queries.quality_scores(spark, datasets["sf0.01"]).orderBy("doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    labels = table(datasets["sf0.01"], "labels", "quality")
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        > 0.97
    )

    (tmp_path / "documents.parquet").symlink_to(
        f"{datasets['sf0.01']}/documents.parquet"
    )
    is_held_out = (
        F.col("doc_id").isin([row.doc_id for row in rows if row.held_out]).cast("int")
    )
    flipped_df = make_labels_df(spark, labels.items()).withColumn(
        "quality", F.col("quality").bitwiseXOR(is_held_out)
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").collect() == rows
    )
