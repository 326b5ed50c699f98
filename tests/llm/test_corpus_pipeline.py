"""End-to-end tests for the corpus pipeline. The credential in this file is a fake test value."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from filingmill.sources.frames import local_frame
from filingmill.storage.scratch import materialize
from tests.llm.support import make_corpus_df, edge_case_rows, generate_text

FOOTER = "\nHome and away\nTerms of use\nAll rights reserved"
TOKEN = "9f3b1c0de47a85566d2e0b1f7ac94e3381d5c2aa"


@pytest.fixture
def data_dir(spark, tmp_path):
    labels = [(doc_id, doc_id % 2) for doc_id in range(100, 130)] + [(None, None)]
    local_frame(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def documents(spark, rows):
    null_string = F.lit(None).cast("string")
    text_length = F.length("text").cast("long")
    return make_corpus_df(spark, rows).withColumns(
        {"lang": null_string, "source": null_string, "n_chars": text_length}
    )


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    single_line = generate_text(4, 300, line_words=300)
    rows = [
        (1, generate_text(1, 50) + FOOTER),
        (2, generate_text(2, 50) + FOOTER),
        (3, f'{generate_text(3, 50)} token = "{TOKEN}"'),
    ]
    rows += [
        (4, single_line),
        (5, single_line.replace(" ", "  ")),
        (6, generate_text(6, 50).replace(" ", "### ")),
        *edge_case_rows(9_000),
    ]
    rows += [
        (n, generate_text(n, 40 + n % 30).replace(" ", " " if n % 2 else "$$$ "))
        for n in range(100, 130)
    ]
    docs_df, results = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, results[name] = result_df, result_df.collect()
        assert all(row.n_chars == len(row.text) for row in results[name])
        assert all(
            row.kept == row.n_lines == row.redacted == "mine" for row in results[name]
        )
    ids = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    texts = {
        name: {row.doc_id: row.text for row in stage_rows}
        for name, stage_rows in results.items()
    }

    valid_ids = Counter(
        [1, 2, 3, 4, 5, 1006, 1007, 1007, 1008, 1008, None, *range(101, 130, 2)]
    )
    assert ids["quality_rules"] == ids["line_dedup"] == valid_ids
    assert [texts["line_dedup"][doc_id] for doc_id in (1, 2, None)] == [
        generate_text(1, 50) + FOOTER,
        generate_text(2, 50),
        "",
    ]
    assert ids["simhash_dedup"] == ids["secret_scan"] == valid_ids - Counter([5, 1007])
    assert texts["secret_scan"][3] == f'{generate_text(3, 50)} token = "[SECRET]"'
    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert (
        Counter(row.doc_id for row in packed_rows if row.piece == 0)
        == ids["secret_scan"]
    )


def test_empty_input_returns_no_sequences(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
