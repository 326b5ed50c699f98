"""Test n-best segmentation against a dynamic programming reference, and decoding against SentencePiece."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from filingmill.llm import queries, segmentation
from filingmill.llm.piece_lattice import Lattice, Vocabulary
from filingmill.llm.vocabularies import resolve_tokenizer_uri
from filingmill.sources.frames import local_frame
from tests.llm.support import make_corpus_df, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_uri(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.from_model(Path.from_uri(path).read_bytes())


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


def n_best_scores(text, processor, scores, n):
    """Return the n best segmentation scores by tracking the top n at every position of the full text."""
    text, best_scores = processor.normalize(text), [[0.0]]
    for end in range(1, len(text) + 1):
        candidates = []
        for start in range(max(end - 16, 0), end):
            piece_id = processor.piece_to_id(text[start:end])
            if not (
                processor.is_unknown(piece_id)
                or processor.is_control(piece_id)
                or processor.is_byte(piece_id)
            ):
                candidates += [
                    prefix_score + scores[piece_id]
                    for prefix_score in best_scores[start]
                ]
            elif start == end - 1:
                fallback_score = sum(
                    scores[processor.piece_to_id(f"<0x{byte:02X}>")]
                    for byte in text[start].encode()
                )
                candidates += [
                    prefix_score + fallback_score for prefix_score in best_scores[start]
                ]
        best_scores.append(sorted(candidates, reverse=True)[:n])
    return best_scores[-1]


@pytest.mark.parametrize("n_best", [1, 4, 25])
def test_n_best_paths_are_distinct_and_match_reference_scores(
    spark, path, vocabulary, library, n_best
):
    rng = random.Random(1)
    texts = [
        "",
        "a",
        "\n",
        "hello hello hello",
        "  two   spaces ",
        "<s> <0x41> <unk>",
        "a" * 200,
        "😀𝔘 漢字\t);\r\n",
    ]
    texts += [generate_text(n, n) for n in range(1, 30)] + [
        "".join(rng.choices("the an.é ☃", k=n)) for n in range(60)
    ]
    rows_by_doc = defaultdict(list)
    for row in (
        segmentation.encode(make_corpus_df(spark, enumerate(texts)), path, n_best)
        .orderBy("rank")
        .collect()
    ):
        assert (
            row.score == vocabulary.scores[row.piece_ids].sum()
            and row.rank == len(rows_by_doc[row.doc_id]) + 1
        )
        assert (
            row.lossless
            and library.decode(row.piece_ids) == texts[row.doc_id]
            or not texts[row.doc_id]
        )
        rows_by_doc[row.doc_id].append(row)
    for doc_id, text in enumerate(texts):
        assert [row.score for row in rows_by_doc[doc_id]] == n_best_scores(
            text, library, vocabulary.scores, n_best
        )
        assert len({tuple(row.piece_ids) for row in rows_by_doc[doc_id]}) == len(
            rows_by_doc[doc_id]
        )


def test_edge_cases_round_trip_losslessly(spark, path):
    decoded_df = segmentation.decode(
        segmentation.encode(make_corpus_df(spark, edge_case_rows()), path, 2), path
    ).drop("piece_ids")
    expected = [
        (doc_id, text or "", True)
        for doc_id, text in edge_case_rows()
        for _ in range(2 if text else 1)
    ]
    assert Counter(
        (row.doc_id, row.text, row.lossless) for row in decoded_df.collect()
    ) == Counter(expected)


def test_literal_whitespace_marker_is_flagged_as_lossy(spark, path):
    assert (
        not segmentation.encode(make_corpus_df(spark, [(1, "a▁b")]), path)
        .first()
        .lossless
    )


def test_decode_matches_sentencepiece_and_handles_invalid_ids(spark, path, library):
    valid_ids = [
        library.encode(" Two  wörds 😀"),
        [1, *library.encode("framed"), 2],
        [0],
        [3 + 0xFF],
        [3 + 0x20, 300],
    ]
    ids_df = local_frame(
        spark,
        [(ids,) for ids in [*valid_ids, None, [], [None], [-4], [10**6]]],
        "piece_ids array<int>",
    )
    expected = [*map(library.decode, valid_ids), None, "", *[library.decode([0])] * 3]
    assert [row.text for row in segmentation.decode(ids_df, path).collect()] == expected


def test_out_of_vocabulary_characters_encode_as_unk_without_byte_fallback(
    vocabulary, library
):
    lattice = Lattice(replace(vocabulary, byte_pieces=None), pa.array(["a𝔘b"]))
    assert lattice.best_paths().to_pylist() == [
        [library.piece_to_id(piece) for piece in ("a", "<unk>", "b")]
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_returns_no_pieces(spark, path, rows):
    assert segmentation.encode(make_corpus_df(spark, rows), path).collect() == [
        (1, 1, 0.0, [], True)
    ] * len(rows)


def test_query_returns_four_lossless_segmentations_per_document(spark, datasets):
    counts_df = (
        queries.best_segmentations(spark, datasets["sf0.001"])
        .filter("lossless")
        .groupBy("rank")
        .count()
    )
    assert dict(counts_df.collect()) == {1: 200, 2: 200, 3: 200, 4: 200}
