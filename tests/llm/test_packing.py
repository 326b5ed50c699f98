"""Test bin completion against exhaustive search, and packed sequences against the reference tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from filingmill.llm import bin_completion, packing, queries
from filingmill.llm.token_ids import encoder
from filingmill.llm.vocabularies import resolve_tokenizer_uri
from filingmill.sources.frames import local_frame
from tests.llm.support import make_corpus_df, edge_case_rows, generate_text, table


def optimal_bin_count(sizes, capacity):
    @cache
    def solve(mask):
        """Return the minimum (bin count, last bin load) for the subset of items in the bitmask."""
        candidates = []
        for item, size in enumerate(sizes):
            if mask >> item & 1:
                n_bins, used = solve(mask ^ 1 << item)
                candidates.append(
                    (n_bins, used + size)
                    if used + size <= capacity
                    else (n_bins + 1, size)
                )
        return min(candidates, default=(0, capacity))

    return solve(2 ** len(sizes) - 1)[0]


def expected_pieces(rows, name, length):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_uri(name).removeprefix("file://"))
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), length)):
            yield doc_id, piece, start, len(ids[start : start + length]), ids[
                start : start + length
            ].tobytes()


def count_gapless_sequences(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, n_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([10, 31, 100])
        low, high = rng.choice(
            [
                (1, capacity),
                (capacity // 5, capacity // 2),
                (capacity // 6, capacity * 2 // 3),
            ]
        )
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = bin_completion.pack(sizes, capacity, 10**6)
        assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        assert all(sum(bin_items) <= capacity for bin_items in bins)
        assert len(bins) == optimal_bin_count(sizes, capacity)
        n_improved += len(bins) < len(
            bin_completion.best_fit_decreasing(sizes, capacity)
        )
    assert n_improved >= 5


@pytest.mark.parametrize("max_steps", [1, 300, 100_000])
@pytest.mark.parametrize(
    "choices", [range(1, 2048), range(300, 900, 2), range(1, 4), [683], [5, 700, 1025]]
)
def test_step_limited_search_packs_all_items_and_is_no_worse_than_best_fit(
    choices, max_steps
):
    sizes = random.Random(2).choices(choices, k=3000)
    bins = bin_completion.pack(sizes, 2047, max_steps)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert max(map(sum, bins)) <= 2047 and len(bins) <= len(
        bin_completion.best_fit_decreasing(sizes, 2047)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_match_tokenizer_on_edge_cases(spark, name):
    edge_case_texts = [
        "it's  <|endoftext|> x<|endoftext|>y",
        "ΟΔΟΣ ́a 'S \x1c 12.5%",
        "a " * 63,
        "a " * 64,
        " ",
    ]
    rows = (
        edge_case_rows(20_000)
        + list(enumerate(edge_case_texts))
        + [(50 + n, generate_text(n, n)) for n in range(60)]
    )
    pieces_df = packing.tokenize(
        make_corpus_df(spark, rows), resolve_tokenizer_uri(name), 64
    )
    packed_df = packing.pack_sequences(pieces_df, 64, shard_pieces=30)
    packed_rows = packed_df.collect()
    assert Counter((*row[:4], bytes(row.token_ids)) for row in packed_rows) == Counter(
        expected_pieces(rows, name, 64)
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(packed_rows, 64) == len(sequences)
    for row in packed_rows:
        assert (
            sequences[row.sequence_id].token_ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.token_ids
        )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(3)
    path = Path.from_uri(resolve_tokenizer_uri("word_bpe_49k.json"))
    parts = [*"aBİéßǅΣςя漢1.,!  \n\xa0\x1c\x85", "e\u0301", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5_000)]
    texts += [
        f"A{chr(code)}{suffix}"
        for code in range(0x21, 0x600)
        for suffix in ("", ".", "b!?")
    ]
    ids, offsets = encoder(path.read_bytes())(pa.array(texts))
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_duplicate_rows_are_distributed_across_shards_and_preserve_columns(spark):
    pieces_df = local_frame(
        spark, [(5, "mine", "mine")] * 600, "length long, number string, place string"
    )
    packed_rows = packing.pack_sequences(pieces_df, 20, shard_pieces=100).collect()
    assert 150 <= count_gapless_sequences(packed_rows, 20) <= 156
    assert Counter(row[:3] for row in packed_rows) == {(5, "mine", "mine"): 600}


@pytest.mark.parametrize("length", [None, 0, 21])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="1 to 20 tokens"):
        packing.pack_sequences(local_frame(spark, [(length,)], "length long"), 20)


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_plan(make_corpus_df(spark, [])).count() == 0


def test_query_packs_all_pieces_with_near_optimal_utilization(spark, datasets):
    packed_rows = queries.packed_pieces(spark, datasets["sf0.01"]).collect()
    expected = expected_pieces(
        table(datasets["sf0.01"], "documents", "text").items(),
        "word_bpe_49k.json",
        2048,
    )
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        count_gapless_sequences(packed_rows, 2048)
        <= sum(row.length for row in packed_rows) / 2048 + 2
    )
