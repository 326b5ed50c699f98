"""Encode batches of text as token ids, caching the ids of repeated words when the tokenizer allows it."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from filingmill.llm import batches

WORDS_PER_CALL = 256
# Never occurs inside a word, so it can be registered as a special token to delimit each word's ids.
SEPARATOR = "\n"
# Latin, Greek or Cyrillic letters with optional trailing punctuation. İ is excluded because its lowercase form
# ends in a combining mark.
PLAIN_WORD_PATTERN = (
    r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏα-ωЀ-џ]+)(?P<marks>[!#$%&*,.:;?]*)\z"
)
# Per-word and full-text encoding of this string match only if the tokenizer ignores whitespace and case, and splits
# letters from punctuation.
PROBE_TEXT = (
    " It's  two\twords,\r\n\nor 12 3?\x0b\x0c(Über-all) So FAR... Déjà!#$%&*:;? "
)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def encoder(tokenizer_json: bytes) -> Encoder:
    """Build a function that maps texts to concatenated token ids and offsets, given a ``tokenizers`` JSON file."""
    tokenizer = _load_tokenizer(tokenizer_json)
    expected_ids = _encode_text(tokenizer, PROBE_TEXT)
    word_encoder = _CachingWordEncoder(tokenizer)
    can_cache_words = np.array_equal(
        word_encoder(pa.array([PROBE_TEXT]))[0], expected_ids
    )
    return (
        word_encoder
        if can_cache_words
        else partial(_encode_full_texts, _load_tokenizer(tokenizer_json))
    )


class _CachingWordEncoder:
    """Caches token ids per word and per letter sequence, so capitalised and punctuated variants reuse an encoding."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.add_special_tokens([SEPARATOR])
        self._tokenizer = tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._ends_word = np.array(
            [bool(suffix and token and token.endswith(suffix)) for token in tokens]
        )
        self._letters = batches.WordCache(self._encode_letters)
        self._others = batches.WordCache(self._encode_anything)
        self._words = batches.WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = batches.split_words(*batches.text_bytes(texts))
        ids, word_offsets = batches.list_values(self._words.look_up(words.values))
        return ids, word_offsets[words.text_offsets]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(
            words.cast(pa.string()), PLAIN_WORD_PATTERN
        ).flatten()
        prefixes = self._letters.look_up(
            pc.ascii_lower(letters.drop_null()).cast(pa.binary())
        )
        suffixes = self._others.look_up(
            pc.coalesce(punctuation.cast(pa.binary()), words)
        )
        word_indices = np.concatenate(
            [np.flatnonzero(letters.is_valid()), np.arange(len(words))]
        )
        ids, offsets = batches.list_values(
            pa.concat_arrays([prefixes, suffixes]).take(
                np.argsort(word_indices, kind="stable")
            )
        )
        return batches.list_array(
            ids, offsets[batches.lengths_to_offsets(np.bincount(word_indices))]
        )

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        """Encode letter-only words, skipping separators when the end-of-word token count matches the word count."""
        parts = []
        for chunk in _chunk_words(words):
            ids = _encode_text(self._tokenizer, _join_words(chunk, " "))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            is_aligned = len(ends) == len(chunk)
            parts.append(
                batches.list_array(ids, np.append(0, ends))
                if is_aligned
                else self._encode_anything(chunk)
            )
        return pa.concat_arrays(parts)

    def _encode_anything(self, words: pa.Array) -> pa.Array:
        ids = np.concatenate(
            [
                _encode_text(self._tokenizer, _join_words(chunk, SEPARATOR))
                for chunk in _chunk_words(words)
            ]
        )
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(SEPARATOR))
        return batches.list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def _load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return batches.list_values(
        pa.array([_encode_text(tokenizer, text) for text in texts.to_pylist()])
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _chunk_words(words: pa.Array) -> Iterator[pa.Array]:
    return (
        words[start : start + WORDS_PER_CALL]
        for start in range(0, max(len(words), 1), WORDS_PER_CALL)
    )


def _join_words(words: pa.Array, terminator: str) -> str:
    return (
        terminator.encode().join([*words.to_numpy(zero_copy_only=False), b""]).decode()
    )
