"""Split texts into passages and extract vocabulary-free features from each passage."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from filingmill.llm import batches

PASSAGE_BYTES = 512
PASSAGE_BATCH_SIZE = 1024

# ASCII character classes. Two implicit classes follow: all other ASCII characters, then non-ASCII bytes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    "!?",
    "'\"():;-",
)
N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 2
N_WORD_LENGTHS = 12
N_WORD_BUCKETS = 64
N_FEATURES = N_CHARACTER_CLASSES**2 + N_WORD_LENGTHS + N_WORD_BUCKETS + 3


def extract_features(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the passage count per text and an iterator over batches of passage feature rows.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``, so every byte is in exactly one passage.
    """
    data, offsets = batches.text_bytes(texts)
    lengths = np.diff(offsets)
    n_passages = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    text_ids = batches.segment_ids(n_passages)
    bounds = np.append(
        offsets[text_ids]
        + batches.concat_ranges(0, n_passages)
        * lengths[text_ids]
        // n_passages[text_ids],
        len(data),
    )
    blocks = (
        bounds[start : start + PASSAGE_BATCH_SIZE + 1]
        for start in range(0, len(text_ids), PASSAGE_BATCH_SIZE)
    )
    return n_passages, (
        _compute_features(data[block[0] : block[-1]], block - block[0])
        for block in blocks
    )


def _compute_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a square-root-transformed feature vector for each passage.

    Features are the relative frequencies of character class bigrams, word lengths, word hash buckets and repeated
    words, plus the normalized passage length.
    """
    n_bytes = np.diff(offsets)
    words = batches.split_words(data, offsets)
    n_words = np.diff(words.text_offsets)
    passage_ids = batches.segment_ids(n_words)
    hashes, word_lengths = _hash_words(words.values)

    byte_classes = _build_byte_class_table()[data]
    prev_classes = np.roll(byte_classes, 1)
    prev_classes[offsets[:-1][n_bytes > 0]] = CHARACTER_CLASSES.index(" \t")
    word_keys = passage_ids << 32 | hashes
    sorted_keys = np.sort(word_keys)
    features = [
        _category_frequencies(
            batches.segment_ids(n_bytes),
            prev_classes * N_CHARACTER_CLASSES + byte_classes,
            N_CHARACTER_CLASSES**2,
            n_bytes,
        ),
        _category_frequencies(
            passage_ids,
            np.minimum(word_lengths, N_WORD_LENGTHS) - 1,
            N_WORD_LENGTHS,
            n_words,
        ),
        _category_frequencies(
            passage_ids, hashes % N_WORD_BUCKETS, N_WORD_BUCKETS, n_words
        ),
        _category_frequencies(
            passage_ids[1:][word_keys[1:] == word_keys[:-1]], 0, 1, n_words
        ),
        _category_frequencies(
            passage_ids[1:][sorted_keys[1:] == sorted_keys[:-1]], 0, 1, n_words
        ),
        n_bytes[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features))


def _category_frequencies(
    passage_ids: np.ndarray,
    category: np.ndarray | int,
    n_categories: int,
    totals: np.ndarray,
) -> np.ndarray:
    counts = np.bincount(
        passage_ids * n_categories + category, minlength=len(totals) * n_categories
    )
    return counts.reshape(-1, n_categories) / np.maximum(totals, 1)[:, None]


def _build_byte_class_table() -> np.ndarray:
    table = np.repeat(
        np.array([N_CHARACTER_CLASSES - 2, N_CHARACTER_CLASSES - 1], np.uint8), 128
    )
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        table[list(characters.encode())] = class_id
    return table


def _hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 32-bit hash and byte length. Hashes are deterministic across processes."""
    data, offsets = batches.text_bytes(words)
    lengths = np.diff(offsets)
    multipliers = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.add.reduceat(
        data * multipliers[batches.concat_ranges(0, lengths) & 63], offsets[:-1]
    )
    return (sums >> 32).astype(np.int64), lengths
