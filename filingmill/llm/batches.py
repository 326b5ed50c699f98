"""Array helpers for processing Arrow batches inside Spark tasks."""

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process about this much text at a time, which bounds memory usage regardless of batch size.
BLOCK_BYTES = 2 * 2**20
# Spark's default batches are much larger, and a task holds several copies of each outside the JVM heap.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": BLOCK_BYTES}


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def block_bounds(sizes: np.ndarray, block_size: int) -> Iterator[tuple[int, int]]:
    """Return row ranges whose total size is at most ``block_size`` plus one row."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // block_size).tolist())


def iter_text_blocks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], block_size: int = BLOCK_BYTES
) -> Iterator[Rows]:
    """Split text arrays, or record batches with a ``text`` column, into blocks of whole rows. Text must be non-null."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        for start, end in block_bounds(pc.binary_length(texts).to_numpy(), block_size):
            yield batch[start:end]
            pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Release unused memory after a task. The Python worker is reused and counts against the executor's memory limit."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # glibc retains freed pages until malloc_trim is called. Other C libraries do not provide this function.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes and their offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy byte ranges, which may overlap, into an Arrow binary array."""
    parts = [
        data[concat_ranges(starts[start:end], lengths[start:end])]
        for start, end in block_bounds(lengths, BLOCK_BYTES)
    ]
    return binary_array(np.concatenate([data[:0], *parts]), lengths_to_offsets(lengths))


def list_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric Arrow list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``list_values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class WordBatch(NamedTuple):
    """Words and their offsets for a block of texts."""

    values: pa.Array
    starts: np.ndarray
    text_offsets: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> WordBatch:
    """Split texts on ASCII whitespace. ``starts`` holds byte offsets into ``data``; ``text_offsets`` holds word offsets."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordBatch(
        binary_array(data[in_word], lengths_to_offsets(ends - starts)),
        starts,
        np.searchsorted(starts, offsets),
    )


class WordCache:
    """Memoizes an expensive function per distinct word. The cache is cleared once it exceeds ``max_words``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_words: int = 600_000
    ):
        self._compute = compute
        self._max_words = max_words
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing and caching any misses."""
        if len(self._words) > self._max_words:
            self._words, self._results = self._words[:0], self._results[:0]
        encoded = words.dictionary_encode()
        # Build the hash table from the block's words, which are far fewer than the cached words.
        hits = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        new_words = encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, self._compute(new_words)])
        return self._results.take(cache_idx).take(encoded.indices)
