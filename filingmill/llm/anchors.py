"""Co-locate all occurrences of a duplicate substring while shuffling little text.

Each minimum-length window has an *anchor*: the minimum hash of its k-grams (winnowing; Schleimer, Wilkerson and
Aiken, 2003). Identical windows have identical anchors, so if an anchor is unique to a document, so is its window.
Each shared anchor is assigned a partition key (``home``) derived from the text chunk where it first occurs. Adjacent
windows of duplicated text have the same partition key, so they are shuffled together as one passage.

Hash collisions only cause extra text to be shuffled.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.llm import batches

# Texts are hash-partitioned into blocks of about this size, and anchors into the same number of buckets.
BLOCK_TEXT_BYTES = 6 * 2**20
# Maximum windows per chunk or passage, so that long documents do not cause partition skew.
STRETCH = 8192
HASH_BATCH_SIZE = 2**15
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_candidate_passages(texts_df: DataFrame, min_length: int) -> DataFrame:
    """Find passages of ``text`` (binary) that may share a ``min_length``-byte substring with a text of another ``rank``.

    Returns ``rank``, ``digest``, ``start``, ``home`` and ``text``. Each window belongs to at most one passage of its
    text, and passages containing the same window share a partition key (``home``). Anchors are deduplicated within
    each block before the shuffle, so large groups of duplicates do not skew the buckets.
    """
    counts_df = texts_df.groupBy(
        "rank", "digest", F.length("text").alias("size")
    ).count()
    n_bytes, max_count = counts_df.agg(F.sum("size"), F.max("count")).first()
    if max_count != 1:
        texts_df = texts_df.distinct()
    extractor = _AnchorExtractor(
        min_length, math.ceil((n_bytes or 1) / BLOCK_TEXT_BYTES), STRETCH
    )
    # Both passes over the blocks reuse the same shuffle output.
    block_id = F.pmod(F.xxhash64("rank", "digest"), F.lit(extractor.n_buckets))
    blocks = texts_df.withColumn("block", block_id).groupBy("block")
    occurrences_df = blocks.applyInArrow(
        lambda block: extractor.first_sightings(block),
        "bucket long, block long, hashes array<int>, ranks array<long>, stretches array<int>, shared array<boolean>",
    )
    assignments_df = occurrences_df.groupBy("bucket").applyInArrow(
        _assign_anchor_partitions, "block long, anchors array<long>, homes array<long>"
    )
    return blocks.cogroup(assignments_df.groupBy("block")).applyInArrow(
        lambda block, assignments: extractor.passages(block, assignments),
        "rank long, digest long, start long, home long, text binary",
    )


class _Segments(NamedTuple):
    """Runs of windows with the same anchor, each a text index and a half-open range of window start offsets."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class _AnchorExtractor:
    """Extracts anchors, each encoded as an int64 with its bucket in the high 32 bits and its hash in the low 32 bits."""

    min_length: int
    n_buckets: int
    stretch: int

    def first_sightings(self, block: pa.Table) -> pa.Table:
        """Return each anchor's first occurrence in a block and whether its texts share the anchor; one row per bucket."""
        block = block.sort_by("rank")
        segments = self._segments(*batches.text_bytes(block["text"].combine_chunks()))
        ranks = block["rank"].to_numpy()[segments.text]
        order = np.argsort(segments.anchor)
        group_starts = batches.run_offsets(segments.anchor[order])[:-1]
        first_idx, is_shared = np.minimum.reduceat(order, group_starts), np.zeros(
            len(order), bool
        )
        is_shared[first_idx] = (
            ranks[first_idx] != ranks[np.maximum.reduceat(order, group_starts)]
        )
        # Preserve text order within each bucket so the ranks compress well.
        first_idx = (
            np.sort(segments.anchor[first_idx] >> 32 << 32 | first_idx) & 0xFFFFFFFF
        )
        buckets = segments.anchor[first_idx] >> 32
        bounds = batches.run_offsets(buckets)
        list_columns = {
            "hashes": segments.anchor.astype(np.int32),
            "ranks": ranks,
            "stretches": (segments.start // self.stretch).astype(np.int32),
            "shared": is_shared,
        }
        arrays = {
            name: batches.list_array(values[first_idx], bounds)
            for name, values in list_columns.items()
        }
        block_ids = pa.repeat(block["block"][0], len(bounds) - 1)
        return pa.table({"bucket": buckets[bounds[:-1]], "block": block_ids, **arrays})

    def passages(self, block: pa.Table, assignments: pa.Table) -> pa.Table:
        """Extract runs of windows whose anchors are shared and have the same partition key."""
        data, offsets = batches.text_bytes(block["text"].combine_chunks())
        segments = self._segments(data, offsets)
        match_idx = (
            pc.index_in(
                segments.anchor, value_set=pc.list_flatten(assignments["anchors"])
            )
            .fill_null(-1)
            .to_numpy()
        )
        partition_keys = np.append(pc.list_flatten(assignments["homes"]).to_numpy(), 0)[
            match_idx
        ]
        bounds = batches.run_offsets(
            segments.text,
            segments.start // self.stretch,
            match_idx >= 0,
            partition_keys,
        )
        is_shared = match_idx[bounds[:-1]] >= 0
        first_idx = bounds[:-1][is_shared]
        last_idx = bounds[1:][is_shared] - 1
        text_idx = segments.text[first_idx]
        starts = segments.start[first_idx]
        lengths = segments.end[last_idx] - starts + self.min_length - 1
        content = batches.substrings(data, offsets[text_idx] + starts, lengths)
        doc_keys = {name: block[name].take(text_idx) for name in ("rank", "digest")}
        return pa.table(
            {
                **doc_keys,
                "start": starts,
                "home": partition_keys[first_idx],
                "text": content,
            }
        )

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> _Segments:
        n_windows = np.maximum(np.diff(offsets) - self.min_length + 1, 0)
        n_chunks = -(-n_windows // self.stretch)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            np.repeat(offsets[:-1], n_chunks)
            + batches.concat_ranges(0, n_chunks) * self.stretch
        ] = True
        is_boundary[offsets[:-1] + n_windows] = True
        padded = np.pad(data, (1, self.min_length))
        hashes = []
        for batch_start in range(0, len(is_boundary), HASH_BATCH_SIZE):
            min_hashes = _window_min_hashes(
                padded[batch_start : batch_start + HASH_BATCH_SIZE + self.min_length],
                self.min_length,
            )
            is_boundary[batch_start : batch_start + HASH_BATCH_SIZE] |= (
                min_hashes[1:] != min_hashes[:-1]
            )
            hashes.append(
                min_hashes[1:][is_boundary[batch_start : batch_start + HASH_BATCH_SIZE]]
            )
        starts = np.flatnonzero(is_boundary)
        first_idx = np.searchsorted(starts, offsets[:-1])
        counts = np.searchsorted(starts, offsets[:-1] + n_windows) - first_idx
        valid_idx = batches.concat_ranges(first_idx, counts)
        text_idx = batches.segment_ids(counts)
        mixed = _mix_hashes(np.concatenate(hashes)[valid_idx])
        anchors = ((mixed >> 32) % self.n_buckets << 32 | mixed & 0xFFFFFFFF).view(
            np.int64
        )
        return _Segments(
            text_idx,
            starts[valid_idx] - offsets[text_idx],
            starts[valid_idx + 1] - offsets[text_idx],
            anchors,
        )


def _window_min_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, with k up to 2/3 of ``length``. Hashes and minima are built by doubling."""
    hashes = _mix_hashes(np.arange(1, 257, dtype=np.uint64))[data]
    width = 1
    while 3 * width <= length:
        multiplier = _mix_hashes(np.array([width], np.uint64)) | 1
        hashes = hashes[:-width] * multiplier + hashes[width:]
        width = 2 * width
    span = 1
    while step := min(span, length - width + 1 - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 31) * HASH_MULTIPLIER
    return values ^ values >> 31


def _assign_anchor_partitions(bucket: pa.Table) -> pa.Table:
    """Return the shared anchors in this bucket and their partition keys, grouped by block."""
    hashes, ranks, chunk_ids, is_shared = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("hashes", "ranks", "stretches", "shared")
    )
    order = np.sort(hashes.astype(np.int64) << 32 | np.arange(len(hashes))) & 0xFFFFFFFF
    bounds = batches.run_offsets(hashes[order])
    anchor_ids = np.empty_like(order)
    anchor_ids[order] = batches.segment_ids(np.diff(bounds))

    def min_per_anchor(values: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(values[order], bounds[:-1])[anchor_ids]

    first_rank = min_per_anchor(ranks)
    first_chunk = min_per_anchor(
        np.where(ranks == first_rank, chunk_ids, np.iinfo(np.int32).max)
    )
    shared_idx = np.flatnonzero(~min_per_anchor((ranks == first_rank) & ~is_shared))
    anchors = bucket["bucket"][0].as_py() << 32 | hashes[shared_idx].view(
        np.uint32
    ).astype(np.int64)
    partition_keys = (
        _mix_hashes(first_rank[shared_idx].view(np.uint64)).view(np.int64)
        + first_chunk[shared_idx]
    )
    block_offsets = np.searchsorted(
        shared_idx,
        batches.lengths_to_offsets(pc.list_value_length(bucket["hashes"]).to_numpy()),
    )
    arrays = {
        "anchors": batches.list_array(anchors, block_offsets),
        "homes": batches.list_array(partition_keys, block_offsets),
    }
    return pa.table({"block": bucket["block"], **arrays}).filter(
        np.diff(block_offsets) > 0
    )
