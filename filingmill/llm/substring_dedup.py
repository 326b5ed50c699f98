"""Exact substring deduplication across documents, using bounded-size suffix arrays.

No global index of the corpus is built. ``anchors`` assigns all occurrences of a window the same partition key
(``home``), keys are hashed into shards, and each shard finds duplicate windows with its own Burrows-Wheeler transform.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.llm import anchors, batches, burrows_wheeler, columns
from filingmill.operators.joins import lookup_join
from filingmill.storage.scratch import materialize, materialize_and_count, materialized

# Target bytes of text per shard. Partition keys with more than twice this amount are salted.
SHARD_BYTES = 2**18
MAX_RANK = 2**63 - 1
DOCUMENT_KEYS = ("rank", "digest")


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Remove every window of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Matches are computed on the original input and never span documents. Repeats within a document are ignored. Adds
    ``n_bytes``, ``removed_runs`` (maximal byte ranges, end exclusive) and ``kept_bytes``, overwriting input columns
    with those names. ``kept_bytes`` is binary because a removed range may split a multi-byte character.

    Ids must be integers. Null text is treated as empty, and a null id sorts last. Rows with the same id are not
    deduplicated against each other, so exact duplicate rows get the same result.
    """
    if min_length < 1:
        raise ValueError("The minimum length must be at least one byte")
    content = columns.null_to_empty(text_col).cast("binary")
    rank = F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_RANK)).alias("rank")
    digest = F.xxhash64(text_col).alias("digest")
    passages = anchors.find_candidate_passages(
        docs.select(rank, digest, content.alias("text")), min_length
    )
    with materialized(
        passages.withColumn("n_bytes", F.length("text"))
    ) as stored_passages:
        spans = _find_repeated_spans(stored_passages, min_length).groupBy(
            F.struct(*DOCUMENT_KEYS).alias("key")
        )
        merged_spans = columns.merge_spans(F.collect_set(F.struct("start", "end")))
        removals = materialize(spans.agg(merged_spans.alias("runs")))
    match_col = columns.unique_column_name(docs, "found")
    runs = F.coalesce(F.col(match_col)["runs"], F.array())
    output_cols = {
        "n_bytes": F.length(content).cast("long"),
        "removed_runs": runs,
        "kept_bytes": _remove_byte_ranges(content, runs),
    }
    return (
        columns.attach(docs, F.struct(rank, digest), removals, match_col)
        .withColumns(output_cols)
        .drop(match_col)
    )


def _find_repeated_spans(passages: DataFrame, min_length: int) -> DataFrame:
    """Return the ``start`` and ``end`` of each run of windows that also occur in a lower-ranked document.

    Skewed keys are salted across dedicated shards. Each shard finds its local duplicates and emits the remaining
    windows for a global aggregation to resolve. Few windows remain, because a skewed key holds many copies of a small
    amount of text.
    """
    n_shards = math.ceil((passages.agg(F.sum("n_bytes")).first()[0] or 1) / SHARD_BYTES)
    salt_counts = passages.groupBy("home").agg(
        F.ceil(F.sum("n_bytes") / (2 * SHARD_BYTES)).alias("n_salts")
    )
    skewed_keys, n_skewed_keys = materialize_and_count(
        salt_counts.filter(F.col("n_salts") > 1)
    )
    is_salted = F.col("n_salts").isNotNull()
    salted_key = F.xxhash64(
        "home", F.pmod(F.xxhash64(*DOCUMENT_KEYS, "start"), "n_salts")
    )
    shard = F.when(is_salted, salted_key).otherwise(
        F.pmod(F.xxhash64("home"), F.lit(n_shards))
    )
    sharded_passages = lookup_join(passages, skewed_keys, ["home"], "left").select(
        *DOCUMENT_KEYS,
        "start",
        "text",
        is_salted.alias("is_split"),
        shard.alias("shard")
    )
    spans = sharded_passages.groupBy("is_split", "shard").applyInArrow(
        lambda table: _search_shard(table, min_length),
        "rank long, digest long, start int, end int, unsettled binary",
    )
    if not n_skewed_keys:
        return spans.drop("unsettled")
    spans = materialize(spans)
    unresolved = spans.filter(F.col("unsettled").isNotNull())
    rank_bounds = unresolved.groupBy("unsettled").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    shared_windows = materialize(
        rank_bounds.filter(F.col("first") < F.col("last")).drop("last")
    )
    duplicates = (
        lookup_join(unresolved, shared_windows, ["unsettled"])
        .filter(F.col("rank") > F.col("first"))
        .drop("first")
    )
    return (
        spans.filter(F.col("unsettled").isNull())
        .unionByName(duplicates)
        .drop("unsettled")
    )


def _search_shard(shard: pa.Table, min_length: int) -> pa.Table:
    """Return the duplicate spans in a shard's passages, plus the unresolved windows if the shard is salted."""
    ranks = shard["rank"].to_numpy()
    starts = shard["start"].to_numpy()
    # Index identical passages once, under their minimum rank.
    encoded = shard["text"].combine_chunks().dictionary_encode()
    dict_indices = encoded.indices.to_numpy()
    passage_min_ranks = np.full(len(encoded.dictionary), MAX_RANK)
    np.minimum.at(passage_min_ranks, dict_indices, ranks)
    data, offsets = batches.text_bytes(encoded.dictionary)
    window_min_ranks = burrows_wheeler.min_owner_per_window(
        data, offsets, passage_min_ranks, min_length
    )

    n_windows = np.diff(offsets)[dict_indices] - min_length + 1
    passage_ids = batches.segment_ids(n_windows)
    positions = batches.concat_ranges(offsets[dict_indices], n_windows)
    is_duplicate = window_min_ranks[positions] < ranks[passage_ids]

    def build_spans(
        first_window: np.ndarray, run_length: np.ndarray | int, unresolved: pa.Array
    ) -> pa.Table:
        rows = passage_ids[first_window]
        start = starts[rows] + positions[first_window] - offsets[dict_indices[rows]]
        bounds = {
            "start": start.astype(np.int32),
            "end": (start + run_length + min_length - 1).astype(np.int32),
        }
        return pa.table(
            {name: shard[name].take(rows) for name in DOCUMENT_KEYS}
            | bounds
            | {"unsettled": unresolved}
        )

    runs = batches.run_offsets(passage_ids, is_duplicate)
    is_removed = is_duplicate[runs[:-1]]
    results = [
        build_spans(
            runs[:-1][is_removed],
            np.diff(runs)[is_removed],
            pa.nulls(is_removed.sum(), pa.binary()),
        )
    ]
    if shard["is_split"][0].as_py():
        retained = np.flatnonzero(~is_duplicate)
        results.append(
            build_spans(
                retained,
                1,
                batches.substrings(
                    data, positions[retained], np.full(len(retained), min_length)
                ),
            )
        )
    return pa.concat_tables(results)


def _remove_byte_ranges(content: Column, ranges: Column) -> Column:
    """Remove the given byte ranges from ``content``.

    Spark cannot concatenate an array of binary values, so the parts are cast to string and back. The casts do not
    change the bytes.
    """

    def concat_retained_bytes(data: Column) -> Column:
        gaps = columns.gaps_between(ranges, F.length(data))
        parts = F.transform(
            gaps,
            lambda gap: data.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            ),
        )
        return F.concat_ws("", parts).cast("binary")

    return columns.let(content, concat_retained_bytes)
