"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingmill.llm import batches, columns
from filingmill.llm.linking import compute_spanning_edges, with_components
from filingmill.operators.joins import lookup_join
from filingmill.session import settings
from filingmill.storage.scratch import materialize, materialize_and_count

# Maximum bucket size for pairwise comparison. Larger buckets are split without losing any matches.
BUCKET_SIZE = 1024
HASH_BATCH_SIZE = 2**15
HASH_SEED = 42
BUCKET_KEYS = ("mask", "bits")


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, *, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased and every occurrence of a shingle counts. Text with fewer than ``shingle_words`` words
    forms a single shingle. Text that is null or has no words gets fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return docs.withColumn(
        "fingerprint",
        compute_fingerprints(columns.null_to_empty(text_col).cast("binary")),
    )


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: the id, ``fingerprint`` and ``component_id`` (the group's smallest id). The search is
    exact. Other input columns are ignored. Null and empty texts have fingerprint zero, so they share a group. Rows
    with null or duplicate ids are linked normally; a group with only null ids has a null ``component_id``.
    """
    grouped = _assign_components(docs, max_distance, shingle_words, id_col, text_col)
    return grouped.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("component.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    Ties are broken by text hash. Rows with the same id and text are deduplicated to a single row.
    """
    grouped = _assign_components(docs, max_distance, shingle_words, id_col, text_col)
    canonical_keys = (
        grouped.filter(F.col("key") == F.col("component")).groupBy("key").count()
    )
    canonical_keys, n_duplicate_keys = materialize_and_count(
        canonical_keys, F.col("count") > 1
    )
    canonical_col = columns.unique_column_name(docs, "first")
    deduped = columns.attach(
        docs, columns.row_key(id_col, text_col), canonical_keys, canonical_col, "inner"
    )
    if n_duplicate_keys:
        is_duplicate = F.col(canonical_col)["count"] > 1
        deduped = deduped.filter(~is_duplicate).union(
            deduped.filter(is_duplicate).dropDuplicates([canonical_col])
        )
    return deduped.drop(canonical_col)


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all fingerprints within ``max_distance`` bits, directly or transitively.

    The input must be materialized and unique on ``fingerprint``. Edge endpoints are ``node`` values.
    """
    if not 0 <= max_distance < BUCKET_SIZE.bit_length():
        raise ValueError(
            f"The distance must be from 0 to {BUCKET_SIZE.bit_length() - 1} bits"
        )
    members = F.collect_list(F.struct("fingerprint", "node")).alias("members")
    buckets = (
        _build_candidate_buckets(fingerprints, max_distance)
        .groupBy(*BUCKET_KEYS)
        .agg(members)
        .filter(F.size("members") > 1)
    )
    node_type = fingerprints.schema["node"].dataType
    return buckets.select(F.sort_array("members").alias("members")).mapInArrow(
        partial(_verify_candidates, max_distance=max_distance),
        StructType().add("a", node_type).add("b", node_type),
    )


def _assign_components(
    docs: DataFrame, max_distance: int, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component`` per row. Fingerprints are deduplicated before the search."""
    texts = docs.select(
        columns.row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    with settings(docs.sparkSession, batches.ARROW_BATCH_CONF):
        fingerprints = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("node"))
    )
    components = with_components(nodes, find_near_duplicate_edges(nodes, max_distance))
    return lookup_join(
        fingerprints, materialize(components.drop("node")), ["fingerprint"]
    )


def _build_candidate_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign fingerprints to bounded-size buckets so that every pair within ``max_distance`` shares a bucket.

    Two fingerprints within Hamming distance k match on at least one of k + 1 blocks. This also holds for the unmasked
    bits within a bucket, so oversized buckets are split recursively until too few bits remain to exceed the size limit.
    """
    pending, masks, bucket_dfs = (
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        mask_lookup = F.create_map(
            *(
                F.lit(item)
                for mask in masks
                for item in (mask, _expand_mask(mask, max_distance))
            )
        )
        expanded_masks = mask_lookup.cast("map<long, array<long>>")[F.col("mask")]
        entries = pending.select(
            "fingerprint", "node", F.explode(expanded_masks).alias("mask")
        )
        entries = entries.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialize(
            entries.groupBy(*BUCKET_KEYS)
            .count()
            .filter(F.col("count") > BUCKET_SIZE)
            .drop("count")
        )
        masks = oversized.agg(F.collect_set("mask")).first()[0]
        if masks:
            pending = materialize(
                lookup_join(entries, oversized, BUCKET_KEYS, "left_semi")
            )
            entries = lookup_join(entries, oversized, BUCKET_KEYS, "left_anti")
        bucket_dfs.append(entries)
    return reduce(DataFrame.unionByName, bucket_dfs)


def _expand_mask(mask: int, max_distance: int) -> list[int]:
    """Split the unmasked bits into ``max_distance + 1`` blocks and return ``mask`` ORed with each block."""
    bits = np.int64(1) << np.arange(64)
    return [
        mask | int(block.sum())
        for block in np.array_split(bits[bits & mask == 0], max_distance + 1)
    ]


def _verify_candidates(
    buckets: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in buckets:
        members = batch["members"].flatten()
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        roots = np.arange(len(members))
        for start, end in pairwise(
            batches.lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            bucket = fingerprints[start:end]
            adjacency = np.bitwise_count(bucket[:, None] ^ bucket) <= max_distance
            if np.count_nonzero(adjacency) > len(bucket):
                roots[start:end] = start + compute_spanning_edges(adjacency)[1]
        non_root_indices = np.flatnonzero(roots != np.arange(len(roots)))
        nodes = members.field("node")
        yield pa.record_batch(
            {
                "a": nodes.take(non_root_indices),
                "b": nodes.take(roots[non_root_indices]),
            }
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash. ``bytes.lower`` and ``bytes.split`` are ASCII-only, as the fingerprint requires."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()
