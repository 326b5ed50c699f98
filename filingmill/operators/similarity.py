"""An exact Jaccard set-similarity self-join that avoids comparing all pairs.

With tokens sorted by ascending frequency, two similar sets must share several tokens in their prefixes
(prefix filtering; Xiao et al., 2008). Candidates are joined on triples of those tokens, which are far more selective
than single tokens (Wang et al., 2016), pruned with a 64-bit bitmap filter (Sandes et al., 2020) and then verified.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.functions.hashing import single_bit_mask
from filingmill.operators.joins import find_hot_keys, lookup_join, tiled_join
from filingmill.storage.scratch import materialize

TOKEN_BITS = 20
# Triples are generated within token classes, one class per this many tokens, to keep their count linear in set size.
TOKENS_PER_CLASS = 32
# A triple shared by this many sets is a hot key, and its matches are distributed with a tiled join.
HOT_TRIPLE_SETS = 2_000
HOT_TRIPLE_SALT_BUCKETS = 16


def find_similar_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return all item pairs with ``a`` < ``b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``items`` must have one row per ``item``, with ``tokens`` holding distinct integers in ``[0, 2 ** TOKEN_BITS)``.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("The threshold must lie between 0.5 and 1")
    sets = _sort_tokens_by_frequency(items)
    pairs = materialize(
        _generate_candidate_pairs(sets, Fraction(threshold).limit_denominator())
    )
    for suffix in "ab":
        lookup_df = sets.select(
            *(
                F.col(name).alias(f"{name}_{suffix}")
                for name in ("id", "item", "tokens")
            )
        )
        pairs = lookup_join(pairs, lookup_df, [f"id_{suffix}"])
    overlap = F.size(F.array_intersect("tokens_a", "tokens_b"))
    scored_pairs = pairs.select(
        F.least("item_a", "item_b").alias("a"),
        F.greatest("item_a", "item_b").alias("b"),
        (overlap / (F.size("tokens_a") + F.size("tokens_b") - overlap)).alias(
            "similarity"
        ),
    )
    return scored_pairs.filter(F.col("similarity") >= threshold)


def _sort_tokens_by_frequency(items: DataFrame) -> DataFrame:
    """Sort each set's tokens by frequency, add ``id``, ``size`` and ``bitmap``, and materialize the result."""
    item_tokens = materialize(items).select("item", F.explode("tokens").alias("token"))
    tokens_with_counts = lookup_join(
        item_tokens, materialize(item_tokens.groupBy("token").count()), ["token"]
    )
    sets = tokens_with_counts.groupBy("item").agg(
        F.sort_array(
            F.collect_list(F.shiftleft("count", TOKEN_BITS) + F.col("token"))
        ).alias("tokens"),
        F.count("*").cast("int").alias("size"),
        F.bit_xor(single_bit_mask(F.hash("token"))).alias("bitmap"),
    )
    return materialize(sets.withColumn("id", F.monotonically_increasing_id()))


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``id_a``, ``id_b`` pairs that share a prefix triple and pass the size and bitmap filters."""
    size = F.col("size")
    # The overlap of two similar sets is at least this fraction of the sum of their sizes.
    overlap_ratio = threshold / (1 + threshold)
    # A pair uses the token classes of its smaller set, so the larger side covers every size tier that set can have.
    tiers = F.explode(
        F.sequence(_size_tier(_min_overlap(size, threshold)), _size_tier(size))
    )
    smaller_side = _hash_prefix_triples(
        sets.withColumn("tier", _size_tier(size)),
        _min_overlap(2 * size, overlap_ratio),
        "a",
    )
    larger_side = _hash_prefix_triples(
        sets.withColumn("tier", tiers), _min_overlap(size, threshold), "b"
    )

    # Force a sort-merge join: Spark estimates the triples' size from the much smaller sets and might broadcast them.
    smaller_side = smaller_side.hint("merge")
    is_hot = find_hot_keys(smaller_side, ["triple"], HOT_TRIPLE_SETS)
    if is_hot is None:
        matches = smaller_side.join(larger_side, "triple")
    else:
        matches = tiled_join(
            smaller_side,
            larger_side,
            ["triple"],
            F.when(is_hot, HOT_TRIPLE_SALT_BUCKETS).otherwise(1),
        )
    size_a, size_b = F.col("size_a"), F.col("size_b")
    max_hamming_distance = (
        size_a + size_b - 2 * _min_overlap(size_a + size_b, overlap_ratio)
    )
    candidates = matches.filter(
        (
            F.bit_count(F.col("bitmap_a").bitwiseXOR(F.col("bitmap_b")))
            <= max_hamming_distance
        )
        & (size_b - size_a).between(0, max_hamming_distance)
        & ((size_a < size_b) | (F.col("id_a") < F.col("id_b")))
    )
    return candidates.select("id_a", "id_b").distinct()


def _hash_prefix_triples(sets: DataFrame, min_overlap: Column, end: str) -> DataFrame:
    """Hash the token triples in each set's prefix. With c classes, any 2c + 1 shared tokens have three in one class."""
    n_classes = F.call_function("shiftleft", F.lit(1), F.col("tier"))
    # Pad every set with the same two sentinel tokens so that even a single-token set yields a triple.
    padded_tokens = F.concat("tokens", F.array(F.lit(-1), F.lit(-2)))
    df = sets.withColumn(
        "prefix",
        F.slice(padded_tokens, 1, F.col("size") - min_overlap + 2 * n_classes + 1),
    )
    df = df.withColumn("class", F.explode(F.sequence(F.lit(0), n_classes - 1)))
    df = df.withColumn(
        "rest",
        F.filter(
            "prefix", lambda token: F.pmod(F.hash(token), n_classes) == F.col("class")
        ),
    )
    for name in ("first", "second", "third"):
        df = df.select("*", F.posexplode("rest").alias("index", name))
        df = df.withColumn(
            "rest", F.slice("rest", F.col("index") + 2, F.size("rest"))
        ).drop("index")
    triple_hash = F.xxhash64("tier", "first", "second", "third").alias("triple")
    return df.select(
        triple_hash,
        *(F.col(name).alias(f"{name}_{end}") for name in ("id", "size", "bitmap")),
    )


def _size_tier(size: Column) -> Column:
    return F.greatest(F.ceil(F.log2(size / TOKENS_PER_CLASS)), F.lit(0)).cast("int")


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    return F.ceil(size.cast("bigint") * ratio.numerator / ratio.denominator).cast("int")
