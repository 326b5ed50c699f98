"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

Each value sets a few bits within one 64-bit word (a blocked Bloom filter; Putze, Sanders and Singler, 2007).
The filter is built with an aggregation and probed with a single lookup.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.functions.hashing import single_bit_mask

FILTER_SCHEMA = "word bigint, bits bigint, n_words bigint"

# Four values per word and six bits per value give a false positive rate of about 0.4%.
VALUES_PER_WORD = 4
BITS_PER_VALUE = 6
# Maximum number of words in a broadcast filter (an 8 MiB bit array).
MAX_BROADCAST_WORDS = 2**20


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter from the column's non-null values and return its non-zero words."""
    values = df.select(column).dropna()
    n_distinct = values.agg(F.approx_count_distinct(column)).first()[0]
    n_words = n_distinct // VALUES_PER_WORD + 1
    return _words(values, column, n_words).withColumn(
        "n_words", F.lit(n_words).cast("bigint")
    )


def probe_filter(
    df: DataFrame, column: str, stored_filter: DataFrame, output: str
) -> DataFrame:
    """Add a boolean ``output`` column that is false only if the value is definitely not in the filter.

    Deduplicate the input values first. Distinct values hash evenly over the words, which avoids join skew.
    """
    first_row = stored_filter.first()
    if first_row is None:
        return df.withColumn(output, F.lit(False))
    return _probe_words(df, column, stored_filter, first_row.n_words, output)


def screen(
    df: DataFrame, column: str, values: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``values`` on ``column`` and rows that cannot.

    Only the possible matches need an exact join. Exceeding the filter's capacity increases the false positive rate.
    """
    n_words = min(values.count() // VALUES_PER_WORD + 1, MAX_BROADCAST_WORDS)
    probed_df = _probe_words(
        df, column, F.broadcast(_words(values, column, n_words)), n_words, "_may_match"
    )
    return probed_df.filter("_may_match").drop("_may_match"), probed_df.filter(
        "NOT _may_match"
    ).drop("_may_match")


def _words(values: DataFrame, column: str, n_words: int) -> DataFrame:
    return values.groupBy(_word_index(column, n_words).alias("word")).agg(
        F.bit_or(_bit_mask(column)).alias("bits")
    )


def _probe_words(
    df: DataFrame, column: str, words: DataFrame, n_words: int, output: str
) -> DataFrame:
    joined_df = df.withColumn("word", _word_index(column, n_words)).join(
        words, "word", "left"
    )
    return joined_df.select(
        *df.columns,
        F.col("bits")
        .bitwiseAND(_bit_mask(column))
        .eqNullSafe(_bit_mask(column))
        .alias(output)
    )


def _word_index(column: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_words))


def _bit_mask(column: str) -> Column:
    # Each six-bit chunk of a second hash selects one bit position in the word.
    second_hash = F.xxhash64(F.lit("bits"), column)
    bits = (
        single_bit_mask(F.shiftright(second_hash, 6 * index))
        for index in range(BITS_PER_VALUE)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
