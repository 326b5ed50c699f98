"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingmill.llm import batches, bin_completion, columns, vocabularies
from filingmill.llm.token_ids import Encoder, encoder
from filingmill.session import settings
from filingmill.storage.scratch import materialize_and_count

PIECE_SCHEMA = "piece int, start long, length long, token_ids binary"
TOKEN_DTYPE = np.dtype("<u4")


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it into pieces of at most ``max_length`` tokens.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Returns one row per piece with the document id, ``piece``
    (zero-based index), ``start`` (token offset in the document), ``length``, and ``token_ids`` (little-endian uint32).
    Other input columns are dropped. A null or empty text yields one piece containing only ``eos_token_id``. Ids are
    passed through unchanged, so rows with null or duplicate ids are tokenized like any other.
    """
    tokenizer_definition = vocabularies.read(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            partial(
                _tokenize_block, encoder(tokenizer_definition), max_length, eos_token_id
            ),
            batches.iter_text_blocks(record_batches),
        )
        batches.release_memory()

    texts = docs.select(
        F.col(id_col).alias("id"), columns.sanitize_utf8(text_col).alias("text")
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(PIECE_SCHEMA)])
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed("id", id_col)


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 2048,
    shard_pieces: int = 20_000,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Bin-pack rows by ``length`` into as few sequences of ``capacity`` tokens as the search can find.

    Adds ``sequence_id`` and ``offset``, overwriting existing columns with those names. Pieces within a sequence are
    contiguous, and a full-length piece gets its own sequence. Shorter pieces are hash-partitioned into shards of about
    ``shard_pieces`` rows. Each shard is packed in one task using bin completion, with a search budget set by
    ``steps_per_piece``. A shard never uses more sequences than best fit would, and sharding adds about one sequence
    per shard. Every row is assigned a position, including each duplicate. Raises an error if a length is null, less
    than 1 or greater than ``capacity``.
    """
    row_id_col = columns.unique_column_name(pieces, "number")
    length = F.col("length")
    length_error = F.raise_error(F.lit(f"Every piece must have 1 to {capacity} tokens"))
    row_id = F.when(
        length.between(1, capacity), F.monotonically_increasing_id()
    ).otherwise(length_error)
    # Materialize so that the generated row ids stay stable across task retries.
    with settings(pieces.sparkSession, batches.ARROW_BATCH_CONF):
        materialized_df, n_short = materialize_and_count(
            pieces.withColumn(row_id_col, row_id), length < capacity
        )
    n_shards = max(math.ceil(n_short / shard_pieces), 1)
    shard_id = F.pmod(F.xxhash64(row_id_col), F.lit(n_shards))
    short_pieces = materialized_df.filter(length < capacity).select(
        F.col(row_id_col).alias("key"), length, shard_id.alias("shard")
    )
    # Shards are small but CPU-intensive. Repartition explicitly so Spark does not coalesce them into a few tasks.
    n_partitions = min(
        4 * n_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shards = short_pieces.repartition(n_partitions, "shard").groupBy("shard")
    assignments = shards.applyInArrow(
        lambda table: _pack_shard(table, capacity, steps_per_piece),
        "key long, sequence_id long, offset long",
    )
    assignment_col = columns.unique_column_name(materialized_df, "place")
    joined_df = materialized_df.join(
        assignments.select(F.struct("*").alias(assignment_col)),
        F.col(row_id_col) == F.col(assignment_col)["key"],
        "left",
    )
    output_cols = {
        "sequence_id": F.coalesce(F.col(assignment_col)["sequence_id"], row_id_col),
        "offset": F.coalesce(F.col(assignment_col)["offset"], F.lit(0)),
    }
    return joined_df.withColumns(output_cols).drop(row_id_col, assignment_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``token_ids`` and ``boundaries`` (piece start offsets)."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    token_ids = F.aggregate(
        sorted_pieces["token_ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("token_ids"), sorted_pieces["offset"].alias("boundaries")
    )


def _tokenize_block(
    encode: Encoder, max_length: int, eos_token_id: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    ids, offsets = encode(block["text"])
    ids = np.insert(ids, offsets[1:], eos_token_id).astype(TOKEN_DTYPE)
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // max_length)
    doc_indices = batches.segment_ids(n_pieces)
    piece_indices = batches.concat_ranges(0, n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * max_length, max_length)
    return pa.record_batch(
        {
            "id": block["id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "token_ids": batches.binary_array(
                ids.view(np.uint8),
                TOKEN_DTYPE.itemsize * batches.lengths_to_offsets(lengths),
            ),
        }
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack one shard, using the key of each sequence's first piece as its ``sequence_id``."""
    shard = shard.sort_by([("length", "ascending"), ("key", "ascending")])
    bins = bin_completion.pack(
        shard["length"].to_pylist(), capacity, steps_per_piece * max(len(shard), 2_000)
    )
    n_slots = np.array([len(bin_items) for bin_items in bins])
    sizes = np.array([size for bin_items in bins for size in bin_items])
    keys = np.empty(len(shard), np.int64)
    keys[np.argsort(sizes, kind="stable")] = shard["key"].to_numpy()
    first_slot = np.repeat(batches.lengths_to_offsets(n_slots)[:-1], n_slots)
    starts = batches.lengths_to_offsets(sizes)[:-1]
    return pa.table(
        {
            "key": keys,
            "sequence_id": keys[first_slot],
            "offset": starts - starts[first_slot],
        }
    )
