"""SentencePiece n-best encoding and decoding. N-best segmentations are used for subword regularisation
(Kudo, 2018)."""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from filingmill.llm import batches, columns, vocabularies
from filingmill.llm.piece_lattice import Lattice, Vocabulary

SEGMENTATION_SCHEMA = "rank int, score double, piece_ids array<int>, lossless boolean"
# Batch size for lattice construction, in bytes of input words.
LATTICE_BYTES = 2**17


def encode(
    docs: DataFrame,
    model_path: str,
    n_best: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> DataFrame:
    """Compute the exact ``n_best`` most probable segmentations of each full text, without a shuffle.

    Applies the model's normalisation rules. Returns one row per segmentation: the id, ``rank`` (1-based), ``score``
    (the sum of piece log probabilities), ``piece_ids``, and ``lossless`` (whether the ids decode to the original text).
    Texts with fewer segmentations produce fewer rows. Tie-breaking is deterministic and depends only on the text.

    Other input columns are ignored. Null or empty text yields one segmentation with no pieces. The id is passed
    through, so rows with null or duplicate ids are encoded normally.
    """
    if n_best < 1:
        raise ValueError("At least one segmentation must be asked for")
    vocabulary = Vocabulary.from_model(vocabularies.read(docs.sparkSession, model_path))

    def segment_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(vocabulary, n_best)
        return map(
            segmenter.segment,
            batches.iter_text_blocks(
                record_batches, 2 * batches.BLOCK_BYTES // max(n_best, 2)
            ),
        )

    texts = docs.select(
        F.col(id_col).alias("id"), columns.sanitize_utf8(text_col).alias("text")
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(SEGMENTATION_SCHEMA)])
    return texts.mapInArrow(segment_partition, schema).withColumnRenamed("id", id_col)


def decode(
    df: DataFrame,
    model_path: str,
    *,
    ids_col: str = "piece_ids",
    text_col: str = "text"
) -> DataFrame:
    """Decode the piece ids in ``ids_col`` into ``text_col``, overwriting that column if it exists.

    A null array decodes to null. Control pieces are skipped, null and unknown ids decode to the model's unknown-token
    marker, and invalid UTF-8 bytes become U+FFFD.
    """
    vocabulary = Vocabulary.from_model(vocabularies.read(df.sparkSession, model_path))

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = batches.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        empty_piece_ids = np.flatnonzero(
            pc.binary_length(vocabulary.surfaces).to_numpy() == 0
        )
        nonempty_indices = np.flatnonzero(~np.isin(ids, empty_piece_ids))
        return vocabulary.decode(
            ids[nonempty_indices], np.searchsorted(nonempty_indices, offsets)
        )

    text = F.make_valid_utf8(decode_ids(ids_col).cast("string"))
    return df.withColumn(text_col, F.when(F.col(ids_col).isNotNull(), text))


class _Segmenter:
    """N-best segmenter. A text's lattice is a chain of word lattices, so the forward pass runs once per distinct word.

    The n-best paths can differ from the best path only in the n - 1 words with the smallest score margin between their
    top two segmentations; changing any other word cannot score higher. The backward search covers only those words.
    """

    def __init__(self, vocabulary: Vocabulary, n_best: int):
        self._vocabulary = vocabulary
        self._n_best = n_best
        self._normalise = SentencePieceProcessor(model_proto=vocabulary.model).normalize
        self._cache = batches.WordCache(self._best_spellings)

    def segment(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Segment a batch of texts into the output rows described in ``encode``."""
        texts = batch["text"].cast(pa.binary())
        normalised = pa.array(
            [self._normalise(text) for text in texts.to_pylist()], pa.binary()
        )
        paths = self._paths(self._vocabulary.split(*batches.text_bytes(normalised)))
        text_indices, ranks, scores, pieces = zip(*paths)
        text_indices = np.array(text_indices)
        ids = np.concatenate(pieces)
        offsets = batches.lengths_to_offsets([len(path) for path in pieces])
        return pa.record_batch(
            {
                "id": batch["id"].take(text_indices),
                "rank": pa.array(ranks, pa.int32()),
                "score": pa.array(scores, pa.float64()),
                "piece_ids": batches.list_array(ids, offsets),
                "lossless": pc.equal(
                    self._vocabulary.decode(ids, offsets), texts.take(text_indices)
                ),
            }
        )

    def _paths(
        self, words: batches.WordBatch
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        segmentations = self._cache.look_up(words.values)
        ids, offsets = batches.list_values(segmentations.field("pieces"))
        margins = segmentations.field("runner_up").to_numpy()
        bounds = list(pairwise(words.text_offsets.tolist()))
        candidates_by_text = [
            start + _n_smallest_indices(margins[start:end], self._n_best - 1)
            for start, end in bounds
        ]
        encoded_words = words.values.take(
            np.concatenate(candidates_by_text)
        ).dictionary_encode()
        lattice = Lattice(self._vocabulary, encoded_words.dictionary)
        word_ids = iter(encoded_words.indices.to_pylist())
        for text_index, ((start, end), candidates) in enumerate(
            zip(bounds, candidates_by_text)
        ):
            best_score = self._vocabulary.scores[
                ids[offsets[start] : offsets[end]]
            ].sum()
            fixed_spans = [
                ids[offsets[lo] : offsets[hi]]
                for lo, hi in zip([start, *candidates + 1], [*candidates, end])
            ]
            ranked_paths = lattice.search(list(islice(word_ids, len(candidates))))
            for rank, (loss, word_paths) in enumerate(
                islice(ranked_paths, self._n_best), 1
            ):
                parts = [part for pair in zip(fixed_spans, word_paths) for part in pair]
                yield text_index, rank, best_score - loss, np.concatenate(
                    [*parts, fixed_spans[-1]], dtype=np.int32
                )

    def _best_spellings(self, words: pa.Array) -> pa.Array:
        results = []
        for start, end in list(
            batches.block_bounds(pc.binary_length(words).to_numpy(), LATTICE_BYTES)
        ) or [(0, 0)]:
            lattice = Lattice(self._vocabulary, words[start:end])
            fields = [lattice.best_paths(), lattice.runner_up[lattice.last_nodes]]
            results.append(pa.StructArray.from_arrays(fields, ["pieces", "runner_up"]))
        return pa.concat_arrays(results)


def _n_smallest_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the ``n`` smallest values, breaking ties by lowest index."""
    if len(values) <= n:
        return np.arange(len(values))
    indices = np.flatnonzero(values <= np.partition(values, n)[n])
    return np.sort(indices[np.argsort(values[indices], kind="stable")[:n]])
