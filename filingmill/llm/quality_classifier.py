"""Score document quality with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are encoded, gated attention learns which
ones determine the label, and the attention-weighted mean is scored. A single low-quality passage can therefore give a
long document a low score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmill.llm import batches, columns, passages, training
from filingmill.llm.training import Weights
from filingmill.storage.scratch import materialized

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
TRAINING_STEPS = 600
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


class Activations(NamedTuple):
    """Per-passage activations from the forward pass."""

    encoding: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Network weights and the training feature mean used to center inputs."""

    weights: Weights
    feature_mean: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return one struct per text with its score, passage count and the index of its highest-attention passage."""
        bag_sizes, features = passages.extract_features(texts)
        relevance, values = [], []
        for block in features:
            activations = forward(self.weights, block - self.feature_mean)
            relevance.append(activations.relevance)
            values.append(activations.value)
        attention = _attention(np.concatenate(relevance), bag_sizes)
        starts = batches.lengths_to_offsets(bag_sizes)[:-1]
        # The output layer is linear, so scoring the pooled encoding is equivalent to pooling the per-passage values.
        scores = _sigmoid(
            np.add.reduceat(attention * np.concatenate(values), starts)
            + self.weights["bias"]
        )
        top_passages = (
            np.lexsort((-attention, batches.segment_ids(bag_sizes)))[starts] - starts
        )
        return pa.StructArray.from_arrays(
            [scores.round(9), bag_sizes, top_passages],
            ["score", "n_passages", "top_passage"],
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 5_000,
    max_training_passages: int = 50_000,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> AttentionModel:
    """Fit the network on a random sample of full documents labelled 0 or 1.

    The sample is limited by both ``max_training_rows`` and ``max_training_passages``. Other labels and null ids are
    ignored. If there is no training data, the model scores every text 0.5.
    """
    sample = training.labelled_sample(
        docs, labels, max_training_rows, id_col, text_col, label_col
    )
    features = F.arrow_udf(_passage_features, "array<float>")(
        columns.null_to_empty("text")
    )
    bags = sample.select(
        F.xxhash64("id", "label").alias("draw"), "label", features.alias("features")
    )
    bags = bags.withColumn(
        "n_passages", (F.size("features") / passages.N_FEATURES).cast("long")
    )
    with materialized(bags) as materialized_df:
        eligible_df = materialized_df.filter(
            F.col("n_passages") <= max_training_passages
        )
        sample_keys, bag_sizes = (
            np.array(
                sorted(eligible_df.select("draw", "n_passages").collect()), np.int64
            )
            .reshape(-1, 2)
            .T
        )
        if not len(sample_keys):
            return AttentionModel(init_weights(), np.zeros(passages.N_FEATURES))
        cutoff_key = int(sample_keys[np.cumsum(bag_sizes) <= max_training_passages][-1])
        table = (
            eligible_df.filter(F.col("draw") <= cutoff_key).toArrow().sort_by("draw")
        )
    feature_matrix = batches.list_values(table["features"].combine_chunks())[0].reshape(
        -1, passages.N_FEATURES
    )
    return _train(
        feature_matrix, table["n_passages"].to_numpy(), table["label"].to_numpy()
    )


def score(
    docs: DataFrame, model: AttentionModel, *, text_col: str = "text"
) -> DataFrame:
    """Score each document using all of its passages, without a shuffle.

    Adds ``score`` (probability of label 1), ``n_passages`` and ``top_passage`` (index of the highest-attention
    passage, the first on ties), overwriting existing columns with those names. The result depends only on the text,
    so duplicate rows get the same score. A null or empty text is treated as a bag with one empty passage.
    """

    @F.arrow_udf("score double, n_passages long, top_passage long")
    def score_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.score, batches.iter_text_blocks(arrays))

    return columns.add_fields(docs, score_texts(columns.null_to_empty(text_col)))


def init_weights() -> Weights:
    """Initialize the hidden layers randomly, and the output layer and biases to zero."""
    rng = np.random.default_rng(0)
    shapes = {
        "encoder": (passages.N_FEATURES, ENCODING_SIZE),
        "content": (ENCODING_SIZE, ATTENTION_SIZE),
        "gate": (ENCODING_SIZE, ATTENTION_SIZE),
        "relevance": (ATTENTION_SIZE,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "output": np.zeros(ENCODING_SIZE),
        "bias": np.zeros(1),
    }


def forward(weights: Weights, features: np.ndarray) -> Activations:
    """Encode passages and compute their gated attention logits and output values."""
    encoding = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoding @ weights["content"])
    gate = _sigmoid(encoding @ weights["gate"])
    return Activations(
        encoding,
        content,
        gate,
        (content * gate) @ weights["relevance"],
        encoding @ weights["output"],
    )


def compute_gradients(
    weights: Weights, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean bag-level cross-entropy loss by backpropagation."""
    encoding, content, gate, relevance, value = forward(weights, features)
    attention = _attention(relevance, bag_sizes)
    pooled = np.add.reduceat(
        attention * value, batches.lengths_to_offsets(bag_sizes)[:-1]
    )
    grad_logit = (_sigmoid(pooled + weights["bias"]) - labels) / len(labels)
    grad_value = np.repeat(grad_logit, bag_sizes) * attention
    grad_relevance = grad_value * (value - np.repeat(pooled, bag_sizes))
    grad_product = np.outer(grad_relevance, weights["relevance"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_from_attention = (
        grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
    )
    grad_encoding = (np.outer(grad_value, weights["output"]) + grad_from_attention) * (
        1 - encoding**2
    )
    return {
        "encoder": features.T @ grad_encoding,
        "encoder_bias": grad_encoding.sum(axis=0),
        "content": encoding.T @ grad_content,
        "gate": encoding.T @ grad_gate,
        "relevance": grad_relevance @ (content * gate),
        "output": grad_value @ encoding,
        "bias": grad_logit.sum(keepdims=True),
    }


def _train(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> AttentionModel:
    rng = np.random.default_rng(0)
    mean = features.mean(axis=0, dtype=np.float64)
    starts = batches.lengths_to_offsets(bag_sizes)[:-1]

    def compute_batch_gradients(weights: Weights) -> Weights:
        bags = rng.choice(len(labels), min(BAGS_PER_STEP, len(labels)), replace=False)
        rows = batches.concat_ranges(starts[bags], bag_sizes[bags])
        gradients = compute_gradients(
            weights, features[rows] - mean, bag_sizes[bags], labels[bags]
        )
        return {
            name: gradient + WEIGHT_DECAY * weights[name]
            for name, gradient in gradients.items()
        }

    return AttentionModel(
        training.minimise(
            init_weights(), compute_batch_gradients, TRAINING_STEPS, LEARNING_RATE
        ),
        mean,
    )


def _passage_features(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches.iter_text_blocks(arrays):
        bag_sizes, features = passages.extract_features(texts)
        values = np.concatenate(list(features)).astype(np.float32).ravel()
        yield batches.list_array(
            values, batches.lengths_to_offsets(bag_sizes) * passages.N_FEATURES
        )


def _attention(logits: np.ndarray, bag_sizes: np.ndarray) -> np.ndarray:
    """Compute attention weights with a softmax over each bag."""
    starts = batches.lengths_to_offsets(bag_sizes)[:-1]
    weights = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), bag_sizes))
    return weights / np.repeat(np.add.reduceat(weights, starts), bag_sizes)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
