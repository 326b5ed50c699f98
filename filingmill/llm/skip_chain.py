"""Skip-chain conditional random field (CRF) over tokens, with loopy belief propagation (Sutton and McCallum, 2004)."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from filingmill.llm import training
from filingmill.llm.training import Weights

# A document has converged when none of its messages changes by more than TOLERANCE. Convergence is not guaranteed
# on graphs with cycles, so MAX_SWEEPS caps the number of iterations.
TOLERANCE = 0.02
MAX_SWEEPS = 40
TRAINING_STEPS = 80
LEARNING_RATE = 0.3
L2_PENALTY = 0.3


class Graph(NamedTuple):
    """Token graph for a batch of documents. ``features`` holds feature ids with shape (n_templates, n_tokens).

    Edge i connects tokens ``earlier[i]`` and ``later[i]``; edges are sorted by ``kind``.
    """

    features: np.ndarray
    document: np.ndarray
    earlier: np.ndarray
    later: np.ndarray
    kind: np.ndarray


@dataclass(frozen=True)
class Field:
    """CRF with log potentials ``unary[label, feature]`` and ``pairwise[kind, earlier label, later label]``.

    Edges of the same kind share potentials, regardless of the distance between their tokens.
    """

    unary: np.ndarray
    pairwise: np.ndarray

    @staticmethod
    def fit(
        graph: Graph, labels: np.ndarray, n_labels: int, n_features: int, n_kinds: int
    ) -> "Field":
        """Maximise the L2-regularised likelihood of the labels, approximating marginals with belief propagation."""
        one_hot_labels = np.eye(n_labels)[:, labels]
        observed_counts = np.zeros((n_kinds, n_labels, n_labels))
        np.add.at(
            observed_counts, (graph.kind, labels[graph.earlier], labels[graph.later]), 1
        )
        kind_bounds = list(
            pairwise(np.searchsorted(graph.kind, np.arange(n_kinds + 1)))
        )
        feature_ids = graph.features.ravel()

        def compute_gradients(weights: Weights) -> Weights:
            crf = Field(**weights)
            beliefs, (forward, backward) = crf._propagate(graph)
            residuals = np.tile(_softmax(beliefs) - one_hot_labels, len(graph.features))
            left = _softmax(beliefs[:, graph.earlier] - backward)
            right = _softmax(beliefs[:, graph.later] - forward)
            expected_counts = np.exp(crf.pairwise)
            for table, (start, end) in zip(expected_counts, kind_bounds):
                normalisers = (left[:, start:end] * (table @ right[:, start:end])).sum(
                    axis=0
                )
                table *= (left[:, start:end] / normalisers) @ right[:, start:end].T
            unary_gradient = np.stack(
                [np.bincount(feature_ids, row, n_features) for row in residuals]
            )
            gradients = {
                "unary": unary_gradient,
                "pairwise": expected_counts - observed_counts,
            }
            return {
                name: gradients[name] + L2_PENALTY * weights[name] for name in weights
            }

        initial_weights = {
            "unary": np.zeros((n_labels, n_features)),
            "pairwise": np.zeros_like(observed_counts),
        }
        return Field(
            **training.minimise(
                initial_weights, compute_gradients, TRAINING_STEPS, LEARNING_RATE
            )
        )

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return marginal probabilities with shape (n_labels, n_tokens). These are exact for acyclic graphs."""
        return _softmax(self._propagate(graph)[0])

    def _propagate(self, graph: Graph) -> tuple[np.ndarray, np.ndarray]:
        """Run belief propagation and return log beliefs and each edge's forward and backward log messages.

        Convergence is checked per document, so a document's result is independent of the others in the graph.
        """
        unary = self.unary.astype(np.float32)
        tables = np.exp(self.pairwise).astype(np.float32)
        beliefs = sum(unary.take(row, axis=1) for row in graph.features)
        messages = np.zeros((2, len(unary), len(graph.kind)), np.float32)
        active_edges = np.arange(len(graph.kind))
        for _ in range(MAX_SWEEPS):
            if not len(active_edges):
                break
            earlier = graph.earlier[active_edges]
            later = graph.later[active_edges]
            kind_bounds = list(
                pairwise(
                    np.searchsorted(
                        graph.kind[active_edges], np.arange(len(tables) + 1)
                    )
                )
            )
            unconverged = np.zeros(graph.document[-1] + 1, bool)
            directions = (
                (earlier, later, tables.transpose(0, 2, 1)),
                (later, earlier, tables),
            )
            for outgoing, incoming, (sources, targets, potentials) in zip(
                messages, messages[::-1], directions
            ):
                new_messages = _softmax(
                    beliefs.take(sources, axis=1) - incoming.take(active_edges, axis=1)
                )
                for table, (start, end) in zip(potentials, kind_bounds):
                    new_messages[:, start:end] = table @ new_messages[:, start:end]
                for belief, message, new_message in zip(
                    beliefs, outgoing, np.log(new_messages / new_messages.sum(axis=0))
                ):
                    delta = new_message - message[active_edges]
                    message[active_edges] = new_message
                    np.add.at(belief, targets, delta)
                    unconverged[graph.document[targets[np.abs(delta) > TOLERANCE]]] = (
                        True
                    )
            active_edges = active_edges[unconverged[graph.document[earlier]]]
        return beliefs, messages


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(np.maximum(logits - logits.max(axis=0), -50))
    return weights / weights.sum(axis=0)
