"""Build SentencePiece segmentation lattices and search them for the best and n-best paths."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from filingmill.llm import batches

SPACE_MARKER = "▁"
NO_PIECE = -1
# Scores are quantized to multiples of this value, so sums are exact and ties do not depend on summation order.
SCORE_UNIT = 2.0**-16


@dataclass(frozen=True)
class Vocabulary:
    """Array representation of a SentencePiece model.

    ``steps`` holds the transitions of a byte-level trie over the pieces: the key ``256 * parent_state + byte`` for
    states 1, 2, ... in order. ``scores`` ends with a negative infinity sentinel for ``NO_PIECE``.
    """

    model: bytes
    steps: np.ndarray
    piece_of_state: np.ndarray
    scores: np.ndarray
    byte_pieces: np.ndarray | None
    unknown_piece: int
    adjacent: np.ndarray
    surfaces: pa.Array
    opens_with_added_space: np.ndarray

    @staticmethod
    def from_model(model: bytes) -> "Vocabulary":
        """Build a vocabulary from a serialized SentencePiece model.

        Unigram scores are log probabilities. BPE scores are integer merge ranks instead, so the n-th piece of a BPE
        model is assigned a probability proportional to 1 / n (Zipf's law).
        """
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = {
            processor.id_to_piece(i).encode(): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        adjacent = np.zeros((256, 256), bool)
        adjacent[:, 0x80:0xC0] = True
        for prefix in (prefix for prefix in prefixes if len(prefix) > 1):
            adjacent[prefix[-2], prefix[-1]] = True

        normal_ids = np.array(list(pieces.values()))
        normal_scores = np.array([processor.get_score(i) for i in pieces.values()])
        if (normal_scores == normal_scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(normal_scores) + 1)
            normal_scores = np.log(zipf_weights / zipf_weights.sum())
        scores = np.append(np.full(len(ids), normal_scores.min() - 10), -np.inf)
        scores[normal_ids] = normal_scores

        byte_pieces = [i for i in ids if processor.is_byte(i)]
        surfaces = {
            i: processor.decode([i]).encode() if processor.is_unknown(i) else b""
            for i in ids
        }
        surfaces |= {
            i: piece.replace(SPACE_MARKER.encode(), b" ") for piece, i in pieces.items()
        }
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        opens_with_added_space = np.array(
            [adds_dummy_prefix and surface[:1] == b" " for surface in surfaces.values()]
        )
        opens_with_added_space[processor.unk_id()] = False
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_pieces)}
        return Vocabulary(
            model=model,
            steps=np.array(
                [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix],
                np.int32,
            ),
            piece_of_state=np.array(
                [pieces.get(prefix, NO_PIECE) for prefix in states], np.int32
            ),
            scores=(scores / SCORE_UNIT).round() * SCORE_UNIT,
            byte_pieces=np.array(byte_pieces, np.int32) if byte_pieces else None,
            unknown_piece=processor.unk_id(),
            adjacent=adjacent.ravel(),
            surfaces=pa.array(list(surfaces.values()), pa.binary()),
            opens_with_added_space=opens_with_added_space,
        )

    def split(self, data: np.ndarray, offsets: np.ndarray) -> batches.WordBatch:
        """Split normalized texts between characters that are never adjacent within a piece.

        Every possible segmentation has a boundary at these positions.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return batches.WordBatch(
            batches.binary_array(data, bounds),
            bounds[:-1],
            np.searchsorted(bounds, offsets),
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode lists of piece ids to bytes. Out-of-vocabulary ids are treated as the unknown piece."""
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_piece)
        data, piece_offsets = batches.text_bytes(self.surfaces.take(ids))
        bounds = piece_offsets[offsets]
        needs_trim = np.diff(offsets) > 0
        needs_trim[needs_trim] = self.opens_with_added_space[
            ids[offsets[:-1][needs_trim]]
        ]
        return batches.binary_array(
            np.delete(data, bounds[:-1][needs_trim]),
            bounds - batches.lengths_to_offsets(needs_trim),
        )


class Lattice:
    """Segmentation lattices and forward Viterbi scores for a batch of words. A word of n bytes has n + 1 nodes.

    ``edges[node, n - 1]`` is the n-byte piece ending at a node, and ``best[node]`` is the score of the best path to
    that node. ``runner_up[node]`` is the score margin between the best and second-best paths.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = batches.text_bytes(words)
        self._scores = vocabulary.scores
        self._lengths = np.diff(offsets)
        self.first_nodes = offsets[:-1] + np.arange(len(words))
        self.last_nodes = self.first_nodes + self._lengths
        self.edges = _build_edges(vocabulary, data, offsets)
        self.best = np.zeros(len(self.edges))
        self.runner_up = np.full(len(self.edges), np.inf)
        self._best_step = np.zeros(len(self.edges), np.int64)
        self._run_forward()

    def best_paths(self) -> pa.Array:
        """Return the piece ids on each word's Viterbi path."""
        on_path = np.zeros(len(self.edges), bool)
        nodes = self.last_nodes
        while len(nodes := nodes[self._best_step[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self._best_step[nodes]
        nodes = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(nodes, self.first_nodes), len(nodes))
        return batches.list_array(
            self.edges[nodes, self._best_step[nodes] - 1], offsets
        )

    def search(self, words: Sequence[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through a word sequence, best first, as (score gap to the best path, pieces per word).

        Runs A* backward from the last node. A partial path is ranked by its own score plus the Viterbi score of its
        current node. This heuristic is exact, so no expansion is wasted. Ties expand the longest path first.
        """
        last_index = len(words) - 1
        queue = [
            (
                0.0,
                last_index,
                int(self.last_nodes[words[last_index]]) if words else 0,
                0,
                None,
            )
        ]
        n_queued = 0
        while queue:
            loss, word_index, node, _, tail = heapq.heappop(queue)
            if word_index > 0 and node == self.first_nodes[words[word_index]]:
                word_index, node = word_index - 1, int(
                    self.last_nodes[words[word_index - 1]]
                )
            if word_index < 0 or node == self.first_nodes[words[word_index]]:
                pieces = [[] for _ in words]
                while tail:
                    word_index, piece, tail = tail
                    pieces[word_index].append(piece)
                yield loss, pieces
                continue
            for length, piece in enumerate(self.edges[node].tolist(), 1):
                if piece != NO_PIECE:
                    edge_loss = (
                        self.best.item(node)
                        - self._scores.item(piece)
                        - self.best.item(node - length)
                    )
                    n_queued += 1
                    heapq.heappush(
                        queue,
                        (
                            loss + edge_loss,
                            word_index,
                            node - length,
                            n_queued,
                            (word_index, piece, tail),
                        ),
                    )

    def _run_forward(self) -> None:
        """Run the Viterbi forward pass, vectorized over words. Ties prefer the longest last piece, as in ``search``."""
        longest_first = np.argsort(-self._lengths)
        starts = self.first_nodes[longest_first]
        n_longer = len(starts) - np.cumsum(np.bincount(self._lengths))
        reachable = (self.edges != NO_PIECE).any(axis=1)
        for position, n_words in enumerate(n_longer[:-1].tolist(), 1):
            nodes = starts[:n_words] + position
            nodes = nodes[reachable[nodes]]
            width = min(position, self.edges.shape[1])
            piece_lengths = np.arange(width, 0, -1)
            rows = np.arange(len(nodes))
            candidate_scores = (
                self.best[nodes[:, None] - piece_lengths]
                + self._scores[self.edges[nodes, width - 1 :: -1]]
            )
            best_indices = candidate_scores.argmax(axis=1)
            self.best[nodes], self._best_step[nodes] = (
                candidate_scores[rows, best_indices],
                piece_lengths[best_indices],
            )
            candidate_scores[rows, best_indices] -= self.runner_up[
                nodes - piece_lengths[best_indices]
            ]
            self.runner_up[nodes] = (
                self.best[nodes]
                - candidate_scores[rows, candidate_scores.argmax(axis=1)]
            )


def _build_edges(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build lattice edges with a vectorized trie traversal from every character position.

    Out-of-vocabulary characters use byte fallback if available, and the unknown piece otherwise.
    """
    word_ids = batches.segment_ids(np.diff(offsets))
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    positions = char_starts
    ends = offsets[1:][word_ids[char_starts]]
    states = np.zeros(len(char_starts), np.int32)
    matches = []
    while len(positions):
        keys = states * 256 + data[positions]
        indices = np.minimum(
            np.searchsorted(vocabulary.steps, keys), len(vocabulary.steps) - 1
        ).astype(np.int32)
        has_transition = vocabulary.steps[indices] == keys
        positions = positions[has_transition]
        ends = ends[has_transition]
        states = indices[has_transition] + 1
        matches.append(
            (positions + word_ids[positions] + 1, vocabulary.piece_of_state[states])
        )
        has_next = positions + 1 < ends
        positions = positions[has_next] + 1
        ends = ends[has_next]
        states = states[has_next]

    edges = np.full(
        (len(data) + len(offsets) - 1, max(len(matches), 4)), NO_PIECE, np.int32
    )
    for column, (nodes, pieces) in enumerate(matches):
        edges[nodes, column] = pieces
    char_widths = np.diff(char_starts, append=len(data))
    end_nodes = char_starts + word_ids[char_starts] + char_widths
    missing = edges[end_nodes, char_widths - 1] == NO_PIECE
    if vocabulary.byte_pieces is None:
        edges[end_nodes[missing], char_widths[missing] - 1] = vocabulary.unknown_piece
    else:
        positions = batches.concat_ranges(char_starts[missing], char_widths[missing])
        edges[positions + word_ids[positions] + 1, 0] = vocabulary.byte_pieces[
            data[positions]
        ]
    return edges
