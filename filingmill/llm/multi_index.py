"""Inverted multi-index (Babenko and Lempitsky, 2012): a grid of cells defined by one codebook per vector half."""

from dataclasses import dataclass, replace

import numpy as np

from filingmill.llm import batches

KMEANS_ITERATIONS = 10
CALIBRATION_PAIRS = 4096
# Number of vectors per batch when computing distances to a codebook.
ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Cell ``i * len(second) + j`` holds the unit vectors whose halves are nearest to ``first[i]`` and ``second[j]``.

    A query probes every cell whose squared distance exceeds that of its nearest cell by at most ``margin``.
    """

    first: np.ndarray
    second: np.ndarray
    margin: float

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return self.first.shape[1] + self.second.shape[1]

    @staticmethod
    def fit(
        sample: np.ndarray, n_codewords: int, min_cosine: float, target_recall: float
    ) -> "MultiIndex":
        """Fit both codebooks on unit vectors, then calibrate the smallest margin that reaches the target recall.

        Recall is measured on worst-case pairs: sample vectors and copies rotated to a cosine of exactly ``min_cosine``.
        """
        rng = np.random.default_rng(0)
        halves = np.array_split(sample, 2, axis=1)
        index = MultiIndex(
            *(_fit_codebook(half, n_codewords, rng) for half in halves), margin=0.0
        )
        required_margins = []
        for _ in range(CALIBRATION_PAIRS // ROW_BATCH_SIZE):
            vectors, directions = rng.choice(sample, (2, ROW_BATCH_SIZE))
            directions = directions + 0.1 * normalize_rows(
                rng.normal(size=directions.shape)
            )
            directions = normalize_rows(
                directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
            )
            neighbours = normalize_rows(
                min_cosine * vectors + np.sqrt(1 - min_cosine**2) * directions
            )
            required_margins.append(index._margin_to_meet(vectors, neighbours))
        return replace(
            index,
            margin=float(np.quantile(np.concatenate(required_margins), target_recall)),
        )

    def visit(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells each unit vector probes, as values and offsets, ordered by distance (assigned cell first).

        This is the multi-sequence algorithm, vectorized over all queries. With both codebooks sorted by distance, the
        probed cells form a prefix of each grid row, so the next nearest cell always extends one of those prefixes.
        """
        distances = self._extra_distances(vectors)
        row_order, column_order = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_cost = np.take_along_axis(distances[0], row_order, axis=1)
        column_cost = np.take_along_axis(distances[1], column_order, axis=1)
        column_cost = np.pad(column_cost, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = np.zeros(row_cost.shape, np.int64)
        active = np.arange(len(vectors))
        n_open_rows = 1
        queries = []
        cells = []
        while len(active):
            costs = (
                row_cost[active, :n_open_rows]
                + column_cost[active[:, None], frontier[active, :n_open_rows]]
            )
            within_margin = costs.min(axis=1) <= self.margin
            active = active[within_margin]
            rows = costs.argmin(axis=1)[within_margin]
            queries.append(active)
            cells.append(
                row_order[active, rows] * len(self.second)
                + column_order[active, frontier[active, rows]]
            )
            frontier[active, rows] += 1
            n_open_rows = max(n_open_rows, rows.max(initial=0) + 2)
        query_ids = np.concatenate(queries)
        return np.concatenate(cells)[
            np.argsort(query_ids, kind="stable")
        ], batches.lengths_to_offsets(np.bincount(query_ids))

    def _extra_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each vector half, return the squared distance to each codeword minus that to the nearest codeword."""
        half_distances = map(
            _partial_squared_distances,
            np.array_split(vectors, 2, axis=1),
            (self.first, self.second),
        )
        return [
            distances - distances.min(axis=1, keepdims=True)
            for distances in half_distances
        ]

    def _margin_to_meet(
        self, vectors: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """For each pair, return the smallest margin at which either vector probes the other's cell."""
        rows = np.arange(len(vectors))

        def compute_margin(
            query_distances: list[np.ndarray], target_distances: list[np.ndarray]
        ) -> np.ndarray:
            return sum(
                query[rows, target.argmin(axis=1)]
                for query, target in zip(query_distances, target_distances)
            )

        distances_a = self._extra_distances(vectors)
        distances_b = self._extra_distances(neighbours)
        return np.minimum(
            compute_margin(distances_a, distances_b),
            compute_margin(distances_b, distances_a),
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. All-zero rows are unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _partial_squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each codeword, minus the point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _fit_codebook(
    points: np.ndarray, n_codewords: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means. K-means++ seeding gives a near-duplicate cluster one codeword rather than a proportional share."""
    squared_norms = (points**2).sum(axis=1)
    seeds = [0]
    min_distances = np.full(len(points), np.inf)
    while len(seeds) < n_codewords:
        min_distances = np.minimum(
            min_distances,
            np.maximum(
                squared_norms
                + _partial_squared_distances(points, points[seeds[-1:]])[:, 0],
                0,
            ),
        )
        if min_distances.max() < 1e-12:
            break
        seeds.append(rng.choice(len(points), p=min_distances / min_distances.sum()))
    codebook = points[seeds]
    for _ in range(KMEANS_ITERATIONS):
        chunks = np.array_split(points, -(-len(points) // ROW_BATCH_SIZE))
        codes = np.concatenate(
            [
                _partial_squared_distances(chunk, codebook).argmin(axis=1)
                for chunk in chunks
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(codes, minlength=len(codebook))
        np.add.at(sums, codes, points)
        codebook = sums[counts > 0] / counts[counts > 0, None]
    return codebook
