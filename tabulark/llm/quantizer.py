"""IVF product quantizer that encodes a unit vector as an inverted list id plus one byte per residual subspace."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CODEWORDS = 256

_KMEANS_ITERATIONS = 8
_ROWS_PER_CENTRE = 32
_ROWS_PER_BATCH = 1024
_CALIBRATION_PAIRS = 4096


@dataclass(frozen=True)
class ProductQuantizer:
    """IVF-PQ model with one centroid per inverted list in ``centres`` and one matrix per subspace in ``codebooks``."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> ProductQuantizer:
        """Train on a shuffled sample of unit vectors whose dimension is a multiple of ``subspaces``."""
        sample = sample.astype(np.float32)
        centroids = _k_means(sample, lists)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)[:, 0]]
        return cls(
            centroids,
            np.stack(
                [
                    _k_means(subvectors, CODEWORDS)
                    for subvectors in np.hsplit(residuals, subspaces)
                ]
            ),
        )

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the nearest inverted lists for each vector, starting with the list it is assigned to."""
        return _nearest_centroids(vectors, self.centres, num_probes)

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float, seed: int
    ) -> int:
        """Return the minimum probe count that achieves ``recall`` on worst-case pairs, with similarity exactly ``cosine``.

        The pairs are generated by rotating sample vectors towards other sample vectors. A pair counts as found if
        either vector probes the other's list.
        """
        rng = np.random.default_rng(seed)
        vectors, targets = (
            sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)] for _ in range(2)
        )
        targets = targets + 1e-6 * rng.standard_normal(targets.shape)
        orthogonal = normalize_rows(
            targets - vectors * np.sum(vectors * targets, axis=1, keepdims=True)
        )
        neighbors = cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
        required_probes = np.minimum(
            self._probes_to_reach(vectors, neighbors),
            self._probes_to_reach(neighbors, vectors),
        )
        return int(np.quantile(required_probes, recall, method="higher"))

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the residuals from the given lists' centroids, and each vector's reconstruction error."""
        subvectors = np.hsplit(vectors - self.centres[lists], len(self.codebooks))
        codes = [
            _nearest_centroids(subvector, codebook)[:, 0]
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        errors = np.hstack(
            [
                subvector - codebook[code]
                for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
            ]
        )
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(errors, axis=1)

    def squared_distances(
        self, codes: np.ndarray, queries: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Compute squared distances from the encoded vectors of list ``list_id`` (rows) to exact queries (columns).

        Each distance takes one table lookup per subspace.
        """
        residuals = (queries - self.centres[list_id]).astype(np.float32)
        distances = np.tile(np.sum(residuals**2, axis=1), (len(codes), 1))
        for subvector, codebook, code in zip(
            np.hsplit(residuals, len(self.codebooks)), self.codebooks, codes.T
        ):
            lookup_table = (-2 * codebook) @ subvector.T
            lookup_table += np.sum(codebook**2, axis=1, keepdims=True)
            distances += lookup_table[code]
        return distances

    def _probes_to_reach(
        self, vectors: np.ndarray, neighbors: np.ndarray
    ) -> np.ndarray:
        counts = []
        for batch, neighbor_batch in zip(
            _split_into_batches(vectors), _split_into_batches(neighbors)
        ):
            distances = _shifted_squared_distances(batch, self.centres)
            counts.append(
                np.sum(
                    distances
                    <= np.take_along_axis(
                        distances, _nearest_centroids(neighbor_batch, self.centres), 1
                    ),
                    axis=1,
                )
            )
        return np.concatenate(counts)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, even where squaring would overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_ROWS_PER_BATCH, len(vectors), _ROWS_PER_BATCH))


def _shifted_squared_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances to the centroids, minus each vector's squared norm."""
    distances = vectors @ (-2 * centroids.T)
    distances += np.sum(centroids**2, axis=1)
    return distances


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    batch_distances = (
        _shifted_squared_distances(batch, centroids)
        for batch in _split_into_batches(vectors)
    )
    return np.vstack(
        [
            dist.argmin(axis=1, keepdims=True) if k == 1 else dist.argsort()[:, :k]
            for dist in batch_distances
        ]
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run a few iterations of Lloyd's algorithm and return the centroids.

    Unconverged centroids only affect speed, because probe counts and errors are measured on the actual centroids.
    """
    points = np.ascontiguousarray(points[: k * _ROWS_PER_CENTRE])
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)[:, 0]
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        centroids[cluster_sizes > 0] = (
            sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids
