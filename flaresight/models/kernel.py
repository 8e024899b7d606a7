"""Feature maps whose dot products approximate the RBF kernel exp(-distance^2 / (2 sigma^2))."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from flaresight.models.blocks import to_list_array, to_matrix
from flaresight.operators.splitting import SEED

# Eigenvalues below this fraction of the largest are treated as rounding noise.
RANK_CUTOFF = 1e-12
# Clip the exponent: kernel values below exp(-50) are negligible, and underflow is slow.
MIN_EXPONENT = -50.0


def fourier_embedding(
    features: Column, sigma: float, n_components: int, seed: int = SEED
) -> Column:
    """Compute random Fourier features (Rahimi and Recht, 2007) for an array column.

    Requires no fitting. The approximation error is about ``1 / sqrt(n_components)`` for any data.
    """

    @F.arrow_udf("array<float>")
    def embed(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        frequencies = np.random.default_rng(seed).normal(
            size=(n_components // 2, points.shape[1])
        )
        phases = np.einsum("nd,fd->nf", points, frequencies / sigma)
        embeddings = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            n_components // 2
        )
        return to_list_array(embeddings.astype(np.float32))

    return embed(features)


def squared_distances(points: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between points and landmarks.

    Subtracts first, as expanding the square causes catastrophic cancellation for very large values.
    """
    distances = np.zeros((len(points), len(landmarks)))
    for dim in range(points.shape[1]):
        diffs = np.subtract.outer(points[:, dim], landmarks[:, dim])
        distances += np.square(diffs, out=diffs)
    return distances


def rbf_kernel(distances: np.ndarray, sigma: float) -> np.ndarray:
    """Compute RBF kernel values from squared distances."""
    return np.exp(np.maximum(distances * (-0.5 / sigma**2), MIN_EXPONENT))


class KernelMap(NamedTuple):
    """An affine transform of the kernel values between a point and a fixed set of landmarks."""

    sigma: float
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def nystroem(cls, landmarks: np.ndarray, sigma: float) -> "KernelMap":
        """Build a Nystroem feature map (Williams and Seeger, 2001) with an intercept column."""
        kernel_matrix = rbf_kernel(squared_distances(landmarks, landmarks), sigma)
        eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix)
        above_cutoff = eigenvalues > RANK_CUTOFF * eigenvalues[-1]
        weights = np.pad(
            eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff]),
            ((0, 0), (0, 1)),
        )
        return cls(sigma, weights, np.eye(weights.shape[1])[-1])

    def apply(self, distances: np.ndarray) -> np.ndarray:
        """Evaluate the map given each point's squared distances to the landmarks."""
        return rbf_kernel(distances, self.sigma) @ self.weights + self.offsets

    def then(self, matrix: np.ndarray) -> "KernelMap":
        """Compose this map with a linear transform of its output."""
        return KernelMap(self.sigma, self.weights @ matrix, self.offsets @ matrix)
