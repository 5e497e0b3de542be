"""Partition vectors into cones by direction and shells by norm to bound their inner products.

A *sector* is one shell of one cone. The inner product of a query with any vector in a sector is at most the product
of their norms times the cosine of the angle between the query and the nearest edge of the sector.
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_CONES = 1024
SHELLS = 8
_SHELL_RATIO = 0.85
_ITERATIONS = 10
# Allows for floating-point error in arccos at angles near 0.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Cones:
    """A vector space partitioning, defined by unit cone ``axes`` and the norm at the outermost shell's boundary."""

    axes: np.ndarray
    outer_length: float

    @classmethod
    def fit(cls, sample: np.ndarray, num_cones: int) -> "Cones":
        """Fit axes with spherical k-means on a shuffled sample. Any axes give valid bounds; good ones tighten them."""
        norms, directions = to_polar(sample)
        axes = directions[: min(num_cones, MAX_CONES)]
        for _ in range(_ITERATIONS):
            sums = np.zeros_like(axes)
            np.add.at(sums, (directions @ axes.T).argmax(axis=1), directions)
            axes = to_polar(sums)[1]
        return cls(axes, max(float(np.quantile(norms, 0.98)), 1e-30))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's sector ID, norm and angle to the nearest cone axis."""
        norms, directions = to_polar(vectors)
        cosines = directions @ self.axes.T
        shell_depth = np.log(np.maximum(norms / self.outer_length, 1e-30)) / math.log(
            _SHELL_RATIO
        )
        sectors = cosines.argmax(axis=1) * SHELLS + np.clip(
            np.ceil(shell_depth), 0, SHELLS - 1
        )
        return (
            sectors.astype(np.int32),
            norms,
            np.arccos(cosines.max(axis=1).clip(-1, 1)),
        )

    def ceilings(
        self,
        queries: np.ndarray,
        sectors: np.ndarray,
        max_norms: np.ndarray,
        max_angles: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the score for each query and sector, given the sector's maximum norm and angle."""
        norms, directions = to_polar(queries)
        angle_gaps = (
            np.arccos((directions @ self.axes.T).clip(-1, 1))[:, sectors // SHELLS]
            - max_angles
            - _ANGLE_TOLERANCE
        )
        return np.outer(norms, max_norms) * np.cos(angle_gaps.clip(0, np.pi / 2))


def to_polar(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decompose vectors into L2 norms and unit directions. Zero vectors use the first basis vector as direction."""
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    directions = np.where(
        norms > 0, vectors / np.maximum(norms, 1e-300), np.eye(1, vectors.shape[1])
    )
    return norms[:, 0], directions
