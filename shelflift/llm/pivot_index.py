"""A pivot-permutation index that represents each vector by the ranking of its nearest reference points (pivots).

Similar vectors tend to have the same nearest pivots. Each vector is added to the posting lists of its top-ranked
pivots. Two vectors in the same list are a candidate pair if their full sets of nearest pivots overlap enough. See
Amato, Gennaro and Savino, "MI-File" (2014).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelflift.errors import InvalidInputError


@dataclass(frozen=True)
class PivotIndexConfig:
    """Parameters of the pivot index.

    Each vector stores its ``nearest`` pivots and is indexed under the first ``posted`` of them. A candidate pair must
    have ``min_shared`` pivots in common.

    The pivot count grows with the square root of the vector count. Pivots are selected from a sample of at most
    ``max_pivots`` vectors. Posting lists longer than ``block_size`` are split, which does not affect the results.
    """

    nearest: int = 16
    posted: int = 6
    min_shared: int = 4
    max_pivots: int = 16_384
    block_size: int = 512

    def __post_init__(self) -> None:
        if (
            min(vars(self).values()) < 1
            or max(self.posted, self.min_shared) > self.nearest
        ):
            raise InvalidInputError(
                "all sizes must be positive, and posted and shared pivots among the nearest"
            )

    def pivots_for(self, num_vectors: int) -> int:
        return min(self.max_pivots, max(4 * self.nearest, 4 * math.isqrt(num_vectors)))


def normalize_vectors(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, then truncate or zero-pad them to a common width."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Rescale first so that squaring very large or very small components does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :width]


def select_pivots(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Greedily select pivots separated by at least twice the ``min_cosine`` angle, capped at 60 degrees.

    With closer pivots, matching vectors would rank them differently.
    """
    max_cosine = math.cos(min(2 * math.acos(min_cosine), math.pi / 3))
    pivots, count = np.empty_like(sample), 0
    for vector in sample:
        if not (pivots[:count] @ vector > max_cosine).any():
            pivots[count] = vector
            count += 1
    return pivots[:count].astype(np.float32)


def find_nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest pivots, nearest first."""
    distances = -unit_vectors.astype(np.float32) @ pivots.T
    nearest = np.argpartition(distances, min(count, len(pivots)) - 1, axis=1)[:, :count]
    return np.take_along_axis(
        nearest,
        np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1),
        axis=1,
    )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, pivot: int, config: PivotIndexConfig
) -> np.ndarray:
    """Return a boolean mask of the permutation pairs to verify in the posting list of ``pivot``.

    To avoid duplicates, a pair that occurs in several lists is assigned to the one with the lowest pivot index.
    """
    has_min_shared = _count_shared_pivots(left, right) >= min(
        config.min_shared, left.shape[1]
    )
    earlier_pivots = np.where(
        left[:, : config.posted] < pivot, left[:, : config.posted], -1
    )
    return has_min_shared & (
        _count_shared_pivots(earlier_pivots, right[:, : config.posted]) == 0
    )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the shared pivots of each pair using an inverted index of ``right``. Entries of -1 in ``left`` are ignored."""
    inverted_index = np.zeros((max(left.max(), right.max()) + 2, len(right)), bool)
    inverted_index[right, np.arange(len(right))[:, None]] = True
    return inverted_index[left].sum(axis=1, dtype=np.uint16)
