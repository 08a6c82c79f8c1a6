"""Self-join 64-bit fingerprints within a Hamming distance by traversing pairs of binary trie nodes."""

from collections.abc import Iterator

import numpy as np

BITS = 64

_PAIRS_PER_CHUNK = 1 << 16


def find_hamming_pairs(
    values: np.ndarray, trie_starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the indices of all pairs within one trie that differ in at most ``max_distance`` bits.

    ``trie_starts`` holds the start index of each trie, within which the unsigned ``values`` must be distinct and
    ascending. A node is then an index range, with its 0-child before its 1-child. Nodes are traversed in pairs while
    counting mismatched bits, and a pair that exceeds ``max_distance`` is pruned along with its subtrees. Pairs are
    processed in vectorized chunks, depth first, to bound memory use.
    """
    prefix_ones = np.zeros((BITS, len(values) + 1), np.int32)
    for bit in range(BITS):
        prefix_ones[bit, 1:] = np.cumsum(values >> np.uint64(bit) & np.uint64(1))
    trie_ends = np.append(trie_starts[1:], len(values))
    stack = [
        (
            BITS - 1,
            np.stack(
                [
                    trie_starts,
                    trie_ends,
                    trie_starts,
                    trie_ends,
                    np.zeros_like(trie_starts),
                ]
            ),
        )
    ]
    while stack:
        bit, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(values[left] ^ values[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _expand_child_pairs(
                pairs[:, ~is_leaf_pair], prefix_ones[bit], max_distance
            )
            chunk_starts = range(0, children.shape[1], _PAIRS_PER_CHUNK)
            stack.extend(
                (bit - 1, children[:, start : start + _PAIRS_PER_CHUNK])
                for start in chunk_starts
            )


def _expand_child_pairs(
    pairs: np.ndarray, prefix_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs within ``max_distance``. A pair is two index ranges and the distance so far."""

    def split_range(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        boundary = end - (prefix_ones[end] - prefix_ones[start])
        return [(start, boundary), (boundary, end)]

    child_pairs = np.hstack(
        [
            np.stack([*left, *right, pairs[4] + (left_bit != right_bit)])
            for left_bit, left in enumerate(split_range(pairs[0], pairs[1]))
            for right_bit, right in enumerate(split_range(pairs[2], pairs[3]))
        ]
    )
    left_start, left_end, right_start, right_end, distance = child_pairs
    non_empty = (left_start < left_end) & (right_start < right_end)
    return child_pairs[
        :, non_empty & (left_start <= right_start) & (distance <= max_distance)
    ]
