"""Find maximal repeats in short byte strings using the LCP (longest common prefix) interval tree of a suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelflift.llm.arrays import expand_group_indices

# Sentinel for the preceding byte: the suffix starts its string, or the occurrences are preceded by different bytes.
_DIVERSE = -1


class Suffixes(NamedTuple):
    """Suffixes in lexicographic order. ``common`` is the LCP array: each suffix's LCP length with the previous one."""

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    preceding: np.ndarray
    common: np.ndarray


def enhanced_suffix_array(
    content: np.ndarray, bounds: np.ndarray, suffix_counts: np.ndarray
) -> Suffixes:
    """Sort the first ``suffix_counts[n]`` suffixes of each string ``content[bounds[n]:bounds[n + 1]]``.

    Suffixes are padded to fixed-width rows, so memory use is the suffix count times the longest string's length.
    """
    sizes = np.diff(bounds)
    string_idx, offset = expand_group_indices(suffix_counts)
    length = sizes[string_idx] - offset
    width = sizes.max() + 4
    padded = np.zeros((len(sizes), width + offset.max()), np.uint8)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = content
    rows = sliding_window_view(padded, width, axis=1)[string_idx, offset]
    # Append the length to distinguish padding from zero bytes in the text.
    rows[:, -4:] = length.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows = rows[order]
    string_idx = string_idx[order]
    offset = offset[order]
    length = length[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(length[1:], length[:-1]))
    preceding = np.where(
        offset > 0, padded[string_idx, offset - 1].astype(np.int16), _DIVERSE
    )
    return Suffixes(string_idx, offset, length, preceding, np.append(0, lcp))


def maximal_repeats(
    suffixes: Suffixes, copy_counts: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the length and suffix array range of each maximal repeat of at least ``min_length`` bytes.

    String ``n`` represents ``copy_counts[n]`` identical strings. Every LCP interval is right-maximal. A stack-based,
    bottom-up traversal propagates each interval's preceding byte to its parent to determine whether the repeat is
    also left-maximal.
    """
    weights = copy_counts[suffixes.string]
    lcp = np.append(np.where(suffixes.common >= min_length, suffixes.common, 0), 0)
    ranks = _candidate_suffix_ranks(
        suffixes.preceding, weights, np.flatnonzero(lcp[:-1] == 0)
    )
    leaves = np.stack(
        [
            ranks,
            suffixes.length[ranks],
            suffixes.preceding[ranks],
            weights[ranks],
            lcp[ranks + 1],
        ]
    )
    stack = []
    for rank, depth, preceding, weight, next_lcp in leaves.T.tolist():
        start_rank = rank
        while True:
            if stack and stack[-1][0] == depth:
                _, start_rank, other_preceding, other_weight = stack.pop()
                preceding = preceding if preceding == other_preceding else _DIVERSE
                weight += other_weight
            if depth == next_lcp:
                break
            if preceding == _DIVERSE and weight > 1 and depth >= min_length:
                yield depth, start_rank, rank + 1
            depth = max(next_lcp, stack[-1][0] if stack else 0)
        if depth:
            stack.append((depth, start_rank, preceding, weight))


def _candidate_suffix_ranks(
    preceding: np.ndarray, weights: np.ndarray, tree_starts: np.ndarray
) -> np.ndarray:
    """Prune trees with a single occurrence or a single preceding byte, as they cannot contain a maximal repeat."""
    min_byte = np.minimum.reduceat(preceding, tree_starts)
    max_byte = np.maximum.reduceat(preceding, tree_starts)
    is_candidate = (np.add.reduceat(weights, tree_starts) > 1) & (
        (min_byte == _DIVERSE) | (min_byte < max_byte)
    )
    return np.flatnonzero(
        np.repeat(is_candidate, np.diff(tree_starts, append=len(preceding)))
    )
