"""Compact windows: groups of subsequences of a text that share a min-hash, represented as Cartesian tree nodes.

The token with the smallest hash is the min-hash of every subsequence that contains it. The spans to its left and
right are split recursively. A node at ``centre`` whose subtree spans ``first`` to ``last`` therefore represents
all subsequences that start in ``[first, centre]`` and end in ``[centre, last]``. For ``n`` tokens, only
about ``2n / t`` nodes span ``t`` tokens or more. See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale
for Large Language Model Memorization Evaluation" (2023).
"""

from typing import NamedTuple

import numpy as np

from shelflift.llm.arrays import run_starts, sliding_argmin

_RANK_SHIFT = np.uint64(32)


class Windows(NamedTuple):
    first: np.ndarray
    centre: np.ndarray
    last: np.ndarray

    def share_a_subsequence(
        self, left: np.ndarray, right: np.ndarray, min_width: int
    ) -> np.ndarray:
        """Check whether the windows at each pair of indices share a subsequence of at least ``min_width`` tokens."""
        first = np.maximum(self.first[left], self.first[right])
        last = np.minimum(self.last[left], self.last[right])
        low = np.minimum(self.centre[left], self.centre[right])
        high = np.maximum(self.centre[left], self.centre[right])
        return (first <= low) & (high <= last) & (last - first + 1 >= min_width)

    def count_shortest(self, min_width: int) -> np.ndarray:
        """Assign each subsequence of exactly ``min_width`` tokens to one window with its min-hash and count per window.

        A window's subsequences start at consecutive positions, beginning with the earliest one that it represents.
        """
        starts = np.maximum(self.first, self.centre - min_width + 1)
        stops = self.last - min_width + 2
        order = np.argsort(self.centre)
        stops[order[:-1]] = np.minimum(stops[order[:-1]], starts[order[1:]])
        return stops - starts


def find_compact_windows(
    hashes: np.ndarray, is_token: np.ndarray, min_width: int
) -> Windows:
    """Return the nodes that span at least ``min_width`` tokens. Non-token positions separate texts.

    Tied minima within a span all cover the entire span, and only one per ``min_width`` positions becomes a node.
    """
    ranked = np.pad(
        np.where(is_token, hashes | np.uint64(1) << _RANK_SHIFT, np.uint64(0)), 1
    )
    # Any node wide enough is the minimum of some ``min_width`` window, as are the ancestors that bound its span.
    is_node = ranked == 0
    is_node[sliding_argmin(ranked, min_width)] = True
    nodes = np.flatnonzero(is_node)
    ranks = ranked[nodes] >> _RANK_SHIFT
    token_nodes = np.flatnonzero(ranks)
    prev_smaller = _previous_smaller(ranks)[token_nodes]
    next_smaller = (len(nodes) - 1 - _previous_smaller(ranks[::-1])[::-1])[token_nodes]
    order = np.argsort(prev_smaller * len(nodes) + next_smaller, kind="stable")
    distinct = order[
        run_starts(
            prev_smaller[order],
            next_smaller[order],
            (nodes[token_nodes[order]] - 1) // min_width,
        )
    ]
    return Windows(
        nodes[prev_smaller[distinct]],
        nodes[token_nodes[distinct]] - 1,
        nodes[next_smaller[distinct]] - 2,
    )


def _previous_smaller(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller rank for each positive rank. The first rank must be 0."""
    previous = np.arange(len(ranks)) - 1
    pending = np.flatnonzero(ranks)
    while len(pending := pending[ranks[previous[pending]] >= ranks[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
