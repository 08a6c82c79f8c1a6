"""Prefix filtering for passages: select rare shingles such that any near-duplicate source contains at least one."""

from functools import partial

import numpy as np

_ROUNDING_TOLERANCE = 1e-6


def select_probe_shingles(
    shingles: np.ndarray,
    doc_freqs: np.ndarray,
    is_unresolved: np.ndarray,
    min_width: int,
    min_similarity: float,
) -> np.ndarray:
    """Select shingles of a text so that every source of a passage with an unresolved position contains at least one.

    ``doc_freqs`` is the document frequency of the shingle at each position, or 0 if no candidate source contains it.
    A source with none of the selected shingles can only match on the rest, so the rarest shingles are selected until
    the rest can no longer form a matching passage. A common phrase surrounded by unique text cannot form one to begin
    with, so nothing is selected for it.
    """
    unique_shingles, first_positions, codes = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    positions = np.arange(len(shingles))
    is_first = first_positions[codes] == positions
    is_run_start = np.diff(codes, prepend=-1) != 0
    recurs_later = is_first & (np.bincount(codes[is_run_start])[codes] > 1)
    next_unresolved = np.minimum.accumulate(
        np.where(is_unresolved, positions, len(positions))[::-1]
    )[::-1]
    min_last = np.maximum(positions + min_width - 1, next_unresolved)
    is_selected = np.zeros(len(unique_shingles), bool)
    while True:
        shared = (doc_freqs > 0) & ~is_selected[codes]
        get_candidate_mask = partial(
            _candidate_passage_mask, shared, is_first, min_last, min_similarity
        )
        candidates = np.flatnonzero(shared & get_candidate_mask(is_run_start, 0))
        if len(candidates) and (n_recurring := np.count_nonzero(shared & recurs_later)):
            candidates = candidates[
                get_candidate_mask(is_first, n_recurring)[candidates]
            ]
        if not len(candidates):
            return unique_shingles[is_selected]
        candidates = candidates[
            doc_freqs[candidates] <= 2 * doc_freqs[candidates].min()
        ]
        candidates = candidates[
            np.lexsort((doc_freqs[candidates], ~is_unresolved[candidates]))
        ]
        is_selected[codes[candidates[: np.count_nonzero(is_selected) + 1]]] = True


def _candidate_passage_mask(
    shared: np.ndarray,
    is_first: np.ndarray,
    min_last: np.ndarray,
    min_similarity: float,
    counted: np.ndarray,
    uncounted: int,
) -> np.ndarray:
    """Return a mask of the positions covered by a span that could reach ``min_similarity``.

    A span must start and end on shared shingles and extend at least to its start's ``min_last``. Similarity is
    set-based, so an unshared shingle lowers the score only at its first occurrence. Shared shingles raise the score
    at the span's start, at the ``counted`` positions, and at no more than ``uncounted`` other positions.
    """
    scores = np.where(
        shared, (1 - min_similarity) * counted, -min_similarity * is_first
    )
    prefix_sums = np.cumsum(scores)
    suffix_max = np.maximum.accumulate(np.where(shared, prefix_sums, -np.inf)[::-1])[
        ::-1
    ]
    initial_score = (1 - min_similarity) * (1 + uncounted)
    last = (
        np.searchsorted(
            -suffix_max, initial_score - prefix_sums + _ROUNDING_TOLERANCE, "right"
        )
        - 1
    )
    return np.maximum.accumulate(
        np.where(shared & (last >= min_last), last, -1)
    ) >= np.arange(len(shared))
