"""Shingle alignment between a text and one source, a text and a block of sources, or a batch of text-source pairs."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelflift.llm import arrays

_POSITIONS_PER_CHUNK = 1 << 18

# Not -1, because a following match at position 0 would look like the continuation of a run.
_NO_MATCH = -2


def align(text: np.ndarray, source: np.ndarray, width: int) -> np.ndarray:
    """Match each shared shingle to its next source occurrence at or after the current diagonal, or else its first.

    For shingles that repeat in the source, occurrences that match for ``width`` consecutive shingles take priority.
    Shingle codes must be in ``range(len(text) + len(source))``.
    """
    occurrences = np.bincount(source, minlength=len(text) + len(source))
    pos_by_code = np.zeros_like(occurrences)
    pos_by_code[source] = np.arange(len(source))
    text_pos = np.flatnonzero(occurrences[text])
    source_pos = pos_by_code[text[text_pos]]
    if len(ambiguous := np.flatnonzero(occurrences[text[text_pos]] > 1)):
        source_pos = (
            text_pos
            if np.array_equal(text, source)
            else _resolve_ambiguous_matches(
                text, source, text_pos, source_pos, ambiguous, width
            )
        )
    return np.array([text_pos, source_pos])


def _resolve_ambiguous_matches(
    text: np.ndarray,
    source: np.ndarray,
    text_pos: np.ndarray,
    source_pos: np.ndarray,
    ambiguous: np.ndarray,
    width: int,
) -> np.ndarray:
    """Resolve the matches at the ``ambiguous`` indices sequentially, as each choice depends on the previous one."""
    hashes = arrays.sliding_hash(np.concatenate([text, source]), width)
    text_hashes = hashes[: max(len(text) - width + 1, 0)].tolist()
    repeated = np.bincount(source)[source] > 1
    by_hash, by_shingle = (
        _index_positions(values, repeated) for values in (hashes[len(text) :], source)
    )
    shifts = [0, *(source_pos - text_pos).tolist()]
    for i, pos, shingle in zip(
        ambiguous.tolist(),
        text_pos[ambiguous].tolist(),
        text[text_pos[ambiguous]].tolist(),
    ):
        candidates = (
            pos < len(text_hashes) and by_hash.get(text_hashes[pos])
        ) or by_shingle[shingle]
        shifts[i + 1] = (
            candidates[bisect_left(candidates, pos + shifts[i]) % len(candidates)] - pos
        )
    return text_pos + shifts[1:]


def _index_positions(values: np.ndarray, mask: np.ndarray) -> dict[int, list[int]]:
    positions = defaultdict(list)
    selected = np.flatnonzero(mask[: len(values)])
    for pos, value in zip(selected.tolist(), values[selected].tolist()):
        positions[value].append(pos)
    return positions


class MatchedSpans(NamedTuple):
    """Matching shingle ranges in a text and in the sources indexed by ``source``. Bounds are inclusive."""

    first: np.ndarray
    last: np.ndarray
    source: np.ndarray
    source_first: np.ndarray
    source_last: np.ndarray
    similarity: np.ndarray


class _PreviousOccurrences:
    """Maps each position in concatenated texts to the ``previous`` occurrence of its code in the same text, or -1."""

    def __init__(self, codes: np.ndarray, text_ids: np.ndarray) -> None:
        self.by_code = order = np.sort(codes << 32 | np.arange(len(codes))) & 0xFFFFFFFF
        keys = (codes << 32 | text_ids)[order]
        duplicates = np.flatnonzero(keys[1:] == keys[:-1])
        self.previous = np.full(len(codes), -1)
        self.previous[order[duplicates + 1]] = order[duplicates]
        self.is_repeat = self.previous >= 0
        self._repeats = np.flatnonzero(self.is_repeat)

    def count_distinct(self, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        counts = lasts - firsts + 1
        if len(self._repeats):
            low, high = np.searchsorted(self._repeats, [firsts, lasts + 1])
            for chunk in arrays.chunk_slices(high - low, _POSITIONS_PER_CHUNK):
                span_ids, offsets = arrays.expand_group_indices(
                    high[chunk] - low[chunk]
                )
                is_duplicate = (
                    self.previous[self._repeats[low[chunk][span_ids] + offsets]]
                    >= firsts[chunk][span_ids]
                )
                counts[chunk] -= np.bincount(
                    span_ids[is_duplicate], minlength=len(counts[chunk])
                )
        return counts


class SourceBlock:
    """A shingle index over a block of sources, for comparing a text with many of them in one vectorized pass."""

    def __init__(
        self, sources: Sequence[np.ndarray], min_width: int, min_similarity: float
    ) -> None:
        self._min_width = min_width
        self._min_similarity = min_similarity
        self._sizes = np.array([len(shingles) for shingles in sources])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._owner, _ = arrays.expand_group_indices(self._sizes)
        self._names, self._codes = np.unique(
            np.concatenate(sources), return_inverse=True
        )
        self._recurrences = _PreviousOccurrences(self._codes, self._owner)
        first_positions = self._recurrences.by_code[
            ~self._recurrences.is_repeat[self._recurrences.by_code]
        ]
        self._holders = self._owner[first_positions]
        self._holder_counts = np.bincount(
            self._codes[first_positions], minlength=len(self._names)
        )
        self._first_holders = np.cumsum(self._holder_counts) - self._holder_counts

    def holders_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the sources that contain any of the shingles."""
        _, codes = self._find(shingles)
        shingle_idx, offsets = arrays.expand_group_indices(self._holder_counts[codes])
        has_match = np.zeros(len(self._sizes), bool)
        has_match[self._holders[self._first_holders[codes][shingle_idx] + offsets]] = (
            True
        )
        return has_match

    def similar_stretches(
        self, shingles: np.ndarray, eligible: np.ndarray, sources: np.ndarray
    ) -> Iterator[MatchedSpans]:
        """Yield the near-duplicate spans that a text shares with each source indexed by ``sources``.

        A span must contain at least one ``eligible`` position. An alignment below the similarity threshold is split
        at its largest gap, and both parts are checked again.
        """
        distinct, text = np.unique(shingles, return_inverse=True)
        repeats = _PreviousOccurrences(text, np.zeros_like(text))
        eligible_cumsum = np.append(0, np.cumsum(eligible))
        found, codes = self._find(distinct)
        to_text_code = np.full(len(self._names), len(text))
        to_text_code[codes] = found
        for chunk in arrays.chunk_slices(
            self._sizes[sources] + len(text), _POSITIONS_PER_CHUNK
        ):
            runs = _find_diagonal_runs(
                self._align(text, to_text_code, sources[chunk]), repeats.is_repeat
            )
            for first, last, low, high, similarity in _split_until_similar(
                runs,
                repeats,
                self._recurrences,
                eligible_cumsum,
                self._min_width,
                self._min_similarity,
            ):
                source = self._owner[low]
                start = self._starts[source]
                yield MatchedSpans(
                    first, last, source, low - start, high - start, similarity
                )

    def _find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the shingles that occur in the block, and their block-level codes."""
        codes = np.searchsorted(self._names, shingles) % len(self._names)
        found = np.flatnonzero(self._names[codes] == shingles)
        return found, codes[found]

    def _align(
        self, text: np.ndarray, to_text_code: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Return the block positions that :func:`align` matches, indexed by source and text position."""
        sizes = self._sizes[sources]
        unknown_code = len(text)
        starts = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(sources)), sizes)
        positions = np.arange(len(row)) + np.repeat(
            self._starts[sources] - starts, sizes
        )
        source_codes = to_text_code[self._codes[positions]]
        by_shingle = np.full((len(sources), unknown_code + 1), _NO_MATCH, np.int32)
        by_shingle[row, source_codes] = positions
        matches = by_shingle.take(text, axis=1)
        for ambiguous in set(
            row[
                self._recurrences.is_repeat[positions] & (source_codes < unknown_code)
            ].tolist()
        ):
            codes = source_codes[starts[ambiguous] :][: sizes[ambiguous]]
            text_pos, source_pos = align(
                text,
                codes + (codes == unknown_code) * np.arange(len(codes)),
                self._min_width,
            )
            matches[ambiguous, text_pos] = self._starts[sources[ambiguous]] + source_pos
        return matches


def find_paired_spans(
    texts: Sequence[np.ndarray],
    sources: Sequence[np.ndarray],
    min_width: int,
    min_similarity: float,
) -> Iterator[MatchedSpans]:
    """Yield the near-duplicate spans that each text shares with the source at the same index."""
    sizes = np.array(
        [[len(shingles) for shingles in side] for side in (texts, sources)]
    )
    starts, source_starts = np.pad(np.cumsum(sizes, axis=1), ((0, 0), (1, 0)))
    text_ids, source_ids = (np.repeat(np.arange(len(texts)), side) for side in sizes)
    # Salt shingles by pair so that equal shingles in different pairs get different codes.
    salts = arrays.mix64(np.arange(len(texts), dtype=np.uint64))[
        np.append(text_ids, source_ids)
    ]
    distinct, codes = np.unique(
        np.concatenate([*texts, *sources]).view(np.uint64) ^ salts, return_inverse=True
    )
    text_codes = codes[: len(text_ids)]
    source_codes = codes[len(text_ids) :]
    repeats = _PreviousOccurrences(text_codes, text_ids)
    source_repeats = _PreviousOccurrences(source_codes, source_ids)
    last_pos = np.full(len(distinct), _NO_MATCH)
    np.maximum.at(last_pos, source_codes, np.arange(len(source_codes)))
    matches = last_pos[text_codes]
    shared = np.flatnonzero(matches >= 0)
    for ambiguous in set(
        text_ids[shared[source_repeats.is_repeat[matches[shared]]]].tolist()
    ):
        _, pair_codes = np.unique(
            np.concatenate([texts[ambiguous], sources[ambiguous]]), return_inverse=True
        )
        text_pos, source_pos = align(
            pair_codes[: sizes[0, ambiguous]],
            pair_codes[sizes[0, ambiguous] :],
            min_width,
        )
        matches[starts[ambiguous] + text_pos] = source_starts[ambiguous] + source_pos
    is_singleton_run = repeats.is_repeat.copy()
    is_singleton_run[arrays.run_starts(text_ids)] = True
    runs = _find_diagonal_runs(matches[np.newaxis], is_singleton_run)
    runs[-1, arrays.run_starts(text_ids[runs[0]])] = 0
    for first, last, low, high, similarity in _split_until_similar(
        runs,
        repeats,
        source_repeats,
        np.arange(len(text_codes) + 1),
        min_width,
        min_similarity,
    ):
        pair = text_ids[first]
        start = starts[pair]
        source_start = source_starts[pair]
        yield MatchedSpans(
            first - start,
            last - start,
            pair,
            low - source_start,
            high - source_start,
            similarity,
        )


def _split_until_similar(
    runs: np.ndarray,
    repeats: _PreviousOccurrences,
    source_repeats: _PreviousOccurrences,
    eligible_cumsum: np.ndarray,
    min_width: int,
    min_similarity: float,
) -> Iterator[list[np.ndarray]]:
    """Score all alignments at once, and yield the text bounds, source bounds and Jaccard similarity of those that pass.

    Each alignment begins at a run with a gap of 0, so setting another gap to 0 splits it.
    """
    while runs.size:
        firsts, lasts, source_firsts, source_lasts, gaps = runs
        starts = np.flatnonzero(gaps == 0)
        span_ids = np.cumsum(gaps == 0) - 1
        first, last = firsts[starts], np.maximum.reduceat(lasts, starts)
        low, high = np.minimum.reduceat(source_firsts, starts), np.maximum.reduceat(
            source_lasts, starts
        )
        meets_min_width = np.minimum(last - first, high - low) + 1 >= min_width
        is_candidate = meets_min_width & (
            eligible_cumsum[last + 1] > eligible_cumsum[first]
        )
        intersection = np.add.reduceat(
            (lasts - firsts + 1) * (repeats.previous[firsts] < first[span_ids]), starts
        )
        union = (
            repeats.count_distinct(first, last)
            + source_repeats.count_distinct(low, high)
            - intersection
        )
        similarity = intersection / union
        is_similar = is_candidate & (similarity >= min_similarity)
        if is_similar.any():
            yield [
                values[is_similar] for values in (first, last, low, high, similarity)
            ]
        max_gap = np.maximum.reduceat(gaps, starts)
        pending = (is_candidate & ~is_similar & (max_gap > 1))[span_ids]
        if not pending.any():
            return
        ties = np.flatnonzero(pending & (gaps == max_gap[span_ids]))
        bounds = np.append(arrays.run_starts(span_ids[ties]), len(ties))
        gaps[ties[(bounds[:-1] + bounds[1:]) // 2]] = 0
        runs = runs.compress(pending, axis=1)


def _find_diagonal_runs(matches: np.ndarray, is_repeat: np.ndarray) -> np.ndarray:
    """Return the text and source bounds of each run of consecutive matches, and the gap before it.

    The gap is 0 for the first run of each source. A shingle that occurred earlier in the text forms its own run,
    as it may or may not count toward a span's similarity.
    """
    continues = np.zeros((len(matches), len(is_repeat) + 1), bool)
    continues[:, 1:-1] = (np.diff(matches) == 1) & ~(is_repeat[1:] | is_repeat[:-1])
    starts, ends = (
        np.flatnonzero((matches >= 0) & ~linked)
        for linked in (continues[:, :-1], continues[:, 1:])
    )
    rows, firsts = np.divmod(starts, len(is_repeat))
    source_firsts = matches.take(starts)
    source_lasts = matches.take(ends)
    gaps = np.zeros_like(firsts)
    gaps[1:] = np.maximum(
        starts[1:] - ends[:-1], np.abs(source_firsts[1:] - source_lasts[:-1])
    )
    gaps[arrays.run_starts(rows)] = 0
    return np.array([firsts, firsts + ends - starts, source_firsts, source_lasts, gaps])
