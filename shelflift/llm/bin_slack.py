"""Minimum bin slack packing: fill one bin at a time as tightly as the remaining items allow.

See Gupta and Ho (1999), and Fleszar and Hindi (2002) for seeding each bin with the longest item. Items of equal length
are interchangeable, so the running time depends on the capacity and not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping


def find_best_fit_subset(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the subset of ``available`` items, as counts by length, with the largest sum that fits ``capacity``.

    Solves subset sum with a bitset in which bit ``s`` is set if the sum ``s`` is reachable. Long items are tried first,
    saving short ones to fill gaps in later bins. Items of equal length are added in batches of 1, 2, 4 and so on.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in sorted(
        (length for length in available if length <= capacity), reverse=True
    ):
        remaining = min(available[length], capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            steps.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & capacity_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, batch_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def generate_bin_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern, as item counts by length, with the number of bins that use it."""
    remaining = +Counter(counts)
    while remaining:
        longest = max(remaining)
        pattern = find_best_fit_subset(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining -= Counter(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins
