"""Weighted apportionment with upper limits, as exact fractional shares or integer seats."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], limits: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a limit proportionally among the uncapped shares."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: limits[i] / weights[i],
    ):
        shares[i] = min(limits[i], total * weights[i] / remaining_weight)
        total -= shares[i]
        remaining_weight -= weights[i]
    return shares


def allocate_sainte_lague(
    seats: int, votes: Sequence[Fraction], limits: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party with the highest quotient ``votes / (2 * allocated + 1)`` still below its limit.

    Ties go to the earlier party, and seats stay unallocated once all parties reach their limits. Adding seats never
    reduces a party's allocation. Seats for all quotients above a safe bound are allocated up front, so the running
    time does not grow with the number of seats.
    """
    if not any(votes):
        return [0] * len(votes)
    safe_rate = max(seats - Fraction(len(votes), 2), Fraction(0)) / sum(votes)
    allocated = [
        min(limit, math.ceil(vote * safe_rate - Fraction(1, 2)))
        for vote, limit in zip(votes, limits)
    ]
    quotient_heap = [
        (-Fraction(vote, 2 * allocated[party] + 1), party)
        for party, vote in enumerate(votes)
        if vote
    ]
    heapq.heapify(quotient_heap)
    remaining = seats - sum(allocated)
    while remaining and quotient_heap:
        _, party = heapq.heappop(quotient_heap)
        if allocated[party] < limits[party]:
            allocated[party] += 1
            remaining -= 1
            heapq.heappush(
                quotient_heap,
                (-Fraction(votes[party], 2 * allocated[party] + 1), party),
            )
    return allocated
