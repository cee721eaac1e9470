"""Minimum bin slack packing, planned from a histogram of piece lengths.

Each sequence takes the longest remaining piece and the multiset of other pieces that fills it
best (Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem", 1999).
That pattern is repeated while enough pieces remain, so the size of the plan depends on the
capacity and is nearly independent of the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple


class PieceGroup(NamedTuple):
    """Consecutively ranked pieces of one ``piece_length``, minus their first ``skip`` tokens."""

    piece_length: int
    first_rank: int
    n_pieces: int
    skip: int


class Placement(NamedTuple):
    """The target position for ``length`` tokens of each piece in the group ``lot``.

    Pieces are numbered consecutively from ``first_seat``. Starting at ``first_sequence``, each
    sequence holds ``per_sequence`` of them, laid out contiguously from ``offset``.
    """

    lot: PieceGroup
    length: int
    first_seat: int
    per_sequence: int
    first_sequence: int
    offset: int


def solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of lengths from ``counts`` with the largest sum up to ``max_sum``.

    Reachable sums are tracked in an integer bitset. Lengths are tried in descending order and the
    search stops at an exact fit, which saves short pieces for later gaps.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    steps = []
    for length in sorted(
        (length for length in counts if length <= max_sum), reverse=True
    ):
        steps.append((length, reachable))
        remaining = min(counts[length], max_sum // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            reachable |= (reachable << batch_size * length) & sum_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> max_sum:
            break

    chosen: Counter[int] = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def plan_placements(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Assign pieces to sequences. ``histogram`` counts them by length, from 1 to ``capacity``.

    If the best pattern leaves a gap larger than ``max_slack``, another piece is split to fill it
    and the remainder is packed later. Only the last sequence can therefore exceed ``max_slack``.
    """
    pool = _PiecePool()
    for length, count in histogram.items():
        pool.put(length, PieceGroup(length, 0, count, 0))

    placements, n_sequences = [], 0
    while pool.counts:
        pattern, repeats = _choose_next_pattern(pool, capacity, max_slack)
        offset = 0
        for length, per_sequence in sorted(pattern.items(), reverse=True):
            slot = 0
            for group in pool.take(length, per_sequence * repeats):
                placements.append(
                    Placement(group, length, slot, per_sequence, n_sequences, offset)
                )
                slot += group.n_pieces
            offset += per_sequence * length
        n_sequences += repeats
    return placements


class _PiecePool:
    """Unassigned pieces, indexed by remaining length."""

    def __init__(self) -> None:
        self.counts: dict[int, int] = {}
        self._lots: defaultdict[int, deque[PieceGroup]] = defaultdict(deque)

    def put(self, length: int, group: PieceGroup) -> None:
        self.counts[length] = self.counts.get(length, 0) + group.n_pieces
        self._lots[length].append(group)

    def take(self, length: int, n_needed: int) -> list[PieceGroup]:
        self.counts[length] -= n_needed
        if not self.counts[length]:
            del self.counts[length]
        taken = []
        while n_needed > 0:
            group = self._lots[length].popleft()
            taken.append(group._replace(n_pieces=min(n_needed, group.n_pieces)))
            if group.n_pieces > n_needed:
                rank = group.first_rank + n_needed
                n_remaining = group.n_pieces - n_needed
                self._lots[length].appendleft(
                    group._replace(first_rank=rank, n_pieces=n_remaining)
                )
            n_needed -= group.n_pieces
        return taken

    def times_available(self, pattern: Counter[int]) -> int:
        return min(self.counts[length] // count for length, count in pattern.items())


def _choose_next_pattern(
    pool: _PiecePool, capacity: int, max_slack: int
) -> tuple[Counter[int], int]:
    """Return the piece lengths for the next sequence and how many times that pattern can repeat."""
    longest = max(pool.counts)
    pattern = solve_subset_sum(
        pool.counts | {longest: pool.counts[longest] - 1}, capacity - longest
    )
    pattern[longest] += 1
    gap = capacity - sum(length * count for length, count in pattern.items())
    unused_lengths = (
        length for length, count in pool.counts.items() if count > pattern[length]
    )
    if gap <= max_slack or not (length_to_split := max(unused_lengths, default=0)):
        return pattern, pool.times_available(pattern)

    # Every unused piece is longer than the gap; otherwise it would be part of the pattern.
    repeats = pool.times_available(pattern + Counter([length_to_split]))
    for group in pool.take(length_to_split, repeats):
        pool.put(gap, group)
        pool.put(length_to_split - gap, group._replace(skip=group.skip + gap))
    return pattern + Counter([gap]), repeats
