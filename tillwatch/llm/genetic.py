"""A grouping genetic algorithm for bin packing, as it runs on one island inside a task.

It follows Falkenauer, "A Hybrid Grouping Genetic Algorithm for Bin Packing" (1996): the genes are
whole bins, not items. A packing is an array of each item's bin, numbered from 0 without gaps.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

_UNASSIGNED = -1
_INJECTED_BINS = 12
_DISSOLVED_BINS = 12
_EXCHANGE_PASSES = 3
_SUBPROBLEM_ITEMS = 512


class Island:
    """Breeds packings of the same items. Equal seeds give equal results."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)
        self.fewest_bins = lower_bound(self.lengths, capacity)

    def founders(self, count: int) -> list[np.ndarray]:
        """Best fit by decreasing length, and then by ever more blurred lengths."""
        packings = []
        for blur in np.linspace(0, 0.1, count):
            seen = self.lengths * (
                1 + blur * self.random.normal(size=len(self.lengths))
            )
            empty = np.full(len(self.lengths), _UNASSIGNED)
            packings.append(self._best_fit(empty, np.argsort(-seen, kind="stable")))
        return packings

    def evolve(
        self, packings: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """The fittest packings, best first, after breeding. Stops at a proven optimum."""
        ranked = {self.cost(packing): packing for packing in packings}
        for _ in range(children):
            costs = sorted(ranked)[:size]
            ranked = {cost: ranked[cost] for cost in costs}
            if costs[0][0] <= self.fewest_bins:
                break
            host, rival, donor = self.random.integers(len(costs), size=3)
            child = self.cross(ranked[costs[min(host, rival)]], ranked[costs[donor]])
            ranked[self.cost(child)] = child
        return [ranked[cost] for cost in sorted(ranked)[:size]]

    def refine(self, packing: np.ndarray, size: int, children: int) -> np.ndarray:
        """Deal all bins into small parts, and breed each part with that many children of its own.

        A child changes only a few bins, so this is what makes the effort grow with the problem.
        A part that is at its lower bound stays as it is, and no part gets worse.
        """
        bins = packing.max() + 1
        parts = min(
            math.ceil(len(packing) / _SUBPROBLEM_ITEMS), bins // _DISSOLVED_BINS
        )
        if parts <= 1 or bins <= self.fewest_bins:
            return packing
        homes = (self.random.permutation(bins) % parts)[packing]
        refined, used = np.empty_like(packing), 0
        for items in np.split(
            np.argsort(homes, kind="stable"), np.bincount(homes).cumsum()[:-1]
        ):
            part = Island(
                self.lengths[items], self.capacity, [self.random.integers(2**63)]
            )
            best = _renumber_bins(packing[items])
            if best.max() + 1 > part.fewest_bins:
                best = part.evolve([best, *part.founders(size)], size, children)[0]
            refined[items] = used + best
            used += best.max() + 1
        return refined

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Fewer bins are better, and then uneven fills, since a nearly empty bin may yet vanish."""
        fills = self._fills(packing)
        return len(fills), -int(fills @ fills)

    def cross(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject whole well-filled bins of the donor into the host, and repack what they displace.

        The host's bins that now hold duplicates are dissolved, and as a mutation a few slack ones.
        """
        host_fills = self._fills(host)
        donor_fills = self._fills(donor)
        promising = np.unique(donor[donor_fills[donor] > host_fills[host]])
        offered = self.random.permutation(promising)[: 2 * _INJECTED_BINS]
        chosen = offered[np.argsort(-donor_fills[offered], kind="stable")]
        injected = np.isin(
            donor, chosen[: self.random.integers(1, _INJECTED_BINS)], kind="table"
        )

        slack = (self.capacity - host_fills) * self.random.exponential(
            size=len(host_fills)
        )
        dissolved = np.zeros(len(host_fills), bool)
        dissolved[np.argsort(-slack)[: self.random.integers(2, _DISSOLVED_BINS)]] = True
        dissolved[host[injected]] = True

        child = np.where(dissolved[host], _UNASSIGNED, host)
        child[injected] = len(host_fills) + donor[injected]
        child = _renumber_bins(child)
        for _ in range(_EXCHANGE_PASSES):
            self._exchange(child)
        loose = np.flatnonzero(child == _UNASSIGNED)
        return self._best_fit(
            child, loose[np.argsort(-self.lengths[loose], kind="stable")]
        )

    def _exchange(self, packing: np.ndarray) -> None:
        """Let loose items replace shorter ones, which fills bins and leaves easier items loose."""
        free = np.append(self.capacity - self._fills(packing), 0)
        placed = self.random.permutation(np.flatnonzero(free[packing]))
        lengths = self.lengths[placed]
        bins = packing[placed]
        room = lengths + free[bins]
        for item in np.flatnonzero(packing == _UNASSIGNED):
            length = self.lengths[item]
            replaceable = np.flatnonzero((lengths < length) & (length <= room))
            if len(replaceable):
                tightest = replaceable[room[replaceable].argmin()]
                packing[item], packing[placed[tightest]] = bins[tightest], _UNASSIGNED
                room[bins == bins[tightest]] = 0

    def _best_fit(self, packing: np.ndarray, loose: np.ndarray) -> np.ndarray:
        """Put each loose item in turn into the fullest bin that has room, or else a new one."""
        free = self.capacity - self._fills(packing)
        bins_by_room, count = defaultdict(list), len(free)
        # Bit n is set while some bin has room for exactly n.
        rooms = 0
        for target in np.flatnonzero(
            free >= self.lengths[loose].min(initial=self.capacity)
        ):
            bins_by_room[int(free[target])].append(target)
            rooms |= 1 << int(free[target])
        for item, length in zip(loose.tolist(), self.lengths[loose].tolist()):
            if enough := rooms >> length:
                room = length + (enough & -enough).bit_length() - 1
                target = bins_by_room[room].pop()
                if not bins_by_room[room]:
                    rooms ^= 1 << room
            else:
                room = self.capacity
                target = count
                count = count + 1
            packing[item] = target
            bins_by_room[room - length].append(target)
            rooms |= 1 << (room - length)
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNASSIGNED, self.lengths)[1:].astype(np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer bins. This is the bound L2 of Martello and Toth (1990)."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    items_up_to = counts.cumsum()
    tokens_up_to = (counts * np.arange(capacity + 1)).cumsum()
    # Ignoring the items of at most this length, any that leaves no more room fills its bin.
    ignored = np.arange((capacity + 1) // 2)
    longest = capacity - ignored - 1
    tokens = tokens_up_to[longest] - tokens_up_to[ignored]
    bins = len(lengths) - items_up_to[longest] + (tokens + capacity - 1) // capacity
    return int(max(bins.max(), len(lengths) - items_up_to[capacity // 2]))


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    is_used = np.bincount(packing - _UNASSIGNED) > 0
    is_used[0] = True
    return (is_used.cumsum() + _UNASSIGNED - 1)[packing - _UNASSIGNED]
