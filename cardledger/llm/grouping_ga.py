"""One island of a grouping genetic algorithm for bin packing.

A packing maps each item to a bin id, but the genetic operators work on whole bins (Falkenauer, "A
hybrid grouping genetic algorithm for bin packing", 1996).
"""

import math
from bisect import bisect_left, insort

import numpy as np

POPULATION = 6

_UNPLACED = -1
_MAX_INJECTED_BINS = 16
_MAX_REMOVED_BINS = 3
_ORDER_NOISE = 0.1


class Island:
    """Evolves packings of items with the given ``lengths``. Deterministic for a given ``seed``."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, seed: tuple[int, ...] = (0,)
    ):
        self.lengths, self.capacity = lengths, capacity
        self._random = np.random.default_rng(seed)

    def founders(self) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomly perturbed orderings.

        Including best-fit decreasing ensures the evolved result is never worse than that baseline.
        """
        noises = [0, *[_ORDER_NOISE] * (POPULATION - 1)]
        return [
            self._best_fit(np.full(len(self.lengths), _UNPLACED), noise)
            for noise in noises
        ]

    def evolve(
        self, packings: list[np.ndarray], max_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return it sorted best first.

        Stop after ``max_offspring`` crossovers, or once the bin count reaches its lower bound.
        """
        ranked = sorted(
            ((self.cost(packing), packing) for packing in packings), key=_fitness_key
        )
        min_bins = math.ceil(self.lengths.sum() / self.capacity)
        for _ in range(max_offspring):
            if ranked[0][0][0] == min_bins:
                break
            donor, recipient = sorted(
                self._random.choice(len(ranked), 2, replace=False)
            )
            child = self.cross(ranked[donor][1], ranked[recipient][1])
            if (cost := self.cost(child)) not in map(_fitness_key, ranked):
                insort(ranked, (cost, child), key=_fitness_key)
                del ranked[POPULATION:]
        return [packing for _, packing in ranked[:POPULATION]]

    def cross(self, donor: np.ndarray, recipient: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins and drop overlapping recipient bins.

        As a mutation, a few underfilled recipient bins are also dropped. Unassigned items are
        then reinserted using best fit.
        """
        donor_loads = self.fills(donor)
        loads = self.fills(recipient)
        well_filled = np.flatnonzero(donor_loads >= np.median(donor_loads))
        num_injected = (
            self._random.integers(min(len(well_filled), _MAX_INJECTED_BINS)) + 1
        )
        is_injected = np.isin(
            donor, self._random.choice(well_filled, num_injected, replace=False)
        )

        is_dropped = np.zeros(len(loads), bool)
        is_dropped[recipient[is_injected]] = True
        drop_scores = (self.capacity - loads) * self._random.random(len(loads))
        is_dropped[
            np.argsort(-drop_scores)[: self._random.integers(_MAX_REMOVED_BINS) + 1]
        ] = True

        child = np.where(is_dropped[recipient], _UNPLACED, recipient)
        child[is_injected] = len(loads) + donor[is_injected]
        return self._best_fit(child, self._random.random())

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return a cost favouring fewer bins, then uneven loads (closer to emptying a bin)."""
        loads = self.fills(packing)
        return len(loads), -float(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing, self.lengths)

    def _best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item, roughly longest first, to the fullest bin it fits in."""
        is_placed = packing != _UNPLACED
        dense_bin_ids = np.cumsum(np.bincount(packing[is_placed]) > 0) - 1
        packing[is_placed] = dense_bin_ids[packing[is_placed]]
        loads = np.bincount(packing[is_placed], self.lengths[is_placed]).astype(
            np.int64
        )
        slack = (self.capacity - loads).tolist()
        num_bins = len(slack)
        open_bins = sorted((free, i) for i, free in enumerate(slack) if free)

        items = np.flatnonzero(~is_placed)
        noisy_lengths = self.lengths[items] * (
            1 + noise * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        assignments = []
        for length in self.lengths[items].tolist():
            if (best_index := bisect_left(open_bins, (length,))) == len(open_bins):
                open_bins.append((self.capacity, num_bins))
                num_bins += 1
            free, bin_id = open_bins.pop(best_index)
            assignments.append(bin_id)
            if free > length:
                insort(open_bins, (free - length, bin_id))
        packing[items] = assignments
        return packing.astype(np.int32)


def _fitness_key(pair: tuple) -> tuple[int, float]:
    return pair[0]
