"""A single island of a grouping genetic algorithm for bin packing (Falkenauer 1996).

A packing maps each item to a bin index, with no gaps in the indices. Genes are whole bins, so a
child inherits combinations of items that fill a bin well rather than individual assignments.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
INJECTED_BINS = 6
DISSOLVED_BINS = 6
MUTATION_RATE = 0.5


@dataclass(frozen=True)
class Island:
    """Evolves a population of bin packings for items of the given `sizes`."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item size) of each bin."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, which are closer to freeing a bin."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy variants."""
        empty_packing = np.full(len(self.sizes), UNPLACED, np.int32)
        return [self.best_fit(empty_packing, 0.02 * i) for i in range(count)]

    def evolve(
        self, population: list[np.ndarray], num_children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the population sorted best first.

        A child replaces the worst packing if its cost is lower and not already in the population.
        """
        packings_by_cost = {self.cost(packing): packing for packing in population}
        min_bins = -(-int(self.sizes.sum()) // self.capacity)
        for _ in range(num_children):
            costs = sorted(packings_by_cost)
            if costs[0][0] <= min_bins:
                break
            receiver_rank, donor_rank = sorted(self.random.integers(len(costs), size=2))
            child = self.cross(
                packings_by_cost[costs[receiver_rank]],
                packings_by_cost[costs[donor_rank]],
            )
            if receiver_rank == donor_rank or self.random.random() < MUTATION_RATE:
                child = self.mutate(child)
            packings_by_cost[self.cost(child)] = child
            if len(packings_by_cost) > len(population):
                del packings_by_cost[max(packings_by_cost)]
        return [packings_by_cost[cost] for cost in sorted(packings_by_cost)]

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, drop conflicting bins, and reinsert items.

        A donor bin is well filled if it is fuller, on average, than the receiver's bins for its items.
        """
        receiver_loads = self.fills(receiver)
        donor_loads = self.fills(donor)
        gains = np.bincount(donor, donor_loads[donor] - receiver_loads[receiver])
        selected_bins = self._some(
            np.flatnonzero(gains > 0), INJECTED_BINS, len(donor_loads)
        )
        injected_items = selected_bins[donor]
        conflicting_bins = np.zeros(len(receiver_loads), bool)
        conflicting_bins[receiver[injected_items]] = True
        child = np.where(conflicting_bins[receiver], UNPLACED, receiver)
        child[injected_items] = len(receiver_loads) + donor[injected_items]
        return self.best_fit(self.trade_up(child))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the least-loaded bin and a few random non-full bins, and reinsert their items."""
        loads = self.fills(packing)
        removed_bins = self._some(
            np.flatnonzero(loads < self.capacity), DISSOLVED_BINS, len(loads)
        )
        removed_bins[loads.argmin()] = True
        return self.best_fit(
            self.trade_up(np.where(removed_bins[packing], UNPLACED, packing))
        )

    def trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unplaced item with the smallest placed item it can replace within capacity.

        Only smaller items are evicted, as they are easier to reinsert. Modifies `packing` in place.
        """
        free_space = np.append(self.capacity - self.fills(packing), 0)
        candidates = np.flatnonzero(free_space[packing] > 0)
        bins = packing[candidates]
        sizes = self.sizes[candidates]
        for item in self.random.permutation(
            np.flatnonzero(packing == UNPLACED)
        ).tolist():
            gains = self.sizes[item] - sizes
            gains *= gains <= free_space[bins]
            if len(gains) and gains[best := gains.argmax()] > 0:
                free_space[bins[best]] -= gains[best]
                packing[item], packing[candidates[best]] = bins[best], UNPLACED
                candidates[best], sizes[best] = item, self.sizes[item]
        return packing

    def best_fit(self, packing: np.ndarray, noise_std: float = 0.0) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, perturbing the sort order by `noise_std`."""
        loads = self.fills(packing)
        packing = np.append(np.cumsum(loads > 0) - 1, UNPLACED).astype(np.int32)[
            packing
        ]
        free_space = self.capacity - loads[loads > 0]
        # Encode free space and bin index in one integer so binary search finds the tightest fit.
        bin_keys = np.sort(
            (free_space << 32 | np.arange(len(free_space)))[free_space > 0]
        ).tolist()
        items = np.flatnonzero(packing == UNPLACED)
        noisy_sizes = self.sizes[items] * self.random.normal(1, noise_std, len(items))
        items = items[np.argsort(-noisy_sizes, kind="stable")]
        num_bins = len(free_space)
        assignments = []
        for size in self.sizes[items].tolist():
            index = bisect_left(bin_keys, size << 32)
            if index < len(bin_keys):
                bin_key = bin_keys.pop(index)
            else:
                bin_key = self.capacity << 32 | num_bins
                num_bins = num_bins + 1
            assignments.append(bin_key & 0xFFFFFFFF)
            insort(bin_keys, bin_key - (size << 32))
        packing[items] = assignments
        return packing

    def _some(
        self, candidates: np.ndarray, max_selected: int, num_bins: int
    ) -> np.ndarray:
        """Return a mask of 1 to `max_selected` random candidate bins, all False if there are none."""
        mask = np.zeros(num_bins, bool)
        mask[
            self.random.permutation(candidates)[
                : self.random.integers(max_selected) + 1
            ]
        ] = True
        return mask
