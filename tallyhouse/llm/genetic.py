"""One island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing is an array mapping each item to a bin id, with bins numbered consecutively. Genes are
whole bins rather than items, so a well-filled bin is inherited intact.
"""

import heapq
from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1

# Maximum number of bins injected per crossover and emptied per mutation.
INJECTED_BINS = 6
EMPTIED_BINS = 8


class Island:
    """Evolves a population of packings for one pool of items."""

    def __init__(self, sizes: np.ndarray, capacity: int, rng: np.random.Generator):
        self.sizes = sizes
        self.capacity = capacity
        self.random = rng
        # Lower bound on the bin count: the total size must fit, and no two items larger than half
        # the capacity can share a bin.
        self.fewest_possible = max(
            -(-int(sizes.sum()) // capacity), (2 * sizes > capacity).sum()
        )

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing, with increasingly noisy ordering."""
        population = []
        for noise_scale in np.linspace(0, 0.3, population_size):
            priority = self.sizes * (
                1 + noise_scale * self.random.standard_normal(len(self.sizes))
            )
            empty_packing = np.full(len(self.sizes), UNPLACED)
            population.append(
                self.best_fit(empty_packing, np.argsort(-priority, kind="stable"))
            )
        return population

    def evolve(
        self, population: list[np.ndarray], population_size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return the ``population_size`` fittest, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_offspring):
            best_costs = sorted(packings_by_cost)[:population_size]
            if best_costs[0][0] <= self.fewest_possible:
                break
            host_rank, donor_rank = sorted(
                self.random.integers(len(best_costs), size=2)
            )
            child = self.mutate(
                self.crossover(
                    packings_by_cost[best_costs[host_rank]],
                    packings_by_cost[best_costs[donor_rank]],
                )
            )
            child = self.reinsert(child)
            packings_by_cost = {cost: packings_by_cost[cost] for cost in best_costs} | {
                self.cost(child): child
            }
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing by bin count. Ties favour uneven loads, as a bin is closer to empty."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item size) of each bin."""
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)

    def crossover(self, host: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins and remove the host bins that share items with them.

        The remaining items of the removed bins are marked as unplaced.
        """
        loads = self.fills(donor)
        well_filled_bins = np.flatnonzero(loads >= np.median(loads))
        n_bins = self.random.integers(1, INJECTED_BINS + 1)
        is_injected = np.isin(donor, self.random.choice(well_filled_bins, n_bins))
        child = np.where(np.isin(host, host[is_injected]), UNPLACED, host)
        child[is_injected] = donor[is_injected] + host.max() + 1
        return _renumber_bins(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Empty a few bins, sampled in proportion to their free space."""
        free_space = self.capacity - self.fills(packing) + 0.01
        n_bins = self.random.integers(1, EMPTIED_BINS + 1)
        emptied_bins = self.random.choice(
            len(free_space), n_bins, p=free_space / free_space.sum()
        )
        return _renumber_bins(
            np.where(np.isin(packing, emptied_bins), UNPLACED, packing)
        )

    def reinsert(self, packing: np.ndarray) -> np.ndarray:
        """Swap unplaced items with smaller placed ones where they fit, then best-fit the rest."""
        packing, sizes = packing.copy(), self.sizes
        # UNPLACED (-1) indexes the trailing zero, so unplaced items are never swap targets.
        free_space = np.append(self.capacity - self.fills(packing), 0)
        unplaced_heap = sorted(
            (-sizes[item], item) for item in np.flatnonzero(packing == UNPLACED)
        )
        remaining_items = []
        while unplaced_heap:
            _, item = heapq.heappop(unplaced_heap)
            gains = sizes[item] - sizes
            gains[gains > free_space[packing]] = 0
            swap_target = gains.argmax()
            if gains[swap_target] <= 0:
                remaining_items.append(item)
                continue
            free_space[packing[swap_target]] -= gains[swap_target]
            packing[item], packing[swap_target] = packing[swap_target], UNPLACED
            heapq.heappush(unplaced_heap, (-sizes[swap_target], swap_target))
        return self.best_fit(packing, np.array(remaining_items, np.int64))

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items``, in order, to the fullest bin it fits in, or to a new bin."""
        free_space = (self.capacity - self.fills(packing)).tolist()
        open_bins = sorted(
            (space, bin_id) for bin_id, space in enumerate(free_space) if space
        )
        n_bins, assignments = len(free_space), []
        for size in self.sizes[items].tolist():
            best_index = bisect_left(open_bins, (size, 0))
            if best_index < len(open_bins):
                space, bin_id = open_bins.pop(best_index)
            else:
                space, bin_id, n_bins = self.capacity, n_bins, n_bins + 1
            insort(open_bins, (space - size, bin_id))
            assignments.append(bin_id)
        packing = packing.copy()
        packing[items] = assignments
        return packing


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    """Renumber bins consecutively after some have been removed."""
    in_use = np.bincount(packing + 1)[1:] > 0
    return np.append(np.cumsum(in_use) - 1, UNPLACED)[packing]
