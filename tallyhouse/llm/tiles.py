"""Bulk candidate verification using exact shingle overlaps within a bounded tile of documents.

A cluster of near-duplicates has far more candidate pairs than documents. Its texts are therefore
gathered once and compared by matrix multiplication, and only the required pairs become rows.
"""

import numpy as np

from tallyhouse.llm.shingles import ShingleSets, is_run_start

# Small enough that the overlap counts of each matrix product are exact in float32.
SHINGLES_PER_PRODUCT = 2048


def build_adjacency_matrix(sets: ShingleSets, threshold_pct: int) -> np.ndarray:
    """Flag set pairs with Jaccard similarity >= ``threshold_pct`` percent, excluding self-pairs."""
    n_sets = len(sets.sizes)
    order = np.argsort(sets.hashes)
    is_first = is_run_start(sets.hashes[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = sets.owners[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    overlap = np.zeros((n_sets, n_sets), np.int32)
    starts = np.flatnonzero(is_run_start(columns // SHINGLES_PER_PRODUCT))
    for start, end in zip(starts, [*starts[1:], len(columns)]):
        incidence = np.zeros(
            (n_sets, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlap, 0)
    return overlap * np.int64(100 + threshold_pct) >= threshold_pct * np.add.outer(
        sets.sizes, sets.sizes
    )


def find_spanning_pairs(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each node with the lowest index in its connected component, excluding self-pairs."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for node in np.flatnonzero(unvisited):
        frontier = [node] if unvisited[node] else []
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    non_roots = np.flatnonzero(roots != np.arange(len(adjacency)))
    return non_roots, roots[non_roots]
