"""Prefix filtering with token-combination signatures, based on Wang et al. (2016).

Each set's tokens are sorted by ascending frequency and divided into frequency classes. In class 1
each token is a signature. In class k each combination of k tokens is a signature, since frequent
tokens are not selective on their own. To limit the number of combinations, each class is
hash-partitioned into groups and tokens are only combined within a group.

Two sets that share no signature have at most k - 1 common tokens per group, so every additional
token in the group must be missing from the other set. A prefix is extended until it implies more
missing tokens than the threshold allows. Similar sets therefore always share a signature.

This holds for any fixed token order. Frequencies only affect how selective the signatures are.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.hashing import mix64
from tallyhouse.llm.shingles import ShingleSets, is_run_start

# Tokens are counted in a fixed-size hash table, so each count is an upper bound on frequency.
# In a larger corpus, collisions cause more tokens to be treated as frequent and combined.
COUNT_CELLS = 1 << 22

# Approximate limit on combinations per prefix token. Does not affect results.
COMBINATIONS_PER_TOKEN = 128


class Signatures(NamedTuple):
    """Parallel arrays with one entry per signature of each set."""

    owner: np.ndarray
    value: np.ndarray
    # The maximum size of a set that can still be similar if it shares no earlier signature.
    reach: np.ndarray
    # An upper bound on the number of sets with this signature.
    count: np.ndarray


def get_count_cells(tokens: np.ndarray) -> np.ndarray:
    """Return each token's cell index in the count table."""
    return tokens.view(np.int64) & (COUNT_CELLS - 1)


@dataclass(frozen=True)
class PrefixScheme:
    """Similarity threshold in percent, and the maximum frequency of each class but the last."""

    percent: int
    class_limits: tuple[int, ...] = (256, 16_384)

    def signatures(
        self, sets: ShingleSets, cell_counts: np.ndarray
    ) -> Iterator[Signatures]:
        """Yield the signatures of ``sets``, using token frequencies from ``cell_counts``.

        Larger sets need more groups, but two sets must use the same group count to match. Each
        set therefore also gets signatures for the group count of its smallest possible match.
        """
        frequencies = cell_counts[get_count_cells(sets.hashes)]
        order = _argsort_by_frequency(sets, frequencies)
        min_overlap = -(-sets.sizes * self.percent // 100)
        min_tier = self._tier(min_overlap)
        max_tier = self._tier(sets.sizes)
        for tier_offset in range((max_tier - min_tier).max(initial=0) + 1):
            n_groups = self._groups(min_tier + tier_offset)
            in_tier = (min_tier + tier_offset <= max_tier) & (sets.sizes > 0)
            base_lengths = np.where(in_tier, sets.sizes - min_overlap + 1, 0)
            # Most prefixes end on a rare token and need no extension.
            (active_sets,) = np.nonzero(base_lengths)
            last_frequency = frequencies[
                order[(sets.starts + base_lengths - 1)[active_sets]]
            ]
            extended_sets = active_sets[last_frequency > min(self._limits, default=0)]
            prefix_lengths = base_lengths.copy()
            prefix_lengths[extended_sets] += n_groups[extended_sets] * self._slack
            set_ids, positions = _expand_counts(np.minimum(prefix_lengths, sets.sizes))
            token_idx = order[sets.starts[set_ids] + positions]
            yield from self._combine(
                set_ids,
                sets.hashes[token_idx],
                frequencies[token_idx],
                sets.sizes,
                base_lengths,
                n_groups,
            )

    @property
    def _limits(self) -> tuple[int, ...]:
        """The class limits that fit the combination budget. The last class is unbounded.

        A low threshold means long prefixes and few groups, so combinations must use fewer tokens
        to avoid a combinatorial explosion.
        """
        for k in range(len(self.class_limits) + 1, 1, -1):
            max_group_size = (
                400 * (100 - self.percent) * math.comb(k, 2) / self.percent**2
            )
            if max_group_size ** (k - 1) <= COMBINATIONS_PER_TOKEN:
                return self.class_limits[: k - 1]
        return ()

    @property
    def _slack(self) -> int:
        """The number of tokens that complete no combination, summed over one group per class."""
        return math.comb(len(self._limits) + 1, 2)

    def _tier(self, sizes: np.ndarray) -> np.ndarray:
        """Return each size's tier, floor(log4(size)). Sets in a tier use the same groups."""
        return (np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1) // 2

    def _groups(self, tier: np.ndarray) -> np.ndarray:
        """Return each tier's group count, roughly one per token allowed to be missing.

        The count is capped so that the tier's smallest set cannot run out of tokens. With zero
        groups, tokens are not combined.
        """
        min_size = 4**tier
        max_groups = (min_size * self.percent // 100 - 1) // max(self._slack, 1)
        return np.clip(
            1 + 2 * min_size * (100 - self.percent) // 100, 0, max_groups.clip(0)
        )

    def _combine(
        self,
        set_ids: np.ndarray,
        tokens: np.ndarray,
        frequencies: np.ndarray,
        sizes: np.ndarray,
        base_lengths: np.ndarray,
        n_groups: np.ndarray,
    ) -> Iterator[Signatures]:
        """Truncate each set's leading tokens to its prefix and combine them within groups."""
        arity = np.where(
            n_groups[set_ids] > 0, np.searchsorted(self._limits, frequencies) + 1, 1
        )
        group_ids = (tokens >> np.uint64(32)).astype(np.int64) % np.maximum(
            n_groups[set_ids], 1
        )
        arity_bound = len(self._limits) + 2
        group_bound = n_groups.max(initial=0) + 1
        keys = (set_ids * arity_bound + arity) * group_bound + np.where(
            arity > 1, group_ids, 0
        )
        by_group = np.argsort(keys, kind="stable")
        sorted_pos = np.empty_like(by_group)
        rank_in_group = np.empty_like(by_group)
        sorted_pos[by_group], rank_in_group[by_group] = np.arange(
            len(keys)
        ), _rank_in_runs(keys[by_group])

        # Each token that completes a combination implies one more missing token.
        completing_idx = np.flatnonzero(rank_in_group >= arity - 1)
        n_missing = _rank_in_runs(set_ids[completing_idx])
        set_size = sizes[set_ids[completing_idx]]
        max_match_size = (set_size - n_missing) * (
            100 + self.percent
        ) // self.percent - set_size
        in_prefix = n_missing < base_lengths[set_ids[completing_idx]]
        for k in range(1, arity_bound):
            selected = np.flatnonzero(in_prefix & (arity[completing_idx] == k))
            token_idx = completing_idx[selected]
            hashes = tokens[token_idx]
            for _ in range(k - 1):
                parent, distance = _expand_counts(rank_in_group[token_idx])
                selected = selected[parent]
                token_idx = by_group[sorted_pos[token_idx[parent]] - distance - 1]
                hashes = mix64(hashes[parent]) + tokens[token_idx]
            yield Signatures(
                set_ids[token_idx],
                hashes,
                max_match_size[selected],
                frequencies[token_idx],
            )


def _argsort_by_frequency(sets: ShingleSets, frequencies: np.ndarray) -> np.ndarray:
    """Return the indices that sort all tokens by set, frequency and hash."""
    # Packing the indices into the low bits of the sort key is much faster than an argsort.
    keys = (frequencies.astype(np.uint64) << np.uint64(32)) | np.arange(
        len(frequencies), dtype="u8"
    )
    for start, size in zip(sets.starts.tolist(), sets.sizes.tolist()):
        keys[start : start + size].sort()
    return keys.astype(np.uint32)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based repeat numbers."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _rank_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(
        np.where(is_run_start(values), positions, 0)
    )
