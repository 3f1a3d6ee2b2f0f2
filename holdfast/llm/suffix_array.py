"""A suffix array over word ids with vectorized multi-pattern search. Id 0 is the sentinel that terminates a suffix."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import find_group_offsets


class SuffixMatches(NamedTuple):
    """The query ``suffixes`` whose first ``length`` words match, and their ``[low, high)`` suffix array ranges."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over ``tokens``, which must end with 0. ``order`` holds the non-zero positions, sorted by suffix."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = np.flatnonzero(tokens)
        sentinels = np.flatnonzero(tokens == 0)
        suffix_lengths = np.repeat(
            sentinels, np.diff(sentinels, prepend=-1)
        ) - np.arange(len(tokens))
        ranks = tokens.astype(np.int64)
        base = max(len(tokens), int(tokens.max())) + 1
        # Prefix doubling: each iteration sorts only the suffixes that are still tied, on a prefix twice as long.
        tied = np.arange(len(self.order))
        prefix_length = 1
        while len(tied):
            positions = self.order[tied]
            keys = (
                ranks[positions] * base
                + ranks[
                    positions + np.minimum(suffix_lengths[positions], prefix_length)
                ]
            )
            sort_order = np.argsort(keys)
            self.order[tied] = positions = positions[sort_order]
            group_offsets = find_group_offsets(keys[sort_order])
            group_sizes = np.diff(group_offsets)
            ranks[positions] = np.repeat(tied[group_offsets[:-1]] + 1, group_sizes)
            prefix_length *= 2
            tied = tied[
                np.repeat(group_sizes > 1, group_sizes)
                & (suffix_lengths[positions] >= prefix_length)
            ]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return low

    def search(self, query: np.ndarray) -> Iterator[SuffixMatches]:
        """Binary-search all suffixes of the 0-terminated ``query``, one word at a time, until no matches remain."""
        suffixes = np.flatnonzero(query)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            targets = query[suffixes + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            is_match = (low < high) & (targets > 0)
            suffixes = suffixes[is_match]
            low = low[is_match]
            high = high[is_match]
            depth = depth + 1
            yield SuffixMatches(depth, suffixes, low, high)
