"""A suffix array over a sequence of word ids, with vectorised batch search."""

from __future__ import annotations

import numpy as np

from shardwright.llm.arrays import run_start_mask

# Sentinel word id that never matches. Every query must be terminated by one.
NO_WORD = -1


class SuffixArray:
    """A suffix array whose `order` holds the start positions of the suffixes of `words` in lexicographic order.

    Word ids must be in the range [0, len(words)), and the last one must be unique.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.order = _sort_suffixes(words)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of the longest prefix match for the query suffix at each start."""
        rank, left_lcp, right_lcp = self._search(
            query, starts, len(query) - starts, past_equal=False
        )
        return np.maximum(left_lcp, right_lcp), self.order.take(
            rank - (left_lcp > right_lcp), mode="clip"
        )

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index in `order` and the match count for each query span given by `starts` and `lengths`."""
        lower_bound = self._search(query, starts, lengths, past_equal=False)[0]
        return (
            lower_bound,
            self._search(query, starts, lengths, past_equal=True)[0] - lower_bound,
        )

    def common_lengths(
        self,
        positions: np.ndarray,
        query: np.ndarray,
        starts: np.ndarray,
        known_lcp: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length per (position, start) pair, resuming from `known_lcp`."""
        lengths = known_lcp.copy()
        active = np.flatnonzero(lengths < limits)
        while len(active):
            active = active[
                self.words[positions[active] + lengths[active]]
                == query[starts[active] + lengths[active]]
            ]
            lengths[active] += 1
            active = active[lengths[active] < limits[active]]
        return lengths

    def _search(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary search for each query's insertion point and its LCP lengths with the two adjacent suffixes."""
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        left_lcp = np.zeros_like(starts)
        right_lcp = np.zeros_like(starts)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            offsets = starts[active]
            limits = lengths[active]
            positions = self.order[middle]
            lcp = self.common_lengths(
                positions,
                query,
                offsets,
                np.minimum(left_lcp[active], right_lcp[active]),
                limits,
            )
            go_right = np.where(
                lcp == limits,
                past_equal,
                self.words[positions + lcp] < query[offsets + lcp],
            )
            moving_right = active[go_right]
            moving_left = active[~go_right]
            low[moving_right], left_lcp[moving_right] = (
                middle[go_right] + 1,
                lcp[go_right],
            )
            high[moving_left], right_lcp[moving_left] = (
                middle[~go_right],
                lcp[~go_right],
            )
        return low, left_lcp, right_lcp


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    n_words = len(words)
    rank = words.astype(np.int64)
    order = np.arange(n_words)
    tied = np.arange(n_words)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * n_words + rank.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_length *= 2
    return order
