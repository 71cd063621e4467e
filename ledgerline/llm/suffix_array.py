"""Word-level suffix array for a single shard, with vectorized search over many query suffixes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Sentinel that terminates each text in a shard. Word ids start at 1.
END_OF_TEXT = 0
# Query sentinel for the end of an item and for any word outside the shard's vocabulary.
NO_WORD = -1


class Runs(NamedTuple):
    """Suffix array intervals `low <= i < high`, one per query suffix."""

    query: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, selector: np.ndarray) -> "Runs":
        return Runs(self.query[selector], self.low[selector], self.high[selector])


class Step(NamedTuple):
    """Intervals matching the first `length` and the first `length + 1` words of query suffixes."""

    length: int
    matched: Runs
    extended: Runs


class SuffixArray:
    """The start positions of a shard's suffixes, sorted lexicographically by word id."""

    def __init__(self, words: np.ndarray):
        """Build the index from the shard's word ids, which must end with `END_OF_TEXT`."""
        self.words = words
        self.positions = _build_suffix_array(words)

    def search(self, query: np.ndarray, prune_after: int = 0) -> Iterator[Step]:
        """Binary-search every suffix of the query, narrowing its interval by one word per step.

        The query must end with `NO_WORD`. Beyond `prune_after` words, a suffix is pruned once all
        its occurrences are contained in those of the preceding suffix, since its matches are then
        just tails of longer matches. This keeps the cost of a long shared passage linear in its
        length rather than quadratic.
        """
        starts = np.flatnonzero(query != NO_WORD)
        runs = Runs(
            starts, np.zeros_like(starts), np.full_like(starts, len(self.words))
        )
        match_counts = np.zeros(len(query), np.int64)
        length = 0
        while len(runs.query):
            word = query[runs.query + length]
            low = self._first_from(runs.low, runs.high, length, word)
            extended = Runs(
                runs.query, low, self._first_from(low, runs.high, length, word + 1)
            )
            if length:
                yield Step(length, runs, extended)
            keep_mask = extended.high > low
            if length >= max(prune_after, 1):
                match_counts[runs.query] = extended.high - low
                keep_mask &= match_counts[runs.query - 1] != runs.high - runs.low
                match_counts[runs.query] = 0
            runs = extended.take(keep_mask)
            length = length + 1

    def _first_from(
        self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray
    ) -> np.ndarray:
        """Find the lower bound of `word` in each interval, after its shared `depth`-word prefix."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_less = self.words[self.positions[mid] + depth] < word[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low


def _build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties (Larsson and Sadakane, 2007)."""
    size = len(words)
    positions = np.arange(size)
    # Rank 0 is reserved for the empty suffix at the end.
    ranks = np.append(words.astype(np.int64) + 1, 0)
    rank_bits = max(size, int(ranks.max())).bit_length()
    tied, prefix_length = np.arange(size), 1
    while len(tied):
        suffixes = positions[tied]
        keys = (
            ranks[suffixes] << rank_bits
            | ranks[np.minimum(suffixes + prefix_length, size)]
        )
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        positions[tied] = suffixes
        is_group_start = np.ones(len(tied) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start[:-1]) + 1
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        prefix_length = 2 * prefix_length
    return positions
