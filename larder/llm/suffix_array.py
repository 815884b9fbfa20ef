"""Suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", CPM 2016).

A position's context is its longest Lyndon prefix: the text up to the next smaller suffix. Phase one
visits groups of equal context in descending order and appends each context to that of its previous
smaller position. Phase two visits the groups in ascending order and sorts each by the suffixes that
follow its context, which are already ranked. No lexicographic renaming or recursion is needed.

Many short texts are sorted as a batch: each step processes the next group of every text, so the
arrays are large enough to benefit from NumPy vectorization.
"""

from typing import NamedTuple

import numpy as np

from larder.llm.arrays import concat_ranges, find_runs

# Alphabet size. Byte values are shifted by one to reserve 0 for the sentinel delimiting each text.
_SYMBOLS = 257


def build_suffix_array(data: bytes, sizes: np.ndarray) -> np.ndarray:
    """Return offsets into the concatenated texts, grouped by text and sorted in suffix order."""
    sentinels = np.concatenate(([0], np.cumsum(sizes + 1)))
    padded_positions = concat_ranges(sentinels[:-1] + 1, sizes)
    symbols = np.zeros(sentinels[-1] + 1, np.uint16)
    symbols[padded_positions] = np.frombuffer(data, np.uint8) + np.uint16(1)

    ranks = np.zeros(len(symbols), np.int64)
    for step in reversed(_group_by_context(symbols, sentinels)):
        order = np.argsort(step.floors * len(symbols) + ranks[step.followers])
        ranks[step.members[order]] = concat_ranges(step.starts, step.sizes)

    positions = np.arange(len(padded_positions))
    suffix_array = np.empty_like(positions)
    suffix_array[ranks[padded_positions] - (padded_positions - positions)] = positions
    return suffix_array


class _Step(NamedTuple):
    """The groups finalized in one step, one per text.

    A member's context may repeat consecutively. ``followers`` holds the position after the last
    repeat. ``floors`` is the primary sort key: the group's start rank plus the repeat count, so
    members with fewer repeats sort first.
    """

    starts: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    floors: np.ndarray
    followers: np.ndarray


def _group_by_context(symbols: np.ndarray, sentinels: np.ndarray) -> list[_Step]:
    groups = _ContextGroups(symbols, sentinels)
    # Unvisited positions form a doubly linked list. All belong to lower groups than the current
    # one, so the predecessor of a run of its members is their previous-smaller pointer.
    prev_links = np.arange(len(symbols)) - 1
    next_links = prev_links + 2
    lower_bounds = sentinels[:-1] + 1
    upper_bounds = sentinels[1:]
    steps = []
    while (active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[active]
        upper_bounds = upper_bounds[active]
        starts = groups.ending_at[upper_bounds]
        sizes = upper_bounds - starts
        members = groups.members(starts)

        run_starts, run_lengths = find_runs(prev_links[members[1:]] != members[:-1])
        run_ends = run_starts + run_lengths - 1
        prev_smaller = prev_links[members[run_starts]]
        successors = next_links[members[run_ends]]
        next_links[prev_smaller], prev_links[successors] = successors, prev_smaller
        groups.promote(prev_smaller, run_lengths)

        sort_keys = (
            starts.repeat(sizes)
            + run_ends.repeat(run_lengths)
            - np.arange(len(members))
        )
        steps.append(
            _Step(starts, sizes, members, sort_keys, successors.repeat(run_lengths))
        )
        upper_bounds = starts
    return steps


class _ContextGroups:
    """Positions grouped by their current context. Each group is identified by its start rank.

    Member lists are written once, in text order, when a group is created. Stale entries for
    positions that have since moved to another group are filtered out on read.
    """

    def __init__(self, symbols: np.ndarray, sentinels: np.ndarray) -> None:
        count = len(symbols)
        self.ending_at = np.empty(count + 1, np.int64)
        self._group, self._size, self._list_start, self._list_size = np.empty(
            (4, count), np.int64
        )
        self._lists = np.empty(2 * count, np.int64)
        self._listed = 0

        text_ids = np.arange(len(sentinels)).repeat(np.diff(sentinels, append=count))
        keys = text_ids * _SYMBOLS + symbols
        frequencies = np.bincount(keys)
        members = np.argsort(symbols, kind="stable")
        keys = keys[members]
        run_starts, sizes = find_runs(keys[1:] != keys[:-1])
        self._open(
            members, (np.cumsum(frequencies) - frequencies)[keys[run_starts]], sizes
        )

    def members(self, starts: np.ndarray) -> np.ndarray:
        sizes = self._list_size[starts]
        candidates = self._lists[concat_ranges(self._list_start[starts], sizes)]
        return candidates[self._group[candidates] == starts.repeat(sizes)]

    def promote(self, positions: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move positions to new groups just above their old ones, in ascending repeat count."""
        keys = self._group[positions] << 32 | repeat_counts
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        source_groups = keys >> 32
        run_starts, moved_counts = find_runs(source_groups[1:] != source_groups[:-1])
        source_groups = source_groups[run_starts]
        remaining_counts = self._size[source_groups] - moved_counts
        self._size[source_groups] = remaining_counts
        ends = source_groups + remaining_counts
        non_empty = remaining_counts > 0
        self.ending_at[ends[non_empty]] = source_groups[non_empty]

        run_starts, sizes = find_runs(keys[1:] != keys[:-1])
        self._open(
            positions[order], concat_ranges(ends, moved_counts)[run_starts], sizes
        )

    def _open(self, members: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._group[members] = starts.repeat(sizes)
        self._size[starts] = self._list_size[starts] = sizes
        self.ending_at[starts + sizes] = starts
        self._list_start[starts] = self._listed + np.cumsum(sizes) - sizes
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)
