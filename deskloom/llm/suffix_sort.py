"""Batched suffix array construction by Lyndon grouping (Baier, CPM 2016).

Suffixes are initially grouped by their first symbol. Phase one processes the groups in descending
order. Each member follows its previous-smaller pointer to the nearest earlier suffix in a lower
group. That suffix's known prefix is extended by the current group's prefix, and it moves up into a
new group. Afterwards, each group holds the suffixes that share a longest Lyndon prefix. Phase two
ranks the groups in ascending order: the suffix after a member's prefix is smaller, so it is already
ranked. The algorithm needs neither lexicographic renaming nor recursion.

All texts advance in lockstep, one group per step, so each step is a few vectorized operations.
These touch each suffix a constant number of times; NumPy's sort replaces the bucket sort within
a step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from deskloom.llm.arrays import concat_ranges, find_runs

END_SENTINEL = 0


class _FinalizedGroups(NamedTuple):
    """The groups finalized in a single step, one per text.

    Each member is the group's prefix repeated `repeats` times, followed by the suffix `follower`.
    """

    members: np.ndarray
    repeats: np.ndarray
    follower: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes, each identified by its start index in the suffix array.

    Members are stored in text order in a shared pool. A promoted suffix is appended again and its
    stale entry is ignored; the number of promotions never exceeds the number of suffixes.
    """

    def __init__(self, sorted_suffixes: np.ndarray, keys: np.ndarray):
        count = len(sorted_suffixes)
        self.of, self.size, self.ending_at, self._list, self._length = np.empty(
            (5, count), np.intp
        )
        self._pool = np.empty(2 * count, np.intp)
        self._used = 0
        self._open(sorted_suffixes, keys, np.arange(count))

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the current members of each group, in text order within the group."""
        lengths = self._length[groups]
        candidates = self._pool[concat_ranges(self._list[groups], lengths)]
        return candidates[self.of[candidates] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes into new groups directly above their old ones, ordered by `repeats`."""
        keys = self.of[suffixes] << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, num_promoted = find_runs(keys >> 32)
        old_groups = keys[starts] >> 32
        num_remaining = self.size[old_groups] - num_promoted
        self.size[old_groups] = num_remaining
        self.ending_at[old_groups + np.maximum(num_remaining - 1, 0)] = old_groups
        self._open(
            suffixes[order],
            keys,
            concat_ranges(old_groups + num_remaining, num_promoted),
        )

    def _open(
        self, suffixes: np.ndarray, keys: np.ndarray, indices: np.ndarray
    ) -> None:
        starts, sizes = find_runs(keys)
        groups = indices[starts]
        self.of[suffixes] = groups.repeat(sizes)
        self.size[groups] = self._length[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self._list[groups] = self._used + starts
        self._pool[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of concatenated texts, as positions in `symbols`.

    Each text consists of symbols from 1 to 256, terminated by one `END_SENTINEL`.
    """
    ends = np.flatnonzero(symbols == END_SENTINEL)
    lengths = np.diff(ends, prepend=-1)
    positions = np.arange(len(symbols))
    keys = np.sort(
        (np.arange(len(ends)).repeat(lengths) * 257 + symbols) << 32 | positions
    )
    groups = _SuffixGroups(keys & 0xFFFFFFFF, keys >> 32)
    steps = list(_finalize_groups(groups, ends - lengths + 1, ends))

    rank = groups.of
    for members, repeats, follower in reversed(steps):
        group_ids = rank[members]
        order = ((group_ids + repeats) << 32 | rank[follower]).argsort()
        starts, sizes = find_runs(group_ids)
        rank[members[order]] = concat_ranges(group_ids[starts], sizes)
    suffix_array = np.empty_like(positions)
    suffix_array[rank] = positions
    return suffix_array


def _finalize_groups(
    groups: _SuffixGroups, low: np.ndarray, high: np.ndarray
) -> Iterator[_FinalizedGroups]:
    """Finalize each text's groups in descending order, from suffix array index `high` to `low`.

    Finalized suffixes are removed from a doubly linked list in text order, so a member's left
    neighbour is either in the same group or is its previous smaller suffix.
    """
    count = len(groups.of)
    left = np.arange(-1, count - 1)
    right = np.arange(1, count + 1)
    while (active := high > low).any():
        low = low[active]
        current_groups = groups.ending_at[high[active]]
        members = groups.members(current_groups)

        neighbours = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = neighbours[1:] != members[:-1]
        boundaries = is_boundary.nonzero()[0]
        starts, ends = boundaries[:-1], boundaries[1:]
        prev_smaller = neighbours[starts]
        follower = right[members[ends - 1]]
        sizes = ends - starts
        right[prev_smaller], left[follower] = follower, prev_smaller

        groups.promote(prev_smaller, sizes)
        yield _FinalizedGroups(
            members,
            ends.repeat(sizes) - np.arange(len(members)),
            follower.repeat(sizes),
        )
        high = current_groups - 1
