"""Non-recursive suffix array construction by Lyndon prefix grouping (Baier, CPM 2016).

The *Lyndon prefix* of a suffix extends up to the next smaller suffix. The first phase groups
suffixes by Lyndon prefix; the second orders each group by induced sorting. Both phases are
sequential within a text, so the work is vectorized across texts: each loop iteration advances
every text by one group or one rank.

Texts are concatenated into one array of *positions*, with a sentinel on either side of each text
that sorts before any suffix. Suffix array *slots* use the same indices, and a group's id is its
lowest slot.
"""

import numpy as np

from txrisk.llm.arrays import compute_offsets, concat_ranges, find_runs

SENTINEL = -1


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts in ``data``, as byte offsets into it."""
    lengths = lengths[lengths > 0]
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(data)) + text_ids + 1
    ends = np.cumsum(lengths + 1)
    starts = ends - lengths

    groups = _SuffixGroups(len(data) + len(lengths) + 1)
    first_byte_keys = text_ids * 256 + data
    first_byte_order = np.argsort(first_byte_keys)
    run_starts, sizes = find_runs(first_byte_keys[first_byte_order])
    groups.open(positions[first_byte_order], positions[run_starts], sizes)

    next_smaller = _group_by_lyndon_prefix(groups, starts, ends)
    return (
        _induce_order(groups.of, positions, next_smaller[positions], starts, ends)[
            positions
        ]
        - text_ids
        - 1
    )


class _SuffixGroups:
    """An ordered partition of the suffixes, in which members can only move to higher groups.

    Member lists are written once, when a group is created. Stale entries are filtered out on read.
    """

    def __init__(self, num_positions: int):
        self.of = np.full(num_positions, SENTINEL)
        self.size, self.ending_at, self.listed_at, self.listed = np.zeros(
            (4, num_positions), np.int32
        )
        self.lists = np.empty(2 * num_positions, np.int32)
        self.used = 0

    def open(
        self, members: np.ndarray, group_ids: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.of[members] = np.repeat(group_ids, sizes)
        self.size[group_ids] = self.listed[group_ids] = sizes
        self.ending_at[group_ids + sizes] = group_ids
        self.listed_at[group_ids] = self.used + compute_offsets(sizes)
        self.lists[self.used : self.used + len(members)] = members
        self.used += len(members)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        counts = self.listed[group_ids]
        candidates = self.lists[
            concat_ranges(self.listed_at[group_ids], counts)
        ].astype(np.intp)
        return candidates[self.of[candidates] == np.repeat(group_ids, counts)]

    def promote(self, members: np.ndarray, priorities: np.ndarray) -> None:
        """Move members to new groups directly above their current ones, in ascending priority."""
        keys = self.of[members] << 32 | priorities
        order = np.argsort(keys)
        keys = keys[order]
        run_starts, sizes = find_runs(keys)
        source_ids = keys[run_starts] >> 32
        first_run, run_counts = find_runs(source_ids)
        old_ids = source_ids[first_run]
        remaining = self.size[old_ids] - np.add.reduceat(sizes, first_run)
        self.size[old_ids] = remaining
        self.ending_at[(old_ids + remaining)[remaining > 0]] = old_ids[remaining > 0]
        self.open(
            members[order],
            np.repeat(old_ids + remaining - run_starts[first_run], run_counts)
            + run_starts,
            sizes,
        )


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Finalize the groups in descending order and return each position's next smaller suffix.

    Unprocessed suffixes form a linked list, where each node's known prefix extends to the next node.
    For a member of the highest group, the previous smaller suffix is therefore the node just before
    it, or before its run of equal prefixes. That suffix's prefix is extended to include the run.
    """
    predecessors = np.arange(len(groups.of)) - 1
    successors = np.arange(len(groups.of)) + 1
    upper_bounds = ends
    while upper_bounds.size:
        highest_groups = groups.ending_at[upper_bounds].astype(np.intp)
        members = groups.members(highest_groups)
        group_ids = groups.of[members]
        prev_smaller = predecessors[members]
        is_head = groups.of[prev_smaller] != group_ids
        group_ids = group_ids[is_head]
        prev_smaller = prev_smaller[is_head]
        run_ends = successors[members[is_head]]

        run_lengths = np.ones(len(group_ids), np.intp)
        active_runs = np.flatnonzero(groups.of[run_ends] == group_ids)
        while active_runs.size:
            run_ends[active_runs] = successors[run_ends[active_runs]]
            run_lengths[active_runs] += 1
            active_runs = active_runs[
                groups.of[run_ends[active_runs]] == group_ids[active_runs]
            ]

        successors[prev_smaller], predecessors[run_ends] = run_ends, prev_smaller
        in_text = groups.of[prev_smaller] != SENTINEL
        groups.promote(prev_smaller[in_text], run_lengths[in_text])
        unfinished = highest_groups > starts
        upper_bounds = highest_groups[unfinished]
        starts = starts[unfinished]
    return successors


def _induce_order(
    group_by_position: np.ndarray,
    positions: np.ndarray,
    next_smaller: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Fill the suffix array slots in ascending order, starting from each text's empty suffix.

    Members of a group differ only in the smaller suffix that follows their common prefix, so each
    is assigned its group's next free slot when that suffix is visited.
    """
    dependents = positions[np.argsort(next_smaller)]
    counts = np.bincount(next_smaller, minlength=len(group_by_position))
    dependent_offsets = compute_offsets(counts)
    free_slot = np.arange(len(group_by_position))
    order = np.empty(len(group_by_position), np.intp)
    current, slots = ends, starts
    while current.size:
        ready = dependents[concat_ranges(dependent_offsets[current], counts[current])]
        group_ids = group_by_position[ready]
        order[free_slot[group_ids]] = ready
        free_slot[group_ids] += 1
        unfinished = slots < ends
        slots, ends = slots[unfinished], ends[unfinished]
        current, slots = order[slots], slots + 1
    return order
