"""Non-recursive suffix array construction by Lyndon grouping (Baier, CPM 2016).

The Lyndon prefix of a suffix extends to the next smaller suffix. Phase one groups suffixes by
Lyndon prefix and sorts the groups. Phase two fills each group in order, in a single pass starting
from the smallest suffix. A group is identified by its start offset in the suffix array.
"""

from __future__ import annotations

import numpy as np

from kiosklens.llm.arrays import mark_run_starts


def lyndon_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must be non-negative."""
    group_ids, previous_smaller = _group_by_lyndon_prefix(np.append(symbols, -1))
    return np.array(_fill_groups(group_ids, previous_smaller))[1:]


def _group_by_lyndon_prefix(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's final group and the nearest earlier suffix in a smaller group, or -1.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    The current group's prefix is complete and extends the prefix of each member's previous smaller
    suffix (its parent). Parents move to a new group at the end of their old one, in descending
    order of extension count.
    """
    order = np.argsort(text, kind="stable")
    group_starts = np.flatnonzero(mark_run_starts(text[order]))
    counts = np.diff(group_starts, append=len(text))
    initial_groups, initial_sizes = np.zeros((2, len(text)), dtype=np.int64)
    initial_groups[order], initial_sizes[group_starts] = (
        np.repeat(group_starts, counts),
        counts,
    )
    order, group_ids, sizes = (
        order.tolist(),
        initial_groups.tolist(),
        initial_sizes.tolist(),
    )
    # Member lists retain suffixes that moved to a higher group; these stale entries are skipped.
    members = [
        order[start : start + count] if count else None
        for start, count in enumerate(sizes)
    ]
    previous_smaller = [-1] * len(text)

    for current_group in range(len(text) - 1, 0, -1):
        if not sizes[current_group]:
            continue
        extension_counts: dict[int, int] = {}
        for suffix in members[current_group]:
            if group_ids[suffix] == current_group:
                # Index -1 is the sentinel, whose group ID of 0 terminates the loop.
                parent = suffix - 1
                while group_ids[parent] >= current_group:
                    parent = previous_smaller[parent]
                previous_smaller[suffix] = parent
                if parent >= 0:
                    extension_counts[parent] = extension_counts.get(parent, 0) + 1
        members[current_group] = None

        subgroups: dict[tuple[int, int], list[int]] = {}
        for parent, num_extensions in extension_counts.items():
            subgroups.setdefault((-num_extensions, group_ids[parent]), []).append(
                parent
            )
        for (_, old_group), parents in sorted(subgroups.items()):
            sizes[old_group] -= len(parents)
            new_group = old_group + sizes[old_group]
            sizes[new_group], members[new_group] = len(parents), parents
            for parent in parents:
                group_ids[parent] = new_group
    return group_ids, previous_smaller


def _fill_groups(group_ids: list[int], previous_smaller: list[int]) -> list[int]:
    """Insert each suffix into its group once the scan reaches the one after its Lyndon prefix."""
    suffix_array = [len(group_ids) - 1] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    for current_suffix in suffix_array:
        suffix = current_suffix - 1
        while group_id := group_ids[suffix]:
            suffix_array[next_slot[group_id]] = suffix
            next_slot[group_id] += 1
            group_ids[suffix] = 0
            suffix = previous_smaller[suffix]
    return suffix_array
