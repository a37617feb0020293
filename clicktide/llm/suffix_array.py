"""Non-recursive suffix array construction with the GSACA algorithm (Baier, 2016).

Phase one groups suffixes by their longest Lyndon prefix. It visits the groups in descending order
and appends each group's prefix to that of its members' previous smaller suffixes, which moves those
suffixes into new, higher groups. Phase two visits the groups in ascending order and induces the
order within each from the suffixes that are already sorted.

Both phases are sequential within a text, so the NumPy operations are vectorized across texts: each
iteration processes the next group of every text.
"""

import numpy as np

from clicktide.llm.arrays import concat_ranges, find_runs, runs_from_flags
from clicktide.llm.texts import Texts

_SENTINEL = -1


def suffix_arrays(texts: Texts) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts, as positions in ``texts.data``."""
    text_ids = np.arange(len(texts)).repeat(np.diff(texts.offsets))
    # Suffix indices leave room for a sentinel before and after every text.
    suffixes = np.arange(len(text_ids)) + text_ids + 1
    group_ids, successor = _group_by_lyndon_prefix(texts, text_ids, suffixes)
    return _emit_groups(text_ids, suffixes, group_ids, successor) - text_ids - 1


class _Groups:
    """A partition of the suffix array's slots into groups, each identified by its first slot.

    The member lists in ``_rolls`` use lazy deletion: a suffix that leaves a group stays in its list
    and is skipped on read. Each suffix causes at most one move, so the lists need at most two
    entries per suffix in total.
    """

    def __init__(self, num_slots: int, num_positions: int):
        self.of = np.full(num_positions, _SENTINEL)
        self.ending_at = np.empty(num_slots, np.int64)
        self._size = np.empty(num_slots, np.int64)
        self._roll_start = np.empty(num_slots, np.int64)
        self._roll_length = np.empty(num_slots, np.int64)
        self._rolls = np.empty(2 * num_slots, np.int64)
        self._enrolled = 0

    def open(self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        """Assign the suffixes to the given slots, creating one group per run of equal keys."""
        run_starts, run_lengths = find_runs(keys)
        group_ids = slots[run_starts]
        self.of[suffixes] = group_ids.repeat(run_lengths)
        self.ending_at[group_ids + run_lengths - 1] = group_ids
        self._size[group_ids] = self._roll_length[group_ids] = run_lengths
        self._roll_start[group_ids] = self._enrolled + run_starts
        self._rolls[self._enrolled : self._enrolled + len(suffixes)] = suffixes
        self._enrolled += len(suffixes)

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups' suffixes, in text order within each group, and their group ids."""
        lengths = self._roll_length[group_ids]
        suffixes = self._rolls[concat_ranges(self._roll_start[group_ids], lengths)]
        group_ids = group_ids.repeat(lengths)
        is_member = self.of[suffixes] == group_ids
        return suffixes[is_member], group_ids[is_member]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their old ones, by ascending repeat count."""
        keys = self.of[suffixes] << 32 | repeat_counts
        order = keys.argsort(kind="stable")[np.count_nonzero(keys < 0) :]
        keys = keys[order]
        run_starts, num_moved = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        num_remaining = self._size[old_groups] - num_moved
        self._size[old_groups] = num_remaining
        self.ending_at[old_groups + np.maximum(num_remaining - 1, 0)] = old_groups
        self.open(
            suffixes[order], concat_ranges(old_groups + num_remaining, num_moved), keys
        )


def _group_by_lyndon_prefix(
    texts: Texts, text_ids: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group and successor: the suffix after its Lyndon prefix's repeats."""
    num_positions = len(suffixes) + len(texts) + 1
    groups = _Groups(len(suffixes), num_positions)
    first_bytes = text_ids << 8 | texts.data
    order = first_bytes.argsort(kind="stable")
    groups.open(suffixes[order], np.arange(len(order)), first_bytes[order])

    prefix_end = np.arange(num_positions) + 1
    previous = np.arange(num_positions) - 1
    successor = np.zeros(num_positions, np.int64)
    text_starts = texts.offsets[:-1]
    cursors = texts.offsets[1:]
    while (is_active := cursors > text_starts).any():
        text_starts = text_starts[is_active]
        cursors = groups.ending_at[cursors[is_active] - 1]
        members, group_ids = groups.members(cursors)
        # Consecutive members share the same previous smaller suffix.
        predecessors = previous[members]
        run_starts, repeat_counts = runs_from_flags(
            groups.of[predecessors] != group_ids
        )
        prev_smaller = predecessors[run_starts]
        ends = prefix_end[members[run_starts + repeat_counts - 1]]
        successor[members] = ends.repeat(repeat_counts)
        prefix_end[prev_smaller], previous[ends] = ends, prev_smaller
        groups.promote(prev_smaller, repeat_counts)
    return groups.of, successor


def _emit_groups(
    text_ids: np.ndarray,
    suffixes: np.ndarray,
    group_ids: np.ndarray,
    successor: np.ndarray,
) -> np.ndarray:
    """Sort each group's suffixes by prefix repeat count, then by the rank of their successor.

    A successor always belongs to a lower group, so its rank is final by the time it is needed.
    """
    keys = group_ids[suffixes] << 32 | (successor[suffixes] - suffixes)
    order = keys.argsort()
    sorted_suffixes = suffixes[order]
    rank = np.zeros(len(group_ids), np.int64)
    rank[sorted_suffixes] = np.arange(1, len(sorted_suffixes) + 1)

    run_starts, run_lengths = find_runs(keys[order])
    run_starts = run_starts[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    current, remaining = find_runs(text_ids[run_starts])
    while len(current):
        slots = concat_ranges(run_starts[current], run_lengths[current])
        tied = sorted_suffixes[slots]
        tied = tied[
            (text_ids[slots] << 32 | rank[successor[tied]]).argsort(kind="stable")
        ]
        sorted_suffixes[slots], rank[tied] = tied, slots + 1
        current = current[remaining > 1] + 1
        remaining = remaining[remaining > 1] - 1
    return sorted_suffixes
