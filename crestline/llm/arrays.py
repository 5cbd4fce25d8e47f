"""NumPy helpers for the lists of unequal length that tasks work on.

Such lists are held as one flat array and its ``bounds``: list ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_PAIR_BATCH_SIZE = 1 << 18
_SORT_BATCH_SIZE = 1 << 12


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists with the given lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which none of the columns changes."""
    starts = np.zeros(len(columns[0]) + 1, bool)
    starts[[0, -1]] = True
    for column in columns:
        starts[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(starts)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start onwards, as many as its length says, in one array."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices that each cost at most the budget plus their last element."""
    cuts = run_offsets(lengths_to_offsets(costs)[:-1] // budget).tolist()
    return map(slice, cuts, cuts[1:])


def range_pairs(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index with every number of its range, a bounded portion at a time."""
    for part in slice_by_cost(lengths, _PAIR_BATCH_SIZE):
        indices = np.arange(part.start, part.stop)
        yield np.repeat(indices, lengths[part]), concat_ranges(
            starts[part], lengths[part]
        )


def distinct_within(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list of numbers below 2**32 and drop its repeats."""
    tagged = np.sort(parent_indices(bounds) << 32 | values)
    tagged = tagged[run_offsets(tagged)[:-1]]
    return tagged & 0xFFFFFFFF, np.searchsorted(tagged, np.arange(len(bounds)) << 32)


def batch_by_length(
    bounds: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Equally long lists and the places of their values, a column for each. None is empty.

    A stack holds at most ``budget`` values, or one longer list.
    """
    lengths = np.diff(bounds)
    for length in np.unique(lengths[lengths > 0]).tolist():
        lists = np.flatnonzero(lengths == length)
        step = max(budget // length, 1)
        places = bounds[lists] + np.arange(length)[:, None]
        for first in range(0, len(lists), step):
            yield lists[first : first + step], places[:, first : first + step]


def value_counts_within(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct value of each list: the list, the value and how often it stands there."""
    owners = parent_indices(bounds)
    ordered = np.empty_like(values)
    for _, places in batch_by_length(bounds, _SORT_BATCH_SIZE):
        ordered[places] = np.sort(values[places], axis=0)
    runs = run_offsets(owners, ordered)
    return owners[runs[:-1]], ordered[runs[:-1]], np.diff(runs)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, one to one. The constants are SplitMix64's."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(
    values: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every ``n`` neighbours of each list. A shorter list gets one hash of all it holds."""
    lengths = np.diff(bounds)
    padded_bounds = lengths_to_offsets(np.maximum(lengths, n))
    padded = np.zeros(padded_bounds[-1] + n, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], lengths)] = values
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    for place in range(n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[place : place - n]
    counts = np.maximum(lengths - n + 1, 1)
    return mix64(hashes[concat_ranges(padded_bounds[:-1], counts)]), lengths_to_offsets(
        counts
    )


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of paired indices. ``roots`` names the least index of each one's group."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The lists as an Arrow array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of an Arrow array of lists."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(lists.value_lengths().to_numpy())
