"""Vectorised building blocks for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = values + _GOLDEN
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend the hashes of sequences by the hash of one more element each."""
    return hashes * _GOLDEN + following


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs whose sizes add up to no more than ``limit`` plus their last item."""
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    cuts = [*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(cuts))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Spell out ranges: for each of their members, the range it is in and the member itself."""
    owners = np.repeat(np.arange(len(starts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (starts - np.cumsum(counts) + counts)[owners],
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values: each item's number, and for each number an item that has it."""
    codes, found = pd.factorize(values)
    examples = np.empty(len(found), np.int64)
    examples[codes] = np.arange(len(values))
    return codes, examples


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def as_lists(
    owners: np.ndarray, size: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """``size`` lists, of which each holds the values that it owns. ``owners`` must ascend."""
    offsets = np.searchsorted(owners, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
