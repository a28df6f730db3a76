"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its sequence: lengths 2, 3 give 0, 1, 0, 1, 2."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one in any column."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's index within its run of equal keys: keys 4, 4, 7 give 0, 1, 0."""
    return positions_within(
        np.diff(np.flatnonzero(run_starts(sorted_keys)), append=len(sorted_keys))
    )


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two integer arrays. Values must be below 2**31."""
    packed = np.sort(first.astype(np.int64) << 32 | second)
    packed = packed[run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(run_starts(offsets_of(sizes)[:-1] // limit))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
