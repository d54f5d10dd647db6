"""NumPy helpers for ragged arrays."""

import itertools
from collections.abc import Iterator

import numpy as np


def compute_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset, the exclusive prefix sum of ``sizes``."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    shifts = np.repeat(starts - compute_offsets(sizes), sizes)
    return shifts + np.arange(len(shifts))


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items, each no larger than ``target_size`` plus its last item."""
    starts, _ = find_runs(compute_offsets(sizes) // target_size)
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))
