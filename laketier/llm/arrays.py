"""NumPy helpers for hashing and for ragged arrays (many short sequences in one flat array).

Sequence ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable

import numpy as np

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs."""
    return mix64(
        left.astype(np.uint64, copy=False) * GOLDEN_GAMMA
        + right.astype(np.uint64, copy=False)
    )


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, reducer: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window to one value by merging two smaller windows that cover it.

    Takes O(log window_size) passes. The smaller windows may overlap, which ``reducer`` must allow.
    """
    if len(values) < window_size:
        return values[:0]
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = reducer(values[:-step], values[step:])
        current_size += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_sequence_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_by_sequence(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence, returning zero for empty sequences."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs in which every column is constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))
