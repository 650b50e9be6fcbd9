"""Executor-side helpers for batching, word and rolling hashes, and run-length operations.

Words are tokenised as by ``bytes.split``: delimited by space, tab, line feed, vertical tab,
form feed or carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Lazily yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def batch_by_size(
    items: Iterable, target_size: int, size_fn: Callable
) -> Iterator[list]:
    """Yield batches of items, flushing each once its total size is at least ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit integer hash in which each output bit depends on all input bits."""
    hashes = values.astype(np.uint64) + np.uint64(HASH_MULTIPLIER)
    for _ in range(2):
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(HASH_MULTIPLIER)
    return hashes ^ (hashes >> np.uint64(32))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial rolling hash over each window of ``window_size`` symbol hashes."""
    if window_size == 1:
        return hashes
    if window_size % 2:
        return (
            rolling_hashes(hashes, window_size - 1)[:-1] * np.uint64(HASH_MULTIPLIER)
            + hashes[window_size - 1 :]
        )
    half_size = window_size // 2
    half_hashes = rolling_hashes(hashes, half_size)
    return (
        half_hashes[:-half_size] * np.uint64(pow(HASH_MULTIPLIER, half_size, 2**64))
        + half_hashes[half_size:]
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column changes value."""
    start_mask = np.zeros(len(columns[0]), bool)
    start_mask[:1] = True
    for column in columns:
        start_mask[1:] |= column[1:] != column[:-1]
    return start_mask


def last_marked_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last true value at or before each position, or 0 if there is none."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), 0))


def run_lengths(start_mask: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask of run starts."""
    return np.diff(np.flatnonzero(start_mask), append=len(start_mask))


def sum_over_runs(start_mask: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Sum ``values`` within each run and repeat the total at every position in that run."""
    run_sums = np.add.reduceat(
        np.broadcast_to(values, start_mask.shape), np.flatnonzero(start_mask), dtype=int
    )
    return np.repeat(run_sums, run_lengths(start_mask))


def occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    sort_order = np.argsort(values)
    group_sizes = run_lengths(is_run_start(values[sort_order]))
    counts = np.empty(len(values), np.int64)
    counts[sort_order] = np.repeat(group_sizes, group_sizes)
    return counts
