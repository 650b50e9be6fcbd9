"""A run-length compressed Burrows-Wheeler transform (BWT) index of one shard's passages.

Based on the r-index (Gagie, Navarro and Prezza, 2018), which samples the suffix array only at run
boundaries. Matching statistics are streamed as in PHONI (Boucher et al., 2021).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidewharf.llm.arrays import last_marked_index, is_run_start, run_lengths

# Byte values are offset by FIRST_BYTE to reserve the sentinel symbols. Queries use their own
# separator so that a match cannot cross a passage boundary.
TERMINATOR, PASSAGE_END, QUERY_END, FIRST_BYTE = range(4)
SYMBOL_BITS = 9
LANE_LENGTH = 256


class RunBitVector:
    """A bit vector of run starts that maps a position to its run with a constant-time rank query."""

    def __init__(self, run_start_mask: np.ndarray) -> None:
        padded = np.pad(run_start_mask, (0, -len(run_start_mask) % 64))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        self.ones_before = np.cumsum(popcounts) - popcounts

    def run_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the run containing each position."""
        word_idx = positions >> 6
        prefix_bits = self.words[word_idx] << (63 - (positions & 63)).astype(np.uint64)
        return self.ones_before[word_idx] + np.bitwise_count(prefix_bits) - 1


class RunLengthIndex:
    """Finds matches of up to ``depth`` bytes, and the smallest owner ID of full-length matches.

    The index stores the text for suffix comparisons, plus two bits per byte. The rest of its size
    is proportional to the number of BWT runs, which duplicate passages barely increase.
    """

    def __init__(
        self, passages: Sequence[bytes], owner_ids: Sequence[int], depth: int
    ) -> None:
        text = np.append(_encode_passages(passages, PASSAGE_END), np.uint16(TERMINATOR))
        suffix_array, prefix_classes = build_suffix_array(text, depth)
        self.depth = depth
        self.contexts = sliding_window_view(np.pad(text, (0, depth)), depth + 1)

        bwt = text[suffix_array - 1]
        run_start_mask = is_run_start(bwt)
        self.rows = RunBitVector(run_start_mask)
        self.run_starts = np.flatnonzero(run_start_mask)
        run_sizes = run_lengths(run_start_mask)
        self.run_ends = self.run_starts + run_sizes - 1
        self.run_symbols = bwt[self.run_starts].astype(np.int64)
        self.start_samples, self.end_samples = (
            suffix_array[self.run_starts],
            suffix_array[self.run_ends],
        )

        # LF mapping: a row plus its run's shift is the row of the suffix one symbol longer.
        self.by_symbol = np.argsort(bwt[self.run_starts], kind="stable")
        self.symbol_keys = self.run_symbols[self.by_symbol] * self.runs + self.by_symbol
        self.row_shifts = -self.run_ends - 1
        self.row_shifts[self.by_symbol] += np.cumsum(run_sizes[self.by_symbol])

        position_owners = np.repeat(
            np.array(owner_ids, np.int64), [len(passage) + 1 for passage in passages]
        )
        min_owners = np.full(len(text), np.iinfo(np.int64).max)
        np.minimum.at(min_owners, prefix_classes[:-1], position_owners)
        is_owner_change = is_run_start(min_owners[prefix_classes])
        self.stretches = RunBitVector(is_owner_change)
        self.owners = min_owners[prefix_classes[is_owner_change]]

    @property
    def runs(self) -> int:
        """The number of runs of equal symbols in the BWT."""
        return len(self.run_starts)

    def earliest_owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the smallest owner ID of any passage with the ``depth`` bytes at each position."""
        return self.owners[self.stretches.run_of(positions)]

    def matching_statistics(
        self, queries: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and text position of the match starting at each query byte.

        Both arrays have a separator entry after each query. Queries are scanned backwards,
        vectorized across overlapping lanes.
        """
        pattern = _encode_passages(queries, QUERY_END)
        padding = -len(pattern) % LANE_LENGTH + self.depth - 1
        padded = np.pad(pattern, (0, padding), constant_values=QUERY_END)
        lanes = sliding_window_view(padded, LANE_LENGTH + self.depth - 1)[::LANE_LENGTH]

        lengths, positions = np.zeros((2, *lanes.T.shape), np.int32)
        row, length = np.zeros((2, len(lanes)), np.int64)
        position = np.full(len(lanes), self.start_samples[0])
        for step in reversed(range(lanes.shape[1])):
            symbol = lanes[:, step].astype(np.int64)
            run = self.rows.run_of(row)
            mismatched = np.flatnonzero(self.run_symbols[run] != symbol)
            run[mismatched], row[mismatched], position[mismatched], lcp = (
                self._nearest_run(
                    symbol[mismatched], run[mismatched], position[mismatched]
                )
            )
            length[mismatched] = np.minimum(length[mismatched], lcp)
            row += self.row_shifts[run]
            positions[step] = position = (position - 1) % len(self.contexts)
            lengths[step] = length = np.minimum(length + 1, self.depth)
        return tuple(
            a[:LANE_LENGTH].T.ravel()[: len(pattern)] for a in (lengths, positions)
        )

    def _nearest_run(
        self, symbol: np.ndarray, run: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Select the previous or next run of ``symbol`` by longest common prefix (LCP).

        Each run is compared at its nearest boundary. Returns the selected run, that boundary's row
        and suffix array sample, and the LCP length, which is -1 if ``symbol`` has no run.
        """
        insertion_idx = np.searchsorted(self.symbol_keys, symbol * self.runs + run)
        prev_run = self.by_symbol[insertion_idx - 1]
        next_run = self.by_symbol.take(insertion_idx, mode="clip")
        prev_sample = self.end_samples[prev_run]
        next_sample = self.start_samples[next_run]
        prev_lcp = np.where(
            self.run_symbols[prev_run] == symbol,
            self._shared(position, prev_sample),
            -1,
        )
        next_lcp = np.where(
            self.run_symbols[next_run] == symbol,
            self._shared(position, next_sample),
            -1,
        )
        return np.where(
            prev_lcp >= next_lcp,
            (prev_run, self.run_ends[prev_run], prev_sample, prev_lcp),
            (next_run, self.run_starts[next_run], next_sample, next_lcp),
        )

    def _shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of two suffixes, capped at ``depth``."""
        is_mismatch = self.contexts[left] != self.contexts[right]
        is_mismatch[:, -1] = True
        return is_mismatch.argmax(axis=1)


def _encode_passages(passages: Sequence[bytes], separator: int) -> np.ndarray:
    symbols = np.frombuffer(b" ".join([*passages, b""]), np.uint8) + np.uint16(
        FIRST_BYTE
    )
    symbols[
        np.cumsum([len(passage) + 1 for passage in passages], dtype=np.int64) - 1
    ] = separator
    return symbols


def build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a terminated text and each suffix's prefix equivalence class.

    Suffixes share a class if their first ``depth`` symbols are equal. Uses prefix doubling, with
    one pass ending exactly at ``depth``. Each pass re-sorts only the suffixes that are still tied.
    """
    size = len(text)
    prefix_length = min(63 // SYMBOL_BITS, depth)
    keys = np.zeros(size, np.int64)
    padded = np.pad(text, (0, prefix_length))
    for offset in range(prefix_length):
        keys = keys << SYMBOL_BITS | padded[offset : offset + size]

    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    ranks = prefix_classes = np.empty(size, np.int64)
    while len(tied_rows):
        order = np.argsort(keys)
        is_key_start = is_run_start(keys[order])
        suffix_array[tied_rows] = sorted_suffixes = suffix_array[tied_rows[order]]
        ranks[sorted_suffixes] = tied_rows[last_marked_index(is_key_start)]
        if prefix_length == depth:
            prefix_classes = ranks.copy()
        is_tied = ~(is_key_start & np.roll(is_key_start, -1))
        tied_rows = tied_rows[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        step = (
            min(prefix_length, depth - prefix_length)
            if prefix_length < depth
            else prefix_length
        )
        keys = ranks[sorted_suffixes] * size + ranks[sorted_suffixes + step]
        prefix_length += step
    return suffix_array, prefix_classes
