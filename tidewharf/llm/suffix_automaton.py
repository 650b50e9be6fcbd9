"""A word-level suffix automaton over one shard's passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidewharf.llm.arrays import hash_words

SEPARATOR = -1
LANE_LENGTH = 128


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays, compact enough to broadcast. State 0 is the root.

    A symbol is an index into ``vocabulary``, the sorted word hashes. Transitions are sorted by
    ``edge_keys``, computed as ``state * len(vocabulary) + symbol``. For each state, ``lengths``
    holds the length of its longest string and ``first_ends`` the end position of its first
    occurrence. Positions index the concatenated passages, with a separator after each.
    """

    vocabulary: np.ndarray
    edge_keys: np.ndarray
    edge_targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_ends: np.ndarray


def build_automaton(passages: Sequence[bytes]) -> SuffixAutomaton:
    """Build an automaton that matches every contiguous word sequence within any passage."""
    hashes, is_separator = _flatten_passages(passages)
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    edges, *state_arrays = _build_states(
        np.where(is_separator, SEPARATOR, symbols).tolist()
    )

    sources = np.repeat(np.arange(len(edges)), list(map(len, edges)))
    keys = sources * len(vocabulary) + np.fromiter(chain.from_iterable(edges), np.int64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32)
    order = np.argsort(keys)
    return SuffixAutomaton(
        vocabulary, keys[order], targets[order], *np.array(state_arrays, np.int32)
    )


def _flatten_passages(passages: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with a separator after each passage, and a mask of the separators."""
    hashes = hash_words(
        [word for passage in passages for word in (*passage.split(), b"")]
    )
    return hashes, hashes == hash_words([b""])


def _build_states(
    symbols: Iterable[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Incrementally build the transitions, suffix links, lengths and first end positions."""
    edges = [{}]
    links = [-1]
    lengths = [0]
    first_ends = [0]

    def add_state(
        transitions: dict[int, int], link: int, length: int, first_end: int
    ) -> int:
        edges.append(transitions)
        links.append(link)
        lengths.append(length)
        first_ends.append(first_end)
        return len(edges) - 1

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Return the transition's target state, cloning it if it also represents longer strings."""
        target = edges[state][symbol]
        length = lengths[state] + 1
        if lengths[target] == length:
            return target
        clone = add_state(
            dict(edges[target]), links[target], length, first_ends[target]
        )
        links[target] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = links[state]
        return clone

    last = 0
    for position, symbol in enumerate(symbols):
        if symbol == SEPARATOR:
            last = 0
        elif symbol in edges[last]:
            last = get_or_clone_target(last, symbol)
        else:
            state, last = last, add_state({}, 0, lengths[last] + 1, position)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, symbol)
    return edges, links, lengths, first_ends


def matching_statistics(
    automaton: SuffixAutomaton, queries: Sequence[bytes], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and first end position of the longest match ending at each query word.

    Matches are capped at ``depth`` words, and both arrays have a separator entry after each query.
    The scan is vectorized across overlapping lanes.
    """
    vocabulary, edge_keys, edge_targets, links, state_lengths, first_ends = automaton
    hashes, is_separator = _flatten_passages(queries)
    symbols = np.searchsorted(vocabulary, hashes)
    symbols[is_separator | (vocabulary.take(symbols, mode="clip") != hashes)] = (
        SEPARATOR
    )
    padded = np.pad(
        symbols, (depth - 1, -len(symbols) % LANE_LENGTH), constant_values=SEPARATOR
    )
    lanes = sliding_window_view(padded, LANE_LENGTH + depth - 1)[::LANE_LENGTH]

    lengths, ends = np.zeros((2, *lanes.T.shape), np.int32)
    state, length = np.zeros((2, len(lanes)), np.int64)
    for step, symbol in enumerate(lanes.T):
        is_unknown = symbol == SEPARATOR
        state[is_unknown] = length[is_unknown] = 0
        # The root has a transition for every known word, so following suffix links terminates.
        pending = np.flatnonzero(~is_unknown)
        while len(pending):
            keys = state[pending] * len(vocabulary) + symbol[pending]
            edge_idx = np.searchsorted(edge_keys, keys)
            has_edge = edge_keys.take(edge_idx, mode="clip") == keys
            matched = pending[has_edge]
            pending = pending[~has_edge]
            state[matched] = edge_targets[edge_idx[has_edge]]
            length[matched] = np.minimum(length[matched] + 1, depth)
            state[pending] = links[state[pending]]
            length[pending] = state_lengths[state[pending]]
        exceeds_depth = (length == depth) & (state_lengths[links[state]] >= depth)
        state[exceeds_depth] = links[state[exceeds_depth]]
        lengths[step], ends[step] = length, first_ends[state]
    return tuple(a[depth - 1 :].T.ravel()[: len(symbols)] for a in (lengths, ends))
