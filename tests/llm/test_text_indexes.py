"""Test the run-length index and the suffix automaton against naive string search."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text
from tidewharf.llm.run_length_index import RunLengthIndex, build_suffix_array
from tidewharf.llm.suffix_automaton import build_automaton, matching_statistics

examples = settings(deadline=None, max_examples=150, database=None, derandomize=True)


def passages(alphabet: str) -> st.SearchStrategy[list[str]]:
    return st.lists(st.text(alphabet, min_size=1, max_size=40), min_size=1, max_size=5)


@examples
@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 30))
def test_suffixes_are_sorted_and_grouped_by_prefix(symbols, depth):
    text = [*symbols, 0]
    suffixes, classes = build_suffix_array(np.array(text, np.uint16), depth)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [tuple(text[start : start + depth]) for start in range(len(text))]
    assert len(set(zip(prefixes, classes))) == len(set(prefixes)) == len(set(classes))


@examples
@given(passages("ab\x00"), passages("ab\x00c"), st.integers(1, 12))
def test_index_finds_longest_match_and_earliest_owner(references, queries, depth):
    owners = range(len(references), 0, -1)
    index = RunLengthIndex([text.encode() for text in references], owners, depth)
    lengths, positions = index.matching_statistics([text.encode() for text in queries])
    text, pattern = "$".join(references), "#".join([*queries, ""])

    for start, (length, position) in enumerate(zip(lengths, positions, strict=True)):
        assert length == max(
            n for n in range(depth + 1) if pattern[start : start + n] in text
        )
        match = pattern[start : start + length]
        assert text[position : position + length] == match
        if length == depth:
            matching_owners = [
                owner
                for owner, reference in zip(owners, references)
                if match in reference
            ]
            assert index.earliest_owners(position) == min(matching_owners)


def test_duplicate_passages_add_few_runs():
    passage = generate_text(random.Random(1), 300).encode()
    baseline_runs, runs_with_duplicates = (
        RunLengthIndex([passage] * n, range(n), 50).runs for n in (1, 40)
    )
    assert runs_with_duplicates <= baseline_runs + 3


@examples
@given(passages("ab"), passages("abc"), st.integers(1, 12))
def test_automaton_finds_longest_match_and_first_end_position(
    references, queries, depth
):
    def encode_as_words(texts: list[str]) -> list[bytes]:
        return [" ".join(text).encode() for text in texts]

    automaton = build_automaton(encode_as_words(references))
    lengths, first_ends = matching_statistics(
        automaton, encode_as_words(queries), depth
    )
    text, pattern = "$".join(references), "#".join([*queries, ""])
    assert len(automaton.links) <= 2 * len(text)

    for end, (length, first_end) in enumerate(zip(lengths, first_ends, strict=True), 1):
        candidate_lengths = range(min(depth, end) + 1)
        assert length == max(
            n for n in candidate_lengths if pattern[end - n : end] in text
        )
        if length:
            assert first_end == text.index(pattern[end - length : end]) + length - 1
