"""Vectorised pre-tokenization for byte-level BPE tokenizers.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. These are
located and hashed with array operations, and only converted to Python strings if they need encoding.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import Model

from tidewharf.llm.arrays import batch_by_size, is_run_start, mix64

CHARACTERS_PER_BATCH = 1 << 19
MAX_HASHED_LENGTH = 32
POSITION_WEIGHTS = mix64(np.arange(MAX_HASHED_LENGTH))
UNKNOWN, LETTER, NUMBER, OTHER, SPACE = range(5)
END_OF_WORD = re.compile(r"(?<=\w)[ \n]")

# Suffixes that the byte-level pre-tokenizer attaches to a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_UNICODE = {byte: 0x100 + index for index, byte in enumerate(UNPRINTABLE_BYTES)}


class PreTokens(NamedTuple):
    """A batch of pre-tokens, with their offsets in ``text``, hashes and source row indexes.

    The hash is 0 for pre-tokens longer than ``MAX_HASHED_LENGTH``, and odd for all others.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def require_byte_level(definition: str) -> None:
    """Raise ``ValueError`` unless the tokenizer uses plain byte-level pre-tokenization."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level tokenizers can be counted by pre-token")


class PreTokenizer:
    """A per-worker pre-tokenizer with an LRU cache of up to ``cache_size`` encoded lengths."""

    def __init__(self, definition: str, cache_size: int) -> None:
        tokenizer = Tokenizer.from_str(definition)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._classes = np.zeros(0x110000, np.uint8)
        # Avoid a reference cycle through self, so the cache is freed as soon as this object is.
        self._length = partial(_encoded_length, tokenizer.model)
        self._cached_length = lru_cache(cache_size)(self._length)

    def special_tokens(self, text: str) -> int:
        """Count the special tokens in the text. They are not part of any pre-token."""
        return len(self._special.findall(text))

    def lengths(self, pre_tokens: PreTokens, indexes: np.ndarray) -> np.ndarray:
        """Return the token count of each selected pre-token. Long pre-tokens bypass the cache."""
        spans = zip(
            pre_tokens.starts[indexes].tolist(), pre_tokens.ends[indexes].tolist()
        )
        text = pre_tokens.text
        cached = self._cached_length
        uncached = self._length
        lengths = (
            (cached if end - start <= MAX_HASHED_LENGTH else uncached)(text[start:end])
            for start, end in spans
        )
        return np.fromiter(lengths, np.int64, len(indexes))

    def split(self, texts: Iterable[str]) -> Iterator[PreTokens]:
        """Yield all pre-tokens of the texts in batches of bounded size."""
        segments = (
            (row, segment)
            for row, text in enumerate(texts)
            for segment in self._segments(text)
        )
        for batch in batch_by_size(
            segments, CHARACTERS_PER_BATCH, lambda item: len(item[1])
        ):
            yield self._split_segments(*zip(*batch))

    def _segments(self, text: str) -> Iterator[str]:
        """Yield the segments between special tokens, splitting long ones at pre-token boundaries."""
        for segment in self._special.split(text):
            start = 0
            while start < len(segment):
                match = END_OF_WORD.search(segment, start + CHARACTERS_PER_BATCH)
                end = match.start() if match else len(segment)
                yield segment[start:end]
                start = end

    def _split_segments(
        self, rows: Sequence[int], segments: Sequence[str]
    ) -> PreTokens:
        text = "".join(segments)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        segment_offsets = np.cumsum([0, *map(len, segments)])
        boundaries = np.flatnonzero(
            _find_boundaries(
                code_points, self._classes_of(code_points), segment_offsets
            )
        )
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)

        char_offsets = np.arange(len(code_points)) - np.repeat(starts, sizes)
        terms = POSITION_WEIGHTS.take(char_offsets, mode="clip") * (code_points + 1)
        hashes = mix64(np.add.reduceat(terms, starts)) | np.uint64(1)
        hashes[sizes > MAX_HASHED_LENGTH] = 0
        source_rows = np.repeat(
            rows, np.diff(np.searchsorted(boundaries, segment_offsets))
        )
        return PreTokens(text, starts, boundaries[1:], hashes, source_rows)

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Classes are inferred by probing the tokenizer, because its Unicode tables may be a
        different version from Python's.
        """
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        probes = {LETTER: "a", NUMBER: "1", OTHER: "!"}
        for code_point in np.unique(code_points[classes == UNKNOWN]).tolist():
            matches = (
                char_class
                for char_class, c in probes.items()
                if len(self._split(c + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, SPACE)
        return self._classes.take(code_points)


def _encoded_length(model: Model, pre_token: str) -> int:
    return len(
        model.tokenize(pre_token.encode().decode("latin-1").translate(BYTE_TO_UNICODE))
    )


def _find_boundaries(
    code_points: np.ndarray, classes: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token boundaries. Both it and ``segment_offsets`` include the text's end.

    Pre-tokens are runs of one character class. The last whitespace character before other text is a
    separate pre-token, unless it is a plain space, which attaches to that text. An apostrophe that
    starts a pre-token is grouped with a following contraction suffix.
    """
    is_segment_boundary = np.zeros(len(code_points) + 1, bool)
    is_segment_boundary[segment_offsets] = True
    is_boundary = np.append(is_run_start(classes), True) | is_segment_boundary

    is_space = classes == SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_segment_boundary[1:-1]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(is_boundary[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + len(suffix) + 1] = True
    return is_boundary
