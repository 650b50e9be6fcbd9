"""Language-independent shape features of a text or line, used as model inputs."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from operator import eq

SYMBOLS = b"#*$%&|<>"

# ASCII character classes whose relative frequencies are used as features.
CHARACTER_KINDS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    SYMBOLS,
    b"!?",
    b".,;:",
    b"()[]{}/\\=_+@^~",
)
BYTE_TO_KIND = bytes(
    next(
        (
            char_class
            for char_class, members in enumerate(CHARACTER_KINDS, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
NUM_SHAPE_FEATURES = len(CHARACTER_KINDS) + 6


def extract_shape_features(text: bytes, words: Sequence[bytes]) -> list[float]:
    """Return ``NUM_SHAPE_FEATURES`` values from 0 to about 1, or all zeros if there are no words.

    The features are character class frequencies, word count, mean word length, overall and
    consecutive word repetition, and whether the text starts in lowercase and ends with a period.
    Frequencies are square-root scaled so that small values still contribute.
    """
    if not words:
        return [0.0] * NUM_SHAPE_FEATURES
    char_classes = text.translate(BYTE_TO_KIND)
    num_bytes = len(text)
    num_words = len(words)
    return [
        *[
            math.sqrt(char_classes.count(char_class) / num_bytes)
            for char_class in range(1, len(CHARACTER_KINDS) + 1)
        ],
        math.log1p(num_words) / 8,
        math.log(num_bytes / num_words) / 4,
        1 - math.log1p(len(set(words))) / math.log1p(num_words),
        math.sqrt(sum(map(eq, words, words[1:])) / num_words),
        float(words[0][:1].islower()),
        float(words[-1].endswith(b".")),
    ]
