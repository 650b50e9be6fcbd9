"""A linear-chain conditional random field that labels lines as content or boilerplate."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tidewharf.llm.arrays import hash_words
from tidewharf.llm.text_shape import NUM_SHAPE_FEATURES, extract_shape_features

NUM_LINE_FEATURES = NUM_SHAPE_FEATURES + 4
# Header and footer candidates must be within this many lines of either end and within the byte limit.
EDGE_LINES = 2
MAX_BOILERPLATE_LINE_BYTES = 160
MIN_LINE_OCCURRENCES = 3
NUM_ITERATIONS = 300
LEARNING_RATE = 1.0
REG_PARAM = 0.1


class Lines(NamedTuple):
    """Line numbers, raw bytes and features of a text's non-blank lines."""

    numbers: list[int]
    contents: list[bytes]
    features: np.ndarray


class LineModel(NamedTuple):
    """CRF parameters. Label 0 is boilerplate and label 1 is content; positive weights favour content.

    ``known_lines`` maps the hashes of lines that recurred in training, such as footers, to per-line
    weights. ``transitions[a, b]`` is the score of a transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    known_lines: dict[int, float]
    transitions: np.ndarray

    def decode(self, lines: Lines) -> list[bool]:
        """Return the most likely label sequence, with ``True`` for content lines."""
        line_weights = [
            self.known_lines.get(line_hash, 0.0)
            for line_hash in hash_lines(lines).tolist()
        ]
        return viterbi(
            (lines.features @ self.weights + line_weights).tolist(),
            self.transitions.tolist(),
        )


def extract_line_features(text: bytes) -> Lines:
    """Extract features for each non-blank line.

    Each line gets its shape features, a duplicate flag, a header/footer flag based on position and
    length, its fraction of the text length, and a bias term.
    """
    line_numbers = []
    contents = []
    rows = []
    seen = set()
    lines = text.split(b"\n")
    for line_number, line in enumerate(lines):
        if words := line.split():
            at_edge = min(line_number, len(lines) - 1 - line_number) < EDGE_LINES
            layout_features = [
                at_edge and len(line) <= MAX_BOILERPLATE_LINE_BYTES,
                len(line) / len(text),
            ]
            line_numbers.append(line_number)
            contents.append(line)
            rows.append(
                [
                    *extract_shape_features(line, words),
                    line in seen,
                    *layout_features,
                    1.0,
                ]
            )
            seen.add(line)
    return Lines(
        line_numbers,
        contents,
        np.array(rows, np.float64).reshape(-1, NUM_LINE_FEATURES),
    )


def hash_lines(lines: Lines) -> np.ndarray:
    """Return a signed 64-bit hash of each line."""
    return hash_words(lines.contents).view(np.int64)


def viterbi(
    scores: Sequence[float], transitions: Sequence[Sequence[float]]
) -> list[bool]:
    """Return the label sequence that maximises the sum of transition and content emission scores.

    Ties are resolved in favour of content.
    """
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    if not scores:
        return []
    boilerplate_score = 0.0
    content_score = scores[0]
    backpointers = []
    for score in scores[1:]:
        to_boilerplate = (boilerplate_score + trans_00, content_score + trans_10)
        to_content = (boilerplate_score + trans_01, content_score + trans_11)
        backpointers.append(
            (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
        )
        boilerplate_score = max(to_boilerplate)
        content_score = max(to_content) + score
    labels = [content_score >= boilerplate_score]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def fit_crf(
    lengths: np.ndarray,
    features: np.ndarray,
    line_hashes: np.ndarray,
    labels: np.ndarray,
) -> LineModel:
    """Fit the CRF by maximising L2-regularised log-likelihood over ``NUM_ITERATIONS`` AdaGrad steps.

    The line sequences are concatenated in ``features``, ``line_hashes`` and ``labels``. With no
    training data, all weights are 0 and every line is classified as content.
    """
    if not len(labels):
        return LineModel(np.zeros(NUM_LINE_FEATURES), {}, np.zeros((2, 2)))
    unique_hashes, line_ids, counts = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )
    is_frequent = counts >= MIN_LINE_OCCURRENCES
    starts = np.cumsum(lengths) - lengths
    step_indexes = [starts[lengths > step] + step for step in range(1, lengths.max())]
    observed_counts = np.zeros((2, 2))
    for idx in step_indexes:
        np.add.at(observed_counts, (labels[idx - 1], labels[idx]), 1)

    parameters, grad_sq_sum = np.zeros((2, NUM_LINE_FEATURES + 4 + len(unique_hashes)))
    weights, transitions, line_weights = np.split(
        parameters, [NUM_LINE_FEATURES, NUM_LINE_FEATURES + 4]
    )
    transitions = transitions.reshape(2, 2)
    for _ in range(NUM_ITERATIONS):
        probs, expected_counts = compute_marginals(
            features @ weights + line_weights[line_ids], transitions, step_indexes
        )
        errors = labels - probs
        line_grads = np.bincount(line_ids, errors) * is_frequent
        gradient = np.concatenate(
            [errors @ features, (observed_counts - expected_counts).ravel(), line_grads]
        )
        gradient -= REG_PARAM * parameters
        grad_sq_sum += gradient**2
        parameters += LEARNING_RATE * gradient / np.sqrt(grad_sq_sum + 1e-8)
    known_lines = dict(
        zip(unique_hashes[is_frequent].tolist(), line_weights[is_frequent].tolist())
    )
    return LineModel(weights, known_lines, transitions)


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, step_indexes: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each line's content probability and the expected transition counts.

    ``step_indexes`` holds the indexes of the second line of every sequence, then the third, and so
    on. The forward-backward passes are vectorised across all sequences.
    """

    def normalise_rows(rows: np.ndarray) -> np.ndarray:
        return rows / (rows[:, :1] + rows[:, 1:])

    exp_transitions = np.exp(transitions)
    emissions = normalise_rows(np.exp(np.outer(scores.clip(-50, 50), [0, 1])))
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected_counts = np.zeros((2, 2))
    for idx in step_indexes:
        forward[idx] = normalise_rows(
            forward[idx - 1] @ exp_transitions * emissions[idx]
        )
    for idx in reversed(step_indexes):
        alpha = forward[idx - 1]
        weighted_next_beta = emissions[idx] * backward[idx]
        beta = weighted_next_beta @ exp_transitions.T
        expected_counts += (
            (alpha / (alpha * beta).sum(axis=1, keepdims=True)).T
            @ weighted_next_beta
            * exp_transitions
        )
        backward[idx - 1] = normalise_rows(beta)
    return normalise_rows(forward * backward)[:, 1], expected_counts
