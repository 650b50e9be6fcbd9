"""Brute-force reference implementations of the operators. A corpus maps IDs to texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import combinations, groupby

Corpus = Mapping[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(symbols: Sequence, width: int) -> list[Sequence]:
    return [symbols[start : start + width] for start in range(len(symbols) - width + 1)]


def shingles(symbols: Sequence, width: int = 5) -> list[tuple]:
    return sliding_windows(tuple(symbols), min(width, len(symbols))) if symbols else []


def spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = groupby(range(len(mask)), mask.__getitem__)
    return [
        (run[0], run[-1] + 1)
        for run in (list(run) for is_removed, run in runs if is_removed)
    ]


def removed_bytes(corpus: Corpus, width: int = 50) -> dict[int, list[bool]]:
    seen, removal_masks = set(), {}
    for doc_id in sorted(corpus):
        doc_bytes = (corpus[doc_id] or "").encode()
        removal_masks[doc_id] = [False] * len(doc_bytes)
        for start, window in enumerate(sliding_windows(doc_bytes, width)):
            if window in seen:
                removal_masks[doc_id][start : start + width] = [True] * width
        seen.update(sliding_windows(doc_bytes, width))
    return removal_masks


def removed_words(corpus: Corpus, width: int = 20) -> dict[int, list[bool]]:
    seen, removal_masks = set(), {}
    for doc_id in sorted(corpus):
        doc_words = tuple(words(corpus[doc_id]))
        removal_masks[doc_id] = [False] * len(doc_words)
        for start, window in enumerate(sliding_windows(doc_words, width)):
            if window in seen:
                removal_masks[doc_id][start : start + width] = [True] * width
            seen.add(window)
    return removal_masks


def base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    doc_words = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(doc_words, 5))
    starts = [
        start
        for start, window in enumerate(sliding_windows(doc_words, 5))
        if ngram_counts[window] > 1
    ]
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(5)}),
    )


def components(
    edges: Sequence[tuple[int, int]], nodes: Sequence[int]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicates(corpus: Corpus) -> list[tuple[int, int, int, bool]]:
    """Return (ID, distinct shingle count, component, kept) using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: set(shingles(words((text or "").encode().lower().decode())))
        for doc_id, text in corpus.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (n_shared := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * n_shared >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = components(edges, list(shingle_sets))
    return [
        (i, len(shingle_sets[i]), labels[i], labels[i] == i)
        for i in sorted(shingle_sets)
    ]


def best_similarities(corpus: Corpus, items: Corpus) -> dict[tuple[int, int], float]:
    """Return the maximum weighted Jaccard similarity over item-sized windows per (document, item)."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").lower())

    item_bags = {
        item_id: Counter(shingles(tokenize(text))) for item_id, text in items.items()
    }
    item_frequency = Counter(shingle for bag in item_bags.values() for shingle in bag)

    def sum_weights(bag: Counter) -> int:
        idfs = (
            math.log1p(len(item_bags) / max(item_frequency[shingle], 1))
            for shingle in bag.elements()
        )
        return sum(math.ceil(1000 * idf) for idf in idfs)

    max_similarities = {}
    for doc_id, text in corpus.items():
        for item_id, item_bag in item_bags.items():
            windows = shingles(tokenize(text), len(tokenize(items[item_id])))
            window_bags = (Counter(shingles(window)) for window in windows)
            candidates = (bag for bag in window_bags if bag & item_bag)
            similarities = (
                sum_weights(bag & item_bag) / sum_weights(bag | item_bag)
                for bag in candidates
            )
            max_similarities[doc_id, item_id] = max(similarities, default=0.0)
    return max_similarities


def min_max_shard_size(sizes: Sequence[int], n_shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous splits of ``sizes``."""

    @cache
    def solve(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:end]), solve(end, remaining_shards - 1)) for end in ends
        )

    return solve(0, n_shards)
