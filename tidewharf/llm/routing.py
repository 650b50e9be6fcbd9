"""Co-locate occurrences of repeated passages so that small indexes can match them.

A corpus is too large for one text index, and querying every shard's index with every document is
quadratic. This module instead extracts the *fragments* that may contain a repeated window and
assigns each to a block, identified by the ``home`` column. Every window that has an earlier
occurrence is in a query fragment whose block also has a reference fragment with such an
occurrence. Blocks are small, and all other text is skipped.

1. A window's *anchor* is its minimizer: the shorter substring with the smallest hash. Equal windows
   have equal anchors and adjacent windows usually share one, so few hashes are shuffled.
2. The windows around a repeated anchor are routed to the block of its first occurrence. Anchors in
   a copied passage map to the same block, so the passage is shuffled as one fragment.
3. An anchor with more than ``HOT_KEY_THRESHOLD`` occurrences is a hot key that would skew its
   block. Its windows are hashed in full instead, and each is routed to just one of its many earlier
   occurrences. Tasks resolve local duplicates first and forward one occurrence of each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    octet_length,
    sort_array,
    struct,
)

from tidewharf.llm.arrays import (
    batch_by_size,
    last_marked_index,
    occurrences,
    is_run_start,
    iter_rows,
    run_lengths,
    sum_over_runs,
    mix64,
    rolling_hashes,
    hash_words,
)
from tidewharf.llm.frames import Store, choose_num_groups, text_bytes, total
from tidewharf.llm.ranges import (
    CROWDED,
    OPEN,
    PARCELS,
    QUERY,
    RANGE,
    RANGES_PER_BUCKET,
    REFERENCE,
    RangePartitioner,
    concat_ranges,
    unpack_ranges,
)

HOT_KEY_THRESHOLD = 32
SYMBOLS_PER_BLOCK = 4096
WINDOWS_PER_BATCH = 1 << 15
SYMBOLS_PER_STREAM = 1 << 20
BYTES_PER_BATCH = 1 << 22

FRAGMENT_SCHEMA = (
    "doc_id long, role long, home long, start long, length long, content binary"
)

BYTE_HASHES = mix64(np.arange(256))

Symbols = bytes | list[bytes]


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting repeats of ``window`` symbols, where a symbol is a word or a byte.

    ``anchor`` is the anchor length. It affects performance but never the result: shorter anchors
    produce fewer hashes to shuffle, but more false-positive candidates.
    """

    window: int
    anchor: int
    of_words: bool
    within_document: bool

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "a window needs at least one symbol and must contain its anchor"
            )

    def symbols(self, content: bytes) -> Symbols:
        """Tokenize the content into words or bytes."""
        return content.split() if self.of_words else content

    def content(self, symbols: Symbols) -> bytes:
        """Join the symbols back into a byte string."""
        return b" ".join(symbols) if self.of_words else symbols

    def hashes(self, symbols: Symbols) -> np.ndarray:
        """Return the hash of each symbol."""
        if self.of_words:
            return hash_words(symbols)
        return BYTE_HASHES.take(np.frombuffer(symbols, np.uint8))


RangeResolver = Callable[[np.ndarray, RepeatConfig], np.ndarray]


def route_fragments(docs: DataFrame, repeats: RepeatConfig, store: Store) -> DataFrame:
    """Return the documents' reference and query fragments as ``FRAGMENT_SCHEMA`` rows.

    ``start`` and ``length`` are in symbols. Document IDs must be unique; null IDs are skipped.
    """
    segment = struct("start", "content")
    full_texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), lit(0).alias("start"), text_bytes().alias("content")
    )
    # Assume four bytes per word; this estimate only affects the number of buckets.
    num_symbols = total(full_texts, octet_length("content")) / (
        4 if repeats.of_words else 1
    )
    ranges = _shuffle_ranges(
        full_texts,
        num_symbols,
        repeats,
        _resolve_local_hot_keys,
        _route_to_first_occurrence,
    )
    fragments = store(
        _extract_fragments(full_texts.select("doc_id", array(segment)), ranges, repeats)
    )

    hot_fragments = fragments.filter(col("role") == CROWDED)
    if num_symbols := total(hot_fragments, "length"):
        exact_config = replace(repeats, anchor=repeats.window)
        ranges = _shuffle_ranges(
            hot_fragments,
            num_symbols,
            exact_config,
            _route_to_earlier_occurrence,
            _route_to_earlier_occurrence,
        )
        segments = hot_fragments.groupBy("doc_id").agg(
            sort_array(collect_list(segment))
        )
        fragments = fragments.union(
            store(_extract_fragments(segments, ranges, repeats))
        )
    return fragments.filter(col("role") != CROWDED)


def _shuffle_ranges(
    texts: DataFrame,
    num_symbols: float,
    repeats: RepeatConfig,
    map_resolver: RangeResolver,
    reduce_resolver: RangeResolver,
) -> DataFrame:
    """Shuffle ranges by anchor, assign their roles, and group the results by document.

    Ranges that ``map_resolver`` leaves ``OPEN`` go to ``reduce_resolver``. Any that are still
    ``OPEN`` afterwards have no match and are dropped.
    """
    estimated_ranges = 2 * num_symbols / (repeats.window - repeats.anchor + 2)
    partitioner = RangePartitioner.serving(
        choose_num_groups(texts, estimated_ranges, RANGES_PER_BUCKET)
    )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks(batches, repeats)
        chunk_batches = batch_by_size(
            chunks, WINDOWS_PER_BATCH, lambda chunk: len(chunk[-1])
        )
        anchor_ranges = (
            _build_anchor_ranges(batch, repeats, partitioner.buckets)
            for batch in chunk_batches
        )
        for range_arrays in batch_by_size(anchor_ranges, RANGES_PER_BUCKET, len):
            ranges = map_resolver(concat_ranges(range_arrays), repeats)
            is_unresolved = ranges["role"] == OPEN
            resolved = _merge_overlapping_ranges(
                ranges.compress(~is_unresolved), repeats
            )
            ranges = concat_ranges([ranges.compress(is_unresolved), resolved])
            yield from partitioner.pack(ranges).to_batches()

    def reduce_bucket(packed_ranges: pa.Table) -> pa.Table:
        ranges = unpack_ranges(packed_ranges["ranges"].to_pylist())
        is_unresolved = ranges["role"] == OPEN
        reduced = reduce_resolver(ranges.compress(is_unresolved), repeats)
        resolved = [
            ranges.compress(~is_unresolved),
            reduced.compress(reduced["role"] != OPEN),
        ]
        return partitioner.pack(concat_ranges(resolved))

    def group_by_document(packed_ranges: pa.Table) -> pa.Table:
        ranges = _merge_overlapping_ranges(
            unpack_ranges(packed_ranges["ranges"].to_pylist()), repeats
        )
        starts = np.flatnonzero(is_run_start(ranges["doc_id"]))
        serialized_ranges = [
            doc_ranges.tobytes() for doc_ranges in np.split(ranges, starts)[1:]
        ]
        return pa.table(
            {"doc_id": ranges["doc_id"][starts], "ranges": serialized_ranges}
        )

    # Map-side resolution depends on row order, so sort to keep task retries deterministic.
    sorted_texts = texts.select("doc_id", "start", "content").sortWithinPartitions(
        "doc_id", "start"
    )
    resolved = partitioner.deliver(
        sorted_texts.mapInArrow(map_partition, PARCELS)
    ).applyInArrow(reduce_bucket, PARCELS)
    return partitioner.deliver(resolved).applyInArrow(
        group_by_document, "doc_id long, ranges binary"
    )


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], repeats: RepeatConfig
) -> Iterator[tuple]:
    """Yield overlapping ``(doc_id, start, hashes)`` chunks, with each window in exactly one."""
    overlap = repeats.window - 1
    for doc_id, start, content in iter_rows(batches):
        symbols = repeats.symbols(content)
        for offset in range(0, len(symbols) - overlap, WINDOWS_PER_BATCH):
            yield doc_id, start + offset, repeats.hashes(
                symbols[offset : offset + WINDOWS_PER_BATCH + overlap]
            )


def _build_anchor_ranges(
    chunks: list[tuple], repeats: RepeatConfig, num_buckets: int
) -> np.ndarray:
    """Group the chunks' windows into ``OPEN`` ranges of consecutive windows sharing an anchor."""
    doc_ids, starts, hashes = zip(*chunks)
    lengths = np.array([len(chunk_hashes) for chunk_hashes in hashes])
    ends = np.cumsum(lengths)
    anchor_hashes = rolling_hashes(np.concatenate(hashes), repeats.anchor)
    minimizer_idx = _sliding_argmin(anchor_hashes, repeats.window - repeats.anchor + 1)

    is_range_start = is_run_start(minimizer_idx)
    is_range_start[ends[:-1]] = is_range_start[ends[:-1] - repeats.window + 1] = True
    first = np.flatnonzero(is_range_start)
    count = run_lengths(is_range_start)
    chunk_idx = np.searchsorted(ends, first, "right")
    in_bounds = first + repeats.window <= ends[chunk_idx]
    first = first[in_bounds]
    count = count[in_bounds]
    chunk_idx = chunk_idx[in_bounds]

    ranges = np.zeros(len(first), RANGE)
    ranges["key"] = mix64(anchor_hashes[minimizer_idx[first]])
    if repeats.anchor < repeats.window:
        # Anchor hash collisions only cause extra comparisons, so 32 bits per bucket are enough.
        ranges["key"] %= np.uint64(num_buckets << 32)
    ranges["doc_id"] = np.array(doc_ids)[chunk_idx]
    ranges["first"] = first + (np.array(starts) + lengths - ends)[chunk_idx]
    ranges["count"] = count
    return ranges


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width += shift
    return (minima & index_mask).view(np.int64)


def _is_hot_key(key_counts: np.ndarray, is_single_group: np.ndarray) -> np.ndarray:
    """Flag hot keys, using a higher threshold for keys confined to one occurrence group.

    Occurrences in the same group cannot match each other, so they add no load to a block.
    """
    return key_counts > np.where(
        is_single_group, HOT_KEY_THRESHOLD**2, HOT_KEY_THRESHOLD
    )


def _resolve_local_hot_keys(ranges: np.ndarray, repeats: RepeatConfig) -> np.ndarray:
    """Mark locally hot anchors ``CROWDED`` and notify each one's bucket with an empty range."""
    is_frequent = occurrences(ranges["key"]) > HOT_KEY_THRESHOLD
    frequent, is_key_start, is_group_start = _sort_and_group_ranges(
        ranges.compress(is_frequent), repeats
    )
    is_hot = _is_hot_key(
        sum_over_runs(is_key_start, 1), sum_over_runs(is_key_start, is_group_start) == 1
    )
    sentinels = frequent.compress(is_hot & is_key_start)
    sentinels["count"] = 0
    frequent[is_hot] = _assign_role(CROWDED, frequent.compress(is_hot), 0)
    ranges[is_frequent] = frequent
    return concat_ranges([ranges, sentinels])


def _route_to_first_occurrence(ranges: np.ndarray, repeats: RepeatConfig) -> np.ndarray:
    """Route each repeated anchor to the block of its first occurrence, unless it is a hot key."""
    repeated = ranges.compress(occurrences(ranges["key"]) > 1)
    ranges, is_key_start, is_group_start = _sort_and_group_ranges(repeated, repeats)
    key_start = last_marked_index(is_key_start)
    group_start = last_marked_index(is_group_start)
    key_counts = sum_over_runs(is_key_start, 1)
    block_ids = _compute_block_ids(ranges)[key_start]
    last_group_start = group_start[key_start + key_counts - 1]
    is_sentinel = ranges["count"] == 0
    is_hot = _is_hot_key(key_counts, last_group_start == key_start) | (
        sum_over_runs(is_key_start, is_sentinel) > 0
    )
    has_earlier = ~is_hot & (group_start > key_start)
    has_later = ~is_hot & (group_start < last_group_start)
    return concat_ranges(
        [
            _assign_role(CROWDED, ranges.compress(is_hot & ~is_sentinel), 0),
            _assign_role(QUERY, ranges.compress(has_earlier), block_ids[has_earlier]),
            _assign_role(REFERENCE, ranges.compress(has_later), block_ids[has_later]),
        ]
    )


def _route_to_earlier_occurrence(
    ranges: np.ndarray, repeats: RepeatConfig
) -> np.ndarray:
    """Route each duplicate window to an earlier occurrence. First occurrences stay ``OPEN``.

    One in ``HOT_KEY_THRESHOLD`` blocks is sampled as a target. A window is routed to its nearest
    earlier occurrence in a target block, falling back to its first occurrence. This spreads a hot
    key across blocks while keeping the windows of a passage together.
    """
    is_repeated = occurrences(ranges["key"]) > 1
    unique_ranges = ranges.compress(~is_repeated)
    ranges, is_key_start, is_group_start = _sort_and_group_ranges(
        ranges.compress(is_repeated), repeats
    )
    block_ids = _compute_block_ids(ranges)
    group_start = last_marked_index(is_group_start)
    is_later = group_start > last_marked_index(is_key_start)
    target_idx = last_marked_index(
        is_key_start | is_group_start & (block_ids % HOT_KEY_THRESHOLD == 0)
    )[group_start[is_later] - 1]
    reference_idx = target_idx[is_run_start(target_idx)]
    return concat_ranges(
        [
            unique_ranges,
            _merge_overlapping_ranges(ranges.compress(~is_later), repeats),
            _assign_role(QUERY, ranges.compress(is_later), block_ids[target_idx]),
            _assign_role(
                REFERENCE, ranges.take(reference_idx), block_ids[reference_idx]
            ),
        ]
    )


def _sort_and_group_ranges(
    ranges: np.ndarray, repeats: RepeatConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort ranges by key and corpus order, and flag where each key and occurrence group starts.

    An occurrence group is a key's ranges in one document, or a single range if ``within_document``.
    """
    ranges = ranges.take(np.lexsort((ranges["first"], ranges["doc_id"], ranges["key"])))
    is_group_start = (
        is_run_start(ranges["key"], ranges["doc_id"]) | repeats.within_document
    )
    return ranges, is_run_start(ranges["key"]), is_group_start


def _compute_block_ids(ranges: np.ndarray) -> np.ndarray:
    """Return the hashed ID of the document block in which each range starts."""
    block_idx = (ranges["first"] // SYMBOLS_PER_BLOCK).astype(np.uint64)
    return mix64(mix64(ranges["doc_id"]) + block_idx) >> np.uint64(24)


def _assign_role(
    role: int, ranges: np.ndarray, block_ids: np.ndarray | int
) -> np.ndarray:
    ranges["role"], ranges["key"] = role, block_ids
    return ranges


def _merge_overlapping_ranges(ranges: np.ndarray, repeats: RepeatConfig) -> np.ndarray:
    """Merge ranges with the same document, role and block wherever their text overlaps."""
    group_keys = ("key", "role", "doc_id")
    ranges = ranges.take(np.lexsort([ranges[name] for name in ("first", *group_keys)]))
    # Offset each group into a disjoint interval so that all groups can be merged in one pass.
    starts = (
        np.cumsum(is_run_start(*(ranges[name] for name in group_keys))) << 33
    ) + ranges["first"]
    running_max_end = np.maximum.accumulate(starts + ranges["count"])
    is_range_start = np.ones(len(ranges), bool)
    is_range_start[1:] = starts[1:] >= running_max_end[:-1] + repeats.window - 1
    merged = ranges.compress(is_range_start)
    merged["count"] = (
        running_max_end[np.roll(is_range_start, -1)] - starts[is_range_start]
    )
    return merged


def _extract_fragments(
    segments: DataFrame, ranges: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Extract the fragments the ranges cover, given each document's ID and sorted text segments."""

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragments = (
            fragment
            for row in iter_rows(batches)
            for fragment in _iter_document_fragments(*row, repeats)
        )
        column_names = [field.split()[0] for field in FRAGMENT_SCHEMA.split(", ")]
        for rows in batch_by_size(
            fragments, BYTES_PER_BATCH, lambda fragment: len(fragment[-1])
        ):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)], names=column_names
            )

    # A large join needs this shuffle anyway. Without it, a broadcast join would run two Python UDFs
    # in one task, and each core would keep a second Python worker alive from then on.
    partitioned_ranges = ranges.repartition("doc_id")
    return (
        segments.toDF("doc_id", "parts")
        .join(partitioned_ranges, "doc_id")
        .mapInArrow(extract_partition, FRAGMENT_SCHEMA)
    )


def _iter_document_fragments(
    doc_id: int, segments: list[dict], serialized_ranges: bytes, repeats: RepeatConfig
) -> Iterator:
    ranges = sorted(
        np.frombuffer(serialized_ranges, RANGE)[
            ["first", "count", "role", "key"]
        ].tolist()
    )
    for segment in reversed(segments):
        symbols = repeats.symbols(segment["content"])
        while ranges and ranges[-1][0] >= segment["start"]:
            first, count, role, block_id = ranges.pop()
            step = count if role == CROWDED else WINDOWS_PER_BATCH
            for start in range(first, first + count, step):
                offset = start - segment["start"]
                num_windows = min(step, first + count - start)
                fragment_symbols = symbols[
                    offset : offset + num_windows + repeats.window - 1
                ]
                yield doc_id, role, block_id, start, len(
                    fragment_symbols
                ), repeats.content(fragment_symbols)


def filter_by_role(fragments: pa.Table, role: int) -> pa.Table:
    """Return the fragments with the given role, sorted in corpus order."""
    filtered = fragments.filter(fragments["role"].to_numpy() == role)
    return filtered.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def iter_query_batches(queries: pa.Table) -> Iterator[pa.Table]:
    """Split the queries into consecutive batches of about ``SYMBOLS_PER_STREAM`` symbols."""
    is_batch_start = is_run_start(
        np.cumsum(queries["length"].to_numpy()) // SYMBOLS_PER_STREAM
    )
    return map(
        queries.slice, np.flatnonzero(is_batch_start), run_lengths(is_batch_start)
    )


def get_symbol_positions(fragments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's document ID and position, with a separator entry after each fragment."""
    sizes = fragments["length"].to_numpy() + 1
    offsets = fragments["start"].to_numpy() + sizes - np.cumsum(sizes)
    positions = np.arange(sizes.sum()) + np.repeat(offsets, sizes)
    return np.repeat(fragments["doc_id"].to_numpy(), sizes), positions
