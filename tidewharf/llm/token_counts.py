"""Exact token counts without a shuffle and without re-encoding repeated words.

A pre-token's length in tokens is looked up in two tiers. The first is a compact broadcast hash
table of the corpus's frequent pre-tokens. Misses are encoded on demand, through a per-worker cache
that is reused across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from tidewharf.llm.arrays import is_run_start, run_lengths
from tidewharf.llm.frames import batch_udf_columns, text_bytes
from tidewharf.llm.pre_tokens import PreTokenizer, PreTokens, require_byte_level

CACHE_ENTRIES = 1 << 17
SUMMARIES_PER_MERGE = 8
SUMMARY_DTYPE = np.dtype([("hash", "u8"), ("count", "i8"), ("length", "u1")])


class LengthTable(NamedTuple):
    """Open-addressing hash table from pre-token hash to token count. Empty slots have length 0.

    A hash's upper ``bits`` give its initial slot. Collisions use linear probing without wraparound.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    bits: int

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the length for each hash, or 0 if it is not in the table."""
        slots = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
        probing = np.flatnonzero(self.hashes[slots] != hashes)
        while len(probing := probing[self.lengths[slots[probing]] > 0]):
            slots[probing] += 1
            probing = probing[self.hashes[slots[probing]] != hashes[probing]]
        return self.lengths[slots].astype(np.int64)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table: LengthTable | None = None
) -> DataFrame:
    """Add ``n_tokens``, counted with the byte-level BPE tokenizer in a ``tokenizers`` file.

    No special tokens are added, and each one that appears in the text counts as one token. The file
    only needs to exist on the driver. ``table`` only affects performance. It is built from ``docs``
    by default; a prebuilt table must come from the same tokenizer.

    Null or empty text has 0 tokens, and long text is never truncated. Rows are counted
    independently, regardless of ids or duplicates. An existing ``n_tokens`` column is replaced and
    all other columns pass through. Empty input returns an empty DataFrame.
    """
    if table is None:
        table = build_length_table(docs, tokenizer_path)
    table_bc = docs.sparkSession.sparkContext.broadcast(tuple(table))
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)

    def count_batch(contents: list[bytes]) -> Iterable[tuple[int]]:
        tokenizer = _get_worker_tokenizer(tokenizer_bc)
        length_table = LengthTable(*table_bc.value)
        texts = [content.decode(errors="replace") for content in contents]
        counts = np.array([tokenizer.special_tokens(text) for text in texts])
        for pre_tokens in tokenizer.split(texts):
            lengths = length_table.look_up(pre_tokens.hashes)
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = tokenizer.lengths(pre_tokens, misses)
            np.add.at(counts, pre_tokens.rows, lengths)
        return zip(counts.tolist())

    return docs.withColumns(
        batch_udf_columns(count_batch, "n_tokens long", text_bytes())
    )


def build_length_table(
    docs: DataFrame, tokenizer_path: str, entries: int = 1 << 18
) -> LengthTable:
    """Build a table of up to ``entries`` of the most frequent pre-tokens, at 18 to 36 bytes each.

    Each partition is reduced to one summary of that size, and the summaries are merged by tree
    aggregation. Their counts are lower bounds, which is enough to identify frequent pre-tokens.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)
    merge = partial(_merge_summaries, entries)

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = _get_worker_tokenizer(tokenizer_bc)
        partials = []
        texts = (
            text.as_py().decode(errors="replace")
            for batch in batches
            for text in batch[0]
        )
        for pre_tokens in tokenizer.split(texts):
            partials.append(_summarise_repeated_pre_tokens(tokenizer, pre_tokens))
            if sum(map(len, partials)) > 2 * entries * SUMMARY_DTYPE.itemsize:
                partials = [merge(*partials)]
        yield from merge_to_row(TaskContext.get().partitionId(), partials).to_batches()

    def merge_branch(group: pa.Table) -> pa.Table:
        return merge_to_row(group["branch"][0].as_py(), group["summary"].to_pylist())

    def merge_to_row(node_id: int, partials: list[bytes]) -> pa.Table:
        return pa.table(
            {"branch": [node_id // SUMMARIES_PER_MERGE], "summary": [merge(*partials)]}
        )

    texts = docs.select(text_bytes().alias("text"))
    schema = "branch long, summary binary"
    summaries, remaining = (
        texts.mapInArrow(summarise_partition, schema),
        texts.rdd.getNumPartitions(),
    )
    while remaining > 1:
        summaries = summaries.groupBy("branch").applyInArrow(merge_branch, schema)
        remaining = math.ceil(remaining / SUMMARIES_PER_MERGE)
    return _build_hash_table(
        np.frombuffer(
            merge(*(row.summary for row in summaries.collect())), SUMMARY_DTYPE
        )
    )


def _broadcast_tokenizer(docs: DataFrame, path: str) -> Broadcast:
    definition = Path(path).read_text(encoding="utf-8")
    require_byte_level(definition)
    return docs.sparkSession.sparkContext.broadcast({"definition": definition})


def _get_worker_tokenizer(tokenizer_bc: Broadcast) -> PreTokenizer:
    """Lazily load the tokenizer. It and its cache live as long as the worker's broadcast copy."""
    if "loaded" not in tokenizer_bc.value:
        tokenizer_bc.value["loaded"] = PreTokenizer(
            tokenizer_bc.value["definition"], CACHE_ENTRIES
        )
    return tokenizer_bc.value["loaded"]


def _summarise_repeated_pre_tokens(
    tokenizer: PreTokenizer, pre_tokens: PreTokens
) -> bytes:
    """Serialise the hash, count and length of each pre-token that occurs more than once."""
    order = np.argsort(pre_tokens.hashes)
    run_starts = is_run_start(pre_tokens.hashes[order])
    indices = order[run_starts]
    counts = run_lengths(run_starts)
    mask = (counts > 1) & (pre_tokens.hashes[indices] > 0)
    indices = indices[mask]
    columns = (
        pre_tokens.hashes[indices],
        counts[mask],
        tokenizer.lengths(pre_tokens, indices),
    )
    return np.rec.fromarrays(columns, SUMMARY_DTYPE).tobytes()


def _merge_summaries(entries: int, *summaries: bytes) -> bytes:
    """Merge summaries and keep the ``entries`` most frequent pre-tokens, sorted by hash."""
    rows = np.frombuffer(b"".join(summaries), SUMMARY_DTYPE)
    rows = rows.take(np.argsort(rows["hash"]))
    starts = np.flatnonzero(is_run_start(rows["hash"]))
    merged = rows.take(starts)
    merged["count"] = np.add.reduceat(rows["count"], starts)
    return merged.take(np.sort(np.argsort(-merged["count"])[:entries])).tobytes()


def _build_hash_table(summary: np.ndarray) -> LengthTable:
    """Build a table from a summary sorted by hash, resolving collisions by linear probing."""
    bits = max(2 * len(summary) - 1, 1).bit_length()
    initial_slots = (summary["hash"] >> np.uint64(64 - bits)).view(np.int64)
    rank = np.arange(len(summary))
    slots = np.maximum.accumulate(initial_slots - rank) + rank
    size = max(1 << bits, slots.max(initial=0) + 2)
    table = LengthTable(np.zeros(size, np.uint64), np.zeros(size, np.uint8), bits)
    table.hashes[slots], table.lengths[slots] = summary["hash"], summary["length"]
    return table
