"""Deduplicate repeated word sequences across a corpus using suffix automata."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from tidewharf.llm.frames import (
    broadcast_if_small,
    choose_num_groups,
    deduplicate_by_id,
    row_udf_columns,
    total,
    working_tables,
)
from tidewharf.llm.ranges import QUERY, REFERENCE
from tidewharf.llm.routing import (
    RepeatConfig,
    iter_query_batches,
    get_symbol_positions,
    route_fragments,
    filter_by_role,
)
from tidewharf.llm.spans import (
    SPAN_SCHEMA,
    find_covered_spans,
    merge_spans,
    with_removed_spans,
)
from tidewharf.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    matching_statistics,
)
from tidewharf.session import cut_lineage

MAX_BROADCAST_SHARDS = 1000
WORD_PATTERN = re.compile(rb"[^\x20\x09-\x0D]+")

# Arrays in a reference shard: the automaton fields, plus each word's document ID and position.
SHARD_ARRAYS = (*SuffixAutomaton._fields, "doc_ids", "positions")
Shard = dict[str, np.ndarray]


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    shard_words: int = 60_000,
    broadcast_words: int = 300_000,
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller ID, or at a smaller offset in
    the same document. The result is exact. All matches are evaluated against the original input,
    so one removal never affects another.

    Candidate source fragments are grouped into reference shards of about ``shard_words`` words,
    and candidate duplicates are streamed through each shard's suffix automaton. The most heavily
    queried automata are broadcast, up to ``broadcast_words`` words in total, at under 100 bytes per
    word. The others stay in the task that builds them, and their queries are shuffled to that task.

    Adds ``n_words`` (input word count), ``removed_spans`` (maximal word ranges, end-exclusive) and
    ``n_removed``. The spans are removed from ``text``, whose formatting is otherwise preserved.
    Existing columns with these names are replaced and all others pass through.

    Null, empty and short texts are unchanged, and long texts are never truncated. Rows are
    deduplicated by ID, keeping the maximum text. Rows with a null ID cannot be ordered, so they are
    excluded from matching. Empty input returns an empty DataFrame.
    """
    repeats = RepeatConfig(
        min_words, (min_words + 1) // 2, of_words=True, within_document=True
    )
    docs = deduplicate_by_id(docs)

    def search_shard(fragments: pa.Table) -> pa.Table:
        return _find_repeated_spans(
            _build_reference_shard(fragments),
            filter_by_role(fragments, QUERY),
            min_words,
        )

    with working_tables() as store:
        fragments = route_fragments(docs, repeats, store)
        num_reference_words = total(
            fragments.filter(col("role") == REFERENCE), "length"
        )
        num_shards = choose_num_groups(docs, num_reference_words, shard_words)
        fragments = fragments.withColumn(
            "shard", pmod(xxhash64("home"), lit(num_shards))
        )

        is_broadcast = col("shard").isin(
            _select_broadcast_shards(fragments, broadcast_words)
        )
        broadcast_spans = _search_by_broadcast(
            fragments.filter(is_broadcast), min_words
        )
        shuffle_spans = (
            fragments.filter(~is_broadcast)
            .groupBy("shard")
            .applyInArrow(search_shard, SPAN_SCHEMA)
        )
        spans = cut_lineage(merge_spans(broadcast_spans.union(shuffle_spans)))

    content = col("text").cast("binary")
    udf_columns = row_udf_columns(
        _remove_spans, "rewritten string, n_words long", content, "removed_spans"
    )
    return with_removed_spans(
        docs, broadcast_if_small(spans, "removed_spans")
    ).withColumns(
        {
            "text": coalesce(udf_columns["rewritten"], "text"),
            "n_words": udf_columns["n_words"],
        }
    )


def _select_broadcast_shards(fragments: DataFrame, word_budget: int) -> list[int]:
    """Select the shards with the highest query-to-reference word ratio, within ``word_budget``."""
    shard_sizes = fragments.groupBy("shard").agg(
        F.sum(when(col("role") == REFERENCE, col("length"))).alias("reference_words"),
        F.sum("length").alias("all_words"),
    )
    ranked_shards = shard_sizes.orderBy(
        col("reference_words") / col("all_words"), "shard"
    )
    selected_ids = []
    for shard_id, num_words, _ in ranked_shards.take(MAX_BROADCAST_SHARDS):
        if num_words <= word_budget:
            selected_ids.append(shard_id)
            word_budget -= num_words
    return selected_ids


def _search_by_broadcast(fragments: DataFrame, min_words: int) -> DataFrame:
    """Build automata on the executors and broadcast them to avoid shuffling the queries."""

    def build_serialized_shard(references: pa.Table) -> pa.Table:
        shard = _build_reference_shard(references)
        return pa.table(
            {
                "shard": pa.repeat(references["shard"][0], len(shard)),
                "name": list(shard),
                "dtype": [array.dtype.str for array in shard.values()],
                "data": [array.tobytes() for array in shard.values()],
            }
        )

    references = fragments.filter(col("role") == REFERENCE).groupBy("shard")
    arrays = references.applyInArrow(
        build_serialized_shard, "shard long, name string, dtype string, data binary"
    )
    shards: dict[int, Shard] = {}
    for shard_id, name, dtype, data in arrays.collect():
        shards.setdefault(shard_id, {})[name] = np.frombuffer(data, dtype)
    broadcast_shards = fragments.sparkSession.sparkContext.broadcast(shards)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for shard_id in np.unique(shard_ids):
                queries = pa.table(batch.filter(shard_ids == shard_id))
                yield from _find_repeated_spans(
                    broadcast_shards.value[shard_id], queries, min_words
                ).to_batches()

    return fragments.filter(col("role") == QUERY).mapInArrow(
        search_partition, SPAN_SCHEMA
    )


def _build_reference_shard(fragments: pa.Table) -> Shard:
    references = filter_by_role(fragments, REFERENCE)
    automaton = build_automaton(references["content"].to_pylist())
    return dict(zip(SHARD_ARRAYS, (*automaton, *get_symbol_positions(references))))


def _find_repeated_spans(shard: Shard, queries: pa.Table, min_words: int) -> pa.Table:
    """Return the query spans whose first reference match ends earlier in the corpus."""
    automaton = SuffixAutomaton(*(shard[name] for name in SuffixAutomaton._fields))

    def search_batch(batch: pa.Table) -> pa.Table:
        lengths, first_ends = matching_statistics(
            automaton, batch["content"].to_pylist(), min_words
        )
        doc_ids, positions = get_symbol_positions(batch)
        first_doc = shard["doc_ids"][first_ends]
        first_position = shard["positions"][first_ends]
        is_later = (first_doc < doc_ids) | (first_doc == doc_ids) & (
            first_position < positions
        )
        is_repeat_end = is_later & (lengths >= min_words)
        return find_covered_spans(
            doc_ids, positions - min_words + 1, is_repeat_end, min_words
        )

    return pa.concat_tables(map(search_batch, iter_query_batches(queries)))


def _remove_spans(
    text: bytes | None, spans: list[dict[str, int]]
) -> tuple[str | None, int]:
    """Remove the spans and their trailing whitespace; return the text and original word count.

    The returned text is ``None`` if unchanged, to avoid sending it back to the JVM.
    """
    if not spans:
        return None, len((text or b"").split())
    offsets = [*(word.start() for word in WORD_PATTERN.finditer(text)), len(text)]
    bounds = [
        0,
        *(offsets[span[field]] for span in spans for field in ("start", "end")),
        len(text),
    ]
    rewritten = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    if bounds[-2] == len(text):
        rewritten = rewritten.rstrip()
    return rewritten.decode(errors="replace"), len(offsets) - 1
