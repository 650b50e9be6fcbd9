"""Exact byte-level substring deduplication across documents, using run-length indexes."""

from __future__ import annotations

from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    lit,
    octet_length,
    pmod,
    transform,
    xxhash64,
    zip_with,
)

from tidewharf.llm.frames import (
    choose_num_groups,
    deduplicate_by_id,
    text_bytes,
    total,
    with_row_udf_columns,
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
from tidewharf.llm.run_length_index import RunLengthIndex
from tidewharf.llm.spans import (
    SPAN_SCHEMA,
    find_covered_spans,
    merge_spans,
    with_removed_spans,
)
from tidewharf.session import cut_lineage


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 50, shard_bytes: int = 1_500_000
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that occur in a document with a smaller id.

    Candidate fragments are partitioned into shards of about ``shard_bytes``. Each shard builds a
    run-length index of its reference fragments and streams its query fragments through it. The
    result is exact, and all matches are against the original input, before any removal.

    Adds ``removed_spans`` (maximal byte ranges, end exclusive), ``n_removed`` and ``kept_bytes``.
    ``text`` is replaced by the remaining bytes, dropping any partially removed characters. Existing
    output columns are overwritten and others pass through.

    Null, empty and short texts are unchanged, as are repeats within a single document. Long texts
    are not truncated. Rows are deduplicated by id, keeping the maximum text. Rows with a null id
    cannot be ordered, so they are neither modified nor matched against. Empty input produces
    empty output.
    """
    anchor_length = min_length - min_length * 3 // 8
    config = RepeatConfig(
        min_length, anchor_length, of_words=False, within_document=False
    )
    docs = deduplicate_by_id(docs)

    def search_shard(fragments: pa.Table) -> pa.Table:
        return _find_repeated_spans(fragments, min_length)

    with working_tables() as store:
        fragments = route_fragments(docs, config, store)
        num_shards = choose_num_groups(docs, total(fragments, "length"), shard_bytes)
        sharded = fragments.withColumn("shard", pmod(xxhash64("home"), lit(num_shards)))
        spans = cut_lineage(
            merge_spans(
                sharded.groupBy("shard").applyInArrow(search_shard, SPAN_SCHEMA)
            )
        )

    docs_with_spans = with_removed_spans(docs, spans).withColumn(
        "kept_bytes", _bytes_outside_spans()
    )
    content = col("text").cast("binary")
    return with_row_udf_columns(
        docs_with_spans, _decode_outside_spans, "text string", content, "removed_spans"
    )


def _find_repeated_spans(fragments: pa.Table, min_length: int) -> pa.Table:
    """Return the spans of a shard's queries that match a reference from an earlier document."""
    references = filter_by_role(fragments, REFERENCE)
    queries = filter_by_role(fragments, QUERY)
    unique_references = references.group_by("content", use_threads=False).aggregate(
        [("doc_id", "min")]
    )
    index = RunLengthIndex(
        unique_references["content"].to_pylist(),
        unique_references["doc_id_min"].to_pylist(),
        min_length,
    )

    def search_batch(batch: pa.Table) -> pa.Table:
        match_lengths, match_positions = index.matching_statistics(
            batch["content"].to_pylist()
        )
        doc_ids, positions = get_symbol_positions(batch)
        is_repeat_start = (match_lengths >= min_length) & (
            index.earliest_owners(match_positions) < doc_ids
        )
        return find_covered_spans(doc_ids, positions, is_repeat_start, min_length)

    return pa.concat_tables(map(search_batch, iter_query_batches(queries)))


def _bytes_outside_spans() -> Column:
    """Return a column that concatenates the text's bytes outside ``removed_spans``."""
    starts = array_prepend(col("removed_spans.end"), 0)
    ends = array_append(col("removed_spans.start"), octet_length(text_bytes()))

    def extract_gaps(content: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )

    # Wrap the bytes in an array so they are evaluated once per text instead of once per gap.
    return array_join(transform(array(text_bytes()), extract_gaps)[0], "").cast(
        "binary"
    )


def _decode_outside_spans(
    content: bytes | None, spans: list[dict[str, int]]
) -> tuple[str | None]:
    """Decode the bytes outside the spans, dropping partially removed characters.

    Each gap is decoded separately so that partial UTF-8 sequences cannot form a new character.
    """
    if content is None:
        return (None,)
    offsets = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(content),
    ]
    return (
        "".join(
            content[start:end].decode(errors="ignore")
            for start, end in batched(offsets, 2)
        ),
    )
