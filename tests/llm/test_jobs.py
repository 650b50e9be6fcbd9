"""Tests for the corpus jobs on sample data, checked against SQL, brute force or held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.support import rows
from tidewharf.llm import jobs, jobs_sql


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def corpus(sample_dir) -> dict[int, str]:
    return dict(sorted(column_by_id(sample_dir, "documents", "text").items()))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.line_quality, jobs_sql.BASE_STATISTICS),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.repeated_words, jobs_sql.REPEATED_WORDS),
    ],
    ids=["line_quality", "near_duplicates", "repeated_words"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(sql)).sort_by("doc_id")
    actual = (
        job(spark, sample_dir)
        .toArrow()
        .select(range(expected.num_columns))
        .sort_by("doc_id")
    )
    assert actual.schema.types == expected.schema.types
    assert actual.to_pylist() == expected.to_pylist()


def test_repeated_bytes(spark, sample_dir, corpus):
    expected = []
    for doc_id, mask in brute_force.removed_bytes(corpus).items():
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(corpus[doc_id].encode(), mask)
            if not is_removed
        )
        counts = len(mask), sum(mask), len(brute_force.spans(mask))
        expected.append((doc_id, *counts, sha256(retained_bytes).hexdigest()))
    assert rows(jobs.compute_repeated_bytes(spark, sample_dir)) == expected


def test_token_counts_and_packing(spark, sample_dir, corpus, tokenizer):
    token_counts = {
        doc_id: len(tokenizer.encode(text)) for doc_id, text in corpus.items()
    }
    assert rows(jobs.compute_token_counts(spark, sample_dir)) == [
        (doc_id, len(corpus[doc_id].encode()), n, n > 512)
        for doc_id, n in token_counts.items()
    ]
    packed_counts, capacities = Counter(), {}
    for chunk in jobs.build_packed_sequences(spark, sample_dir).collect():
        packed_counts[chunk.doc_id] += chunk.n_tokens
        capacities[chunk.sequence_id] = chunk.capacity
    assert packed_counts == {
        doc_id: count + 1 for doc_id, count in token_counts.items()
    }
    assert packed_counts.total() / sum(capacities.values()) > 0.98


def test_balanced_shards(spark, sample_dir, corpus):
    shard_sizes = Counter()
    result_rows = jobs.assign_balanced_shards(spark, sample_dir).collect()
    for row in result_rows:
        assert row.text_crc32 == zlib.crc32(corpus[row.doc_id].encode())
        shard_sizes[row.shard] += row.size
    assert (len(result_rows), sorted(shard_sizes)) == (len(corpus), list(range(8)))
    assert max(shard_sizes.values()) < 1.05 * min(shard_sizes.values())


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, corpus
):
    items = column_by_id(sample_dir, "benchmark", "text").values()
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in corpus.items()
    ]
    assert (
        rows(
            jobs.detect_benchmark_contamination(spark, sample_dir),
            "doc_id",
            "contaminated",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "verdict"),
    [(jobs.quality_scores, "predicted"), (jobs.line_quality, "kept")],
)
def test_predictions_agree_with_held_out_labels(spark, large_sample_dir, job, verdict):
    labels = column_by_id(large_sample_dir, "labels", "quality")
    predictions = dict(rows(job(spark, large_sample_dir), "doc_id", verdict))
    for label in (0, 1):
        ids = [
            doc_id for doc_id in filter(is_held_out, labels) if labels[doc_id] == label
        ]
        assert sum(predictions[doc_id] == label for doc_id in ids) >= 0.96 * len(ids)


def test_scores_ignore_held_out_labels_language_and_source(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    pq.write_table(
        docs.drop_columns(["lang", "source"]), tmp_path / "documents.parquet"
    )

    scores = rows(jobs.quality_scores(spark, sample_dir))
    assert rows(jobs.quality_scores(spark, str(tmp_path))) == scores
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in scores)


def test_each_non_system_turn_has_one_loss_span(spark, sample_dir):
    turns = pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    expected = Counter(
        (turn["conv_id"], turn["role"]) for turn in turns if turn["role"] != "system"
    )
    examples = jobs.build_chat_examples(spark, sample_dir).collect()
    assert {
        (row.conv_id, row.perspective): len(row.loss_spans) for row in examples
    } == expected
