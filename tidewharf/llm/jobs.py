"""Jobs that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``n_chars``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``conversations`` (``conv_id``, ``turn``,
``role``, ``text``). Jobs return results for every document. For operators that rewrite text, they
return a digest of the rewritten text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tidewharf.llm.chat import rotate_perspectives
from tidewharf.llm.decontamination import flag_contamination
from tidewharf.llm.frames import text_bytes
from tidewharf.llm.near_duplicates import find_near_duplicates
from tidewharf.llm.packing import pack_sequences, compute_sequence_costs
from tidewharf.llm.quality_classifier import fit_quality_model, score_quality
from tidewharf.llm.quality_rules import (
    apply_quality_rules,
    fit_line_model,
    build_line_examples,
)
from tidewharf.llm.repeated_bytes import remove_repeated_bytes
from tidewharf.llm.repeated_words import remove_repeated_words
from tidewharf.llm.sharding import assign_shards
from tidewharf.llm.token_counts import count_tokens

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def default_tokenizer_path() -> str:
    """Return the production tokenizer path under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents excluded from training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def get_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``doc_id`` and the quality ``label`` for labelled documents outside the holdout set."""
    labels = read_table(spark, source_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col("quality").cast("double").alias("label"))


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the quality classifier and score the documents.

    ``n_chars`` is the only metadata feature, so scores do not depend directly on language or source.
    """
    metadata_cols = [name for name in docs.columns if name == "n_chars"]
    return score_quality(docs, fit_quality_model(docs, labels, metadata_cols))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack documents into sequences of the production lengths, reserving one EOS token per document."""
    token_counts = count_tokens(docs, tokenizer_path or default_tokenizer_path())
    counts_with_eos = token_counts.withColumn("n_tokens", col("n_tokens") + 1)
    return pack_sequences(counts_with_eos, compute_sequence_costs(SEQUENCE_LENGTHS))


def line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's text statistics and content share, and flag whether it is kept."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_line_model(
        build_line_examples(docs, get_training_labels(spark, source_dir))
    )
    return apply_quality_rules(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
        size("boilerplate_lines").alias("n_boilerplate_lines"),
    )


def compute_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return per-document statistics."""
    return remove_repeated_bytes(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        (length("kept_bytes") + col("n_removed")).alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def compute_token_counts(
    spark: SparkSession,
    source_dir: str,
    tokenizer_path: str | None = None,
    max_tokens: int = 512,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``max_tokens``."""
    docs = read_table(spark, source_dir, "documents")
    return count_tokens(docs, tokenizer_path or default_tokenizer_path()).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )


def assign_balanced_shards(
    spark: SparkSession, source_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, with a checksum for verifying the written data.

    Shards are balanced by bytes, so assignments for a larger shard count are not predicted and
    ``grown_shard`` is null.
    """
    docs = read_table(spark, source_dir, "documents")
    return assign_shards(
        docs.withColumn("text_crc32", crc32(text_bytes())), num_shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def detect_benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and the best match."""
    docs, items = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    best_match = get("matches", 0)
    return flag_contamination(docs, items).select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "similarity", "first_word")
        ),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    docs = read_table(spark, source_dir, "documents")
    return with_quality_scores(docs, get_training_labels(spark, source_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def build_packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the position of each document, or chunk of a long one, in the training sequences."""
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_path)


def build_chat_examples(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Build one loss-masked chat example per conversation and participant."""
    turns = read_table(spark, source_dir, "conversations")
    return rotate_perspectives(turns, tokenizer_path or default_tokenizer_path())


def repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and return per-document statistics."""
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(single_spaced, lit("")), 256).alias("kept_sha256"),
    )
