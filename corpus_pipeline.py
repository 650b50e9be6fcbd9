"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last returns a documents DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, length

from tidewharf.llm import jobs
from tidewharf.llm.decontamination import flag_contamination
from tidewharf.llm.frames import working_tables
from tidewharf.llm.near_duplicates import drop_near_duplicates
from tidewharf.llm.repeated_words import remove_repeated_words
from tidewharf.session import cut_lineage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    As the first stage, this also sets a small Arrow batch size on the session, unless the caller
    already configured one. Executors retain buffers sized to the largest batch across all stages.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    scored_df = jobs.with_quality_scores(docs, jobs.get_training_labels(spark, sf_dir))
    return _as_documents(scored_df.filter("predicted = 1"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each cluster."""
    return _as_documents(drop_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and drop documents left empty as a result."""
    # The single-element explode stops the filter from evaluating the Python step a second time.
    should_keep = explode(array(expr("n_removed = 0 OR n_removed < n_words")))
    deduped_df = (
        remove_repeated_words(docs).withColumn("stays", should_keep).filter("stays")
    )
    return _as_documents(deduped_df.withColumn("n_chars", length("text").cast("long")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    flagged_df = flag_contamination(docs, jobs.read_table(spark, sf_dir, "benchmark"))
    return _as_documents(flagged_df.filter("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining tokens into training sequences."""
    return jobs.pack_documents(docs)


def _as_documents(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in DOCUMENT_COLUMNS if name in df.columns))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory.

    Nulls, duplicate rows and empty tables are handled as documented by each stage's operator.
    Columns not in ``DOCUMENT_COLUMNS`` are dropped.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    with working_tables() as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return cut_lineage(last_stage(spark, docs, sf_dir))
