"""Helpers for the end-exclusive symbol spans that deduplication removes from documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
)

SPAN_SCHEMA = "doc_id long, start long, end long"


def find_covered_spans(
    doc_ids: np.ndarray, starts: np.ndarray, is_repeat: np.ndarray, window_size: int
) -> pa.Table:
    """Return one ``SPAN_SCHEMA`` row per run of repeated windows, given each window's start."""
    run_bounds = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
    first = run_bounds[::2]
    last = run_bounds[1::2] - 1
    ends = starts[last] + window_size
    return pa.table({"doc_id": doc_ids[first], "start": starts[first], "end": ends})


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``removed_spans`` array per ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("island", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("removed_spans"))
    )


def with_removed_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``removed_spans`` from :func:`merge_spans` and their total length, ``n_removed``.

    Documents without spans get an empty array.
    """
    total_length = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return (
        docs.drop("removed_spans")
        .join(spans, "doc_id", "left")
        .withColumn("removed_spans", coalesce("removed_spans", array()))
        .withColumn("n_removed", total_length)
    )
