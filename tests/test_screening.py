"""Test low-shuffle deduplication of cleaned rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, format_string, spark_partition_id

from tests.support import rows
from tidewharf.model.screening import deduplicate_valid_rows
from tidewharf.operators import latest
from tidewharf.plans.run import Settings


def test_rows_with_unique_ids_are_not_shuffled(spark):
    df = spark.range(402, numPartitions=4).select(
        (col("id") % 400).cast("string").alias("event_id"),
        format_string("%03d", "id").alias("_extracted_at"),
    )
    deduplicated = deduplicate_valid_rows("cargo_events", df, Settings().calendar)
    assert rows(deduplicated) == rows(df.filter("_extracted_at >= '002'"))

    before, after = (
        rows(frame.withColumn("task", spark_partition_id()))
        for frame in (df, deduplicated)
    )
    assert {event_id for event_id, *_ in set(after) - set(before)} == {"0", "1"}


@pytest.mark.parametrize("words", [1, 4, 1024])
def test_latest_rows_are_independent_of_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(latest, "BITMAP_WORDS", words)
    keys = [(str(i), i % 3 or None) for i in range(300)] + [(None, 1), (None, None)]
    records = [(*key, "1") for key in keys] + [(*key, "2") for key in keys[200:]] * 2
    records += [(*key, None) for key in keys[:20]]
    df = spark.createDataFrame(records, "id STRING, day INT, _extracted_at STRING")

    actual = rows(latest.get_latest_rows_low_shuffle(df, "id", "day"))
    assert actual == rows(latest.get_latest_rows(df, "id", "day"))
    assert len(actual) == len(keys)
