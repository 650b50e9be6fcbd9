"""Test the generic operators against plain Python results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, when

from tests.support import rows
from tidewharf.operators import keys, skew
from tidewharf.operators.intervals import build_level_periods, merge_periods
from tidewharf.operators.latest import get_latest_rows
from tidewharf.operators.sketches import find_frequent_values


def test_latest_row_replaces_earlier_ones_entirely(spark):
    records = [
        ("a", "1", "old"),
        ("a", "2", None),
        ("a", "2", None),
        ("b", "1", "only"),
    ]
    df = spark.createDataFrame(records, "id STRING, _extracted_at STRING, note STRING")
    assert rows(get_latest_rows(df, "id")) == [("a", "2", None), ("b", "1", "only")]


def test_null_counts_as_one_key_and_is_always_an_orphan(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1)], ["id", "n"]
    )
    assert rows(keys.find_duplicate_keys(df, "id")) == [(None, 2), ("a", 3)]
    assert rows(keys.compute_key_cardinality(df, "id")) == [(5, 2, 3, 2, 3)]
    assert rows(keys.find_orphan_keys(df.select("id"), df.select("id"))) == [(None, 2)]


def test_group_aggregates_cover_all_rows_in_group(spark):
    df = spark.range(1, 9001).select(least(col("id") % 7, lit(2)).alias("key"), "id")
    result = skew.with_group_aggregates(
        df, "key", "id", low=(F.min, col("id")), n=(F.sum, lit(1))
    )
    assert Counter(rows(result, "key", "low", "n")) == {
        (0, 7, 1285): 1285,
        (1, 1, 1286): 1286,
        (2, 2, 6429): 6429,
    }


def test_running_total_spans_slices_and_keeps_null_keys(spark):
    rng = random.Random(1)
    data = [
        (rng.choice(["a", "a", None]), rng.randrange(60), rng.choice([None, 1, 5]))
        for _ in range(300)
    ]
    result = skew.with_running_total(
        spark.createDataFrame(data, "key STRING, at INT, value INT"),
        "so_far",
        col("value"),
        keys=["key"],
        order="at",
        slice_by=floor(col("at") / 7),
    )
    assert Counter(rows(result)) == Counter(
        (key, at, value, sum(v or 0 for k, a, v in data if k == key and a <= at))
        for key, at, value in data
    )


def test_repeated_rows_are_numbered_consecutively_across_chunks(spark):
    repeat_counts = [1, skew.RUN_LENGTH, 2 * skew.RUN_LENGTH + 1]
    df = spark.createDataFrame([(n,) for n in repeat_counts], "n BIGINT")
    actual = rows(skew.repeat_rows(df, "n", "copy", spread_by=["n"]))
    assert actual == [(n, copy) for n in repeat_counts for copy in range(n)]


def test_level_period_lasts_until_next_change(spark):
    changes = [
        ("v", date(2024, 1, d), n) for d, n in [(1, 5), (1, 2), (4, -5), (9, -2)]
    ]
    df = spark.createDataFrame(changes, "vessel STRING, day DATE, change INT")
    assert rows(build_level_periods(df, "vessel"), "day", "last_day", "level") == [
        (date(2024, 1, 1), date(2024, 1, 3), 7),
        (date(2024, 1, 4), date(2024, 1, 8), 2),
        (date(2024, 1, 9), None, 0),
    ]


def test_merge_periods_measures_gap_from_end_of_enclosing_period(spark):
    base_time = datetime(2024, 1, 1, tzinfo=UTC)
    spans = [(0, 100), (1, 2), (110, 120), (131, 131), (131, 131)]
    df = spark.createDataFrame(
        [("k", *(base_time + timedelta(seconds=s) for s in span)) for span in spans],
        "key STRING, start TIMESTAMP, end TIMESTAMP",
    )
    merged = merge_periods(df, ["key"], "start", "end", 10, count("*").alias("n"))
    assert [((end - start).seconds, n) for _, start, end, n in rows(merged)] == [
        (120, 3),
        (0, 2),
    ]


def test_frequent_values_exclude_rare_values_and_nulls(spark):
    row_id = col("id")
    value = (
        when(row_id % 10 > 0, None)
        .when(row_id % 900 == 0, "scattered")
        .when(row_id >= 197_000, "only at the end")
        .when(row_id % 2030 == 0, "under half the share")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(200_000, numPartitions=7).select(value.alias("value"))
    counts = Counter(value for (value,) in rows(df) if value is not None)
    actual = rows(
        find_frequent_values(df, ["value"], 0.01),
        "key_value",
        "approx_rows",
        "total_rows",
    )
    assert [row[0] for row in actual] == ["only at the end", "scattered"]
    for key_value, estimate, total in actual:
        assert total == 20_000
        assert abs(estimate - counts[key_value]) <= 0.0025 * total
