"""Tests for table round trips and recovery from interrupted merges."""

from __future__ import annotations

import random
import re
import shutil
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, raise_error

from tests.awkward import EDGE_CASE_STRINGS
from tests.support import list_data_files, get_physical_plan, rows
from tidewharf import cli
from tidewharf.plans.warehouse import Warehouse
from tidewharf.session import default_settings, get_shared_folder
from tidewharf.sources import files, merge, partitions, revisions, tables
from tidewharf.sources.compaction import CompactionFailed, compact_table
from tidewharf.sources.merge import MergeTable

SCHEMA = "id STRING, part INT, version INT"


class SimulatedJobFailure(RuntimeError):
    """Raised to simulate a job crash."""


@pytest.fixture
def table(spark, tmp_path) -> MergeTable:
    merge_table = MergeTable(spark, str(tmp_path), ("id",), ("part",))
    upsert(merge_table, ("a", 1, 1), ("b", 1, 1), ("c", 2, 1), ("d", None, 1))
    return merge_table


def upsert(table: MergeTable, *batch: tuple) -> None:
    table.upsert(table.spark.createDataFrame(list(batch), SCHEMA), "version")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_string_partition_values_round_trip(spark, tmp_path, file_format):
    values = [*EDGE_CASE_STRINGS, None, "North", "north", "North ", "1e3", "2024-01-01"]
    df = spark.createDataFrame(
        [(value, n) for n, value in enumerate(values)], ["region", "n"]
    )
    tables.write_table(df, str(tmp_path), ["region"], file_format=file_format)
    stored_df = tables.read_table(spark, str(tmp_path))
    assert stored_df.dtypes == df.dtypes
    assert rows(stored_df) == rows(df)
    assert (tmp_path / "region=North").is_dir()


def test_plain_parquet_reader_sees_path_safe_partition_values(spark, tmp_path):
    path_safe = [
        " North ",
        "x\t",
        "a/b=c%20+d",
        'say "hi", \\ ok',
        "Ünï cödé",
        "é" * 124,
        "/" * 82,
    ]
    path_unsafe = ["", "é" * 125, "/" * 83, "a\0", "__HIVE_DEFAULT_PARTITION__"]
    df = spark.createDataFrame(
        [(value, 1) for value in path_safe + path_unsafe], ["region", "n"]
    )
    tables.write_table(df, str(tmp_path), ["region"])
    assert set(rows(spark.read.parquet(str(tmp_path)), "region", "_exact_region")) == {
        *((value, None) for value in path_safe),
        *((None, value) for value in path_unsafe),
    }


@pytest.mark.parametrize("status", ["Solved", " ", "", None])
def test_filter_prunes_string_partitions(spark, tmp_path, status):
    warehouse = Warehouse(spark, str(tmp_path))
    data = [(value, 1) for value in ("Solved", "Logged", "", " ", None)]
    warehouse.write("silver.cases", spark.createDataFrame(data, ["status", "n"]))
    for file in (tmp_path / "silver/cases/status=Logged").glob("*.parquet"):
        file.write_text("Made up for the test: reading this would fail.")
    filtered_df = warehouse.read("silver.cases").filter(
        col("status").eqNullSafe(status)
    )
    assert rows(filtered_df) == [(status, 1)]
    assert "PartitionFilters: []" not in get_physical_plan(filtered_df)


def test_external_table_requires_read_external_and_is_not_modified(spark, tmp_path):
    path = str(tmp_path / "theirs")
    spark.createDataFrame([("a", 1, 2)], SCHEMA).write.partitionBy("part").parquet(path)
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, path)
    assert rows(tables.read_external(spark, path), "id", "part", "version") == [
        ("a", 1, 2)
    ]
    assert set(tmp_path.rglob("*")) == paths_before


def test_overwrite_with_empty_dataframe_replaces_rows_and_schema(spark, tmp_path):
    tables.write_table(
        spark.range(5).withColumn("part", col("id") % 2), str(tmp_path), ["part"]
    )
    tables.write_table(spark.createDataFrame([], SCHEMA), str(tmp_path), ["part"])
    stored_df = tables.read_table(spark, str(tmp_path))
    assert (stored_df.columns, rows(stored_df)) == (["id", "part", "version"], [])


def test_identity_column_is_unique_for_duplicate_rows(spark, tmp_path):
    duplicates_df = spark.range(1000, numPartitions=5).select(
        lit("x").alias("a"), lit(1).alias("b")
    )
    tables.write_table(duplicates_df, str(tmp_path), ["b"], identity="sk")
    assert len(set(rows(tables.read_table(spark, str(tmp_path)), "sk"))) == 1000


def test_read_rejects_partially_written_table(spark, tmp_path):
    tables.write_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="broken"):
        tables.write_table(
            spark.range(3).filter(raise_error("broken").isNull()), str(tmp_path)
        )
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, str(tmp_path))


def test_write_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.write_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_partition_overwrite_rejects_different_partition_columns(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 1)], SCHEMA)
    tables.write_table(df, str(tmp_path), ["part"])
    with pytest.raises(ValueError, match="partitioned by"):
        tables.overwrite_partitions(df, str(tmp_path), ["version"])


def test_append_log_evolves_schema_without_rewriting_files(spark, tmp_path):
    tables.append_log(spark.range(1), str(tmp_path))
    files_before = list_data_files(tmp_path)
    tables.append_log(spark.range(1, 2).withColumn("by", lit("hand")), str(tmp_path))
    assert files_before < list_data_files(tmp_path)
    assert rows(tables.read_log(spark, str(tmp_path)), "id", "by") == [
        (0, None),
        (1, "hand"),
    ]


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.OwnedFolder(spark, str(tmp_path))


def test_upsert_inserts_updates_and_ignores_older_rows(table):
    upsert(table, ("a", 1, 3), ("a", 7, 2), ("b", 9, 0), ("e", 3, 1), ("e", 3, 1))
    unchanged = [("b", 1, 1), ("c", 2, 1), ("d", None, 1)]
    assert rows(table.read()) == [("a", 1, 3), *unchanged, ("e", 3, 1)]


def test_null_key_fails_batch_and_leaves_table_unchanged(spark, table):
    rows_before = rows(table.read())
    batch_df = spark.createDataFrame([("e", 1, 9), (None, 1, 9)], SCHEMA)
    for write_batch in (
        lambda: table.upsert(batch_df, "version"),
        lambda: table.merge(batch_df, lambda combined_df: combined_df),
        lambda: table.insert_missing(batch_df),
    ):
        with pytest.raises(Exception, match="cannot merge a row without id"):
            write_batch()
        assert rows(table.read()) == rows_before
    table.upsert(batch_df.dropna(), "version")
    assert rows(table.read()) == [*rows_before, ("e", 1, 9)]


def test_upsert_can_empty_and_repopulate_partition(table):
    upsert(table, ("c", None, 2), ("d", 1, 2))
    assert rows(table.read()) == [("a", 1, 1), ("b", 1, 1), ("c", None, 2), ("d", 1, 2)]
    upsert(table, ("c", 2, 3))
    assert rows(table.read()) == [("a", 1, 1), ("b", 1, 1), ("c", 2, 3), ("d", 1, 2)]


def test_unchanged_partitions_are_not_rewritten(table, tmp_path):
    files_before = list_data_files(tmp_path)
    upsert(table, ("a", 1, 2), ("c", 2, 1), ("d", 5, 0))
    files_after = list_data_files(tmp_path)
    assert {name.split("/")[0] for name in files_before ^ files_after} == {"part=1"}
    upsert(table, ("a", 1, 2))
    assert list_data_files(tmp_path) == files_after


def test_new_keys_are_appended_without_rewriting_files(table, tmp_path):
    files_before = list_data_files(tmp_path)
    upsert(table, ("e", 1, 1), ("f", 7, 1))
    assert files_before < (files_after := list_data_files(tmp_path))
    upsert(table, ("g", 1, 1), ("c", 2, 2), ("h", 2, 1))
    assert {name.split("/")[0] for name in files_after - list_data_files(tmp_path)} == {
        "part=2"
    }
    assert [row[0] for row in rows(table.read())] == list("abcdefgh")


def test_plain_parquet_reader_sees_no_rows_in_emptied_partitions(spark, table):
    upsert(table, ("c", 1, 2), ("d", 1, 2))
    assert rows(spark.read.parquet(table.path), "id", "part") == [
        (key, 1) for key in "abcd"
    ]


def test_publishing_does_not_shuffle(table, monkeypatch):
    plans, original_save = [], tables._save

    def capture_plan_and_save(df, path, *args, **kwargs):
        plans.extend([get_physical_plan(df)] if path == table.path else [])
        original_save(df, path, *args, **kwargs)

    monkeypatch.setattr(tables, "_save", capture_plan_and_save)
    upsert(table, ("a", 2, 2))
    (plan,) = plans
    assert "Exchange" not in plan


def test_failure_between_rewrite_and_append_creates_no_duplicates(table, monkeypatch):
    def simulate_failure(*_):
        raise SimulatedJobFailure

    batch = [("c", 5, 2), ("e", 1, 1)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(merge, "append_rows", simulate_failure)
        upsert(table, *batch)
    assert [row[0] for row in rows(table.read())] == list("abcd")
    upsert(table, *batch)
    assert rows(table.read()) == [
        ("a", 1, 1),
        ("b", 1, 1),
        batch[0],
        ("d", None, 1),
        batch[1],
    ]


def test_successful_merge_cleans_up_temporary_files(spark, table, tmp_path):
    scratch_before = files.list_children(spark, get_shared_folder(spark))
    upsert(table, ("a", 1, 2))
    assert files.list_children(spark, get_shared_folder(spark)) == scratch_before
    assert not list((tmp_path / partitions.STAGING_FOLDER).iterdir())


def test_upsert_result_is_independent_of_batching_and_order(spark, tmp_path):
    rng = random.Random(1)
    records = [
        (f"id{rng.randrange(25)}", rng.choice([None, *range(9)]), n) for n in range(90)
    ]
    table = MergeTable(spark, str(tmp_path), ("id",), ("part",))
    shuffled = rng.sample(records, len(records))
    for batch in ([], shuffled[:40], shuffled[40:45], shuffled[45:], shuffled[:40]):
        upsert(table, *batch)
    assert rows(table.read()) == sorted(
        {record[0]: record for record in records}.values()
    )


def test_failure_during_staging_leaves_table_unchanged(table, monkeypatch):
    rows_before = rows(table.read())

    def stage_and_fail(*args):
        tables.write_table(*args)
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(partitions, "write_table", stage_and_fail)
        upsert(table, ("a", 2, 2))
    assert rows(table.read()) == rows_before
    upsert(table, ("a", 2, 2))
    assert rows(table.read()) == [("a", 2, 2), *rows_before[1:]]


@pytest.mark.parametrize(
    "next_row", [("a", 2, 2), ("z", 8, 1)], ids=["rerun", "other batch"]
)
def test_failure_during_publishing_loses_no_rows(
    table, tmp_path, monkeypatch, next_row
):
    expected = [("a", 2, 2), ("b", 1, 1), ("c", 2, 1), ("d", None, 1)]

    def drop_partition_and_fail(*_, **__):
        shutil.rmtree(tmp_path / "part=1")
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(partitions, "overwrite_partitions", drop_partition_and_fail)
        upsert(table, ("a", 2, 2))
    assert rows(table.read()) == expected

    upsert(table, next_row)
    assert set(rows(table.read())) == {*expected, next_row}
    assert (tmp_path / "part=1").is_dir()
    upsert(table, ("b", 1, 5))
    assert ("b", 1, 5) in rows(table.read())


def test_only_committed_revisions_are_visible_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    table = revisions.VersionedTable(spark, str(tmp_path), "id")

    def write_batch(*batch: tuple) -> None:
        table.write(spark.createDataFrame(list(batch), SCHEMA))

    def simulate_failure(*_):
        raise SimulatedJobFailure

    write_batch(("a", 1, 1), ("b", 1, 1))
    for version in (2, 3, 4):
        write_batch(("a", 1, version), ("c", 1, version))
        for operation in (lambda: write_batch(("b", 9, 9)), table.compact):
            with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
                patch.setattr(files, "write_text", simulate_failure)
                operation()
        write_batch(("c", 2, version))
        expected = [("a", 1, version), ("b", 1, 1), ("c", 2, version)]
        assert rows(table.read()) == expected
        table.compact()
        assert rows(table.read()) == expected
        assert "Join" not in get_physical_plan(table.read())


@pytest.fixture
def scattered(spark, tmp_path) -> partitions.PartitionedTable:
    """Build a table with three files each in partitions 1 and null, and one in partition 2."""
    for extra in ([("z", 2, 1)], [], []):
        batch_df = spark.createDataFrame(
            [("a", 1, 1), ("b", 1, 1), ("c", None, 1), *extra], SCHEMA
        )
        tables.append_rows(batch_df, str(tmp_path), ["part"])
    return partitions.PartitionedTable(spark, str(tmp_path), ("part",))


def test_compaction_merges_only_small_files(spark, scattered, tmp_path):
    rows_before = rows(scattered.read())
    part_2_files = list_data_files(tmp_path / "part=2")
    all_files = list_data_files(tmp_path)
    assert cli.main(["compact", scattered.path, "--target-bytes", "100"]) == 0
    assert list_data_files(tmp_path) == all_files

    report_df = compact_table(spark, scattered.path)
    counts = rows(report_df, "part", "row_count", "files_before", "files_after")
    assert counts == [(None, 3, 3, 1), (1, 6, 3, 1), (2, 1, 1, 1)]
    assert (rows(scattered.read()), len(list_data_files(tmp_path))) == (rows_before, 3)
    assert list_data_files(tmp_path / "part=2") == part_2_files


def test_interrupted_compaction_preserves_rows(spark, scattered, tmp_path, monkeypatch):
    def drop_partition_and_fail(*_, **__):
        shutil.rmtree(tmp_path / "part=1")
        raise SimulatedJobFailure

    rows_before = rows(scattered.read())
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(partitions, "overwrite_partitions", drop_partition_and_fail)
        compact_table(spark, scattered.path)
    assert rows(scattered.read()) == rows_before
    assert set(rows(compact_table(spark, scattered.path), "files_after")) == {(1,)}
    assert rows(tables.read_table(spark, scattered.path)) == rows_before


def test_compaction_aborts_on_row_count_mismatch(spark, scattered, monkeypatch):
    def write_with_missing_rows(df, path):
        tables.write_table(df.filter("id != 'b'"), path)

    rows_before = rows(scattered.read())
    monkeypatch.setattr(partitions, "write_table", write_with_missing_rows)
    with pytest.raises(CompactionFailed, match=re.escape("[Row(part=1)]")):
        compact_table(spark, scattered.path)
    assert rows(scattered.read()) == rows_before


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, chosen, codec
):
    with default_settings(spark, chosen):
        tables.write_table(spark.range(3, numPartitions=1), str(tmp_path))
    (name,) = list_data_files(tmp_path)
    assert pq.read_metadata(tmp_path / name).row_group(0).column(0).compression == codec
    assert rows(tables.read_table(spark, str(tmp_path))) == [(0,), (1,), (2,)]


def test_timestamps_round_trip_with_min_max_statistics(spark, tmp_path):
    bounds = [
        datetime(1, 1, 2, tzinfo=UTC),
        datetime(9999, 12, 30, 1, 2, 3, 456789, tzinfo=UTC),
    ]
    iso_strings = lit([timestamp.isoformat() for timestamp in bounds])
    df = spark.range(1, numPartitions=1).select(
        explode(iso_strings.cast("array<timestamp>"))
    )
    tables.write_table(df, str(tmp_path))
    (name,) = list_data_files(tmp_path)
    column = pq.read_metadata(tmp_path / name).row_group(0).column(0)
    assert column.physical_type == "INT64"
    assert [column.statistics.min, column.statistics.max] == bounds
    assert rows(tables.read_table(spark, str(tmp_path))) == rows(df)
