"""Test shared scratch storage, temporary Spark config defaults and concurrent jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import rows
from tidewharf.session import (
    cut_lineage,
    default_settings,
    get_shared_folder,
    run_concurrently,
)

SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def mock_cluster_session(**settings: str) -> SimpleNamespace:
    """Return a mock SparkSession on a YARN cluster. Its addresses are placeholders."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_checkpoint_dir_without_local_fallback():
    assert (
        get_shared_folder(
            mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///x/"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session())


def test_cut_lineage_materializes_to_shared_folder(spark):
    materialized = cut_lineage(spark.range(3))
    assert rows(materialized) == [(0,), (1,), (2,)]
    assert get_shared_folder(spark) in materialized.inputFiles()[0]


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    first, second = (default_settings(spark, {SETTING: "1k"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SETTING, None) == "1k"
    assert spark.conf.get(SETTING, None) is None


def test_default_settings_do_not_override_caller_config(spark):
    with default_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_job_error_is_raised_after_other_jobs_finish(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: row_counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(row_counts) == [3, 6]
