"""Compare jobs with exact results to their reference SQL on sample, edge-case and empty input."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.support import assert_matches_sql
from tidewharf.cli import get_topic_jobs

TOPICS = ("silver", "history", "gold", "profiling", "quality", "revenue", "operations")
ORDERED_JOBS = {
    "revenue_by_tier_month",
    "revenue_from_star_schema",
    "changed_accounts",
    "first_changed_account_history",
    "account_versions_lookup",
    "quality_trend",
    "quality_failures",
}


@pytest.mark.parametrize(
    ("topic", "name"), [(t, name) for t in TOPICS for name in get_topic_jobs(t)]
)
def test_job_matches_reference_sql(spark, source_dir, topic, name):
    sql = getattr(import_module(f"tidewharf.jobs.{topic}_sql"), name.upper())
    result = get_topic_jobs(topic)[name](spark, source_dir)
    assert_matches_sql(result, sql, source_dir, ordered=name in ORDERED_JOBS)
