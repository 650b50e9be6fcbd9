"""Test the physical plan properties that determine whether a job scales to large inputs."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import get_physical_plan
from tidewharf.cli import get_topic_jobs
from tidewharf.jobs import operations, profiling, quality, revenue
from tidewharf.model.facts import fact_bookings
from tidewharf.plans import catalog
from tidewharf.plans.warehouse import ExtractSource
from tidewharf.reports import revenue as revenue_reports

REPORTS = {
    name: job
    for topic in (
        "history",
        "gold",
        "profiling",
        "quality",
        "revenue",
        "operations",
        "estimates",
    )
    for name, job in get_topic_jobs(topic).items()
    if "warehouse_dir" not in inspect.signature(job).parameters
}
SLOW_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
SINGLE_PARTITION_WINDOW = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"


def skewed_bookings(source: ExtractSource, *id_columns: str):
    """Return the bookings with about a third of the rows sharing a hot key in each given column."""
    is_hot = F.hash("booking_id") % 3 == 0
    skewed_columns = {
        name: when(is_hot, "hot").otherwise(col(name)) for name in id_columns
    }
    return source.read("silver.bookings").withColumns(skewed_columns).repartition(8)


def assert_plan_scalable(plan: str) -> None:
    assert not re.search(SLOW_OPERATORS, plan)
    assert not re.search(SINGLE_PARTITION_WINDOW, plan)
    for broadcast_input in re.findall(r"BroadcastExchange .*\n(.*\n.*\n.*)", plan):
        assert "TakeOrderedAndProject(limit=" in broadcast_input


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_distributed_and_broadcast_only_bounded_data(
    spark, sample_dir, name
):
    assert_plan_scalable(get_physical_plan(REPORTS[name](spark, sample_dir)))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("table", catalog.TABLES)
def test_tables_stay_distributed_and_broadcast_only_bounded_data(
    spark, sample_dir, table
):
    assert_plan_scalable(
        get_physical_plan(ExtractSource(spark, sample_dir).read(table))
    )


@pytest.mark.parametrize("table", catalog.SILVER)
def test_cleaning_needs_no_shuffle(spark, sample_dir, table):
    assert "Exchange" not in get_physical_plan(
        ExtractSource(spark, sample_dir).read(table)
    )


def test_revenue_report_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(revenue.revenue_by_tier_month(spark, sample_dir))
    scanned = set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)))
    )
    assert scanned == {
        *("booking_id", "account_id", "booking_status", "booking_date", "teu_count"),
        *("total_revenue_usd", "eta", "actual_arrival"),
        *("account_tier", "last_modified_date", "_extracted_at"),
    }


def test_gold_checks_scan_bookings_once(spark, sample_dir):
    plan = get_physical_plan(quality.quality_checks_gold(spark, sample_dir))
    assert len(re.findall(r"FileScan parquet \[[^]]*booking_date#", plan)) == 1


def test_orphan_keys_scans_each_child_and_parent_once(spark, sample_dir):
    assert (
        get_physical_plan(profiling.orphan_keys(spark, sample_dir)).count("FileScan")
        == 3 + 7
    )


def test_superseded_rows_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(operations.port_delay_rolling(spark, sample_dir))
    assert re.search(
        r"Exchange hashpartitioning\(event_id.*\n.*WindowGroupLimit .*Partial", plan
    )


@pytest.mark.usefixtures("nothing_is_small", "small_partitions_count_as_skewed")
@pytest.mark.parametrize(
    "report",
    [
        revenue_reports.revenue_by_tier_month,
        revenue_reports.revenue_backdated_history,
        revenue_reports.revenue_then_and_now_tier,
        revenue_reports.revenue_rollup,
        revenue_reports.top_accounts_by_region,
    ],
)
def test_revenue_reports_use_skew_join_for_hot_account(spark, sample_dir, report):
    source = ExtractSource(spark, sample_dir)
    result = report(
        skewed_bookings(source, "account_id"),
        source.read("silver.accounts_all_versions"),
    )
    result.collect()
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result)


@pytest.mark.usefixtures("nothing_is_small", "small_partitions_count_as_skewed")
def test_fact_bookings_uses_skew_join_for_all_four_lookups(spark, sample_dir):
    source = ExtractSource(spark, sample_dir)
    join_keys = ("account_id", "vessel_id", "origin_port_id", "destination_port_id")
    dimensions = map(source.read, catalog.FACTS["gold.fact_bookings"].inputs[1:])
    fact = fact_bookings(skewed_bookings(source, *join_keys), *dimensions)
    fact.collect()
    assert get_physical_plan(fact).count("SortMergeJoin(skew=true)") == len(join_keys)
