"""Test star schema properties that reference SQL cannot express: surrogate keys, partitions, findings."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import rows, sql_rows
from tidewharf.jobs import gold, history
from tidewharf.jobs.profiling_sql import DUPLICATE_KEYS
from tidewharf.plans import catalog
from tidewharf.plans.warehouse import ExtractSource, Warehouse


@pytest.fixture(scope="module")
def star(spark, awkward_dir, tmp_path_factory) -> Warehouse:
    root = str(tmp_path_factory.mktemp("star"))
    gold.gold_facts_build(spark, awkward_dir, root)
    return Warehouse(spark, root)


@pytest.mark.parametrize("fact", catalog.FACTS)
def test_fact_surrogate_keys_are_unique_and_non_null(star, fact):
    keys = [key for (key,) in rows(star.read(fact), catalog.FACTS[fact].identity)]
    assert None not in keys
    assert len(set(keys)) == len(keys)


@pytest.mark.parametrize(
    ("entity", "role", "id_column", "dimension"),
    [
        ("bookings", "account", "account_id", "account"),
        ("bookings", "vessel", "vessel_id", "vessel"),
        ("bookings", "origin_port", "origin_port_id", "port"),
        ("bookings", "dest_port", "destination_port_id", "port"),
        ("cargo_events", "vessel", "vessel_id", "vessel"),
        ("cargo_events", "port", "port_id", "port"),
        ("cases", "account", "account_id", "account"),
    ],
)
def test_surrogate_key_resolves_to_correct_natural_key_and_version(
    spark, awkward_dir, star, entity, role, id_column, dimension
):
    fact = f"gold.fact_{entity}"
    grain = catalog.FACT_GRAINS[fact]
    columns = (f"{dimension}_sk", f"{dimension}_id", "version_number")
    versions = {
        row[0]: row[1:] for row in rows(star.read(f"gold.dim_{dimension}"), *columns)
    }
    source_pairs = set(
        rows(
            ExtractSource(spark, awkward_dir).read(f"bronze.{entity}"), grain, id_column
        )
    )

    fact_rows = rows(star.read(fact), grain, f"{role}_sk", f"{role}_version")
    assert any(key is not None for _, key, _ in fact_rows)
    for record_id, key, version in fact_rows:
        assert (key is None) == (version is None)
        if key is not None:
            assert (record_id, versions[key][0]) in source_pairs
            assert versions[key][1] == version


def test_gold_surrogate_keys_match_separately_built_scd2_history(
    spark, awkward_dir, star
):
    columns = ("account_sk", "account_id", "version_number")
    silver = history.scd2_accounts(spark, awkward_dir)
    assert rows(silver, *columns) == rows(star.read("gold.dim_account"), *columns)


@pytest.mark.parametrize(
    "folder",
    [
        "fact_bookings/booking_year=2024/booking_month=1",
        "fact_cargo_events/event_date=2024-01-01",
        "fact_cases/status=Solved",
    ],
)
def test_facts_are_partitioned_by_common_filter_columns(star, folder):
    assert Path(star.root, "gold", folder).is_dir()


@pytest.mark.parametrize(
    ("job", "table", "finding"),
    [
        (gold.fact_bookings, "fact_bookings", "repeated_bookings"),
        (history.scd2_accounts, "dim_accounts", "several_current_accounts"),
    ],
)
def test_findings_list_all_duplicate_keys(
    spark, awkward_dir, tmp_path, job, table, finding
):
    job(spark, awkward_dir, str(tmp_path))
    expected = [
        row[1:] for row in sql_rows(DUPLICATE_KEYS, awkward_dir) if row[0] == table
    ]
    assert expected
    assert rows(Warehouse(spark, str(tmp_path)).read(f"findings.{finding}")) == expected
