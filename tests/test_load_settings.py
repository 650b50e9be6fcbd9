"""Tests for custom load settings, landing readiness checks and incremental updates."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.support import list_data_files, get_physical_plan, rows, write_csv
from tidewharf import cli
from tidewharf.model.histories import HISTORIES
from tidewharf.plans import catalog, delivery, load
from tidewharf.plans.run import Run, Settings
from tidewharf.plans.summaries import reconcile_row_counts
from tidewharf.plans.warehouse import Warehouse
from tidewharf.quality.readiness import ExtractsNotReady, check_landing_readiness
from tidewharf.session import default_settings, run_concurrently
from tidewharf.sources import tables
from tidewharf.sources.schemas import ENTITIES, id_column

TODAY = date(2025, 1, 1)
SMALL_DATASET_SETTINGS = Settings(minimum_rows=dict.fromkeys(ENTITIES, 3))
SINCE_2022 = {"last_modified_date": "2022-01-01", "last_updated": "2022-01-01"}


def record(entity: str, number: int, **overrides: object) -> dict:
    """Build a synthetic record that uses `number` as its ID, foreign keys and month."""
    day = f"2024-0{number}-15"
    id_columns = (
        id_column(entity),
        "account_id",
        "vessel_id",
        "port_id",
        "origin_port_id",
    )
    timestamps = dict.fromkeys(("booking_date", "event_timestamp"), f"{day}T00:00:00Z")
    attributes = {
        "created_date": day,
        "status": f"Status {number}",
        "total_revenue_usd": "1.00",
    }
    return (
        dict.fromkeys(id_columns, str(number))
        | timestamps
        | attributes
        | SINCE_2022
        | overrides
    )


@pytest.fixture
def landing(tmp_path) -> Path:
    """Create a landing directory with three rows per entity and empty change extracts."""
    landing_dir = tmp_path / "landing zone"
    for entity in ENTITIES:
        records = [record(entity, number) for number in (1, 2, 3)]
        write_csv(landing_dir / entity / f"{entity}_full.csv", entity, records)
    for entity in HISTORIES:
        write_csv(landing_dir / entity / f"{entity}_changes.csv", entity, [])
    return landing_dir


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str]]:
    """Capture the last two path segments and the physical plan of every table write."""
    captured, original_save = [], tables._save

    def spy_save(df, path, *args, **kwargs):
        captured.append(("/".join(path.split("/")[-2:]), get_physical_plan(df)))
        original_save(df, path, *args, **kwargs)

    monkeypatch.setattr(tables, "_save", spy_save)
    return captured


def write_incremental_extracts(landing: Path) -> None:
    """Write late and undated changes, a replayed record, new facts and a duplicated contact."""
    later_extract = {"_extracted_at": "2024-06-01T00:00:00Z"}
    records_by_entity = {
        "accounts": [
            record("accounts", 2, last_modified_date="2023-01-01", **later_extract)
        ],
        "vessels": [record("vessels", 2, last_updated=None, **later_extract)],
        "ports": [
            record("ports", 2),
            record("ports", 1, last_updated="2024-01-16", **later_extract),
        ],
        "bookings": [record("bookings", n, booking_id=f"new {n}") for n in (2, 3, 4)],
        "cases": [record("cases", 3, case_id="new", status=" ")],
        "contacts": [record("contacts", 4)] * 2,
    }
    for entity, records in records_by_entity.items():
        write_csv(landing / entity / "more [1] 100%.csv", entity, records)


def contents(warehouse: Warehouse) -> dict[str, Counter]:
    """Collect each table without audit or identity columns, asserting identities are unique."""

    def collect_table(table: str) -> Counter:
        df = warehouse.read(table)
        identity_column = catalog.TABLES[table].identity
        row_counts = Counter(
            rows(df.drop(identity_column or "", *catalog.AUDIT_COLUMNS))
        )
        assert (
            not identity_column
            or len(set(rows(df, identity_column))) == row_counts.total()
        )
        return row_counts

    return dict(
        zip(
            catalog.TABLES,
            run_concurrently(warehouse.spark, collect_table, catalog.TABLES),
        )
    )


def test_cli_load_deduplicates_with_custom_settings(spark, landing, tmp_path, capsys):
    later_extract = {"_extracted_at": "2024-06-01T00:00:00Z"}
    bookings = [
        record("bookings", 1),
        record("bookings", 2, booking_date="2018-01-01T00:00:00Z", **later_extract),
        *[record("bookings", 3, teu_count=0, **later_extract)] * 2,
        record("bookings", 4, booking_date="2025-01-01T00:00:00Z"),
    ]
    change_dates = {1: "2022-01-02", 2: None}
    ports = [
        record("ports", number, last_updated=day, **later_extract)
        for number, day in change_dates.items()
    ]
    write_csv(landing / "bookings/again.csv", "bookings", bookings)
    write_csv(
        landing / "ports/ports_changes.csv",
        "ports",
        [*ports, record("ports", 3, **later_extract)],
    )

    root = tmp_path / "warehouse"
    options = "--first-year 2018 --last-year 2024 --allow-single-day --deduplicate --check-header"
    options += " --require-extracts --file-format orc --json --minimum-rows"
    command = [
        "load",
        "--landing",
        str(landing),
        "--warehouse",
        str(root),
        *options.split(),
    ]
    assert cli.main([*command, *(f"{entity}=3" for entity in ENTITIES)]) == 0
    report = json.loads(capsys.readouterr().out)
    assert list(report) == ["run_id", "status", "steps", "duration_seconds"]
    assert [entry["status"] for entry in (report, *report["steps"])] == ["SUCCESS"] * 7

    warehouse = Warehouse(
        spark, str(root), Run(settings=Settings(first_year=2018, last_year=2024))
    )
    counts_by_entity = {
        entity: counts for entity, *counts in rows(reconcile_row_counts(warehouse))
    }
    assert counts_by_entity["bookings"] == [8, 2, 2, 1, 3, 3]
    assert counts_by_entity["ports"] == [6, 0, 1, 1, 4, 4]
    assert counts_by_entity["contacts"] == [3, 0, 0, 0, 3, None]
    rejected = warehouse.read("quarantine.rejected_bookings")
    assert rows(rejected, "booking_id", "rejection_reason") == [
        ("3", "zero TEU"),
        ("4", "booked outside the calendar"),
    ]
    assert list((root / "gold/fact_bookings").rglob("*.orc"))

    assert cli.main([*command, "ports=7", "--steps", "quality_checks"]) == 1
    assert json.loads(capsys.readouterr().out)["status"] == "FAILED"


def test_failed_readiness_check_aborts_load_before_any_write(spark, landing, tmp_path):
    (landing / "accounts/accounts_changes.csv").unlink()
    write_csv(landing / "cases/cases_full.csv", "cases", [])
    users_path = landing / "users/users_full.csv"
    users_path.write_text(
        users_path.read_text().replace("user_id", "employee") + users_path.read_text()
    )

    root = tmp_path / "warehouse"
    settings = Settings(require_extracts=True)
    expected_error = (
        "accounts changes: MISSING; cases full: EMPTY; users full: BAD_HEADER\n"
    )
    with pytest.raises(load.LoadFailed, match=expected_error) as exc_info:
        load.load_warehouse(spark, str(landing), str(root), settings=settings)
    assert isinstance(exc_info.value.__cause__, ExtractsNotReady)
    assert not root.exists()

    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        report = rows(check_landing_readiness(spark, str(landing)))
    assert report[-3:] == [
        ("users", "full", 7, "BAD_HEADER", False),
        ("vessels", "changes", 0, "OK", False),
        ("vessels", "full", 3, "OK", False),
    ]
    with pytest.raises(
        load.LoadFailed, match="(?s)users: .*CSV header does not conform"
    ):
        load.load_warehouse(
            spark, str(landing), str(root), settings=Settings(check_header=True)
        )


def test_update_retried_after_failure_matches_full_load(
    spark, landing, tmp_path, monkeypatch
):
    def make_warehouse(name: str = "updated") -> Warehouse:
        return Warehouse(
            spark, str(tmp_path / name), Run(TODAY, settings=SMALL_DATASET_SETTINGS)
        )

    def make_failing_append(failing_path: str):
        def append(df, path, *args, **kwargs):
            original_append(
                df.limit(1) if failing_path in path else df, path, *args, **kwargs
            )
            if failing_path in path:
                raise OSError("no space left")

        return append

    load.run_load(str(landing), make_warehouse())
    fact_dir = tmp_path / "updated/gold/fact_bookings"
    files_before = list_data_files(fact_dir)
    original_append = delivery.append_rows
    first_attempt = make_warehouse()
    write_incremental_extracts(landing)
    for attempt, failing_path in (
        (first_attempt, "bronze/contacts"),
        (make_warehouse(), "gold/fact_"),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            load.LoadFailed, match="no space"
        ):
            patch.setattr(delivery, "append_rows", make_failing_append(failing_path))
            load.run_update(str(landing), attempt)
    load.update_warehouse(
        spark, str(landing), make_warehouse().root, TODAY, SMALL_DATASET_SETTINGS
    )

    load.run_load(str(landing), make_warehouse("rebuilt"), load.STEPS[:-1])
    assert contents(make_warehouse()) == contents(make_warehouse("rebuilt"))
    assert {
        name.split("/")[1] for name in files_before - list_data_files(fact_dir)
    } == {"booking_month=2"}
    summary = delivery.summarise_incremental_load(
        make_warehouse(), first_attempt.run.started_at
    )
    assert [
        row[1:] for row in rows(summary) if row[0] == "fact_bookings" and row[2] == 2
    ] == [
        ("account", 2, 2, 1, 1),
        ("origin_port", 2, 2, 1, 0),
        ("vessel", 2, 2, 1, 0),
    ]

    files_before_rerun = list_data_files(tmp_path / "updated")
    load.run_update(str(landing), make_warehouse())
    changed_files = list_data_files(tmp_path / "updated") ^ files_before_rerun
    assert {name.rpartition("/")[0] for name in changed_files} == {
        "gold/dq_results_log"
    }
    assert make_warehouse().read(catalog.QUALITY_LOG).count() == 3 * 42


def test_load_rebalances_only_silver_cargo_events_on_write(
    spark, landing, tmp_path, writes
):
    load.run_load(
        str(landing), Warehouse(spark, str(tmp_path / "warehouse")), load.STEPS[:-1]
    )
    assert [table for table, plan in writes if "REBALANCE" in plan] == [
        "silver/cargo_events"
    ]


def test_update_writes_facts_without_staging_or_rebalancing(
    spark, landing, tmp_path, writes
):
    def make_warehouse() -> Warehouse:
        return Warehouse(
            spark,
            str(tmp_path / "warehouse"),
            Run(TODAY, settings=SMALL_DATASET_SETTINGS),
        )

    load.run_load(str(landing), make_warehouse(), load.STEPS[:-1])
    change = record(
        "vessels", 2, last_updated="2023-01-01", _extracted_at="2024-06-01T00:00:00Z"
    )
    events = [
        record("cargo_events", number, event_id=f"new {number}") for number in (2, 3)
    ]
    write_csv(landing / "vessels/more.csv", "vessels", [change])
    write_csv(landing / "cargo_events/more.csv", "cargo_events", events)
    fact_dir = tmp_path / "warehouse/gold/fact_cargo_events"
    files_before = list_data_files(fact_dir)
    writes.clear()
    load.run_update(str(landing), make_warehouse())

    assert [table for table, _ in writes if table.startswith("_staged")] == []
    assert [table for table, plan in writes if "REBALANCE" in plan] == [
        "silver/cargo_events"
    ]
    assert {
        name.split("/")[0] for name in files_before - list_data_files(fact_dir)
    } == {"event_date=2024-02-15"}
    events_df = make_warehouse().read("gold.fact_cargo_events")
    expected_versions = [("1", 1), ("2", 2), ("3", 1), ("new 2", 2), ("new 3", 1)]
    assert rows(events_df, "event_id", "vessel_version") == expected_versions
    assert len(set(rows(events_df, "event_fact_sk"))) == len(expected_versions)
