"""Tests for incremental merges of late-arriving, corrected and replayed extracts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import list_data_files, get_physical_plan, raw, rows
from tidewharf.model.cleaning import clean_accounts
from tidewharf.model.histories import ACCOUNTS
from tidewharf.operators.history import build_history
from tidewharf.plans.incremental import (
    CurrentBookings,
    CurrentEvents,
    KeyedBookings,
    StoredHistory,
)
from tidewharf.session import default_settings
from tidewharf.sources.extracts import read_extract


def booking(key: str, day: str, extracted_at: str = "1", **overrides) -> dict:
    timestamp = f"{day}T12:00:00Z"
    return {
        "booking_id": key,
        "booking_date": timestamp,
        "_extracted_at": extracted_at,
        **overrides,
    }


def make_event(key: str, day: int, extracted_at: str, delay_hours: int = 0) -> dict:
    state = {"event_timestamp": f"2024-01-0{day}T12:00:00Z", "delay_hours": delay_hours}
    return {"event_id": key, "_extracted_at": extracted_at, **state}


def account(spark, day: str, tier: str):
    state = {"last_modified_date": day, "account_tier": tier, "_extracted_at": tier}
    return clean_accounts(raw(spark, "accounts", {"account_id": "a", **state}))


@pytest.fixture
def written_plans(spark, monkeypatch) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, with untruncated paths."""
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


def first_join_or_exchange_after_scans(plans: list[str], directory: str) -> set[str]:
    """Return the first join or exchange operator downstream of each scan of the directory."""
    operators = set()
    for lines in map(str.splitlines, plans):
        depths = [re.search(r"\w|$", line).start() for line in lines]
        for index in (n for n, line in enumerate(lines) if f"{directory}]" in line):
            while not (
                operator_match := re.search(r"\w*(Join|Exchange)\b", lines[index])
            ):
                index = max(n for n in range(index) if depths[n] < depths[index])
            operators.add(operator_match[0])
    return operators


def test_corrected_booking_moves_partition_and_overwrites_old_values(spark, tmp_path):
    table = CurrentBookings(spark, str(tmp_path))
    initial_batch = raw(
        spark, "bookings", booking("b", "2024-01-31", "1", teu_count=-4)
    )
    table.upsert(initial_batch)
    assert rows(table.read(), "booking_month", "teu_count") == [(1, 4)]
    table.upsert(raw(spark, "bookings", booking("b", "2024-02-01", "2")))
    table.upsert(initial_batch)
    assert rows(table.read(), "booking_month", "teu_count") == [(2, None)]


def test_event_upsert_reports_daily_changes_and_is_idempotent(spark, tmp_path):
    table = CurrentEvents(spark, str(tmp_path))
    existing = [
        make_event("stays", 1, "1", 5),
        make_event("moves", 2, "1"),
        make_event("changes", 3, "1"),
    ]
    table.upsert(raw(spark, "cargo_events", *existing))
    unchanged_files = list_data_files(tmp_path / "event_date=2024-01-01")

    incoming = [
        make_event("moves", 3, "2", 1),
        make_event("changes", 3, "2", 2),
        make_event("undated", 0, "2"),
    ]
    batch = raw(spark, "cargo_events", *incoming, make_event("stays", 4, "0"))
    assert rows(table.upsert_and_report(batch)) == [
        (None, 0, 1, 0, 0, 1, 0),
        (date(2024, 1, 1), 1, 0, 0, 0, 1, 5),
        (date(2024, 1, 2), 1, 0, 0, 1, 0, 0),
        (date(2024, 1, 3), 1, 0, 2, 0, 2, 3),
    ]
    assert list_data_files(tmp_path / "event_date=2024-01-01") == unchanged_files

    merged_files = list_data_files(tmp_path)
    assert set(rows(table.upsert_and_report(batch), "inserted", "updated")) == {(0, 0)}
    assert list_data_files(tmp_path) == merged_files


def test_merged_history_matches_full_rebuild_including_keys(
    spark, awkward_dir, tmp_path
):
    states = clean_accounts(read_extract(spark, awkward_dir, "accounts"))
    batch_filters = [
        "_extracted_at > '2024-12'",
        "is_active",
        "NOT is_active",
        "is_active",
    ]
    history = StoredHistory(spark, str(tmp_path), ACCOUNTS)
    for index, batch_filter in enumerate(batch_filters):
        history.merge(states.filter(batch_filter))
        if index == 1:
            history.compact()
    assert rows(history.read()) == rows(build_history(states.distinct(), ACCOUNTS))


@pytest.mark.usefixtures("colliding_hashes")
def test_merge_never_reuses_or_changes_existing_surrogate_keys(
    spark, awkward_dir, tmp_path
):
    states = clean_accounts(read_extract(spark, awkward_dir, "accounts"))
    history = StoredHistory(spark, str(tmp_path), ACCOUNTS)
    previous_versions = set()
    for batch_filter in ("_extracted_at > '2024-12'", "is_active", "true"):
        history.merge(states.filter(batch_filter))
        versions = rows(history.read(), "account_sk", "account_id", "_extracted_at")
        assert previous_versions < set(versions)
        assert len({version[0] for version in versions}) == len(versions)
        previous_versions = set(versions)


def test_rekey_updates_exactly_the_reported_bookings(spark, tmp_path):
    history = StoredHistory(spark, str(tmp_path / "history"), ACCOUNTS)
    table = KeyedBookings(spark, str(tmp_path / "bookings"))
    history.merge(account(spark, "2024-02-01", "Silver"))
    records = [
        booking(str(month), f"2024-0{month}-15", account_id="a") for month in (1, 2, 3)
    ]
    table.upsert(raw(spark, "bookings", *records), history.read())
    february_files = list_data_files(
        tmp_path / "bookings/booking_year=2024/booking_month=2"
    )

    earlier = account(spark, "2024-01-01", "Bronze")
    later = account(spark, "2024-03-15", "Gold")
    history.merge(earlier.union(later))
    rekeyed = table.rekey(history.read(), earlier.union(later))
    assert rows(rekeyed, "booking_id", "old_tier", "new_tier") == [
        ("1", None, "Bronze"),
        ("3", "Silver", "Gold"),
    ]
    tiers = rows(
        table.read().join(history.read(), "account_sk"), "booking_id", "account_tier"
    )
    assert tiers == [("1", "Bronze"), ("2", "Silver"), ("3", "Gold")]
    assert (
        list_data_files(tmp_path / "bookings/booking_year=2024/booking_month=2")
        == february_files
    )
    assert rows(table.rekey(history.read(), earlier.union(later))) == []


def test_merge_and_rekey_avoid_full_table_rewrites_and_shuffles(
    spark, tmp_path, written_plans
):
    def make_states(num_accounts: int, *days: str):
        records = [
            {"account_id": str(n), "last_modified_date": day, "_extracted_at": day}
            for n in range(num_accounts)
            for day in days
        ]
        return clean_accounts(raw(spark, "accounts", *records))

    history = StoredHistory(spark, str(tmp_path / "history"), ACCOUNTS)
    table = KeyedBookings(spark, str(tmp_path / "bookings"))
    history.merge(make_states(2_000, "2023-01-01", "2024-01-01"))
    records = [
        booking(str(n), f"2024-0{1 + n % 5}-15", account_id=str(n))
        for n in range(2_000)
    ]
    table.upsert(raw(spark, "bookings", *records), history.read())
    files_before = list_data_files(tmp_path / "history")

    written_plans.clear()
    changes = make_states(50, "2024-04-20")
    history.merge(changes)
    files_after = list_data_files(tmp_path / "history")
    appended_df = spark.read.parquet(
        *(str(tmp_path / "history" / name) for name in files_after - files_before)
    )
    assert files_before < files_after
    assert rows(appended_df.groupBy("version_number").count()) == [(2, 50), (3, 50)]
    assert first_join_or_exchange_after_scans(written_plans, "history/even") == {
        "BroadcastHashJoin"
    }

    written_plans.clear()
    assert rows(table.rekey(history.read(), changes), "booking_id") == sorted(
        (str(n),) for n in range(4, 50, 5)
    )
    assert first_join_or_exchange_after_scans(written_plans, "/bookings") == {
        "BroadcastHashJoin"
    }
    assert not re.search(r"/bookings\], PartitionFilters: \[\]", "".join(written_plans))
