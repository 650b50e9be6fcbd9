"""Test reports on small synthetic datasets against manually calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import rows, write_extracts
from tidewharf.jobs import history, operations, quality, revenue

LATER_EXTRACT = {"_extracted_at": "2024-12-01T00:00:00Z"}


def booking(
    key: str, day: str, teu: int = 1, amount: int = 10, **overrides: object
) -> dict:
    values = {
        "booking_status": "Completed",
        "teu_count": teu,
        "total_revenue_usd": Decimal(amount),
    }
    return {
        "booking_id": key,
        "booking_date": f"{day}T23:59:59Z",
        **values,
        **overrides,
    }


def account(key: str, day: str | None, **overrides: object) -> dict:
    return {
        "account_id": key,
        "last_modified_date": day,
        "_extracted_at": f"{day}",
        **overrides,
    }


def test_contract_utilization(spark, tmp_path):
    def contract(key: str, commitment: int, start: str, end: str) -> dict:
        terms = {
            "start_date": start,
            "end_date": end,
            "volume_commitment_teu": commitment,
        }
        return {"contract_id": key, "account_id": "a", **terms}

    extract_dir = write_extracts(
        tmp_path,
        contracts=[
            contract("met", 10, "2024-01-01", "2024-01-31"),
            contract("open end", 8, "2024-01-01", "2023-01-01"),
            contract("unused", 0, "2024-01-01", "2024-01-31"),
        ],
        bookings=[
            booking("first day", "2024-01-01", 4, contract_id="met"),
            booking("reaches", "2024-01-10", -6, -60, contract_id="met"),
            *[booking("last day", "2024-01-31", 5, contract_id="met")] * 2,
            booking("too late", "2024-02-01", 50, contract_id="met"),
            booking("undated", "n/a", 50, contract_id="met"),
            booking("withdrawn", "2024-01-02", 50, contract_id="met"),
            booking(
                "withdrawn",
                "2024-01-02",
                contract_id="met",
                booking_status=None,
                **LATER_EXTRACT,
            ),
            booking("years on", "2029-01-01", 2, contract_id="open end"),
        ],
    )
    assert rows(revenue.contract_utilization(spark, extract_dir)) == [
        ("met", "a", 10, 3, 2, 15, 20, 1.5, 0, date(2024, 1, 10)),
        ("open end", "a", 8, 1, 0, 2, 10, 0.25, 6, None),
        ("unused", "a", None, 0, 0, 0, 0, None, None, None),
    ]


def test_vessel_peak_load(spark, tmp_path):
    def voyage(key: str, teu: int, etd: str, eta: str) -> dict:
        return booking(
            key, "2024-01-01", teu, vessel_id="v", etd=f"2024-{etd}", eta=f"2024-{eta}"
        )

    # Daily TEU on board: 10, 10, 15 on 29-31 January, then 15, 12, 7 on 1-3 February.
    extract_dir = write_extracts(
        tmp_path,
        vessels=[
            {"vessel_id": "v", "last_updated": "2024-01-01", "capacity_teu": 30},
            {
                "vessel_id": "v",
                "last_updated": "2024-02-01",
                "capacity_teu": 0,
                **LATER_EXTRACT,
            },
        ],
        bookings=[
            voyage("a", 10, "01-29", "02-02"),
            voyage("b", 5, "01-31", "02-03"),
            voyage("boards as a leaves", 7, "02-02", "02-04"),
            voyage("never sails", 99, "01-30", "01-30"),
        ],
    )
    assert rows(operations.vessel_peak_load(spark, extract_dir)) == [
        ("v", date(2024, 1, 1), 15, date(2024, 1, 31), 35, 30, 0.5),
        ("v", date(2024, 2, 1), 15, date(2024, 2, 1), 34, None, None),
    ]


def test_open_case_backlog(spark, tmp_path):
    def case(
        key: str, created: str, resolved: str | None, priority: str | None = "high"
    ) -> dict:
        dates = {"created_date": created, "resolved_date": resolved}
        return {"case_id": key, "priority": priority, **dates}

    cases = [
        case("from before", "2020-01-01", None),
        case("from before", "2020-01-01", "2024-01-03") | LATER_EXTRACT,
        case("stays open", "2024-01-02", None),
        case("resolved before it was raised", "2024-01-02", "2023-01-01"),
        case("long closed", "2021-01-01", "2021-01-02", None),
        case("undated", "n/a", None, "Low"),
    ]
    jan_1, jan_2, jan_3 = (date(2024, 1, day) for day in (1, 2, 3))
    extract_dir = write_extracts(tmp_path, cases=cases)
    assert rows(operations.open_case_backlog(spark, extract_dir, jan_1, jan_3)) == [
        (jan_1, None, 0, 0, 0),
        (jan_1, "High", 0, 0, 1),
        (jan_2, None, 0, 0, 0),
        (jan_2, "High", 2, 1, 2),
        (jan_3, None, 0, 0, 0),
        (jan_3, "High", 0, 1, 1),
    ]


def test_account_scorecard(spark, tmp_path):
    common_fields = {"account_id": "a", "eta": "2024-03-01"}
    delays = [("late", 1), ("late", 2), ("late", 0), ("on time", 3), ("cancelled", 4)]
    extract_dir = write_extracts(
        tmp_path,
        accounts=[
            account("a", "2024-02-01", account_name=" New ", account_tier="GOLD"),
            account(
                "a",
                "2024-01-01",
                account_name="Backdated",
                account_tier="Bronze",
                **LATER_EXTRACT,
            ),
            account("idle", None),
        ],
        bookings=[
            booking("late", "2024-01-05", actual_arrival="2024-03-02", **common_fields),
            booking(
                "on time",
                "2024-01-06",
                amount=5,
                actual_arrival="2024-03-01",
                **common_fields,
            ),
            booking(
                "cancelled", "2024-01-07", booking_status="Cancelled", **common_fields
            ),
            booking("stranger", "2024-01-08", account_id="unknown"),
        ],
        cargo_events=[
            {"event_id": str(hours), "booking_id": key, "delay_hours": hours}
            for key, hours in delays * 2
        ],
        cases=[
            {"case_id": str(n), "account_id": "a", "customer_rating": n}
            for n in (2, 5, 9)
        ],
    )
    assert rows(revenue.account_scorecard(spark, extract_dir)) == [
        ("a", "New", "Gold", 2, 15, 1, datetime(2024, 1, 6, 23, 59, 59), 3, 3, 3.5),
        ("idle", None, None, 0, 0, 0, None, 0, 0, None),
    ]


def test_tier_transitions(spark, tmp_path):
    accounts = [
        account("a", "2024-01-01", account_tier="Bronze"),
        account("a", "2024-01-05", account_tier=" BRONZE"),
        account("a", "2024-01-11", account_tier="Silver"),
        account("a", "2024-01-11", account_tier="Gold", **LATER_EXTRACT),
        account("a", "2024-01-14", account_tier=None),
        account("b", None, account_tier="Diamond"),
        account("b", "2023-12-12", account_tier="Bronze"),
        *[account("b", "2024-01-01", account_tier="Gold")] * 2,
    ]
    assert rows(
        history.tier_transitions(spark, write_extracts(tmp_path, accounts=accounts))
    ) == [
        (2024, "Bronze", "Gold", 2, 2, 15.0),
        (2024, "Gold", None, 1, 1, 3.0),
    ]


def test_revenue_rollup(spark, tmp_path):
    extract_dir = write_extracts(
        tmp_path,
        accounts=[account("a", "2024-02-01", region=" North ")],
        bookings=[
            booking(
                "before the history", "2024-01-31", 1, account_id="a", cargo_type="dry"
            ),
            booking(
                "on its first day", "2024-02-01", 2, account_id="a", cargo_type="DRY"
            ),
            booking("no cargo type", "2024-03-01", 4, -1, account_id="a"),
            booking("no account or day", "n/a", 8, cargo_type="Dry"),
        ],
    )
    assert rows(revenue.revenue_rollup(spark, extract_dir)) == [
        (0, None, None, None, 4, 1, 15, 30),
        (1, None, None, None, 1, 0, 8, 10),
        (1, 2024, None, None, 3, 1, 7, 20),
        (2, None, None, None, 1, 0, 8, 10),
        (2, 2024, None, None, 1, 1, 1, 10),
        (2, 2024, "North", None, 2, 1, 6, 10),
        (3, None, None, "Dry", 1, 0, 8, 10),
        (3, 2024, None, "Dry", 1, 1, 1, 10),
        (3, 2024, "North", "Dry", 1, 1, 2, 10),
        (3, 2024, "North", "Unknown", 1, 1, 4, 0),
    ]


def test_quality_failure_streaks(spark, tmp_path):
    """Each character is one of six runs (two per day): P=PASS, W=WARNING, F=FATAL, "-"=not logged."""
    outcomes = {"chronic": "FW-FPF", "recovered": "PFFP--", "sound": "PP-PPP"}
    statuses = {"P": "PASS", "W": "WARNING", "F": "FATAL"}
    log = [
        {"run_id": f"2024010{1 + run // 2}_0{run}0000", "status": statuses[code]}
        | {"layer": "gold", "table_name": "t", "check_name": name}
        for name, codes in outcomes.items()
        for run, code in enumerate(codes)
        if code in statuses
    ]
    extract_dir = write_extracts(tmp_path, quality_log=log * 2)
    assert rows(quality.quality_failure_streaks(spark, extract_dir)) == [
        ("gold", "t", "chronic", 5, 4, 3, 1, "20240103_050000"),
        ("gold", "t", "recovered", 4, 2, 2, 0, "20240102_020000"),
        ("gold", "t", "sound", 5, 0, 0, 0, None),
    ]


def test_vessel_track_distance(spark, tmp_path):
    def position(
        key: str, time: str, longitude: int, event_type: str = "Sailed"
    ) -> dict:
        location = {"location_lat": Decimal(0), "location_lon": Decimal(longitude)}
        event = {
            "event_id": key,
            "event_type": event_type,
            "event_timestamp": f"2024-{time}:00:00Z",
        }
        return {"vessel_id": "v", **event, **location}

    events = [
        position("a", "01-31T20", 178),
        position("a degree in an hour", "01-31T21", 179),
        position("b", "01-31T23", 180),
        position("ashore", "02-01T00", 0, "Gate Out"),
        position("over the date line", "02-01T05", -178),
        position("still there", "02-01T05", -178),
        position("impossible", "02-02T00", 181),
    ]
    km_per_degree = math.radians(1) * 6371
    extract_dir = write_extracts(tmp_path, cargo_events=events)
    assert rows(operations.vessel_track_distance(spark, extract_dir)) == [
        ("v", date(2024, 1, 1), 3, 1, pytest.approx(km_per_degree)),
        ("v", date(2024, 2, 1), 2, 0, pytest.approx(2 * km_per_degree)),
    ]
