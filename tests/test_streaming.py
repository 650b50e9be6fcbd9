"""Tests for streaming jobs that restart between batches of late and duplicate rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import arrow_table, list_data_files, raw, rows, write_csv
from tidewharf.model.cleaning import clean_ports, clean_vessels
from tidewharf.model.histories import PORTS, VESSELS
from tidewharf.operators.history import build_history
from tidewharf.plans import bronze
from tidewharf.plans.warehouse import Warehouse
from tidewharf.session import default_settings
from tidewharf.sources import merge
from tidewharf.sources.extracts import stream_extracts
from tidewharf.sources.landing import LINEAGE_COLUMNS
from tidewharf.sources.schemas import ENTITY_COLUMNS
from tidewharf.streaming import gate, tracking, warehouse
from tidewharf.streaming.sinks import Sink


def at(hours: float) -> datetime:
    return datetime(2024, 1, 30) + timedelta(hours=hours)


def make_event(event_id: str, hours: float, **overrides) -> dict:
    ids = {"event_id": event_id, "booking_id": "b", "vessel_id": "v", "port_id": "p"}
    return {
        **ids,
        "event_type": "Sailed",
        "event_timestamp": f"{at(hours).isoformat()}Z",
        **overrides,
    }


class StreamHarness:
    """Writes files to a streaming job's source folders and processes all available input."""

    def __init__(
        self, spark, folder: Path, job, *entities: str, period: str = "month"
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.job = job
        self.entities = entities
        self.path = str(folder / "table")
        self.period = period
        self.deliveries = 0

    def deliver(self, *records_by_entity: list[dict]) -> None:
        self.deliveries += 1
        for entity, records in zip(self.entities, records_by_entity):
            (self.folder / entity).mkdir(exist_ok=True)
            file = self.folder / entity / f"{self.deliveries}.parquet"
            pq.write_table(arrow_table(ENTITY_COLUMNS[entity], records), file)
        self.start().awaitTermination()

    def start(self, interval: str | None = None):
        streams = [
            stream_extracts(self.spark, str(self.folder / e), e) for e in self.entities
        ]
        checkpoint = str(self.folder / "checkpoint")
        return self.job(*streams, Sink(self.path, checkpoint, interval, self.period))

    def crash_before_commit(self) -> None:
        """Delete the last checkpoint commit and restart the query to replay that micro-batch."""
        for commit in (self.folder / "checkpoint/commits").glob(
            f"*{self.deliveries - 1}*"
        ):
            commit.unlink()
        query = self.start()
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) > 0


def test_landing_files_are_ingested_into_bronze_exactly_once(spark, tmp_path):
    sink = Sink(str(tmp_path / "table"), str(tmp_path / "checkpoint"))

    def ingest():
        warehouse.ingest_landing(
            spark, str(tmp_path), "cargo_events", sink
        ).awaitTermination()
        return spark.read.parquet(sink.table_path)

    write_csv(
        tmp_path / "cargo_events/1.csv", "cargo_events", [make_event("twice", 0)] * 2
    )
    assert ingest().count() == 2
    write_csv(
        tmp_path / "cargo_events/2.csv",
        "cargo_events",
        [make_event("odd", 0, notes=' "a",\\ ')],
    )
    ingest()
    bronze_df = ingest()
    assert rows(bronze_df, "event_id", "notes") == [
        ("odd", ' "a",\\ '),
        *[("twice", None)] * 2,
    ]
    assert bronze_df.select(*LINEAGE_COLUMNS).dropna().count() == 3


def test_streamed_bronze_feeds_downstream_layers(spark, tmp_path):
    batch_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    sink = Sink(
        batch_warehouse.path("bronze.cargo_events"), str(tmp_path / "checkpoint")
    )
    write_csv(tmp_path / "cargo_events/1.csv", "cargo_events", [make_event("e", 0)])
    warehouse.ingest_landing(
        spark, str(tmp_path), "cargo_events", sink
    ).awaitTermination()
    (result,) = bronze.ingest(str(tmp_path), batch_warehouse, ["cargo_events"])
    assert (result.status, result.rows_stored) == ("SUCCESS", 1)
    batch_warehouse.refresh(["silver.cargo_events"])
    assert rows(
        batch_warehouse.read("silver.cargo_events"), "event_id", "event_timestamp"
    ) == [("e", at(0))]


def test_account_history_is_correct_after_each_batch(spark, tmp_path):
    job = partial(warehouse.maintain_account_history, compact_every=2)
    harness = StreamHarness(spark, tmp_path, job, "accounts")

    def process_updates(*days: int) -> list[tuple]:
        dates = [f"2024-01-0{day}" for day in days]
        records = [
            {"account_id": "a", "last_modified_date": d, "_extracted_at": d}
            for d in dates
        ]
        harness.deliver(records)
        history = rows(
            warehouse.read_account_history(spark, harness.path),
            "valid_from",
            "valid_to",
        )
        return [(start.day, end and end.day) for start, end in history]

    assert process_updates(9) == [(9, None)]
    assert process_updates(1, 9) == [(1, 8), (9, None)]
    harness.crash_before_commit()
    assert process_updates(5, 5) == [(1, 4), (5, 8), (9, None)]


def test_event_fact_drops_duplicates_but_keeps_new_extracts(spark, tmp_path):
    records = [
        {"vessel_id": "v", "operator": name, "last_updated": day, "_extracted_at": day}
        for name, day in [("Old", "2024-01-01"), ("New", "2024-01-31")]
    ]
    vessels_df = build_history(
        clean_vessels(raw(spark, "vessels", *records), date.max), VESSELS
    )
    ports_df = build_history(clean_ports(raw(spark, "ports")), PORTS)

    def job(events_df, sink):
        return warehouse.maintain_event_fact(events_df, vessels_df, ports_df, sink)

    harness = StreamHarness(spark, tmp_path, job, "cargo_events")
    first = make_event("e", 23)
    undated = make_event("u", 0, event_timestamp="pending")
    harness.deliver([first, first, undated])
    harness.deliver([first, undated, make_event("e", 24, _extracted_at="later")])
    harness.crash_before_commit()
    fact_df = warehouse.read_event_fact(spark, harness.path)
    assert rows(fact_df, "event_id", "vessel_version", "operator", "port_version") == [
        ("e", 1, "Old", None),
        ("e", 2, "New", None),
        ("u", None, None, None),
    ]


def test_very_late_event_updates_its_window(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, tracking.count_port_delays, "cargo_events")
    harness.deliver(
        [make_event("a", 0, delay_hours=-2), make_event("b", 6), make_event("c", 9000)]
    )
    harness.deliver([make_event("d", 5.5, delay_hours=4)] * 2)
    harness.crash_before_commit()
    assert rows(tracking.read_port_delays(spark, harness.path)) == [
        ("p", at(0), 3, 2, 8, 4, True),
        ("p", at(6), 1, 0, 0, 0, False),
        ("p", at(9000), 1, 0, 0, 0, False),
    ]


def test_out_of_order_event_does_not_replace_latest_event(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, tracking.track_bookings, "cargo_events")
    harness.deliver([make_event("newest", 100, port_id=None)])
    harness.deliver(
        [
            make_event("oldest", 0, delay_hours=7),
            make_event("undated", 0, event_timestamp=None),
        ]
    )
    harness.crash_before_commit()
    assert rows(tracking.read_tracked_bookings(spark, harness.path)) == [
        ("b", "newest", "Sailed", at(100), None, at(0), 7)
    ]


@pytest.mark.parametrize(
    ("crash", "period"), [(False, "month"), (True, "month"), (True, "day")]
)
def test_late_event_merges_two_port_calls(spark, tmp_path, crash, period):
    harness = StreamHarness(
        spark, tmp_path, tracking.derive_port_calls, "cargo_events", period=period
    )
    position_report = make_event("x", 120, event_type="Position Report")
    harness.deliver(
        [
            make_event("a", 0, event_type="on board"),
            make_event("b", 96),
            make_event("c", 144.25),
            position_report,
        ]
    )
    assert tracking.read_port_calls(spark, harness.path).count() == 3
    harness.deliver([make_event("d", 48, event_type="Unloaded")] * 2)
    if crash:
        harness.crash_before_commit()
    assert rows(tracking.read_port_calls(spark, harness.path)) == [
        ("v", "p", at(0), at(96), 4, 1, 2),
        ("v", "p", at(144.25), at(144.25), 1, 0, 0),
    ]


def test_port_call_updates_do_not_rewrite_historical_partitions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, tracking.derive_port_calls, "cargo_events")
    harness.deliver([make_event(str(week), -168 * week) for week in range(156)])
    files_before = list_data_files(tmp_path / "table")
    harness.deliver([make_event("extends", 5), make_event("elsewhere", 6, port_id="q")])
    replaced_files = files_before - list_data_files(tmp_path / "table")
    assert {name.split("/")[0] for name in replaced_files} == {"period=2024-01-01"}

    files_before = list_data_files(tmp_path / "table")
    harness.deliver([make_event("late and alone", -168 * 100 - 84)])
    assert files_before < list_data_files(tmp_path / "table")
    assert tracking.read_port_calls(spark, harness.path).count() == 158


def test_long_port_call_matches_by_end_time_and_partial_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("stopped before the new calls")

    harness = StreamHarness(spark, tmp_path, tracking.derive_port_calls, "cargo_events")
    harness.deliver([make_event(str(day), 24 * day) for day in range(100)])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(merge, "append_rows", simulate_failure)
        harness.deliver([make_event("extends", 24 * 101), make_event("new", 24 * 200)])
    harness.start().awaitTermination()
    calls = rows(
        tracking.read_port_calls(spark, harness.path),
        "call_start",
        "call_end",
        "messages",
    )
    assert calls == [(at(0), at(24 * 101), 101), (at(24 * 200), at(24 * 200), 1)]


def test_duplicate_cases_and_delays_produce_one_match(spark, tmp_path):
    case = {"case_id": "c", "booking_id": "b", "created_date": "2024-01-30"}
    for entity, record in {
        "cases": case,
        "cargo_events": make_event("e", 1, delay_hours=1),
    }.items():
        (tmp_path / entity).mkdir()
        for file_index in range(64):
            table = arrow_table(ENTITY_COLUMNS[entity], [record])
            pq.write_table(table, tmp_path / entity / f"{file_index}.parquet")
    harness = StreamHarness(
        spark, tmp_path, tracking.match_cases_to_delays, "cases", "cargo_events"
    )
    with default_settings(spark, {"spark.sql.files.minPartitionNum": "64"}):
        query = harness.start()
        query.awaitTermination()
    join_operator, *dedup_operators = query.recentProgress[0].stateOperators
    assert (join_operator.operatorName, join_operator.numRowsTotal) == (
        "symmetricHashJoin",
        8 + 1,
    )
    assert sorted(operator.numRowsTotal for operator in dedup_operators) == [
        1,
        1,
        64,
        64,
    ]
    assert spark.read.parquet(harness.path).count() == 1


def test_quality_gate_publishes_only_valid_rows_and_logs_each_batch_once(
    spark, tmp_path
):
    def make_booking(
        booking_id: str, extracted_at: str, teu: int | None, year: str = "2024"
    ) -> dict:
        attributes = {"booking_date": f"{year}-01-01T00:00:00Z", "teu_count": teu}
        return {"booking_id": booking_id, "_extracted_at": extracted_at, **attributes}

    harness = StreamHarness(spark, tmp_path, gate.gate_bookings, "bookings")
    harness.deliver(
        [
            make_booking("a", "1", 5),
            make_booking("b", "1", 0, "2019"),
            make_booking("c", "1", 0, ""),
        ]
        * 2
    )
    harness.deliver(
        [
            make_booking("a", "2", 0),
            make_booking("b", "2", None),
            make_booking("c", "1", 0, ""),
        ]
    )
    harness.crash_before_commit()
    tables = gate.GatedBookings(spark, harness.path)
    assert rows(tables.published.read(), "booking_id", "teu_count") == [
        ("a", 5),
        ("b", None),
    ]
    assert rows(tables.quarantine.read(), "booking_id", "failed_check") == [
        ("a", "positive_teu_count"),
        ("b", "date_sk_in_dim_date"),
        ("c", "no_null_booking_date"),
    ]
    log_rows = rows(tables.read_log(), "batch_id", "check_name", "actual_value")
    assert [failed_count for _, _, failed_count in log_rows] == [
        "1",
        "1",
        "0",
        "0",
        "1",
        "1",
    ]


def test_cases_and_delays_match_regardless_of_arrival_order(spark, tmp_path):
    def make_case(case_id: str, created_date: str) -> dict:
        return {"case_id": case_id, "booking_id": "b", "created_date": created_date}

    harness = StreamHarness(
        spark, tmp_path, tracking.match_cases_to_delays, "cases", "cargo_events"
    )
    delay = make_event("delay", 23, delay_hours=1)
    harness.deliver(
        [make_case("same day", "2024-01-30"), make_case("before", "2024-01-29")], []
    )
    harness.deliver([], [delay, make_event("on time", 1, delay_hours=0)])
    harness.deliver(
        [make_case("week", "2024-02-06"), make_case("too late", "2024-02-07")], [delay]
    )
    assert rows(
        spark.read.parquet(harness.path), "case_id", "event_id", "days_after"
    ) == [
        ("same day", "delay", 0),
        ("week", "delay", 7),
    ]


def test_query_stays_active_with_trigger_interval(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, tracking.track_bookings, "cargo_events")
    harness.deliver([make_event("a", 0)])
    query = harness.start("100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
