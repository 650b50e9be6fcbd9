"""End-to-end tests from landing CSVs to a validated star schema, including failure handling."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql.functions import expr, lit

from tests.awkward import EDGE_CASE_STRINGS
from tests.support import get_physical_plan, rows, write_csv
from tidewharf import cli
from tidewharf.jobs import history, revenue
from tidewharf.plans import bronze, catalog, load
from tidewharf.plans.warehouse import Warehouse
from tidewharf.quality import integrity
from tidewharf.quality.checks import QualityGateError
from tidewharf.quality.suite import MINIMUM_ROWS
from tidewharf.reports.calendar import bookings_between
from tidewharf.session import default_settings
from tidewharf.sources.landing import LINEAGE_COLUMNS, read_landing
from tidewharf.sources.schemas import id_column

TODAY = date(2025, 1, 1)

# Bookings for account 0, which is Bronze from 2022-03-01 and Gold from 2023-06-15.
SAMPLE_BOOKINGS = [
    ("2022-02-28T12:00:00Z", "Completed", "10.00"),
    ("2023-06-14T23:59:59Z", "Completed", "20.00"),
    ("2023-06-15T00:00:00Z", " completed", "40.00"),
    ("2023-06-20T08:00:00Z", "CANCELLED", "80.00"),
    ("2023-06-21T08:00:00Z", "Completed", "-5.00"),
    ("2023-06-22T08:00:00Z", None, "160.00"),
]
EXPECTED_REPORT = [
    (None, "Feb 2022", Decimal("10.00"), 1),
    ("Bronze", "Jun 2023", Decimal("20.00"), 1),
    ("Gold", "Jun 2023", Decimal("40.00"), 2),
]
REPORT_COLUMNS = ("account_tier", "month_year_label", "total_revenue", "booking_count")


def write_valid_extracts(landing: Path) -> None:
    """Write synthetic extracts with the minimum row counts that pass all quality checks."""
    defaults = {
        "account_id": "0",
        "account_tier": "Bronze",
        "last_modified_date": "2022-03-01",
        "booking_date": "2023-01-01T00:00:00Z",
        "booking_status": "Cancelled",
        "cargo_type": "Dry Goods",
    }
    for entity, row_count in MINIMUM_ROWS.items():
        records = [defaults | {id_column(entity): str(n)} for n in range(row_count)]
        for record, booking in zip(records, SAMPLE_BOOKINGS):
            record.update(
                zip(("booking_date", "booking_status", "total_revenue_usd"), booking)
            )
        write_csv(landing / entity / f"{entity}_full.csv", entity, records)


def write_tier_change(landing: Path) -> None:
    change = {
        "account_id": "0",
        "account_tier": "GOLD",
        "last_modified_date": "2023-06-15",
        "_extracted_at": "2024-02-01T00:00:00Z",
    }
    write_csv(landing / "accounts" / "accounts_changes.csv", "accounts", [change])


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> tuple[Warehouse, load.LoadReport]:
    landing = tmp_path_factory.mktemp("landing")
    root = str(tmp_path_factory.mktemp("warehouse"))
    write_valid_extracts(landing)
    write_tier_change(landing)
    return Warehouse(spark, root), load.load_warehouse(spark, str(landing), root, TODAY)


def test_valid_load_writes_31_tables_and_passes_42_checks(loaded):
    warehouse, report = loaded
    assert [step.status for step in report.steps] == ["SUCCESS"] * 6
    assert all(step.seconds > 0 for step in report.steps)
    inventory = rows(
        load.build_load_inventory(warehouse, report.run_id),
        "checks",
        "warnings",
        "fatals",
    )
    assert len(inventory) == 31
    assert [sum(column) for column in zip(*inventory)] == [42, 0, 0]


@pytest.mark.parametrize(
    "job", [revenue.revenue_by_tier_month, revenue.revenue_from_star_schema]
)
def test_revenue_is_attributed_to_tier_at_booking_time(spark, loaded, job):
    assert rows(job(spark, loaded[0].root), *REPORT_COLUMNS) == EXPECTED_REPORT


def test_star_schema_report_reads_only_gold_tables(spark, loaded):
    input_files = revenue.revenue_from_star_schema(spark, loaded[0].root).inputFiles()
    assert input_files
    assert all("/gold/" in path for path in input_files)


def test_each_layer_has_expected_audit_columns(loaded):
    def get_audit_columns(table: str) -> list[str]:
        return [
            name
            for name in loaded[0].read(table).columns
            if name in catalog.AUDIT_COLUMNS
        ]

    assert get_audit_columns("bronze.cases") == list(LINEAGE_COLUMNS)
    assert get_audit_columns("silver.cases") == ["_source_object", "_silver_cleaned_at"]
    assert get_audit_columns("gold.dim_account") == [
        "_silver_cleaned_at",
        "_gold_created_at",
    ]
    assert (
        get_audit_columns("gold.dim_user")
        == get_audit_columns("gold.fact_cases")
        == ["_gold_created_at"]
    )
    assert get_audit_columns("gold.dim_date") == []


def test_date_range_filter_prunes_month_partitions(loaded):
    bookings, dim_date = map(loaded[0].read, ["silver.bookings", "gold.dim_date"])
    result = bookings_between(bookings, dim_date, date(2023, 6, 14), date(2023, 6, 15))
    assert rows(result, "booking_id", "day_name") == [
        ("1", "Wednesday"),
        ("2", "Thursday"),
    ]
    assert re.search(
        r"PartitionFilters: \[[^]]*booking_year[^]]*booking_month",
        get_physical_plan(result),
    )


def test_cli_runs_job_against_warehouse(spark, loaded, tmp_path):
    command = [
        "run",
        "accounts_as_of",
        "--source",
        loaded[0].root,
        "--set",
        "day=2023-06-14",
    ]
    assert cli.main([*command, "--output", str(tmp_path / "result")]) == 0
    result = spark.read.parquet(str(tmp_path / "result"))
    assert rows(result.filter("account_id = '0'"), "account_tier") == [("Bronze",)]
    with pytest.raises(SystemExit, match="options of accounts_as_of"):
        cli.main([*command, "--set", "night=1"])


def test_load_runs_only_selected_steps_on_existing_tables(spark, loaded):
    report = load.load_warehouse(
        spark, "unused", loaded[0].root, TODAY, ["gold_dimensions"]
    )
    assert [step.step for step in report.steps if step.status != "SKIPPED"] == [
        "gold_dimensions"
    ]
    with pytest.raises(ValueError, match="unknown steps"):
        load.load_warehouse(spark, "unused", loaded[0].root, TODAY, ["platinum"])


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_fact_clustering_is_independent_of_broadcast_threshold(
    spark, loaded, threshold
):
    class ClusteringCheckWarehouse(Warehouse):
        def write(self, table, df, clustered=False):
            assert clustered == (table == "gold.fact_cargo_events")

    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        ClusteringCheckWarehouse(spark, loaded[0].root).refresh(catalog.FACTS)


def test_cli_diff_reconciles_warehouse_and_external_tables(spark, loaded, tmp_path):
    external_path = str(tmp_path / "theirs")
    output_path = str(tmp_path / "result")
    overrides = {
        "booking_date": expr("if(booking_id = '1', NULL, booking_date)"),
        "booking_status": expr("if(booking_id = '1', 'Completed ', booking_status)"),
        "booking_id": expr("if(booking_id = '9', 'other', booking_id)"),
        "_extracted_at": lit("ignored"),
    }
    bookings = loaded[0].read("silver.bookings").drop(*catalog.AUDIT_COLUMNS)
    bookings.withColumns(overrides).write.partitionBy("booking_year").parquet(
        external_path
    )
    command = [
        "diff",
        "silver.bookings",
        "--warehouse",
        loaded[0].root,
        "--external",
        external_path,
    ]
    command += [
        "--key",
        "booking_id",
        "--ignore",
        "_extracted_at",
        "--output",
        output_path,
    ]
    assert cli.main(command) == 0
    assert rows(spark.read.parquet(output_path)) == [
        ("1", "changed", "booking_date", None, "2023-06-14T23:59:59Z"),
        ("1", "changed", "booking_status", "Completed ", "Completed"),
        ("9", "only_warehouse", None, None, None),
        ("other", "only_external", None, None, None),
    ]


def test_jobs_identify_change_extracts_from_bronze_lineage(spark, loaded):
    versions = history.account_versions_lookup(spark, loaded[0].root)
    assert rows(versions, "account_id", "account_tier") == [
        ("0", "Bronze"),
        ("0", "Gold"),
    ]
    assert rows(
        history.account_versions_lookup(spark, loaded[0].root, ["7"]), "is_current"
    ) == [(True,)]


def test_surrogate_key_collision_raises_error(spark, loaded, tmp_path):
    corrupt_warehouse = Warehouse(spark, str(tmp_path))
    ports = loaded[0].read("silver.dim_ports")
    corrupt_warehouse.write("silver.dim_ports", ports.withColumn("port_sk", lit(1)))
    with pytest.raises(integrity.SurrogateKeyCollision):
        integrity.verify_history(corrupt_warehouse, "ports")


def test_failed_step_skips_downstream_steps_and_rerun_recovers(spark, tmp_path):
    landing = tmp_path / "landing"
    root = tmp_path / "warehouse"

    class DiskFullWarehouse(Warehouse):
        def write(self, table, *args):
            if table == "gold.dim_port":
                raise OSError("no space left")
            super().write(table, *args)

    write_valid_extracts(landing)
    with pytest.raises(load.LoadFailed) as exc_info:
        load.run_load(str(landing), DiskFullWarehouse(spark, str(root)))
    steps = exc_info.value.report.steps
    assert [step.status for step in steps] == ["SUCCESS"] * 3 + ["FAILED"] + [
        "SKIPPED"
    ] * 2
    assert steps[3].error == "OSError: no space left"
    assert not [*root.glob("gold/fact_*"), *root.glob("gold/dq_*")]

    write_tier_change(landing)
    load.load_warehouse(spark, str(landing), str(root), TODAY)
    assert (
        rows(revenue.revenue_from_star_schema(spark, str(root)), *REPORT_COLUMNS)
        == EXPECTED_REPORT
    )

    write_csv(landing / "cases" / "again.csv", "cases", [{"case_id": "0"}])
    with pytest.raises(
        load.LoadFailed, match="grain_integrity: expected 0, found 1"
    ) as exc_info:
        load.load_warehouse(spark, str(landing), str(root), TODAY)
    assert isinstance(exc_info.value.__cause__, QualityGateError)
    warehouse = Warehouse(spark, str(root))
    assert warehouse.read("gold.fact_bookings").count() == MINIMUM_ROWS["bookings"]
    assert warehouse.read(catalog.QUALITY_LOG).count() == 2 * 42

    assert cli.main(["check", "--warehouse", str(root)]) == 1
    assert warehouse.read(catalog.QUALITY_LOG).count() == 3 * 42


def test_missing_directory_fails_ingestion_after_other_entities_load(spark, tmp_path):
    write_csv(tmp_path / "landing/users/users_full.csv", "users", [{"user_id": "u"}])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(
        bronze.IngestionFailed, match="ports: .*PATH_NOT_FOUND"
    ) as exc_info:
        bronze.ingest(str(tmp_path / "landing"), warehouse, ["ports", "users"])
    assert rows(bronze.summarise_ingestion(warehouse, exc_info.value.outcomes)) == [
        ("ports", "FAILED", None, None, None, None),
        ("users", "SUCCESS", 1, 1, 1, 9),
    ]


def test_bronze_row_count_mismatch_fails_ingestion(spark, tmp_path):
    class RowDroppingWarehouse(Warehouse):
        def write(self, table, df):
            super().write(table, df.filter("user_id = 'a'"))

    write_csv(
        tmp_path / "users/users_full.csv", "users", [{"user_id": "a"}, {"user_id": "b"}]
    )
    with pytest.raises(bronze.IngestionFailed, match="read 2 rows but stored 1"):
        bronze.ingest(
            str(tmp_path),
            RowDroppingWarehouse(spark, str(tmp_path / "warehouse")),
            ["users"],
        )


def test_bronze_preserves_raw_values_and_file_names(spark, tmp_path):
    values = [value for value in EDGE_CASE_STRINGS if "\n" not in value]
    records = [
        {"account_id": "a", "account_name": value, "region": value} for value in values
    ]
    names_by_path = {
        "a+b 100%.csv": "a+b 100%.csv",
        "extract=big%3A1.csv/part-0.csv": "big:1.csv",
    }
    for path in names_by_path:
        write_csv(tmp_path / "accounts" / path, "accounts", records)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    bronze.ingest(str(tmp_path), warehouse, ["accounts"])
    actual = rows(
        bronze.read_bronze_with_extract_name(warehouse, "accounts"),
        "account_name",
        "region",
        "source_file",
    )
    assert set(actual) == {
        (v or None, v or None, name) for v in values for name in names_by_path.values()
    }


def test_header_mismatch_raises_only_when_check_is_enabled(spark, tmp_path):
    path = tmp_path / "users/users_full.csv"
    write_csv(path, "users", [{"user_id": "u"}])
    path.write_text(path.read_text().replace("user_id", "employee"))
    assert rows(read_landing(spark, str(tmp_path), "users"), "user_id") == [("u",)]
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_landing(spark, str(tmp_path), "users", check_header=True).collect()


def test_count_rows_by_step_reads_tables_concurrently(spark, loaded):
    read_barrier = Barrier(len(catalog.FACTS), timeout=20)

    class BarrierWarehouse(Warehouse):
        def read(self, table):
            read_barrier.wait()
            return super().read(table)

    row_counts = load.count_rows_by_step(
        BarrierWarehouse(spark, loaded[0].root), ["gold_facts"]
    )
    expected_count = sum(
        MINIMUM_ROWS[entity] for entity in ("bookings", "cargo_events", "cases")
    )
    assert rows(row_counts) == [("gold_facts", expected_count)]
