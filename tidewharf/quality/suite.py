"""The suite of 42 data quality checks for a load: 21 on bronze, 11 on silver and 10 on gold."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from tidewharf.model.cleaning import HIGHEST_RATING, LOWEST_RATING, UNKNOWN_CARGO
from tidewharf.model.histories import ACCOUNTS, PORTS, VESSELS
from tidewharf.operators.frames import with_label_columns, union_all
from tidewharf.operators.history import HistorySpec
from tidewharf.plans.catalog import TableSource, bronze_table, layer_name, short_name
from tidewharf.plans.run import Run, Settings
from tidewharf.plans.warehouse import Warehouse, read_tables
from tidewharf.quality import checks
from tidewharf.quality.checks import WARNING, Check
from tidewharf.session import cut_lineage
from tidewharf.sources.schemas import ENTITIES

# The minimum row count expected in a complete extract of each entity.
MINIMUM_ROWS = {
    "users": 50,
    "ports": 15,
    "vessels": 40,
    "accounts": 300,
    "contacts": 500,
    "contracts": 400,
    "bookings": 1500,
    "cargo_events": 3000,
    "cases": 600,
}
REQUIRED_LINEAGE_COLUMNS = ("_bronze_ingested_at", "_source_object", "_source_path")
MAX_UNKNOWN_CARGO_PERCENT = 10
MIN_RESOLVED_PERCENT = 95

CheckFactory = Callable[[DataFrame], Iterator[Check]]


def check_bronze(
    layers: TableSource, minimum_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Check bronze row counts and lineage columns. ``minimum_rows`` overrides the thresholds."""
    minimums = {
        **MINIMUM_ROWS,
        **layers.run.settings.minimum_rows,
        **(minimum_rows or {}),
    }
    return _run_checks(
        layers, {bronze_table(e): partial(_landed, e, minimums[e]) for e in ENTITIES}
    )


def check_silver(layers: TableSource) -> DataFrame:
    """Check cleaning results, booking id uniqueness and SCD2 integrity."""
    return _run_checks(
        layers,
        {
            "silver.bookings": _cleaned_booking_checks,
            "silver.dim_accounts": partial(
                _account_history_checks, layers.run.settings
            ),
            "silver.dim_vessels": partial(_scd2_checks, VESSELS, "entities"),
            "silver.dim_ports": partial(_scd2_checks, PORTS, "entities"),
            "silver.contracts": _cleaned_contract_checks,
            "silver.cases": _cleaned_case_checks,
        },
    )


def check_gold(layers: TableSource) -> DataFrame:
    """Check fact grain, dimension key resolution, measure ranges and date dimension coverage."""
    bookings = layers.read("gold.fact_bookings")
    dim_date = layers.read("gold.dim_date")
    return _run_checks(
        layers,
        {
            "gold.fact_bookings": _booking_fact_checks,
            "gold.fact_cargo_events": partial(_grain_checks, "event_id"),
            "gold.fact_cases": _case_fact_checks,
            "gold.dim_date": partial(_calendar_checks, layers.run.settings),
        },
        {"gold.fact_bookings": checks.with_parent_match(bookings, dim_date, "date_sk")},
    )


def run_and_log_checks(warehouse: Warehouse) -> DataFrame:
    """Check all stored layers using the run's settings, then log and return the results.

    Failed checks do not raise here, so failing runs are logged too. Pass the results to
    :func:`tidewharf.quality.checks.require_no_fatal` to abort on fatal failures.
    """
    combined = union_all(
        [check_bronze(warehouse), check_silver(warehouse), check_gold(warehouse)]
    )
    results = cut_lineage(to_log_rows(combined, warehouse.run))
    warehouse.log(results)
    return results


def to_log_rows(results: DataFrame, run: Run) -> DataFrame:
    """Add the run id and run timestamp to check results."""
    return with_label_columns(
        results, run_id=run.run_id, run_timestamp=run.run_timestamp
    )


def _run_checks(
    layers: TableSource,
    suite: Mapping[str, CheckFactory],
    table_overrides: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    tables = dict(table_overrides or {})
    tables |= read_tables(layers, [table for table in suite if table not in tables])

    def check_table(table: str) -> DataFrame:
        df = tables[table]
        return checks.run_checks(
            df, layer_name(table), short_name(table), list(suite[table](df))
        )

    return union_all(map(check_table, suite))


def _landed(entity: str, minimum: int, rows: DataFrame) -> Iterator[Check]:
    yield Check(
        "minimum_row_count",
        "The extract is not cut short",
        checks.at_least_rows(minimum),
        "rows",
    )
    yield Check("not_empty", "The extract has landed", checks.not_empty(), "rows")
    if entity == "bookings":
        for name in REQUIRED_LINEAGE_COLUMNS:
            yield Check(
                f"metadata_col_{name}",
                f"Rows carry {name}",
                checks.has_column(rows, name),
            )


def _cleaned_booking_checks(_: DataFrame) -> Iterator[Check]:
    yield Check(
        "no_null_cargo_type",
        "Missing cargo types were filled in",
        checks.no_nulls("cargo_type"),
        "null rows",
    )
    yield Check(
        "no_negative_teu",
        "Negative volumes were repaired",
        checks.within("teu_count", 0),
        "negative rows",
    )
    yield Check(
        "unknown_cargo_rate",
        "Few bookings lack a real cargo type",
        checks.share_at_most(
            col("cargo_type") == UNKNOWN_CARGO, MAX_UNKNOWN_CARGO_PERCENT
        ),
        "%",
        WARNING,
    )
    yield Check(
        "booking_id_unique",
        "No booking comes twice",
        checks.unique("booking_id"),
        "duplicate rows",
    )
    yield Check(
        "no_null_booking_date",
        "Every booking has a readable time",
        checks.no_nulls("booking_date"),
        "null rows",
    )


def _scd2_checks(spec: HistorySpec, noun: str, rows: DataFrame) -> Iterator[Check]:
    yield Check(
        "scd2_single_current_row",
        f"No {spec.key} has several current versions",
        checks.single_current_version(rows, spec.key),
        f"{noun} with duplicate current rows",
    )


def _account_history_checks(settings: Settings, rows: DataFrame) -> Iterator[Check]:
    yield from _scd2_checks(ACCOUNTS, "accounts", rows)
    yield Check(
        "scd2_valid_date_range",
        "Closed versions end after they start",
        checks.ends_after_start(
            "valid_from", "valid_to", allow_single_day=settings.allow_single_day
        ),
        "rows with invalid date range",
    )


def _cleaned_contract_checks(_: DataFrame) -> Iterator[Check]:
    yield Check(
        "end_date_after_start_date",
        "Freight contracts end after they start",
        checks.ends_after_start("start_date", "end_date"),
        "rows with invalid date range",
        WARNING,
    )


def _cleaned_case_checks(_: DataFrame) -> Iterator[Check]:
    yield Check(
        "customer_rating_range",
        "Ratings are on the scale",
        checks.within("customer_rating", LOWEST_RATING, HIGHEST_RATING),
        "out-of-range rows",
    )


def _grain_checks(id_column: str, _: DataFrame) -> Iterator[Check]:
    yield Check(
        "grain_integrity",
        f"The fact has one row per {id_column}",
        checks.unique(id_column),
        f"duplicate {id_column}s",
    )


def _booking_fact_checks(rows: DataFrame) -> Iterator[Check]:
    yield from _grain_checks("booking_id", rows)
    yield Check(
        "account_sk_resolution",
        "Nearly all bookings find an account version",
        checks.share_at_least(isnotnull("account_sk"), MIN_RESOLVED_PERCENT),
        "%",
        WARNING,
    )
    yield Check(
        "no_negative_revenue",
        "No booking reduces revenue",
        checks.within("total_revenue_usd", 0),
        "rows with negative revenue",
    )
    yield Check(
        "date_sk_in_dim_date",
        "The calendar holds every booking day",
        checks.foreign_key("date_sk"),
        "unmatched date_sk values",
    )
    yield Check(
        "positive_teu_count",
        "Every known volume is at least one TEU",
        checks.within("teu_count", 1),
        "rows with zero or negative TEU",
    )
    yield Check(
        "revenue_reasonableness",
        "There is revenue to report",
        checks.positive_total("total_revenue_usd"),
        "USD",
    )


def _case_fact_checks(rows: DataFrame) -> Iterator[Check]:
    yield from _grain_checks("case_id", rows)
    yield Check(
        "non_negative_resolution_days",
        "No case took less than no time",
        checks.within("resolution_days", 0),
        "rows with negative resolution days",
    )


def _calendar_checks(settings: Settings, _: DataFrame) -> Iterator[Check]:
    yield Check(
        "no_date_gaps",
        "The calendar has a row for every day",
        checks.one_row_per_day(*settings.calendar),
        "rows",
    )
