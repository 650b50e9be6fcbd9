"""Warehouse catalog: the inputs, transformation and storage layout of each table.

Tables are named ``layer.name``. A derived table is a function of its input tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidewharf.model import dimensions, facts
from tidewharf.model.cleaning import clean_entity
from tidewharf.model.histories import HISTORIES
from tidewharf.model.screening import deduplicate_valid_rows
from tidewharf.operators.history import HistorySpec, build_history
from tidewharf.plans.run import Run, Settings
from tidewharf.sources.landing import LINEAGE_COLUMNS
from tidewharf.sources.schemas import ENTITIES

SILVER_TIMESTAMP_COLUMN = "_silver_cleaned_at"
GOLD_TIMESTAMP_COLUMN = "_gold_created_at"
AUDIT_COLUMNS = (*LINEAGE_COLUMNS, SILVER_TIMESTAMP_COLUMN, GOLD_TIMESTAMP_COLUMN)

BOOKING_MONTH = ("booking_year", "booking_month")
BRONZE_PARTITIONS = {
    "users": ("department",),
    "accounts": ("region",),
    "contracts": ("status",),
    "bookings": ("booking_status",),
    "cases": ("status",),
}
SILVER_PARTITIONS = {
    "accounts": ("region",),
    "contracts": ("status",),
    "bookings": BOOKING_MONTH,
    "cargo_events": ("event_date",),
    "cases": ("status",),
}


class TableSource(Protocol):
    """Interface for reading tables from a stored warehouse or raw extracts."""

    spark: SparkSession
    run: Run

    def read(self, table: str) -> DataFrame:
        """Read the table named ``layer.name``."""


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Bronze tables are ingested, so they have no ``derive`` function.

    ``keeps_layout`` declares that the first input's partitioning is preserved, so that a rebuild
    from stored tables can write one output file per input file, without a shuffle.

    ``few_partitions`` declares that the partition columns have low cardinality, such as status,
    region or month. Each task then writes its own file per partition, avoiding a shuffle on write.
    """

    inputs: tuple[str, ...] = ()
    derive: Callable[..., DataFrame] | None = None
    uses_today: bool = False
    uses_settings: bool = False
    drop: tuple[str, ...] = ()
    stamp: str | None = None
    partition_by: tuple[str, ...] = ()
    identity: str | None = None
    keeps_layout: bool = False
    few_partitions: bool = False

    def build(
        self, source: TableSource, overrides: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Build the table from its inputs, reading any not in ``overrides`` from ``source``."""
        overrides = overrides or {}
        inputs = [
            overrides[name] if name in overrides else source.read(name)
            for name in self.inputs
        ]
        args = inputs or [source.spark]
        kwargs = {"today": source.run.today} if self.uses_today else {}
        if self.uses_settings:
            kwargs["settings"] = source.run.settings
        df = self.derive(*args, **kwargs).drop(*self.drop)
        return (
            df.withColumn(self.stamp, lit(source.run.started_at)) if self.stamp else df
        )


def bronze_table(entity: str) -> str:
    """Return the table name for the entity's raw rows."""
    return f"bronze.{entity}"


def silver_table(entity: str) -> str:
    """Return the table name for the entity's cleaned rows."""
    return (
        f"silver.{entity}_all_versions" if entity in HISTORIES else f"silver.{entity}"
    )


def history_table(entity: str) -> str:
    """Return the table name for the entity's SCD Type 2 history."""
    return f"silver.dim_{entity}"


def quarantine_table(entity: str) -> str:
    """Return the table name for the entity's rows rejected by a deduplicating load."""
    return f"quarantine.rejected_{entity}"


def layer_name(table: str) -> str:
    """``gold`` for ``gold.dim_date``."""
    return table.partition(".")[0]


def short_name(table: str) -> str:
    """``dim_date`` for ``gold.dim_date``."""
    return table.partition(".")[2]


def _build_silver(
    entity: str, raw: DataFrame, today: date, settings: Settings
) -> DataFrame:
    cleaned = clean_entity(entity, raw, today)
    return (
        deduplicate_valid_rows(entity, cleaned, settings.calendar)
        if settings.deduplicate
        else cleaned
    )


def _build_date_dimension(spark: SparkSession, settings: Settings) -> DataFrame:
    return dimensions.dim_date(spark, *settings.calendar)


def _build_history_table(spec: HistorySpec, states: DataFrame) -> DataFrame:
    return build_history(states, spec).select(*spec.columns)


BRONZE = {
    bronze_table(entity): TableSpec(
        partition_by=BRONZE_PARTITIONS.get(entity, ()), few_partitions=True
    )
    for entity in ENTITIES
}

SILVER = {
    silver_table(entity): TableSpec(
        (bronze_table(entity),),
        partial(_build_silver, entity),
        uses_today=True,
        uses_settings=True,
        drop=tuple(name for name in LINEAGE_COLUMNS if name != "_source_object"),
        stamp=SILVER_TIMESTAMP_COLUMN,
        partition_by=SILVER_PARTITIONS.get(entity, ()),
        keeps_layout=SILVER_PARTITIONS.get(entity) == BRONZE_PARTITIONS.get(entity),
        few_partitions=entity != "cargo_events",
    )
    for entity in ENTITIES
}

HISTORY = {
    history_table(entity): TableSpec(
        (silver_table(entity),),
        partial(_build_history_table, spec),
        stamp=SILVER_TIMESTAMP_COLUMN,
    )
    for entity, spec in HISTORIES.items()
}

_gold_table_spec = partial(TableSpec, stamp=GOLD_TIMESTAMP_COLUMN)

DIMENSIONS = {
    "gold.dim_date": TableSpec(derive=_build_date_dimension, uses_settings=True),
    "gold.dim_account": _gold_table_spec(
        ("silver.dim_accounts",), dimensions.dim_account
    ),
    "gold.dim_vessel": _gold_table_spec(
        ("silver.dim_vessels",), dimensions.dim_vessel, uses_today=True
    ),
    "gold.dim_port": _gold_table_spec(("silver.dim_ports",), dimensions.dim_port),
    "gold.dim_contract": _gold_table_spec(
        ("silver.contracts",),
        dimensions.dim_contract,
        uses_today=True,
        drop=AUDIT_COLUMNS,
    ),
    "gold.dim_user": _gold_table_spec(
        ("silver.users",), dimensions.dim_user, drop=AUDIT_COLUMNS
    ),
}

FACTS = {
    "gold.fact_bookings": _gold_table_spec(
        ("silver.bookings", "gold.dim_account", "gold.dim_vessel", "gold.dim_port"),
        facts.fact_bookings,
        partition_by=BOOKING_MONTH,
        identity="booking_fact_sk",
        few_partitions=True,
    ),
    "gold.fact_cargo_events": _gold_table_spec(
        ("silver.cargo_events", "gold.dim_vessel", "gold.dim_port"),
        facts.fact_cargo_events,
        partition_by=("event_date",),
        identity="event_fact_sk",
        # Vessel and port dimensions do not grow with event volume, so lookups never shuffle events.
        keeps_layout=True,
    ),
    "gold.fact_cases": _gold_table_spec(
        ("silver.cases", "gold.dim_account"),
        facts.fact_cases,
        partition_by=("status",),
        identity="case_fact_sk",
        few_partitions=True,
    ),
}

# In build order. The tables of a stage depend only on those of earlier stages.
STAGES = (BRONZE, SILVER, HISTORY, DIMENSIONS, FACTS)
TABLES = {name: table for stage in STAGES for name, table in stage.items()}

# The only table that is appended to rather than overwritten.
QUALITY_LOG = "gold.dq_results_log"

# Target gold table for each entity. Contacts are only loaded as far as silver.
GOLD_TABLES = {
    "users": "gold.dim_user",
    "ports": "gold.dim_port",
    "vessels": "gold.dim_vessel",
    "accounts": "gold.dim_account",
    "contracts": "gold.dim_contract",
    "bookings": "gold.fact_bookings",
    "cargo_events": "gold.fact_cargo_events",
    "cases": "gold.fact_cases",
}
DIMENSION_KEYS = {
    "gold.dim_date": "date_sk",
    "gold.dim_account": "account_sk",
    "gold.dim_vessel": "vessel_sk",
    "gold.dim_port": "port_sk",
    "gold.dim_contract": "contract_id",
    "gold.dim_user": "user_id",
}
FACT_GRAINS = {
    "gold.fact_bookings": "booking_id",
    "gold.fact_cargo_events": "event_id",
    "gold.fact_cases": "case_id",
}
