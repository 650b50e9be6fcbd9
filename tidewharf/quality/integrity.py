"""Key integrity diagnostics: duplicate keys, orphan keys and unresolved dimension lookups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    isnull,
    lit,
    struct,
)

from tidewharf.functions.labels import first_match
from tidewharf.model.cleaning import fact_day
from tidewharf.model.histories import HISTORIES
from tidewharf.operators import keys
from tidewharf.operators.frames import with_label_columns, union_all
from tidewharf.operators.latest import EXTRACTED_AT
from tidewharf.plans.catalog import (
    TableSource,
    bronze_table,
    history_table,
    silver_table,
)
from tidewharf.plans.warehouse import Warehouse
from tidewharf.sources.schemas import ENTITIES, ENTITY_COLUMNS, id_column
from tidewharf.sources.tables import write_table

log = logging.getLogger(__name__)

# For each fact entity, maps its foreign key columns to the entities they reference.
FOREIGN_KEYS = {
    "bookings": {
        "account_id": "accounts",
        "contact_id": "contacts",
        "contract_id": "contracts",
        "vessel_id": "vessels",
        "origin_port_id": "ports",
        "destination_port_id": "ports",
        "owner_user_id": "users",
    },
    "cargo_events": {
        "booking_id": "bookings",
        "vessel_id": "vessels",
        "port_id": "ports",
    },
    "cases": {
        "account_id": "accounts",
        "contact_id": "contacts",
        "booking_id": "bookings",
        "owner_user_id": "users",
    },
}

# The dimension role of each foreign key column in point-in-time lookups.
LOOKUP_ROLES = {
    "account_id": "account",
    "vessel_id": "vessel",
    "origin_port_id": "origin_port",
    "destination_port_id": "dest_port",
    "port_id": "port",
}


class SurrogateKeyCollision(RuntimeError):
    """Two versions hashed to the same surrogate key, making joins from facts ambiguous."""


def verify_history(warehouse: Warehouse, entity: str) -> None:
    """Raise on SCD2 surrogate key collisions, and report ids with multiple current versions."""
    spec = HISTORIES[entity]
    table = history_table(entity)
    history = warehouse.read(table)
    if not keys.find_duplicate_keys(history, spec.surrogate_key).isEmpty():
        raise SurrogateKeyCollision(f"{spec.surrogate_key} is not unique in {table}")
    report_duplicates(
        warehouse, f"several_current_{entity}", history.filter("is_current"), spec.key
    )


def report_duplicates(
    warehouse: Warehouse, finding_name: str, df: DataFrame, key: str
) -> None:
    """Write all duplicate keys to ``findings.<finding_name>``, and log a warning if any exist."""
    table = f"findings.{finding_name}"
    write_table(keys.find_duplicate_keys(df, key), warehouse.path(table))
    if count := warehouse.read(table).count():
        log.warning(
            "repeated values of %s: %d, listed in %s", key, count, warehouse.path(table)
        )


def key_cardinality(layers: TableSource) -> DataFrame:
    """Compare the row count with the distinct id count for every bronze entity."""
    return union_all(
        with_label_columns(
            keys.compute_key_cardinality(
                layers.read(bronze_table(entity)).select(ENTITY_COLUMNS[entity]),
                id_column(entity),
                EXTRACTED_AT,
            ),
            table_name=entity,
            key_column=id_column(entity),
        )
        for entity in ENTITIES
    )


def duplicate_keys(layers: TableSource) -> DataFrame:
    """Return duplicate fact ids, and dimension ids with more than one current version.

    A fact table has exactly the same ids as its silver table, so they are counted in silver.
    """
    facts = {f"fact_{e}": (e, layers.read(silver_table(e))) for e in FOREIGN_KEYS}
    current_dims = {
        f"dim_{e}": (e, layers.read(history_table(e)).filter("is_current"))
        for e in HISTORIES
    }
    return union_all(
        with_label_columns(
            keys.find_duplicate_keys(df, id_column(entity)), table_name=table
        )
        for table, (entity, df) in (facts | current_dims).items()
    )


def orphan_keys(layers: TableSource) -> DataFrame:
    """Return the foreign keys in bronze fact entities that have no parent record.

    Each entity is scanned once for all its foreign keys, and once for its ids if it is a parent.
    """

    def read_fks(child: str) -> DataFrame:
        fk_structs = [
            struct(
                lit(column).alias("child_column"),
                lit(parent).alias("parent"),
                col(column).alias("key_value"),
            )
            for column, parent in FOREIGN_KEYS[child].items()
        ]
        df = layers.read(bronze_table(child)).select(inline(array(*fk_structs)))
        return with_label_columns(df, child_table=child)

    def read_pks(parent: str) -> DataFrame:
        df = layers.read(bronze_table(parent)).select(
            col(id_column(parent)).alias("key_value")
        )
        return with_label_columns(df, parent=parent)

    parents = sorted(
        {parent for columns in FOREIGN_KEYS.values() for parent in columns.values()}
    )
    fk_df = union_all(map(read_fks, FOREIGN_KEYS))
    pk_df = union_all(map(read_pks, parents))
    return keys.find_orphan_keys(fk_df, pk_df).select(
        "child_table", "child_column", "key_value", "child_rows"
    )


def report_days_outside_calendar(warehouse: Warehouse, bookings: DataFrame) -> None:
    """List the booking days that the calendar lacks in ``findings.days_outside_calendar``."""
    table = "findings.days_outside_calendar"
    booking_dates = bookings.select(fact_day("bookings").alias("full_date"))
    calendar_dates = warehouse.read("gold.dim_date").select("full_date")
    write_table(
        keys.find_orphan_keys(booking_dates, calendar_dates), warehouse.path(table)
    )
    if count := warehouse.read(table).count():
        log.warning(
            "booking days outside the calendar: %d, in %s", count, warehouse.path(table)
        )


def diagnose_unresolved_keys(layers: TableSource) -> DataFrame:
    """Count resolved rows, and unresolved rows by reason, for every point-in-time lookup.

    SCD2 histories have no gaps, so only the earliest effective date matters. Facts are
    pre-aggregated by id and date before the join, which reduces a hot key to one row per day.
    """
    effective_dates = union_all(
        layers.read(silver_table(entity)).select(
            lit(entity).alias("parent"),
            col(spec.key).alias("id"),
            col(spec.effective).alias("day"),
        )
        for entity, spec in HISTORIES.items()
    )
    start_dates = effective_dates.groupBy("parent", "id").agg(
        F.min("day").alias("first_day"), lit(True).alias("known")
    )
    lookup_counts = (
        union_all(_get_lookup_keys(layers, entity) for entity in FOREIGN_KEYS)
        .groupBy("fact_table", "lookup", "parent", "id", "day")
        .agg(F.count("*").alias("rows"))
    )
    reason = first_match(
        [
            (isnull("id"), "no_id"),
            (isnull("day"), "no_date"),
            (isnull("known"), "unknown_id"),
            (isnull("first_day"), "undated_history"),
            (col("day") < col("first_day"), "before_first_version"),
        ],
        "resolved",
    )
    return (
        lookup_counts.join(start_dates, ["parent", "id"], "left")
        .groupBy("fact_table", "lookup", reason.alias("reason"))
        .agg(
            F.sum("rows").alias("fact_rows"), count_distinct("id").alias("distinct_ids")
        )
    )


def _get_lookup_keys(layers: TableSource, entity: str) -> DataFrame:
    roles = [
        struct(
            lit(LOOKUP_ROLES[column]).alias("lookup"),
            lit(parent).alias("parent"),
            col(column).alias("id"),
        )
        for column, parent in FOREIGN_KEYS[entity].items()
        if parent in HISTORIES
    ]
    df = layers.read(silver_table(entity)).withColumn("day", fact_day(entity))
    return with_label_columns(
        df.select("day", inline(array(*roles))), fact_table=f"fact_{entity}"
    )
