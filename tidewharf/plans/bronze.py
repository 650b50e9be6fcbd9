"""Ingest landing CSV files into bronze tables, preserving raw values and adding lineage columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from tidewharf.functions.measures import total
from tidewharf.operators.frames import with_label_columns, union_all
from tidewharf.plans.catalog import TableSource, bronze_table
from tidewharf.plans.warehouse import Warehouse
from tidewharf.session import run_concurrently
from tidewharf.sources.landing import add_lineage, extract_name, read_landing
from tidewharf.sources.schemas import ENTITIES, ENTITY_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestionOutcome:
    """The result of ingesting one entity."""

    entity: str
    rows_read: int | None = None
    rows_stored: int | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        """SUCCESS or FAILED."""
        return "SUCCESS" if self.error is None else "FAILED"


class IngestionFailed(RuntimeError):
    """Raised when any entity fails to load into bronze. ``outcomes`` also includes successes."""

    def __init__(self, outcomes: Sequence[IngestionOutcome]) -> None:
        super().__init__(
            "; ".join(f"{o.entity}: {o.error}" for o in outcomes if o.error)
        )
        self.outcomes = outcomes


def ingest(
    landing_dir: str, warehouse: Warehouse, entities: Sequence[str] = ENTITIES
) -> list[IngestionOutcome]:
    """Overwrite the entities' bronze tables, except those maintained by a stream.

    One entity's failure does not stop the others. :class:`IngestionFailed` is raised after all
    outcomes have been logged, so that no downstream step reads a stale table.
    """
    outcomes = run_concurrently(
        warehouse.spark, partial(_try_ingest_entity, landing_dir, warehouse), entities
    )
    for outcome in outcomes:
        log.info("%s %s", outcome.status, outcome)
    if any(outcome.error for outcome in outcomes):
        raise IngestionFailed(outcomes)
    return outcomes


def _try_ingest_entity(
    landing_dir: str, warehouse: Warehouse, entity: str
) -> IngestionOutcome:
    try:
        return _ingest_entity(landing_dir, warehouse, entity)
    except Exception as error:
        log.exception("ingesting %s failed", entity)
        return IngestionOutcome(entity, error=f"{type(error).__name__}: {error}")


def _ingest_entity(
    landing_dir: str, warehouse: Warehouse, entity: str
) -> IngestionOutcome:
    if warehouse.is_streamed(bronze_table(entity)):
        return IngestionOutcome(
            entity, rows_stored=warehouse.read(bronze_table(entity)).count()
        )
    check_header = warehouse.run.settings.check_header
    raw_df = read_landing(
        warehouse.spark, landing_dir, entity, check_header=check_header
    )
    df = add_lineage(raw_df, entity, lit(warehouse.run.started_at))
    observation = Observation()
    warehouse.write(
        bronze_table(entity), df.observe(observation, count("*").alias("rows"))
    )
    rows_stored = warehouse.read(bronze_table(entity)).count()

    # Counting during the write avoids a second scan of the CSV files. Retried tasks double-count
    # their rows, though, so confirm any mismatch with a full count before reporting it.
    rows_read = (
        rows_stored
        if _get_observed_row_count(observation) == rows_stored
        else raw_df.count()
    )
    error = (
        None
        if rows_read == rows_stored
        else f"read {rows_read} rows but stored {rows_stored}"
    )
    return IngestionOutcome(entity, rows_read, rows_stored, error)


def _get_observed_row_count(observation: Observation) -> int | None:
    """Return the observed row count, or None if Spark pruned an empty scan and reported none."""
    try:
        return observation.get.get("rows")
    except Py4JJavaError:
        return None


def summarise_ingestion(
    warehouse: Warehouse, outcomes: Sequence[IngestionOutcome]
) -> DataFrame:
    """Return each entity's status, rows read and stored, and bronze extract and null counts."""
    return union_all(
        with_label_columns(
            _compute_bronze_stats(warehouse, outcome),
            entity=outcome.entity,
            status=outcome.status,
            rows_read=lit(outcome.rows_read).cast("long"),
            rows_stored=lit(outcome.rows_stored).cast("long"),
        )
        for outcome in outcomes
    )


def _compute_bronze_stats(warehouse: Warehouse, outcome: IngestionOutcome) -> DataFrame:
    if outcome.rows_stored is None:
        null_long = lit(None).cast("long")
        one_row = warehouse.spark.range(1, numPartitions=1)
        return one_row.select(
            null_long.alias("extracts"), null_long.alias("null_values")
        )
    null_count = sum(
        isnull(name).cast("int") for name in ENTITY_COLUMNS[outcome.entity]
    )
    return (
        warehouse.read(bronze_table(outcome.entity))
        .groupBy("_source_path")
        .agg(F.sum(null_count).alias("nulls"))
        .agg(
            count_distinct(extract_name(col("_source_path"))).alias("extracts"),
            total("nulls").alias("null_values"),
        )
    )


def read_bronze_with_extract_name(source: TableSource, entity: str) -> DataFrame:
    """Read an entity's bronze rows, adding each row's extract name as ``source_file``."""
    return source.read(bronze_table(entity)).select(
        *ENTITY_COLUMNS[entity],
        "_source_object",
        extract_name(col("_source_path")).alias("source_file"),
    )
