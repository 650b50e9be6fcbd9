"""Load landing files into bronze, silver, history and gold tables, then run the quality checks.

In a full load, each step reads the output of earlier steps and overwrites its own tables. An
incremental load runs the same steps on new files only. Either can simply be rerun after an
interruption. Each run appends to the quality log.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tidewharf.model.cleaning import clean_entity
from tidewharf.model.histories import HISTORIES
from tidewharf.model.screening import get_rejected_rows
from tidewharf.operators.frames import union_all
from tidewharf.plans import catalog
from tidewharf.plans.bronze import ingest
from tidewharf.plans.delivery import IncrementalLoad
from tidewharf.plans.run import Run, Settings
from tidewharf.plans.summaries import count_table_rows
from tidewharf.plans.warehouse import Warehouse
from tidewharf.quality.checks import FATAL, WARNING, require_no_fatal
from tidewharf.quality.integrity import verify_history
from tidewharf.quality.readiness import require_extracts
from tidewharf.quality.suite import run_and_log_checks
from tidewharf.session import run_concurrently
from tidewharf.sources.schemas import ENTITIES, ENTITY_COLUMNS
from tidewharf.sources.tables import write_table

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

# Steps in execution order, mapped to their output tables.
STEP_TABLES = {
    "bronze_ingestion": tuple(catalog.BRONZE),
    "silver_cleaning": tuple(catalog.SILVER),
    "silver_scd2": tuple(catalog.HISTORY),
    "gold_dimensions": tuple(catalog.DIMENSIONS),
    "gold_facts": tuple(catalog.FACTS),
    "quality_checks": (catalog.QUALITY_LOG,),
}
STEPS = tuple(STEP_TABLES)


@dataclass(frozen=True)
class StepOutcome:
    """The status, duration and error message of one load step."""

    step_no: int
    step: str
    status: str
    seconds: float = 0.0
    error: str | None = None


@dataclass(frozen=True)
class LoadReport:
    """The outcome of each step in a load."""

    run_id: str
    steps: tuple[StepOutcome, ...]

    def __str__(self) -> str:
        lines = [
            f"{s.step_no} {s.step:<17} {s.status:<8} {s.seconds:7.1f}s {s.error or ''}".rstrip()
            for s in self.steps
        ]
        return "\n".join([f"load {self.run_id}", *lines])

    @property
    def status(self) -> str:
        """FAILED if a step failed or a check was fatal, otherwise SUCCESS."""
        return FAILED if any(step.status == FAILED for step in self.steps) else SUCCESS

    def to_json(self) -> str:
        """Serialise ``run_id``, ``status``, ``steps`` and ``duration_seconds`` for a scheduler."""
        steps = [asdict(step) for step in self.steps]
        payload = {"run_id": self.run_id, "status": self.status, "steps": steps}
        return json.dumps(
            payload | {"duration_seconds": sum(step.seconds for step in self.steps)}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per step."""
        return spark.createDataFrame(
            [(self.run_id, *astuple(step)) for step in self.steps],
            "run_id STRING, step_no INT, step STRING, status STRING, seconds DOUBLE, error STRING",
        )


class LoadFailed(RuntimeError):
    """Raised on a failed step or fatal check. ``report`` has the step, ``__cause__`` the error."""

    def __init__(self, report: LoadReport) -> None:
        super().__init__(str(report))
        self.report = report


def load_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    run_date: date | None = None,
    steps: Collection[str] = STEPS,
    settings: Settings | None = None,
) -> LoadReport:
    """Rebuild the warehouse from all landing files, as of ``run_date`` or today.

    Pass ``steps`` to rerun only those steps, using the existing output of the others.
    """
    return run_load(
        landing_dir, _open_warehouse(spark, warehouse_dir, run_date, settings), steps
    )


def update_warehouse(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    run_date: date | None = None,
    settings: Settings | None = None,
) -> LoadReport:
    """Incrementally update an existing warehouse from files that landed since the last load.

    Files are tracked by path, so landing files must be immutable. If there are no new files, only
    the quality checks run.
    """
    return run_update(
        landing_dir, _open_warehouse(spark, warehouse_dir, run_date, settings)
    )


def _open_warehouse(
    spark: SparkSession, root: str, run_date: date | None, settings: Settings | None
) -> Warehouse:
    return Warehouse(
        spark, root, Run(run_date or Run().today, settings=settings or Settings())
    )


def run_load(
    landing_dir: str, warehouse: Warehouse, steps: Collection[str] = STEPS
) -> LoadReport:
    """Run a full load's steps in order. A failure skips the rest and raises :class:`LoadFailed`."""
    if unknown_steps := set(steps) - set(STEPS):
        raise ValueError(
            f"unknown steps {sorted(unknown_steps)}; the steps are {STEPS}"
        )
    actions = {
        "bronze_ingestion": lambda: ingest(landing_dir, warehouse),
        "silver_cleaning": lambda: _refresh_silver(warehouse),
        "silver_scd2": lambda: _refresh_histories(warehouse),
        "gold_dimensions": lambda: warehouse.refresh(catalog.DIMENSIONS),
        "gold_facts": lambda: warehouse.refresh(catalog.FACTS),
        "quality_checks": lambda: require_no_fatal(run_and_log_checks(warehouse)),
    }
    return _run_steps(landing_dir, warehouse, {step: actions[step] for step in steps})


def run_update(landing_dir: str, warehouse: Warehouse) -> LoadReport:
    """Run the :func:`run_load` steps on new files only, finishing any interrupted load first."""
    if warehouse.run.settings.deduplicate:
        raise ValueError(
            "new rows may supersede stored ones, so deduplication needs a full load"
        )

    def get_step_actions(load: IncrementalLoad) -> dict[str, Callable[[], object]]:
        return {
            "bronze_ingestion": load.add_to_bronze,
            "silver_cleaning": load.add_to_silver,
            "silver_scd2": load.update_histories,
            "gold_dimensions": load.update_dimensions,
            "gold_facts": load.update_facts,
        }

    if (pending_load := IncrementalLoad(landing_dir, warehouse)).is_resumed:
        _run_steps(landing_dir, warehouse, get_step_actions(pending_load))
    actions = get_step_actions(IncrementalLoad(landing_dir, warehouse))
    actions["quality_checks"] = lambda: require_no_fatal(run_and_log_checks(warehouse))
    return _run_steps(landing_dir, warehouse, actions)


def _run_steps(
    landing_dir: str, warehouse: Warehouse, actions: Mapping[str, Callable[[], object]]
) -> LoadReport:
    outcomes = []
    failure = None
    for step_no, step in enumerate(STEPS, start=1):
        if failure is not None or step not in actions:
            outcomes.append(StepOutcome(step_no, step, SKIPPED))
            continue
        start_time = time.monotonic()
        status, message = SUCCESS, None
        try:
            if step == "bronze_ingestion" and warehouse.run.settings.require_extracts:
                require_extracts(warehouse.spark, landing_dir)
            actions[step]()
        except Exception as error:
            failure, status, message = error, FAILED, f"{type(error).__name__}: {error}"
        outcomes.append(
            StepOutcome(step_no, step, status, time.monotonic() - start_time, message)
        )
        log.log(
            logging.ERROR if message else logging.INFO,
            "%s %s %s",
            step,
            status,
            message or "",
        )

    report = LoadReport(warehouse.run.run_id, tuple(outcomes))
    if failure is not None:
        raise LoadFailed(report) from failure
    return report


def _refresh_silver(warehouse: Warehouse) -> None:
    settings = warehouse.run.settings

    def quarantine_rejected_rows(entity: str) -> None:
        raw_df = warehouse.read(catalog.bronze_table(entity)).select(
            ENTITY_COLUMNS[entity]
        )
        cleaned_df = clean_entity(entity, raw_df, warehouse.run.today)
        rejected_df = get_rejected_rows(entity, cleaned_df, settings.calendar)
        path = warehouse.path(catalog.quarantine_table(entity))
        write_table(rejected_df, path, file_format=settings.file_format)

    warehouse.refresh(catalog.SILVER)
    if settings.deduplicate:
        run_concurrently(warehouse.spark, quarantine_rejected_rows, ENTITIES)


def _refresh_histories(warehouse: Warehouse) -> None:
    warehouse.refresh(catalog.HISTORY)
    run_concurrently(
        warehouse.spark, lambda entity: verify_history(warehouse, entity), HISTORIES
    )


def build_load_inventory(warehouse: Warehouse, run_id: str) -> DataFrame:
    """List every table with its row count and the run's check, warning and fatal counts."""
    status = col("status")
    check_counts_df = (
        warehouse.read(catalog.QUALITY_LOG)
        .filter(col("run_id") == run_id)
        .groupBy("layer", "table_name")
        .agg(
            count("*").alias("checks"),
            count_if(status == WARNING).alias("warnings"),
            count_if(status == FATAL).alias("fatals"),
        )
    )
    row_counts_df = count_table_rows(warehouse, [*catalog.TABLES, catalog.QUALITY_LOG])
    return row_counts_df.join(check_counts_df, ["layer", "table_name"], "left").fillna(
        0
    )


def count_rows_by_step(warehouse: Warehouse, steps: Collection[str]) -> DataFrame:
    """Return each ``step`` with the current row count of its output tables as ``stored_rows``."""
    row_counts_df = union_all(
        count_table_rows(warehouse, STEP_TABLES[step]).withColumn("step", lit(step))
        for step in steps
    )
    return row_counts_df.groupBy("step").agg(F.sum("row_count").alias("stored_rows"))
