"""SCD Type 2 history: build effective-dated versions from the extracted states of a record.

Validity intervals are inclusive date ranges. A null ``valid_to`` is open-ended; a version with a
null ``valid_from`` is never effective.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from tidewharf.functions.labels import change_hash
from tidewharf.functions.measures import total
from tidewharf.functions.rules import is_true
from tidewharf.operators.latest import EXTRACTED_AT, get_latest_rows
from tidewharf.operators.skew import repeat_rows

VERSION_COLUMNS = ("valid_from", "valid_to", "is_current", "row_hash", "version_number")


@dataclass(frozen=True)
class HistorySpec:
    """SCD Type 2 configuration for an entity.

    ``effective`` is the effective date column, ``attributes`` are stored on every version, and
    ``tracked`` is the subset used for the change hash. Input states must also have
    ``_extracted_at`` as an ISO string.
    """

    key: str
    surrogate_key: str
    effective: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        """The output columns of the history table, in order."""
        return (self.surrogate_key, self.key, *self.attributes, *VERSION_COLUMNS)


def build_history(states: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build a history with one version per state, including unchanged and duplicate states.

    Versions are ordered by effective date, nulls first, then by extraction time. Each ends the day
    before the next begins, so one superseded on its first day has an empty interval.

    The surrogate key hashes the state's identifying columns, not its version number. A
    late-arriving change renumbers later versions, but their keys and the facts referencing them
    stay valid. A few hash collisions are expected among billions of versions; the earliest
    extracted version keeps the hash and the others are rehashed.
    """
    identity = (EXTRACTED_AT, spec.key, "valid_from", "_later_ties")
    collision_rank = row_number().over(Window.partitionBy("_hash").orderBy(*identity))
    key = when(collision_rank == 1, col("_hash")).otherwise(
        xxhash64("_hash", *identity)
    )
    versions = _number_versions(states, spec).withColumn(
        "_hash", _preferred_key(identity)
    )
    return versions.withColumns(
        {
            spec.surrogate_key: key,
            "valid_to": date_sub("_next_from", 1),
            "is_current": col("_next_from").isNull(),
            "row_hash": change_hash(spec.tracked),
        }
    ).select(*spec.columns, EXTRACTED_AT)


def _preferred_key(identity: Sequence[str]) -> Column:
    return xxhash64(*identity)


def _number_versions(states: DataFrame, spec: HistorySpec) -> DataFrame:
    """Compute ``row_number`` and ``lead`` per key without sending all of its rows to one task.

    Duplicate rows are collapsed into counts before the shuffle. Distinct rows are ordered within
    slices of one effective date and one extraction date, and only the slice sizes are windowed
    per key. Both window sizes are bounded by the calendar, however skewed the key is.
    """
    distinct_states = (
        states.withColumnRenamed(spec.effective, "valid_from")
        .groupBy(spec.key, "valid_from", EXTRACTED_AT, *spec.attributes)
        .agg(count("*").alias("_copies"))
        .withColumn("_slice", _slice(spec.key))
    )
    key_window = Window.partitionBy("_slice.key").orderBy(
        "_slice.day", "_slice.export_day"
    )
    slices = (
        distinct_states.groupBy("_slice")
        .agg(F.sum("_copies").alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(key_window) - col("_size"),
                "_next_slice_day": lead("_slice.day").over(key_window),
            }
        )
    )
    extraction_window = Window.partitionBy("_slice").orderBy(EXTRACTED_AT)
    tiebreak_window = Window.partitionBy("_slice").orderBy(
        EXTRACTED_AT, *spec.attributes
    )
    ranked = distinct_states.withColumns(
        {
            "_last_copy": F.sum("_copies").over(tiebreak_window),
            "_last_tie": F.sum("_copies").over(extraction_window),
        }
    ).join(slices, "_slice")

    slice_rank = col("_last_copy") - col("_copy")
    return repeat_rows(
        ranked, "_copies", "_copy", spread_by=[spec.key, EXTRACTED_AT]
    ).withColumns(
        {
            "version_number": (col("_before") + slice_rank).cast("int"),
            "_later_ties": col("_last_tie") - slice_rank,
            "_next_from": when(slice_rank < col("_size"), col("valid_from")).otherwise(
                col("_next_slice_day")
            ),
        }
    )


def _slice(key: str) -> Column:
    return struct(
        col(key).alias("key"),
        col("valid_from").alias("day"),
        substring(EXTRACTED_AT, 1, len("yyyy-MM-dd")).alias("export_day"),
    )


def get_daily_states(states: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the latest state per key and effective date, with that date as ``valid_from``.

    The result has at most one row per key and day, so downstream per-key windows are skew-safe.
    """
    dated = states.withColumnRenamed(spec.effective, "valid_from").filter(
        "valid_from IS NOT NULL"
    )
    return get_latest_rows(dated, spec.key, "valid_from")


def get_effective_versions(states: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the versions effective for at least one day, for use in point-in-time lookups.

    Cheaper than :func:`build_history`, as it assigns no version numbers or surrogate keys.
    """
    return get_daily_states(states, spec).withColumn(
        "valid_to", _valid_to_date(spec.key)
    )


def backdate_first_version(versions: DataFrame, key: str) -> DataFrame:
    """Backdate each key's first version so that facts predating the history still match it.

    Versions that are never effective are dropped. ``recorded_from`` keeps the original start date.
    """
    start = col("valid_from")
    is_first = start == F.min(start).over(Window.partitionBy(key))
    min_date = lit(date.min.isoformat()).cast("date")
    return versions.filter(start <= coalesce("valid_to", start)).withColumns(
        {
            "valid_from": when(is_first, min_date).otherwise(start),
            "recorded_from": start,
        }
    )


def get_current_states(states: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the latest state per key, by effective date and then extraction time."""
    return get_latest_rows(states, spec.key, by=(spec.effective, EXTRACTED_AT))


def build_compact_history(
    states: DataFrame, spec: HistorySpec, type1_columns: Sequence[str]
) -> DataFrame:
    """Build a history that starts a new version only when a tracked column changes.

    ``type1_columns`` follow SCD Type 1: every version shows their latest value. States with no
    effective date or superseded on the same day are dropped, so intervals are never empty.
    """
    key_window = Window.partitionBy(spec.key).orderBy("valid_from")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked = struct(*(coalesce(col(c).cast("string"), lit("")) for c in spec.tracked))
    return (
        get_daily_states(states, spec)
        .select(
            spec.key,
            *spec.tracked,
            *(last(name).over(full_window).alias(name) for name in type1_columns),
            "valid_from",
            tracked.eqNullSafe(lag(tracked).over(key_window)).alias("_unchanged"),
        )
        .filter(~col("_unchanged"))
        .select(
            spec.key,
            row_number().over(key_window).alias("version_number"),
            *spec.tracked,
            *type1_columns,
            "valid_from",
            _valid_to_date(spec.key).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )


def _valid_to_date(key: str) -> Column:
    return date_sub(
        lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")), 1
    )


def is_effective_on(day: date) -> Column:
    """Return whether a version is effective on ``day``. The result is never null."""
    has_started = col("valid_from") <= day
    return is_true(has_started & (col("valid_to").isNull() | (col("valid_to") >= day)))


def snapshot_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return each key's version effective on ``day``, if any."""
    return history.filter(is_effective_on(day))


def get_versions_for_keys(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter the history to the keys in a single-column DataFrame, without duplicating versions."""
    return history.join(keys, keys.columns, "left_semi").select(history.columns)


def summarise_history(history: DataFrame, key: str) -> DataFrame:
    """Return one row of version and entity counts, including entities with several current rows."""
    version_count = col("versions")
    current_count = col("current")
    return (
        history.groupBy(key)
        .agg(count("*").alias("versions"), count_if("is_current").alias("current"))
        .agg(
            total(version_count).alias("total_rows"),
            total(current_count).alias("current_rows"),
            total(version_count - current_count).alias("historical_rows"),
            count("*").alias("entities"),
            count_if(version_count > 1).alias("entities_with_history"),
            count_if(current_count > 1).alias("entities_with_many_current"),
        )
    )
