"""Point-in-time join: match each fact to the dimension version effective on its date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from tidewharf.operators.history import HistorySpec, get_effective_versions

SHORT_HISTORY = 32
MAX_LONG_HISTORIES = 100_000


class VersionLookup:
    """Point-in-time lookup on an SCD Type 2 dimension by key and validity interval.

    The join is an equi-join with the interval as a residual condition, so Spark broadcasts the
    dimension if its measured size allows and otherwise shuffles it, splitting hot fact keys
    adaptively.

    Joining on the key alone would compare each fact with every version of its key. Long histories
    are therefore split into roughly as many date blocks as they have versions, and the block is
    added to the join key. Each fact is compared only with the versions in its block, and a key's
    facts are spread across many tasks. The list of long-history keys is broadcast and capped at
    ``MAX_LONG_HISTORIES``. All other keys use a single block, which does not affect correctness.
    """

    def __init__(self, versions: DataFrame, key: str) -> None:
        intervals = versions.withColumns(
            {
                "_key": col(key),
                "_from": col("valid_from"),
                "_to": coalesce("valid_to", lit(date.max)),
            }
        ).filter(col("_from") <= col("_to"))
        self._long_histories = broadcast(_long_histories(intervals))
        self._blocks = self._mark_long(intervals, "_key").withColumn(
            "_block", explode(sequence(_block("_from"), _block("_to")))
        )

    @classmethod
    def from_states(cls, states: DataFrame, spec: HistorySpec) -> VersionLookup:
        """Create an attribute lookup from cleaned states without building the full history."""
        return cls(get_effective_versions(states, spec), spec.key)

    def attach(
        self,
        facts: DataFrame,
        fact_key: str,
        day: Column,
        columns: Mapping[str, str | Column],
    ) -> DataFrame:
        """Add columns from the dimension version effective for ``fact_key`` on ``day``.

        ``columns`` maps each output name to a dimension column. Every fact is returned exactly
        once; if no version is effective, the new columns are null.
        """
        join_cols = ("_key", "_block", "_from", "_to")
        versions = self._blocks.select(*join_cols, *columns.values()).toDF(
            *join_cols, *columns
        )
        join_condition = (
            (col(fact_key) == col("_key"))
            & (_block("_day") == col("_block"))
            & col("_day").between(col("_from"), col("_to"))
        )
        return (
            self._mark_long(facts.withColumn("_day", day), fact_key)
            .join(versions, join_condition, "left")
            .select(*facts.columns, *columns)
        )

    def _mark_long(self, df: DataFrame, key: str) -> DataFrame:
        return df.join(self._long_histories, col(key) == col("_long_key"), "left")


def _long_histories(intervals: DataFrame) -> DataFrame:
    """Return the keys with the most versions, each with its change date range and block length."""
    first_end = F.min("_to")
    last_start = F.max("_from")
    versions = count("*")
    return (
        intervals.groupBy(col("_key").alias("_long_key"))
        .agg(
            versions.alias("_versions"),
            first_end.alias("_first_end"),
            last_start.alias("_last_start"),
            greatest(ceil(datediff(last_start, first_end) / versions), lit(1)).alias(
                "_block_days"
            ),
        )
        .filter(col("_versions") > SHORT_HISTORY)
        .orderBy(desc("_versions"), "_long_key")
        .limit(MAX_LONG_HISTORIES)
        .drop("_versions")
    )


def _block(day: str) -> Column:
    """Return the block index of ``day``, clamping out-of-range dates to the first or last block."""
    clamped = greatest("_first_end", least(day, "_last_start"))
    return coalesce(floor(datediff(clamped, "_first_end") / col("_block_days")), lit(0))
