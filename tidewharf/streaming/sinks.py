"""Sink and trigger configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trunc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewharf.functions.dates import to_utc_date
from tidewharf.session import default_settings, is_local

PERIOD = "period"

# These jobs accept arbitrarily late data, so state is never evicted and may not fit in memory.
DISK_BACKED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """An output table and its checkpoint, which must be managed together.

    Both must be on storage shared by all executors. With an ``interval`` such as ``"1 minute"``
    the job runs until stopped; without one it processes the available data and terminates. Either
    way, the next run resumes from the checkpoint.

    Merge targets are partitioned by ``period``, and a batch rewrites the partitions in which it
    updates a row. Use a shorter period for high-volume streams, and never change it afterwards.
    """

    table_path: str
    checkpoint_path: str
    interval: str | None = None
    period: Literal["day", "week", "month"] = "month"

    def period_of(self, timestamp: Column) -> Column:
        """Derive the partition column from ``timestamp``."""
        utc_date = to_utc_date(timestamp)
        return (
            utc_date if self.period == "day" else trunc(utc_date, self.period)
        ).alias(PERIOD)

    def append(self, stream: DataFrame) -> StreamingQuery:
        """Append the stream to a Parquet table using Spark's exactly-once file sink."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", self.table_path)
        )

    def for_each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass new or updated rows to ``write_batch``. A batch may be replayed after a crash."""
        return self._start(
            stream, stream.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(
            stream.sparkSession, _state_defaults(stream.sparkSession)
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint_path
            )


def _state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default state store settings.

    State partitions are never coalesced, so local mode uses one per core instead of 200.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return DISK_BACKED_STATE | local_settings if is_local(spark) else DISK_BACKED_STATE
