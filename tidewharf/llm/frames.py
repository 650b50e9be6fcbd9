"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidewharf.session import default_settings, interim

Store = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_CALL = 1024


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if there are no values."""
    return df.agg(F.sum(column)).first()[0] or 0


def choose_num_groups(df: DataFrame, total_size: float, target_group_size: int) -> int:
    """Choose a number of hash buckets so that each fits in a task and all cores are used."""
    return max(
        math.ceil(total_size / target_group_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def broadcast_if_small(df: DataFrame, entries: str | None = None) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most ``MAX_BROADCAST_ROWS``.

    Assumes narrow rows of a few numeric values. If rows contain an array, pass its column name as
    ``entries`` to count the array elements instead.
    """
    size = total(df, F.size(entries)) if entries else df.count()
    return broadcast(df) if size <= MAX_BROADCAST_ROWS else df


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last and all rows with a null id.

    The ids are checked first, so a table without duplicates is returned as is, without shuffling
    its full rows.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    row = struct("*")
    max_row = max_by(row, struct("text", row.withField("text", lit("")).cast("string")))
    deduplicated = (
        docs_with_id.groupBy("doc_id").agg(max_row.alias("winner")).select("winner.*")
    )
    return deduplicated.union(docs.where(col("doc_id").isNull()))


def sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` documents with their ``label``, deterministically by id hash.

    ``labels`` has ``doc_id`` and a ``label`` from 0 to 1. Null labels and labels with no matching
    document are ignored, and multiple labels for the same document are averaged.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return deduplicate_by_id(docs.drop("label")).join(
        broadcast(sampled_labels), "doc_id"
    )


@contextmanager
def working_tables() -> Iterator[Store]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    Materialized data survives executor loss, so its upstream shuffle files are deleted immediately.
    """
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            with default_settings(df.sparkSession, shuffle_cleanup_conf):
                return stack.enter_context(interim(df))

        yield materialize


def batch_udf_columns(
    func: Callable[..., Iterable[tuple]], schema: str, *input_cols: Column | str
) -> dict[str, Column]:
    """Apply ``func`` as an Arrow UDF, without a shuffle, and return the ``schema`` columns by name.

    ``func`` receives one list of values per input column and produces one tuple per row.
    """
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        pool = pa.system_memory_pool()
        for start in range(0, len(columns[0]), ROWS_PER_CALL):
            values = (
                column.slice(start, ROWS_PER_CALL).to_pylist() for column in columns
            )
            chunks.append(pa.array(list(func(*values)), arrow_type, memory_pool=pool))
        _release_freed_memory()
        return pa.concat_arrays(chunks, pool)

    result = process_batch(*input_cols)
    return {name: result[name] for name in return_type.names}


def _release_freed_memory() -> None:
    """Return freed memory to the OS so reused workers don't retain earlier jobs' peak allocations."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def row_udf_columns(
    func: Callable[..., tuple], schema: str, *input_cols: Column | str
) -> dict[str, Column]:
    """Like :func:`batch_udf_columns`, but call ``func`` once per row."""
    return batch_udf_columns(partial(map, func), schema, *input_cols)


def with_row_udf_columns(
    df: DataFrame, func: Callable[..., tuple], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns from :func:`row_udf_columns` to ``df``, replacing any with the same name."""
    return df.withColumns(row_udf_columns(func, schema, *input_cols))
