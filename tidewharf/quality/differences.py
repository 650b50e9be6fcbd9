"""Row-level reconciliation of two tables, for example before a migration."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline_outer,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, TimestampType

from tidewharf.functions.dates import format_timestamp
from tidewharf.functions.labels import first_match


def compare_tables(
    external: DataFrame, warehouse: DataFrame, key: str, ignore: Collection[str] = ()
) -> DataFrame:
    """Diff two tables that are unique on ``key``, comparing the warehouse table's columns.

    A key present on only one side produces one row, with ``difference`` set to ``only_external``
    or ``only_warehouse``. A matched key produces a ``changed`` row for each ``column_name`` that
    differs, with both values as strings. Comparison is exact and null-safe.
    """
    columns = [name for name in warehouse.columns if name != key and name not in ignore]
    left = col("external")
    right = col("warehouse")

    def diff_column(name: str) -> Column:
        values = struct(
            lit(name).alias("column_name"),
            _cast_to_string(left[name], external.schema[name].dataType).alias(
                "external_value"
            ),
            _cast_to_string(right[name], warehouse.schema[name].dataType).alias(
                "warehouse_value"
            ),
        )
        return when(~left[name].eqNullSafe(right[name]), values)

    diff_type = first_match(
        [(right.isNull(), "only_external"), (left.isNull(), "only_warehouse")],
        "changed",
    )
    changes = when(
        diff_type == "changed", array_compact(array(*map(diff_column, columns)))
    )
    return (
        external.select(key, struct(*columns).alias("external"))
        .join(warehouse.select(key, struct(*columns).alias("warehouse")), key, "full")
        .filter(~left.eqNullSafe(right))
        .select(key, diff_type.alias("difference"), inline_outer(changes))
    )


def _cast_to_string(value: Column, dtype: DataType) -> Column:
    return (
        format_timestamp(value)
        if isinstance(dtype, TimestampType)
        else value.cast("string")
    )
