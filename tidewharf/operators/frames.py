"""Helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_label_columns(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify the rows of ``df`` in a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")
