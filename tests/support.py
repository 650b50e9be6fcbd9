"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidewharf.model.histories import HISTORIES
from tidewharf.sources.schemas import ENTITY_COLUMNS, NUMERIC_TYPES, QUALITY_LOG_COLUMNS

Record = Mapping[str, object]

ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DECIMAL(12,2)": pa.decimal128(12, 2),
    "DECIMAL(9,6)": pa.decimal128(9, 6),
}
COLUMN_TYPES = {**NUMERIC_TYPES, "line_id": "BIGINT", "line_no": "INT"}
EXTRACT_COLUMNS = {
    **ENTITY_COLUMNS,
    **{entity: [*ENTITY_COLUMNS[entity], "source_file"] for entity in HISTORIES},
    "booking_csv_lines": ["line_id", "file_name", "line_no", "line_text"],
    "quality_log": QUALITY_LOG_COLUMNS,
}
DEFAULTS = {"_extracted_at": "2024-01-01T00:00:00Z", "source_file": "extract_full.csv"}


def arrow_table(columns: Sequence[str], records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the declared types. Omitted columns without a default are null."""
    schema = pa.schema(
        [(c, ARROW_TYPES[COLUMN_TYPES.get(c, "STRING")]) for c in columns]
    )
    return pa.Table.from_pylist([{**DEFAULTS, **record} for record in records], schema)


def raw(spark: SparkSession, entity: str, *records: Record) -> DataFrame:
    """Create a DataFrame of raw records with the entity's source schema."""
    return spark.createDataFrame(arrow_table(ENTITY_COLUMNS[entity], records))


def write_extracts(output_dir: Path, **tables: Iterable[Record]) -> str:
    """Write a Parquet extract for every table; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in EXTRACT_COLUMNS.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv(path: Path, entity: str, records: Iterable[Record]) -> None:
    """Write a CSV landing file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, ENTITY_COLUMNS[entity], extrasaction="ignore")
        writer.writeheader()
        writer.writerows({**DEFAULTS, **record} for record in records)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query over a directory of extracts, including the documents table if present."""
    optional_tables = (
        ["documents"] if Path(source_dir, "documents.parquet").exists() else []
    )
    with duckdb.connect() as connection:
        for name in [*EXTRACT_COLUMNS, *optional_tables]:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def sql_rows(sql: str, source_dir: str) -> list[tuple]:
    """Return the result of a DuckDB query as sorted tuples."""
    return sorted(_to_tuples(run_sql(sql, source_dir)), key=_sort_key)


def assert_matches_sql(
    df: DataFrame, sql: str, source_dir: str, *, ordered: bool = False
) -> None:
    """Assert that the schema and rows match the SQL result, ignoring opaque surrogate keys."""
    expected_table = run_sql(sql, source_dir)
    actual_table = df.drop(
        *(c for c in df.columns if c.endswith("_sk") and c != "date_sk")
    ).toArrow()
    assert _schema_signature(actual_table) == _schema_signature(expected_table)

    left = _to_tuples(actual_table)
    right = _to_tuples(expected_table)
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    assert len(left) == len(right)
    for actual, expected in zip(left, right):
        assert actual == expected or all(
            map(_is_close, actual, expected)
        ), f"{actual} is not {expected}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(table_dir: Path) -> set[str]:
    """Return the paths of a table's Parquet files, relative to its directory."""
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("*.parquet")}


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    columns = (
        [
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns))


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (v is not None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
