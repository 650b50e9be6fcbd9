"""Permissive parsing of CSV files stored as one row per line, and auditing of malformed records.

The input has ``file_name``, ``line_no`` (1 is the header) and ``line_text``. Lines are validated
independently, so a file of any size can be distributed across the cluster.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    struct,
    trim,
    when,
)

from tidewharf.functions.labels import first_match
from tidewharf.sources.schemas import ENTITY_COLUMNS, NUMERIC_TYPES

DEFECTS = ("wrong_field_count", "missing_id", "bad_number")

# Matches a quoted field (inner quotes doubled) or an unquoted field, plus its trailing comma.
# Possessive quantifiers never backtrack, so a line of any length is matched without recursion.
FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def parse_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Parse CSV lines into one row per record, with its ``file_name``.

    Malformed records never fail the read and are never dropped. Missing fields and unparseable
    numbers become null, and extra fields are ignored.
    """
    return _split_records(lines, entity).select(
        "file_name", *(_value(name).alias(name) for name in ENTITY_COLUMNS[entity])
    )


def find_rejected_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Return malformed records :func:`parse_lines` silently accepts, each with its first defect."""
    columns = ENTITY_COLUMNS[entity]
    cast_failures = [
        _field_text(name).isNotNull() & _value(name).isNull()
        for name in columns
        if name in NUMERIC_TYPES
    ]
    reason = first_match(
        [
            (size("_fields") != len(columns), "wrong_field_count"),
            (_field_text(columns[0]).isNull(), "missing_id"),
            (reduce(or_, cast_failures, lit(False)), "bad_number"),
        ],
        None,
    )
    return (
        _split_records(lines, entity)
        .select("file_name", "line_no", "line_text", reason.alias("reason"))
        .dropna(subset="reason")
    )


def audit_files(lines: DataFrame, rejected: DataFrame, entity: str) -> DataFrame:
    """Return one row per file with its header validity and record counts by defect."""
    line_flags = lines.select(
        "file_name",
        (_is_header() & (col("line_text") == ",".join(ENTITY_COLUMNS[entity]))).alias(
            "header"
        ),
        (~_is_header() & _is_blank()).alias("blank"),
        (~_is_header() & ~_is_blank()).alias("record"),
    )
    return (
        line_flags.unionByName(
            rejected.select("file_name", "reason"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            bool_or("header").alias("header_ok"),
            count_if("blank").alias("blank_lines"),
            count_if("record").alias("records"),
            *(count_if(col("reason") == defect).alias(defect) for defect in DEFECTS),
            (count_if("record") - count("reason")).alias("accepted"),
        )
    )


def _is_header() -> Column:
    return col("line_no") == 1


def _is_blank() -> Column:
    return trim("line_text") == ""


def _split_records(lines: DataFrame, entity: str) -> DataFrame:
    """Split data lines into a ``_fields`` array and a ``_record`` struct of schema fields as text.

    The single-element ``explode`` stops a downstream filter from repeating the split per field.
    """
    fields = regexp_extract_all(concat("line_text", lit(",")), lit(FIELD_PATTERN))
    schema_fields = (
        _unquote(get("_fields", index)).alias(name)
        for index, name in enumerate(ENTITY_COLUMNS[entity])
    )
    return (
        lines.filter(~_is_header() & ~_is_blank())
        .withColumn("_fields", explode(array(fields)))
        .withColumn("_record", struct(*schema_fields))
    )


def _unquote(field: Column) -> Column:
    """Return the field's unquoted text, or null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    text = when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
    return when(~field.isin("", '""'), text)


def _field_text(name: str) -> Column:
    return col("_record")[name]


def _value(name: str) -> Column:
    return (
        _field_text(name).try_cast(NUMERIC_TYPES[name])
        if name in NUMERIC_TYPES
        else _field_text(name)
    )
