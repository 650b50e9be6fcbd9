"""The landing zone: one folder of CSV extracts per entity.

An extract is a file, such as ``accounts/accounts_changes.csv``, or, when it is large, a folder of
part files, such as ``accounts/extract=accounts_changes.csv/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    when,
    year,
)

from tidewharf.functions.dates import to_utc_date
from tidewharf.sources.schemas import ENTITY_SCHEMAS

# RFC 4180: quotes inside a field are escaped by doubling; there is no other escape character.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LANDING_OPTIONS = {**CSV_DIALECT, "header": "true", "recursiveFileLookup": "true"}

EXTRACT_FOLDER = "extract"
LINEAGE_COLUMNS = (
    "_bronze_ingested_at",
    "_source_object",
    "_source_path",
    "_bronze_year",
    "_bronze_month",
)


def read_landing(
    spark: SparkSession, landing_dir: str, entity: str, *, check_header: bool = False
) -> DataFrame:
    """Read all of an entity's full and incremental extracts into one DataFrame.

    Empty fields and unparseable numbers become null. With ``check_header``, a file whose header
    differs from the schema fails the read instead of having its columns matched by position.
    """
    return (
        spark.read.schema(ENTITY_SCHEMAS[entity])
        .options(**LANDING_OPTIONS, enforceSchema=not check_header)
        .csv(f"{landing_dir}/{entity}")
    )


def stream_landing(
    spark: SparkSession, landing_dir: str, entity: str, **options: object
) -> DataFrame:
    """Stream the entity's extracts. ``options`` are passed to the reader, e.g. to size batches."""
    return (
        spark.readStream.schema(ENTITY_SCHEMAS[entity])
        .options(**LANDING_OPTIONS, **options)
        .csv(f"{landing_dir}/{entity}")
    )


def add_lineage(
    df: DataFrame, entity: str, ingested_at: Column, source_path: Column | None = None
) -> DataFrame:
    """Add ingestion time and source columns. ``source_path`` defaults to each row's input file."""
    ingestion_date = to_utc_date(ingested_at)
    path = col("_metadata.file_path") if source_path is None else source_path
    return df.select(
        "*",
        ingested_at.alias("_bronze_ingested_at"),
        lit(entity).alias("_source_object"),
        path.alias("_source_path"),
        year(ingestion_date).alias("_bronze_year"),
        month(ingestion_date).alias("_bronze_month"),
    )


def extract_name(source_path: Column) -> Column:
    """Return the name of the extract that a ``_source_path`` belongs to."""
    path = _percent_decode(source_path)
    folder = regexp_extract(path, f"/{EXTRACT_FOLDER}=([^/]+)/[^/]+$", 1)
    return when(folder != "", _percent_decode(folder)).otherwise(
        substring_index(path, "/", -1)
    )


def _percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes. Unlike in form encoding, ``+`` in a path is literal, not a space."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
