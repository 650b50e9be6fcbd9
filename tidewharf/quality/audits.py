"""Source audits: extract freshness, cleaning rule impact, export lag and SCD2 version changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    struct,
    trunc,
)

from tidewharf.functions.dates import parse_timestamp, to_utc_date
from tidewharf.functions.labels import first_match
from tidewharf.functions.measures import zero_if_null
from tidewharf.model.cleaning import clean_entity, fact_day
from tidewharf.model.histories import HISTORIES
from tidewharf.operators.frames import with_label_columns, union_all
from tidewharf.operators.history import HistorySpec
from tidewharf.operators.latest import EXTRACTED_AT
from tidewharf.operators.quantiles import histogram, percentile
from tidewharf.plans.catalog import (
    TableSource,
    bronze_table,
    history_table,
    short_name,
    silver_table,
)
from tidewharf.quality.readiness import MISSING, OK, expected_extracts, extract_kind
from tidewharf.sources.landing import extract_name
from tidewharf.sources.schemas import ENTITIES, ENTITY_COLUMNS, FACT_ENTITIES


def audit_source_files(layers: TableSource, stale_after_days: int) -> DataFrame:
    """Return the kind, row count, export time range and ``status`` per entity and extract.

    An expected extract with no rows is reported as MISSING. An entity's extracts are STALE if its
    latest row was exported more than ``stale_after_days`` before the run date.
    """
    file_stats = (
        union_all(
            layers.read(bronze_table(entity)).select(
                "_source_object", "_source_path", EXTRACTED_AT
            )
            for entity in ENTITIES
        )
        .withColumn("exported", parse_timestamp(col(EXTRACTED_AT)))
        .groupBy(col("_source_object").alias("entity"), "_source_path")
        .agg(
            count("*").alias("n"),
            F.min("exported").alias("lo"),
            F.max("exported").alias("hi"),
        )
    )
    source_file = extract_name(col("_source_path")).alias("source_file")
    extract_stats = file_stats.groupBy("entity", source_file).agg(
        F.sum("n").alias("row_count"),
        F.min("lo").alias("first_export"),
        F.max("hi").alias("last_export"),
    )
    landed = extract_stats.withColumn(
        "kind", extract_kind(col("entity"), col("source_file"))
    )
    latest_export_date = to_utc_date(
        F.max("last_export").over(Window.partitionBy("entity"))
    )
    is_stale = datediff(lit(layers.run.today), latest_export_date) > stale_after_days
    status = first_match([(isnull("row_count"), MISSING), (is_stale, "STALE")], OK)
    return (
        expected_extracts(layers.spark)
        .join(landed, ["entity", "kind"], "left")
        .withColumns({"status": status, "row_count": zero_if_null("row_count")})
    )


def audit_rule_impact(layers: TableSource, entity: str) -> DataFrame:
    """Count the values that cleaning rejects, fills or rewrites in each column of an entity.

    Type conversions, such as parsing a date string, do not count as rewrites.
    """
    columns = ENTITY_COLUMNS[entity]
    raw = layers.read(bronze_table(entity))
    cleaned = clean_entity(
        entity, raw.withColumn("raw", struct(*columns)), layers.run.today
    )
    same_type_columns = {name for name, _ in set(raw.dtypes) & set(cleaned.dtypes)}

    def build_impact_sql(name: str) -> str:
        is_rewritten = f"raw.{name} <> {name}" if name in same_type_columns else "false"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if(raw.{name} IS NOT NULL AND {name} IS NULL) AS rejected,
            count_if(raw.{name} IS NULL AND {name} IS NOT NULL) AS filled,
            count_if({is_rewritten}) AS rewritten)"""

    impacts = array(*(expr(build_impact_sql(name)) for name in columns))
    return cleaned.agg(impacts.alias("impacts")).select(inline("impacts"))


def audit_export_lag(layers: TableSource) -> DataFrame:
    """Summarise the lag in days from business date to export, per fact entity and export month.

    The upper percentiles indicate the lookback window that an incremental merge needs.
    """
    export_date = to_utc_date(parse_timestamp(col(EXTRACTED_AT)))
    lags = union_all(
        layers.read(silver_table(entity)).select(
            lit(entity).alias("entity"),
            trunc(export_date, "month").alias("export_month"),
            datediff(export_date, fact_day(entity)).alias("days"),
        )
        for entity in FACT_ENTITIES
    )
    return histogram(lags, ["entity", "export_month"], "days").agg(
        F.sum("count").alias("dated_rows"),
        *(
            percentile("days", percent).alias(f"p{percent}_days")
            for percent in (50, 90, 99)
        ),
        F.max("days").alias("max_days"),
    )


def audit_version_changes(layers: TableSource) -> DataFrame:
    """Count each SCD2 dimension's versions by change cause, with zero-day and one-day subtotals."""
    return union_all(
        with_label_columns(
            _count_version_changes(layers.read(history_table(entity)), spec),
            dimension=short_name(history_table(entity)),
        )
        for entity, spec in HISTORIES.items()
    )


def _count_version_changes(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Count versions by cause, self-joining on version number to avoid skew from long histories."""
    attribute_values = struct(*spec.attributes)
    previous_versions = history.select(
        spec.key,
        (col("version_number") + 1).alias("version_number"),
        col("row_hash").alias("previous_hash"),
        attribute_values.alias("previous_values"),
    )
    cause = first_match(
        [
            (isnull("previous_hash"), "first_state"),
            (col("row_hash") != col("previous_hash"), "tracked_change"),
            (attribute_values != col("previous_values"), "other_change"),
        ],
        "no_change",
    )
    days_valid = datediff("valid_to", "valid_from") + 1
    return (
        history.join(previous_versions, [spec.key, "version_number"], "left")
        .groupBy(cause.alias("cause"))
        .agg(
            count("*").alias("versions"),
            count_if(isnull("valid_from")).alias("undated"),
            count_if(days_valid == 0).alias("replaced_same_day"),
            count_if(days_valid == 1).alias("held_one_day"),
        )
    )
