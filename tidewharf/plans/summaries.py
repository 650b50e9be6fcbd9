"""Summary metrics for each load step's output tables, computed in a single pass per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tidewharf.functions.measures import percent, total
from tidewharf.model.cleaning import UNKNOWN_CARGO, clean_entity
from tidewharf.model.histories import HISTORIES
from tidewharf.model.screening import get_valid_rows
from tidewharf.operators.frames import with_label_columns, union_all
from tidewharf.operators.history import summarise_history
from tidewharf.operators.latest import EXTRACTED_AT
from tidewharf.plans.catalog import (
    DIMENSION_KEYS,
    FACT_GRAINS,
    GOLD_TABLES,
    STAGES,
    TableSource,
    bronze_table,
    history_table,
    layer_name,
    quarantine_table,
    short_name,
    silver_table,
)
from tidewharf.plans.warehouse import read_tables
from tidewharf.sources.schemas import ENTITIES, ENTITY_COLUMNS, id_column


def count_table_rows(source: TableSource, tables: Iterable[str]) -> DataFrame:
    """Return the ``layer``, ``table_name`` and ``row_count`` of each table."""
    return union_all(
        with_label_columns(
            df.agg(count("*").alias("row_count")),
            layer=layer_name(table),
            table_name=short_name(table),
        )
        for table, df in read_tables(source, tables).items()
    )


def summarise_table_sizes(source: TableSource) -> DataFrame:
    """Return the row count and ``kind`` of every table that a load overwrites."""
    kinds = ("RAW", "CLEANED", "HISTORY", "DIMENSION", "FACT")
    return union_all(
        with_label_columns(count_table_rows(source, stage), kind=kind)
        for kind, stage in zip(kinds, STAGES)
    )


def reconcile_row_counts(source: TableSource) -> DataFrame:
    """Reconcile each entity's bronze row count with the output tables of a deduplicating load.

    ``repeats``, ``rejected``, ``superseded`` and ``kept`` sum to ``bronze_rows``. ``gold_rows``
    is null for an entity that has no gold table.
    """

    def label_rows_by_category(entity: str) -> DataFrame:
        raw_df = source.read(bronze_table(entity))
        cleaned_df = clean_entity(entity, raw_df, source.run.today)
        valid_df = get_valid_rows(entity, cleaned_df, source.run.settings.calendar)
        category_dfs = {
            "bronze": raw_df,
            "rejected": source.read(quarantine_table(entity)),
            "usable": valid_df.select(id_column(entity), EXTRACTED_AT).distinct(),
            "kept": source.read(silver_table(entity)),
        }
        if entity in GOLD_TABLES:
            category_dfs["gold"] = source.read(GOLD_TABLES[entity])
        dfs = (
            with_label_columns(df.select(), entity=entity, of=category)
            for category, df in category_dfs.items()
        )
        return union_all(dfs)

    def count_rows(category: str) -> Column:
        return count_if(col("of") == category)

    entities_df = source.spark.range(1, numPartitions=1).select(
        explode(lit(list(ENTITIES))).alias("entity"),
        lit(None).cast("string").alias("of"),
    )
    return (
        union_all([entities_df, *map(label_rows_by_category, ENTITIES)])
        .groupBy("entity")
        .agg(
            count_rows("bronze").alias("bronze_rows"),
            (
                count_rows("bronze") - count_rows("rejected") - count_rows("usable")
            ).alias("repeats"),
            count_rows("rejected").alias("rejected"),
            (count_rows("usable") - count_rows("kept")).alias("superseded"),
            count_rows("kept").alias("kept"),
            when(col("entity").isin(*GOLD_TABLES), count_rows("gold")).alias(
                "gold_rows"
            ),
        )
    )


def summarise_cleaning(source: TableSource) -> DataFrame:
    """Count input rows, output rows and values nulled by the cleaning rules per silver table."""
    return union_all(_compute_cleaning_stats(source, entity) for entity in ENTITIES)


def _compute_cleaning_stats(source: TableSource, entity: str) -> DataFrame:
    columns = ENTITY_COLUMNS[entity]
    raw_df = source.read(bronze_table(entity)).withColumn("_raw", struct(*columns))
    nulled_count_sql = " + ".join(
        f"int(_raw.{name} IS NOT NULL AND {name} IS NULL)" for name in columns
    )
    silver_count_df = source.read(silver_table(entity)).agg(count("*"))
    return clean_entity(entity, raw_df, source.run.today).agg(
        lit(short_name(silver_table(entity))).alias("table_name"),
        count("*").alias("rows_in"),
        silver_count_df.scalar().alias("rows_out"),
        total(expr(nulled_count_sql)).alias("values_nulled"),
    )


def summarise_histories(source: TableSource) -> DataFrame:
    """Count versions, entities and entities with multiple current versions per silver history."""
    return union_all(
        with_label_columns(
            summarise_history(source.read(history_table(entity)), spec.key),
            dimension=short_name(history_table(entity)),
        )
        for entity, spec in HISTORIES.items()
    )


def summarise_dimensions(source: TableSource) -> DataFrame:
    """Count rows and distinct keys per gold dimension, plus current and historical SCD2 rows."""
    return union_all(
        with_label_columns(
            _compute_dimension_stats(source.read(table), key),
            table_name=short_name(table),
            key_column=key,
        )
        for table, key in DIMENSION_KEYS.items()
    )


def _compute_dimension_stats(dimension_df: DataFrame, key: str) -> DataFrame:
    is_versioned = "is_current" in dimension_df.columns
    current_count = count_if("is_current") if is_versioned else lit(None).cast("long")
    return dimension_df.agg(
        count("*").alias("row_count"),
        count_distinct(key).alias("distinct_keys"),
        current_count.alias("current_rows"),
        (count("*") - current_count).alias("historical_rows"),
    )


def summarise_facts(source: TableSource) -> DataFrame:
    """Return the count ``n`` and percentage of total rows for each gold fact table and measure."""
    conditions = {
        "gold.fact_bookings": {
            "account_resolved": isnotnull("account_sk"),
            "vessel_resolved": isnotnull("vessel_sk"),
            "delayed": col("is_delayed"),
            "unknown_cargo": col("cargo_type") == UNKNOWN_CARGO,
        },
        "gold.fact_cargo_events": {"delay_events": col("is_delay_event")},
        "gold.fact_cases": {"sla_breaches": col("is_sla_breached")},
    }
    return union_all(
        with_label_columns(
            _compute_fact_stats(source.read(table), grain, conditions[table]),
            table_name=short_name(table),
        )
        for table, grain in FACT_GRAINS.items()
    )


def _compute_fact_stats(
    fact_df: DataFrame, grain: str, conditions: dict[str, Column]
) -> DataFrame:
    counts_by_id_df = fact_df.groupBy(grain).agg(
        count("*").alias("rows"),
        *(count_if(c).alias(name) for name, c in conditions.items()),
    )
    totals_df = counts_by_id_df.agg(
        total("rows").alias("rows"),
        total("rows").alias("total_rows"),
        count_if(col("rows") > 1).alias("repeated_ids"),
        *(total(name).alias(name) for name in conditions),
    )
    return totals_df.unpivot("rows", None, "measure", "n").select(
        "measure", "n", percent(col("n"), col("rows"), 1).alias("pct")
    )
