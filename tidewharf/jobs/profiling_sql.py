"""Data profiling and key diagnostics in DuckDB SQL."""

from __future__ import annotations

from tidewharf.jobs.gold_sql import percent
from tidewharf.jobs.history_sql import HISTORY_TABLES
from tidewharf.jobs.silver_sql import CLEAN_BOOKINGS, CLEANED, day, parse_timestamp_sql
from tidewharf.model.histories import HISTORIES
from tidewharf.sources.schemas import ENTITIES, ENTITY_COLUMNS, FACT_ENTITIES, id_column

_BOOKING_COLUMNS = ENTITY_COLUMNS["bookings"]
_NUMERIC_FORMATS = {
    "teu_count": ("[+-]?[0-9]+", "INT"),
    "freight_rate_usd": ("[+-]?[0-9]+", "INT"),
    "total_revenue_usd": ("[+-]?[0-9]*[.]?[0-9]*", "DECIMAL(12, 2)"),
}

_SPLIT_LINES = """
SELECT *, [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM booking_csv_lines
"""


def _raw_field_sql(column: str) -> str:
    return f"fields[{_BOOKING_COLUMNS.index(column) + 1}]"


def _value(column: str) -> str:
    if column not in _NUMERIC_FORMATS:
        return _raw_field_sql(column)
    field, (pattern, sql_type) = _raw_field_sql(column), _NUMERIC_FORMATS[column]
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS {sql_type}) END"


LANDING_PARSE_BOOKINGS = f"""
SELECT file_name, {", ".join(f"{_value(column)} AS {column}" for column in _BOOKING_COLUMNS)}
FROM ({_SPLIT_LINES}) WHERE line_no > 1 AND trim(line_text, ' ') <> ''
"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"({_raw_field_sql(c)} IS NOT NULL AND {_value(c)} IS NULL)"
    for c in _NUMERIC_FORMATS
)

LANDING_FILE_AUDIT = f"""
SELECT file_name,
    bool_or(line_no = 1 AND line_text = '{",".join(_BOOKING_COLUMNS)}') AS header_ok,
    count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind NOT IN ('header', 'blank')) AS records,
    count(*) FILTER (kind = 'fields') AS wrong_field_count,
    count(*) FILTER (kind = 'id') AS missing_id,
    count(*) FILTER (kind = 'number') AS bad_number,
    count(*) FILTER (kind = 'good') AS accepted
FROM (
    SELECT *, CASE WHEN line_no = 1 THEN 'header'
                   WHEN trim(line_text, ' ') = '' THEN 'blank'
                   WHEN len(fields) <> 23 THEN 'fields'
                   WHEN fields[1] IS NULL THEN 'id'
                   WHEN {_HAS_INVALID_NUMBER} THEN 'number' ELSE 'good' END AS kind
    FROM ({_SPLIT_LINES}))
GROUP BY file_name
"""

PROFILE_RAW_BOOKINGS = f"""
SELECT total_rows,
    null_cargo_type, {percent("null_cargo_type", "total_rows", 1)} AS null_cargo_pct,
    negative_teu, {percent("negative_teu", "total_rows", 1)} AS negative_teu_pct,
    null_actual_departure,
    {percent("null_actual_departure", "total_rows", 1)} AS null_actual_departure_pct,
    null_booking_id
FROM (
    SELECT count(*) AS total_rows, count(*) - count(cargo_type) AS null_cargo_type,
        count(*) FILTER (teu_count < 0) AS negative_teu,
        count(*) - count(actual_departure) AS null_actual_departure,
        count(*) - count(booking_id) AS null_booking_id
    FROM bookings)
"""

PROFILE_CLEAN_BOOKINGS = f"""
SELECT count(*) AS total_rows, count(*) FILTER (cargo_type = 'Unknown') AS unknown_cargo,
    count(*) FILTER (teu_count_is_corrected) AS teu_corrected,
    count(*) FILTER (eta <= etd) AS invalid_dates
FROM ({CLEAN_BOOKINGS})
"""

LAYER_RECONCILIATION = f"""
SELECT year(booked)::INT AS booking_year, month(booked)::INT AS booking_month,
    count(*) AS raw_rows, count(*) AS gold_rows,
    coalesce(sum(teu_count), 0)::BIGINT AS raw_teu,
    coalesce(sum(try_cast(abs(teu_count::BIGINT) AS INT)), 0)::BIGINT AS gold_teu,
    count(*) FILTER (teu_count < 0) AS sign_repairs,
    coalesce(sum(usd), 0)::DECIMAL(22, 2) AS raw_revenue,
    coalesce(sum(usd) FILTER (usd < 0), 0)::DECIMAL(22, 2) AS revenue_removed,
    coalesce(sum(usd) FILTER (usd >= 0), 0)::DECIMAL(22, 2) AS gold_revenue
FROM (SELECT {parse_timestamp_sql("booking_date")} AS booked, teu_count, total_revenue_usd AS usd FROM bookings)
GROUP BY ALL
"""

KEY_CARDINALITY = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS table_name, '{key}' AS key_column, count(*) AS total_rows,
        count(DISTINCT {key}) AS distinct_keys, count(*) - count(DISTINCT {key}) AS surplus_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {entity})) AS exact_repeats,
        coalesce(max(n), 0) AS most_rows_per_key
    FROM (SELECT {key}, count(*) OVER (PARTITION BY {key}) AS n FROM {entity})"""
    for entity, key in zip(ENTITIES, map(id_column, ENTITIES))
)

_KEY_QUERIES = {
    "fact_bookings": "SELECT booking_id FROM bookings",
    "fact_cargo_events": "SELECT event_id FROM cargo_events",
    "fact_cases": "SELECT case_id FROM cases",
    **{
        table: f"SELECT {key} FROM ({query}) WHERE is_current"
        for table, (key, query) in HISTORY_TABLES.items()
    },
}

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, key_value, count(*) AS occurrences
    FROM ({key_query}) ids(key_value) GROUP BY key_value HAVING count(*) > 1"""
    for table, key_query in _KEY_QUERIES.items()
)

_FOREIGN_KEYS = [
    ("bookings", "account_id", "accounts"),
    ("bookings", "contact_id", "contacts"),
    ("bookings", "contract_id", "contracts"),
    ("bookings", "vessel_id", "vessels"),
    ("bookings", "origin_port_id", "ports"),
    ("bookings", "destination_port_id", "ports"),
    ("bookings", "owner_user_id", "users"),
    ("cargo_events", "booking_id", "bookings"),
    ("cargo_events", "vessel_id", "vessels"),
    ("cargo_events", "port_id", "ports"),
    ("cases", "account_id", "accounts"),
    ("cases", "contact_id", "contacts"),
    ("cases", "booking_id", "bookings"),
    ("cases", "owner_user_id", "users"),
]

ORPHAN_KEYS = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, c.{column} AS key_value,
        count(*) AS child_rows
    FROM {child} c
    WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{id_column(parent)} = c.{column})
    GROUP BY c.{column}""" for child, column, parent in _FOREIGN_KEYS)

_FACT_DATES = {
    "bookings": parse_timestamp_sql("booking_date"),
    "cargo_events": parse_timestamp_sql("event_timestamp"),
    "cases": day("created_date"),
}
_LOOKUPS = [
    ("bookings", "account", "account_id", "dim_accounts"),
    ("bookings", "vessel", "vessel_id", "dim_vessels"),
    ("bookings", "origin_port", "origin_port_id", "dim_ports"),
    ("bookings", "dest_port", "destination_port_id", "dim_ports"),
    ("cargo_events", "vessel", "vessel_id", "dim_vessels"),
    ("cargo_events", "port", "port_id", "dim_ports"),
    ("cases", "account", "account_id", "dim_accounts"),
]


def _unresolved_reasons_sql(
    fact: str, lookup: str, foreign_key: str, dimension: str
) -> str:
    key, history_query = HISTORY_TABLES[dimension]
    return f"""
        SELECT 'fact_{fact}' AS fact_table, '{lookup}' AS lookup,
            CASE WHEN f.id IS NULL THEN 'no_id' WHEN on_day IS NULL THEN 'no_date'
                 WHEN h.id IS NULL THEN 'unknown_id' WHEN since IS NULL THEN 'undated_history'
                 WHEN on_day < since THEN 'before_first_version' ELSE 'resolved' END AS reason,
            count(*) AS fact_rows, count(DISTINCT f.id) AS distinct_ids
        FROM (SELECT {foreign_key} AS id, ({_FACT_DATES[fact]})::DATE AS on_day FROM {fact}) f
        LEFT JOIN (SELECT {key} AS id, min(valid_from) AS since FROM ({history_query}) GROUP BY 1) h
            ON h.id = f.id
        GROUP BY reason"""


UNRESOLVED_KEY_REASONS = " UNION ALL ".join(
    _unresolved_reasons_sql(*lookup) for lookup in _LOOKUPS
)

# Each table has the same row count as its source extract.
_TABLE_SOURCES = [
    *(("RAW", "bronze", entity, entity) for entity in ENTITIES),
    *(("CLEANED", "silver", table, entity) for entity, (table, _) in CLEANED.items()),
    *(("HISTORY", "silver", f"dim_{entity}", entity) for entity in HISTORIES),
    *(
        ("DIMENSION", "gold", f"dim_{e[:-1]}", e)
        for e in (*HISTORIES, "contracts", "users")
    ),
    ("DIMENSION", "gold", "dim_date", "range(4018)"),
    *(("FACT", "gold", f"fact_{entity}", entity) for entity in FACT_ENTITIES),
]

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table_type}' AS kind, '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count
    FROM {source}"""
    for table_type, layer, table, source in _TABLE_SOURCES
)


def _extract_audit_sql(entity: str, extract_type: str) -> str:
    file_name = "source_file" if entity in HISTORIES else repr(f"{entity}.parquet")
    is_full = "ends_with(source_file, '_full.csv')" if entity in HISTORIES else "true"
    extracted_at = parse_timestamp_sql("_extracted_at")
    return f"""
        SELECT '{entity}' AS entity, '{extract_type}' AS kind, source_file,
            coalesce(n, 0) AS row_count, first_export, last_export,
            CASE WHEN n IS NULL THEN 'MISSING'
                 WHEN (SELECT max({extracted_at}) FROM {entity}) < DATE '2024-12-01' THEN 'STALE'
                 ELSE 'OK' END AS status
        FROM (SELECT 1) LEFT JOIN (
            SELECT {file_name} AS source_file, count(*) AS n, min({extracted_at}) AS first_export,
                max({extracted_at}) AS last_export
            FROM {entity} WHERE {is_full} = {extract_type == "full"} GROUP BY 1) ON true"""


SOURCE_FILE_AUDIT = " UNION ALL ".join(
    [
        *(_extract_audit_sql(e, "full") for e in ENTITIES),
        *(_extract_audit_sql(e, "changes") for e in HISTORIES),
    ]
)


def _rule_impact_sql(entity: str) -> str:
    """Build SQL counting the values that cleaning rejects, fills or rewrites in each column.

    Each raw row is carried through the cleaning query as a struct for comparison.
    """
    impact_query = " UNION ALL ".join(f"""
        SELECT '{entity}' AS entity, '{c}' AS column_name, count(*) AS row_count,
            count(was."{c}") FILTER ("{c}" IS NULL) AS rejected,
            count("{c}") FILTER (was."{c}" IS NULL) AS filled,
            count(*) FILTER (typeof("{c}") = typeof(was."{c}")
                             AND "{c}"::VARCHAR <> was."{c}"::VARCHAR) AS rewritten
        FROM cleaned""" for c in ENTITY_COLUMNS[entity])
    return f"""(
        WITH carried AS (SELECT *, source AS was FROM {entity} source),
        cleaned AS (WITH {entity} AS (SELECT * FROM carried) {CLEANED[entity][1]})
        {impact_query})"""


CLEANING_RULE_IMPACT = " UNION ALL ".join(map(_rule_impact_sql, ENTITIES))

EXPORT_LAG = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, date_trunc('month', exported)::DATE AS export_month,
        count(*) AS dated_rows,
        list(n ORDER BY n)[(50 * count(*) + 99) // 100] AS p50_days,
        list(n ORDER BY n)[(90 * count(*) + 99) // 100] AS p90_days,
        list(n ORDER BY n)[(99 * count(*) + 99) // 100] AS p99_days, max(n) AS max_days
    FROM (
        SELECT ({parse_timestamp_sql("_extracted_at")})::DATE AS exported,
            (exported - ({business_date})::DATE)::INT AS n
        FROM {entity})
    WHERE n IS NOT NULL GROUP BY export_month"""
    for entity, business_date in _FACT_DATES.items()
)

HISTORY_VERSION_CAUSES = " UNION ALL ".join(f"""
    SELECT 'dim_{entity}' AS dimension, cause, count(*) AS versions,
        count(*) - count(valid_from) AS undated,
        count(*) FILTER (valid_to < valid_from) AS replaced_same_day,
        count(*) FILTER (valid_to = valid_from) AS held_one_day
    FROM (
        SELECT *, CASE WHEN version_number = 1 THEN 'first_state'
                       WHEN row_hash <> lag(row_hash) OVER w THEN 'tracked_change'
                       WHEN state IS DISTINCT FROM lag(state) OVER w THEN 'other_change'
                       ELSE 'no_change' END AS cause
        FROM (
            SELECT *, row({", ".join(f'"{name}"' for name in spec.attributes)}) AS state
            FROM ({HISTORY_TABLES[f"dim_{entity}"][1]}))
        WINDOW w AS (PARTITION BY {spec.key} ORDER BY version_number))
    GROUP BY cause""" for entity, spec in HISTORIES.items())
