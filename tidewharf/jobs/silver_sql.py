"""Silver cleaning queries in DuckDB SQL, reading from views named after the extracts."""

from __future__ import annotations

from tidewharf.sources.schemas import ENTITY_COLUMNS


def day(column: str) -> str:
    """Build SQL that strictly parses a string column as an ISO date, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'
               THEN try_cast({column} AS DATE) END"""


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that strictly parses a string column as a UTC timestamp, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
    return f"""CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001'
               THEN try_cast(left({column}, 19) AS TIMESTAMP) END"""


def _parse_dates_sql(*columns: str) -> str:
    return ", ".join(f"{day(column)} AS {column}" for column in columns)


def _apply_to_columns(template: str, *columns: str) -> str:
    return ", ".join(f"{template.format(column)} AS {column}" for column in columns)


_TRIM = "trim({0}, ' ')"
_LOWER = f"lower({_TRIM})"
_UPPER = f"upper({_TRIM})"
_TITLE = (
    f"array_to_string([upper(w[1]) || w[2:] FOR w IN string_split({_LOWER}, ' ')], ' ')"
)
_POSITIVE = "CASE WHEN {0} > 0 THEN {0} END"
_IS_ACTIVE = "coalesce(upper(is_active) = 'TRUE', false) AS is_active"

CLEAN_USERS = f"""
SELECT * REPLACE (
    {_apply_to_columns(_TITLE, "first_name", "last_name")},
    {_apply_to_columns(_LOWER, "email")},
    {_apply_to_columns(_TRIM, "department", "role", "region")},
    {_IS_ACTIVE},
    {_parse_dates_sql("created_date", "last_login_date")})
FROM users
"""

CLEAN_PORTS = f"""
SELECT * EXCLUDE (source_file) REPLACE (
    {_apply_to_columns(_UPPER, "port_code", "country_code")},
    {_apply_to_columns(_TRIM, "region")},
    {_apply_to_columns(_TITLE, "port_type")},
    {_apply_to_columns(_POSITIVE, "annual_capacity_teu")},
    {_IS_ACTIVE},
    {_parse_dates_sql("last_updated")})
FROM ports
"""

CLEAN_VESSELS = f"""
SELECT * EXCLUDE (source_file) REPLACE (
    {_apply_to_columns(_TRIM, "vessel_name", '"operator"')},
    {_apply_to_columns(_TITLE, "vessel_type")},
    {_apply_to_columns(_UPPER, "flag_country")},
    {_apply_to_columns(_POSITIVE, "capacity_teu")},
    CASE WHEN year_built BETWEEN 1950 AND 2025 THEN year_built END AS year_built,
    {_IS_ACTIVE},
    {_parse_dates_sql("last_updated")})
FROM vessels
"""

CLEAN_ACCOUNTS_WITH_SOURCE = f"""
SELECT * REPLACE (
    {_apply_to_columns(_TRIM, "account_name", "region")},
    {_apply_to_columns(_TITLE, "industry", "account_tier")},
    {_apply_to_columns(_UPPER, "country_code")},
    {_apply_to_columns(_POSITIVE, "annual_revenue_usd", "employee_count")},
    {_IS_ACTIVE},
    {_parse_dates_sql("created_date", "last_modified_date")})
FROM accounts
"""

CLEAN_ACCOUNTS = f"SELECT * EXCLUDE (source_file) FROM ({CLEAN_ACCOUNTS_WITH_SOURCE})"

CLEAN_CONTACTS = f"""
SELECT * REPLACE (
    {_apply_to_columns(_TITLE, "first_name", "last_name", "job_title", "contact_type")},
    {_apply_to_columns(_LOWER, "email")},
    {_IS_ACTIVE},
    {_parse_dates_sql("created_date")})
FROM contacts
"""

CLEAN_CONTRACTS = f"""
SELECT * REPLACE (CASE WHEN end_date <= start_date THEN NULL ELSE end_date END AS end_date)
FROM (
    SELECT * REPLACE (
        {_apply_to_columns(_TITLE, "contract_type", "rate_tier", "cargo_type", "status")},
        {_apply_to_columns(_POSITIVE, "volume_commitment_teu", "rate_per_teu_usd", "contract_value_usd")},
        {_parse_dates_sql("start_date", "end_date", "created_date")})
    FROM contracts)
"""

CLEAN_BOOKINGS = f"""
SELECT *,
    coalesce(eta <= etd, false) AS has_invalid_dates,
    year(booking_date)::INT AS booking_year,
    month(booking_date)::INT AS booking_month
FROM (
    SELECT * REPLACE (
        CASE WHEN cargo_type IS NULL THEN 'Unknown'
             ELSE {_TITLE.format("cargo_type")} END AS cargo_type,
        {_apply_to_columns(_UPPER, "container_size")},
        try_cast(abs(teu_count::BIGINT) AS INT) AS teu_count,
        {_apply_to_columns(_TITLE, "booking_status")},
        CASE WHEN total_revenue_usd >= 0 THEN total_revenue_usd END AS total_revenue_usd,
        {parse_timestamp_sql("booking_date")} AS booking_date,
        {_parse_dates_sql("etd", "eta", "actual_departure", "actual_arrival")},
        {_parse_dates_sql("created_date", "last_modified_date")}),
        coalesce(bookings.teu_count < 0, false) AS teu_count_is_corrected
    FROM bookings)
"""

CLEAN_CARGO_EVENTS = f"""
SELECT *, event_timestamp::DATE AS event_date
FROM (
    SELECT * REPLACE (
        {_apply_to_columns(_TITLE, "event_type")},
        {parse_timestamp_sql("event_timestamp")} AS event_timestamp,
        CASE WHEN abs(location_lat) <= 90 THEN location_lat END AS location_lat,
        CASE WHEN abs(location_lon) <= 180 THEN location_lon END AS location_lon,
        CASE WHEN delay_hours < 0 THEN 0 ELSE delay_hours END AS delay_hours)
    FROM cargo_events)
"""

CLEAN_CASES = f"""
SELECT * REPLACE (
    {_apply_to_columns(_TITLE, "category", "priority", "status")},
    {_parse_dates_sql("created_date", "resolved_date")},
    CASE WHEN resolution_days >= 0 THEN resolution_days END AS resolution_days,
    CASE WHEN customer_rating BETWEEN 1 AND 5 THEN customer_rating END AS customer_rating)
FROM cases
"""

CLEANED = {
    "users": ("users", CLEAN_USERS),
    "ports": ("ports_all_versions", CLEAN_PORTS),
    "vessels": ("vessels_all_versions", CLEAN_VESSELS),
    "accounts": ("accounts_all_versions", CLEAN_ACCOUNTS),
    "contacts": ("contacts", CLEAN_CONTACTS),
    "contracts": ("contracts", CLEAN_CONTRACTS),
    "bookings": ("bookings", CLEAN_BOOKINGS),
    "cargo_events": ("cargo_events", CLEAN_CARGO_EVENTS),
    "cases": ("cases", CLEAN_CASES),
}


def _nullified_counts_sql(entity: str) -> str:
    table, cleaning_query = CLEANED[entity]
    non_null_counts = ", ".join(
        f'count("{column}")' for column in ENTITY_COLUMNS[entity]
    )
    return f"""
        SELECT '{table}' AS table_name, b.n AS rows_in, s.n AS rows_out,
            list_sum([greatest(p[1] - p[2], 0) FOR p IN list_zip(b.filled, s.filled)])::BIGINT
                AS values_nulled
        FROM (SELECT count(*) AS n, [{non_null_counts}] AS filled FROM {entity}) b
        POSITIONAL JOIN (SELECT count(*) AS n, [{non_null_counts}] AS filled FROM ({cleaning_query})) s"""


SILVER_CLEAN_ALL = " UNION ALL ".join(map(_nullified_counts_sql, CLEANED))


def latest_per_key_sql(query: str, key: str) -> str:
    """Build SQL that deduplicates by ``key``, keeping the most recently extracted row."""
    return f"SELECT DISTINCT ON ({key}) * FROM ({query}) ORDER BY {key}, _extracted_at DESC"


LATEST_BOOKINGS = latest_per_key_sql(CLEAN_BOOKINGS, "booking_id")
NON_CANCELLED_BOOKINGS = (
    f"SELECT * FROM ({LATEST_BOOKINGS}) WHERE booking_status <> 'Cancelled'"
)
LATEST_EVENTS = latest_per_key_sql(CLEAN_CARGO_EVENTS, "event_id")
LATEST_CASES = latest_per_key_sql(CLEAN_CASES, "case_id")
