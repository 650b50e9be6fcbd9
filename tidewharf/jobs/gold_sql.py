"""The star schema in DuckDB SQL. Version numbers replace the opaque surrogate keys."""

from __future__ import annotations

from tidewharf.jobs.history_sql import SCD2_ACCOUNTS, SCD2_PORTS, SCD2_VESSELS, in_force
from tidewharf.jobs.silver_sql import (
    CLEAN_BOOKINGS,
    CLEAN_CARGO_EVENTS,
    CLEAN_CASES,
    CLEAN_CONTRACTS,
    CLEAN_USERS,
    NON_CANCELLED_BOOKINGS,
)


def percent(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for a percentage with half-even rounding, using integer arithmetic."""
    scaled = f"(({numerator}) * {100 * 10**decimals})"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} // {divisor})"
    round_up = f"(2 * ({scaled} % {divisor}) + {quotient} % 2 > {divisor})::INT"
    return f"(({quotient} + {round_up}) * {10**-decimals})::DECIMAL({3 + decimals}, {decimals})"


SLA_TARGET = "CASE priority WHEN 'Critical' THEN 1 WHEN 'High' THEN 3 WHEN 'Low' THEN 14 ELSE 7 END"

DIM_DATE = """
SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d::DATE AS full_date, year(d)::INT AS "year",
    quarter(d)::INT AS "quarter", month(d)::INT AS "month", monthname(d) AS month_name,
    strftime(d, '%b') AS month_name_short, quarter(d)::INT AS fiscal_quarter,
    week(d)::INT AS week_of_year, isodow(d)::INT AS day_of_week, dayname(d) AS day_name,
    strftime(d, '%a') AS day_name_short, day(d)::INT AS day_of_month, isodow(d) > 5 AS is_weekend,
    false AS is_holiday, 'Q' || quarter(d) || ' ' || year(d) AS quarter_label,
    strftime(d, '%b %Y') AS month_year_label, strftime(d, '%Y-W%V') AS week_label
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) days(d)
"""

DIM_ACCOUNT = f"""
SELECT *,
    CASE WHEN annual_revenue_usd >= 100000000 THEN 'Enterprise'
         WHEN annual_revenue_usd >= 10000000 THEN 'Large'
         WHEN annual_revenue_usd >= 1000000 THEN 'Mid-Market' ELSE 'SMB' END AS revenue_band,
    concat_ws(' | ', account_name, account_tier, country_code) AS account_display_label,
    NOT is_current AS is_historical
FROM ({SCD2_ACCOUNTS})
"""

DIM_VESSEL = f"""
SELECT *,
    CASE WHEN capacity_teu >= 18000 THEN 'Ultra Large (ULCV)'
         WHEN capacity_teu >= 10000 THEN 'Very Large'
         WHEN capacity_teu >= 5000 THEN 'Large'
         WHEN capacity_teu >= 2000 THEN 'Medium' ELSE 'Small / Feeder' END AS vessel_size_category,
    2025 - year_built AS vessel_age_years,
    CASE WHEN year_built >= 2020 THEN '0–5 years'
         WHEN year_built >= 2015 THEN '6–10 years'
         WHEN year_built >= 2005 THEN '11–20 years' ELSE '20+ years' END AS vessel_age_band
FROM ({SCD2_VESSELS})
"""

DIM_PORT = f"""
SELECT *,
    CASE WHEN annual_capacity_teu >= 20000000 THEN 'Mega Hub'
         WHEN annual_capacity_teu >= 5000000 THEN 'Major Hub'
         WHEN annual_capacity_teu >= 1000000 THEN 'Regional Hub'
         ELSE 'Feeder Port' END AS capacity_band,
    concat_ws(' ', port_name, '(' || port_code || ')') AS port_display_label
FROM ({SCD2_PORTS})
"""

DIM_CONTRACT = f"""
SELECT *,
    (end_date - start_date)::INT AS contract_duration_days,
    coalesce(status = 'Active' AND end_date >= DATE '2025-01-01', false) AS is_currently_active,
    coalesce(list_position(['Standard', 'Preferred', 'Premium', 'Key Account'], rate_tier), 0)::INT
        AS rate_tier_rank
FROM ({CLEAN_CONTRACTS})
"""

DIM_USER = (
    f"SELECT *, concat_ws(' ', first_name, last_name) AS full_name FROM ({CLEAN_USERS})"
)


def _dimension_counts_sql(table: str, key: str, query: str, versioned: bool) -> str:
    current_count = "count(*) FILTER (is_current)" if versioned else "NULL::BIGINT"
    return f"""
        SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
            count(*) AS distinct_keys, {current_count} AS current_rows,
            count(*) - {current_count} AS historical_rows
        FROM ({query})"""


GOLD_DIMENSIONS_BUILD = " UNION ALL ".join(
    [
        _dimension_counts_sql("dim_date", "date_sk", DIM_DATE, False),
        _dimension_counts_sql("dim_account", "account_sk", DIM_ACCOUNT, True),
        _dimension_counts_sql("dim_vessel", "vessel_sk", DIM_VESSEL, True),
        _dimension_counts_sql("dim_port", "port_sk", DIM_PORT, True),
        _dimension_counts_sql("dim_contract", "contract_id", DIM_CONTRACT, False),
        _dimension_counts_sql("dim_user", "user_id", DIM_USER, False),
    ]
)

BOOKING_DATE = "b.booking_date::DATE"

FACT_BOOKINGS = f"""
SELECT booking_id, booking_reference, strftime(booking_date, '%Y%m%d')::INT AS date_sk,
    contract_id, b.owner_user_id, booking_status, cargo_type, container_size,
    strftime(booking_date, '%b %Y') AS booking_month_label, teu_count, freight_rate_usd,
    total_revenue_usd, (eta - etd)::INT AS scheduled_transit_days,
    (actual_arrival - eta)::INT AS arrival_delay_days, actual_arrival > eta AS is_delayed,
    teu_count_is_corrected, booking_date, etd, eta, actual_departure, actual_arrival,
    booking_year, booking_month, a.version_number AS account_version,
    v.version_number AS vessel_version, o.version_number AS origin_port_version,
    d.version_number AS dest_port_version
FROM ({CLEAN_BOOKINGS}) b
LEFT JOIN ({SCD2_ACCOUNTS}) a ON a.account_id = b.account_id AND {in_force("a", BOOKING_DATE)}
LEFT JOIN ({SCD2_VESSELS}) v ON v.vessel_id = b.vessel_id AND {in_force("v", BOOKING_DATE)}
LEFT JOIN ({SCD2_PORTS}) o ON o.port_id = b.origin_port_id AND {in_force("o", BOOKING_DATE)}
LEFT JOIN ({SCD2_PORTS}) d ON d.port_id = b.destination_port_id AND {in_force("d", BOOKING_DATE)}
"""

FACT_CARGO_EVENTS = f"""
SELECT event_id, booking_id, strftime(event_date, '%Y%m%d')::INT AS date_sk, event_type,
    event_timestamp, event_date, location_lat, location_lon, delay_hours,
    coalesce(delay_hours > 0, false) AS is_delay_event, notes,
    v.version_number AS vessel_version, p.version_number AS port_version
FROM ({CLEAN_CARGO_EVENTS}) e
LEFT JOIN ({SCD2_VESSELS}) v ON v.vessel_id = e.vessel_id AND {in_force("v", "event_date")}
LEFT JOIN ({SCD2_PORTS}) p ON p.port_id = e.port_id AND {in_force("p", "event_date")}
"""

FACT_CASES = f"""
SELECT case_id, case_number, booking_id, strftime(created_date, '%Y%m%d')::INT AS date_sk,
    c.owner_user_id, category, priority, status, created_date, resolved_date, resolution_days,
    customer_rating, {SLA_TARGET} AS sla_days_target,
    coalesce(resolution_days > {SLA_TARGET}, false) AS is_sla_breached,
    a.version_number AS account_version
FROM ({CLEAN_CASES}) c
LEFT JOIN ({SCD2_ACCOUNTS}) a ON a.account_id = c.account_id AND {in_force("a", "created_date")}
"""


def _fact_profile_sql(table: str, grain: str, **conditions: str) -> str:
    count_queries = {
        "total_rows": f"SELECT count(*) FROM {table}",
        "repeated_ids": (
            f"SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {grain} HAVING count(*) > 1)"
        ),
        **{
            name: f"SELECT count(*) FROM {table} WHERE {cond}"
            for name, cond in conditions.items()
        },
    }
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{measure}' AS measure, ({query}) AS n,
            ({count_queries["total_rows"]}) AS whole"""
        for measure, query in count_queries.items()
    )


_BOOKING_PROFILE = _fact_profile_sql(
    "fact_bookings",
    "booking_id",
    account_resolved="account_version IS NOT NULL",
    vessel_resolved="vessel_version IS NOT NULL",
    delayed="is_delayed",
    unknown_cargo="cargo_type = 'Unknown'",
)

GOLD_FACTS_BUILD = f"""
WITH fact_bookings AS ({FACT_BOOKINGS}),
fact_cargo_events AS ({FACT_CARGO_EVENTS}),
fact_cases AS ({FACT_CASES})
SELECT table_name, measure, n, {percent("n", "whole", 1)} AS pct
FROM ({_BOOKING_PROFILE}
    UNION ALL {_fact_profile_sql("fact_cargo_events", "event_id", delay_events="is_delay_event")}
    UNION ALL {_fact_profile_sql("fact_cases", "case_id", sla_breaches="is_sla_breached")})
"""

BOOKINGS_IN_DATE_RANGE = f"""
SELECT booking_id, account_id, booking_date, booking_status, teu_count, total_revenue_usd,
    date_sk, day_name, week_label
FROM ({CLEAN_BOOKINGS}) b JOIN ({DIM_DATE}) ON full_date = {BOOKING_DATE}
WHERE full_date BETWEEN '2024-01-01' AND '2024-01-03'
"""

DAILY_BOOKING_CALENDAR = f"""
SELECT d.*, count(booking_id) AS bookings, coalesce(sum(teu_count), 0)::BIGINT AS total_teu,
    coalesce(sum(total_revenue_usd), 0)::DECIMAL(22, 2) AS total_revenue
FROM ({DIM_DATE}) d LEFT JOIN ({NON_CANCELLED_BOOKINGS}) b ON full_date = {BOOKING_DATE}
GROUP BY ALL
"""
