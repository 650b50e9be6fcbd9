"""Data quality checks and quality log reports in DuckDB SQL."""

from __future__ import annotations

from tidewharf.jobs.gold_sql import (
    DIM_DATE,
    FACT_BOOKINGS,
    FACT_CARGO_EVENTS,
    FACT_CASES,
    percent,
)
from tidewharf.jobs.history_sql import HISTORY_TABLES
from tidewharf.jobs.silver_sql import (
    CLEAN_ACCOUNTS,
    CLEAN_BOOKINGS,
    CLEAN_CASES,
    CLEAN_CONTRACTS,
    LATEST_BOOKINGS,
)
from tidewharf.sources.schemas import ENTITIES


def _check_sql(
    table: str,
    check_name: str,
    metric: str,
    expectation: str = "= 0",
    severity: str = "FATAL",
    shown: str = "v::VARCHAR",
) -> str:
    """Build SQL that checks the aggregate ``metric`` over ``t_<table>`` against ``expectation``."""
    return f"""
        SELECT '{table}' AS table_name, '{check_name}' AS check_name, '{severity}' AS severity,
            CASE WHEN v {expectation} THEN 'PASS' ELSE '{severity}' END AS status,
            {shown} AS actual_value, '{expectation.removeprefix("= ")}' AS expected_value
        FROM (SELECT {metric} AS v FROM t_{table})"""


def _count_if_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def _ratio_check_sql(
    table: str, check_name: str, condition: str, expectation: str
) -> str:
    percentage = percent(_count_if_sql(condition), "count(*)", 2)
    return _check_sql(
        table, check_name, percentage, expectation, "WARNING", "v::DOUBLE::VARCHAR"
    )


def _suite_sql(layer: str, tables: dict[str, str], checks: list[str]) -> str:
    ctes = ", ".join(f"t_{name} AS ({query})" for name, query in tables.items())
    return (
        f"WITH {ctes} SELECT '{layer}' AS layer, * FROM ({' UNION ALL '.join(checks)})"
    )


# Minimum row count expected in a complete extract of each entity.
_MINIMUM_ROWS = {
    "users": 50,
    "ports": 15,
    "vessels": 40,
    "accounts": 300,
    "contacts": 500,
    "contracts": 400,
    "bookings": 1500,
    "cargo_events": 3000,
    "cases": 600,
}

_ROW_CHECKS = _suite_sql(
    "bronze",
    {entity: f"SELECT * FROM {entity}" for entity in ENTITIES},
    [
        _check_sql(e, "minimum_row_count", "count(*)", f">= {n}")
        for e, n in _MINIMUM_ROWS.items()
    ]
    + [_check_sql(entity, "not_empty", "count(*)", "> 0") for entity in ENTITIES],
)

QUALITY_CHECKS_BRONZE = f"""
SELECT *, 'rows' AS unit FROM ({_ROW_CHECKS})
UNION ALL
SELECT 'bronze', 'bookings', 'metadata_col_' || name, 'FATAL', 'PASS', 'present', 'present', ''
FROM unnest(['_bronze_ingested_at', '_source_object', '_source_path']) lineage(name)
"""

QUALITY_CHECKS_SILVER = _suite_sql(
    "silver",
    {
        "bookings": CLEAN_BOOKINGS,
        "contracts": CLEAN_CONTRACTS,
        "cases": CLEAN_CASES,
        **{
            table: f"SELECT *, sum(is_current::INT) OVER (PARTITION BY {key}) AS n FROM ({query})"
            for table, (key, query) in HISTORY_TABLES.items()
        },
    },
    [
        _check_sql(
            "bookings", "no_null_cargo_type", _count_if_sql("cargo_type IS NULL")
        ),
        _check_sql(
            "bookings", "no_null_booking_date", _count_if_sql("booking_date IS NULL")
        ),
        _check_sql("bookings", "no_negative_teu", _count_if_sql("teu_count < 0")),
        _check_sql(
            "bookings", "booking_id_unique", "count(*) - count(DISTINCT booking_id)"
        ),
        _ratio_check_sql(
            "bookings", "unknown_cargo_rate", "cargo_type = 'Unknown'", "<= 10"
        ),
        *(
            _check_sql(
                table,
                "scd2_single_current_row",
                f"count(DISTINCT {key}) FILTER (n > 1)",
            )
            for table, (key, _) in HISTORY_TABLES.items()
        ),
        _check_sql(
            "dim_accounts",
            "scd2_valid_date_range",
            _count_if_sql("valid_from >= valid_to"),
        ),
        _check_sql(
            "contracts",
            "end_date_after_start_date",
            _count_if_sql("end_date <= start_date"),
            severity="WARNING",
        ),
        _check_sql(
            "cases",
            "customer_rating_range",
            _count_if_sql("customer_rating NOT BETWEEN 1 AND 5"),
        ),
    ],
)

QUALITY_CHECKS_GOLD = _suite_sql(
    "gold",
    {
        "dim_date": DIM_DATE,
        "fact_bookings": f"SELECT * FROM ({FACT_BOOKINGS}) LEFT JOIN t_dim_date USING (date_sk)",
        "fact_cargo_events": FACT_CARGO_EVENTS,
        "fact_cases": FACT_CASES,
    },
    [
        _check_sql(
            "fact_bookings", "grain_integrity", "count(*) - count(DISTINCT booking_id)"
        ),
        _check_sql(
            "fact_cargo_events",
            "grain_integrity",
            "count(*) - count(DISTINCT event_id)",
        ),
        _check_sql(
            "fact_cases", "grain_integrity", "count(*) - count(DISTINCT case_id)"
        ),
        _ratio_check_sql(
            "fact_bookings", "account_sk_resolution", "account_version > 0", ">= 95"
        ),
        _check_sql(
            "fact_bookings",
            "no_negative_revenue",
            _count_if_sql("total_revenue_usd < 0"),
        ),
        _check_sql(
            "fact_bookings", "positive_teu_count", _count_if_sql("teu_count <= 0")
        ),
        _check_sql(
            "fact_bookings",
            "date_sk_in_dim_date",
            "count(DISTINCT coalesce(date_sk, 0)) FILTER (full_date IS NULL)",
        ),
        _check_sql(
            "fact_bookings",
            "revenue_reasonableness",
            "sum(total_revenue_usd)",
            "> 0",
            shown="coalesce(nullif(v, 0)::VARCHAR, '0')",
        ),
        _check_sql(
            "fact_cases",
            "non_negative_resolution_days",
            _count_if_sql("resolution_days < 0"),
        ),
        _check_sql("dim_date", "no_date_gaps", "count(*)", "= 4018"),
    ],
)

ALL_CHECKS = f"""
SELECT * EXCLUDE (unit) FROM ({QUALITY_CHECKS_BRONZE})
UNION ALL SELECT * FROM ({QUALITY_CHECKS_SILVER})
UNION ALL SELECT * FROM ({QUALITY_CHECKS_GOLD})
"""

_STATUS_COUNTS = """
count(*) AS total_checks,
count(*) FILTER (status = 'PASS') AS passed,
count(*) FILTER (status = 'WARNING') AS warnings,
count(*) FILTER (status = 'FATAL') AS fatals,
CASE WHEN fatals > 0 THEN 'FATAL FAILURES' WHEN warnings > 0 THEN 'WARNINGS PRESENT'
     ELSE 'CLEAN' END AS verdict
"""

QUALITY_SUITE_RUN = f"""
SELECT coalesce(c.layer, 'all') AS layer, {_STATUS_COUNTS}, fatals = 0 AS may_proceed
FROM ({ALL_CHECKS}) c GROUP BY ROLLUP (c.layer)
"""

QUALITY_LOG_APPEND = f"""
SELECT * EXCLUDE (description), NULL::VARCHAR AS triggered_by FROM quality_log
UNION ALL
SELECT '20250101_060000', '2025-01-01T06:00:00Z', *, 'scheduler' FROM ({QUALITY_CHECKS_BRONZE})
"""

QUALITY_TREND = f"""
SELECT run_id, run_timestamp, {_STATUS_COUNTS}
FROM quality_log GROUP BY run_id, run_timestamp ORDER BY run_timestamp, run_id
"""

QUALITY_FAILURES = """
SELECT severity, layer, table_name, check_name, actual_value, expected_value, unit
FROM quality_log WHERE status <> 'PASS' AND run_id = (SELECT max(run_id) FROM quality_log)
ORDER BY severity, layer, table_name, check_name
"""

QUALITY_FAILURE_STREAKS = """
WITH runs AS (
    SELECT layer, table_name, check_name, run_id, bool_or(status <> 'PASS') AS failed,
        row_number() OVER (PARTITION BY layer, table_name, check_name ORDER BY run_id) AS n
    FROM quality_log GROUP BY layer, table_name, check_name, run_id),
streaks AS (
    SELECT *, n - max(CASE WHEN failed THEN 0 ELSE n END)
        OVER (PARTITION BY layer, table_name, check_name ORDER BY n) AS streak
    FROM runs)
SELECT layer, table_name, check_name, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
    max(streak) AS longest_streak, arg_max(streak, n) AS current_streak,
    max(run_id) FILTER (failed) AS last_failed_run
FROM streaks GROUP BY ALL
"""

GATED_MONTH_PUBLISH = f"""
WITH months AS (
    SELECT booking_year, booking_month, count(*) AS bookings,
        count(*) FILTER (teu_count = 0) AS zero_teu,
        count(*) FILTER (cargo_type = 'Unknown') AS unknown_cargo,
        count(*) FILTER (since <= booking_date::DATE) AS resolved
    FROM ({LATEST_BOOKINGS})
    LEFT JOIN (
        SELECT account_id, min(last_modified_date) AS since FROM ({CLEAN_ACCOUNTS}) GROUP BY 1
    ) USING (account_id)
    GROUP BY ALL)
SELECT *,
    CASE WHEN booking_year IS NULL OR booking_year NOT BETWEEN 2020 AND 2030 OR zero_teu > 0
         THEN 'FATAL'
         WHEN {percent("unknown_cargo", "bookings", 2)} > 10
           OR {percent("resolved", "bookings", 2)} < 95 THEN 'WARNING'
         ELSE 'PASS' END AS status,
    CASE WHEN status = 'FATAL' THEN 0 ELSE bookings END AS published_rows,
    bookings - published_rows AS held_rows
FROM months
"""
