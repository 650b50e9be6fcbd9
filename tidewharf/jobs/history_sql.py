"""SCD Type 2 history tables in DuckDB SQL, excluding their opaque surrogate keys."""

from __future__ import annotations

from tidewharf.jobs.silver_sql import CLEAN_ACCOUNTS, CLEAN_PORTS, CLEAN_VESSELS


def versions(
    source_sql: str, key: str, effective_date_col: str, *tracked_cols: str
) -> str:
    """Return SQL that adds a version number, validity interval and row hash to cleaned records."""
    hash_input = " || '||' || ".join(
        f"coalesce(\"{col}\"::VARCHAR, '')" for col in tracked_cols
    )
    return f"""
        SELECT *,
            {effective_date_col} AS valid_from,
            lead({effective_date_col}) OVER w - 1 AS valid_to,
            lead({effective_date_col}) OVER w IS NULL AS is_current,
            md5({hash_input}) AS row_hash,
            (row_number() OVER w)::INT AS version_number
        FROM ({source_sql})
        WINDOW w AS (PARTITION BY {key} ORDER BY {effective_date_col} NULLS FIRST, _extracted_at)"""


def account_versions_sql(source_sql: str) -> str:
    """Return SQL that builds SCD2 history from a query of cleaned account records."""
    tracked_cols = ("account_tier", "region", "country_code", "is_active")
    return versions(source_sql, "account_id", "last_modified_date", *tracked_cols)


def in_force(alias: str, as_of_date: str) -> str:
    """Return a SQL predicate testing whether the version in ``alias`` is valid on the date."""
    return f"""({alias}.valid_from <= {as_of_date}
                AND ({alias}.valid_to IS NULL OR {alias}.valid_to >= {as_of_date}))"""


_VERSION_COLUMNS = "valid_from, valid_to, is_current, row_hash, version_number"

ACCOUNT_COLUMNS = f"""
account_id, account_tier, region, country_code, is_active, account_name, industry,
annual_revenue_usd, employee_count, primary_trade_lane, owner_user_id, {_VERSION_COLUMNS}
"""

SCD2_ACCOUNTS = (
    f"SELECT {ACCOUNT_COLUMNS} FROM ({account_versions_sql(CLEAN_ACCOUNTS)})"
)

_VESSEL_VERSIONS = versions(
    CLEAN_VESSELS, "vessel_id", "last_updated", "flag_country", "operator", "is_active"
)
SCD2_VESSELS = f"""
SELECT vessel_id, imo_number, vessel_name, vessel_type, flag_country, "operator", capacity_teu,
    year_built, is_active, home_port_code, {_VERSION_COLUMNS}
FROM ({_VESSEL_VERSIONS})
"""

_PORT_VERSIONS = versions(
    CLEAN_PORTS,
    "port_id",
    "last_updated",
    "port_type",
    "annual_capacity_teu",
    "is_active",
)
SCD2_PORTS = f"""
SELECT port_id, port_code, port_name, country_code, region, port_type, annual_capacity_teu,
    is_active, {_VERSION_COLUMNS}
FROM ({_PORT_VERSIONS})
"""

HISTORY_TABLES = {
    "dim_accounts": ("account_id", SCD2_ACCOUNTS),
    "dim_vessels": ("vessel_id", SCD2_VESSELS),
    "dim_ports": ("port_id", SCD2_PORTS),
}

SCD2_BUILD_ALL = " UNION ALL ".join(f"""
    SELECT '{table}' AS dimension,
        count(*) AS total_rows,
        count(*) FILTER (is_current) AS current_rows,
        count(*) FILTER (NOT is_current) AS historical_rows,
        count(DISTINCT {key}) AS entities,
        count(*) FILTER (version_number = 2) AS entities_with_history,
        count(*) FILTER (version_number = 2 AND valid_from IS NULL) AS entities_with_many_current
    FROM ({history_sql})""" for table, (key, history_sql) in HISTORY_TABLES.items())

ACCOUNTS_AS_OF = f"""
SELECT account_id, account_tier, region, valid_from, valid_to, is_current, version_number
FROM ({SCD2_ACCOUNTS}) a
WHERE {in_force("a", "DATE '2023-10-01'")}
"""

CHANGED_ACCOUNTS = f"""
SELECT account_id, account_name, count(*) AS versions
FROM ({SCD2_ACCOUNTS})
GROUP BY ALL HAVING count(*) > 1
ORDER BY account_id, account_name NULLS FIRST
"""

FIRST_CHANGED_ACCOUNT_HISTORY = f"""
SELECT account_id, account_tier, region, valid_from, valid_to, is_current, version_number,
    coalesce({in_force("a", "DATE '2023-10-01'")}, false) AS in_force
FROM ({SCD2_ACCOUNTS}) a
WHERE account_id = (SELECT min(account_id) FROM ({CHANGED_ACCOUNTS}))
ORDER BY valid_from NULLS FIRST, version_number
"""

ACCOUNT_VERSIONS_LOOKUP = f"""
SELECT account_id, version_number, account_name, account_tier, region, country_code, is_active,
    valid_from, valid_to, is_current, row_hash
FROM ({SCD2_ACCOUNTS})
WHERE account_id IN (SELECT account_id FROM accounts WHERE NOT ends_with(source_file, '_full.csv'))
ORDER BY account_id DESC, version_number
"""

CURRENT_ACCOUNTS = f"""
SELECT * FROM ({SCD2_ACCOUNTS})
QUALIFY version_number = max(version_number) OVER (PARTITION BY account_id)
"""

_DAILY_ACCOUNTS = f"""
SELECT * EXCLUDE (version_number, valid_to, is_current) FROM ({SCD2_ACCOUNTS})
WHERE valid_from <= coalesce(valid_to, valid_from)
"""

SCD2_ACCOUNTS_CHANGES_ONLY = f"""
WITH daily AS (
    SELECT *, [coalesce(account_tier, ''), coalesce(region, ''), coalesce(country_code, ''),
               is_active::VARCHAR] AS tracked
    FROM ({_DAILY_ACCOUNTS})),
openers AS (
    SELECT * FROM daily
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY account_id ORDER BY valid_from)),
newest AS (SELECT DISTINCT ON (account_id) * FROM daily ORDER BY account_id, valid_from DESC)
SELECT o.account_id, (row_number() OVER w)::INT AS version_number,
    o.account_tier, o.region, o.country_code, o.is_active,
    n.account_name, n.industry, n.annual_revenue_usd,
    o.valid_from, lead(o.valid_from) OVER w - 1 AS valid_to,
    lead(o.valid_from) OVER w IS NULL AS is_current
FROM openers o JOIN newest n ON n.account_id = o.account_id
WINDOW w AS (PARTITION BY o.account_id ORDER BY o.valid_from)
"""

TIER_TRANSITIONS = f"""
WITH steps AS (
    SELECT account_id, valid_from, account_tier AS to_tier,
        lag(account_tier) OVER w AS from_tier, min(valid_from) OVER w AS first_day
    FROM ({_DAILY_ACCOUNTS})
    WINDOW w AS (PARTITION BY account_id ORDER BY valid_from)),
moves AS (
    SELECT *, coalesce(lag(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from),
                       first_day) AS since
    FROM steps WHERE valid_from > first_day AND from_tier IS DISTINCT FROM to_tier)
SELECT year(valid_from)::INT AS move_year, from_tier, to_tier, count(*) AS moves,
    count(DISTINCT account_id) AS accounts, avg(valid_from - since) AS avg_days_in_tier
FROM moves GROUP BY ALL
"""
