"""Schemas of the source extracts. CSV fields are mapped to columns by position."""

from __future__ import annotations

import re

# The fields of each entity's extract, in file order. The first is the entity's ID. Dates,
# timestamps and flags arrive as strings.
ENTITY_SCHEMAS = {
    "users": """
        user_id STRING, first_name STRING, last_name STRING, email STRING, department STRING,
        role STRING, region STRING, is_active STRING, created_date STRING, last_login_date STRING,
        _extracted_at STRING
    """,
    "ports": """
        port_id STRING, port_code STRING, port_name STRING, country_code STRING, region STRING,
        port_type STRING, annual_capacity_teu BIGINT, is_active STRING, last_updated STRING,
        _extracted_at STRING
    """,
    "vessels": """
        vessel_id STRING, imo_number STRING, vessel_name STRING, vessel_type STRING,
        flag_country STRING, operator STRING, capacity_teu INT, year_built INT, is_active STRING,
        home_port_code STRING, last_updated STRING, _extracted_at STRING
    """,
    "accounts": """
        account_id STRING, account_name STRING, industry STRING, account_tier STRING,
        region STRING, country_code STRING, annual_revenue_usd BIGINT, employee_count INT,
        primary_trade_lane STRING, owner_user_id STRING, is_active STRING, created_date STRING,
        last_modified_date STRING, _extracted_at STRING
    """,
    "contacts": """
        contact_id STRING, account_id STRING, first_name STRING, last_name STRING, email STRING,
        phone STRING, job_title STRING, contact_type STRING, is_active STRING,
        created_date STRING, _extracted_at STRING
    """,
    "contracts": """
        contract_id STRING, account_id STRING, contract_name STRING, contract_type STRING,
        rate_tier STRING, origin_region STRING, destination_region STRING, cargo_type STRING,
        volume_commitment_teu INT, rate_per_teu_usd INT, contract_value_usd BIGINT,
        start_date STRING, end_date STRING, status STRING, owner_user_id STRING,
        created_date STRING, _extracted_at STRING
    """,
    "bookings": """
        booking_id STRING, booking_reference STRING, account_id STRING, contact_id STRING,
        contract_id STRING, vessel_id STRING, origin_port_id STRING, destination_port_id STRING,
        cargo_type STRING, container_size STRING, teu_count INT, booking_status STRING,
        freight_rate_usd INT, total_revenue_usd DECIMAL(12,2), booking_date STRING, etd STRING,
        eta STRING, actual_departure STRING, actual_arrival STRING, owner_user_id STRING,
        created_date STRING, last_modified_date STRING, _extracted_at STRING
    """,
    "cargo_events": """
        event_id STRING, booking_id STRING, vessel_id STRING, port_id STRING, event_type STRING,
        event_timestamp STRING, location_lat DECIMAL(9,6), location_lon DECIMAL(9,6),
        delay_hours INT, notes STRING, _extracted_at STRING
    """,
    "cases": """
        case_id STRING, case_number STRING, account_id STRING, contact_id STRING,
        booking_id STRING, subject STRING, category STRING, priority STRING, status STRING,
        owner_user_id STRING, created_date STRING, resolved_date STRING, resolution_days INT,
        customer_rating INT, _extracted_at STRING
    """,
}

_FIELDS = {
    entity: re.findall(r"(\w+) (\w+(?:\(.*?\))?)", ddl)
    for entity, ddl in ENTITY_SCHEMAS.items()
}
ENTITY_COLUMNS = {
    entity: [name for name, _ in fields] for entity, fields in _FIELDS.items()
}
NUMERIC_TYPES = {
    name: data_type
    for fields in _FIELDS.values()
    for name, data_type in fields
    if data_type != "STRING"
}

ENTITIES = tuple(ENTITY_COLUMNS)
FACT_ENTITIES = ("bookings", "cargo_events", "cases")

CSV_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no INT, line_text STRING"

QUALITY_LOG_COLUMNS = """
    run_id run_timestamp layer table_name check_name description severity status actual_value
    expected_value unit
""".split()


def id_column(entity: str) -> str:
    """Return the name of the entity's ID column."""
    return ENTITY_COLUMNS[entity][0]


def text_schema(columns: list[str]) -> str:
    """Build a DDL schema that declares every column as STRING."""
    return ", ".join(f"{name} STRING" for name in columns)
