"""Specifications for the entities tracked with SCD Type 2 history."""

from __future__ import annotations

from tidewharf.operators.history import HistorySpec

ACCOUNTS = HistorySpec(
    key="account_id",
    surrogate_key="account_sk",
    effective="last_modified_date",
    attributes=(
        "account_tier",
        "region",
        "country_code",
        "is_active",
        "account_name",
        "industry",
        "annual_revenue_usd",
        "employee_count",
        "primary_trade_lane",
        "owner_user_id",
    ),
    tracked=("account_tier", "region", "country_code", "is_active"),
)

VESSELS = HistorySpec(
    key="vessel_id",
    surrogate_key="vessel_sk",
    effective="last_updated",
    attributes=(
        "imo_number",
        "vessel_name",
        "vessel_type",
        "flag_country",
        "operator",
        "capacity_teu",
        "year_built",
        "is_active",
        "home_port_code",
    ),
    tracked=("flag_country", "operator", "is_active"),
)

PORTS = HistorySpec(
    key="port_id",
    surrogate_key="port_sk",
    effective="last_updated",
    attributes=(
        "port_code",
        "port_name",
        "country_code",
        "region",
        "port_type",
        "annual_capacity_teu",
        "is_active",
    ),
    tracked=("port_type", "annual_capacity_teu", "is_active"),
)

HISTORIES = {"accounts": ACCOUNTS, "vessels": VESSELS, "ports": PORTS}
