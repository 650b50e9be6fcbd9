"""The three gold fact tables, built by point-in-time lookups of silver rows against dimensions.

Each input row produces exactly one fact row. The surrogate key is null if no dimension version was
effective on that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff

from tidewharf.functions.dates import date_key, month_label
from tidewharf.functions.labels import recode
from tidewharf.functions.rules import is_true
from tidewharf.model.cleaning import booking_day
from tidewharf.model.histories import ACCOUNTS, PORTS, VESSELS
from tidewharf.operators.history import HistorySpec
from tidewharf.operators.temporal import VersionLookup

# SLA resolution target in days by case priority, followed by the default for unknown priorities.
SLA_DAYS = {"Critical": 1, "High": 3, "Medium": 7, "Low": 14}, 7

# Output columns of each fact table, which follow the fact row's own key.
BOOKING_COLUMNS = """
    booking_id booking_reference date_sk account_sk vessel_sk origin_port_sk dest_port_sk
    contract_id owner_user_id booking_status cargo_type container_size booking_month_label
    teu_count freight_rate_usd total_revenue_usd scheduled_transit_days arrival_delay_days
    is_delayed teu_count_is_corrected booking_date etd eta actual_departure actual_arrival
    booking_year booking_month account_version vessel_version origin_port_version
    dest_port_version
""".split()
EVENT_COLUMNS = """
    event_id booking_id date_sk vessel_sk port_sk event_type event_timestamp event_date
    location_lat location_lon delay_hours is_delay_event notes vessel_version port_version
""".split()
CASE_COLUMNS = """
    case_id case_number booking_id date_sk account_sk owner_user_id category priority status
    created_date resolved_date resolution_days customer_rating sla_days_target is_sla_breached
    account_version
""".split()


def fact_bookings(
    bookings: DataFrame, accounts: DataFrame, vessels: DataFrame, ports: DataFrame
) -> DataFrame:
    """Build booking facts with the account, vessel and both port keys as of the booking date."""
    day = booking_day()
    return (
        bookings.transform(with_keys, accounts, ACCOUNTS, day, account="account_id")
        .transform(with_keys, vessels, VESSELS, day, vessel="vessel_id")
        .transform(
            with_keys,
            ports,
            PORTS,
            day,
            origin_port="origin_port_id",
            dest_port="destination_port_id",
        )
        .withColumns(
            {
                "date_sk": date_key(day),
                "booking_month_label": month_label(day),
                "scheduled_transit_days": transit_days(),
                "arrival_delay_days": arrival_delay_days(),
                "is_delayed": arrival_delay_days() > 0,
            }
        )
        .select(BOOKING_COLUMNS)
    )


def fact_cargo_events(
    events: DataFrame, vessels: DataFrame, ports: DataFrame
) -> DataFrame:
    """Build tracking event facts with the vessel and port keys as of the event date."""
    day = col("event_date")
    return (
        events.transform(with_keys, vessels, VESSELS, day, vessel="vessel_id")
        .transform(with_keys, ports, PORTS, day, port="port_id")
        .withColumns({"date_sk": date_key(day), "is_delay_event": is_delay_event()})
        .select(EVENT_COLUMNS)
    )


def fact_cases(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build case facts with the account key as of creation. Open cases are not SLA breaches."""
    day = col("created_date")
    return (
        cases.transform(with_keys, accounts, ACCOUNTS, day, account="account_id")
        .withColumns(
            {
                "date_sk": date_key(day),
                "sla_days_target": sla_days_target(),
                "is_sla_breached": is_true(exceeds_sla()),
            }
        )
        .select(CASE_COLUMNS)
    )


def with_keys(
    facts: DataFrame, dimension: DataFrame, spec: HistorySpec, day: Column, **roles: str
) -> DataFrame:
    """Add ``<role>_sk`` and ``<role>_version`` for each role, given as ``role=id_column``."""
    lookup = VersionLookup(dimension, spec.key)
    for role, id_column in roles.items():
        columns = {
            f"{role}_sk": spec.surrogate_key,
            f"{role}_version": "version_number",
        }
        facts = lookup.attach(facts, id_column, day, columns)
    return facts


def transit_days() -> Column:
    """Return a booking's scheduled transit time in days."""
    return datediff("eta", "etd")


def arrival_delay_days() -> Column:
    """Return the days from ETA to actual arrival; negative if early, null if unknown."""
    return datediff("actual_arrival", "eta")


def is_delay_event() -> Column:
    """Return whether a tracking event reports a delay; never null."""
    return is_true(col("delay_hours") > 0)


def sla_days_target() -> Column:
    """Return a case's SLA resolution target in days."""
    return recode(col("priority"), *SLA_DAYS)


def exceeds_sla() -> Column:
    """Return whether a case's resolution time exceeded its SLA target; null if unresolved."""
    return col("resolution_days") > sla_days_target()
