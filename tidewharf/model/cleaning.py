"""Bronze to silver: type casting and cleaning for each entity.

Invalid values are corrected, flagged or set to null. Rows are never dropped and columns without a
rule pass through, so every cleaner is a projection that needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, year

from tidewharf.functions.dates import parse_date, parse_timestamp, to_utc_date
from tidewharf.functions.rules import (
    fill_category,
    flag_not_after,
    floor_at_zero,
    is_true,
    lower_cased,
    null_if_negative,
    null_if_not_after,
    null_if_not_positive,
    null_if_outside,
    parse_flag,
    repair_sign,
    title_cased,
    trimmed,
    upper_cased,
)

UNKNOWN_CARGO = "Unknown"
MIN_BUILD_YEAR = 1950
LOWEST_RATING, HIGHEST_RATING = 1, 5


def apply_rules(df: DataFrame, **rules: Callable[[Column], Column]) -> DataFrame:
    """Replace each named column with the result of its rule."""
    return df.withColumns({name: rule(col(name)) for name, rule in rules.items()})


def clean_users(users: DataFrame) -> DataFrame:
    """Standardise employee names, email addresses and dates."""
    return apply_rules(
        users,
        first_name=title_cased,
        last_name=title_cased,
        email=lower_cased,
        department=trimmed,
        role=trimmed,
        region=trimmed,
        is_active=parse_flag,
        created_date=parse_date,
        last_login_date=parse_date,
    )


def clean_ports(ports: DataFrame) -> DataFrame:
    """Standardise port codes and types, and set invalid capacities to null."""
    return apply_rules(
        ports,
        port_code=upper_cased,
        country_code=upper_cased,
        region=trimmed,
        port_type=title_cased,
        annual_capacity_teu=null_if_not_positive,
        is_active=parse_flag,
        last_updated=parse_date,
    )


def clean_vessels(vessels: DataFrame, today: date) -> DataFrame:
    """Standardise vessels, and set invalid capacities and build years to null."""
    return apply_rules(
        vessels,
        vessel_name=trimmed,
        vessel_type=title_cased,
        flag_country=upper_cased,
        operator=trimmed,
        capacity_teu=null_if_not_positive,
        year_built=partial(null_if_outside, low=MIN_BUILD_YEAR, high=today.year),
        is_active=parse_flag,
        last_updated=parse_date,
    )


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Standardise accounts so that tiers and countries group correctly."""
    return apply_rules(
        accounts,
        account_name=trimmed,
        industry=title_cased,
        account_tier=title_cased,
        region=trimmed,
        country_code=upper_cased,
        annual_revenue_usd=null_if_not_positive,
        employee_count=null_if_not_positive,
        is_active=parse_flag,
        created_date=parse_date,
        last_modified_date=parse_date,
    )


def clean_contacts(contacts: DataFrame) -> DataFrame:
    """Standardise contacts so that names and email addresses match downstream."""
    return apply_rules(
        contacts,
        first_name=title_cased,
        last_name=title_cased,
        email=lower_cased,
        job_title=title_cased,
        contact_type=title_cased,
        is_active=parse_flag,
        created_date=parse_date,
    )


def clean_contracts(contracts: DataFrame) -> DataFrame:
    """Standardise freight contracts, and set invalid amounts and end dates to null."""
    typed_df = apply_rules(
        contracts,
        contract_type=title_cased,
        rate_tier=title_cased,
        cargo_type=title_cased,
        volume_commitment_teu=null_if_not_positive,
        rate_per_teu_usd=null_if_not_positive,
        contract_value_usd=null_if_not_positive,
        start_date=parse_date,
        end_date=parse_date,
        status=title_cased,
        created_date=parse_date,
    )
    return typed_df.withColumn(
        "end_date", null_if_not_after(col("end_date"), col("start_date"))
    )


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Standardise bookings, fill missing cargo types, correct volumes and flag invalid schedules.

    A negative volume is treated as a data entry error and its sign is corrected. The negative
    revenue that usually accompanies it is unreliable and is set to null.
    """
    typed_df = apply_rules(
        bookings.withColumn("teu_count_is_corrected", is_true(col("teu_count") < 0)),
        cargo_type=partial(fill_category, default=UNKNOWN_CARGO),
        container_size=upper_cased,
        teu_count=repair_sign,
        booking_status=title_cased,
        total_revenue_usd=null_if_negative,
        booking_date=parse_timestamp,
        etd=parse_date,
        eta=parse_date,
        actual_departure=parse_date,
        actual_arrival=parse_date,
        created_date=parse_date,
        last_modified_date=parse_date,
    )
    return typed_df.withColumns(
        {
            "has_invalid_dates": flag_not_after(col("eta"), col("etd")),
            "booking_year": year(booking_day()),
            "booking_month": month(booking_day()),
        }
    )


def clean_cargo_events(events: DataFrame) -> DataFrame:
    """Standardise tracking events, set invalid coordinates to null and floor delays at zero."""
    typed_df = apply_rules(
        events,
        event_type=title_cased,
        event_timestamp=parse_timestamp,
        location_lat=partial(null_if_outside, low=-90, high=90),
        location_lon=partial(null_if_outside, low=-180, high=180),
        delay_hours=floor_at_zero,
    )
    return typed_df.withColumn("event_date", to_utc_date(col("event_timestamp")))


def clean_cases(cases: DataFrame) -> DataFrame:
    """Standardise service cases, and set invalid resolution times and ratings to null."""
    return apply_rules(
        cases,
        category=title_cased,
        priority=title_cased,
        status=title_cased,
        created_date=parse_date,
        resolved_date=parse_date,
        resolution_days=null_if_negative,
        customer_rating=partial(
            null_if_outside, low=LOWEST_RATING, high=HIGHEST_RATING
        ),
    )


def clean_entity(entity: str, raw_df: DataFrame, today: date) -> DataFrame:
    """Apply the cleaning function for the given entity."""
    cleaners = {
        "users": clean_users,
        "ports": clean_ports,
        "vessels": partial(clean_vessels, today=today),
        "accounts": clean_accounts,
        "contacts": clean_contacts,
        "contracts": clean_contracts,
        "bookings": clean_bookings,
        "cargo_events": clean_cargo_events,
        "cases": clean_cases,
    }
    return cleaners[entity](raw_df)


def booking_day() -> Column:
    """Return the UTC date on which a cleaned booking was made."""
    return to_utc_date(col("booking_date"))


def fact_day(entity: str) -> Column:
    """Return the business date of a cleaned booking, tracking event or case."""
    date_cols = {
        "bookings": booking_day(),
        "cargo_events": col("event_date"),
        "cases": col("created_date"),
    }
    return date_cols[entity]
