"""The six gold dimension tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    date_format,
    datediff,
    dayofmonth,
    format_string,
    lit,
    month,
    weekday,
    weekofyear,
    when,
)

from tidewharf.functions.dates import date_key, month_label
from tidewharf.functions.labels import (
    bucket_by_lower_bound,
    bucket_by_upper_bound,
    recode,
)
from tidewharf.functions.rules import is_true

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Band labels keyed by inclusive bound, followed by the default for all other values and null.
REVENUE_BANDS = {
    100_000_000: "Enterprise",
    10_000_000: "Large",
    1_000_000: "Mid-Market",
}, "SMB"
VESSEL_SIZE_BANDS = (
    {
        18_000: "Ultra Large (ULCV)",
        10_000: "Very Large",
        5_000: "Large",
        2_000: "Medium",
    },
    "Small / Feeder",
)
VESSEL_AGE_BANDS = {5: "0–5 years", 10: "6–10 years", 20: "11–20 years"}, "20+ years"
PORT_SIZE_BANDS = (
    {20_000_000: "Mega Hub", 5_000_000: "Major Hub", 1_000_000: "Regional Hub"},
    "Feeder Port",
)

# Rank of each rate tier, followed by the default for unknown tiers.
RATE_TIER_RANKS = {"Standard": 1, "Preferred": 2, "Premium": 3, "Key Account": 4}, 0


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension with one row per day from ``start`` to ``end``, inclusive.

    Weeks are ISO weeks and start on Monday, day 1. ``week_label`` pairs the ISO week with the
    calendar year, so 2021-01-01 is ``2021-W53``. The fiscal year is the calendar year.
    """
    dates_df = spark.range((end - start).days + 1, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("full_date")
    )
    day = col("full_date")
    year = F.year(day)
    quarter = F.quarter(day)
    week = weekofyear(day)
    return dates_df.select(
        date_key(day).alias("date_sk"),
        day,
        year.alias("year"),
        quarter.alias("quarter"),
        month(day).alias("month"),
        date_format(day, "MMMM").alias("month_name"),
        date_format(day, "MMM").alias("month_name_short"),
        quarter.alias("fiscal_quarter"),
        week.alias("week_of_year"),
        (weekday(day) + 1).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        date_format(day, "EEE").alias("day_name_short"),
        dayofmonth(day).alias("day_of_month"),
        (weekday(day) >= 5).alias("is_weekend"),
        lit(False).alias("is_holiday"),
        format_string("Q%d %d", quarter, year).alias("quarter_label"),
        month_label(day).alias("month_year_label"),
        format_string("%d-W%02d", year, week).alias("week_label"),
    )


def null_outside_calendar(day: Column) -> Column:
    """Return the date if it is within the date dimension's range, otherwise null."""
    return when(day.between(CALENDAR_START, CALENDAR_END), day)


def dim_account(history: DataFrame) -> DataFrame:
    """Return all account versions with a revenue band and a display label for pick lists."""
    label = concat_ws(" | ", "account_name", "account_tier", "country_code")
    return history.withColumns(
        {
            "revenue_band": bucket_by_lower_bound(
                col("annual_revenue_usd"), *REVENUE_BANDS
            ),
            "account_display_label": label,
            "is_historical": ~col("is_current"),
        }
    )


def dim_vessel(history: DataFrame, today: date) -> DataFrame:
    """Return all vessel versions with their size category and age as of ``today``'s year."""
    age = today.year - col("year_built")
    return history.withColumns(
        {
            "vessel_size_category": vessel_size_category(),
            "vessel_age_years": age,
            "vessel_age_band": bucket_by_upper_bound(age, *VESSEL_AGE_BANDS),
        }
    )


def vessel_size_category() -> Column:
    """Return the size category of a cleaned vessel."""
    return bucket_by_lower_bound(col("capacity_teu"), *VESSEL_SIZE_BANDS)


def dim_port(history: DataFrame) -> DataFrame:
    """Return all port versions with a capacity band and a ``Name (CODE)`` display label."""
    code = concat(lit("("), "port_code", lit(")"))
    return history.withColumns(
        {
            "capacity_band": bucket_by_lower_bound(
                col("annual_capacity_teu"), *PORT_SIZE_BANDS
            ),
            "port_display_label": concat_ws(" ", "port_name", code),
        }
    )


def dim_contract(contracts: DataFrame, today: date) -> DataFrame:
    """Return contracts with duration and tier rank. Future-dated contracts can count as active."""
    is_active = (col("status") == "Active") & (col("end_date") >= today)
    return contracts.withColumns(
        {
            "contract_duration_days": datediff("end_date", "start_date"),
            "is_currently_active": is_true(is_active),
            "rate_tier_rank": recode(col("rate_tier"), *RATE_TIER_RANKS),
        }
    )


def dim_user(users: DataFrame) -> DataFrame:
    """Return employees with a ``full_name`` column."""
    return users.withColumn("full_name", concat_ws(" ", "first_name", "last_name"))
