"""Customer service reports: SLA compliance, case backlog and owner scorecards."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    rank,
    sequence,
    struct,
    try_divide,
    when,
)

from tidewharf.functions.measures import sum_money
from tidewharf.model.facts import exceeds_sla, sla_days_target
from tidewharf.model.histories import ACCOUNTS
from tidewharf.operators.intervals import build_level_periods
from tidewharf.operators.temporal import VersionLookup
from tidewharf.reports.current import current_cases, active_bookings


def case_sla_report(cases: DataFrame, accounts: DataFrame, today: date) -> DataFrame:
    """Summarize SLA breaches and overdue cases by priority and account tier at case creation."""
    is_open = isnull("resolution_days") & isnull("resolved_date")
    is_overdue = datediff(lit(today), "created_date") > sla_days_target()
    resolved_count = count("resolution_days")
    breached_count = count_if(exceeds_sla())
    return (
        VersionLookup.from_states(accounts, ACCOUNTS)
        .attach(
            current_cases(cases),
            "account_id",
            col("created_date"),
            {"account_tier": "account_tier"},
        )
        .groupBy("account_tier", "priority")
        .agg(
            count("*").alias("cases"),
            resolved_count.alias("resolved"),
            breached_count.alias("breached"),
            try_divide(breached_count, resolved_count).alias("breach_share"),
            count_if(is_open & is_overdue).alias("overdue_open"),
            avg("resolution_days").alias("avg_resolution_days"),
            avg("customer_rating").alias("avg_rating"),
        )
    )


def open_case_backlog(cases: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count opened, closed and still-open cases per priority for every day in the date range.

    Earlier activity is assigned to the day before ``start_date`` as an opening balance. Every case
    also emits a zero delta on that day, so each priority's series covers the whole range.
    """
    baseline_date = lit(start_date - timedelta(days=1))
    created = col("created_date")
    resolved = col("resolved_date")

    def make_delta(day: Column, opened: int, closed: int) -> Column:
        return struct(
            when(day.isNotNull(), greatest(day, baseline_date)).alias("day"),
            lit(opened).alias("opened"),
            lit(closed).alias("closed"),
            lit(opened - closed).alias("change"),
        )

    close_date = when(resolved < created, created).otherwise(resolved)
    deltas = (
        current_cases(cases)
        .filter(created.isNotNull())
        .select(
            "priority",
            inline(
                array(
                    make_delta(baseline_date, 0, 0),
                    make_delta(created, 1, 0),
                    make_delta(close_date, 0, 1),
                )
            ),
        )
        .filter(col("day") <= end_date)
    )
    max_day_offset = datediff(coalesce("last_day", lit(end_date)), "day")
    is_period_start = col("days_on") == 0
    return (
        build_level_periods(deltas, "priority", "opened", "closed")
        .withColumn("days_on", explode(sequence(lit(0), max_day_offset)))
        .select(
            date_add("day", "days_on").alias("snapshot_date"),
            "priority",
            when(is_period_start, col("opened")).otherwise(0).alias("opened"),
            when(is_period_start, col("closed")).otherwise(0).alias("closed"),
            col("level").alias("backlog"),
        )
        .filter(col("snapshot_date") >= start_date)
    )


def owner_scorecard(
    dim_user: DataFrame, bookings: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return each employee's revenue and case metrics, ranked by revenue within the department.

    The ranking window processes one row per employee, regardless of booking and case volume.
    """
    owner = col("owner_user_id").alias("user_id")
    sales_metrics = (
        active_bookings(bookings)
        .groupBy(owner)
        .agg(
            count("*").alias("bookings"),
            sum_money("total_revenue_usd").alias("total_revenue"),
        )
    )
    case_metrics = (
        current_cases(cases)
        .groupBy(owner)
        .agg(
            count("*").alias("cases"),
            count_if(exceeds_sla()).alias("sla_breaches"),
            avg("customer_rating").alias("avg_rating"),
        )
    )
    rank_window = Window.partitionBy("department").orderBy(desc("total_revenue"))
    return (
        dim_user.select("user_id", "full_name", "department")
        .join(sales_metrics, "user_id", "left")
        .fillna(0, ["bookings", "total_revenue"])
        .withColumn("revenue_rank", rank().over(rank_window))
        .join(case_metrics, "user_id", "left")
        .fillna(0, ["cases", "sla_breaches"])
    )
