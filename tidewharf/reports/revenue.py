"""Revenue reports by account attributes as of the booking date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    grouping_id,
    isnotnull,
    lit,
    make_date,
    month,
    try_divide,
    year,
)

from tidewharf.functions.dates import month_label
from tidewharf.functions.measures import sum_money, total
from tidewharf.model.cleaning import booking_day
from tidewharf.model.dimensions import null_outside_calendar
from tidewharf.model.facts import arrival_delay_days
from tidewharf.model.histories import ACCOUNTS
from tidewharf.operators.history import (
    backdate_first_version,
    get_current_states,
    get_effective_versions,
)
from tidewharf.operators.latest import top_n_per_group
from tidewharf.operators.temporal import VersionLookup
from tidewharf.reports.current import booking_totals, is_active_booking, active_bookings


def revenue_from_star(
    fact: DataFrame, dim_account: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue, volume and delay by account tier, using only the gold tables."""
    return _aggregate_by_tier_and_month(
        fact.join(
            dim_account.select("account_sk", "account_tier"), "account_sk", "left"
        ).join(dim_date.select("date_sk", "year", "month"), "date_sk", "left")
    )


def revenue_by_tier_month(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build the same report as :func:`revenue_from_star` directly from cleaned rows."""
    bookings_with_tier = _with_account(bookings, accounts, account_tier="account_tier")
    return _aggregate_by_tier_and_month(_with_calendar_month(bookings_with_tier))


def _aggregate_by_tier_and_month(df: DataFrame) -> DataFrame:
    """Aggregate active bookings by account tier and month.

    Bookings with no matching account version or calendar date are grouped under null keys.
    """
    measures = {
        "total_revenue": F.sum("total_revenue_usd"),
        "total_teu": F.sum("teu_count"),
        "booking_count": count_distinct("booking_id"),
        "avg_delay_days": avg(arrival_delay_days()),
    }
    label = month_label(make_date("year", "month", lit(1)))
    return (
        df.filter(is_active_booking())
        .groupBy("account_tier", "year", "month")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            "account_tier", label.alias("month_year_label"), "year", "month", *measures
        )
        .orderBy("year", "month", "account_tier")
    )


def revenue_backdated_history(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by tier, backdating an account's first tier to earlier bookings."""
    versions = backdate_first_version(
        get_effective_versions(accounts, ACCOUNTS), ACCOUNTS.key
    )
    bookings_with_tier = VersionLookup(versions, ACCOUNTS.key).attach(
        bookings.filter(is_active_booking()),
        "account_id",
        booking_day(),
        {"account_tier": "account_tier", "recorded_from": "recorded_from"},
    )
    return (
        _with_calendar_month(bookings_with_tier)
        .groupBy("account_tier", "year", "month")
        .agg(
            count_distinct("booking_id").alias("booking_count"),
            F.sum("total_revenue_usd").alias("total_revenue"),
            count_if(booking_day() < col("recorded_from")).alias("backdated_rows"),
        )
    )


def revenue_then_and_now_tier(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate yearly booking totals by the account's tier at booking time and current tier."""
    current_tiers = get_current_states(accounts, ACCOUNTS).select(
        "account_id", col("account_tier").alias("tier_now")
    )
    return (
        _with_account(active_bookings(bookings), accounts, tier_then="account_tier")
        .groupBy("booking_year", "tier_then", "account_id")
        .agg(*booking_totals())
        .join(current_tiers, "account_id", "left")
        .groupBy("booking_year", "tier_then", "tier_now")
        .agg(*_account_rollup_aggregates(count("account_id")))
    )


def revenue_rollup(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roll up booking totals by year, account region at booking time and cargo type.

    ``depth`` is the number of those columns that a row is grouped by. It distinguishes a subtotal
    from a group with a null key. A placeholder row guarantees a grand total even for empty input.
    """
    levels = ("booking_year", "region", "cargo_type")
    placeholder_row = bookings.sparkSession.range(1, numPartitions=1).select()
    depth = (len(levels) - bit_count(grouping_id())).cast("int")
    return (
        _with_account(active_bookings(bookings), accounts, region="region")
        .groupBy(*levels, "account_id")
        .agg(*booking_totals())
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            *_account_rollup_aggregates(count_distinct("account_id")),
        )
        .filter((col("bookings") > 0) | (col("depth") == 0))
        .select("depth", *levels, "bookings", "accounts", "total_teu", "total_revenue")
    )


def top_accounts_by_region(
    bookings: DataFrame, accounts: DataFrame, top: int = 10
) -> DataFrame:
    """Return the top accounts by revenue per year and region, with their share of the group total.

    Each group's total row is ranked ahead of its accounts, so one pass yields both. Null regions
    are filtered after aggregation: filtering earlier turns the lookup into an inner join that may
    broadcast the bookings.
    """
    group_cols = ["booking_year", "region"]
    totals = (
        _with_account(active_bookings(bookings), accounts, region="region")
        .groupingSets(
            [group_cols, [*group_cols, "account_id"]], *group_cols, "account_id"
        )
        .agg(*booking_totals())
        .filter(isnotnull("region"))
    )
    order_by = [isnotnull("account_id"), desc("total_revenue"), asc("account_id")]
    group_total = first("total_revenue").over(
        Window.partitionBy(*group_cols).orderBy("place")
    )
    return (
        top_n_per_group(totals, group_cols, order_by, top + 1, "place")
        .select(
            *group_cols,
            (col("place") - 1).alias("revenue_rank"),
            "account_id",
            "bookings",
            "total_revenue",
            try_divide(col("total_revenue").cast("double"), group_total).alias(
                "revenue_share"
            ),
        )
        .filter(col("revenue_rank") > 0)
    )


def _with_account(
    bookings: DataFrame, accounts: DataFrame, **columns: str
) -> DataFrame:
    lookup = VersionLookup.from_states(accounts, ACCOUNTS)
    return lookup.attach(bookings, "account_id", booking_day(), columns)


def _with_calendar_month(bookings: DataFrame) -> DataFrame:
    bookings_with_day = bookings.withColumn("day", null_outside_calendar(booking_day()))
    return bookings_with_day.withColumns({"year": year("day"), "month": month("day")})


def _account_rollup_aggregates(accounts: Column) -> list[Column]:
    return [
        total("bookings").alias("bookings"),
        accounts.alias("accounts"),
        total("total_teu").alias("total_teu"),
        sum_money("total_revenue").alias("total_revenue"),
    ]
