"""Revenue and customer reports in DuckDB SQL."""

from __future__ import annotations

from tidewharf.jobs.gold_sql import BOOKING_DATE, DIM_DATE
from tidewharf.jobs.history_sql import CURRENT_ACCOUNTS, SCD2_ACCOUNTS, in_force
from tidewharf.jobs.silver_sql import (
    CLEAN_BOOKINGS,
    CLEAN_CONTRACTS,
    LATEST_CASES,
    LATEST_EVENTS,
    NON_CANCELLED_BOOKINGS,
)

TEU = "coalesce(sum(teu_count), 0)::BIGINT AS total_teu"
REVENUE = "coalesce(sum(total_revenue_usd), 0)::DECIMAL(22, 2) AS total_revenue"

_ACCOUNT_AS_OF_JOIN = f"""
LEFT JOIN ({SCD2_ACCOUNTS}) a ON a.account_id = b.account_id AND {in_force("a", BOOKING_DATE)}
"""

REVENUE_BY_TIER_MONTH = f"""
SELECT account_tier, month_year_label, "year", "month",
    sum(total_revenue_usd)::DECIMAL(22, 2) AS total_revenue, sum(teu_count)::BIGINT AS total_teu,
    count(DISTINCT booking_id) AS booking_count, avg(actual_arrival - eta) AS avg_delay_days
FROM ({CLEAN_BOOKINGS}) b {_ACCOUNT_AS_OF_JOIN}
LEFT JOIN ({DIM_DATE}) ON full_date = {BOOKING_DATE}
WHERE booking_status <> 'Cancelled'
GROUP BY ALL ORDER BY "year" NULLS FIRST, "month", account_tier NULLS FIRST
"""

REVENUE_FROM_STAR_SCHEMA = REVENUE_BY_TIER_MONTH

REVENUE_BACKDATED_HISTORY = f"""
WITH history AS ({SCD2_ACCOUNTS}),
starts AS (SELECT account_id, min(valid_from) AS since FROM history GROUP BY 1)
SELECT account_tier, "year", "month", count(DISTINCT booking_id) AS booking_count,
    sum(total_revenue_usd)::DECIMAL(22, 2) AS total_revenue,
    count(*) FILTER ({BOOKING_DATE} < since) AS backdated_rows
FROM ({CLEAN_BOOKINGS}) b
LEFT JOIN starts s ON s.account_id = b.account_id
LEFT JOIN history a ON a.account_id = b.account_id AND booking_date IS NOT NULL
    AND {in_force("a", f"greatest({BOOKING_DATE}, since)")}
LEFT JOIN ({DIM_DATE}) ON full_date = {BOOKING_DATE}
WHERE booking_status <> 'Cancelled'
GROUP BY ALL
"""

REVENUE_THEN_AND_NOW_TIER = f"""
SELECT booking_year, a.account_tier AS tier_then, n.account_tier AS tier_now,
    count(*) AS bookings, count(DISTINCT b.account_id) AS accounts, {TEU}, {REVENUE}
FROM ({NON_CANCELLED_BOOKINGS}) b {_ACCOUNT_AS_OF_JOIN}
LEFT JOIN ({CURRENT_ACCOUNTS}) n ON n.account_id = b.account_id
GROUP BY ALL
"""

REVENUE_ROLLUP = f"""
SELECT (3 - grouping(booking_year) - grouping(region) - grouping(cargo_type))::INT AS depth,
    booking_year, region, cargo_type, count(*) AS bookings,
    count(DISTINCT b.account_id) AS accounts, {TEU}, {REVENUE}
FROM ({NON_CANCELLED_BOOKINGS}) b {_ACCOUNT_AS_OF_JOIN}
GROUP BY ROLLUP (booking_year, region, cargo_type)
"""

TOP_ACCOUNTS_BY_REGION = f"""
SELECT booking_year, region,
    (row_number() OVER (market ORDER BY total_revenue DESC, account_id))::INT AS revenue_rank,
    account_id, bookings, total_revenue,
    total_revenue::DOUBLE / nullif(sum(total_revenue) OVER market, 0) AS revenue_share
FROM (
    SELECT booking_year, region, b.account_id, count(*) AS bookings, {REVENUE}
    FROM ({NON_CANCELLED_BOOKINGS}) b {_ACCOUNT_AS_OF_JOIN}
    WHERE region IS NOT NULL GROUP BY ALL)
WINDOW market AS (PARTITION BY booking_year, region)
QUALIFY revenue_rank <= 10
"""

CONTRACT_UTILIZATION = f"""
WITH booked AS (
    SELECT c.contract_id, c.account_id, volume_commitment_teu, booking_id, teu_count,
        total_revenue_usd, {BOOKING_DATE} AS on_day,
        on_day IS NOT NULL AND (start_date IS NULL OR on_day >= start_date)
            AND (end_date IS NULL OR on_day <= end_date) AS in_term
    FROM ({CLEAN_CONTRACTS}) c LEFT JOIN ({NON_CANCELLED_BOOKINGS}) b ON b.contract_id = c.contract_id),
running AS (
    SELECT *, sum(teu_count) FILTER (in_term) OVER (PARTITION BY contract_id ORDER BY on_day) AS teu
    FROM booked)
SELECT contract_id, account_id, volume_commitment_teu,
    count(booking_id) FILTER (in_term) AS bookings_in_term,
    count(booking_id) FILTER (NOT in_term) AS bookings_out_of_term,
    coalesce(sum(teu_count) FILTER (in_term), 0)::BIGINT AS booked_teu,
    coalesce(sum(total_revenue_usd) FILTER (in_term), 0)::DECIMAL(22, 2) AS booked_revenue,
    booked_teu / volume_commitment_teu AS utilization,
    CASE WHEN booked_teu > volume_commitment_teu THEN 0
         ELSE volume_commitment_teu - booked_teu END AS shortfall_teu,
    min(on_day) FILTER (teu >= volume_commitment_teu) AS fulfilled_on
FROM running GROUP BY contract_id, account_id, volume_commitment_teu
"""

ACCOUNT_SCORECARD = f"""
WITH live AS ({NON_CANCELLED_BOOKINGS}), seen AS ({LATEST_EVENTS}), raised AS ({LATEST_CASES})
SELECT a.account_id, account_name, account_tier, count(booking_id) AS bookings, {REVENUE},
    count(*) FILTER (actual_arrival > eta) AS late_bookings, max(booking_date) AS last_booking_at,
    (SELECT count(*) FROM seen JOIN live l USING (booking_id)
     WHERE l.account_id = a.account_id AND delay_hours > 0) AS delay_events,
    (SELECT count(*) FROM raised r WHERE r.account_id = a.account_id) AS cases,
    (SELECT avg(customer_rating) FROM raised r WHERE r.account_id = a.account_id) AS avg_rating
FROM ({CURRENT_ACCOUNTS}) a LEFT JOIN live b ON b.account_id = a.account_id
GROUP BY a.account_id, account_name, account_tier
"""
