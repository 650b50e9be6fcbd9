"""The voyage, port and service reports in DuckDB SQL."""

from __future__ import annotations

from tidewharf.jobs.gold_sql import BOOKING_DATE, DIM_USER, DIM_VESSEL, SLA_TARGET
from tidewharf.jobs.history_sql import SCD2_ACCOUNTS, SCD2_PORTS, SCD2_VESSELS, in_force
from tidewharf.jobs.revenue_sql import REVENUE, TEU
from tidewharf.jobs.silver_sql import (
    LATEST_BOOKINGS,
    LATEST_CASES,
    LATEST_EVENTS,
    NON_CANCELLED_BOOKINGS,
)

TRADE_LANE_PERFORMANCE = f"""
SELECT booking_year, o.port_code AS origin_port_code, d.port_code AS dest_port_code,
    count(*) AS bookings, {TEU}, {REVENUE},
    avg(eta - etd) FILTER (eta > etd) AS avg_transit_days,
    avg((actual_arrival <= eta)::INT) AS on_time_share
FROM ({NON_CANCELLED_BOOKINGS}) b
LEFT JOIN ({SCD2_PORTS}) o ON o.port_id = origin_port_id AND {in_force("o", BOOKING_DATE)}
LEFT JOIN ({SCD2_PORTS}) d ON d.port_id = destination_port_id AND {in_force("d", BOOKING_DATE)}
GROUP BY ALL
"""

OPERATOR_PUNCTUALITY = f"""
SELECT "operator", vessel_size_category, count(*) AS arrivals,
    count(*) FILTER (delay > 0) AS late_arrivals, avg(delay) AS avg_delay_days,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_days,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay_days
FROM (SELECT *, (actual_arrival - eta)::INT AS delay FROM ({NON_CANCELLED_BOOKINGS})) b
LEFT JOIN ({DIM_VESSEL}) v ON v.vessel_id = b.vessel_id AND {in_force("v", BOOKING_DATE)}
WHERE delay IS NOT NULL GROUP BY ALL
"""

PORT_DELAY_ROLLING = f"""
WITH daily AS (
    SELECT port_id, event_date, count(*) AS events,
        count(*) FILTER (e.delay_hours > 0) AS delay_events,
        coalesce(sum(e.delay_hours), 0)::BIGINT AS delay_hours
    FROM ({LATEST_EVENTS}) e GROUP BY ALL)
SELECT d.*, sum(w.events)::BIGINT AS events_7d, sum(w.delay_hours)::BIGINT AS delay_hours_7d,
    sum(w.delay_events) / sum(w.events) AS delay_share_7d
FROM daily d JOIN daily w
    ON w.port_id = d.port_id AND w.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL
"""

BOOKING_MILESTONES = f"""
SELECT b.booking_id, booking_status, count(event_id) AS events,
    min(event_timestamp) FILTER (event_type = 'Gate In') AS gate_in_at,
    min(event_timestamp) FILTER (event_type = 'Sailed') AS sailed_at,
    max(event_timestamp) FILTER (event_type = 'Berthed') AS berthed_at,
    max(event_timestamp) FILTER (event_type = 'Gate Out') AS gate_out_at,
    epoch(berthed_at - sailed_at) / 3600 AS sea_hours,
    epoch(gate_out_at - berthed_at) / 3600 AS dwell_hours,
    count(*) FILTER (event_type = 'Inspection Hold') > 0 AS was_held,
    max(delay_hours) AS max_delay_hours
FROM ({LATEST_BOOKINGS}) b
LEFT JOIN ({LATEST_EVENTS}) e ON e.booking_id = b.booking_id AND event_timestamp IS NOT NULL
GROUP BY b.booking_id, booking_status
"""

VESSEL_PEAK_LOAD = f"""
WITH aboard AS (
    SELECT vessel_id, teu_count, etd + unnest(range(eta - etd))::INT AS on_day
    FROM ({NON_CANCELLED_BOOKINGS}) WHERE vessel_id IS NOT NULL AND teu_count > 0 AND eta > etd),
daily AS (
    SELECT vessel_id, on_day, sum(teu_count)::BIGINT AS teu FROM aboard
    WHERE year(on_day) BETWEEN 2020 AND 2030 GROUP BY ALL),
monthly AS (
    SELECT vessel_id, date_trunc('month', on_day)::DATE AS month_start, max(teu) AS peak_teu,
        first(on_day ORDER BY teu DESC, on_day) AS peak_date, sum(teu)::BIGINT AS teu_days
    FROM daily GROUP BY ALL)
SELECT m.*, capacity_teu, peak_teu / capacity_teu AS peak_utilization
FROM monthly m
LEFT JOIN ({SCD2_VESSELS}) v ON v.vessel_id = m.vessel_id AND {in_force("v", "peak_date")}
"""

VESSEL_TRACK_DISTANCE = f"""
WITH positions AS (
    SELECT vessel_id, event_id, event_timestamp AS t,
        radians(location_lat::DOUBLE) AS lat, radians(location_lon::DOUBLE) AS lon,
        [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)] AS point
    FROM ({LATEST_EVENTS})
    WHERE event_type IN ('On Board', 'Sailed', 'Position Report', 'Berthed', 'Unloaded')
        AND vessel_id IS NOT NULL AND t IS NOT NULL AND lat + lon IS NOT NULL),
legs AS (
    SELECT vessel_id, t, coalesce(lag(point) OVER w, point) AS origin,
        2 * 6371 * atan2(list_distance(point, origin), list_distance(point, [-x FOR x IN origin]))
            AS km,
        km > 10 + 100 * epoch(t - coalesce(lag(t) OVER w, t)) / 3600 AS is_jump
    FROM positions WINDOW w AS (PARTITION BY vessel_id ORDER BY t, event_id))
SELECT vessel_id, date_trunc('month', t)::DATE AS month_start, count(*) AS positions,
    count(*) FILTER (is_jump) AS jumps, coalesce(sum(km) FILTER (NOT is_jump), 0) AS distance_km
FROM legs GROUP BY ALL
"""

CASE_SLA_REPORT = f"""
SELECT account_tier, priority, count(*) AS cases, count(resolution_days) AS resolved,
    count(*) FILTER (resolution_days > {SLA_TARGET}) AS breached,
    breached / nullif(resolved, 0) AS breach_share,
    count(*) FILTER (resolution_days IS NULL AND resolved_date IS NULL
                     AND created_date + {SLA_TARGET} < DATE '2025-01-01') AS overdue_open,
    avg(resolution_days) AS avg_resolution_days, avg(customer_rating) AS avg_rating
FROM ({LATEST_CASES}) c
LEFT JOIN ({SCD2_ACCOUNTS}) a ON a.account_id = c.account_id AND {in_force("a", "created_date")}
GROUP BY account_tier, priority
"""

OPEN_CASE_BACKLOG = f"""
WITH spans AS (
    SELECT priority, created_date AS opens,
        CASE WHEN resolved_date IS NOT NULL THEN greatest(resolved_date, created_date) END AS closes
    FROM ({LATEST_CASES}) WHERE created_date IS NOT NULL)
SELECT snapshot_date, priority, count(*) FILTER (opens = snapshot_date) AS opened,
    count(*) FILTER (closes = snapshot_date) AS closed,
    count(*) FILTER (opens <= snapshot_date AND (closes IS NULL OR closes > snapshot_date))
        AS backlog
FROM (SELECT *, DATE '2022-01-01' + unnest(range(1096))::INT AS snapshot_date FROM spans)
GROUP BY ALL
"""

OWNER_SCORECARD = f"""
WITH sales AS (
    SELECT user_id, full_name, department, count(booking_id) AS bookings, {REVENUE}
    FROM ({DIM_USER}) LEFT JOIN ({NON_CANCELLED_BOOKINGS}) ON owner_user_id = user_id GROUP BY ALL),
ranked AS (
    SELECT *,
        (rank() OVER (PARTITION BY department ORDER BY total_revenue DESC))::INT AS revenue_rank
    FROM sales)
SELECT r.*, count(case_id) AS cases,
    count(*) FILTER (resolution_days > {SLA_TARGET}) AS sla_breaches,
    avg(customer_rating) AS avg_rating
FROM ranked r LEFT JOIN ({LATEST_CASES}) ON owner_user_id = user_id GROUP BY ALL
"""
