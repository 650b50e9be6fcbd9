"""Test that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.support import rows, sql_rows
from tidewharf.jobs import estimates
from tidewharf.jobs.silver_sql import CLEAN_CARGO_EVENTS, NON_CANCELLED_BOOKINGS
from tidewharf.reports.estimates import SKEW_MONITORED_KEYS


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def source_dir(request) -> str:
    """Return each source directory, using the large sample as sketches are exact on a small one."""
    return request.getfixturevalue(request.param)


def test_distinct_bookings_are_within_tolerance_for_all_grouping_sets(
    spark, source_dir
):
    exact = sql_rows(
        f"""SELECT port_id, date_trunc('month', event_date)::DATE AS start, count(*),
            count(DISTINCT booking_id)
        FROM ({CLEAN_CARGO_EVENTS})
        WHERE port_id IS NOT NULL AND booking_id IS NOT NULL AND event_date IS NOT NULL
        GROUP BY GROUPING SETS ((port_id, start), (port_id), (start))""",
        source_dir,
    )
    actual = rows(estimates.approx_port_bookings(spark, source_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(actual, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_percentile_rank_error_is_within_one_percent(spark, source_dir):
    rates = defaultdict(list)
    for port, cargo, rate in sql_rows(
        f"""SELECT origin_port_id, cargo_type, freight_rate_usd FROM ({NON_CANCELLED_BOOKINGS})
        WHERE freight_rate_usd > 0""",
        source_dir,
    ):
        rates[port, cargo].append(rate)
    actual = rows(estimates.approx_rate_percentiles(spark, source_dir))
    assert [row[:2] for row in actual] == list(rates)
    for port, cargo, count, min_rate, *quantiles, max_rate in actual:
        sorted_rates = rates[port, cargo]
        assert (count, min_rate, max_rate) == (
            len(sorted_rates),
            sorted_rates[0],
            sorted_rates[-1],
        )
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert value in sorted_rates[max(min_rank - 1, 0) : max_rank]


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, source_dir
):
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{table}', '{column}', {column}, count(*) AS n, sum(count(*)) OVER () AS whole
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY n * 200 >= whole"""
        for table, columns in SKEW_MONITORED_KEYS.items()
        for column in columns
    )
    exact = {row[:3]: row[3:] for row in sql_rows(counts_sql, source_dir)}
    actual = {
        row[:3]: row[3:] for row in rows(estimates.approx_hot_keys(spark, source_dir))
    }
    assert (
        {key for key, (n, n_total) in exact.items() if n * 100 > n_total}
        <= set(actual)
        <= set(exact)
    )
    for key, (estimate, total) in actual.items():
        assert total == exact[key][1]
        assert abs(estimate - exact[key][0]) * 400 <= total
