"""Boundary tests for column rules, with hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import rows
from tidewharf.functions import dates, labels, rules
from tidewharf.functions.measures import percent
from tidewharf.model.dimensions import REVENUE_BANDS, VESSEL_AGE_BANDS
from tidewharf.model.facts import SLA_DAYS

MAY_1, MAY_2 = date(2024, 5, 1), date(2024, 5, 2)

CASES = {
    "flag": (
        rules.parse_flag,
        {
            "True": True,
            "tRUE": True,
            " true": False,
            "1": False,
            "yes": False,
            None: False,
        },
    ),
    "trim": (rules.trimmed, {" a b ": "a b", "a\t": "a\t", "  ": "", None: None}),
    "lower": (rules.lower_cased, {" ÄB ": "äb"}),
    "upper": (rules.upper_cased, {" øl ": "ØL"}),
    "title": (
        rules.title_cased,
        {
            "out-of-GAUGE": "Out-of-gauge",
            " VP  logistics": "Vp  Logistics",
            "é\tB": "É\tb",
        },
    ),
    "fill": (
        partial(rules.fill_category, default="Unknown"),
        {None: "Unknown", " dry goods ": "Dry Goods", "  ": ""},
    ),
    "positive": (rules.null_if_not_positive, {-1: None, 0: None, 1: 1}),
    "not negative": (rules.null_if_negative, {-1: None, 0: 0, 1: 1}),
    "range": (
        partial(rules.null_if_outside, low=1, high=5),
        {0: None, 1: 1, 5: 5, 6: None},
    ),
    "floor": (rules.floor_at_zero, {-4: 0, 0: 0, 3: 3, None: None}),
    "sign": (
        lambda n: rules.repair_sign(n.cast("int")),
        {-5: 5, 0: 0, None: None, -(2**31): None},
    ),
    "date": (
        dates.parse_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "1582-10-10": date(1582, 10, 10),
            **dict.fromkeys(
                ["2023-02-29", "2024-1-5", "2024-01-05 ", "2024-01-05\n", "20240105"]
            ),
            **dict.fromkeys(
                ["0000-01-01", "2024-01-05T00:00:00Z", "２０２４-01-05", "", None]
            ),
        },
    ),
    "time": (
        dates.parse_timestamp,
        {
            "2024-09-29T02:30:00Z": datetime(2024, 9, 29, 2, 30),
            **dict.fromkeys(
                ["2024-01-01T24:00:00Z", "2024-01-01T10:00:60Z", "2024-01-01"]
            ),
            **dict.fromkeys(["2024-01-01 10:00:00", "2024-01-01T10:00:00+02:00"]),
        },
    ),
    "utc day": (
        lambda text: dates.to_utc_date(dates.parse_timestamp(text)),
        {"2024-05-01T23:59:59Z": MAY_1, "1969-12-31T23:59:59Z": date(1969, 12, 31)},
    ),
    "date key": (dates.date_key, {MAY_1: 20240501, None: None}),
    "month label": (
        dates.month_label,
        {MAY_1: "May 2024", date(2023, 9, 30): "Sep 2023"},
    ),
    "band from": (
        lambda n: labels.bucket_by_lower_bound(n, *REVENUE_BANDS),
        {
            999_999: "SMB",
            10**6: "Mid-Market",
            10**7: "Large",
            10**8: "Enterprise",
            None: "SMB",
        },
    ),
    "band up to": (
        lambda n: labels.bucket_by_upper_bound(n, *VESSEL_AGE_BANDS),
        {
            5: "0–5 years",
            6: "6–10 years",
            20: "11–20 years",
            21: "20+ years",
            None: "20+ years",
        },
    ),
    "recode": (
        lambda c: labels.recode(c, *SLA_DAYS),
        {"Critical": 1, "Low": 14, "P2": 7, None: 7},
    ),
}


def apply(spark, rule, *columns: list) -> list:
    """Apply the rule to the input columns and return the results in input order."""
    named_columns = {f"c{index}": values for index, values in enumerate(columns)}
    df = spark.createDataFrame(pa.table({"n": range(len(columns[0])), **named_columns}))
    return [
        result
        for _, result in rows(
            df.select("n", rule(*map(col, named_columns)).alias("result"))
        )
    ]


@pytest.mark.parametrize("case", CASES)
def test_rule_returns_expected_values(spark, case):
    rule, expected = CASES[case]
    assert apply(spark, rule, list(expected)) == list(expected.values())


def test_end_date_must_be_after_non_null_start_date(spark):
    ends = [MAY_2, MAY_1, MAY_1, MAY_1, None]
    starts = [MAY_1, MAY_1, MAY_2, None, MAY_1]
    assert apply(spark, rules.null_if_not_after, ends, starts) == [
        MAY_2,
        None,
        None,
        MAY_1,
        None,
    ]
    assert apply(spark, rules.flag_not_after, ends, starts) == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_percent_rounds_half_to_even(spark):
    percentages = apply(
        spark, partial(percent, decimals=2), [1, 3, 107, 5, 0], [800, 800, 4000, 5, 0]
    )
    assert percentages == [*map(Decimal, ["0.12", "0.38", "2.68", "100.00"]), None]


def test_change_hash_distinguishes_columns_but_treats_null_as_empty(spark):
    first = ["a", "a", None, "ab"]
    second = [None, "", "a", ""]
    hashes = apply(spark, lambda *_: labels.change_hash(["c0", "c1"]), first, second)
    assert hashes[0] == hashes[1]
    assert len(set(hashes)) == 3
