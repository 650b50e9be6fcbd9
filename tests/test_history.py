"""SCD Type 2 history and point-in-time join tests, using fixed cases and brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import zip_longest

import pytest
from pyspark.sql.functions import col

from tests.support import rows
from tidewharf.operators import skew, temporal
from tidewharf.operators.history import (
    HistorySpec,
    backdate_first_version,
    build_history,
    build_compact_history,
    summarise_history,
    snapshot_as_of,
)
from tidewharf.operators.temporal import VersionLookup

SPEC = HistorySpec(
    "id", "sk", "changed", attributes=("tier", "name"), tracked=("tier",)
)
SCHEMA = "id STRING, changed DATE, _extracted_at STRING, tier STRING, name STRING"
INTERVAL_COLUMNS = ("version_number", "tier", "valid_from", "valid_to", "is_current")


def day(number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=number)


def build_test_history(spark, states: list[tuple]):
    return build_history(spark.createDataFrame(states, SCHEMA), SPEC)


def random_states(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    states = [
        (
            rng.choice(["hot", "hot", "warm", None, f"id{rng.randrange(30)}"]),
            rng.choice(
                [None, day(-9000), *(day(rng.randrange(300)) for _ in range(20))]
            ),
            f"2024-06-{rng.randrange(1, 4):02d}T00:{n // 60:02d}:{n % 60:02d}Z",
            f"tier {n}",
            None,
        )
        for n in range(500)
    ]
    return states + rng.choices(states, k=100) + states[:1] * 25


def test_each_version_ends_the_day_before_the_next(spark):
    states = [("a", day(9), "1", "Gold", None), ("a", day(0), "2", "Bronze", None)]
    assert rows(build_test_history(spark, states), *INTERVAL_COLUMNS) == [
        (1, "Bronze", day(0), day(8), False),
        (2, "Gold", day(9), None, True),
    ]


def test_latest_extract_takes_precedence_for_same_day_changes(spark):
    history = build_test_history(
        spark, [("a", day(5), "2", "new", None), ("a", day(5), "1", "old", None)]
    )
    assert rows(history, *INTERVAL_COLUMNS) == [
        (1, "old", day(5), day(4), False),
        (2, "new", day(5), None, True),
    ]
    assert rows(snapshot_as_of(history, day(5)), "tier") == [("new",)]
    assert rows(snapshot_as_of(history, day(4))) == []


def test_two_null_change_dates_produce_two_current_versions(spark):
    states = [
        ("a", None, "1", "x", None),
        ("a", None, "2", "y", None),
        ("a", day(1), "0", "z", ""),
    ]
    history = build_test_history(spark, states)
    assert rows(history, *INTERVAL_COLUMNS) == [
        (1, "x", None, None, True),
        (2, "y", None, day(0), False),
        (3, "z", day(1), None, True),
    ]
    assert rows(summarise_history(history, "id")) == [(3, 2, 1, 1, 1, 1)]


def test_history_matches_sort_based_reference(spark, monkeypatch):
    monkeypatch.setattr(skew, "RUN_LENGTH", 4)
    states = random_states(1)
    by_id = defaultdict(list)
    for state in sorted(states, key=lambda s: (s[1] or date.min, s[2])):
        by_id[state[0]].append(state)
    expected = set()
    for key, ordered in by_id.items():
        for version, (state, next_state) in enumerate(
            zip_longest(ordered, ordered[1:]), start=1
        ):
            valid_to = (
                next_state[1] - timedelta(days=1)
                if next_state and next_state[1]
                else None
            )
            expected.add((key, version, state[3], state[1], valid_to, valid_to is None))

    actual = rows(build_test_history(spark, states), "sk", "id", *INTERVAL_COLUMNS)
    assert {row[1:] for row in actual} == expected
    assert len({row[0] for row in actual}) == len(actual) == len(states)


def test_surrogate_keys_are_stable_under_reordering_and_late_changes(spark):
    states = random_states(2)
    key_columns = ("sk", "id", "_extracted_at")
    full_history = build_test_history(spark, states)
    assert rows(build_test_history(spark, states[::-1])) == rows(full_history)
    assert set(rows(build_test_history(spark, states[:200]), *key_columns)) <= set(
        rows(full_history, *key_columns)
    )


@pytest.mark.usefixtures("colliding_hashes")
def test_hash_collisions_resolve_to_unique_deterministic_keys(spark):
    states = random_states(4)
    actual = rows(build_test_history(spark, states))
    assert len({row[0] for row in actual}) == len(states)
    assert rows(build_test_history(spark, states[::-1])) == actual


def test_states_from_same_extract_get_deterministic_order_and_unique_keys(spark):
    states = [("a", day(1), "1", tier, None) for tier in ("y", "x", "y")]
    actual = rows(build_test_history(spark, states), "version_number", "tier", "sk")
    assert [row[:2] for row in actual] == [(1, "x"), (2, "y"), (3, "y")]
    assert len({row[2] for row in actual}) == 3


def test_compact_history_creates_versions_only_for_tracked_changes(spark):
    tiers = [None, "", "Gold", "Gold", None]
    states = [("a", day(n), "1", tier, f"name {n}") for n, tier in enumerate(tiers)]
    compact = build_compact_history(
        spark.createDataFrame(states, SCHEMA), SPEC, ["name"]
    )
    assert rows(compact, *INTERVAL_COLUMNS, "name") == [
        (1, None, day(0), day(1), False, "name 4"),
        (2, "Gold", day(2), day(3), False, "name 4"),
        (3, None, day(4), None, True, "name 4"),
    ]


@pytest.mark.parametrize("long_histories", [1, temporal.MAX_LONG_HISTORIES])
@pytest.mark.parametrize("source", ["history", "states", "backdated"])
def test_version_lookup_matches_brute_force_search(
    spark, monkeypatch, source, long_histories
):
    monkeypatch.setattr(temporal, "MAX_LONG_HISTORIES", long_histories)
    states = random_states(3)
    days = [None, day(-9001), day(-9000), day(90_000), *map(day, range(-2, 303))]
    facts = [
        (key, as_of)
        for key in ("hot", "warm", "id1", "id2", "unknown", None)
        for as_of in days
    ]

    def get_expected_tier(key: str | None, as_of: date | None) -> str | None:
        dated_states = sorted(s[1:4] for s in states if key and s[0] == key and s[1])
        if as_of and dated_states and source == "backdated":
            as_of = max(as_of, dated_states[0][0])
        candidates = [state for state in dated_states if as_of and state[0] <= as_of]
        return candidates[-1][2] if candidates else None

    lookup = {
        "history": lambda: VersionLookup(build_test_history(spark, states), "id"),
        "states": lambda: VersionLookup.from_states(
            spark.createDataFrame(states, SCHEMA), SPEC
        ),
        "backdated": lambda: VersionLookup(
            backdate_first_version(build_test_history(spark, states), "id"), "id"
        ),
    }[source]()
    facts_df = spark.createDataFrame(facts, "id STRING, on DATE")
    actual = rows(lookup.attach(facts_df, "id", col("on"), {"tier_then": "tier"}))
    assert len(actual) == len(facts)
    assert set(actual) == {(*fact, get_expected_tier(*fact)) for fact in facts}
