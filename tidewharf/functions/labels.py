"""Column expressions for bucketing, category encoding and change detection hashes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, when

HASH_SEPARATOR = "||"


def first_match(cases: Iterable[tuple[Column, object]], default: object) -> Column:
    """Build a CASE WHEN that returns the value for the first true condition, or ``default``."""
    first_case, *remaining_cases = cases
    case_expr = when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def bucket_by_lower_bound(
    number: Column, lower_bounds: Mapping[int, str], default: str
) -> Column:
    """Return the label of the highest bound <= ``number``, or ``default`` if null or unmatched."""
    buckets = sorted(lower_bounds.items(), reverse=True)
    return first_match(((number >= bound, label) for bound, label in buckets), default)


def bucket_by_upper_bound(
    number: Column, upper_bounds: Mapping[int, str], default: str
) -> Column:
    """Return the label of the lowest bound >= ``number``, or ``default`` if null or unmatched."""
    buckets = sorted(upper_bounds.items())
    return first_match(((number <= bound, label) for bound, label in buckets), default)


def recode(category: Column, codes: Mapping[str, int], default: int) -> Column:
    """Map a category to its code, using ``default`` for null and unmapped categories."""
    return first_match(
        ((category == name, code) for name, code in codes.items()), default
    )


def change_hash(columns: Sequence[str]) -> Column:
    """Return the MD5 of the columns cast to strings. Nulls hash the same as empty strings."""
    string_columns = [coalesce(col(name).cast("string"), lit("")) for name in columns]
    return md5(concat_ws(HASH_SEPARATOR, *string_columns))
