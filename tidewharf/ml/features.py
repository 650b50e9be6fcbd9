"""Numeric features shared across models. Each is centred because nulls are treated as 0."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, dayofyear, log, sin

from tidewharf.functions.rules import null_if_not_positive
from tidewharf.model.facts import transit_days

DAYS_PER_YEAR = 365.25
TYPICAL_TRANSIT_DAYS = 25


def seasonal_features(day: Column) -> dict[str, Column]:
    """Encode the day of year cyclically (sine and cosine) so December is adjacent to January."""
    angle = dayofyear(day) * (2 * math.pi / DAYS_PER_YEAR)
    return {"season_sin": sin(angle), "season_cos": cos(angle)}


def log_transit_ratio() -> Column:
    """Return the log ratio of a booking's scheduled transit time to the typical transit time."""
    return log(null_if_not_positive(transit_days()) / TYPICAL_TRANSIT_DAYS)
