"""Run timestamps and settings, fixed once per run to keep its tables and log rows consistent."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from tidewharf.model.dimensions import CALENDAR_END, CALENDAR_START
from tidewharf.sources.schemas import ENTITIES


@dataclass(frozen=True)
class Settings:
    """Configuration for a load and its quality checks.

    - ``minimum_rows`` overrides the minimum row count required for an entity's extracts.
    - ``first_year`` and ``last_year`` set the calendar's date range.
    - ``allow_single_day`` lets versions that are valid for only one day pass validation.
    - ``require_extracts`` fails the load before anything is overwritten, unless every expected
      extract is present with the correct header.
    - ``check_header`` fails an entity whose file headers do not match the declared schema.
    - ``deduplicate`` excludes duplicate, superseded and invalid rows from silver.
    - ``file_format`` sets the output table format. The quality log is always Parquet.
    """

    minimum_rows: Mapping[str, int] = field(default_factory=dict)
    first_year: int = CALENDAR_START.year
    last_year: int = CALENDAR_END.year
    allow_single_day: bool = False
    require_extracts: bool = False
    check_header: bool = False
    deduplicate: bool = False
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if unknown_entities := set(self.minimum_rows) - set(ENTITIES):
            raise ValueError(
                f"unknown entities {sorted(unknown_entities)}; the entities are {ENTITIES}"
            )
        if self.first_year > self.last_year:
            raise ValueError("the calendar must not end before it starts")

    @property
    def calendar(self) -> tuple[date, date]:
        """The calendar's start and end dates, inclusive."""
        return date(self.first_year, 1, 1), date(self.last_year, 12, 31)


@dataclass(frozen=True)
class Run:
    """``today`` is the business date for ages and expiry; ``started_at`` is the load timestamp."""

    today: date = field(default_factory=lambda: datetime.now(UTC).date())
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    settings: Settings = field(default_factory=Settings)

    @property
    def run_id(self) -> str:
        """The UTC start time as ``yyyyMMdd_HHmmss``, which sorts chronologically."""
        return self.started_at.astimezone(UTC).strftime("%Y%m%d_%H%M%S")

    @property
    def run_timestamp(self) -> str:
        """The UTC start time as ``yyyy-MM-ddTHH:mm:ssZ``."""
        return self.started_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
