"""Date and time helpers. A payment's `step` is a 1-based hour index starting at 2024-01-01 00:00 UTC."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP_EPOCH = datetime(2024, 1, 1, tzinfo=UTC)
HOURS_PER_DAY = 24


def hours(step_col: str = "step") -> Column:
    """Cast the step to a long so that adding hours to it cannot overflow."""
    return F.col(step_col).cast("long")


def hour_of_day(step_col: str = "step") -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(hours(step_col) - 1, HOURS_PER_DAY).cast("int")


def day_number(step_col: str = "step") -> Column:
    """Return the number of whole days between `STEP_EPOCH` and the step."""
    return F.floor((hours(step_col) - 1) / HOURS_PER_DAY).cast("int")


def event_date(step_col: str = "step") -> Column:
    """Return the UTC date on which the payment occurred, as opposed to its ingestion date."""
    return F.date_add(F.lit(STEP_EPOCH.date()), day_number(step_col))


def event_time(step_col: str = "step") -> Column:
    """Return the timestamp at the start of the step's hour."""
    return F.timestamp_seconds(
        int(STEP_EPOCH.timestamp()) + (hours(step_col) - 1) * 3600
    )


def year_month(date_col: str = "ingestion_date") -> Column:
    """Format a date as a Gold month partition value, such as 2024_03."""
    return F.date_format(date_col, "yyyy_MM")


def get_month_partitions(days: Iterable[date]) -> list[str]:
    """Return the sorted Gold month partitions that cover the given dates."""
    return sorted({f"{day.year:04d}_{day.month:02d}" for day in days})


def ingestion_date_in(days: Iterable[date]) -> Column:
    """Build an `ingestion_date` filter for the given dates that supports partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"ingestion_date IN ({literals})") if literals else F.lit(False)
