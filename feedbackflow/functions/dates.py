"""Timestamp parsing and calendar parts, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}(\.\d+)?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})"


def parse_timestamp(c: Column | str) -> Column:
    """Read ISO-8601 text as an instant: ``T`` separator, optional fraction, optional ``Z`` or
    ``+hh:mm`` offset (none means UTC), date-only means midnight UTC. Anything else, impossible
    dates included, gives null instead of an error.
    """
    s = F.col(c) if isinstance(c, str) else c
    with_zone = (
        F.when(s.rlike(rf"^{_DATE}\z"), F.concat(s, F.lit("T00:00:00Z")))
        .when(s.rlike(rf"^{_DATE}T{_TIME}\z"), F.concat(s, F.lit("Z")))
        .when(s.rlike(rf"^{_DATE}T{_TIME}{_ZONE}\z"), s)
    )
    return F.try_to_timestamp(with_zone)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def date_parts(ts: Column | str, prefix: str = "review_") -> dict[str, Column]:
    """Year, month, day of week (1 = Sunday) and day of month of an instant, in UTC."""
    d = utc_date(ts)
    return {
        f"{prefix}year": F.year(d).cast("int"),
        f"{prefix}month": F.month(d).cast("int"),
        f"{prefix}day_of_week": F.dayofweek(d).cast("int"),
        f"{prefix}day_of_month": F.dayofmonth(d).cast("int"),
    }
