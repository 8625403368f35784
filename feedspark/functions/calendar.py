"""Calendar arithmetic on typed service rows, as closed-form column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

# Fixed reference date used when a caller gives none, so that reruns of the
# same landed data give the same answer.
DEFAULT_AS_OF = dt.date(2026, 12, 15)


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def active_days(start: Column | str, end: Column | str, flags: dict[str, Column] | None = None) -> Column:
    """Number of dates from start to end inclusive whose weekday flag is 1.

    For each weekday: how many of them there have been up to the end, less how
    many there had been before the start.  0 when a date is null or end precedes
    start.
    """
    monday = F.lit(dt.date(1970, 1, 5))
    start, end = (F.datediff(F.col(d) if isinstance(d, str) else d, monday) for d in (start, end))
    flags = flags or {d: F.col(d) for d in WEEKDAYS}
    days = [F.floor((end - w) / 7) - F.floor((start - 1 - w) / 7) for w in range(7)]
    total = sum((n * F.coalesce((flags[day] == 1).cast("int"), F.lit(0)) for n, day in zip(days, WEEKDAYS)), F.lit(0))
    return F.greatest(F.coalesce(total, F.lit(0)), F.lit(0)).cast("bigint")
