"""Weekday codes and labels as timetables print them, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedspark.functions.calendar import WEEKDAYS

# Two-letter weekday codes in Monday-first order, as printed on timetables.
WEEKDAY_CODES = ("Mo", "Tu", "We", "Th", "Fr", "Sa", "Su")


def weekday_codes(flags: dict[str, Column] | None = None) -> Column:
    """Array of the two-letter codes of the days whose flag is set."""
    flags = flags or {d: F.col(d) for d in WEEKDAYS}
    return F.filter(
        F.array(*[F.when(F.coalesce(flags[d].cast("boolean"), F.lit(False)), F.lit(code)) for d, code in zip(WEEKDAYS, WEEKDAY_CODES)]),
        lambda x: x.isNotNull(),
    )


def days_label(flags: dict[str, Column] | None = None) -> Column:
    """Printed label of a weekday pattern: neighbouring days from first to last, other
    days by name, separated by commas; `only` after a single day, an em dash for none."""
    flags = flags or {d: F.col(d) for d in WEEKDAYS}
    names = [F.lit(d.capitalize()) for d in WEEKDAYS]
    on = [F.lit(False), *[F.coalesce(flags[d].cast("boolean"), F.lit(False)) for d in WEEKDAYS], F.lit(False)]
    first, last = ([on[i] & ~on[i + step] for i in range(1, 8)] for step in (-1, 1))
    # The last day of the run that begins on day i is the first last day from there on.
    until = lambda i: F.coalesce(*[F.when(last[j], names[j]) for j in range(i, 7)])
    runs = F.array_compact(F.array(*[F.when(first[i], F.when(last[i], names[i]).otherwise(F.concat(names[i], F.lit(" – "), until(i)))) for i in range(7)]))
    days = F.size(weekday_codes(flags))
    return F.when(days == 0, "—").when(days == 1, F.concat(runs[0], F.lit(" only"))).otherwise(F.array_join(runs, ", "))
