"""The registry of data-quality rules.

Each rule names the table whose lines it checks and a severity.  CRITICAL
failures quarantine a line; WARNING and INFO failures only flag it.  The
predicates themselves live in :mod:`feedspark.operators.checks`, where the
rules of one table are fused into a single pass over that table.

User rules (see :class:`CustomRule`) are row-level Column predicates on the
raw text of one table and run in the same pass and output shape.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column

CRITICAL, WARNING, INFO = "CRITICAL", "WARNING", "INFO"


@dataclass(frozen=True)
class Rule:
    code: str
    severity: str
    table: str
    description: str
    depends_on: tuple[str, ...] = field(default_factory=tuple)

    @property
    def source_file(self) -> str:
        return f"{self.table}.txt"


@dataclass(frozen=True)
class CustomRule:
    """A user-supplied row-level rule: ``predicate`` is true on failing lines."""

    code: str
    severity: str
    table: str
    description: str
    predicate: Column


RULES: tuple[Rule, ...] = (
    Rule("STOP-001", CRITICAL, "stops", "stop_id is missing or blank"),
    Rule("STOP-002", CRITICAL, "stops", "stop_lat or stop_lon is missing"),
    Rule("STOP-003", CRITICAL, "stops", "stop_lat is outside the national bounding box"),
    Rule("STOP-004", CRITICAL, "stops", "stop_lon is outside the national bounding box"),
    Rule("STOP-005", WARNING, "stops", "stop_name is missing or blank"),
    Rule("STOP-006", WARNING, "stops", "stop_id appears on more than one line of the feed"),
    Rule("STOP-007", INFO, "stops", "stop_name contains non-ASCII characters"),
    Rule("ROUTE-001", CRITICAL, "routes", "route_id is missing or blank"),
    Rule("ROUTE-002", CRITICAL, "routes", "agency_id does not match any agency of the feed", ("agency",)),
    Rule("ROUTE-003", WARNING, "routes", "route has neither a short nor a long name"),
    Rule("ROUTE-004", WARNING, "routes", "route_type is not a valid basic route type"),
    Rule("ROUTE-005", INFO, "routes", "route_short_name repeats within the same agency"),
    Rule("TRIP-001", CRITICAL, "trips", "trip_id is missing or blank"),
    Rule("TRIP-002", CRITICAL, "trips", "route_id does not match any route of the feed", ("routes",)),
    Rule("TRIP-003", CRITICAL, "trips", "service_id matches no calendar or calendar_dates service",
         ("calendar", "calendar_dates")),
    Rule("TRIP-004", WARNING, "trips", "shape_id does not match any shape of the feed", ("shapes",)),
    Rule("TRIP-005", INFO, "trips", "direction_id is neither 0 nor 1"),
    Rule("ST-001", CRITICAL, "stop_times", "trip_id does not match any trip of the feed", ("trips",)),
    Rule("ST-002", CRITICAL, "stop_times", "stop_id does not match any stop of the feed", ("stops",)),
    Rule("ST-003", CRITICAL, "stop_times", "arrival_time or departure_time is missing"),
    Rule("ST-004", CRITICAL, "stop_times", "departure_time is earlier than arrival_time"),
    Rule("ST-005", WARNING, "stop_times", "time is past 30:00:00"),
    Rule("ST-006", WARNING, "stop_times", "trip repeats a stop_sequence value"),
    Rule("ST-007", INFO, "stop_times", "trip has consecutive stops with the same departure_time"),
    Rule("ST-008", INFO, "stop_times", "trip has a single stop time"),
    Rule("CAL-001", CRITICAL, "calendar", "service_id is missing or blank"),
    Rule("CAL-002", CRITICAL, "calendar", "start_date is after end_date"),
    Rule("CAL-003", WARNING, "calendar", "service runs on no day of the week"),
    Rule("CAL-004", WARNING, "calendar", "service ended before the reference date"),
    Rule("CAL-005", INFO, "calendar", "service date range is longer than a year"),
    Rule("CD-001", WARNING, "calendar_dates", "exception_type is neither 1 nor 2"),
    Rule("CD-002", WARNING, "calendar_dates", "exception date lies outside the service's calendar range",
         ("calendar",)),
    Rule("SHP-001", WARNING, "shapes", "shape is used by no trip", ("trips",)),
    Rule("SHP-002", WARNING, "shapes", "shape repeats a point sequence value"),
    Rule("SHP-003", WARNING, "shapes", "shape has consecutive identical points"),
    Rule("REF-001", CRITICAL, "routes", "route references an unknown agency", ("agency",)),
    Rule("REF-002", CRITICAL, "stop_times", "stop time references an unknown trip", ("trips",)),
    Rule("REF-003", WARNING, "routes", "route is used by no trip", ("trips",)),
    Rule("REF-004", WARNING, "stops", "stop is used by no stop time", ("stop_times",)),
    Rule("REF-005", INFO, "agency", "agency is used by no route", ("routes",)),
)

RULES_BY_CODE: dict[str, Rule] = {r.code: r for r in RULES}

# Rule groups as reported by the per-table check queries.
STOP_RULES = tuple(c for c in RULES_BY_CODE if c.startswith("STOP-"))
ROUTE_RULES = tuple(c for c in RULES_BY_CODE if c.startswith("ROUTE-"))
TRIP_RULES = tuple(c for c in RULES_BY_CODE if c.startswith("TRIP-"))
STOP_TIME_ROW_RULES = ("ST-001", "ST-002", "ST-003", "ST-004", "ST-005", "ST-008")
STOP_TIME_ORDER_RULES = ("ST-006", "ST-007")
CALENDAR_RULES = tuple(c for c in RULES_BY_CODE if c.startswith("CAL-"))
CALENDAR_DATE_RULES = tuple(c for c in RULES_BY_CODE if c.startswith("CD-"))
SHAPE_RULES = tuple(c for c in RULES_BY_CODE if c.startswith("SHP-"))
REFERENCE_RULES = tuple(c for c in RULES_BY_CODE if c.startswith("REF-"))


def rules_by_severity(severity: str) -> list[Rule]:
    return [r for r in RULES if r.severity == severity]


def rules_for_table(table: str) -> list[Rule]:
    return [r for r in RULES if r.table == table]
