"""Plain-SQL statements of the validation results (DuckDB dialect), used by
the tests as an independent statement of what the rules return.

The full rule set lives in ``feed_validation.sql`` next to this module; the
per-table check results are that statement filtered to their rules.
"""

from __future__ import annotations

from pathlib import Path

from feedspark.operators.rules import (
    CALENDAR_DATE_RULES,
    CALENDAR_RULES,
    REFERENCE_RULES,
    ROUTE_RULES,
    SHAPE_RULES,
    STOP_RULES,
    STOP_TIME_ORDER_RULES,
    STOP_TIME_ROW_RULES,
    TRIP_RULES,
)

FEED_VALIDATION_SQL = (Path(__file__).with_name("feed_validation.sql")).read_text()


def _only(codes: tuple[str, ...], with_table: bool = False) -> str:
    cols = "table_name, operator, ingestion_date, src_line, rule_code, severity" if with_table else \
        "operator, ingestion_date, src_line, rule_code, severity"
    listed = ", ".join(f"'{c}'" for c in codes)
    return f"select {cols} from (\n{FEED_VALIDATION_SQL}\n) v where rule_code in ({listed})"


STOP_CHECKS_SQL = _only(STOP_RULES)
ROUTE_CHECKS_SQL = _only(ROUTE_RULES)
TRIP_CHECKS_SQL = _only(TRIP_RULES)
STOP_TIME_CHECKS_SQL = _only(STOP_TIME_ROW_RULES)
STOP_TIME_ORDER_CHECKS_SQL = _only(STOP_TIME_ORDER_RULES)
CALENDAR_CHECKS_SQL = _only(CALENDAR_RULES)
CALENDAR_DATE_CHECKS_SQL = _only(CALENDAR_DATE_RULES)
SHAPE_CHECKS_SQL = _only(SHAPE_RULES)
REFERENCE_CHECKS_SQL = _only(REFERENCE_RULES, with_table=True)

# Lines per table and feed, copies counted once (for the per-feed products).
_LINES = " union all ".join(
    f"select '{t}' table_name, operator, ingestion_date, count(distinct src_line) n from {t} group by operator, ingestion_date"
    for t in ("agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates", "shapes")
)

VALIDATION_SUMMARY_SQL = f"""
with v as ({FEED_VALIDATION_SQL}), l as ({_LINES})
select v.operator, v.ingestion_date, v.rule_code, any_value(v.severity) severity, v.table_name || '.txt' source_file,
       count(*) violation_count, any_value(l.n) total_rows, 100.0 * count(*) / any_value(l.n) violation_pct
from v join l on l.table_name = v.table_name and l.operator = v.operator and l.ingestion_date = v.ingestion_date
group by v.operator, v.ingestion_date, v.rule_code, v.table_name
"""

TABLE_ROW_COUNTS_SQL = f"""
with v as ({FEED_VALIDATION_SQL}), l as ({_LINES}),
per_line as (select table_name, operator, ingestion_date, src_line,
                    bool_or(severity = 'CRITICAL') crit, bool_or(severity <> 'CRITICAL') other
             from v group by all),
agg as (select table_name, operator, ingestion_date, count(*) filter (where crit) q,
               count(*) filter (where not crit and other) w from per_line group by all)
select l.table_name, l.operator, l.ingestion_date, l.n total, l.n - coalesce(agg.q, 0) valid,
       coalesce(agg.q, 0) quarantined, coalesce(agg.w, 0) warned
from l left join agg using (table_name, operator, ingestion_date)
"""
