"""Spark results against plain SQL over the same landed tables (DuckDB)."""

import os

import pytest

from feedspark.plans import analytics_jobs as A
from feedspark.plans import analytics_sql as AS
from feedspark.plans import validation_jobs as VJ
from feedspark.plans import validation_sql as VS
from oracle import assert_same_rows, duck, rows

CASES = [
    (VJ.feed_validation, VS.FEED_VALIDATION_SQL),
    (VJ.stop_checks, VS.STOP_CHECKS_SQL),
    (VJ.stop_time_order_checks, VS.STOP_TIME_ORDER_CHECKS_SQL),
    (VJ.reference_checks, VS.REFERENCE_CHECKS_SQL),
    (A.hourly_departures, AS.HOURLY_DEPARTURES_SQL),
    (A.calendar_coverage, AS.CALENDAR_COVERAGE_SQL),
    (A.route_summary, AS.ROUTE_SUMMARY_SQL),
    (A.stop_activity, AS.STOP_ACTIVITY_SQL),
    (A.headway_analysis, AS.HEADWAY_ANALYSIS_SQL),
    (A.silver_stops, AS.SILVER_STOPS_SQL),
    (A.silver_stop_times, AS.SILVER_STOP_TIMES_SQL),
    (A.silver_trips, AS.SILVER_TRIPS_SQL),
    (A.silver_calendar, AS.SILVER_CALENDAR_SQL),
    (A.operator_summary, AS.OPERATOR_SUMMARY_SQL),
    (A.silver_agency, AS.SILVER_AGENCY_SQL),
    (A.silver_routes, AS.SILVER_ROUTES_SQL),
    (A.silver_calendar_dates, AS.SILVER_CALENDAR_DATES_SQL),
    (A.silver_shapes, AS.SILVER_SHAPES_SQL),
    (A.enriched_stop_times, AS.ENRICHED_STOP_TIMES_SQL),
    (VJ.validation_summary, VS.VALIDATION_SUMMARY_SQL),
    (VJ.table_row_counts, VS.TABLE_ROW_COUNTS_SQL),
]


def route_schedule_times(spark, feed_dir):
    df = A.route_schedule_enriched(spark, feed_dir)
    return df.select("operator", "route_id", "first_departure", "last_departure").where("first_departure is not null")


CASES.append((route_schedule_times, AS.ROUTE_SCHEDULE_TIMES_SQL))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    feed_dir = os.path.join(data_root, folder)
    assert_same_rows(rows(job(spark, feed_dir)), duck(sql, feed_dir))
