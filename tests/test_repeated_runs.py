"""Results of later runs and of odd values, on small tables made here."""

import datetime as dt

from pyspark.sql import functions as F

from feedspark.functions.calendar import WEEKDAYS, active_days
from feedspark.operators.serve import route_search_page
from feedspark.plans import validation_jobs
from feedspark.sources.bronze import export_csv


def test_active_days_equal_counted_dates(spark):
    day = lambda n: dt.date(2026, 1, 1) + dt.timedelta(n)
    rows = [(day(s), day(s + n), *[(mask >> w) & 1 for w in range(7)]) for s in range(8) for n in (-9, -2, -1, 0, 3, 6, 7, 40) for mask in (1, 37, 127, 0)]
    rows.append((None, day(1), *[1] * 7))
    df = spark.createDataFrame(rows, "start date, end date, " + ", ".join(f"{d} int" for d in WEEKDAYS))
    for r in df.withColumn("n", active_days("start", "end")).collect():
        span = (r.end - r.start).days + 1 if r.start else 0
        assert r.n == sum(r[2 + (r.start + dt.timedelta(i)).weekday()] for i in range(span))


def test_csv_export_keeps_spaces(spark, scratch_dir):
    df = spark.createDataFrame([(" 12 ", "a,\"b\"")], "x string, y string")
    assert [tuple(r) for r in export_csv(df, f"{scratch_dir}/csv").collect()] == [(" 12 ", "a,\"b\"")]


def test_route_search_ignores_the_case_of_all_letters(spark):
    columns = "operator string, route_id string, agency_name string, route_short_name string, route_long_name string, route_type int, total_trips long, total_stops long, service_days long"
    df = spark.createDataFrame([("o", "r", "A", "1", "D\u00daN", 3, 1, 1, 1)], columns)
    extra = {"days": F.array(), "first_departure": F.lit(None).cast("string"), "last_departure": F.lit(None).cast("string")}
    assert route_search_page(df.withColumns(extra), q="d\u00fan").count() == 1


def test_headline_figures_and_top_rules_agree_with_the_breakdown(spark, sf_small):
    parts = validation_jobs.violation_breakdown(spark, sf_small).collect()
    head = validation_jobs.violation_headline(spark, sf_small).collect()
    assert len(head) == 1 and head[0].total_violations == sum(r.violations for r in parts)
    assert head[0].critical_violations == sum(r.violations for r in parts if r.severity == "CRITICAL")
    top = validation_jobs.most_violated_rules(spark, sf_small, 40).orderBy("position").collect()
    assert sum(r.violations for r in top) == head[0].total_violations
    assert [r.position for r in top] == list(range(1, len(top) + 1)) and [r.violations for r in top] == sorted((r.violations for r in top), reverse=True)
