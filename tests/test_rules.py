"""Each rule on a tiny made-up feed: the clean feed passes, a mutation fails."""

import copy
import tempfile

import pytest

from feedspark.operators.validation import CheckedFeeds
from feedspark.sources.landed import LandedFeeds
from feedbuilder import DAY, clean_feed, write_feed


def failures(spark, tables, as_of="2026-12-15", only_table=None, only_rule=None):
    folder = write_feed(spark, tempfile.mkdtemp(prefix="feed-"), tables)
    checked = CheckedFeeds(LandedFeeds(spark, folder), as_of=as_of)
    from feedspark.sources.landed import TABLES
    tables_checked = [only_table] if only_table else TABLES
    only = [only_rule] if only_rule else None
    return {(r.table_name, r.src_line, r.rule_code) for r in checked.violations(tables_checked, only=only).collect()}


@pytest.fixture(scope="module")
def clean_failures(spark):
    return failures(spark, clean_feed())


def mutated(**changes):
    feed = copy.deepcopy(clean_feed())
    for table, fn in changes.items():
        fn(feed[table])
    return feed


def test_clean_feed_has_no_critical_failures(clean_failures):
    got = clean_failures
    from feedspark.operators.rules import RULES_BY_CODE
    assert not [g for g in got if RULES_BY_CODE[g[2]].severity == "CRITICAL"]


CASES = [
    # (rule, table, mutation, failing src_lines)
    ("STOP-001", "stops", lambda rows: rows[0].update(stop_id="  "), {2}),
    ("STOP-002", "stops", lambda rows: rows[1].update(stop_lat=None), {3}),
    ("STOP-003", "stops", lambda rows: rows[0].update(stop_lat="60.1"), {2}),
    ("STOP-004", "stops", lambda rows: rows[0].update(stop_lon="6.2"), {2}),
    ("STOP-005", "stops", lambda rows: rows[2].update(stop_name=" "), {4}),
    ("STOP-006", "stops", lambda rows: rows.append(dict(rows[0], stop_name="Again")), {2, 5}),
    ("STOP-007", "stops", lambda rows: rows[0].update(stop_name="Sráid"), {2}),
    ("ROUTE-001", "routes", lambda rows: rows[0].update(route_id=""), {2}),
    ("ROUTE-002", "routes", lambda rows: rows[0].update(agency_id="NOPE"), {2}),
    ("ROUTE-003", "routes", lambda rows: rows[0].update(route_short_name="", route_long_name=None), {2}),
    ("ROUTE-004", "routes", lambda rows: rows[0].update(route_type="700"), {2}),
    ("ROUTE-005", "routes", lambda rows: rows.append(dict(rows[0], route_id="R2")), {3}),
    ("TRIP-001", "trips", lambda rows: rows[0].update(trip_id=" "), {2}),
    ("TRIP-002", "trips", lambda rows: rows[0].update(route_id="R9"), {2}),
    ("TRIP-003", "trips", lambda rows: rows[0].update(service_id="svc1"), {2}),
    ("TRIP-004", "trips", lambda rows: rows[1].update(shape_id="SH9"), {3}),
    ("TRIP-005", "trips", lambda rows: rows[1].update(direction_id="2"), {3}),
    ("ST-001", "stop_times", lambda rows: rows[4].update(trip_id="T9"), {6}),
    ("ST-002", "stop_times", lambda rows: rows[0].update(stop_id="S1 "), {2}),
    ("ST-003", "stop_times", lambda rows: rows[0].update(arrival_time=None), {2}),
    ("ST-004", "stop_times", lambda rows: rows[1].update(arrival_time="08:11:00"), {3}),
    ("ST-005", "stop_times", lambda rows: rows[2].update(departure_time="31:00:00", arrival_time="31:00:00"), {4}),
    ("ST-006", "stop_times", lambda rows: rows[4].update(stop_sequence="1"), {5, 6}),
    ("ST-007", "stop_times", lambda rows: rows[1].update(departure_time="08:00:00", arrival_time="08:00:00"), {2, 3, 4}),
    ("ST-008", "stop_times", lambda rows: rows.pop(4), {5}),
    ("CAL-001", "calendar", lambda rows: rows[0].update(service_id=""), {2}),
    ("CAL-002", "calendar", lambda rows: rows[0].update(start_date="20280101"), {2}),
    ("CAL-003", "calendar", lambda rows: rows[0].update(monday="0", tuesday="0", wednesday="0", thursday="0", friday="0"), {2}),
    ("CAL-004", "calendar", lambda rows: rows[0].update(end_date="20261201"), {2}),
    ("CAL-005", "calendar", lambda rows: rows[0].update(end_date="20290101"), {2}),
    ("CD-001", "calendar_dates", lambda rows: rows[0].update(exception_type="3"), {2}),
    ("CD-002", "calendar_dates", lambda rows: rows[0].update(date="20250101"), {2}),
    ("SHP-001", "shapes", lambda rows: rows.append(dict(rows[0], shape_id="SH2")), {4}),
    ("SHP-002", "shapes", lambda rows: rows[1].update(shape_pt_sequence="1"), {2, 3}),
    ("SHP-003", "shapes", lambda rows: rows[1].update(shape_pt_lat="53.3", shape_pt_lon="-6.2"), {2, 3}),
    ("REF-001", "routes", lambda rows: rows[0].update(agency_id="NOPE"), {2}),
    ("REF-002", "stop_times", lambda rows: rows[4].update(trip_id="T9"), {6}),
    ("REF-003", "routes", lambda rows: rows.append(dict(rows[0], route_id="R7", route_short_name="7")), {3}),
    ("REF-004", "stops", lambda rows: rows.append(dict(rows[0], stop_id="S4")), {5}),
    ("REF-005", "agency", lambda rows: rows.append(dict(rows[0], agency_id="AG2")), {3}),
]


@pytest.mark.parametrize("rule,table,mutation,lines", CASES, ids=[c[0] for c in CASES])
def test_rule_flags_exactly_the_mutated_lines(spark, clean_failures, rule, table, mutation, lines):
    assert not {f for f in clean_failures if f[2] == rule}
    got = failures(spark, mutated(**{table: mutation}), only_table=table, only_rule=rule)
    assert {f[1] for f in got if f[2] == rule} == lines
    assert {f[0] for f in got if f[2] == rule} == {table}


def test_copies_of_a_line_count_once(spark):
    feed = clean_feed()
    feed["stops"].append(dict(feed["stops"][0], src_line=2))  # a retried landing stored line 2 twice
    got = failures(spark, feed)
    assert not {f for f in got if f[2] == "STOP-006"}


def test_route_agency_fallback_without_agency_lines(spark):
    feed = clean_feed()
    feed["agency"] = []
    feed["routes"].append(dict(feed["routes"][0], route_id="R2", agency_id=" "))
    got = failures(spark, feed)
    assert {f[1] for f in got if f[2] == "ROUTE-002"} == {3}
    assert not {f for f in got if f[2] == "REF-001"}


def test_switching_a_rule_off_removes_only_its_rows(spark):
    folder = write_feed(spark, tempfile.mkdtemp(prefix="feed-"), mutated(stops=lambda r: r[0].update(stop_lat="60")))
    on = CheckedFeeds(LandedFeeds(spark, folder)).violations().collect()
    off = CheckedFeeds(LandedFeeds(spark, folder), disabled={"STOP-003"}).violations().collect()
    assert {tuple(r) for r in on} - {tuple(r) for r in off} == {tuple(r) for r in on if r.rule_code == "STOP-003"}


def test_user_rules_run_in_the_same_pass(spark):
    from pyspark.sql import functions as F

    from feedspark.operators.rules import CustomRule
    feed = clean_feed()
    feed["routes"][0]["route_color"] = "red"  # made-up colour value that is not hexadecimal
    folder = write_feed(spark, tempfile.mkdtemp(prefix="feed-"), feed)
    rule = CustomRule("USR-900", "WARNING", "routes", "colour is not hexadecimal",
                      F.col("route_color").isNotNull() & ~F.col("route_color").rlike("^[0-9A-Fa-f]{6}$"))
    plain = {tuple(r) for r in CheckedFeeds(LandedFeeds(spark, folder)).violations().collect()}
    extended = {tuple(r) for r in CheckedFeeds(LandedFeeds(spark, folder), custom=[rule]).violations().collect()}
    assert extended - plain == {("routes", "op_a", DAY, 2, "USR-900", "WARNING")}
