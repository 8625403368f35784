"""Stored switches of rules and repairs, and layers built on a lake that was used before."""

import pytest
from feedbuilder import clean_feed, write_feed

from feedspark.plans import pipeline_jobs as jobs
from feedspark.plans import switches
from feedspark.plans.rule_config import set_rule_enabled


def feed_with_repairs():
    feed = clean_feed()
    feed["stops"][0]["stop_name"] = ""  # made-up faults
    feed["routes"][0] |= {"route_short_name": "", "route_long_name": ""}
    return feed


def test_repair_switches_hold_for_later_runs(spark, scratch_dir):
    folder, lake = write_feed(spark, f"{scratch_dir}/in", feed_with_repairs()), f"{scratch_dir}/lake"
    config = lambda **change: {r.rule_code: (r.repair, r.enabled, r.globally_enabled, r.violations) for r in jobs.remediation_rule_config(spark, folder, lake_dir=lake, **change).collect()}
    repaired = lambda: {r.rule_code for r in jobs.remediation_run(spark, folder, lake).collect()}
    first = config()
    assert len(first) == 10 and first["STOP-005"] == ("stop_name_repair", True, True, 1) and all(on and all_on for _, on, all_on, _ in first.values())
    assert {"STOP-005", "ROUTE-003"} <= repaired()
    one_off = config(switch="STOP-005", enabled=False)
    assert one_off == first | {"STOP-005": ("stop_name_repair", False, True, 1)}
    assert "ROUTE-003" in (found := repaired()) and "STOP-005" not in found
    assert {c: (on, all_on) for c, (_, on, all_on, _) in config(switch="ALL", enabled=False).items()} == {c: (c != "STOP-005", False) for c in first}
    assert not repaired()
    config(switch="ALL", enabled=True)
    assert config(switch="STOP-005", enabled=True) == first
    with pytest.raises(ValueError, match="no repair"):
        config(switch="STOP-001", enabled=True)


def test_an_unreadable_configuration_is_an_error(spark, scratch_dir):
    assert switches.switches(spark, f"{scratch_dir}/nothing") == {}
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        switches.switches(spark, "nosuchstore://config")


def test_a_repair_of_another_table_changes_nothing(spark, scratch_dir):
    folder, lake = write_feed(spark, f"{scratch_dir}/in", feed_with_repairs()), f"{scratch_dir}/lake"
    assert not jobs.manual_remediation(spark, folder, "STOP-005", table_name="routes", operator="op_a", ingestion_date="2026-12-01", src_line=2, lake_dir=lake).count()
    assert jobs.manual_remediation(spark, folder, "STOP-005", table_name="stops", operator="op_a", ingestion_date="2026-12-01", src_line=2, lake_dir=lake).count() == 1


def test_layers_equal_those_of_a_fresh_lake(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    jobs.silver_build(spark, write_feed(spark, f"{scratch_dir}/large", clean_feed()), lake).collect()
    jobs.gold_build(spark, f"{scratch_dir}/large", lake).collect()
    feed = clean_feed() | {"calendar": [], "agency": []}
    for r in feed["stop_times"]:
        r["arrival_time"] = "23:00:00"  # later than every departure
    folder = write_feed(spark, f"{scratch_dir}/small", feed)
    count = lambda: {r.table_name: (r.quarantined, r.silver_rows) for r in jobs.silver_build(spark, folder, lake).collect()}
    assert count()["stop_times"] == (5, 0)
    jobs.gold_build(spark, folder, lake).collect()
    assert spark.read.parquet(f"{lake}/gold/calendar_coverage").isEmpty()
    set_rule_enabled(spark, f"{lake}/rule_config", "ST-004", False)
    assert count()["stop_times"] == (0, 5)
