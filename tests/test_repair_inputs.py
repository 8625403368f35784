"""What repairs read and write.  All feeds are made up for the tests, faults included."""

from feedbuilder import clean_feed, write_feed

from feedspark.operators.validation import CheckedFeeds
from feedspark.plans import pipeline_jobs, quality_jobs
from feedspark.plans.quality_jobs import Repairs
from feedspark.sources.landed import LandedFeeds


def late_feed():
    feed = clean_feed()
    feed["stop_times"][4] |= {"arrival_time": "31:00:00", "departure_time": "31:05:00"}
    return feed


def test_a_repair_looks_at_its_own_rule_only(spark, scratch_dir):
    feeds = LandedFeeds(spark, write_feed(spark, f"{scratch_dir}/feeds", late_feed()))
    repaired = Repairs(CheckedFeeds(feeds), {"ST-005"}).results()["stop_times"]
    plan = repaired.table._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "stops.parquet" not in plan and "_trip_ok" not in plan
    assert [(r.src_line, r.original_value, r.remediated_value) for r in repaired.log.collect()] == [(6, "31:05:00", "07:05:00")]


def test_all_violations_are_repaired_at_once(spark, scratch_dir):
    folder, lake = write_feed(spark, f"{scratch_dir}/feeds", late_feed()), f"{scratch_dir}/lake"
    for _ in range(2):  # the second run goes on from the stored table
        log = pipeline_jobs.manual_remediation(spark, folder, "ST-005", lake_dir=lake).collect()
        assert [(r.src_line, r.remediated_value) for r in log] == [(6, "07:05:00")]
        stored = {r.src_line: (r.departure_time, r.next_day_flag, r.interpolated_flag) for r in spark.read.parquet(f"{lake}/remediation/tables/stop_times").collect()}
        assert stored == {2: ("08:00:00", False, False), 3: ("08:10:00", False, False), 4: ("08:20:00", False, False), 5: ("09:00:00", False, False), 6: ("07:05:00", True, False)}
    assert pipeline_jobs.lake_table(spark, "remediation_log", lake).count() == 2


def test_zero_dwell_log_is_read_from_the_stored_table(spark, scratch_dir):
    feed = clean_feed()
    feed["stop_times"][1]["departure_time"] = "08:00:00"
    folder = write_feed(spark, f"{scratch_dir}/feeds", feed)
    log = quality_jobs.zero_dwell_flagging(spark, folder, f"{scratch_dir}/lake")
    assert "Window" not in log._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.src_line, r.record_id, r.remediated_value) for r in log.collect()) == [(2, "T1-1", "INTERPOLATED"), (3, "T1-2", "INTERPOLATED"), (4, "T1-3", "INTERPOLATED")]


def test_the_summary_reads_stored_failing_lines(spark, scratch_dir):
    summary = quality_jobs.remediation_summary(spark, write_feed(spark, f"{scratch_dir}/feeds", late_feed()))
    assert summary.inputFiles() and all("/checked/" in f for f in summary.inputFiles())
    assert {r.rule_code: (r.total_violations, r.auto_remediated_count) for r in summary.collect()}["ST-005"] == (1, 1)
