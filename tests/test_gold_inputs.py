"""Which rows and tables gold builds and streams read.  All feeds are made up for the tests."""

from feedbuilder import clean_feed, write_feed

from feedspark.operators.validation import CheckedFeeds
from feedspark.plans import pipeline_jobs
from feedspark.plans.analytics_jobs import SilverFeeds
from feedspark.sources.landed import LandedFeeds


def test_silver_looks_at_critical_rules_only(spark, scratch_dir):
    feed = clean_feed()
    feed["stop_times"] += [{"trip_id": "T2", "stop_id": "S2", "stop_sequence": "2", "arrival_time": "09:30:00", "departure_time": "09:21:00"}]  # leaves before it arrives
    feeds = LandedFeeds(spark, write_feed(spark, f"{scratch_dir}/feeds", feed))
    lines = SilverFeeds(feeds, CheckedFeeds(feeds)).table("stop_times")
    # The order of a trip's stops only raises warnings.
    assert "Window" not in lines._jdf.queryExecution().optimizedPlan().toString()
    assert {r.src_line for r in lines.collect()} == {2, 3, 4, 5, 6}


def test_gold_export_reads_stored_silver(spark, scratch_dir, monkeypatch):
    folder, lake = write_feed(spark, f"{scratch_dir}/feeds", clean_feed()), f"{scratch_dir}/lake"
    exported = {}
    monkeypatch.setattr(pipeline_jobs, "export_csv", lambda df, path: exported.setdefault(path.rsplit("/", 1)[1], df))
    rows = pipeline_jobs.gold_csv_export(spark, folder, ["route_summary", "headway_analysis"], lake).collect()
    assert {r.table_name: r.rows_written for r in rows} == {"route_summary": 1, "headway_analysis": 0}
    assert all("/lake/staging/" in f for df in exported.values() for f in df.inputFiles())
