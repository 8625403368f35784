"""Jobs that store their products: what the lake holds after first and later runs.

All feeds here are made up for the tests, faults included."""

from feedbuilder import DAY, clean_feed, write_feed

from feedspark.plans import pipeline_jobs, quality_jobs, validation_jobs
from feedspark.plans.rule_config import set_rule_enabled


def faulty_feed():
    feed = clean_feed()
    feed["stops"][1]["stop_name"] = ""
    feed["stops"][2]["stop_lat"] = "north"
    return feed


def test_repaired_stops_are_written(spark, scratch_dir):
    folder, lake = write_feed(spark, f"{scratch_dir}/feeds", faulty_feed()), f"{scratch_dir}/lake"
    for _ in range(2):
        log = quality_jobs.stop_name_repair(spark, folder, lake_dir=lake).collect()
        assert [(r.record_id, r.rule_code, r.remediated_value) for r in log] == [("S2", "STOP-005", "Unknown Stop S2")]
        stored = spark.read.parquet(f"{lake}/remediation/stop_name_repair/stops")
        assert {r.stop_id: r.stop_name for r in stored.collect()} == {"S1": "First Street", "S2": "Unknown Stop S2", "S3": "Third Street"}
        assert "failed" not in stored.columns


def test_validation_products_follow_the_rule_switches(spark, scratch_dir):
    folder, lake = write_feed(spark, f"{scratch_dir}/feeds", faulty_feed()), f"{scratch_dir}/lake"
    rows = lambda df: sorted((r.src_line, r.rule_code) for r in df.collect())
    found = rows(pipeline_jobs.validation_run(spark, folder, lake))
    assert found == rows(validation_jobs.feed_validation(spark, folder)) == rows(spark.read.parquet(f"{lake}/validation/violations"))
    assert any(code == "STOP-005" for _, code in found)
    for code in {code for _, code in found}:
        set_rule_enabled(spark, f"{lake}/rule_config", code, False)
    assert rows(pipeline_jobs.validation_run(spark, folder, lake)) == []
    assert not [p for p in (spark.read.schema("rule_code string").parquet(f"{lake}/validation/violations")).collect()]


def test_repairs_are_written_back_and_logged(spark, scratch_dir):
    feed, lake = clean_feed(), f"{scratch_dir}/lake"
    for line in (1, 2):
        feed["stops"][line]["stop_name"] = ""
    folder = write_feed(spark, f"{scratch_dir}/feeds", feed)
    names = lambda: {r.stop_id: r.stop_name for r in spark.read.parquet(f"{lake}/remediation/tables/stops").collect()}
    logged = lambda: sorted(r.record_id for r in pipeline_jobs.lake_table(spark, "remediation_log", lake).where("rule_code = 'STOP-005'").collect())
    one = {"operator": "op_a", "ingestion_date": DAY, "lake_dir": lake}
    for line, stop in ((3, "S2"), (4, "S3")):
        found = pipeline_jobs.manual_remediation(spark, folder, "STOP-005", "stops", src_line=line, **one).collect()
        assert [r.record_id for r in found] == [stop]
        assert names() == {"S1": "First Street", "S2": "Unknown Stop S2", "S3": "" if line == 3 else "Unknown Stop S3"}
    assert logged() == ["S2", "S3"]
    log = pipeline_jobs.remediation_run(spark, folder, lake).where("rule_code = 'STOP-005'").collect()
    assert sorted(r.record_id for r in log) == ["S2", "S3"] and logged() == ["S2", "S2", "S3", "S3"]
    assert names() == {"S1": "First Street", "S2": "Unknown Stop S2", "S3": "Unknown Stop S3"}
