"""Work on long tables stays small: what is counted, sorted and expanded by one task."""

import os

from feedbuilder import clean_feed, write_feed
from feedspark.plans import analytics_jobs, quality_jobs
from feedspark.sources.landed import TABLES


def landed(spark, scratch_dir):
    feed = clean_feed()
    feed["stop_times"][0]["departure_time"] = "31:05:00"
    write_feed(spark, f"{scratch_dir}/in", feed)
    write_feed(spark, f"{scratch_dir}/in", clean_feed(), operator="op_b")
    return f"{scratch_dir}/in"


def test_few_patterns_are_expanded_by_many_tasks(spark, scratch_dir):
    found = analytics_jobs.frequency_schedule_expansion(spark, landed(spark, scratch_dir))
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_repaired_tables_are_written_without_sorting_by_date(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    (change,) = quality_jobs.overnight_time_normalisation(spark, landed(spark, scratch_dir), lake).collect()
    path = f"{lake}/remediation/overnight_time_normalisation/stop_times"
    assert change.remediated_value == "07:05:00" and not [d for d in os.listdir(path) if "=" in d]
    stored = spark.read.parquet(path)
    assert stored.where("next_day_flag").count() == 1 and stored.select("operator", "ingestion_date").distinct().count() == 2
