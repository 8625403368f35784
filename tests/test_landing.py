"""Landing when some files of a member can't be read.

All feeds here are made up for the tests, and files are damaged on purpose."""

import datetime as dt
import glob
import os

import pytest
from feedbuilder import clean_feed, write_feed

from feedspark.operators.validation import CheckedFeeds
from feedspark.plans import pipeline_jobs
from feedspark.sources import bronze
from feedspark.sources.landed import copied_stretches, distinct_lines


def damage(spark, folder: str, table: str, **operators: str) -> None:
    """Cut off the end of an operator's file, or overwrite its first pages."""
    files = {spark.read.parquet(f).first().operator: f for f in glob.glob(f"{folder}/{table}.parquet/*.parquet")}
    for operator, part in operators.items():
        file = files[operator]
        with open(file, "rb") as f:
            data = f.read()
        with open(file, "wb") as f:
            f.write(data[:-40] if part == "end" else data[:4] + b"\xff" * 200 + data[204:])
        os.unlink(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"))


def landed(spark, lake, table="stop_times"):
    found = {}
    for r in bronze.read_bronze(spark, f"{lake}/bronze", table).collect():
        found[r.operator] = found.get(r.operator, 0) + 1
    return found


def test_only_damaged_files_are_skipped_and_they_are_listed(spark, scratch_dir):
    folder, lake = f"{scratch_dir}/some feeds", f"{scratch_dir}/lake"
    for operator in ("op_a", "op_b", "op_c"):
        write_feed(spark, folder, clean_feed(), operator)
    damage(spark, folder, "stop_times", op_a="end", op_b="pages")
    manifest = pipeline_jobs.feed_landing(spark, folder, lake).collect()
    assert [(r.operator, r.row_count) for r in manifest if r.table_name == "stop_times"] == [("op_c", 5)]
    assert len(manifest) == 22
    assert landed(spark, lake) == {"op_c": 5}
    skipped = pipeline_jobs.lake_table(spark, "skipped_files", lake).collect()
    assert [r.table_name for r in skipped] == ["stop_times"] * 2 and all(r.reason for r in skipped)


def test_lines_landed_earlier_outlive_a_damaged_file(spark, scratch_dir):
    folder, lake = f"{scratch_dir}/feeds", f"{scratch_dir}/lake"
    write_feed(spark, folder, clean_feed())
    pipeline_jobs.feed_landing(spark, folder, lake)
    damage(spark, folder, "stop_times", op_a="end")
    more = [{"trip_id": "T2", "stop_id": "S2", "stop_sequence": "3", "src_line": 7}]
    write_feed(spark, folder, {"stop_times": more})
    pipeline_jobs.feed_landing(spark, folder, lake)
    assert landed(spark, lake) == {"op_a": 6}


def test_other_failures_are_raised(spark, scratch_dir, monkeypatch):
    folder = write_feed(spark, f"{scratch_dir}/feeds", clean_feed())

    def full_disk(*args):
        raise OSError("no space left on device")

    monkeypatch.setattr(bronze, "write_partitioned", full_disk)
    with pytest.raises(OSError, match="no space"):
        pipeline_jobs.feed_landing(spark, folder, f"{scratch_dir}/lake")


def test_full_run_without_a_member(spark, scratch_dir):
    whole, folder, lake = f"{scratch_dir}/whole", f"{scratch_dir}/feeds", f"{scratch_dir}/lake"
    write_feed(spark, whole, clean_feed())
    os.makedirs(folder)
    for path in glob.glob(f"{whole}/*.parquet"):
        if "shapes" not in path:
            os.symlink(path, f"{folder}/{os.path.basename(path)}")
    steps = {(r.step, r.table_name): r.rows for r in pipeline_jobs.full_feed_run(spark, folder, lake).collect()}
    assert steps["files skipped", "shapes"] == 1
    assert steps["landing", "stop_times"] == steps["silver", "stop_times"] == 5


def test_only_stretches_with_copies_are_gathered(spark):
    day, other = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    lines = [("a", day, n) for n in range(-70, 40000)] + [("a", day, 39000), ("b", day, 39000), ("a", other, 5), (None, day, 7), (None, day, 7), ("b", None, 7), ("b", None, None), ("b", None, None)]
    df = spark.createDataFrame([(*line, "x") for line in lines], "operator string, ingestion_date date, src_line long, trip_id string")
    assert {tuple(r) for r in copied_stretches(df).collect()} == {("a", day, 1), (None, day, 0), ("b", None, None)}
    assert sorted(map(str, (tuple(r)[:3] for r in distinct_lines(df).collect()))) == sorted(map(str, set(lines)))


def test_rules_over_landed_feeds_read_each_table_a_few_times(spark, scratch_dir):
    lake = f"{scratch_dir}/lake"
    pipeline_jobs.feed_landing(spark, write_feed(spark, f"{scratch_dir}/feeds", clean_feed()), lake)
    feeds = pipeline_jobs.bronze_feeds(spark, lake)
    plan = CheckedFeeds(feeds).severity_counts("trips")._jdf.queryExecution().optimizedPlan().toString()
    # Trips once, and the tables they refer to once for their keys and once for the feeds that have any.
    assert plan.count("Relation [") == 9
    assert feeds.lines("stop_times").count() == 5
