"""Exported feeds fail no critical rule, also after references have broken in chains."""

import glob
import os

from feedbuilder import clean_feed, write_feed
from pyspark.sql import functions as F

from feedspark.operators.rules import CRITICAL
from feedspark.plans import pipeline_jobs, validation_jobs
from feedspark.sources import bronze
from feedspark.sources.landed import MEMBER_COLUMNS, TABLES


def counts_of(df):
    return {(r.operator, r.table_name): (r.lines, r.faulty, r.dangling, r.written) for r in df.collect()}


def land_export(spark, lake, folder):
    """The exported members as landed tables again."""
    for t in TABLES:
        path = f"{lake}/export/feeds/{t}"
        operators = [d for d in os.listdir(path) if d.startswith("operator=")]
        parts = [spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{path}/{d}")
                 .withColumn("operator", F.lit(d.split("=")[1])) for d in operators]
        for df in parts:
            for c in MEMBER_COLUMNS[t]:
                df = df.withColumn(c, F.coalesce(F.col(c), F.lit("")) if c in df.columns else F.lit(None).cast("string"))
            (df.withColumn("ingestion_date", F.lit("2026-12-01").cast("date")).withColumn("ingestion_timestamp", F.lit("2026-12-01 03:00:00").cast("timestamp"))
             .withColumn("src_line", F.monotonically_increasing_id() + 2).write.mode("append").parquet(f"{folder}/{t}.parquet"))
        if not parts:
            spark.createDataFrame([], ", ".join(f"{c} string" for c in MEMBER_COLUMNS[t]) + ", operator string, ingestion_date date, ingestion_timestamp timestamp, src_line long").write.parquet(f"{folder}/{t}.parquet")


def test_broken_references_go_in_chains(spark, scratch_dir):
    feed = clean_feed()
    # Made-up faults: R2 names no agency, so T3 dangles, and so do T3's stop times; S3 lies abroad; SVC2 ends before it starts.
    feed["routes"].append({"route_id": "R2", "agency_id": "nobody", "route_short_name": "2", "route_type": "3"})
    feed["trips"] += [{"trip_id": "T3", "route_id": "R2", "service_id": "SVC1"}, {"trip_id": "T4", "route_id": "R1", "service_id": "SVC2"}]
    feed["calendar"].append({**feed["calendar"][0], "service_id": "SVC2", "start_date": "20261231", "end_date": "20260101"})
    feed["stops"][2]["stop_lat"] = "10.0"
    feed["stops"][0]["stop_name"] = 'The "Old", padded '
    feed["stop_times"] += [{**feed["stop_times"][0], "trip_id": "T3"}, {**feed["stop_times"][0], "trip_id": "T4"}, {**feed["stop_times"][0], "arrival_time": "09:00:00"}]
    source, lake, back = (f"{scratch_dir}/{n}" for n in ("in", "lake", "back"))
    write_feed(spark, source, feed)
    lone = {"stops": clean_feed()["stops"], "stop_times": clean_feed()["stop_times"]}  # no trips from the start
    write_feed(spark, source, lone, operator="op_b")
    found = counts_of(pipeline_jobs.consistent_feed_export(spark, source, lake))
    assert found["op_a", "routes"] == (2, 1, 0, 1) and found["op_a", "calendar"] == (2, 1, 0, 1) and found["op_a", "stops"] == (3, 1, 0, 2)
    assert found["op_a", "trips"] == (4, 0, 2, 2)
    assert found["op_a", "stop_times"] == (8, 1, 4, 3)
    assert found["op_b", "stop_times"] == (5, 0, 0, 5) and ("op_b", "trips") not in found
    (stop,) = [r for r in spark.read.option("header", True).option("escape", '"').option("ignoreTrailingWhiteSpace", False).csv(f"{lake}/export/feeds/stops").collect() if r.operator == "op_a" and r.stop_id == "S1"]
    assert stop.stop_name == 'The "Old", padded ' and "stop_code" not in stop.asDict()
    land_export(spark, lake, back)
    assert not validation_jobs.feed_validation(spark, back).where(F.col("severity") == CRITICAL).count()


def test_exports_of_given_feeds_fail_no_critical_rule(spark, sf_small, scratch_dir):
    lake, back = f"{scratch_dir}/lake", f"{scratch_dir}/back"
    found = counts_of(pipeline_jobs.consistent_feed_export(spark, sf_small, lake))
    assert all(a == b + c + d for a, b, c, d in found.values()) and any(c for _, _, c, _ in found.values())
    land_export(spark, lake, back)
    assert not validation_jobs.feed_validation(spark, back).where(F.col("severity") == CRITICAL).count()


def test_long_members_come_in_parts_that_keep_file_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(bronze, "LINES_PER_FILE", 2)
    lines = spark.createDataFrame([(o, n, f"{o}{n}") for o in ("a", "b") for n in (6, 3, 2, 5, 4)], "operator string, src_line long, stop_id string")
    present = spark.createDataFrame([("a", ["stop_id"], 6), ("b", ["stop_id"], 6)], "operator string, columns array<string>, last long")
    bronze.export_members(lines, present, f"{scratch_dir}/members")
    for o in ("a", "b"):
        parts = [open(f).read().split() for f in sorted(glob.glob(f"{scratch_dir}/members/operator={o}/*.csv"))]
        assert parts == [["stop_id", f"{o}2", f"{o}3"], ["stop_id", f"{o}4", f"{o}5"], ["stop_id", f"{o}6"]]
