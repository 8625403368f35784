"""Writing jobs: landing round trip, layer laws, exports, streams."""

import os
import tempfile

import pandas as pd

from feedspark.plans import analytics_jobs as A
from feedspark.plans import pipeline_jobs as PJ
from feedspark.plans import validation_jobs as VJ
from feedspark.plans.rule_config import rule_catalogue, set_rule_enabled
from feedspark.sources.bronze import read_bronze
from feedspark.sources.landed import LINE_KEY, MEMBER_COLUMNS, TABLES
from oracle import assert_same_rows, rows


def _as_text(df, cols):
    return sorted(map(tuple, df[cols].astype(str).values.tolist()))


def test_landing_round_trip_and_rerun(spark, data_root):
    feed_dir = os.path.join(data_root, "odd")
    lake = tempfile.mkdtemp(prefix="lake-")
    first = PJ.feed_landing(spark, feed_dir, lake).collect()
    for t in TABLES:
        src = pd.read_parquet(os.path.join(feed_dir, f"{t}.parquet")).drop_duplicates(subset=LINE_KEY)
        got = read_bronze(spark, f"{lake}/bronze", t).toPandas()
        assert len(got) == len(src)
        cols = [*MEMBER_COLUMNS[t], *LINE_KEY]
        cols = [c for c in cols if c in src.columns]
        assert _as_text(got, cols) == _as_text(src, cols)
        assert sum(r.row_count for r in first if r.table_name == t) == len(src)
    second = rows(PJ.feed_landing(spark, feed_dir, lake))
    assert_same_rows(second, [tuple(r) for r in first])


def test_silver_build_laws(spark, data_root):
    feed_dir = os.path.join(data_root, "sf0.001")
    lake = tempfile.mkdtemp(prefix="lake-")
    report = PJ.silver_build(spark, feed_dir, lake).toPandas()
    for r in report.itertuples():
        if r.table_name in ("stop_times", "calendar_dates", "shapes"):
            assert r.silver_rows == r.lines - r.quarantined
        else:
            assert r.silver_rows <= r.lines - r.quarantined
    assert os.path.isdir(os.path.join(lake, "silver", "enriched_stop_times"))


def test_gold_build_and_exports(spark, data_root):
    feed_dir = os.path.join(data_root, "sf0.001")
    lake = tempfile.mkdtemp(prefix="lake-")
    built = {r.table_name: r.row_count for r in PJ.gold_build(spark, feed_dir, lake).collect()}
    assert built["hourly_departures"] == 24
    assert set(built) == {"route_summary", "stop_activity", "operator_summary", "headway_analysis",
                          "calendar_coverage", "hourly_departures"}
    totals = PJ.gold_table_totals(spark, feed_dir, lake).first()
    assert totals.tables == 6 and totals.total_rows == sum(built.values())
    exported = {r.table_name: r for r in PJ.gold_csv_export(spark, feed_dir, ["route_summary", "validation_summary"], lake).collect()}
    assert exported["route_summary"].rows_written == A.route_summary(spark, feed_dir).count()
    back = spark.read.option("header", True).csv(os.path.join(lake, "export", "route_summary"))
    assert ",".join(back.columns) == exported["route_summary"].header
    want = [tuple("" if v is None else str(v) for v in r) for r in A.route_summary(spark, feed_dir).collect()]
    got = [tuple("" if v is None else v for v in r) for r in back.collect()]
    assert sorted(got) == sorted(want)


def test_full_run_writes_every_layer(spark, data_root):
    feed_dir = os.path.join(data_root, "sf0.001")
    lake = tempfile.mkdtemp(prefix="lake-")
    steps = {r.step for r in PJ.full_feed_run(spark, feed_dir, lake).collect()}
    assert steps == {"landing", "validation", "silver", "gold", "profile", "remediation", "monitoring"}
    for sub in ("bronze", "checked", "validation", "silver", "gold", "gold_csv", "profile", "remediation", "monitoring"):
        assert os.path.isdir(os.path.join(lake, sub)), sub
    assert set(PJ.load_gold_tables(spark, lake)) == {"route_summary", "stop_activity", "operator_summary",
                                                     "headway_analysis", "calendar_coverage", "hourly_departures"}
    assert PJ.lake_table(spark, "violations", lake).count() == VJ.feed_validation(spark, feed_dir).count()
    assert PJ.profile_of(spark, "stops", lake).count() > 0


def test_rule_config_switches_rules(spark, data_root):
    feed_dir = os.path.join(data_root, "sf0.001")
    cfg = os.path.join(tempfile.mkdtemp(prefix="cfg-"), "rules")
    set_rule_enabled(spark, cfg, "ST-007", False)
    cat = {r.rule_code: r.enabled for r in rule_catalogue(spark, cfg).collect()}
    assert cat["ST-007"] is False and cat["ST-006"] is True and len(cat) == 40
    with_rule = VJ.feed_validation(spark, feed_dir).toPandas()
    without = VJ.feed_validation(spark, feed_dir, rule_config=cfg).toPandas()
    assert len(with_rule) - len(without) == int((with_rule.rule_code == "ST-007").sum())


def test_member_csv_reads_text_and_line_numbers(spark):
    from feedspark.sources.bronze import read_member_csv
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "stops.txt")
    # Made-up member text for the test: an empty field, a quoted comma, a missing optional column.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("stop_id,stop_name,stop_lat,stop_lon\n")
        fh.write('S1,"Main St, Dunmore",53.1,-6.2\n')
        fh.write("S2,,53.2,-6.3\n")
        fh.write(" S3 ,Dún Laoghaire,53.3,-6.1\n")
    df = read_member_csv(spark, path, "stops", "op_a", "2026-12-01", "2026-12-01 03:00:00")
    got = sorted((r.src_line, r.stop_id, r.stop_name, r.stop_code) for r in df.collect())
    assert got == [(2, "S1", "Main St, Dunmore", None), (3, "S2", "", None), (4, " S3 ", "Dún Laoghaire", None)]
