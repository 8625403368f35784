"""Browsing queries over the landed tables against pandas on the odd tables."""

import os

import pandas as pd
import pytest

from feedspark.plans import quality_jobs as Q
from feedspark.sources.landed import LINE_KEY, TABLES
from oracle import assert_same_rows, rows


@pytest.fixture(scope="module")
def feed_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def raw(feed_dir):
    return {t: pd.read_parquet(os.path.join(feed_dir, f"{t}.parquet")) for t in TABLES}


def test_duplicate_line_report(spark, feed_dir, raw):
    expected = []
    for t, df in raw.items():
        for (op, d), g in df.groupby(["operator", "ingestion_date"]):
            distinct = len(g.astype(str).drop_duplicates())
            expected.append((t, op, d, len(g), distinct, len(g) - distinct))
    assert_same_rows(rows(Q.duplicate_line_report(spark, feed_dir)), expected)


def test_table_page_and_row_cap(spark, feed_dir, raw):
    lines = raw["stops"].drop_duplicates(subset=LINE_KEY).sort_values(LINE_KEY).reset_index(drop=True)
    got = rows(Q.table_page(spark, feed_dir, "stops", offset=10, limit=5))
    want = [(11 + i, r.operator, r.ingestion_date, r.src_line, len(lines)) for i, r in enumerate(lines.iloc[10:15].itertuples())]
    assert_same_rows(got, want)
    capped = rows(Q.row_cap_sample(spark, feed_dir, n=1000))
    for t in ("stop_times", "shapes"):
        first = raw[t].drop_duplicates(subset=LINE_KEY).sort_values(LINE_KEY).head(1000)
        want = [(t, r.operator, r.ingestion_date, r.src_line) for r in first.itertuples()]
        assert_same_rows([r for r in capped if r[0] == t], want)


def test_latest_feed_snapshot(spark, feed_dir, raw):
    allrows = pd.concat([df[["operator", "ingestion_date", "ingestion_timestamp"]] for df in raw.values()])
    expected = []
    for op, g in allrows.groupby("operator"):
        cur = g.ingestion_date.max()
        landed = g[g.ingestion_date == cur].ingestion_timestamp.max()
        late = bool((g[g.ingestion_date < cur].ingestion_timestamp > landed).any())
        expected.append((op, cur, landed.to_pydatetime(), g.ingestion_date.nunique(), late))
    assert_same_rows(rows(Q.latest_feed_snapshot(spark, feed_dir)), expected)


def test_feed_version_lookup_reads_one_feed(spark, feed_dir, raw):
    got = rows(Q.feed_version_lookup(spark, feed_dir, "trips", "ostbrook_coaches_0001"))
    df = raw["trips"]
    mine = df[df.operator == "ostbrook_coaches_0001"]
    latest = mine[mine.ingestion_date == mine.ingestion_date.max()].drop_duplicates(subset=LINE_KEY)
    want = [(r.operator, r.ingestion_date, r.src_line, r.ingestion_timestamp.to_pydatetime()) for r in latest.itertuples()]
    assert_same_rows(got, want)
