"""Profiles, validation products and read queries against brute-force
pandas versions on the smallest landed tables."""

import os

import numpy as np
import pandas as pd
import pytest

from feedspark.plans import analytics_jobs as A
from feedspark.plans import quality_jobs as Q
from feedspark.plans import validation_jobs as VJ
from feedspark.sources.landed import LANDING_COLUMNS, LINE_KEY, TABLES
from oracle import assert_same_rows, rows


@pytest.fixture(scope="module")
def feed_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def lines(feed_dir):
    out = {}
    for t in TABLES:
        df = pd.read_parquet(os.path.join(feed_dir, f"{t}.parquet"))
        out[t] = df.drop_duplicates(subset=LINE_KEY).reset_index(drop=True)
    return out


def num(series):
    s = series.astype("string").str.strip()
    ok = s.str.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?").fillna(False).astype(bool)
    return pd.to_numeric(s.where(ok), errors="coerce")


def test_column_profile(spark, feed_dir, lines):
    expected = []
    for t, df in lines.items():
        for (op, d), g in df.groupby(["operator", "ingestion_date"]):
            for c in [c for c in df.columns if c not in LANDING_COLUMNS]:
                n, nulls, distinct = len(g), int(g[c].isna().sum()), int(g[c].dropna().nunique())
                pct = 100.0 * nulls / n
                flags = [f for f, on in (("candidate_key", distinct == n), ("constant_column", distinct == 1),
                                         ("mostly_null", pct > 20)) if on]
                expected.append((t, op, d, c, n, nulls, pct, distinct, flags))
    assert_same_rows(rows(Q.column_profile(spark, feed_dir)), expected)


def test_top_values(spark, feed_dir, lines):
    expected = []
    for t, df in lines.items():
        for (op, d), g in df.groupby(["operator", "ingestion_date"]):
            for c in [c for c in df.columns if c not in LANDING_COLUMNS]:
                vc = g[c].dropna().value_counts()
                ordered = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
                expected += [(t, op, d, c, i + 1, v, int(n)) for i, (v, n) in enumerate(ordered)]
    assert_same_rows(rows(Q.top_values(spark, feed_dir)), expected)


def test_numeric_column_stats(spark, feed_dir, lines):
    expected = []
    for t, df in lines.items():
        for (op, d), g in df.groupby(["operator", "ingestion_date"]):
            for c in [c for c in df.columns if c not in LANDING_COLUMNS]:
                v = num(g[c]).dropna().to_numpy(dtype=float)
                if len(v) == 0:
                    continue
                std = float(np.std(v, ddof=1)) if len(v) > 1 else None
                p5, med, p95 = np.percentile(v, [5, 50, 95])
                expected.append((t, op, d, c, len(v), v.min(), v.max(), v.mean(), med, std, p5, p95))
    assert_same_rows(rows(Q.numeric_column_stats(spark, feed_dir)), expected, rel=1e-7)


def test_encoding_issues(spark, feed_dir, lines):
    expected = []
    for t, df in lines.items():
        for (op, d), g in df.groupby(["operator", "ingestion_date"]):
            for c in [c for c in df.columns if c not in LANDING_COLUMNS]:
                bad = g[g[c].notna() & g[c].astype("string").str.contains(r"[^\x00-\x7F]", regex=True).fillna(False)]
                if len(bad):
                    ex = list(bad.sort_values("src_line")[c].head(5))
                    expected.append((t, op, d, c, len(bad), 100.0 * len(bad) / len(g), ex))
    assert_same_rows(rows(Q.encoding_issues(spark, feed_dir)), expected)


def test_validation_laws(spark, feed_dir, lines):
    v = VJ.feed_validation(spark, feed_dir).toPandas()
    critical = v[v.severity == "CRITICAL"][["table_name", *LINE_KEY]].drop_duplicates()
    validated = VJ.validated_rows(spark, feed_dir).toPandas()
    total = sum(len(df) for df in lines.values())
    assert len(validated) + len(critical) == total
    merged = validated.merge(critical, on=["table_name", *LINE_KEY])
    assert merged.empty
    counts = VJ.table_row_counts(spark, feed_dir).toPandas()
    assert int(counts.total.sum()) == total
    assert int(counts.quarantined.sum()) == len(critical)
    summary = VJ.validation_summary(spark, feed_dir).toPandas()
    per_rule = v.groupby(["operator", "ingestion_date", "rule_code"]).size()
    for r in summary.itertuples():
        assert per_rule[(r.operator, r.ingestion_date, r.rule_code)] == r.violation_count
    metrics = VJ.quality_metrics(spark, feed_dir).toPandas()
    assert int(metrics.total_records.sum()) == total
    assert int(metrics.critical_violations.sum()) == int((v.severity == "CRITICAL").sum())


def test_hourly_departures_sum_equals_counted_rows(spark, feed_dir):
    st = A.silver_stop_times(spark, feed_dir).toPandas()
    hours = A.hourly_departures(spark, feed_dir).toPandas()
    assert sorted(hours.hour) == list(range(24))
    cur = A.current_feeds(spark, feed_dir).table("stop_times").toPandas()
    h = num(cur.departure_time.str.split(":").str[0])
    assert int(hours.departures.sum()) == int((h.notna() & (h == np.floor(h))).sum())
    assert len(st) >= len(cur)


def test_headway_distribution_has_five_bands(spark, feed_dir):
    got = rows(A.headway_distribution(spark, feed_dir))
    assert [r[0] for r in got] == ["< 10 min", "10–20 min", "20–30 min", "30–60 min", "> 60 min"]
    routes = A.headway_analysis(spark, feed_dir).select("operator", "route_id").distinct().count()
    assert sum(r[1] for r in got) == routes


def test_timetable_grid_matches_brute_force(spark, data_root):
    feed_dir = os.path.join(data_root, "sf0.001")
    s = A.current_feeds(spark, feed_dir)
    trips = s.table("trips").toPandas()
    st = s.table("stop_times").toPandas()
    stops = s.table("stops").toPandas().set_index(["operator", "stop_id"])
    trips["direction_id"] = trips.direction_id.fillna(0).astype(int)
    expected = []
    for (op, route, direction), tg in trips.groupby(["operator", "route_id", "direction_id"]):
        rows_ = st[(st.operator == op) & st.trip_id.isin(set(tg.trip_id))].copy()
        if rows_.empty:
            continue
        counts = rows_.groupby("trip_id").size()
        ref = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        r = rows_[rows_.trip_id == ref].copy()
        r["seq0"] = r.stop_sequence.fillna(0)
        r = r.sort_values(["seq0", "src_line"]).drop_duplicates("stop_id")
        stop_rows = list(zip(r.stop_id, r.seq0))
        first_seq = stop_rows[0][1]

        def dep(trip, seq):
            m = rows_[(rows_.trip_id == trip) & (rows_.stop_sequence.fillna(0) == seq)].sort_values("src_line")
            return None if m.empty else m.departure_time.iloc[-1]

        def hm(t):
            try:
                p = t.split(":")
                return int(p[0]) * 3600 + int(p[1]) * 60
            except Exception:
                return None

        order = []
        for trip in tg.trip_id:
            v = hm(dep(trip, first_seq)) if dep(trip, first_seq) else None
            order.append((v is None, v or 0, trip))
        order.sort()
        for n, (_, _, trip) in enumerate(order, start=1):
            for k, (sid, seq) in enumerate(stop_rows, start=1):
                t = dep(trip, seq)
                cell = None
                if t:
                    p = t.split(":")
                    try:
                        cell = f"{int(p[0]) % 24:02d}:{p[1]}"
                    except (ValueError, IndexError):
                        cell = None
                name = stops.stop_name.get((op, sid)) if (op, sid) in stops.index else None
                name = name if name else sid
                expected.append((op, route, direction, k, sid, name.split(",", 1)[0].strip(), n, trip, cell))
    assert_same_rows(rows(A.route_timetable_grid(spark, feed_dir)), expected)


def test_frequency_expansion_shape(spark, data_root):
    feed_dir = os.path.join(data_root, "sf0.001")
    df = A.frequency_schedule_expansion(spark, feed_dir).toPandas()
    per_route = df.groupby(["operator", "route_id"]).trip_id.nunique()
    assert (per_route == 78).all()
    assert df.trip_id.nunique() == 78 * len(per_route)
    assert sorted(df.trip_id.unique())[0] == "trip_00000"
    first = df[df.stop_sequence == 1].sort_values("trip_id")
    assert first.departure_time.iloc[0] == "07:01:00" or first.arrival_time.iloc[0] == "07:00:00"
