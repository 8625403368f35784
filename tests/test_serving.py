"""Read queries against pandas versions over the same gold inputs."""

import os

import pandas as pd
import pytest

from feedspark.operators import serve as R
from feedspark.plans.analytics_jobs import current_feeds
from oracle import assert_same_rows, rows


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return current_feeds(spark, os.path.join(data_root, "sf0.01"))


def num(s):
    s = s.astype("string").str.strip()
    ok = s.str.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?").fillna(False).astype(bool)
    return pd.to_numeric(s.where(ok), errors="coerce")


def test_route_search_page(silver):
    enriched = silver.route_schedule_enriched()
    pdf = enriched.toPandas()
    hit = pdf[pdf.route_long_name.str.contains("(?i)a", regex=True, na=False)
              | pdf.route_short_name.str.contains("(?i)a", regex=True, na=False)
              | pdf.agency_name.str.contains("(?i)a", regex=True, na=False)].copy()
    hit["k"] = num(hit.route_short_name)
    hit = hit.sort_values(["route_short_name"], key=lambda s: s.map(lambda x: x.encode("utf-8")), kind="stable")
    hit = hit.sort_values(["operator", "route_id"], kind="stable")
    hit["k_null"] = hit.k.isna()
    ordered = sorted(hit.itertuples(), key=lambda r: (r.k_null, -(r.k if not pd.isna(r.k) else 0),
                                                       tuple(-b for b in r.route_short_name.encode("utf-8")) + (1,),
                                                       r.operator, r.route_id))
    got = rows(R.route_search_page(enriched, q="a", order="desc", offset=5, limit=7))
    want = [(r.operator, r.route_id, r.route_short_name, r.route_long_name, r.agency_name, r.total_trips,
             r.first_departure, 6 + i, len(hit)) for i, r in enumerate(ordered[5:12])]
    assert_same_rows(got, want)


def test_stops_in_bbox_and_busiest(silver):
    stops = silver.table("stops")
    pdf = stops.toPandas()
    box = pdf[(pdf.stop_lat >= 52.5) & (pdf.stop_lat <= 53.5) & (pdf.stop_lon >= -9.0) & (pdf.stop_lon <= -6.0)]
    box = box.sort_values(["operator", "stop_id"]).head(40)
    got = rows(R.stops_in_bbox(stops, 52.5, 53.5, -9.0, -6.0, limit=40))
    assert [r[:2] for r in got] == [(r.operator, r.stop_id) for r in box.itertuples()]
    act = silver.stop_activity().toPandas().sort_values(["operator", "stop_id"])
    act = act.sort_values("total_departures", ascending=False, kind="stable").head(10)
    got = rows(R.busiest_stops(silver.stop_activity()))
    assert [(r[0], r[1], r[2]) for r in got] == [(i + 1, r.operator, r.stop_id) for i, r in enumerate(act.itertuples())]


def test_overview_kpis(silver):
    (k,) = rows(R.overview_kpis(silver.route_summary(), silver.stop_activity(), silver.headway_analysis(),
                                silver.hourly_departures()))
    hourly = silver.hourly_departures().toPandas().sort_values(["departures", "hour"], ascending=[False, True])
    assert k[0] == silver.route_summary().count()
    assert k[1] == silver.stop_activity().select("operator", "stop_id").distinct().count()
    assert abs(k[2] - silver.headway_analysis().toPandas().avg_headway_minutes.mean()) < 1e-9
    assert (k[3], k[4]) == (int(hourly.hour.iloc[0]), int(hourly.departures.iloc[0]))
