"""Compare a Spark result with plain SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

FEED_TABLES = ("agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates", "shapes")


def duck(sql: str, feed_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(feed_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):  # numpy scalars
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _shape(row):
    """The row with floats blanked: rows match exactly on everything else."""
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _floats(row):
    return [v for v in row if isinstance(v, float)]


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same multiset of rows; floats compared with a tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    ca, ce = Counter(map(_shape, a)), Counter(map(_shape, e))
    missing, extra = ce - ca, ca - ce
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:5]}; {sum(extra.values())} extra, e.g. {list(extra)[:5]}"
    )
    groups_a, groups_e = {}, {}
    for r in a:
        groups_a.setdefault(_shape(r), []).append(_floats(r))
    for r in e:
        groups_e.setdefault(_shape(r), []).append(_floats(r))
    for key, fa in groups_a.items():
        fe = groups_e[key]
        for x, y in zip(sorted(fa), sorted(fe)):
            for u, w in zip(x, y):
                assert math.isclose(u, w, rel_tol=rel, abs_tol=abs_tol), (key, x, y)
