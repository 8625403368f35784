"""Exploration summaries of the standardised current tables against pandas."""

import os

import numpy as np
import pytest

from feedspark.operators import explore as X
from feedspark.operators.silver import SILVER_TABLES
from feedspark.plans.analytics_jobs import current_feeds
from oracle import assert_same_rows, rows


@pytest.fixture(scope="module")
def silver(spark, data_root):
    s = current_feeds(spark, os.path.join(data_root, "odd"))
    return {t: s.table(t) for t in SILVER_TABLES}


@pytest.fixture(scope="module")
def frames(silver):
    return {t: df.toPandas() for t, df in silver.items()}


def test_missing_values(silver, frames):
    expected = []
    for t, pdf in frames.items():
        for c in pdf.columns:
            n = int(pdf[c].isna().sum())
            if n:
                expected.append((t, c, n, round(100.0 * n / len(pdf) + 1e-12, 2)))
    assert_same_rows(rows(X.missing_value_report(silver)), expected)


def test_numeric_describe(silver, frames):
    expected = []
    for t, df in silver.items():
        for f in df.schema.fields:
            if f.dataType.typeName() in ("integer", "long", "double", "float", "byte", "short") and f.name != "src_line":
                v = frames[t][f.name].dropna().astype(float).to_numpy()
                if len(v) == 0:
                    expected.append((t, f.name, 0, None, None, None, None, None, None, None))
                    continue
                q = np.percentile(v, [25, 50, 75])
                std = float(np.std(v, ddof=1)) if len(v) > 1 else None
                expected.append((t, f.name, len(v), v.mean(), std, v.min(), q[0], q[1], q[2], v.max()))
    assert_same_rows(rows(X.numeric_describe(silver)), expected, rel=1e-6)


def test_categorical_summary(silver, frames):
    expected = []
    for t, df in silver.items():
        for f in df.schema.fields:
            if f.dataType.typeName() == "string":
                vc = frames[t][f.name].dropna().value_counts()
                if len(vc) == 0:
                    expected.append((t, f.name, 0, None, 0))
                    continue
                mode, n = sorted(vc.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0]
                expected.append((t, f.name, len(vc), mode, int(n)))
    assert_same_rows(rows(X.categorical_summary(silver)), expected)


def test_numeric_histogram(silver, frames):
    v = frames["stop_times"]["departure_secs"].dropna().astype(float).to_numpy()
    lo, hi, n = v.min(), v.max(), 30
    idx = np.where(v >= hi, n - 1, np.floor(n * (v - lo) / (hi - lo))).astype(int)
    counts = np.bincount(idx, minlength=n)
    w = (hi - lo) / n
    expected = [(i, lo + i * w, lo + (i + 1) * w, int(counts[i])) for i in range(n)]
    assert_same_rows(rows(X.numeric_histogram(silver["stop_times"], "departure_secs", n)), expected)
    assert sum(r[3] for r in expected) == len(v)
