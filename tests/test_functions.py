import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from feedspark.functions import active_days, feed_date, has_non_ascii, hh_mm, hm_secs, is_blank, num, secs, strip, whole
from feedspark.operators.gold import tenths_half_even


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def test_num_accepts_only_whole_decimal_numbers(spark):
    values = ["12", " 12.5 ", "-3", "+4.", ".5", "1e3", "53,5", "5d", "NaN", "inf", "", None, "bus", "0x10"]
    got = [r[0] for r in one_column(spark, values).select(num("x")).collect()]
    assert got == [12.0, 12.5, -3.0, 4.0, 0.5, 1000.0, None, None, None, None, None, None, None, None]


def test_whole_numbers_only(spark):
    got = [r[0] for r in one_column(spark, ["700", "3.0", "3.5", "bus", None]).select(whole("x")).collect()]
    assert got == [700, 3, None, None, None]


def test_secs_allows_any_hour_and_rejects_malformed(spark):
    values = ["08:00:00", "8:05:30", "25:10:00", "24:61:00", "TBC", "", None, "08:00", "1:2:3:4", "a:00:00"]
    got = [r[0] for r in one_column(spark, values).select(secs("x")).collect()]
    assert got == [28800, 29130, 90600, 90060, None, None, None, None, None, None]


def test_strip_looks_at_both_ends(spark):
    values = ["ab", " ab", "ab\n", "a b", "\u00a0é\u2003", "é ", "~", " ", "", "a\x1f", None]
    assert [r[0] for r in one_column(spark, values).select(strip("x")).collect()] == ["ab", "ab", "ab", "a b", "é", "é", "~", "", "", "a", None]


def test_secs_cleans_times_that_are_not_plain(spark):
    values = ["08:00:00", "\u00a008:00:00\t", " 8: 5:30 ", "99:99:99", "-1:00:00", "08:00:0x", None]
    got = [r[0] for r in one_column(spark, values).select(secs("x", strip)).collect()]
    assert got == [28800, 28800, 29130, 362439, -3600, None, None]


def test_hm_ignores_seconds(spark):
    got = [r[0] for r in one_column(spark, ["08:10:59", "26:00", "x:10", None]).select(hm_secs("x")).collect()]
    assert got == [29400, 93600, None, None]


def test_feed_date_needs_eight_valid_digits(spark):
    got = [r[0] for r in one_column(spark, ["20260101", "2026-09-01", "20260230", "2026011", None]).select(feed_date("x")).collect()]
    assert got == [dt.date(2026, 1, 1), None, None, None, None]


def test_blank_strip_and_encoding(spark):
    df = one_column(spark, ["  ", "", None, " a ", "Dún", " b\t"])
    rows = df.select(is_blank("x"), strip("x"), has_non_ascii("x")).collect()
    assert [r[0] for r in rows] == [True, True, True, False, False, False]
    assert [r[1] for r in rows] == ["", "", None, "a", "Dún", "b"]
    assert [r[2] for r in rows] == [False, False, False, False, True, True]


def test_hh_mm_wraps_hours(spark):
    got = [r[0] for r in one_column(spark, ["25:07:00", "8:05:00", "TBC", "12"]).select(hh_mm("x")).collect()]
    assert got == ["01:07", "08:05", None, None]


def test_active_days_matches_enumeration(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(300):
        start = dt.date(2026, 1, 1) + dt.timedelta(days=rnd.randint(-400, 400))
        end = start + dt.timedelta(days=rnd.randint(-20, 800))
        flags = [rnd.randint(0, 1) for _ in range(7)]
        rows.append((start, end, *flags))
    rows.append((None, dt.date(2026, 1, 1), 1, 1, 1, 1, 1, 1, 1))
    df = spark.createDataFrame(rows, "s date, e date, monday int, tuesday int, wednesday int, thursday int, friday int, saturday int, sunday int")
    got = [r[0] for r in df.select(active_days("s", "e")).collect()]
    for (s, e, *flags), g in zip(rows, got):
        if s is None or e is None or e < s:
            assert g == 0
            continue
        want = sum(1 for k in range((e - s).days + 1) if flags[(s + dt.timedelta(days=k)).weekday()] == 1)
        assert g == want


def test_weekdays_of_2026_give_261(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1), dt.date(2026, 12, 31), 1, 1, 1, 1, 1, 0, 0)],
                               "s date, e date, monday int, tuesday int, wednesday int, thursday int, friday int, saturday int, sunday int")
    assert df.select(active_days("s", "e")).first()[0] == 261


def test_tenths_half_even_is_exact(spark):
    rnd = random.Random(3)
    pairs = [(rnd.randint(0, 10_000), rnd.randint(1, 50) * 6) for _ in range(400)] + [(15, 6), (9, 6), (3, 6), (21, 6)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(tenths_half_even(F.col("n"), F.col("d"))).collect()]
    for (n, d), g in zip(pairs, got):
        exact = Fraction(n, d)
        want = round(exact)  # Python rounds a Fraction half to even, exactly
        assert g == want / 10


def test_labels_and_names(spark):
    from feedspark.functions.timefmt import days_label, weekday_codes
    flags = [(1, 1, 1, 1, 1, 0, 0), (0, 0, 0, 0, 0, 1, 1), (0, 0, 0, 0, 0, 0, 1), (1, 0, 1, 0, 0, 0, 0),
             (0, 0, 0, 0, 0, 0, 0), (1, 1, 1, 1, 1, 1, 1), (0, 1, 1, 1, 0, 0, 1), (0, 0, 1, 0, 0, 0, 0)]
    df = spark.createDataFrame(flags, "monday int, tuesday int, wednesday int, thursday int, friday int, saturday int, sunday int")
    got = df.select(days_label(), weekday_codes()).collect()
    assert [r[0] for r in got] == ["Monday – Friday", "Saturday – Sunday", "Sunday only", "Monday, Wednesday", "—",
                                   "Monday – Sunday", "Tuesday – Thursday, Sunday", "Wednesday only"]
    assert got[3][1] == ["Mo", "We"]
