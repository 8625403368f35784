"""Rule predicates, fused into one pass per checked table.

For each table the requested rules become boolean flag columns on the
table's distinct lines:

* row-level rules are plain expressions in one projection;
* reference rules are left joins against the distinct keys of the parent
  table of the same feed (read without deduplication: copies add no key), plus a join with the tiny "feed has parent lines"
  table (both small after their partial aggregates, so adaptive execution
  broadcasts them when they fit);
* whole-trip / whole-shape rules are windows on (feed, trip_id) or
  (feed, shape_id), placed after the trip / shape join so the join's
  shuffle already provides the window's partitioning;
* "repeated key" rules are a partial aggregate joined back, which stays
  balanced even when one key holds a large share of lines.

:func:`emit` turns the flag columns into one row per (line, failed rule).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.functions import feed_date, has_non_ascii, int_text, is_blank, num, secs
from feedspark.functions.calendar import WEEKDAYS, as_date
from feedspark.operators.rules import RULES_BY_CODE, CustomRule
from feedspark.sources.landed import FEED_KEY, LINE_KEY, LandedFeeds, feeds_of

# The national bounding box for stop coordinates (latitude and longitude, degrees).
NATIONAL_BBOX = {"min_lat": 51.2, "max_lat": 55.5, "min_lon": -10.7, "max_lon": -5.9}
# Basic route types accepted by the route type rule.
VALID_ROUTE_TYPES = (0, 1, 2, 3, 4, 5, 6, 7, 11, 12)
# First hour value that the far-past-midnight rule rejects (30:00:00).
LATE_HOUR_LIMIT = 29
# A service longer than this many days is reported.
LONG_SERVICE_DAYS = 366


def flag(code: str) -> str:
    return "_f_" + code.replace("-", "_")


def with_key_match(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str, name: str) -> DataFrame:
    """Left-join a boolean ``name`` that is true when child_col equals some
    non-null parent_col of the same feed (exact text; null matches nothing)."""
    keys = (
        parent.select(*FEED_KEY, F.col(parent_col).alias(child_col))
        .where(F.col(child_col).isNotNull())
        .distinct()
        .withColumn(name, F.lit(True))
    )
    return child.join(keys, [*FEED_KEY, child_col], "left")


def with_presence(child: DataFrame, parents: Iterable[DataFrame], name: str) -> DataFrame:
    """Left-join a boolean ``name``: the feed has lines in some parent table."""
    feeds = reduce(DataFrame.unionByName, [feeds_of(p) for p in parents]).distinct()
    # One row per feed: broadcast, never a shuffle on the few feed keys.
    return child.join(F.broadcast(feeds.withColumn(name, F.lit(True))), FEED_KEY, "left")


def _missing(name: str) -> Column:
    return F.col(name).isNull()


def _present(name: str) -> Column:
    return F.col(name).isNotNull()


def _repeat_count(df: DataFrame, key: str, name: str) -> DataFrame:
    """Left-join the number of lines of the feed sharing ``key`` (null equals null)."""
    counts = (
        df.groupBy(*FEED_KEY, key).agg(F.count(F.lit(1)).alias(name))
        .select(F.col("operator").alias("_c_op"), F.col("ingestion_date").alias("_c_date"),
                F.col(key).alias("_c_key"), name)
    )
    cond = (
        (df["operator"] == counts["_c_op"])
        & (df["ingestion_date"] == counts["_c_date"])
        & df[key].eqNullSafe(counts["_c_key"])
    )
    return df.join(counts, cond, "left").drop("_c_op", "_c_date", "_c_key")


def _chosen(out: dict[str, Column], codes: set[str]) -> dict[str, Column]:
    wanted = {flag(c) for c in codes}
    return {k: v for k, v in out.items() if k in wanted}


def _custom(df: DataFrame, table: str, custom: Iterable[CustomRule]) -> DataFrame:
    extra = {flag(r.code): F.coalesce(r.predicate, F.lit(False)) for r in custom if r.table == table}
    return df.withColumns(extra) if extra else df


def stop_flags(feeds: LandedFeeds, codes: set[str], custom: Iterable[CustomRule] = ()) -> DataFrame:
    s = feeds.lines("stops")
    lat, lon = num("stop_lat"), num("stop_lon")
    b = NATIONAL_BBOX
    out = {
        flag("STOP-001"): is_blank("stop_id"),
        flag("STOP-002"): F.col("stop_lat").isNull() | F.col("stop_lon").isNull(),
        flag("STOP-003"): F.coalesce((lat < b["min_lat"]) | (lat > b["max_lat"]), F.lit(False)),
        flag("STOP-004"): F.coalesce((lon < b["min_lon"]) | (lon > b["max_lon"]), F.lit(False)),
        flag("STOP-005"): is_blank("stop_name"),
        flag("STOP-007"): has_non_ascii("stop_name"),
    }
    if "STOP-006" in codes:
        s = _repeat_count(s, "stop_id", "_n_same_id")
        out[flag("STOP-006")] = F.col("_n_same_id") > 1
    if "REF-004" in codes:
        st = feeds.raw("stop_times")
        s = with_key_match(s, st, "stop_id", "stop_id", "_used")
        s = with_presence(s, [st], "_has_st")
        out[flag("REF-004")] = _missing("_has_st") | _missing("_used")
    s = s.withColumns(_chosen(out, codes))
    return _custom(s, "stops", custom)


def route_flags(feeds: LandedFeeds, codes: set[str], custom: Iterable[CustomRule] = ()) -> DataFrame:
    r = feeds.lines("routes")
    rt = num("route_type")
    out = {
        flag("ROUTE-001"): is_blank("route_id"),
        flag("ROUTE-003"): is_blank("route_short_name") & is_blank("route_long_name"),
        flag("ROUTE-004"): rt.isNull() | ~rt.isin(*VALID_ROUTE_TYPES),
    }
    if codes & {"ROUTE-002", "REF-001"}:
        agency = feeds.raw("agency")
        r = with_key_match(r, agency, "agency_id", "agency_id", "_agency_ok")
        r = with_presence(r, [agency], "_has_agency")
        unknown = _missing("_agency_ok")
        out[flag("ROUTE-002")] = F.when(_present("_has_agency"), unknown).otherwise(is_blank("agency_id"))
        out[flag("REF-001")] = _present("_has_agency") & unknown
    if "ROUTE-005" in codes:
        first = (
            r.where(F.col("agency_id").isNotNull() & F.col("route_short_name").isNotNull())
            .groupBy(*FEED_KEY, "agency_id", "route_short_name")
            .agg(F.min("src_line").alias("_first_line"))
        )
        r = r.join(first, [*FEED_KEY, "agency_id", "route_short_name"], "left")
        out[flag("ROUTE-005")] = F.coalesce(F.col("src_line") > F.col("_first_line"), F.lit(False))
    if "REF-003" in codes:
        trips = feeds.raw("trips")
        r = with_key_match(r, trips, "route_id", "route_id", "_route_used")
        r = with_presence(r, [trips], "_has_trips")
        out[flag("REF-003")] = _missing("_has_trips") | _missing("_route_used")
    r = r.withColumns(_chosen(out, codes))
    return _custom(r, "routes", custom)


def trip_flags(feeds: LandedFeeds, codes: set[str], custom: Iterable[CustomRule] = ()) -> DataFrame:
    t = feeds.lines("trips")
    d = num("direction_id")
    out = {
        flag("TRIP-001"): is_blank("trip_id"),
        flag("TRIP-005"): F.coalesce(~d.isin(0, 1), F.lit(False)),
    }
    if "TRIP-002" in codes:
        routes = feeds.raw("routes")
        t = with_key_match(t, routes, "route_id", "route_id", "_route_ok")
        t = with_presence(t, [routes], "_has_routes")
        out[flag("TRIP-002")] = _present("_has_routes") & _missing("_route_ok")
    if "TRIP-003" in codes:
        cal, cd = feeds.raw("calendar"), feeds.raw("calendar_dates")
        services = cal.select(*FEED_KEY, "service_id").unionByName(cd.select(*FEED_KEY, "service_id"))
        t = with_key_match(t, services, "service_id", "service_id", "_service_ok")
        t = with_presence(t, [cal, cd], "_has_services")
        out[flag("TRIP-003")] = _present("_has_services") & _missing("_service_ok")
    if "TRIP-004" in codes:
        shapes = feeds.raw("shapes")
        t = with_key_match(t, shapes, "shape_id", "shape_id", "_shape_ok")
        t = with_presence(t, [shapes], "_has_shapes")
        out[flag("TRIP-004")] = _present("_has_shapes") & ~is_blank("shape_id") & _missing("_shape_ok")
    t = t.withColumns(_chosen(out, codes))
    return _custom(t, "trips", custom)


def _late(t: Column) -> Column:
    """The hour text (before the first colon) is an integer above the limit."""
    return F.coalesce(int_text(F.substring_index(t, ":", 1)) > LATE_HOUR_LIMIT, F.lit(False))


def stop_time_flags(feeds: LandedFeeds, codes: set[str], custom: Iterable[CustomRule] = ()) -> DataFrame:
    st = feeds.lines("stop_times")
    arr, dep = secs("arrival_time"), secs("departure_time")
    out = {
        flag("ST-003"): F.col("arrival_time").isNull() | F.col("departure_time").isNull(),
        flag("ST-004"): F.coalesce(dep < arr, F.lit(False)),
        flag("ST-005"): _late(F.col("arrival_time")) | _late(F.col("departure_time")),
    }
    # Stop lookup first: it is keyed on stop_id, so the trip-keyed join and
    # windows below keep a single shuffle on (feed, trip_id).
    if "ST-002" in codes:
        stops = feeds.raw("stops")
        st = with_key_match(st, stops, "stop_id", "stop_id", "_stop_ok")
        st = with_presence(st, [stops], "_has_stops")
        out[flag("ST-002")] = _present("_has_stops") & _missing("_stop_ok")
    if codes & {"ST-001", "REF-002"}:
        trips = feeds.raw("trips")
        st = with_key_match(st, trips, "trip_id", "trip_id", "_trip_ok")
        st = with_presence(st, [trips], "_has_trips")
        out[flag("ST-001")] = _present("_has_trips") & _missing("_trip_ok")
        out[flag("REF-002")] = out[flag("ST-001")]
    if codes & {"ST-006", "ST-007", "ST-008"}:
        trip = [*FEED_KEY, "trip_id"]
        ordered = Window.partitionBy(*trip).orderBy(F.col("_seq").asc_nulls_last(), "src_line")
        whole_trip = Window.partitionBy(*trip)
        st = st.withColumn("_seq", num("stop_sequence"))
        st = st.withColumns({
            "_seq_repeat": F.coalesce(F.col("_seq") == F.lag("_seq").over(ordered), F.lit(False)),
            "_dep_repeat": F.coalesce(F.col("departure_time") == F.lag("departure_time").over(ordered), F.lit(False)),
        })
        out[flag("ST-006")] = F.max("_seq_repeat").over(whole_trip)
        out[flag("ST-007")] = F.max("_dep_repeat").over(whole_trip)
        out[flag("ST-008")] = F.count(F.lit(1)).over(whole_trip) == 1
    st = st.withColumns(_chosen(out, codes))
    return _custom(st, "stop_times", custom)


def calendar_flags(feeds: LandedFeeds, codes: set[str], as_of=None, custom: Iterable[CustomRule] = ()) -> DataFrame:
    c = feeds.lines("calendar")
    start, end = feed_date("start_date"), feed_date("end_date")
    all_zero = reduce(lambda a, b: a & b, [F.coalesce(num(d) == 0, F.lit(False)) for d in WEEKDAYS])
    out = {
        flag("CAL-001"): is_blank("service_id"),
        flag("CAL-002"): F.coalesce(start > end, F.lit(False)),
        flag("CAL-003"): all_zero,
        flag("CAL-004"): F.coalesce(end < F.lit(as_date(as_of)), F.lit(False)),
        flag("CAL-005"): F.coalesce(F.datediff(end, start) > LONG_SERVICE_DAYS, F.lit(False)),
    }
    c = c.withColumns(_chosen(out, codes))
    return _custom(c, "calendar", custom)


def calendar_date_flags(feeds: LandedFeeds, codes: set[str], custom: Iterable[CustomRule] = ()) -> DataFrame:
    cd = feeds.lines("calendar_dates")
    et = num("exception_type")
    out = {flag("CD-001"): F.coalesce(~et.isin(1, 2), F.lit(False))}
    if "CD-002" in codes:
        # "Some calendar line of the service has the date outside its range"
        # is "date < max(start) or date > min(end)" over that service's
        # lines with both dates: an equi-join, no range join needed.
        s, e = feed_date("start_date"), feed_date("end_date")
        ranges = (
            feeds.raw("calendar")
            .where(s.isNotNull() & e.isNotNull())
            .groupBy(*FEED_KEY, "service_id")
            .agg(F.max(s).alias("_max_start"), F.min(e).alias("_min_end"))
        )
        cd = cd.join(ranges, [*FEED_KEY, "service_id"], "left")
        d = feed_date("date")
        out[flag("CD-002")] = F.coalesce((d < F.col("_max_start")) | (d > F.col("_min_end")), F.lit(False))
    cd = cd.withColumns(_chosen(out, codes))
    return _custom(cd, "calendar_dates", custom)


def shape_flags(feeds: LandedFeeds, codes: set[str], custom: Iterable[CustomRule] = ()) -> DataFrame:
    sh = feeds.lines("shapes")
    out = {}
    if "SHP-001" in codes:
        trips = feeds.raw("trips")
        sh = with_key_match(sh, trips, "shape_id", "shape_id", "_shape_used")
        sh = with_presence(sh, [trips], "_has_trips")
        out[flag("SHP-001")] = _present("_has_trips") & _missing("_shape_used")
    if codes & {"SHP-002", "SHP-003"}:
        shape = [*FEED_KEY, "shape_id"]
        ordered = Window.partitionBy(*shape).orderBy(F.col("_seq").asc_nulls_last(), "src_line")
        whole_shape = Window.partitionBy(*shape)
        sh = sh.withColumns({"_seq": num("shape_pt_sequence"), "_lat": num("shape_pt_lat"), "_lon": num("shape_pt_lon")})
        sh = sh.withColumns({
            "_seq_repeat": F.coalesce(F.col("_seq") == F.lag("_seq").over(ordered), F.lit(False)),
            "_point_repeat": F.coalesce(
                (F.col("_lat") == F.lag("_lat").over(ordered)) & (F.col("_lon") == F.lag("_lon").over(ordered)),
                F.lit(False),
            ),
        })
        out[flag("SHP-002")] = F.max("_seq_repeat").over(whole_shape)
        out[flag("SHP-003")] = F.max("_point_repeat").over(whole_shape)
    sh = sh.withColumns(_chosen(out, codes))
    return _custom(sh, "shapes", custom)


def agency_flags(feeds: LandedFeeds, codes: set[str], custom: Iterable[CustomRule] = ()) -> DataFrame:
    a = feeds.lines("agency")
    if "REF-005" in codes:
        routes = feeds.raw("routes")
        a = with_key_match(a, routes, "agency_id", "agency_id", "_agency_used")
        a = with_presence(a, [routes], "_has_routes")
        a = a.withColumn(flag("REF-005"), _missing("_has_routes") | _missing("_agency_used"))
    return _custom(a, "agency", custom)


def severity_of(code: Column, custom: Iterable[CustomRule] = ()) -> Column:
    pairs = [(r.code, r.severity) for r in RULES_BY_CODE.values()] + [(r.code, r.severity) for r in custom]
    mapping = F.create_map(*[F.lit(x) for pair in pairs for x in pair])
    return F.element_at(mapping, code)


def failed_codes(codes: Iterable[str]) -> Column:
    """Array of the rule codes whose flag column is true on the row."""
    return F.array_compact(F.array(*[F.when(F.col(flag(c)), F.lit(c)) for c in codes]))


VIOLATION_COLUMNS = ["table_name", "operator", "ingestion_date", "src_line", "rule_code", "severity"]


def empty_violations(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "table_name string, operator string, ingestion_date date, src_line bigint, rule_code string, severity string"
    )
