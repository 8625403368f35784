"""Silver: typed, trimmed and keyed feed tables.

Keyed tables accept lines with copies still present; the unkeyed ones
(stop_times, calendar_dates, shapes) take distinct lines.  Each returns the
table's standardised form.  Keyed tables keep, per feed and trimmed key,
the line with the smallest src_line; this is a ``min_by`` aggregate, so the
choice is made with map-side partial aggregation and stays balanced even
when one key (say a blank id) repeats on a large share of lines.  Tables
without a key keep one row per distinct line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.functions import feed_date, num, or_empty, secs, strip, strip_or_empty, whole
from feedspark.functions.calendar import WEEKDAYS
from feedspark.sources.landed import FEED_KEY

SILVER_TABLES = (
    "agency", "stops", "routes", "trips", "stop_times", "calendar", "calendar_dates", "shapes",
)


def _first_per_key(lines: DataFrame, key: Column, columns: dict[str, Column]) -> DataFrame:
    """Per feed and key, the projected columns of the line with the smallest src_line."""
    names = list(columns)
    picked = (
        lines.select(*FEED_KEY, key.alias("_key"), "src_line", F.struct(*[c.alias(n) for n, c in columns.items()]).alias("_row"))
        .groupBy(*FEED_KEY, "_key")
        .agg(F.min_by("_row", "src_line").alias("_row"), F.min("src_line").alias("src_line"))
    )
    return picked.select(*FEED_KEY, *[F.col(f"_row.{n}").alias(n) for n in names], "src_line")


def silver_agency(lines: DataFrame) -> DataFrame:
    return _first_per_key(lines, strip_or_empty("agency_id"), {
        "agency_id": strip_or_empty("agency_id"),
        "agency_name": strip("agency_name"),
        "agency_url": or_empty("agency_url"),
        "agency_timezone": F.coalesce(F.col("agency_timezone"), F.lit("Europe/Dublin")),
        "agency_lang": F.coalesce(F.col("agency_lang"), F.lit("en")),
        "agency_phone": or_empty("agency_phone"),
    })


def silver_stops(lines: DataFrame) -> DataFrame:
    return _first_per_key(lines, strip_or_empty("stop_id"), {
        "stop_id": strip_or_empty("stop_id"),
        "stop_code": or_empty("stop_code"),
        "stop_name": strip_or_empty("stop_name"),
        "stop_desc": or_empty("stop_desc"),
        "stop_lat": num("stop_lat"),
        "stop_lon": num("stop_lon"),
    })


def silver_routes(lines: DataFrame) -> DataFrame:
    return _first_per_key(lines, strip_or_empty("route_id"), {
        "route_id": strip_or_empty("route_id"),
        "agency_id": strip_or_empty("agency_id"),
        "route_short_name": or_empty("route_short_name"),
        "route_long_name": or_empty("route_long_name"),
        "route_desc": or_empty("route_desc"),
        "route_type": whole("route_type"),
    })


def silver_trips(lines: DataFrame) -> DataFrame:
    picked = _first_per_key(lines, strip_or_empty("trip_id"), {
        "trip_id": strip_or_empty("trip_id"),
        "route_id": strip("route_id"),
        "service_id": strip("service_id"),
        "trip_headsign": or_empty("trip_headsign"),
        "direction_id": whole("direction_id"),
        "shape_id": or_empty("shape_id"),
    })
    # A feed whose trips member has no direction_id at all reads as direction 0.
    without_direction = (
        lines.groupBy(*FEED_KEY)
        .agg(F.max(F.col("direction_id").isNotNull()).alias("_has_direction"))
        .where(~F.col("_has_direction"))
    )
    out = picked.join(F.broadcast(without_direction), FEED_KEY, "left")
    return out.select(
        *FEED_KEY, "trip_id", "route_id", "service_id", "trip_headsign",
        F.when(F.col("_has_direction").isNotNull(), F.lit(0)).otherwise(F.col("direction_id")).alias("direction_id"),
        "shape_id", "src_line",
    )


def silver_stop_times(lines: DataFrame) -> DataFrame:
    """One row per distinct line; ``lines`` must already be distinct."""
    st = lines
    arr, dep = strip("arrival_time"), strip("departure_time")
    return st.select(
        *FEED_KEY, "src_line",
        strip("trip_id").alias("trip_id"),
        strip("stop_id").alias("stop_id"),
        whole("stop_sequence").alias("stop_sequence"),
        arr.alias("arrival_time"),
        dep.alias("departure_time"),
        secs("arrival_time", strip).cast("bigint").alias("arrival_secs"),
        secs("departure_time", strip).cast("bigint").alias("departure_secs"),
        or_empty("stop_headsign").alias("stop_headsign"),
        F.coalesce(whole("pickup_type", "tinyint"), F.lit(0).cast("tinyint")).alias("pickup_type"),
        F.coalesce(whole("drop_off_type", "tinyint"), F.lit(0).cast("tinyint")).alias("drop_off_type"),
    )


def silver_calendar(lines: DataFrame) -> DataFrame:
    cols = {"service_id": strip_or_empty("service_id")}
    cols.update({d: F.coalesce(whole(d), F.lit(0)) for d in WEEKDAYS})
    cols.update({"start_date": feed_date("start_date"), "end_date": feed_date("end_date")})
    return _first_per_key(lines, strip_or_empty("service_id"), cols)


def silver_calendar_dates(lines: DataFrame) -> DataFrame:
    """One row per distinct line; ``lines`` must already be distinct."""
    cd = lines
    return cd.select(
        *FEED_KEY, "src_line",
        strip_or_empty("service_id").alias("service_id"),
        feed_date("date").alias("date"),
        whole("exception_type").alias("exception_type"),
    )


def silver_shapes(lines: DataFrame) -> DataFrame:
    """One row per distinct line; ``lines`` must already be distinct."""
    sh = lines
    return sh.select(
        *FEED_KEY, "src_line",
        strip_or_empty("shape_id").alias("shape_id"),
        num("shape_pt_lat").cast("float").alias("shape_pt_lat"),
        num("shape_pt_lon").cast("float").alias("shape_pt_lon"),
        whole("shape_pt_sequence").alias("shape_pt_sequence"),
    )


STANDARDISE = {
    "agency": silver_agency,
    "stops": silver_stops,
    "routes": silver_routes,
    "trips": silver_trips,
    "stop_times": silver_stop_times,
    "calendar": silver_calendar,
    "calendar_dates": silver_calendar_dates,
    "shapes": silver_shapes,
}


def enrich_stop_times(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, stops: DataFrame) -> DataFrame:
    """Attach trip, route and stop attributes of the same feed to each stop
    time.  Left joins on unique keys: no row is dropped or repeated.

    The trip join shuffles the big side on (feed, trip_id); routes and stops
    are small per feed, so adaptive execution broadcasts them when they fit
    and otherwise splits the skewed interchange stop across tasks."""
    t = trips.select(*FEED_KEY, "trip_id", "route_id", "service_id", "direction_id")
    r = routes.select(*FEED_KEY, "route_id", "route_short_name", "route_type")
    s = stops.select(*FEED_KEY, "stop_id", "stop_name", "stop_lat", "stop_lon")
    out = (
        stop_times.join(t, [*FEED_KEY, "trip_id"], "left")
        .join(r, [*FEED_KEY, "route_id"], "left")
        .join(s, [*FEED_KEY, "stop_id"], "left")
    )
    return out.select(
        *FEED_KEY, "src_line", "trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time",
        "arrival_secs", "departure_secs", "route_id", "service_id", "direction_id",
        "route_short_name", "route_type", "stop_name", "stop_lat", "stop_lon",
    )
