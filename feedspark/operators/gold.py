"""Gold: analytics tables over the silver rows of the current feeds.

Inputs are silver DataFrames already restricted to the feeds wanted (the
current feed of each operator); every join stays within a feed by joining on
(operator, ingestion_date) plus the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.functions import active_days, hour_text, whole
from feedspark.functions.calendar import WEEKDAYS
from feedspark.sources.landed import FEED_KEY

# Hours counted as peak by the stop activity table (no wrap past 24).
PEAK_HOURS = (7, 8, 17, 18)


def tenths_half_even(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator is a value in tenths; round it to a whole
    number of tenths, halves to even, with exact integer arithmetic, and
    return the result in units (one decimal)."""
    n, d = numerator.cast("bigint"), denominator.cast("bigint")
    q = F.floor(n / d).cast("bigint")
    r2 = (n - q * d) * 2
    up = (r2 > d) | ((r2 == d) & (F.pmod(q, F.lit(2)) == 1))
    return ((q + F.when(up, 1).otherwise(0)) / F.lit(10.0)).cast("double")


def service_days_per_service(calendar: DataFrame) -> DataFrame:
    """Active days of each silver calendar row."""
    return calendar.select(*FEED_KEY, "service_id", active_days("start_date", "end_date").alias("active_days"))


def route_summary(routes: DataFrame, trips: DataFrame, stop_times: DataFrame, calendar: DataFrame,
                  agency: DataFrame) -> DataFrame:
    """Per silver route: operator name, trips, distinct stops, service days."""
    trips_per_route = trips.groupBy(*FEED_KEY, "route_id").agg(F.count(F.lit(1)).alias("total_trips"))
    trip_route = trips.select(*FEED_KEY, "trip_id", "route_id")
    # Distinct (route, stop) pairs first: a partial aggregate right after the
    # trip join, so the per-route count sees a small input.
    stops_per_route = (
        stop_times.select(*FEED_KEY, "trip_id", "stop_id")
        .join(trip_route, [*FEED_KEY, "trip_id"])
        .select(*FEED_KEY, "route_id", "stop_id")
        .where(F.col("stop_id").isNotNull())
        .distinct()
        .groupBy(*FEED_KEY, "route_id").agg(F.count(F.lit(1)).alias("total_stops"))
    )
    days_per_route = (
        trips.select(*FEED_KEY, "route_id", "service_id").distinct()
        .join(service_days_per_service(calendar), [*FEED_KEY, "service_id"])
        .groupBy(*FEED_KEY, "route_id").agg(F.sum("active_days").alias("service_days"))
    )
    names = agency.select(*FEED_KEY, "agency_id", F.col("agency_name").alias("_agency_name"))
    out = (
        routes.join(names, [*FEED_KEY, "agency_id"], "left")
        .join(trips_per_route, [*FEED_KEY, "route_id"], "left")
        .join(stops_per_route, [*FEED_KEY, "route_id"], "left")
        .join(days_per_route, [*FEED_KEY, "route_id"], "left")
    )
    return out.select(
        "operator", "route_id",
        F.coalesce("_agency_name", "agency_id").alias("agency_name"),
        "route_short_name", "route_long_name",
        F.coalesce("route_type", F.lit(0)).cast("int").alias("route_type"),
        F.coalesce("total_trips", F.lit(0)).cast("bigint").alias("total_trips"),
        F.coalesce("total_stops", F.lit(0)).cast("bigint").alias("total_stops"),
        F.coalesce("service_days", F.lit(0)).cast("bigint").alias("service_days"),
    )


def stop_activity(stops: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per silver stop: departures, distinct routes, peak-hour departures.
    One aggregate on (feed, stop_id); its partial aggregation keeps the
    interchange stop (a large share of all rows) from landing whole in one task."""
    h = hour_text("departure_time")
    peak = h.rlike(r"^\d+$") & h.try_cast("int").isin(*PEAK_HOURS)
    per_stop = enriched.groupBy(*FEED_KEY, "stop_id").agg(
        F.count("departure_time").alias("total_departures"),
        F.count_distinct("route_id").alias("unique_routes"),
        F.count_if(F.coalesce(peak, F.lit(False))).alias("peak_hour_departures"),
    )
    out = stops.join(per_stop, [*FEED_KEY, "stop_id"], "left")
    return out.select(
        "operator", "stop_id", "stop_name", "stop_lat", "stop_lon",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_departures", "unique_routes", "peak_hour_departures")],
    )


def operator_summary(agency: DataFrame, routes: DataFrame, trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per silver agency: routes, trips and scheduled service days."""
    route_agency = routes.select(*FEED_KEY, "route_id", "agency_id")
    routes_per_agency = route_agency.groupBy(*FEED_KEY, "agency_id").agg(F.count(F.lit(1)).alias("total_routes"))
    agency_trips = trips.select(*FEED_KEY, "route_id", "service_id").join(route_agency, [*FEED_KEY, "route_id"])
    trips_per_agency = agency_trips.groupBy(*FEED_KEY, "agency_id").agg(F.count(F.lit(1)).alias("total_trips"))
    days_per_agency = (
        agency_trips.select(*FEED_KEY, "agency_id", "service_id").distinct()
        .join(service_days_per_service(calendar), [*FEED_KEY, "service_id"])
        .groupBy(*FEED_KEY, "agency_id").agg(F.sum("active_days").alias("service_days"))
    )
    out = (
        agency.join(routes_per_agency, [*FEED_KEY, "agency_id"], "left")
        .join(trips_per_agency, [*FEED_KEY, "agency_id"], "left")
        .join(days_per_agency, [*FEED_KEY, "agency_id"], "left")
    )
    return out.select(
        "operator", "agency_id", "agency_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_routes", "total_trips", "service_days")],
    )


def headway_analysis(enriched: DataFrame) -> DataFrame:
    """Minutes between successive departures per route and direction.

    Gaps are taken between successive departures at one stop and only
    positive gaps count, so only the distinct departure seconds of each
    (route, direction, stop) matter: their positive gaps are the differences
    of the sorted distinct seconds, which sum to max - min.  The rows are
    reduced to that set by a partial aggregate (``collect_set``, merged
    map-side), bounded by the seconds of a service day whatever the number
    of trips; gaps are then array arithmetic, with no window and no second
    shuffle of the stop times.
    """
    stop_key = [*FEED_KEY, "route_id", "direction_id", "stop_id"]
    times = (
        enriched.where(F.col("route_id").isNotNull() & F.col("stop_id").isNotNull() & F.col("departure_secs").isNotNull())
        .select(*FEED_KEY, "route_id", F.coalesce("direction_id", F.lit(0)).alias("direction_id"), "stop_id",
                F.col("departure_secs").alias("t"))
    )
    per_stop = times.groupBy(*stop_key).agg(F.array_sort(F.collect_set("t")).alias("ts"))
    n = F.size("ts")
    gaps = F.zip_with(F.slice("ts", 2, n), F.slice("ts", 1, n - 1), lambda later, earlier: later - earlier)
    per_stop = per_stop.where(n > 1).select(
        *stop_key,
        (F.element_at("ts", -1) - F.element_at("ts", 1)).alias("gap_sum"),
        (n - 1).alias("gap_count"),
        F.array_min(gaps).alias("gap_min"),
        F.array_max(gaps).alias("gap_max"),
    )
    per_route = per_stop.groupBy(*FEED_KEY, "route_id", "direction_id").agg(
        F.sum("gap_sum").alias("gap_sum"), F.sum("gap_count").alias("gap_count"),
        F.min("gap_min").alias("gap_min"), F.max("gap_max").alias("gap_max"),
    )
    return per_route.select(
        "operator", "route_id", F.col("direction_id").cast("int").alias("direction_id"),
        tenths_half_even(F.col("gap_sum"), F.col("gap_count") * 6).alias("avg_headway_minutes"),
        tenths_half_even(F.col("gap_min"), F.lit(6)).alias("min_headway_minutes"),
        tenths_half_even(F.col("gap_max"), F.lit(6)).alias("max_headway_minutes"),
    )


def calendar_coverage(calendar: DataFrame) -> DataFrame:
    """Each service with its weekday pattern, date range text and active days."""
    return calendar.select(
        "operator", "service_id", *[F.col(d).cast("int").alias(d) for d in WEEKDAYS],
        F.date_format("start_date", "yyyyMMdd").alias("start_date"),
        F.date_format("end_date", "yyyyMMdd").alias("end_date"),
        active_days("start_date", "end_date").alias("total_active_days"),
    )


def hourly_departures(stop_times: DataFrame) -> DataFrame:
    """Departures by hour of day (hour mod 24), always all 24 hours."""
    h = whole(hour_text("departure_time"), "bigint")
    counts = (
        stop_times.select(F.pmod(h, F.lit(24)).cast("int").alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour").agg(F.count(F.lit(1)).alias("departures"))
    )
    hours = stop_times.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return (
        hours.join(counts, "hour", "left")
        .select("hour", F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"))
    )


GOLD_TABLES = (
    "route_summary", "stop_activity", "operator_summary", "headway_analysis", "calendar_coverage", "hourly_departures",
)
