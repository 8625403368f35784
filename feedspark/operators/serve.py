"""Read queries over gold and silver tables: search, sort, page, grids.

Every ordered result uses a total order (ties broken on keys) so pages and
top-k answers are deterministic.  Ranks over a whole sorted result are
computed only for the rows returned (offset + limit), so no global window
moves the full table into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.functions import hh_mm, hm_secs, num
from feedspark.functions.calendar import WEEKDAYS
from feedspark.sources.landed import FEED_KEY

# Average-headway bands for the distribution chart: label and lower bound
# in minutes, each band closed on the left.
HEADWAY_BANDS = (("< 10 min", 0.0), ("10–20 min", 10.0), ("20–30 min", 20.0), ("30–60 min", 30.0), ("> 60 min", 60.0))

# Columns a route search may sort on.
ROUTE_SORT_COLUMNS = (
    "route_short_name", "route_long_name", "agency_name", "total_trips", "total_stops", "service_days",
    "first_departure",
)


def route_schedule_enriched(summary: DataFrame, trips: DataFrame, calendar: DataFrame,
                            stop_times: DataFrame) -> DataFrame:
    """Route summary plus running weekdays and first / last departure of the day."""
    services = trips.select(*FEED_KEY, "route_id", "service_id").distinct()
    days = (
        services.join(calendar, [*FEED_KEY, "service_id"])
        .groupBy("operator", "route_id")
        .agg(*[F.max(F.col(d) >= 1).alias(d) for d in WEEKDAYS])
    )
    hm = hm_secs("departure_time")
    times = (
        stop_times.select(*FEED_KEY, "trip_id", "departure_time", "src_line", hm.alias("_hm"))
        .where(F.col("_hm").isNotNull())
        .join(trips.select(*FEED_KEY, "trip_id", "route_id"), [*FEED_KEY, "trip_id"])
        .groupBy("operator", "route_id")
        .agg(
            F.min_by("departure_time", F.struct("_hm", "src_line")).alias("first_departure"),
            F.max_by("departure_time", F.struct(F.col("_hm"), (-F.col("src_line")).alias("_neg_line"))).alias("last_departure"),
        )
    )
    out = summary.join(days, ["operator", "route_id"], "left").join(times, ["operator", "route_id"], "left")
    return out.select(
        *summary.columns,
        *[F.coalesce(d, F.lit(False)).alias(d) for d in WEEKDAYS],
        "first_departure", "last_departure",
    )


def route_search_page(enriched: DataFrame, operator_name: str | None = None, q: str | None = None,
                      sort_by: str = "route_short_name", order: str = "asc", offset: int = 0,
                      limit: int = 50) -> DataFrame:
    """Filter routes by operator and a case-insensitive pattern, sort by a
    whitelisted column (nulls last either way, ties by operator and route),
    and return one page with rank and the total match count."""
    df = enriched
    if operator_name is not None:
        df = df.where(F.col("agency_name") == operator_name)
    if q:
        pattern = "(?iu)" + q
        df = df.where(
            F.coalesce(F.col("route_short_name").rlike(pattern), F.lit(False))
            | F.coalesce(F.col("route_long_name").rlike(pattern), F.lit(False))
            | F.coalesce(F.col("agency_name").rlike(pattern), F.lit(False))
        )
    if sort_by not in ROUTE_SORT_COLUMNS:
        sort_by = "route_short_name"
    desc = str(order).lower() == "desc"

    def key(c: Column) -> Column:
        return c.desc_nulls_last() if desc else c.asc_nulls_last()

    if sort_by == "route_short_name":
        keys = [key(num("route_short_name")), key(F.col("route_short_name"))]
    elif sort_by == "first_departure":
        keys = [key(hm_secs("first_departure"))]
    else:
        keys = [key(F.col(sort_by))]
    keys += [F.col("operator").asc(), F.col("route_id").asc()]
    cols = ["operator", "route_id", "route_short_name", "route_long_name", "agency_name", "total_trips",
            "first_departure"]
    page = df.orderBy(*keys).offset(offset).limit(limit)
    ranked = page.select(*cols, (F.row_number().over(Window.orderBy(*keys)) + F.lit(offset)).cast("bigint").alias("rank"),
                         F.lit(None).cast("bigint").alias("total_matches"))
    # The match count travels as one extra row next to the page (at most
    # limit + 1 rows), then is spread onto the page rows: no join needed.
    total = df.agg(F.count(F.lit(1)).cast("bigint").alias("total_matches")).select(
        *[F.lit(None).cast(t).alias(c) for c, t in ranked.dtypes if c != "total_matches"], "total_matches")
    both = ranked.unionByName(total)
    return (
        both.withColumn("total_matches", F.max("total_matches").over(Window.partitionBy()))
        .where(F.col("rank").isNotNull())
        .select(*cols, "rank", "total_matches")
    )


def stops_in_bbox(stops: DataFrame, min_lat: float | None = None, max_lat: float | None = None,
                  min_lon: float | None = None, max_lon: float | None = None, limit: int = 100) -> DataFrame:
    """Stops inside a latitude / longitude box (bounds inclusive), first N by key."""
    df = stops
    for c, bound, op in (("stop_lat", min_lat, "ge"), ("stop_lat", max_lat, "le"),
                         ("stop_lon", min_lon, "ge"), ("stop_lon", max_lon, "le")):
        if bound is not None:
            df = df.where(F.col(c) >= bound if op == "ge" else F.col(c) <= bound)
    return df.select("operator", "stop_id", "stop_name", "stop_lat", "stop_lon").orderBy("operator", "stop_id").limit(limit)


def headway_distribution(headways: DataFrame) -> DataFrame:
    """Routes per average-headway band, always all five bands."""
    per_route = headways.groupBy("operator", "route_id").agg(
        F.min_by("avg_headway_minutes", "direction_id").alias("avg")
    )
    band = F.lit(HEADWAY_BANDS[0][0])
    for label, low in HEADWAY_BANDS[1:]:
        band = F.when(F.col("avg") >= low, F.lit(label)).otherwise(band)
    counts = per_route.where(F.col("avg").isNotNull()).groupBy(band.alias("bucket")).agg(F.count(F.lit(1)).alias("routes"))
    spark = headways.sparkSession
    labels = spark.createDataFrame([(label, i) for i, (label, _) in enumerate(HEADWAY_BANDS)], "bucket string, _pos int")
    return (
        labels.join(counts, "bucket", "left")
        .select("bucket", F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes"), "_pos")
        .orderBy("_pos").drop("_pos")
    )


def route_timetable_grid(trips: DataFrame, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """The printed timetable of every route and direction as a long table:
    one row per (stop row, trip column) with the HH:MM cell.

    The reference trip is the trip with most stop times (ties to the
    smallest id); its stops, in sequence order and first per stop_id, are the
    rows.  Trips are the columns, ordered by departure at the first row.

    Stop times are grouped once per trip into a small sorted array (bounded
    by the trip's length), from which each trip gets a map sequence ->
    departure.  The route's stop rows (one small array per route and
    direction) are exploded on every trip row, and each cell is a
    map lookup: the grid is generated without joining stop rows to trips or
    cells to the grid."""
    group = [*FEED_KEY, "route_id", "direction_id"]
    t = trips.select(*FEED_KEY, "trip_id", "route_id", F.coalesce("direction_id", F.lit(0)).alias("direction_id"))
    rows = (
        stop_times.select(*FEED_KEY, "trip_id", "stop_id", F.coalesce("stop_sequence", F.lit(0)).alias("s"),
                          "src_line", "departure_time")
        .join(t, [*FEED_KEY, "trip_id"])
        .groupBy(*group, "trip_id")
        .agg(F.array_sort(F.collect_list(F.struct("s", "src_line", "stop_id", "departure_time"))).alias("rows"))
    )
    # Last line per sequence (the array is sorted by sequence, then src_line).
    last_per_seq = F.filter("rows", lambda x, i: (i == F.size("rows") - 1) | (F.get("rows", i + 1)["s"] != x["s"]))
    per_trip = rows.select(
        *group, "trip_id", F.size("rows").alias("_n"), "rows",
        F.map_from_entries(F.transform(last_per_seq, lambda x: F.struct(x["s"], x["departure_time"]))).alias("cells"),
    )
    # Reference trip per route and direction, and its stop rows.
    ref = per_trip.groupBy(*group).agg(
        F.min_by("rows", F.struct(-F.col("_n"), F.col("trip_id"))).alias("ref_rows"))
    first_per_stop = F.filter(
        "ref_rows",
        lambda x, i: ~F.exists(F.slice("ref_rows", 1, i), lambda y: y["stop_id"].eqNullSafe(x["stop_id"])))
    stop_rows = F.transform(first_per_stop, lambda x, i: F.struct(
        (i + 1).alias("stop_row"), x["stop_id"].alias("stop_id"), x["s"].alias("seq")))
    layout = ref.select(*group, stop_rows.alias("stop_rows")).withColumn("first_seq", F.col("stop_rows")[0]["seq"])
    columns = (
        t.join(per_trip.select(*FEED_KEY, "trip_id", "cells"), [*FEED_KEY, "trip_id"], "left")
        .join(layout, group)
        .withColumn("_hm", hm_secs(F.try_element_at("cells", F.col("first_seq"))))
    )
    by_time = Window.partitionBy(*group).orderBy(F.col("_hm").asc_nulls_last(), F.col("trip_id"))
    grid = (
        columns.withColumn("trip_num", F.row_number().over(by_time))
        .select(*group, "trip_id", "trip_num", "cells", F.explode("stop_rows").alias("r"))
        .select(*group, "trip_id", "trip_num", "r.stop_row", "r.stop_id",
                F.try_element_at("cells", F.col("r.seq")).alias("departure_time"))
        .join(stops.select(*FEED_KEY, "stop_id", "stop_name"), [*FEED_KEY, "stop_id"], "left")
    )
    name = F.when(F.coalesce(F.col("stop_name"), F.lit("")) == "", F.col("stop_id")).otherwise(F.col("stop_name"))
    cell = F.when(F.coalesce(F.col("departure_time"), F.lit("")) != "", hh_mm("departure_time"))
    return grid.select(
        "operator", "route_id", F.col("direction_id").cast("int").alias("direction_id"),
        F.col("stop_row").cast("int").alias("stop_row"), "stop_id",
        F.trim(F.substring_index(name, ",", 1)).alias("stop_name"),
        F.col("trip_num").cast("int").alias("trip_num"), "trip_id", cell.alias("cell"),
    )


def overview_kpis(summary: DataFrame, activity: DataFrame, headways: DataFrame, hourly: DataFrame) -> DataFrame:
    """Headline figures in one row, built by stacking one-row aggregates and
    folding them (no join)."""
    schema = "total_routes bigint, distinct_stops bigint, mean_avg_headway double, peak_hour int, peak_departures bigint"
    parts = [
        summary.agg(F.count(F.lit(1)).alias("total_routes")),
        activity.agg(F.count_distinct("operator", "stop_id").alias("distinct_stops")),
        headways.agg(F.avg("avg_headway_minutes").alias("mean_avg_headway")),
        hourly.agg(F.min_by(F.struct("hour", "departures"), F.struct(-F.col("departures"), F.col("hour"))).alias("p"))
        .select(F.col("p.hour").alias("peak_hour"), F.col("p.departures").alias("peak_departures")),
    ]
    cols = [f.split()[0] for f in schema.split(",")]
    stacked = None
    for p in parts:
        full = p.select(*[(F.col(c) if c in p.columns else F.lit(None)).cast(t.split()[1]).alias(c)
                          for c, t in zip(cols, schema.split(","))])
        stacked = full if stacked is None else stacked.unionByName(full)
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def routes_by_type(summary: DataFrame) -> DataFrame:
    return summary.groupBy("route_type").agg(F.count(F.lit(1)).alias("routes"))


def busiest_stops(activity: DataFrame, n: int = 10) -> DataFrame:
    """The n stops with most departures; ties by operator and stop_id."""
    keys = [F.col("total_departures").desc(), F.col("operator").asc(), F.col("stop_id").asc()]
    top = activity.orderBy(*keys).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"),
        "operator", "stop_id", "stop_name", "total_departures",
    )


def operator_list(agency: DataFrame) -> DataFrame:
    return agency.select("operator", "agency_id", "agency_name", "agency_url")


def route_days_label(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per route and direction: the weekdays any of its trips' services run
    (two-letter codes) and the printed days label above its timetable."""
    from feedspark.functions.timefmt import days_label, weekday_codes

    services = trips.select(*FEED_KEY, "route_id", F.coalesce("direction_id", F.lit(0)).alias("direction_id"),
                            "service_id").distinct()
    days = (
        services.join(calendar, [*FEED_KEY, "service_id"], "left")
        .groupBy("operator", "route_id", "direction_id")
        .agg(*[F.coalesce(F.max(F.col(d) >= 1), F.lit(False)).alias(d) for d in WEEKDAYS])
    )
    return days.select("operator", "route_id", F.col("direction_id").cast("int").alias("direction_id"),
                       weekday_codes().alias("days"), days_label().alias("days_label"))
