"""Silver, gold and read-query jobs over the landed feed tables in a folder.

Standardised (silver) tables cover all feeds; analytics (gold) and read
queries cover each operator's current feed.  Jobs return lazy DataFrames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.operators import gold as G
from feedspark.operators import serve as R
from feedspark.operators import service_levels as D
from feedspark.operators import silver as S
from feedspark.operators.validation import CheckedFeeds
from feedspark.sources.landed import TABLES, LandedFeeds, feeds_of

KEYED_TABLES = {"agency", "stops", "routes", "trips", "calendar"}


class SilverFeeds:
    """Silver tables of some landed feeds, built once per table.

    With ``checked`` the input is only the lines failing no CRITICAL rule
    (taken from the same per-table pass that evaluated the rules)."""

    def __init__(self, landed: LandedFeeds, checked: CheckedFeeds | None = None):
        self.landed = landed
        self.checked = checked
        self._tables: dict[str, DataFrame] = {}

    def _input(self, table: str) -> DataFrame:
        if self.checked is not None:
            return self.checked.passing(table)
        # Keyed tables keep the first line per key with an aggregate that
        # already absorbs copies, so they skip the separate deduplication.
        return self.landed.raw(table) if table in KEYED_TABLES else self.landed.lines(table)

    def is_empty(self, table: str) -> bool:
        """No landed lines of the table in these feeds."""
        return self.landed.raw(table).isEmpty()

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name == "enriched_stop_times":
                df = S.enrich_stop_times(self.table("stop_times"), self.table("trips"), self.table("routes"),
                                         self.table("stops"))
            else:
                df = S.STANDARDISE[name](self._input(name))
            self._tables[name] = df
        return self._tables[name]

    # gold tables -------------------------------------------------------
    def route_summary(self) -> DataFrame:
        return G.route_summary(self.table("routes"), self.table("trips"), self.table("stop_times"),
                               self.table("calendar"), self.table("agency"))

    def stop_times_with_trip(self) -> DataFrame:
        """Stop times with their trip's route, service and direction: the part
        of the enriched table that stop and headway figures read (no route or
        stop join)."""
        t = self.table("trips").select("operator", "ingestion_date", "trip_id", "route_id", "service_id", "direction_id")
        return self.table("stop_times").join(t, ["operator", "ingestion_date", "trip_id"], "left")

    def stop_activity(self) -> DataFrame:
        return G.stop_activity(self.table("stops"), self.stop_times_with_trip())

    def operator_summary(self) -> DataFrame:
        return G.operator_summary(self.table("agency"), self.table("routes"), self.table("trips"), self.table("calendar"))

    def headway_analysis(self) -> DataFrame:
        return G.headway_analysis(self.stop_times_with_trip())

    def calendar_coverage(self) -> DataFrame:
        return G.calendar_coverage(self.table("calendar"))

    def hourly_departures(self) -> DataFrame:
        return G.hourly_departures(self.table("stop_times"))

    def gold(self, name: str) -> DataFrame:
        return getattr(self, name)()

    def route_schedule_enriched(self) -> DataFrame:
        return R.route_schedule_enriched(self.route_summary(), self.table("trips"), self.table("calendar"),
                                         self.table("stop_times"))


def all_feeds(spark: SparkSession, feed_dir: str) -> SilverFeeds:
    return SilverFeeds(LandedFeeds(spark, feed_dir))


def current_feeds(spark: SparkSession, feed_dir: str) -> SilverFeeds:
    return SilverFeeds(LandedFeeds(spark, feed_dir).current())


# silver ------------------------------------------------------------------

def silver_agency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Agency lines per feed: trimmed ids, defaults, first line per agency id."""
    return all_feeds(spark, feed_dir).table("agency")


def silver_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stop lines per feed: trimmed ids and names, numeric coordinates, first line per stop id."""
    return all_feeds(spark, feed_dir).table("stops")


def silver_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Route lines per feed: trimmed ids, empty defaults, numeric route type."""
    return all_feeds(spark, feed_dir).table("routes")


def silver_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trip lines per feed: trimmed ids, numeric direction, empty defaults."""
    return all_feeds(spark, feed_dir).table("trips")


def silver_stop_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stop time lines: trimmed ids, integer sequence and enums, time text plus seconds."""
    return all_feeds(spark, feed_dir).table("stop_times")


def silver_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar lines per feed: integer day flags, parsed dates, first line per service."""
    return all_feeds(spark, feed_dir).table("calendar")


def silver_calendar_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Service exception lines: trimmed service id, parsed date, numeric type."""
    return all_feeds(spark, feed_dir).table("calendar_dates")


def silver_shapes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Shape point lines: single-precision coordinates and integer sequence."""
    return all_feeds(spark, feed_dir).table("shapes")


def enriched_stop_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stop times with their trip's route, service, direction and the stop's name and position."""
    return all_feeds(spark, feed_dir).table("enriched_stop_times")


# gold ----------------------------------------------------------------------

def route_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per route of the current feeds: operator name, trips, stops served, service days."""
    return current_feeds(spark, feed_dir).route_summary()


def stop_activity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per stop of the current feeds: departures, routes serving it, peak-hour departures."""
    return current_feeds(spark, feed_dir).stop_activity()


def operator_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per agency of the current feeds: routes, trips and service days."""
    return current_feeds(spark, feed_dir).operator_summary()


def headway_analysis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Average, shortest and longest headway per route and direction."""
    return current_feeds(spark, feed_dir).headway_analysis()


def calendar_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each service of the current feeds with weekday pattern, range and active days."""
    return current_feeds(spark, feed_dir).calendar_coverage()


def hourly_departures(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Departures by hour of day over the current feeds, all 24 hours."""
    return current_feeds(spark, feed_dir).hourly_departures()


# read queries ------------------------------------------------------------------

def operator_list(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Agencies of each operator's current feed with name and web address."""
    return R.operator_list(current_feeds(spark, feed_dir).table("agency"))


def route_schedule_enriched(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Route summary plus running weekdays and first and last departure."""
    return current_feeds(spark, feed_dir).route_schedule_enriched()


def route_search_page(spark: SparkSession, feed_dir: str, operator_name: str | None = None, q: str | None = None,
                      sort_by: str = "route_short_name", order: str = "asc", offset: int = 0,
                      limit: int = 50) -> DataFrame:
    """Route search by operator and text, sorted and paged, with the total match count."""
    return R.route_search_page(current_feeds(spark, feed_dir).route_schedule_enriched(), operator_name, q,
                               sort_by, order, offset, limit)


def stops_in_bbox(spark: SparkSession, feed_dir: str, min_lat: float | None = None, max_lat: float | None = None,
                  min_lon: float | None = None, max_lon: float | None = None, limit: int = 100) -> DataFrame:
    """Stops of the current feeds inside a latitude / longitude box, up to a limit."""
    return R.stops_in_bbox(current_feeds(spark, feed_dir).table("stops"), min_lat, max_lat, min_lon, max_lon, limit)


def headway_distribution(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Routes per band of average headway, all five bands."""
    return R.headway_distribution(current_feeds(spark, feed_dir).headway_analysis())


def route_timetable_grid(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Timetable grid of every route and direction as one row per cell."""
    s = current_feeds(spark, feed_dir)
    return R.route_timetable_grid(s.table("trips"), s.table("stop_times"), s.table("stops"))


def overview_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Routes, distinct stops, mean average headway and the busiest hour."""
    s = current_feeds(spark, feed_dir)
    return R.overview_kpis(s.route_summary(), s.stop_activity(), s.headway_analysis(), s.hourly_departures())


def routes_by_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Current routes counted by route type."""
    return R.routes_by_type(current_feeds(spark, feed_dir).route_summary())


def busiest_stops(spark: SparkSession, feed_dir: str, n: int = 10) -> DataFrame:
    """The ten stops with the most scheduled departures."""
    return R.busiest_stops(current_feeds(spark, feed_dir).stop_activity(), n)


def frequency_schedule_expansion(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each current route's stop pattern expanded into a full day of frequency-band trips."""
    from feedspark.operators.schedule import frequency_schedule, route_patterns
    s = current_feeds(spark, feed_dir)
    # Enriching adds no stop times and takes none away, and patterns need nothing that it attaches.
    return frequency_schedule(route_patterns(s.table("trips"), s.table("stop_times")))


def validated_route_summary(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Route summary of the current feeds built from lines failing no CRITICAL
    rule: landing tables -> validation -> silver -> gold in one plan."""
    current = LandedFeeds(spark, feed_dir).current()
    return SilverFeeds(current, CheckedFeeds(current, as_of=as_of)).route_summary()


def route_days_label(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Weekday codes and printed days label of every current route and direction."""
    s = current_feeds(spark, feed_dir)
    return R.route_days_label(s.table("trips"), s.table("calendar"))


def daily_service_levels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Trips, routes and departures that run on each day of the current feeds."""
    s = current_feeds(spark, feed_dir)
    return D.daily_service_levels(*map(s.table, ("trips", "stop_times", "calendar", "calendar_dates")))


def peak_vehicles(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many vehicles each operator needs on each day of its current feed, and when."""
    s = current_feeds(spark, feed_dir)
    return D.peak_vehicles(*map(s.table, ("trips", "stop_times", "calendar", "calendar_dates")))


def timetable_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Departures added, removed and unchanged per route since each operator's previous feed."""
    s = all_feeds(spark, feed_dir)
    feeds = reduce(DataFrame.unionByName, [feeds_of(s.landed.raw(t)) for t in TABLES]).distinct()
    return D.timetable_changes(s.stop_times_with_trip(), s.table("calendar"), feeds)
