"""Reading landed feed tables.

A landed table holds the text of one feed member exactly as published plus
four landing columns.  A *feed* is the rows sharing (operator,
ingestion_date); a *line* is (operator, ingestion_date, src_line), and a
retried landing may store a line more than once.  Copies are removed with an
aggregate (``dropDuplicates``), whose map-side partial aggregation collapses
even a very large group of copies before anything is shuffled.  Only the
stretches of a feed that hold copies go through it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_KEY = ["operator", "ingestion_date"]
LINE_KEY = ["operator", "ingestion_date", "src_line"]
LANDING_COLUMNS = ("operator", "ingestion_date", "ingestion_timestamp", "src_line")

# Member columns of each feed table, in the order of the published format.
MEMBER_COLUMNS: dict[str, tuple[str, ...]] = {
    "agency": ("agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang", "agency_phone"),
    "stops": (
        "stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon",
        "zone_id", "location_type", "parent_station",
    ),
    "routes": (
        "route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
        "route_type", "route_url", "route_color", "route_text_color",
    ),
    "trips": (
        "route_id", "service_id", "trip_id", "trip_headsign", "direction_id",
        "block_id", "shape_id", "wheelchair_accessible", "bikes_allowed",
    ),
    "stop_times": (
        "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
        "stop_headsign", "pickup_type", "drop_off_type", "timepoint",
    ),
    "calendar": (
        "service_id", "monday", "tuesday", "wednesday", "thursday", "friday",
        "saturday", "sunday", "start_date", "end_date",
    ),
    "calendar_dates": ("service_id", "date", "exception_type"),
    "shapes": ("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"),
}
TABLES = tuple(MEMBER_COLUMNS)


def table_path(feed_dir: str, table: str) -> str:
    """Location of a landed table: a Parquet file or a partitioned folder."""
    return f"{feed_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """The landed rows of one table, copies included, with every known member
    column present (a column the member file lacks reads as null text)."""
    df = spark.read.parquet(table_path(feed_dir, table))
    return with_member_columns(df, table)


def with_member_columns(df: DataFrame, table: str) -> DataFrame:
    missing = [c for c in MEMBER_COLUMNS[table] if c not in df.columns]
    if missing:
        df = df.withColumns({c: F.lit(None).cast("string") for c in missing})
    return df


# Columns that checking adds to a table's lines (never member columns).
CHECK_COLUMNS = ("failed", "n_critical", "n_warning", "n_info")


def member_columns(df: DataFrame) -> list[str]:
    """All member columns of a landed table: every column except the landing
    columns and those added by checking; unknown member columns are kept."""
    return [c for c in df.columns if c not in LANDING_COLUMNS and c not in CHECK_COLUMNS and not c.startswith("_")]


#: Lines of a feed are looked at for copies in words of 64 and told apart in stretches of so many words.
STRETCH_WORDS = 512


def copied_stretches(df: DataFrame) -> DataFrame:
    """_operator, _date and _stretch of every stretch of lines that holds some line more than once.

    A word has one bit for each of its 64 lines, so it has more rows than bits set only
    if a line is repeated (or has no number).  Rows in file order shrink to a word
    for every 64 of them before they are shuffled."""
    word = F.shiftright("src_line", 6)
    words = df.groupBy(F.col("operator").alias("_operator"), F.col("ingestion_date").alias("_date"), word.alias("_word")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(F.expr("shiftleft(1L, cast(src_line & 63 as int))")).alias("lines"))
    repeated = words.where(F.col("rows") > F.coalesce(F.bit_count("lines"), F.lit(0)))
    return repeated.select("_operator", "_date", F.floor(F.col("_word") / STRETCH_WORDS).alias("_stretch")).distinct()


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per line: copies of a retried landing count once.

    Lines in stretches without copies stay where they are, so a table is not
    shuffled as a whole for a few copies."""
    copied = F.broadcast(copied_stretches(df))
    here = (F.col("operator").eqNullSafe(F.col("_operator")) & F.col("ingestion_date").eqNullSafe(F.col("_date"))
            & F.floor(F.shiftright("src_line", 6) / STRETCH_WORDS).eqNullSafe(F.col("_stretch")))
    return df.join(copied, here, "left_anti").unionByName(df.join(copied, here, "left_semi").dropDuplicates(LINE_KEY))


def feeds_of(df: DataFrame) -> DataFrame:
    """Distinct (operator, ingestion_date) pairs having at least one row."""
    return df.select(*FEED_KEY).distinct()


def current_feeds(*dfs: DataFrame) -> DataFrame:
    """For each operator, its feed with the greatest ingestion_date over the
    given tables.  Tiny (one row per operator); each input is reduced by a
    partial aggregate before the union."""
    per_table = [df.groupBy("operator").agg(F.max("ingestion_date").alias("ingestion_date")) for df in dfs]
    return reduce(DataFrame.unionByName, per_table).groupBy("operator").agg(F.max("ingestion_date").alias("ingestion_date"))


def only_feeds(df: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rows of df belonging to the given feeds.  A feed list has one row per
    (operator, version) -- catalog-sized -- so it is always broadcast: a
    shuffle on the few distinct feed keys would put whole feeds in one task."""
    return df.join(F.broadcast(feeds), FEED_KEY, "left_semi")


class LandedFeeds:
    """The landed tables under one folder, each read once and deduplicated once.

    Objects handed out are reused, so a plan touching a table twice shares
    the scan and the deduplicating exchange.  Tables that are known to hold each line
    once (``distinct``) are taken as they are.
    """

    def __init__(self, spark: SparkSession, feed_dir: str, feeds: DataFrame | None = None, reader=None,
                 prefilter: Column | None = None, distinct: bool = False):
        self.spark = spark
        self.feed_dir = feed_dir
        self.feeds = feeds
        self.reader = reader or read_table
        self.prefilter = prefilter
        self.distinct = distinct
        self._raw: dict[str, DataFrame] = {}
        self._lines: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            df = self.reader(self.spark, self.feed_dir, table)
            if self.prefilter is not None:
                df = df.where(self.prefilter)
            if self.feeds is not None:
                df = only_feeds(df, self.feeds)
            self._raw[table] = df
        return self._raw[table]

    def restricted(self, feeds: DataFrame, prefilter: Column | None = None) -> "LandedFeeds":
        """The same tables limited to the given feeds (a broadcast semi-join
        on the feed key), optionally after a coarser filter that the scan can
        push down."""
        return LandedFeeds(self.spark, self.feed_dir, feeds, self.reader, prefilter, self.distinct)

    def current(self) -> "LandedFeeds":
        """The same tables limited to each operator's current feed.

        The feed list has one row per operator (catalog-sized, like a
        partition listing), so it is computed once and handed to every
        table's semi-join as a small local relation: every later join
        broadcasts it and no table re-derives it."""
        listing = self.current_feeds().collect()
        feeds = self.spark.createDataFrame(listing, "operator string, ingestion_date date")
        # The operator and date sets also go to the scan as IN filters:
        # pushed to Parquet, and partition pruning on a partitioned landing.
        operators = sorted({r.operator for r in listing})
        dates = sorted({r.ingestion_date for r in listing})
        prefilter = F.col("operator").isin(operators) & F.col("ingestion_date").isin(dates)
        return self.restricted(feeds, prefilter)

    def lines(self, table: str) -> DataFrame:
        if table not in self._lines:
            self._lines[table] = self.raw(table) if self.distinct else distinct_lines(self.raw(table))
        return self._lines[table]

    def current_feeds(self, *tables: str) -> DataFrame:
        return current_feeds(*(self.raw(t) for t in (tables or TABLES)))
