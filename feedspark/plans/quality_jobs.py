"""Profiling, exploration, repair and monitoring jobs over landed feed tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.operators import explore as X
from feedspark.operators import monitor as N
from feedspark.operators import profile as P
from feedspark.operators import remediate as M
from feedspark.operators.silver import SILVER_TABLES
from feedspark.operators.validation import CheckedFeeds
from feedspark.plans.analytics_jobs import SilverFeeds
from feedspark.plans.storage import lake_root
from feedspark.sources.bronze import replace_table
from feedspark.sources.landed import CHECK_COLUMNS, FEED_KEY, LINE_KEY, TABLES, LandedFeeds, member_columns

# ------------------------------------------------------------------ profiling


def _long_all(feeds: LandedFeeds, tables: Sequence[str] = TABLES) -> DataFrame:
    return reduce(DataFrame.unionByName, [P.long_values(feeds.lines(t), t) for t in tables])


def column_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Nulls, distinct values and key / constant / mostly-null flags per column and feed."""
    return P.from_value_counts(LandedFeeds(spark, feed_dir), P.column_profile)


def approx_column_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Column profile with an approximate distinct count, in one aggregate."""
    return P.approx_column_profile(_long_all(LandedFeeds(spark, feed_dir)))


def numeric_column_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact summary statistics of every member column holding numbers."""
    return P.numeric_column_stats(_long_all(LandedFeeds(spark, feed_dir)))


def approx_numeric_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate percentiles of numeric member columns, for very large landings."""
    return P.approx_numeric_stats(_long_all(LandedFeeds(spark, feed_dir)))


def top_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten most frequent values of every member column per table and feed."""
    return P.from_value_counts(LandedFeeds(spark, feed_dir), P.top_values)


def encoding_issues(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Member columns holding non-ASCII text, with counts and first examples."""
    feeds = LandedFeeds(spark, feed_dir)
    return P.encoding_issues(_long_all(feeds), P.table_lines({t: feeds.lines(t) for t in TABLES}))


# ------------------------------------------------------------ exploration

def _silver_current(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    s = SilverFeeds(LandedFeeds(spark, feed_dir).current())
    return {t: s.table(t) for t in SILVER_TABLES}


def column_type_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Type, non-null and null counts of every column of the standardised current tables."""
    return X.column_type_summary(_silver_current(spark, feed_dir))


def missing_value_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Columns of the standardised current tables with missing values."""
    return X.missing_value_report(_silver_current(spark, feed_dir))


def numeric_describe(spark: SparkSession, feed_dir: str) -> DataFrame:
    """count, mean, deviation and quartiles of every numeric standardised column."""
    return X.numeric_describe(_silver_current(spark, feed_dir))


def categorical_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct count and most frequent value of every standardised text column."""
    return X.categorical_summary(_silver_current(spark, feed_dir))


def numeric_histogram(spark: SparkSession, feed_dir: str, table: str = "stop_times", column: str = "departure_secs",
                      bins: int = 30) -> DataFrame:
    """Equal-width histogram of one numeric standardised column."""
    s = SilverFeeds(LandedFeeds(spark, feed_dir).current())
    return X.numeric_histogram(s.table(table), column, bins)


def ad_hoc_filter(spark: SparkSession, feed_dir: str, table: str = "stops", in_set=None, contains=None,
                  value_range=None) -> DataFrame:
    """Keys of standardised current rows matching value sets, text and ranges."""
    s = SilverFeeds(LandedFeeds(spark, feed_dir).current())
    return X.ad_hoc_filter(s.table(table), in_set, contains, value_range)


def table_page(spark: SparkSession, feed_dir: str, table: str = "stops", offset: int = 0, limit: int = 100,
               operator: str | None = None) -> DataFrame:
    """One page of a landed table in file order, with the total number of lines."""
    return X.table_page(LandedFeeds(spark, feed_dir).lines(table), offset, limit, operator)


def duplicate_line_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows stored versus distinct rows per table and feed."""
    feeds = LandedFeeds(spark, feed_dir)
    return X.duplicate_line_report({t: feeds.raw(t) for t in TABLES})


def row_cap_sample(spark: SparkSession, feed_dir: str, n: int = 300000) -> DataFrame:
    """The first n lines of stop times and of shape points, for a light trial run."""
    feeds = LandedFeeds(spark, feed_dir)
    return X.row_cap_sample({t: feeds.lines(t) for t in ("stop_times", "shapes")}, n)


def feed_version_lookup(spark: SparkSession, feed_dir: str, table: str = "stops", operator: str | None = None,
                        ingestion_date=None) -> DataFrame:
    """Distinct lines of one table of one operator's feed (default: its latest)."""
    lines = LandedFeeds(spark, feed_dir).raw(table)
    if operator is None:
        # Without an operator, the first operator by name is looked up.
        operator = lines.agg(F.min("operator")).first()[0]
    mine = lines.where(F.col("operator") == operator)
    if ingestion_date is None:
        latest = mine.agg(F.max("ingestion_date").alias("ingestion_date"))
        mine = mine.join(latest, "ingestion_date", "left_semi")
    else:
        mine = mine.where(F.col("ingestion_date") == F.lit(ingestion_date).cast("date"))
    return mine.dropDuplicates(LINE_KEY).select(*LINE_KEY, "ingestion_timestamp")


def latest_feed_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each operator's current feed, when it landed, versions landed, late landings."""
    feeds = LandedFeeds(spark, feed_dir)
    return X.latest_feed_snapshot([feeds.raw(t) for t in TABLES])


# ------------------------------------------------------------------ repairs

def _checked(spark: SparkSession, feed_dir: str, as_of=None) -> CheckedFeeds:
    return CheckedFeeds(LandedFeeds(spark, feed_dir), as_of=as_of)


def store_repaired(table: DataFrame, path: str) -> DataFrame:
    """Write a repaired table without the columns that checking added.

    There are no folders by date: the writer would sort every task's lines for them."""
    return replace_table(table.select(*[c for c in table.columns if not c.startswith("_") and c not in CHECK_COLUMNS]), path, [])


def _log_of(r: M.Repaired, spark: SparkSession, path: str, lake_dir: str | None) -> DataFrame:
    """Write the repaired table under the lake's remediation folder and return the log."""
    store_repaired(r.table, f"{lake_root(spark, lake_dir)}/remediation/{path}")
    return r.log.select(*M.LOG_COLUMNS)


def stop_name_repair(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Placeholder names for blank stop names, re-encoded non-ASCII names; the log."""
    repaired = M.stop_name_repair(_checked(spark, feed_dir).flags("stops", only=["STOP-005", "STOP-007"]))
    return _log_of(repaired, spark, "stop_name_repair/stops", lake_dir)


def route_name_repair(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """route_id as short name for routes without names; the log."""
    repaired = M.route_name_repair(_checked(spark, feed_dir).flags("routes", only=["ROUTE-003"]))
    return _log_of(repaired, spark, "route_name_repair/routes", lake_dir)


def trip_shape_nulling(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """References to missing shapes removed from trips; the log."""
    repaired = M.trip_shape_nulling(_checked(spark, feed_dir).flags("trips", only=["TRIP-004"]))
    return _log_of(repaired, spark, "trip_shape_nulling/trips", lake_dir)


def overnight_time_normalisation(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Departures far past midnight wrapped with a next-day flag; the log."""
    repaired = M.overnight_time_normalisation(_checked(spark, feed_dir).flags("stop_times", only=["ST-005"]))
    return _log_of(repaired, spark, "overnight_time_normalisation/stop_times", lake_dir)


def zero_dwell_flagging(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stop times of zero-dwell trips flagged as interpolated; the log."""
    repaired = M.zero_dwell_flagging(_checked(spark, feed_dir).flags("stop_times", only=["ST-007"]))
    # The flags are read back, as finding them sorts the stops of every trip.
    stored = store_repaired(repaired.table, f"{lake_root(spark, lake_dir)}/remediation/zero_dwell_flagging/stop_times")
    return M.zero_dwell_log(stored).select(*M.LOG_COLUMNS)


def service_status_flagging(spark: SparkSession, feed_dir: str, as_of=None, lake_dir: str | None = None) -> DataFrame:
    """Services marked inactive or expired; the log."""
    repaired = M.service_status_flagging(_checked(spark, feed_dir, as_of).flags("calendar", only=["CAL-003", "CAL-004"]))
    return _log_of(repaired, spark, "service_status_flagging/calendar", lake_dir)


def orphan_shape_split(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Shape points of shapes no trip uses, moved to the orphan table."""
    kept, orphan = M.orphan_shape_split(_checked(spark, feed_dir).flags("shapes", only=["SHP-001"]))
    base = f"{lake_root(spark, lake_dir)}/remediation/orphan_shape_split"
    store_repaired(kept, f"{base}/shapes")
    store_repaired(orphan, f"{base}/shapes_orphan")
    return orphan.select(*LINE_KEY, "shape_id")


def shape_point_dedup(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Shape points repeating the previous point dropped; the log."""
    return _log_of(M.shape_point_dedup(LandedFeeds(spark, feed_dir).lines("shapes")), spark, "shape_point_dedup/shapes", lake_dir)


class Repairs:
    """Every enabled repair over the checked feeds, computed once."""

    def __init__(self, checked: CheckedFeeds, enabled: set[str] | None = None, run_time: dt.datetime | None = None):
        self.checked = checked
        self.enabled = set(M.REPAIRS) if enabled is None else set(enabled)
        self.run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)

    def results(self) -> dict[str, M.Repaired]:
        on = self.enabled
        out: dict[str, M.Repaired] = {}

        def flags(table: str) -> DataFrame:
            # Rules without a repair here aren't looked at: most of them join or sort the whole table.
            return self.checked.flags(table, on)

        if on & {"STOP-005", "STOP-007"}:
            out["stops"] = M.stop_name_repair(flags("stops"), on)
        if "ROUTE-003" in on:
            out["routes"] = M.route_name_repair(flags("routes"))
        if "TRIP-004" in on:
            out["trips"] = M.trip_shape_nulling(flags("trips"))
        st = flags("stop_times")
        if "ST-005" in on:
            r = M.overnight_time_normalisation(st)
            st, out["stop_times"] = r.table, r
        if "ST-007" in on:
            r = M.zero_dwell_flagging(st)
            prev = out.get("stop_times")
            out["stop_times"] = M.Repaired(r.table, r.log if prev is None else prev.log.unionByName(r.log))
        if on & {"CAL-003", "CAL-004"}:
            out["calendar"] = M.service_status_flagging(flags("calendar"), on)
        shapes = flags("shapes")
        no_log = shapes.sparkSession.createDataFrame([], _LOG_SCHEMA)
        if "SHP-003" in on:
            # Repeated points are dropped (and logged) over all shape lines;
            # the orphan split below then only decides where kept points go.
            deduped = M.shape_point_dedup(shapes)
            shapes, dedup_log = deduped.table, deduped.log
        else:
            dedup_log = no_log
        if "SHP-001" in on:
            kept, orphan = M.orphan_shape_split(shapes)
            out["shapes_orphan"] = M.Repaired(orphan, no_log)
            shapes = kept
        if on & {"SHP-001", "SHP-003"}:
            out["shapes"] = M.Repaired(shapes, dedup_log)
        return out

    def log(self) -> DataFrame:
        parts = [(t.replace("_orphan", ""), r.log.select(*M.LOG_COLUMNS)) for t, r in self.results().items()]
        if not parts:
            return self.checked.spark.createDataFrame([], _LOG_SCHEMA + ", table_name string, remediation_timestamp timestamp")
        log = M.union_logs(parts)
        ts = F.lit(self.run_time.isoformat()).cast("timestamp")
        return log.select("table_name", *M.LOG_COLUMNS, ts.alias("remediation_timestamp"))


_LOG_SCHEMA = ("operator string, ingestion_date date, src_line bigint, record_id string, rule_code string, "
               "original_value string, remediated_value string, remediation_action string")


def remediation_summary(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Per rule: violations, repairs logged, unresolved and the repaired share."""
    from feedspark.plans.pipeline_jobs import validate_and_store
    # Violations and repairs both start from the failing lines, so the rules run once.
    checked = validate_and_store(spark, LandedFeeds(spark, feed_dir), lake_root(spark), as_of, failing=True)
    return M.remediation_summary(checked.violations(), Repairs(checked).log())


def remediation_action_distribution(spark: SparkSession, feed_dir: str, actions: list[str] | None = None) -> DataFrame:
    """Logged repairs counted by action."""
    return M.remediation_action_distribution(Repairs(_checked(spark, feed_dir)).log(), actions)


# --------------------------------------------------------------- monitoring

def _metrics(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    from feedspark.operators.validation import quality_metrics
    return quality_metrics(_checked(spark, feed_dir, as_of))


def _line_counts(feeds: LandedFeeds) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        feeds.lines(t).groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("lines")).withColumn("table_name", F.lit(t))
        for t in TABLES])


def _presence(feeds: LandedFeeds) -> DataFrame:
    raw = {t: feeds.raw(t) for t in TABLES}
    return N.column_presence(raw, {t: member_columns(df) for t, df in raw.items()})


def quality_drift_alerts(spark: SparkSession, feed_dir: str, threshold: float = N.QUALITY_DROP_POINTS) -> DataFrame:
    """Feeds whose quality score fell by more than the threshold since the previous version."""
    return N.quality_drift_alerts(_metrics(spark, feed_dir), threshold)


def record_count_drift(spark: SparkSession, feed_dir: str, threshold: float = N.RECORD_COUNT_CHANGE_PCT) -> DataFrame:
    """Tables whose line count changed by more than the threshold since the previous version."""
    return N.record_count_drift(_line_counts(LandedFeeds(spark, feed_dir)), threshold)


def feed_staleness(spark: SparkSession, feed_dir: str, as_of=None, days: int = N.STALE_AFTER_DAYS) -> DataFrame:
    """Current feeds whose services all end before as_of + days."""
    s = SilverFeeds(LandedFeeds(spark, feed_dir).current())
    return N.feed_staleness(s.table("calendar"), as_of, days).select("operator", "ingestion_date", "max_end_date", "severity")


def schema_drift(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Member columns that appeared or disappeared since the operator's previous version."""
    return N.schema_drift(_presence(LandedFeeds(spark, feed_dir)))


def threshold_alert_history(spark: SparkSession, feed_dir: str, now: dt.datetime | None = None, as_of=None) -> DataFrame:
    """Stale data, low quality and high violation rate alerts, newest first."""
    return N.threshold_alert_history(_metrics(spark, feed_dir, as_of), now, as_of)


def latest_monitoring_record(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The most recent quality metrics record of each operator."""
    return N.latest_monitoring_record(_metrics(spark, feed_dir))


def monitoring_history(spark: SparkSession, feed_dir: str, n: int = 30) -> DataFrame:
    """The last n monitored feed versions in time order."""
    return N.monitoring_history(_metrics(spark, feed_dir), n)


def null_mask(spark: SparkSession, feed_dir: str, table: str = "stops", n: int = 100) -> DataFrame:
    """Null pattern of the first n lines of a landed table, for the data explorer."""
    return X.null_mask(LandedFeeds(spark, feed_dir).lines(table), n)
