"""Validation jobs over the landed feed tables in a folder.

Each job takes ``(spark, feed_dir)`` plus optional parameters and returns a
lazy DataFrame.  ``feed_dir`` holds one Parquet dataset per member table
(``stops.parquet``, ``stop_times.parquet``, ...), as landed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.operators import validation as V
from feedspark.operators.rules import (
    CALENDAR_DATE_RULES,
    CALENDAR_RULES,
    ROUTE_RULES,
    SHAPE_RULES,
    STOP_RULES,
    STOP_TIME_ORDER_RULES,
    STOP_TIME_ROW_RULES,
    TRIP_RULES,
    CustomRule,
)
from feedspark.plans.rule_config import disabled_rules, rule_catalogue, set_rule_enabled
from feedspark.plans.storage import lake_root
from feedspark.sources.landed import LandedFeeds


def checked_feeds(spark: SparkSession, feed_dir: str, as_of=None, rule_config: str | None = None,
                  custom: Iterable[CustomRule] = ()) -> V.CheckedFeeds:
    disabled = disabled_rules(spark, rule_config) if rule_config else ()
    return V.CheckedFeeds(LandedFeeds(spark, feed_dir), as_of=as_of, disabled=disabled, custom=custom)


def switched_on(spark: SparkSession, feed_dir: str, as_of=None, lake_dir: str | None = None) -> V.CheckedFeeds:
    """Checks of all feeds by the rules that the lake's configuration leaves on."""
    return checked_feeds(spark, feed_dir, as_of, f"{lake_root(spark, lake_dir)}/rule_config")


def current_checked_feeds(spark: SparkSession, feed_dir: str, as_of=None) -> V.CheckedFeeds:
    """The same for the current feeds only; older versions are never validated."""
    return V.CheckedFeeds(LandedFeeds(spark, feed_dir).current(), as_of=as_of, disabled=disabled_rules(spark, f"{lake_root(spark)}/rule_config"))


def stop_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The seven stop rules on every stops line."""
    return V.table_checks(checked_feeds(spark, feed_dir), "stops", STOP_RULES)


def route_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The five route rules on every routes line."""
    return V.table_checks(checked_feeds(spark, feed_dir), "routes", ROUTE_RULES)


def trip_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The five trip rules on every trips line."""
    return V.table_checks(checked_feeds(spark, feed_dir), "trips", TRIP_RULES)


def stop_time_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The row-level stop time rules on every stop_times line."""
    return V.table_checks(checked_feeds(spark, feed_dir), "stop_times", STOP_TIME_ROW_RULES)


def stop_time_order_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Whole-trip rules: repeated stop sequence and equal consecutive departures."""
    return V.table_checks(checked_feeds(spark, feed_dir), "stop_times", STOP_TIME_ORDER_RULES)


def calendar_checks(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """The five calendar rules on every calendar line."""
    return V.table_checks(checked_feeds(spark, feed_dir, as_of), "calendar", CALENDAR_RULES)


def calendar_date_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unknown exception types and exception dates outside the service range."""
    return V.table_checks(checked_feeds(spark, feed_dir), "calendar_dates", CALENDAR_DATE_RULES)


def shape_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unused shapes, repeated point sequences, consecutive identical points."""
    return V.table_checks(checked_feeds(spark, feed_dir), "shapes", SHAPE_RULES)


def reference_checks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cross-table integrity: unknown agencies and trips, unused routes, stops, agencies."""
    return V.reference_checks(checked_feeds(spark, feed_dir))


def feed_validation(spark: SparkSession, feed_dir: str, as_of=None, rule_config: str | None = None) -> DataFrame:
    """Every rule that is switched on over every landed feed: one row per (line,
    failed rule).  Switches are read from rule_config, by default the lake's."""
    return V.feed_validation(checked_feeds(spark, feed_dir, as_of, rule_config or f"{lake_root(spark)}/rule_config"))


def rule_config_update(spark: SparkSession, feed_dir: str, rule_code: str | None = None, enabled: bool | None = None,
                       lake_dir: str | None = None, as_of=None) -> DataFrame:
    """Switch a rule on or off for later validations, if one is given, and return
    every rule with its state and its violations in the current feeds."""
    path = f"{lake_root(spark, lake_dir)}/rule_config"
    if rule_code is not None and enabled is not None:
        set_rule_enabled(spark, path, rule_code, enabled)
    checked = V.CheckedFeeds(LandedFeeds(spark, feed_dir).current(), as_of=as_of, disabled=disabled_rules(spark, path))
    found = V.feed_validation(checked).groupBy("rule_code").agg(F.count(F.lit(1)).alias("violation_count"))
    return rule_catalogue(spark, path).join(found, "rule_code", "left").select(
        "rule_code", "description", "severity", F.concat("table_name", F.lit(".txt")).alias("source_file"), "required_files", "enabled",
        F.coalesce("violation_count", F.lit(0)).cast("bigint").alias("violation_count"))


def quarantine_rows(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Lines failing a CRITICAL rule, with their original text, per (line, rule)."""
    return switched_on(spark, feed_dir, as_of).quarantine()


def validated_rows(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Lines failing no CRITICAL rule, flagged when failing any other rule."""
    return switched_on(spark, feed_dir, as_of).validated()


def validation_summary(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Violations per feed and rule with the table size and percentage."""
    return V.validation_summary(switched_on(spark, feed_dir, as_of))


def table_row_counts(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Lines landed, kept, quarantined and warned per table and feed."""
    return V.table_row_counts(switched_on(spark, feed_dir, as_of))


def file_clean_rate(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Share of lines per table and feed failing no rule at all."""
    return V.file_clean_rate(switched_on(spark, feed_dir, as_of))


def quality_metrics(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Quality score and violation counts per feed version."""
    return V.quality_metrics(switched_on(spark, feed_dir, as_of))


def violation_breakdown(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """Current feeds' violations by checked table and severity."""
    c = current_checked_feeds(spark, feed_dir, as_of)
    return V.violation_breakdown(c, c.feeds.feeds)


def violation_headline(spark: SparkSession, feed_dir: str, as_of=None) -> DataFrame:
    """All violations of the current feeds, critical ones, warnings and the critical share."""
    return V.violation_headline(current_checked_feeds(spark, feed_dir, as_of))


def most_violated_rules(spark: SparkSession, feed_dir: str, n: int = 15, as_of=None) -> DataFrame:
    """The n rules with the most violations in the current feeds."""
    return V.most_violated_rules(current_checked_feeds(spark, feed_dir, as_of), n)


def validation_issues_lookup(spark: SparkSession, feed_dir: str, rule_code: str | None = None,
                             severity: str | None = None, limit: int = 100, as_of=None) -> DataFrame:
    """First quarantined issues of the current feeds, optionally for one rule or severity."""
    c = current_checked_feeds(spark, feed_dir, as_of)
    return V.validation_issues_lookup(c, c.feeds.feeds, rule_code, severity, limit)


def custom_rule_check(spark: SparkSession, feed_dir: str, rules: Iterable[CustomRule] | None = None,
                      as_of=None) -> DataFrame:
    """Built-in rules plus user rules, reported in the same shape."""
    rules = list(rules) if rules is not None else example_custom_rules()
    return V.feed_validation(checked_feeds(spark, feed_dir, as_of, custom=rules))


def example_custom_rules() -> list[CustomRule]:
    """Two user rules as a data team might add them."""
    return [
        CustomRule(
            "USR-001", "WARNING", "routes",
            "route_color is given but is not a six-digit hexadecimal colour",
            F.col("route_color").isNotNull() & (F.trim("route_color") != "")
            & ~F.trim("route_color").rlike("^[0-9A-Fa-f]{6}$"),
        ),
        CustomRule(
            "USR-002", "INFO", "stops",
            "stop_desc is longer than 500 characters",
            F.coalesce(F.length("stop_desc") > 500, F.lit(False)),
        ),
    ]
