"""Validation: run the rules over every landed feed and derive its products.

:class:`CheckedFeeds` computes, once per table, the table's distinct lines
with an array ``failed`` of the rule codes each line fails.  Every
validation product is a narrow projection or a per-feed aggregate of those
frames, so the rules are evaluated in one pass per table whatever is asked:

* violations: ``explode(failed)``;
* quarantine: the CRITICAL codes, with the line's original text;
* validated lines: lines with no CRITICAL code, flagged when any other;
* summaries and metrics: per-feed aggregates of array sizes (no second scan
  and no join back to the lines).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.operators import checks
from feedspark.operators.rules import (
    CRITICAL,
    INFO,
    RULES,
    RULES_BY_CODE,
    WARNING,
    CustomRule,
)
from feedspark.sources.landed import FEED_KEY, LINE_KEY, TABLES, LandedFeeds, member_columns, only_feeds

# Which rules check which table's lines.
TABLE_RULES: dict[str, tuple[str, ...]] = {
    t: tuple(r.code for r in RULES if r.table == t) for t in TABLES
}


class CheckedFeeds:
    """Rule results for the landed feeds under one folder.

    ``disabled`` removes rules (their rows and nothing else); ``custom`` adds
    user rules that run in the same pass and report in the same shape.
    """

    def __init__(
        self,
        feeds: LandedFeeds,
        as_of=None,
        disabled: Iterable[str] = (),
        custom: Iterable[CustomRule] = (),
    ):
        self.feeds = feeds
        self.as_of = as_of
        self.disabled = set(disabled)
        self.custom = tuple(custom)
        self._flags: dict[tuple[str, tuple[str, ...]], DataFrame] = {}

    @property
    def spark(self):
        return self.feeds.spark

    def codes(self, table: str, only: Iterable[str] | None = None) -> tuple[str, ...]:
        wanted = TABLE_RULES[table] + tuple(r.code for r in self.custom if r.table == table)
        if only is not None:
            only = set(only)
            wanted = tuple(c for c in wanted if c in only)
        return tuple(c for c in wanted if c not in self.disabled)

    def flags(self, table: str, only: Iterable[str] | None = None) -> DataFrame:
        """Distinct lines of ``table`` with the array ``failed`` of rule codes."""
        codes = self.codes(table, only)
        key = (table, codes)
        if key not in self._flags:
            builtin = {c for c in codes if c in RULES_BY_CODE}
            custom = [r for r in self.custom if r.code in codes]
            builder: Callable[..., DataFrame] = _BUILDERS[table]
            if table == "calendar":
                df = builder(self.feeds, builtin, as_of=self.as_of, custom=custom)
            else:
                df = builder(self.feeds, builtin, custom=custom)
            df = df.withColumn("failed", checks.failed_codes(codes) if codes else F.array().cast("array<string>"))
            self._flags[key] = df
        return self._flags[key]

    def severity_counts(self, table: str) -> DataFrame:
        """Lines of a table with the number of failed rules per severity."""
        df = self.flags(table)
        return df.withColumns({
            "n_critical": _count_in(self._codes_of(CRITICAL)),
            "n_warning": _count_in(self._codes_of(WARNING)),
            "n_info": _count_in(self._codes_of(INFO)),
        })

    def passing(self, table: str) -> DataFrame:
        """Lines of a table failing no CRITICAL rule; other rules aren't looked at."""
        return self.flags(table, only=self._codes_of(CRITICAL)).where(F.size("failed") == 0)

    def _codes_of(self, severity: str) -> list[str]:
        return [r.code for r in RULES if r.severity == severity] + [
            r.code for r in self.custom if r.severity == severity
        ]

    # ----------------------------------------------------------- products

    def violations(self, tables: Iterable[str] = TABLES, only: Iterable[str] | None = None) -> DataFrame:
        """One row per (table, line, failed rule)."""
        parts = []
        for t in tables:
            codes = self.codes(t, only)
            if codes:
                parts.append(
                    self.flags(t, only)
                    .select(F.lit(t).alias("table_name"), *LINE_KEY, F.explode("failed").alias("rule_code"))
                    .withColumn("severity", checks.severity_of(F.col("rule_code"), self.custom))
                )
        if not parts:
            return checks.empty_violations(self.spark)
        return reduce(DataFrame.unionByName, parts)

    def quarantine(self, tables: Iterable[str] = TABLES) -> DataFrame:
        """Every line failing a CRITICAL rule with its original text, one row
        per (line, rule)."""
        critical = set(self._codes_of(CRITICAL))
        parts = []
        for t in tables:
            if not any(c in critical for c in self.codes(t)):
                continue
            df = self.flags(t)
            record = F.map_filter(
                F.create_map(*[x for c in member_columns(df) for x in (F.lit(c), F.col(c).cast("string"))]),
                lambda k, v: v.isNotNull(),
            )
            parts.append(
                df.select(
                    F.lit(t).alias("table_name"), *LINE_KEY, "ingestion_timestamp",
                    record.alias("record"),
                    F.explode(F.filter("failed", lambda c: c.isin(*critical))).alias("rule_code"),
                )
            )
        reasons = [(r.code, r.description) for r in RULES] + [(r.code, r.description) for r in self.custom]
        out = reduce(DataFrame.unionByName, parts)
        return out.select(
            "table_name", *LINE_KEY, "rule_code",
            checks.severity_of(F.col("rule_code"), self.custom).alias("severity"),
            F.concat(F.col("table_name"), F.lit(".txt")).alias("source_file"),
            "ingestion_timestamp",
            "record",
            F.element_at(F.create_map(*[F.lit(x) for p in reasons for x in p]), F.col("rule_code")).alias("reason"),
        )

    def validated(self, tables: Iterable[str] = TABLES) -> DataFrame:
        """Lines failing no CRITICAL rule, flagged when they fail any other."""
        parts = [
            self.severity_counts(t)
            .where(F.col("n_critical") == 0)
            .select(F.lit(t).alias("table_name"), *LINE_KEY,
                    ((F.col("n_warning") + F.col("n_info")) > 0).alias("data_quality_flag"))
            for t in tables
        ]
        return reduce(DataFrame.unionByName, parts)

    def line_status(self, tables: Iterable[str] = TABLES) -> DataFrame:
        """Per table and feed: lines, quarantined, warned, violating lines,
        violation rows per severity and the latest landing time."""
        parts = []
        for t in tables:
            df = self.severity_counts(t)
            parts.append(
                df.groupBy(*FEED_KEY).agg(
                    F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("n_critical") > 0).alias("quarantined"),
                    F.count_if((F.col("n_critical") == 0) & ((F.col("n_warning") + F.col("n_info")) > 0)).alias("warned"),
                    F.count_if(F.size("failed") > 0).alias("violating"),
                    F.sum("n_critical").alias("critical_violations"),
                    F.sum("n_warning").alias("warning_violations"),
                    F.sum("n_info").alias("info_violations"),
                    F.max("ingestion_timestamp").alias("landed_at"),
                ).withColumn("table_name", F.lit(t))
            )
        return reduce(DataFrame.unionByName, parts)

    def rule_counts(self, tables: Iterable[str] = TABLES) -> DataFrame:
        """Per table, feed and rule with a violation: violating lines and the
        table's lines in that feed, from one aggregate per table."""
        parts = []
        for t in tables:
            codes = self.codes(t)
            if not codes:
                continue
            df = self.flags(t)
            agg = df.groupBy(*FEED_KEY).agg(
                F.count(F.lit(1)).alias("total_rows"),
                *[F.count_if(F.array_contains("failed", c)).alias(checks.flag(c)) for c in codes],
            )
            stacked = agg.select(
                *FEED_KEY, "total_rows",
                F.explode(F.array(*[
                    F.struct(F.lit(c).alias("rule_code"), F.col(checks.flag(c)).alias("violation_count"))
                    for c in codes
                ])).alias("r"),
            )
            parts.append(
                stacked.select(F.lit(t).alias("table_name"), *FEED_KEY, "r.rule_code", "r.violation_count", "total_rows")
                .where(F.col("violation_count") > 0)
            )
        return reduce(DataFrame.unionByName, parts)


def _count_in(codes: list[str]) -> Column:
    if not codes:
        return F.lit(0)
    return F.size(F.filter("failed", lambda c: c.isin(*codes)))


_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "agency": checks.agency_flags,
    "stops": checks.stop_flags,
    "routes": checks.route_flags,
    "trips": checks.trip_flags,
    "stop_times": checks.stop_time_flags,
    "calendar": checks.calendar_flags,
    "calendar_dates": checks.calendar_date_flags,
    "shapes": checks.shape_flags,
}


# ------------------------------------------------------------------ queries
# Each takes a CheckedFeeds and returns the contract-shaped DataFrame.

RULE_COLUMNS = ["operator", "ingestion_date", "src_line", "rule_code", "severity"]


def table_checks(checked: CheckedFeeds, table: str, codes: Iterable[str]) -> DataFrame:
    return checked.violations([table], only=codes).select(*RULE_COLUMNS)


def reference_checks(checked: CheckedFeeds) -> DataFrame:
    from feedspark.operators.rules import REFERENCE_RULES

    tables = sorted({RULES_BY_CODE[c].table for c in REFERENCE_RULES})
    return checked.violations(tables, only=REFERENCE_RULES).select(*checks.VIOLATION_COLUMNS)


def feed_validation(checked: CheckedFeeds) -> DataFrame:
    return checked.violations().select(*checks.VIOLATION_COLUMNS)


def validation_summary(checked: CheckedFeeds) -> DataFrame:
    rc = checked.rule_counts()
    return rc.select(
        *FEED_KEY, "rule_code",
        checks.severity_of(F.col("rule_code"), checked.custom).alias("severity"),
        F.concat(F.col("table_name"), F.lit(".txt")).alias("source_file"),
        F.col("violation_count").cast("bigint"),
        F.col("total_rows").cast("bigint"),
        (F.lit(100.0) * F.col("violation_count") / F.col("total_rows")).alias("violation_pct"),
    )


def table_row_counts(checked: CheckedFeeds) -> DataFrame:
    s = checked.line_status()
    return s.select(
        "table_name", *FEED_KEY, "total",
        (F.col("total") - F.col("quarantined")).alias("valid"),
        "quarantined", "warned",
    )


def file_clean_rate(checked: CheckedFeeds) -> DataFrame:
    s = checked.line_status()
    return s.select(
        "table_name", *FEED_KEY,
        F.col("total").alias("total_lines"),
        F.col("violating").alias("violating_lines"),
        (F.lit(100.0) * (F.lit(1.0) - F.col("violating") / F.col("total"))).alias("clean_pct"),
    )


def quality_metrics(checked: CheckedFeeds) -> DataFrame:
    """Per feed version: quality score and violation counts by severity."""
    s = checked.line_status()
    per_feed = s.groupBy(*FEED_KEY).agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("total").alias("total_records"),
        F.sum("critical_violations").alias("critical_violations"),
        F.sum("warning_violations").alias("warning_violations"),
        F.sum("info_violations").alias("info_violations"),
        F.sum("quarantined").alias("quarantined_lines"),
    )
    return per_feed.select(
        *FEED_KEY, "landed_at",
        F.col("total_records").cast("bigint"),
        F.col("critical_violations").cast("bigint"),
        F.col("warning_violations").cast("bigint"),
        F.col("info_violations").cast("bigint"),
        F.col("quarantined_lines").cast("bigint"),
        (F.lit(100.0) * (F.col("total_records") - F.col("critical_violations")) / F.col("total_records")).alias("quality_score"),
    )


def violation_breakdown(checked: CheckedFeeds, current: DataFrame) -> DataFrame:
    v = only_feeds(checked.violations(), current)
    return v.groupBy("table_name", "severity").agg(
        F.count(F.lit(1)).alias("violations"),
        F.count_distinct(*LINE_KEY).alias("lines"),
        F.count_distinct("rule_code").alias("rules"),
    )


def validation_issues_lookup(checked: CheckedFeeds, current: DataFrame, rule_code: str | None = None,
                             severity: str | None = None, limit: int = 100) -> DataFrame:
    q = only_feeds(checked.quarantine(), current)
    if rule_code is not None:
        q = q.where(F.col("rule_code") == rule_code)
    if severity is not None:
        q = q.where(F.col("severity") == severity)
    return (
        q.select("operator", "ingestion_date", "table_name", "src_line", "rule_code", "severity")
        .orderBy("operator", "table_name", "src_line", "rule_code")
        .limit(limit)
    )


def violation_headline(checked: CheckedFeeds) -> DataFrame:
    """One row with the violations of the checked feeds by severity and the critical share."""
    found = validation_summary(checked)
    of = lambda severity: F.coalesce(F.sum(F.when(F.col("severity") == severity, F.col("violation_count"))), F.lit(0)).cast("bigint")
    sums = found.agg(F.coalesce(F.sum("violation_count"), F.lit(0)).cast("bigint").alias("total_violations"),
                     of("CRITICAL").alias("critical_violations"), of("WARNING").alias("warning_violations"))
    share = F.when(F.col("total_violations") > 0, F.lit(100.0) * F.col("critical_violations") / F.col("total_violations")).otherwise(F.lit(0.0))
    return sums.withColumn("critical_pct", share)


def most_violated_rules(checked: CheckedFeeds, n: int = 15) -> DataFrame:
    """The n rules with the most violations over all checked feeds; there is one row per rule to rank."""
    counts = validation_summary(checked).groupBy("rule_code", "severity", "source_file").agg(F.sum("violation_count").cast("bigint").alias("violations"))
    position = F.row_number().over(Window.orderBy(F.desc("violations"), "rule_code"))
    return counts.where("violations > 0").withColumn("position", position).where(F.col("position") <= n).select("position", "rule_code", "severity", "source_file", "violations")
