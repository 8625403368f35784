"""Jobs that write layers to the lake: landing, validation, silver, gold,
exports, and the full run.

Layout under the lake folder (see :mod:`feedspark.plans.storage`)::

    bronze/<table>/operator=../ingestion_date=..   landed lines
    checked/<run>/<table>/...                      lines with failed rule codes
    validation/{violations,quarantine,validated}/  ...
    silver/<table>/ingestion_date=../operator=..   standardised tables
    gold/<table>, gold_csv/<table>                 analytics tables
    profile/, remediation/, monitoring/            the other products

Each layer is written once and read back by the next, which cuts lineage
at every layer boundary: a lost executor costs at most the current layer.
"""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedspark.operators import gold as G
from feedspark.operators import profile as P
from feedspark.operators import remediate as M
from feedspark.operators import validation as V
from feedspark.operators.consistent import drop_counts, drop_reasons
from feedspark.operators.rules import RULES_BY_CODE
from feedspark.operators.silver import SILVER_TABLES
from feedspark.plans.analytics_jobs import SilverFeeds
from feedspark.plans.quality_jobs import Repairs
from feedspark.plans.rule_config import disabled_rules
from feedspark.plans.storage import lake_root
from feedspark.plans.switches import ALL, store_switch, switches
from feedspark.sources import published
from feedspark.sources.bronze import export_csv, export_members, land_feeds, manifest, read_bronze, replace_table, write_partitioned
from feedspark.sources.landed import CHECK_COLUMNS, FEED_KEY, LINE_KEY, MEMBER_COLUMNS, TABLES, LandedFeeds, feeds_of, only_feeds

log = logging.getLogger(__name__)


class StoredCheckedFeeds(V.CheckedFeeds):
    """Rule results read back from the lake's checked tables.  Their schemas are
    given, as a table without lines has no file to tell its own."""

    def __init__(self, spark: SparkSession, base: str, feeds: LandedFeeds, schemas: dict[str, StructType], as_of=None, disabled=()):
        super().__init__(feeds, as_of=as_of, disabled=disabled)
        self.base, self.schemas = base, schemas

    def flags(self, table: str, only=None) -> DataFrame:
        df = self.spark.read.schema(self.schemas[table]).parquet(f"{self.base}/{table}")
        if self.feeds.feeds is not None:
            df = only_feeds(df, self.feeds.feeds)
        if only is not None:
            keep = list(only)
            df = df.withColumn("failed", F.filter("failed", lambda c: c.isin(*keep)))
        return df


class StoredSilverFeeds(SilverFeeds):
    """Silver tables of the given schemas read back from the lake, optionally for some feeds."""

    def __init__(self, spark: SparkSession, base: str, schemas: dict[str, StructType], feeds: DataFrame | None = None):
        super().__init__(LandedFeeds(spark, base))
        self.spark, self.base, self.schemas, self.feeds = spark, base, schemas, feeds

    def is_empty(self, table: str) -> bool:
        return self.table(table).isEmpty()

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = self.spark.read.schema(self.schemas[name]).parquet(f"{self.base}/silver/{name}")
            self._tables[name] = only_feeds(df, self.feeds) if self.feeds is not None else df
        return self._tables[name]


# --------------------------------------------------------------- landing

def feed_landing(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Land every member of every operator's feed as bronze and report the manifest.
    Files that could not be read are listed beside it, in bronze_manifest_skipped."""
    lake = lake_root(spark, lake_dir)
    landed, skipped = land_feeds(spark, feed_dir, f"{lake}/bronze")
    skipped.write.mode("overwrite").parquet(f"{lake}/bronze_manifest_skipped")
    if not landed:
        return spark.createDataFrame([], "table_name string, operator string, ingestion_date date, row_count bigint, column_count int")
    m = manifest(landed)
    m.write.mode("overwrite").parquet(f"{lake}/bronze_manifest")
    return spark.read.parquet(f"{lake}/bronze_manifest")


def bronze_feeds(spark: SparkSession, lake: str) -> LandedFeeds:
    """The feeds landed in the lake, each line once as landing stored it.

    Looking for copies again would make Spark try to prune the partitions of each
    joined table by those of the others, in plans that double with every join."""
    return LandedFeeds(spark, f"{lake}/bronze", reader=read_bronze, distinct=True)


def published_feed_landing(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Land feeds as operators published them, from the text of their CSV files (the
    table feed_files), as bronze; returns the landed records.

    Files that were cut off in transfer don't land.  published_manifest lists every
    member file with its state and its number of records."""
    lake = lake_root(spark, lake_dir)
    files = published.published_files(spark.read.parquet(f"{feed_dir}/feed_files.parquet"))
    state = files.select("table_name", *FEED_KEY, "ingestion_timestamp", "file_size", "whole")
    landed = []
    for t in TABLES:
        lines = published.as_member_lines(published.records(files.where((F.col("table_name") == t) & F.col("whole"))), t)
        write_partitioned(lines, f"{lake}/bronze/{t}", FEED_KEY)
        stored = spark.read.schema(lines.schema).parquet(f"{lake}/bronze/{t}")
        # Partitions of other feeds, and of files that don't land now, stay as they are.
        now = state.where((F.col("table_name") == t) & F.col("whole")).select(*FEED_KEY, "ingestion_timestamp")
        landed.append(published.as_records(stored.join(F.broadcast(now), [*FEED_KEY, "ingestion_timestamp"], "left_semi"), t))
    found = published.union(landed)
    counts = found.groupBy("table_name", *FEED_KEY).agg(F.count(F.lit(1)).alias("records"))
    listed = state.join(counts, ["table_name", *FEED_KEY], "left").select(
        "table_name", *FEED_KEY, "file_size", F.when(F.col("whole"), "landed").otherwise("cut off").alias("state"), F.coalesce("records", F.lit(0)).alias("records"))
    listed.write.mode("overwrite").parquet(f"{lake}/published_manifest")
    return found


# ------------------------------------------------------------- validation

PARTITIONS = ["ingestion_date", "operator"]


def write_checked(checked: V.CheckedFeeds, base: str, failing: bool = False) -> dict[str, StructType]:
    """Write each table's lines with their failed rules; returns the tables' schemas.
    With failing, only lines that fail a rule are kept, and all shape points, which
    are repaired by looking at the point before them.

    There are no folders by feed: each task holds lines of every feed and would write a file for each."""
    schemas = {}
    for t in TABLES:
        df = checked.severity_counts(t)
        keep = [c for c in df.columns if not c.startswith("_")]
        kept = df.where(F.size("failed") > 0) if failing and t != "shapes" else df
        kept.select(*keep).write.parquet(f"{base}/{t}")
        schemas[t] = df.select(*keep).schema
    return schemas


def write_validation(checked: V.CheckedFeeds, lake: str) -> dict[str, DataFrame]:
    """Violations, quarantine, validated lines and the per-rule summary
    (Parquet and CSV), all derived from the stored checked tables."""
    out = {
        "violations": V.feed_validation(checked),
        "quarantine": checked.quarantine(),
        "validated": checked.validated(),
    }
    # Each feed's rows are brought together (large feeds in several parts), so that not every task writes a file for every feed.
    stored = {name: replace_table(df.hint("rebalance", *map(F.col, PARTITIONS)), f"{lake}/validation/{name}", PARTITIONS) for name, df in out.items()}
    summary = V.validation_summary(checked)
    summary.write.mode("overwrite").parquet(f"{lake}/validation/summary")
    export_csv(checked.spark.read.parquet(f"{lake}/validation/summary"), f"{lake}/validation/summary_csv")
    return stored | {"summary": checked.spark.read.parquet(f"{lake}/validation/summary")}


def validation_run(spark: SparkSession, feed_dir: str, lake_dir: str | None = None, as_of=None,
                   rule_config: str | None = None) -> DataFrame:
    """Run every rule that is switched on over every landed feed and write the
    violations, the quarantine, the validated lines and the summary to the lake;
    returns one row per (line, failed rule).  Rule switches are read from
    rule_config, by default the lake's own rule_config folder."""
    lake = lake_root(spark, lake_dir)
    checked = validate_and_store(spark, LandedFeeds(spark, feed_dir), lake, as_of, rule_config or f"{lake}/rule_config")
    write_validation(checked, lake)
    return V.feed_validation(checked)


def validate_and_store(spark: SparkSession, feeds: LandedFeeds, base: str, as_of=None,
                       rule_config: str | None = None, only: set[str] | None = None, failing: bool = False) -> StoredCheckedFeeds:
    """Run the rules that are switched on, or just those of only, and store every line
    (with failing: see write_checked) with those it fails."""
    disabled = set(disabled_rules(spark, rule_config)) if rule_config else set()
    if only is not None:
        disabled |= set(RULES_BY_CODE) - only
    base = f"{base}/checked/{uuid.uuid4().hex}"  # so that results of earlier runs are never taken for this one's
    schemas = write_checked(V.CheckedFeeds(feeds, as_of=as_of, disabled=disabled), base, failing)
    return StoredCheckedFeeds(spark, base, feeds, schemas, as_of, disabled)


# ------------------------------------------------------------------ silver

def write_silver(silver: SilverFeeds, base: str, names=(*SILVER_TABLES, "enriched_stop_times")) -> dict[str, StructType]:
    """Write silver tables in place of the earlier ones; returns their schemas."""
    tables = {t: silver.table(t) for t in names}
    for t, df in tables.items():
        replace_table(df, f"{base}/silver/{t}", PARTITIONS)
    return {t: df.schema for t, df in tables.items()}


def silver_build(spark: SparkSession, feed_dir: str, lake_dir: str | None = None, as_of=None) -> DataFrame:
    """Drop quarantined lines, standardise and join, write the silver layer;
    report lines, quarantined lines and silver rows per table and feed."""
    lake = lake_root(spark, lake_dir)
    checked = validate_and_store(spark, LandedFeeds(spark, feed_dir), lake, as_of, f"{lake}/rule_config")
    write_silver(SilverFeeds(checked.feeds, checked), lake)
    return silver_report(spark, checked, lake)


def silver_report(spark: SparkSession, checked: V.CheckedFeeds, lake: str) -> DataFrame:
    status = checked.line_status().select("table_name", *FEED_KEY, F.col("total").alias("lines"), "quarantined")
    rows = reduce(DataFrame.unionByName, [
        spark.read.schema("operator string, ingestion_date date").parquet(f"{lake}/silver/{t}").groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("silver_rows"))
        .withColumn("table_name", F.lit(t)) for t in SILVER_TABLES])
    out = status.join(rows, ["table_name", *FEED_KEY], "left")
    return out.select("table_name", *FEED_KEY, F.col("lines").cast("bigint"), F.col("quarantined").cast("bigint"),
                      F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"))


# -------------------------------------------------------------------- gold

#: The silver tables that each gold table is built from.
GOLD_INPUTS = {
    "route_summary": ["routes", "trips", "stop_times", "calendar", "agency"],
    "stop_activity": ["stops", "stop_times"],
    "operator_summary": ["agency", "routes", "trips", "calendar"],
    "headway_analysis": ["stop_times"],
    "calendar_coverage": ["calendar"],
    "hourly_departures": ["stop_times"],
}


def stage_gold_inputs(silver: SilverFeeds, stage: str, tables=G.GOLD_TABLES) -> StoredSilverFeeds:
    """Write the silver tables that the gold tables need, once for all of them, and return them as stored."""
    needed = sorted({t for name in tables for t in GOLD_INPUTS[name]} | {"trips"})  # stop times are joined to their trips
    staged = {t: silver.table(t) for t in needed}
    for t, df in staged.items():
        # Not in folders by feed: after a shuffle each task holds lines of every feed, and would write a file for each.
        df.write.parquet(f"{stage}/silver/{t}")
    return StoredSilverFeeds(silver.landed.spark, stage, {t: df.schema for t, df in staged.items()})


def write_gold(silver: SilverFeeds, lake: str, tables=G.GOLD_TABLES) -> DataFrame:
    """Write each gold table as Parquet and as CSV with a header, replacing
    the previous ones; a table whose inputs are all empty isn't built, and an
    earlier one is emptied."""
    spark = silver.landed.spark
    built = []
    for name in tables:
        if all(silver.is_empty(t) for t in GOLD_INPUTS[name]):
            if _exists(spark, f"{lake}/gold/{name}"):
                silver.gold(name).limit(0).write.mode("overwrite").parquet(f"{lake}/gold/{name}")
            continue
        silver.gold(name).write.mode("overwrite").parquet(f"{lake}/gold/{name}")
        stored = spark.read.parquet(f"{lake}/gold/{name}")
        export_csv(stored, f"{lake}/gold_csv/{name}")
        built.append(name)
    if not built:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{lake}/gold/{n}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count") for n in built])


def gold_build(spark: SparkSession, feed_dir: str, lake_dir: str | None = None, as_of=None) -> DataFrame:
    """Build and write the six gold tables from validated silver rows of the current feeds."""
    lake = lake_root(spark, lake_dir)
    current = LandedFeeds(spark, feed_dir).current()
    # Validated silver rows of the current feeds are staged once, so the six
    # gold tables read them instead of re-running the rules each.
    stage = f"{lake}/staging/gold_build-{uuid.uuid4().hex}"
    checked = V.CheckedFeeds(current, as_of=as_of, disabled=disabled_rules(spark, f"{lake}/rule_config"))
    return write_gold(stage_gold_inputs(SilverFeeds(current, checked), stage), lake)


def gold_table_totals(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Number of gold tables, their total rows and when they were last written
    (builds them first when the lake has none)."""
    lake = lake_root(spark, lake_dir)
    built = lambda: [t for t in G.GOLD_TABLES if _exists(spark, path := f"{lake}/gold/{t}") and not spark.read.parquet(path).isEmpty()]
    present = built()
    if not present:
        gold_build(spark, feed_dir, lake).collect()
        present = built()
    parts = [spark.read.parquet(f"{lake}/gold/{t}").select(F.col("_metadata.file_modification_time").alias("m"))
             for t in present]
    rows = reduce(DataFrame.unionByName, parts)
    return rows.agg(F.lit(len(present)).cast("int").alias("tables"), F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                    F.max("m").alias("last_written"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def gold_csv_export(spark: SparkSession, feed_dir: str, tables=None, lake_dir: str | None = None,
                    as_of=None) -> DataFrame:
    """Export chosen gold tables (and/or the validation summary) as CSV with a header."""
    from feedspark.plans.analytics_jobs import current_feeds
    lake = lake_root(spark, lake_dir)
    tables = list(tables) if tables else [*G.GOLD_TABLES, "validation_summary"]
    gold = [t for t in tables if t != "validation_summary"]
    silver = stage_gold_inputs(current_feeds(spark, feed_dir), f"{lake}/staging/gold_csv_export-{uuid.uuid4().hex}", gold) if gold else None
    rows = []
    for t in tables:
        if t == "validation_summary":
            df = V.validation_summary(V.CheckedFeeds(LandedFeeds(spark, feed_dir), as_of=as_of, disabled=disabled_rules(spark, f"{lake}/rule_config")))
        else:
            df = silver.gold(t)
        back = export_csv(df, f"{lake}/export/{t}")
        rows.append(back.agg(F.count(F.lit(1)).alias("rows_written"))
                    .select(F.lit(t).alias("table_name"), F.col("rows_written").cast("bigint"),
                            F.lit(",".join(df.columns)).alias("header")))
    return reduce(DataFrame.unionByName, rows)


def consistent_feed_export(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Publish each operator's current feed as CSV members (export/feeds/<table>/operator=..)
    that fail no critical rule; returns how many lines of each were left out, and why."""
    lake = lake_root(spark, lake_dir)
    stage = f"{lake}/staging/consistent-{uuid.uuid4().hex}"

    def store(lines: DataFrame, table: str) -> DataFrame:
        lines.write.parquet(f"{stage}/{table}")
        return spark.read.schema(lines.schema).parquet(f"{stage}/{table}")

    tables = drop_reasons(V.CheckedFeeds(LandedFeeds(spark, feed_dir).current()), store)
    for t, lines in tables.items():
        columns = MEMBER_COLUMNS[t]
        filled = F.array_compact(F.array(*[F.when(F.max(F.col(c).isNotNull()), F.lit(c)) for c in columns]))
        present = store(lines.groupBy("operator").agg(filled.alias("columns"), F.max("src_line").alias("last")), f"members/{t}")
        export_members(lines.where(F.col("dropped").isNull()), present.where(F.size("columns") > 0), f"{lake}/export/feeds/{t}")
    return drop_counts(tables)


# --------------------------------------------------------------- full run

def full_feed_run(spark: SparkSession, feed_dir: str, lake_dir: str | None = None, as_of=None,
                  auto_remediate: bool = True, rule_config: str | None = None) -> DataFrame:
    """Landing, validation, silver, gold, profiling, repair and monitoring in
    order for all operators; stops after landing when nothing landed.
    Returns one row per (step, table) with the rows written."""
    lake = lake_root(spark, lake_dir)
    steps: list[DataFrame] = []

    def record(step: str, counts: DataFrame) -> None:
        steps.append(counts.select(F.lit(step).alias("step"), "table_name", F.col("rows").cast("bigint")))

    landed = feed_landing(spark, feed_dir, lake)
    record("landing", landed.groupBy("table_name").agg(F.sum("row_count").alias("rows")))
    record("files skipped", lake_table(spark, "skipped_files", lake).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")))
    if landed.isEmpty():
        return reduce(DataFrame.unionByName, steps)
    bronze = bronze_feeds(spark, lake)
    checked = validate_and_store(spark, bronze, lake, as_of, rule_config or f"{lake}/rule_config")
    products = write_validation(checked, lake)
    for name, df in products.items():
        record("validation", df.agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name)))
    schemas = write_silver(SilverFeeds(bronze, checked), lake)
    record("silver", silver_report(spark, checked, lake).groupBy("table_name").agg(F.sum("silver_rows").alias("rows")))
    current = bronze.current_feeds()
    gold = write_gold(StoredSilverFeeds(spark, lake, schemas, current), lake)
    record("gold", gold.withColumnRenamed("row_count", "rows"))
    profile = write_profiles(bronze, checked, lake)
    record("profile", profile.agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit("column_profile")))
    if auto_remediate:
        log_df = write_remediation(Repairs(checked, stored_repairs(spark, lake)), lake)
        record("remediation", log_df.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")))
    alerts = write_monitoring(spark, bronze, checked, lake, as_of)
    record("monitoring", alerts.agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit("alerts")))
    return reduce(DataFrame.unionByName, steps)


def profile_run(spark: SparkSession, feed_dir: str, lake_dir: str | None = None, as_of=None) -> DataFrame:
    """Profile every member column of every landed table per feed; write the
    flat profile, one nested document per table and feed, and the table row
    counts; return the flat column profile."""
    lake = lake_root(spark, lake_dir)
    feeds = LandedFeeds(spark, feed_dir)
    return write_profiles(feeds, V.CheckedFeeds(feeds, as_of=as_of), lake)


def write_profiles(feeds: LandedFeeds, checked: V.CheckedFeeds, lake: str) -> DataFrame:
    """Flat profile (Parquet), one nested JSON document per table and feed,
    and the table row counts."""
    spark = feeds.spark
    long = reduce(DataFrame.unionByName, [P.long_values(feeds.lines(t), t) for t in TABLES])
    counts = P.value_counts(long)
    counts.write.mode("overwrite").parquet(f"{lake}/profile/value_counts")
    counts = spark.read.parquet(f"{lake}/profile/value_counts")
    profile = P.column_profile(counts)
    profile.write.mode("overwrite").parquet(f"{lake}/profile/column_profile")
    stats = P.numeric_column_stats(counts, F.col("count"))
    top = P.top_values(counts)
    issues = P.encoding_issues(long, P.table_lines({t: feeds.lines(t) for t in TABLES}))
    docs = P.nested_profile_documents(spark.read.parquet(f"{lake}/profile/column_profile"), stats, top, issues)
    docs.select("table_name", "document").write.mode("overwrite").partitionBy("table_name").text(f"{lake}/profile/documents")
    V.table_row_counts(checked).write.mode("overwrite").parquet(f"{lake}/profile/table_row_counts")
    return spark.read.parquet(f"{lake}/profile/column_profile")


def write_remediation(repairs: Repairs, lake: str) -> DataFrame:
    for name, r in repairs.results().items():
        write_partitioned(unchecked(r.table), f"{lake}/remediation/tables/{name}", ["ingestion_date"])
    return append_log(repairs.log(), lake)


def unchecked(df: DataFrame) -> DataFrame:
    """df without the columns that checking added."""
    return df.select(*[c for c in df.columns if not c.startswith("_") and c not in CHECK_COLUMNS])


def append_log(log_df: DataFrame, lake: str) -> DataFrame:
    """Add rows to the action log, and export the whole log as CSV; returns the rows as stored."""
    log_df = store_log(log_df, lake)
    log_df.write.mode("append").parquet(f"{lake}/remediation/log")
    export_csv(log_df.sparkSession.read.parquet(f"{lake}/remediation/log"), f"{lake}/remediation/log_csv")
    return log_df


def store_log(log_df: DataFrame, lake: str) -> DataFrame:
    """One run's log rows by themselves, so that repairs aren't worked out again for each use of them."""
    path = f"{lake}/staging/log-{uuid.uuid4().hex}"
    log_df.write.parquet(path)
    return log_df.sparkSession.read.schema(log_df.schema).parquet(path)


def stored_repairs(spark: SparkSession, lake: str) -> set[str]:
    """Rules whose repairs are switched on; none if repairs are off altogether."""
    states = switches(spark, f"{lake}/repair_config")
    return {code for code in M.REPAIRS if states.get(code, True)} if states.get(ALL, True) else set()


def remediation_run(spark: SparkSession, feed_dir: str, lake_dir: str | None = None, as_of=None, enabled: set[str] | None = None) -> DataFrame:
    """Apply repairs, write the repaired tables and add to the action log; returns
    this run's log rows.  Repairs are those of enabled, by default those switched on
    in the lake (remediation_rule_config); none gives no rows."""
    lake = lake_root(spark, lake_dir)
    enabled = stored_repairs(spark, lake) if enabled is None else set(enabled)
    checked = validate_and_store(spark, LandedFeeds(spark, feed_dir), lake, as_of, only=enabled)
    log_df = write_remediation(Repairs(checked, enabled), lake)
    return log_df.select("table_name", *M.LOG_COLUMNS, "remediation_timestamp")


def remediation_rule_config(spark: SparkSession, feed_dir: str, switch: str | None = None, enabled: bool | None = None,
                            lake_dir: str | None = None, as_of=None) -> DataFrame:
    """Switch one rule's repair, or ALL repairs, on or off for later runs, if one is given;
    returns every repair with its switch, the switch over all, and the lines it would meet."""
    path = f"{lake_root(spark, lake_dir)}/repair_config"
    if switch is not None and enabled is not None:
        if switch != ALL and switch not in M.REPAIRS:
            raise ValueError(f"no repair for {switch}")
        store_switch(spark, path, switch, enabled)
    states = switches(spark, path)
    repairs = spark.createDataFrame([(code, name, states.get(code, True), states.get(ALL, True)) for code, name in sorted(M.REPAIR_NAMES.items())],
                                    "rule_code string, repair string, enabled boolean, globally_enabled boolean")
    failing = V.CheckedFeeds(LandedFeeds(spark, feed_dir), as_of=as_of).violations(only=M.REPAIRS)
    found = failing.groupBy("rule_code").agg(F.count(F.lit(1)).alias("violations"))
    return repairs.join(F.broadcast(found), "rule_code", "left").withColumn("violations", F.coalesce("violations", F.lit(0)))


def manual_remediation(spark: SparkSession, feed_dir: str, rule_code: str = "ST-005", table_name: str | None = None,
                       operator: str | None = None, ingestion_date=None, src_line: int | None = None,
                       lake_dir: str | None = None) -> DataFrame:
    """Apply one rule's repair to one chosen line or to all of its violations: write
    the lines back to the repaired table, add to the action log, return the log rows."""
    lake, name = lake_root(spark, lake_dir), M.REPAIRED_COLUMNS[rule_code][0]
    repairs = Repairs(V.CheckedFeeds(LandedFeeds(spark, feed_dir)), {rule_code})
    log_df = repairs.log().where(F.col("rule_code") == rule_code)
    if table_name is not None and table_name != name:
        return log_df.limit(0).select(*M.LOG_COLUMNS)  # the rule has no lines there
    if src_line is not None:
        log_df = log_df.where((F.col("operator") == operator) & (F.col("ingestion_date") == F.lit(ingestion_date).cast("date"))
                              & (F.col("src_line") == src_line))
    added = M.ADDED_COLUMNS.get(name, {})
    path = f"{lake}/remediation/tables/{name}"
    if src_line is None and not _exists(spark, path):
        # All violations of lines as landed: that is what the repair itself returns.
        fixed = unchecked(repairs.results()[name].table)
        write_partitioned(fixed.withColumns({c: F.lit(v) for c, v in added.items() if c not in fixed.columns}), path, ["ingestion_date"])
        return append_log(log_df, lake).select(*M.LOG_COLUMNS)
    table = repairs.checked.feeds.lines(name).withColumns({c: F.lit(v) for c, v in added.items()})
    if _exists(spark, path):
        # Lines repaired before are the ones to go on from; feeds without any are taken as landed.
        stored = spark.read.schema(table.schema).parquet(path).fillna(added).select(*table.columns)
        table = stored.unionByName(table.join(F.broadcast(feeds_of(stored)), FEED_KEY, "left_anti"))
    chosen = log_df.select(*LINE_KEY).distinct()
    write_partitioned(M.repair_lines(table, repairs.results()[name].table, chosen, rule_code), path, ["ingestion_date"])
    return append_log(log_df, lake).select(*M.LOG_COLUMNS)


def record_metrics(feeds: LandedFeeds, checked: V.CheckedFeeds, lake: str) -> DataFrame:
    """Add the quality metrics of these feed versions to the stored series, in place
    of earlier ones of the same versions, and return them as stored."""
    metrics, path = V.quality_metrics(checked), f"{lake}/monitoring/quality_metrics"
    write_partitioned(metrics, path, PARTITIONS)
    versions = reduce(DataFrame.unionByName, [feeds_of(feeds.raw(t)) for t in TABLES]).distinct()
    return only_feeds(feeds.spark.read.schema(metrics.schema).parquet(path), versions).select(*metrics.columns)


def record_quality_metrics(spark: SparkSession, feed_dir: str, lake_dir: str | None = None, as_of=None) -> DataFrame:
    """Record the quality score and violation counts of every feed version."""
    feeds = LandedFeeds(spark, feed_dir)
    lake = lake_root(spark, lake_dir)
    return record_metrics(feeds, V.CheckedFeeds(feeds, as_of=as_of, disabled=disabled_rules(spark, f"{lake}/rule_config")), lake)


def monitoring_run(spark: SparkSession, feed_dir: str, lake_dir: str | None = None, as_of=None) -> DataFrame:
    """Record quality metrics, then replace the alerts table with the drift, count,
    staleness and schema alerts against previous versions; returns the alerts."""
    feeds = LandedFeeds(spark, feed_dir)
    lake = lake_root(spark, lake_dir)
    return write_monitoring(spark, feeds, V.CheckedFeeds(feeds, as_of=as_of, disabled=disabled_rules(spark, f"{lake}/rule_config")), lake, as_of)


def write_monitoring(spark: SparkSession, feeds: LandedFeeds, checked: V.CheckedFeeds, lake: str, as_of=None) -> DataFrame:
    """Append this run's quality metrics per feed version and replace the
    alerts table (also when there are no alerts)."""
    from feedspark.operators import monitor as N
    from feedspark.plans.quality_jobs import _line_counts, _presence
    stored = record_metrics(feeds, checked, lake)
    alerts = N.monitoring_alerts(
        N.quality_drift_alerts(stored), N.record_count_drift(_line_counts(feeds)),
        N.feed_staleness(SilverFeeds(feeds.current()).table("calendar"), as_of), N.schema_drift(_presence(feeds)))
    alerts.write.mode("overwrite").parquet(f"{lake}/monitoring/alerts")
    return spark.read.parquet(f"{lake}/monitoring/alerts")


# ------------------------------------------------------------ lake reads

LAKE_TABLES = {
    "violations": "validation/violations", "quarantine": "validation/quarantine", "validated": "validation/validated",
    "validation_summary": "validation/summary", "column_profile": "profile/column_profile",
    "table_row_counts": "profile/table_row_counts", "remediation_log": "remediation/log",
    "quality_metrics": "monitoring/quality_metrics", "alerts": "monitoring/alerts", "manifest": "bronze_manifest",
    "skipped_files": "bronze_manifest_skipped",
    **{t: f"gold/{t}" for t in G.GOLD_TABLES},
}


def lake_table(spark: SparkSession, name: str, lake_dir: str | None = None) -> DataFrame:
    """A table the full run wrote (gold tables, validation products, profile,
    remediation log, monitoring series and alerts) read back by name."""
    return spark.read.parquet(f"{lake_root(spark, lake_dir)}/{LAKE_TABLES[name]}")


def load_gold_tables(spark: SparkSession, lake_dir: str | None = None) -> dict[str, DataFrame]:
    """Every gold table present in the lake, by name."""
    lake = lake_root(spark, lake_dir)
    return {t: spark.read.parquet(f"{lake}/gold/{t}") for t in G.GOLD_TABLES if _exists(spark, f"{lake}/gold/{t}")}


def profile_of(spark: SparkSession, table: str, lake_dir: str | None = None) -> DataFrame:
    """The written column profile of one table, latest feed version of each operator."""
    prof = lake_table(spark, "column_profile", lake_dir).where(F.col("table_name") == table)
    latest = prof.groupBy("operator").agg(F.max("ingestion_date").alias("ingestion_date"))
    return prof.join(F.broadcast(latest), ["operator", "ingestion_date"], "left_semi")
