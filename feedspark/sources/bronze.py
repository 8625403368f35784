"""Landing raw feed members as bronze tables, and CSV exports.

Bronze tables are Parquet datasets partitioned by operator and
ingestion_date.  Writes use dynamic partition overwrite, so landing a feed
again replaces only that feed's partition and a rerun gives the same
content.
"""

from __future__ import annotations

import logging
import re
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from feedspark.sources.landed import (
    FEED_KEY, LINE_KEY, MEMBER_COLUMNS, distinct_lines, feeds_of, only_feeds, table_path, with_member_columns,
)

log = logging.getLogger(__name__)

LANDING_SCHEMA = [
    StructField("operator", StringType()),
    StructField("ingestion_date", DateType()),
    StructField("ingestion_timestamp", TimestampType()),
    StructField("src_line", LongType()),
]
SKIPPED_COLUMNS = "table_name string, file string, reason string"


def declared_schema(table: str) -> StructType:
    """All member columns as text, plus the typed landing columns."""
    return StructType([StructField(c, StringType()) for c in MEMBER_COLUMNS[table]] + LANDING_SCHEMA)


def read_if_present(spark: SparkSession, path: str, table: str) -> DataFrame | None:
    """The rows of one member at path with the declared all-text schema, or None
    when there is nothing at path."""
    try:
        return spark.read.schema(declared_schema(table)).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def unreadable_file(exc: Exception) -> tuple[str, str] | None:
    """The file whose content made a job fail, and what is wrong with it; None
    when the job failed for another reason."""
    cause = getattr(exc, "_origin", None) or getattr(exc, "java_exception", None)
    while cause is not None:
        found = re.match(r"\[FAILED_READ_FILE\.(?!FILE_NOT_EXIST)", cause.getMessage() or "")
        if found:
            reason = cause.getCause() or cause
            # As in _metadata.file_path, where an empty authority is left out.
            return re.sub(r"^(\w+:)///", r"\1/", cause.getMessageParameters()["path"]), reason.toString()
        cause = cause.getCause()
    return None


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], compression: str = "snappy") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", compression)
     .partitionBy(*partition_cols).parquet(path))


def replace_table(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """Write df as the whole table at path and return it as stored.  A feed that
    has no rows any more leaves none behind."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_cols).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_bronze(spark: SparkSession, bronze_dir: str, table: str, operator: str | None = None,
                ingestion_date=None) -> DataFrame:
    """Bronze rows of one table, optionally for one operator and date (the
    filters prune partitions)."""
    df = spark.read.schema(declared_schema(table)).parquet(f"{bronze_dir}/{table}")
    if operator is not None:
        df = df.where(F.col("operator") == operator)
    if ingestion_date is not None:
        df = df.where(F.col("ingestion_date") == F.lit(ingestion_date).cast("date"))
    return df


def manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and feed: distinct lines and member columns non-null on some line."""
    parts = []
    for t, df in tables.items():
        cols = MEMBER_COLUMNS[t]
        agg = df.groupBy(*FEED_KEY).agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.max(F.col(c).isNotNull().cast("int")).alias(c) for c in cols],
        )
        parts.append(agg.select(
            F.lit(t).alias("table_name"), *FEED_KEY, F.col("row_count").cast("bigint"),
            reduce(lambda a, b: a + b, [F.col(c) for c in cols]).cast("int").alias("column_count"),
        ))
    return reduce(DataFrame.unionByName, parts)


def land_member(df: DataFrame, bronze_dir: str, table: str) -> tuple[bool, dict[str, str]]:
    """Land the readable files of one member.  Returns whether any line landed
    from them, and what is wrong with each of the other files.

    A failed write changes nothing, so it is repeated without the file that made
    it fail; what fails for another reason is raised.  Lines that whole files no
    longer give for their feeds stay as they landed earlier."""
    path, skipped = f"{bronze_dir}/{table}", {}
    earlier = read_if_present(df.sparkSession, path, table)
    while True:
        whole = df.where(~F.col("_metadata.file_path").isin(*skipped)) if skipped else df
        lines = distinct_lines(whole)
        if skipped and earlier is not None:
            lines = lines.unionByName(only_feeds(earlier, feeds_of(whole)).join(lines, LINE_KEY, "left_anti"))
        try:
            write_partitioned(lines, path, FEED_KEY)
            return not skipped or not whole.isEmpty(), skipped
        except Exception as exc:
            found = unreadable_file(exc)
            if found is None or found[0] in skipped:
                raise
            log.warning("skipping unreadable file %s of member %s: %s", found[0], table, found[1])
            skipped[found[0]] = found[1]


def land_feeds(spark: SparkSession, source: str, bronze_dir: str,
               tables=tuple(MEMBER_COLUMNS)) -> tuple[dict[str, DataFrame], DataFrame]:
    """Land every readable file: one copy of each line, partitioned by operator
    and ingestion_date.  Returns the bronze tables of the members that landed, and
    what was skipped (table_name, file, reason).  A member that never landed has an
    empty bronze table."""
    landed, skipped = {}, []
    for t in tables:
        df = read_if_present(spark, table_path(source, t), t)
        if df is None:
            log.warning("skipping member %s: nothing at %s", t, table_path(source, t))
            skipped.append((t, table_path(source, t), "no such member"))
            write_partitioned(spark.createDataFrame([], declared_schema(t)), f"{bronze_dir}/{t}", FEED_KEY)
            continue
        found, damaged = land_member(df, bronze_dir, t)
        skipped += [(t, file, reason) for file, reason in damaged.items()]
        if found:
            landed[t] = read_bronze(spark, bronze_dir, t)
    return landed, spark.createDataFrame(skipped, SKIPPED_COLUMNS)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write df as one CSV folder with a header line, replacing an earlier
    export, and return what was written read back as text."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return df.sparkSession.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


#: Line numbers that one file of an exported member spans.
LINES_PER_FILE = 500_000


def export_members(lines: DataFrame, present: DataFrame, path: str) -> None:
    """Write one table's lines as CSV members, one folder for each operator, replacing the earlier export.

    present has a row for each operator with columns, the names of its member's columns, and
    last, its greatest src_line.  Operators with the same columns are written together, under
    that header, in file order."""
    spark = lines.sparkSession
    # Each part of a member has a place of its own, so that nothing need be sampled to put lines in order.
    parts = F.floor(F.coalesce("last", F.lit(0)) / LINES_PER_FILE) + 1
    placed = present.withColumn("_first", F.sum(parts).over(Window.partitionBy("columns").orderBy("operator")) - parts)
    headers = present.groupBy("columns").agg(F.sum(parts).alias("parts")).collect()
    mode = "overwrite"
    for header, count in sorted(headers):
        same = placed.where(F.col("columns") == F.array(*map(F.lit, header))).select("operator", "_first")
        place = F.col("_first") + F.floor(F.coalesce("src_line", F.lit(0)) / LINES_PER_FILE)
        ordered = lines.select(*header, "operator", "src_line").join(F.broadcast(same), "operator").repartitionById(count, place.cast("int"))
        # The writer needs each operator's rows together; src_line keeps them in file order.
        (ordered.sortWithinPartitions("operator", "src_line").drop("src_line", "_first").write.mode(mode).partitionBy("operator")
         .options(header=True, escape='"', emptyValue="", nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
        mode = "append"
    if not headers:
        spark.createDataFrame([], lines.schema).write.mode("overwrite").csv(path)


def read_member_csv(spark: SparkSession, path: str, table: str, operator: str, ingestion_date,
                    ingestion_timestamp) -> DataFrame:
    """One feed member published as CSV text (header line first), read with
    the declared all-text schema and landing columns added.  src_line is the
    line number in the file (header = 1), assigned in file order by a
    distributed zipWithIndex; empty fields read as empty text, not null."""
    members = MEMBER_COLUMNS[table]
    # No inference: every column is read as text.  The CSV reader returns
    # empty fields as null; a column the header names is text, so its empty
    # fields become empty strings again, while a column the header lacks
    # stays null.
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    raw = with_member_columns(raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw.columns]), table)
    schema = StructType([*raw.schema.fields, StructField("src_line", LongType())])
    numbered = spark.createDataFrame(raw.rdd.zipWithIndex().map(lambda r: (*r[0], r[1] + 2)), schema)
    return numbered.select(
        *members,
        F.lit(operator).alias("operator"), F.lit(ingestion_date).cast("date").alias("ingestion_date"),
        F.lit(ingestion_timestamp).cast("timestamp").alias("ingestion_timestamp"), "src_line",
    )
