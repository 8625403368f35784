"""Reading feeds as published: whole CSV files held as text, one row per file.

Records are found by a pattern that steps over quoted fields, so line breaks,
commas and doubled quotes inside quotes never end one.  The records of all files are
then spread over the cluster before their fields are taken apart, so one very large
member file is only ever cut into records by a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.sources.landed import FEED_KEY, LANDING_COLUMNS, MEMBER_COLUMNS, TABLES

#: Text up to the next line end outside quotes.  The quantifiers never give back, so long records need no stack.
_RECORD = r'[^"\n]*+(?:"[^"]*+"[^"\n]*+)*+'
#: A field, quoted or not, after the comma before it.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def published_files(files: DataFrame) -> DataFrame:
    """Each member file once, with table_name and whether it came whole: a file
    shorter than its published size was cut off in transfer.  Other files are left out."""
    members = files.withColumn("table_name", F.regexp_extract("file_name", r"^(\w+)\.txt$", 1)).where(F.col("table_name").isin(*TABLES))
    one = members.dropDuplicates(["table_name", *FEED_KEY])
    return one.withColumn("whole", F.octet_length("content") == F.col("file_size"))


def _fields(record: Column) -> Column:
    """The fields of one record as text: quotes around them go, doubled ones become one."""
    plain = lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
                             F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), plain)


def records(files: DataFrame) -> DataFrame:
    """One row for each record after a file's header: table_name, the landing columns
    and record, a map from each header column to the record's text.

    src_line counts records from 1 for the header; blank lines don't count.  Fields left
    out at a record's end are empty text.  Of header columns with one name the first counts."""
    content = F.when(F.col("content").startswith("﻿"), F.substring(F.col("content"), F.lit(2), F.length("content"))).otherwise(F.col("content"))
    found = F.filter(F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0)), lambda r: ~r.isin("", "\r"))
    cut = files.select("table_name", *FEED_KEY, "ingestion_timestamp", found.alias("found"))
    cut = cut.select("table_name", *FEED_KEY, "ingestion_timestamp", F.get("found", F.lit(0)).alias("first"), F.posexplode("found").alias("line", "text"))
    spread = cut.where(F.col("line") > 0).hint("rebalance", *FEED_KEY)
    without_end = lambda c: F.regexp_replace(c, r"\r\z", "")
    parsed = spread.select("table_name", *FEED_KEY, "ingestion_timestamp", (F.col("line") + 1).cast("bigint").alias("src_line"),
                           _fields(without_end("first")).alias("header"), _fields(without_end("text")).alias("fields"))
    value = lambda name: F.coalesce(F.get("fields", (F.array_position("header", name) - 1).cast("int")), F.lit(""))
    names = F.array_distinct("header")
    return parsed.select("table_name", *LANDING_COLUMNS, F.map_from_arrays(names, F.transform(names, value)).alias("record"))


def as_member_lines(found: DataFrame, table: str) -> DataFrame:
    """Records of one member in its own columns; what stands in other columns goes into the map other_fields.
    A column that a file lacks is null."""
    members = MEMBER_COLUMNS[table]
    others = F.map_filter("record", lambda name, _: ~name.isin(*members))
    return found.select(*[F.col("record").getItem(c).alias(c) for c in members], others.alias("other_fields"), *LANDING_COLUMNS)


def as_records(lines: DataFrame, table: str) -> DataFrame:
    """The reverse of as_member_lines: one map of all columns that the line's file had."""
    members = F.create_map(*[x for c in MEMBER_COLUMNS[table] for x in (F.lit(c), F.col(c))])
    return lines.select(F.lit(table).alias("table_name"), *LANDING_COLUMNS,
                        F.map_concat(F.map_filter(members, lambda _, text: text.isNotNull()), "other_fields").alias("record"))


def union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
