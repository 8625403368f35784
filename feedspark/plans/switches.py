"""Stored switches: which rules and repairs are on.

Every change adds one row to a small log in the lake, and the last row of a name
counts.  A row is written whole or not at all, so a failed update changes nothing, and
other switches can't be lost with it.  What was never switched is on.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "rule_code string, enabled boolean, change bigint"
#: The name of the switch over all repairs.
ALL = "ALL"


def read_or_empty(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame:
    """The rows stored at path, none if nothing was stored yet.  Any other failure is raised."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def switches(spark: SparkSession, path: str) -> dict[str, bool]:
    """The state of every name that was ever switched."""
    log = read_or_empty(spark, path, SCHEMA, "json")
    last = log.groupBy("rule_code").agg(F.max_by("enabled", F.coalesce("change", F.lit(0))).alias("enabled"))
    return {r.rule_code: bool(r.enabled) for r in last.collect()}


def switched_off(spark: SparkSession, path: str) -> set[str]:
    return {name for name, on in switches(spark, path).items() if not on}


def store_switch(spark: SparkSession, path: str, name: str, enabled: bool) -> None:
    """Store the state of one switch."""
    last = read_or_empty(spark, path, SCHEMA, "json").agg(F.max("change")).first()[0] or 0
    spark.createDataFrame([(name, enabled, last + 1)], SCHEMA).coalesce(1).write.mode("append").json(path)
