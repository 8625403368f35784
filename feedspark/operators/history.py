"""Validity periods of agencies, routes and stops across feed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from feedspark.sources.landed import FEED_KEY

ENTITY = ["table_name", "operator", "entity_id"]
#: Silver tables with a history, and their ids.
ENTITY_IDS = {"agency": "agency_id", "routes": "route_id", "stops": "stop_id"}
ATTRIBUTES = "attributes array<struct<name: string, value: string>>"
#: A stored period: dates are the versions in it.
PERIODS = (f"table_name string, entity_id string, valid_from date, valid_to date, dates array<date>, changed_columns array<string>, {ATTRIBUTES}, "
           "operator string")


def entity_states(silver: DataFrame, table: str) -> DataFrame:
    """What each version says about each entity of a silver table: its attributes by name, as text."""
    key = ENTITY_IDS[table]
    # Adding zero makes minus zero and zero the same text.
    text = {f.name: (F.col(f.name) + F.lit(0).cast(f.dataType) if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)).cast("string")
            for f in silver.schema if f.name not in (*FEED_KEY, key, "src_line")}
    return silver.select(F.lit(table).alias("table_name"), "operator", F.col(key).alias("entity_id"), "ingestion_date",
                         F.array(*[F.struct(F.lit(n).alias("name"), text[n].alias("value")) for n in sorted(text)]).alias("attributes"))


def states_of(periods: DataFrame) -> DataFrame:
    """The states that periods were made from."""
    return periods.select(*ENTITY, F.explode("dates").alias("ingestion_date"), "attributes")


def validity_periods(states: DataFrame, feeds: DataFrame) -> DataFrame:
    """The longest runs of successive versions that hold an entity with equal attributes.

    feeds lists every (operator, ingestion_date) once; it tells which versions follow each other."""
    by_date = Window.partitionBy("operator").orderBy("ingestion_date")
    versions = feeds.select(*FEED_KEY, F.row_number().over(by_date).alias("version"), F.lead("ingestion_date").over(by_date).alias("next_date"))
    entity = Window.partitionBy(*ENTITY).orderBy("version")
    follows = F.coalesce(F.lag("version").over(entity) == F.col("version") - 1, F.lit(False))
    seen = states.join(F.broadcast(versions), FEED_KEY).withColumn("before", F.when(follows, F.lag("attributes").over(entity)))
    starts = ~F.col("before").eqNullSafe(F.col("attributes"))
    runs = seen.withColumn("starts", starts).withColumn("run", F.sum(F.col("starts").cast("int")).over(entity))
    changed = F.transform(F.filter(F.arrays_zip(F.col("attributes").alias("now"), F.col("before").alias("was")),
                                   lambda x: ~x["now"]["value"].eqNullSafe(x["was"]["value"])), lambda x: x["now"]["name"])
    runs = runs.withColumn("changed", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
    return runs.groupBy(*ENTITY, "run").agg(
        F.min("ingestion_date").alias("valid_from"), F.max_by("next_date", "version").alias("valid_to"),
        F.sort_array(F.collect_list("ingestion_date")).alias("dates"), F.min_by("changed", "version").alias("changed_columns"),
        F.min_by("attributes", "version").alias("attributes")).drop("run")
