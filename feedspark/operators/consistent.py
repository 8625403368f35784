"""Feeds without critical faults: faulty lines go, and then what refers to nothing.

Critical rules only look from a line to the lines it refers to: from routes to
agencies, from trips to routes and services, from stop times to trips and stops.  So
one pass over the tables in this order, each looking at what is left of the tables
before it, ends where repeated rounds over all tables would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.operators.checks import with_presence
from feedspark.operators.rules import CRITICAL, RULES
from feedspark.operators.validation import CheckedFeeds
from feedspark.sources.landed import FEED_KEY

FAULTY, DANGLING = "faulty", "dangling"
#: Tables in an order in which each one refers to earlier ones only, by which columns.
REFERENCES: dict[str, dict[str, tuple[str, ...]]] = {
    "agency": {}, "stops": {}, "calendar": {}, "calendar_dates": {}, "shapes": {},
    "routes": {"agency_id": ("agency",)},
    "trips": {"route_id": ("routes",), "service_id": ("calendar", "calendar_dates")},
    "stop_times": {"trip_id": ("trips",), "stop_id": ("stops",)},
}


#: Rules that only ask whether what a stop time refers to exists, which is looked up here anyway.
LOOKED_UP = {"ST-001", "ST-002", "REF-002"}


def drop_reasons(checked: CheckedFeeds, store: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """The lines of every table with `dropped`: faulty if they fail a critical rule,
    dangling if all lines they refer to were dropped, null if they stay.

    A table that had no lines in a feed from the start isn't missed by lines that refer
    to it.  store writes rows under a name and returns them as stored, for later use."""
    critical = {r.code for r in RULES if r.severity == CRITICAL} - LOOKED_UP
    out: dict[str, DataFrame] = {}
    for table, references in REFERENCES.items():
        lines = checked.flags(table, critical)
        kept_columns = [c for c in lines.columns if not c.startswith("_") and c != "failed"]
        faulty, dangling = F.size("failed") > 0, F.lit(False)
        for i, (column, parents) in enumerate(references.items()):
            # Stored, so that their size is known: they are few, and lines needn't be shuffled to meet them.
            broken = store(broken_references(checked.feeds.raw(table), [out[p] for p in parents], column), f"broken/{table}/{column}")
            lines = lines.join(broken.withColumnRenamed("broken", f"_broken_{i}"), [*FEED_KEY, column], "left")
            lines = with_presence(lines, [out[p] for p in parents], f"_had_{i}")
            state = F.when(F.col(column).isNull(), FAULTY).otherwise(F.col(f"_broken_{i}"))
            had = F.col(f"_had_{i}").isNotNull()
            faulty, dangling = faulty | (had & state.eqNullSafe(FAULTY)), dangling | (had & state.eqNullSafe(DANGLING))
        reason = F.when(faulty, FAULTY).when(dangling, DANGLING)
        out[table] = store(lines.select(*kept_columns, reason.alias("dropped")), table)
    return out


def broken_references(lines: DataFrame, parents: Iterable[DataFrame], column: str) -> DataFrame:
    """The values of column, per feed, that no line of the parents has (broken is faulty),
    or only lines that were dropped (dangling)."""
    key = [*FEED_KEY, column]
    known = reduce(DataFrame.unionByName, [p.select(*key, F.col("dropped").isNull().alias("left")) for p in parents])
    known = known.groupBy(*key).agg(F.bool_or("left").alias("left"))
    asked = lines.select(*key).where(F.col(column).isNotNull()).distinct()
    return asked.join(known, key, "left").where(~F.coalesce("left", F.lit(False))).select(
        *key, F.when(F.col("left").isNull(), FAULTY).otherwise(DANGLING).alias("broken"))


def drop_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, operator, ingestion_date, lines, faulty, dangling and written of each feed."""
    counted = None
    for table, lines in tables.items():
        found = lines.groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("dropped") == FAULTY).alias("faulty"),
                                             F.count_if(F.col("dropped") == DANGLING).alias("dangling"), F.count_if(F.col("dropped").isNull()).alias("written"))
        found = found.select(F.lit(table).alias("table_name"), *FEED_KEY, "lines", "faulty", "dangling", "written")
        counted = found if counted is None else counted.unionByName(found)
    return counted
