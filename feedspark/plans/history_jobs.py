"""The stored history of reference data, kept up to date as feed versions land."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.operators.history import ENTITY_IDS, PERIODS, entity_states, states_of, validity_periods
from feedspark.plans.analytics_jobs import SilverFeeds
from feedspark.plans.storage import cut_lineage, lake_root
from feedspark.plans.switches import read_or_empty
from feedspark.sources.bronze import write_partitioned
from feedspark.sources.landed import FEED_KEY, TABLES, LandedFeeds, feeds_of


def reference_data_history(spark: SparkSession, feed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Bring newly landed versions into the history and return all periods in which an
    agency, route or stop stayed the same.

    Only versions that the history doesn't hold yet are read, older ones that were
    filled in later too.  The periods of their operators are taken apart into versions
    and put together anew; those of other operators stay as they are.  Each landing
    folder has a history of its own, partitioned by operator."""
    path = f"{lake_root(spark, lake_dir)}/reference_history/{hashlib.sha1(feed_dir.rstrip('/').encode()).hexdigest()[:12]}"
    landed = LandedFeeds(spark, feed_dir)
    stored = read_or_empty(spark, path, PERIODS)
    known = stored.select("operator", F.explode("dates").alias("ingestion_date")).distinct()
    found = reduce(DataFrame.unionByName, [feeds_of(landed.raw(t)) for t in TABLES]).distinct()
    feeds = cut_lineage(found.join(known.withColumn("known", F.lit(True)), FEED_KEY, "full"))
    new = feeds.where(F.col("known").isNull()).select(*FEED_KEY)
    if not new.isEmpty():
        silver = SilverFeeds(landed.restricted(new))
        touched = F.broadcast(new.select("operator").distinct())
        states = [entity_states(silver.table(t), t) for t in ENTITY_IDS] + [states_of(stored.join(touched, "operator", "left_semi"))]
        periods = validity_periods(reduce(DataFrame.unionByName, states), feeds.select(*FEED_KEY))
        # Computed in full before the partitions that it was read from are replaced.
        write_partitioned(cut_lineage(periods.select(*stored.columns)), path, ["operator"])
    return read_or_empty(spark, path, PERIODS).select(
        "table_name", "operator", "entity_id", "valid_from", "valid_to", F.size("dates").cast("bigint").alias("versions"), "changed_columns")
