"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in a seeded shuffled order, up to `repeats` times
over.  A copy's virtual finish time is its source's running size divided by the
source's target, so sources advance in step with their targets.  All copies in
the order of their finish times are the mix; it ends where the total budget is
reached.  Since a source is taken in its shuffled order, the end of the mix is
one place in each source's queue, and documents meet a table with one row per
source instead of being sorted themselves.  Everything is built-in DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.llm.ordered_sums import running_sum, slices_for
from feedspark.llm.shared import stored, unit_hash, unused_name

#: Words are what stands between the white space of ASCII.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], repeats: int) -> DataFrame:
    """source, source_size and target for a table of source and source_size.

    Sources in the order of their names by code point, null last, weigh
    weights[0], weights[1], ..., repeating.  They share the sum of all sizes by
    weight.  No target exceeds repeats times the source's size; what is cut off
    there is shared by the others, again by weight, until none is above.
    The two windows see one row per source.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (number % len(weights) + 1).cast("int")))
    most = F.col("source_size") * float(repeats)
    # With the sources that fill up first in front, a water level is right at the
    # first source that it doesn't fill.
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    levels = (weighed.withColumn("fills_at", most / F.col("weight"))
              .withColumns({"full": F.coalesce(F.sum(most).over(before), F.lit(0.0)), "weight_before": F.coalesce(F.sum("weight").over(before), F.lit(0.0))}))
    total = weighed.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    level = (F.lit(float(total["size"] or 0)) - F.col("full")) / (F.lit(total["weight"] or 1.0) - F.col("weight_before"))
    found = levels.select("fills_at", level.alias("level")).where("level <= fills_at").agg(F.min_by("level", "fills_at")).first()[0]
    return weighed.select("source", "source_size", F.least(most, F.col("weight") * float(found or 0.0)).alias("target"))


def mix_sources(docs: DataFrame, size: Column, *, key: str = "doc_id", source: str = "source", weights: tuple[float, ...] = (1, 2, 3),
                repeats: int = 3, seed: int = 17, copies: str = "copies") -> DataFrame:
    """docs with source_size, target and copies: how often the mix takes the row.

    These columns take other names (underscores in front) where docs has such
    columns already; see unused_name.  A null source is a source of its own, a
    source without any size takes nothing, rows repeated under one key are taken
    together, a null key queues like any other.  The same rows give the same mix
    again however they are partitioned.
    """
    place = unit_hash(seed, F.col(key))
    queue = stored(docs.select(F.col(source).alias("source"), place.alias("place"), size.cast("long").alias("size")), "queue")
    targets = stored(source_targets(queue.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats), "targets")
    slices = slices_for(queue.count())
    queued = running_sum(queue, "reached", F.col("size"), "source", "place", ["size"], slices)
    named = targets.select(F.col("source").alias("_of"), "source_size", "target").where("target > 0")
    finish = (F.col("epoch") * F.col("source_size") + F.col("reached")) / F.col("target")
    # The mix ends near time 1, when every source reaches its target.
    times = stored(queued.join(named, F.col("source").eqNullSafe(F.col("_of")))
                   .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
                   .withColumn("half_time", finish / 2).where("half_time < 1")
                   .select("source", "place", "size", "epoch", "half_time"), "finish-times")
    budget = queue.agg(F.sum("size")).first()[0] or 0
    mixed = running_sum(times, "total", F.col("size"), None, "half_time", ["source", "epoch", "place", "size"], slices)
    ends = mixed.where(F.col("total") <= budget).agg(F.max("half_time")).first()[0]
    last = (times.where(F.col("half_time") <= F.lit(ends).cast("double")).groupBy(F.col("source").alias("_at"))
            .agg(F.max(F.struct("epoch", "place")).alias("_last")))
    names = {n: unused_name(docs, n) for n in ("source_size", "target", copies)}
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("_at")), "left").select(
        F.col("source").alias("_mix_source"), F.col("source_size").alias(names["source_size"]), F.col("target").alias(names["target"]), "_last")
    # As a table, the plan has a known size: Spark broadcasts it if it is small, and documents aren't shuffled by source.
    plan = stored(plan, "mixing-plan")
    taken = F.coalesce(F.col("_last.epoch") + (place <= F.col("_last.place")).cast("int"), F.lit(0))
    return (docs.join(plan, F.col(source).eqNullSafe(F.col("_mix_source")), "left").withColumn(names[copies], taken)
            .drop("_mix_source", "_last"))
