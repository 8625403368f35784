"""Sharding by proportional stratified interleaving.

Rows are shuffled within each source by a seeded hash and ranked; a row's
fractional rank says how far through its source it comes.  Sorted by that rank,
every stretch of the table holds the sources in the proportions of the whole,
so cutting the order into equal parts gives shards of the same mixture, whose
row counts differ by one at most.  Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm.ordered_sums import running_sum, slices_for
from feedspark.llm.shared import stored, unit_hash


def stratified_shards(docs: DataFrame, shards: int, *, key: str = "doc_id", source: str = "source", seed: int = 11,
                      carry: dict | None = None) -> DataFrame:
    """One row per row of docs: key, source, the carried columns, shard (from 0)
    and slot (gapless from 0 within the shard).

    carry maps names to columns to take along.  A null source is a source of its
    own, repeated rows each get a slot, an empty table gives an empty result.
    The same rows get the same shards and slots again however they are partitioned.
    """
    carry = carry or {}
    slices = slices_for(rows := docs.count())
    shuffled = unit_hash(seed, F.col(key)).alias("_place")
    narrow = docs.select(F.col(key), F.col(source), shuffled)
    ties = [key, *carry]
    one = F.lit(1)
    ranked = running_sum(docs.select(F.col(key), F.col(source), shuffled, *[c.alias(n) for n, c in carry.items()]),
                         "_rank", one, source, "_place", ties, slices, summed=narrow)
    sizes = stored(docs.groupBy(F.col(source).alias("_of")).agg(F.count(one).alias("_rows")), "source-sizes")
    spread = ranked.join(sizes, F.col(source).eqNullSafe(F.col("_of"))).select(
        key, source, *carry, ((F.col("_rank") - 0.5) / F.col("_rows")).alias("_place"))
    placed = running_sum(stored(spread, "ranked"), "_order", one, None, "_place", [source, *ties], slices)
    # Shard s begins at row ceil(s * rows / shards).
    return (placed.withColumn("shard", F.expr(f"cast((_order - 1) * {shards} div {max(rows, 1)} as int)"))
            .select(key, source, *carry, "shard", F.expr(f"_order - 1 - (shard * {rows}L + {shards - 1}) div {shards}").alias("slot")))
