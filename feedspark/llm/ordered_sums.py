"""Positions and running sums over a whole table or over each group, without a
task that holds a whole group.

Rows carry an order value in [0, 1).  It is cut into about as many equal slices
as a slice has rows (the square root of the number of rows), each slice is
summed, the sums are accumulated, and a window runs inside the slices only.
So both the list of slices and each slice stay small at any size, also where
one group holds most rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def slices_for(rows: int) -> int:
    return max(1, math.isqrt(max(0, rows)))


def running_sum(df: DataFrame, out: str, amount: Column, group: str | None, position: str, ties: list[str], slices: int,
                summed: DataFrame | None = None) -> DataFrame:
    """df with out: the sum of amount over the rows of the same group up to and
    including this one, in the order of position (a double in [0, 1)), then ties.
    Null is a group like any other.  summed may hold fewer columns of the same
    rows, for a cheaper first pass."""
    cut = F.least(F.floor(F.col(position) * slices), F.lit(slices - 1)).cast("int")
    keys = [group] if group else []
    sums = (df if summed is None else summed).groupBy(*keys, cut.alias("_slice")).agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*[F.col(k).alias("_group") for k in keys], F.col("_slice").alias("_at"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    same = F.col("_slice") == F.col("_at")
    if group:
        same = same & F.col(group).eqNullSafe(F.col("_group"))
    inside = Window.partitionBy(*keys, "_slice").orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, 0)
    joined = df.withColumn("_slice", cut).join(starts, same)
    return joined.withColumn(out, F.col("_start") + F.sum(amount).over(inside)).drop("_slice", "_group", "_at", "_start")
