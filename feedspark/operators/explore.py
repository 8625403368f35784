"""Exploration queries: table browsing and column summaries.

Summaries over many columns unpivot them into a long frame and aggregate
once, instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from feedspark.operators.percentiles import counted_percentiles, counted_values, exact_moments
from feedspark.sources.landed import FEED_KEY, LINE_KEY


def _long(df: DataFrame, table: str, columns: Sequence[str], cast: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value"))
                            for c in columns])).alias("kv"),
    ).select("table_name", "kv.column_name", "kv.value")


def column_type_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark type name, non-null and null counts."""
    parts = []
    for t, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in df.columns])
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        parts.append(counts.select(
            F.explode(F.array(*[
                F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                         F.col(c).alias("non_null"), (F.col("_rows") - F.col(c)).alias("nulls"))
                for c in df.columns])).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def missing_value_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns with missing values: count and percentage of the table's rows
    (2 decimals, halves away from zero), most missing first."""
    s = column_type_summary(tables).withColumn("_rows", F.col("non_null") + F.col("nulls"))
    return (
        s.where(F.col("nulls") > 0)
        .select("table_name", "column_name", F.col("nulls").cast("bigint").alias("missing_count"),
                F.round(F.lit(100.0) * F.col("nulls") / F.col("_rows"), 2).alias("missing_pct"))
    )


def numeric_describe(tables: dict[str, DataFrame], exclude: Iterable[str] = ("src_line",)) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of every numeric column."""
    parts = []
    for t, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in set(exclude)]
        if cols:
            parts.append(_long(df, t, cols, "double"))
    long = reduce(DataFrame.unionByName, parts)
    key = ["table_name", "column_name"]
    counted = counted_values(long, key)
    names = counted.select(*key).distinct()
    stats = exact_moments(counted, key)
    quartiles = counted_percentiles(counted, key, [0.25, 0.5, 0.75]).withColumnRenamed("p", "q")
    out = names.join(stats, key, "left").join(quartiles, key, "left")
    return out.select(
        "table_name", "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def categorical_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct count, most frequent value (ties to the smallest) and its count
    for every text column."""
    parts = []
    for t, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if cols:
            parts.append(_long(df, t, cols, "string"))
    long = reduce(DataFrame.unionByName, parts)
    names = long.select("table_name", "column_name").distinct()
    counts = long.where(F.col("value").isNotNull()).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value"))).alias("m"),
    )
    out = names.join(per_col, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.col("m.value").alias("mode"), F.coalesce(F.col("m.n"), F.lit(0)).cast("bigint").alias("mode_count"),
    )


def numeric_histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of a numeric column; empty bins included."""
    v = values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.count(F.lit(1)).alias("n"))
    nb = F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins))
    bounds = bounds.where(F.col("n") > 0).withColumn("nb", nb)
    spark = values.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # Bounds are one row: carried to every value and bin by a broadcast join
    # on a constant key.
    b = F.broadcast(bounds.withColumn("_k", F.lit(1)))
    idx = F.when(F.col("x") >= F.col("hi"), F.col("nb") - 1).otherwise(
        F.floor(F.col("nb") * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))))
    idx = F.when(F.col("lo") == F.col("hi"), F.lit(0)).otherwise(idx)
    counts = (
        v.withColumn("_k", F.lit(1)).join(b, "_k")
        .select(idx.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    )
    grid = all_bins.withColumn("_k", F.lit(1)).join(b, "_k").where(F.col("bin") < F.col("nb"))
    width = (F.col("hi") - F.col("lo")) / F.col("nb")
    return (
        grid.join(counts, "bin", "left")
        .select("bin", (F.col("lo") + F.col("bin") * width).alias("lower"),
                (F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
                F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def ad_hoc_filter(df: DataFrame, in_set: tuple[str, Sequence] | None = None,
                  contains: tuple[str, str] | None = None,
                  value_range: tuple[str, float | None, float | None] | None = None) -> DataFrame:
    """Rows matching every given condition; key columns only."""
    if in_set is not None:
        c, values = in_set
        df = df.where(F.col(c).cast("string").isin(*[str(v) for v in values]))
    if contains is not None:
        c, text = contains
        df = df.where(F.coalesce(F.lower(F.col(c).cast("string")).contains(text.lower()), F.lit(False)))
    if value_range is not None:
        c, low, high = value_range
        x = F.col(c).cast("double")
        cond = x.isNotNull()
        if low is not None:
            cond = cond & (x >= low)
        if high is not None:
            cond = cond & (x <= high)
        df = df.where(cond)
    return df.select(*LINE_KEY)


def table_page(lines: DataFrame, offset: int = 0, limit: int = 100, operator: str | None = None) -> DataFrame:
    """One page of distinct lines in file order with positions and the total."""
    if operator is not None:
        lines = lines.where(F.col("operator") == operator)
    order = [F.col(c).asc() for c in LINE_KEY]
    page = lines.select(*LINE_KEY).orderBy(*order).offset(offset).limit(limit)
    ranked = page.select((F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint").alias("position"),
                         *LINE_KEY, F.lit(None).cast("bigint").alias("total_lines"))
    total = lines.agg(F.count(F.lit(1)).cast("bigint").alias("total_lines")).select(
        *[F.lit(None).cast(t).alias(c) for c, t in ranked.dtypes if c != "total_lines"], "total_lines")
    return (
        ranked.unionByName(total)
        .withColumn("total_lines", F.max("total_lines").over(Window.partitionBy()))
        .where(F.col("position").isNotNull())
    )


def duplicate_line_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows as stored versus distinct rows per table and feed."""
    parts = []
    for t, df in raw.items():
        total = df.groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("total_rows"))
        distinct = df.distinct().groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(total.join(distinct, FEED_KEY).withColumn("table_name", F.lit(t)))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", *FEED_KEY, F.col("total_rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
                      (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"))


def row_cap_sample(lines: dict[str, DataFrame], n: int = 300000) -> DataFrame:
    """First n distinct lines of each given table in file order."""
    parts = [df.select(F.lit(t).alias("table_name"), *LINE_KEY).orderBy(*LINE_KEY).limit(n) for t, df in lines.items()]
    return reduce(DataFrame.unionByName, parts)


def latest_feed_snapshot(raw: Iterable[DataFrame]) -> DataFrame:
    """Per operator: current feed, when it landed, versions landed, and
    whether an older version landed after it."""
    per_feed = reduce(DataFrame.unionByName, [
        df.groupBy(*FEED_KEY).agg(F.max("ingestion_timestamp").alias("landed")) for df in raw
    ]).groupBy(*FEED_KEY).agg(F.max("landed").alias("landed"))
    per_op = per_feed.groupBy("operator").agg(
        F.max_by(F.struct("ingestion_date", "landed"), "ingestion_date").alias("cur"),
        F.count(F.lit(1)).alias("versions"),
    )
    older_late = (
        per_feed.join(per_op, "operator")
        .where(F.col("ingestion_date") < F.col("cur.ingestion_date"))
        .groupBy("operator").agg(F.max(F.col("landed") > F.col("cur.landed")).alias("late"))
    )
    return per_op.join(older_late, "operator", "left").select(
        "operator", F.col("cur.ingestion_date").alias("ingestion_date"), F.col("cur.landed").alias("landed_at"),
        F.col("versions").cast("bigint"), F.coalesce("late", F.lit(False)).alias("late"),
    )


def null_mask(lines: DataFrame, n: int = 100) -> DataFrame:
    """For the first n lines in file order, whether each member column is null."""
    from feedspark.sources.landed import member_columns

    first = lines.orderBy(*LINE_KEY).limit(n)
    return first.select(*LINE_KEY, *[F.col(c).isNull().alias(c) for c in member_columns(lines)])
