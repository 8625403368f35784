"""Helpers that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.plans.storage import checkpoint_root


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """df written to a new folder under the cluster's checkpoint folder and read
    back.  This cuts the lineage and survives lost executors."""
    path = f"{checkpoint_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_arrow_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of at most `rows` from now on in this session.
    Executors and their workers hold several batches at a time, so this bounds their memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)


def unused_name(df: DataFrame, name: str) -> str:
    """name, with underscores put before it until no column of df is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def unit_hash(seed: int, *cols: Column) -> Column:
    """A seeded pseudo-random double in [0, 1) that depends on the columns only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))
