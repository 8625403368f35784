"""Vectors as blocks of rows, and the nearest results of many blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, key: str, vector: str, zeros: bool) -> DataFrame:
    """id and vector (array<double>) of the rows that can be compared: vectors that
    are null, empty or hold null or non-finite components are left out, zero
    vectors too unless zeros.  Of rows with the same key the smallest vector stays."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where((F.size(v) > 0) & finite & F.col("id").isNotNull())
    if not zeros:
        clean = clean.where(F.exists(v, lambda x: x != 0))
    return clean.groupBy("id").agg(F.min("vector").alias("vector"))


def as_rows(vectors: pa.Array) -> np.ndarray:
    """A matrix of vectors that all have one length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def by_length(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length of vectors, the places that have it, and their vectors as a matrix."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        places = np.flatnonzero(lengths == n)
        yield int(n), places, as_rows(vectors.take(pa.array(places)))


def drop_hidden_copies(ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Which rows a search for k results can return: of equal vectors, all at one
    score, only the k + 1 smallest ids can (one may be the query itself).  ids ascend."""
    _, copy_of = np.unique(rows, axis=0, return_inverse=True)
    order = np.argsort(copy_of.ravel(), kind="stable")
    grouped = copy_of.ravel()[order]
    nth = np.arange(len(ids)) - np.searchsorted(grouped, grouped)
    return np.sort(order[nth <= k])


def blocks(df: DataFrame, keys: list[str], pack: Callable[[np.ndarray, np.ndarray], bytes]) -> DataFrame:
    """One row per combination of keys with its ids and vectors, in the order of
    their ids, packed into a binary column `block`.  All vectors of a combination have one length."""

    @F.arrow_udf("binary")
    def packed(groups: pa.Array) -> pa.Array:
        ids, vectors = (groups.flatten().field(i) for i in (0, 1))
        ids = ids.to_numpy(zero_copy_only=False)
        ends = np.cumsum([0, *groups.value_lengths().to_pylist()])
        found = []
        for a, b in zip(ends, ends[1:], strict=False):
            order = np.argsort(ids[a:b])
            found.append(pack(ids[a:b][order], as_rows(vectors[a:b])[order]))
        return pa.array(found, pa.binary())

    return df.groupBy(*keys).agg(F.collect_list(F.struct("id", "vector")).alias("_group")).select(*keys, packed("_group").alias("block"))


def pack_rows(ids: np.ndarray, rows: np.ndarray) -> bytes:
    return np.int64(len(ids)).tobytes() + ids.tobytes() + rows.tobytes()


def unpack_rows(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int(np.frombuffer(block, np.int64, 1)[0])
    return np.frombuffer(block, np.int64, n, 8), np.frombuffer(block, np.float64, offset=8 + 8 * n).reshape(n, -1)


def best_k(found: DataFrame, order: Column, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k first results."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
