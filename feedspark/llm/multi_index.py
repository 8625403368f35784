"""Approximate nearest neighbours with an inverted multi-index.

The two halves of the vectors are quantised separately, each with its own list of
centroids; a cell of the index is a pair of centroids.  A query visits cells in the
order of their summed distances, which a heap gives one after the other without
sorting all pairs, until it has seen its share of the rows.  The rows of these
cells are reranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm.shared import stored, unit_hash
from feedspark.llm.vectors import best_k, blocks, by_length, drop_hidden_copies, pack_rows, unpack_rows, usable_vectors


def centroids(rows: np.ndarray, many: int, rounds: int = 12) -> np.ndarray:
    """k-means, started from rows taken evenly from the sample.  Rows without components have one centroid."""
    if not rows.size:
        return np.zeros((1, rows.shape[1]))
    distinct = np.unique(rows, axis=0)
    many = min(many, len(distinct))
    shuffled = distinct[np.random.default_rng(3).permutation(len(distinct))]
    found = shuffled[:many].copy()
    for _ in range(rounds):
        own = nearest(rows, found)
        held = np.bincount(own, minlength=many)
        sums = np.stack([np.bincount(own, rows[:, j], many) for j in range(rows.shape[1])], 1)
        found[held > 0] = sums[held > 0] / held[held > 0, None]
    return found


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, for comparing centres only."""
    return (rows * rows).sum(1)[:, None] + (centres * centres).sum(1) - 2 * rows @ centres.T


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return distances(rows, centres).argmin(1)


def visited_cells(first: np.ndarray, second: np.ndarray, weights: np.ndarray, enough: float) -> list[int]:
    """Cells by ascending first[i] + second[j] until their weights reach enough.
    Cells without rows are passed over."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    x, y, w = first[a].tolist(), second[b].tolist(), weights.reshape(len(a), len(b))[np.ix_(a, b)].tolist()
    heap, cells, seen = [(x[0] + y[0], 0, 0)], [], 0.0
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        if w[i][j]:
            cells.append(int(a[i]) * len(b) + int(b[j]))
            seen += w[i][j]
        # Each pair is reached once: along its row, or down the first column.
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
    return cells


def closest(query: np.ndarray, own: int, ids: np.ndarray, rows: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k rows nearest to query, with exact distances.  rough holds their squared
    distances up to rounding; whatever may be among the k nearest is measured anew."""
    rough = np.where(ids == own, np.inf, rough)
    if len(ids) > k:
        limit = np.partition(rough, k - 1)[k - 1]
        chosen = np.flatnonzero(rough <= limit + 1e-9 * (1 + abs(limit) + float(query @ query)))
    else:
        chosen = np.arange(len(ids))
    chosen = chosen[ids[chosen] != own]
    exact = np.sqrt(((rows[chosen] - query) ** 2).sum(1))
    order = np.lexsort((ids[chosen], exact))[:k]
    return ids[chosen][order], exact[order]


def _rerank(k: int):
    def reranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for held, asked in zip(batch.column(0), batch.column(1), strict=True):
                (ids, rows), (query_ids, queries) = unpack_rows(held.as_py()), unpack_rows(asked.as_py())
                rough = distances(queries, rows)
                found += [(int(i), *closest(q, int(i), ids, rows, r, k)) for i, q, r in zip(query_ids, queries, rough, strict=True)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))], ["query_id", "vec_id", "score"])

    return reranked


def near_neighbours(vectors: DataFrame, every: int, k: int, *, key: str = "vec_id", vector: str = "embedding", cells: int = 32,
                    share: float = 0.65, sample: int = 20_000, block_rows: int = 4096, query_rows: int = 512) -> DataFrame:
    """query_id, rank, vec_id, score: for each row whose key is divisible by every,
    the k nearest other rows found, by Euclidean distance, ties to smaller ids.

    `cells` centroids for each half are learnt from about `sample` rows, drawn by a
    seeded hash; every row is indexed.  share is the share of rows that a query
    visits, k + 1 at least: more gives better recall.  A crowded cell counts towards it as four
    average ones at most, so it can't end a search by itself; its rows are all
    compared, in blocks.  Vectors that are null, zero, or hold null or non-finite
    components take no part.  Only vectors of one length are compared: each length has
    centroids and cells of its own.  Of rows with the same key the smallest vector counts.
    """
    clean = stored(usable_vectors(vectors, key, vector, zeros=False), "vectors")
    clean = clean.withColumn("length", F.size("vector"))
    # One row for each length, so at most as many as the longest vector has components.
    sizes = clean.groupBy("length").agg(F.count(F.lit(1)).alias("rows"))
    lengths = [r.length for r in sizes.orderBy("length").collect()]
    drawn = (clean.join(F.broadcast(sizes), "length").where(unit_hash(9, F.col("id")) < sample / F.col("rows"))
             .orderBy("id").select("vector").toArrow()["vector"].combine_chunks())
    seen = {n: x for n, _, x in by_length(drawn)}
    books, first, total = {}, {}, 0
    for n in lengths:
        x, half = seen.get(n, np.zeros((1, n))), (n + 1) // 2
        books[n], first[n] = (centroids(x[:, :half], cells), centroids(x[:, half:], cells)), total
        total += len(books[n][0]) * len(books[n][1])

    def from_centroids(measure: Callable, n: int, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = (n + 1) // 2
        return measure(x[:, :half], books[n][0]), measure(x[:, half:], books[n][1])

    @F.arrow_udf("int")
    def cell_of(column: pa.Array) -> pa.Array:
        found = np.zeros(len(column), np.int32)
        for n, places, x in by_length(column):
            a, b = from_centroids(nearest, n, x)
            found[places] = first[n] + a * len(books[n][1]) + b
        return pa.array(found)

    indexed = stored(clean.withColumn("cell", cell_of("vector")), "indexed-vectors")
    held = np.zeros(total)
    for cell, n in indexed.groupBy("cell").count().collect():
        held[cell] = n
    weights = {}
    for n in lengths:
        own = held[first[n]:first[n] + len(books[n][0]) * len(books[n][1])]
        weights[n] = np.minimum(own, 4 * own.sum() / max(1, np.count_nonzero(own)))

    @F.arrow_udf("array<int>")
    def cells_for(column: pa.Array) -> pa.Array:
        found = [None] * len(column)
        for n, places, x in by_length(column):
            enough = max(share * weights[n].sum(), k + 1)
            for place, a, b in zip(places, *from_centroids(distances, n, x), strict=True):
                found[place] = [first[n] + cell for cell in visited_cells(a, b, weights[n], enough)]
        return pa.array(found, pa.list_(pa.int32()))

    # As many parts for each cell as its rows fill blocks.
    parts = F.element_at(F.array(*[F.lit(int(n)) for n in -(-held // block_rows)]), F.col("cell") + 1) if held.any() else F.lit(1)
    part = lambda seed, n: F.floor(unit_hash(seed, F.col("id")) * n).cast("int")

    def page(ids: np.ndarray, x: np.ndarray) -> bytes:
        kept = drop_hidden_copies(ids, x, k)
        return pack_rows(ids[kept], x[kept])

    pages = blocks(indexed.withColumn("part", part(1, parts)), ["cell", "part"], page)
    asked = clean.where(F.col("id") % every == 0).select("id", "vector", F.explode(cells_for("vector")).alias("cell"))
    queries = blocks(asked.withColumn("part", part(2, -(-int(held.sum()) // (every * query_rows)) or 1)), ["cell", "part"], pack_rows)
    found = (pages.select("cell", F.col("block").alias("page")).join(queries.select("cell", F.col("block").alias("asked")), "cell")
             .select("page", "asked").mapInArrow(_rerank(k), "query_id long, vec_id long, score double"))
    return best_k(found, F.asc("score"), k)
