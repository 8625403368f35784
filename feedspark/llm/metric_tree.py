"""Exact top-k search by inner product in M-trees.

Vectors are dealt by their keys over trees of bounded size.  A tree is made of
pages: a node knows its pivot, the radius that covers everything below it and its
distance from the parent's pivot.  A search opens the nearest page first and stops
when no page can hold anything better.  The triangle inequality on stored
distances settles most entries without computing theirs.

Inner products become distances by one more component for each vector,
sqrt(M - |x|^2) with M the largest squared length, and zero for queries:
then |q - x|^2 = |q|^2 + M - 2 q.x, and the nearest vector has the largest product.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm.shared import stored, unit_hash
from feedspark.llm.vectors import best_k, blocks, drop_hidden_copies, pack_rows, unpack_rows, usable_vectors

PAGE = 128
#: Room for rounding in distances, as a share of the largest one.
SLACK = 1e-7


class MetricTree:
    """rows[first[n]:last[n]] are the entries of page n if it is a leaf, else
    pages first[n] to last[n] are its children.  away holds each entry's, above each
    page's, distance from the pivot of the page that holds it."""

    FIELDS = ("ids", "rows", "away", "pivots", "radius", "above", "first", "last", "leaf", "most")

    def __init__(self, **fields: np.ndarray):
        self.__dict__.update(fields)

    @classmethod
    def build(cls, ids: np.ndarray, rows: np.ndarray, most: float, page: int = PAGE) -> MetricTree:
        lengths = (rows * rows).sum(1)
        extra = np.sqrt(np.maximum(most - lengths, 0))
        full = np.column_stack([rows, extra])

        def distances(members: np.ndarray, pivot: int) -> np.ndarray:
            return np.sqrt(((full[members] - full[pivot]) ** 2).sum(1))

        order, away, nodes = [], [], []
        # (members, pivot, distance of the pivot from its parent's); children stand together, so pages are numbered level by level.
        level = [(np.arange(len(ids)), 0, 0.0)]
        while level:
            below = []
            for members, pivot, above in level:
                d = distances(members, pivot)
                if len(members) <= page:
                    start = len(order)
                    order.extend(members)
                    away.extend(d)
                    nodes.append((pivot, d.max(), above, start, len(order), True))
                    continue
                parts = cls._split(full, members, page)
                nodes.append((pivot, d.max(), above, len(below), len(below) + len(parts), False))
                below += [(part, p, float(distances(np.array([p]), pivot)[0])) for part, p in parts]
            base = len(nodes)
            for n in range(base - len(level), base):
                if not nodes[n][5]:
                    pivot, radius, above, a, b, _ = nodes[n]
                    nodes[n] = (pivot, radius, above, base + a, base + b, False)
            level = below
        pivot, radius, above, first, last, leaf = map(np.array, zip(*nodes, strict=True))
        return cls(ids=ids[order], rows=rows[order], away=np.array(away), pivots=rows[pivot], radius=radius, above=above,
                   first=first, last=last, leaf=leaf, most=np.array(most))

    @staticmethod
    def _split(full: np.ndarray, members: np.ndarray, page: int) -> list[tuple[np.ndarray, int]]:
        """Parts of members around pivots taken evenly from them, each member with its nearest pivot."""
        many = min(page, 2 * -(-len(members) // page))
        pivots = members[np.linspace(0, len(members) - 1, many).astype(int)]
        squares = (full[pivots] ** 2).sum(1)
        nearest = np.concatenate([(squares - 2 * full[members[i:i + 4096]] @ full[pivots].T).argmin(1) for i in range(0, len(members), 4096)])
        parts = [(members[nearest == i], int(p)) for i, p in enumerate(pivots)]
        parts = [(part, p) for part, p in parts if len(part)]
        if len(parts) == 1:  # all alike: any cut is as good
            return [(part, int(part[0])) for part in np.array_split(members, many) if len(part)]
        return parts

    def to_bytes(self) -> bytes:
        np.savez(out := io.BytesIO(), **{f: getattr(self, f) for f in self.FIELDS})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> MetricTree:
        with np.load(io.BytesIO(data)) as held:
            return cls(**{f: held[f] for f in cls.FIELDS})

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and products of the k rows with the largest products, ties to smaller ids, without the row called own."""
        ground = float(query @ query) + float(self.most)
        slack = SLACK * np.sqrt(ground) + 1e-9

        def distance(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            products = rows @ query
            return products, np.sqrt(np.maximum(ground - 2 * products, 0))

        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        reach = np.inf  # nothing beyond this distance can be among the k best
        start = float(distance(self.pivots[:1])[1][0])
        heap = [(0.0, 0, start)]
        while heap:
            bound, node, from_pivot = heapq.heappop(heap)
            if bound > reach + slack:
                break
            a, b = int(self.first[node]), int(self.last[node])
            if self.leaf[node]:
                maybe = np.flatnonzero(np.abs(from_pivot - self.away[a:b]) <= reach + slack) + a
                products, _ = distance(self.rows[maybe])
                ids = self.ids[maybe]
                if len(best) >= k:
                    keep = products >= best[-1]
                    products, ids = products[keep], ids[keep]
                products, ids = np.r_[best, products[ids != own]], np.r_[best_ids, ids[ids != own]]
                order = np.lexsort((ids, -products))[:k]
                best, best_ids = products[order], ids[order]
                if len(best) == k:
                    reach = float(np.sqrt(max(ground - 2 * best[-1], 0)))
            else:
                low = np.abs(from_pivot - self.above[a:b]) - self.radius[a:b]
                maybe = np.flatnonzero(low <= reach + slack) + a
                far = distance(self.pivots[maybe])[1]
                for n, d in zip(maybe.tolist(), far.tolist(), strict=True):
                    if (nearest := max(bound, d - self.radius[n])) <= reach + slack:
                        heapq.heappush(heap, (nearest, n, d))
        return best_ids, best


def _search_trees(k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, tree = None, None
        for batch in batches:
            for at, data, queries in zip(*(batch.column(i) for i in range(3)), strict=True):
                if at.as_py() != number:
                    number, tree = at.as_py(), MetricTree.from_bytes(data.as_py())
                ids, rows = unpack_rows(queries.as_py())
                found = [tree.search(q, int(i), k) for i, q in zip(ids, rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                     pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))], ["query_id", "vec_id", "score"])

    return searched


def top_products(vectors: DataFrame, every: int, k: int, *, key: str = "vec_id", vector: str = "embedding", scale: int = 256,
                 tree_rows: int = 8192, query_rows: int = 512) -> DataFrame:
    """query_id, rank, vec_id, score: for each row whose key is divisible by every,
    the k other rows with the largest inner products of floor(scale * component),
    ties to smaller ids.  Products below 2^53 are exact.

    Vectors that are null, empty or hold null or non-finite components take no part.
    Only vectors of one length are compared, so each length has trees and queries of its
    own.  Of rows with the same key the smallest vector counts.
    Each tree meets the queries in blocks; only k results a query and tree move on.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    clean = stored(usable_vectors(vectors, key, vector, zeros=True).select("id", whole.alias("vector")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    most = float(clean.agg(F.max(square)).first()[0] or 0)
    clean = clean.withColumn("length", F.size("vector"))
    # One row for each length, so at most as many as the longest vector has components.
    trees = F.broadcast(clean.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / tree_rows).alias("trees"),
                                                    F.ceil(F.count(F.lit(1)) / (every * query_rows)).alias("parts")))

    def plant(ids: np.ndarray, rows: np.ndarray) -> bytes:
        kept = drop_hidden_copies(ids, rows, k)
        return MetricTree.build(ids[kept], rows[kept], most).to_bytes()

    dealt = clean.join(trees, "length")
    part = lambda seed, n: F.floor(unit_hash(seed, F.col("id")) * F.col(n)).cast("int")
    planted = blocks(dealt.withColumn("tree", part(1, "trees")), ["length", "tree"], plant)
    queries = blocks(dealt.where(F.col("id") % every == 0).withColumn("part", part(2, "parts")), ["length", "trees", "part"], pack_rows)
    meeting = queries.select("length", F.explode(F.sequence(F.lit(0), F.col("trees").cast("int") - 1)).alias("tree"), F.col("block").alias("queries"))
    # Every tree takes a copy of all queries, which size estimates leave out: never broadcast them.
    found = (planted.join(meeting.hint("merge"), ["length", "tree"]).select(F.struct("length", "tree"), "block", "queries")
             .mapInArrow(_search_trees(k), "query_id long, vec_id long, score long"))
    return best_k(found, F.desc("score"), k)
