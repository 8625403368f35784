"""Vector searches against brute force, with crowded, equal and unusable vectors."""

import math

import numpy as np
import pytest

from feedspark.llm import metric_tree, multi_index


def rows():
    rng = np.random.default_rng(7)
    made = [(i, rng.normal(size=12).tolist()) for i in range(1500)]
    made += [(1500 + i, made[3][1]) for i in range(600)]  # one vector many times
    made += [(i, [round(x) / 2 for x in v]) for i, v in [(2100 + j, rng.normal(size=12)) for j in range(300)]]  # ties
    return made + [(5000, None), (5010, [0.0] * 12), (5020, [math.nan] * 12), (5030, [math.inf] + [0.0] * 11), (5040, [None] + [1.0] * 11), (5050, [1.0]), (5060, []), (None, [1.0] * 12)]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(i, v, 1.0) for i, v in rows()], "vec_id long, embedding array<double>, score double")


def usable(zeros):
    return {i: v for i, v in rows() if i is not None and v and len(v) == 12 and all(x is not None and math.isfinite(x) for x in v) and (zeros or any(v))}


def test_tree_search_is_exact(vectors):
    held = usable(True)
    ids = np.array(sorted(held))
    x = np.floor(256 * np.array([held[i] for i in ids])).astype(np.int64)
    found = metric_tree.top_products(vectors, every=50, k=5, tree_rows=700, query_rows=10).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = [i for i in ids if i % 50 == 0]
    assert sorted(got) == queries
    for q in queries:
        products = x @ x[np.searchsorted(ids, q)]
        order = [j for j in np.lexsort((ids, -products)) if ids[j] != q][:5]
        assert got[q] == [(ids[j], products[j]) for j in order]


def test_tree_skips_most_distances():
    rng = np.random.default_rng(1)
    centres = rng.integers(-2000, 2000, (40, 8))
    x = (centres[rng.integers(0, 40, 6000)] + rng.integers(-9, 9, (6000, 8))).astype(float)
    tree = metric_tree.MetricTree.build(np.arange(6000), x, float((x * x).sum(1).max()))
    assert (tree.last - tree.first).max() <= metric_tree.PAGE
    assert sorted(tree.ids.tolist()) == list(range(6000))
    again = metric_tree.MetricTree.from_bytes(tree.to_bytes())
    assert again.search(x[0], 0, 5)[0].tolist() == [j for j in np.lexsort((np.arange(6000), -(x @ x[0]))) if j][:5]


def test_multi_index_finds_nine_of_ten(vectors):
    held = usable(False)
    ids = np.array(sorted(held))
    x = np.array([held[i] for i in ids])
    found = multi_index.near_neighbours(vectors, every=20, k=10, cells=8, block_rows=100, query_rows=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    right = 0
    queries = [i for i in ids if i % 20 == 0]
    for q in queries:
        d = np.sqrt(((x - x[np.searchsorted(ids, q)]) ** 2).sum(1))
        right += len({i for i, _ in got[q]} & {ids[j] for j in [j for j in np.lexsort((ids, d)) if ids[j] != q][:10]})
        assert all(i != q and s == pytest.approx(d[np.searchsorted(ids, i)], abs=1e-12) for i, s in got[q])
        assert [s for _, s in got[q]] == sorted(s for _, s in got[q]) and len(got[q]) == 10
    assert right / len(queries) / 10 >= 0.9


def test_cells_come_in_the_order_of_summed_distances():
    a, b = np.array([3.0, 1.0, 2.0]), np.array([0.5, 9.0, 0.1, 4.0])
    sums = (a[:, None] + b).ravel()
    assert multi_index.visited_cells(a, b, np.ones(12), 12) == np.argsort(sums).tolist()
    assert multi_index.visited_cells(a, b, np.r_[np.zeros(4), np.ones(8)], 2) == [c for c in np.argsort(sums) if c >= 4][:2]


def test_no_vectors_and_one(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for search in (metric_tree.top_products, multi_index.near_neighbours):
        assert search(one, every=1, k=3).count() == 0
        assert search(one.limit(0), every=1, k=3).count() == 0
        two = search(one.unionByName(spark.createDataFrame([(7, [0.0, 1.0])], one.schema)), every=7, k=3).collect()
        assert {(r.query_id, r.rank, r.vec_id) for r in two} == {(0, 1, 7), (7, 1, 0)}


def test_vectors_of_each_length_are_searched_by_themselves(spark):
    rng = np.random.default_rng(5)
    made = {i: rng.normal(size=(8, 3, 1)[i % 3]).tolist() for i in range(600)}
    df = spark.createDataFrame(list(made.items()), "vec_id long, embedding array<double>")
    near = multi_index.near_neighbours(df, every=20, k=4, cells=3, share=1.0, block_rows=50).collect()
    products = metric_tree.top_products(df, every=20, k=4, tree_rows=70, query_rows=3).collect()
    for q in range(0, 600, 20):
        others = [i for i in made if i != q and i % 3 == q % 3]
        x = np.array([made[i] for i in others])
        far = np.sqrt(((x - made[q]) ** 2).sum(1))
        assert [r.vec_id for r in sorted(near, key=lambda r: r["rank"]) if r.query_id == q] == [others[j] for j in np.lexsort((others, far))[:4]]
        score = np.floor(256 * x) @ np.floor(256 * np.array(made[q]))
        assert [(r.vec_id, r.score) for r in sorted(products, key=lambda r: r["rank"]) if r.query_id == q] == [(others[j], score[j]) for j in np.lexsort((others, -score))[:4]]


def test_queries_for_many_trees_are_not_broadcast(vectors):
    found = metric_tree.top_products(vectors, every=50, k=5, tree_rows=700)
    assert "SortMergeJoin [length" in found._jdf.queryExecution().executedPlan().toString()
