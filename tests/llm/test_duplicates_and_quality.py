"""SimHash groups against brute force, and the quality model on held-out texts made here."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from feedspark.llm import quality_gam, simhash_anchors


def plain_fingerprint(text, shingle=3):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(fps, bits):
    parent = list(range(len(fps)))
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(fps)):
        for j in range(i):
            if bin((fps[i] ^ fps[j]) & (2**64 - 1)).count("1") <= bits:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(fps))]


def test_every_close_pair_meets_at_an_anchor():
    rng = np.random.default_rng(1)
    a = rng.integers(-2**63, 2**63, 4000)
    flips = np.zeros(4000, np.int64)
    for _ in range(3):
        flips |= np.int64(1) << rng.integers(0, 64, 4000)
    x, y = simhash_anchors.anchors(a), simhash_anchors.anchors(a ^ flips)
    assert all(set(p) & set(q) for p, q in zip(x.tolist(), y.tolist()))


def test_groups_of_close_fingerprints(spark):
    rng = random.Random(2)
    fps = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    for _ in range(400):  # chains and dense groups
        f = rng.choice(fps[:30] + fps[-30:])
        for b in rng.sample(range(64), rng.randint(0, 4)):
            f ^= -2**63 if b == 63 else 1 << b
        fps.append(f)
    links = simhash_anchors.close_fingerprints(spark.createDataFrame([(f,) for f in set(fps)], "fp long"))
    roots = {r.node: r.root for r in simhash_anchors.component_roots(links).collect()}
    want = plain_components(fps, 3)
    got = [roots.get(f, f) for f in fps]
    assert len(set(want)) == len(set(got)) == len(set(zip(want, got)))


def test_documents_keep_one_of_each_group(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    long = [word() for _ in range(900)]
    near = long[:450] + ["changed"] + long[451:]
    texts = [" ".join(long), " ".join(near).upper(), " ".join(long), "Short one", "short  ONE", None, "", "é \t ü", *(" ".join(word() for _ in range(30)) for _ in range(30))]
    rows = [(i + 10, t, "mine", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, fp string, component_id int")
    found = simhash_anchors.near_duplicates(docs).collect()
    fps = {i + 10: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert len(found) == len(rows) + 1 and all(r.fp == fps[r.doc_id] for r in found)
    want = dict(zip(fps, plain_components(list(fps.values()), 3)))
    assert {r.doc_id: r.component_id - 10 for r in found} == want
    kept = simhash_anchors.first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*(i for i, c in want.items() if c + 10 == i), 10])
    assert simhash_anchors.near_duplicates(docs.limit(0)).count() == 0


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(5)  # made-up prose, and junk made from it
    def text(good):
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(5, 80))]
        return " ".join(words).capitalize() + "." if good else " ".join(w + rng.choice(["%%", "$$", "|"]) for w in words)
    made = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in made] + [(900, None), (901, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in made if i % 5] + [(900, None), (None, 1), (901, 7)], "doc_id long, quality int")
    model = quality_gam.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality_gam.quality_score(F.col("text"), model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in made if i % 5 == 0]) > 0.97
    empty = quality_gam.train(docs, labels.limit(0))
    assert docs.select(quality_gam.quality_score(F.col("text"), empty).alias("s")).distinct().count() == 1


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.random((4000, 2)), np.zeros((4000, 2))])
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_gam.fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert ((quality_gam.fit(x[:3000], y[:3000], pairs=0).scores(x[3000:]) > 0.5) == y[3000:]).mean() < 0.7
