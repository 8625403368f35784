"""Toxic passages: the scan against brute force, the model on made-up insults, odd tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedspark.llm import toxicity


def maximal_by_definition(scores):
    """Repeatedly take the best segment and go on left and right of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return maximal_by_definition(scores[:a]) + [(a, b, best[0])] + [(b + x, b + y, s) for x, y, s in maximal_by_definition(scores[b:])]


def test_scan_finds_all_maximal_segments():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.uniform(-2, 1.7) for _ in range(rng.randint(0, 14))]
        found = toxicity.segments(np.array(scores))
        want = maximal_by_definition(scores)
        assert [f[:2] for f in found] == [w[:2] for w in want] and np.allclose([f[2] for f in found], [w[2] for w in want])


@pytest.fixture(scope="module")
def corpus(spark):
    # Sentences made up for the test; "zounder", "zounding" and the like stand for insults.
    rng = random.Random(8)
    texts = []
    for i in range(900):
        words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(15, 120))]
        toxic = i % 6 == 0
        if toxic:
            for _ in range(2 + len(words) // 30):
                words[rng.randrange(len(words))] = rng.choice(["Zounder", "zounding", "zounds", "grumbot", "GRUMBOTS"])
        texts.append((i, " ".join(words), int(toxic)))
    copied = next(t for _, t, toxic in texts if toxic)
    return texts + [(1000 + i, copied + f" {i}", 1) for i in range(60)]


def test_model_finds_toxic_texts_and_their_passages(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string, label int").withColumn("toxic", F.lit("clashing"))
    labels = docs.select("doc_id", F.col("label").alias("toxic"))
    model = toxicity.train(docs, labels.where("doc_id % 5 != 0 or doc_id >= 1000").unionByName(labels.where("doc_id = 1")))
    new = spark.createDataFrame([(-1, "a new zounderish thing among mostly harmless words " * 2, 1), (-2, None, 0), (-3, "", 0), (-4, "aeon " * 300_000, 0)], "doc_id long, text string, label int")
    judged = docs.select("doc_id", "text", "label").where("doc_id % 5 = 0 and doc_id < 1000").unionByName(new)
    rows = judged.select("doc_id", "text", "label", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert sum((r.t.score >= 0.5) == bool(r.label) for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.t.score <= 1 for r in rows) and all((r.t.score >= 0.5) == bool(r.label) for r in rows if r.doc_id < 0)
    hits = [r.text[p.start:p.end].lower() for r in rows for p in r.t.passages]
    assert hits and all("zound" in h or "grumbot" in h for h in hits)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (1, "some text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    for known, texts in ((labels, docs), (labels.limit(0), docs), (labels, docs.limit(0))):
        model = toxicity.train(texts, known)
        scores = {r.s for r in docs.select(toxicity.toxicity(F.col("text"), model).score.alias("s")).collect()}
        assert len(scores) == 1 and 0 <= scores.pop() <= 1


def test_batches_with_one_kind_of_text(spark):
    docs = spark.createDataFrame([(i, f"text number {i} of a few") for i in range(12)], "doc_id long, text string")
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, 1)
    try:
        model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")))
    finally:
        spark.conf.set(name, usual)
    assert 0 < model.share < 0.5
