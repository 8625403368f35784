"""URL filtering, sharding and mixing against plain Python versions."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from feedspark.llm import host_reputation, mixing, stratified_shards

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def test_longest_rule_and_parts_of_urls(spark):
    urls = ["http://A.Example.NET/en/1?x#y", "https://example.net/de", "ftp://x.org/fr/", "x.org/fr/", None, "", "http://notexample.net/en/", "http://h?q=http://b/", "a://b.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    none = spark.createDataFrame([], "page_id long, bad int")
    rows = {r.page_id: r for r in host_reputation.filter_urls(pages, none, RULES).collect()}
    assert [(rows[i].host, rows[i].path) for i in range(9)] == [
        ("a.example.net", "/en/1"), ("example.net", "/de"), ("x.org", "/fr/"), ("", ""), ("", ""), ("", ""), ("notexample.net", "/en/"), ("h", ""), ("b.net", "")]
    # The path of the last url is empty, so no rule's path starts it.
    assert [rows[i].rule for i in range(9)] == ["example.net/en/", "net/", "org/fr/", None, None, None, "net/", None, None]
    assert all(r.verdict == "allow" for i, r in rows.items() if r.rule is None)


def test_reputation_blocks_bad_hosts_and_shrinks_small_ones(spark):
    pages, labels = [], []
    for host, labelled, bad in (("bad.one.com", 60, 57), ("new.one.com", 0, 0), ("small.two.com", 1, 1), ("good.two.com", 80, 2), ("also.three.org", 50, 3)):
        for n in range(max(labelled, 1)):
            pages.append((len(pages), f"http://{host}/{n}"))
            if n < labelled:
                labels.append((len(pages) - 1, int(n < bad)))
    labels += [(None, 1), (0, None), (10**6, 1)]
    found = host_reputation.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad int"), {})
    verdicts = {r.host: r for r in found.collect()}
    assert {h for h, r in verdicts.items() if r.verdict == "block"} == {"bad.one.com", "new.one.com"}
    assert verdicts["good.two.com"].bad_share < verdicts["small.two.com"].bad_share < 0.9
    # A host without labels inherits its domain's estimate, with more doubt.
    assert verdicts["new.one.com"].bad_low < verdicts["bad.one.com"].bad_low


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size string")


def made_rows():
    rng = random.Random(4)
    rows = [(i, rng.choice(["hot"] * 5 + ["b", "é", None]), " ".join("w" * rng.randint(1, 4) for _ in range(rng.choice([1, 5, 60]))), "x") for i in range(700)]
    return [*rows, (700, "b", None, "x"), (701, "b", "", "x"), (702, "lone", "one", "x"), (5, *rows[5][1:]), (None, "b", "two words", None)]


def test_shards_are_equal_and_hold_the_mixture(spark):
    rows = made_rows()
    found = stratified_shards.stratified_shards(documents(spark, rows), 7).collect()
    assert len(found) == len(rows)
    by_shard = Counter(r.shard for r in found)
    assert set(by_shard) == set(range(7)) and max(by_shard.values()) - min(by_shard.values()) <= 1
    for shard, n in by_shard.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    for source, n in Counter(r[1] for r in rows).items():
        assert all(abs(sum(r.shard == s and r.source == source for r in found) - n / 7) <= 2 for s in range(7))
    again = stratified_shards.stratified_shards(documents(spark, rows).repartition(5), 7).collect()
    assert Counter(again) == Counter(found)
    assert stratified_shards.stratified_shards(documents(spark, []), 7).count() == 0


def plain_targets(sizes, weights=(1, 2, 3), repeats=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        level = (total - sum(repeats * sizes[s] for s in full)) / (sum(weight[s] for s in names if s not in full) or 1)
        over = {s for s in names if s not in full and weight[s] * level > repeats * sizes[s]}
        if not over:
            return {s: repeats * sizes[s] if s in full else weight[s] * level for s in names}
        full |= over


def test_mix_reaches_its_targets(spark):
    rows = made_rows()
    size = mixing.word_count(F.col("text"))
    found = mixing.mix_sources(documents(spark, rows), size).withColumn("words", size).collect()
    assert len(found) == len(rows) and found[0]["size"] in ("x", None)
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in found]
    assert words == [r.words for r in found]
    sizes = Counter()
    for r, n in zip(found, words):
        sizes[r.source] += n
    targets = plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 and 0 <= r.copies <= 3
    taken = Counter()
    for r, n in zip(found, words):
        taken[r.source] += n * r.copies
    assert all(abs(taken[s] - targets[s]) <= 120 for s in sizes)
    assert abs(sum(taken.values()) - sum(sizes.values())) <= 60 * len(sizes)
    again = mixing.mix_sources(documents(spark, rows).repartition(6), size).collect()
    assert Counter((r.doc_id, r.copies) for r in again) == Counter((r.doc_id, r.copies) for r in found)


def test_mix_of_nothing_and_of_empty_texts(spark):
    size = mixing.word_count(F.col("text"))
    assert mixing.mix_sources(documents(spark, []), size).count() == 0
    assert [r.copies for r in mixing.mix_sources(documents(spark, [(1, "a", "", None), (2, None, None, None)]), size).collect()] == [0, 0]


def test_word_pattern_counts_like_python(spark):
    texts = ["a\u00a0b c", "\x1ca \x0b b", " ", "a" * 5000, "ü\tü"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(mixing.word_count(F.col("t"))).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts]
