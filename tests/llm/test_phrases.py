"""Collocations against a brute-force count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedspark.llm import phrases

UPPER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, least, most, kept, covered):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, most + 1):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in common.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in common.items()):
                continue
            score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:kept], 1)]
    return sorted(out)


def rows_of_words():
    rng = random.Random(4)
    common = ["the", "of", "New", "york", "Été", "city\x1c", "a", "B"]
    texts = [(None, None), ("en", ""), ("en", " \t "), ("en", ".,;"), ("xx", "once")]
    for i in range(400):
        words = [rng.choice(common) if rng.random() < 0.7 else f"w{rng.randint(0, 500)}" for _ in range(rng.randint(1, 60))]
        texts.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\r\n"]) for w in words)))
    return texts + [("en", "very much like that one " * 40)] + [("de", "Copy of the same old text, again")] * 30


@pytest.mark.parametrize("sample", [0.3, 1e-9])
def test_equals_brute_force_whatever_was_sampled(spark, sample):
    rows = rows_of_words()
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("f", F.lit("clashing")).repartition(3)
    found = phrases.collocations(docs, least=12, kept=50, sample=sample)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 12, 5, 50, 100)


def test_partly_covered_phrases_go_with_a_lower_share(spark):
    rows = rows_of_words()
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), least=10, most=3, kept=20, covered=30, sample=0.5)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10, 3, 20, 30)


def test_scores_beyond_64_bits_are_exact(spark):
    f = {"": 9_000_000_000_000_007, "a": 70_000_000_001, "b": 60_000_000_003, "a b": 50_000_000_007}
    counts = spark.createDataFrame([("en", p, n) for p, n in f.items()], "lang string, phrase string, f long")
    (row,) = phrases._scores(counts).collect()
    assert row.score == 1000 * f["a b"] * f[""] // (f["a"] * f["b"])


def test_empty_table_and_long_texts(spark):
    empty = phrases.collocations(spark.createDataFrame([], "lang string, text string"))
    assert empty.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and not empty.count()
    text = b"one two three four. " * 120_000 + b"x y " * 400_000 + b"!z"
    parts = list(phrases._cut(text))
    assert len(parts) > 3 and not {p[:1] for p in parts[1:-1]} & set(b".") and b"".join(parts).count(b"x") == 400_000
    docs = spark.createDataFrame([("en", text.decode())], "lang string, text string")
    found = {r.phrase: r.a for r in phrases.collocations(docs, least=100_000, covered=100).collect()}
    assert found["one two three four"] == 120_000 and found["x y x y x"] == 399_998
