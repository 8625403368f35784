"""Token ids and counts against the tokenizers library; training files read back."""

import glob
import hashlib
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedspark.llm import bpe, token_counts, training_order, words

ODD = ["", None, " ", "Hello, WORLD's \t\nend", "<|endoftext|> a<|startoftext|>b <|endof text|>", "ΣΑΣ İstanbul ǅ ﬁ", "e\u0301 \u0301x \u00a0y\u2003z\x1cq\x85w",
       "日本語テキスト 🙂🙂👩‍👩‍👧", "a" * 3000, "!?" * 900, "x1y22 3.14e-9 don't I'LL", "\U00010d50 \u1c89", "\ufffd\x00\x7f", "<" * 40, "<<|endoftext|>", "ªº²½ÀÉ'T ñandú\xad x\x85y", "Ĳ ŉ ǆ İİ", "q\u0308\u0323 \u1e69"]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    letters = "etaoinshrdlu ETA  \n.,'-é漢🙂1\u0301ſß<|>"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(300)]


def test_ids_counts_and_decoding(spark, path, texts):
    plain = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    ids = docs.select("i", bpe.encode_texts(spark, F.col("text"), path).alias("ids"), token_counts.token_count(spark, F.col("text"), path).alias("n"))
    ids = ids.join(docs.select("i", bpe.encoding_digests(spark, F.col("text"), path).alias("d")), "i")
    for r in ids.select("*", bpe.decode_ids(spark, F.col("ids"), path).alias("back"), bpe.id_count(F.col("ids")).alias("m")).collect():
        want = plain.encode(texts[r.i] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want, texts[r.i]
        assert (r.d.n_tokens, r.d.ids_sha256, r.d.decoded_sha256) == (len(want), hashlib.sha256(r.ids).hexdigest(), hashlib.sha256(r.back.encode()).hexdigest())
        assert r.n == r.m == len(want) and r.back == plain.decode(want, skip_special_tokens=False)


def test_forced_boundaries_cut_words(path):
    encoder = bpe.encoder(words.read_tokenizer(path))
    word = "qzxqjqvvkqzj" * 30
    assert "".join(encoder.fragments(word)) == word and len(encoder.fragments(word)) > 30
    assert np.frombuffer(encoder.encode([word.encode()])[0], "<u4").tolist() == Tokenizer.from_file(path).encode(word, add_special_tokens=False).ids


def test_long_texts_are_cut_at_white_space(path):
    text = b" ".join([b"abc"] * 50 + [b"x" * 300] + [b"de\nf"] * 50)
    batches = list(words.balanced_batches([text, None, b"g"], 40))
    assert all(sum(len(p) for _, p in b) <= 40 or len(b) == 1 for b in batches)
    pieces = [p for b in batches for p in b]
    assert b"".join(p for i, p in pieces if i == 0) == text and pieces[-2:] == [(1, b""), (2, b"g")]
    small = words.WordCache(lambda new: [len(w) for w in new], most=3)
    for group in ([b"a", b"bb"], [b"ccc", b"a", b"dddd"]):
        small.learn([group])
        assert [small[w] for w in group] == [len(w) for w in group]


def test_permutation_is_one_to_one_and_goes_back():
    for size in (1, 2, 5, 1000, 4097):
        slots = training_order.permuted(np.arange(size), size, 99)
        assert sorted(slots) == list(range(size))
        assert training_order.permuted(slots, size, 99, back=True).tolist() == list(range(size))
    assert training_order.permuted(np.arange(1000), 1000, 1).tolist() != training_order.permuted(np.arange(1000), 1000, 2).tolist()


def test_training_files_hold_every_token_at_its_place(spark, path, texts, scratch_dir):
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string")
    out = os.path.join(scratch_dir, "order")
    index = training_order.write_training_order(docs, out, path, length=16, shard_rows=100).collect()
    slots = sorted({r.slot for r in index})
    assert slots == list(range(len(slots)))
    plain, found, held = Tokenizer.from_file(path), {}, {}
    for shard in {r.shard for r in index}:
        (file,) = glob.glob(f"{out}/shard={shard}/part-*")
        data = open(file, "rb").read()
        for r in (r for r in index if r.shard == shard):
            assert r.slot // 100 == shard and r.offset // 36 == r.slot % 100
            found.setdefault((r.doc_id, r.part), []).append(np.frombuffer(data, "<u2", r.n_tokens, r.offset).tolist())
            held[r.slot] = held.get(r.slot, 0) + r.n_tokens
        here = [s for s in slots if s // 100 == shard]
        assert [len(s) for s in training_order.read_slots(data, 16, start=3)] == [held[s] for s in here[3:]]
        assert not np.frombuffer(data, "<u2").reshape(-1, 18)[:, -1].any()
    # Only the last sequence of each task has room left.
    assert sum(n < 16 for n in held.values()) <= docs.rdd.getNumPartitions()
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids
        if i == 7:  # stored twice, perhaps cut at other places
            assert sum(len(p) for (d, _), pieces in found.items() if d == 7 for p in pieces) == 2 * len(want)
            continue
        parts = [found[i, part] for part in range(sum(d == i for d, _ in found))]
        assert all(len(p) == 1 for p in parts) and [t for (p,) in parts for t in p] == want


def test_training_files_without_tokens(spark, path, scratch_dir):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    for name, some in (("blank", docs), ("none", docs.limit(0))):
        assert training_order.write_training_order(some, os.path.join(scratch_dir, name), path).collect() == []


def test_training_files_keep_ids_beyond_two_bytes(spark, path, scratch_dir):
    # A special token made up for the test.
    spec = json.loads(words.read_tokenizer(path))
    spec["added_tokens"].append({"id": 70_000, "content": "<far>"})
    larger, out = os.path.join(scratch_dir, "larger.json"), os.path.join(scratch_dir, "order")
    with open(larger, "w", encoding="utf-8") as file:
        json.dump(spec, file)
    docs = spark.createDataFrame([(1, "<far>")], "doc_id long, text string")
    (row,) = training_order.write_training_order(docs, out, larger, length=4).collect()
    (file,) = glob.glob(f"{out}/shard={row.shard}/part-*")
    assert [s.tolist() for s in training_order.read_slots(open(file, "rb").read(), 4, width="<u4")] == [[70_000]]
