"""Alignment of two tokenizers against the libraries' own encodings of whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedspark.llm import token_alignment
from feedspark.llm.bpe import byte_spelling

ODD = [None, "", " ", "   ", "a", "a ", "a  ", "a \n", " a", "  a  b\n\n  c ", "\n", "\t x \t y", "a\x1c b", "a　 b  c   d", "a▁b", "x ▁", "<|endoftext|> <s> </s><unk><0x0A>",
       "\x00a \x00", "🙂👩‍👩‍👧 é é", "don't we'll 3.14 x1y2", "word " * 700, "z" * 3000, "({});\r\n\t}", "naïve façade Übergrößenträger", "﻿bom", "日本語 テキスト"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, a_path, b_path):
    """Encodes whole texts and compares the byte ranges of all neighbouring tokens."""
    a_tool, b_tool = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a_tool.encode_special_tokens = True
    byte = {shown: b for b, shown in byte_spelling().items()}
    found, counts = [], Counter()
    for text in texts:
        a = a_tool.encode(f" {text or ''}", add_special_tokens=False).ids if text else []
        b = b_tool.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in a_tool.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_tool.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_tool.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            found.append(None)
            continue
        owner = lambda parts: [i for i, p in enumerate(parts) for _ in p]
        at_a, at_b = owner(a_bytes), owner(b_bytes)
        pairs = sorted(set(zip(at_a, at_b, strict=True)))
        ends = [k for k in range(1, len(at_a) + 1) if k == len(at_a) or at_a[k] != at_a[k - 1] and at_b[k] != at_b[k - 1]]
        shown = ";".join(f"{','.join(str(a[i]) for i in sorted(set(at_a[s:e])))}|{','.join(str(b[i]) for i in sorted(set(at_b[s:e])))}" for s, e in zip([0, *ends], ends, strict=False))
        linked = [(a[i], b[j]) for i, j in pairs]
        counts.update(linked)
        found.append((len(a), len(b), len(ends), shown, linked))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(0,) * 6 + ("",) if f is None else (*f[:3], len(f[4]), sum(counts[p] == best[p[1]] for p in f[4]), sum(counts[p] for p in f[4]), hashlib.sha256(f[3].encode()).hexdigest())
            for f in found]


def test_equals_plain_alignment(spark, paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 500)
    rng = random.Random(2)
    texts = ODD + ODD[9:12] + ["".join(rng.choice("etaoinshr ETA  \n\t.,'-é漢🙂1") for _ in range(rng.randint(1, 300))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    rows = {r.doc_id: r for r in token_alignment.link_counts(docs, *paths).collect()}
    assert len(rows) == len(texts)
    for i, want in enumerate(plain_alignment(texts, *paths)):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == want, texts[i]


def test_repeated_rows_null_keys_and_no_rows(spark, paths):
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, "same text"), (2, None)], "doc_id long, text string")
    rows = token_alignment.link_counts(docs, *paths).collect()
    assert sorted(r.count_sum for r in rows) == [0, 6, 6, 6]
    assert not token_alignment.link_counts(docs.limit(0), *paths).count()


def test_groups_and_links():
    assert token_alignment.groups([1, 4, 6, 9], [3, 4, 9]) == [(0, 2, 0, 2), (2, 4, 2, 3)]
    assert token_alignment.links([1, 4, 6, 9], [3, 4, 9], (0, 2, 0, 2)) == [(0, 0), (1, 0), (1, 1)]
