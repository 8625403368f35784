"""BPE encoding and decoding with forced boundaries.

Where two neighbouring bytes stand together inside no token of the vocabulary, no
merge can ever join them: the text is certainly cut there.  The fragments between
such cuts are encoded independently, each once for all its occurrences, and the
results are put together.  White space, which no token contains, gives the first
cuts; rare byte pairs inside words give the others and keep fragments short even
in very long junk strings.

Token ids are kept as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from feedspark.llm.words import WordCache, balanced_batches, read_tokenizer, single_threaded


#: Below this code point texts are in composed form already and character classes are settled.
LATIN_END = "\u0300"


def byte_spelling() -> dict[int, str]:
    """How vocabularies of this kind write bytes: printable ones as themselves, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in shown else chr(next(others)) for b in range(256)}


class BoundaryEncoder:
    """Encodes with a tokenizer file that holds a BPE with word ends."""

    def __init__(self, spec: str):
        single_threaded()
        parsed = json.loads(spec)
        model, end = parsed["model"], parsed["model"].get("end_of_word_suffix")
        if not end:
            raise ValueError("this tokenizer has no word ends")
        self.spec = spec
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # A fragment that ends a word gets the word end, any other one doesn't.
        self.closing = Tokenizer(BPE(model["vocab"], merges, end_of_word_suffix=end))
        self.inner = Tokenizer(BPE(model["vocab"], merges))
        plain = [t.removesuffix(end) for t in model["vocab"]]
        self.joined = {t[i:i + 2] for t in plain for i in range(len(t) - 1)}
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in parsed["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.bytes = byte_spelling()
        self.latin = self._latin_words(parsed)
        self.words = WordCache(self._encode_words)
        self.known = WordCache(self._encode_chunks)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The file's own tokenizer, needed for texts beyond Latin ones only."""
        return Tokenizer.from_str(self.spec)

    @staticmethod
    def _latin_words(parsed: dict) -> re.Pattern | None:
        """The file's own word pattern for texts below LATIN_END, if the file lower-cases
        and composes texts and does nothing else to their words."""
        steps = (parsed["normalizer"] or {}).get("normalizers", [])
        splits = [p for p in (parsed["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
        if [s["type"] for s in steps if s["type"] != "Replace"] != ["NFC", "Lowercase"] or len(splits) != 1:
            return None
        pattern = splits[0]["pattern"]["Regex"]
        for name, kind in (("L", "L"), ("N", "N")):
            members = [chr(c) for c in range(ord(LATIN_END)) if unicodedata.category(chr(c))[0] == kind]
            pattern = pattern.replace(f"\\p{{{name}}}", "".join(members))
        return re.compile(pattern.replace("\\s", "\t\n\v\f\r \x85\xa0"))

    def fragments(self, word: str) -> list[str]:
        """word, as the vocabulary spells its bytes, cut at every forced boundary."""
        if self.joined.issuperset(map(str.__add__, word, word[1:])):
            return [word]
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def _words_of(self, text: str) -> list[str]:
        """The words of a text without white space, as the vocabulary spells their
        bytes; special strings stand for themselves."""
        if self.special_at and "<" in text and self.special_at.search(text):
            pieces = self.special_at.split(text)
            return [w for p in pieces if p for w in ([p] if p in self.special else self._words_of(p))]
        if self.latin and text.isascii():
            return self.latin.findall(text.lower())
        if self.latin and max(text) < LATIN_END:
            return [w.encode().decode("latin-1").translate(self.bytes) for w in self.latin.findall(text.lower())]
        return [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        cut = [self.fragments(w) if w not in self.special else [] for w in words]
        inner = list({f for fragments in cut for f in fragments[:-1]})
        encoded = self.inner.encode_batch_fast(inner, add_special_tokens=False)
        ids = {f: struct.pack(f"<{len(e)}I", *e.ids) for f, e in zip(inner, encoded, strict=True)}
        last = self.closing.encode_batch_fast([fragments[-1] if fragments else "" for fragments in cut], add_special_tokens=False)
        return [b"".join([*map(ids.__getitem__, fragments[:-1]), struct.pack(f"<{len(e)}I", *e.ids)]) if fragments else self.special[w]
                for w, fragments, e in zip(words, cut, last, strict=True)]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Packed ids of texts without white space."""
        split = [self._words_of(c.decode()) for c in chunks]
        self.words.learn(split)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        out: list[list[bytes]] = [[] for _ in texts]
        for batch in balanced_batches(texts):
            split = [piece.split() for _, piece in batch]
            self.known.learn(split)
            for (i, _), words in zip(batch, split, strict=True):
                out[i].append(b"".join(map(self.known.__getitem__, words)))
        return [b"".join(x) for x in out]


class Decoder:
    """Spells token ids out, special ones included, as files without a decoder do: with a space between tokens."""

    def __init__(self, spec: str):
        tokenizer = Tokenizer.from_str(spec)
        self.tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]

    def decode(self, packed: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(spec: str) -> BoundaryEncoder:
    return BoundaryEncoder(spec)


@lru_cache(maxsize=2)
def decoder(spec: str) -> Decoder:
    return Decoder(spec)


def encode_texts(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """The packed token ids of each whole text; empty for null and empty texts.
    Special strings inside a text become their special tokens, none are added."""
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        encode = encoder(spec.value).encode
        parts = [pa.array(encode(texts[i:i + 500].to_pylist()), pa.binary()) for i in range(0, len(texts), 500)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())

    return encoded(text.cast("binary"))


def decode_ids(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """The text that packed token ids spell; null for null."""
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        decode = decoder(spec.value).decode
        return pa.array([None if p is None else decode(p) for p in packed.to_pylist()], pa.string())

    return decoded(ids)


def id_count(ids: Column) -> Column:
    return F.octet_length(ids).cast("long") / 4


def encoding_digests(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """A struct of n_tokens, ids_sha256 and decoded_sha256 (of the UTF-8 text that the
    ids decode to) for each whole text, to check stored encodings by.  Neither ids nor
    decoded texts leave the worker."""
    spec = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        encode, decode, found = encoder(spec.value).encode, decoder(spec.value).decode, []
        for start in range(0, len(texts), 500):
            for ids in encode(texts[start:start + 500].to_pylist()):
                found.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decode(ids).encode()).hexdigest()))
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text.cast("binary"))
