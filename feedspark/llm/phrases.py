"""Word collocations by sampling and closing the border.

A sample of the texts proposes phrases.  A pass over all texts then counts the
proposed phrases and their negative border: every phrase that wasn't proposed
itself, but whose first words and whose last words, one less each, were.  Where a
phrase of the border turns out to be frequent, longer ones may be frequent too that
nobody counted; further passes count just those, until no border fails.

What has been proposed travels as a bit table of a fixed size, whatever the number
of phrases, and these passes count 64-bit hashes.  Both can only let too many
phrases through, never too few.  The last pass counts the words themselves, so
results are exact.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedspark.llm.shared import stored, unit_hash

#: No phrase goes across these: . , ; : ! ? and the bytes from 0x0A to 0x0D.
BREAKS = b".,;:!?\n\v\f\r"
#: Bits of the table of proposed phrases, and of each part in which Spark builds it.
BITS, PART = 1 << 26, 1 << 15
#: Bytes of text worked on at a time; hashes or phrases held before their counts are handed on.
BLOCK, HELD = 1 << 20, 1 << 21

_U = np.uint64
_ODD = 0x9E3779B97F4A7C15
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")], _KIND[list(BREAKS)] = 1, 2


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(29))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, _U)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_ODD, BLOCK + 1), _powers(pow(_ODD, -1, 1 << 64), BLOCK + 1)


class Words:
    """The words of a text in one language: where they start and end, the number of breaks before each, its hash."""

    def __init__(self, language: str, text: bytes):
        self.language, self.text = language, text.lower()  # of bytes, this changes A to Z only
        data = np.frombuffer(self.text, np.uint8)
        kind, size = _KIND[data], len(data)
        inside = np.zeros(size + 2, bool)
        inside[1:-1] = kind == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int64)[self.starts]
        up, down = (_UP, _DOWN) if size <= BLOCK else (_powers(_ODD, size + 1), _powers(pow(_ODD, -1, 1 << 64), size + 1))
        sums = np.zeros(size + 1, _U)
        np.cumsum((data.astype(_U) + _U(1)) * up[:size], out=sums[1:])
        seed = _U(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little"))
        self.hashes = _mixed((sums[self.ends] - sums[self.starts]) * down[self.starts] ^ seed)

    def phrases(self, known: np.ndarray, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 2, 3 .. most words: the words at which a phrase starts whose first and whose
        last words, one less each, are known; and the hashes of these phrases."""
        hashes, good = self.hashes.copy(), _among(known, self.hashes)
        for size in range(2, most + 1):
            here = good[:-1] & good[1:] & (self.piece[:len(good) - 1] == self.piece[size - 1:])
            at = np.flatnonzero(here)
            hashes[at] = _mixed(hashes[at] * _U(_ODD) + self.hashes[at + size - 1])
            yield size, at, hashes[at]
            good = np.zeros(len(here), bool)
            good[at] = _among(known, hashes[at])


def _among(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have both their bits in the table."""
    found = np.ones(len(hashes), bool)
    for at in (hashes & _U(BITS - 1), hashes >> _U(38)):
        found &= (table[at >> _U(3)] >> (at & _U(7)).astype(np.uint8) & 1).astype(bool)
    return found


def _cut(text: bytes) -> Iterator[bytes]:
    """A text in parts of at most BLOCK bytes, cut at breaks; a part is longer where there is none."""
    start = 0
    while len(text) - start > BLOCK:
        at = max(text.rfind(b, start, start + BLOCK) for b in map(bytes, zip(BREAKS)))
        if at < 0:
            at = min((x for b in map(bytes, zip(BREAKS)) if (x := text.find(b, start + BLOCK)) >= 0), default=len(text))
        yield text[start:at]
        start = at + 1
    yield text[start:]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of all texts, some texts of one language at a time."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: Counter = Counter()
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for part in _cut(text.as_py()):
                if sizes[language] + len(part) >= BLOCK and held.get(language):
                    yield Words(language, b"\n".join(held.pop(language)))
                    sizes[language] = 0
                held.setdefault(language, []).append(part)
                sizes[language] += len(part) + 1
        for language, parts in held.items():
            yield Words(language, b"\n".join(parts))


def _summed(hashes: list[np.ndarray], size: int) -> pa.RecordBatch:
    found, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), size, np.int8)), pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))],
                                      ["size", "hash", "n"])


def _frequent(texts: DataFrame, known: np.ndarray, before: np.ndarray | None, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the phrases that known allows and before didn't; without before also all words.
    Returns the bit tables of the frequent phrases that can still grow, and of those of full length."""
    sent = texts.sparkSession.sparkContext.broadcast((known, before))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = sent.value
        held: dict[int, list[np.ndarray]] = {size: [] for size in range(1, most + 1)}
        for words in _words(batches):
            if before is None:
                held[1].append(words.hashes)
                done: dict = {}
            else:
                done = {size: at for size, at, _ in words.phrases(before, most)}
            for size, at, hashes in words.phrases(known, most):
                held[size].append(hashes[~np.isin(at, done[size], assume_unique=True)] if size in done else hashes)
            for size, parts in held.items():
                if sum(map(len, parts)) > HELD:
                    yield _summed(parts, size)
                    held[size] = []
        yield from (_summed(parts, size) for size, parts in held.items() if parts)

    found = texts.mapInArrow(counted, "size byte, hash long, n long").groupBy("size", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = F.explode(F.array(F.col("hash").bitwiseAND(BITS - 1), F.shiftrightunsigned("hash", 38)))
    parts = found.select((F.col("size") == most).alias("full"), bits.alias("bit")).withColumn("part", F.expr(f"bit div {PART}"))
    # Dealt out by part first, so that each part of the table is built in one place.
    parts = parts.repartition("full", "part").groupBy("full", "part").agg(F.bitmap_construct_agg(F.col("bit") % PART).alias("bits"))
    tables = np.zeros((2, BITS // PART, PART // 8), np.uint8)
    for full, part, bits in zip(*(c.to_pylist() for c in parts.toArrow().columns), strict=True):
        tables[int(full), part] = np.frombuffer(bits, np.uint8)
    sent.unpersist()
    return tables[0].reshape(-1), tables[1].reshape(-1)


def closed_border(texts: DataFrame, known: np.ndarray, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Count phrases until no phrase of the border is frequent.  Returns the bit tables of
    what has been proposed in the end and of what is frequent."""
    frequent, before = np.zeros_like(known), None
    while True:
        growing, full = _frequent(texts, known, before, least, most)
        frequent |= growing | full
        if not (growing & ~known).any():
            return known, frequent
        before, known = known, known | growing


def _phrase_counts(texts: DataFrame, frequent: np.ndarray, most: int) -> DataFrame:
    """lang, phrase and f for the words and phrases in the bit table; under the empty phrase, the number of all words."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def handed(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for language, found in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(map(bytes.decode, found), pa.string()),
                                              pa.array(found.values(), pa.int64())], ["lang", "phrase", "f"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = sent.value, {}
        for words in _words(batches):
            found, text = counts.setdefault(words.language, Counter()), words.text
            found[b""] += len(words.starts)
            good = np.flatnonzero(_among(table, words.hashes))
            found.update([text[a:b] for a, b in zip(words.starts[good].tolist(), words.ends[good].tolist(), strict=True)])
            for size, at, hashes in words.phrases(table, most):
                at = at[_among(table, hashes)]
                found.update([b" ".join(text[a:b].split()) for a, b in zip(words.starts[at].tolist(), words.ends[at + size - 1].tolist(), strict=True)])
            if sum(map(len, counts.values())) > HELD // 8:
                yield from handed(counts)
                counts = {}
        yield from handed(counts)

    return texts.mapInArrow(counted, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _scores(counts: DataFrame) -> DataFrame:
    """Every phrase of several words with a, l, r, n and the score of its weakest cut."""
    words = F.split("phrase", " ")
    long = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))
    halves = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"), F.array_join(F.slice("words", k + 1, F.size("words")), " ").alias("right")))
    cuts = long.select("lang", "phrase", "a", F.inline(halves))
    part = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.join(counts.where(F.col("phrase") == "").select("lang", F.col("f").alias("n")), "lang")
    # Products of three counts need more than 64 bits.
    exact = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a", "n").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _inside_longer(counts: DataFrame, most: int) -> DataFrame:
    """lang and phrase for all phrases inside longer ones, with f of the commonest such longer one."""
    long = counts.where(F.size(F.split("phrase", " ")) > 2).select("lang", "f", F.split("phrase", " ").alias("words"))
    part = lambda size: lambda start: F.array_join(F.slice("words", start, F.lit(size)), " ")
    inner = [F.when(F.size("words") > size, F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), part(size))).otherwise(F.array())
             for size in range(2, most)]
    return long.select("lang", F.explode(F.concat(*inner)).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, *, text: str = "text", language: str | None = "lang", least: int = 100, most: int = 5, kept: int = 2000,
                 covered: int = 100, sample: float = 0.1, caution: float = 0.5, seed: int = 13) -> DataFrame:
    """The strongest phrases of 2 to `most` words in each language.

    Texts are lower-cased from A to Z, cut at BREAKS, and their words are what stands
    between spaces and tabs.  Among n words of a language, a phrase that occurs
    a >= least times and whose two parts occur l and r times scores
    floor(1000 * a * n / (l * r)), at its weakest cut (the first, if several score
    alike).  A phrase is left out if a longer one that holds it has at least `covered`
    per cent of its occurrences.  Returns lang, rank, phrase, a, l, r, n and score for
    the first `kept` phrases by score, then a, then the phrase's bytes.

    Counts are exact and cover all texts.  The sample, a share of the rows, only
    decides how many passes are needed; caution lowers the threshold in it.  A null
    language counts as "und", null and empty texts have no words, repeated rows count
    each time, an empty table gives no rows.
    """
    if not 2 <= most <= 100 or least < 1:
        raise ValueError("phrases have at least two words and occur at least once")
    spoken = F.coalesce(F.col(language).cast("string"), F.lit("und")) if language else F.lit("und")
    texts = docs.select(spoken.alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    drawn = stored(texts.where(unit_hash(seed, F.col("text")) < sample), "phrase-sample")
    nothing = np.zeros(BITS // 8, np.uint8)
    proposed, _ = closed_border(drawn, nothing, max(1, int(least * sample * caution)), most)
    _, frequent = closed_border(texts, proposed, least, most)
    counts = stored(_phrase_counts(texts, frequent, most).where((F.col("f") >= least) | (F.col("phrase") == "")), "phrase-counts")
    scored = _scores(counts).join(_inside_longer(counts, most), ["lang", "phrase"], "left")
    scored = scored.where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= kept)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
