"""Toxic passages as maximal scoring segments of a text's words.

Each word scores the logarithm of how much likelier it is in toxic documents than in
others, less a small cost.  The rates have Dirichlet priors: a word's prior is what is
known of its first letters, theirs what is known of still fewer letters.  So rare and
unseen forms of a word score like its family, and chance counts score little.

One scan over a text finds all its maximal segments, each a passage whose score no
longer or shorter passage around it beats.  How high the best segments of harmless
texts get by chance follows an extreme-value distribution.  It turns a text's segments
into one p-value, and the p-values of known toxic texts turn that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedspark.llm.shared import unit_hash

_WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings of words that rates are learnt for; a space marks a word's end.
FIRST, LAST = 3, 9
#: What a word costs, so that passages end where toxic words do.
COST = 0.25


def beginnings(word: str) -> list[str]:
    word += " "
    return [word[:n] for n in range(FIRST, min(len(word), LAST) + 1)] if len(word) > FIRST else [word]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, after last, score) in order, in linear time."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # first, after last, sum before, sum after
    beaten: list[int] = []  # for each segment, the last one before it that starts with a lower sum
    for at in np.flatnonzero(scores > 0).tolist():
        new = (at, at + 1, float(sums[at]), float(sums[at + 1]))
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = beaten[j]
            if j < 0 or found[j][3] >= new[3]:
                break
            new = (found[j][0], new[1], found[j][2], new[3])
            del found[j:], beaten[j:]
        found.append(new)
        beaten.append(j)
    return [(a, b, after - before) for a, b, before, after in found]


def evidence(scores: list[float], words: int, chance: float, decay: float) -> float:
    """Minus the logarithm of the p-value of a text's segments: for the best one, two,
    three and so on together.  In harmless texts, chance * exp(-decay * s) segments a
    word score s or more."""
    total, best = 0.0, 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        gain = decay * score - math.log(chance * max(words, 1))
        if gain <= 0:
            break
        total += gain
        several = (r - 1) * math.log(total) - math.lgamma(r + 1) - math.lgamma(r)
        best = max(best, total - several - r * math.log(2))
    return best


def extreme_values(words: np.ndarray, best: np.ndarray) -> tuple[float, float]:
    """The likeliest chance and decay, given the numbers of words of harmless texts and their
    best scores: a score stays below s with probability exp(-words * chance * exp(-decay * s))."""
    fits = []
    for decay in np.linspace(0.05, 2, 79):
        falling = words * np.exp(-decay * best)
        chance = len(words) / falling.sum()
        fits.append((float((np.log(decay * chance * falling) - chance * falling).sum()), chance, decay))
    return max(fits)[1:]


@dataclass
class ToxicityModel:
    """scores: of words' beginnings that differ from shorter ones; chance and decay: of segments
    in harmless texts; shape: of toxic texts' p-values; share: of toxic texts."""

    scores: dict[str, float]
    chance: float = 1.0
    decay: float = 1.0
    shape: float = 1.0
    share: float = 0.5
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word(self, word: str) -> float:
        score = self.known.get(word)
        if score is None:
            score = next((self.scores[b] for b in reversed(beginnings(word)) if b in self.scores), 0.0) - COST
            if len(self.known) > 300_000:
                self.known.clear()
            self.known[word] = score
        return score

    def passages(self, text: str | None) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words of a text, and its segments in words."""
        words = _WORD.findall((text or "").lower())
        return len(words), segments(np.fromiter(map(self.word, words), float, len(words)))

    def probability(self, words: int, found: list[tuple[int, int, float]]) -> float:
        e = evidence([s for _, _, s in found], words, self.chance, self.decay)
        odds = math.log(self.share * self.shape / (1 - self.share)) + (1 - self.shape) * e
        return 1 / (1 + math.exp(-min(odds, 500.0)))


def learn_scores(counts: dict[str, tuple[int, int]], toxic: int, harmless: int, prior: float = 4.0, sure: float = 4.0) -> dict[str, float]:
    """Scores of beginnings from the numbers of toxic and harmless texts that hold them.
    Only those are kept that differ from what their shorter beginning says by `sure`
    standard deviations: among many rare words, some are in toxic texts only by chance."""
    base = (toxic + 0.5) / (toxic + harmless + 1)
    shares: dict[str, float] = {}
    out = {}
    logit = lambda p: math.log(p / (1 - p))
    for start in sorted(counts, key=len):
        bad, good = counts[start]
        above = next((shares[start[:n]] for n in range(len(start) - 1, FIRST - 1, -1) if start[:n] in shares), base)
        shares[start] = (bad + prior * above) / (bad + good + prior)
        spread = math.sqrt(1 / (bad + prior * above) + 1 / (good + prior * (1 - above)))
        if abs(logit(shares[start]) - logit(above)) > sure * spread:
            out[start] = logit(shares[start]) - logit(base)
        else:
            shares[start] = above
    return out


def _sketch(text: Column) -> Column:
    """The smallest hash of five words in a row: copies, also changed ones, mostly agree in it."""

    @F.arrow_udf("long")
    def smallest(texts: pa.Array) -> pa.Array:
        split = [(t.as_py() or "").lower().split() for t in texts]
        return pa.array([min(xxh64_intdigest(" ".join(w[i:i + 5])) for i in range(max(1, len(w) - 4))) >> 1 for w in split], pa.int64())

    return smallest(text)


def _labelled(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int, seed: int) -> DataFrame:
    known = labels.select(F.col(key), F.col(label).cast("double").alias("_bad")).where(F.col(key).isNotNull() & F.col("_bad").isin(0.0, 1.0))
    known = known.groupBy(key).agg(F.max("_bad").alias("_bad"))
    drawn = known.where(unit_hash(seed, F.col(key)) < sample / max(1, known.count()))
    texts = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text")).join(drawn.withColumnRenamed(key, "_key"), "_key")
    one = texts.groupBy(_sketch(F.col("_text")).alias("_sketch")).agg(F.min(F.struct("_key", "_text", "_bad")).alias("one"))
    return one.select("one._text", (F.col("one._bad") == 1).alias("_bad"), (unit_hash(seed + 1, F.col("_sketch")) < 1 / 3).alias("_aside"))


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = 10_000,
          least: int = 3, seed: int = 11) -> ToxicityModel:
    """Fit a model on about `sample` labelled documents, drawn by a seeded hash of their keys.
    Of documents that copy each other one counts, or chance words of a text copied often
    would look toxic.  Words are counted in two thirds of them; the others show what scores
    new texts get.

    labels holds key and label (1 toxic, 0 not; rows with null are ignored, of several
    for a key the greatest counts).  Beginnings of words found in fewer than `least` of
    these documents are left out.  Without toxic or without harmless documents nothing
    can be learnt: every text then scores the same, their share among the labels."""
    known = _labelled(docs, labels, key, text, label, sample, seed)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = {True: Counter(), False: Counter()}
            for body, bad in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = set(_WORD.findall((body.as_py() or "").lower()))
                held[bad].update({b for w in words for b in beginnings(w)} | {""})
            for bad, found in held.items():
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array([bad] * len(found), pa.bool_()), pa.array(found.values(), pa.int64())], ["start", "bad", "n"])

    texts = known.where(~F.col("_aside")).select("_text", "_bad").mapInArrow(counted, "start string, bad boolean, n long").groupBy("start").agg(
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n"))).alias("harmless"))
    rows = texts.where((F.col("toxic") + F.col("harmless") >= least) | (F.col("start") == "")).toArrow()
    counts = dict(zip(rows["start"].to_pylist(), zip(rows["toxic"].to_pylist(), rows["harmless"].to_pylist(), strict=True), strict=True))
    toxic, harmless = counts.pop("", (0, 0))
    share = (toxic + 0.5) / (toxic + harmless + 1)
    if not toxic or not harmless:
        return ToxicityModel({}, share=share)
    model = ToxicityModel(learn_scores(counts, toxic, harmless), share=share)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<words: int, scores: array<double>>")
    def segment_scores(bodies: pa.Array) -> pa.Array:
        found = [sent.value.passages(b.as_py()) for b in bodies]
        return pa.array([{"words": n, "scores": sorted((s for _, _, s in f), reverse=True)[:200]} for n, f in found],
                        pa.struct([("words", pa.int32()), ("scores", pa.list_(pa.float64()))]))

    seen = known.where("_aside").select("_bad", segment_scores("_text").alias("s")).select("_bad", "s.words", "s.scores").toArrow().to_pylist()
    seen.sort(key=lambda r: (r["_bad"], r["words"], r["scores"]))  # the same model whatever order the rows arrive in
    quiet = [(r["words"], max(r["scores"], default=0.0)) for r in seen if not r["_bad"] and r["words"]]
    if quiet:
        model.chance, model.decay = extreme_values(*np.array(quiet).T)
    strength = [evidence(r["scores"], r["words"], model.chance, model.decay) for r in seen if r["_bad"]]
    model.shape = min(0.9, (len(strength) + 1) / (sum(strength) + 20))  # as if one more text had shown 20
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of score, the probability that a text is toxic, and passages, its toxic
    ones: start and end in characters and score, for each segment that would be enough
    by itself.  Null and empty texts have a score and no passages."""
    sent = {"model": model}

    @F.arrow_udf("struct<score: double, passages: array<struct<start: int, end: int, score: double>>>")
    def judged(texts: pa.Array) -> pa.Array:
        model, out = sent["model"], []
        for body in texts:
            text = body.as_py() or ""
            words, found = model.passages(text)
            score = model.probability(words, found)
            strong = [s for s in found if model.probability(words, [s]) >= 0.5] if score >= 0.5 else []
            at = [m.span() for m in _WORD.finditer(text.lower())] if strong else []
            out.append({"score": score, "passages": [{"start": at[a][0], "end": at[b - 1][1], "score": s} for a, b, s in strong]})
        place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array(out, pa.struct([("score", pa.float64()), ("passages", pa.list_(place))]))

    return judged(text.cast("string"))
