"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and so have the pairs of
features that add most.  The tables are learnt by cyclic boosting: feature after
feature, round after round, a shallow tree is fitted to what the other tables
leave unexplained and a small part of it is added to the feature's table.  A score
is the sum of the table entries of a text's bins, so it can be read off feature
by feature.  Only the text is an input.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.llm.shared import unit_hash

FEATURES = ("words", "word_length", "distinct_words", "commonest_word", "capitals", "digits", "symbols", "stops", "loose_symbols",
            "repeated_symbols", "lines", "repeated_lines", "line_length", "non_ascii", "longest_word", "capitalised_words", "symbol_kinds")

_UPPER, _DIGITS, _STOPS = bytes(range(65, 91)), bytes(range(48, 58)), b".,;:!?"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _STOPS)
_ASCII = bytes(range(128))


def text_features(text: bytes | None) -> list[float]:
    """The features of a whole text; zeros for null, empty and blank ones."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    size, many = len(text), len(words)
    without = lambda drop: size - len(text.translate(None, drop))
    counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = text.translate(None, bytes(set(range(256)) - set(_SYMBOLS) - set(_STOPS)))
    marks = np.frombuffer(symbols, np.uint8)
    return [
        np.log1p(many), (size - many) / many, len(counts) / many, max(counts.values()) / many,
        without(_UPPER) / size, without(_DIGITS) / size, without(_SYMBOLS) / size, without(_STOPS) / many,
        sum(n for w, n in counts.items() if len(w) == 1 and w in _SYMBOLS) / many,
        float((marks[1:] == marks[:-1]).mean()) if len(marks) > 1 else 0.0,
        np.log1p(len(lines)), 1 - len(set(lines)) / len(lines), np.log1p(size / len(lines)),
        1 - without(_ASCII) / size, np.log1p(max(map(len, counts))),
        sum(n for w, n in counts.items() if 65 <= w[0] <= 90) / many, float(len(set(symbols))),
    ]


@dataclass
class AdditiveModel:
    """edges: bin limits of each feature; tables: a score for each of its bins;
    pairs: for two features, coarser bin limits and a table over both."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality of each row of features."""
        total = np.full(len(x), self.start)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, x[:, j], "right")]
        for i, j, a, b, table in self.pairs:
            total += table[np.searchsorted(a, x[:, i], "right"), np.searchsorted(b, x[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _limits(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1], method="higher"))


def _shallow_tree(g: np.ndarray, h: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """The best step function with few steps over bins with gradients g and weights h."""
    out, parts = np.zeros(len(g)), [(0, len(g))]
    gain = lambda a, b: a * a / (b + ridge)
    while True:
        best = (1e-9, None)
        for a, b in parts if len(parts) < leaves else []:
            if b - a > 1:
                left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                won = gain(left_g, left_h) + gain(all_g - left_g, all_h - left_h) - gain(all_g, all_h)
                at = int(won.argmax())
                best = max(best, (float(won[at]), (a, b, a + at + 1)), key=lambda x: x[0])
        if best[1] is None:
            break
        a, b, at = best[1]
        parts.remove((a, b))
        parts += [(a, at), (at, b)]
    for a, b in parts:
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + ridge)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best cut of a grid of bins into four parts, its gain and its values."""
    total = lambda x: np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    G, H = total(g), total(h)
    def corners(T):
        inner, right, low, end = T[1:-1, 1:-1], T[1:-1, -1:], T[-1:, 1:-1], T[-1, -1]
        return np.stack([inner, right - inner, low - inner, end - right - low + inner])
    cg, ch = corners(G), corners(H)
    if not cg.size:
        return 0.0, np.zeros(g.shape)
    won = (cg ** 2 / (ch + ridge)).sum(0)
    i, j = np.unravel_index(int(won.argmax()), won.shape)
    value, out = cg[:, i, j] / (ch[:, i, j] + ridge), np.empty(g.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
    return float(won[i, j] - G[-1, -1] ** 2 / (H[-1, -1] + ridge)), out


def fit(x: np.ndarray, y: np.ndarray, *, rounds: int = 120, pair_rounds: int = 60, pairs: int = 8, bins: int = 48, pair_bins: int = 8,
        leaves: int = 4, rate: float = 0.15, ridge: float = 2.0) -> AdditiveModel:
    """Learn the tables from features x and labels y (0 or 1)."""
    base = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(base / (1 - base)))
    edges = [_limits(x[:, j], bins) for j in range(x.shape[1])]
    at = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    score = np.full(len(y), start)

    def left_over():
        p = 1 / (1 + np.exp(-score))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(tables):
            g, h = left_over()
            step = rate * _shallow_tree(np.bincount(at[j], g, len(table)), np.bincount(at[j], h, len(table)), leaves, ridge)
            table += step
            score += step[at[j]]
    coarse = [_limits(x[:, j], pair_bins) for j in range(x.shape[1])]
    cell = [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(coarse)]

    def grid(i, j, values):
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        return np.bincount(cell[i] * shape[1] + cell[j], values, shape[0] * shape[1]).reshape(shape)

    g, h = left_over()
    ranked = sorted(((_quadrants(grid(i, j, g), grid(i, j, h), ridge)[0], i, j) for i in range(len(tables)) for j in range(i)), reverse=True)
    chosen = [(i, j, np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))) for won, i, j in ranked[:pairs] if won > 0]
    for _ in range(pair_rounds):
        for i, j, table in chosen:
            g, h = left_over()
            step = rate * _quadrants(grid(i, j, g), grid(i, j, h), ridge)[1]
            table += step
            score += step[cell[i], cell[j]]
    return AdditiveModel(start, edges, tables, [(i, j, coarse[i], coarse[j], t) for i, j, t in chosen])


def features(text: Column) -> Column:
    """The features of each whole text as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return measured(text.cast("binary"))


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample: int = 20_000, seed: int = 5) -> AdditiveModel:
    """Fit a model on about `sample` labelled documents, drawn by a seeded hash of
    their keys.  labels holds key and label (1 good, 0 bad; null rows are ignored).
    Features are computed where the texts are; only their numbers are gathered."""
    known = labels.select(F.col(key), F.col(label).cast("double").alias("_good")).where(F.col(key).isNotNull() & F.col("_good").isin(0.0, 1.0))
    share = sample / max(1, known.count())
    drawn = known.where(unit_hash(seed, F.col(key)) < share)
    rows = docs.select(F.col(key), F.col(text).alias("_text")).join(drawn, key).select(features(F.col("_text")).alias("x"), "_good").toArrow()
    if not rows.num_rows:
        return AdditiveModel(0.0, [np.zeros(0)] * len(FEATURES), [np.zeros(1)] * len(FEATURES), [])
    order = np.lexsort(np.array(x := np.array(rows["x"].to_pylist())).T)  # the same model whatever order the rows arrive in
    return fit(x[order], rows["_good"].to_numpy()[order])


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability (0 to 1) that a text is good, for every text, also null and empty ones."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        x = np.array([text_features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(model.scores(x))

    return scored(text.cast("binary"))
