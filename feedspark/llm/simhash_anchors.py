"""Near-duplicates by SimHash fingerprints, found at the anchors of a covering code.

Two 64-bit fingerprints that differ in at most three bits agree but for one bit in
one of their halves.  For 31 bits of each half the anchors are the words of the
perfect Hamming code, of covering radius 1: every value is within one bit of an
anchor.  A fingerprint is copied to all anchors within radius plus threshold, two
bits, which are 16 at most; so both of a pair meet at an anchor of the agreeing
half, where all 64 bits are compared.

Equal fingerprints are one from the start.  At an anchor, groups are linked by a
spanning forest, never by all their pairs; eight bytes a fingerprint are held.
The forests of all anchors are joined to components by star contraction in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.llm.shared import stored

#: Of fingerprints: the largest number of differing bits that one half can have at least.
MAX_BITS = 3
SEED = 42


# ---- fingerprints -----------------------------------------------------------

def fingerprint(text: bytes | None, shingle: int) -> int:
    """A bit is 1 where more than half of the shingles' hashes have it."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) > shingle:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    else:
        shingles = [b" ".join(words)]
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each whole text as a signed 64-bit integer: XXH64 of the
    text's word shingles, A-Z lower-cased.  0 for texts without words and for null."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


# ---- anchors ----------------------------------------------------------------

def _anchor_masks() -> np.ndarray:
    """For each syndrome of the [31, 26] Hamming code, what turns a value with that
    syndrome into the anchors within two bits of it.  Bit i - 1 has position i;
    the syndrome is the exclusive or of the positions of the set bits."""
    masks = np.zeros((32, 16), np.int64)
    for syndrome in range(1, 32):
        pairs = [(1 << (i - 1)) | (1 << ((i ^ syndrome) - 1)) for i in range(1, 32) if i < i ^ syndrome]
        masks[syndrome] = [1 << (syndrome - 1), *pairs]
    return masks


MASKS = _anchor_masks()


def anchors(fingerprints: np.ndarray) -> np.ndarray:
    """The anchors (rows of 32) to which fingerprints are copied.  Values that are
    anchors themselves have no other one near and repeat it."""
    found = []
    for half in (0, 1):
        value = (fingerprints.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0x7FFFFFFF
        syndrome = np.zeros(len(value), np.int64)
        for position in range(1, 32):
            syndrome ^= ((value >> (position - 1)) & 1) * position
        found.append((value[:, None] ^ MASKS[syndrome]) | (half << 31))
    return np.concatenate(found, axis=1)


def _copy_to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fps = batch.column(0).to_numpy(zero_copy_only=False)
        for start in range(0, len(fps), 1 << 15):
            part = fps[start:start + (1 << 15)]
            keys = anchors(part)
            first = np.ones(keys.shape, bool)
            first[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(np.repeat(part, first.sum(1)))], ["anchor", "fp"])


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints exactly as all their close pairs would, one
    fewer than each joined group has members.  Whatever has been reached is not
    compared again, so a dense group takes few passes."""
    left, links = fps, []
    while len(left) > 1:
        root, left, reached = int(left[0]), left[1:], [left[0]]
        while reached and len(left):
            near = differing_bits(left, reached.pop()) <= max_bits
            if near.any():
                links += [(root, int(x)) for x in left[near]]
                reached.extend(left[near])
                left = left[~near]
    return links


def _compare_at_anchors(max_bits: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            small = np.repeat(sizes <= 8, sizes)
            a, b = [], []
            for ahead in range(1, 8):
                i = np.flatnonzero(small[:-ahead] & (keys[ahead:] == keys[:-ahead])) if len(keys) > ahead else np.zeros(0, int)
                if not len(i):
                    break
                i = i[differing_bits(fps[i], fps[i + ahead]) <= max_bits]
                a.append(fps[i])
                b.append(fps[i + ahead])
            more = [x for s, n in zip(starts[sizes > 8], sizes[sizes > 8], strict=True) for x in spanning_links(fps[s:s + n], max_bits)]
            joined = np.array(more, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([*a, joined[:, 0]])), pa.array(np.concatenate([*b, joined[:, 1]]))], ["a", "b"])

        held_keys: list[np.ndarray] = []
        held_fps: list[np.ndarray] = []
        for batch in batches:
            keys, fps = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(keys):
                continue
            # The last anchor of a batch may go on in the next one.
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut or (held_keys and held_keys[-1][-1] != keys[-1]):
                yield links_of(np.concatenate([*held_keys, keys[:cut]]), np.concatenate([*held_fps, fps[:cut]]))
                held_keys, held_fps = [], []
            held_keys.append(keys[cut:])
            held_fps.append(fps[cut:])
        if held_keys:
            yield links_of(np.concatenate(held_keys), np.concatenate(held_fps))

    return compared


def close_fingerprints(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (a long column `fp`) that give
    the same components as all pairs with at most max_bits differing bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    copied = fps.select("fp").mapInArrow(_copy_to_anchors, "anchor long, fp long")
    met = copied.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(_compare_at_anchors(max_bits), "a long, b long").distinct()


# ---- components -------------------------------------------------------------

def component_roots(links: DataFrame) -> DataFrame:
    """node, root (the smallest node reachable) for every node of links (a, b).

    Alternates between linking each node's larger neighbours to its smallest one
    and its smaller neighbours to the smallest, until every component is a star.
    Each round is written to the shared folder; only counts reach the driver."""
    down = lambda a, b: (F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stored(links.where("a <> b").select(*down(F.col("a"), F.col("b"))).distinct(), "links")
    state = None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(small.union(lowest).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of docs: key, fp (the fingerprint) and component_id, the
    smallest key reachable over links of at most max_bits differing bits.

    Texts without words have fingerprint 0 and link like any other.  Rows repeated
    under one key each get a row; other columns are not read.
    """
    marked = stored(docs.select(F.col(key), simhash(F.col(text), shingle).alias("fp")), "fingerprints")
    each = stored(marked.groupBy("fp").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = component_roots(close_fingerprints(each, max_bits))
    rooted = each.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(key, "fp", "component_id")


def first_of_each(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """docs with only the row of the smallest key of each group of near-duplicates.
    Rows repeated under that key are one document and stay together."""
    found = near_duplicates(docs, key=key, text=text, shingle=shingle, max_bits=max_bits)
    others = stored(found.where(F.col(key) != F.col("component_id")).select(key), "near-copies")
    return docs.join(others, key, "left_anti")
