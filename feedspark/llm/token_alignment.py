"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes.  The ends of the tokens, counted from the start,
go into a dictionary from end to token number for each side.  The ends that both
dictionaries hold are cuts common to both; sorted, they slice the two id lists into
groups.  Within a group every pair of overlapping tokens is a link.

How often an id pair is linked in the whole corpus needs a second step.  Documents
are kept in blocks with their links; each block asks for the pairs it holds, is
told their counts, and adds them up, so no worker holds the table of all pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedspark.llm.bpe import byte_spelling
from feedspark.llm.shared import stored
from feedspark.llm.words import WordCache, read_tokenizer, single_threaded

#: Links held in one block of documents.
BLOCK_LINKS = 1 << 21

#: A piece of a text that both tokenizers treat by itself: it starts with a space, no white space stands before it.
_PIECE = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?| \s*\Z")


def groups(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int, int, int]]:
    """The tokens between neighbouring common ends, as (first, after last) of either side."""
    a_at, b_at = {end: i for i, end in enumerate(a_ends, 1)}, {end: i for i, end in enumerate(b_ends, 1)}
    out, a, b = [], 0, 0
    for end in sorted(a_at.keys() & b_at.keys()):
        out.append((a, a_at[end], b, b_at[end]))
        a, b = a_at[end], b_at[end]
    return out


def links(a_ends: list[int], b_ends: list[int], group: tuple[int, int, int, int]) -> list[tuple[int, int]]:
    """The overlapping tokens of a group: of two that overlap, the one that ends first has no further partner."""
    a, _, b, b_last = group
    out = [(a, b)]
    while a_ends[a] != b_ends[b]:
        if a_ends[a] < b_ends[b]:
            a += 1
        else:
            b += 1
        out.append((a, b))
    return out


def pair_width(a: Tokenizer, b: SentencePieceProcessor) -> str:
    """The integers that hold a pair of ids as one number."""
    return "<u4" if a.get_vocab_size() * b.get_piece_size() <= 1 << 32 else "<u8"


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentencepiece model (B)."""

    def __init__(self, a_spec: str, b_model: bytes):
        single_threaded()
        self.a, self.b = Tokenizer.from_str(a_spec), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True  # their strings inside texts are plain text
        self.a.no_truncation()
        self.a.no_padding()
        byte = {shown: b for b, shown in byte_spelling().items()}
        self.a_bytes = [bytes(byte[c] for c in self.a.id_to_token(i) or "" if c in byte) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("this model has pieces that go on after a space")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.width = pair_width(self.a, self.b)
        self.known = WordCache(self._align)

    def _align(self, pieces: list[str]) -> list[tuple | None]:
        """For each piece: numbers of A tokens, B tokens, groups and links, the groups as text, the
        linked id pairs as integers; None where the tokens don't spell the piece."""
        encoded = self.a.encode_batch_fast(pieces, add_special_tokens=False)
        others = self.b.encode([p[1:] for p in pieces], num_threads=1) if pieces else []  # B puts the space back
        out: list[tuple | None] = []
        for piece, a, b in zip(pieces, (e.ids for e in encoded), others, strict=True):
            a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if not b"".join(a_parts) == b"".join(b_parts) == piece.encode():
                out.append(None)
                continue
            a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
            found = groups(a_ends, b_ends)
            linked = [a[i] * len(self.b_bytes) + b[j] for g in found for i, j in links(a_ends, b_ends, g)]
            shown = ";".join(f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}" for i, j, k, m in found)
            out.append((len(a), len(b), len(found), len(linked), shown, np.array(linked, self.width).tobytes()))
        return out

    def align(self, texts: list[str | None]) -> list[tuple]:
        """n_a, n_b, n_groups, n_links, groups as text and packed links of each whole text."""
        split = [_PIECE.findall(f" {text}") if text else [] for text in texts]
        self.known.learn(split)
        out = []
        for pieces in split:
            found = [*map(self.known.__getitem__, pieces)]
            if not found or None in found:
                out.append((0, 0, 0, 0, "", b""))
                continue
            a, b, n_groups, n_links, shown, linked = zip(*found, strict=True)
            out.append((sum(a), sum(b), sum(n_groups), sum(n_links), ";".join(shown), b"".join(linked)))
        return out


@lru_cache(maxsize=2)
def aligner(a_spec: str, b_model: bytes) -> Aligner:
    return Aligner(a_spec, b_model)


def align_documents(docs: DataFrame, a_path: str, b_path: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, n_a, n_b, n_groups, n_links, groups_sha256 (of `a1,a2|b1;a3|b2`: A's and B's
    ids of each group in order), links (sorted integers a * size of B + b, packed
    little-endian) and block, for each row of docs.

    A has ` ` and the text to cut, B the text, to which it adds the space itself.
    Special strings inside texts are plain text.  Texts that are null or empty, or that
    either tokenizer changes, have no tokens: their numbers are 0, the digest is ''."""
    with open(b_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast((read_tokenizer(a_path), file.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, held = aligner(*sent.value), 0
        block = TaskContext.get().partitionId() << 32
        for some in (b.slice(start, 200) for b in batches for start in range(0, b.num_rows, 200)):
            rows = []
            for a, b, n_groups, n_links, shown, linked in tool.align(some.column(1).to_pylist()):
                held += n_links
                rows.append((a, b, n_groups, n_links, hashlib.sha256(shown.encode()).hexdigest() if a else "", np.sort(np.frombuffer(linked, tool.width)).tobytes(), block))
                if held > BLOCK_LINKS:
                    block, held = block + 1, 0
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([some.column(0), *columns], ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "block"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        aligned, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, block long")
    return found.withColumnRenamed("key", key)


def _pairs_of_blocks(aligned: DataFrame, width: str) -> DataFrame:
    """block, pair and n: how often documents of a block hold each id pair."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for some in batches:
            for block, packed in zip(some.column(0).to_pylist(), some.column(1).to_pylist(), strict=True):
                if block not in held:
                    yield from summed(held)
                    held = {block: []}
                held[block].append(packed)
        yield from summed(held)

    def summed(held: dict[int, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for block, packed in held.items():
            pairs, n = np.unique(np.frombuffer(b"".join(packed), width), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], ["block", "pair", "n"])

    return aligned.select("block", "links").mapInArrow(counted, "block long, pair long, n long")


def link_counts(docs: DataFrame, a_path: str, b_path: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What align_documents finds, without links and block, and for each row n_best and
    count_sum.  A pair's count is the number of links in the whole corpus that hold it;
    count_sum adds up the counts of a row's links, n_best counts the links whose pair
    has the highest count among all pairs with its B id.

    Repeated rows and keys are documents of their own; an empty table gives no rows."""
    aligned = stored(align_documents(docs, a_path, b_path, key=key, text=text), "aligned")
    b_tokenizer = SentencePieceProcessor(model_file=b_path)
    size, width = b_tokenizer.get_piece_size(), pair_width(Tokenizer.from_file(a_path), b_tokenizer)
    pairs = stored(_pairs_of_blocks(aligned, width), "block-pairs")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair") % size)
    # One row for each id of B: its vocabulary bounds what is sent to all.
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    counts = counts.join(F.broadcast(best), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    asked = pairs.select("block", "pair").distinct().join(counts, "pair")

    def added(documents: pa.Table, told: pa.Table) -> pa.Table:
        order = np.argsort(pair := told["pair"].to_numpy())
        pair, count, best = pair[order], told["count"].to_numpy()[order], told["best"].to_numpy()[order]
        sums, bests = [], []
        for packed in documents["links"].to_pylist():
            held, n = np.unique(np.frombuffer(packed, width), return_counts=True)
            at = np.searchsorted(pair, held)
            sums.append(int((count[at] * n).sum()))
            bests.append(int(n[best[at]].sum()))
        return documents.drop_columns(["links", "block"]).append_column("n_best", pa.array(bests, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    kept = [f"`{n}` {t}" for n, t in aligned.dtypes if n not in ("links", "block")]
    return aligned.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(added, ", ".join([*kept, "n_best long", "count_sum long"]))
