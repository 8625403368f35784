"""Token sequences written to disk in the order in which training reads them.

The tokens of the texts, one text after the other, are cut into sequences of a fixed
length, so that hardly any room is left empty.  The sequences are numbered, and a keyed permutation gives each number a global slot: a Feistel
network over the next power of four, walked on until it lands inside the range.
So any slot can be computed from a number, and back, without a shuffled list.
Shards hold consecutive slots at a fixed stride: slot s is record s % shard_rows of
shard s // shard_rows, and a reader can resume at any slot by seeking.

A record is unsigned integers, little-endian: the number of tokens, the tokens,
zeros up to the fixed length, and a zero at the end.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.llm.bpe import encoder
from feedspark.llm.shared import stored
from feedspark.llm.words import read_tokenizer

_U = np.uint64


def _mix(value: np.ndarray, key: int) -> np.ndarray:
    """A round function: scrambles 64-bit integers under a key."""
    x = value ^ _U(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> _U(shift))) * _U(factor)
    return x ^ (x >> _U(31))


def permuted(numbers: np.ndarray, size: int, key: int, back: bool = False, rounds: int = 4) -> np.ndarray:
    """The slots of numbers under a keyed permutation of range(size); back gives the numbers of slots."""
    half = _U(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (_U(1) << half) - _U(1)
    out, walking = np.array(numbers, _U), np.arange(len(numbers))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for r in reversed(range(rounds)) if back else range(rounds):
            turn = (key * rounds + r + 1) % (1 << 64)
            if back:
                left, right = right ^ (_mix(left, turn) & low), left
            else:
                left, right = right, left ^ (_mix(right, turn) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def slot_of(number: Column, size: int, key: int) -> Column:
    @F.arrow_udf("long")
    def slots(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), size, key))

    return slots(number)


def _pieces(sizes: np.ndarray, filled: int, length: int) -> tuple[np.ndarray, ...]:
    """How texts of the given sizes fall into sequences when the first one already holds
    `filled` tokens: text, sequence, part of the text, place in the sequence and number of tokens of each piece."""
    ends = filled + np.cumsum(sizes)
    starts = ends - sizes
    many = np.where(sizes > 0, (ends - 1) // length - starts // length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), many)
    part = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    sequence = starts[text] // length + part
    begin, end = np.maximum(starts[text], sequence * length), np.minimum(ends[text], (sequence + 1) * length)
    return text, sequence, part, begin - sequence * length, end - begin


def _sequences(spec: Broadcast, length: int, width: str):
    """Encodes texts and fills records with their tokens, some texts at a time.  The last record of a task may have room left."""

    def packed(tokens: np.ndarray, pieces: list[np.ndarray], keys: pa.Array) -> pa.RecordBatch:
        """Records of all tokens, each with the pieces it holds."""
        sequence, *numbers = pieces
        many = -(-len(tokens) // length)
        records = np.zeros((many, length + 1), width)
        records[:, 0] = np.minimum(length, len(tokens) - np.arange(many) * length)
        records[:, 1:] = np.pad(tokens, (0, many * length - len(tokens))).reshape(many, length)
        binary = pa.Array.from_buffers(pa.binary(records.itemsize * (length + 1)), many, [None, pa.py_buffer(records.tobytes())]).cast(pa.binary())
        held = pa.StructArray.from_arrays([keys, *(pa.array(n.astype(np.int32)) for n in numbers)], ["key", "part", "place", "n_tokens"])
        ends = pa.array(np.searchsorted(sequence, np.arange(many + 1)).astype(np.int32))
        return pa.RecordBatch.from_arrays([binary, pa.ListArray.from_arrays(ends, held)], ["record", "pieces"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value).encode
        tokens, pieces, keys = np.zeros(0, width), [np.zeros(0, np.int64)] * 4, None
        for some in (b.slice(start, 500) for b in batches for start in range(0, b.num_rows, 500)):
            found = encode(some.column(1).to_pylist())
            text, *new = _pieces(np.array([len(f) // 4 for f in found]), len(tokens), length)
            new_keys = some.column(0).take(pa.array(text))
            tokens = np.concatenate([tokens, np.frombuffer(b"".join(found), "<u4").astype(width)])
            pieces = [np.concatenate(p) for p in zip(pieces, new, strict=True)]
            keys = new_keys if keys is None else pa.concat_arrays([keys, new_keys])
            # The last sequence stays open for the next texts.
            full = len(tokens) // length
            if full:
                closed = int(np.searchsorted(pieces[0], full))
                yield packed(tokens[:full * length], [p[:closed] for p in pieces], keys[:closed])
                tokens, pieces, keys = tokens[full * length:], [p[closed:] for p in pieces], keys[closed:]
                pieces[0] = pieces[0] - full
        if len(tokens):
            yield packed(tokens, pieces, keys)

    return cut


def largest_id(tokenizer: str) -> int:
    """The largest token id of a tokenizer file's text, special tokens included."""
    parsed = json.loads(tokenizer)
    return max([*parsed["model"]["vocab"].values(), *(t["id"] for t in parsed["added_tokens"])])


def write_training_order(docs: DataFrame, path: str, tokenizer_path: str, *, key: str = "doc_id", text: str = "text", length: int = 512,
                         shard_rows: int = 32_768, secret: int = 2027) -> DataFrame:
    """Write the shards to path/shard=N and return where everything is: key, part,
    n_tokens, slot, shard and offset.  A text lies in one or more sequences; part counts
    its pieces from 0, and offset is the byte of the shard at which a piece's tokens begin.

    Tokens take two bytes if all ids of the tokenizer fit, else four.  Texts without
    tokens, also null ones, have no piece; rows repeated under one key have theirs each.
    Without any tokens there are no shards.  Which texts share a sequence, and its slot,
    depend on how Spark splits the input.  An existing path is an error.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    width = "<u2" if max(largest_id(tokenizer), length) < 1 << 16 else "<u4"
    item = np.dtype(width).itemsize
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    texts = docs.select(F.col(key), F.col(text).cast("binary"))
    cut = stored(texts.mapInArrow(_sequences(spec, length, width), f"record binary, pieces array<struct<key: {dict(docs.dtypes)[key]}, part: int, place: int, n_tokens: int>>"),
                 "sequences", "zstd")
    # A sequence's number is its place in its file, after all files before it: no shuffle is needed.
    placed = cut.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = placed.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    size = cut.count()
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(files.select("file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")), "file-starts")
    slots = placed.join(starts, "file").withColumn("slot", slot_of(F.col("start") + F.col("row"), size, secret))
    slots = slots.withColumn("shard", F.expr(f"cast(slot div {shard_rows} as int)"))
    # The text writer puts bytes out as they are; its line end is the zero that ends a record.
    (slots.select("shard", "slot", F.col("record").cast("string").alias("value"))
     .repartitionById(max(1, -(-size // shard_rows)), "shard").sortWithinPartitions("shard", "slot").select("value", "shard")
     .write.partitionBy("shard").option("lineSep", "\0" * item).text(path))
    begin = F.col("slot") % shard_rows * (length + 2) + 1 + F.col("place")
    return slots.select("slot", "shard", F.inline("pieces")).select(F.col("key").alias(key), "part", "n_tokens", "slot", "shard", (begin * item).alias("offset"))


def read_slots(shard: bytes, length: int, start: int = 0, width: str = "<u2") -> Iterator[np.ndarray]:
    """The sequences of a shard's bytes from record start on."""
    for record in np.frombuffer(shard, width).reshape(-1, length + 2)[start:]:
        yield record[1:record[0] + 1]
