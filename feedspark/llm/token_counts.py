"""Token counts of whole texts.

The count comes from the tokenizers library, called in Arrow functions on
batches of equal bytes; long texts are cut at white space and only lengths go
back to Spark.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedspark.llm.words import WordCache, balanced_batches, read_tokenizer, single_threaded


@lru_cache(maxsize=2)
def _lengths(spec: str) -> WordCache:
    single_threaded()
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordCache(lambda words: [len(e) for e in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)])


def count_tokens(texts: list[bytes | None], spec: str) -> list[int]:
    """Tokens of each text; special strings inside texts count as one token."""
    known, counts = _lengths(spec), [0] * len(texts)
    for batch in balanced_batches(texts):
        split = [piece.split() for _, piece in batch]
        known.learn(split)
        for (i, _), words in zip(batch, split, strict=True):
            counts[i] += sum(map(known.__getitem__, words))
    return counts


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """A column with the number of tokens of text: whole texts, no added special
    tokens, 0 for null and for the empty text.  For tokenizer files that drop
    white space, such as BPE with word ends; others raise an error.

    The file is read where the job starts and sent to the executors."""
    content = read_tokenizer(tokenizer_path)
    if '"end_of_word_suffix":"' not in content.replace('": "', '":"'):
        raise ValueError(f"{tokenizer_path} isn't a tokenizer with word ends")
    spec = spark.sparkContext.broadcast(content)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts.to_pylist(), spec.value), pa.int64())

    return counted(text.cast("binary"))
