"""From raw documents to token ids for training.

STAGES run one after the other; each gets what its predecessor kept, read back
from Parquet.  All but the last return rows with the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import bpe, jobs, mixing, quality_gam, simhash_anchors
from feedspark.llm.shared import small_arrow_batches, stored, unused_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    small_arrow_batches(spark)
    model = jobs.quality_model(spark, sf_dir, docs)
    return docs.where(quality_gam.quality_score(F.col("text"), model) >= jobs.GOOD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    small_arrow_batches(spark)
    return simhash_anchors.first_of_each(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, or up to three times."""
    copies = unused_name(docs, "copies")
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    each = F.explode(F.array_repeat(F.lit(True), F.col(copies)))
    return mixed.select(*docs.columns, each.alias(unused_name(docs, "taken"))).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, n_tokens and token_ids (little-endian unsigned 32-bit integers)."""
    small_arrow_batches(spark)
    ids = bpe.encode_texts(spark, F.col("text"), jobs.tokenizer_file())
    return docs.select("doc_id", "source", ids.alias("token_ids")).select("doc_id", "source", bpe.id_count(F.col("token_ids")).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing to target weights", mix_to_weights),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
