"""Corpus jobs: each takes the session and the folder of a corpus's tables
(documents, pages, labels, embeddings) and applies one operator to a whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import bpe, host_reputation, metric_tree, mixing, multi_index, phrases, quality_gam, simhash_anchors, stratified_shards, token_alignment, token_counts, toxicity, training_order
from feedspark.llm.shared import stored
from feedspark.plans.storage import checkpoint_root

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOKENIZER = "word_bpe_49k.json"
#: Tokenizers of two models whose token ids are compared.
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A document of at least this quality score is kept.
GOOD = 0.3
CONTEXT = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer's path in tokenizer_dir, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by listed rules and by the reputation of their hosts.
    A page whose document is labelled as low quality counts against its host."""
    outcomes = table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).cast("int").alias("bad"))
    return host_reputation.filter_urls(table(spark, folder, "pages"), outcomes, URL_RULES)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to, for checking stored encodings."""
    digests = bpe.encoding_digests(spark, F.col("text"), tokenizer_file(tokenizer_dir))
    return table(spark, folder, "documents").select("doc_id", digests.alias("found")).select("doc_id", "found.*")


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality_gam.AdditiveModel:
    """A model of labels.quality; documents whose id has a CRC-32 divisible by five are held out."""
    labels = table(spark, folder, "labels").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    return quality_gam.train(docs, labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it was held out from learning."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", quality_gam.quality_score(F.col("text"), quality_model(spark, folder, docs)).alias("score"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours found of every hundredth embedding."""
    return multi_index.near_neighbours(table(spark, folder, "embeddings"), every=100, k=10)


def best_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding."""
    return metric_tree.top_products(table(spark, folder, "embeddings"), every=50, k=5)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """A shard and a slot in it for every document, each shard with the mixture of sources of the whole."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    carried = {"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text)}
    placed = stratified_shards.stratified_shards(table(spark, folder, "documents"), shards, carry=carried)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def training_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token sequences in training order; returns where each one stands."""
    path = f"{checkpoint_root(spark)}/corpus/training-order-{uuid.uuid4().hex}"
    return training_order.write_training_order(table(spark, folder, "documents"), path, tokenizer_file(tokenizer_dir))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    words = stored(table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "word-counts")
    return mixing.mix_sources(words, F.col("size")).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near-duplicates."""
    found = simhash_anchors.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a model's context."""
    count = token_counts.token_count(spark, F.col("text"), tokenizer_file(tokenizer_dir))
    counted = table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, with its toxic passages; learnt from labels.toxic as quality_model learns quality."""
    docs, held_out = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    judged = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return judged.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages")


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are in the corpus."""
    found = token_alignment.link_counts(table(spark, folder, "documents"), *(tokenizer_file(tokenizer_dir, name) for name in ALIGNED))
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest word collocations of each language."""
    return phrases.collocations(table(spark, folder, "documents"))
