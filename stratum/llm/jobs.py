"""Corpus jobs over a folder of Parquet tables, one function for each.

Every job takes the session and the folder and returns its result. Tables:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import byte_bpe, main_text, phrases, ptolemaic_clusters, quality_rules, repeated_lines, repeated_passages, sequence_packing, shards, toxicity, vector_graph, weighted_minhash, winnowing
from stratum.llm.shared import shared_root


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _ranks(folder: str | None) -> bytes:
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.page_texts(_read(spark, folder, "pages"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words or more that occur more than once; per document the counts and a digest of what stays."""
    cleaned = repeated_passages.without_repeats(_read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids and decode these again, with digests of both."""
    return byte_bpe.round_trip_digests(_read(spark, folder, "documents"), _ranks(tokenizer_dir))


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of at most 1024 tokens."""
    return sequence_packing.pack_documents(_read(spark, folder, "documents"), _ranks(tokenizer_dir))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return vector_graph.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a classifier that saw the labels of two thirds of the ids."""
    docs = _read(spark, folder, "documents")
    model = toxicity.fit(docs, _read(spark, folder, "labels"), toxicity.third() != 1)
    scored = toxicity.with_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(toxicity.third() == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, named by its smallest id."""
    return weighted_minhash.near_duplicate_groups(_read(spark, folder, "documents")).select("doc_id", "class_id")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds; per document the counts and a digest of what stays."""
    cleaned = repeated_lines.drop_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over eight shards of near-equal bytes. The slot map of a folder is kept, so later loads move few documents."""
    maps = f"{shared_root(spark)}/slot-maps/{zlib.crc32(folder.encode()):08x}"
    return shards.shard_documents(_read(spark, folder, "documents"), maps)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and tell how alike they are."""
    compared = winnowing.compare_edits(_read(spark, folder, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all vectors of 64 components around 40 centroids."""
    return ptolemaic_clusters.cluster(_read(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(_read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by the quality rules, with the counts behind the verdict and the rules that it breaks."""
    return quality_rules.judge(_read(spark, folder, "documents").select("doc_id", "text")).drop("text")
