"""From raw documents to packed training sequences.

Five stages follow each other, each on all that the one before kept:

1. toxicity: documents that the classifier calls toxic go;
2. line dedup: lines that an earlier document holds go;
3. near-duplicates: of each group of near-duplicates one document stays;
4. passage dedup: passages that repeat word for word go;
5. packing: what is left becomes sequences of at most 1024 tokens.

Stages 2 and 4 also drop documents that lose all their text. All stages but the
last return the columns of ``documents``, with ``n_chars`` brought up to date.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import byte_bpe, repeated_lines, repeated_passages, sequence_packing, toxicity, weighted_minhash
from stratum.llm.shared import stored


def _trimmed(docs: DataFrame, before: DataFrame, changed: str) -> DataFrame:
    """Documents of which something is left or that are unchanged, in their old columns."""
    left = docs.where((F.col(changed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.when(F.col(changed) == 0, F.col("n_chars")).otherwise(F.char_length("text"))).select(*before.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train on the labelled documents and drop all that score as toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.with_scores(docs, model, score="toxicity").where(F.col("toxicity") < toxicity.CUT).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document holds."""
    return _trimmed(repeated_lines.drop_repeated_lines(docs), docs, "n_dropped")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return weighted_minhash.first_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that repeat word for word."""
    cut = repeated_passages.without_repeats(docs)
    return _trimmed(cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))), docs, "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return sequence_packing.pack_documents(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each result is written and read again before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
