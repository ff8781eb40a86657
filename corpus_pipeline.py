"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes (spark, docs, folder of the tables) and works on all documents that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_pairs, quality_rules, queries, repeated_bytes
from quarry.llm.near_duplicates import near_duplicates
from quarry.session import work_folder
from quarry.sources.tables import read_table


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """All columns but id, text and ``used`` under names that no operator gives to its results."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text", *used)})


def _restored(result: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    return result.select(*(F.col(c if c in ("doc_id", "text", *used) else f"`_own_{c}`").alias(c) for c in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the surface rules or read unlike trusted ones; null and empty texts fail."""
    judged = quality_rules.apply(_set_aside(docs), queries.quality_weights(docs, spark, root), with_text=True)
    return _restored(judged.where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, and all without a ``doc_id``."""
    copies = near_duplicates(docs.select("doc_id", "text")).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut long strings that stand more than once down to their first place; a null text becomes empty."""
    left = repeated_bytes.remove_repeats(_set_aside(docs), keep_first=True, whole_characters=True)
    cut = _restored(left.withColumn("text", F.col("kept").cast("string")), docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sample_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents towards balanced sources, languages and topics; nulls are values like any other."""
    mixed = queries.mixed(_set_aside(docs, "source", "lang"))
    return _restored(mixed.where("sampled"), docs, "source", "lang")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to the same text."""
    spec = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    encoded = byte_pairs.encode(docs.withColumn("digest", F.xxhash64("text")), spec, decoded="decoded")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", (F.xxhash64("decoded") == F.col("digest")).alias("decodes"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("mixing", sample_mix),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each result is written down and read again by the next stage."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
