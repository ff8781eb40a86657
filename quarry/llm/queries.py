"""The corpus operators applied to whole tables under a folder, with their production settings."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    byte_pairs, lexical_search, mixing, packing, quality_rules, quality_votes, repeated_bytes, repeated_words, spelling, token_counts, vector_search,
)
from quarry.llm.near_duplicates import near_duplicates
from quarry.sources.tables import read_table

#: Trusted documents whose ids go to every task at once.
TRUSTED_DOCUMENTS = 1_000_000
#: From this score on a document counts as good.
GOOD_SCORE = 0.3


def _tokenizer(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents").select("doc_id", "text")


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return token_counts.count_tokens(documents(spark, root), token_counts.read_vocabulary(str(_tokenizer("piece_bpe_32k.model"))))


def quality_weights(docs: DataFrame, spark: SparkSession, root: str) -> np.ndarray:
    """N-gram ratios of documents that people marked as good against all documents.

    All good ones count. Their ids go to every task in blocks of about ``TRUSTED_DOCUMENTS``, so
    that no text is shuffled."""
    good = read_table(spark, root, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    blocks = max(1, -(-good.count() // TRUSTED_DOCUMENTS))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks))
    return quality_rules.fit(docs, *(docs.join(F.broadcast(good.where(block == i)), "doc_id", "left_semi") for i in range(blocks)))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Surface counts, content score and verdict of every document."""
    docs = documents(spark, root)
    return quality_rules.apply(docs, quality_weights(docs, spark, root))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document and whether it is the one kept."""
    return near_duplicates(documents(spark, root))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all others."""
    return vector_search.top_k(read_table(spark, root, "embeddings").select("vec_id", "embedding"), "vec_id % 100 = 0", 10)


def repeated_strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings that stand elsewhere."""
    found = repeated_bytes.remove_repeats(documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    found = repeated_words.remove_repeats(documents(spark, root))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    found = byte_pairs.encode(documents(spark, root), _tokenizer("byte_bpe_50k.json").read_text(), decoded="decoded")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"),
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out to judge the scores."""
    docs = documents(spark, root)
    labels = read_table(spark, root, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = quality_votes.score(docs, quality_votes.fit(docs, labels))
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens`` and its place in the mix of sources, languages and topics."""
    measured = docs.withColumns({"topic": mixing.topic(F.col("text"), mixing.topic_words(docs)), "n_tokens": mixing.word_tokens(F.col("text"))})
    return mixing.mix(measured, F.col("n_tokens"), {name: F.col(name) for name in mixing.DIMENSIONS})


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """Probability and draw of every document towards flattened shares of source, language and topic."""
    found = mixed(read_table(spark, root, "documents"))
    return found.select("doc_id", "source", "lang", "topic", "keep_probability", "sampled")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every long word of the documents with the common word that it is a spelling of."""
    return spelling.variants(spelling.count_words(documents(spark, root)))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences, with a checksum of each piece."""
    encoded = packing.encode(documents(spark, root), _tokenizer("word_bpe_49k.json").read_text(), end=1)
    pieces = packing.pack(encoded)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents whose words come closest to each benchmark item."""
    return lexical_search.top_k(documents(spark, root), read_table(spark, root, "benchmark"))
