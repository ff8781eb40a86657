"""Near-duplicate documents by min-max hashing over word shingles.

A document is the set of its distinct five-word shingles. Each hash function gives two values
of its signature, the smallest and the largest hash of the set, so a signature takes half the
hash evaluations of plain minimum hashing. Documents that agree in a whole band of values are
candidates; their full sets decide whether they are linked. Groups of linked documents are
found without comparing all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.llm.graph import components
from quarry.session import freeze, work_folder

SHINGLE_WORDS = 5
#: Linked if 100 * shared shingles >= SIMILAR_PERCENT * all shingles of both.
SIMILAR_PERCENT = 75
#: 64 hash functions give 128 values. A pair of similarity 0.75 misses all 32 bands of 4 values
#: with probability (1 - 0.75**4)**32 < 1e-5.
HASHES = 64
BAND_VALUES = 4

_FACTORS = (arrays.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
#: Four bits of every signature value are kept for a quick look at a pair. A pair of similarity 0.75
#: differs in 64 of the 512 bits on average with a deviation of 11; at most so many may differ.
BITS_APART = 120


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, ASCII letters in lower case.

    A text of fewer words has its whole word sequence as its one shingle; a text without words
    has none."""
    data = arrays.LOWER[data]
    starts, ends, doc = arrays.tokens(data, offsets)
    codes = arrays.range_hashes(arrays.prefix_hashes(data), starts, ends)
    bounds = np.searchsorted(doc, np.arange(len(offsets)))
    grams = arrays.gram_hashes(codes, size)
    found = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        found.append(np.unique(grams[a : b - size + 1]) if b - a >= size else arrays.gram_hashes(codes[a:b], b - a) if b > a else codes[:0])
    return found


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of a non-empty set, hashes of ``BAND_VALUES`` signature values each, and its 512 bits."""
    low = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    high = np.zeros(HASHES, np.uint32)
    codes = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(codes), 512):
        hashed = _FACTORS * codes[at : at + 512]
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    values = np.concatenate([low, high]).astype(np.uint64)
    bands = values.reshape(-1, BAND_VALUES)
    keys = np.arange(len(bands), dtype=np.uint64)
    for i in range(BAND_VALUES):
        keys = arrays.mix(keys * np.uint64(31) + bands[:, i])
    nibbles = (arrays.mix(values) & np.uint64(15)).reshape(-1, 16)
    return keys, (nibbles << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def sketches(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, a hash of its whole set, its band keys and bits."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            sets = shingle_sets(*arrays.texts(batch.column("text")))
            whole = np.array([arrays.mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)
            signs = [tuple(map(arrays.signed, signature(s))) if len(s) else (None, None) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(arrays.signed(whole)), *(pa.array([s[i] for s in signs], pa.list_(pa.int64())) for i in (0, 1))],
                names=["doc_id", "n_shingles", "whole", "bands", "bits"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, whole long, bands array<long>, bits array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            sets = [arrays.signed(s) for s in shingle_sets(*arrays.texts(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(build, "node long, shingles array<long>")


def _similar(shared: Column, sizes: Column) -> Column:
    """Whether sets of together ``sizes`` shingles that share so many are linked."""
    return 100 * shared >= SIMILAR_PERCENT * (sizes - shared)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of ``a`` and ``b``, their full sets compared.

    Adds ``shared``, the size of the intersection, ``delta``, the shingles that only one of them has,
    ``centre_size``, the size of the set of ``b``, and ``linked``."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    counted = pairs.join(one, "a").join(other, "b").withColumn("shared", F.size(F.array_intersect("sa", "sb")))
    return counted.select(
        "a", "b", "shared", F.concat(F.array_except("sa", "sb"), F.array_except("sb", "sa")).alias("delta"),
        F.size("sb").alias("centre_size"), _similar(F.col("shared"), F.size("sa") + F.size("sb")).alias("linked"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    The component is the smallest ``doc_id`` reachable over links; one document of each
    component is kept. Texts without words are linked with nothing. Rows that share a
    ``doc_id`` are one document; rows with a null ``doc_id`` keep a null component and are kept.

    Every document is first compared with one centre of each band bucket that it is in: the document
    that shares the most buckets with others. Most of a group is linked to its centre and needs no
    more. Each other one is held against all documents of its centre's buckets: what sets them apart from
    the centre tells exactly what two documents share with each other, so only real links leave that join."""
    spark = docs.sparkSession
    folder = work_folder(spark, "near-duplicates")
    sketches(docs).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")

    # Documents with equal sets are one node, named by the smallest doc_id.
    equal = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("node"))
    nodes = sketched.join(equal, ["whole", "n_shingles"]).where("doc_id = node")
    buckets = nodes.select(F.explode("bands").alias("key"), "node")
    shared = buckets.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n")).where("low < high")
    buckets.join(shared.select("key", "n"), "key").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    degrees = buckets.groupBy("node").agg(F.sum("n").alias("degree"))
    _sets(docs.join(degrees.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    ranked = buckets.join(degrees, "node")
    centres = ranked.groupBy("key").agg(F.max(F.struct("degree", -F.col("node"))).alias("most")).select("key", (-F.col("most.col2")).alias("b"))
    pairs = buckets.select("key", F.col("node").alias("a")).join(centres, "key").where("a <> b").select("a", "b").distinct()
    _compared(pairs, sets).write.parquet(f"{folder}/centred")
    centred = spark.read.parquet(f"{folder}/centred")
    links = centred.where("linked").select("a", "b")
    found = freeze(components(links))

    component = found.select(F.col("node").alias("a"), "component")
    marks = nodes.select(F.col("node").alias("a"), F.col("n_shingles").alias("size"), "bits")
    kept = ("a", "size", "bits", "shared", "delta", F.coalesce("component", "a").alias("component"))
    cells = centred.join(marks, "a").join(component, "a", "left").select("b", "centre_size", "linked", F.struct(*kept).alias("x"))
    alone = cells.where("not linked").select("b", "centre_size", "x")
    others = cells.select("b", F.col("linked").alias("near"), F.col("x").alias("y"))
    sizes = F.col("x.size") + F.col("y.size")
    at_most = F.least("x.shared", "y.shared") + F.least(F.col("x.size") - F.col("x.shared"), F.col("y.size") - F.col("y.shared"))
    apart = sum(F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(2 * HASHES // 16))
    exact = F.col("x.shared") + F.col("y.shared") - F.col("centre_size") + F.size(F.array_intersect("x.delta", "y.delta"))
    # The cheap bounds come first and spare most pairs the exact count.
    linked = (F.col("near") | (F.col("x.a") < F.col("y.a"))) & (F.col("x.component") != F.col("y.component")) & _similar(at_most, sizes) & (apart <= BITS_APART) & _similar(exact, sizes)
    further = alone.join(others, (alone.b == others.b) & linked).select(F.col("x.a").alias("a"), F.col("y.a").alias("b"))
    found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(further))

    result = sketched.join(equal, ["whole", "n_shingles"], "left").withColumn("node", F.coalesce("node", "doc_id")).join(found, "node", "left")
    component = F.coalesce("component", "node")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
