"""Quality scores by nearest-neighbour voting among labelled documents.

Texts become hashed counts of byte triples, of character-class patterns and of repeated words,
which a latent-semantic projection turns into short vectors. Every document is compared with
all labelled vectors by blocked cosine products, and its nearest neighbours vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays

#: Labelled documents that vote, at most; they are the only part of the model that is a sample.
VOTERS = 4096
NEIGHBOURS = 15
DIMENSIONS = 64

_TRIPLES, _PATTERNS, _ECHOES = 1024, 512, 2
FEATURES = _TRIPLES + _PATTERNS + _ECHOES

#: Space, line break, lower case and all non-ASCII letters, upper case, digit, sentence mark, other sign.
_KINDS = np.full(256, 2, np.uint64)
_KINDS[arrays.WORD_CLASSES == 0] = 0
_KINDS[0x0A] = 1
_KINDS[0x41:0x5B] = 3
_KINDS[0x30:0x3A] = 4
_KINDS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 6
_KINDS[list(b".,;:'\"?-")] = 5


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped hashed counts of each text, one row of unit length each (zeros for a text without features)."""
    n = len(offsets) - 1
    doc = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.zeros((n, FEATURES), np.float32)
    at = 0
    for codes, size, width in ((arrays.LOWER[data].astype(np.uint64) + np.uint64(1), 3, _TRIPLES), (_KINDS[data] + np.uint64(1), 4, _PATTERNS)):
        grams = arrays.gram_hashes(codes, size)
        inside = doc[: len(grams)] == doc[size - 1 :]
        cells = doc[: len(grams)][inside] * width + (grams[inside] % np.uint64(width)).astype(np.int64)
        found = np.log1p(np.bincount(cells, minlength=n * width).reshape(n, width))
        counts[:, at : at + width] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        at += width
    starts, ends, word_doc = arrays.tokens(data, offsets)
    codes = arrays.range_hashes(arrays.prefix_hashes(data), starts, ends)
    words = np.maximum(np.bincount(word_doc, minlength=n), 1)
    echo = (codes[1:] == codes[:-1]) & (word_doc[1:] == word_doc[:-1])
    counts[:, -2] = np.bincount(word_doc[1:][echo], minlength=n) / words
    seen = np.unique(codes ^ arrays.mix(word_doc.astype(np.uint64)), return_index=True)[1]
    counts[:, -1] = 1 - np.bincount(word_doc[seen], minlength=n) / words
    counts[np.diff(offsets) == 0] = 0
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Voters:
    """Projection and labelled vectors; of a bounded size whatever the corpus."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, found: np.ndarray) -> np.ndarray:
        latent = (found - self.centre) @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, found: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among the nearest voters, weighted by similarity; 0 for a text without features."""
        neighbours = min(neighbours, len(self.labels))
        if not neighbours:
            return np.zeros(len(found))
        near = self.project(found) @ self.vectors.T
        at = np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours]
        weights = np.maximum(np.take_along_axis(near, at, axis=1), 1e-6).astype(np.float64)
        shares = (weights * self.labels[at]).sum(axis=1) / weights.sum(axis=1)
        return np.where(found.any(axis=1), np.clip(shares, 0, 1), 0.0)


def fit(docs: DataFrame, labels: DataFrame, voters: int = VOTERS) -> Voters:
    """Vectors of at most ``voters`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored, and of several
    labels of one document the smallest counts. Only the sample's feature vectors reach the driver."""
    chosen = labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(voters)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            found = [row.tobytes() for row in features(*arrays.texts(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(found, pa.binary())], names=["doc_id", "label", "found"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("label", F.col("label").cast("double"))), "doc_id")
    rows = sorted(tuple(r) for r in sample.mapInArrow(read, "doc_id long, label double, found binary").collect())
    found = np.stack([np.frombuffer(r[2], np.float32) for r in rows]) if rows else np.zeros((0, FEATURES), np.float32)
    centre = found.mean(axis=0) if rows else np.zeros(FEATURES, np.float32)
    _, directions = np.linalg.eigh((found - centre).T @ (found - centre))
    projection = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS], np.float32)
    model = Voters(centre, projection, np.zeros((0, DIMENSIONS), np.float32), np.array([r[1] for r in rows]))
    return Voters(centre, projection, model.project(found), model.labels)


def score(docs: DataFrame, model: Voters) -> DataFrame:
    """``docs`` without its text, with ``score`` from 0 to 1. Null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = [c for c in docs.columns if c not in ("text", "score")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            found = shared.value.score(features(*arrays.texts(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(found)], names=[*carried, "score"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carried)
    return docs.select(*carried, "text").mapInArrow(rate, fields + "score double")
