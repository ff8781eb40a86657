"""Quality rules: surface counts of each text and a language-model-free content score.

The score compares two multinomials over hashed token n-grams: one of trusted texts and one of
the whole raw corpus. A text's score is the mean log-likelihood ratio of its n-grams, so long
and short texts compare, and a fixed threshold decides every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays

#: Size of the hashed n-gram space; two tables of this size are all that leaves the corpus.
BUCKETS = 1 << 16
#: Added to every bucket's count, as a share of the mean count.
SMOOTHING = 0.1
#: Lowest mean log-likelihood ratio that is kept, in nats per n-gram.
THRESHOLD = -0.25
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))

SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"


def _buckets(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single tokens and pairs of neighbours, and the text of each."""
    starts, ends, doc = arrays.tokens(data, offsets, arrays.TOKEN_CLASSES)
    codes = arrays.range_hashes(sums, starts, ends)
    pairs = arrays.gram_hashes(codes, 2)
    inside = doc[1:] == doc[:-1]
    found = np.concatenate([codes, pairs[inside]]) % np.uint64(BUCKETS)
    return found.astype(np.int64), np.concatenate([doc, doc[1:][inside]])


def ngram_counts(docs: DataFrame, name: str) -> DataFrame:
    """Occurrences of each hashed n-gram in all texts: ``bucket``, ``name``.

    Each task adds up its own texts first, so the shuffle carries at most one row per bucket
    and task. Null and empty texts count nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in arrays.slices(batches):
            data, offsets = arrays.texts(batch.column("text"))
            total += np.bincount(_buckets(data, offsets, arrays.prefix_hashes(data))[0], minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", name])

    return docs.select("text").mapInArrow(count, f"bucket long, {name} long").groupBy("bucket").agg(F.sum(name).alias(name))


def fit(raw: DataFrame, *trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each hashed n-gram, trusted texts against the raw corpus.

    All rows of both count; the trusted ones can come in parts. Only the two fixed-size tables reach the driver. Without trusted
    texts every ratio is 0, which keeps all texts that pass the surface rules."""
    counts = np.zeros((2, BUCKETS))
    for row, df in [(0, raw), *((1, part) for part in trusted)]:
        for bucket, n in ngram_counts(df, "n").collect():
            counts[row, bucket] += n
    if not counts[1].any():
        return np.zeros(BUCKETS)
    totals = counts.sum(axis=1, keepdims=True)
    shares = (counts / totals + SMOOTHING / BUCKETS) / (1 + SMOOTHING)
    return np.log(shares[1]) - np.log(shares[0])


def measure(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """The columns of ``SCHEMA`` for the texts of one slice."""
    n = len(offsets) - 1
    count = lambda doc, w=None: np.bincount(doc, w, minlength=n)[:n]
    of = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    sums = arrays.prefix_hashes(data)
    starts, ends, doc = arrays.tokens(data, offsets)
    codes = arrays.range_hashes(sums, starts, ends)

    text_code = arrays.mix(np.arange(1, n + 1, dtype=np.uint64))
    repeats = np.zeros(len(codes) + 2, bool)
    inside = np.flatnonzero(doc[2:] == doc[:-2]) if len(doc) > 2 else np.empty(0, np.int64)
    twice = inside[arrays.repeated(arrays.gram_hashes(codes, 3)[inside] ^ text_code[doc[inside]])]
    for i in range(3):
        repeats[twice + i] = True

    breaks = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    line_of_word = np.unique(np.searchsorted(breaks, starts, "right") - 1)
    line_starts, line_ends = breaks[line_of_word], breaks[line_of_word + 1] if len(line_of_word) else breaks[:0]
    line_ends = line_ends - (data[line_ends - 1] == 0x0A)
    line_doc = np.searchsorted(offsets, line_starts, "right") - 1
    line_keys = arrays.range_hashes(sums, line_starts, line_ends) ^ text_code[line_doc]
    first = np.unique(line_keys, return_index=True)[1]

    buckets, gram_doc = _buckets(data, offsets, sums)
    score = count(gram_doc, weights[buckets]) / np.maximum(count(gram_doc), 1)
    return [
        count(doc),
        of((arrays.WORD_CLASSES[data] > 0) & ((data & 0xC0) != 0x80)),
        of(_IS_SYMBOL[data]),
        count(line_doc) - count(line_doc[first]),
        count(doc[repeats[: len(doc)]]),
        score,
    ]


def apply(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD, with_text: bool = False) -> DataFrame:
    """All columns of ``docs`` (the text only if asked for), its counts, ``score``, ``base_failed`` and ``kept``.

    Null and empty texts have no words and so fail the base rules. A column of ``docs`` that
    bears the name of a result is replaced by it."""
    ratios = docs.sparkSession.sparkContext.broadcast(weights)
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    carried = [c for c in docs.columns if c not in {*names, "base_failed", "kept"} and (with_text or c != "text")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            found = measure(*arrays.texts(batch.column("text")), ratios.value)
            kept = [batch.column(c) for c in carried]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(x.astype(np.float64 if x.dtype.kind == "f" else np.int64)) for x in found)], names=[*carried, *names])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carried)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        docs.select(*dict.fromkeys([*carried, "text"]))
        .mapInArrow(rate, fields + SCHEMA)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    )
