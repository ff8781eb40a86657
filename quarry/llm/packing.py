"""Pack documents into training sequences of a fixed length, similar documents side by side.

Every document becomes a hashed vector of its tokens, projected to a few dimensions. A Hilbert
curve through that space puts all documents in one order in which neighbours are alike. The
tokens of all documents in this order are one long line, cut into sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import work_folder

#: Tokens of a sequence, a power of two.
SEQUENCE = 2048
#: Dimensions of the space that the curve fills, bits of each, and bits that part documents at one place. A double holds them all.
DIMENSIONS, BITS, TIE_BITS = 6, 6, 16
#: Places of a hashed document vector.
BUCKETS = 4096
#: Stretches of the curve for each task that packs them.
STRETCHES = 4
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 600_000
#: Words given to the tokenizer at once.
NEW_WORDS = 10_000

#: The tokenizer parts words into runs of letters (1) and of other signs (2), which it then merges. A digit, an apostrophe,
#: ``<`` or a character beyond printable ASCII follows other rules, so words with one go to it whole, here as bytes 0xFF.
_PARTS = arrays.WORD_CLASSES.copy()
_PARTS[[c for c in range(0x21, 0x7F) if not chr(c).isalpha()]] = 2
_PARTS[0xFF] = 3
_WHOLE = np.array([c in b"0123456789'<" or c >= 0x7F or c < 0x20 and _PARTS[c] for c in range(256)], bool)


class WordIds:
    """Token ids of words, found by hash and kept in flat arrays.

    ``spec`` is the content of a tokenizer file that ignores case and in which no token reaches across white space."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.clear()

    def clear(self) -> None:
        self.words, self.starts, self.sizes, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, words: np.ndarray, texts: list[str], whole: np.ndarray) -> None:
        """Keep the ids of new words; those that are one run need no more than the merges."""
        found: list[list[int]] = [[]] * len(texts)
        for i in np.flatnonzero(~whole).tolist():
            found[i] = [t.id for t in self.tokenizer.model.tokenize(texts[i])]
        rest = np.flatnonzero(whole).tolist()
        for at in range(0, len(rest), NEW_WORDS):
            part = rest[at : at + NEW_WORDS]
            for i, encoded in zip(part, self.tokenizer.encode_batch_fast([texts[i] for i in part], add_special_tokens=False)):
                found[i] = encoded.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        order = np.argsort(words := np.concatenate([self.words, words]), kind="stable")
        self.words, self.ids = words[order], np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.starts, self.sizes = np.concatenate([self.starts, starts])[order], np.concatenate([self.sizes, sizes])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and their number for each text."""
        data, offsets = arrays.texts(texts)
        starts, ends, _ = arrays.tokens(data, offsets)
        odd = np.concatenate([[0], np.cumsum(_WHOLE[data])])
        odd = odd[ends] > odd[starts]
        edges = np.zeros(len(data) + 1, np.int8)
        edges[starts[odd]] += 1
        edges[ends[odd]] -= 1
        whole = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
        starts, ends, rows = arrays.tokens(np.where(whole, np.uint8(0xFF), data), offsets, _PARTS)
        data = np.where(whole, data, arrays.LOWER[data])
        hashes = arrays.range_hashes(arrays.prefix_hashes(data), starts, ends)
        words, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(words, self.words, assume_unique=True)
        if new.any():
            text, first = data.tobytes(), first[new]
            self._learn(words[new], [text[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())], whole[starts[first]])
        at = np.searchsorted(self.words, words)[place]
        sizes = self.sizes[at]
        ids = self.ids[np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        if len(self.words) > REMEMBERED_WORDS:
            self.clear()
        return ids, np.bincount(rows, sizes, len(texts)).astype(np.int64)


@lru_cache(1)
def _word_ids(spec: str) -> WordIds:
    """One table of words for all tasks that a Python worker runs."""
    return WordIds(spec)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below ``2 ** bits``.

    From the highest bit down, coordinates are mirrored or swapped with the first one, which turns each
    cell as the curve enters it; Gray decoding then gives the order of the cells."""
    x = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis ^ turned) >> bit & 1
    return keys


def curve_keys(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Place on the curve of documents whose token ids stand one after another in ``ids``."""
    docs = np.repeat(np.arange(len(sizes)), sizes)
    buckets = (arrays.mix(ids.astype(np.uint64) + np.uint64(1)) % np.uint64(BUCKETS)).astype(np.int64)
    cells, counts = np.unique(docs * BUCKETS + buckets, return_counts=True)
    docs, weights = cells // BUCKETS, 1 + np.log(counts)
    norms = np.sqrt(np.bincount(docs, weights**2, len(sizes)))
    axes = np.random.default_rng(0).normal(size=(DIMENSIONS, BUCKETS))
    spread = np.stack([np.bincount(docs, weights * axis[cells % BUCKETS], len(sizes)) for axis in axes], axis=1) / np.maximum(norms, 1)[:, None]
    # A unit vector on a random axis is normally distributed; the logistic curve spreads that evenly over the cells.
    return hilbert_keys(np.floor((1 << BITS) / (1 + np.exp(-1.702 * spread))).astype(np.int64).clip(0, (1 << BITS) - 1), BITS)


def encode(docs: DataFrame, spec: str, end: int) -> DataFrame:
    """Token ids of every text and its place on the curve: ``doc_id``, ``ids``, ``doc_tokens``, ``curve``.

    ``spec`` is a tokenizer as ``WordIds`` takes it. ``ids`` are little-endian 32-bit integers, with ``end``
    after each document; null and empty texts have only that one."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        for batch in arrays.slices(batches):
            ids, sizes = words.encode(batch.column("text"))
            ids, sizes = np.insert(ids, np.cumsum(sizes), end), sizes + 1
            bounds = np.concatenate([[0], 4 * np.cumsum(sizes)])
            texts = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts, pa.array(sizes), pa.array(curve_keys(ids, sizes))], names=["doc_id", "ids", "doc_tokens", "curve"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, doc_tokens long, curve long")


def sequence_starts(total: int, sequence: int = SEQUENCE) -> np.ndarray:
    """Starts of the sequences that hold the last tokens of a line of ``total``, and its end.

    What does not fill a whole sequence is cut into falling powers of two, so that nothing is padded."""
    rest = total % sequence
    parts = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return total - rest + np.cumsum([0, *parts])


def pack(encoded: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of sequences in the order of the curve.

    ``encoded`` comes from ``encode``. Returns for each piece ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens of its sequence
    before it). A document is cut where a sequence ends. Without documents the result is empty."""
    spark = encoded.sparkSession
    folder = work_folder(spark, "packing")
    # Copies share their place on the curve; their ids part them, so that many copies are more than one stretch.
    placed = encoded.withColumn("curve", F.shiftleft("curve", TIE_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS)))
    placed.write.option("compression", "zstd").parquet(folder)
    table = spark.read.schema(placed.schema).parquet(folder)
    # Stretches of the curve with about as many documents each; a task may get several.
    n = STRETCHES * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted({0.0, *table.approxQuantile("curve", [i / n for i in range(1, n)], 0.25 / n)})
    table = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="curve", outputCol="stretch").transform(table)
    tokens = np.zeros(len(bounds) + 2, np.int64)
    for row in table.groupBy("stretch").agg(F.sum("doc_tokens").alias("tokens")).collect():
        tokens[int(row.stretch) + 1] = row.tokens
    before = np.cumsum(tokens)
    last = sequence_starts(int(before[-1]), sequence)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, place = -1, 0
        for batch in arrays.slices(batches, "ids"):
            sizes, stretches = batch.column("doc_tokens").to_numpy(), batch.column("stretch").to_numpy().astype(np.int64)
            # Places count on from the document before, or from the start of a new stretch.
            heads = np.flatnonzero(np.diff(stretches, prepend=stretch))
            running = np.cumsum(sizes) - sizes
            shift = np.full(len(sizes), place)
            for head in heads.tolist():
                shift[head:] = before[stretches[head]] - running[head]
            firsts = running + shift
            stretch, place = int(stretches[-1]), int(firsts[-1] + sizes[-1])
            yield _pieces(batch, firsts, sizes, last, sequence)

    ordered = table.repartition("stretch").sortWithinPartitions("stretch", "curve", "doc_id")
    return ordered.mapInArrow(cut, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _pieces(batch: pa.RecordBatch, firsts: np.ndarray, sizes: np.ndarray, last: np.ndarray, sequence: int) -> pa.RecordBatch:
    """Cut documents that begin at ``firsts`` of the line where a sequence ends; ``last`` are the starts of the last ones."""
    inner = (firsts + sizes - 1) // sequence - firsts // sequence  # whole multiples of a sequence inside each document
    rows = np.repeat(np.arange(len(firsts)), inner)
    cuts = (firsts[rows] // sequence + 1 + np.arange(len(rows)) - np.repeat(np.cumsum(inner) - inner, inner)) * sequence
    extra = last[last % sequence > 0]
    holders = np.searchsorted(np.append(firsts, firsts[-1] + sizes[-1]), extra, "right") - 1 if len(extra) else extra
    held = [(h, e) for h, e in zip(holders.tolist(), extra.tolist()) if 0 <= h < len(firsts) and firsts[h] < e < firsts[h] + sizes[h]]
    rows = np.concatenate([np.arange(len(firsts)), rows, np.array([h for h, _ in held], np.int64)])
    starts = np.concatenate([firsts, cuts, np.array([e for _, e in held], np.int64)])
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    ends = np.where(np.append(rows[1:] == rows[:-1], False), np.append(starts[1:], 0), firsts[rows] + sizes[rows])
    tail = np.searchsorted(last, starts, "right") - 1
    begin = np.where(tail < 0, starts // sequence * sequence, last[tail])
    texts = batch.column("ids").to_pylist()
    pieces = [texts[r][4 * a : 4 * b] for r, a, b in zip(rows.tolist(), (starts - firsts[rows]).tolist(), (ends - firsts[rows]).tolist())]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(rows)), pa.array(starts - firsts[rows]), pa.array(ends - starts), pa.array(pieces, pa.binary()),
         pa.array(sizes[rows]), pa.array(starts // sequence + np.maximum(tail, 0)), pa.array(starts - begin)],
        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )
