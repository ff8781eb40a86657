"""Texts of an Arrow batch as flat numpy arrays: bytes, tokens and their hashes.

All texts of a slice lie one after another in one byte array with their offsets, so a single
numpy expression works on many texts. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

#: 0 for white space (space, tab, line feed, vertical tab, form feed, carriage return), else 1.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[[0x20, *range(0x09, 0x0E)]] = 0

#: As above, but ASCII punctuation and symbols are 2, so they part from letters and digits.
TOKEN_CLASSES = WORD_CLASSES.copy()
TOKEN_CLASSES[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 2

#: A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes in ``column``, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORD_CLASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the maximal runs of one non-zero byte class."""
    kinds = np.zeros(len(data) + 1, np.uint8)
    kinds[:-1] = classes[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:])
    change[offsets] = True
    edges = np.flatnonzero(change)
    inner = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][inner], edges[1:][inner]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        made = []
        for factor in (_BASE, _INVERSE):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            made.append(np.multiply.accumulate(table))
        _powers = made[0], made[1]
    return _powers


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hashes`` gives the hash of any range of codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_tables(len(codes) + 1)[0][: len(codes)], out=sums[1:])
    return sums


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``prefix_sums`` of the bytes of a text."""
    return prefix_sums(_BYTE_CODES[data])


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ranges, equal for equal content wherever it stands."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive codes (empty if there are fewer)."""
    count = max(0, len(codes) - n + 1)
    h = np.full(count, n, np.uint64)
    for i in range(n):
        h = h * np.uint64(_BASE) + codes[i : i + count]
    return mix(h)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key stands more than once in ``keys``."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def signed(h: np.ndarray) -> np.ndarray:
    """The same bits as Spark's long."""
    return h.view(np.int64)
