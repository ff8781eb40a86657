"""Removal of repeated word passages by relative Lempel-Ziv parsing.

Documents are parsed against reference blocks: all passages of the corpus that share an anchor,
in document order, with an index of their word windows. A greedy parse covers each passage with
the longest factors that also stand earlier; a factor of at least a window's length is a
repeated span. The next look-up starts at the first window that crosses the factor's end, so no repeat is
missed at the boundary between factors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm import arrays, repeats

#: Words of the passages that must not repeat.
WORDS = 20


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of all texts, and the texts' bounds in words."""
    starts, ends, doc = arrays.tokens(data, offsets)
    return arrays.range_hashes(arrays.prefix_hashes(data), starts, ends), np.searchsorted(doc, np.arange(len(offsets)))


def parse(codes: np.ndarray, bounds: np.ndarray, starts: np.ndarray, words: int = WORDS) -> np.ndarray:
    """Whether the window at each place also starts earlier among the passages.

    The passages between ``bounds`` are reference and text at once: each is factored against
    everything before it. Factors begin at the windows in ``starts`` only."""
    repeated = np.zeros(len(codes), bool)
    sums = arrays.prefix_sums(codes)
    _, first, which = np.unique(arrays.range_hashes(sums, starts, starts + words), return_index=True, return_inverse=True)
    earliest = np.full(len(codes), -1)
    earliest[starts] = starts[first[which]]
    ends = bounds[np.searchsorted(bounds, np.arange(len(codes)), "right")]
    known = (earliest >= 0) & (earliest < np.arange(len(codes)))
    candidates = np.flatnonzero(known)
    done = 0
    for at in candidates.tolist():
        if at < done:
            continue
        source = int(earliest[at])
        longest = min(int(ends[at]) - at, int(ends[source]) - source)
        differ = codes[at + words : at + longest] != codes[source + words : source + longest]
        length = words + int(differ.argmax()) if differ.any() else longest
        done = at + length - words + 1
        repeated[at:done] = True
    return repeated


def remove_repeats(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` with ``kept`` (the words left, joined by single spaces), ``n_words`` and ``n_removed``.

    Each word goes that lies in a passage of ``words`` words which also starts earlier: in a
    document of smaller ``doc_id``, or further up in the same one. Words are runs without white
    space and compare unchanged; passages never cross documents and are judged on the input. A null text
    has no words. Rows with a null ``doc_id`` come before all others."""
    symbols = repeats.Symbols(word_codes, arrays.prefix_sums, np.uint64, words, min(4, words))
    spans = repeats.with_repeats(docs, symbols, lambda codes, bounds, starts: parse(codes, bounds, starts, words), keep_first=True)
    added = ["kept", "n_words", "n_removed"]
    carried = [c for c in docs.columns if c not in added]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            data, offsets = arrays.texts(batch.column("text"))
            starts, ends, doc = arrays.tokens(data, offsets)
            bounds = np.searchsorted(doc, np.arange(len(offsets)))
            left = ~repeats.covered(batch.column(repeats.SPANS), bounds)
            # Copy each kept word with one more byte, which becomes the space behind it.
            sizes = (ends - starts + 1) * left
            to = np.cumsum(sizes)
            text = np.append(data, np.uint8(0))[np.arange(to[-1] if len(to) else 0) + np.repeat(starts - to + sizes, sizes)]
            text[to[left] - 1] = 0x20
            size = np.concatenate([[0], to])[bounds]
            joined = [text[a : max(a, b - 1)].tobytes() for a, b in zip(size[:-1], size[1:])]
            counts = np.diff(bounds), np.diff(np.concatenate([[0], np.cumsum(~left)])[bounds])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(joined, pa.binary()).cast(pa.string()), *map(pa.array, counts)], names=[*carried, *added])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carried)
    return spans.select(*dict.fromkeys([*carried, "text"]), repeats.SPANS).mapInArrow(cut, fields + "kept string, n_words long, n_removed long")
