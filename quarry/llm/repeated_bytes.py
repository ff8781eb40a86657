"""Exact removal of long repeated byte strings with a sorted suffix array.

Strings that may be equal are brought together under shared anchors, and each such set of suffixes
is put in order by deep-shallow sorting: multikey sorting on one eight-byte character after
another down to a shallow depth, then blind tries for the groups that still agree. Neighbours
that agree over the whole length are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm import arrays, repeats

#: Bytes of the strings that must not repeat.
LENGTH = 200
SHALLOW = 32


def _characters(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data) + 1, np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i : i + len(out)]
    return out


def _regroup(order: np.ndarray, group: np.ndarray, live: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the live places by key within their groups and split the groups; the keys and heads."""
    by = np.lexsort((key, group[live]))
    order[live] = order[live][by]
    key, old = key[by], group[live]
    head = np.concatenate([[True], (old[1:] != old[:-1]) | (key[1:] != key[:-1])])
    group[live] = live[np.maximum.accumulate(np.where(head, np.arange(len(live)), 0))]
    return key, head


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first ``length`` bytes, and whether each equals its predecessor.

    ``length`` and ``shallow`` are multiples of 8, and each suffix has ``length`` bytes. Equal
    suffixes keep the order of ``starts``."""
    chars = _characters(data)
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    same = np.zeros(len(starts), bool)
    live = order.copy()
    for depth in range(0, shallow, 8):
        if not len(live):
            return order, same
        _, head = _regroup(order, group, live, chars[starts[order[live]] + depth])
        live = live[~(head & np.concatenate([head[1:], [True]]))]
    # Blind tries: only the branching byte of each suffix against its group's first leaf is kept.
    while len(live):
        own, leaf = starts[order[live]], starts[order[group[live]]]
        common, side, byte = np.full(len(live), length), np.zeros(len(live), np.int64), np.zeros(len(live), np.int64)
        equal = np.arange(len(live))
        for depth in range(shallow, length, 8):
            a, b = chars[own[equal] + depth], chars[leaf[equal] + depth]
            differ = a != b
            if differ.any():
                at, a, b = equal[differ], a[differ], b[differ]
                zero = np.zeros(len(at), np.int64)
                for i in range(1, 8):
                    zero += (a ^ b) < np.uint64(1 << (8 * (8 - i)))
                common[at] = depth + zero
                side[at] = np.where(a < b, -1, 1)
                byte[at] = ((a >> ((7 - zero) * 8).astype(np.uint64)) & np.uint64(255)).astype(np.int64)
                equal = equal[~differ]
        branch = np.where(side < 0, common, np.where(side > 0, 2 * length - common + 1, length)) * 256 + byte
        branch, head = _regroup(order, group, live, branch)
        settled = branch == length * 256
        same[live[settled & ~head]] = True
        live = live[~(settled | (head & np.concatenate([head[1:], [True]])))]
    return order, same


def _symbols(length: int) -> repeats.Symbols:
    return repeats.Symbols(lambda data, offsets: (data, offsets), arrays.prefix_hashes, np.uint8, length, 16)


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False, whole_characters: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary, the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Each byte goes that lies in a string of ``length`` bytes which also starts anywhere else,
    in the same document or another; ``keep_first`` spares the first place of each string by
    ``doc_id`` and position. Strings never cross documents and are judged on the input. A null text
    is empty. Rows with a null ``doc_id`` come first. Cuts can fall inside a character;
    with ``whole_characters`` a character of which any byte stays is kept whole."""

    def repeating(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        found = np.zeros(len(data), bool)
        order, same = sort_suffixes(data, starts, length)
        found[starts[order[same]]] = True
        if not keep_first:
            found[starts[order[np.flatnonzero(same) - 1]]] = True
        return found

    spans = repeats.with_repeats(docs, _symbols(length), repeating, keep_first)
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    carried = [c for c in docs.columns if c not in added]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            data, offsets = arrays.texts(batch.column("text"))
            gone = repeats.covered(batch.column(repeats.SPANS), offsets)
            if whole_characters and len(data):
                character = np.cumsum((data & 0xC0) != 0x80)
                gone &= np.bincount(character, ~gone)[character] == 0
            total = np.concatenate([[0], np.cumsum(gone)])
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            begins[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
            runs = np.concatenate([[0], np.cumsum(begins)])
            kept_offsets = (offsets - total[offsets]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(kept_offsets), pa.py_buffer(data[~gone])])
            counts = [np.diff(offsets), np.diff(total[offsets]), np.diff(runs[offsets])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), kept, *map(pa.array, counts)], names=[*carried, *added])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carried)
    return spans.select(*dict.fromkeys([*carried, "text"]), repeats.SPANS).mapInArrow(cut, fields + "kept binary, n_bytes long, n_removed long, n_spans long")
