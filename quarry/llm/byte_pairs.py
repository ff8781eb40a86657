"""Byte-level BPE encoding and decoding with an index of pair occurrences.

The distinct words of a batch are encoded together. An index maps each mergeable pair to all
places where it stands, in whatever word; the pairs are merged in ascending rank, each at all its
places at once, and every merge updates the lists of the pairs that it makes. A merge only
makes pairs of higher rank, so one ascending sweep finishes all words.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quarry.llm import arrays

#: Distinct words whose ids a task remembers between batches.
REMEMBERED_WORDS = 300_000
#: Bytes of text whose new words are encoded together.
BATCH_BYTES = 8 << 20

#: How byte-level vocabularies part a text before merging: English contractions, then runs of letters, of
#: digits and of other signs with one space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space and what follows it. No word reaches from one chunk into the next, so chunks are looked up whole.
CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


class BytePairs:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, spec: str):
        found = json.loads(spec)
        ids: dict[str, int] = found["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in found.get("added_tokens", [])}
        letters = _byte_letters()
        of = {letter: b for b, letter in enumerate(letters)}
        self.bytes_of = {i: bytes(of[c] for c in token) for token, i in ids.items() if all(c in of for c in token)}
        self.bytes_of |= {i: token.encode() for token, i in self.added.items()}
        self.byte_ids = np.array([ids[letter] for letter in letters])
        self.merged = []
        for pair in found["model"]["merges"]:
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merged.append((ids[a], ids[b], ids[a + b]))
        pairs = np.array([a << 32 | b for a, b, _ in self.merged])
        self.rank_at = np.argsort(pairs)
        self.pairs = pairs[self.rank_at]
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or -1."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0), self.rank_at[at], -1)

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each word."""
        data = [w.encode() for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        ends = np.cumsum(sizes + 1)
        symbols = np.full(int(ends[-1]) + 1 if len(data) else 1, -1, np.int64)
        inner = np.ones(len(symbols), bool)
        inner[0] = False
        inner[ends] = False
        symbols[inner] = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(starts: np.ndarray) -> None:
            ranks = self._ranks(symbols[starts], symbols[after[starts]])
            starts, ranks = starts[ranks >= 0], ranks[ranks >= 0]
            by = np.argsort(ranks, kind="stable")
            starts, ranks = starts[by], ranks[by]
            heads = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, a, b in zip(ranks[heads].tolist(), heads, [*heads[1:], len(ranks)]):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(starts[a:b])

        index(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, both = self.merged[rank]
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[np.diff(at, prepend=-1) > 0]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]  # an earlier merge may have taken one of the two
            if left == right:  # of overlapping pairs the first, third, ... merge
                run = np.flatnonzero(np.concatenate([[True], after[at[:-1]] != at[1:]])) if len(at) else at
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            to = after[at]
            symbols[at], symbols[to] = both, -2
            after[at] = after[to]
            before[after[at]] = at
            index(np.concatenate([before[at], at]))
        left = symbols != -2
        bounds = np.concatenate([[0], np.cumsum(left)])[np.concatenate([[0], ends])]
        ids = symbols[left].tolist()
        return [tuple(ids[a + 1 : b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def encode(self, texts: list[str], known: dict[str, tuple[int, ...]]) -> list[list[int]]:
        """Token ids of each text. ``known`` holds the ids of chunks seen before and takes the new ones."""
        parted = []
        for text in texts:
            parts = self.split.split(text) if self.split else [text]
            parted.append(list(chain.from_iterable([p] if p in self.added else CHUNKS.findall(p) for p in parts)))
        new = list(set(chain.from_iterable(parted)) - known.keys())
        parts = [WORDS.findall(c) if c not in self.added else [] for c in new]
        words = list(set(chain.from_iterable(parts)))
        ids = dict(zip(words, self.encode_words(words)))
        known.update((c, tuple(chain.from_iterable(map(ids.__getitem__, p))) if p else (self.added[c],)) for c, p in zip(new, parts))
        return [list(chain.from_iterable(map(known.__getitem__, chunks))) for chunks in parted]

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, added tokens included; broken characters become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def encode(docs: DataFrame, spec: str, decoded: str | None = None) -> DataFrame:
    """``docs`` without its text, with ``token_ids`` and, if named, a column of the text decoded from them.

    ``spec`` is the content of a tokenizer file and the only thing sent to the tasks. Null and
    empty texts have no tokens. Columns of ``docs`` with the names of results are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    added = ["token_ids", *([decoded] if decoded else [])]
    carried = [c for c in docs.columns if c not in {"text", *added}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, known = BytePairs(shared.value), {}
        for batch in arrays.slices(batches, limit=BATCH_BYTES):
            ids = pairs.encode([t or "" for t in batch.column("text").to_pylist()], known)
            found = [pa.array(ids, pa.list_(pa.int32()))]
            if decoded:
                found.append(pa.array([pairs.decode(x) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *found], names=[*carried, *added])
            if len(known) > REMEMBERED_WORDS:
                known.clear()

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in carried)
    return docs.select(*carried, "text").mapInArrow(run, fields + "token_ids array<int>" + (f", `{decoded}` string" if decoded else ""))


def decode(encoded: DataFrame, spec: str) -> DataFrame:
    """``encoded`` with ``text`` in place of its ``token_ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(spec)
    carried = [c for c in encoded.columns if c not in ("token_ids", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            found = pa.array([pairs.decode(x or []) for x in batch.column("token_ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), found], names=[*carried, "text"])

    fields = "".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}, " for c in carried)
    return encoded.select(*carried, "token_ids").mapInArrow(run, fields + "text string")
