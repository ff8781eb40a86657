"""Ranked word search of whole document tables, by the best positions of impact lists.

Every task indexes its documents block by block. Each term has a list of its documents with the
highest impact first. A search reads the lists from the top and looks up every document it meets in
all lists at once. The best position of a list is the first entry not seen yet, whether by reading or
by lookup; the impacts there bound the score of every document not met. The search stops when that
bound is strictly below the k-th score, so that equal scores are never missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import arrays

#: Items whose terms go to every task at once; more items take another pass over the documents.
ITEMS_AT_ONCE = 20_000
#: Bytes of text indexed at once.
BLOCK_BYTES = 32 << 20
#: Entries read from each list before the bound is looked at again; doubles each time.
FIRST_READ = 8

#: Letters, digits and all characters beyond ASCII make up terms.
TERM_CLASSES = np.array([chr(c).isalnum() or c >= 0x80 for c in range(256)], np.uint8)


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term in the texts of a batch and the number of its row."""
    data, offsets = arrays.texts(batch.column("text"))
    starts, ends, rows = arrays.tokens(data, offsets, TERM_CLASSES)
    return arrays.range_hashes(arrays.prefix_hashes(arrays.LOWER[data]), starts, ends), rows


def item_terms(items: DataFrame) -> DataFrame:
    """Each distinct term of each item: ``item_id``, ``term`` (a hash). Rows of one id are one item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            terms, rows = _terms(batch)
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)), pa.array(arrays.signed(terms))], names=["item_id", "term"])

    return items.select("item_id", "text").mapInArrow(run, f"item_id {items.schema['item_id'].dataType.simpleString()}, term long").distinct()


def _count(docs: DataFrame, wanted: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms in them, and for each wanted term the documents that hold it."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        held = np.zeros(len(wanted) + 2, np.int64)
        for batch in arrays.slices(batches):
            terms, rows = _terms(batch)
            held[-2] += len(np.unique(rows))
            held[-1] += len(terms)
            number, rows = _numbered(terms, rows, wanted)
            held += np.bincount(np.unique(rows * len(wanted) + number) % max(len(wanted), 1), minlength=len(held))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held)], names=["number", "n"])

    held = np.zeros(len(wanted) + 2, np.int64)
    for row in docs.select("text").mapInArrow(run, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).collect():
        held[row.number] = row.n
    return int(held[-2]), int(held[-1]), held[:-2]


def _numbered(terms: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in the sorted ``wanted`` of the terms that stand there, with their rows."""
    if not len(wanted):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
    hit = wanted[at] == terms
    return at[hit], rows[hit]


class ImpactLists:
    """Impact lists of a block of documents, numbered in ascending order of their ids."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((docs, -impacts, terms))
        self.docs, self.impacts, self.n_terms = docs[order], impacts[order], n_terms
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        keys = self.docs * n_terms + terms[order]
        self.entries = np.argsort(keys)
        self.keys = keys[self.entries]
        self.seen = np.zeros(len(keys) + 1, bool)
        self.read = 0

    def _look_up(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Entry of every document in the list of every term, or -1."""
        keys = docs[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.entries[at], -1)

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are the ``k`` best of at least ``least`` (above 0)."""
        terms = terms[self.starts[terms] < self.starts[terms + 1]]
        best, ends = self.starts[terms], self.starts[terms + 1]
        met, scores, touched, size = np.empty(0, np.int64), np.empty(0, np.int64), [], FIRST_READ
        while (open_lists := best < ends).any() and self.impacts[best[open_lists]].sum() >= max(least, 1):
            entries = np.concatenate([np.arange(a, min(a + size, b)) for a, b in zip(best.tolist(), ends.tolist())])
            docs = np.unique(self.docs[entries[~self.seen[entries]]])
            found = self._look_up(docs, terms)
            scores = np.concatenate([scores, np.where(found >= 0, self.impacts[found], 0).sum(axis=1)])
            met = np.concatenate([met, docs])
            touched.append(found[found >= 0])
            self.seen[touched[-1]] = True
            for i in np.flatnonzero(open_lists).tolist():
                ahead = self.seen[best[i] : ends[i]]
                gap = int(ahead.argmin())
                best[i] = ends[i] if ahead[gap] else best[i] + gap
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            size *= 2
        for entries in touched:
            self.seen[entries] = False
        self.read += len(met)
        return met, scores


def impacts(counts: np.ndarray, lengths: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Share of a term in a document's score: rare terms weigh more, repeats and long documents count less.

    All in whole numbers, so that every machine gives the same ranking."""
    size = 10 + 90 * lengths * n_docs // n_terms
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * size))


def _search(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """The best documents of each task for each item of a block of items."""
    listed = terms.groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()
    asked = [np.array(r.terms, np.int64).view(np.uint64) for r in listed]
    wanted = np.unique(np.concatenate([*asked, np.empty(0, np.uint64)]))
    n_docs, n_terms, held = _count(docs, wanted)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((wanted, weights, [np.searchsorted(wanted, a) for a in asked]))

    def index(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ImpactLists]:
        ids = np.concatenate([b.column("doc_id").to_numpy(zero_copy_only=False) for b in batches])
        by_id = np.argsort(ids, kind="stable")
        number = np.empty(len(ids), np.int64)
        number[by_id] = np.arange(len(ids))
        at, parts = 0, []
        for batch in batches:
            found, rows = _terms(batch)
            lengths = np.bincount(rows, minlength=batch.num_rows)
            found, rows = _numbered(found, rows, shared.value[0])
            cells, counts = np.unique(rows * len(shared.value[0]) + found, return_counts=True)
            rows, found = np.divmod(cells, max(len(shared.value[0]), 1))
            parts.append((number[at + rows], found, impacts(counts, lengths[rows], shared.value[1][found], n_docs, max(n_terms, 1))))
            at += batch.num_rows
        return ids[by_id], ImpactLists(*map(np.concatenate, zip(*parts)), len(shared.value[0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value[2]
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        for block in _blocks(arrays.slices(batches)):
            ids, lists = index(block)
            for i, item in enumerate(asked):
                docs, scores = best[i]
                met, found = lists.search(item, k, int(scores[-1]) if len(scores) == k else 0)
                docs, scores = np.concatenate([docs, ids[met]]), np.concatenate([scores, found])
                top = np.lexsort((docs, -scores))[:k]
                best[i] = docs[top], scores[top]
        sizes = [len(docs) for docs, _ in best]
        if sum(sizes):
            docs, scores = map(np.concatenate, zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(docs), pa.array(scores)], names=["item", "doc_id", "score"])

    names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(listed)], f"item long, item_id {terms.schema['item_id'].dataType.simpleString()}")
    found = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "item long, doc_id long, score long").where("score > 0")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Batches gathered up to ``BLOCK_BYTES`` each."""
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def top_k(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the words of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of
    letters, digits and characters beyond ASCII, with A-Z in lower case; each counts once in an item. Equal
    scores are in order of ``doc_id``. Documents without an id are counted but not found; null and empty texts
    have no terms, and items without a hit no rows."""
    terms = item_terms(items)
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    if blocks <= 1:
        return _search(docs, terms, k)
    found = None
    for i in range(blocks):
        part = _search(docs, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i), k)
        found = found.union(part) if found else part
    return found
