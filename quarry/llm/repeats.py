"""Strings of a fixed length that stand in more than one place of a corpus.

Comparing every string of ``window`` symbols (bytes or words) with all others would shuffle
one row per symbol. Instead each window is filed under its anchor, the short gram in it with the
smallest hash. Equal windows have equal anchors, and neighbouring windows mostly share one, so
a run of neighbouring windows is one row. Runs whose anchor stands nowhere else are done. Runs of equal content are settled by
counting. Only one run of each different content under a shared anchor is compared
symbol by symbol, by the matcher of the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import work_folder

#: Windows that one task compares at once. Of an anchor with more, each string is compared at two of its places only.
GROUP_WINDOWS = 1 << 20
#: Symbols whose anchors are looked for at once; longer texts take several overlapping pieces.
PIECE = 1 << 27

_POSITION = np.uint64((1 << 28) - 1)
#: A document is known by its id and a checksum of its text, so rows that share an id keep their own spans.
DOC = ["doc_id", "_checksum"]
SPANS = "_repeats"
#: Takes symbols, the bounds of the segments in them and the places of the windows to compare.
Matcher = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Symbols:
    """How to read texts: a text's ``codes`` (uint8 bytes or uint64 words) and text bounds."""

    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    hashed: Callable[[np.ndarray], np.ndarray]
    dtype: type
    window: int
    gram: int


def anchored_runs(codes: np.ndarray, bounds: np.ndarray, symbols: Symbols) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: anchor key, content hash, first window, windows."""
    window, gram = symbols.window, symbols.gram
    if len(bounds) == 2 and len(codes) - window >= PIECE:
        ats = range(0, len(codes) - window + 1, PIECE)
        parts = [anchored_runs(codes[at : at + PIECE + window - 1], np.array([0, min(len(codes) - at, PIECE + window - 1)]), symbols) for at in ats]
        key, content, first, count = map(np.concatenate, zip(*parts))
        return key, content, first + np.repeat(ats, [len(p[0]) for p in parts]), count
    reach = window - gram + 1
    if not (np.diff(bounds) >= window).any():
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    sums = symbols.hashed(codes)
    at = np.arange(len(codes) - gram + 1)
    keys = arrays.range_hashes(sums, at, at + gram)
    ranked = np.full(-(-len(keys) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    ranked[: len(keys)] = (keys & ~_POSITION) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.concatenate([np.arange(a, b - window + 1) for a, b in zip(bounds[:-1], bounds[1:]) if b - a >= window])
    anchors = (np.minimum(behind[starts], ahead[starts + reach - 1]) & _POSITION).astype(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.concatenate([heads, [len(starts)]]))
    first = starts[heads]
    return keys[anchors[heads]], arrays.range_hashes(sums, first, first + count - 1 + window), first, count


def _runs(docs: DataFrame, symbols: Symbols) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            codes, bounds = symbols.read(*arrays.texts(batch.column("text")))
            key, content, first, count = anchored_runs(codes, bounds, symbols)
            doc = np.searchsorted(bounds, first, "right") - 1
            own = batch.select(DOC).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(arrays.signed(key)), pa.array(arrays.signed(content)), *own.columns, pa.array(first - bounds[doc]), pa.array(count)],
                names=["key", "content", *DOC, "first", "windows"],
            )

    return docs.mapInArrow(find, "key long, content long, doc_id long, _checksum long, first long, windows long")


def _with_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Documents with the list of their ``runs`` (``key``, ``first``, ``windows``). Texts with a null id stand for their content too."""
    lists = runs.groupBy(*DOC).agg(F.collect_list(F.struct("key", "first", "windows")).alias("runs")).withColumnsRenamed({c: f"{c}_of" for c in DOC})
    return docs.join(lists, _same_place(DOC, [f"{c}_of" for c in DOC])).select(*DOC, "text", "runs")


def _same_place(left: list[str], right: list[str]) -> Column:
    return reduce(and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right)))


def _segments(docs: DataFrame, runs: DataFrame, symbols: Symbols) -> DataFrame:
    """The symbols of the wanted runs."""

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 5, (*[pa.int64()] * 4, pa.binary()))],
            names=["key", *DOC, "first", "symbols"],
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            codes, bounds = symbols.read(*arrays.texts(batch.column("text")))
            rows, size = [], 0
            for doc, (doc_id, copy, wanted) in enumerate(zip(*(batch.column(c).to_pylist() for c in (*DOC, "runs")))):
                for run in wanted:
                    at = int(bounds[doc]) + run["first"]
                    content = codes[at : at + run["windows"] - 1 + symbols.window].tobytes()
                    rows.append((run["key"], doc_id, copy, run["first"], content))
                    size += len(content)
                    if size > arrays.SLICE_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
            yield packed(rows)

    return _with_runs(docs, runs).mapInArrow(cut, "key long, doc_id long, _checksum long, first long, symbols binary")


def _windows(docs: DataFrame, runs: DataFrame, symbols: Symbols) -> DataFrame:
    """Each window of the runs as a row with the hash of its content, ``string``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches):
            codes, bounds = symbols.read(*arrays.texts(batch.column("text")))
            lists = batch.column("runs")
            own, held = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten()
            count = held.field("windows").to_numpy()
            doc = np.repeat(own, count)
            first = np.arange(len(doc)) + np.repeat(held.field("first").to_numpy() - np.cumsum(count) + count, count)
            string = arrays.range_hashes(symbols.hashed(codes), bounds[doc] + first, bounds[doc] + first + symbols.window)
            yield pa.RecordBatch.from_arrays([pa.array(arrays.signed(string)), *batch.select(DOC).take(pa.array(doc)).columns, pa.array(first)], names=["string", *DOC, "first"])

    return _with_runs(docs, runs).mapInArrow(find, "string long, doc_id long, _checksum long, first long")


def _matched(segments: DataFrame, matcher: Matcher, symbols: Symbols) -> DataFrame:
    """Spans of the windows that the matcher finds to repeat, among all segments of an anchor."""

    def spans(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(group).combine_chunks()
        data, offsets = arrays.texts(table.column("symbols").combine_chunks())
        codes, bounds = data.view(symbols.dtype), offsets // np.dtype(symbols.dtype).itemsize
        starts = np.concatenate([np.arange(a, b - symbols.window + 1) for a, b in zip(bounds[:-1], bounds[1:])])
        found = np.flatnonzero(matcher(codes, bounds, starts))
        segment = np.searchsorted(bounds, found, "right") - 1
        breaks = np.concatenate([[True], (np.diff(found) > symbols.window) | (np.diff(segment) > 0)]) if len(found) else np.empty(0, bool)
        heads = np.flatnonzero(breaks)
        lasts = np.concatenate([heads[1:], [len(found)]])[: len(heads)] - 1
        of = segment[heads]
        shift = table.column("first").to_numpy()[of] - bounds[of]
        own = table.select(DOC).take(pa.array(of)).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(c.combine_chunks() for c in own.columns), pa.array(found[heads] + shift), pa.array(found[lasts] + shift + symbols.window)],
            names=[*DOC, "start", "end"],
        )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys = batch.column("key").to_numpy()
            heads = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [batch.num_rows]])
            for a, b in zip(heads[:-1], heads[1:]):
                part = batch.slice(a, b - a)
                again = held and a == 0 and held[-1].column("key")[-1] == part.column("key")[0]
                if size >= GROUP_WINDOWS and not again:
                    yield spans(held)
                    held, size = [], 0
                held.append(part)
                size += len(part.column("symbols").buffers()[2] or b"") and sum(map(len, part.column("symbols").to_pylist())) // np.dtype(symbols.dtype).itemsize
        if held:
            yield spans(held)

    grouped = segments.repartition("key").sortWithinPartitions("key", *DOC, "first")
    return grouped.mapInArrow(match, "doc_id long, _checksum long, start long, end long")


def _common_strings(docs: DataFrame, runs: DataFrame, matcher: Matcher, symbols: Symbols, keep_first: bool, folder: str) -> DataFrame:
    """Spans of repeated windows in runs whose anchors are too common to be compared at once.

    Counting finds the strings that stand in more than one place. The matcher gets the first and the last place of each,
    however many copies there are, and a string that it confirms repeats in all of its places."""
    _windows(docs, runs, symbols).write.parquet(f"{folder}/windows")
    windows = docs.sparkSession.read.parquet(f"{folder}/windows")
    place = F.struct(*DOC, "first")
    strings = windows.groupBy("string").agg(F.min(place).alias("head"), F.max(place).alias("last")).where(~F.col("head").eqNullSafe(F.col("last")))
    strings.write.parquet(f"{folder}/strings")
    strings = docs.sparkSession.read.parquet(f"{folder}/strings")

    ends = strings.select(F.col("string").alias("key"), F.explode(F.array("head", "last")).alias("place")).select("key", "place.*", F.lit(1).alias("windows"))
    found = _matched(_segments(docs, ends, symbols), matcher, symbols)
    confirmed = strings.join(found, _same_place([f"last.{c}" for c in (*DOC, "first")], [*DOC, "start"]), "left_semi")
    repeated = windows.join(confirmed, "string")
    if keep_first:
        repeated = repeated.where(~place.eqNullSafe(F.col("head")))

    # Windows that overlap or adjoin are one span.
    in_text = Window.partitionBy(*DOC).orderBy("first")
    apart = repeated.select(*DOC, "first", F.coalesce(F.col("first") - F.lag("first").over(in_text) > symbols.window, F.lit(False)).cast("int").alias("apart"))
    spans = apart.withColumn("span", F.sum("apart").over(in_text)).groupBy(*DOC, "span")
    return spans.agg(F.min("first").alias("start"), (F.max("first") + symbols.window).alias("end")).drop("span")


def with_repeats(docs: DataFrame, symbols: Symbols, matcher: Matcher, keep_first: bool) -> DataFrame:
    """``docs`` with a column ``SPANS``: where its windows repeat, as unordered (start, end) in symbols.

    Every occurrence counts, in other documents and in the same one; with ``keep_first`` all but
    the first by ``doc_id`` and place. ``matcher`` tells for each place of
    its segments whether a repeated window starts there. Documents without a repeat have null spans. Rows with a null
    ``doc_id`` come before all others. Rows that are equal in ``doc_id`` and text count as two places but stand at the same one,
    so ``keep_first`` spares both."""
    spark = docs.sparkSession
    folder = work_folder(spark, "repeats")
    docs = docs.withColumn("_checksum", F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)))
    runs = _runs(docs.select(*DOC, "text"), symbols)
    shared = runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    runs.join(shared, "key").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    place = F.struct(*DOC, "first")
    contents = runs.groupBy("key", "content").agg(F.count("*").alias("n"), F.min(place).alias("place"), F.min("windows").alias("windows"))
    contents.write.parquet(f"{folder}/contents")
    contents = spark.read.parquet(f"{folder}/contents")

    repeated = runs.join(contents.where("n > 1").select("key", "content", "place"), ["key", "content"])
    if keep_first:
        repeated = repeated.where(~place.eqNullSafe(F.col("place")))
    whole = repeated.select(*DOC, F.col("first").alias("start"), (F.col("first") + F.col("windows") - 1 + symbols.window).alias("end"))

    mixed = contents.groupBy("key").agg(F.count("*").alias("n"), (F.sum("windows") > GROUP_WINDOWS).alias("common")).where("n > 1").select("key", "common")
    mixed.write.parquet(f"{folder}/anchors")
    mixed = spark.read.parquet(f"{folder}/anchors")
    texts, compared = docs.select(*DOC, "text"), contents.join(mixed, "key").select("place.*", "key", "windows", "common")
    spans = whole.union(_matched(_segments(texts, compared.where("not common"), symbols), matcher, symbols))
    if not mixed.where("common").isEmpty():
        spans = spans.union(_common_strings(texts, compared.where("common"), matcher, symbols, keep_first, folder))

    spans = spans.groupBy(*DOC).agg(F.collect_set(F.struct("start", "end")).alias(SPANS)).withColumnsRenamed({c: f"{c}_of" for c in DOC})
    return docs.join(spans, _same_place(DOC, [f"{c}_of" for c in DOC]), "left").drop("_checksum", *(f"{c}_of" for c in DOC))


def covered(spans: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Whether each symbol of the texts between ``bounds`` lies in a span of its text."""
    steps = np.zeros(int(bounds[-1]) + 1, np.int64)
    flat = spans.flatten()
    shift = np.repeat(bounds[:-1], np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    np.add.at(steps, flat.field("start").to_numpy() + shift, 1)
    np.add.at(steps, flat.field("end").to_numpy() + shift, -1)
    return np.cumsum(steps)[:-1] > 0
