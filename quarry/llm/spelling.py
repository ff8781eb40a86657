"""Spelling variants: which words differ by one letter, and which common word each rare one stands for.

The vocabulary is a table of trie edges. A frontier of states (word, position, node, edits) moves
down the trie one letter at a time, by one join with the edges a level. A state that has used up
its edit follows only its own letters; at the end of the trie it names a neighbour.

Of two words that differ by one edit, either the first or the last half agrees. Each word thus
enters the trie at its middle, once as it is and once backwards, where few edges leave a node.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import arrays
from quarry.session import freeze

#: Words of fewer letters have too many neighbours to tell a variant from another word.
SHORTEST = 7
#: A word stands for a neighbour that is this many times as frequent.
TIMES = 10
#: Of so many runs of letters one loses a letter, chosen by its checksum.
DAMAGED = 31
#: Longest words that walk the trie, one join a letter; longer ones are almost never words and meet by hashes.
TRIE_LETTERS = 32
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 300_000


def damage(word: str, start: int) -> str:
    """``word`` without one letter if its checksum says so; ``start`` is the checksum of what stands before it."""
    h = zlib.crc32(word.encode(), start)
    return word if h % DAMAGED else word[: h % len(word)] + word[h % len(word) + 1 :]


def count_words(docs: DataFrame, damaged: bool = True) -> DataFrame:
    """Every word of at least ``SHORTEST`` letters that occurs twice or more: ``word``, ``n``.

    Words are whole runs of Latin letters, with A-Z in lower case. With ``damaged``, one in
    ``DAMAGED`` distinct runs of a document first loses a letter, as if misspelt there. Null texts
    have no words; a null ``doc_id`` counts as an empty one."""
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{SHORTEST},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in arrays.slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                words = Counter(runs.findall((text or b"").lower().decode()))  # lower() of bytes leaves other letters than A-Z
                if damaged:
                    start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                    for word, n in words.items():
                        found[damage(word, start)] += n
                else:
                    found.update(words)
            if len(found) > COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                found.clear()
        if found:
            yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.sum("n").alias("n")).where("n >= 2")


def _letter(at: Column) -> Column:
    return F.substring("word", at + 1, F.lit(1))


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of words of at most ``TRIE_LETTERS`` letters that are one edit apart, some of them twice."""
    spelt = freeze(words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards")).select(
        "backwards", F.char_length("word").cast("int").alias("size"), F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("word"),
    ))
    longest = spelt.agg(F.max("size")).first()[0] or 0
    middle = F.when(F.col("backwards"), F.ceil(F.col("size") / 2)).otherwise(F.floor(F.col("size") / 2))
    found, spent = [], None
    for level in range(SHORTEST // 2, longest):
        at = F.lit(level)
        # Words of each length have a trie of their own, so that the length of the neighbour tells what the edit is.
        edges = (
            spelt.where(F.col("size") > level)
            .groupBy("backwards", F.col("size").alias("goal"), F.substring("word", 1, level).alias("node"))
            .agg(F.collect_set(_letter(at)).alias("letters"))
        )
        states = spelt.where((F.col("size") >= level) & (middle <= level)).select(
            "backwards", F.explode(F.array("size", F.col("size") + 1)).alias("goal"), F.substring("word", 1, level).alias("node"),
            "word", at.alias("position"), F.lit(0).alias("edits"),
        )
        states = states.unionByName(spent) if spent else states
        own, same_size = _letter(F.col("position")), F.col("goal") == F.char_length("word")
        follow = F.filter("letters", lambda x: x == own)
        # Of two words of one length only the lesser looks for the other.
        edit = F.filter("letters", lambda x: F.when(same_size, x > own).otherwise(x != own))
        moved = (
            states.join(edges, ["backwards", "goal", "node"])
            .withColumn("letter", F.explode(F.when(F.col("edits") == 1, follow).otherwise(edit)))
            .select("backwards", "goal", F.concat("node", "letter").alias("node"), "word",
                    (F.col("position") + F.when((F.col("edits") == 1) | same_size, 1).otherwise(0)).alias("position"), F.lit(1).alias("edits"))
        )
        moved = freeze(moved)
        found.append(moved.where(F.col("goal") == level + 1))
        spent = moved.where(F.col("goal") > level + 1)
    forwards = lambda word: F.when(F.col("backwards"), F.reverse(word)).otherwise(F.col(word))
    pairs = words.select("word", F.col("word").alias("near")).limit(0)
    for ended in found:
        pairs = pairs.union(ended.select(forwards("word"), forwards("node")))
    return pairs


def _without_each_letter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of what stands on both sides of each gap in a word, and of each letter."""
    for batch in batches:
        for word, key in zip(batch["word"], batch["id"]):
            sums = arrays.prefix_sums(arrays.mix(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)))
            gaps = np.arange(len(sums))
            left = arrays.signed(arrays.range_hashes(sums, 0 * gaps, gaps))
            right = arrays.signed(arrays.range_hashes(sums, gaps, np.full(len(gaps), gaps[-1])))
            yield pd.DataFrame({"id": key, "kind": "whole", "place": gaps, "a": left, "b": right})
            yield pd.DataFrame({"id": key, "kind": "without", "place": gaps[:-1], "a": left[:-1], "b": right[1:]})


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs of long words that are one edit apart: the same on both sides of one place."""
    named = words.select("word", F.xxhash64("word").alias("id"))
    parts = freeze(named.mapInPandas(_without_each_letter, "id long, kind string, place long, a long, b long"))
    one, other = parts.where("kind = 'without'"), parts.select(F.col("id").alias("other"), F.col("kind").alias("other_kind"), "place", "a", "b")
    pairs = one.join(other, ["place", "a", "b"]).where("id <> other and (other_kind = 'whole' or id < other)").select("id", "other").distinct()
    return pairs.join(named, "id").join(named.select(F.col("id").alias("other"), F.col("word").alias("near")), "other").select("word", "near")


def neighbours(words: DataFrame) -> DataFrame:
    """All ordered pairs of different words one inserted, deleted or replaced letter apart: ``word``, ``near``."""
    size = F.char_length("word")
    pairs = _trie_neighbours(words.where(size <= TRIE_LETTERS))
    long = words.where(size >= TRIE_LETTERS)
    if not long.where(size > TRIE_LETTERS).isEmpty():
        pairs = pairs.union(_long_neighbours(long))
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: ``word``, ``root``. Every pass doubles the steps taken."""
    roots = freeze(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = freeze(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def variants(words: DataFrame) -> DataFrame:
    """The form that each word stands for: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has distinct ``word`` with their frequency ``n`` (see ``count_words``), of
    ``SHORTEST`` letters or more. A word's form is its most frequent neighbour, the first in code-point
    order of equally frequent ones, if that is ``TIMES`` as frequent as the word; else null. The root
    is where the forms of forms end. Without words the result is empty."""
    words = freeze(words.select("word", "n"))
    near = neighbours(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    is_form = -F.col("best.n") >= TIMES * F.col("n")
    found = freeze(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
