"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from quarry.llm import spelling


def _is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(counts: dict[str, int]) -> set[tuple]:
    found = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if _is_near(word, w))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        found[word] = form, n, len(near), counts[form] if form else None
    def root(word):
        return root(found[word][0]) if found[word][0] else word
    return {(w, f, root(w), n, near, fn) for w, (f, n, near, fn) in found.items()}


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(7, 9))): rng.choice([2, 3, 20, 200, 2000, 20000]) for _ in range(400)}
    words |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "aaaaaaaaaa": 500}
    long = "ab" * 15 + "c"
    words |= {long: 3, long + "d": 4, long + "de": 40, long + "df": 40, long[:20] + "x" + long[20:] + "de": 400, "z" * 5000: 2, "z" * 4999: 20, "z" * 2500 + "y" + "z" * 2499: 2}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert {tuple(r) for r in spelling.variants(table).collect()} == _variants(words)


def test_counted_words(docs, texts, no_docs):
    # Made up for the test: documents that repeat words long enough to count.
    rows = [(i, " ".join(f"Räuchern{c}DDDEÀÿ letters" for c in "abcdefg") + " short1234567") for i in range(60)] + [(99, None), (100, ""), (None, "nameless nameless")]
    made = docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    want = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            want[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    want = {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
    assert {r.word: r.n for r in spelling.count_words(made).collect()} == want
    assert spelling.variants(spelling.count_words(no_docs)).collect() == []
