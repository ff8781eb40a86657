"""Ranked word search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

from quarry.llm import lexical_search


def _ranking(docs, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    counts = {i: Counter(terms(t)) for i, t in docs}
    n, all_terms = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 100 - 90 + 90 * c.total() * n // all_terms if all_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_ranking_equals_brute_force(spark, docs, texts, no_docs, monkeypatch):
    rows = [*texts.items(), *((i, f"kan lort {'mirt ' * (i % 7)} séö{i % 3} x{i}") for i in range(100, 400))]
    table = docs.select("doc_id", "text").limit(0).union(spark.createDataFrame(rows, "doc_id long, text string")).repartition(3)
    items = [(0, "KAN, lort! mirt-mirt SÉÖ1"), (1, texts[9]), (2, None), (3, ""), (4, "absent"), (5, "séö2 séö0 x150 x151"), (None, "日本語")]
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    want = _ranking(rows, items, 10)
    assert {tuple(r) for r in lexical_search.top_k(table, asked).collect()} == want
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 2)
    assert {tuple(r) for r in lexical_search.top_k(table, asked).collect()} == want
    assert lexical_search.top_k(no_docs, asked).collect() == [] and lexical_search.top_k(table, asked.limit(0)).collect() == []


def test_search_stops_early():
    """With a few long lists and clear winners only part of the documents is scored."""
    import numpy as np

    docs = np.tile(np.arange(20_000), 3)
    terms = np.repeat(np.arange(3), 20_000)
    impacts = np.random.default_rng(2).integers(1, 1000, len(docs))
    impacts[docs < 20] += 5000
    lists = lexical_search.ImpactLists(docs, terms, impacts, 3)
    met, scores = lists.search(np.arange(3), 10, 0)
    totals = np.bincount(docs, impacts).astype(int)
    assert sorted(scores)[-10:] == sorted(totals)[-10:] and lists.read < 200
