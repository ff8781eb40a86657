"""Deduplication against brute force over small documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import near_duplicates as near
from quarry.llm import repeated_bytes, repeated_words, repeats
from quarry.llm.graph import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _groups(texts):
    """Smallest id reachable over pairs of similar shingle sets."""
    words = {i: WORD.findall((t or "").translate(LOWER)) for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in words.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicates(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs).collect()}
    assert got == _groups(texts)
    assert got[8][1] == 5 and got[1] == (0, 1, True)


def test_graded_copies_of_one_text(spark):
    # Copies with more and more words replaced: some are linked with the first text, some only with each other.
    base = [f"w{i}" for i in range(150)]
    texts = {i: " ".join(f"x{i // 2}-{k}" if k % 37 < i // 4 else w for k, w in enumerate(base)) for i in range(40)}
    got = near.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _groups(texts)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 130), 100)}


def _repeated_places(sequences, size, keep_first):
    """For each document whether each symbol lies in a repeated window."""
    places = defaultdict(list)
    for i, s in sorted(sequences.items()):
        for k in range(len(s) - size + 1):
            places[tuple(s[k : k + size]) if isinstance(s, list) else s[k : k + size]].append((i, k))
    gone = {i: np.zeros(len(s), bool) for i, s in sequences.items()}
    for found in places.values():
        for i, k in found[1:] if keep_first else found if len(found) > 1 else []:
            gone[i][k : k + size] = True
    return gone


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("group_windows", [repeats.GROUP_WINDOWS, 64])
def test_repeated_bytes(docs, texts, keep_first, group_windows, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", group_windows)  # small: anchors are split by content
    data = {i: (t or "").encode() for i, t in texts.items()}
    gone = _repeated_places(data, 200, keep_first)
    for r in repeated_bytes.remove_repeats(docs, keep_first=keep_first).collect():
        g = gone[r.doc_id]
        spans = int(np.diff(g.astype(int), prepend=0).clip(0).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(g), g.sum(), spans), r.doc_id
        assert bytes(r.kept) == np.frombuffer(data[r.doc_id], np.uint8)[~g].tobytes()


@pytest.mark.parametrize("copies", [50, 800])
@pytest.mark.parametrize("keep_first", [False, True])
def test_a_notice_on_very_many_pages(spark, monkeypatch, copies, keep_first):
    # Made-up texts: one notice of 260 bytes in ever new surroundings.
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", 500)
    rng = np.random.default_rng(3)
    letters = lambda n: rng.integers(97, 123, n).astype(np.uint8).tobytes().decode()
    notice = letters(260)
    texts = {i: letters(int(rng.integers(50, 250))) + notice + letters(250) for i in range(copies)}
    compared, too_often = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    sort = repeated_bytes.sort_suffixes

    def counted(data, starts, length):
        order, same = sort(data, starts, length)
        runs = np.diff(np.flatnonzero(~np.append(same, False)), append=len(same))
        compared.add(len(starts))
        too_often.add(int((runs > 2).sum()))
        return order, same

    monkeypatch.setattr(repeated_bytes, "sort_suffixes", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    gone = _repeated_places({i: t.encode() for i, t in texts.items()}, 200, keep_first)
    for r in repeated_bytes.remove_repeats(docs, keep_first=keep_first).collect():
        assert bytes(r.kept) == np.frombuffer(texts[r.doc_id].encode(), np.uint8)[~gone[r.doc_id]].tobytes()
    assert compared.value > 0 and too_often.value == 0, "a string was compared at more than two of its places"


def test_long_texts_have_the_same_anchors_in_pieces(texts, monkeypatch):
    symbols = repeated_bytes._symbols(200)
    data = np.frombuffer(texts[13].encode(), np.uint8)

    def anchors():
        key, _, first, count = repeats.anchored_runs(data, np.array([0, len(data)]), symbols)
        return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()), np.repeat(key, count)

    whole = anchors()
    monkeypatch.setattr(repeats, "PIECE", 700)
    pieces = anchors()
    assert len(data) > 7000 and all((a == b).all() for a, b in zip(whole, pieces))


def test_cuts_keep_characters_whole(docs):
    for r in repeated_bytes.remove_repeats(docs, whole_characters=True).collect():
        bytes(r.kept).decode()


def test_suffix_order():
    rng = np.random.default_rng(2)
    for _ in range(50):
        data = np.tile(rng.integers(97, 99, rng.integers(20, 90)).astype(np.uint8), 3)
        starts = np.arange(len(data) - 47)
        order, same = repeated_bytes.sort_suffixes(data, starts, 48, 8)
        keys = [data[s : s + 48].tobytes() for s in starts]
        want = sorted(range(len(keys)), key=keys.__getitem__)
        assert order.tolist() == want and same.tolist() == [False, *(keys[a] == keys[b] for a, b in zip(want, want[1:]))]


@pytest.mark.parametrize("group_windows", [repeats.GROUP_WINDOWS, 64])
def test_repeated_words(docs, texts, group_windows, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", group_windows)
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    gone = _repeated_places(words, 20, True)
    got = repeated_words.remove_repeats(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        g = gone[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept) == (len(g), g.sum(), " ".join(w for w, x in zip(words[r.doc_id], g) if not x)), r.doc_id


def test_documents_without_an_id(spark, texts):
    import corpus_pipeline

    # Made-up texts: the first place of a repeated string is in a document without an id.
    schema = "doc_id long, text string"
    rows = [(None, texts[18] + " end"), (None, texts[18] + " end"), (3, "other start " + texts[18]), (4, texts[12]), (5, texts[12])]
    docs = spark.createDataFrame(rows, schema)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter(r.doc_id for r in kept) == {None: 2, 3: 1, 4: 1}
    once = spark.createDataFrame(rows[1:3], schema)
    for remove in (repeated_bytes.remove_repeats, repeated_words.remove_repeats):
        removed = {r.doc_id: r.n_removed for r in remove(once).collect()}
        assert removed[None] == (removed[3] if remove is repeated_bytes.remove_repeats else 0) and removed[3] >= len(texts[18].encode() if remove is repeated_bytes.remove_repeats else texts[18].split())


def test_repeated_rows_and_empty_tables(spark, docs, no_docs):
    twice = docs.where("doc_id = 5").union(docs.where("doc_id = 5"))
    assert Counter(r.n_removed == r.n_bytes for r in repeated_bytes.remove_repeats(twice).collect()) == {True: 2}
    assert [r.kept for r in near.near_duplicates(twice).collect()] == [True, True]
    for result in (near.near_duplicates, repeated_bytes.remove_repeats, repeated_words.remove_repeats):
        assert result(no_docs).collect() == []
