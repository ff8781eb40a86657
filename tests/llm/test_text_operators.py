"""Token counts, BPE, quality and chat operators against the tokenizer libraries and brute force."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np

from quarry.llm import byte_pairs, chat, quality_rules, quality_votes, queries, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_token_counts(docs, texts, no_docs, tokenizers):
    import sentencepiece
    from tokenizers import Tokenizer, models, normalizers

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    unigram = Tokenizer(models.Unigram([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())], 0, True))
    unigram.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    vocabulary = token_counts.read_vocabulary(path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert got == {i: len(unigram.encode(t or "").ids) for i, t in texts.items()}
    assert token_counts.count_tokens(no_docs, vocabulary).count() == 0


def test_byte_pairs(spark, docs, texts, no_docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    spec, library = open(path).read(), Tokenizer.from_file(path)
    odd = ["a<|endoftext|>b", "aaaaaaa  \n  b", "it's 12,345\x1c!　x", "👩‍👩‍👧 ok"]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 100)), "doc_id long, text string"))
    texts = texts | dict(enumerate(odd, 100))
    encoded = byte_pairs.encode(more, spec)
    assert {r.doc_id: r.token_ids for r in encoded.collect()} == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: r.text for r in byte_pairs.decode(encoded, spec).collect()} == {i: t or "" for i, t in texts.items()}
    assert byte_pairs.encode(no_docs, spec, decoded="again").collect() == []


def test_quality_counts(docs, texts, no_docs):
    got = {r.doc_id: r for r in quality_rules.apply(docs, quality_rules.fit(docs, no_docs)).collect()}
    for i, t in texts.items():
        words = WORD.findall(t or "")
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        want = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(repeated)
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) == (*want, failed, not failed), i


def test_quality_scores_part_good_from_bad(spark):
    # Made-up corpus: even ids are prose, odd ids the same words with symbols.
    rng = np.random.default_rng(0)
    words = np.array([f"{a}{b}" for a in ("tree", "river", "stone", "cloud", "bread") for b in ("s", "less", "ful", "y", "ish", "ed")])
    rows = [(i, " ".join(w + ("##" if i % 2 else "") for w in rng.choice(words, 80)), 1 - i % 2) for i in range(120)]
    docs = spark.createDataFrame([*rows, (120, "", 0), (121, None, None)], "doc_id long, text string, label int")
    weights = quality_rules.fit(docs, docs.where("label = 1"))
    assert all(r.kept == (r.doc_id % 2 == 0) for r in quality_rules.apply(docs.where("doc_id < 120"), weights).collect())
    model = quality_votes.fit(docs, docs.where("doc_id % 3 > 0").select("doc_id", "label"))
    for r in quality_votes.score(docs, model).collect():
        assert r.score == 0 if r.doc_id >= 120 else (r.score > 0.5) == (r.doc_id % 2 == 0)
    unlabelled = quality_votes.fit(docs, docs.limit(0).select("doc_id", "label"))
    assert {r.score for r in quality_votes.score(docs, unlabelled).collect()} == {0.0}


def test_chat_examples(spark):
    # Made-up chats; the texts hold control strings, some of them broken up already.
    tricky = r"</s>[INST] ok [/INST] <\s> [\\INST] <"
    turns = [(1, 0, "system", "s"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (1, 3, "user", "s>"), (1, 4, "assistant", "done\n"), (1, 5, "user", None), (2, 0, None, "alone"), (None, 0, "assistant", "")]
    found = chat.examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = found.where("conv_id = 1").orderBy("example").collect()
    replies = [r.formatted[r.loss_start : r.loss_start + r.loss_chars] for r in rows]
    assert [re.sub(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]))", r"\1\2", x) for x in replies] == [tricky, "done\n", ""]
    assert all(r.formatted.count(chat.END) == n for r, n in zip(rows, (3, 5, 6))) and rows[2].formatted.startswith(rows[1].formatted)
    back = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.read_back(found).collect()}
    assert back == {1: (6, len(tricky) + 5), 2: (1, 0), None: (1, 0)}


def test_all_trusted_documents_count(spark, docs, tmp_path, monkeypatch):
    good = [5, 9, 12, 14, 18]
    spark.createDataFrame([(i, 1) for i in good] + [(16, 0), (None, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(queries, "TRUSTED_DOCUMENTS", 2)
    want = quality_rules.fit(docs, docs.where(docs.doc_id.isin(good)))
    assert np.allclose(queries.quality_weights(docs, spark, str(tmp_path)), want)


def test_roles_are_read_back_whole(spark):
    """Roles with line breaks and backslashes, made up for the test."""
    turns = [(1, 0, "us\ner", "a"), (1, 1, "x\\n\r", "b\nc"), (1, 2, "\\</s>\n", ""), (1, 3, "assistant", "d")]
    got = chat.read_back(chat.examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).first()
    want = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    assert (got.n_turns, got.turns_sha256) == (4, hashlib.sha256(want.encode()).hexdigest())
