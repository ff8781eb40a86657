"""Packed sequences: whole documents come back from their pieces, and neighbours are alike."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing


def test_curve_visits_neighbouring_cells():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_rebuild_documents(spark, docs, texts, no_docs, tokenizers):
    spec = Path(tokenizers, "word_bpe_49k.json").read_text()
    extra = {100: "a\x1cb <|endoftext|>ć d e É İ", 101: "x" * 3_000_000}
    docs = docs.select("doc_id", "text", "kept").union(spark.createDataFrame([(i, t, "") for i, t in extra.items()], "doc_id long, text string, kept string"))
    pieces = packing.pack(packing.encode(docs, spec, 1), 256).toPandas().sort_values(["doc_id", "start"])
    plain = Tokenizer.from_str(spec)
    for doc, found in pieces.groupby("doc_id"):
        want = plain.encode({**texts, **extra}[doc] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(found.ids), "<u4").tolist() == want and (found.doc_tokens == len(want)).all()
        assert found.start.tolist() == np.cumsum([0, *found.length])[:-1].tolist()
    assert pieces.doc_id.nunique() == len(texts) + len(extra)
    sizes = []
    for _, found in pieces.sort_values("offset").groupby("sequence_id"):
        assert found.offset.tolist() == np.cumsum([0, *found.length])[:-1].tolist()
        sizes.append(found.length.sum())
    assert all(s == 256 for s in sizes[:-8]) and all(s & (s - 1) == 0 for s in sizes)
    assert packing.pack(packing.encode(no_docs, spec, 1)).collect() == []


def test_alike_documents_meet(spark, tokenizers):
    rng = np.random.default_rng(1)
    subjects = [[f"{a}{b}" for b in ("ton", "lamp", "rice", "cloud", "stone")] for a in ("red", "sea", "corn", "iron", "moon", "gold")]
    rows = [(i, " ".join(rng.choice(subjects[i % 6], 80))) for i in range(300)]
    encoded = packing.encode(spark.createDataFrame(rows, "doc_id long, text string"), Path(tokenizers, "word_bpe_49k.json").read_text(), 1)
    order = packing.pack(encoded).orderBy("sequence_id", "offset").toPandas().drop_duplicates("doc_id").doc_id.to_numpy() % 6
    assert (order[1:] == order[:-1]).mean() > 0.8  # one in six by chance
