"""Stages of the corpus pipeline keep the columns of the documents, whatever their names."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.sources.tables import read_table


def test_quality_stage_keeps_clashing_columns(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    plain = {r.doc_id for r in corpus_pipeline.drop_low_quality(spark, docs, data_dir).collect()}
    named = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in ("kept", "n_words", "score")})
    rows = corpus_pipeline.drop_low_quality(spark, named, data_dir)
    assert rows.columns == named.columns
    rows = rows.collect()
    assert {r.doc_id for r in rows} == plain and 0 < len(plain) < docs.count()
    assert all((r.kept, r.n_words, r.score) == (f"kept{r.doc_id}", f"n_words{r.doc_id}", f"score{r.doc_id}") for r in rows)


def test_cutting_stage_keeps_clashing_columns(spark, docs, texts):
    rows = corpus_pipeline.cut_repeated_strings(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == texts.keys() and {(r.kept, r.spans, r.n_words) for r in rows} == {("x", 1, "y")}
    left = {r.doc_id: r.text for r in rows}
    assert left[5] == texts[5] and left[6] == "" and left[0] == "" and left[18] == texts[18]
