"""Approximate vector search finds most of the exact nearest chunks."""

from __future__ import annotations

from quarry.plans import jobs
from quarry.operators import retrieval


def test_recall_against_exact(spark, data_dir):
    q, idx = jobs.embedded(spark, data_dir)
    q, idx = q.persist(), idx.persist()
    exact = {}
    for r in retrieval.vector_topk(q, idx, 5).collect():
        exact.setdefault(r["question_id"], set()).add(r["chunk_id"])
    approx = {}
    for r in jobs.approximate_vector_topk(spark, data_dir).collect():
        approx.setdefault(r["question_id"], set()).add(r["chunk_id"])
    found = sum(len(exact[k] & approx.get(k, set())) for k in exact)
    total = sum(len(v) for v in exact.values())
    recall = found / total
    print(f"recall@5 = {recall:.3f}")
    assert recall >= 0.9
