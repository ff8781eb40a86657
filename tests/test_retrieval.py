"""Keyword scores agree with a plain BM25; grounding follows the hits."""

from __future__ import annotations

import contextlib
import io
import re

from quarry.operators import grounding, retrieval
from quarry.plans import jobs


def _chunks(spark):
    # Made-up chunks and questions for the test.
    rows = [
        ("CH1", "Technology: Kestro Search | Category: Retrieval", ["Kestro Search"], ["T1"], ["Retrieval"], [], [], "DIRECT", "s1"),
        ("CH2", "Technology: Vanta Queue | Category: Streaming", ["Vanta Queue"], ["T2"], ["Streaming"], [], [], "DIRECT", "s1"),
        ("CH3", "Kestro Kestro Kestro queue notes", ["Kestro Search"], ["T1", ""], [], [], [], "INDIRECT", "s2"),
    ]
    schema = ("chunk_id string, content string, technology array<string>, technology_ids array<string>, category array<string>, "
              "architecture_layer array<string>, company array<string>, evidence_type string, source_id string")
    return retrieval.build_index(spark.createDataFrame(rows, schema).selectExpr("*", "current_timestamp() AS exported_at", "0L AS line_id"))


def test_grounding_follows_hits(spark):
    index = _chunks(spark)
    qs = spark.createDataFrame([(1, "kestro search"), (3, "nothing matches")], "question_id long, question string")
    hits = retrieval.keyword_topk(qs, retrieval.term_postings(index), 5)
    texts = spark.createDataFrame([(1, "  ")], "question_id long, answer_text string")
    a = {r["question_id"]: r for r in grounding.grounding_assemble(qs, retrieval.hits_with_records(hits, index), texts, "fallback").collect()}
    assert a[1]["grounded"] and a[1]["answer"] == "fallback" and a[1]["grounded_technology_ids"] == ["T1"]
    assert set(a[1]["citation_chunk_ids"]) == {"CH1", "CH3"}
    assert not a[3]["grounded"] and a[3]["answer"] == "fallback" and a[3]["retrieved_chunk_ids"] == []


def test_blank_question_rejected(spark):
    qs = spark.createDataFrame([(1, "  \n"), (2, ""), (3, None), (4, "x" * 4001), (5, " ok ")], "question_id long, question string")
    v = {r["question_id"]: (r["valid"], r["question"], r["reason"]) for r in grounding.question_validate(qs).collect()}
    assert v == {1: (False, None, "blank"), 2: (False, None, "length"), 3: (False, None, "length"), 4: (False, None, "length"), 5: (True, "ok", None)}


def test_guard_blocks_out_of_domain(spark):
    answers = spark.createDataFrame([(1, "a", True, ["C1"], ["C1"], ["T1"]), (2, "b", True, ["C2"], ["C2"], ["T2"])],
                                    "question_id long, answer string, grounded boolean, citation_chunk_ids array<string>, retrieved_chunk_ids array<string>, grounded_technology_ids array<string>")
    assess = spark.createDataFrame([(1, True), (2, False)], "question_id long, in_domain boolean")
    g = {r["question_id"]: r for r in grounding.answer_guard(answers, assess, "refused").collect()}
    assert g[1]["guard_status"] is None and g[1]["grounded"]
    assert g[2]["guard_status"] == "BLOCKED_OUT_OF_DOMAIN" and g[2]["answer"] == "refused" and g[2]["retrieved_chunk_ids"] == ["C2"]
    assert g[2]["citation_chunk_ids"] == [] and g[2]["grounded_technology_ids"] == []


def _signed_counts(text: str, buckets: int):
    import xxhash

    def h(s: str) -> int:
        v = xxhash.xxh64(s.encode("utf-8"), seed=42).intdigest()
        return v - (1 << 64) if v >= (1 << 63) else v

    vec = {}
    for t in re.findall(r"[^\W_]+", text.lower()):
        b = h(t) % buckets
        s = 1.0 if h(t + "#") % 2 == 0 else -1.0
        vec[b] = vec.get(b, 0.0) + s
    return {k: v for k, v in vec.items() if v != 0}


def test_sparse_vector_search_matches_brute_force(spark):
    import math

    index = _chunks(spark)
    qs = spark.createDataFrame([(1, "kestro search"), (2, "queue notes"), (3, "zzz")], "question_id long, question string")
    qc = retrieval.hashed_components(qs, "question_id", "question")
    dc = retrieval.hashed_components(index, "chunk_id", "searchable")
    got = {(r["question_id"], r["chunk_id"]): r["score"] for r in retrieval.sparse_vector_topk(qc, dc, 5).collect()}
    docs = {r["chunk_id"]: _signed_counts(r["searchable"], retrieval.SPARSE_BUCKETS) for r in index.collect()}
    want = {}
    for qid, q in [(1, "kestro search"), (2, "queue notes"), (3, "zzz")]:
        qv = _signed_counts(q, retrieval.SPARSE_BUCKETS)
        for d, dv in docs.items():
            dot = sum(v * dv.get(k, 0.0) for k, v in qv.items())
            n = math.sqrt(sum(v * v for v in qv.values())) * math.sqrt(sum(v * v for v in dv.values()))
            if n:
                want[(qid, d)] = round(dot / n, 6)
    assert got == want


def test_every_question_gets_its_nearest_chunks(spark):
    q = spark.createDataFrame([(1, "kafka"), (2, "unknown words")], "question_id long, question string")
    d = spark.createDataFrame([("a", "spark"), ("b", "kafka broker"), ("c", "redis")], "chunk_id string, searchable string")
    parts = retrieval.hashed_components(q, "question_id", "question"), retrieval.hashed_components(d, "chunk_id", "searchable")
    got = {}
    for r in retrieval.sparse_vector_topk(*parts, 2).orderBy("question_id", "rank").collect():
        got.setdefault(r["question_id"], []).append(r["chunk_id"])
    assert got == {1: ["b", "a"], 2: ["a", "b"]}


def test_nearest_chunks_are_filled_up_without_lists_of_all_scores(spark):
    # Question 1 has enough related chunks, 2 has only opposite ones with gaps between them, 3 has none.
    q = spark.createDataFrame([(1, 0, 1.0), (2, 1, 1.0), (3, 2, 1.0)], "question_id long, dim int, v double")
    rows = [(f"c{i:02}", 0, 1.0) for i in range(20)] + [(f"c{i:02}", 1, -0.5) for i in range(20) if i not in (3, 7, 8, 19)]
    found = retrieval.sparse_vector_topk(q, spark.createDataFrame(rows, "chunk_id string, dim int, v double"), 3)
    got = {}
    for r in found.orderBy("question_id", "rank").collect():
        got.setdefault(r["question_id"], []).append((r["chunk_id"], r["score"]))
    assert got == {1: [("c00", 1.0), ("c01", 1.0), ("c02", 1.0)], 2: [("c03", 0.0), ("c07", 0.0), ("c08", 0.0)], 3: [("c00", 0.0), ("c01", 0.0), ("c02", 0.0)]}
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain(True)
    assert "collect_list" not in plan.getvalue()


def test_guarded_answers_search_once(spark, data_dir, monkeypatch):
    searches, search = [], jobs.keyword_hits
    monkeypatch.setattr(jobs, "keyword_hits", lambda *a: searches.append(a) or search(*a))
    assert jobs.answered_question_log(spark, data_dir).count() == jobs.questions_valid(spark, data_dir).count()
    assert len(searches) == 1
