"""The stored index, kept up to date export by export, equals one built anew."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import retrieval
from quarry.plans.indexing import merge_index, search_index
from quarry.session import work_folder
from quarry.sources.tables import read_table

FIELDS = "chunk_id string, content string, technology array<string>, technology_ids array<string>, category array<string>, architecture_layer array<string>, company array<string>, evidence_type string, source_id string, exported_at timestamp, line_id long"


def _chunks(spark, *rows):
    """Made-up chunks of (id, content, technology, day, line)."""
    named = [(i, text, tech, [], [], None, [], None, "s", f"2026-01-{day:02d} 00:00:00", line) for i, text, tech, day, line in rows]
    return spark.createDataFrame(named, FIELDS.replace("timestamp", "string")).withColumn("exported_at", F.col("exported_at").cast("timestamp"))


def _changes(index):
    return {r.chunk_id: (r.content, r.change) for r in index.collect()}


def test_changes_of_a_merge(spark):
    first, second, third = (work_folder(spark, "merge-test") for _ in range(3))
    old = _chunks(spark, ("a", "one", ["x"], 5, 1), ("b", "two", [None], 5, 2), ("c", None, [], 5, 3), ("d", "four", ["y"], 5, 4), ("e", "five", None, 5, 5))
    assert {c for _, c in _changes(merge_index(spark, old, first)).values()} == {"created"}
    # b comes again as it was, c gets a text, d is late and e changes a list only.
    new = _chunks(spark, ("b", "two", [None], 6, 1), ("c", "three", [], 6, 2), ("d", "older", ["y"], 4, 9), ("e", "five", ["z"], 6, 4), ("f", "six", [], 6, 5), ("f", "seven", [], 6, 6))
    want = {"a": ("one", "unchanged"), "b": ("two", "unchanged"), "c": ("three", "updated"), "d": ("four", "unchanged"), "e": ("five", "updated"), "f": ("seven", "created")}
    assert _changes(merge_index(spark, new, second, first)) == want
    again = merge_index(spark, new, third, second)
    assert _changes(again) == {i: (text, "unchanged") for i, (text, _) in want.items()}
    postings = lambda folder: sorted(map(tuple, spark.read.parquet(f"{folder}/postings").collect()))
    assert postings(second) == postings(third)
    assert merge_index(spark, new.limit(0), work_folder(spark, "merge-test")).count() == 0


def test_merged_index_gives_the_hits_of_a_new_one(spark, odd_dir):
    records = retrieval.chunk_records(read_table(spark, odd_dir, "chunk_lines"))
    middle = F.lit(records.agg(F.median(F.unix_micros("exported_at"))).first()[0])
    late = F.unix_micros("exported_at") >= middle
    first, second = work_folder(spark, "merge-test"), work_folder(spark, "merge-test")
    merge_index(spark, records.where(~late), first)
    merged = merge_index(spark, records.where(late), second, first)
    whole = retrieval.build_index(records)
    texts = lambda df: sorted((r.chunk_id, r.searchable, r.terms) for r in df.collect())
    assert texts(merged) == texts(whole)
    questions = whole.select(F.col("chunk_id").alias("question_id"), F.col("content").alias("question")).limit(30)
    hits = lambda df: sorted((r.question_id, r["rank"], r.chunk_id, r.score) for r in df.collect())
    found = hits(search_index(spark, second, questions))
    assert found == hits(retrieval.keyword_topk(questions, retrieval.term_postings(whole))) and found
