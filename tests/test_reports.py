"""Combined reports, incremental loads and index search on small hand-worked tables."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from quarry.operators import conversations as conv
from quarry.operators import reports
from quarry.plans import answering, catalog, indexing
from quarry.plans.conversations import merge_sessions
from quarry.session import work_folder


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_drilldown_has_every_subtotal(spark):
    silver = spark.createDataFrame(
        [("s1", "c1", "A", "DIRECT"), ("s1", "c1", "A", "INDIRECT"), ("s1", "c2", "B", "INDIRECT"), ("s2", "c1", "A", "DIRECT")],
        "source_id string, category_raw string, technology_name string, evidence_type string",
    )
    explorer = spark.createDataFrame([("A", "Storage")], "technology_name string, architecture_layer string")
    assert _sorted(reports.explorer_drilldown(silver, explorer)) == sorted([
        (0, None, None, None, 2, 1, 2),
        (1, "s1", None, None, 2, 1, 2), (1, "s2", None, None, 1, 1, 0),
        (2, "s1", "c1", None, 1, 1, 1), (2, "s1", "c2", None, 1, 0, 1), (2, "s2", "c1", None, 1, 1, 0),
        (3, "s1", "c1", "Storage", 1, 1, 1), (3, "s1", "c2", "Unmapped", 1, 0, 1), (3, "s2", "c1", "Storage", 1, 1, 0),
    ], key=repr)


def test_outcomes_share_their_day(spark):
    asks = spark.sql("""SELECT path, timestamp'2026-03-01 10:00:00+00:00' AS received_at, status_code, is_logged, latency_ms, session_header, interaction_id
        FROM VALUES ('/ask', 200, true, 10, 's', 'i1'), ('/api/ask', 200, true, null, ' s ', 'i2'), ('/ask', 500, null, null, null, 'i3'), ('/health', 200, false, 1, 's', 'i4')
        AS t(path, status_code, is_logged, latency_ms, session_header, interaction_id)""")
    assert _sorted(reports.ask_outcomes(asks)) == [(date(2026, 3, 1), 200, True, 2, 2 / 3, 1, 10.0), (date(2026, 3, 1), 500, False, 1, 1 / 3, 1, None)]


def test_longer_names_hide_shorter_ones_in_questions(spark):
    # Made-up questions for the test.
    logged = spark.createDataFrame(
        [("i1", "What is Kafka Streams?", True, [" T2 "]), ("i2", "kafka or redis?", None, []), ("i3", "hello", True, [])],
        "interaction_id string, question string, grounded boolean, grounded_technology_ids array<string>",
    )
    feedback = spark.sql("SELECT 'i2' AS interaction_id, true AS valid, -1 AS score, timestamp'2026-01-01' AS created_at, 1L AS post_id")
    names = spark.createDataFrame([("T1", "Kafka"), ("T2", "Kafka Streams"), ("T3", "Redis"), ("T4", "Go")], "technology_id string, technology_name string")
    assert _sorted(reports.knowledge_gaps(logged, feedback, names)) == [("T1", 1, 0, 1, 1), ("T2", 1, 1, 0, 0), ("T3", 1, 0, 1, 1)]


def test_gap_report_takes_exchanges_apart_once(spark):
    # A made-up question for the test.
    body = spark.createDataFrame([("i1", "What is Kafka?")], "interaction_id string, body string")
    logged = body.select("interaction_id", F.reverse(F.reverse("body")).alias("question"), F.lit(True).alias("grounded"), F.array(F.lit("T1")).alias("grounded_technology_ids"))
    feedback = spark.sql("SELECT 'i1' AS interaction_id, true AS valid, -1 AS score, timestamp'2026-01-01' AS created_at, 1L AS post_id")
    report = reports.knowledge_gaps(logged, feedback, spark.createDataFrame([("T1", "Kafka")], "technology_id string, technology_name string"))
    assert _sorted(report) == [("T1", 1, 1, 0, 1)]
    assert "reverse(" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_catalog_load_keeps_keys_and_adds_once(spark):
    existing = spark.sql("SELECT 7L AS technology_key, 'T0012' AS technology_id, 'A' AS technology_name, 'c' AS category_name, 's' AS source_id, timestamp'2026-01-01' AS loaded_at")
    silver = spark.createDataFrame([("A", "x", "s"), ("b", "y", "s"), ("B", "z", None), ("B", "z", None)], "technology_name string, category_raw string, source_id string")
    out = work_folder(spark, "catalog-test")
    columns = ["technology_key", "technology_id", "technology_name", "category_name", "is_new"]
    assert _sorted(catalog.add_technologies(spark, existing, silver, out).select(columns)) == [
        (7, "T0012", "A", "c", False), (8, "T0013", "B", "z", True), (9, "T0014", "b", "y", True)]
    again = catalog.add_technologies(spark, existing, silver.where("technology_name = 'A'"), out)
    assert _sorted(again.select("technology_key", "is_new")) == [(7, False), (8, False), (9, False)]


def test_merged_sessions_equal_sessions_of_all_exchanges(spark):
    rows = spark.sql("""SELECT s AS session_header, i AS interaction_id, i AS exchange_id, timestamp_seconds(t) AS received_at, u AS user_header, c AS channel_header
        FROM VALUES ('a', 'i1', 50, 'u1', ' '), ('a', 'i2', 10, 'u0', 'web'), ('b', 'i3', 20, null, null), ('a', 'i4', 60, '', 'app'), (null, 'i5', 5, 'x', 'y') AS t(s, i, t, u, c)""")
    first, late = rows.where("interaction_id IN ('i1', 'i3')"), rows.where("interaction_id NOT IN ('i1', 'i3')")
    out = work_folder(spark, "sessions-test")
    merge_sessions(spark, first, f"{out}/1")
    merged = merge_sessions(spark, late, f"{out}/2", f"{out}/1")
    assert _sorted(merged.drop("change")) == _sorted(conv.session_upsert(conv.session_events(rows)))
    assert dict(merged.select("session_id", "change").collect()) == {"a": "updated", "b": "unchanged", "i5": "created"}
    assert _sorted(merge_sessions(spark, late, f"{out}/3", f"{out}/2").drop("change")) == _sorted(merged.drop("change"))


def test_answers_are_logged_once(spark):
    answers = spark.createDataFrame(
        [(1, ["c"], ["c", "c"], ["T1", "T2"]), (2, [], ["c"], []), (3, ["c"], ["c"], ["T1", "T9"])],
        "question_id long, citation_chunk_ids array<string>, retrieved_chunk_ids array<string>, grounded_technology_ids array<string>",
    )
    known = spark.createDataFrame([("T1", 5), ("T2", 4)], "technology_id string, technology_key long")
    out = work_folder(spark, "log-test")
    columns = ["request_key", "request_id", "retrieved_chunk_count", "citation_flag", "technology_keys"]
    first = _sorted(answering.log_answers(spark, answers.where("question_id < 3"), known, out).select(columns))
    assert first == [(1, "1", 1, True, [4, 5]), (2, "2", 1, False, [])]
    assert _sorted(answering.log_answers(spark, answers, known, out).select(columns)) == [*first, (3, "3", 1, True, [])]
    assert _sorted(spark.read.parquet(f"{out}/request_tech_links")) == [(1, 4), (1, 5)]
    assert _sorted(spark.read.parquet(f"{out}/unknown_technologies")) == [("3", ["T9"])]


def test_filters_come_before_the_cut(spark):
    schema = ("chunk_id string, content string, technology array<string>, technology_ids array<string>, category array<string>, "
              "architecture_layer array<string>, company array<string>, evidence_type string, source_id string, exported_at timestamp, line_id long")
    rows = [("C1", "kafka kafka", [], [], [], ["AI"], [], "DIRECT", "s", None, 1), ("C2", "kafka and more words", [], [], [], ["Storage", "AI"], [], "DIRECT", "s", None, 2),
            ("C3", "kafka", [], [], [], [], [], None, None, None, 3)]
    records, out = spark.createDataFrame(rows, schema), work_folder(spark, "search-test")
    with pytest.raises(indexing.EmptyIndexInput):
        indexing.load_index(spark, records.limit(0), out)
    docs = indexing.load_index(spark, records, out)
    questions = spark.createDataFrame([(1, "kafka")], "question_id long, question string")
    everything = {r["chunk_id"]: r["score"] for r in indexing.search_index(spark, out, questions).collect()}
    assert set(everything) == {"C1", "C2", "C3"}
    found = indexing.search_index(spark, out, questions, {"architecture_layer": ["Storage"], "source_id": []}, k=1).collect()
    assert [(r["rank"], r["chunk_id"], r["score"]) for r in found] == [(1, "C2", everything["C2"])]
    assert _sorted(indexing.chunk_facets(docs, ["AI"])) == [("architecture_layer", "AI", 2), ("architecture_layer", "Storage", 1), ("evidence_type", "DIRECT", 2), ("source_id", "s", 2)]


def test_detail_parts_do_not_multiply_each_other(spark):
    known = spark.createDataFrame([(1, "T1", "A", "c"), (2, "T2", "B", None)], "technology_key long, technology_id string, technology_name string, category_name string")
    layers = spark.createDataFrame([("T1", "Storage"), ("T1", "AI"), ("T2", None)], "technology_id string, layer_name string")
    edges = spark.createDataFrame([("T1", "T2"), ("T1", "T2")], "source_technology_id string, target_technology_id string")
    silver = spark.createDataFrame([("A", "DIRECT", "s2"), ("A", "DIRECT", "s1"), ("A", "INDIRECT", "s1")], "technology_name string, evidence_type string, source_id string")
    requests = spark.createDataFrame([(10,), (11,)], "request_key long")
    bridge = spark.createDataFrame([(10, 1), (10, 1), (11, 1), (99, 2)], "request_key long, technology_key long")
    assert _sorted(reports.technology_detail(known, layers, edges, silver, requests, bridge)) == [
        (1, "T1", "A", "c", ["AI", "Storage"], ["T2"], [], 2, 1, ["s1", "s2"], 2), (2, "T2", "B", None, [], [], ["T1"], 0, 0, [], 0)]
