"""Greedy dictionary matching: the longest term first, without overlaps."""

from __future__ import annotations

import random
import re

from quarry.functions import matching
from quarry.functions.ids import stable_ids
from quarry.operators import linking
from quarry.plans import jobs

from pyspark.sql import functions as F


def test_made_up_terms(spark):
    # Made-up stages: nested terms, chained overlaps, a term inside a word, a repeated term
    # and one term pointing to two ids.
    stages = spark.createDataFrame(
        [("s", "f", 1, "Alpha Beta Gamma"), ("s", "f", 2, "betagamma alphabet"), ("s", "f", 3, "abcabcab"), ("s", "f", 4, "xx yy xx")],
        "source_id string, flow string, stage_no int, stage string",
    )
    terms = [("alpha beta", "T1", "AB"), ("beta gamma", "T2", "BG"), ("alpha", "T3", "A"), ("gamma", "T4", "G"),
             ("abca", "T5", "X"), ("bcab", "T6", "Y"), ("cab", "T7", "Z"), ("xx", "T8", "XX"), ("xx", "T9", "XX2"), ("alphabet", "T10", "AL")]
    tdf = spark.createDataFrame(terms, "term string, technology_id string, canonical_name string")
    got = {tuple(r) for r in linking.stage_mentions(stages, tdf).collect()}
    assert {r[2:] for r in got} == {
        (1, 1, "T1", "AB", 0), (1, 2, "T4", "G", 11),  # "beta gamma" overlaps the equally long "alpha beta"
        (2, 1, "T4", "G", 4), (2, 2, "T10", "AL", 10),
        (3, 1, "T5", "X", 0), (3, 2, "T7", "Z", 5),
        (4, 1, "T8", "XX", 0),  # a technology counts once in a stage
    }


def test_platform_mentions_are_terms_in_order(spark, data_dir):
    terms = {}
    for r in jobs.dictionary(spark, data_dir).collect():
        terms.setdefault(r["technology_id"], []).append(r["term"])
    by_stage = {}
    for r in jobs.stage_mentions(spark, data_dir).collect():
        by_stage.setdefault((r["source_id"], r["flow"], r["stage_no"]), []).append(r)
    stages = {(r["source_id"], r["flow"], r["stage_no"]): r["stage"].lower() for r in jobs.flow_stages(spark, data_dir).collect()}
    assert by_stage
    for key, found in by_stage.items():
        found.sort(key=lambda r: r["mention_no"])
        assert [r["mention_no"] for r in found] == list(range(1, len(found) + 1))
        assert [r["position"] for r in found] == sorted({r["position"] for r in found})
        assert all(any(stages[key].startswith(t, r["position"]) for t in terms[r["technology_id"]]) for r in found)


def test_edges_break_on_unknown_stage(spark):
    m = spark.createDataFrame(
        [("s", "a>x>b", 1, 1, "T1", "A", 0), ("s", "a>x>b", 3, 1, "T2", "B", 0),
         ("s", "a>b", 1, 1, "T1", "A", 0), ("s", "a>b", 2, 1, "T2", "B", 0), ("s", "a>b", 2, 2, "T1", "A", 3)],
        "source_id string, flow string, stage_no int, mention_no int, technology_id string, canonical_name string, position int",
    )
    e = {(r["flow"], r["source_technology_id"], r["target_technology_id"]) for r in linking.flow_edges(m).collect()}
    assert e == {("a>b", "T1", "T2")}


def test_dense_ids_past_9999(spark):
    names = spark.range(12345).select(F.format_string("name-%06d", (F.col("id") * 7919) % 12345).alias("n"))
    ided = stable_ids(names, "technology_id", "T", [F.col("n").asc()]).collect()
    ids = sorted(ided, key=lambda r: r["n"])
    assert [r["technology_id"] for r in ids] == [f"T{i:04d}" for i in range(1, 12346)]


def test_every_occurrence_is_found_from_few_candidates(spark):
    # Made-up names that share their words, so that only the places where the words meet tell them apart.
    rng = random.Random(6)
    makers, products = ["kestro", "vanta", "morv", "süd", "한빛"], ["search", "queue", "mesh", "lake", "a", "qu"]
    terms = sorted({f"{a} {b}" for a in makers for b in products} | {"c", "c#", "aaa", "aaaa", "search", "a a"})
    texts = [" ".join(rng.choice([*makers, *products, "c#", "aaaaa"]) for _ in range(rng.randint(0, 12))) for _ in range(200)] + [""]
    texts = sorted(set(texts))
    want = {(text, term, at + 1) for text in texts for term in terms for at in range(len(text)) if text.startswith(term, at)}
    text_table = spark.createDataFrame([(t,) for t in texts], "text string")
    term_table = spark.createDataFrame([(t,) for t in terms], "term string")
    for least in (1, 2, 4):
        got = matching.occurrences(text_table, "text", term_table, "term", min_len=least)
        assert sorted(tuple(r) for r in got.select("text", "term", "pos").collect()) == sorted(w for w in want if len(w[1]) >= least)
    grams = {r.term: r.gram for r in matching.rarest_gram(term_table, "term", [1, 2, 3, 6]).collect()}
    assert len({grams[f"{a} search"] for a in makers}) == len(makers)


def test_only_terms_go_to_every_task(spark):
    texts = spark.range(1).select(F.concat(F.repeat(F.lit("made up "), F.lit(400)), "id").alias("text"))
    terms = spark.range(50).select(F.when(F.col("id") == 0, "up made").otherwise(F.concat(F.lit("made up "), "id")).alias("term"))
    found = matching.occurrences(texts, "text", terms, "term", min_len=4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search("BroadcastExchange.*Generate", plan, re.DOTALL)
    assert sorted(r.pos for r in found.collect()) == [6 + 8 * i for i in range(399)]
