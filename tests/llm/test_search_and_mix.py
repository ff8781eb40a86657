"""Exact vector search against brute force, and target shares of the mix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import mixing, vector_search


def test_exact_top_k(spark):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=8) + 3 * (i % 4)).tolist()) for i in range(900)] + [(i, [1.0] * 8) for i in range(900, 940)]
    odd = [(2000, None), (2010, []), (2020, [float("nan")] * 8), (2030, [None] * 8), (2040, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    want = set()
    for q in range(0, 940, 10):
        best = sorted((-int(found[q] @ v), i) for i, v in found.items() if i != q)[:10]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_k(table, "vec_id % 10 = 0", 10).collect()} == want
    assert vector_search.top_k(table.limit(0), "vec_id = 0", 10).collect() == []
    assert vector_search.top_k(table.where("vec_id < 3"), "vec_id = 0", 10).count() == 2


def test_queries_of_exact_search_are_not_sent_through_the_driver(spark):
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.sin("id"), F.cos("id")).alias("embedding"))
    found = vector_search.top_k(table, "vec_id % 2 = 0", 3)
    assert found.count() == 450
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_raked_shares(spark):
    cells = spark.createDataFrame([("a", "x", 700), ("a", "y", 100), ("b", "x", 50), ("b", "y", 150), (None, "x", 40)], "source string, lang string, tokens long")
    share = lambda *rows: spark.createDataFrame(rows, "value string, share double")
    got = mixing.rake(cells, {"source": share(("a", 0.5), ("b", 0.4), (None, 0.1)), "lang": share(("x", 0.6), ("y", 0.4))}).toPandas()
    assert np.allclose(got.groupby("lang").weight.sum(), [0.6, 0.4], atol=1e-3)
    assert np.allclose(got.groupby("source", dropna=False).weight.sum(), [0.5, 0.4, 0.1], atol=1e-3)


def test_mix_samples_towards_equal_sources(spark, no_docs):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "large").alias("source"))
    equal = {"source": spark.createDataFrame([("small", 1.0), ("large", 1.0), (None, 1.0)], "value string, share double")}
    kept = {r.source: r["count"] for r in mixing.mix(docs, F.lit(5), {"source": F.col("source")}, equal).where("sampled").groupBy("source").count().collect()}
    assert kept["small"] == 400 and kept[None] == 400 and 320 < kept["large"] < 480
    assert mixing.mix(no_docs, F.lit(1), {"lang": F.col("lang")}).count() == 0


def test_raking_keeps_within_cells(spark):
    """Two languages at equal shares, though one source has almost nothing in the second."""
    cells = spark.createDataFrame([("a", "x", 800), ("a", "y", 10), ("b", "x", 200), ("b", "y", 400)], "source string, lang string, tokens long")
    goal = lambda *rows: spark.createDataFrame(rows, "value string, share double")
    got = mixing.rake(cells, {"source": goal(("a", 300.0), ("b", 500.0)), "lang": goal(("x", 400.0), ("y", 400.0))}).toPandas()
    assert (got.weight <= got.tokens).all()
    assert np.allclose(got.groupby("source").weight.sum(), [300, 500], rtol=0.01) and np.allclose(got.groupby("lang").weight.sum(), [400, 400], rtol=0.01)


def test_small_values_are_kept_whole_and_others_share_the_rest(spark):
    cells = spark.createDataFrame([("a", 1000), ("b", 500), (None, 10)], "source string, tokens long")
    shares = spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 1.0), ("absent", 5.0)], "value string, share double")
    got = {r.value: r.share for r in mixing.within_reach(cells, "source", shares, 600).collect()}
    assert got[None] == 10 and np.allclose([got["a"], got["b"]], 295) and len(got) == 3


def test_topics_and_tokens(spark):
    texts = ["volcanoes volcanoes Eruptions", "eruptions, eruptions: volcanoes", "short words", None, ""] + [f"everywhere {i}" for i in range(25)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = mixing.topic_words(docs)
    assert words == ["eruptions", "volcanoes"]
    got = docs.limit(5).select(mixing.topic(F.col("text"), words).alias("topic"), mixing.word_tokens(F.col("text")).alias("n")).collect()
    assert [tuple(r) for r in got] == [("volcanoes", 3), ("eruptions", 5), (None, 2), (None, None), (None, 0)]
    assert mixing.topic_words(docs.limit(0)) == []
    assert spark.createDataFrame([("日本 12345 a--b",)], "text string").select(mixing.word_tokens(F.col("text"))).first()[0] == 7
