"""Writers round-trip without loss."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import jobs
from quarry.plans.snapshots import request_detail_roundtrip
from quarry.session import work_folder
from quarry.sources import files
from quarry.sources.tables import read_table


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_bronze_copy_keeps_nulls_and_empty_strings(spark, odd_dir):
    claims = read_table(spark, odd_dir, "tech_claims")
    out = work_folder(spark, "bronze-test")
    counts = files.bronze_landing_copy(claims, out, "technology")
    back = files.bronze_scan(spark, f"{out}/technology", claims.schema)
    assert _rows(back.drop("load_date"), claims.columns) == _rows(claims, claims.columns)
    assert counts.agg(F.sum("rows")).first()[0] == claims.count()
    # Reloading one date replaces only that date's folder.
    day = back.agg(F.max("load_date")).first()[0]
    again = files.bronze_landing_copy(claims.where(F.col("landed_path").contains(day.strftime("%Y/%m/%d"))), out, "technology")
    assert files.bronze_scan(spark, f"{out}/technology", claims.schema).count() == claims.count()
    assert again.count() == 1


def test_request_snapshot_roundtrip(spark, odd_dir):
    facts = read_table(spark, odd_dir, "request_facts")
    back = request_detail_roundtrip(spark, facts, work_folder(spark, "snapshot-test"))
    cols = ["request_key", "request_timestamp", "status", "latency_ms", "retrieved_chunk_count", "citation_flag", "feedback_score", "model_name"]
    assert _rows(back, cols) == _rows(facts, cols)


def test_table_reconcile_reports_every_check(spark):
    from quarry.operators import quality

    silver = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    gold = spark.createDataFrame([(1, "a")], "k int, v string")
    empty = spark.createDataFrame([], "k int")
    r = {x["check_name"]: (x["actual"], x["passed"]) for x in quality.table_reconcile(
        {"silver": silver, "gold": gold, "empty": empty}, {"gold": ["k", "w"]}, {"gold": 1}, [("silver", "gold")]).collect()}
    assert r == {"silver_rows": (2, True), "gold_rows": (1, True), "empty_rows": (0, False),
                 "gold_columns": (1, False), "silver_equals_gold": (1, False)}


def test_load_date_rewrite_replaces_only_that_date(spark):
    from quarry.operators import curate

    out = f"{work_folder(spark, 'by-date-test')}/silver"
    a = spark.createDataFrame([("T0001", "x")], "technology_id string, technology_name string")
    b = spark.createDataFrame([("T0001", "y"), ("T0002", "z")], "technology_id string, technology_name string")
    curate.write_for_load_date(a, out, "2026-05-01")
    curate.write_for_load_date(b, out, "2026-05-02")
    curate.write_for_load_date(b, out, "2026-05-02")
    rows = sorted((str(r["load_date"]), r["technology_name"]) for r in spark.read.parquet(out).collect())
    assert rows == [("2026-05-01", "x"), ("2026-05-02", "y"), ("2026-05-02", "z")]


def test_curation_of_one_day_reruns_and_clears(spark, data_dir):
    out = work_folder(spark, "test-silver")
    first = sorted(map(tuple, jobs.curate_by_load_date(spark, data_dir, out=out).collect()))
    assert first == sorted(map(tuple, jobs.curate_by_load_date(spark, data_dir, out=out).collect())) and first
    assert jobs.curate_by_load_date(spark, data_dir, "1999-01-01", out).count() == 0
    assert spark.read.parquet(out).where("load_date > '2000-01-01'").count() == len(first)
