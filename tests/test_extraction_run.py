"""An extraction run records what became of each document; claims can be sliced by source and evidence."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from quarry.operators import curate
from quarry.plans.extraction import document_manifest, resolution_report, write_extracts
from quarry.session import work_folder
from quarry.sources.tables import read_table


def test_manifest_lists_every_document(spark, data_dir):
    docs = read_table(spark, data_dir, "source_docs")
    out = work_folder(spark, "manifest-test")
    extracts = {r.entity: r for r in write_extracts(docs, out).collect()}
    found = {r.doc_id: r for r in document_manifest(spark, out).collect()}
    bodies = {r.doc_id: r.body for r in docs.collect()}
    assert {i: r.source_sha256 for i, r in found.items()} == {i: hashlib.sha256(b.encode()).hexdigest() for i, b in bodies.items()}
    assert sum(r.claims for r in found.values()) == extracts["technology"].rows > 0
    assert sum(r.fragments for r in found.values()) == extracts["relation"].rows
    assert all((r.status == "rejected") == bool(r.reason) for r in found.values()) and all(e.source_unchanged and e.file_sha256 for e in extracts.values())


def test_slice_counts_claims_that_pass_both_filters(spark):
    # Made-up technologies and claims for the test.
    explorer = spark.createDataFrame([(1, "T1", "Kestro", "Search", "AI"), (2, "T2", "Vanta", None, "Unmapped"), (3, "T3", "Morv", "Data", "AI")],
                                     "technology_key long, technology_id string, technology_name string, category_name string, architecture_layer string")
    claims = spark.createDataFrame([("Kestro", "DIRECT", "a"), ("Kestro", "DIRECT", "c"), ("Kestro", "INDIRECT", "a"), ("Vanta", "INDIRECT", "a"), ("Vanta", "DIRECT", "b"), ("Other", "DIRECT", "a")],
                                   "technology_name string, evidence_type string, source_id string")
    sources = spark.createDataFrame([("a",), ("c",)], "source_id string")
    slice_of = lambda *filters: sorted((r.technology_name, r.claims, r.sources) for r in curate.evidence_slice(explorer, claims, *filters).collect())
    assert slice_of(sources, ["DIRECT"]) == [("Kestro", 2, 2)]
    assert slice_of(sources, None) == [("Kestro", 3, 2), ("Vanta", 1, 1)]
    assert slice_of() == [("Kestro", 3, 2), ("Vanta", 2, 2)]


def test_resolution_of_a_document(spark):
    # A made-up document with a row of known, aliased and unknown names, and one without a table.
    head = "| 대분류 | 직접 확인되는 기술 | 흐름 | 간접기술 |\n|---|---|---|---|\n"
    table = head + "| c | Kestro<br>vanta db<br>Zorp | Kestro → Vanta<br>Kestro<br>Zorp → Kestro | KES |\n"
    docs = spark.createDataFrame([(1, "a", table), (2, "a", "no table"), (3, "b", head + "| c |  | <br> |  |\n")], "doc_id long, source_id string, body string")
    catalog = spark.createDataFrame([("T1", "Kestro"), ("T2", "Vanta")], "technology_id string, technology_name string")
    aliases = spark.createDataFrame([("kes", "Kestro", "config"), ("vanta db", "vanta", "config"), ("zorp", "Kestro", "hint")], "alias string, canonical_name string, origin string")
    terms = spark.createDataFrame([("kestro", "T1", "Kestro"), ("vanta", "T2", "Vanta")], "term string, technology_id string, canonical_name string")
    out = work_folder(spark, "resolution-test")
    write_extracts(docs.withColumn("landed_at", F.current_timestamp()), out)
    found = {r.doc_id: tuple(r)[1:] for r in resolution_report(spark, out, catalog, aliases, terms).collect()}
    assert found[1] == ("a", 4, 2, ["Zorp", "vanta db"], 3, 1, 1, 1, 0)
    assert 2 not in found and found[3] == ("b", 0, 0, [], 1, 0, 0, 0, 1)
