"""Jobs: each reads the platform tables under ``root`` and runs one operator chain.

Every job takes ``(spark, root)`` and returns its result as a lazy DataFrame; side outputs a
job is responsible for (curated tables, snapshots, JSON Lines, manifests) are written under a
fresh folder below the session's checkpoint folder, which is shared storage on a cluster.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ids import with_dense_rank
from quarry.functions.text import parse_load_date
from quarry.operators import block_search, cell_search
from quarry.operators import conversations as conv
from quarry.operators import curate, flow_graph, grounding, linking, mart, quality, reports, requests, retrieval, usage
from quarry.session import freeze, work_folder
from quarry.sources import files, markdown
from quarry.sources.tables import Tables

# Parameters the jobs run with.
DEFAULT_SOURCE = "unknown_source"
SLICE_CATEGORIES = ["데이터 통합 (Integration)", "AI 서비스"]
SLICE_LAYERS = ["Storage", "AI", "Unmapped"]
FACET_LAYERS = ["Storage", "AI"]
SEARCH_FILTERS = {"evidence_type": ["DIRECT"], "architecture_layer": ["Search", "AI", "Storage"]}
LOAD_TIME = datetime(2026, 6, 1, tzinfo=timezone.utc)
FALLBACK_TEXT = grounding.DEFAULT_FALLBACK
REFUSAL_TEXT = grounding.DEFAULT_REFUSAL
TOP_K = 5


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# ---------------------------------------------------------------------------------------------
# Curation


def clean_claims(spark, root):
    return curate.clean_claims(_t(spark, root).tech_claims, DEFAULT_SOURCE)


def silver(spark, root) -> DataFrame:
    t = _t(spark, root)
    return curate.curate_silver(t.tech_claims, t.term_aliases, DEFAULT_SOURCE)


def curate_technology_silver(spark, root):
    """Silver technology table; also writes the silver, gold and chunk outputs of the run."""
    t = _t(spark, root)
    s = silver(spark, root).persist()
    out = work_folder(spark, "curation")
    dim = curate.technology_dimension(s)
    cats = curate.category_dimension(t.tech_claims)
    layers, layer_dim = curate.technology_layers(dim, t.layer_rules)
    rel = curate.single_arrow_relations(t.flow_cells, t.term_aliases, dim)
    company_dim, company_fact = curate.empty_company_tables(spark)
    silver_tables = {
        "silver/technology": s,
        "silver/category": cats,
        "silver/relation": rel.where(F.col("resolution_status") == "resolved"),
        "silver/relation_unresolved": curate.quarantined_fragments(t.flow_cells),
        "silver/company": company_dim,
        "silver/architecture_mapping": layers,
        "gold/dim_technology": dim,
        "gold/dim_category": cats,
        "gold/dim_architecture": layer_dim,
        "gold/dim_company": company_dim,
        "gold/fact_relation": curate.single_arrow_fact(rel),
        "gold/fact_company_technology": company_fact,
        "gold/category_summary": curate.category_claim_summary(s),
    }
    for name, df in silver_tables.items():
        files.table_overwrite(df, f"{out}/{name}")
    chunks = curate.technology_chunks(dim, t.layer_rules)
    files.jsonl_sink(chunks, f"{out}/gold/rag/knowledge_chunks", single_file=True)
    written = {name: spark.read.parquet(f"{out}/{name}") for name in ["silver/technology", "gold/dim_technology", "gold/dim_category"]}
    written["silver/technology_names"] = written["silver/technology"].select("technology_name").distinct()
    report = quality.table_reconcile(
        written,
        {"silver/technology": ["technology_id", "technology_name", "category_raw", "evidence_type", "source_id", "resolution_status"]},
        equal_counts=[("silver/technology_names", "gold/dim_technology")],
    )
    files.table_overwrite(report, f"{out}/reconcile")
    return written["silver/technology"]


def curate_and_publish_cloud_mart(spark, root, url: str | None = None, properties: dict | None = None):
    """Cloud variant of curation (aliases applied before any deduplication), published as
    the six mart tables; the technology dimension is read back from where it was published.

    With a JDBC ``url`` the tables go to that database; without one they are written as
    Parquet tables of a mart folder."""
    t = _t(spark, root)
    cleaned = curate.clean_claims(t.tech_claims, DEFAULT_SOURCE, dedupe=False)
    resolved = curate.alias_resolve(cleaned, t.term_aliases)
    s = resolved.join(curate.technology_ids(resolved), "technology_name")
    dim = curate.technology_dimension(s)
    cats = curate.category_dimension(t.tech_claims)
    _, layer_dim = curate.technology_layers(dim, t.layer_rules)
    rel = curate.single_arrow_relations(t.flow_cells, t.term_aliases, dim)
    company_dim, company_fact = curate.empty_company_tables(spark)
    tables = {
        "dim_technology": dim.join(cats.select("category_name", F.col("category_id")).groupBy("category_name").agg(F.min("category_id").alias("category_id")), "category_name", "left")
        .select("technology_id", "technology_name", "category_id", "category_name", "source_id"),
        "dim_category": cats,
        "dim_company": company_dim,
        "dim_architecture": layer_dim,
        "fact_relation": curate.single_arrow_fact(rel),
        "fact_company_technology": company_fact,
    }
    if url:
        files.jdbc_publish(tables, url, properties)
        return files.jdbc_read(spark, url, "dim_technology", properties)
    out = work_folder(spark, "mart")
    for name, df in tables.items():
        files.table_overwrite(df, f"{out}/{name}")
    return spark.read.parquet(f"{out}/dim_technology")


def technology_dimension(spark, root):
    return curate.technology_dimension(silver(spark, root))


def category_dimension(spark, root):
    return curate.category_dimension(_t(spark, root).tech_claims)


def technology_layers(spark, root):
    t = _t(spark, root)
    mapping, layer_dim = curate.technology_layers(t.tech_catalog, t.layer_rules)
    files.table_overwrite(layer_dim, f"{work_folder(spark, 'layers')}/dim_architecture")
    return mapping


def single_arrow_relations(spark, root):
    t = _t(spark, root)
    rel = curate.single_arrow_relations(t.flow_cells, t.term_aliases, t.tech_catalog)
    files.table_overwrite(curate.single_arrow_fact(rel), f"{work_folder(spark, 'single-arrow')}/fact_relation")
    return rel


def quarantined_flow_fragments(spark, root):
    q = curate.quarantined_fragments(_t(spark, root).flow_cells)
    dim, fact = curate.empty_company_tables(spark)
    out = work_folder(spark, "quarantine")
    files.table_overwrite(dim, f"{out}/dim_company")
    files.table_overwrite(fact, f"{out}/fact_company_technology")
    return q


def technology_chunks(spark, root):
    t = _t(spark, root)
    chunks = curate.technology_chunks(t.tech_catalog, t.layer_rules)
    files.jsonl_sink(chunks, f"{work_folder(spark, 'chunks')}/knowledge_chunks", single_file=False)
    return chunks


def category_claim_summary(spark, root):
    return curate.category_claim_summary(silver(spark, root))


def category_summary(spark, root):
    t = _t(spark, root)
    return curate.category_summary(curate.category_dimension(t.tech_claims), t.tech_catalog)


def explorer(spark, root) -> DataFrame:
    t = _t(spark, root)
    return curate.technology_explorer(t.tech_catalog, t.layer_rules)


def evidence_slice(spark, root):
    """Technologies that direct evidence backs in every second source."""
    claims = silver(spark, root)
    ranked = with_dense_rank(claims.select("source_id").distinct(), [F.col("source_id").asc()], "place")
    return curate.evidence_slice(explorer(spark, root), claims, ranked.where("place % 2 = 1"), ["DIRECT"])


def technology_explorer(spark, root):
    return explorer(spark, root)


def catalog_slice(spark, root):
    return curate.catalog_slice(explorer(spark, root), SLICE_CATEGORIES, SLICE_LAYERS)


def layer_coverage(spark, root):
    return mart.layer_coverage(explorer(spark, root))


def curate_by_load_date(spark, root, load_date=None, out: str | None = None):
    """Silver technology for one bronze load date (default: the latest date present).

    ``out`` holds one folder per date; only that date's folder is replaced. Without it the
    result goes to a new work folder."""
    claims = _t(spark, root).tech_claims
    if load_date is None:
        load_date = claims.agg(F.max(parse_load_date("landed_path"))).first()[0]
    day = claims.where(F.col("landed_path").contains(f"/{str(load_date).replace('-', '/')}/"))
    curated = curate.curate_silver(day, _t(spark, root).term_aliases, DEFAULT_SOURCE)
    folder = curate.write_for_load_date(curated, out or f"{work_folder(spark, 'curation-by-date')}/silver_technology", load_date)
    return spark.read.parquet(folder)


def partition_profile(spark, root, partitions: int = 8):
    """Rows per partition when claims are hash-partitioned on their name key: a skew probe."""
    claims = curate.clean_claims(_t(spark, root).tech_claims, DEFAULT_SOURCE, dedupe=False)
    return quality.partition_profile(claims, partitions, "name_key")


def bronze_claims_typed(spark, root):
    return curate.bronze_claims_typed(_t(spark, root).tech_claims)


def technology_name_keys(spark, root):
    return curate.technology_name_keys(_t(spark, root).tech_claims)


def bronze_landing_copy(spark, root):
    t = _t(spark, root)
    out = work_folder(spark, "bronze")
    a = files.bronze_landing_copy(t.tech_claims, out, "technology")
    b = files.bronze_landing_copy(t.flow_cells, out, "relation")
    return a.unionByName(b)


# ---------------------------------------------------------------------------------------------
# Source documents


def parsed_documents(spark, root) -> DataFrame:
    return markdown.parse_documents(_t(spark, root).source_docs)


def source_table_rows(spark, root):
    """Data rows of accepted documents; rejected documents and their reasons are written aside."""
    parsed = parsed_documents(spark, root)
    files.table_overwrite(markdown.rejected_documents(parsed), f"{work_folder(spark, 'table-rows')}/rejected_documents")
    return markdown.table_rows(parsed)


def table_rows(spark, root) -> DataFrame:
    return markdown.table_rows(parsed_documents(spark, root))


def flow_fragment_items(spark, root):
    f = markdown.fragment_items(table_rows(spark, root))
    return f.select("doc_id", "source_id", "source_row_number", "source_line_number", "item_number", "category_raw", "flow_fragment_raw")


def row_entity_extracts(spark, root):
    r = table_rows(spark, root)
    return r.select(
        "doc_id", "source_id", "source_row_number", "source_line_number",
        markdown.row_sha256(F.col("raw_line")).alias("source_row_sha256"),
        F.col("category_cell").alias("category_raw"), F.col("direct_cell").alias("direct_cell_raw"),
        F.col("flow_cell").alias("flow_cell_raw"), F.col("indirect_cell").alias("indirect_cell_raw"),
        F.lit("unresolved").alias("category_status"), F.lit("unresolved").alias("company_status"),
        F.lit("unresolved").alias("architecture_status"),
    )


def extracted_claims(spark, root) -> DataFrame:
    c = markdown.claim_items(table_rows(spark, root))
    return c.select(
        "doc_id", "source_id", "source_row_number", "source_line_number", "source_row_sha256", "source_cell",
        "item_number", "evidence_type", "category_raw", "technology_raw", "resolution_status",
    )


def extract_source_documents(spark, root):
    """Claims of accepted documents; writes the five extracts, rejections and a manifest."""
    from quarry.plans.extraction import write_extracts

    out = work_folder(spark, "extracts")
    write_extracts(_t(spark, root).source_docs, out)
    return spark.read.parquet(f"{out}/technology").drop("extract_record_id")


def extract_output_manifest(spark, root):
    """Rows, documents and file hashes of each extract of a run over the source documents."""
    from quarry.plans.extraction import write_extracts

    return write_extracts(_t(spark, root).source_docs, work_folder(spark, "extracts"))


def quarantined_usecases(spark, root):
    """Use-case rows without a company; the company tables are written typed and empty."""
    out = work_folder(spark, "usecases")
    files.table_overwrite(curate.quarantined_usecases(row_entity_extracts(spark, root)), f"{out}/quarantined_usecases")
    for name, df in zip(("dim_company", "fact_company_technology"), curate.empty_company_tables(spark)):
        files.table_overwrite(df, f"{out}/{name}")
    return spark.read.parquet(f"{out}/quarantined_usecases")


def run_manifest(spark, root):
    """What became of each document in an extraction run, as the run recorded it beside its extracts."""
    from quarry.plans.extraction import document_manifest, write_extracts

    out = work_folder(spark, "extraction")
    write_extracts(_t(spark, root).source_docs, out)
    return document_manifest(spark, out)


def document_resolution_report(spark, root):
    """How many claims and flow fragments of each accepted document resolve to catalog technologies, and which names do not."""
    from quarry.plans.extraction import resolution_report, write_extracts

    t, out = _t(spark, root), work_folder(spark, "extraction")
    write_extracts(t.source_docs, out)
    return resolution_report(spark, out, t.tech_catalog, t.term_aliases, dictionary(spark, root))


def claim_source_lines(spark, root):
    records = extracted_claims(spark, root)
    docs = _t(spark, root).source_docs
    return markdown_source_lines(records, docs)


def markdown_source_lines(records: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach the original line (or null when out of range) to each extracted record."""
    latest = docs.groupBy("source_id").agg(F.max_by("body", F.struct("landed_at", "doc_id")).alias("body"))
    text = F.regexp_replace("body", "^﻿", "")
    lines = latest.select("source_id", F.split(text, r"\r?\n", -1).alias("_lines"))
    # Only the lines that records ask for leave their document.
    places = records.select("source_id", "source_line_number").distinct()
    wanted = places.join(lines, "source_id").select("source_id", "source_line_number", F.get("_lines", F.col("source_line_number") - 1).alias("source_line"))
    return records.join(wanted, ["source_id", "source_line_number"], "left").select(
        "doc_id", "source_id", "source_row_number", "source_line_number", "source_cell", "item_number", "technology_raw", "source_line"
    )


def document_to_chunks_end_to_end(spark, root):
    """Documents to extracts to silver to chunks to the search index, in one application."""
    from quarry.plans.extraction import document_pipeline

    return document_pipeline(spark, root, work_folder(spark, "documents-to-index"))


# ---------------------------------------------------------------------------------------------
# Linking


def alias_table(spark, root) -> DataFrame:
    t = _t(spark, root)
    seeds = linking.valid_alias_seeds(t.term_aliases, t.tech_catalog)
    fuzzy = linking.fuzzy_alias_matches(t.term_aliases, t.tech_catalog)
    mined = linking.mined_aliases(t.flow_cells, t.tech_catalog)
    return linking.discover_aliases(seeds, fuzzy, mined, t.tech_catalog)


def valid_alias_seeds(spark, root):
    t = _t(spark, root)
    return linking.valid_alias_seeds(t.term_aliases, t.tech_catalog)


def fuzzy_alias_matches(spark, root):
    t = _t(spark, root)
    return linking.fuzzy_alias_matches(t.term_aliases, t.tech_catalog)


def mined_aliases(spark, root):
    t = _t(spark, root)
    return linking.mined_aliases(t.flow_cells, t.tech_catalog)


def discover_technology_aliases(spark, root):
    a = alias_table(spark, root)
    files.table_overwrite(a, f"{work_folder(spark, 'aliases')}/technology_alias_normalized")
    return a


def catalog_semantic_keys(spark, root):
    return linking.catalog_semantic_keys(_t(spark, root).tech_catalog)


def dictionary(spark, root) -> DataFrame:
    """The matching dictionary, settled once, so that jobs that match texts don't plan and run alias discovery again."""
    return freeze(linking.term_dictionary(_t(spark, root).tech_catalog, alias_table(spark, root)))


def term_dictionary(spark, root):
    return dictionary(spark, root)


def flow_stages(spark, root):
    return linking.flow_stages(_t(spark, root).flow_cells)


def mentions(spark, root) -> DataFrame:
    return linking.stage_mentions(flow_stages(spark, root), dictionary(spark, root))


def stage_mentions(spark, root):
    return mentions(spark, root)


def candidate_edges(spark, root) -> DataFrame:
    return linking.flow_edges(freeze(mentions(spark, root)))


def flow_relation_edges(spark, root):
    return candidate_edges(spark, root)


def flow_resolution_status(spark, root):
    t = _t(spark, root)
    return linking.flow_resolution_status(t.flow_cells, flow_stages(spark, root), candidate_edges(spark, root))


def validated_edges(spark, root) -> DataFrame:
    return linking.validate_edges(candidate_edges(spark, root), _t(spark, root).tech_catalog)


def validated_relation_edges(spark, root):
    return validated_edges(spark, root)


def technology_flow_rank(spark, root):
    """Weight of every catalog technology in the flow graph."""
    return flow_graph.flow_rank(_t(spark, root).tech_catalog, validated_edges(spark, root))


def question_flow_paths(spark, root):
    """A shortest way through the flow graph between the first two technologies that a question names."""
    terms = linking.term_dictionary(_t(spark, root).tech_catalog, spark.createDataFrame([], "alias string, canonical_name string"))
    asked = questions_valid(spark, root).select("question_id", F.lower("question").alias("text"))
    found = linking.match_texts(asked.select("text"), terms).where("mention_no <= 2").groupBy("text").agg(
        F.max(F.when(F.col("mention_no") == 1, F.col("technology_id"))).alias("source_technology_id"),
        F.max(F.when(F.col("mention_no") == 2, F.col("technology_id"))).alias("target_technology_id"),
    )
    named = freeze(asked.join(found.where("target_technology_id is not null"), "text").drop("text"))
    paths = flow_graph.shortest_paths(named, validated_edges(spark, root))
    return named.join(paths, ["source_technology_id", "target_technology_id"]).select("question_id", "source_technology_id", "target_technology_id", "hops", "path")


def link_flow_relations(spark, root):
    """The multi-hop linking job; see ``quarry.plans.linking_job``."""
    from quarry.plans.linking_job import run_linking

    return run_linking(spark, root, work_folder(spark, "linking"))


def edge_quality_gate(spark, root):
    t = _t(spark, root)
    rel = curate.single_arrow_relations(t.flow_cells, t.term_aliases, t.tech_catalog)
    return linking.edge_quality_gate(rel, t.tech_catalog)


def technology_overview(spark, root):
    return linking.technology_overview(_t(spark, root).tech_catalog, validated_edges(spark, root), None).withColumn(
        "company_count", F.lit(0).cast("long")
    )


def relation_type_counts(spark, root):
    return linking.relation_type_counts(validated_edges(spark, root))


def flow_pattern_profile(spark, root):
    t = _t(spark, root)
    return linking.flow_pattern_profile(t.flow_cells, t.tech_catalog)


def unmatched_token_topk(spark, root):
    t = _t(spark, root)
    return linking.unmatched_token_topk(t.flow_cells, t.tech_catalog, k=40)


# ---------------------------------------------------------------------------------------------
# Mart reports


def latest_request_status(spark, root):
    t = _t(spark, root)
    return mart.latest_request_status(t.tech_catalog, t.request_facts)


def request_detail(spark, root):
    return mart.request_detail(_t(spark, root).request_facts, None)


def request_daily_summary(spark, root):
    return mart.request_daily_summary(_t(spark, root).request_facts)


def grounded_by_technology(spark, root):
    t = _t(spark, root)
    return mart.grounded_by_technology(t.request_tech_links, t.tech_catalog)


def executive_summary(spark, root):
    t = _t(spark, root)
    layers, _ = curate.technology_layers(t.tech_catalog, t.layer_rules)
    return mart.executive_summary(t.tech_catalog, validated_edges(spark, root), layers, t.request_facts)


def report_measures(spark, root):
    t = _t(spark, root)
    return mart.report_measures(t.request_facts, t.request_tech_links)


def usage_by_any_grouping(spark, root):
    """Use of the ask service by every mix of week, channel and model, from stored daily summaries."""
    store = work_folder(spark, "usage")
    usage.store_usage(usage.daily_usage(logged(spark, root)), store)
    return usage.usage_by_grouping(usage.stored_usage(spark, store))


def key_uniqueness_check(spark, root):
    t = _t(spark, root)
    return quality.key_uniqueness_report([
        ("request_facts", t.request_facts, ["request_key"]),
        ("request_facts", t.request_facts, ["request_id"]),
        ("tech_catalog", t.tech_catalog, ["technology_key"]),
        ("tech_catalog", t.tech_catalog, ["technology_id"]),
        ("tech_catalog", t.tech_catalog, ["technology_name"]),
        ("request_tech_links", t.request_tech_links, ["request_key", "technology_key"]),
    ])


def verify_mart_tables(spark, root):
    t = _t(spark, root)
    return quality.verify_mart(t.request_facts, t.request_tech_links, t.tech_catalog)


def refresh_report_snapshots(spark, root):
    from quarry.plans.snapshots import refresh_snapshots

    return refresh_snapshots(spark, root, work_folder(spark, "snapshots"), validated_relation_edges(spark, root))


def request_snapshot_roundtrip(spark, root):
    from quarry.plans.snapshots import request_detail_roundtrip

    return request_detail_roundtrip(spark, _t(spark, root).request_facts, work_folder(spark, "roundtrip"))


# ---------------------------------------------------------------------------------------------
# Chunks and retrieval


def chunk_records(spark, root):
    return retrieval.chunk_records(_t(spark, root).chunk_lines)


def chunk_index(spark, root) -> DataFrame:
    return retrieval.build_index(retrieval.chunk_records(_t(spark, root).chunk_lines))


def build_chunk_search_index(spark, root):
    from quarry.plans.indexing import load_index

    return load_index(spark, retrieval.chunk_records(_t(spark, root).chunk_lines), work_folder(spark, "index"))


def search_stored_index(spark, root, filters: dict[str, list[str]] = SEARCH_FILTERS):
    """Keyword hits of the question batch in the stored index, within the filters."""
    from quarry.plans.indexing import load_index, search_index

    folder = work_folder(spark, "index")
    load_index(spark, retrieval.chunk_records(_t(spark, root).chunk_lines), folder)
    return search_index(spark, folder, questions_valid(spark, root), filters, TOP_K)


def search_index_merge(spark, root, batch_at: str | None = None):
    """The stored index after the newest export (all lines from ``batch_at`` on) was merged into that of the earlier ones."""
    from quarry.plans.indexing import merge_index

    lines = _t(spark, root).chunk_lines
    since = F.lit(batch_at or lines.agg(F.max("exported_at").cast("string")).first()[0]).cast("timestamp")
    earlier, newest = work_folder(spark, "index"), work_folder(spark, "index")
    records = retrieval.chunk_records(lines)
    merge_index(spark, records.where(F.col("exported_at") < since), earlier)
    merged = merge_index(spark, records.where(~F.coalesce(F.col("exported_at") < since, F.lit(False))), newest, earlier)
    return merged.select("chunk_id", "content", "searchable", "terms", "exported_at", "change")


def search_filter_panel(spark, root, filters: dict[str, list[str]] = SEARCH_FILTERS):
    """Chunks that each value of the search filters would leave, from the stored bitmaps of the index."""
    from quarry.plans.indexing import filter_panel, store_facets

    folder = work_folder(spark, "facets")
    store_facets(chunk_index(spark, root), folder)
    return filter_panel(spark, folder, filters)


def chunk_facets(spark, root):
    from quarry.plans.indexing import chunk_facets as facets

    return facets(chunk_index(spark, root), FACET_LAYERS)


def evidence_kpis(spark, root):
    return mart.evidence_kpis(chunk_index(spark, root))


def layer_mapping_merge(spark, root):
    t = _t(spark, root)
    return mart.layer_mapping_merge(chunk_index(spark, root), t.layer_rules, t.tech_catalog)


def question_validate(spark, root):
    v = grounding.question_validate(_t(spark, root).questions)
    out = work_folder(spark, "questions")
    files.table_overwrite(v.where(~F.col("valid")), f"{out}/rejected")
    return v


def questions_valid(spark, root) -> DataFrame:
    return grounding.valid_questions(grounding.question_validate(_t(spark, root).questions))


def keyword_hits(spark, root) -> DataFrame:
    """The best chunks per question by their words."""
    return block_search.keyword_topk(questions_valid(spark, root), block_search.searchable_chunks(chunk_index(spark, root)), TOP_K)


def keyword_topk(spark, root):
    return keyword_hits(spark, root)


def embedded(spark, root) -> tuple[DataFrame, DataFrame]:
    idx = retrieval.text_embed(chunk_index(spark, root), "searchable")
    q = retrieval.text_embed(questions_valid(spark, root), "question")
    return q, idx


def text_embed(spark, root):
    q, idx = embedded(spark, root)
    a = idx.select(F.lit("chunk").alias("kind"), F.col("chunk_id").alias("id"), "embedding")
    b = q.select(F.lit("question").alias("kind"), F.col("question_id").cast("string").alias("id"), "embedding")
    return a.unionByName(b)


def vector_topk(spark, root):
    """Exact cosine search with the default hashed embedding."""
    return block_search.hashed_topk(questions_valid(spark, root), block_search.searchable_chunks(chunk_index(spark, root), hashed=True), TOP_K)


def approximate_vector_topk(spark, root):
    """Chunks near each question by vector, from stored cells of the index."""
    q, idx = embedded(spark, root)
    folder = work_folder(spark, "cells")
    cell_search.store_cells(idx.withColumnRenamed("embedding", "vector"), folder)
    return cell_search.nearest(spark, folder, q.withColumnRenamed("embedding", "vector"), TOP_K)


def hybrid_search(questions: DataFrame, chunks: DataFrame) -> DataFrame:
    """Hybrid hits of valid ``questions`` with a ``vector`` among ``chunks`` of the index with an ``embedding``."""
    hits = block_search.hybrid_topk(questions, block_search.searchable_chunks(chunks, F.col("embedding")), TOP_K)
    return hits.select("question_id", "rank", "chunk_id", "score")


def hybrid_topk(spark, root):
    """The best chunks by words and by the default hashed embedding, with their records."""
    index = chunk_index(spark, root)
    hits = block_search.hybrid_topk(questions_valid(spark, root), block_search.searchable_chunks(index, hashed=True), TOP_K, decimals=6)
    return retrieval.hits_with_records(hits, index).select(*hits.columns, *retrieval.CHUNK_COLUMNS[1:])


def prompt_assemble(spark, root):
    return retrieval.prompt_assemble(questions_valid(spark, root), keyword_hits(spark, root), chunk_index(spark, root))


def answer_generate(spark, root):
    return retrieval.answer_generate(prompt_assemble(spark, root))


def stored_hits(spark, root, out: str) -> DataFrame:
    """Keyword hits, searched once for all steps that need them."""
    files.table_overwrite(keyword_hits(spark, root), f"{out}/hits")
    return spark.read.parquet(f"{out}/hits")


def answers(spark, root, hits: DataFrame | None = None) -> DataFrame:
    idx, hits = chunk_index(spark, root), keyword_hits(spark, root) if hits is None else hits
    texts = retrieval.answer_generate(retrieval.prompt_assemble(questions_valid(spark, root), hits, idx))
    return grounding.grounding_assemble(questions_valid(spark, root), retrieval.hits_with_records(hits, idx), texts, FALLBACK_TEXT)


def grounding_assemble(spark, root):
    return answers(spark, root)


def domain_term_hit(spark, root):
    t = _t(spark, root)
    return grounding.domain_term_hit(questions_valid(spark, root), grounding.domain_terms(t.tech_catalog, t.term_aliases))


def calibration(spark, root, hits: DataFrame | None = None) -> DataFrame:
    t = _t(spark, root)
    v = grounding.question_validate(t.questions).where(F.col("valid"))
    labelled = v.join(t.questions.select("question_id", "in_domain"), "question_id").where(F.col("in_domain").isNotNull())
    scores = retrieval.best_scores(labelled, hits if hits is not None else keyword_hits(spark, root))
    return grounding.threshold_calibrate(scores.join(labelled.select("question_id", "in_domain"), "question_id"))


def domain_threshold_calibrate(spark, root):
    c = calibration(spark, root)
    files.table_overwrite(c.select("threshold", "method"), f"{work_folder(spark, 'guard')}/config")
    return c


def assessments(spark, root, kw: DataFrame | None = None) -> DataFrame:
    t = _t(spark, root)
    q = questions_valid(spark, root)
    hits = grounding.domain_term_hit(q, grounding.domain_terms(t.tech_catalog, t.term_aliases))
    kw = stored_hits(spark, root, work_folder(spark, "assess")) if kw is None else kw
    scores = retrieval.best_scores(q, kw)
    threshold = calibration(spark, root, kw).select("threshold")
    return grounding.domain_assess(hits.join(threshold, F.lit(True), "left"), scores, F.col("threshold"))


def domain_assess(spark, root):
    return assessments(spark, root)


def answer_guard(spark, root):
    from quarry.plans.answering import guard_and_reconcile, log_answers

    out = work_folder(spark, "guard")
    hits = stored_hits(spark, root, out)
    files.table_overwrite(answers(spark, root, hits), f"{out}/answers")
    given = spark.read.parquet(f"{out}/answers")
    log_answers(spark, given, _t(spark, root).tech_catalog, f"{out}/log")
    return guard_and_reconcile(spark, given, assessments(spark, root, hits), REFUSAL_TEXT, out, f"{out}/log")


def answered_question_log(spark, root):
    """The request log of a batch of guarded answers."""
    from quarry.plans.answering import log_answers

    out = work_folder(spark, "answer-log")
    hits = stored_hits(spark, root, out)
    files.table_overwrite(grounding.answer_guard(answers(spark, root, hits), assessments(spark, root, hits), REFUSAL_TEXT), f"{out}/answers")
    return log_answers(spark, spark.read.parquet(f"{out}/answers"), _t(spark, root).tech_catalog, out)


def answer_question_batch(spark, root):
    from quarry.plans.answering import answer_batch

    return answer_batch(spark, root, work_folder(spark, "answers"))


# ---------------------------------------------------------------------------------------------
# Request log and conversations


def logged(spark, root) -> DataFrame:
    return requests.logged_exchanges(_t(spark, root).exchanges)


def load_request_log(spark, root):
    from quarry.plans.request_log import load_log

    return load_log(spark, _t(spark, root).exchanges, _t(spark, root).tech_catalog, work_folder(spark, "request-log"))


def request_surrogate_keys(spark, root):
    from quarry.plans.request_log import append_new_requests

    t = _t(spark, root)
    rows = requests.request_rows(logged(spark, root))
    return append_new_requests(spark, t.request_facts, rows, LOAD_TIME, work_folder(spark, "request-keys"))


def request_bridge_build(spark, root):
    bridge, rejected = requests.request_bridge(logged(spark, root), _t(spark, root).tech_catalog)
    files.table_overwrite(rejected, f"{work_folder(spark, 'bridge')}/rejected")
    return bridge


def grounding_audit(spark, root):
    t = _t(spark, root)
    return requests.grounding_audit(logged(spark, root), t.request_facts, t.request_tech_links)


def store_conversations(spark, root):
    from quarry.plans.conversations import store

    t = _t(spark, root)
    return store(spark, logged(spark, root), t.feedback_posts, work_folder(spark, "conversations"))


def session_upsert(spark, root):
    return conv.session_upsert(conv.session_events(logged(spark, root)))


def feedback_validate(spark, root):
    f = conv.feedback_validate(_t(spark, root).feedback_posts)
    out = work_folder(spark, "feedback")
    files.table_overwrite(f.where(F.col("valid")), f"{out}/feedback")
    files.table_overwrite(f.where(~F.col("valid")), f"{out}/rejected")
    return f


def session_bundle(spark, root):
    lg = logged(spark, root)
    return conv.session_bundle(
        conv.session_upsert(conv.session_events(lg)),
        conv.store_conversations(lg),
        conv.feedback_validate(_t(spark, root).feedback_posts),
    )


def session_store_merge(spark, root, cut: str = "2026-05-01 00:00:00"):
    """Sessions after the exchanges logged from ``cut`` on (UTC) were merged into the stored earlier ones."""
    from quarry.plans.conversations import merge_sessions

    exchanges = _t(spark, root).exchanges
    late = F.col("logged_at") >= F.lit(f"{cut}+00:00").cast("timestamp")
    out = work_folder(spark, "session-store")
    merge_sessions(spark, requests.logged_exchanges(exchanges.where(~late)), f"{out}/before")
    return merge_sessions(spark, requests.logged_exchanges(exchanges.where(late)), f"{out}/after", f"{out}/before")


def interaction_daily_summary(spark, root):
    lg = logged(spark, root)
    return mart.interaction_daily_summary(lg, conv.feedback_validate(_t(spark, root).feedback_posts))


# ---------------------------------------------------------------------------------------------
# Combined reports


def technology_detail(spark, root):
    t = _t(spark, root)
    layers, _ = curate.technology_layers(t.tech_catalog, t.layer_rules)
    return reports.technology_detail(t.tech_catalog, layers, validated_edges(spark, root), silver(spark, root), t.request_facts, t.request_tech_links)


def knowledge_gap_report(spark, root):
    t = _t(spark, root)
    return reports.knowledge_gaps(logged(spark, root), conv.feedback_validate(t.feedback_posts), t.tech_catalog)


def ask_outcome_report(spark, root):
    return reports.ask_outcomes(requests.parse_exchanges(_t(spark, root).exchanges))


def explorer_drilldown(spark, root):
    return reports.explorer_drilldown(silver(spark, root), explorer(spark, root))


def catalog_incremental_load(spark, root, out: str | None = None):
    """The catalog after newly curated technologies were added to it."""
    from quarry.plans.catalog import add_technologies

    return add_technologies(spark, _t(spark, root).tech_catalog, silver(spark, root), out or work_folder(spark, "catalog"))

