"""Document extraction runs: the five extracts, rejections and the run manifest, and the whole
document-to-index path in one application."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ids import stable_ids
from quarry.functions.text import empty_str_array, name_key
from quarry.operators import curate, linking, quality
from quarry.plans.indexing import load_index
from quarry.session import freeze
from quarry.sources import files, markdown
from quarry.sources.tables import Tables

#: Keeps each file small enough to be hashed as one value.
RECORDS_PER_FILE = 1_000_000
EXTRACT_PREFIXES = {
    "category": ("XC", 5),
    "technology": ("XT", 6),
    "relation": ("XR", 6),
    "company_usecase": ("XU", 5),
    "architecture_mapping": ("XA", 5),
}


def extracts(parsed: DataFrame) -> dict[str, DataFrame]:
    """The five extract entities of accepted documents, with record ids in source order."""
    rows = markdown.table_rows(parsed)
    base = ["doc_id", "source_id", "source_row_number", "source_line_number"]
    sha = markdown.row_sha256(F.col("raw_line")).alias("source_row_sha256")
    row_order = [F.col("doc_id").asc(), F.col("source_row_number").asc()]
    out = {}
    cat = rows.select(*base, sha, F.col("category_cell").alias("category_raw"), F.lit("unresolved").alias("resolution_status"))
    out["category"] = cat, row_order
    tech = markdown.claim_items(rows)
    out["technology"] = tech, row_order + [F.col("cell_order").asc(), F.col("item_number").asc()]
    rel = markdown.fragment_items(rows).select(
        *base, "source_row_sha256", "item_number", "category_raw", "flow_fragment_raw",
        F.lit("unresolved").alias("relation_resolution_status"), F.lit("unresolved").alias("evidence_type_resolution_status"),
    )
    out["relation"] = rel, row_order + [F.col("item_number").asc()]
    uc = rows.select(
        *base, sha, F.col("category_cell").alias("category_raw"), F.col("direct_cell").alias("direct_cell_raw"),
        F.col("flow_cell").alias("flow_cell_raw"), F.col("indirect_cell").alias("indirect_cell_raw"),
        F.lit("unresolved").alias("company_resolution_status"), F.lit("unresolved").alias("usecase_resolution_status"),
    )
    out["company_usecase"] = uc, row_order
    arch = rows.select(
        *base, sha, F.col("category_cell").alias("category_raw"), F.col("flow_cell").alias("flow_cell_raw"),
        F.lit("unresolved").alias("architecture_layer_resolution_status"),
    )
    out["architecture_mapping"] = arch, row_order
    result = {}
    for name, (df, order) in out.items():
        prefix, width = EXTRACT_PREFIXES[name]
        ided = stable_ids(df, "extract_record_id", prefix, order, width)
        cols = ["extract_record_id"] + [c for c in df.columns if c != "cell_order"]
        result[name] = ided.select(*cols)
    return result


def source_hashes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.sha2(F.encode("body", "UTF-8"), 256).alias("source_sha256"))


def write_extracts(docs: DataFrame, out: str) -> DataFrame:
    """Write the extracts, the rejected documents and the manifests of the run.

    ``document_manifest`` reads what became of each document. The manifest returned, also written as JSON, has one row per extract: its rows, the documents with a row
    in it, the SHA-256 of each file and whether all sources had the same content before and
    after the run."""
    spark = docs.sparkSession
    files.table_overwrite(source_hashes(docs), f"{out}/source_hashes")
    parsed = markdown.parse_documents(docs)
    files.table_overwrite(markdown.rejected_documents(parsed), f"{out}/rejected_documents")
    quality.run_manifest(parsed).write.json(f"{out}/manifest_documents")
    outputs = []
    for name, df in extracts(parsed).items():
        files.table_overwrite(df, f"{out}/{name}")
        rows = spark.read.parquet(f"{out}/{name}")
        rows.drop("doc_id").write.option("header", True).option("escape", '"').option("maxRecordsPerFile", RECORDS_PER_FILE).csv(f"{out}/csv/{name}")
        hashes = files.written_file_hashes(spark, f"{out}/csv/{name}").agg(F.array_sort(F.collect_list("sha256")).alias("file_sha256"))
        counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("doc_id").alias("documents"))
        outputs.append(counts.crossJoin(hashes).select(F.lit(name).alias("entity"), "rows", "documents", "file_sha256"))
    before = spark.read.parquet(f"{out}/source_hashes").withColumnRenamed("source_sha256", "before")
    changed = before.join(source_hashes(docs), "doc_id", "full").where(~F.col("before").eqNullSafe(F.col("source_sha256")))
    unchanged = changed.agg((F.count(F.lit(1)) == 0).alias("source_unchanged"))
    reduce(DataFrame.unionByName, outputs).crossJoin(unchanged).write.json(f"{out}/manifest")
    return spark.read.schema("entity string, rows long, documents long, file_sha256 array<string>, source_unchanged boolean").json(f"{out}/manifest")


def document_manifest(spark: SparkSession, out: str) -> DataFrame:
    """One row per source document of a run: its hash, rows, and whether and why it was rejected."""
    fields = "doc_id long, source_id string, source_sha256 string, status string, reason string, table_rows long, claims long, fragments long"
    return spark.read.schema(fields).json(f"{out}/manifest_documents")


def resolution_report(spark: SparkSession, out: str, catalog: DataFrame, aliases: DataFrame, terms: DataFrame) -> DataFrame:
    """How much of each accepted document of a run resolves to catalog technologies.

    A claim is resolved when its name has the key of a catalog name, or of a configured alias of one; the names of the
    others are listed. Flow fragments are counted by their resolution status, with ``terms`` as the matching dictionary.
    The counts are also written as JSON beside the manifests of the run under ``out``."""
    names = catalog.select(F.col("technology_name").alias("canonical_name")).distinct()
    configured = aliases.where("origin = 'config'").join(names, "canonical_name", "left_semi").select("alias")
    keys = names.union(configured).select(name_key("canonical_name").alias("key")).where("key <> ''").distinct().withColumn("known", F.lit(True))
    found = spark.read.parquet(f"{out}/technology").select("doc_id", "technology_raw", name_key("technology_raw").alias("key")).join(keys, "key", "left")
    claims = found.groupBy("doc_id").agg(
        F.count("*").alias("claims"), F.count("known").alias("resolved_claims"),
        F.array_sort(F.collect_set(F.when(F.col("known").isNull(), F.col("technology_raw")))).alias("unresolved_names"),
    )

    # A fragment's status rests on its text alone, so each text is matched once for all documents.
    fragments = spark.read.parquet(f"{out}/relation").select("doc_id", F.lit("").alias("source_id"), "flow_fragment_raw")
    stages = linking.flow_stages(fragments)
    edges = linking.flow_edges(freeze(linking.stage_mentions(stages, terms)))
    status = linking.flow_resolution_status(fragments, stages, edges).select("flow", "status")
    counted = {"resolved": "RESOLVED", "undirected": "NO_EXPLICIT_DIRECTION", "unlinked": "NO_ADJACENT_TECHNOLOGY_PAIR", "empty": "EMPTY_FLOW"}
    flows = fragments.select("doc_id", linking.flow_text(F.col("flow_fragment_raw")).alias("flow")).join(status, "flow").groupBy("doc_id").agg(
        F.count("*").alias("fragments"), *(F.count_if(F.col("status") == s).alias(f"{name}_fragments") for name, s in counted.items())
    )

    documents = document_manifest(spark, out).where("status = 'accepted'").select("doc_id", "source_id")
    report = documents.join(claims, "doc_id", "left").join(flows, "doc_id", "left")
    numbers = ["claims", "resolved_claims", "fragments", *(f"{name}_fragments" for name in counted)]
    report = report.fillna(0, numbers).withColumn("unresolved_names", F.coalesce("unresolved_names", empty_str_array()))
    report = report.select("doc_id", "source_id", "claims", "resolved_claims", "unresolved_names", *numbers[2:])
    report.write.option("ignoreNullFields", False).json(f"{out}/manifest_resolution")
    return spark.read.schema(report.schema).json(f"{out}/manifest_resolution")


def document_pipeline(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Extract documents, curate their claims, map layers, build chunks and load the index.

    Extracts are written under ``out`` and the index under ``out/index``; returns the indexed chunks."""
    t = Tables(spark, root)
    write_extracts(t.source_docs, out)
    claims = spark.read.parquet(f"{out}/technology")
    dim = curate.technology_dimension(curate.curate_silver(claims, t.term_aliases))
    chunks = curate.technology_chunks(dim, t.layer_rules)
    return load_index(spark, chunks.withColumn("exported_at", F.current_timestamp()).withColumn("line_id", F.lit(0).cast("long")), f"{out}/index")
