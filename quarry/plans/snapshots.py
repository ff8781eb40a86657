"""Report snapshot export: four CSV reports per version folder, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import curate, mart
from quarry.sources import files
from quarry.sources.tables import Tables

DETAIL_TYPES = {
    "request_key": "bigint", "request_timestamp": "timestamp", "status": "string", "latency_ms": "int",
    "retrieved_chunk_count": "int", "citation_flag": "boolean", "feedback_score": "smallint", "model_name": "string",
}


def snapshot_reports(spark: SparkSession, requests: DataFrame, bridge: DataFrame, catalog: DataFrame, rules: DataFrame,
                     edges: DataFrame) -> dict[str, DataFrame]:
    """The four report views in their stated orders."""
    layers, _ = curate.technology_layers(catalog, rules)
    return {
        "request_detail": mart.request_detail(requests),
        "executive_summary": mart.executive_summary(catalog, edges, layers, requests),
        "grounded_technology": mart.grounded_by_technology(bridge, catalog),
        "technology_explorer": curate.technology_explorer(catalog, rules).orderBy("technology_id"),
    }


def read_request_detail(spark: SparkSession, path: str) -> DataFrame:
    raw = files.read_snapshot_strings(spark, path, list(DETAIL_TYPES))
    return files.typed_snapshot(raw, DETAIL_TYPES)


def refresh_snapshots(spark: SparkSession, root: str, out: str, edges: DataFrame) -> DataFrame:
    t = Tables(spark, root)
    reports = snapshot_reports(spark, t.request_facts, t.request_tech_links, t.tech_catalog, t.layer_rules, edges)
    files.publish_snapshots(spark, out, reports)
    folder = files.current_snapshot(spark, out)
    return read_request_detail(spark, f"{folder}/request_detail").orderBy("request_key")


def request_detail_roundtrip(spark: SparkSession, requests: DataFrame, out: str) -> DataFrame:
    """Write the request detail CSV and read it back with the report's typing rules."""
    files.write_snapshot_csv(mart.request_detail(requests), f"{out}/request_detail")
    types = dict(DETAIL_TYPES, request_key="bigint", latency_ms="bigint", retrieved_chunk_count="bigint", feedback_score="bigint")
    raw = files.read_snapshot_strings(spark, f"{out}/request_detail", list(DETAIL_TYPES))
    return files.typed_snapshot(raw, types).select(
        F.col("request_key").cast("bigint"), "request_timestamp", "status", F.col("latency_ms").cast("bigint"),
        F.col("retrieved_chunk_count").cast("bigint"), "citation_flag", F.col("feedback_score").cast("bigint"), "model_name",
    )
