"""The multi-hop linking job: flows to validated edges, inserted only where missing.

Status per fragment, the alias table and the quality gate are written next to the fact; the
load fails when the gate finds violations in the edges about to be inserted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import linking
from quarry.sources import files
from quarry.sources.tables import Tables, table_exists


# Gate checks that stop a load. Fragments without a source keep an empty source id by design,
# and an empty batch is not an error, so those two checks are reported but do not block.
BLOCKING_CHECKS = ["orphan_source", "orphan_target", "self_edge", "bad_relation_type", "bad_evidence_type"]


class QualityGateError(RuntimeError):
    pass


def fact_or_empty(spark: SparkSession, path: str) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], "source_technology_id string, target_technology_id string, relation_type string, evidence_type string, source_id string")


def run_linking(spark: SparkSession, root: str, out: str, fact_path: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    seeds = linking.valid_alias_seeds(t.term_aliases, t.tech_catalog)
    fuzzy = linking.fuzzy_alias_matches(t.term_aliases, t.tech_catalog)
    mined = linking.mined_aliases(t.flow_cells, t.tech_catalog)
    aliases = linking.discover_aliases(seeds, fuzzy, mined, t.tech_catalog)
    files.table_overwrite(aliases, f"{out}/technology_alias_normalized")
    aliases = spark.read.parquet(f"{out}/technology_alias_normalized")
    terms = linking.term_dictionary(t.tech_catalog, aliases)
    frags = t.flow_cells
    stages = linking.flow_stages(frags).persist()
    mentions = linking.stage_mentions(stages, terms)
    edges = linking.flow_edges(mentions)
    files.table_overwrite(edges, f"{out}/candidate_edges")
    edges = spark.read.parquet(f"{out}/candidate_edges")
    files.table_overwrite(linking.flow_resolution_status(frags, stages, edges), f"{out}/resolution_status")
    valid = linking.validate_edges(edges, t.tech_catalog)
    gate = linking.edge_quality_gate(valid, t.tech_catalog)
    files.table_overwrite(gate, f"{out}/quality_gate")
    gate = spark.read.parquet(f"{out}/quality_gate")
    failed = gate.where(~F.col("passed") & F.col("check_name").isin(BLOCKING_CHECKS)).collect()
    if failed:
        raise QualityGateError(", ".join(f"{r['check_name']}={r['violations']}" for r in failed))
    fact_path = fact_path or f"{out}/fact_relation"
    fact = fact_or_empty(spark, fact_path)
    missing = linking.missing_edges(fact, valid)
    files.table_overwrite(missing, f"{out}/inserted")
    inserted = spark.read.parquet(f"{out}/inserted")
    files.table_overwrite(linking.insert_counts(fact, inserted), f"{out}/insert_counts")
    inserted.write.mode("append").parquet(fact_path)
    return spark.read.parquet(fact_path).select(*linking.EDGE_COLUMNS)
