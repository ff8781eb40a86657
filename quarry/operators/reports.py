"""Reports that bring the catalog together with claims, flows, questions and requests.

Every side is aggregated to one row per key before it is joined, so no part of a report
multiplies the counts of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import empty_str_array, trim_ws
from quarry.operators.conversations import session_key
from quarry.operators.linking import match_texts
from quarry.operators.mart import latest_feedback, utc_day
from quarry.operators.requests import ASK_PATHS
from quarry.session import freeze

MIN_NAME_CHARS = 3


def _distinct_sorted(c: str) -> Column:
    return F.array_sort(F.collect_set(c))


def technology_detail(catalog: DataFrame, layers: DataFrame, edges: DataFrame, silver: DataFrame, requests: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per catalog technology: layers, neighbours in the flow graph, claims and their
    sources, and requests grounded on it. Missing parts are empty lists and zeros."""
    by_layer = layers.groupBy("technology_id").agg(_distinct_sorted("layer_name").alias("architecture_layers"))
    targets = edges.groupBy(F.col("source_technology_id").alias("technology_id")).agg(_distinct_sorted("target_technology_id").alias("flows_to"))
    sources = edges.groupBy(F.col("target_technology_id").alias("technology_id")).agg(_distinct_sorted("source_technology_id").alias("flows_from"))
    claims = silver.groupBy("technology_name").agg(
        F.count_if(F.col("evidence_type") == "DIRECT").alias("direct_claims"),
        F.count_if(F.col("evidence_type") == "INDIRECT").alias("indirect_claims"),
        _distinct_sorted("source_id").alias("claim_sources"),
    )
    grounded = bridge.join(requests.select("request_key"), "request_key", "left_semi").groupBy("technology_key").agg(
        F.countDistinct("request_key").alias("grounded_requests")
    )
    t = catalog.select("technology_key", "technology_id", "technology_name", "category_name")
    for part in (by_layer, targets, sources):
        t = t.join(part, "technology_id", "left")
    t = t.join(claims, "technology_name", "left").join(grounded, "technology_key", "left")

    def names(c: str) -> Column:
        return F.coalesce(c, empty_str_array()).alias(c)

    def number(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).cast("long").alias(c)

    return t.select(
        "technology_key", "technology_id", "technology_name", "category_name", names("architecture_layers"), names("flows_to"), names("flows_from"),
        number("direct_claims"), number("indirect_claims"), names("claim_sources"), number("grounded_requests"),
    )


def knowledge_gaps(logged: DataFrame, feedback_valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per technology named in questions: how often it was asked about, grounded on, left
    ungrounded and disliked.

    Names match as in flow stages, longest first, so a name inside a longer one does not count.
    Each distinct question text is matched once."""
    terms = catalog.select(F.lower(trim_ws("technology_name")).alias("term"), "technology_id", F.col("technology_name").alias("canonical_name"))
    # Kept, since both the matching and the counts read it and each would take all exchanges apart again.
    asked = freeze(logged.select("interaction_id", F.lower("question").alias("text"), "grounded", "grounded_technology_ids"))
    named = match_texts(asked.select("text"), terms.where(F.length("term") >= MIN_NAME_CHARS)).select("text", "technology_id").distinct()
    answers = asked.join(latest_feedback(feedback_valid), "interaction_id", "left").select(
        "text", "grounded", "feedback_score", F.transform("grounded_technology_ids", trim_ws).alias("ids")
    )
    return answers.join(named, "text").groupBy("technology_id").agg(
        F.count(F.lit(1)).alias("asked"),
        F.count_if(F.array_contains("ids", F.col("technology_id"))).alias("grounded_on_it"),
        F.count_if(~F.coalesce("grounded", F.lit(False))).alias("ungrounded"),
        F.count_if(F.col("feedback_score") == -1).alias("disliked"),
    )


def ask_outcomes(parsed: DataFrame) -> DataFrame:
    """Per UTC day, status code and whether an answer came out: ask requests, their share of the
    day, sessions and mean latency. ``parsed`` holds all exchanges, failed ones included."""
    asks = parsed.where(F.col("path").isin(ASK_PATHS)).select(
        utc_day("received_at").alias("day"), "status_code", F.coalesce("is_logged", F.lit(False)).alias("answered"), "latency_ms",
        session_key(F.col("session_header"), F.col("interaction_id")).alias("session_id"),
    )
    counted = asks.groupBy("day", "status_code", "answered").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("session_id").alias("sessions"), F.avg("latency_ms").alias("avg_latency_ms")
    )
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("day"))
    return counted.select("day", "status_code", "answered", "requests", share.alias("day_share"), "sessions", "avg_latency_ms")


def explorer_drilldown(silver: DataFrame, explorer: DataFrame) -> DataFrame:
    """Technologies by evidence type at every node of source, category and layer.

    ``level`` tells a subtotal (deeper columns null) from a node whose own value is null."""
    layers = explorer.groupBy("technology_name").agg(F.min("architecture_layer").alias("architecture_layer"))
    claims = silver.join(layers, "technology_name", "left").withColumn("architecture_layer", F.coalesce("architecture_layer", F.lit("Unmapped")))
    nodes = ["source_id", "category_raw", "architecture_layer"]
    found = claims.groupBy(*nodes, "technology_name").agg(
        F.max(F.when(F.col("evidence_type") == "DIRECT", F.col("technology_name"))).alias("direct"),
        F.max(F.when(F.col("evidence_type") == "INDIRECT", F.col("technology_name"))).alias("indirect"),
    )
    totals = found.rollup(*nodes).agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
        F.countDistinct("technology_name").alias("technologies"),
        F.countDistinct("direct").alias("direct_technologies"),
        F.countDistinct("indirect").alias("indirect_technologies"),
    )
    return totals.select("level", *nodes, "technologies", "direct_technologies", "indirect_technologies")
