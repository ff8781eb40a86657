"""Mart reports and KPIs over the catalog, the relation fact, chunks and the request log.

Every report aggregates each input on its own before combining, so one table's rows never
multiply another's; one-row KPI sets are single ``agg`` passes joined as one-row frames.
Means are taken over ``decimal(18,2)`` values, which Spark averages to ``decimal(22,6)`` with
half-up rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import to_int, trim_ws, utc_day

SUCCESS = "success"


def _dec_avg(c) -> Column:
    return F.avg(F.col(c).cast("decimal(18,2)") if isinstance(c, str) else c.cast("decimal(18,2)"))


def request_daily_summary(requests: DataFrame) -> DataFrame:
    """Per UTC day: requests, successes, cited requests and decimal means."""
    return requests.groupBy(utc_day("request_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == SUCCESS).alias("successful_requests"),
        F.count_if(F.col("citation_flag")).alias("cited_requests"),
        _dec_avg("latency_ms").alias("avg_latency_ms"),
        _dec_avg("retrieved_chunk_count").alias("avg_chunk_count"),
        _dec_avg("feedback_score").alias("avg_feedback"),
    )


def latest_feedback(feedback_valid: DataFrame) -> DataFrame:
    """Score of the latest valid feedback per interaction (latest post time, then post id)."""
    return feedback_valid.where(F.col("valid")).groupBy("interaction_id").agg(
        F.max_by("score", F.struct("created_at", "post_id")).alias("feedback_score")
    )


def interaction_daily_summary(interactions: DataFrame, feedback_valid: DataFrame) -> DataFrame:
    """Per UTC day of answered exchanges: count, grounded count, mean latency and feedback.

    ``interactions`` needs ``interaction_id, received_at, grounded, latency_ms``. Feedback is
    reduced to one score per interaction before the join."""
    fb = latest_feedback(feedback_valid).withColumnRenamed("interaction_id", "_iid")
    j = interactions.join(fb, interactions["interaction_id"] == fb["_iid"], "left")
    return j.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_if(F.coalesce(F.col("grounded"), F.lit(False))).alias("grounded_interactions"),
        _dec_avg("latency_ms").alias("avg_latency_ms"),
        _dec_avg("feedback_score").alias("avg_feedback"),
    )


def grounded_by_technology(bridge: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct requests per grounded technology; unused technologies are left out."""
    per_key = bridge.groupBy("technology_key").agg(F.countDistinct("request_key").alias("grounded_request_count"))
    j = per_key.join(catalog.select("technology_key", "technology_id", "technology_name"), "technology_key")
    return j.select("technology_id", "technology_name", "grounded_request_count").orderBy(
        F.col("grounded_request_count").desc(), F.col("technology_name").asc(), F.col("technology_id").asc()
    )


def request_kpis(requests: DataFrame) -> DataFrame:
    return requests.agg(
        F.count(F.lit(1)).alias("ai_requests"),
        F.count_if(F.col("status") == SUCCESS).alias("successful_requests"),
        F.count_if(F.col("citation_flag")).alias("citation_requests"),
        _dec_avg("latency_ms").alias("_avg"),
    )


def executive_summary(catalog: DataFrame, edges: DataFrame, layers: DataFrame, requests: DataFrame, companies: DataFrame | None = None) -> DataFrame:
    """Ten headline KPIs in one row."""
    cat = catalog.agg(
        F.count(F.lit(1)).alias("total_technologies"),
        F.countDistinct(F.when(trim_ws("category_name") != "", F.col("category_name"))).alias("categories"),
    )
    comp = (
        companies.agg(F.countDistinct("company_id").alias("companies"))
        if companies is not None
        else cat.sparkSession.range(1).select(F.lit(0).cast("long").alias("companies"))
    )
    ev = F.upper(F.col("evidence_type"))
    e = edges.agg(F.count_if(ev == "DIRECT").alias("direct_claims"), F.count_if(ev == "INDIRECT").alias("indirect_claims"))
    lay = layers.agg(F.countDistinct("layer_name").alias("architecture_layers"))
    req = request_kpis(requests)
    row = cat.crossJoin(comp).crossJoin(e).crossJoin(lay).crossJoin(req)
    return row.select(
        F.col("total_technologies").cast("long"),
        F.col("categories").cast("long"),
        F.col("companies").cast("long"),
        F.col("direct_claims").cast("long"),
        F.col("indirect_claims").cast("long"),
        F.col("architecture_layers").cast("long"),
        F.col("ai_requests").cast("long"),
        F.col("successful_requests").cast("long"),
        F.col("citation_requests").cast("long"),
        F.coalesce(F.col("_avg").cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")).alias("avg_latency_ms"),
    )


def evidence_kpis(index: DataFrame, usecase_companies: DataFrame | None = None) -> DataFrame:
    """Direct and indirect chunk counts and distinct company names in chunks."""
    ev = F.upper(trim_ws("evidence_type"))
    counts = index.agg(F.count_if(ev == "DIRECT").alias("direct_chunks"), F.count_if(ev == "INDIRECT").alias("indirect_chunks"))
    comp = index.select(F.explode("company").alias("c")).select(trim_ws("c").alias("c")).where(F.col("c") != "")
    comp = comp.agg(F.countDistinct("c").alias("chunk_companies"))
    if usecase_companies is not None:
        uc = usecase_companies.agg(F.countDistinct("company_name").alias("usecase_companies"))
    else:
        uc = index.sparkSession.range(1).select(F.lit(0).cast("long").alias("usecase_companies"))
    return counts.crossJoin(comp).crossJoin(uc).select(
        F.col("direct_chunks").cast("long"), F.col("indirect_chunks").cast("long"),
        F.col("chunk_companies").cast("long"), F.col("usecase_companies").cast("long"),
    )


def layer_coverage(explorer: DataFrame) -> DataFrame:
    mapped = F.col("architecture_layer") != "Unmapped"
    return explorer.agg(
        F.count(F.lit(1)).alias("total_technologies"),
        F.count_if(mapped).alias("mapped_technologies"),
        F.countDistinct(F.when(mapped, F.col("architecture_layer"))).alias("distinct_layers"),
    )


def report_measures(requests: DataFrame, bridge: DataFrame) -> DataFrame:
    """Report measures per model (null is its own group)."""
    linked = bridge.select("request_key").distinct().withColumn("_linked", F.lit(True))
    r = requests.join(linked, "request_key", "left")
    daily = r.groupBy("model_name", utc_day("request_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == SUCCESS).alias("s"),
        F.count_if(F.col("citation_flag")).alias("c"),
        F.count_if(F.col("_linked").isNotNull()).alias("g"),
        F.sum(F.col("latency_ms").cast("long")).alias("lat_sum"),
        F.count("latency_ms").alias("lat_n"),
        F.avg(F.col("latency_ms").cast("double")).alias("day_mean"),
    )
    m = daily.groupBy("model_name").agg(
        F.sum("n").alias("requests"),
        F.sum("s").alias("successful"),
        F.sum("c").alias("cited"),
        F.sum("g").alias("grounded"),
        F.avg("day_mean").alias("mean_daily_latency_ms"),
        F.try_divide(F.sum("lat_sum").cast("double"), F.sum("lat_n").cast("double")).alias("weighted_latency_ms"),
    )
    def rate(c: str) -> Column:
        return F.try_divide(F.col(c).cast("double"), F.col("requests").cast("double"))

    return m.select(
        "model_name",
        F.col("requests").cast("long"),
        F.col("successful").cast("long"),
        F.col("cited").cast("long"),
        F.col("grounded").cast("long"),
        rate("successful").alias("success_rate"),
        rate("cited").alias("citation_rate"),
        rate("grounded").alias("grounding_rate"),
        F.col("mean_daily_latency_ms").cast("double"),
        F.col("weighted_latency_ms").cast("double"),
    )


def latest_request_status(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Technology, category and request counts with the request of the highest key."""
    cat = catalog.agg(
        F.count(F.lit(1)).alias("technologies"), F.countDistinct("category_name").alias("categories")
    )
    latest = F.struct("request_key", "request_timestamp", "status", "latency_ms", "citation_flag")
    req = requests.agg(F.count(F.lit(1)).alias("requests"), F.max_by(latest, "request_key").alias("l"))
    return cat.crossJoin(req).select(
        F.col("technologies").cast("long"),
        F.col("categories").cast("long"),
        F.col("requests").cast("long"),
        F.col("l.request_key").alias("latest_request_key"),
        F.col("l.request_timestamp").alias("latest_request_timestamp"),
        F.col("l.status").alias("latest_status"),
        F.col("l.latency_ms").alias("latest_latency_ms"),
        F.col("l.citation_flag").alias("latest_citation_flag"),
    )


REQUEST_DETAIL_COLUMNS = [
    "request_key", "request_timestamp", "status", "latency_ms", "retrieved_chunk_count",
    "citation_flag", "feedback_score", "model_name",
]


def request_detail(requests: DataFrame, after_key: int | None = None) -> DataFrame:
    """Request fact report rows in key order, optionally only keys above ``after_key``."""
    r = requests if after_key is None else requests.where(F.col("request_key") > F.lit(after_key))
    return r.select(*REQUEST_DETAIL_COLUMNS).orderBy("request_key")


def _resolve_names(pairs: DataFrame, name_col: str, catalog: DataFrame) -> DataFrame:
    """Catalog id of a name: exact match, else case-insensitive (smallest id)."""
    exact = catalog.select(F.col("technology_name").alias("_n"), F.col("technology_id").alias("_exact"))
    folded = catalog.groupBy(F.lower("technology_name").alias("_l")).agg(
        F.min_by("technology_id", F.struct(F.length("technology_id"), F.col("technology_id"))).alias("_folded")
    )
    p = pairs.join(exact, pairs[name_col] == exact["_n"], "left").drop("_n")
    p = p.join(folded, F.lower(p[name_col]) == folded["_l"], "left").drop("_l")
    return p.withColumn("technology_id", F.coalesce("_exact", "_folded")).drop("_exact", "_folded")


def layer_mapping_merge(index: DataFrame, rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """(technology, layer) pairs from explicit rules and chunk metadata; explicit rows win."""
    explicit = rules.where(F.col("layer_name").isNotNull()).select(
        trim_ws("canonical_name").alias("_name"), F.col("layer_name").alias("architecture_layer"), "layer_code"
    )
    explicit = _resolve_names(explicit, "_name", catalog).where(F.col("technology_id").isNotNull())
    explicit = explicit.groupBy("technology_id", "architecture_layer").agg(F.min("layer_code").alias("_code"))
    explicit = explicit.select(
        "technology_id", "architecture_layer", to_int("_code").alias("layer_order"), F.lit(0).alias("_p")
    )

    ids = catalog.select("technology_id").distinct()
    with_layers = index.where(F.size("architecture_layer") > 0)
    by_id = with_layers.where(F.size("technology_ids") > 0).select(
        F.explode("technology_ids").alias("technology_id"), "architecture_layer"
    ).join(ids, "technology_id", "left_semi")
    by_name = with_layers.where(F.size("technology_ids") == 0).select(F.explode("technology").alias("_name"), "architecture_layer")
    by_name = _resolve_names(by_name, "_name", catalog).where(F.col("technology_id").isNotNull()).select(
        "technology_id", "architecture_layer"
    )
    chunk = by_id.unionByName(by_name).select("technology_id", F.explode("architecture_layer").alias("architecture_layer"))
    chunk = chunk.distinct().select(
        "technology_id", "architecture_layer", F.lit(None).cast("int").alias("layer_order"), F.lit(1).alias("_p")
    )
    merged = explicit.unionByName(chunk).groupBy("technology_id", "architecture_layer").agg(
        F.min(F.struct("_p", "layer_order")).alias("w")
    )
    return merged.select(
        "technology_id",
        "architecture_layer",
        F.col("w.layer_order").cast("int").alias("layer_order"),
        F.when(F.col("w._p") == 0, "explicit").otherwise("chunk").alias("origin"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the mart reports over the platform tables.

_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"

LATEST_REQUEST_STATUS_SQL = r"""
SELECT (SELECT count(*) FROM tech_catalog) AS technologies,
       (SELECT count(DISTINCT category_name) FROM tech_catalog) AS categories,
       (SELECT count(*) FROM request_facts) AS requests,
       l.request_key AS latest_request_key, l.request_timestamp AS latest_request_timestamp, l.status AS latest_status,
       l.latency_ms AS latest_latency_ms, l.citation_flag AS latest_citation_flag
FROM (SELECT 1 AS one) LEFT JOIN (SELECT * FROM request_facts ORDER BY request_key DESC LIMIT 1) l ON true
"""

REQUEST_DETAIL_SQL = r"""
SELECT request_key, request_timestamp, status, latency_ms, retrieved_chunk_count, citation_flag, feedback_score, model_name
FROM request_facts ORDER BY request_key
"""

REQUEST_DAILY_SUMMARY_SQL = r"""
SELECT {day} AS day, count(*) AS requests,
       count(*) FILTER (WHERE status = 'success') AS successful_requests,
       count(*) FILTER (WHERE citation_flag) AS cited_requests,
       CAST(avg(CAST(latency_ms AS DECIMAL(18,2))) AS DECIMAL(22,6)) AS avg_latency_ms,
       CAST(avg(CAST(retrieved_chunk_count AS DECIMAL(18,2))) AS DECIMAL(22,6)) AS avg_chunk_count,
       CAST(avg(CAST(feedback_score AS DECIMAL(18,2))) AS DECIMAL(22,6)) AS avg_feedback
FROM request_facts GROUP BY 1
""".replace("{day}", _UTC_DAY.format(c="request_timestamp"))

GROUNDED_BY_TECHNOLOGY_SQL = r"""
SELECT c.technology_id, c.technology_name, count(DISTINCT b.request_key) AS grounded_request_count
FROM request_tech_links b JOIN tech_catalog c USING (technology_key)
GROUP BY 1, 2 ORDER BY 3 DESC, 2, 1
"""

REPORT_MEASURES_SQL = r"""
WITH r AS (
  SELECT f.*, f.request_key IN (SELECT request_key FROM request_tech_links) AS linked FROM request_facts f),
d AS (SELECT model_name, {day} AS day, avg(latency_ms) AS m FROM r GROUP BY 1, 2),
a AS (
  SELECT model_name, count(*) AS requests, count(*) FILTER (WHERE status = 'success') AS successful,
         count(*) FILTER (WHERE citation_flag) AS cited, count(*) FILTER (WHERE linked) AS grounded,
         CAST(avg(latency_ms) AS DOUBLE) AS weighted_latency_ms
  FROM r GROUP BY 1),
dm AS (SELECT model_name, CAST(avg(m) AS DOUBLE) AS mean_daily_latency_ms FROM d GROUP BY 1)
SELECT a.model_name, a.requests, a.successful, a.cited, a.grounded,
       a.successful / a.requests AS success_rate, a.cited / a.requests AS citation_rate, a.grounded / a.requests AS grounding_rate,
       dm.mean_daily_latency_ms, a.weighted_latency_ms
FROM a LEFT JOIN dm ON a.model_name IS NOT DISTINCT FROM dm.model_name
""".replace("{day}", _UTC_DAY.format(c="request_timestamp"))

LAYER_COVERAGE_SQL_TEMPLATE = r"""
SELECT count(*) AS total_technologies,
       count(*) FILTER (WHERE architecture_layer <> 'Unmapped') AS mapped_technologies,
       count(DISTINCT architecture_layer) FILTER (WHERE architecture_layer <> 'Unmapped') AS distinct_layers
FROM ({explorer})
"""

INTERACTION_DAILY_SUMMARY_SQL_TEMPLATE = r"""
WITH i AS ({logged}),
fb AS (SELECT interaction_id, arg_max(score, (created_at, post_id)) AS feedback_score FROM ({feedback}) WHERE valid GROUP BY 1)
SELECT CAST(timezone('UTC', i.received_at) AS DATE) AS day, count(*) AS interactions,
       count(*) FILTER (WHERE json_type(i.response_body, '$.grounded') = 'BOOLEAN' AND json_extract(i.response_body, '$.grounded')::BOOLEAN) AS grounded_interactions,
       CAST(avg(CAST(i.latency_ms AS DECIMAL(18,2))) AS DECIMAL(22,6)) AS avg_latency_ms,
       CAST(avg(CAST(fb.feedback_score AS DECIMAL(18,2))) AS DECIMAL(22,6)) AS avg_feedback
FROM i LEFT JOIN fb ON fb.interaction_id = i.interaction_id
GROUP BY 1
"""
