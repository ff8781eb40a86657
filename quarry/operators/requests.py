"""The request log: served ask exchanges to the request fact and its technology bridge.

Request and response bodies are parsed once into Spark variants (``try_parse_json``), so
malformed bodies become nulls instead of failures and field types (string, boolean, list) are
checked without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ids import with_dense_rank
from quarry.functions.text import empty_str_array, trim_ws

ASK_PATHS = ["/ask", "/api/ask"]

FACT_COLUMNS = [
    "request_key", "request_id", "request_timestamp", "status", "latency_ms", "retrieved_chunk_count",
    "citation_flag", "feedback_score", "error_type", "model_name",
]


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_object(v: Column) -> Column:
    return F.coalesce(_vtype(v).startswith("OBJECT"), F.lit(False))


def _string_field(v: Column, name: str) -> Column:
    f = _field(v, name)
    return F.when(_vtype(f) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def _list_field(v: Column, name: str) -> Column:
    """A list field as array<variant>; null when absent or not a list."""
    f = _field(v, name)
    return F.when(_vtype(f).startswith("ARRAY"), F.try_variant_get(v, f"$.{name}", "array<variant>"))


def _string_items(items: Column) -> Column:
    return F.transform(items, lambda x: F.try_variant_get(x, "$", "string"))


def parse_exchanges(exchanges: DataFrame, dedupe: bool = True) -> DataFrame:
    """Exchanges once per ``exchange_id`` with their parsed question and response fields.

    Adds ``question`` (trimmed), ``is_logged`` (the exchange belongs in the request log),
    ``answer``, ``grounded``, ``citations`` (array of variants), ``citation_chunk_ids``,
    ``retrieved_chunk_ids``, ``grounded_technology_ids``."""
    e = exchanges.dropDuplicates(["exchange_id"]) if dedupe else exchanges
    req = F.try_parse_json("request_body")
    resp = F.try_parse_json("response_body")
    e = e.withColumn("_req", req).withColumn("_resp", resp)
    q_type = _vtype(_field(F.col("_req"), "question"))
    q = _string_field(F.col("_req"), "question")
    use_query = q_type.isNull() | (q_type == "VOID") | (q == "")
    question = F.when(use_query, _string_field(F.col("_req"), "query")).when(q_type == "STRING", q)
    e = e.withColumn("question", trim_ws(question))
    logged = (
        F.col("status_code").between(200, 299)
        & F.col("path").isin(ASK_PATHS)
        & _is_object(F.col("_req"))
        & F.coalesce(F.col("question") != "", F.lit(False))
        & _is_object(F.col("_resp"))
    )
    e = e.withColumn("is_logged", logged)
    r = F.col("_resp")
    grounded_v = _field(r, "grounded")
    e = e.withColumn("grounded", F.when(_vtype(grounded_v) == "BOOLEAN", F.try_variant_get(r, "$.grounded", "boolean")))
    e = e.withColumn("answer", F.try_variant_get(r, "$.answer", "string"))
    e = e.withColumn("citations", _list_field(r, "citations"))
    e = e.withColumn(
        "citation_chunk_ids",
        F.coalesce(F.transform("citations", lambda c: F.try_variant_get(c, "$.chunk_id", "string")), empty_str_array()),
    )
    e = e.withColumn("retrieved_chunk_ids", F.coalesce(_string_items(_list_field(r, "retrieved_chunk_ids")), empty_str_array()))
    e = e.withColumn(
        "grounded_technology_ids", F.coalesce(_string_items(_list_field(r, "grounded_technology_ids")), empty_str_array())
    )
    return e.drop("_req", "_resp")


def parse_exchanges_stream(exchanges: DataFrame) -> DataFrame:
    """Row-by-row parsing for streams; copies are handled by the stream's writer."""
    return parse_exchanges(exchanges, dedupe=False)


def logged_exchanges(exchanges: DataFrame) -> DataFrame:
    """Exchanges that belong in the request log (2xx on an ask path with a question and a JSON
    response), once per exchange id."""
    return parse_exchanges(exchanges).where(F.col("is_logged"))


def request_rows(logged: DataFrame) -> DataFrame:
    """Request fact rows without keys. The question text is never carried over."""
    return logged.select(
        F.col("interaction_id").alias("request_id"),
        F.col("received_at").alias("request_timestamp"),
        F.lit("success").alias("status"),
        F.col("latency_ms").cast("int").alias("latency_ms"),
        F.size(F.array_distinct(F.filter("retrieved_chunk_ids", lambda x: x.isNotNull()))).cast("int").alias("retrieved_chunk_count"),
        (F.coalesce(F.size("citations"), F.lit(0)) > 0).alias("citation_flag"),
        F.lit(None).cast("smallint").alias("feedback_score"),
        F.lit(None).cast("string").alias("error_type"),
        F.col("model_name"),
    )


def surrogate_keys(existing: DataFrame, new_rows: DataFrame, load_time=None) -> DataFrame:
    """Keys for rows whose ``request_id`` is not yet loaded: the largest existing key plus the
    rank by (request_timestamp, request_id). Existing keys never change; loading the same
    rows again adds none."""
    fresh = new_rows.join(existing.select("request_id"), "request_id", "left_anti")
    ranked = with_dense_rank(fresh, [F.col("request_timestamp").asc(), F.col("request_id").asc()], "_rank")
    top = existing.agg(F.coalesce(F.max("request_key"), F.lit(0)).cast("long").alias("_m"))
    keyed = ranked.crossJoin(top).withColumn("request_key", (F.col("_m") + F.col("_rank")).cast("long")).drop("_m", "_rank")
    if load_time is not None:
        keyed = keyed.withColumn("loaded_at", F.lit(load_time).cast("timestamp"))
    return keyed


def load_request_log(exchanges: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The request fact of served exchanges, with surrogate keys above any existing ones."""
    rows = request_rows(logged_exchanges(exchanges))
    spark = exchanges.sparkSession
    if existing is None:
        existing = spark.createDataFrame([], "request_id string, request_key long")
    keyed = surrogate_keys(existing, rows)
    return keyed.select(*FACT_COLUMNS)


def request_bridge(logged: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bridge rows (request, distinct grounded technology) and rejected requests.

    One unknown technology id rejects every row of its request."""
    ids = logged.select(
        F.col("interaction_id").alias("request_id"),
        F.explode(F.array_distinct(F.filter(F.transform("grounded_technology_ids", trim_ws), lambda x: x != ""))).alias("technology_id"),
    ).distinct()
    j = ids.join(catalog.select("technology_id", "technology_key"), "technology_id", "left")
    rejected = j.where(F.col("technology_key").isNull()).groupBy("request_id").agg(
        F.array_sort(F.collect_set("technology_id")).alias("unknown_technology_ids")
    )
    bridge = j.join(rejected.select("request_id"), "request_id", "left_anti").select("request_id", "technology_id", "technology_key")
    return bridge, rejected


def reconcile_blocked(requests: DataFrame, bridge: DataFrame, blocked_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clear the citation flag of blocked requests and drop their bridge rows.

    Blocked requests are matched by ``request_id``, never by a key range; request rows stay.
    Returns the updated requests (with ``blocked``) and the remaining bridge."""
    b = blocked_ids.select("request_id").distinct().withColumn("blocked", F.lit(True))
    r = requests.join(b, "request_id", "left").withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    r = r.withColumn("citation_flag", F.when(F.col("blocked"), F.lit(False)).otherwise(F.col("citation_flag")))
    blocked_keys = r.where(F.col("blocked")).select("request_key")
    remaining = bridge.join(blocked_keys, "request_key", "left_anti")
    return r, remaining


def reconcile_report(requests: DataFrame, remaining_bridge: DataFrame) -> DataFrame:
    links = remaining_bridge.groupBy("request_key").agg(F.countDistinct("technology_key").alias("bridge_links"))
    return requests.join(links, "request_key", "left").select(
        "request_key", "request_id", "blocked", "citation_flag", F.coalesce("bridge_links", F.lit(0)).cast("long").alias("bridge_links")
    )


def grounding_audit(logged: DataFrame, requests: DataFrame, bridge: DataFrame) -> DataFrame:
    """Every grounding inconsistency of served answers and of the request mart."""
    cited_tech = F.flatten(
        F.transform(
            F.coalesce("citations", F.array().cast("array<variant>")),
            lambda c: F.coalesce(F.try_variant_get(c, "$.technology_ids", "array<string>"), empty_str_array()),
        )
    )

    def norm(a: Column) -> Column:
        return F.array_sort(F.array_distinct(F.filter(a, lambda x: x.isNotNull())))

    n_cit = F.coalesce(F.size("citations"), F.lit(0))
    e = logged.select(
        F.col("interaction_id").alias("subject"),
        F.array(
            F.when(F.coalesce(F.col("grounded"), F.lit(False)) & (n_cit == 0), F.lit("grounded_without_citations")),
            F.when(~F.coalesce(F.col("grounded"), F.lit(False)) & (n_cit > 0), F.lit("citations_without_grounding")),
            F.when(norm(F.col("grounded_technology_ids")) != norm(cited_tech), F.lit("technology_ids_mismatch")),
            F.when(
                F.exists("citation_chunk_ids", lambda c: ~F.coalesce(F.array_contains("retrieved_chunk_ids", c), F.lit(False))),
                F.lit("citation_not_retrieved"),
            ),
        ).alias("problems"),
    )
    e = e.select(F.lit("exchange").alias("source"), "subject", F.explode("problems").alias("problem")).where(F.col("problem").isNotNull())
    linked = bridge.select("request_key").distinct().withColumn("_linked", F.lit(True))
    r = requests.join(linked, "request_key", "left").select(
        F.col("request_id").alias("subject"),
        F.array(
            F.when(~F.col("citation_flag") & F.col("_linked").isNotNull(), F.lit("bridge_without_citation")),
            F.when(F.col("citation_flag") & (F.col("retrieved_chunk_count") == 0), F.lit("citation_without_chunks")),
        ).alias("problems"),
    )
    r = r.select(F.lit("request").alias("source"), "subject", F.explode("problems").alias("problem")).where(F.col("problem").isNotNull())
    return e.unionByName(r).distinct()


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the logged exchanges (see ``conversations.LOGGED_EXCHANGES_SQL``).

_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]"

REQUEST_BRIDGE_BUILD_SQL_TEMPLATE = r"""
WITH l AS ({logged}),
ids AS (
  SELECT DISTINCT interaction_id AS request_id, regexp_replace(x, '^[ws]+|[ws]+$', '', 'g') AS technology_id
  FROM (SELECT interaction_id,
               unnest(CASE WHEN json_type(response_body, '$.grounded_technology_ids') = 'ARRAY'
                           THEN json_extract_string(response_body, '$.grounded_technology_ids[*]') ELSE []::VARCHAR[] END) AS x
        FROM l)
  WHERE x IS NOT NULL AND regexp_replace(x, '^[ws]+|[ws]+$', '', 'g') <> ''),
j AS (SELECT ids.*, c.technology_key FROM ids LEFT JOIN tech_catalog c USING (technology_id)),
bad AS (SELECT DISTINCT request_id FROM j WHERE technology_key IS NULL)
SELECT request_id, technology_id, technology_key FROM j WHERE request_id NOT IN (SELECT request_id FROM bad)
""".replace("[ws]", _WS)

REQUEST_SURROGATE_KEYS_SQL_TEMPLATE = r"""
WITH l AS ({logged}),
fresh AS (SELECT interaction_id AS request_id, received_at AS request_timestamp FROM l
          WHERE interaction_id NOT IN (SELECT request_id FROM request_facts))
SELECT request_id,
       (SELECT coalesce(max(request_key), 0) FROM request_facts) + row_number() OVER (ORDER BY request_timestamp, request_id) AS request_key,
       request_timestamp, TIMESTAMPTZ '2026-06-01 00:00:00+00' AS loaded_at
FROM fresh
"""
